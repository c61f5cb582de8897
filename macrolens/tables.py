"""Loading the input tables by name from a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``.

    Callers select the columns they need right after the read so that column
    pruning and filter pushdown reach the Parquet scan.
    """
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))
