"""Publishing tables: dynamic partition overwrite, existence checks and
step markers, all through Spark's own file system layer so the same code
works on local disks, HDFS or object stores."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from macrolens.session import new_run_dir


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def publish_partitions(df: DataFrame, path: str, partition_by: list[str], fmt: str = "parquet", **options) -> None:
    """Replace only the partitions present in ``df``; others keep their data.

    Spark stages the new files and swaps each partition at job commit, so a
    stopped job leaves the previous partitions untouched.
    """
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.partitionBy(*partition_by).format(fmt).save(path)


def partition_folder(column: str, value: str) -> str:
    """Folder name of one partition; characters that paths reserve are written as ``%XX``."""
    return f"{column}=" + re.sub(r'[\x00-\x1f\x7f"#%\'*/:=?\\{\[\]^]', lambda m: f"%{ord(m[0]):02X}", value)


def replace_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: tuple[str, ...] = (), **options) -> None:
    """Replace the whole table, with all of its partitions."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*partition_by)
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.format(fmt).save(path)


def mark_done(spark: SparkSession, marker_dir: str, step: str) -> None:
    spark.createDataFrame([(step,)], "step string").write.mode("overwrite").json(f"{marker_dir}/{step}")


def is_done(spark: SparkSession, marker_dir: str, step: str) -> bool:
    return path_exists(spark, f"{marker_dir}/{step}/_SUCCESS")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back, so that several results can derive from it."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
