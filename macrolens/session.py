"""Session helpers: a tuned local/cluster session and shared storage roots."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "macrolens.output.dir"


def build_session(app_name: str = "macrolens", master: str | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    Adaptive query execution coalesces small shuffle partitions and splits
    skewed join partitions at run time; the session time zone is pinned to
    UTC because every timestamp in the inputs is UTC.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
    )
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by all executors, taken from ``spark.checkpoint.dir``.

    On a cluster the folder must be configured; jobs never fall back to a
    machine-local folder there. In local mode an unset value is replaced by a
    fresh temporary folder so tests and single-machine runs work unchanged.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not (sc.master == "local" or sc.master.startswith("local[")):
        raise RuntimeError(
            "spark.checkpoint.dir must name a folder shared by the cluster"
        )
    local = tempfile.mkdtemp(prefix="macrolens-shared-")
    sc.setCheckpointDir(local)
    spark.conf.set("spark.checkpoint.dir", local)
    return local


def output_dir(spark: SparkSession, job: str) -> str:
    """Where a job publishes its tables: ``macrolens.output.dir`` or the shared folder."""
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        root = os.path.join(shared_dir(spark), "macrolens-output")
    return os.path.join(root.rstrip("/"), job)


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder under the shared folder for one run's scratch data."""
    return os.path.join(shared_dir(spark), "macrolens-runs", f"{job}-{uuid.uuid4().hex[:12]}")
