"""Streaming ingestion of responses, trades, releases and landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macrolens.functions.time import utc_date, utc_month
from macrolens.operators import quality, trades as trade_ops
from macrolens.plans import ingest as ingest_ops
from macrolens.plans.storage import path_exists, publish_partitions, replace_table
from macrolens.sources import payloads as payload_ops


def file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file or folder read as a stream with the schema of its files.

    A stream source needs a folder or a glob, so a single file is named by
    a glob that matches exactly that file.
    """
    import os

    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    folder, name = os.path.split(path.rstrip("/"))
    if name.endswith(".parquet") and name:
        path = os.path.join(folder, f"[{name[0]}]{name[1:]}")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def _run(stream: DataFrame, checkpoint: str, handler, output_mode: str = "append") -> None:
    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handler)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# -- responses ---------------------------------------------------------------------------

def stream_payload_ingest(spark: SparkSession, source: DataFrame, state_dir: str, checkpoint: str) -> DataFrame:
    """Keep clean series current as responses land.

    Each micro-batch quarantines its rejected responses (one folder per
    batch, rewritten if the batch is replayed) and upserts the batch into
    the series state; a series' failure is decided over everything
    received so far. Returns the clean series after the stream.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        rejected = payload_ops.validate_payloads(batch).filter(~F.col("accepted")).select(
            "response_id", "series_id", "source", "block_no", "http_status", "reason", "detail", "fetched_at"
        ).distinct()
        replace_table(rejected, f"{state_dir}/quarantine/batch={batch_id}")
        ingest_ops.merge_payload_batch(spark, batch, state_dir)

    _run(source, checkpoint, handle)
    if not path_exists(spark, f"{state_dir}/_schema/observations"):
        return spark.createDataFrame([], "series_id string, obs_date date, value double, position bigint")
    return ingest_ops.read_state_series(spark, state_dir)


# -- trades ------------------------------------------------------------------------------

def stream_trade_daily_bars(spark: SparkSession, source: DataFrame, state_dir: str, checkpoint: str) -> DataFrame:
    """Daily bars per ticker kept current as trade records arrive, late ones included.

    Trades and the ids of cancelled trades are only ever appended: each
    micro-batch writes partitions of its own, which a replay replaces. It then
    recomputes the bars of the dates that it touches, those of its trades and
    of the trades that it cancels, and replaces the bars of their months.
    """
    trades_path, cancels_path, bars_path = (f"{state_dir}/{name}" for name in ("trades", "cancels", "bars"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        staging = f"{state_dir}/_staging/{batch_id}"
        number = F.lit(batch_id).cast("long").alias("batch")
        kind, day = F.col("trade_type"), utc_date("trade_ts").alias("trade_date")
        arrived = batch.filter(kind.isin(trade_ops.EFFECTIVE_TYPES) & F.col("trade_id").isNotNull()).select(
            *trade_ops.TRADE_COLUMNS, utc_month("trade_ts").alias("trade_month"), number
        )
        cancelled = batch.filter((kind == trade_ops.CANCEL_TYPE) & F.col("ref_trade_id").isNotNull()).select(
            F.col("ref_trade_id").alias("trade_id"), number
        ).distinct()
        publish_partitions(arrived.repartition("trade_month", day), trades_path, ["trade_month", "batch"])
        publish_partitions(cancelled, cancels_path, ["batch"])
        trades = spark.read.schema(arrived.schema).parquet(trades_path)
        cancels = spark.read.schema(cancelled.schema).parquet(cancels_path)

        # Only ids and times of stored trades are read to date the new cancels.
        new_cancels = cancels.filter(F.col("batch") == batch_id).select("trade_id")
        dates = trades.filter(F.col("batch") == batch_id).select("trade_month", day).unionByName(
            trades.join(new_cancels, "trade_id", "left_semi").select("trade_month", day)
        )
        replace_table(dates.filter("trade_date is not null").distinct(), f"{staging}/dates")
        dates = spark.read.parquet(f"{staging}/dates")
        # Months are bounded by the calendar.
        months = [r["trade_month"] for r in dates.select("trade_month").distinct().collect()]
        if not months:
            return
        touched = trades.filter(F.col("trade_month").isin(months)).withColumn("trade_date", day).join(
            dates.select("trade_date"), "trade_date", "left_semi"
        ).join(cancels, "trade_id", "left_anti")
        bars = trade_ops.ticker_daily_bars(trade_ops.clean_trades(touched.withColumn("ref_trade_id", F.lit(None).cast("long"))))
        # A date without trades left keeps an empty row, so that even a month without any is replaced.
        bars = dates.join(bars, "trade_date", "left")
        if path_exists(spark, bars_path):
            old = spark.read.schema(bars.schema).parquet(bars_path).filter(F.col("trade_month").isin(months))
            bars = bars.unionByName(old.join(dates.select("trade_date"), "trade_date", "left_anti"))
        replace_table(bars, f"{staging}/bars")
        publish_partitions(spark.read.parquet(f"{staging}/bars").repartition("trade_month"), bars_path, ["trade_month"])

    _run(source, checkpoint, handle)
    schema = "ticker string, trade_date date, open double, high double, low double, close double, volume bigint, n_trades bigint"
    if not path_exists(spark, bars_path):
        return spark.createDataFrame([], schema)
    bars = spark.read.schema(f"{schema}, trade_month date").parquet(bars_path)
    return bars.filter("n_trades is not null").drop("trade_month")


# -- releases ----------------------------------------------------------------------------

def stream_release_asof(spark: SparkSession, source: DataFrame, state_dir: str, checkpoint: str) -> DataFrame:
    """Latest known value per series kept current as releases are published.

    A streaming aggregation keeps the greatest (ref_period, release_date,
    release_id) per series in the state store; repeated releases do not
    change a maximum. Each batch rewrites the small per-series table.
    """
    best = source.groupBy("series_id").agg(
        F.max(F.struct("ref_period", "release_date", "release_id", "value")).alias("_r")
    )
    out = f"{state_dir}/latest"

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            "series_id",
            F.col("_r.ref_period").alias("ref_period"),
            F.col("_r.release_date").alias("release_date"),
            F.col("_r.value").alias("value"),
        )
        replace_table(rows, out)

    _run(best, checkpoint, handle, output_mode="complete")
    return spark.read.parquet(out)


# -- landed files ------------------------------------------------------------------------

def stream_file_coverage(spark: SparkSession, source: DataFrame, state_dir: str, checkpoint: str) -> DataFrame:
    """Coverage rows for files as they land; each file is profiled once.

    Profiling is per file, so a batch's rows are final when written; a
    replayed batch rewrites its own folder.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        replace_table(quality.coverage_audit(batch), f"{state_dir}/coverage/batch={batch_id}")

    _run(source, checkpoint, handle)
    if not path_exists(spark, f"{state_dir}/coverage"):
        return spark.createDataFrame([], ", ".join(f"{c} string" for c in quality.REPORT_COLUMNS))
    return quality.ordered_report(spark.read.parquet(f"{state_dir}/coverage").drop("batch"))
