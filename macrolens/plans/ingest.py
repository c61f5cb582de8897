"""Ingestion runs that publish tables: series, raw and selected statistics
tables, market exports, inventory, coverage, exports, the full refresh and
the incremental merge.

Each function takes input DataFrames and an output folder; it writes its
tables and returns a status DataFrame. Failures of one series or file are
status rows, never exceptions.
"""

from __future__ import annotations

import datetime as dt
import functools
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from macrolens.operators import cleaning, quality, selection
from macrolens.plans.storage import is_done, mark_done, partition_folder, path_exists, publish_partitions, replace_table, stored
from macrolens.sources import files as file_ops
from macrolens.sources import payloads as payload_ops

OK = "OK"
ERROR = "ERRO"


# -- publication ledger ---------------------------------------------------------------

#: Entries are numbered; the last one of a series counts.
LEDGER = "series_id string, fingerprint bigint, entry bigint"


def series_fingerprints(payloads: DataFrame) -> DataFrame:
    """Per series, an order-independent fingerprint of the responses it has.

    Copies are removed on the narrow (series, response) key first, so the XOR
    of the hashed ids changes exactly when the set of responses changes.
    """
    ids = payloads.select("series_id", "response_id").dropDuplicates()
    return ids.groupBy("series_id").agg(F.bit_xor(F.xxhash64("response_id")).alias("fingerprint"))


def pending_series(fingerprints: DataFrame, ledger_path: str) -> DataFrame:
    """Series whose current fingerprint is not yet recorded as published."""
    spark = fingerprints.sparkSession
    if not path_exists(spark, ledger_path):
        return fingerprints
    done = spark.read.schema(LEDGER).parquet(ledger_path).groupBy("series_id").agg(F.max_by("fingerprint", "entry").alias("fingerprint"))
    return fingerprints.join(done, ["series_id", "fingerprint"], "left_anti")


def record_published(published: DataFrame, ledger_path: str) -> None:
    """Record fingerprints of series whose tables were committed.

    Written after the tables, so a stop in between only repeats the
    (idempotent) publication of those series.
    """
    spark, last = published.sparkSession, None
    if path_exists(spark, ledger_path):
        last = spark.read.schema(LEDGER).parquet(ledger_path).agg(F.max("entry")).first()[0]
    entry = F.lit((last or 0) + 1).cast("long").alias("entry")
    # A series has no folder of its own here, as there may be very many.
    published.select("series_id", "fingerprint", entry).write.mode("append").parquet(ledger_path)


# -- central-bank series ------------------------------------------------------------

def quarantine_rejected(payloads: DataFrame, path: str) -> DataFrame:
    """Write every rejected response with its reason; return the quarantine table."""
    rejected = payload_ops.validate_payloads(payloads).filter(~F.col("accepted")).select(
        "response_id", "series_id", "source", "block_no", "http_status", "reason", "detail", "body", "fetched_at"
    ).distinct()
    replace_table(rejected, path)
    return rejected.sparkSession.read.parquet(path)


def bcb_status(responses: DataFrame, catalog: DataFrame, clean: DataFrame) -> DataFrame:
    """One status row per BCB catalog series, from its ``observation_responses`` and clean rows."""
    expected = catalog.filter(F.col("source") == "BCB").select("series_id").distinct()
    status = cleaning.response_status(responses)
    counts = clean.groupBy("series_id").agg(
        F.count("*").alias("n_rows"), F.min("obs_date").alias("first_date"), F.max("obs_date").alias("last_date")
    )
    joined = expected.join(status, "series_id", "left").join(counts, "series_id", "left")
    # OK means the cleaning yields rows; a series whose every date failed to
    # parse has nothing to publish.
    ok = F.coalesce(F.col("ok"), F.lit(False)) & F.coalesce(F.col("n_rows") > 0, F.lit(False))
    return joined.select(
        "series_id",
        F.when(ok, F.lit(OK)).otherwise(F.lit(ERROR)).alias("status"),
        F.when(ok, F.col("n_rows")).otherwise(F.lit(0)).cast("long").alias("n_rows"),
        F.when(ok, F.col("first_date")).alias("first_date"),
        F.when(ok, F.col("last_date")).alias("last_date"),
        F.when(ok, F.lit(None))
        .when(F.col("ok").isNull(), F.lit(cleaning.NO_PAYLOAD))
        .otherwise(F.coalesce("error_reason", F.lit(cleaning.NO_DATA)))
        .alias("error_reason"),
    )


def _series(payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stored responses of central-bank series, and their stored clean rows."""
    responses = stored(payload_ops.observation_responses(payloads), "series-responses")
    return responses, stored(cleaning.clean_responses(responses), "clean-series")


def ingest_bcb_series(payloads: DataFrame, catalog: DataFrame, out_dir: str, series: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """Validate, clean and publish every BCB series; report each series' outcome.

    Rejected responses go to ``quarantine``. Clean rows are published under
    ``series`` partitioned by ``series_id`` with dynamic overwrite: a series
    that fails has no rows in the new output, so its previous table stays.
    A series whose responses are unchanged since its last publication is
    not rewritten, so a rerun or a resumed run repeats no published series.
    ``series`` are the responses and clean rows, if they are known already.
    """
    bcb = payloads.filter(F.col("source") == "BCB")
    spark = payloads.sparkSession
    quarantine_rejected(bcb, f"{out_dir}/quarantine")
    responses, clean = series or _series(bcb)
    ledger = f"{out_dir}/_published/series"
    todo = pending_series(series_fingerprints(bcb), ledger)
    replace_table(todo, f"{out_dir}/_ledger_pending/series")
    todo = spark.read.parquet(f"{out_dir}/_ledger_pending/series")
    # One file for each series.
    rows = clean.join(todo.select("series_id"), "series_id", "left_semi").repartition("series_id").sortWithinPartitions("series_id", "obs_date")
    publish_partitions(rows, f"{out_dir}/series", ["series_id"])
    record_published(todo, ledger)
    # The stored table may hold rows of earlier responses, so the outcome comes from the current ones.
    return bcb_status(responses, catalog, clean).drop("error_reason")


# -- statistics tables ----------------------------------------------------------------

def ibge_status(responses: DataFrame, catalog: DataFrame, cells: DataFrame) -> DataFrame:
    """OK with data-row and label counts, or ERRO with the reason, per IBGE series, from its ``labelled_responses``."""
    reached = responses.groupBy("series_id").agg(F.bool_or("accepted").alias("any_accepted"))
    latest = payload_ops.latest_tables(responses).select(
        "series_id", (F.col("n_elements") - 1).cast("long").alias("data_rows")
    )
    shape = cells.groupBy("series_id").agg(F.countDistinct("column_name").alias("n_columns"))
    expected = catalog.filter(F.col("source") == "IBGE").select("series_id").distinct()
    joined = expected.join(reached, "series_id", "left").join(latest, "series_id", "left").join(
        shape, "series_id", "left"
    )
    ok = F.col("n_columns").isNotNull()
    reason = (
        F.when(ok, F.lit(None))
        .when(F.col("any_accepted").isNull(), F.lit(cleaning.NO_PAYLOAD))
        .when(~F.col("any_accepted"), F.lit(cleaning.BLOCK_FAILED))
        .otherwise(F.lit(cleaning.NO_DATA))
    )
    return joined.select(
        "series_id",
        F.when(ok, F.lit(OK)).otherwise(F.lit(ERROR)).alias("status"),
        F.when(ok, F.col("data_rows")).otherwise(F.lit(0)).cast("long").alias("n_rows"),
        F.when(ok, F.col("n_columns")).otherwise(F.lit(0)).cast("long").alias("n_columns"),
        reason.alias("error_reason"),
    )


#: Rows of one statistics table that go to one file.
ROWS_PER_FILE = 100_000


def _labelled(ibge: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stored responses of statistics tables, and the stored cells of the latest ones."""
    responses = stored(payload_ops.labelled_responses(ibge), "table-responses")
    return responses, stored(payload_ops.latest_cells(responses), "table-cells")


def table_names(cells: DataFrame, taken: list[str]) -> DataFrame:
    """Column names of every table: ``series_id``, ``position``, ``label`` and ``name``.

    A name is the label; one that equals an earlier name or one of ``taken``,
    ignoring case, gets a number.
    """
    in_order = F.transform(F.array_sort(F.collect_list(F.struct("column_pos", "column_name"))), lambda c: c["column_name"])
    labels = selection.table_columns(cells).groupBy("series_id").agg(in_order.alias("labels"))

    def named(names, label):
        tries = F.transform(F.sequence(F.lit(1), F.size(names) + 1), lambda n: F.when(n == 1, label).otherwise(F.concat(label, F.lit(" "), n.cast("string"))))
        used = F.transform(names, F.lower)
        return F.array_append(names, F.filter(tries, lambda t: ~F.array_contains(used, F.lower(t)))[0])

    names = F.aggregate("labels", F.lit(taken).cast("array<string>"), named)
    columns = labels.select("series_id", F.posexplode(F.arrays_zip("labels", F.slice(names, len(taken) + 1, F.size("labels")).alias("names"))).alias("position", "column"))
    return columns.select("series_id", "position", F.col("column.labels").alias("label"), F.col("column.names").alias("name"))


def _as_object(*parts) -> F.Column:
    """JSON objects, none of them empty, as one."""
    inner = [F.substring(p, F.lit(2), F.length(p) - 2) for p in parts]
    return F.concat(F.lit("{"), F.concat_ws(",", *inner), F.lit("}"))


def write_wide_tables(cells: DataFrame, path: str, extra: DataFrame | None = None, todo: DataFrame | None = None) -> None:
    """One table per series under ``path/series_id=<id>``, labels as column names; ``read_wide_table`` reads one.

    Every row is a JSON object, so tables with different columns are written
    together, however many layouts there are; a large table takes several files.
    Dynamic partition overwrite replaces only the series written, so a series
    missing from ``cells`` keeps its previous table. ``extra`` adds columns by
    (series_id, row_no) and keeps only its rows; a series without any gets an
    empty table. ``todo`` limits the write to the series it lists.
    """
    if todo is not None:
        cells = cells.join(todo.select("series_id"), "series_id", "left_semi")
    keys, keep_nulls = ["series_id", "row_no"], {"ignoreNullFields": "false"}
    added = [] if extra is None else [f for f in extra.schema if f.name not in keys]
    names = stored(table_names(cells, [*keys, *[f.name for f in added]]), "table-names")
    placed = cells.join(names.withColumnRenamed("label", "column_name"), ["series_id", "column_name"])
    in_order = F.array_sort(F.collect_list(F.struct("position", "name", "cell")))
    rows = placed.groupBy(*keys).agg(F.map_from_entries(F.transform(in_order, lambda c: F.struct(c["name"], c["cell"]))).alias("cells"))
    parts = [F.to_json(F.struct("row_no")), F.to_json("cells", keep_nulls)]
    if extra is not None:
        rows = rows.join(extra, keys)
        parts.append(F.to_json(F.struct(*[f.name for f in added]), keep_nulls))
    lines = rows.select(*keys, _as_object(*parts).alias("value"))
    if extra is not None:
        # A blank line is no row, but makes the table's folder.
        lines = lines.unionByName(names.select("series_id").distinct().join(extra.select("series_id"), "series_id", "left_anti").select("series_id", F.lit(0).alias("row_no"), F.lit("").alias("value")))
    dealt = lines.repartition("series_id", F.floor(F.col("row_no") / ROWS_PER_FILE)).sortWithinPartitions(*keys).drop("row_no")
    publish_partitions(dealt, path, ["series_id"], "text")
    types = [("row_no", "int", -1), *[(f.name, f.dataType.simpleString(), 1_000_000 + i) for i, f in enumerate(added)]]
    other = F.explode(F.array(*[F.struct(F.lit(p).alias("position"), F.lit(n).alias("name"), F.lit(t).alias("type")) for n, t, p in types])).alias("c")
    columns = names.select("series_id", "position", "name", F.lit("string").alias("type")).union(names.select("series_id").distinct().select("series_id", other).select("series_id", "c.*"))
    publish_partitions(columns.repartition("series_id"), f"{path}_columns", ["series_id"])


def read_wide_table(spark: SparkSession, path: str, series_id: str) -> DataFrame:
    """One of the tables that ``write_wide_tables`` wrote, with its columns in order."""
    folder = partition_folder("series_id", series_id)
    columns = spark.read.schema("position int, name string, type string").parquet(f"{path}_columns/{folder}").orderBy("position").collect()
    return spark.read.schema(StructType([StructField(c["name"], StructType.fromDDL(f"c {c['type']}")[0].dataType) for c in columns])).json(f"{path}/{folder}")


def ingest_sidra_tables(payloads: DataFrame, catalog: DataFrame, out_dir: str, staging_dir: str, tables: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """Write one raw table per IBGE series, labels as column names, values as text.

    Only series that load are rewritten, so a failed series keeps its
    previous raw table. ``tables`` are the responses and cells, if they are known already.
    """
    ibge = payloads.filter(F.col("source") == "IBGE")
    responses, cells = tables or _labelled(ibge)
    status = ibge_status(responses, catalog, cells)
    ledger = f"{out_dir}/_published/raw"
    todo = pending_series(series_fingerprints(ibge), ledger)
    replace_table(todo, f"{staging_dir}/pending_raw")
    todo = ibge.sparkSession.read.parquet(f"{staging_dir}/pending_raw")
    write_wide_tables(cells, f"{out_dir}/raw", todo=todo)
    record_published(todo, ledger)
    return status.drop("error_reason")


def select_sidra_indicators(payloads: DataFrame, out_dir: str, staging_dir: str, tables: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """Write one selection table per IBGE series: kept rows, all columns, ``valor_numerico``."""
    ibge = payloads.filter(F.col("source") == "IBGE")
    _, cells = tables or _labelled(ibge)
    replace_table(selection.select_indicators(cells), f"{staging_dir}/selected")
    selected = cells.sparkSession.read.parquet(f"{staging_dir}/selected")
    ledger = f"{out_dir}/_published/selected"
    todo = pending_series(series_fingerprints(ibge), ledger)
    replace_table(todo, f"{staging_dir}/pending_selected")
    todo = ibge.sparkSession.read.parquet(f"{staging_dir}/pending_selected")
    write_wide_tables(cells, f"{out_dir}/selected", selected.select("series_id", "row_no", "valor_numerico"), todo)
    record_published(todo, ledger)
    return selected


def failed_tables(payloads: DataFrame, catalog: DataFrame) -> DataFrame:
    """Statistics series of the catalog whose responses give no table."""
    responses, cells = _labelled(payloads.filter(F.col("source") == "IBGE"))
    return ibge_status(responses, catalog, cells).filter(F.col("status") == ERROR).select("series_id")


def ingestion_run_summary(payloads: DataFrame, catalog: DataFrame, series: tuple[DataFrame, DataFrame] | None = None, tables: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """One status line per BCB and IBGE catalog series of a run.

    ``series`` and ``tables`` are what the ingestion read from the responses, if it is known already.
    """
    series_responses, clean = series or _series(payloads)
    b = bcb_status(series_responses, catalog, clean).select(
        "series_id",
        F.lit("BCB").alias("source"),
        "status",
        F.when(F.col("status") == OK, F.col("n_rows")).alias("raw_rows"),
        F.lit(None).cast("long").alias("selected_rows"),
        "error_reason",
    )
    table_responses, cells = tables or _labelled(payloads)
    selected = selection.select_indicators(cells).groupBy("series_id").agg(F.count("*").alias("_sel"))
    i = ibge_status(table_responses, catalog, cells).join(selected, "series_id", "left").select(
        "series_id",
        F.lit("IBGE").alias("source"),
        "status",
        F.when(F.col("status") == OK, F.col("n_rows")).alias("raw_rows"),
        F.when(F.col("status") == OK, F.coalesce("_sel", F.lit(0))).cast("long").alias("selected_rows"),
        "error_reason",
    )
    return b.unionByName(i)


# -- repeated refreshes ------------------------------------------------------------------

SERIES_ROWS = "series_id string, obs_date date, value double"
TABLE_ROWS = "series_id string, row_no int, column_pos int, column_name string, cell string"


def refresh_tables(payloads: DataFrame, catalog: DataFrame, store: str) -> DataFrame:
    """Replace the stored table of every series that loads; the others keep theirs. Returns each series' ``status``."""
    responses, clean = _series(payloads)
    table_responses, cells = _labelled(payloads)
    publish_partitions(clean.select("series_id", "obs_date", "value"), f"{store}/series", ["series_id"])
    dealt = cells.repartition("series_id", F.floor(F.col("row_no") / ROWS_PER_FILE)).drop("response_id")
    publish_partitions(dealt, f"{store}/tables", ["series_id"])
    status = bcb_status(responses, catalog, clean).select("series_id", "status")
    return status.unionByName(ibge_status(table_responses, catalog, cells).select("series_id", "status"))


def _stored_rows(spark: SparkSession, store: str) -> DataFrame:
    """Rows of all stored tables: ``series_id``, ``key`` (date or row number) and ``content``."""
    def read(name, schema):
        path = f"{store}/{name}"
        return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)

    series = read("series", SERIES_ROWS).select("series_id", F.col("obs_date").cast("string").alias("key"), F.col("value").cast("string").alias("content"))
    cells = F.sort_array(F.collect_list(F.struct("column_name", "cell")))
    tables = read("tables", TABLE_ROWS).groupBy("series_id", F.col("row_no").cast("string").alias("key")).agg(F.to_json(cells).alias("content"))
    return series.unionByName(tables)


def refresh_changes(payloads: DataFrame, catalog: DataFrame, store: str) -> DataFrame:
    """Refresh the stored tables and report what changed in each.

    One row for each API series of the catalog: ``status`` of this refresh, and
    ``n_added``, ``n_revised``, ``n_removed`` and ``n_same`` rows.
    """
    spark = payloads.sparkSession
    before = stored(_stored_rows(spark, store), "rows-before")
    status = refresh_tables(payloads, catalog, store)
    old = before.select("series_id", "key", F.col("content").alias("old"), F.lit(True).alias("was"))
    new = _stored_rows(spark, store).select("series_id", "key", F.col("content").alias("new"), F.lit(True).alias("is"))
    both = F.col("was").isNotNull() & F.col("is").isNotNull()
    same = F.col("old").eqNullSafe(F.col("new"))
    kinds = {"n_added": F.col("was").isNull(), "n_revised": both & ~same, "n_removed": F.col("is").isNull(), "n_same": both & same}
    counts = old.join(new, ["series_id", "key"], "full").groupBy("series_id").agg(*[F.count_if(c).alias(name) for name, c in kinds.items()])
    return status.join(counts, "series_id", "left").select("series_id", "status", *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in kinds])


# -- files ----------------------------------------------------------------------------

def ingest_market_exports(landed: DataFrame, out_dir: str) -> DataFrame:
    """Write monthly observations of every exchange export, partitioned by source file.

    The table is replaced as a whole, so files that are gone or yield no month leave nothing behind.
    """
    obs = file_ops.market_export_observations(landed)
    replace_table(obs, f"{out_dir}/market_exports", partition_by=("source_file",))
    written = landed.sparkSession.read.schema(obs.schema).parquet(f"{out_dir}/market_exports")
    return written.select("source_file", "obs_date", "value")


def write_inventory(catalog: DataFrame, landed: DataFrame, out_dir: str) -> DataFrame:
    inventory = quality.b3_inventory(catalog, landed)
    replace_table(inventory.orderBy("serie"), f"{out_dir}/inventory")
    return catalog.sparkSession.read.parquet(f"{out_dir}/inventory")


def write_coverage(landed: DataFrame, out_dir: str) -> DataFrame:
    report = quality.ordered_report(quality.coverage_audit(landed))
    replace_table(report, f"{out_dir}/coverage")
    return quality.ordered_report(landed.sparkSession.read.parquet(f"{out_dir}/coverage"))


def export_series_csv(clean: DataFrame, out_dir: str) -> DataFrame:
    """Write one ``data,valor`` CSV per series in date order, replacing only those series.

    Each series goes to one task (its rows are bounded by the calendar), is
    sorted by date and written to its own ``series_id=`` folder; values are
    plain decimals without exponent, empty when null.
    """
    plain = F.regexp_replace(
        F.regexp_replace(F.col("value").cast("decimal(38,18)").cast("string"), r"0+$", ""), r"\.$", ""
    )
    valor = F.when(F.col("value").isNull(), F.lit("")).when(
        F.abs("value") < 1e19, plain
    ).otherwise(F.format_string("%.0f", F.col("value")))
    lines = clean.select(
        "series_id", F.date_format("obs_date", "yyyy-MM-dd").alias("data"), valor.alias("valor"), "obs_date"
    ).repartition("series_id").sortWithinPartitions("series_id", "obs_date").drop("obs_date")
    publish_partitions(lines, f"{out_dir}/csv", ["series_id"], fmt="csv", header="true", emptyValue="", quoteAll="false")
    spark = clean.sparkSession
    written = spark.read.schema("data string, valor string, series_id string").option("header", "true").csv(f"{out_dir}/csv")
    fresh = clean.select("series_id").distinct()
    return written.join(fresh, "series_id", "left_semi").groupBy("series_id").agg(F.count("*").alias("n_lines"))


# -- full refresh -----------------------------------------------------------------------

FULL_REFRESH_STEPS = [
    "bcb_series", "sidra_raw", "sidra_selected", "market_exports", "inventory", "coverage",
]


def _run_of_inputs(out_dir: str, payloads: DataFrame, catalog: DataFrame, landed: DataFrame) -> str:
    """Name of the run that the current inputs belong to: the last one if they are unchanged, else a new one."""
    def digest(df: DataFrame, *cols: str) -> str:
        total = F.sum(F.xxhash64(*cols).cast("decimal(38,0)"))
        return str(df.select(*cols).distinct().agg(F.count(F.lit(1)), total).first())

    key = "|".join([
        digest(payloads, "response_id", "series_id", "http_status", "fetched_at"),
        digest(catalog, *catalog.columns),
        digest(landed, "path", "modification_time", "length"),
    ])
    spark, path = payloads.sparkSession, f"{out_dir}/_inputs"
    if path_exists(spark, f"{path}/_SUCCESS"):
        last = spark.read.schema("inputs string, run string").json(path).first()
        if last and last["inputs"] == key:
            return last["run"]
    run = uuid.uuid4().hex
    replace_table(spark.createDataFrame([(key, run)], "inputs string, run string"), path, "json")
    return run


def full_refresh_run(payloads: DataFrame, catalog: DataFrame, landed: DataFrame, out_dir: str, staging_dir: str) -> DataFrame:
    """Run every ingestion step and return one status line per API series.

    A marker is written after each step, and the series steps keep a ledger
    of published series, so resuming after a stop skips finished steps and
    already published series. Markers hold for the inputs they were written
    for: once a response, file or catalog row changes, all steps run again.
    Every step replaces its outputs, so rerunning
    the whole run leaves the same tables.
    """
    spark = payloads.sparkSession
    markers = f"{out_dir}/_steps/{_run_of_inputs(out_dir, payloads, catalog, landed)}"
    # Bodies are parsed once, by the first step that needs them.
    series = functools.cache(lambda: _series(payloads))
    tables = functools.cache(lambda: _labelled(payloads))
    steps = {
        "bcb_series": lambda: ingest_bcb_series(payloads, catalog, out_dir, series()),
        "sidra_raw": lambda: ingest_sidra_tables(payloads, catalog, out_dir, staging_dir, tables()),
        "sidra_selected": lambda: select_sidra_indicators(payloads, out_dir, staging_dir, tables()),
        "market_exports": lambda: ingest_market_exports(landed, out_dir),
        "inventory": lambda: write_inventory(catalog, landed, out_dir),
        "coverage": lambda: write_coverage(landed, out_dir),
    }
    for step in FULL_REFRESH_STEPS:
        if is_done(spark, markers, step):
            continue
        steps[step]()
        mark_done(spark, markers, step)
    summary = ingestion_run_summary(payloads, catalog, series(), tables())
    replace_table(summary, f"{out_dir}/run_summary")
    return spark.read.parquet(f"{out_dir}/run_summary")


# -- incremental merge ------------------------------------------------------------------

#: Parts that the stored series are dealt to. A batch rewrites the parts of its series, so their number bounds
#: the files of a merge, however many series there are.
STATE_PARTS = 128


def _part(series_id: str = "series_id") -> F.Column:
    return F.pmod(F.xxhash64(series_id), F.lit(STATE_PARTS)).cast("int").alias("part")


def _block_flags(responses: DataFrame) -> DataFrame:
    validated = responses.select("response_id", "series_id", "block_no", "accepted", "n_elements").distinct()
    return validated.groupBy("series_id", "block_no").agg(
        F.bool_or("accepted").alias("block_ok"),
        F.sum(F.when(F.col("accepted"), F.col("n_elements")).otherwise(0)).cast("long").alias("n_el"),
    )


def _merge_state(state_obs: DataFrame | None, state_blocks: DataFrame | None, batch: DataFrame):
    # Bodies are parsed once, for both tables.
    responses = stored(payload_ops.observation_responses(batch), "batch-responses")
    # Copies and rows without a date are dropped after the aggregation, which makes them few.
    scan = responses.filter("pos is not null")
    obs = cleaning.drop_invalid_dates(cleaning.dedup_keep_last(cleaning.parse_observations(scan)))
    blocks = _block_flags(responses)
    if state_obs is not None:
        obs = cleaning.dedup_keep_last(
            state_obs.select("series_id", "obs_date", "value", "response_id", "pos").unionByName(obs)
        )
    if state_blocks is not None:
        blocks = state_blocks.unionByName(blocks).groupBy("series_id", "block_no").agg(
            F.bool_or("block_ok").alias("block_ok"), F.sum("n_el").cast("long").alias("n_el")
        )
    return obs, blocks


def series_from_state(obs: DataFrame, blocks: DataFrame) -> DataFrame:
    """Clean series from merged state: failure rules over all blocks, then order."""
    per_series = blocks.groupBy("series_id").agg(
        F.bool_and("block_ok").alias("all_ok"), F.sum("n_el").alias("n_el")
    )
    ok = per_series.filter(F.col("all_ok") & (F.col("n_el") > 0)).select("series_id")
    rows = obs.select("series_id", "obs_date", "value").join(ok, "series_id")
    return cleaning.sort_series(rows)


def merge_payload_batch(spark: SparkSession, batch: DataFrame, state_dir: str) -> None:
    """Upsert a batch of responses into the stored series state.

    The state keeps, per (series, date), the last-arriving observation with
    its arrival key, and per (series, block) whether a response was accepted.
    Merging is a maximum over arrival keys, so merging the same batch twice
    changes nothing, and the result equals a rebuild over all responses.
    Only the parts of the state that hold series of the batch are rewritten.
    """
    obs_path, blocks_path = f"{state_dir}/observations", f"{state_dir}/blocks"
    batch = batch.filter(F.col("source") == "BCB")
    touched = F.broadcast(batch.select(_part()).distinct())
    old_obs = old_blocks = None
    if path_exists(spark, f"{state_dir}/_schema/observations"):
        obs_schema = spark.read.parquet(f"{state_dir}/_schema/observations").schema
        blocks_schema = spark.read.parquet(f"{state_dir}/_schema/blocks").schema
        old_obs = spark.read.schema(obs_schema).parquet(obs_path).join(touched, "part", "left_semi").drop("part")
        old_blocks = spark.read.schema(blocks_schema).parquet(blocks_path).join(touched, "part", "left_semi").drop("part")
    obs, blocks = _merge_state(old_obs, old_blocks, batch)
    staging = f"{state_dir}/_staging"
    obs, blocks = obs.withColumn("part", _part()), blocks.withColumn("part", _part())
    replace_table(obs, f"{staging}/observations")
    replace_table(blocks, f"{staging}/blocks")
    publish_partitions(spark.read.parquet(f"{staging}/observations").repartition("part"), obs_path, ["part"])
    publish_partitions(spark.read.parquet(f"{staging}/blocks").repartition("part"), blocks_path, ["part"])
    replace_table(obs.limit(0), f"{state_dir}/_schema/observations")
    replace_table(blocks.limit(0), f"{state_dir}/_schema/blocks")
    newest = F.max("response_id")
    if path_exists(spark, f"{state_dir}/watermark"):
        # An empty or late batch never moves the watermark back.
        newest = F.greatest(newest, F.lit(spark.read.parquet(f"{state_dir}/watermark").first()["response_id"]).cast("long"))
    newest = batch.agg(newest.alias("response_id"))
    replace_table(newest, f"{state_dir}/watermark")
    # Written last: a stop before it only merges these responses again.
    batch.select("response_id").distinct().write.mode("append").parquet(f"{state_dir}/merged")


def read_state_series(spark: SparkSession, state_dir: str) -> DataFrame:
    """Clean series from the stored state (which may hold no series yet)."""
    obs_schema = spark.read.parquet(f"{state_dir}/_schema/observations").schema
    blocks_schema = spark.read.parquet(f"{state_dir}/_schema/blocks").schema
    return series_from_state(
        spark.read.schema(obs_schema).parquet(f"{state_dir}/observations"),
        spark.read.schema(blocks_schema).parquet(f"{state_dir}/blocks"),
    )


def incremental_series_refresh(
    spark: SparkSession, payloads: DataFrame, state_dir: str, cutoff: dt.datetime
) -> DataFrame:
    """Build the state from responses fetched before ``cutoff``, then merge the rest.

    The state lists the responses merged into it, so a rerun merges exactly
    those that are new, in whatever order they land; merging is idempotent either way.
    """
    if not path_exists(spark, f"{state_dir}/merged"):
        merge_payload_batch(spark, payloads.filter(F.col("fetched_at") < F.lit(cutoff)), state_dir)
    merged = spark.read.schema("response_id bigint").parquet(f"{state_dir}/merged")
    # Stored first, as merging adds to the list that this reads.
    pending = stored(payloads.filter(F.col("source") == "BCB").join(merged, "response_id", "left_anti"), "new-responses")
    merge_payload_batch(spark, pending, state_dir)
    return read_state_series(spark, state_dir)


# Check SQL (DuckDB dialect) over ``payloads`` and ``series_catalog`` views.
_BCB_STATUS_CTES = f"""
cs AS ({cleaning.CLEAN_SERIES_SQL}),
e AS (SELECT DISTINCT series_id FROM series_catalog WHERE source = 'BCB'),
pv AS (SELECT DISTINCT ON (response_id) *, regexp_replace(body, '^\\s+|\\s+$', '', 'g') AS tb FROM payloads WHERE source = 'BCB'),
ok AS (SELECT *, http_status < 400 AND NOT regexp_full_match(coalesce(body, ''), '\\s*')
                 AND CASE WHEN json_valid(tb) THEN json_type(tb) = 'ARRAY' ELSE false END AS accepted FROM pv),
blk AS (SELECT series_id, block_no, bool_or(accepted) AS block_ok FROM ok GROUP BY 1, 2),
ser AS (SELECT series_id, bool_and(block_ok) AS all_ok FROM blk GROUP BY 1),
agg AS (SELECT series_id, count(*) AS n, min(obs_date) AS f, max(obs_date) AS l FROM cs GROUP BY 1),
st AS (SELECT e.series_id, agg.n IS NOT NULL AS is_ok, agg.n, agg.f, agg.l,
              CASE WHEN agg.n IS NOT NULL THEN NULL WHEN ser.series_id IS NULL THEN 'no_payload'
                   WHEN NOT ser.all_ok THEN 'block_failed' ELSE 'no_data' END AS reason
       FROM e LEFT JOIN agg ON e.series_id = agg.series_id LEFT JOIN ser ON e.series_id = ser.series_id)
"""

INGEST_BCB_SERIES_SQL = f"""
WITH {_BCB_STATUS_CTES}
SELECT series_id, CASE WHEN is_ok THEN 'OK' ELSE 'ERRO' END AS status, CAST(coalesce(n, 0) AS BIGINT) AS n_rows,
       f AS first_date, l AS last_date
FROM st
"""

_IBGE_STATUS_CTES = f"""
cells AS ({payload_ops.LABELLED_SCAN_SQL}),
sel AS ({selection.SELECT_INDICATORS_SQL}),
ie AS (SELECT DISTINCT series_id FROM series_catalog WHERE source = 'IBGE'),
iv AS (SELECT DISTINCT ON (response_id) *, regexp_replace(body, '^\\s+|\\s+$', '', 'g') AS tb FROM payloads WHERE source = 'IBGE'),
ia AS (SELECT *, http_status < 400 AND NOT regexp_full_match(coalesce(body, ''), '\\s*')
                 AND CASE WHEN json_valid(tb) THEN json_type(tb) = 'ARRAY' ELSE false END AS accepted FROM iv),
reach AS (SELECT series_id, bool_or(accepted) AS any_ok FROM ia GROUP BY 1),
latest AS (SELECT series_id, json_array_length(tb) - 1 AS data_rows FROM ia WHERE accepted
           QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY response_id DESC) = 1),
shape AS (SELECT series_id, count(DISTINCT column_name) AS n_columns FROM cells GROUP BY 1),
nsel AS (SELECT series_id, count(*) AS n_sel FROM sel GROUP BY 1),
ist AS (SELECT ie.series_id, shape.n_columns IS NOT NULL AS is_ok, latest.data_rows, shape.n_columns, coalesce(nsel.n_sel, 0) AS n_sel,
               CASE WHEN shape.n_columns IS NOT NULL THEN NULL WHEN reach.series_id IS NULL THEN 'no_payload'
                    WHEN NOT reach.any_ok THEN 'block_failed' ELSE 'no_data' END AS reason
        FROM ie LEFT JOIN reach ON ie.series_id = reach.series_id LEFT JOIN latest ON ie.series_id = latest.series_id
        LEFT JOIN shape ON ie.series_id = shape.series_id LEFT JOIN nsel ON ie.series_id = nsel.series_id)
"""

INGEST_SIDRA_TABLES_SQL = f"""
WITH {_IBGE_STATUS_CTES}
SELECT series_id, CASE WHEN is_ok THEN 'OK' ELSE 'ERRO' END AS status,
       CAST(CASE WHEN is_ok THEN data_rows ELSE 0 END AS BIGINT) AS n_rows,
       CAST(CASE WHEN is_ok THEN n_columns ELSE 0 END AS BIGINT) AS n_columns
FROM ist
"""

INGESTION_RUN_SUMMARY_SQL = f"""
WITH {_BCB_STATUS_CTES}, {_IBGE_STATUS_CTES}
SELECT series_id, 'BCB' AS source, CASE WHEN is_ok THEN 'OK' ELSE 'ERRO' END AS status,
       CAST(CASE WHEN is_ok THEN n END AS BIGINT) AS raw_rows, CAST(NULL AS BIGINT) AS selected_rows, reason AS error_reason
FROM st
UNION ALL
SELECT series_id, 'IBGE', CASE WHEN is_ok THEN 'OK' ELSE 'ERRO' END,
       CAST(CASE WHEN is_ok THEN data_rows END AS BIGINT), CAST(CASE WHEN is_ok THEN n_sel END AS BIGINT), reason
FROM ist
"""

EXPORT_SERIES_CSV_SQL = f"""
SELECT series_id, count(*) AS n_lines FROM ({cleaning.CLEAN_SERIES_SQL}) GROUP BY series_id
"""
