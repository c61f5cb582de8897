"""The series catalog: validation, request blocks and the request manifest."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from macrolens.functions.parsing import strip_space
from macrolens.functions.text import fold_label

# Sources, frequencies and roles the ingestion understands.
KNOWN_SOURCES = ["BCB", "IBGE", "B3"]
KNOWN_FREQUENCIES = ["mensal", "diaria", "diaria/eventos", "trimestral", "trimestre movel"]
KNOWN_ROLES = ["feature", "benchmark", "target"]

# Central-bank requests span at most five years; the provider caps ten.
BLOCK_YEARS = 5
DEFAULT_START = dt.date(2012, 1, 1)
# The statistics-office GDP table is requested for one sector category.
GDP_TABLE_CODE = "1621"
GDP_SERIES = "pib"
GDP_CATEGORY = "90707"


def catalog_validation(catalog: DataFrame) -> DataFrame:
    """Flag catalog rows the ingestion cannot use, with the first problem found."""
    source = F.col("source")
    api = source.isin("BCB", "IBGE")
    code = strip_space(F.col("table_code"))
    frequency = fold_label("native_frequency")
    problem = (
        F.when(~source.isin(KNOWN_SOURCES) | source.isNull(), F.lit("unknown_source"))
        .when(api & (code.isNull() | (code == "")), F.lit("missing_code"))
        .when(api & ~code.rlike(r"^\d+$"), F.lit("bad_code"))
        .when(~F.coalesce(frequency.isin(KNOWN_FREQUENCIES), F.lit(False)), F.lit("unknown_frequency"))
        .when(~F.coalesce(F.col("role").isin(KNOWN_ROLES), F.lit(False)), F.lit("unknown_role"))
    )
    return catalog.select(
        "series_id", frequency.alias("frequency"), problem.alias("problem")
    ).select("series_id", "frequency", F.col("problem").isNull().alias("valid"), "problem")


def date_range_blocks(catalog: DataFrame, end: dt.date, start: dt.date = DEFAULT_START) -> DataFrame:
    """Inclusive five-year request blocks tiling [start, end] per BCB series.

    Block k starts five calendar years after block k-1, so a 29 February
    start moves to the 28th and stays there; each block ends the day before
    the next one starts and the last one at ``end``.
    """
    series = catalog.filter(F.col("source") == "BCB").select("series_id")
    return split_range(series, F.lit(start).cast("date"), F.lit(end).cast("date"))


def split_range(df: DataFrame, s, e) -> DataFrame:
    """The blocks of each row's date range from column ``s`` to column ``e``."""
    step = 12 * BLOCK_YEARS
    df = df.select("series_id", s.alias("_s"), e.alias("_e"))
    s, e = F.col("_s"), F.col("_e")
    n_max = F.floor(F.months_between(e, s) / step).cast("int") + 1
    blocks = df.select(
        "series_id", "_s", "_e",
        F.explode(F.when(s <= e, F.sequence(F.lit(0), n_max)).otherwise(F.array().cast("array<int>"))).alias("block_no"),
    )

    def block_start(k):
        return F.when(k == 0, s).otherwise(F.add_months(F.add_months(s, step), (k - 1) * step))

    k = F.col("block_no")
    return (
        blocks.withColumn("block_start", block_start(k))
        .filter(F.col("block_start") <= e)
        .withColumn("block_end", F.least(F.date_sub(block_start(k + 1), 1), e))
        .select("series_id", k.cast("int").alias("block_no"), "block_start", "block_end")
    )


def retry_manifest(responses: DataFrame, catalog: DataFrame, failed_tables: DataFrame, end: dt.date, start: dt.date = DEFAULT_START) -> DataFrame:
    """Requests to make again: date ranges and tables that no accepted response covers.

    ``responses`` holds validated responses with ``block_start`` and
    ``block_end``. A series' wanted range is [start, end], widened to hold every
    block it has a response for. ``failed_tables`` lists the statistics series
    (``series_id``) that gave no table. ``last_reason`` says why the latest
    rejected response for the same days failed.
    """
    from_day, to_day = F.col("block_start"), F.col("block_end")
    # One row per series and block, however many responses it had.
    tried = responses.groupBy("series_id", "block_start", "block_end").agg(
        F.max("accepted").alias("covered"),
        F.max(F.when(~F.col("accepted"), F.struct("response_id", "reason"))).alias("rejected"),
    )
    blocks = tried.filter(from_day <= to_day)
    wanted = catalog.filter(F.col("source") == "BCB").select("series_id").join(
        blocks.groupBy("series_id").agg(F.min(from_day).alias("_low"), F.max(to_day).alias("_high")), "series_id", "left"
    ).select(
        "series_id",
        F.least(F.lit(start).cast("date"), "_low").alias("range_start"),
        F.greatest(F.lit(end).cast("date"), "_high").alias("range_end"),
    )
    # The day after the range closes the last gap.
    marks = blocks.filter("covered").select("series_id", "block_start", "block_end").unionByName(
        wanted.select("series_id", F.date_add("range_end", 1).alias("block_start"), F.date_add("range_end", 1).alias("block_end"))
    )
    before = Window.partitionBy("series_id").orderBy("block_start", "block_end").rowsBetween(Window.unboundedPreceding, -1)
    gaps = marks.withColumn("_covered_to", F.max("block_end").over(before)).join(wanted, "series_id").select(
        "series_id",
        F.coalesce(F.date_add("_covered_to", 1), "range_start").alias("gap_start"),
        F.date_sub("block_start", 1).alias("gap_end"),
    ).filter("gap_start <= gap_end")
    requests = split_range(gaps, F.col("gap_start"), F.col("gap_end")).select(
        "series_id", F.lit("BCB").alias("source"), F.col("block_start").alias("date_from"), F.col("block_end").alias("date_to")
    )
    failures = blocks.filter("rejected IS NOT NULL").select(F.col("series_id").alias("_id"), "block_start", "block_end", "rejected")
    shares_day = (F.col("series_id") == F.col("_id")) & (from_day <= F.col("date_to")) & (to_day >= F.col("date_from"))
    dated = requests.join(failures, shares_day, "left")
    nothing = F.lit(None).cast("date")
    tables = catalog.filter(F.col("source") == "IBGE").join(failed_tables, "series_id", "left_semi").select(
        "series_id", F.lit("IBGE").alias("source"), nothing.alias("date_from"), nothing.alias("date_to")
    ).join(tried.select("series_id", "rejected"), "series_id", "left")
    key = ["series_id", "source", "date_from", "date_to"]
    return dated.select(*key, "rejected").unionByName(tables.select(*key, "rejected")).groupBy(*key).agg(
        F.max("rejected").getField("reason").alias("last_reason")
    )


def request_manifest(catalog: DataFrame, end: dt.date, start: dt.date = DEFAULT_START) -> DataFrame:
    """Every API request of a full run: BCB per series and block, IBGE per table."""
    cat = catalog.select(
        strip_space("series_id").alias("series_id"),
        strip_space("source").alias("source"),
        strip_space("table_code").alias("code"),
    )
    bcb = date_range_blocks(cat, end, start).join(cat, "series_id").select(
        "series_id",
        "source",
        "block_no",
        "code",
        F.date_format("block_start", "dd/MM/yyyy").alias("date_from"),
        F.date_format("block_end", "dd/MM/yyyy").alias("date_to"),
        F.lit("json").alias("format"),
        F.lit(None).cast("string").alias("category"),
    )
    ibge = cat.filter(F.col("source") == "IBGE").select(
        "series_id",
        "source",
        F.lit(None).cast("int").alias("block_no"),
        "code",
        F.lit(None).cast("string").alias("date_from"),
        F.lit(None).cast("string").alias("date_to"),
        F.lit("json").alias("format"),
        F.when(
            (F.col("series_id") == GDP_SERIES) | (F.col("code") == GDP_TABLE_CODE), F.lit(GDP_CATEGORY)
        ).alias("category"),
    )
    return bcb.unionByName(ibge)


# Check SQL (DuckDB dialect) over a ``series_catalog`` view.
CATALOG_VALIDATION_SQL = r"""
WITH c AS (
  SELECT *, lower(strip_accents(regexp_replace(native_frequency, '^\s+|\s+$', '', 'g'))) AS frequency,
         regexp_replace(table_code, '^\s+|\s+$', '', 'g') AS code
  FROM series_catalog),
p AS (
  SELECT series_id, frequency, CASE
    WHEN source IS NULL OR source NOT IN ('BCB', 'IBGE', 'B3') THEN 'unknown_source'
    WHEN source IN ('BCB', 'IBGE') AND (code IS NULL OR code = '') THEN 'missing_code'
    WHEN source IN ('BCB', 'IBGE') AND NOT regexp_full_match(code, '[0-9]+') THEN 'bad_code'
    WHEN frequency IS NULL OR frequency NOT IN ('mensal', 'diaria', 'diaria/eventos', 'trimestral', 'trimestre movel') THEN 'unknown_frequency'
    WHEN role IS NULL OR role NOT IN ('feature', 'benchmark', 'target') THEN 'unknown_role'
  END AS problem FROM c)
SELECT series_id, frequency, problem IS NULL AS valid, problem FROM p
"""

DATE_RANGE_BLOCKS_SQL = """
WITH s AS (SELECT series_id FROM series_catalog WHERE source = 'BCB'),
k AS (SELECT unnest(range(0, 40)) AS block_no),
b AS (SELECT series_id, block_no,
             CASE WHEN block_no = 0 THEN DATE '2012-01-01'
                  ELSE CAST(DATE '2012-01-01' + INTERVAL 5 YEAR + to_years(CAST(5 * (block_no - 1) AS INTEGER)) AS DATE) END AS block_start,
             CAST(DATE '2012-01-01' + INTERVAL 5 YEAR + to_years(CAST(5 * block_no AS INTEGER)) - INTERVAL 5 YEAR AS DATE) AS _unused
      FROM s, k),
n AS (SELECT series_id, block_no, block_start,
             CAST(DATE '2012-01-01' + INTERVAL 5 YEAR + to_years(CAST(5 * block_no AS INTEGER)) AS DATE) AS next_start FROM b)
SELECT series_id, CAST(block_no AS INTEGER) AS block_no, block_start,
       least(CAST(next_start - INTERVAL 1 DAY AS DATE), DATE '2026-06-30') AS block_end
FROM n WHERE block_start <= DATE '2026-06-30'
"""

REQUEST_MANIFEST_SQL = f"""
WITH b AS ({DATE_RANGE_BLOCKS_SQL}),
c AS (SELECT trim(series_id) AS series_id, trim(source) AS source, trim(table_code) AS code FROM series_catalog)
SELECT b.series_id, c.source, b.block_no, c.code, strftime(b.block_start, '%d/%m/%Y') AS date_from,
       strftime(b.block_end, '%d/%m/%Y') AS date_to, 'json' AS format, CAST(NULL AS VARCHAR) AS category
FROM b JOIN c ON b.series_id = c.series_id
UNION ALL
SELECT series_id, source, CAST(NULL AS INTEGER), code, NULL, NULL, 'json',
       CASE WHEN series_id = 'pib' OR code = '1621' THEN '90707' END
FROM c WHERE source = 'IBGE'
"""
