"""Cleaning of central-bank series: parse, drop bad dates, keep the last
arrival per date, order, and decide which series failed.

The pipeline is expressed on the long table of every series at once;
``series_id`` is a key, never a loop variable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from macrolens.functions.parsing import parse_day_first_date, parse_decimal_comma
from macrolens.sources.payloads import series_payload_scan, validate_payloads

# Reasons a series gives no rows.
NO_PAYLOAD = "no_payload"
BLOCK_FAILED = "block_failed"
NO_DATA = "no_data"


def parse_observations(scan: DataFrame) -> DataFrame:
    """Add ``obs_date`` (day-first) and ``value`` (decimal comma) to scan rows."""
    return scan.withColumn("obs_date", parse_day_first_date("data")).withColumn(
        "value", parse_decimal_comma("valor")
    )


def drop_invalid_dates(observations: DataFrame) -> DataFrame:
    """Keep rows whose date parsed; rows with a null value stay."""
    return observations.filter(F.col("obs_date").isNotNull())


def dedup_keep_last(observations: DataFrame) -> DataFrame:
    """One row per (series_id, obs_date): the greatest (response_id, pos).

    Arrival order is (response_id, pos), so the last arrival is the maximum
    of that pair; the winner's value is kept even when null. Expressed as an
    aggregate, the partial (map-side) step already collapses repeats before
    the shuffle.
    """
    latest = F.max(F.struct("response_id", "pos", "value")).alias("_last")
    return observations.groupBy("series_id", "obs_date").agg(latest).select(
        "series_id",
        "obs_date",
        F.col("_last.value").alias("value"),
        F.col("_last.response_id").alias("response_id"),
        F.col("_last.pos").alias("pos"),
    )


def sort_series(deduplicated: DataFrame) -> DataFrame:
    """Number each series' observations from 0 in date order.

    After deduplication a series has at most one row per calendar day, so
    the per-series window is bounded by the calendar, not by data volume.
    """
    w = Window.partitionBy("series_id").orderBy("obs_date")
    return deduplicated.select(
        "series_id",
        "obs_date",
        "value",
        (F.row_number().over(w) - 1).cast("long").alias("position"),
    )


def bcb_series_status(payloads: DataFrame) -> DataFrame:
    """Per BCB series with payloads: whether it can be published, and why not.

    A series fails when some ``block_no`` it has payloads for has no accepted
    response (``block_failed``), or when its accepted responses hold no
    element at all (``no_data``). Computed on the narrow validation columns.
    """
    return response_status(validate_payloads(payloads.filter(F.col("source") == "BCB")))


def response_status(responses: DataFrame) -> DataFrame:
    """``bcb_series_status`` from validated responses or ``observation_responses``."""
    # Copies of a response collapse on the narrow key columns; bodies are
    # validated where they lie and never shuffled.
    validated = responses.select("series_id", "block_no", "response_id", "accepted", "n_elements").dropDuplicates(["response_id"])
    blocks = validated.groupBy("series_id", "block_no").agg(
        F.bool_or("accepted").alias("block_ok"),
        F.sum(F.when(F.col("accepted"), F.col("n_elements")).otherwise(0)).alias("n_el"),
    )
    per_series = blocks.groupBy("series_id").agg(
        F.bool_and("block_ok").alias("all_blocks_ok"),
        F.sum("n_el").alias("n_elements"),
    )
    reason = F.when(~F.col("all_blocks_ok"), F.lit(BLOCK_FAILED)).when(
        F.col("n_elements") <= 0, F.lit(NO_DATA)
    )
    return per_series.select(
        "series_id", reason.alias("error_reason"), reason.isNull().alias("ok")
    )


def clean_observations(payloads: DataFrame, distinct: bool = True) -> DataFrame:
    """Scan, parse and drop bad dates: the rows ``dedup_keep_last`` reads.

    With ``distinct=False`` copies of a response give repeated rows, which
    ``dedup_keep_last`` collapses, so the bodies need no shuffle.
    """
    return drop_invalid_dates(parse_observations(series_payload_scan(payloads, distinct)))


def clean_series(payloads: DataFrame) -> DataFrame:
    """Deduplicated, ordered rows of every BCB series that did not fail.

    Rows with an unparsed date fall into one (series, null) group of the
    last-arrival aggregation and are dropped after it; filtering them first
    would make Spark evaluate the JSON extraction twice (once in the pushed
    filter, once in the projection).
    """
    return _ordered(parse_observations(series_payload_scan(payloads, distinct=False)), bcb_series_status(payloads))


def clean_responses(responses: DataFrame) -> DataFrame:
    """``clean_series`` from stored ``observation_responses``, without parsing a body again."""
    return _ordered(parse_observations(responses.filter("pos is not null")), response_status(responses))


def _ordered(observations: DataFrame, status: DataFrame) -> DataFrame:
    rows = dedup_keep_last(observations).filter(F.col("obs_date").isNotNull())
    return sort_series(rows.join(status.filter("ok").select("series_id"), "series_id", "left_semi"))


# Check SQL (DuckDB dialect) over a ``payloads`` view: accepted BCB
# elements, parsed, last arrival per date, failed series removed, ordered.
CLEAN_SERIES_SQL = r"""
WITH d AS (SELECT DISTINCT ON (response_id) * FROM payloads WHERE source = 'BCB'),
t AS (SELECT *, regexp_replace(body, '^\s+|\s+$', '', 'g') AS tb FROM d),
v AS (SELECT *, http_status < 400 AND NOT regexp_full_match(coalesce(body, ''), '\s*')
                AND CASE WHEN json_valid(tb) THEN json_type(tb) = 'ARRAY' ELSE false END AS ok FROM t),
blocks AS (SELECT series_id, block_no, bool_or(ok) AS block_ok,
                  sum(CASE WHEN ok THEN json_array_length(tb) ELSE 0 END) AS n
           FROM v GROUP BY series_id, block_no),
good AS (SELECT series_id FROM blocks GROUP BY series_id HAVING bool_and(block_ok) AND sum(n) > 0),
lists AS (SELECT response_id, series_id, json_extract(tb, '$[*]') AS l FROM v WHERE ok),
el AS (SELECT response_id, series_id, unnest(l) AS e, generate_subscripts(l, 1) - 1 AS pos FROM lists),
parsed AS (
  SELECT series_id, response_id, pos,
         CASE WHEN regexp_full_match(json_extract_string(e, '$.data'), '\d{1,2}/\d{1,2}/\d{4}')
              THEN CAST(try_strptime(json_extract_string(e, '$.data'), '%d/%m/%Y') AS DATE) END AS obs_date,
         replace(regexp_replace(json_extract_string(e, '$.valor'), '^\s+|\s+$', '', 'g'), ',', '.') AS vt
  FROM el),
typed AS (SELECT *, CASE WHEN regexp_full_match(vt, '-?\d+(\.\d+)?') THEN CAST(vt AS DOUBLE) END AS value
          FROM parsed WHERE obs_date IS NOT NULL),
last AS (SELECT * FROM typed
         QUALIFY row_number() OVER (PARTITION BY series_id, obs_date ORDER BY response_id DESC, pos DESC) = 1)
SELECT series_id, obs_date, value,
       CAST(row_number() OVER (PARTITION BY series_id ORDER BY obs_date) - 1 AS BIGINT) AS position
FROM last WHERE series_id IN (SELECT series_id FROM good)
"""

# Shared pieces of the check SQL: accepted BCB elements and their parsing.
_BCB_ELEMENTS_CTES = r"""
d AS (SELECT DISTINCT ON (response_id) * FROM payloads WHERE source = 'BCB'),
t AS (SELECT *, regexp_replace(body, '^\s+|\s+$', '', 'g') AS tb FROM d),
v AS (SELECT *, http_status < 400 AND NOT regexp_full_match(coalesce(body, ''), '\s*')
                AND CASE WHEN json_valid(tb) THEN json_type(tb) = 'ARRAY' ELSE false END AS ok FROM t),
lists AS (SELECT response_id, series_id, block_no, json_extract(tb, '$[*]') AS l FROM v WHERE ok),
el AS (SELECT response_id, series_id, block_no, unnest(l) AS e, generate_subscripts(l, 1) - 1 AS pos FROM lists),
scan AS (SELECT response_id, series_id, block_no, CAST(pos AS INTEGER) AS pos,
                json_extract_string(e, '$.data') AS data, json_extract_string(e, '$.valor') AS valor FROM el),
parsed AS (
  SELECT *, CASE WHEN regexp_full_match(data, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(data, '%d/%m/%Y') AS DATE) END AS obs_date,
         replace(regexp_replace(valor, '^\s+|\s+$', '', 'g'), ',', '.') AS vt
  FROM scan),
typed AS (SELECT *, CASE WHEN regexp_full_match(vt, '-?\d+(\.\d+)?') THEN CAST(vt AS DOUBLE) END AS value FROM parsed),
last AS (SELECT * FROM typed WHERE obs_date IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY series_id, obs_date ORDER BY response_id DESC, pos DESC) = 1)
"""

SERIES_PAYLOAD_SCAN_SQL = f"WITH {_BCB_ELEMENTS_CTES} SELECT * FROM scan"
UNION_BLOCKS_SQL = f"""WITH {_BCB_ELEMENTS_CTES}
SELECT series_id, response_id, pos, row_number() OVER (PARTITION BY series_id ORDER BY response_id, pos) AS arrival, data, valor
FROM scan"""
PARSE_DAY_FIRST_SQL = f"WITH {_BCB_ELEMENTS_CTES} SELECT response_id, pos, data, obs_date FROM typed"
PARSE_DECIMAL_COMMA_SQL = f"WITH {_BCB_ELEMENTS_CTES} SELECT response_id, pos, valor, value FROM typed"
DROP_INVALID_DATES_SQL = f"""WITH {_BCB_ELEMENTS_CTES}
SELECT response_id, series_id, pos, obs_date, value FROM typed WHERE obs_date IS NOT NULL"""
DEDUP_KEEP_LAST_SQL = f"WITH {_BCB_ELEMENTS_CTES} SELECT series_id, obs_date, value, response_id, pos FROM last"
SORT_SERIES_SQL = f"""WITH {_BCB_ELEMENTS_CTES}
SELECT series_id, obs_date, value, CAST(row_number() OVER (PARTITION BY series_id ORDER BY obs_date) - 1 AS BIGINT) AS position
FROM last"""
