"""Monthly alignment, changes, gaps and vintage comparison of clean series.

Windows here are partitioned by series and ordered by month or date; after
cleaning a series has at most one row per day or month, so each window is
bounded by the calendar rather than by data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from macrolens.functions.parsing import parse_decimal_comma
from macrolens.functions.text import fold_label
from macrolens.functions.time import month_index
from macrolens.operators.cleaning import CLEAN_SERIES_SQL

HORIZONS = [1, 3, 6, 12]
DEFAULT_MAX_FILL = 3
MONTHLY = "mensal"


def resample_monthly(clean: DataFrame) -> DataFrame:
    """One value per series and month: the latest non-null observation of the month."""
    dated_value = F.when(F.col("value").isNotNull(), F.col("obs_date"))
    return clean.groupBy("series_id", F.trunc("obs_date", "month").alias("month")).agg(
        F.max_by("value", dated_value).alias("value"), F.count("*").alias("n_obs")
    )


def month_calendar(df: DataFrame, first, last, name: str = "month") -> DataFrame:
    """Explode one row per month between two date columns (inclusive)."""
    return df.withColumn(
        name,
        F.explode(
            F.when(first <= last, F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))).otherwise(
                F.array().cast("array<date>")
            )
        ),
    )


def monthly_panel(monthly: DataFrame, max_fill: int = DEFAULT_MAX_FILL) -> DataFrame:
    """Every series on one calendar, short gaps filled with the last known value.

    The calendar runs from the earliest to the latest month of the input; the
    bounds are scalar subqueries, so no table is joined to every series.
    """
    lo = monthly.select(F.min("month")).scalar()
    hi = monthly.select(F.max("month")).scalar()
    series = monthly.select("series_id").distinct()
    grid = month_calendar(series, lo, hi)
    joined = grid.join(monthly.select("series_id", "month", "value"), ["series_id", "month"], "left")
    w = Window.partitionBy("series_id").orderBy(month_index("month")).rangeBetween(-max_fill, 0)
    carried = F.last("value", ignorenulls=True).over(w)
    return joined.select(
        "month",
        "series_id",
        F.coalesce(F.col("value"), carried).alias("value"),
        (F.col("value").isNull() & carried.isNotNull()).alias("filled"),
    )


def monthly_series_rows(clean: DataFrame, catalog: DataFrame) -> DataFrame:
    """Clean rows of the series whose folded, trimmed frequency is monthly."""
    monthly = catalog.filter(fold_label("native_frequency") == MONTHLY).select("series_id")
    return clean.join(monthly, "series_id", "left_semi")


def _pct_change(value, base):
    return F.lit(100.0) * (F.try_divide(value, F.when(base != 0, base)) - 1)


def horizon_change(rows: DataFrame, horizons=tuple(HORIZONS)) -> DataFrame:
    """Percentage change over k calendar months, null across gaps.

    Each row is joined to the row exactly k months earlier by an equi-join
    on (series_id, date), so a missing month gives null, never a neighbour.
    """
    ks = F.array(*[F.lit(k) for k in horizons])
    current = rows.select("series_id", "obs_date", "value", F.explode(ks).alias("k")).withColumn(
        "base_date", F.add_months("obs_date", -F.col("k"))
    )
    base = rows.select("series_id", F.col("obs_date").alias("base_date"), F.col("value").alias("base"))
    joined = current.join(base, ["series_id", "base_date"], "left")
    return joined.select(
        "series_id", "obs_date", F.col("k").cast("int").alias("k"),
        _pct_change(F.col("value"), F.col("base")).alias("change"),
    )


def year_to_date_change(rows: DataFrame) -> DataFrame:
    """Percentage change since 1 December of the previous year."""
    base_date = F.make_date(F.year("obs_date") - 1, F.lit(12), F.lit(1))
    current = rows.select("series_id", "obs_date", "value", base_date.alias("base_date"))
    base = rows.select("series_id", F.col("obs_date").alias("base_date"), F.col("value").alias("base"))
    return current.join(base, ["series_id", "base_date"], "left").select(
        "series_id", "obs_date", _pct_change(F.col("value"), F.col("base")).alias("ytd_change")
    )


def series_gap_report(monthly: DataFrame) -> DataFrame:
    """Months without a usable value between each series' first and last month."""
    bounds = monthly.groupBy("series_id").agg(
        F.min("month").alias("first_month"), F.max("month").alias("last_month")
    )
    grid = month_calendar(bounds, F.col("first_month"), F.col("last_month"))
    usable = monthly.filter(F.col("value").isNotNull()).select("series_id", "month", F.lit(True).alias("_ok"))
    joined = grid.join(usable, ["series_id", "month"], "left")
    missing = F.col("_ok").isNull()
    return joined.groupBy("series_id", "first_month", "last_month").agg(
        F.count("*").alias("n_months"),
        F.count(F.when(missing, 1)).alias("n_missing"),
        F.min(F.when(missing, F.col("month"))).alias("first_missing"),
    )


def previous_vintage(old_cells: DataFrame) -> DataFrame:
    """Series written by an earlier run, from ``/landing/bcb/NAME.csv`` cells."""
    by_row = old_cells.filter(F.col("path").rlike(r"(?i)^/landing/bcb/[^/]+\.csv$")).groupBy(
        "path", "row_no"
    ).agg(
        F.max(F.when(F.col("column_name") == "data", F.col("cell"))).alias("data"),
        F.max(F.when(F.col("column_name") == "valor", F.col("cell"))).alias("valor"),
    )
    dated = by_row.select(
        F.regexp_extract("path", r"(?i)^/landing/bcb/([^/]+)\.csv$", 1).alias("series_id"),
        "row_no",
        F.when(F.col("data").rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date("data", "yyyy-MM-dd")).alias("obs_date"),
        parse_decimal_comma("valor").alias("value"),
    ).filter(F.col("obs_date").isNotNull())
    return dated.groupBy("series_id", "obs_date").agg(F.max_by("value", "row_no").alias("old_value"))


def reconcile_vintages(old: DataFrame, new: DataFrame) -> DataFrame:
    """Label each date of the old and new copies same, revised, added or removed."""
    fresh = new.join(old.select("series_id").distinct(), "series_id", "left_semi").select(
        "series_id", "obs_date", F.col("value").alias("new_value"), F.lit(True).alias("_in_new")
    )
    stored = old.withColumn("_in_old", F.lit(True))
    both = stored.join(fresh, ["series_id", "obs_date"], "full_outer")
    status = (
        F.when(F.col("_in_old").isNull(), F.lit("added"))
        .when(F.col("_in_new").isNull(), F.lit("removed"))
        .when(F.col("old_value").eqNullSafe(F.col("new_value")), F.lit("same"))
        .otherwise(F.lit("revised"))
    )
    return both.select("series_id", "obs_date", "old_value", "new_value", status.alias("status"))


# Check SQL (DuckDB dialect) over ``payloads`` and ``series_catalog`` views.

_MONTHLY_ROWS_SQL = f"""
SELECT * FROM ({CLEAN_SERIES_SQL})
WHERE series_id IN (
  SELECT series_id FROM series_catalog
  WHERE lower(strip_accents(regexp_replace(native_frequency, '^\\s+|\\s+$', '', 'g'))) = 'mensal')
"""

HORIZON_CHANGE_SQL = f"""
WITH r AS ({_MONTHLY_ROWS_SQL}),
rk AS (SELECT *, unnest([1, 3, 6, 12]) AS k FROM r)
SELECT rk.series_id, rk.obs_date, CAST(rk.k AS INTEGER) AS k,
       CASE WHEN b.value <> 0 THEN 100.0 * (rk.value / b.value - 1) END AS change
FROM rk LEFT JOIN r AS b ON b.series_id = rk.series_id AND b.obs_date = CAST(rk.obs_date - to_months(rk.k) AS DATE)
"""

YEAR_TO_DATE_SQL = f"""
WITH r AS ({_MONTHLY_ROWS_SQL})
SELECT r.series_id, r.obs_date, CASE WHEN b.value <> 0 THEN 100.0 * (r.value / b.value - 1) END AS ytd_change
FROM r LEFT JOIN r AS b ON b.series_id = r.series_id AND b.obs_date = make_date(year(r.obs_date) - 1, 12, 1)
"""

RESAMPLE_MONTHLY_SQL = f"""
SELECT series_id, CAST(date_trunc('month', obs_date) AS DATE) AS month,
       arg_max(value, obs_date) AS value, count(*) AS n_obs
FROM ({CLEAN_SERIES_SQL}) GROUP BY 1, 2
"""

SERIES_GAP_SQL = f"""
WITH m AS ({RESAMPLE_MONTHLY_SQL}),
b AS (SELECT series_id, min(month) AS first_month, max(month) AS last_month FROM m GROUP BY series_id),
cal AS (SELECT series_id, first_month, last_month,
               CAST(unnest(generate_series(first_month, last_month, INTERVAL 1 MONTH)) AS DATE) AS month FROM b),
j AS (SELECT cal.*, m.value IS NULL AS missing FROM cal LEFT JOIN m ON cal.series_id = m.series_id AND cal.month = m.month)
SELECT series_id, first_month, last_month, count(*) AS n_months, count(*) FILTER (WHERE missing) AS n_missing,
       min(month) FILTER (WHERE missing) AS first_missing
FROM j GROUP BY 1, 2, 3
"""

MONTHLY_PANEL_SQL = f"""
WITH m AS ({RESAMPLE_MONTHLY_SQL}),
cal AS (SELECT s.series_id, CAST(unnest(generate_series((SELECT min(month) FROM m), (SELECT max(month) FROM m), INTERVAL 1 MONTH)) AS DATE) AS month
        FROM (SELECT DISTINCT series_id FROM m) s),
j AS (SELECT cal.series_id, cal.month, m.value FROM cal LEFT JOIN m ON cal.series_id = m.series_id AND cal.month = m.month),
f AS (SELECT *, last_value(value IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY month
                 RANGE BETWEEN INTERVAL 3 MONTH PRECEDING AND CURRENT ROW) AS carried FROM j)
SELECT month, series_id, coalesce(value, carried) AS value, value IS NULL AND carried IS NOT NULL AS filled FROM f
"""

# The earlier exports are plain ``data,valor`` files without quoting, so the
# check SQL splits lines and fields directly.
RECONCILE_VINTAGES_SQL = f"""
WITH f AS (SELECT regexp_extract(path, '(?i)^/landing/bcb/([^/]+)\\.csv$', 1) AS series_id, decode(content) AS txt
           FROM landed_files WHERE regexp_matches(path, '(?i)^/landing/bcb/[^/]+\\.csv$')),
l AS (SELECT series_id, unnest(string_split(replace(txt, chr(13), ''), chr(10))) AS line,
             generate_subscripts(string_split(replace(txt, chr(13), ''), chr(10)), 1) AS n FROM f),
h AS (SELECT series_id, string_split(line, ',') AS hdr FROM l WHERE n = 1),
r AS (SELECT l.series_id, l.n, string_split(l.line, ',') AS fld, h.hdr FROM l JOIN h USING (series_id)
      WHERE l.n > 1 AND trim(l.line) <> ''),
x AS (SELECT series_id, n, fld[list_position(hdr, 'data')] AS data, fld[list_position(hdr, 'valor')] AS valor FROM r),
o AS (SELECT series_id,
             CASE WHEN regexp_full_match(data, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN CAST(try_strptime(data, '%Y-%m-%d') AS DATE) END AS obs_date,
             CASE WHEN regexp_full_match(replace(regexp_replace(valor, '^\\s+|\\s+$', '', 'g'), ',', '.'), '-?\\d+(\\.\\d+)?')
                  THEN CAST(replace(regexp_replace(valor, '^\\s+|\\s+$', '', 'g'), ',', '.') AS DOUBLE) END AS old_value, n
      FROM x),
old AS (SELECT series_id, obs_date, old_value FROM o WHERE obs_date IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY series_id, obs_date ORDER BY n DESC) = 1),
new AS (SELECT series_id, obs_date, value AS new_value FROM ({CLEAN_SERIES_SQL})
        WHERE series_id IN (SELECT DISTINCT series_id FROM old))
SELECT coalesce(old.series_id, new.series_id) AS series_id, coalesce(old.obs_date, new.obs_date) AS obs_date,
       old.old_value, new.new_value,
       CASE WHEN old.series_id IS NULL THEN 'added' WHEN new.series_id IS NULL THEN 'removed'
            WHEN old.old_value IS NOT DISTINCT FROM new.new_value THEN 'same' ELSE 'revised' END AS status
FROM old FULL OUTER JOIN new ON old.series_id = new.series_id AND old.obs_date = new.obs_date
"""
