"""Release vintages: first prints, revisions, publication lags and the
point-in-time (as-of) view that keeps analysis free of look-ahead."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from macrolens.functions.text import fold_label

ASOF_START = dt.date(2003, 1, 1)
ASOF_END = dt.date(2026, 7, 1)
QUARTERLY = "trimestral"


def distinct_releases(releases: DataFrame) -> DataFrame:
    """Rows repeated with one ``release_id`` are copies: keep one of each."""
    return releases.select("release_id", "series_id", "ref_period", "release_date", "value").distinct()


def _release(*cols):
    return F.struct(*[F.col(c) for c in cols])


def first_release_series(releases: DataFrame) -> DataFrame:
    """The first print of each period: smallest release date, then release id."""
    order = F.struct(F.col("release_date"), F.col("release_id"))
    first = F.min_by(_release("release_date", "value"), order)
    return releases.groupBy("series_id", "ref_period").agg(first.alias("_f")).select(
        "series_id", "ref_period", F.col("_f.release_date").alias("release_date"), F.col("_f.value").alias("value")
    )


def revision_summary(releases: DataFrame) -> DataFrame:
    """Move of each period's value between its first and latest publication.

    Distinct release ids are counted exactly; copies collapse in the
    aggregation because they carry the same id.
    """
    order = F.struct(F.col("release_date"), F.col("release_id"))
    agg = releases.groupBy("series_id", "ref_period").agg(
        F.countDistinct("release_id").alias("n_releases"),
        F.min_by("value", order).alias("first_value"),
        F.max_by("value", order).alias("latest_value"),
    )
    revision = F.col("latest_value") - F.col("first_value")
    return agg.select(
        "series_id", "ref_period", "n_releases", "first_value", "latest_value",
        revision.alias("revision"),
        (F.lit(100.0) * F.try_divide(revision, F.when(F.col("first_value") != 0, F.col("first_value")))).alias("revision_pct"),
    )


def first_release_lags(first: DataFrame, catalog: DataFrame) -> DataFrame:
    """First releases with ``lag_days``, the days from the end of the period to its publication."""
    freq = catalog.select("series_id", fold_label("native_frequency").alias("_freq"))
    months = F.when(F.col("_freq") == QUARTERLY, 3).otherwise(1)
    period_end = F.date_sub(F.add_months("ref_period", months), 1)
    return first.join(freq, "series_id", "left").select(
        "series_id", "ref_period", "release_date", F.datediff("release_date", period_end).alias("lag_days")
    )


def release_calendar_check(first: DataFrame, catalog: DataFrame) -> DataFrame:
    """Periods whose first release came later than the series' usual (90th percentile) lag."""
    usual = release_lag_stats(first, catalog).select("series_id", F.col("p90_lag").alias("usual_lag"))
    return first_release_lags(first, catalog).join(usual, "series_id").filter("lag_days > usual_lag").select(
        "series_id", "ref_period", "release_date", "lag_days", "usual_lag", (F.col("lag_days") - F.col("usual_lag")).alias("days_late")
    )


def release_lag_stats(first: DataFrame, catalog: DataFrame) -> DataFrame:
    """Days from period end to first publication, per series.

    ``p90_lag`` is the smallest lag at or below which at least 90% of the
    periods fall (the discrete 90th percentile).
    """
    return first_release_lags(first, catalog).groupBy("series_id").agg(
        F.count("*").alias("n_periods"),
        F.min("lag_days").cast("int").alias("min_lag"),
        F.max("lag_days").cast("int").alias("max_lag"),
        F.avg("lag_days").alias("mean_lag"),
        F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY lag_days)").cast("int").alias("p90_lag"),
    )


def point_in_time_values(releases: DataFrame, start: dt.date = ASOF_START, end: dt.date = ASOF_END, complete: bool = False) -> DataFrame:
    """Value known at each monthly as-of date: newest period, newest revision.

    A release dated r is known from the first as-of date on or after r. Each
    (series, as-of month) keeps the greatest ``(ref_period, release_date,
    release_id)`` struct, and a running maximum over the series' as-of
    months carries it forward. Later releases can only raise the maximum
    from their own as-of date on, so earlier rows never change. With
    ``complete`` every series gets every as-of month (null before its first
    release); otherwise only months with a known value.
    """
    s, e = F.lit(start).cast("date"), F.lit(end).cast("date")
    rd = F.col("release_date")
    first_known = F.when(F.dayofmonth(rd) == 1, rd).otherwise(F.add_months(F.trunc(rd, "month"), 1))
    known = releases.select(
        "series_id",
        F.greatest(first_known, s).alias("asof_date"),
        F.struct("ref_period", "release_date", "release_id", "value").alias("_r"),
    ).filter(F.col("asof_date") <= e)
    per_month = known.groupBy("series_id", "asof_date").agg(F.max("_r").alias("_r"))
    if complete:
        bounds = releases.select("series_id").distinct().withColumn("_first", s)
    else:
        bounds = per_month.groupBy("series_id").agg(F.min("asof_date").alias("_first"))
    grid = bounds.withColumn(
        "asof_date",
        F.explode(F.when(F.col("_first") <= e, F.sequence("_first", e, F.expr("INTERVAL 1 MONTH"))).otherwise(
            F.array().cast("array<date>"))),
    ).drop("_first")
    joined = grid.join(per_month, ["series_id", "asof_date"], "left")
    w = Window.partitionBy("series_id").orderBy("asof_date").rowsBetween(Window.unboundedPreceding, 0)
    current = F.max("_r").over(w)
    return joined.select("series_id", "asof_date", current.alias("_r")).select(
        "series_id",
        "asof_date",
        F.col("_r.ref_period").alias("ref_period"),
        F.col("_r.release_date").alias("release_date"),
        F.col("_r.value").alias("value"),
    )


def point_in_time_join(releases: DataFrame, start: dt.date = ASOF_START, end: dt.date = ASOF_END) -> DataFrame:
    """One row per series and as-of month with at least one release by then."""
    return point_in_time_values(releases, start, end)


def latest_known(releases: DataFrame) -> DataFrame:
    """Per series, the newest period in its newest revision, with no date limit."""
    best = releases.groupBy("series_id").agg(
        F.max(F.struct("ref_period", "release_date", "release_id", "value")).alias("_r")
    )
    return best.select(
        "series_id",
        F.col("_r.ref_period").alias("ref_period"),
        F.col("_r.release_date").alias("release_date"),
        F.col("_r.value").alias("value"),
    )


# Check SQL (DuckDB dialect) over a ``releases`` view.
FIRST_RELEASE_SQL = """
WITH d AS (SELECT DISTINCT ON (release_id) * FROM releases)
SELECT series_id, ref_period, arg_min(release_date, (release_date, release_id)) AS release_date,
       arg_min_null(value, (release_date, release_id)) AS value
FROM d GROUP BY 1, 2
"""

REVISION_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT ON (release_id) * FROM releases),
g AS (SELECT series_id, ref_period, count(DISTINCT release_id) AS n_releases,
             arg_min_null(value, (release_date, release_id)) AS first_value,
             arg_max_null(value, (release_date, release_id)) AS latest_value
      FROM d GROUP BY 1, 2)
SELECT *, latest_value - first_value AS revision,
       CASE WHEN first_value <> 0 THEN 100.0 * ((latest_value - first_value) / first_value) END AS revision_pct
FROM g
"""

# Brute force: every release joined to every later as-of date.
POINT_IN_TIME_SQL = """
WITH d AS (SELECT DISTINCT ON (release_id) * FROM releases),
a AS (SELECT CAST(unnest(generate_series(DATE '2003-01-01', DATE '2026-07-01', INTERVAL 1 MONTH)) AS DATE) AS asof_date),
j AS (SELECT d.*, a.asof_date FROM d JOIN a ON d.release_date <= a.asof_date)
SELECT series_id, asof_date, ref_period, release_date, value FROM j
QUALIFY row_number() OVER (PARTITION BY series_id, asof_date ORDER BY ref_period DESC, release_date DESC, release_id DESC) = 1
"""

RELEASE_LAG_SQL = """
WITH d AS (SELECT DISTINCT ON (release_id) * FROM releases),
f AS (SELECT series_id, ref_period, arg_min(release_date, (release_date, release_id)) AS release_date FROM d GROUP BY 1, 2),
c AS (SELECT series_id, lower(strip_accents(trim(native_frequency))) AS freq FROM series_catalog),
l AS (SELECT f.series_id,
             datediff('day', CAST(f.ref_period + CASE WHEN c.freq = 'trimestral' THEN INTERVAL 3 MONTH ELSE INTERVAL 1 MONTH END - INTERVAL 1 DAY AS DATE), f.release_date) AS lag_days
      FROM f LEFT JOIN c ON f.series_id = c.series_id)
SELECT series_id, count(*) AS n_periods, CAST(min(lag_days) AS INTEGER) AS min_lag, CAST(max(lag_days) AS INTEGER) AS max_lag,
       avg(lag_days) AS mean_lag, CAST(quantile_disc(lag_days, 0.9) AS INTEGER) AS p90_lag
FROM l GROUP BY series_id
"""

LATEST_KNOWN_SQL = """
WITH d AS (SELECT DISTINCT ON (release_id) * FROM releases)
SELECT series_id, ref_period, release_date, value FROM d
QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY ref_period DESC, release_date DESC, release_id DESC) = 1
"""
