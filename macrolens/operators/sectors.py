"""Sector series built from ticker prices and the ticker dimension."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from macrolens.functions.parsing import strip_space
from macrolens.functions.text import fold_label
from macrolens.functions.time import month_index

UNCLASSIFIED = "unclassified"
# Last month of the sector calendar in a full run.
DEFAULT_LAST_MONTH = dt.date(2025, 12, 1)
# Months in the rolling volatility window and the fewest it needs.
ROLLING_MONTHS = 12
ROLLING_MIN_OBS = 6
# Fewest shared months for a correlation.
CORRELATION_MIN_MONTHS = 3


def ticker_sectors(tickers: DataFrame) -> DataFrame:
    """One row per ticker with its folded sector (null when unknown).

    The ticker dimension is a fixed-size table (hundreds of rows), so joins
    against it are planned as broadcast joins by Spark's size estimate.
    """
    return tickers.select(
        strip_space("ticker").alias("ticker"), fold_label("sector").alias("sector")
    ).dropDuplicates(["ticker"])


def classify(rows: DataFrame, tickers: DataFrame, unknown: str | None = UNCLASSIFIED) -> DataFrame:
    """Attach each row's sector; unknown tickers get ``unknown`` (or are dropped)."""
    dim = ticker_sectors(tickers)
    if unknown is None:
        return rows.join(dim.filter(F.col("sector").isNotNull()), "ticker")
    joined = rows.join(dim, "ticker", "left")
    return joined.withColumn("sector", F.coalesce(F.col("sector"), F.lit(unknown)))


def ticker_returns(monthly_prices: DataFrame) -> DataFrame:
    """Monthly return per ticker, only across two consecutive months.

    The window holds one row per ticker and month, bounded by the calendar.
    """
    w = Window.partitionBy("ticker").orderBy("month")
    prev_month = F.lag("month").over(w)
    prev_close = F.lag("close").over(w)
    ret = F.when(
        prev_month == F.add_months(F.col("month"), -1),
        F.try_divide(F.col("close"), prev_close) - 1,
    )
    return monthly_prices.select("ticker", "month", "close", ret.alias("ret"))


def sector_index(monthly_prices: DataFrame, tickers: DataFrame, last_month: dt.date = DEFAULT_LAST_MONTH) -> DataFrame:
    """Equal-weight monthly sector return and level chained from 100.

    A sector's months run from its first month with a priced member to
    ``last_month``. A month where no member has a return keeps the level and
    reports zero members.
    """
    classified = classify(ticker_returns(monthly_prices), tickers, unknown=None)
    per_month = classified.groupBy("sector", "month").agg(
        F.avg("ret").alias("avg_ret"), F.count("ret").alias("n_members")
    )
    last = F.lit(last_month).cast("date")
    calendar = per_month.groupBy("sector").agg(F.min("month").alias("first_month")).select(
        "sector",
        F.explode(
            F.when(
                F.col("first_month") <= last,
                F.sequence("first_month", last, F.expr("INTERVAL 1 MONTH")),
            ).otherwise(F.array().cast("array<date>"))
        ).alias("month"),
    )
    filled = calendar.join(per_month, ["sector", "month"], "left").select(
        "sector",
        "month",
        F.coalesce("n_members", F.lit(0)).cast("long").alias("n_members"),
        F.when(F.col("n_members") > 0, F.col("avg_ret")).otherwise(F.lit(0.0)).alias("sector_return"),
    )
    w = Window.partitionBy("sector").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return filled.withColumn("level", F.lit(100.0) * F.product(1 + F.col("sector_return")).over(w))


def sector_turnover_monthly(vwap: DataFrame, tickers: DataFrame) -> DataFrame:
    """Traded value and active tickers per sector and month, unknown tickers included."""
    classified = classify(vwap, tickers)
    return classified.groupBy("sector", F.trunc("trade_date", "month").alias("month")).agg(
        F.sum("traded_value").alias("turnover"), F.countDistinct("ticker").alias("n_tickers")
    )


def approx_distinct_tickers(clean: DataFrame, tickers: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact trade count and HyperLogLog++ distinct-ticker estimate per sector and month."""
    from macrolens.functions.time import utc_month

    classified = classify(clean, tickers)
    return classified.groupBy("sector", utc_month("trade_ts").alias("month")).agg(
        F.count("*").alias("n_trades"),
        F.approx_count_distinct("ticker", rsd).cast("double").alias("n_tickers_est"),
    )


def rolling_sector_volatility(index: DataFrame, months: int = ROLLING_MONTHS, min_obs: int = ROLLING_MIN_OBS) -> DataFrame:
    """Sample volatility of sector returns over a trailing calendar window."""
    w = Window.partitionBy("sector").orderBy(month_index("month")).rangeBetween(-(months - 1), 0)
    member = F.col("n_members") > 0
    n_obs = F.count(F.when(member, 1)).over(w)
    vol = F.stddev_samp(F.when(member, F.col("sector_return"))).over(w)
    return index.select(
        "sector",
        "month",
        n_obs.cast("int").alias("n_obs"),
        F.when(n_obs >= min_obs, vol).alias("volatility"),
    )


def sector_names(tickers: DataFrame) -> list[str]:
    """Folded sector names of the ticker dimension (small metadata)."""
    return sorted(r[0] for r in ticker_sectors(tickers).select("sector").distinct().collect() if r[0] is not None)


def sector_return_correlation(index: DataFrame, sectors: list[str], min_months: int = CORRELATION_MIN_MONTHS) -> DataFrame:
    """Pearson correlation of monthly returns for every pair of active sectors.

    Returns are pivoted to one row per month with one column per sector (the
    sector names come from the ticker dimension), and every pair's
    statistics are computed in one aggregation over months, without joining
    sectors to each other. Pairs involving a sector without any active month
    are dropped.
    """
    active = index.filter(F.col("n_members") > 0)
    spark = index.sparkSession
    schema = "sector_a string, sector_b string, n_months bigint, correlation double"
    if len(sectors) < 2:
        return spark.createDataFrame([], schema)
    wide = active.groupBy("month").pivot("sector", sectors).agg(F.first("sector_return"))
    stats = []
    pairs = [(a, b) for i, a in enumerate(sectors) for b in sectors[i + 1:]]
    for i, (a, b) in enumerate(pairs):
        ca, cb = F.col(f"`{a}`"), F.col(f"`{b}`")
        both = ca.isNotNull() & cb.isNotNull()
        xa, xb = F.when(both, ca), F.when(both, cb)
        n = F.count(F.when(both, 1))
        corr = F.try_divide(F.covar_samp(xa, xb), F.stddev_samp(xa) * F.stddev_samp(xb))
        stats.append(
            F.struct(
                F.lit(a).alias("sector_a"),
                F.lit(b).alias("sector_b"),
                n.alias("n_months"),
                F.when(n >= min_months, corr).alias("correlation"),
                (F.count(ca) > 0).alias("_a"),
                (F.count(cb) > 0).alias("_b"),
            ).alias(f"p{i}")
        )
    agg = wide.agg(*stats)
    exploded = agg.select(F.explode(F.array(*[F.col(f"p{i}") for i in range(len(pairs))])).alias("p"))
    return exploded.filter(F.col("p._a") & F.col("p._b")).select(
        "p.sector_a", "p.sector_b", "p.n_months", F.when(F.isnan("p.correlation"), None).otherwise(F.col("p.correlation")).alias("correlation")
    )


# Check SQL (DuckDB dialect) over ``trades`` and ``tickers`` views.
# DuckDB's strip_accents stands in for the Unicode fold; it agrees on the
# Portuguese sector labels of the dimension.
SECTOR_INDEX_SQL = r"""
WITH d AS (SELECT DISTINCT ON (trade_id) * FROM trades),
cancelled AS (SELECT DISTINCT ref_trade_id AS trade_id FROM trades WHERE trade_type = 'cancel' AND ref_trade_id IS NOT NULL),
c AS (SELECT trade_id, regexp_replace(ticker, '^\s+|\s+$', '', 'g') AS ticker, trade_ts, price
      FROM d WHERE trade_type IN ('regular', 'odd_lot') AND trade_id NOT IN (SELECT trade_id FROM cancelled)),
p AS (SELECT ticker, CAST(date_trunc('month', timezone('UTC', trade_ts)) AS DATE) AS month,
             arg_max(price, (trade_ts, trade_id)) AS close
      FROM c WHERE price IS NOT NULL GROUP BY 1, 2),
r AS (SELECT ticker, month, close,
             lag(month) OVER w AS pm, lag(close) OVER w AS pc
      FROM p WINDOW w AS (PARTITION BY ticker ORDER BY month)),
ret AS (SELECT ticker, month,
               CASE WHEN pm = CAST(month - INTERVAL 1 MONTH AS DATE) AND pc <> 0 THEN close / pc - 1 END AS ret FROM r),
dim AS (SELECT DISTINCT ON (t) t, s FROM (
          SELECT regexp_replace(ticker, '^\s+|\s+$', '', 'g') AS t,
                 lower(strip_accents(regexp_replace(sector, '^\s+|\s+$', '', 'g'))) AS s FROM tickers)),
sm AS (SELECT dim.s AS sector, ret.month, avg(ret.ret) AS avg_ret, count(ret.ret) AS n
       FROM ret JOIN dim ON ret.ticker = dim.t WHERE dim.s IS NOT NULL GROUP BY 1, 2),
cal AS (SELECT sector, CAST(unnest(generate_series(min(month), DATE '2025-12-01', INTERVAL 1 MONTH)) AS DATE) AS month
        FROM sm GROUP BY sector),
f AS (SELECT cal.sector, cal.month, CAST(coalesce(sm.n, 0) AS BIGINT) AS n_members,
             CASE WHEN sm.n > 0 THEN sm.avg_ret ELSE 0.0 END AS sector_return
      FROM cal LEFT JOIN sm ON cal.sector = sm.sector AND cal.month = sm.month)
SELECT sector, month, n_members, sector_return,
       100.0 * product(1 + sector_return) OVER (PARTITION BY sector ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS level
FROM f
"""

SECTOR_TURNOVER_SQL = r"""
WITH d AS (SELECT DISTINCT ON (trade_id) * FROM trades),
cancelled AS (SELECT DISTINCT ref_trade_id AS trade_id FROM trades WHERE trade_type = 'cancel' AND ref_trade_id IS NOT NULL),
c AS (SELECT trade_id, regexp_replace(ticker, '^\s+|\s+$', '', 'g') AS ticker, trade_ts, price, quantity
      FROM d WHERE trade_type IN ('regular', 'odd_lot') AND trade_id NOT IN (SELECT trade_id FROM cancelled)),
v AS (SELECT ticker, CAST(timezone('UTC', trade_ts) AS DATE) AS trade_date, sum(price * quantity) AS traded_value
      FROM c WHERE price IS NOT NULL AND quantity > 0 GROUP BY 1, 2),
dim AS (SELECT DISTINCT ON (t) t, s FROM (
          SELECT regexp_replace(ticker, '^\s+|\s+$', '', 'g') AS t,
                 lower(strip_accents(regexp_replace(sector, '^\s+|\s+$', '', 'g'))) AS s FROM tickers))
SELECT coalesce(dim.s, 'unclassified') AS sector, CAST(date_trunc('month', v.trade_date) AS DATE) AS month,
       sum(v.traded_value) AS turnover, count(DISTINCT v.ticker) AS n_tickers
FROM v LEFT JOIN dim ON v.ticker = dim.t GROUP BY 1, 2
"""

ROLLING_VOLATILITY_SQL = f"""
WITH si AS ({SECTOR_INDEX_SQL})
SELECT sector, month,
       CAST(count(CASE WHEN n_members > 0 THEN 1 END) OVER w AS INTEGER) AS n_obs,
       CASE WHEN count(CASE WHEN n_members > 0 THEN 1 END) OVER w >= 6
            THEN stddev_samp(CASE WHEN n_members > 0 THEN sector_return END) OVER w END AS volatility
FROM si WINDOW w AS (PARTITION BY sector ORDER BY month RANGE BETWEEN INTERVAL 11 MONTH PRECEDING AND CURRENT ROW)
"""

SECTOR_CORRELATION_SQL = f"""
WITH si AS ({SECTOR_INDEX_SQL}),
a AS (SELECT sector, month, sector_return AS r FROM si WHERE n_members > 0),
p AS (SELECT x.sector AS sector_a, y.sector AS sector_b, x.r AS ra, y.r AS rb
      FROM a x JOIN a y ON x.month = y.month AND x.sector < y.sector),
s AS (SELECT DISTINCT sector FROM a),
pairs AS (SELECT x.sector AS sector_a, y.sector AS sector_b FROM s x JOIN s y ON x.sector < y.sector)
SELECT pairs.sector_a, pairs.sector_b, count(p.ra) AS n_months,
       CASE WHEN count(p.ra) >= 3 AND stddev_samp(p.ra) * stddev_samp(p.rb) <> 0
            THEN covar_samp(p.ra, p.rb) / (stddev_samp(p.ra) * stddev_samp(p.rb)) END AS correlation
FROM pairs LEFT JOIN p ON p.sector_a = pairs.sector_a AND p.sector_b = pairs.sector_b
GROUP BY 1, 2
"""
