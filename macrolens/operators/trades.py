"""Exchange trade records: effective trades, bars, prices and turnover.

Trade volume is the largest input and one ticker may hold a large share of
it, so every per-ticker result here is an aggregate keyed by (ticker, day)
or (ticker, month): Spark's partial aggregation collapses each hot ticker
map-side before the shuffle, and no window runs over trade rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from macrolens.functions.parsing import strip_space
from macrolens.functions.time import utc_date, utc_month

EFFECTIVE_TYPES = ["regular", "odd_lot"]
CANCEL_TYPE = "cancel"
TRADE_COLUMNS = ["trade_id", "ticker", "trade_ts", "price", "quantity", "trade_type", "received_at"]
# A record is late when it arrives more than this many hours after the trade.
DEFAULT_ALLOWED_DELAY_HOURS = 24.0
_MICROS_PER_HOUR = 3_600_000_000


def clean_trades(trades: DataFrame) -> DataFrame:
    """Effective trades: one row per delivered trade id, without repeats,
    cancel records or cancelled trades; tickers trimmed, case kept.

    Cancel records are keyed by the trade they cancel, so a single
    aggregation by trade id removes repeats and cancelled trades at once,
    wherever the cancel lies in the data.
    """
    kind = F.col("trade_type")
    is_cancel = kind == CANCEL_TYPE
    effective = kind.isin(EFFECTIVE_TYPES)
    keyed = trades.select(
        F.when(is_cancel, F.col("ref_trade_id")).when(effective, F.col("trade_id")).alias("_key"),
        F.coalesce(is_cancel, F.lit(False)).alias("_cancel"),
        F.when(effective, F.struct(*TRADE_COLUMNS)).alias("_trade"),
    ).filter(F.col("_key").isNotNull())
    resolved = keyed.groupBy("_key").agg(
        F.max("_cancel").alias("_cancelled"), F.max("_trade").alias("_trade")
    )
    kept = resolved.filter(~F.col("_cancelled") & F.col("_trade").isNotNull())
    return kept.select(
        *[
            (strip_space("_trade.ticker") if c == "ticker" else F.col(f"_trade.{c}")).alias(c)
            for c in TRADE_COLUMNS
        ]
    )


def _priced(clean: DataFrame) -> DataFrame:
    return clean.filter(F.col("price").isNotNull())


def ticker_daily_bars(clean: DataFrame) -> DataFrame:
    """Daily open, high, low, close, volume and count per ticker (UTC day)."""
    order = F.struct("trade_ts", "trade_id")
    return (
        _priced(clean)
        .withColumn("trade_date", utc_date("trade_ts"))
        .groupBy("ticker", "trade_date")
        .agg(
            F.min_by("price", order).alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.max_by("price", order).alias("close"),
            F.sum("quantity").cast("long").alias("volume"),
            F.count("*").alias("n_trades"),
        )
    )


def daily_vwap(clean: DataFrame) -> DataFrame:
    """Traded value, volume and volume-weighted price per ticker and UTC day."""
    rows = _priced(clean).filter(F.col("quantity") > 0)
    agg = rows.groupBy("ticker", utc_date("trade_ts").alias("trade_date")).agg(
        F.sum(F.col("price") * F.col("quantity")).alias("traded_value"),
        F.sum("quantity").cast("long").alias("volume"),
    )
    return agg.withColumn("vwap", F.col("traded_value") / F.col("volume"))


def ticker_monthly_prices(clean: DataFrame) -> DataFrame:
    """Month-end close (last trade by time, then id), count and volume per ticker."""
    return (
        _priced(clean)
        .groupBy("ticker", utc_month("trade_ts").alias("month"))
        .agg(
            F.max_by("price", F.struct("trade_ts", "trade_id")).alias("close"),
            F.count("*").alias("n_trades"),
            F.sum("quantity").cast("long").alias("volume"),
        )
    )


def late_trade_report(trades: DataFrame, allowed_hours: float = DEFAULT_ALLOWED_DELAY_HOURS) -> DataFrame:
    """Records, late records and the longest delay per UTC trade month.

    Counts every distinct trade id of every type; a record is late when it
    arrived more than ``allowed_hours`` after its trade time.
    """
    distinct = trades.select("trade_id", "trade_ts", "received_at").dropDuplicates(["trade_id"])
    delay = F.unix_micros("received_at") - F.unix_micros("trade_ts")
    return distinct.groupBy(utc_month("trade_ts").alias("month")).agg(
        F.count("*").alias("n_records"),
        F.count(F.when(delay > allowed_hours * _MICROS_PER_HOUR, 1)).alias("n_late"),
        (F.max(delay) / _MICROS_PER_HOUR).alias("max_delay_hours"),
    )


def monthly_turnover(vwap: DataFrame) -> DataFrame:
    return vwap.groupBy("ticker", F.trunc("trade_date", "month").alias("month")).agg(
        F.sum("traded_value").alias("turnover")
    )


def top_tickers_by_turnover(vwap: DataFrame, k: int = 10) -> DataFrame:
    """The k tickers with the largest traded value in each month (ties kept).

    The ranking window is partitioned by month and holds one row per active
    ticker, so its size is bounded by the ticker universe.
    """
    monthly = monthly_turnover(vwap)
    w = Window.partitionBy("month").orderBy(F.col("turnover").desc())
    return (
        monthly.withColumn("turnover_rank", F.rank().over(w).cast("int"))
        .filter(F.col("turnover_rank") <= k)
        .select("month", "ticker", "turnover", "turnover_rank")
    )


def approx_price_quantiles(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of price per ticker and month.

    ``percentile_approx`` is a mergeable sketch, so a hot ticker is summarised
    on each partition before the shuffle. Rank error is at most 1/accuracy.
    """
    q = F.percentile_approx("price", [0.5, 0.9], accuracy)
    agg = _priced(clean).groupBy("ticker", utc_month("trade_ts").alias("month")).agg(
        F.count("*").alias("n_trades"), q.alias("_q")
    )
    return agg.select(
        "ticker", "month", "n_trades", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


# Check SQL (DuckDB dialect) for the trade reports, over a ``trades`` view.
EFFECTIVE_TRADES_SQL = r"""
WITH d AS (SELECT DISTINCT ON (trade_id) * FROM trades),
cancelled AS (SELECT DISTINCT ref_trade_id AS trade_id FROM trades WHERE trade_type = 'cancel' AND ref_trade_id IS NOT NULL)
SELECT trade_id, regexp_replace(ticker, '^\s+|\s+$', '', 'g') AS ticker, trade_ts, price, quantity, trade_type, received_at
FROM d
WHERE trade_type IN ('regular', 'odd_lot') AND trade_id NOT IN (SELECT trade_id FROM cancelled)
"""

DAILY_VWAP_SQL = f"""
WITH c AS ({EFFECTIVE_TRADES_SQL})
SELECT ticker, CAST(timezone('UTC', trade_ts) AS DATE) AS trade_date,
       sum(price * quantity) AS traded_value, CAST(sum(quantity) AS BIGINT) AS volume,
       sum(price * quantity) / sum(quantity) AS vwap
FROM c WHERE price IS NOT NULL AND quantity > 0
GROUP BY 1, 2
"""

TICKER_MONTHLY_PRICES_SQL = f"""
WITH c AS ({EFFECTIVE_TRADES_SQL})
SELECT ticker, CAST(date_trunc('month', timezone('UTC', trade_ts)) AS DATE) AS month,
       arg_max(price, (trade_ts, trade_id)) AS close, count(*) AS n_trades, CAST(sum(quantity) AS BIGINT) AS volume
FROM c WHERE price IS NOT NULL
GROUP BY 1, 2
"""

LATE_TRADE_REPORT_SQL = """
WITH d AS (SELECT DISTINCT ON (trade_id) trade_id, trade_ts, received_at FROM trades),
x AS (SELECT *, (epoch_us(received_at) - epoch_us(trade_ts)) AS delay FROM d)
SELECT CAST(date_trunc('month', timezone('UTC', trade_ts)) AS DATE) AS month, count(*) AS n_records,
       count(*) FILTER (WHERE delay > 86400000000) AS n_late, max(delay) / 3600000000.0 AS max_delay_hours
FROM x GROUP BY 1
"""

TICKER_DAILY_BARS_SQL = f"""
WITH c AS ({EFFECTIVE_TRADES_SQL})
SELECT ticker, CAST(timezone('UTC', trade_ts) AS DATE) AS trade_date,
       arg_min(price, (trade_ts, trade_id)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (trade_ts, trade_id)) AS close, CAST(sum(quantity) AS BIGINT) AS volume, count(*) AS n_trades
FROM c WHERE price IS NOT NULL
GROUP BY 1, 2
"""

TOP_TICKERS_BY_TURNOVER_SQL = f"""
WITH v AS ({DAILY_VWAP_SQL}),
m AS (SELECT CAST(date_trunc('month', trade_date) AS DATE) AS month, ticker, sum(traded_value) AS turnover FROM v GROUP BY 1, 2)
SELECT month, ticker, turnover, CAST(rank() OVER (PARTITION BY month ORDER BY turnover DESC) AS INTEGER) AS turnover_rank
FROM m QUALIFY rank() OVER (PARTITION BY month ORDER BY turnover DESC) <= 10
"""

# Effective trades with timestamps rendered as UTC wall-clock values.
CLEAN_TRADES_SQL = f"""
SELECT trade_id, ticker, timezone('UTC', trade_ts) AS trade_ts, price, quantity, trade_type,
       timezone('UTC', received_at) AS received_at
FROM ({EFFECTIVE_TRADES_SQL})
"""
