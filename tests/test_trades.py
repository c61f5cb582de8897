import datetime as dt

import pandas as pd
from conftest import rows

from macrolens.operators import sectors, trades

SCHEMA = ("trade_id bigint, ticker string, trade_ts timestamp, price double, quantity bigint, "
          "trade_type string, ref_trade_id bigint, received_at timestamp")


def _t(d, h=10):
    return dt.datetime(2020, 1, d, h, 0, 0)


def _trades(spark):
    data = [
        (1, " AAA ", _t(2), 10.0, 100, "regular", None, _t(2)),
        (1, " AAA ", _t(2), 10.0, 100, "regular", None, _t(2)),      # exact repeat
        (2, "AAA", _t(2, 11), 12.0, 50, "odd_lot", None, _t(2, 11)),
        (3, "AAA", _t(2, 11), 11.0, 100, "regular", None, _t(2, 11)),  # same time, larger id closes
        (4, "AAA", _t(3), 99.0, 100, "regular", None, _t(20)),          # cancelled by a later record
        (5, "AAA", _t(4), 99.0, 100, "cancel", 4, _t(21)),
        (6, "BBB", _t(3), None, 10, "regular", None, _t(3)),            # null price kept in clean trades
        (7, "BBB", _t(5), 5.0, 10, "regular", None, _t(5)),
        (8, "BBB", _t(1), 5.0, 10, "cancel", 9, _t(1)),                 # cancel arriving before its trade
        (9, "BBB", _t(1), 5.0, 10, "regular", None, _t(9)),
    ]
    return spark.createDataFrame(data, SCHEMA)


def test_clean_trades(spark):
    got = rows(trades.clean_trades(_trades(spark)), "trade_id", "ticker")
    assert got == [(1, "AAA"), (2, "AAA"), (3, "AAA"), (6, "BBB"), (7, "BBB")]


def test_daily_bars_match_brute_force(spark):
    clean = trades.clean_trades(_trades(spark)).toPandas()
    clean = clean[clean.price.notna()].copy()
    clean["trade_date"] = clean.trade_ts.dt.date
    expected = []
    for (ticker, day), g in clean.groupby(["ticker", "trade_date"]):
        g = g.sort_values(["trade_ts", "trade_id"])
        expected.append((ticker, day, g.price.iloc[0], g.price.max(), g.price.min(), g.price.iloc[-1], int(g.quantity.sum()), len(g)))
    got = rows(trades.ticker_daily_bars(trades.clean_trades(_trades(spark))))
    assert got == sorted(expected, key=repr)


def test_late_report_counts_all_types_once(spark):
    got = trades.late_trade_report(_trades(spark)).collect()
    assert len(got) == 1 and got[0].n_records == 9 and got[0].n_late == 3


def test_top_k_keeps_ties(spark):
    vwap = spark.createDataFrame(
        [("A", dt.date(2020, 1, 2), 10.0, 1, 10.0), ("B", dt.date(2020, 1, 2), 10.0, 1, 10.0), ("C", dt.date(2020, 1, 3), 5.0, 1, 5.0)],
        "ticker string, trade_date date, traded_value double, volume bigint, vwap double",
    )
    got = rows(trades.top_tickers_by_turnover(vwap, k=1), "ticker", "turnover_rank")
    assert got == [("A", 1), ("B", 1)]


def test_sector_index_levels(spark):
    prices = spark.createDataFrame(
        [("X", dt.date(2020, m, 1), p, 1, 1) for m, p in [(1, 10.0), (2, 11.0), (3, 11.0)]]
        + [("Y", dt.date(2020, m, 1), p, 1, 1) for m, p in [(1, 100.0), (2, 130.0), (3, 130.0)]]
        + [("Z", dt.date(2020, 3, 1), 7.0, 1, 1), ("Q", dt.date(2020, 1, 1), 1.0, 1, 1)],
        "ticker string, month date, close double, n_trades bigint, volume bigint",
    )
    tickers = spark.createDataFrame(
        [("X", " ENERGIA "), ("Y", "energia"), ("Z", "Energia"), ("Z", "Energia"), ("Q", None)],
        "ticker string, sector string",
    )
    got = rows(sectors.sector_index(prices, tickers, dt.date(2020, 4, 1)), "month", "n_members", "level")
    levels = [(m, n, round(lv, 9)) for m, n, lv in got]
    assert levels == [(dt.date(2020, 1, 1), 0, 100.0), (dt.date(2020, 2, 1), 2, 120.0),
                      (dt.date(2020, 3, 1), 2, 120.0), (dt.date(2020, 4, 1), 0, 120.0)]


def test_approx_quantiles_are_prices_within_rank_error(spark):
    data = [(i, "T", dt.datetime(2020, 1, 1 + i % 28, 10), float(i % 97), 1, "regular", None, dt.datetime(2020, 2, 1)) for i in range(1, 2000)]
    df = spark.createDataFrame(data, SCHEMA)
    r = trades.approx_price_quantiles(trades.clean_trades(df)).collect()[0]
    prices = pd.Series(sorted(float(i % 97) for i in range(1, 2000)))
    n = len(prices)
    for q, got in ((0.5, r.p50), (0.9, r.p90)):
        lo, hi = prices.iloc[int((q - 0.01) * n)], prices.iloc[min(n - 1, int((q + 0.01) * n))]
        assert lo <= got <= hi and got in set(prices)
