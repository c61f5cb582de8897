"""Trade and release jobs compared with their check SQL run by DuckDB over the same tables."""

import math
import os

import duckdb
import pytest

from macrolens.operators import releases as R
from macrolens.operators import trades as T
from macrolens.tables import read_table


def _duck(data_dir, table, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{os.path.join(data_dir, table + '.parquet')}')")
    return con.execute(sql).fetchall()


def _same(a, b, tol=1e-9):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    return a == b


def _compare(spark_rows, duck_rows, key_len):
    s = {tuple(r[:key_len]): tuple(r) for r in spark_rows}
    d = {tuple(r[:key_len]): tuple(r) for r in duck_rows}
    assert s.keys() == d.keys()
    for k in s:
        assert all(_same(x, y) for x, y in zip(s[k], d[k])), (s[k], d[k])


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


def test_clean_trades(spark, sf):
    got = T.clean_trades(read_table(spark, sf, "trades")).select("trade_id", "ticker", "price", "quantity").collect()
    want = _duck(sf, "trades", f"SELECT trade_id, ticker, price, quantity FROM ({T.EFFECTIVE_TRADES_SQL})")
    _compare([tuple(r) for r in got], want, 1)


def test_daily_vwap(spark, sf):
    got = T.daily_vwap(T.clean_trades(read_table(spark, sf, "trades"))).collect()
    _compare([tuple(r) for r in got], _duck(sf, "trades", T.DAILY_VWAP_SQL), 2)


def test_monthly_prices(spark, sf):
    got = T.ticker_monthly_prices(T.clean_trades(read_table(spark, sf, "trades"))).collect()
    _compare([tuple(r) for r in got], _duck(sf, "trades", T.TICKER_MONTHLY_PRICES_SQL), 2)


def test_late_trades(spark, sf):
    got = T.late_trade_report(read_table(spark, sf, "trades")).collect()
    _compare([tuple(r) for r in got], _duck(sf, "trades", T.LATE_TRADE_REPORT_SQL), 1)


def test_first_release_and_revisions(spark, sf):
    rel = R.distinct_releases(read_table(spark, sf, "releases"))
    _compare([tuple(r) for r in R.first_release_series(rel).collect()], _duck(sf, "releases", R.FIRST_RELEASE_SQL), 2)
    _compare([tuple(r) for r in R.revision_summary(rel).collect()], _duck(sf, "releases", R.REVISION_SUMMARY_SQL), 2)


def test_fold_text_matches_unicode_definition(spark, sf):
    import unicodedata

    from macrolens.plans import jobs

    got = {r.text: r.folded for r in jobs.fold_text_job(spark, sf).collect()}
    assert got
    for text, folded in got.items():
        assert folded == "".join(ch for ch in unicodedata.normalize("NFKD", text) if ord(ch) < 128).lower()


def test_approx_distinct_tickers_within_stated_error(spark, sf):
    from macrolens.operators import sectors as S

    est = {(r.sector, r.month): (r.n_trades, r.n_tickers_est)
           for r in S.approx_distinct_tickers(T.clean_trades(read_table(spark, sf, "trades")), read_table(spark, sf, "tickers")).collect()}
    exact_sql = f"""
    WITH c AS ({T.EFFECTIVE_TRADES_SQL}),
    dim AS (SELECT DISTINCT ON (t) t, s FROM (SELECT trim(ticker) AS t, lower(strip_accents(trim(sector))) AS s FROM tickers))
    SELECT coalesce(dim.s, 'unclassified'), CAST(date_trunc('month', timezone('UTC', c.trade_ts)) AS DATE),
           count(*), count(DISTINCT c.ticker)
    FROM c LEFT JOIN dim ON c.ticker = dim.t GROUP BY 1, 2
    """
    con = duckdb.connect()
    for t in ("trades", "tickers"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf, t + '.parquet')}')")
    exact = {(a, b): (n, k) for a, b, n, k in con.execute(exact_sql).fetchall()}
    assert est.keys() == exact.keys()
    errors = [abs(est[k][1] - exact[k][1]) / exact[k][1] for k in exact]
    assert all(est[k][0] == exact[k][0] for k in exact)
    assert max(errors) <= 0.10 and sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_approx_quantiles_within_rank_bounds(spark, sf):
    got = T.approx_price_quantiles(T.clean_trades(read_table(spark, sf, "trades"))).collect()
    sql = f"""
    WITH c AS ({T.EFFECTIVE_TRADES_SQL})
    SELECT ticker, CAST(date_trunc('month', timezone('UTC', trade_ts)) AS DATE), list(price ORDER BY price)
    FROM c WHERE price IS NOT NULL GROUP BY 1, 2
    """
    prices = {(a, b): p for a, b, p in _duck(sf, "trades", sql)}
    assert len(got) == len(prices)
    for r in got:
        p = prices[(r.ticker, r.month)]
        n = len(p)
        assert r.n_trades == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            lo = p[max(0, min(n - 1, math.ceil((q - 0.01) * n) - 1))]
            hi = p[max(0, min(n - 1, math.floor((q + 0.01) * n)))]
            assert v in p and lo <= v <= hi, (r, lo, hi)
