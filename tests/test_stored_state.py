"""Stored tables and stream state follow inputs that change or vanish."""

import datetime as dt
import os

from conftest import rows

from macrolens.plans import ingest
from macrolens.streaming import jobs as streams

T0 = dt.datetime(2026, 7, 1, 6, 0, 0)
PAYLOADS = "response_id bigint, series_id string, source string, block_no int, http_status int, body string, fetched_at timestamp"
CATALOG = "series_id string, source string, indicator string, table_code string, native_frequency string, role string, note string"
TRADES = ("trade_id bigint, ticker string, trade_ts timestamp, price double, quantity bigint, "
          "trade_type string, ref_trade_id bigint, received_at timestamp")


def _response(spark, number, series_id, source, body):
    return spark.createDataFrame([(number, series_id, source, 0, 200, body, T0)], PAYLOADS)


def test_series_without_valid_dates_fails_although_a_table_is_stored(spark, tmp_dir):
    catalog = spark.createDataFrame([("a", "BCB", "x", "1", "mensal", "feature", None)], CATALOG)
    good = _response(spark, 1, "a", "BCB", '[{"data":"01/01/2020","valor":"1"}]')
    assert rows(ingest.ingest_bcb_series(good, catalog, tmp_dir), "status", "n_rows") == [("OK", 1)]
    undated = _response(spark, 2, "a", "BCB", '[{"data":"soon","valor":"1"}]')
    assert rows(ingest.ingest_bcb_series(undated, catalog, tmp_dir), "status", "n_rows") == [("ERRO", 0)]
    assert rows(spark.read.parquet(f"{tmp_dir}/series"), "value") == [(1.0,)]


def test_selection_that_becomes_empty_replaces_the_old_one(spark, tmp_dir):
    # Made-up tables: the second one holds no row that the series' selection keeps.
    kept = '[{"V":"Valor","D":"Variável"},{"V":"7.5","D":"Taxa de desocupação"}]'
    other = '[{"V":"Valor","D":"Variável"},{"V":"7.5","D":"Rendimento médio"}]'
    sizes = []
    for number, body in enumerate((kept, other)):
        ingest.select_sidra_indicators(_response(spark, number, "desemprego", "IBGE", body), tmp_dir, f"{tmp_dir}/stage{number}")
        table = ingest.read_wide_table(spark, f"{tmp_dir}/selected", "desemprego")
        assert table.columns == ["row_no", "Valor", "Variável", "valor_numerico"]
        sizes.append(table.count())
    assert sizes == [1, 0]


def test_labels_that_differ_in_case_only_become_two_columns(spark, tmp_dir):
    catalog = spark.createDataFrame([("t", "IBGE", "x", "9", "mensal", "feature", None)], CATALOG)
    body = '[{"A":"Valor","B":"valor","C":"row_no"},{"A":"1","B":"2","C":"3"}]'
    ingest.ingest_sidra_tables(_response(spark, 1, "t", "IBGE", body), catalog, tmp_dir, f"{tmp_dir}/stage")
    table = ingest.read_wide_table(spark, f"{tmp_dir}/raw", "t")
    assert table.columns == ["row_no", "Valor", "valor 2", "row_no 2"] and rows(table) == [(1, "1", "2", "3")]


def test_exports_that_are_gone_leave_no_observations(spark, tmp_dir):
    def landed(*names):
        text = bytearray(b"mes;ano;valor\n1;2020;1,5\n")
        return spark.createDataFrame([(f"/landing/b3/{n}.csv", T0, len(text), text) for n in names],
                                     "path string, modification_time timestamp, length bigint, content binary")

    assert ingest.ingest_market_exports(landed("a", "b"), tmp_dir).count() == 2
    assert rows(ingest.ingest_market_exports(landed("b"), tmp_dir)) == [("/landing/b3/b.csv", dt.date(2020, 1, 1), 1.5)]
    assert spark.read.parquet(f"{tmp_dir}/market_exports").count() == 1


def test_small_trade_batch_touches_its_own_months_only(spark, tmp_dir):
    def land(part, records):
        spark.createDataFrame(records, TRADES).coalesce(1).write.parquet(f"{tmp_dir}/landing/part={part}")
        source = streams.file_stream(spark, f"{tmp_dir}/landing", 1)
        return rows(streams.stream_trade_daily_bars(spark, source, f"{tmp_dir}/state", f"{tmp_dir}/checkpoint"), "ticker", "trade_date", "n_trades")

    def files(month):
        folder = f"{tmp_dir}/state/bars/trade_month={month}"
        return sorted(os.listdir(folder))

    january, march = dt.datetime(2020, 1, 2, 12), dt.datetime(2020, 3, 2, 12)
    both = land(0, [(1, "A", january, 10.0, 1, "regular", None, january), (2, "B", march, 12.0, 1, "regular", None, march)])
    assert both == [("A", january.date(), 1), ("B", march.date(), 1)]
    before = files("2020-01-01")
    # The only trade of March is cancelled in April: its bar goes, January stays as it was.
    april = dt.datetime(2020, 4, 1, 12)
    assert land(1, [(3, "B", april, 12.0, 1, "cancel", 2, april)]) == [("A", january.date(), 1)]
    assert files("2020-01-01") == before
    # A cancel that comes before its trade counts as well.
    assert land(2, [(5, "C", april, 1.0, 1, "cancel", 4, april)]) == [("A", january.date(), 1)]
    assert land(3, [(4, "C", march, 1.0, 1, "regular", None, april)]) == [("A", january.date(), 1)]
