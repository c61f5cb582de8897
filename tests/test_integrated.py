"""The common monthly table and repeated refreshes, with expected rows written by hand."""

import datetime as dt

from conftest import rows

from macrolens.operators.integrated import integrated_monthly_dataset
from macrolens.plans import ingest
from macrolens.plans.jobs import _nth_smallest

CATALOG = "series_id string, source string, native_frequency string, role string"
CELLS = "series_id string, response_id bigint, row_no int, column_pos int, column_name string, cell string"
PAYLOADS = "response_id bigint, series_id string, source string, block_no int, http_status int, body string, fetched_at timestamp"


def month(m, y=2020):
    return dt.date(y, m, 1)


def test_all_sources_in_one_monthly_table(spark):
    catalog = spark.createDataFrame([("selic", "BCB", "diaria", "feature"), ("pib", "IBGE", " Trimestral", "feature"), ("ipca", "IBGE", "mensal", "feature"),
                                     ("ifnc", "B3", "mensal", "target"), ("ibovespa", "B3", "mensal", "benchmark"), ("none", "B3", "mensal", "target")], CATALOG)
    clean = spark.createDataFrame([("selic", dt.date(2020, 1, 2), 1.0, 0), ("selic", dt.date(2020, 1, 9), 2.0, 1), ("selic", dt.date(2020, 2, 1), None, 2), ("gone", dt.date(2020, 1, 1), 5.0, 0)],
                                  "series_id string, obs_date date, value double, position bigint")

    def table(series, labels, *data):
        return [(series, 1, n, i, label, cell) for n, row in enumerate(data, 1) for i, (label, cell) in enumerate(zip(labels, row)) if cell != "absent"]

    cells = spark.createDataFrame(
        table("pib", ["Trimestre (Código)", "Valor", "Setor (Código)", "Nível (Código)"], ("202001", "7.5", "90", "absent"), ("202013", "8", "90", "1"), ("202001", "9", "91", None))
        + table("ipca", ["Mês (Código)", "Valor", "Variável"], ("202003", "1", "Variação mensal"), ("202003", "2", "Variação mensal"), ("202003", "3", "Peso")), CELLS)
    exports = spark.createDataFrame([("/landing/b3/z/ifnc.v1.csv", month(1), 3.0), ("/landing/b3/ifnc_old.csv", month(1), 4.0), ("/landing/b3/zz/ifnc.csv", month(1), 5.0),
                                     ("/landing/b3/ibovespa.csv", month(1), 6.0)], "source_file string, obs_date date, value double")
    levels = spark.createDataFrame([("x", month(5), 100.0)], "path string, month date, level double")
    got = rows(integrated_monthly_dataset(catalog, clean, cells, exports, levels, "ibovespa"), "series_id", "measure", "month", "role", "value")
    assert got == sorted([
        ("selic", "", month(1), "feature", 2.0), ("selic", "", month(2), "feature", None),
        *[("pib", "90/", month(m), "feature", 7.5) for m in (1, 2, 3)], *[("pib", "91/", month(m), "feature", 9.0) for m in (1, 2, 3)],
        ("ipca", "", month(3), "feature", 2.0), ("ifnc", "", month(1), "target", 3.0), ("ibovespa", "", month(5), "benchmark", 100.0),
    ], key=repr)


def test_second_refresh_reports_changes(spark, tmp_dir):
    catalog = spark.createDataFrame([(s, k, "mensal", "feature") for s, k in (("a", "BCB"), ("b", "BCB"), ("t", "IBGE"), ("u", "IBGE"), ("x", "B3"))], CATALOG)

    def landed(*responses):
        return spark.createDataFrame([(*r, dt.datetime(2026, 7, 1)) for r in responses], PAYLOADS)

    # Made-up responses: "b" fails later, "t" loses a row and changes one, "u" arrives late.
    first = [(1, "a", "BCB", 0, 200, '[{"data":"01/01/2020","valor":"1"},{"data":"02/01/2020","valor":""}]'), (2, "b", "BCB", 0, 200, '[{"data":"01/01/2020","valor":"1"}]'),
             (3, "t", "IBGE", None, 200, '[{"V":"Valor"},{"V":"1"},{"V":"2"},{"V":null}]')]
    later = [(4, "a", "BCB", 0, 200, '[{"data":"01/01/2020","valor":"3"},{"data":"03/01/2020","valor":"4"}]'), (5, "b", "BCB", 1, 500, ""),
             (6, "t", "IBGE", None, 200, '[{"V":"Valor"},{"V":"1"},{"V":"9"}]'), (7, "u", "IBGE", None, 200, '[{"V":"Valor"},{"V":"1"}]')]
    ingest.refresh_tables(landed(*first), catalog, tmp_dir)
    got = rows(ingest.refresh_changes(landed(*first, *later), catalog, tmp_dir), "series_id", "status", "n_added", "n_revised", "n_removed", "n_same")
    assert got == [("a", "OK", 1, 1, 0, 1), ("b", "ERRO", 0, 0, 0, 1), ("t", "OK", 0, 1, 1, 1), ("u", "OK", 1, 0, 0, 0)]
    again = rows(ingest.refresh_changes(landed(*first, *later), catalog, tmp_dir), "series_id", "n_added", "n_revised", "n_removed", "n_same")
    assert again == [("a", 0, 0, 0, 3), ("b", 0, 0, 0, 1), ("t", 0, 0, 0, 2), ("u", 0, 0, 0, 1)]


def test_nth_smallest(spark):
    ids = [7, -3, 10**12, 5, 6, 10**6, 10**6 + 1]
    df = spark.createDataFrame([(i,) for i in ids], "id long")
    assert [_nth_smallest(df, n) for n in range(1, 8)] == sorted(ids) and _nth_smallest(df.filter("false"), 1) is None
