import datetime as dt

from conftest import rows

from macrolens.operators import cleaning
from macrolens.sources import payloads as P

SCHEMA = "response_id bigint, series_id string, source string, block_no int, http_status int, body string, fetched_at timestamp"
T0 = dt.datetime(2026, 7, 1, 6, 0, 0)


def _payloads(spark, records):
    return spark.createDataFrame([(*r, T0) for r in records], SCHEMA)


def test_validation_checks_in_order(spark):
    # Made-up responses covering each rejection reason.
    df = _payloads(spark, [
        (1, "s", "BCB", 0, 503, "[]"),
        (2, "s", "BCB", 0, 200, "   "),
        (3, "s", "BCB", 0, 200, "404 Not Found"),
        (4, "s", "BCB", 0, 200, "[1] junk"),
        (5, "s", "BCB", 0, 200, '{"erro":1}'),
        (6, "s", "BCB", 0, 200, " [] "),
        (7, "s", "BCB", 0, 200, '[{"data":"1/1/2020"'),
        (8, "s", "BCB", 0, 200, "[1],0]"),
        (8, "s", "BCB", 0, 200, "[1],0]"),
        (9, "s", "BCB", 0, 200, "<html>\r\nbad\n</html>"),
    ])
    got = {r.response_id: r for r in P.payload_validation(df).collect()}
    assert len(got) == 9
    assert got[1].reason == "http_error" and got[2].reason == "blank_body"
    for rid in (3, 4, 5, 7, 8, 9):
        assert got[rid].reason == "not_json_array" and not got[rid].accepted
    assert got[6].accepted and got[6].n_elements == 0 and got[6].reason is None
    assert got[9].detail == "<html>  bad </html>"


def test_keep_last_even_when_null(spark):
    df = _payloads(spark, [
        (1, "s", "BCB", 0, 200, '[{"data":"01/01/2020","valor":"1,0"},{"data":"02/01/2020","valor":"2"}]'),
        (2, "s", "BCB", 0, 200, '[{"data":"01/01/2020","valor":""},{"data":"31/02/2020","valor":"9"}]'),
    ])
    out = rows(cleaning.clean_series(df), "obs_date", "value", "position")
    assert out == [(dt.date(2020, 1, 1), None, 0), (dt.date(2020, 1, 2), 2.0, 1)]


def test_failed_series_give_no_rows(spark):
    df = _payloads(spark, [
        (1, "a", "BCB", 0, 200, '[{"data":"01/01/2020","valor":"1"}]'),
        (2, "a", "BCB", 1, 500, ""),
        (3, "b", "BCB", 0, 200, "[]"),
        (4, "c", "BCB", 0, 200, '[{"data":"01/01/2020","valor":"1"}]'),
        (5, "c", "BCB", 1, 429, ""),
        (6, "c", "BCB", 1, 200, '[{"data":"01/01/2021","valor":"3"}]'),
    ])
    status = {r.series_id: r.error_reason for r in cleaning.bcb_series_status(df).collect()}
    assert status == {"a": "block_failed", "b": "no_data", "c": None}
    assert {r.series_id for r in cleaning.clean_series(df).collect()} == {"c"}


def test_cleaning_ignores_partitioning_and_copies(spark):
    body = ",".join(f'{{"data":"{d:02d}/03/2021","valor":"{d},5"}}' for d in range(1, 29))
    base = _payloads(spark, [(i, "s", "BCB", 0, 200, f"[{body}]") for i in (1, 2, 3)])
    a = rows(cleaning.clean_series(base))
    b = rows(cleaning.clean_series(base.union(base).repartition(7)))
    assert a == b and len(a) == 28
    assert [r[3] for r in sorted(a, key=lambda r: r[1])] == list(range(28))


def test_labelled_scan_shared_labels_and_absent_keys(spark):
    # Made-up table response: two keys share the label "Valor".
    body = '[{"a":"Valor","b":"Valor","M":"Mês (Código)"},{"a":"1.5","b":"2","M":"202001","Z":"extra"},{"a":null,"M":"202002"}]'
    df = _payloads(spark, [(1, "t", "IBGE", None, 200, body), (2, "t", "IBGE", None, 200, "[1] junk")])
    cells = P.labelled_payload_scan(df)
    got = rows(cells, "row_no", "column_pos", "column_name", "cell")
    assert (1, 0, "Valor a", "1.5") in got and (1, 1, "Valor b", "2") in got
    assert (1, 3, "Z", "extra") in got and (2, 0, "Valor a", None) in got
    assert len(got) == 6


def test_arrival_is_rank_within_series(spark):
    df = _payloads(spark, [
        (5, "s", "BCB", 0, 200, '[{"data":"01/01/2020","valor":"1"},{"data":"02/01/2020","valor":"1"}]'),
        (9, "s", "BCB", 1, 200, '[{"data":"03/01/2020","valor":"1"}]'),
        (7, "t", "BCB", 0, 200, '[{"data":"03/01/2020","valor":"1"}]'),
    ])
    got = rows(P.arrival_order(P.series_payload_scan(df)), "series_id", "response_id", "pos", "arrival")
    assert got == [("s", 5, 0, 1), ("s", 5, 1, 2), ("s", 9, 0, 3), ("t", 7, 0, 1)]


def test_bodies_are_never_shuffled_and_copies_count_once(spark):
    # Made-up responses, each delivered twice.
    records = [(1, "s", "BCB", 0, 200, '[{"data":"01/01/2020","valor":"1"}]', T0),
               (2, "t", "IBGE", None, 200, '[{"V":"Valor"},{"V":"1"}]', T0)]
    df = spark.createDataFrame(records * 2, SCHEMA)
    for query in (P.payload_validation, P.series_payload_scan, P.labelled_payload_scan):
        result = query(df)
        plan = result._jdf.queryExecution().executedPlan().toString()
        assert not [line for line in plan.splitlines() if "Exchange" in line and "body" in line]
        assert len(rows(result)) == (2 if query is P.payload_validation else 1)


def test_odd_elements_leave_the_other_rows(spark):
    # Made-up responses: numbers, text, lists and nulls among the rows, or in place of the labels.
    df = _payloads_of(spark, ['[{"V":"Valor"},{"V":"1"},5,{"V":"2"},"x",null,[1],{"V":null},{}]', '[7,{"V":"1"}]'])
    got = P.labelled_payload_scan(df).collect()
    assert sorted((r.series_id, r.row_no, r.column_name, r.cell) for r in got if r.cell) == [("s0", 1, "Valor", "1"), ("s0", 3, "Valor", "2"), ("s1", 1, "V", "1")]
    assert [(r.row_no, r.column_pos) for r in got if r.cell is None] == [(7, 0)]


def _payloads_of(spark, bodies):
    import datetime as dt

    schema = "response_id bigint, series_id string, source string, block_no int, http_status int, body string, fetched_at timestamp"
    return spark.createDataFrame([(i, f"s{i}", "IBGE", None, 200, body, dt.datetime(2026, 7, 1)) for i, body in enumerate(bodies)], schema)


def test_odd_elements_leave_the_others_alone(spark):
    # Response bodies made up for this test.
    good = '{"data": "01/02/2020", "valor": "1,5"}'
    bodies = [f"[{good}, {good}]", f'[{good}, 7, {good}]', f'[{good}, {{"valor": 1E400}}]', f'[{good}, {{"data": "x", "data": null, "valor": 2}}]', " [] ", f"[{good}"]
    landed = _payloads(spark, [(i, "s", "BCB", i, 200, body) for i, body in enumerate(bodies)])
    whole = ("01/02/2020", "1,5")
    found = [(0, 0, *whole), (0, 1, *whole), (1, 0, *whole), (1, 1, None, None), (1, 2, *whole), (2, 0, *whole), (2, 1, None, "Infinity"), (3, 0, *whole), (3, 1, "x", "2")]
    assert rows(P.series_payload_scan(landed), "response_id", "pos", "data", "valor") == sorted(found, key=repr)
    none = rows(P.observation_responses(landed).filter("pos is null"), "response_id", "accepted", "n_elements")
    assert none == [(4, True, 0), (5, False, None)]


def test_bodies_are_not_validated_again_by_a_filter(spark, capsys):
    landed = _payloads(spark, [(1, "s", "BCB", 0, 200, "[]")])
    P.series_payload_scan(landed).explain()
    filters = [line for line in capsys.readouterr().out.splitlines() if "Filter" in line]
    assert filters and not any("body" in line for line in filters)
