import datetime as dt
import os

from conftest import rows

from macrolens.operators import cleaning, quality, releases
from macrolens.plans import ingest
from macrolens.streaming import jobs as S

T0 = dt.datetime(2026, 7, 1, 6, 0, 0)
SCHEMA = "response_id bigint, series_id string, source string, block_no int, http_status int, body string, fetched_at timestamp"
CATALOG = "series_id string, source string, indicator string, table_code string, native_frequency string, role string, note string"


def _payloads(spark, records):
    return spark.createDataFrame([(*r, T0) for r in records], SCHEMA)


def _catalog(spark):
    return spark.createDataFrame(
        [("a", "BCB", "x", "1", "mensal", "feature", None), ("b", "BCB", "y", "2", "diaria", "feature", None),
         ("c", "BCB", "z", "3", "diaria", "feature", None)],
        CATALOG,
    )


def test_failed_series_keeps_previous_table(spark, tmp_dir):
    first = _payloads(spark, [
        (1, "a", "BCB", 0, 200, '[{"data":"01/01/2020","valor":"1"}]'),
        (2, "b", "BCB", 0, 200, '[{"data":"01/01/2020","valor":"2"}]'),
    ])
    status = {r.series_id: r.status for r in ingest.ingest_bcb_series(first, _catalog(spark), tmp_dir).collect()}
    assert status == {"a": "OK", "b": "OK", "c": "ERRO"}
    second = _payloads(spark, [
        (3, "a", "BCB", 0, 200, '[{"data":"01/02/2020","valor":"5"}]'),
        (4, "a", "BCB", 1, 503, ""),
        (5, "b", "BCB", 0, 200, '[{"data":"01/03/2020","valor":"7"}]'),
    ])
    status = {r.series_id: r.status for r in ingest.ingest_bcb_series(second, _catalog(spark), tmp_dir).collect()}
    assert status == {"a": "ERRO", "b": "OK", "c": "ERRO"}
    published = rows(spark.read.parquet(os.path.join(tmp_dir, "series")), "series_id", "obs_date", "value")
    assert published == [("a", dt.date(2020, 1, 1), 1.0), ("b", dt.date(2020, 3, 1), 7.0)]
    quarantine = rows(spark.read.parquet(os.path.join(tmp_dir, "quarantine")), "response_id", "reason")
    assert quarantine == [(4, "http_error")]


def test_csv_export_is_plain_and_ordered(spark, tmp_dir):
    clean = spark.createDataFrame(
        [("s", dt.date(2020, 1, 2), 1e-7, 1), ("s", dt.date(2020, 1, 1), 12345678901.5, 0), ("s", dt.date(2020, 1, 3), None, 2)],
        "series_id string, obs_date date, value double, position bigint",
    )
    counts = rows(ingest.export_series_csv(clean, tmp_dir))
    assert counts == [("s", 3)]
    folder = os.path.join(tmp_dir, "csv", "series_id=s")
    text = "".join(open(os.path.join(folder, f)).read() for f in sorted(os.listdir(folder)) if f.endswith(".csv"))
    assert text.splitlines() == ["data,valor", "2020-01-01,12345678901.5", "2020-01-02,0.0000001", "2020-01-03,"]


def test_merging_a_batch_twice_changes_nothing(spark, tmp_dir):
    batch = _payloads(spark, [(1, "a", "BCB", 0, 200, '[{"data":"01/01/2020","valor":"1"},{"data":"02/01/2020","valor":""}]')])
    ingest.merge_payload_batch(spark, batch, tmp_dir)
    once = rows(ingest.read_state_series(spark, tmp_dir))
    ingest.merge_payload_batch(spark, batch, tmp_dir)
    assert rows(ingest.read_state_series(spark, tmp_dir)) == once == rows(cleaning.clean_series(batch))


def test_stored_series_share_folders(spark, tmp_dir):
    many = _payloads(spark, [(i, f"s{i}", "BCB", 0, 200, '[{"data":"01/01/2020","valor":"1"}]') for i in range(300)])
    late = _payloads(spark, [(300, "s7", "BCB", 0, 200, '[{"data":"01/01/2020","valor":"2"}]')])
    for batch in (many, late):
        ingest.merge_payload_batch(spark, batch, tmp_dir)
    for name in ("observations", "blocks"):
        assert len([f for f in os.listdir(f"{tmp_dir}/{name}") if "=" in f]) <= ingest.STATE_PARTS
    assert rows(ingest.read_state_series(spark, tmp_dir)) == rows(cleaning.clean_series(many.union(late)))


def test_release_stream_equals_latest_known(spark, tmp_dir):
    schema = "release_id bigint, series_id string, ref_period date, release_date date, value double"
    data = [(1, "s", dt.date(2020, 1, 1), dt.date(2020, 2, 1), 1.0), (2, "s", dt.date(2020, 1, 1), dt.date(2020, 3, 1), None),
            (2, "s", dt.date(2020, 1, 1), dt.date(2020, 3, 1), None), (3, "t", dt.date(2020, 4, 1), dt.date(2020, 5, 1), 4.0)]
    src = os.path.join(tmp_dir, "releases")
    spark.createDataFrame(data, schema).write.parquet(src)
    got = S.stream_release_asof(spark, S.file_stream(spark, src), os.path.join(tmp_dir, "s"), os.path.join(tmp_dir, "c"))
    assert rows(got) == rows(releases.latest_known(spark.createDataFrame(data, schema))) == [
        ("s", dt.date(2020, 1, 1), dt.date(2020, 3, 1), None), ("t", dt.date(2020, 4, 1), dt.date(2020, 5, 1), 4.0)]


def test_file_coverage_stream_equals_batch(spark, tmp_dir):
    files = [("/landing/b3/a.csv", b"a;b\r\n1;2\r\n"), ("/landing/bcb/s.csv", b"data,valor\n2020-01-01,\n"), ("/landing/b3/z.csv", b"")]
    df = spark.createDataFrame([(p, T0, len(c), bytearray(c)) for p, c in files],
                               "path string, modification_time timestamp, length bigint, content binary")
    src = os.path.join(tmp_dir, "landed")
    df.write.parquet(src)
    got = S.stream_file_coverage(spark, S.file_stream(spark, src), os.path.join(tmp_dir, "s"), os.path.join(tmp_dir, "c"))
    assert rows(got) == rows(quality.coverage_audit(df))


def test_raw_tables_use_labels_and_survive_failures(spark, tmp_dir):
    catalog = spark.createDataFrame(
        [("t", "IBGE", "x", "9", "mensal", "feature", None), ("u", "IBGE", "y", "8", "mensal", "feature", None)], CATALOG
    )
    # Made-up table responses; "u" has only its header element.
    body = '[{"V":"Valor","M":"Mês (Código)"},{"V":"1.5","M":"202001"},{"V":"...","M":"202002"}]'
    first = _payloads(spark, [(1, "t", "IBGE", None, 200, body), (2, "u", "IBGE", None, 200, '[{"V":"Valor"}]')])
    status = {r.series_id: (r.status, r.n_rows, r.n_columns)
              for r in ingest.ingest_sidra_tables(first, catalog, tmp_dir, os.path.join(tmp_dir, "stage1")).collect()}
    assert status == {"t": ("OK", 2, 2), "u": ("ERRO", 0, 0)}
    raw = ingest.read_wide_table(spark, os.path.join(tmp_dir, "raw"), "t")
    assert raw.columns == ["row_no", "Valor", "Mês (Código)"]
    assert rows(raw) == [(1, "1.5", "202001"), (2, "...", "202002")]
    broken = _payloads(spark, [(3, "t", "IBGE", None, 500, "")])
    ingest.ingest_sidra_tables(broken, catalog, tmp_dir, os.path.join(tmp_dir, "stage2")).collect()
    assert rows(ingest.read_wide_table(spark, os.path.join(tmp_dir, "raw"), "t")) == rows(raw)
    selected = ingest.select_sidra_indicators(first, tmp_dir, os.path.join(tmp_dir, "stage3"))
    assert rows(selected, "series_id", "row_no", "valor_numerico") == [("t", 1, 1.5), ("t", 2, None)]
    table = ingest.read_wide_table(spark, os.path.join(tmp_dir, "selected"), "t")
    assert table.columns == ["row_no", "Valor", "Mês (Código)", "valor_numerico"]


def test_tables_of_any_layout_are_written_together(spark, tmp_dir):
    def jobs_for(n):
        # Made-up tables; each has a label of its own, a null cell and text that JSON must escape.
        cells = spark.createDataFrame(
            [(f"t{i} é/x", 1, row, pos, label, cell) for i in range(n) for row in (1, 2)
             for pos, (label, cell) in enumerate([("Valor", f"{row}.50"), (f'own "{i}"', None), ("valor", 'a\\b\n"')])],
            "series_id string, response_id bigint, row_no int, column_pos int, column_name string, cell string")
        tracker = spark.sparkContext.statusTracker()
        spark.sparkContext.setJobGroup(f"layouts-{n}", "")
        ingest.write_wide_tables(cells, os.path.join(tmp_dir, str(n)))
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        table = ingest.read_wide_table(spark, os.path.join(tmp_dir, str(n)), f"t{n - 1} é/x")
        assert table.columns == ["row_no", "Valor", f'own "{n - 1}"', "valor 2"]
        assert rows(table) == [(1, "1.50", None, 'a\\b\n"'), (2, "2.50", None, 'a\\b\n"')]
        return len(tracker.getJobIdsForGroup(f"layouts-{n}"))

    assert jobs_for(12) == jobs_for(2)


def test_export_without_clean_series(spark, tmp_dir):
    clean = spark.createDataFrame([], "series_id string, obs_date date, value double, position bigint")
    assert ingest.export_series_csv(clean, tmp_dir).count() == 0


def test_responses_that_land_late_are_merged(spark, tmp_dir):
    import datetime

    # Made-up responses: the one with the largest id lands first.
    late = [(n, "a", "BCB", 0, 200, f'[{{"data":"0{n}/01/2020","valor":"{n}"}},{{"data":"09/01/2020","valor":"{n}"}}]') for n in (2, 3)]
    first = [(1, "a", "BCB", 0, 200, '[{"data":"01/01/2020","valor":"1"}]'), (5, "a", "BCB", 0, 200, '[{"data":"09/01/2020","valor":"5"}]')]
    for landed in (first, first + late, first + late):
        payloads = _payloads(spark, landed)
        got = ingest.incremental_series_refresh(spark, payloads, tmp_dir, datetime.datetime(2030, 1, 1))
        assert rows(got) == rows(cleaning.clean_series(payloads))
    assert spark.read.parquet(os.path.join(tmp_dir, "merged")).count() == 4


def test_runs_with_nothing_to_publish(spark, tmp_dir):
    failed = _payloads(spark, [(1, "a", "BCB", 0, 500, "")])
    status = rows(ingest.ingest_bcb_series(failed, _catalog(spark), tmp_dir), "series_id", "status")
    assert status == [("a", "ERRO"), ("b", "ERRO"), ("c", "ERRO")]
    state = os.path.join(tmp_dir, "state")
    ingest.merge_payload_batch(spark, failed, state)
    assert ingest.read_state_series(spark, state).count() == 0


def test_unchanged_series_are_not_rewritten(spark, tmp_dir):
    first = _payloads(spark, [
        (1, "a", "BCB", 0, 200, '[{"data":"01/01/2020","valor":"1"}]'),
        (2, "b", "BCB", 0, 200, '[{"data":"01/01/2020","valor":"2"}]'),
    ])
    ingest.ingest_bcb_series(first, _catalog(spark), tmp_dir).collect()
    folder_a = os.path.join(tmp_dir, "series", "series_id=a")
    before = sorted(os.listdir(folder_a))
    second = first.union(_payloads(spark, [(3, "b", "BCB", 0, 200, '[{"data":"01/01/2020","valor":"9"}]')]))
    ingest.ingest_bcb_series(second, _catalog(spark), tmp_dir).collect()
    assert sorted(os.listdir(folder_a)) == before
    published = rows(spark.read.parquet(os.path.join(tmp_dir, "series")), "series_id", "value")
    assert published == [("a", 1.0), ("b", 9.0)]


def test_ledger_keeps_no_folder_for_a_series_and_counts_its_last_entry(spark, tmp_dir):
    ledger = f"{tmp_dir}/ledger"
    for prints in ([("a", 1), ("b", 5)], [("a", 2)], [("a", 1)]):
        ingest.record_published(spark.createDataFrame(prints, "series_id string, fingerprint bigint"), ledger)
    assert not [f for f in os.listdir(ledger) if "=" in f]
    now = spark.createDataFrame([("a", 2), ("b", 5), ("c", 3)], "series_id string, fingerprint bigint")
    assert rows(ingest.pending_series(now, ledger), "series_id", "fingerprint") == [("a", 2), ("c", 3)]
