"""Recovery, persistence, late publications and requests to repeat, on small hand-made rows."""

import datetime as dt

from conftest import rows
from macrolens.operators import releases, resilience
from macrolens.plans import jobs
from macrolens.sources import catalog

D = dt.date
IDX = "sector string, month date, level double"
SCENARIOS = "scenario_id int, start_date date, end_date date"


def _index(spark, **levels):
    return spark.createDataFrame([(s, D(2020, i + 1, 1), float(v)) for s, values in levels.items() for i, v in enumerate(values)], IDX)


def test_relative_drawdown_ignores_market_wide_falls(spark):
    levels = spark.createDataFrame([(D(2020, 1, 1), 10.0), (D(2020, 2, 1), 5.0), (D(2020, 3, 1), 0.0), (D(2020, 4, 1), 10.0)], "month date, level double")
    got = rows(resilience.benchmark_relative_drawdown(_index(spark, a=[100, 50, 50, 50]), levels), "month", "relative_peak", "relative_drawdown")
    assert got == [(D(2020, 1, 1), 10.0, 0.0), (D(2020, 2, 1), 10.0, 0.0), (D(2020, 3, 1), 10.0, None), (D(2020, 4, 1), 10.0, -0.5)]


def test_recovery_time(spark):
    index = _index(spark, back=[100, 80, 90, 95, 100], never=[100, 80, 80, 80, 80])
    scenarios = spark.createDataFrame(
        [(1, D(2020, 2, 10), D(2020, 3, 5)), (2, D(2020, 2, 1), None), (3, D(2020, 4, 1), D(2020, 3, 1)), (4, D(2020, 1, 1), D(2020, 3, 1))], SCENARIOS)
    got = rows(resilience.sector_recovery_time(index, scenarios), "scenario_id", "sector", "recovery_month", "recovery_months")
    assert got == [(1, "back", D(2020, 5, 1), 2), (1, "never", None, None), (2, "back", None, None), (2, "never", None, None)]


def test_persistence_of_ranks(spark):
    ranking = spark.createDataFrame([(s, n, r) for s in (1, 2) for n, r in zip("abcd", (1, 2, 3, 4))] + [(3, "a", 1)],
                                    "scenario_id int, sector string, resilience_rank int")
    metrics = spark.createDataFrame([(s, n, v) for s in (1, 2) for n, v in zip("abcd", (0.5, 0.5, 0.5, 0.25))] + [(3, "a", 0.1)],
                                    "scenario_id int, sector string, compound_return double")
    scenarios = spark.createDataFrame([(1, D(2019, 1, 1), D(2019, 3, 31)), (2, D(2019, 4, 1), None), (3, D(2019, 3, 31), D(2019, 4, 2))], SCENARIOS)
    assert rows(resilience.resilience_persistence(ranking, metrics, scenarios)) == [(1, 2, 4, 1.0, 0.25)]


def test_late_publications(spark):
    first = spark.createDataFrame([("s", D(2020, m, 1), D(2020, m, 28) + dt.timedelta(days=60 if m == 10 else 20)) for m in range(1, 11)],
                                  "series_id string, ref_period date, release_date date")
    none = spark.createDataFrame([], "series_id string, native_frequency string")
    assert rows(releases.release_calendar_check(first, none)) == [("s", D(2020, 10, 1), D(2020, 12, 27), 57, 19, 38)]


def test_requests_to_repeat(spark):
    known = spark.createDataFrame([("a", "BCB"), ("b", "BCB"), ("t", "IBGE"), ("u", "IBGE"), ("x", "B3")], "series_id string, source string")
    responses = spark.createDataFrame([
        (1, "a", D(2012, 1, 1), D(2016, 12, 31), True, None),
        (2, "a", D(2016, 6, 1), D(2017, 12, 31), True, None),
        (3, "a", D(2018, 1, 1), D(2018, 12, 31), False, "http_error"),
        (4, "a", D(2018, 12, 31), D(2019, 12, 31), False, "blank_body"),
        (5, "a", D(2019, 1, 1), D(2020, 12, 31), True, None),
        (6, "a", D(2018, 2, 1), None, True, None),
        (7, "t", None, None, False, "not_json_array"),
    ], "response_id long, series_id string, block_start date, block_end date, accepted boolean, reason string")
    failed = spark.createDataFrame([("t",)], "series_id string")
    got = rows(catalog.retry_manifest(responses, known, failed, D(2020, 12, 31)))
    assert got == [
        ("a", "BCB", D(2018, 1, 1), D(2018, 12, 31), "blank_body"),
        ("b", "BCB", D(2012, 1, 1), D(2016, 12, 31), None),
        ("b", "BCB", D(2017, 1, 1), D(2020, 12, 31), None),
        ("t", "IBGE", None, None, "not_json_array"),
    ]


def test_requests_to_repeat_from_landed_responses(spark, tmp_dir):
    spark.createDataFrame([("a", "BCB"), ("good", "IBGE"), ("empty", "IBGE"), ("silent", "IBGE"), ("broken", "IBGE"), ("x", "B3")],
                          "series_id string, source string").write.parquet(f"{tmp_dir}/series_catalog.parquet")
    # Response bodies made up for this test.
    landed = dt.datetime(2026, 7, 1)
    spark.createDataFrame([
        (1, "a", "BCB", 0, D(2012, 1, 1), D(2024, 12, 31), 200, "[]", landed),
        (2, "a", "BCB", 1, D(2025, 1, 1), D(2026, 6, 30), 500, "", landed),
        (3, "good", "IBGE", None, None, None, 200, '[{"V": "Valor"}, {"V": "1"}]', landed),
        (4, "empty", "IBGE", None, None, None, 200, '[{"V": "Valor"}]', landed),
        (5, "broken", "IBGE", None, None, None, 200, "<html>", landed),
    ], "response_id long, series_id string, source string, block_no int, block_start date, block_end date, http_status int, body string, fetched_at timestamp",
    ).write.parquet(f"{tmp_dir}/payloads.parquet")
    assert rows(jobs.retry_manifest_job(spark, tmp_dir)) == [
        ("a", "BCB", D(2025, 1, 1), D(2026, 6, 30), "http_error"),
        ("broken", "IBGE", None, None, "not_json_array"),
        ("empty", "IBGE", None, None, None),
        ("silent", "IBGE", None, None, None),
    ]
