"""Months, thresholds and stored state at their edges."""

import datetime as dt

from macrolens.operators import models, resilience
from macrolens.plans.ingest import _run_of_inputs


def test_sector_months_before_the_first_release_have_null_features(spark):
    index = spark.createDataFrame(
        [("energy", dt.date(2002, m, 1), 0.01, 1.0 + m, 3) for m in (5, 6)],
        "sector string, month date, sector_return double, level double, n_members long")
    releases = spark.createDataFrame(
        [(1, "selic", dt.date(2003, 1, 1), dt.date(2003, 2, 10), 1.5)], "release_id long, series_id string, ref_period date, release_date date, value double")
    rows = models.feature_panel(index, releases).collect()
    assert {r.month for r in rows} >= {dt.date(2002, 5, 1)} and all(r.known_value is None for r in rows)


def test_stress_threshold_is_exact(spark):
    months = [(dt.date(2020, m, 1), level) for m, level in ((1, 1.0), (2, 0.9000004), (3, 0.9), (4, 0.8999999))]
    levels = spark.createDataFrame([("p", m, v) for m, v in months], "path string, month date, level double")
    flags = {r.month.month: r.stress for r in resilience.stress_flags(levels).collect()}
    assert flags == {1: False, 2: False, 3: True, 4: True}


def test_step_markers_follow_the_inputs(spark, tmp_dir):
    def run(ids):
        payloads = spark.createDataFrame([(i, "a", 200, dt.datetime(2024, 1, 1)) for i in ids], "response_id long, series_id string, http_status int, fetched_at timestamp")
        catalog = spark.createDataFrame([("a",)], "series_id string")
        landed = spark.createDataFrame([("f", dt.datetime(2024, 1, 1), 3)], "path string, modification_time timestamp, length long")
        return _run_of_inputs(tmp_dir, payloads, catalog, landed)

    first = run([1])
    assert run([1]) == first and run([1, 2]) != first and run([1]) != first
