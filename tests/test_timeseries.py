import datetime as dt

from conftest import rows

from macrolens.operators import releases, resilience, timeseries

D = dt.date


def test_horizon_change_null_across_gap(spark):
    df = spark.createDataFrame(
        [("s", D(2020, 1, 1), 100.0), ("s", D(2020, 2, 1), 110.0), ("s", D(2020, 4, 1), 121.0)],
        "series_id string, obs_date date, value double",
    )
    got = {(r.obs_date, r.k): r.change for r in timeseries.horizon_change(df).collect()}
    assert round(got[(D(2020, 2, 1), 1)], 9) == 10.0
    assert got[(D(2020, 4, 1), 1)] is None
    assert round(got[(D(2020, 4, 1), 3)], 9) == 21.0


def test_year_to_date_and_december(spark):
    df = spark.createDataFrame(
        [("s", D(2019, 12, 1), 50.0), ("s", D(2020, 3, 1), 55.0), ("s", D(2020, 12, 1), 0.0), ("s", D(2021, 1, 1), 1.0)],
        "series_id string, obs_date date, value double",
    )
    got = {r.obs_date: r.ytd_change for r in timeseries.year_to_date_change(df).collect()}
    assert round(got[D(2020, 3, 1)], 9) == 10.0 and round(got[D(2020, 12, 1)], 9) == -100.0
    assert got[D(2021, 1, 1)] is None and got[D(2019, 12, 1)] is None


def test_monthly_panel_fills_at_most_max_fill(spark):
    df = spark.createDataFrame(
        [("a", D(2020, 1, 1), 1.0, 1), ("a", D(2020, 6, 1), 6.0, 1), ("b", D(2020, 2, 1), None, 1)],
        "series_id string, month date, value double, n_obs bigint",
    )
    got = {(r.series_id, r.month): (r.value, r.filled) for r in timeseries.monthly_panel(df, 3).collect()}
    assert len(got) == 12
    assert got[("a", D(2020, 4, 1))] == (1.0, True) and got[("a", D(2020, 5, 1))] == (None, False)
    assert got[("b", D(2020, 2, 1))] == (None, False)


def test_point_in_time_ignores_later_releases(spark):
    rel = [
        (1, "s", D(2020, 1, 1), D(2020, 2, 10), 1.0),
        (2, "s", D(2020, 2, 1), D(2020, 3, 10), 2.0),
        (3, "s", D(2020, 1, 1), D(2020, 3, 20), 1.5),   # revision of January after February is out
        (4, "s", D(2020, 2, 1), D(2020, 4, 1), None),   # a null revision released on an as-of date
    ]
    schema = "release_id bigint, series_id string, ref_period date, release_date date, value double"
    df = spark.createDataFrame(rel, schema)
    got = {r.asof_date: (r.ref_period, r.value) for r in releases.point_in_time_join(df, D(2020, 1, 1), D(2020, 5, 1)).collect()}
    assert got == {D(2020, 3, 1): (D(2020, 1, 1), 1.0), D(2020, 4, 1): (D(2020, 2, 1), None), D(2020, 5, 1): (D(2020, 2, 1), None)}
    later = spark.createDataFrame(rel + [(5, "s", D(2020, 3, 1), D(2020, 4, 15), 3.0)], schema)
    again = {r.asof_date: (r.ref_period, r.value) for r in releases.point_in_time_join(later, D(2020, 1, 1), D(2020, 5, 1)).collect()}
    assert again[D(2020, 3, 1)] == got[D(2020, 3, 1)] and again[D(2020, 4, 1)] == got[D(2020, 4, 1)]
    assert again[D(2020, 5, 1)] == (D(2020, 3, 1), 3.0)


def _levels(spark, values):
    return spark.createDataFrame(
        [("b", D(2020 + i // 12, i % 12 + 1, 1), v) for i, v in enumerate(values)], "path string, month date, level double"
    )


def test_stress_threshold_is_exact(spark):
    eps = resilience.stress_periods(_levels(spark, [100.0, 90.0, 95.0, 80.0, 85.0, 100.0, 89.0]))
    got = rows(eps, "episode_no", "start_month", "end_month", "n_months")
    assert got == [(1, D(2020, 2, 1), D(2020, 2, 1), 1), (2, D(2020, 4, 1), D(2020, 5, 1), 2), (3, D(2020, 7, 1), D(2020, 7, 1), 1)]


def test_ranking_puts_null_volatility_last(spark):
    metrics = spark.createDataFrame(
        [(1, "a", 0.01, 0.1), (1, "b", 0.01, None), (1, "c", 0.02, 0.3)],
        "scenario_id int, sector string, mean_return double, volatility double",
    )
    got = rows(resilience.resilience_ranking(metrics), "sector", "return_rank", "vol_rank", "rank_sum", "resilience_rank")
    assert got == [("a", 2, 1, 3, 1), ("b", 2, 3, 5, 3), ("c", 1, 2, 3, 1)]


def test_scenario_tagging_bounds(spark):
    index = spark.createDataFrame(
        [("s", D(2020, m, 1), 1, 0.01, 100.0) for m in range(1, 7)],
        "sector string, month date, n_members bigint, sector_return double, level double",
    )
    scen = spark.createDataFrame(
        [(1, " CRISE ", "a", D(2020, 2, 29), D(2020, 3, 1)), (2, "eleicao", "b", D(2020, 5, 1), None),
         (3, "crise", "c", D(2020, 4, 1), D(2020, 3, 1))],
        "scenario_id int, kind string, name string, start_date date, end_date date",
    )
    got = rows(resilience.tag_scenarios(index, scen), "month", "scenario_id", "kind")
    assert got == [(D(2020, 2, 1), 1, "crise"), (D(2020, 3, 1), 1, "crise"), (D(2020, 5, 1), 2, "eleicao"), (D(2020, 6, 1), 2, "eleicao")]
