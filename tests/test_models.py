"""Model jobs on synthetic inputs with known structure (made up for the tests)."""

import datetime as dt

import numpy as np

from macrolens.operators import models

IDX = "sector string, month date, n_members bigint, sector_return double, level double"
REL = "release_id bigint, series_id string, ref_period date, release_date date, value double"


def _months(n, start=dt.date(2010, 1, 1)):
    return [dt.date(start.year + (start.month - 1 + i) // 12, (start.month - 1 + i) % 12 + 1, 1) for i in range(n)]


def _macro(spark, months, values):
    # One macro series, released on the first day of each month.
    rows = [(i, "m", m, m, float(v)) for i, (m, v) in enumerate(zip(months, values))]
    return spark.createDataFrame(rows, REL)


def _sector_rows(returns, start=dt.date(2010, 1, 1)):
    """Index rows of sectors with the given monthly returns."""
    rows = []
    for sector, values in returns.items():
        level = 100.0
        for month, value in zip(_months(len(values), start), values):
            level *= 1 + value
            rows.append((sector, month, 3, float(value), level))
    return rows


def _brute_forecast(returns, macro, i):
    """Forecast of one sector at month i by the one-signal models, from pairs before i."""
    y = np.array(returns[1 : i + 1])
    adds = []
    for signal in (returns, macro):
        x = np.array(signal[:i])
        r = np.corrcoef(x, y)[0, 1]
        kept = max(0.0, 1 - (1 - r * r) / (r * r * (len(x) - 2)))
        adds.append(kept * r * y.std(ddof=1) * np.clip((signal[i] - x.mean()) / x.std(ddof=1), -2, 2))
    return y.mean() * max(0.0, 1 - y.var(ddof=1) / (len(y) * y.mean() ** 2)) + np.mean(adds)


def test_walk_forward_matches_brute_force_and_beats_the_mean(spark):
    months = _months(60)
    rng = np.random.default_rng(7)
    macro = rng.normal(size=len(months)).tolist()
    returns = {s: [0.0] + [0.03 * macro[i - 1] + shift + 0.01 * rng.normal() for i in range(1, len(months))]
               for s, shift in (("a", 0.01), ("b", -0.01))}
    index = spark.createDataFrame(_sector_rows(returns), IDX)
    got = models.walk_forward_backtest(index, _macro(spark, months, macro), min_months=10).collect()
    assert len(got) == 2 * (len(months) - 10)
    error = mean_error = 0.0
    for row in got:
        i = months.index(row.month)
        assert row.n_train == i
        assert abs(row.prediction - _brute_forecast(returns[row.sector], macro, i)) < 1e-9
        if row.actual is not None:
            error += (row.prediction - row.actual) ** 2
            mean_error += (np.mean(returns[row.sector][1 : i + 1]) - row.actual) ** 2
    assert error < 0.6 * mean_error


def test_walk_forward_with_constant_signals_is_the_mean(spark):
    index = spark.createDataFrame(_sector_rows({"a": [0.01] * 20}), IDX)
    got = models.walk_forward_backtest(index, _macro(spark, _months(20), [5.0] * 20), min_months=10).collect()
    assert got and all(abs(r.prediction - 0.01) < 1e-12 for r in got)


def test_macro_sensitivity(spark):
    macro = [1.0, 2.0, 4.0, 4.0, 7.0, 7.0]
    returns = [0.0, 0.01, 0.02, 0.0, 0.03, 0.0]
    index = spark.createDataFrame(_sector_rows({"a": returns, "flat": [0.0] * 6}), IDX)
    # The last month is under stress.
    stress = spark.createDataFrame([(dt.date(2010, 6, 1), dt.date(2010, 6, 1))], "start_month date, end_month date")
    got = {(r.sector, r.in_stress): r for r in models.sector_macro_sensitivity(index, _macro(spark, _months(6), macro), stress).collect()}
    calm = got["a", False]
    assert calm.n_months == 4 and abs(calm.slope - 0.01) < 1e-12 and abs(calm.correlation - 1) < 1e-12
    assert got["a", True].n_months == 1 and got["a", True].slope is None
    assert got["flat", False].correlation is None and got["flat", False].slope == 0


def test_resilience_model_generalises_to_later_months(spark):
    months = _months(60)
    rng = np.random.default_rng(3)
    macro = rng.normal(size=len(months))
    # Sector excess return next month is driven by this month's macro value.
    idx_rows, bench = [], []
    for s, shift in (("a", 0.02), ("b", -0.02)):
        lv = 100.0
        for i, m in enumerate(months):
            r = 0.0 if i == 0 else float(0.05 * macro[i - 1] + shift)
            lv *= 1 + r
            idx_rows.append((s, m, 2, r, lv))
    lv = 1000.0
    for m in months:
        bench.append(("b3", m, lv))
    index = spark.createDataFrame(idx_rows, IDX)
    levels = spark.createDataFrame(bench, "path string, month date, level double")
    out = models.resilience_model(index, _macro(spark, months, macro), levels).toPandas()
    test = out[out.split == "test"]
    assert len(test) > 10 and set(out.split) == {"train", "test"}
    assert out[out.split == "train"].month.max() < test.month.min()
    assert np.abs(test.prediction - test.label).mean() < 0.1 * np.abs(test.label).mean() + 0.005


def test_stress_classifier_generalises_to_later_months(spark):
    months = _months(80)
    rng = np.random.default_rng(5)
    macro = rng.normal(size=len(months))
    # The benchmark falls 30% below its peak in the month after a low macro value.
    levels, lv = [], 100.0
    for i, m in enumerate(months):
        stressed = i > 0 and macro[i - 1] < -0.3
        levels.append(("b3", m, 60.0 if stressed else 100.0))
    out = models.stress_month_classifier(_macro(spark, months, macro),
                                         spark.createDataFrame(levels, "path string, month date, level double")).toPandas()
    test = out[out.split == "test"]
    assert len(test) > 5
    assert ((test.probability > 0.5) == (test.label > 0.5)).mean() >= 0.8


def test_macro_vectors_stand_for_all_series_and_stay_short(spark):
    months = _months(8)
    known = np.random.default_rng(2).normal(size=(40, 8))
    known[3] = 5.0
    values = [(f"s{i}", m, float(v)) for i, row in enumerate(known) for m, v in zip(months, row) if i != 7 or m > months[2]]
    values += [("s7", m, None) for m in months[:3]]
    rows = spark.createDataFrame([(m,) for m in months] + [(months[1],)], "month date")
    got = models.macro_components(spark.createDataFrame(values, "series_id string, month date, value double"), rows, months[6]).orderBy("month").collect()
    found = np.array([r.macro.toArray() for r in got])
    assert found.shape[1] <= len(months)
    # The second month has two rows.
    known[7, :3] = known[7, 3:6].mean()
    train = known[:, [0, 1, 1, 2, 3, 4, 5]]
    deviation = train.std(axis=1, ddof=1)
    deviation[3] = np.inf
    scaled = ((known - train.mean(axis=1)[:, None]) / deviation[:, None]).T
    assert np.allclose(found @ found.T, scaled @ scaled.T, atol=1e-6)


def test_stress_classifier_takes_series_that_begin_late(spark):
    months = _months(40)
    macro = [(-1.0) ** (i // 3) for i in range(40)]
    levels = [("b3", m, 60.0 if i and macro[i - 1] < 0 else 100.0) for i, m in enumerate(months)]
    late = spark.createDataFrame([(100, "late", months[-2], months[-2], 1.0)], REL)
    out = models.stress_month_classifier(_macro(spark, months, macro).union(late), spark.createDataFrame(levels, "path string, month date, level double")).collect()
    assert len(out) == 40 and all((r.probability > 0.5) == (r.label > 0.5) for r in out if r.split == "train" and r.month >= months[0])
