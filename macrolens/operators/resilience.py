"""Sector resilience under stress: benchmark drawdowns, stress episodes,
scenario tagging, risk/return metrics and rankings.

All windows are partitioned by a series (the benchmark file, a sector or a
scenario/sector pair) and ordered by month, so each holds at most one row
per calendar month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from macrolens.functions.time import month_index
from macrolens.operators.sectors import SECTOR_INDEX_SQL
from macrolens.operators.timeseries import month_calendar

BENCHMARK_FILE = "/landing/b3/ibovespa_historico_mensal.csv"
DEFAULT_THRESHOLD = 0.10
DEFAULT_TOP_K = 3
RANK_DECIMALS = 6
# Levels are compared as exact decimals: in binary floating point
# 90 <= (1 - 0.10) * 100 is false.
# Narrow enough that the product of a level and a share keeps every decimal.
_EXACT, _SHARE = "decimal(24,10)", "decimal(10,8)"


def correlation(x, y, over=lambda aggregate: aggregate):
    """Pearson correlation of two columns that are null together; null, not an error, when one is constant."""
    return F.try_divide(over(F.covar_samp(x, y)), over(F.stddev_samp(x)) * over(F.stddev_samp(y)))


def benchmark_levels(exports: DataFrame, path: str = BENCHMARK_FILE) -> DataFrame:
    """Non-null monthly levels of the benchmark export."""
    return exports.filter((F.col("path") == path) & F.col("value").isNotNull()).select(
        "path", F.col("obs_date").alias("month"), F.col("value").alias("level")
    )


def benchmark_drawdown(levels: DataFrame) -> DataFrame:
    """Running peak, drawdown and monthly return of the benchmark per month."""
    w = Window.partitionBy("path").orderBy("month")
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    peak = F.max("level").over(running)
    prev_month = F.lag("month").over(w)
    prev_level = F.lag("level").over(w)
    ret = F.when(prev_month == F.add_months("month", -1), F.try_divide(F.col("level"), prev_level) - 1)
    return levels.select(
        "month",
        "level",
        peak.alias("peak"),
        (F.col("level") / peak - 1).alias("drawdown"),
        ret.alias("monthly_return"),
    )


def sector_drawdown(index: DataFrame) -> DataFrame:
    """Running peak and drawdown of every sector index level per month.

    The sector counterpart of the benchmark drawdown: how far each sector
    stands below its own best level. The window holds one row per sector
    and month.
    """
    w = Window.partitionBy("sector").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    peak = F.max("level").over(w)
    return index.select("sector", "month", "level", peak.alias("peak"), (F.col("level") / peak - 1).alias("drawdown"))


def benchmark_relative_drawdown(index: DataFrame, levels: DataFrame) -> DataFrame:
    """How far each sector stands below its own best level relative to the benchmark.

    Months without a positive benchmark level have no relative level; the
    peak carries on through them.
    """
    bench = levels.filter("level > 0").select("month", F.col("level").alias("_bench"))
    w = Window.partitionBy("sector").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    rows = index.join(bench, "month", "left").withColumn("relative_level", F.col("level") / F.col("_bench"))
    rows = rows.withColumn("relative_peak", F.max("relative_level").over(w))
    return rows.select(
        "sector", "month", "relative_level", "relative_peak",
        (F.try_divide("relative_level", "relative_peak") - 1).alias("relative_drawdown"),
    )


def stress_flags(levels: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Benchmark months with peak, drawdown and whether the month is under stress."""
    w = Window.partitionBy("path").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    peak = F.max("level").over(w)
    limit = (F.lit(1) - F.lit(str(threshold)).cast(_SHARE)).cast(_SHARE) * peak.cast(_EXACT)
    return levels.select(
        "path",
        "month",
        "level",
        peak.alias("peak"),
        (F.col("level").cast(_EXACT) <= limit).alias("stress"),
    )


def stress_periods(levels: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Maximal runs of consecutive stress months, numbered from 1 in date order."""
    flags = stress_flags(levels, threshold)
    w = Window.partitionBy("path").orderBy("month")
    starts = F.col("stress") & ~F.coalesce(F.lag("stress").over(w), F.lit(False))
    numbered = flags.withColumn(
        "episode_no",
        F.sum(F.when(starts, 1).otherwise(0)).over(w.rowsBetween(Window.unboundedPreceding, 0)),
    ).filter("stress")
    return numbered.groupBy("episode_no").agg(
        F.min("month").alias("start_month"),
        F.max("month").alias("end_month"),
        F.count("*").cast("int").alias("n_months"),
        F.min(F.col("level") / F.col("peak") - 1).alias("trough_drawdown"),
    ).select(F.col("episode_no").cast("int"), "start_month", "end_month", "n_months", "trough_drawdown")


def stress_months(episodes: DataFrame) -> DataFrame:
    """Every calendar month inside an episode."""
    return month_calendar(episodes, F.col("start_month"), F.col("end_month")).select("month").distinct()


def scenario_months(scenarios: DataFrame, last_month) -> DataFrame:
    """Months overlapping each scenario; an open scenario runs to ``last_month``.

    Expanding each scenario into its months turns the interval match into an
    equi-join on month. A scenario that starts after it ends has no months.
    """
    end = F.coalesce(F.col("end_date"), last_month)
    valid = scenarios.filter(F.col("end_date").isNull() | (F.col("start_date") <= F.col("end_date")))
    return month_calendar(
        valid.select(
            "scenario_id",
            F.lower(F.trim("kind")).alias("kind"),
            F.trunc("start_date", "month").alias("_from"),
            F.trunc(end, "month").alias("_to"),
        ),
        F.col("_from"),
        F.col("_to"),
    ).select("scenario_id", "kind", "month")


def tag_scenarios(index: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Sector months joined to every scenario they overlap (bounds inclusive)."""
    last = index.select(F.max("month")).scalar()
    months = scenario_months(scenarios, last)
    return index.join(months, "month").select("sector", "month", "scenario_id", "kind", "sector_return")


def benchmark_returns(levels: DataFrame) -> DataFrame:
    return benchmark_drawdown(levels).select("month", F.col("monthly_return").alias("bench_return"))


def sector_risk_return(tagged: DataFrame, index: DataFrame, levels: DataFrame) -> DataFrame:
    """Mean, compound and excess return, volatility, beta and drawdown per scenario and sector."""
    sector_w = Window.partitionBy("sector").orderBy("month")
    with_prev = index.select(
        "sector", "month", "n_members", "level",
        F.when(F.lag("month").over(sector_w) == F.add_months("month", -1), F.lag("level").over(sector_w)).alias("prev_level"),
    )
    rows = (
        tagged.join(with_prev, ["sector", "month"])
        .filter(F.col("n_members") > 0)
        .join(benchmark_returns(levels), "month", "left")
    )
    group_w = Window.partitionBy("scenario_id", "sector").orderBy("month")
    seed = F.first("prev_level").over(group_w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    run_max = F.max("level").over(group_w.rowsBetween(Window.unboundedPreceding, 0))
    peak = F.greatest(F.coalesce(seed, run_max), run_max)
    rows = rows.withColumn("_dd", F.col("level") / peak - 1)
    r, b = F.col("sector_return"), F.col("bench_return")
    paired_b = F.when(r.isNotNull(), b)
    return rows.groupBy("scenario_id", "sector").agg(
        F.count("*").alias("n_months"),
        F.avg(r).alias("mean_return"),
        (F.product(1 + r) - 1).alias("compound_return"),
        F.avg(F.when(b.isNotNull(), r - b)).alias("excess_return"),
        F.stddev_samp(r).alias("volatility"),
        F.try_divide(F.covar_samp(r, b), F.when(F.var_samp(paired_b) != 0, F.var_samp(paired_b))).alias("beta"),
        F.min("_dd").alias("max_drawdown"),
    ).select(
        F.col("scenario_id").cast("int"), "sector", "n_months", "mean_return", "compound_return",
        "excess_return", "volatility", "beta", "max_drawdown",
    )


def _ranks(df: DataFrame, partition: list[str]) -> DataFrame:
    def window(*order):
        return Window.partitionBy(*partition).orderBy(*order) if partition else Window.orderBy(*order)

    mean = F.round("mean_return", RANK_DECIMALS)
    vol = F.round("volatility", RANK_DECIMALS)
    ranked = df.withColumn("mean_return", mean).withColumn("volatility", vol)
    ranked = ranked.withColumn(
        "return_rank", F.rank().over(window(F.col("mean_return").desc_nulls_last())).cast("int")
    ).withColumn("vol_rank", F.rank().over(window(F.col("volatility").asc_nulls_last())).cast("int"))
    ranked = ranked.withColumn("rank_sum", (F.col("return_rank") + F.col("vol_rank")).cast("int"))
    return ranked.withColumn("resilience_rank", F.rank().over(window(F.col("rank_sum").asc())).cast("int"))


def resilience_ranking(metrics: DataFrame) -> DataFrame:
    """Within each scenario: return rank plus volatility rank, then the rank of that sum."""
    return _ranks(metrics, ["scenario_id"]).select(
        "scenario_id", "sector", "return_rank", "vol_rank", "rank_sum", "resilience_rank"
    )


def sector_resilience_ranking(index: DataFrame, episodes: DataFrame) -> DataFrame:
    """Which sectors held up best in the benchmark's stress months.

    Returns are computed on the full sector series first, then filtered to
    stress months. The final ranking window runs over one row per sector.
    """
    months = stress_months(episodes)
    active = index.filter(F.col("n_members") > 0).join(months, "month", "left_semi")
    metrics = active.groupBy("sector").agg(
        F.count("*").alias("stress_months"),
        F.avg("sector_return").alias("mean_return"),
        F.stddev_samp("sector_return").alias("volatility"),
    )
    ranked = _ranks(metrics, [])
    return ranked.select(
        "sector", "stress_months", "mean_return", "volatility", "rank_sum",
        F.col("resilience_rank").alias("rank"),
    )


def resilience_persistence(ranking: DataFrame, metrics: DataFrame, scenarios: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Whether sectors that were resilient in one scenario also held up in later ones.

    One row per pair of scenarios, the earlier ended in a month before the
    later began, that share ranked sectors: the correlation of the two ranks,
    and how much more the earlier scenario's ``k`` best sectors returned in the
    later one than the other shared sectors.
    """
    spans = scenarios.select("scenario_id", F.trunc("start_date", "month").alias("_from"), F.trunc("end_date", "month").alias("_to"))
    ranked = ranking.join(spans, "scenario_id")
    earlier = ranked.select("sector", F.col("scenario_id").alias("earlier_scenario_id"), "_to", F.col("resilience_rank").alias("_a"))
    later = ranked.join(metrics.select("scenario_id", "sector", "compound_return"), ["scenario_id", "sector"]).select(
        "sector", F.col("scenario_id").alias("later_scenario_id"), "_from", F.col("resilience_rank").alias("_b"), "compound_return"
    )
    top = F.col("_a") <= k
    varies = (F.min("_a") < F.max("_a")) & (F.min("_b") < F.max("_b"))
    return earlier.join(later, "sector").filter("_to < _from").groupBy("earlier_scenario_id", "later_scenario_id").agg(
        F.count("*").alias("n_sectors"),
        F.when((F.count("*") >= 3) & varies, F.round(correlation(F.col("_a"), F.col("_b")), RANK_DECIMALS)).alias("rank_correlation"),
        (F.avg(F.when(top, F.col("compound_return"))) - F.avg(F.when(~top, F.col("compound_return")))).alias("top_excess_return"),
    )


def sector_recovery_time(index: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Months after each scenario until a sector regains its level from before it.

    ``recovery_month`` is null while the level is not regained or the scenario
    is still open.
    """
    spans = scenarios.filter("end_date IS NULL OR start_date <= end_date").select(
        "scenario_id",
        F.add_months(F.trunc("start_date", "month"), -1).alias("month"),
        F.trunc("end_date", "month").alias("_end"),
    )
    before = index.join(spans, "month").select("scenario_id", "sector", "_end", F.col("level").alias("pre_level"))
    regained = (F.col("month") >= F.col("_end")) & (F.round("level", RANK_DECIMALS) >= F.round("pre_level", RANK_DECIMALS))
    found = before.join(index.select("sector", "month", "level"), "sector").groupBy("scenario_id", "sector", "_end", "pre_level").agg(
        F.min(F.when(regained, F.col("month"))).alias("recovery_month")
    )
    return found.select(
        F.col("scenario_id").cast("int"), "sector", "pre_level", "recovery_month",
        (month_index("recovery_month") - month_index("_end")).cast("int").alias("recovery_months"),
    )


def top_sectors_per_scenario(ranking: DataFrame, scenarios: DataFrame, kind: str | None = None, k: int = DEFAULT_TOP_K) -> DataFrame:
    """The k most resilient sectors of each scenario, optionally of one kind."""
    kinds = scenarios.select("scenario_id", F.lower(F.trim("kind")).alias("kind"))
    rows = ranking.join(kinds, "scenario_id")
    if kind is not None:
        rows = rows.filter(F.col("kind") == kind.strip().lower())
    return rows.filter(F.col("resilience_rank") <= k).select("scenario_id", "kind", "sector", "resilience_rank")


def scenario_benchmark_summary(drawdowns: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Compound return and worst drawdown of the benchmark in each scenario."""
    last = drawdowns.select(F.max("month")).scalar()
    months = scenario_months(scenarios, last)
    rows = drawdowns.join(months, "month")
    return rows.groupBy("scenario_id").agg(
        F.count("*").alias("n_months"),
        (F.product(1 + F.col("monthly_return")) - 1).alias("compound_return"),
        F.min("drawdown").alias("worst_drawdown"),
    ).select(F.col("scenario_id").cast("int"), "n_months", "compound_return", "worst_drawdown")


def next_month_returns(index: DataFrame) -> DataFrame:
    """Sector months with members, with the following month's return when it has members."""
    active = index.filter(F.col("n_members") > 0)
    nxt = active.select(
        "sector", F.add_months("month", -1).alias("month"), F.col("sector_return").alias("next_return")
    )
    return active.join(nxt, ["sector", "month"], "left").select(
        "sector", "month", "sector_return", "next_return"
    )


# Check SQL (DuckDB dialect) over a ``landed_files`` view. The benchmark
# export has no quoted fields, so lines are split on the separator directly.
_BENCHMARK_SQL = r"""
WITH f AS (SELECT decode(content) AS txt FROM landed_files WHERE path = '/landing/b3/ibovespa_historico_mensal.csv'),
l AS (SELECT CASE WHEN contains(txt, ';') THEN ';' ELSE ',' END AS sep,
             unnest(string_split(replace(txt, chr(13), ''), chr(10))) AS line,
             generate_subscripts(string_split(replace(txt, chr(13), ''), chr(10)), 1) AS n FROM f),
x AS (SELECT n, string_split(line, sep) AS f FROM l WHERE trim(line) <> ''),
y AS (SELECT n, trim(f[1]) AS m, trim(f[2]) AS yr, regexp_replace(trim(f[3]), '^"|"$', '', 'g') AS v FROM x
      WHERE regexp_full_match(trim(f[1]), '[0-9]+') AND regexp_full_match(trim(f[2]), '[0-9]+')
        AND CAST(trim(f[1]) AS INTEGER) BETWEEN 1 AND 12),
z AS (SELECT make_date(CAST(yr AS INTEGER), CAST(m AS INTEGER), 1) AS month,
             CASE WHEN v IN ('...', '-', 'X') THEN NULL
                  WHEN regexp_full_match(replace(replace(v, '.', ''), ',', '.'), '-?[0-9]+([.][0-9]+)?')
                  THEN CAST(replace(replace(v, '.', ''), ',', '.') AS DOUBLE) END AS level
      FROM y QUALIFY row_number() OVER (PARTITION BY yr, m ORDER BY n DESC) = 1)
SELECT month, level FROM z WHERE level IS NOT NULL
"""

STRESS_PERIODS_SQL = f"""
WITH b AS ({_BENCHMARK_SQL}),
p AS (SELECT month, level, max(level) OVER (ORDER BY month ROWS UNBOUNDED PRECEDING) AS peak FROM b),
s AS (SELECT *, CAST(level AS DECIMAL(38, 10)) <= CAST(0.9 AS DECIMAL(38, 10)) * CAST(peak AS DECIMAL(38, 10)) AS stress FROM p),
t AS (SELECT *, stress AND NOT coalesce(lag(stress) OVER (ORDER BY month), false) AS starts FROM s),
e AS (SELECT *, sum(CASE WHEN starts THEN 1 ELSE 0 END) OVER (ORDER BY month ROWS UNBOUNDED PRECEDING) AS episode_no FROM t)
SELECT CAST(episode_no AS INTEGER) AS episode_no, min(month) AS start_month, max(month) AS end_month,
       CAST(count(*) AS INTEGER) AS n_months, min(level / peak - 1) AS trough_drawdown
FROM e WHERE stress GROUP BY episode_no
"""

BENCHMARK_DRAWDOWN_SQL = f"""
WITH b AS ({_BENCHMARK_SQL})
SELECT month, level, max(level) OVER w AS peak, level / max(level) OVER w - 1 AS drawdown,
       CASE WHEN lag(month) OVER (ORDER BY month) = CAST(month - INTERVAL 1 MONTH AS DATE)
            THEN level / lag(level) OVER (ORDER BY month) - 1 END AS monthly_return
FROM b WINDOW w AS (ORDER BY month ROWS UNBOUNDED PRECEDING)
"""

# Check SQL (DuckDB dialect) for the resilience chain, over ``trades``,
# ``tickers``, ``scenarios`` and ``landed_files`` views. Scenario overlap is
# written as an interval join here; the Spark job expands scenarios into
# months instead.

TAG_SCENARIOS_SQL = f"""
WITH si AS ({SECTOR_INDEX_SQL}),
sc AS (SELECT scenario_id, lower(trim(kind)) AS kind, start_date, end_date FROM scenarios
       WHERE end_date IS NULL OR start_date <= end_date)
SELECT si.sector, si.month, sc.scenario_id, sc.kind, si.sector_return
FROM si JOIN sc ON si.month <= coalesce(sc.end_date, DATE '9999-12-31')
              AND CAST(si.month + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) >= sc.start_date
"""

SECTOR_RISK_RETURN_SQL = f"""
WITH si AS ({SECTOR_INDEX_SQL}),
prev AS (SELECT *, CASE WHEN lag(month) OVER (PARTITION BY sector ORDER BY month) = CAST(month - INTERVAL 1 MONTH AS DATE)
                        THEN lag(level) OVER (PARTITION BY sector ORDER BY month) END AS prev_level FROM si),
tg AS ({TAG_SCENARIOS_SQL}),
bm AS ({BENCHMARK_DRAWDOWN_SQL}),
r AS (SELECT tg.scenario_id, tg.sector, tg.month, tg.sector_return AS r, p.level, p.prev_level, bm.monthly_return AS b
      FROM tg JOIN prev p ON p.sector = tg.sector AND p.month = tg.month
      LEFT JOIN bm ON bm.month = tg.month
      WHERE p.n_members > 0),
dd AS (SELECT *, level / greatest(coalesce(first_value(prev_level) OVER g, 0),
                                  max(level) OVER (PARTITION BY scenario_id, sector ORDER BY month ROWS UNBOUNDED PRECEDING)) - 1 AS d
       FROM r WINDOW g AS (PARTITION BY scenario_id, sector ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))
SELECT CAST(scenario_id AS INTEGER) AS scenario_id, sector, count(*) AS n_months, avg(r) AS mean_return,
       product(1 + r) - 1 AS compound_return, avg(r - b) AS excess_return, stddev_samp(r) AS volatility,
       CASE WHEN var_samp(b) <> 0 THEN covar_samp(r, b) / var_samp(b) END AS beta, min(d) AS max_drawdown
FROM dd GROUP BY scenario_id, sector
"""

_RANKS_SQL = """
SELECT *, CAST(return_rank + vol_rank AS INTEGER) AS rank_sum,
       CAST(rank() OVER (PARTITION BY {part} ORDER BY return_rank + vol_rank) AS INTEGER) AS resilience_rank
FROM (SELECT *, CAST(rank() OVER (PARTITION BY {part} ORDER BY mean_return DESC NULLS LAST) AS INTEGER) AS return_rank,
                CAST(rank() OVER (PARTITION BY {part} ORDER BY volatility ASC NULLS LAST) AS INTEGER) AS vol_rank
      FROM (SELECT * REPLACE (round(mean_return, 6) AS mean_return, round(volatility, 6) AS volatility) FROM m))
"""

RESILIENCE_RANKING_SQL = f"""
WITH m AS ({SECTOR_RISK_RETURN_SQL})
SELECT scenario_id, sector, return_rank, vol_rank, rank_sum, resilience_rank
FROM ({_RANKS_SQL.format(part="scenario_id")})
"""

SECTOR_RESILIENCE_RANKING_SQL = f"""
WITH si AS ({SECTOR_INDEX_SQL}),
ep AS ({STRESS_PERIODS_SQL}),
sm AS (SELECT DISTINCT CAST(unnest(generate_series(start_month, end_month, INTERVAL 1 MONTH)) AS DATE) AS month FROM ep),
m AS (SELECT sector, count(*) AS stress_months, avg(sector_return) AS mean_return, stddev_samp(sector_return) AS volatility
      FROM si WHERE n_members > 0 AND month IN (SELECT month FROM sm) GROUP BY sector)
SELECT sector, stress_months, mean_return, volatility, rank_sum, resilience_rank AS rank
FROM ({_RANKS_SQL.format(part="1")})
"""

SCENARIO_BENCHMARK_SQL = f"""
WITH bm AS ({BENCHMARK_DRAWDOWN_SQL}),
sc AS (SELECT scenario_id, start_date, end_date FROM scenarios WHERE end_date IS NULL OR start_date <= end_date)
SELECT CAST(sc.scenario_id AS INTEGER) AS scenario_id, count(*) AS n_months, product(1 + bm.monthly_return) - 1 AS compound_return,
       min(bm.drawdown) AS worst_drawdown
FROM bm JOIN sc ON bm.month <= coalesce(sc.end_date, DATE '9999-12-31')
              AND CAST(bm.month + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) >= sc.start_date
GROUP BY sc.scenario_id
"""

SECTOR_DRAWDOWN_SQL = f"""
WITH si AS ({SECTOR_INDEX_SQL})
SELECT sector, month, level, max(level) OVER w AS peak, level / max(level) OVER w - 1 AS drawdown
FROM si WINDOW w AS (PARTITION BY sector ORDER BY month ROWS UNBOUNDED PRECEDING)
"""

TOP_SECTORS_PER_SCENARIO_SQL = f"""
WITH r AS ({RESILIENCE_RANKING_SQL})
SELECT r.scenario_id, lower(trim(s.kind)) AS kind, r.sector, r.resilience_rank
FROM r JOIN scenarios s ON r.scenario_id = s.scenario_id
WHERE r.resilience_rank <= 3
"""
