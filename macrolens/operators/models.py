"""Point-in-time feature panels and the resilience models built on them."""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.ml.regression import LinearRegression
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from macrolens.functions.time import month_index
from macrolens.operators.releases import ASOF_END, ASOF_START, point_in_time_values
from macrolens.operators.resilience import benchmark_drawdown, correlation, next_month_returns, stress_flags, stress_months


def feature_panel(index: DataFrame, releases: DataFrame) -> DataFrame:
    """Long panel: sector month, macro series, value known at the month's start.

    Every series appears in every sector month, with null before its first
    release; the panel is as large as its definition, no larger.
    """
    known = _known_by_month(index, releases).select(
        "series_id", "month", F.col("value").alias("known_value"), F.col("ref_period").alias("known_period")
    )
    return next_month_returns(index).join(known, "month").select(
        "sector", "month", "series_id", "known_value", "known_period", "sector_return", "next_return"
    )


def _known_by_month(index: DataFrame, releases: DataFrame) -> DataFrame:
    """The value of every series known at the start of each month, from the month before the index begins to its last."""
    low, high = index.agg(F.add_months(F.min("month"), -1), F.max("month")).first()
    if low is None:
        low, high = ASOF_START, ASOF_END
    return point_in_time_values(releases, low, high, complete=True).withColumnRenamed("asof_date", "month")


def sector_macro_sensitivity(index: DataFrame, releases: DataFrame, episodes: DataFrame) -> DataFrame:
    """How sector returns follow news in each macro series, inside and outside benchmark stress.

    News is the change of the value known at the start of the month since the
    start of the month before. Correlation and slope need three months and
    news that varies.
    """
    w = Window.partitionBy("series_id").orderBy("month")
    news = _known_by_month(index, releases).select(
        "series_id", "month", F.round(F.col("value") - F.lag("value").over(w), 6).alias("change")
    ).filter("change IS NOT NULL")
    active = index.filter("n_members > 0").select("sector", "month", "sector_return")
    stress = stress_months(episodes).withColumn("_stress", F.lit(True))
    rows = active.join(stress, "month", "left").join(news, "month").withColumn("in_stress", F.coalesce("_stress", F.lit(False)))
    x, y = F.col("change"), F.col("sector_return")
    enough = (F.count("*") >= 3) & (F.min(x) < F.max(x))
    return rows.groupBy("sector", "series_id", "in_stress").agg(
        F.count("*").alias("n_months"),
        F.when(enough & (F.min(y) < F.max(y)), correlation(x, y)).alias("correlation"),
        F.when(enough, F.try_divide(F.covar_samp(x, y), F.var_samp(x))).alias("slope"),
    )


TRAIN_FRACTION = 0.8
MIN_TRAIN_MONTHS = 24
MAX_DEVIATIONS = 2.0


def macro_components(known: DataFrame, rows: DataFrame, cutoff) -> DataFrame:
    """One vector for each month of ``rows`` that stands for the known values of all macro series.

    Values are scaled by their mean and deviation over the rows before
    ``cutoff``; a missing value counts as the mean. The vectors have the
    same products with each other as the scaled values of all series, so a model
    with a quadratic penalty predicts the same from them. They are never longer
    than there are months, however many series there are.
    """
    months = rows.groupBy("month").agg(F.count_if(F.col("month") < cutoff).alias("n"))
    order = sorted(r["month"] for r in months.select("month").collect())
    of_series = Window.partitionBy("series_id")
    n, x = F.col("n"), F.nanvl("value", F.lit(None).cast("double"))
    centred = known.join(F.broadcast(months), "month").withColumn("x", x).withColumn(
        "x", F.col("x") - F.try_divide(F.sum(n * F.col("x")).over(of_series), F.sum(F.when(F.col("x").isNotNull(), n)).over(of_series))
    )
    # Every series has a row for every month, so the sum of ``n`` counts all rows before the cutoff.
    deviation = F.sqrt(F.try_divide(F.sum(n * F.col("x") * F.col("x")).over(of_series), F.sum(n).over(of_series) - 1))
    scaled = centred.select("series_id", "month", F.coalesce(F.try_divide("x", deviation), F.lit(0.0)).alias("x"))
    by_month = F.transform(F.array_sort(F.collect_list(F.struct("month", "x"))), lambda v: v["x"])
    series = scaled.groupBy("series_id").agg(array_to_vector(by_month).alias("values")).select("values")
    parts = RowMatrix(MLUtils.convertVectorColumnsFromML(series, "values"), numCols=len(order)).computeSVD(len(order))
    # A last rotation spreads the variance over all columns, as solvers converge slowly if it differs much.
    size = len(parts.s)
    angles = 2 * np.pi / size * np.outer(np.arange(size), np.arange(size))
    vectors = parts.V.toArray() * parts.s.toArray() @ (np.cos(angles) + np.sin(angles)) / np.sqrt(size)
    return rows.sparkSession.createDataFrame(
        [(month, Vectors.dense(vector)) for month, vector in zip(order, vectors)], StructType([StructField("month", DateType()), StructField("macro", VectorUDT())])
    )


def chronological_cutoff(df: DataFrame, fraction: float = TRAIN_FRACTION):
    """A scalar month: rows before it train, rows from it on are scored."""
    return df.select(F.percentile_approx(month_index("month"), fraction).alias("_m")).select(
        F.make_date((F.col("_m") / 12).cast("int"), (F.col("_m") % 12 + 1).cast("int"), F.lit(1))
    ).scalar()


def _fit_and_score(rows: DataFrame, known: DataFrame, estimator, fraction: float, number: str | None = None, category: str | None = None) -> DataFrame:
    """Fit on the rows before the chronological cutoff and score every row.

    Features are the macro values ``known`` in the row's month and, if given, a
    ``number``, whose gaps are filled with its mean, and a ``category``, which
    enters as one-hot fixed effects. All are scaled on the training rows, so
    ``estimator`` must not scale them again.
    """
    cutoff = chronological_cutoff(rows, fraction)
    df = rows.join(F.broadcast(macro_components(known, rows, cutoff)), "month")
    stages, inputs = [], ["macro"]
    if number and category:
        stages = [
            Imputer(inputCols=[number], outputCols=[f"{number}_i"], strategy="mean"),
            StringIndexer(inputCol=category, outputCol=f"{category}_idx", handleInvalid="keep"),
            OneHotEncoder(inputCols=[f"{category}_idx"], outputCols=[f"{category}_vec"], handleInvalid="keep"),
            VectorAssembler(inputCols=[f"{number}_i", f"{category}_vec"], outputCol="own", handleInvalid="keep"),
            StandardScaler(inputCol="own", outputCol="own_scaled"),
        ]
        inputs.append("own_scaled")
    assembler = VectorAssembler(inputCols=inputs, outputCol="features")
    model = Pipeline(stages=[*stages, assembler, estimator]).fit(df.filter(F.col("month") < cutoff))
    split = F.when(F.col("month") < cutoff, F.lit("train")).otherwise(F.lit("test"))
    return model.transform(df).withColumn("split", split)


def resilience_model(index: DataFrame, releases: DataFrame, levels: DataFrame, fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Linear model of next-month sector excess return on point-in-time macro values.

    The label is the sector's next-month return minus the benchmark's; the
    features are the sector's return this month, the macro values known at
    the start of the month and sector fixed effects. Months before the
    chronological cutoff train the model; later months are scored.
    """
    bench = benchmark_drawdown(levels).select(
        F.add_months("month", -1).alias("month"), F.col("monthly_return").alias("bench_next")
    )
    rows = next_month_returns(index).join(bench, "month").withColumn("label", F.col("next_return") - F.col("bench_next")).filter(
        F.col("label").isNotNull()
    )
    estimator = LinearRegression(regParam=0.01, labelCol="label", standardization=False)
    scored = _fit_and_score(rows, _known_by_month(index, releases), estimator, fraction, "sector_return", "sector")
    return scored.select("sector", "month", "split", "label", "prediction")


def stress_month_classifier(releases: DataFrame, levels: DataFrame, fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Logistic model of whether next month is a benchmark stress month, for every month of the benchmark but its last."""
    flags = stress_flags(levels).select(
        F.add_months("month", -1).alias("month"), F.col("stress").cast("double").alias("label")
    )
    scored = _fit_and_score(flags, _known_by_month(flags, releases), LogisticRegression(regParam=0.01, standardization=False), fraction)
    return scored.select(
        "month", "split", "label", vector_to_array("probability")[1].alias("probability"), "prediction"
    )


def walk_forward_backtest(index: DataFrame, releases: DataFrame, min_months: int = MIN_TRAIN_MONTHS) -> DataFrame:
    """Predict each sector's next return month by month, from what was known at the time.

    Every month, the sector's next return is regressed on each signal alone:
    its return this month, and every macro value known at the month's start.
    The forecast is the sector's mean return so far plus the average of what
    the signals add. Combining one-signal models keeps many signals from
    overfitting few months, and the work grows in proportion to the signals.

    A signal is scaled by its past mean and deviation and limited to
    ``MAX_DEVIATIONS``. Mean and slopes shrink by what chance alone would
    explain (positive-part James-Stein), judged on past months only. The forecast for
    month m uses outcomes known at its end, so rows up to m-1; it starts after
    ``min_months`` such months. Sectors are ranked by forecast.
    """
    panel = feature_panel(index, releases).select("sector", "month", "series_id", F.col("known_value").alias("x"), "next_return")
    own = next_month_returns(index).select("sector", "month", F.lit(None).cast("string").alias("series_id"), F.col("sector_return").alias("x"), "next_return")
    # One row per month in each window.
    past = Window.partitionBy("sector", "series_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    both = F.col("x").isNotNull() & F.col("next_return").isNotNull()
    x, y = F.when(both, F.col("x")), F.when(both, F.col("next_return"))
    signals = panel.unionByName(own).select(
        "sector", "month", "series_id", "x", "next_return",
        F.count("next_return").over(past).alias("n_train"), F.avg("next_return").over(past).alias("mean_return"),
        F.var_samp("next_return").over(past).alias("variance"),
        F.count(x).over(past).alias("n"), F.avg(x).over(past).alias("mean_x"), F.stddev_samp(x).over(past).alias("dev_x"),
        F.stddev_samp(y).over(past).alias("dev_y"), correlation(x, y, lambda aggregate: aggregate.over(past)).alias("r"),
    ).filter(F.col("n_train") >= min_months)
    mean = F.col("mean_return")
    typical = mean * F.greatest(F.lit(0.0), 1 - F.try_divide("variance", F.col("n_train") * mean * mean))
    r2 = F.col("r") * F.col("r")
    kept = F.greatest(F.lit(0.0), 1 - F.try_divide(1 - r2, r2 * (F.col("n") - 2)))
    scaled = F.try_divide(F.col("x") - F.col("mean_x"), F.col("dev_x"))
    limited = F.greatest(F.lit(-MAX_DEVIATIONS), F.least(F.lit(MAX_DEVIATIONS), scaled))
    usable = (F.col("n") >= min_months) & F.col("x").isNotNull() & (F.col("dev_x") > 0) & (r2 > 0)
    forecasts = signals.withColumn("adds", F.when(usable, kept * F.col("r") * F.col("dev_y") * limited)).groupBy("sector", "month").agg(
        F.max("n_train").alias("n_train"),
        (F.max(F.when(mean == 0, 0.0).otherwise(typical)) + F.coalesce(F.avg("adds"), F.lit(0.0))).alias("prediction"),
        F.max("next_return").alias("actual"),
    )
    rank_w = Window.partitionBy("month").orderBy(F.col("prediction").desc())
    return forecasts.select(
        "month", "sector", "n_train", "prediction", "actual", F.rank().over(rank_w).cast("int").alias("predicted_rank")
    )


# Check SQL (DuckDB dialect) over ``trades``, ``tickers`` and ``releases`` views.
def feature_panel_sql() -> str:
    from macrolens.operators.releases import POINT_IN_TIME_SQL
    from macrolens.operators.sectors import SECTOR_INDEX_SQL

    return f"""
WITH si AS ({SECTOR_INDEX_SQL}),
a AS (SELECT * FROM si WHERE n_members > 0),
nx AS (SELECT a.sector, a.month, a.sector_return, b.sector_return AS next_return
       FROM a LEFT JOIN a AS b ON b.sector = a.sector AND b.month = CAST(a.month + INTERVAL 1 MONTH AS DATE)),
pit AS ({POINT_IN_TIME_SQL}),
g AS (SELECT nx.*, unnest((SELECT list(DISTINCT series_id) FROM releases)) AS series_id FROM nx)
SELECT g.sector, g.month, g.series_id, pit.value AS known_value, pit.ref_period AS known_period, g.sector_return, g.next_return
FROM g LEFT JOIN pit ON pit.series_id = g.series_id AND pit.asof_date = g.month
"""
