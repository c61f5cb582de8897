"""One monthly table of all sources, from which analysis and models start."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrolens.functions.text import fold_label, fold_text
from macrolens.operators import selection
from macrolens.operators.quality import name_stems
from macrolens.operators.timeseries import resample_monthly
from macrolens.sources.files import base_name

#: End of the folded labels of columns that hold codes.
CODE_LABEL = "(codigo)"
QUARTERLY = "trimestral"


def table_measures(cells: DataFrame) -> DataFrame:
    """What each row of a statistics table measures: its codes but the period's, joined with ``/`` in column order."""
    period = selection.period_columns(cells)
    columns = selection.table_columns(cells).filter(fold_text("column_name").endswith(CODE_LABEL)).join(period, "series_id", "left")
    codes = columns.filter(~F.col("column_name").eqNullSafe(F.col("period_column"))).groupBy("series_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("column_pos", "column_name"))), lambda c: c["column_name"]).alias("codes")
    )
    coded = cells.join(codes, "series_id", "left").withColumn("place", F.array_position("codes", F.col("column_name")))
    # Other cells count too, so that a row without any code keeps its place.
    known = F.collect_list(F.when(F.col("place") > 0, F.struct("place", "cell")))
    found = coded.groupBy("series_id", "row_no").agg(known.alias("known"), F.first("codes").alias("codes"))
    cell = F.transform(F.sequence(F.lit(1), F.size("codes")), lambda n: F.coalesce(F.get(F.filter("known", lambda k: k["place"] == n), F.lit(0))["cell"], F.lit("")))
    return found.select("series_id", "row_no", F.when(F.size("codes") > 0, F.array_join(cell, "/")).otherwise(F.lit("")).alias("measure"))


def table_months(cells: DataFrame, catalog: DataFrame) -> DataFrame:
    """Selected rows of statistics tables by measure and month; a quarter's value stands in its three months.

    Of rows with the same measure and month the last one counts.
    """
    dated = selection.period_to_date(cells, catalog).filter("period_date is not null").select("series_id", "row_no", "period_date")
    rows = selection.select_indicators(cells).select("series_id", "row_no", "valor_numerico").join(dated, ["series_id", "row_no"]).join(table_measures(cells), ["series_id", "row_no"])
    quarterly = catalog.select("series_id", (fold_label("native_frequency") == QUARTERLY).alias("quarterly"))
    months = F.when(F.col("quarterly"), F.array(*[F.add_months("period_date", i) for i in range(3)])).otherwise(F.array("period_date"))
    spread = rows.join(quarterly, "series_id").select("series_id", "measure", F.explode(months).alias("month"), "row_no", "valor_numerico")
    return spread.groupBy("series_id", "measure", "month").agg(F.max(F.struct("row_no", "valor_numerico"))["valor_numerico"].alias("value"))


def export_months(exports: DataFrame, catalog: DataFrame) -> DataFrame:
    """Monthly observations of each exchange series, from the first file named ``<series_id>.*``.

    Series are looked up by what stands before each dot of a file's name.
    """
    files = exports.select("source_file").distinct()
    stems = files.select("source_file", F.explode(name_stems(base_name(F.col("source_file")))).alias("series_id"))
    chosen = stems.join(catalog.select("series_id"), "series_id", "left_semi").groupBy("series_id").agg(F.min("source_file").alias("source_file"))
    return exports.join(chosen, "source_file").select("series_id", F.col("obs_date").alias("month"), "value")


def integrated_monthly_dataset(catalog: DataFrame, clean: DataFrame, cells: DataFrame, exports: DataFrame, benchmark: DataFrame, benchmark_id: str) -> DataFrame:
    """Every catalogued series at monthly frequency: ``series_id``, ``measure``, ``month``, ``role`` and ``value``.

    ``clean`` holds central-bank series, ``cells`` statistics tables and
    ``exports`` the observations of exchange files; the series ``benchmark_id``
    takes the levels of ``benchmark`` instead. Series without data give no rows.
    """
    def of(source):
        return catalog.filter(F.col("source") == source)

    single = F.lit("").alias("measure")
    series = resample_monthly(clean).select("series_id", single, "month", "value", F.lit("BCB").alias("source"))
    tables = table_months(cells, of("IBGE")).select("series_id", "measure", "month", "value", F.lit("IBGE").alias("source"))
    files = export_months(exports, of("B3").filter(F.col("series_id") != benchmark_id)).select("series_id", single, "month", "value", F.lit("B3").alias("source"))
    levels = benchmark.select(F.lit(benchmark_id).alias("series_id"), single, "month", F.col("level").alias("value"), F.lit("B3").alias("source"))
    rows = series.unionByName(tables).unionByName(files).unionByName(levels)
    return rows.join(catalog.select("series_id", "source", "role"), ["series_id", "source"]).select("series_id", "measure", "month", "role", "value")
