"""Row and column selection over labelled statistics tables.

The input is the long cell table of ``labelled_payload_scan``:
``(series_id, response_id, row_no, column_pos, column_name, cell)``. One
job handles every table, whatever its headers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrolens.functions.parsing import parse_decimal_point, period_code_to_date
from macrolens.functions.text import fold_label, fold_text
from macrolens.sources.payloads import LABELLED_SCAN_SQL

# Row selection rules per series: regular expressions matched against the
# folded row text. Series without a rule keep every row.
INFLATION_PATTERNS = ["variacao mensal", "12 meses"]
UNEMPLOYMENT_PATTERNS = ["taxa de desocupacao"]
SELECTION_RULES = {"ipca": INFLATION_PATTERNS, "desemprego": UNEMPLOYMENT_PATTERNS}

# Words that name a period column once the label is folded.
PERIOD_WORDS = ["mes", "trimestre", "periodo"]


def row_search_text(cells: DataFrame) -> DataFrame:
    """Per (series_id, row_no): a space before each folded cell, in column order."""
    folded = cells.select(
        "series_id",
        "row_no",
        "column_pos",
        fold_text(F.coalesce(F.col("cell"), F.lit(""))).alias("folded"),
    )
    parts = F.array_sort(F.collect_list(F.struct("column_pos", "folded")))
    return folded.groupBy("series_id", "row_no").agg(
        F.concat_ws("", F.transform(parts, lambda p: F.concat(F.lit(" "), p["folded"]))).alias(
            "search_text"
        )
    )


def _matches_any(text, patterns) -> F.Column:
    cond = F.lit(False)
    for p in patterns or []:
        cond = cond | text.rlike(p)
    return cond


def search_rows(cells: DataFrame, patterns=tuple(INFLATION_PATTERNS)) -> DataFrame:
    """Rows whose folded text, across all columns, matches any pattern.

    Patterns are regular expressions and are not folded; matches may span
    two columns. No patterns gives no rows.
    """
    text = row_search_text(cells)
    return text.filter(_matches_any(F.col("search_text"), list(patterns))).select(
        "series_id", "row_no"
    )


def table_columns(cells: DataFrame) -> DataFrame:
    """One row per (series_id, column_name) with its first position."""
    return cells.groupBy("series_id", "column_name").agg(F.min("column_pos").alias("column_pos"))


def value_columns(cells: DataFrame) -> DataFrame:
    """Per series, the label of the value column, or none.

    An exact (trimmed, lower-case) ``valor`` beats an earlier label that only
    contains it.
    """
    cols = table_columns(cells)
    lower = F.lower(F.col("column_name"))
    rank = F.when(F.trim(lower) == "valor", 0).when(lower.contains("valor"), 1)
    return (
        cols.withColumn("_rank", rank)
        .filter(F.col("_rank").isNotNull())
        .groupBy("series_id")
        .agg(F.min_by("column_name", F.struct("_rank", "column_pos")).alias("value_column"))
    )


def period_columns(cells: DataFrame) -> DataFrame:
    """Per series, the first column whose folded label has a period word."""
    cols = table_columns(cells)
    folded = fold_text(F.col("column_name"))
    words = "|".join(PERIOD_WORDS)
    is_period = folded.rlike(rf"(^|[^a-z0-9])({words})([^a-z0-9]|$)")
    return (
        cols.filter(is_period)
        .groupBy("series_id")
        .agg(F.min_by("column_name", "column_pos").alias("period_column"))
    )


def table_rows(cells: DataFrame) -> DataFrame:
    return cells.select("series_id", "row_no").distinct()


def _project(cells: DataFrame, chosen: DataFrame, label: str, text: str) -> DataFrame:
    rows = table_rows(cells).join(chosen, "series_id", "left")
    picked = cells.select(
        "series_id", "row_no", F.col("column_name").alias(label), F.col("cell").alias(text)
    )
    return rows.join(picked, ["series_id", "row_no", label], "left").select(
        "series_id", "row_no", label, text
    )


def project_value_column(cells: DataFrame) -> DataFrame:
    """Per row: the chosen value column's label and the row's text in it."""
    return _project(cells, value_columns(cells), "value_column", "value_text")


def project_period_column(cells: DataFrame) -> DataFrame:
    """Per row: the chosen period column's label and the row's period text."""
    return _project(cells, period_columns(cells), "period_column", "period_text")


def selected_rows(cells: DataFrame, rules: dict | None = None) -> DataFrame:
    """(series_id, row_no) kept by the per-series rules; other series keep all.

    Only tables with a rule need their rows folded and searched.
    """
    rules = SELECTION_RULES if rules is None else rules
    ruled = list(rules)
    others = table_rows(cells.filter(~F.col("series_id").isin(ruled)))
    if not ruled:
        return others
    text = row_search_text(cells.filter(F.col("series_id").isin(ruled)))
    cond = None
    for series, patterns in rules.items():
        match = _matches_any(F.col("search_text"), patterns)
        cond = F.when(F.col("series_id") == series, match) if cond is None else cond.when(
            F.col("series_id") == series, match
        )
    return text.filter(cond).select("series_id", "row_no").unionByName(others)


def select_indicators(cells: DataFrame, rules: dict | None = None, series=None, exclude=None) -> DataFrame:
    """Kept rows with the value text and its number (decimal point, tokens null)."""
    if series is not None:
        cells = cells.filter(F.col("series_id").isin(list(series)))
    if exclude is not None:
        cells = cells.filter(~F.col("series_id").isin(list(exclude)))
    kept = selected_rows(cells, rules)
    values = project_value_column(cells)
    return kept.join(values, ["series_id", "row_no"], "left").select(
        "series_id",
        "row_no",
        F.col("value_text").alias("valor_text"),
        parse_decimal_point("value_text").alias("valor_numerico"),
    )


def table_profile(cells: DataFrame) -> DataFrame:
    """Rows, columns and missing cells per table; tokens such as ``...`` count as present."""
    return cells.groupBy("series_id").agg(
        F.countDistinct("row_no").alias("n_rows"),
        F.countDistinct("column_name").alias("n_columns"),
        F.count("cell").alias("_present"),
    ).select(
        "series_id",
        "n_rows",
        "n_columns",
        (F.col("n_rows") * F.col("n_columns") - F.col("_present")).alias("missing_cells"),
    )


def period_to_date(cells: DataFrame, catalog: DataFrame) -> DataFrame:
    """Period start dates of every row, using each series' folded frequency."""
    periods = project_period_column(cells).filter(F.col("period_text").isNotNull())
    freq = catalog.select("series_id", fold_label("native_frequency").alias("frequency"))
    return periods.join(freq, "series_id", "left").select(
        "series_id",
        "row_no",
        "period_text",
        period_code_to_date("period_text", "frequency").alias("period_date"),
    )


# Check SQL (DuckDB dialect) over a ``payloads`` view: row selection of
# the statistics tables. DuckDB's strip_accents stands in for the fold; it
# agrees on the Portuguese labels and values of these tables.

SELECT_INDICATORS_SQL = f"""
WITH c AS ({LABELLED_SCAN_SQL}),
txt AS (SELECT series_id, row_no,
               string_agg(' ' || lower(strip_accents(coalesce(cell, ''))), '' ORDER BY column_pos) AS search_text
        FROM c GROUP BY 1, 2),
kept AS (SELECT series_id, row_no FROM txt WHERE CASE
           WHEN series_id = 'ipca' THEN regexp_matches(search_text, 'variacao mensal') OR regexp_matches(search_text, '12 meses')
           WHEN series_id = 'desemprego' THEN regexp_matches(search_text, 'taxa de desocupacao')
           ELSE true END),
cols AS (SELECT series_id, column_name, min(column_pos) AS column_pos FROM c GROUP BY 1, 2),
vc AS (SELECT series_id, arg_min(column_name, (CASE WHEN trim(lower(column_name)) = 'valor' THEN 0 ELSE 1 END, column_pos)) AS value_column
       FROM cols WHERE contains(lower(column_name), 'valor') GROUP BY 1),
v AS (SELECT c.series_id, c.row_no, c.cell AS valor_text FROM c JOIN vc ON c.series_id = vc.series_id AND c.column_name = vc.value_column)
SELECT k.series_id, k.row_no, v.valor_text,
       CASE WHEN regexp_replace(v.valor_text, '^\\s+|\\s+$', '', 'g') IN ('...', '..', '-', 'X') THEN NULL
            WHEN regexp_full_match(regexp_replace(v.valor_text, '^\\s+|\\s+$', '', 'g'), '-?[0-9]+([.][0-9]+)?')
            THEN CAST(regexp_replace(v.valor_text, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END AS valor_numerico
FROM kept k LEFT JOIN v ON k.series_id = v.series_id AND k.row_no = v.row_no
"""

TABLE_PROFILE_SQL = f"""
WITH c AS ({LABELLED_SCAN_SQL})
SELECT series_id, count(DISTINCT row_no) AS n_rows, count(DISTINCT column_name) AS n_columns,
       count(DISTINCT row_no) * count(DISTINCT column_name) - count(cell) AS missing_cells
FROM c GROUP BY series_id
"""

INFLATION_SQL = f"SELECT * FROM ({SELECT_INDICATORS_SQL}) WHERE series_id = 'ipca'"
UNEMPLOYMENT_SQL = f"SELECT * FROM ({SELECT_INDICATORS_SQL}) WHERE series_id = 'desemprego'"
PASSTHROUGH_SQL = f"SELECT * FROM ({SELECT_INDICATORS_SQL}) WHERE series_id NOT IN ('ipca', 'desemprego')"

_CELL_COLUMNS_CTES = f"""
c AS ({LABELLED_SCAN_SQL}),
rws AS (SELECT DISTINCT series_id, row_no FROM c),
cols AS (SELECT series_id, column_name, min(column_pos) AS column_pos FROM c GROUP BY 1, 2)
"""

PROJECT_VALUE_SQL = f"""
WITH {_CELL_COLUMNS_CTES},
vc AS (SELECT series_id, arg_min(column_name, (CASE WHEN trim(lower(column_name)) = 'valor' THEN 0 ELSE 1 END, column_pos)) AS value_column
       FROM cols WHERE contains(lower(column_name), 'valor') GROUP BY 1)
SELECT r.series_id, r.row_no, vc.value_column, c.cell AS value_text
FROM rws r LEFT JOIN vc ON r.series_id = vc.series_id
LEFT JOIN c ON c.series_id = r.series_id AND c.row_no = r.row_no AND c.column_name = vc.value_column
"""

PROJECT_PERIOD_SQL = f"""
WITH {_CELL_COLUMNS_CTES},
pc AS (SELECT series_id, arg_min(column_name, column_pos) AS period_column FROM cols
       WHERE regexp_matches(lower(strip_accents(column_name)), '(^|[^a-z0-9])(mes|trimestre|periodo)([^a-z0-9]|$)') GROUP BY 1)
SELECT r.series_id, r.row_no, pc.period_column, c.cell AS period_text
FROM rws r LEFT JOIN pc ON r.series_id = pc.series_id
LEFT JOIN c ON c.series_id = r.series_id AND c.row_no = r.row_no AND c.column_name = pc.period_column
"""

SEARCH_ROWS_SQL = f"""
WITH c AS ({LABELLED_SCAN_SQL}),
txt AS (SELECT series_id, row_no, string_agg(' ' || lower(strip_accents(coalesce(cell, ''))), '' ORDER BY column_pos) AS search_text
        FROM c GROUP BY 1, 2)
SELECT series_id, row_no FROM txt
WHERE regexp_matches(search_text, 'variacao mensal') OR regexp_matches(search_text, '12 meses')
"""
