"""Data-quality reports over landed files: inventory and coverage.

Every landed file is one row; tokenizing, counting and error detection are
array expressions evaluated per row, so the audit is one pass over the file
table whatever the number of files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macrolens.sources import files as file_ops
from macrolens.sources.workbook import sheet_cells

OK = "OK"
PENDING = "PENDENTE"
EMPTY = "VAZIO"
ERROR = "ERRO"
SOURCE_ORDER = ["BCB", "IBGE", "B3"]
REPORT_COLUMNS = ["fonte", "arquivo", "linhas", "colunas", "missing_cells", "status", "message"]


def name_stems(name) -> Column:
    """Every prefix of a file name that ends just before a dot."""
    parts = F.split(name, r"\.")
    return F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(parts) - 1, F.lit(1))),
        lambda k: F.array_join(F.slice(parts, 1, k), "."),
    )


def b3_inventory(catalog: DataFrame, landed: DataFrame) -> DataFrame:
    """For each expected exchange series, the smallest file named ``<series_id>.*``.

    Candidate series ids are derived from each file name (the text before
    any of its dots), so matching is an equi-join, not a comparison of every
    series with every file.
    """
    files = landed.select(
        "path", file_ops.base_name(F.col("path")).alias("file_name")
    ).filter(F.col("path").rlike(r"^/landing/b3/[^/]+$"))
    stems = files.filter(F.col("file_name").contains(".")).select(
        "file_name", F.explode(name_stems(F.col("file_name"))).alias("serie")
    )
    found = stems.groupBy("serie").agg(F.min("file_name").alias("arquivo_encontrado"))
    expected = catalog.filter(F.col("source") == "B3").select(F.col("series_id").alias("serie")).distinct()
    joined = expected.join(found, "serie", "left")
    return joined.select(
        "serie",
        "arquivo_encontrado",
        F.when(F.col("arquivo_encontrado").isNotNull(), F.lit(OK)).otherwise(F.lit(PENDING)).alias("status"),
    )


def _missing_in(fields, n_cols) -> Column:
    """Cells of one row, within the header width, that are empty, absent or a missing token."""
    tokens = F.array(*[F.lit(t) for t in file_ops.MISSING_CELL_TOKENS])

    def missing(acc, i):
        cell = F.try_element_at(fields, i + 1)
        gone = cell.isNull() | (cell == "") | F.array_contains(tokens, cell)
        return acc + F.when(gone, 1).otherwise(0)

    return F.aggregate(F.sequence(F.lit(0), n_cols - 1), F.lit(0).cast("long"), missing)


def _csv_profile(files: DataFrame, sep_col: str | None, text: Column) -> DataFrame:
    """linhas, colunas, missing cells and the longest row of CSV files.

    Without ``sep_col`` the separator is detected per file (as ``separator``).
    """
    if sep_col is None:
        with_records, sep_col = file_ops.with_separator(files, text), "separator"
    else:
        by_separator = F.when(F.col(sep_col) == ";", file_ops.split_records(text, ";")).otherwise(file_ops.split_records(text, ","))
        with_records = files.withColumn("_records", by_separator)

    def profile_for(sep):
        header = file_ops.split_fields(F.col("_records")[0], sep)
        rows = F.transform(
            file_ops.data_records(F.col("_records")),
            lambda r: F.transform(file_ops.split_fields(r, sep), file_ops.unquote),
        )
        n = F.size(header)
        return F.struct(
            F.size(rows).cast("long").alias("linhas"),
            n.cast("long").alias("colunas"),
            F.aggregate(rows, F.lit(0).cast("long"), lambda acc, f: acc + _missing_in(f, n)).alias("missing_cells"),
            F.aggregate(rows, F.lit(0), lambda acc, f: F.greatest(acc, F.size(f))).alias("longest"),
        )

    prof = F.when(F.col(sep_col) == ";", profile_for(";")).otherwise(profile_for(","))
    return with_records.withColumn("_p", prof)


def coverage_audit(landed: DataFrame) -> DataFrame:
    """Rows, columns and missing cells of every manifest file, or why it is unreadable.

    BCB and IBGE CSVs are UTF-8 with commas; B3 CSVs use the detected
    dialect; workbooks use their first sheet; ``.xls`` files are unreadable.
    A file is ``ERRO`` when it is empty or has blank lines only, cannot be decoded, has no usable
    dialect or has a row longer than its header; otherwise ``OK`` with data
    rows or ``VAZIO`` without.
    """
    with_bytes = file_ops.manifest_files(landed)
    name = F.col("file_name")
    is_csv = name.rlike(file_ops.CSV_SUFFIX)
    api_csv = with_bytes.filter(is_csv & F.col("source").isin("BCB", "IBGE"))
    b3_csv = with_bytes.filter(is_csv & (F.col("source") == "B3"))

    # API folders: UTF-8, comma-separated.
    api = _csv_profile(
        api_csv.withColumn("_sep", F.lit(",")).withColumn("_valid", F.is_valid_utf8("content")),
        "_sep",
        file_ops.decoded_text(F.col("content"), "UTF-8"),
    )
    api_error = (
        F.when(F.col("length") == 0, F.lit("arquivo vazio (0 bytes)"))
        .when(~F.col("_valid"), F.lit("texto nao decodificavel como UTF-8"))
        .when(~F.exists("_records", lambda r: ~file_ops.is_blank(r)), F.lit("apenas linhas em branco"))
        .when(F.col("_p.longest") > F.col("_p.colunas"), F.lit("linha com mais campos que o cabecalho"))
    )
    api_report = api.select("source", "file_name", "_p", api_error.alias("message"))

    # Exchange folder: the first fitting dialect.
    b3 = _csv_profile(b3_csv, None, file_ops.decoded_text(F.col("content")))
    b3_error = F.when(F.col("length") == 0, F.lit("arquivo vazio (0 bytes)")).when(
        F.col("separator").isNull(), F.lit("nenhum dialeto com mais de uma coluna")
    )
    b3_report = b3.select("source", "file_name", "_p", b3_error.alias("message"))

    # Workbooks: first sheet, row 1 is the header.
    book_files = with_bytes.filter(name.rlike(r"(?i)\.xlsx$"))
    books = book_files.select("path", "source", "file_name", "length")
    cells = sheet_cells(book_files.select("path", "content"))
    header = cells.filter(F.col("sheet_row") == 1).groupBy("path").agg(
        F.count("*").alias("colunas"), F.collect_set("col").alias("_cols"), F.max("col").alias("_last_header")
    )
    tokens = file_ops.MISSING_CELL_TOKENS
    present = cells.filter(F.col("sheet_row") > 1).join(header, "path").filter(
        F.array_contains("_cols", F.col("col"))
    )
    body = present.groupBy("path").agg(
        F.countDistinct("sheet_row").alias("linhas"),
        F.count(F.when(F.col("text").isNotNull() & (F.col("text") != "") & ~F.col("text").isin(tokens), 1)).alias("_filled"),
    )
    all_rows = cells.filter(F.col("sheet_row") > 1).groupBy("path").agg(
        F.countDistinct("sheet_row").alias("_n_rows"), F.max("col").alias("_last_col")
    )
    book_stats = books.join(header, "path", "left").join(body, "path", "left").join(all_rows, "path", "left")
    linhas = F.coalesce(F.col("_n_rows"), F.lit(0)).cast("long")
    colunas = F.col("colunas").cast("long")
    book_report = book_stats.select(
        "source",
        "file_name",
        F.struct(
            linhas.alias("linhas"),
            colunas.alias("colunas"),
            (linhas * colunas - F.coalesce(F.col("_filled"), F.lit(0))).cast("long").alias("missing_cells"),
            F.lit(0).alias("longest"),
        ).alias("_p"),
        F.when(F.col("length") == 0, F.lit("arquivo vazio (0 bytes)")).when(
            F.col("colunas").isNull(), F.lit("pasta de trabalho ilegivel")
        ).when(F.col("_last_col") > F.col("_last_header"), F.lit("linha com mais campos que o cabecalho")).alias("message"),
    )

    # Legacy binary workbooks have no reader.
    xls_report = with_bytes.filter(name.rlike(r"(?i)\.xls$")).select(
        "source",
        "file_name",
        F.lit(None).cast(api_report.schema["_p"].dataType).alias("_p"),
        F.lit("formato .xls sem leitor").alias("message"),
    )

    report = api_report.unionByName(b3_report).unionByName(book_report).unionByName(xls_report)
    failed = F.col("message").isNotNull()
    return report.select(
        F.col("source").alias("fonte"),
        F.col("file_name").alias("arquivo"),
        F.when(~failed, F.col("_p.linhas")).alias("linhas"),
        F.when(~failed, F.col("_p.colunas")).alias("colunas"),
        F.when(~failed, F.col("_p.missing_cells")).alias("missing_cells"),
        F.when(failed, F.lit(ERROR))
        .when(F.col("_p.linhas") > 0, F.lit(OK))
        .otherwise(F.lit(EMPTY))
        .alias("status"),
        "message",
    )


def ordered_report(report: DataFrame) -> DataFrame:
    """Coverage rows in source order (BCB, IBGE, B3), then by file name."""
    order = F.array_position(F.array(*[F.lit(s) for s in SOURCE_ORDER]), F.col("fonte"))
    return report.orderBy(order, "arquivo")


# Check SQL (DuckDB dialect) over ``series_catalog`` and ``landed_files`` views.
B3_INVENTORY_SQL = r"""
WITH f AS (SELECT regexp_extract(path, '([^/]*)$', 1) AS name FROM landed_files
           WHERE regexp_full_match(path, '/landing/b3/[^/]+')),
e AS (SELECT DISTINCT series_id AS serie FROM series_catalog WHERE source = 'B3')
SELECT serie, min(name) AS arquivo_encontrado, CASE WHEN min(name) IS NULL THEN 'PENDENTE' ELSE 'OK' END AS status
FROM e LEFT JOIN f ON starts_with(f.name, e.serie || '.')
GROUP BY serie
"""
