"""Landed files: listing, CSV tokenizing, dialect detection and market exports.

``landed_files`` holds one row per file (path, modification time, length,
bytes). Files are decoded and split into records and fields with Spark's
string and array functions, so the parsing runs in the JVM for all files at
once; a record keeps quoted line breaks, and a field keeps quoted separators.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macrolens.functions.parsing import parse_grouped_number, strip_space

# Source folders and the source each one holds.
SOURCE_FOLDERS = {"bcb": "BCB", "ibge": "IBGE", "b3": "B3"}
DATA_FILE_SUFFIX = r"(?i)\.(csv|xls|xlsx)$"
CSV_SUFFIX = r"(?i)\.csv$"
XLSX_SUFFIX = r"(?i)\.xlsx$"
XLS_SUFFIX = r"(?i)\.xls$"
# Cell texts a CSV reader treats as missing by default.
MISSING_CELL_TOKENS = ["NA", "N/A", "NULL", "null", "NaN", "nan", "None", "n/a", "#N/A", "<NA>"]


def _field_pattern(sep: str, line_ends: str = "") -> str:
    """One field: quotes are special only if the first stands at its start.

    Text after the closing quote still belongs to the field, and a quote that
    is never closed is plain text. Possessive loops prevent backtracking.
    """
    plain = f"[^{sep}{line_ends}]*+"
    return f'(?:"[^"]*+(?:""[^"]*+)*+"{plain}|{plain})'


def base_name(path) -> Column:
    return F.regexp_extract(path, r"([^/]*)$", 1)


def folder_source(path) -> Column:
    """BCB, IBGE or B3 for a file directly in a source folder, else null."""
    folder = F.regexp_extract(path, r"^/landing/([^/]+)/[^/]+$", 1)
    expr = None
    for name, source in SOURCE_FOLDERS.items():
        expr = (F.when(folder == name, F.lit(source)) if expr is None
                else expr.when(folder == name, F.lit(source)))
    return expr


def manifest_files(landed: DataFrame) -> DataFrame:
    """Manifest rows with the file bytes: a filter over the landed table, so
    file contents are never shuffled to meet their listing."""
    files = landed.select(
        "path", "length", "content", folder_source(F.col("path")).alias("source")
    )
    return files.filter(
        F.col("source").isNotNull() & base_name(F.col("path")).rlike(DATA_FILE_SUFFIX)
    ).select("source", base_name(F.col("path")).alias("file_name"), "path", "length", "content")


def file_manifest(landed: DataFrame) -> DataFrame:
    """Data files lying directly in a source folder, tagged by source."""
    return manifest_files(landed).drop("content")


def decoded_text(content, encoding: str | None = None) -> Column:
    """File bytes as text: UTF-8 when valid, else ISO-8859-1.

    With ``encoding="UTF-8"`` bytes that are not valid UTF-8 give null. A
    leading byte-order mark is dropped.
    """
    # decode raises on malformed input, so it only sees valid UTF-8.
    valid = F.is_valid_utf8(content)
    utf8 = F.when(valid, F.decode(content, "UTF-8"))
    if encoding == "UTF-8":
        text = utf8
    else:
        text = F.when(valid, utf8).otherwise(F.decode(content, "ISO-8859-1"))
    return F.regexp_replace(text, "^﻿", "")


def split_records(text, sep: str) -> Column:
    """Records of a CSV text; quoted line breaks stay inside their record.

    Blank lines give empty records, including one after the final line end.
    """
    field = _field_pattern(sep, r"\r\n")
    return F.regexp_extract_all(text, F.lit(rf"({field}(?:{sep}{field})*+)(?:\r\n|\n|\r|$)"), 1)


def split_fields(record, sep: str) -> Column:
    """Fields of one record, quotes kept; quoted separators stay in the field."""
    return F.regexp_extract_all(F.concat(F.lit(sep), record), F.lit(f"{sep}({_field_pattern(sep)})"), 1)


def unquote(field) -> Column:
    """Field text without the quotes around its start; doubled quotes in there become one."""
    quoted = r'(?s)^"([^"]*+(?:""[^"]*+)*+)"(.*)$'
    inner = F.regexp_replace(F.regexp_extract(field, quoted, 1), '""', '"')
    return F.when(field.rlike(quoted), F.concat(inner, F.regexp_extract(field, quoted, 2))).otherwise(field)


def is_blank(record) -> Column:
    return F.trim(record) == ""


def data_records(records) -> Column:
    """Non-blank records after the first (header) record."""
    return F.filter(F.slice(records, 2, F.greatest(F.size(records), F.lit(1))), lambda r: ~is_blank(r))


def csv_files(landed: DataFrame, sources=("BCB", "IBGE")) -> DataFrame:
    """Manifest CSV files of the given sources with their bytes."""
    return manifest_files(landed).filter(
        F.col("source").isin(list(sources)) & F.col("file_name").rlike(CSV_SUFFIX)
    )


def tokenized(files: DataFrame, sep: str = ",", encoding: str | None = "UTF-8") -> DataFrame:
    """Add header fields and the data records of each file."""
    text = decoded_text(F.col("content"), encoding)
    with_records = files.withColumn("_records", split_records(text, sep))
    return with_records.select(
        *[c for c in files.columns if c != "content"],
        F.transform(split_fields(F.col("_records")[0], sep), unquote).alias("header"),
        data_records(F.col("_records")).alias("rows"),
    )


def csv_scan(landed: DataFrame) -> DataFrame:
    """Cells of the comma-separated BCB and IBGE files, one per data row and header column.

    ``row_no`` counts non-blank data rows from 1; an empty field or one
    missing from a short row gives null.
    """
    files = tokenized(csv_files(landed), ",", "UTF-8")
    rows = files.select(
        "path", "header", F.posexplode("rows").alias("row_idx", "record")
    ).select(
        "path",
        "header",
        (F.col("row_idx") + 1).cast("int").alias("row_no"),
        F.transform(split_fields(F.col("record"), ","), unquote).alias("fields"),
    )
    cells = rows.select(
        "path", "row_no", "fields", F.posexplode("header").alias("col_idx", "column_name")
    )
    cell = F.try_element_at(F.col("fields"), F.col("col_idx") + 1)
    return cells.select(
        "path",
        "row_no",
        "column_name",
        F.when(cell != "", cell).alias("cell"),
    )


# Dialects tried in order: separator, then encoding. Splitting on an ASCII
# separator gives the same fields in UTF-8 and ISO-8859-1, so the encoding is
# UTF-8 exactly when the bytes are valid UTF-8.
DIALECT_SEPARATORS = [";", ","]


def _fields_of(sep: str):
    def split(record):
        return split_fields(record, sep)
    return split


def _dialect_fit(header_fields, record_fields) -> Column:
    n = F.size(header_fields)
    longest = F.aggregate(record_fields, F.lit(0), lambda acc, f: F.greatest(acc, F.size(f)))
    return (n > 1) & (longest <= n)


def with_separator(files: DataFrame, text) -> DataFrame:
    """Add ``separator`` and the ``_records`` that it gives.

    It is the first separator whose header splits into more than one field and
    that no later non-blank record exceeds; null when none fits.
    """
    split = files.withColumns({f"_split_{i}": split_records(text, sep) for i, sep in enumerate(DIALECT_SEPARATORS)})
    choices = []
    for i, sep in enumerate(DIALECT_SEPARATORS):
        records = F.col(f"_split_{i}")
        fit = _dialect_fit(split_fields(records[0], sep), F.transform(data_records(records), _fields_of(sep)))
        choices.append(F.when(fit, F.struct(F.lit(sep).alias("separator"), records.alias("records"))))
    chosen = split.withColumn("_chosen", F.coalesce(*choices))
    # Without a separator any split tells whether the file has text.
    return chosen.select(
        *files.columns, "_chosen.separator", F.coalesce("_chosen.records", f"_split_{len(DIALECT_SEPARATORS) - 1}").alias("_records")
    )


def csv_dialects(landed: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Separator, encoding, header and row count of B3 CSV files, or ERRO.

    ``files`` defaults to the CSV files lying directly in the B3 folder.
    """
    if files is None:
        files = csv_files(landed, ("B3",))
    text = decoded_text(F.col("content"))
    base = files.select("path", F.is_valid_utf8("content").alias("_utf8"), text.alias("_text"))
    with_sep = with_separator(base, F.col("_text")).withColumn("_rows", data_records(F.col("_records")))
    ok = F.col("separator").isNotNull()

    def header_for(sep):
        return F.transform(split_fields(F.col("_records")[0], sep), unquote)

    header = F.when(F.col("separator") == ";", header_for(";")).when(
        F.col("separator") == ",", header_for(",")
    )
    return with_sep.select(
        "path",
        F.when(ok, F.lit("OK")).otherwise(F.lit("ERRO")).alias("status"),
        "separator",
        F.when(ok, F.when(F.col("_utf8"), F.lit("UTF-8")).otherwise(F.lit("ISO-8859-1"))).alias("encoding"),
        header.alias("header"),
        F.when(ok, F.size("_rows")).cast("long").alias("n_rows"),
        F.when(ok, F.col("_rows")).alias("rows"),
    )


def csv_dialect_scan(landed: DataFrame) -> DataFrame:
    """One row per B3 CSV file with its detected dialect, header and size."""
    return csv_dialects(landed).drop("rows")


def market_export_lines(landed: DataFrame) -> DataFrame:
    """Month, year and value text of every data line of B3 CSV exports.

    Files lie under the B3 folder at any depth. The separator is ``;`` when
    the text has one, else ``,``. A data line is a non-blank line whose first
    two fields are whole numbers, the first a month (1-12); banners, headers
    and blank lines are skipped. ``line_no`` keeps the line order.
    """
    files = landed.filter(
        F.col("path").startswith("/landing/b3/") & base_name(F.col("path")).rlike(CSV_SUFFIX)
    ).select("path", decoded_text(F.col("content")).alias("_text"))
    lines = files.select(
        "path",
        F.when(F.col("_text").contains(";"), F.lit(";")).otherwise(F.lit(",")).alias("_sep"),
        F.posexplode(
            F.when(F.col("_text").contains(";"), split_records(F.col("_text"), ";")).otherwise(split_records(F.col("_text"), ","))
        ).alias("line_no", "record"),
    ).filter(~is_blank(F.col("record")))
    fields = F.when(F.col("_sep") == ";", split_fields(F.col("record"), ";")).otherwise(
        split_fields(F.col("record"), ",")
    )
    parsed = lines.select(
        "path", "line_no", F.transform(fields, lambda f: strip_space(unquote(f))).alias("f")
    )
    month_text = F.try_element_at(F.col("f"), F.lit(1))
    year_text = F.try_element_at(F.col("f"), F.lit(2))
    data = parsed.filter(month_text.rlike(r"^\d+$") & year_text.rlike(r"^\d+$"))
    data = data.select(
        "path",
        "line_no",
        month_text.try_cast("int").alias("month"),
        year_text.try_cast("int").alias("year"),
        F.try_element_at(F.col("f"), F.lit(3)).alias("value_text"),
    )
    return data.filter(F.col("month").between(1, 12))


def month_date(year, month) -> Column:
    """First day of a month; any year 1-9999 (a whole number) and month 1-12."""
    valid = year.between(1, 9999) & month.between(1, 12)
    return F.when(valid, F.make_date(year, month, F.lit(1)))


def market_export_scan(landed: DataFrame) -> DataFrame:
    """Monthly observations per B3 export: the later line wins for a repeated month."""
    lines = market_export_lines(landed).withColumn("obs_date", month_date(F.col("year"), F.col("month")))
    lines = lines.filter(F.col("obs_date").isNotNull()).withColumn(
        "value", parse_grouped_number("value_text")
    )
    latest = lines.groupBy("path", "obs_date").agg(
        F.max_by("value", "line_no").alias("value")
    )
    return latest


def wide_file_cells(landed: DataFrame, path: str, sep: str) -> DataFrame:
    """Header and fields of every data line of one landed CSV file."""
    files = landed.filter(F.col("path") == path).select("path", "content")
    tok = tokenized(files, sep, "UTF-8")
    return tok.select(
        "path", "header", F.posexplode("rows").alias("row_idx", "record")
    ).select(
        "path",
        "header",
        (F.col("row_idx") + 1).alias("row_no"),
        F.transform(split_fields(F.col("record"), sep), unquote).alias("fields"),
    )


def unpivot_indicators(landed: DataFrame, path: str) -> DataFrame:
    """One row per date and measure of a ``;``-separated wide indicator file.

    Column 1 is a day-first date; every other column is a measure named by
    its header text, parsed as a grouped number. Lines without a date are
    dropped; empty cells give null values.
    """
    from macrolens.functions.parsing import parse_day_first_date

    rows = wide_file_cells(landed, path, ";")
    measures = rows.select(
        parse_day_first_date(F.try_element_at(F.col("fields"), F.lit(1))).alias("obs_date"),
        "fields",
        F.posexplode("header").alias("col_idx", "measure"),
    ).filter((F.col("col_idx") > 0) & F.col("obs_date").isNotNull())
    return measures.select(
        "obs_date",
        "measure",
        parse_grouped_number(F.try_element_at(F.col("fields"), F.col("col_idx") + 1)).alias("value"),
    )


def workbook_export_lines(landed: DataFrame) -> DataFrame:
    """Month, year and value of workbook exports under the B3 folder (any depth).

    Columns 1 to 3 of each sheet row after the header are month, year and
    value; a numeric value cell is used as stored, text by the grouped-number
    rule.
    """
    from macrolens.sources.workbook import FORMULA_TEXT, sheet_cells

    books = landed.filter(
        F.col("path").startswith("/landing/b3/") & base_name(F.col("path")).rlike(r"(?i)\.xlsx$")
    )
    cells = sheet_cells(books).filter((F.col("sheet_row") > 1) & F.col("col").between(1, 3))
    rows = cells.groupBy("path", "sheet_row").agg(
        F.max(F.when(F.col("col") == 1, F.col("text"))).alias("m"),
        F.max(F.when(F.col("col") == 2, F.col("text"))).alias("y"),
        F.max(F.when(F.col("col") == 3, F.struct("kind", "text"))).alias("v"),
    )
    whole = r"^\d+(\.0+)?$"
    m, y = strip_space(F.col("m")), strip_space(F.col("y"))
    value = F.when(F.col("v.kind").isin("string", FORMULA_TEXT), parse_grouped_number(F.col("v.text"))).otherwise(
        F.col("v.text").try_cast("double")
    )
    return rows.filter(m.rlike(whole) & y.rlike(whole)).select(
        "path",
        F.col("sheet_row").cast("long").alias("line_no"),
        m.try_cast("double").cast("int").alias("month"),
        y.try_cast("double").cast("int").alias("year"),
        value.alias("value"),
    ).filter(F.col("month").between(1, 12))


def market_export_observations(landed: DataFrame) -> DataFrame:
    """Monthly observations of every B3 CSV and workbook export, one per file and month.

    The later line (or sheet row) wins for a repeated month, even when its
    value is null.
    """
    csv_lines = market_export_lines(landed).select(
        "path", "line_no", "month", "year", parse_grouped_number("value_text").alias("value")
    )
    lines = csv_lines.unionByName(workbook_export_lines(landed))
    dated = lines.withColumn("obs_date", month_date(F.col("year"), F.col("month"))).filter(
        F.col("obs_date").isNotNull()
    )
    return dated.groupBy(F.col("path").alias("source_file"), "obs_date").agg(
        F.max_by("value", "line_no").alias("value")
    )


# Check SQL (DuckDB dialect) over a ``landed_files`` view.
FILE_MANIFEST_SQL = r"""
SELECT CASE regexp_extract(path, '^/landing/([^/]+)/[^/]+$', 1) WHEN 'bcb' THEN 'BCB' WHEN 'ibge' THEN 'IBGE' ELSE 'B3' END AS source,
       regexp_extract(path, '([^/]*)$', 1) AS file_name, path, length
FROM landed_files
WHERE regexp_full_match(path, '/landing/(bcb|ibge|b3)/[^/]+')
  AND regexp_matches(lower(regexp_extract(path, '([^/]*)$', 1)), '\.(csv|xls|xlsx)$')
"""

# The wide price-index file is ``;``-separated UTF-8 without quoting.
UNPIVOT_INDICATORS_SQL = r"""
WITH f AS (SELECT decode(content) AS txt FROM landed_files WHERE path = '/landing/ibge/indice_precos_wide.csv'),
l AS (SELECT unnest(string_split(replace(txt, chr(13), ''), chr(10))) AS line,
             generate_subscripts(string_split(replace(txt, chr(13), ''), chr(10)), 1) AS n FROM f),
h AS (SELECT string_split(line, ';') AS hdr FROM l WHERE n = 1),
r AS (SELECT l.n, string_split(l.line, ';') AS fld, h.hdr FROM l, h WHERE l.n > 1 AND trim(l.line) <> ''),
m AS (SELECT n, fld, unnest(hdr[2:]) AS measure, generate_subscripts(hdr[2:], 1) + 1 AS i FROM r),
v AS (SELECT CASE WHEN regexp_full_match(fld[1], '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(fld[1], '%d/%m/%Y') AS DATE) END AS obs_date,
             measure, regexp_replace(fld[i], '^\s+|\s+$', '', 'g') AS t FROM m)
SELECT obs_date, measure,
       CASE WHEN t IN ('...', '-', 'X') THEN NULL
            WHEN regexp_full_match(replace(replace(t, '.', ''), ',', '.'), '-?\d+(\.\d+)?') THEN CAST(replace(replace(t, '.', ''), ',', '.') AS DOUBLE) END AS value
FROM v WHERE obs_date IS NOT NULL
"""
