"""Workbook (.xlsx) cells.

An .xlsx file is a zip archive of XML parts. Unzipping needs Python, so a
small Arrow-batched helper opens each workbook inside the task that holds
it and emits one row per stored cell of the first sheet (row, column, kind
and text, shared strings resolved). Header matching and the reshaping into
(row, column name, cell) run as Spark joins.
"""

from __future__ import annotations

import io
import lzma
import posixpath
import re
import struct
import xml.etree.ElementTree as ET
import zipfile
import zlib
from array import array
from collections import deque
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

XLSX_SUFFIX = r"(?i)\.xlsx$"
_CELL_REF = re.compile(r"^([A-Z]{1,4})([0-9]{1,9})$")
_REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"

#: Kind of a cell whose formula gives text.
FORMULA_TEXT = "str"
CELL_SCHEMA = "path string, sheet_row int, col int, kind string, text string"


def _local(tag: str) -> str:
    return tag.rsplit("}", 1)[-1]


def _column_number(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def _first_sheet_part(zf: zipfile.ZipFile) -> str:
    names = set(zf.namelist())
    try:
        wb = ET.fromstring(zf.read("xl/workbook.xml"))
        rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
        targets = {r.get("Id"): r.get("Target") for r in rels if _local(r.tag) == "Relationship"}
        for el in wb.iter():
            if _local(el.tag) == "sheet":
                target = targets.get(el.get(_REL_NS), "")
                part = target.lstrip("/") if target.startswith("/") else posixpath.normpath(
                    posixpath.join("xl", target)
                )
                if part in names:
                    return part
                break
    except (KeyError, ET.ParseError):
        pass
    return "xl/worksheets/sheet1.xml"


def _text_of(el) -> str:
    return "".join(t.text or "" for t in el.iter() if _local(t.tag) == "t")


#: What reading a damaged, encrypted or foreign file raises.
UNREADABLE = (zipfile.BadZipFile, zlib.error, lzma.LZMAError, struct.error, EOFError, OSError, RuntimeError, ValueError, LookupError, ET.ParseError)

#: Cells that a task holds at once.
BATCH_CELLS = 20_000


def _elements(zf: zipfile.ZipFile, part: str, tags: set[str]):
    """``start`` and ``end`` events of some elements of an XML part, which is never held as a whole.

    Content is forgotten once its outermost wanted element ends.
    """
    open_, wanted = [], 0
    with zf.open(part) as stream:
        for event, el in ET.iterparse(stream, events=("start", "end")):
            is_wanted = _local(el.tag) in tags
            if event == "start":
                open_.append(el)
                wanted += is_wanted
                if is_wanted:
                    yield event, el
                continue
            open_.pop()
            if is_wanted:
                yield event, el
                wanted -= 1
            if not wanted and open_:
                open_[-1].clear()


class _Strings:
    """A workbook's shared texts, as one string of bytes."""

    def __init__(self, zf: zipfile.ZipFile):
        self.text, self.ends = bytearray(), array("q", [0])
        try:
            for event, el in _elements(zf, "xl/sharedStrings.xml", {"si"}):
                if event == "end":
                    self.text += _text_of(el).encode("utf-8", "surrogatepass")
                    self.ends.append(len(self.text))
        except UNREADABLE:
            self.ends = array("q", [0])

    def get(self, number: str | None) -> str | None:
        at = _whole_number(number, -1)
        return self.text[self.ends[at] : self.ends[at + 1]].decode("utf-8", "surrogatepass") if 0 <= at < len(self.ends) - 1 else None


def _whole_number(text: str | None, default: int) -> int:
    text = (text or "").strip()
    return int(text) if text.isascii() and text.isdigit() and len(text) < 10 else default


def _parsed_cells(zf: zipfile.ZipFile, part: str, strings: _Strings):
    """(row, column, kind, text) of a sheet's stored cells, one after another."""
    row = col = 0
    for event, el in _elements(zf, part, {"row", "c"}):
        if _local(el.tag) == "row":
            if event == "start":
                row, col = _whole_number(el.get("r"), row + 1), 0
            continue
        if event == "start":
            continue
        # References are optional; a cell without a valid one follows the cell before it.
        m = _CELL_REF.match(el.get("r", ""))
        row, col = (int(m.group(2)), _column_number(m.group(1))) if m else (row, col + 1)
        kind = el.get("t", "n")
        if kind == "inlineStr":
            inline = next((x for x in el if _local(x.tag) == "is"), None)
            yield row, col, "string", None if inline is None else _text_of(inline)
            continue
        v = next((x.text for x in el if _local(x.tag) == "v"), None)
        yield (row, col, "string", strings.get(v)) if kind == "s" else (row, col, kind, v)


def _sheet_cells(data: bytes):
    """(row, column, kind, text) of the first sheet's stored cells.

    Shared and inline strings have kind ``string``; other cells keep their
    stored type (``n`` for numbers) and stored text. A cell whose text can't be
    found has none; an unreadable workbook gives no cells at all, so a sheet
    that is too large to hold is read to its end before any cell is given.
    """
    try:
        zf = zipfile.ZipFile(io.BytesIO(data))
        part, strings = _first_sheet_part(zf), _Strings(zf)
        cells = _parsed_cells(zf, part, strings)
        first = list(islice(cells, BATCH_CELLS))
        if len(first) == BATCH_CELLS:
            deque(cells, maxlen=0)
            first = _parsed_cells(zf, part, strings)
    except UNREADABLE:
        return
    yield from first


def _cells_batches(batches):
    for pdf in batches:
        rows = []
        for path, content in zip(pdf["path"], pdf["content"]):
            for cell in _sheet_cells(bytes(content)):
                rows.append((path, *cell))
                if len(rows) == BATCH_CELLS:
                    yield pd.DataFrame(rows, columns=["path", "sheet_row", "col", "kind", "text"])
                    rows = []
        yield pd.DataFrame(rows, columns=["path", "sheet_row", "col", "kind", "text"])


def workbook_files(landed: DataFrame) -> DataFrame:
    return landed.filter(F.regexp_extract("path", r"([^/]*)$", 1).rlike(XLSX_SUFFIX)).select(
        "path", "content"
    )


def sheet_cells(landed: DataFrame) -> DataFrame:
    """Every stored cell of each workbook's first sheet.

    Columns: path, sheet_row, col (1-based), kind (``string`` for shared or
    inline text, else the stored type such as ``n``), text.
    """
    return workbook_files(landed).mapInPandas(_cells_batches, CELL_SCHEMA)


def workbook_scan(landed: DataFrame) -> DataFrame:
    """Cells of each workbook's first sheet: row 1 names the columns.

    One row per later sheet row and header column; ``row_no`` counts from 1
    after the header row; an absent cell gives null.
    """
    cells = sheet_cells(landed)
    header = cells.filter(F.col("sheet_row") == 1).select(
        "path", "col", F.col("text").alias("column_name")
    )
    rows = cells.filter(F.col("sheet_row") > 1).select("path", "sheet_row").distinct()
    grid = rows.join(header, "path")
    data = cells.filter(F.col("sheet_row") > 1).select("path", "sheet_row", "col", "text")
    return grid.join(data, ["path", "sheet_row", "col"], "left").select(
        "path",
        (F.col("sheet_row") - 1).cast("int").alias("row_no"),
        "column_name",
        F.col("text").alias("cell"),
    )
