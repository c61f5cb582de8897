"""File scans compared with plain-Python readings of the same landed files."""

import csv
import datetime as dt
import io
import os
import re

import pyarrow.parquet as pq
import pytest

from macrolens.sources import files as FS


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def _landed(folder):
    table = pq.read_table(os.path.join(folder, "landed_files.parquet"), columns=["path", "content"])
    return list(zip(table.column("path").to_pylist(), table.column("content").to_pylist()))


def _utf8(data):
    try:
        return data.decode("utf-8")
    except UnicodeDecodeError:
        return None


def _records(text, sep):
    return list(csv.reader(io.StringIO(text, newline=""), delimiter=sep))


def _blank(line_fields):
    return all(f.strip() == "" for f in line_fields) and len(line_fields) <= 1


def _grouped(text):
    if text is None:
        return None
    t = text.strip(" \t\n\r\x0b\x0c")
    if t in ("...", "-", "X"):
        return None
    t = t.replace(".", "").replace(",", ".")
    return float(t) if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", t) else None


def test_csv_scan(spark, folder):
    want = set()
    for path, data in _landed(folder):
        if not re.fullmatch(r"/landing/(bcb|ibge)/[^/]+", path) or not path.lower().endswith(".csv"):
            continue
        text = _utf8(data)
        if text is None:
            continue
        rows = _records(text, ",")
        if not rows:
            continue
        header, body = rows[0], [r for r in rows[1:] if not _blank(r)]
        for row_no, r in enumerate(body, start=1):
            for i, name in enumerate(header):
                cell = r[i] if i < len(r) and r[i] != "" else None
                want.add((path, row_no, name, cell))
    got = {tuple(r) for r in FS.csv_scan(spark.read.parquet(os.path.join(folder, "landed_files.parquet"))).collect()}
    assert got == want


def test_csv_dialect_scan(spark, folder):
    want = {}
    for path, data in _landed(folder):
        if not re.fullmatch(r"/landing/b3/[^/]+", path) or not path.lower().endswith(".csv"):
            continue
        text = _utf8(data)
        encoding = "UTF-8" if text is not None else "ISO-8859-1"
        text = text if text is not None else data.decode("iso-8859-1")
        want[path] = ("ERRO", None, None, None, None)
        for sep in (";", ","):
            rows = _records(text, sep)
            first = rows[0] if rows else [""]
            body = [r for r in rows[1:] if not _blank(r)]
            if len(first) > 1 and all(len(r) <= len(first) for r in body):
                want[path] = ("OK", sep, encoding, first, len(body))
                break
    got = {r.path: (r.status, r.separator, r.encoding, r.header, r.n_rows)
           for r in FS.csv_dialect_scan(spark.read.parquet(os.path.join(folder, "landed_files.parquet"))).collect()}
    assert got == want


def test_market_export_scan(spark, folder):
    want = {}
    for path, data in _landed(folder):
        if not path.startswith("/landing/b3/") or not path.lower().endswith(".csv"):
            continue
        text = _utf8(data)
        text = text if text is not None else data.decode("iso-8859-1")
        sep = ";" if ";" in text else ","
        for r in _records(text, sep):
            if _blank(r):
                continue
            f = [x.strip(" \t\n\r\x0b\x0c") for x in r]
            if len(f) < 2 or not re.fullmatch(r"[0-9]+", f[0]) or not re.fullmatch(r"[0-9]+", f[1]):
                continue
            month, year = int(f[0]), int(f[1])
            if not 1 <= month <= 12 or not 1 <= year <= 9999:
                continue
            want[(path, dt.date(year, month, 1))] = _grouped(f[2] if len(f) > 2 else None)
    got = {(r.path, r.obs_date): r.value
           for r in FS.market_export_scan(spark.read.parquet(os.path.join(folder, "landed_files.parquet"))).collect()}
    assert got == want


NA_TOKENS = {"NA", "N/A", "NULL", "null", "NaN", "nan", "None", "n/a", "#N/A", "<NA>"}


def _profile(rows):
    header, body = rows[0], [r for r in rows[1:] if not _blank(r)]
    n = len(header)
    if any(len(r) > n for r in body):
        return None
    missing = sum(1 for r in body for i in range(n) if i >= len(r) or r[i] == "" or r[i] in NA_TOKENS)
    return len(body), n, missing


def test_coverage_audit(spark, folder):
    from macrolens.operators import quality
    from macrolens.sources.workbook import _sheet_cells

    want = {}
    for path, data in _landed(folder):
        m = re.fullmatch(r"/landing/(bcb|ibge|b3)/([^/]+)", path)
        if not m or not re.search(r"(?i)\.(csv|xls|xlsx)$", m.group(2)):
            continue
        fonte, name = {"bcb": "BCB", "ibge": "IBGE", "b3": "B3"}[m.group(1)], m.group(2)
        result = None
        lower = name.lower()
        if len(data) == 0 or lower.endswith(".xls"):
            result = None
        elif lower.endswith(".xlsx"):
            cells = list(_sheet_cells(data))
            head = {c for r, c, _, _ in cells if r == 1}
            if head:
                rows = {r for r, c, _, _ in cells if r > 1}
                filled = sum(1 for r, c, _, t in cells if r > 1 and c in head and t not in (None, "") and t not in NA_TOKENS)
                result = (len(rows), len(head), len(rows) * len(head) - filled)
        elif fonte in ("BCB", "IBGE"):
            text = _utf8(data)
            result = _profile(_records(text, ",")) if text is not None else None
        else:
            text = _utf8(data)
            text = text if text is not None else data.decode("iso-8859-1")
            for sep in (";", ","):
                rows = _records(text, sep)
                if rows and len(rows[0]) > 1:
                    result = _profile(rows)
                    if result is not None:
                        break
        if result is None:
            want[(fonte, name)] = (None, None, None, "ERRO")
        else:
            want[(fonte, name)] = (*result, "OK" if result[0] > 0 else "VAZIO")
    got = {(r.fonte, r.arquivo): (r.linhas, r.colunas, r.missing_cells, r.status)
           for r in quality.coverage_audit(spark.read.parquet(os.path.join(folder, "landed_files.parquet"))).collect()}
    assert got == want
