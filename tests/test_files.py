import datetime as dt
import io
import zipfile

from conftest import rows

from macrolens.operators import quality
from macrolens.sources import files as FS
from macrolens.sources import workbook as WB

T0 = dt.datetime(2026, 7, 2, 8, 0, 0)


def _landed(spark, files):
    data = [(p, T0, len(c), bytearray(c)) for p, c in files]
    return spark.createDataFrame(data, "path string, modification_time timestamp, length bigint, content binary")


def _xlsx(rows_):
    """A minimal workbook: the first row is the header; strings are shared, bytes are text that a formula gives."""
    strings, cells_xml = [], []
    for r, values in enumerate(rows_, start=1):
        cells = []
        for c, v in enumerate(values):
            ref = f"{chr(65 + c)}{r}"
            if v is None:
                continue
            if isinstance(v, str):
                strings.append(v)
                cells.append(f'<c r="{ref}" t="s"><v>{len(strings) - 1}</v></c>')
            elif isinstance(v, bytes):
                cells.append(f'<c r="{ref}" t="str"><v>{v.decode()}</v></c>')
            else:
                cells.append(f'<c r="{ref}"><v>{v}</v></c>')
        cells_xml.append(f'<row r="{r}">{"".join(cells)}</row>')
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns} {rel}><sheets><sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet {ns}><sheetData>{"".join(cells_xml)}</sheetData></worksheet>')
        z.writestr("xl/sharedStrings.xml", f'<sst {ns}>' + "".join(f"<si><t>{s}</t></si>" for s in strings) + "</sst>")
    return buf.getvalue()


def test_manifest_lists_direct_data_files(spark):
    landed = _landed(spark, [
        ("/landing/b3/a.CSV", b"x"), ("/landing/b3/sub/b.csv", b"x"), ("/landing/b3/c.txt", b"x"),
        ("/landing/bcb/_tmp.csv", b""), ("/landing/ibge/t.xlsx", b"x"), ("/landing/other/d.csv", b"x"),
    ])
    got = rows(FS.file_manifest(landed), "source", "file_name")
    assert got == [("B3", "a.CSV"), ("BCB", "_tmp.csv"), ("IBGE", "t.xlsx")]


def test_csv_scan_quoted_newline_and_short_rows(spark):
    text = b'data,valor\n2020-01-01,"1\n5"\n\n2020-02-01,\n2020-03-01\n'
    got = rows(FS.csv_scan(_landed(spark, [("/landing/bcb/s.csv", text)])), "row_no", "column_name", "cell")
    assert got == [
        (1, "data", "2020-01-01"), (1, "valor", "1\n5"),
        (2, "data", "2020-02-01"), (2, "valor", None),
        (3, "data", "2020-03-01"), (3, "valor", None),
    ]


def test_quotes_inside_fields_are_text(spark):
    text = b'name,note\nBanco "X" SA,x 12" y\n"a ""b"", c"tail,"two\nlines"\n5" pipe,"open\n'
    assert rows(FS.csv_scan(_landed(spark, [("/landing/bcb/q.csv", text)])), "row_no", "column_name", "cell") == [
        (1, "name", 'Banco "X" SA'), (1, "note", 'x 12" y'), (2, "name", 'a "b", ctail'), (2, "note", "two\nlines"),
        (3, "name", '5" pipe'), (3, "note", '"open')]


def test_formula_text_and_long_rows_of_workbooks(spark):
    book = _xlsx([["mes", "ano", "valor"], [1, 2020, b"1.234,5"]])
    assert rows(FS.market_export_observations(_landed(spark, [("/landing/b3/f.xlsx", book)])), "value") == [(1234.5,)]
    long_row = _xlsx([["mes", "ano"], [1, 2020, 7]])
    assert rows(quality.coverage_audit(_landed(spark, [("/landing/b3/l.xlsx", long_row)])), "linhas", "status") == [(None, "ERRO")]


def test_dialects(spark):
    table = "Mês;Ano;Valor\r\n1;2020;1.000,5\r\n"
    files = [
        ("/landing/b3/u_semi.csv", table.encode("utf-8")),
        ("/landing/b3/l_semi.csv", table.encode("iso-8859-1")),
        ("/landing/b3/u_comma.csv", table.replace(";", ",").replace("1.000,5", '"1.000,5"').encode("utf-8")),
        ("/landing/b3/l_comma.csv", table.replace(";", ",").replace("1.000,5", '"1.000,5"').encode("iso-8859-1")),
        ("/landing/b3/one.csv", b"only\r\n1\r\n"),
    ]
    got = {r.path.rsplit("/", 1)[1]: r for r in FS.csv_dialect_scan(_landed(spark, files)).collect()}
    assert (got["u_semi.csv"].separator, got["u_semi.csv"].encoding) == (";", "UTF-8")
    assert (got["l_semi.csv"].separator, got["l_semi.csv"].encoding) == (";", "ISO-8859-1")
    assert (got["u_comma.csv"].separator, got["l_comma.csv"].encoding) == (",", "ISO-8859-1")
    assert all(got[n].header == ["Mês", "Ano", "Valor"] and got[n].n_rows == 1 for n in got if n != "one.csv")
    assert got["one.csv"].status == "ERRO" and got["one.csv"].header is None


def test_market_export_skips_noise_and_keeps_later_line(spark):
    # Made-up export with a banner, a damaged header, a blank line and repeated months.
    text = ("Serie historica\r\nM?s;Ano;Valor\r\n\r\n1;2015;10,0\r\n2;2015;11,5\r\n1;2015;12.000,25\r\n"
            "2;2015;\r\n13;2015;1\r\n").encode("utf-8")
    got = rows(FS.market_export_scan(_landed(spark, [("/landing/b3/sub/x.csv", text)])), "obs_date", "value")
    assert got == [(dt.date(2015, 1, 1), 12000.25), (dt.date(2015, 2, 1), None)]


def test_workbook_scan_and_export(spark):
    book = _xlsx([["Mês", "Ano", "Valor"], [1, 2020, 12536.49], [2, 2020, "1.234,5"], [2, 2020, None]])
    # "bad.xlsx" is made-up corrupted content: not a zip archive.
    landed = _landed(spark, [("/landing/b3/w.xlsx", book), ("/landing/b3/bad.xlsx", b"not a zip")])
    cells = rows(WB.workbook_scan(landed), "path", "row_no", "column_name", "cell")
    assert ("/landing/b3/w.xlsx", 1, "Valor", "12536.49") in cells
    assert ("/landing/b3/w.xlsx", 3, "Valor", None) in cells
    assert all(c[0] == "/landing/b3/w.xlsx" for c in cells) and len(cells) == 9
    obs = rows(FS.market_export_observations(landed), "obs_date", "value")
    assert obs == [(dt.date(2020, 1, 1), 12536.49), (dt.date(2020, 2, 1), None)]


def test_coverage_statuses(spark):
    # Made-up damaged files: header only, zero bytes, a long row, a short row, binary .xls.
    landed = _landed(spark, [
        ("/landing/b3/head.csv", "Mês;Ano;Valor\r\n".encode()),
        ("/landing/b3/zero.csv", b""),
        ("/landing/b3/notes.txt", b"hello"),
        ("/landing/b3/long.csv", b"a,b\r\n1,2\r\n3,4,5\r\n"),
        ("/landing/b3/short.csv", b"a,b\r\n1,2\r\n3\r\n"),
        ("/landing/b3/old.xls", b"\x00\x01"),
        ("/landing/ibge/t.csv", b"x,y\nNA,1\n,2\n"),
    ])
    got = {r.arquivo: r for r in quality.coverage_audit(landed).collect()}
    assert set(got) == {"head.csv", "zero.csv", "long.csv", "short.csv", "old.xls", "t.csv"}
    assert got["head.csv"].status == "VAZIO" and got["head.csv"].colunas == 3
    assert got["zero.csv"].status == "ERRO" and got["zero.csv"].linhas is None
    assert got["long.csv"].status == "ERRO" and got["old.xls"].status == "ERRO"
    assert (got["short.csv"].status, got["short.csv"].linhas, got["short.csv"].missing_cells) == ("OK", 2, 1)
    assert (got["t.csv"].fonte, got["t.csv"].missing_cells) == ("IBGE", 2)


def test_inventory_ignores_subfolders(spark):
    catalog = spark.createDataFrame(
        [("ibovespa", "B3"), ("ifnc", "B3"), ("x", "BCB")], "series_id string, source string"
    )
    landed = _landed(spark, [("/landing/b3/ibovespa/ibovespa.csv", b"x"), ("/landing/b3/ifnc.v2.csv", b"x"),
                             ("/landing/b3/ifnc.csv", b"x"), ("/landing/b3/ifncx.csv", b"x")])
    got = rows(quality.b3_inventory(catalog, landed))
    assert got == [("ibovespa", None, "PENDENTE"), ("ifnc", "ifnc.csv", "OK")]


def _book(sheet, strings=""):
    import io
    import zipfile

    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("xl/worksheets/sheet1.xml", f"<worksheet><sheetData>{sheet}</sheetData></worksheet>")
        z.writestr("xl/sharedStrings.xml", f"<sst>{strings}</sst>")
    return out.getvalue()


def test_damaged_cells_leave_their_neighbours(spark):
    # Made-up damage: a text number that is none, a row number that is none, and a reference that is none.
    head = '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c></row>'
    odd = '<row r="two"><c r="A2" t="s"><v>none</v></c><c r="?"><v>5</v></c></row><row r="3"><c r="A3"><v>6</v></c></row>'
    good = _book(head + odd, "<si><t>a</t></si><si><r><t>b</t></r><r><t>c</t></r></si>")
    cut = _book(head + "<row r='2'><c r='A2'><v>1</v></c></rows>")
    landed = _landed(spark, [("/landing/b3/w.xlsx", good), ("/landing/b3/x.xlsx", cut), ("/landing/b3/y.xlsx", good[:200])])
    assert rows(WB.workbook_scan(landed), "path", "row_no", "column_name", "cell") == [
        ("/landing/b3/w.xlsx", 1, "a", None), ("/landing/b3/w.xlsx", 1, "bc", "5"), ("/landing/b3/w.xlsx", 2, "a", "6"), ("/landing/b3/w.xlsx", 2, "bc", None)]


def test_large_sheets_are_never_held_as_a_whole():
    import tracemalloc

    # Made-up sheet of 400,000 cells, about 30 MB as text.
    n = 100_000
    sheet = "".join(f'<row r="{i}"><c><v>{i}</v></c><c t="inlineStr"><is><t>some text {i}</t></is></c><c/><c><v>1</v></c></row>' for i in range(1, n + 1))
    book, broken = _book(sheet), _book(sheet + "<row>")
    del sheet
    tracemalloc.start()
    assert sum(1 for _ in WB._sheet_cells(book)) == 4 * n and sum(1 for _ in WB._sheet_cells(broken)) == 0
    assert tracemalloc.get_traced_memory()[1] < 20e6
    tracemalloc.stop()


def test_files_of_blank_lines_are_errors(spark):
    landed = _landed(spark, [("/landing/bcb/blank.csv", b"\n  \n\n"), ("/landing/b3/blank.csv", b"\r\n\r\n"), ("/landing/ibge/head.csv", b"a,b\n\n")])
    assert rows(quality.coverage_audit(landed), "fonte", "status") == [("B3", "ERRO"), ("BCB", "ERRO"), ("IBGE", "VAZIO")]
