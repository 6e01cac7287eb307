"""Reading a small hand-built .xlsx workbook (made up for the test) as cells and lines."""

import datetime as dt
import os
import re
import tempfile
import zipfile

from ledgerlake.plans.builds import ingest_workbook_files
from ledgerlake.sources.tables import published
from ledgerlake.sources.workbook import decode_rows
from ledgerlake.sources.xlsx import read_workbook_files

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RNS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def write_workbook(path):
    strings = ["Invoice", "StockCode", "Description", "Quantity", "InvoiceDate", "Price", "Customer ID", "Country",
               "WHITE MUG ", "United Kingdom", "C600124"]
    sst = "".join(f"<si><t xml:space=\"preserve\">{s}</t></si>" for s in strings)
    header = "".join(f'<c r="{chr(65 + i)}1" t="s"><v>{i}</v></c>' for i in range(8))
    row2 = (
        '<c r="A2"><v>600123</v></c><c r="B2"><v>85123</v></c><c r="C2" t="s"><v>8</v></c>'
        '<c r="D2"><v>6</v></c><c r="E2" s="1"><v>40148.354166666664</v></c><c r="F2"><v>2.55</v></c>'
        '<c r="G2"><v>17850</v></c><c r="H2" t="s"><v>9</v></c>'
    )
    row4 = '<c r="A4" t="s"><v>10</v></c><c r="D4"><v>-1</v></c><c r="F4" t="e"><v>#N/A</v></c><c r="C4" t="inlineStr"><is><t>note</t></is></c>'
    sheet = f'<worksheet {NS}><sheetData><row r="1">{header}</row><row r="2">{row2}</row><row r="4">{row4}</row></sheetData></worksheet>'
    styles = (f'<styleSheet {NS}><numFmts count="1"><numFmt numFmtId="164" formatCode="dd/mm/yyyy hh:mm"/></numFmts>'
              '<cellXfs count="2"><xf numFmtId="0"/><xf numFmtId="164"/></cellXfs></styleSheet>')
    book = f'<workbook {NS} {RNS}><sheets><sheet name="Orders Y1" sheetId="1" r:id="rId1"/></sheets></workbook>'
    rels = ('<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/></Relationships>')
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", book)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr("xl/sharedStrings.xml", f"<sst {NS}>{sst}</sst>")
        z.writestr("xl/styles.xml", styles)
        z.writestr("xl/worksheets/sheet1.xml", sheet)


def test_xlsx_to_lines(spark):
    folder = tempfile.mkdtemp(prefix="ledgerlake-xlsx-")
    write_workbook(os.path.join(folder, "orders.xlsx"))
    cells = read_workbook_files(spark, folder)
    kinds = {(r["row_num"], r["col_num"]): r["kind"] for r in cells.collect()}
    assert kinds[(2, 5)] == "d" and kinds[(2, 1)] == "n" and kinds[(4, 6)] == "e" and kinds[(1, 7)] == "s"
    lines = sorted(decode_rows(cells).collect(), key=lambda r: r["source_row"])
    a, b = lines
    assert (a["Invoice"], a["StockCode"], a["Description"], a["Quantity"], a["Price"]) == ("600123", "85123", "WHITE MUG ", 6, 2.55)
    assert a["InvoiceDate"] == dt.datetime(2009, 12, 1, 8, 30) and a["Customer_ID"] == 17850.0
    assert (b["Invoice"], b["Description"], b["Price"], b["source_row"]) == ("C600124", "note", None, 4)


def test_files_without_references_with_iso_dates_and_cut_off(spark):
    """The same made-up line in two styles, and a file cut off on purpose."""
    folder = tempfile.mkdtemp(prefix="ledgerlake-xlsx-")
    path = os.path.join(folder, "orders.xlsx")
    write_workbook(path)
    with zipfile.ZipFile(path) as z:
        parts = {n: z.read(n).decode() for n in z.namelist()}
    sheet = parts["xl/worksheets/sheet1.xml"].replace('<row r="4">', "<row/><row>")
    sheet = sheet.replace('<c r="C4" t="inlineStr"><is><t>note</t></is></c>', "")
    sheet = sheet.replace('<c r="D4">', "<c/><c/><c>").replace('<c r="F4" t="e">', '<c/><c t="e">')
    sheet = sheet.replace('s="1"><v>40148.354166666664', 't="d"><v>2009-12-01T08:30:00')
    parts["xl/worksheets/sheet1.xml"] = re.sub(r' r="[A-Z]*\d+"', "", sheet)
    plain = os.path.join(folder, "plain.xlsx")
    with zipfile.ZipFile(plain, "w") as z:
        for name, text in parts.items():
            z.writestr(name, text)
    whole, other = (open(p, "rb").read() for p in (path, plain))
    files = spark.createDataFrame([("a", whole), ("b", other), ("cut", whole[:900])], "workbook string, content binary")
    lines = ingest_workbook_files(spark, files, os.path.join(folder, "out"), "files_test").collect()
    a, b = ({r["source_row"]: r.asDict() | {"source_file": "", "Description": ""} for r in lines if r["source_file"] == f} for f in "ab")
    assert a == b and sorted(a) == [2, 4] and a[2]["InvoiceDate"] == dt.datetime(2009, 12, 1, 8, 30)
    assert [r["workbook"] for r in published(spark, "files_test_unreadable").collect()] == ["cut"]
