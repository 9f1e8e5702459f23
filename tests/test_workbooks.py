"""Workbook decoding: first sheet via relationships, shared and inline strings, skipped cells, date serials.

The workbooks are built here by hand, with made-up terminal and passport values.
"""

import datetime as dt
import os
import zipfile

from cardwatch.sources.workbooks import decode_xlsx, read_blacklist_workbooks, read_terminal_workbooks

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
R_NS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
PKG = 'xmlns="http://schemas.openxmlformats.org/package/2006/relationships"'


def make_xlsx(path, sheet_xml, shared=(), date1904=False, extra_sheet=True):
    """Write a workbook whose first sheet is ``xl/worksheets/data.xml`` (not sheet1)."""
    pr = '<workbookPr date1904="1"/>' if date1904 else ""
    sheets = '<sheet name="first" sheetId="2" r:id="rIdA"/>'
    if extra_sheet:
        sheets += '<sheet name="second" sheetId="1" r:id="rIdB"/>'
    wb = f'<workbook {NS} {R_NS}>{pr}<sheets>{sheets}</sheets></workbook>'
    rels = (
        f'<Relationships {PKG}>'
        '<Relationship Id="rIdB" Type="worksheet" Target="worksheets/sheet1.xml"/>'
        '<Relationship Id="rIdA" Type="worksheet" Target="/xl/worksheets/data.xml"/>'
        "</Relationships>"
    )
    sst = "".join(f"<si><r><t>{s[:2]}</t></r><r><t xml:space=\"preserve\">{s[2:]}</t></r></si>" for s in shared)
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", wb)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr("xl/sharedStrings.xml", f"<sst {NS}>{sst}</sst>")
        z.writestr("xl/worksheets/data.xml", f"<worksheet {NS}><sheetData>{sheet_xml}</sheetData></worksheet>")
        z.writestr("xl/worksheets/sheet1.xml", f"<worksheet {NS}><sheetData><row r=\"1\"><c r=\"A1\" t=\"inlineStr\"><is><t>wrong</t></is></c></row></sheetData></worksheet>")


def cell_s(ref, i):
    return f'<c r="{ref}" t="s"><v>{i}</v></c>'


def cell_inline(ref, text):
    return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'


def test_terminals_first_sheet_shared_inline_and_skipped(spark, tmp_dir):
    shared = ["terminal_id", "terminal_type", "TRM001", "ATM", "Москва", "ул. Ленина, д. 1 "]
    sheet = (
        '<row r="1">' + "".join(cell_s(f"{c}1", i) for c, i in zip("AB", (0, 1))) + "</row>"
        + '<row r="2">' + cell_s("A2", 2) + cell_s("B2", 3) + cell_s("C2", 4) + cell_s("D2", 5) + "</row>"
        + '<row r="4">' + cell_inline("A4", "TRM002") + cell_inline("D4", "адрес") + "</row>"
    )
    folder = os.path.join(tmp_dir, "landing", "branch_0001")
    os.makedirs(folder)
    make_xlsx(os.path.join(folder, "terminals_01032024.xlsx"), sheet, shared)
    make_xlsx(os.path.join(folder, "~$terminals_01032024.xlsx"), sheet, shared)
    rows = sorted(tuple(r)[1:] for r in read_terminal_workbooks(spark, os.path.join(tmp_dir, "landing")).collect())
    assert rows == [("TRM001", "ATM", "Москва", "ул. Ленина, д. 1 "), ("TRM002", None, None, "адрес")]


def test_blacklist_date_serials_both_epochs(spark, tmp_dir):
    sheet = (
        '<row r="1">' + cell_inline("A1", "entry_dt") + cell_inline("B1", "passport_num") + "</row>"
        + '<row r="2"><c r="A2"><v>45352</v></c>' + cell_inline("B2", "0000 123456 ") + "</row>"
        + '<row r="3">' + cell_inline("B3", "0000 654321") + "</row>"
    )
    make_xlsx(os.path.join(tmp_dir, "passport_blacklist_01032024.xlsx"), sheet)
    got = sorted(((r["entry_dt"] or dt.date.min), r["passport_num"]) for r in read_blacklist_workbooks(spark, tmp_dir).collect())
    assert got == [(dt.date.min, "0000 654321"), (dt.date(2024, 3, 1), "0000 123456 ")]
    path = os.path.join(tmp_dir, "b1904.xlsx")
    make_xlsx(path, sheet, date1904=True)
    with open(path, "rb") as f:
        rows = decode_xlsx(f.read(), 2, date_columns=(0,))
    assert rows[0][0] == (dt.date(1904, 1, 1) + dt.timedelta(days=45352)).isoformat()


def test_header_only_workbook_gives_no_rows(spark, tmp_dir):
    make_xlsx(os.path.join(tmp_dir, "terminals_02032024.xlsx"), '<row r="1">' + cell_inline("A1", "terminal_id") + "</row>")
    assert read_terminal_workbooks(spark, tmp_dir).count() == 0
