"""Decoding of uploaded workbooks, and text that XML cannot hold."""

from __future__ import annotations

import io
import zipfile
from decimal import Decimal
from xml.etree import ElementTree as ET

from folhaflow.config import ExportStyle
from folhaflow.plans import render as RN
from folhaflow.sources import xlsx


def test_number_rendering():
    assert xlsx.render_number("12345678901") == "12345678901"
    assert xlsx.render_number("1.0") == "1"
    assert xlsx.render_number("521.34") == "521.34"
    assert xlsx.render_number("1e-05") == "0.00001"


LINES = ("archive string, entry_no int, entry_name string, sheet_title string, n_columns int, sheet_no int, line int, is_total boolean, "
         "name string, tax_id string, post string, amount decimal(38,6)")


def test_written_workbooks_read_back(spark, monkeypatch):
    monkeypatch.setattr(RN, "PIECE", 300)
    # Made-up lines: characters that XML lacks or reserves, a second sheet, and a workbook with posts.
    rows = [("a", 1, "A.xlsx", "A\x01 <&\">" + "x" * 22, 3, 1, 2, False, "An\x00a <&>", "001", None, Decimal("5.5"))]
    rows += [("a", 1, "A.xlsx", rows[0][3], 3, 2, 2 + i, False, f" Bia {i} ", None, None, Decimal(100 + i)) for i in range(300)]
    rows += [("a", 1, "A.xlsx", rows[0][3], 3, 2, 302, True, "", "", None, Decimal("9.25")),
             ("a", 2, "B.xlsx", "B", 4, 1, 2, False, None, "2", "Sul", Decimal("-0.01")), ("a", 2, "B.xlsx", "B", 4, 1, 3, True, "", "", None, Decimal("-0.01"))]
    lines = spark.createDataFrame(rows, LINES).repartition(5)
    assert RN.workbook_pieces(lines).filter("entry_no = 1").count() > 1
    books = {r.entry_name: bytes(r.content) for r in RN.render_workbooks(lines).collect()}
    title = 'A <&">' + "x" * 22
    assert xlsx.list_sheets(books["A.xlsx"]) == [title, title[:26] + " (2)"]
    sheets = {0: [], 1: []}
    for sheet, _, _, cells in xlsx.read_workbook(books["A.xlsx"]):
        sheets[sheet].append(cells)
    head = ["NOME", "CPF", "VALOR"]
    assert sheets[0] == [head, ["Ana <&>", "001", "5.5"]]
    assert sheets[1][:2] == [head, [" Bia 0 ", "", "100"]] and len(sheets[1]) == 302 and sheets[1][-1] == [None, "TOTAL", "9.25"]
    assert [cells for *_, cells in xlsx.read_workbook(books["B.xlsx"])] == [
        ["NOME", "CPF", "POSTO", "VALOR"], ["", "2", "Sul", "-0.01"], [None, None, "TOTAL", "-0.01"]]


def test_workbooks_carry_their_styles(spark):
    style = ExportStyle()
    lines = spark.createDataFrame([("a", 1, "A.xlsx", "A", 3, 1, 2, False, "Ana", "1", None, Decimal(5)),
                                   ("a", 1, "A.xlsx", "A", 3, 1, 3, True, "", "", None, Decimal(5))], LINES)
    with zipfile.ZipFile(io.BytesIO(RN.render_workbooks(lines, style).first().content)) as book:
        styles, sheet = (ET.fromstring(book.read(f"xl/{part}.xml")) for part in ("styles", "worksheets/sheet1"))
    formats = {f.get("numFmtId"): f.get("formatCode") for f in styles.iter(f"{xlsx.MAIN}numFmt")}
    kinds = list(styles.find(f"{xlsx.MAIN}cellXfs"))
    fills = [f.find(f".//{xlsx.MAIN}fgColor") for f in styles.find(f"{xlsx.MAIN}fills")]
    look = lambda cell: (formats.get(kinds[int(cell.get("s"))].get("numFmtId")), fills[int(kinds[int(cell.get("s"))].get("fillId"))])
    header, record, total = (list(row) for row in sheet.iter(f"{xlsx.MAIN}row"))
    assert {look(c)[1].get("rgb") for c in header} == {"FF" + style.header_fill} and look(record[2]) == (style.amount_format, None)
    assert look(total[2])[0] == style.total_format and {look(c)[1].get("rgb") for c in total} == {"FF" + style.total_fill}
    assert [float(c.get("width")) for c in sheet.iter(f"{xlsx.MAIN}col")] == [style.name_width, style.tax_id_width, style.amount_width]
    assert sheet.find(f".//{xlsx.MAIN}pane").get("topLeftCell") == "A2"


def test_short_workbooks_share_their_fixed_parts(spark):
    lines = spark.createDataFrame([("a", n, f"{n}.xlsx", "T", 3, 1, 2, True, "", "", None, Decimal(1)) for n in range(500)], LINES)
    books = RN.workbook_pieces(lines).collect()
    assert len(books) == 500 and all(zipfile.ZipFile(io.BytesIO(b.content)).testzip() is None for b in books)
    # The parts that all workbooks share come first, the sheet and its title after them.
    assert {zipfile.ZipFile(io.BytesIO(b.content)).namelist()[-1] for b in books} == {xlsx.WORKBOOK_PART}
