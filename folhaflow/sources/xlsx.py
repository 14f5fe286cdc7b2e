"""Office Open XML workbook codec used inside Spark tasks.

Values only: the reader turns one workbook's bytes into sheet rows of cell
text; the writer gives the fixed parts of a per-contract workbook.  Both are
called from jobs that work on many files in parallel across executors.
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import zipfile
from decimal import Decimal
from functools import lru_cache
from xml.etree import ElementTree as ET
from xml.sax.saxutils import escape

MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"

# Built-in number formats that show dates or times.
DATE_FORMAT_IDS = set(range(14, 23)) | {45, 46, 47}
_DATE_CODE = re.compile(r"[dmyhs]", re.I)
#: Bytes of a sheet's XML up to which it is parsed at once.
SHORT_SHEET = 1_000_000
_EXCEL_EPOCH = dt.datetime(1899, 12, 30)


class UnreadableWorkbook(Exception):
    """The bytes are not a readable workbook package."""

_NOT_XML = re.compile("[\x00-\x08\x0b\x0c\x0e-\x1f\ud800-\udfff\ufffe\uffff]")


def render_number(text: str) -> str:
    """Cell text of a number: whole numbers without a fraction, others in shortest decimal form."""
    value = float(text)
    if value != value or value in (float("inf"), float("-inf")):
        return text
    if value.is_integer():
        return str(int(value))
    shortest = repr(value)
    if "e" in shortest or "E" in shortest:
        return format(Decimal(shortest), "f")
    return shortest


def render_date(text: str) -> str:
    """Cell text of a date serial, as a reader shows a datetime."""
    moment = _EXCEL_EPOCH + dt.timedelta(days=float(text))
    moment = moment.replace(microsecond=0) if moment.microsecond < 500 else moment
    return moment.strftime("%Y-%m-%d %H:%M:%S")


def _text_of(node) -> str:
    """Text of a string item: plain ``<t>`` or the runs of a rich string."""
    parts = [t.text or "" for t in node.iter(f"{MAIN}t")]
    return "".join(parts)


def _col_index(ref: str) -> int:
    letters = "".join(ch for ch in ref if ch.isalpha())
    n = 0
    for ch in letters.upper():
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _date_styles(zf: zipfile.ZipFile) -> frozenset[int]:
    """Indexes of cell styles that format numbers as dates."""
    try:
        return _date_styles_of(zf.read("xl/styles.xml"))
    except KeyError:
        return frozenset()


@lru_cache(16)
def _date_styles_of(part: bytes) -> frozenset[int]:
    # Workbooks of one program mostly share their styles part.
    root = ET.fromstring(part)
    custom = {}
    fmts = root.find(f"{MAIN}numFmts")
    if fmts is not None:
        for f in fmts:
            code = re.sub(r'"[^"]*"|\[[^\]]*\]', "", f.get("formatCode", ""))
            custom[int(f.get("numFmtId", "0"))] = bool(_DATE_CODE.search(code))
    out = set()
    xfs = root.find(f"{MAIN}cellXfs")
    if xfs is not None:
        for i, xf in enumerate(xfs):
            fid = int(xf.get("numFmtId", "0"))
            if fid in DATE_FORMAT_IDS or custom.get(fid, False):
                out.add(i)
    return frozenset(out)


def _sheet_paths(zf: zipfile.ZipFile) -> list[tuple[str, str]]:
    """``(name, part path)`` of every worksheet in workbook order."""
    wb = ET.fromstring(zf.read("xl/workbook.xml"))
    rels = {}
    try:
        rel_root = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
        for r in rel_root.iter(f"{PKG_REL}Relationship"):
            target = r.get("Target", "")
            if target.startswith("/"):
                path = target.lstrip("/")
            else:
                path = posixpath.normpath(posixpath.join("xl", target))
            rels[r.get("Id")] = path
    except KeyError:
        pass
    sheets = []
    node = wb.find(f"{MAIN}sheets")
    for i, s in enumerate(node if node is not None else []):
        rid = s.get(f"{REL}id")
        path = rels.get(rid, f"xl/worksheets/sheet{i + 1}.xml")
        sheets.append((s.get("name", f"Sheet{i + 1}"), path))
    return sheets


def list_sheets(content: bytes) -> list[str]:
    """Sheet names in workbook order; raises :class:`UnreadableWorkbook`."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as zf:
            return [name for name, _ in _sheet_paths(zf)]
    except (zipfile.BadZipFile, KeyError, ET.ParseError, OSError, EOFError, ValueError) as exc:
        raise UnreadableWorkbook(str(exc)) from exc


def read_workbook(content: bytes):
    """Yield ``(sheet_idx, sheet_name, row_idx, cells)`` for every stored row.

    ``cells[j]`` is the text of column j up to the last non-empty cell; empty
    and error cells are None.  Long sheets are parsed incrementally (one row
    element at a time), so memory holds the shared strings and one row, not
    a whole long sheet.  Raises :class:`UnreadableWorkbook` when the package or
    a sheet part cannot be read.
    """
    try:
        zf = zipfile.ZipFile(io.BytesIO(content))
        sheets = _sheet_paths(zf)
        shared = []
        if "xl/sharedStrings.xml" in zf.namelist():
            sst = ET.fromstring(zf.read("xl/sharedStrings.xml"))
            shared = [_text_of(si) for si in sst.iter(f"{MAIN}si")]
        date_styles = _date_styles(zf)
        for _, path in sheets:
            zf.getinfo(path)
    except (zipfile.BadZipFile, KeyError, ET.ParseError, OSError, EOFError, ValueError) as exc:
        raise UnreadableWorkbook(str(exc)) from exc
    for sheet_idx, (name, path) in enumerate(sheets):
        try:
            yield from _sheet_rows(zf, path, sheet_idx, name, shared, date_styles)
        except (zipfile.BadZipFile, ET.ParseError, OSError, EOFError, ValueError, IndexError) as exc:
            raise UnreadableWorkbook(str(exc)) from exc


def _sheet_rows(zf: zipfile.ZipFile, path: str, sheet_idx: int, name: str, shared, date_styles):
    next_row = 0
    with zf.open(path) as fh:
        # A short sheet is parsed at once, which is faster.
        short = zf.getinfo(path).file_size <= SHORT_SHEET
        for row in ET.parse(fh).iter(f"{MAIN}row") if short else (node for _, node in ET.iterparse(fh, events=("end",))):
            if row.tag != f"{MAIN}row":
                continue
            r = row.get("r")
            row_idx = int(r) - 1 if r else next_row
            next_row = row_idx + 1
            values: dict[int, str | None] = {}
            next_col = 0
            for c in row.iter(f"{MAIN}c"):
                ref = c.get("r")
                col = _col_index(ref) if ref else next_col
                next_col = col + 1
                values[col] = _cell_text(c, shared, date_styles)
            row.clear()
            last = max((k for k, v in values.items() if v is not None), default=-1)
            yield sheet_idx, name, row_idx, [values.get(j) for j in range(last + 1)]


def _cell_text(c, shared: list[str], date_styles: set[int]) -> str | None:
    kind = c.get("t", "n")
    if kind == "inlineStr":
        node = c.find(f"{MAIN}is")
        return _text_of(node) if node is not None else None
    v = c.find(f"{MAIN}v")
    if v is None or v.text is None:
        return None
    text = v.text
    if kind == "s":
        return shared[int(text)]
    if kind in ("str", "d"):
        return text
    if kind == "b":
        return "True" if text.strip() in ("1", "true") else "False"
    if kind == "e":
        return None
    style = int(c.get("s", "0"))
    if style in date_styles:
        return render_date(text)
    return render_number(text)


# ---- writer -------------------------------------------------------------------------

XML = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'

# Cell style indexes in the styles part written below.
ST_HEADER, ST_LEFT, ST_TAX_ID, ST_AMOUNT, ST_TOTAL_FILL, ST_TOTAL_LABEL, ST_TOTAL_AMOUNT = range(1, 8)


def _styles(style) -> str:
    """Styles part: fonts 0 plain, 1 bold white, 2 bold header colour, 3 bold."""
    side = f'style="thin"><color rgb="FF{style.border_color}"/>'
    border = f"<border><left {side}</left><right {side}</right><top {side}</top><bottom {side}</bottom><diagonal/></border>"
    return (
        '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
        '<styleSheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
        f'<numFmts count="2"><numFmt numFmtId="164" formatCode="{escape(style.amount_format)}"/>'
        f'<numFmt numFmtId="165" formatCode="{escape(style.total_format)}"/></numFmts>'
        '<fonts count="4">'
        '<font><sz val="11"/><name val="Calibri"/></font>'
        '<font><b/><sz val="11"/><color rgb="FFFFFFFF"/><name val="Calibri"/></font>'
        f'<font><b/><sz val="11"/><color rgb="FF{style.header_fill}"/><name val="Calibri"/></font>'
        '<font><b/><sz val="11"/><name val="Calibri"/></font>'
        "</fonts>"
        '<fills count="4"><fill><patternFill patternType="none"/></fill><fill><patternFill patternType="gray125"/></fill>'
        f'<fill><patternFill patternType="solid"><fgColor rgb="FF{style.header_fill}"/></patternFill></fill>'
        f'<fill><patternFill patternType="solid"><fgColor rgb="FF{style.total_fill}"/></patternFill></fill></fills>'
        f'<borders count="2"><border><left/><right/><top/><bottom/><diagonal/></border>{border}</borders>'
        '<cellStyleXfs count="1"><xf numFmtId="0" fontId="0" fillId="0" borderId="0"/></cellStyleXfs>'
        '<cellXfs count="8">'
        '<xf numFmtId="0" fontId="0" fillId="0" borderId="0" xfId="0"/>'
        '<xf numFmtId="0" fontId="1" fillId="2" borderId="1" xfId="0" applyFont="1" applyFill="1" applyBorder="1" applyAlignment="1"><alignment horizontal="center" vertical="center"/></xf>'
        '<xf numFmtId="0" fontId="0" fillId="0" borderId="1" xfId="0" applyBorder="1" applyAlignment="1"><alignment horizontal="left" vertical="center"/></xf>'
        '<xf numFmtId="49" fontId="0" fillId="0" borderId="1" xfId="0" applyNumberFormat="1" applyBorder="1" applyAlignment="1"><alignment horizontal="center" vertical="center"/></xf>'
        '<xf numFmtId="164" fontId="0" fillId="0" borderId="1" xfId="0" applyNumberFormat="1" applyBorder="1" applyAlignment="1"><alignment horizontal="right" vertical="center"/></xf>'
        '<xf numFmtId="0" fontId="0" fillId="3" borderId="0" xfId="0" applyFill="1"/>'
        '<xf numFmtId="0" fontId="3" fillId="3" borderId="0" xfId="0" applyFont="1" applyFill="1" applyAlignment="1"><alignment horizontal="right"/></xf>'
        '<xf numFmtId="165" fontId="2" fillId="3" borderId="0" xfId="0" applyNumberFormat="1" applyFont="1" applyFill="1"/>'
        "</cellXfs></styleSheet>"
    )


def _xml(text: str) -> str:
    """Text for XML: control characters that it cannot hold are dropped."""
    return escape(_NOT_XML.sub("", text), {'"': "&quot;"})


def sheet_start(shows_post: bool, style) -> str:
    """A worksheet up to the end of its header row; the top row stays in view."""
    columns = [("NOME", style.name_width), ("CPF", style.tax_id_width), ("POSTO", style.post_width), ("VALOR", style.amount_width)]
    columns = [c for c in columns if shows_post or c[0] != "POSTO"]
    widths = "".join(f'<col min="{i}" max="{i}" width="{w}" customWidth="1"/>' for i, (_, w) in enumerate(columns, 1))
    header = "".join(f'<c s="{ST_HEADER}" t="inlineStr"><is><t>{label}</t></is></c>' for label, _ in columns)
    return (
        f'{XML}<worksheet xmlns="{MAIN[1:-1]}"><sheetViews><sheetView workbookViewId="0">'
        '<pane ySplit="1" topLeftCell="A2" activePane="bottomLeft" state="frozen"/></sheetView></sheetViews>'
        f'<cols>{widths}</cols><sheetData><row r="1">{header}</row>')


SHEET_END = "</sheetData></worksheet>"

WORKBOOK_PART = "xl/workbook.xml"


def workbook_part(titles: list[str]) -> str:
    """The part that names the sheets."""
    sheets = "".join(f'<sheet name="{_xml(t)}" sheetId="{i}" r:id="rId{i}"/>' for i, t in enumerate(titles, 1))
    return f'{XML}<workbook xmlns="{MAIN[1:-1]}" xmlns:r="{REL[1:-1]}"><sheets>{sheets}</sheets></workbook>'


def package_parts(titles: list[str], style) -> dict[str, str]:
    """All parts of a workbook but its sheets, which are ``xl/worksheets/sheet1.xml`` and so on."""
    office, package = REL[1:-1], "http://schemas.openxmlformats.org/package/2006"
    kind = "application/vnd.openxmlformats-officedocument.spreadsheetml"
    numbers = range(1, len(titles) + 1)
    types = [("workbook", "sheet.main"), ("styles", "styles"), *((f"worksheets/sheet{i}", "worksheet") for i in numbers)]
    targets = [*((f"rId{i}", "worksheet", f"worksheets/sheet{i}.xml") for i in numbers), ("styles", "styles", "styles.xml")]
    relation = lambda name, type_, target: f'<Relationship Id="{name}" Type="{office}/{type_}" Target="{target}"/>'
    relations = lambda items: f'{XML}<Relationships xmlns="{PKG_REL[1:-1]}">{"".join(relation(*i) for i in items)}</Relationships>'
    return {
        "[Content_Types].xml": f'{XML}<Types xmlns="{package}/content-types">'
                               '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
                               + "".join(f'<Override PartName="/xl/{part}.xml" ContentType="{kind}.{t}+xml"/>' for part, t in types) + "</Types>",
        "_rels/.rels": relations([("rId1", "officeDocument", "xl/workbook.xml")]),
        WORKBOOK_PART: workbook_part(titles),
        "xl/_rels/workbook.xml.rels": relations(targets),
        "xl/styles.xml": _styles(style),
    }
