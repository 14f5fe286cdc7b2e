"""A hand-assembled workbook for decoding tests.

The cell values are made up for the tests.
"""

from __future__ import annotations

import io
import zipfile
from xml.sax.saxutils import escape

def xlsx_workbook(sheets: list[tuple[str, list[tuple[int, int, str, object]]]]) -> bytes:
    """Cells ``(row, column, kind, value)`` as an Office Open XML package."""
    def text_of(kind, value):
        if kind in ("sst", "label", "formula_str"):
            return "s", value
        if kind == "number":
            return "n", repr(float(value))
        if kind == "rk_int":
            return "n", str(value)
        if kind == "rk_cents":
            return "n", repr(value / 100)
        return "b", "1" if value else "0"

    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
        rel_ns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
        sheet_tags = "".join(
            f'<sheet name="{escape(n)}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, (n, _) in enumerate(sheets)
        )
        zf.writestr("xl/workbook.xml", f"<workbook {ns} {rel_ns}><sheets>{sheet_tags}</sheets></workbook>")
        rels = "".join(
            f'<Relationship Id="rId{i + 1}" Type="worksheet" Target="worksheets/sheet{i + 1}.xml"/>'
            for i in range(len(sheets))
        )
        zf.writestr("xl/_rels/workbook.xml.rels",
                    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                    f"{rels}</Relationships>")
        for i, (_, cells) in enumerate(sheets):
            rows = {}
            for row, col, kind, value in cells:
                rows.setdefault(row, []).append((col, kind, value))
            xml_rows = []
            for row in sorted(rows):
                cs = []
                for col, kind, value in sorted(rows[row]):
                    ref = "ABCDEFGHIJ"[col] + str(row + 1)
                    t, v = text_of(kind, value)
                    if t == "s":
                        cs.append(f'<c r="{ref}" t="inlineStr"><is><t>{escape(v)}</t></is></c>')
                    elif t == "b":
                        cs.append(f'<c r="{ref}" t="b"><v>{v}</v></c>')
                    else:
                        cs.append(f'<c r="{ref}"><v>{v}</v></c>')
                xml_rows.append(f'<row r="{row + 1}">{"".join(cs)}</row>')
            zf.writestr(f"xl/worksheets/sheet{i + 1}.xml",
                        f"<worksheet {ns}><sheetData>{''.join(xml_rows)}</sheetData></worksheet>")
    return buf.getvalue()


SHEETS = [
    ("Relatório VA", [
        (0, 0, "sst", "Relatório de VA"),
        (2, 0, "sst", "NOME"), (2, 1, "sst", "CPF"), (2, 2, "label", "POSTO"), (2, 3, "sst", "VALOR"),
        (3, 0, "sst", "Estação Sul — pessoa de teste com nome bem comprido"),
        (3, 1, "rk_int", 222), (3, 2, "formula_str", "Portaria"), (3, 3, "number", 1234.5),
        (4, 0, "label", "Pessoa B"), (4, 1, "label", "000.000.001-11"), (4, 3, "rk_cents", 1234),
        (5, 4, "bool", True),
    ]),
    ("Resumo", [(0, 0, "sst", "Total"), (0, 1, "number", 0.1)]),
]
