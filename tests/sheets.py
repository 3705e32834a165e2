"""Builds XLSX files for tests and provides a minimal reference reader that is independent of the library's decoder."""

from __future__ import annotations

import io
import zipfile
from datetime import datetime, timedelta
from xml.dom import minidom
from xml.sax.saxutils import escape, quoteattr

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
EXCEL_EPOCH = datetime(1899, 12, 30)
# Styles 1 and 2 are date formats; 3 and 4 are numeric, although the quoted literal in 4 contains date format letters.
STYLES_XML = f"""<styleSheet xmlns="{SPREADSHEET_NS}"><numFmts><numFmt numFmtId="164" formatCode="dd\\.mm\\.yyyy"/>
<numFmt numFmtId="165" formatCode="[Red]0.0 &quot;days&quot;"/></numFmts><cellXfs><xf numFmtId="0"/><xf numFmtId="22"/>
<xf numFmtId="164"/><xf numFmtId="2"/><xf numFmtId="165"/></cellXfs></styleSheet>"""


class RawCell(str):
    """A cell specified as the raw XML that follows ``<c r="A1"``."""


def workbook(
    sheets: dict[str, list],
    *,
    shared: bool = True,
    options: str = "",
    packing: int = zipfile.ZIP_DEFLATED,
    **sheet_overrides: str,
) -> bytes:
    """Build an XLSX file from sheets given as lists of rows. ``sheet1='...'`` overrides the first sheet's XML."""
    shared_strings: list[str] = []

    def render_cell(value) -> str:
        if isinstance(value, RawCell):
            return value
        if isinstance(value, datetime):
            return f' s="1"><v>{(value - EXCEL_EPOCH) / timedelta(days=1)}</v></c>'
        if not isinstance(value, str):
            return f"><v>{value}</v></c>"
        text = f'<t xml:space="preserve">{escape(value)}</t>'
        if not shared:
            return f' t="inlineStr"><is>{text}</is></c>'
        shared_strings.append(f"<si>{text}</si>")
        return f' t="s"><v>{len(shared_strings) - 1}</v></c>'

    def render_row(row_no: int, row: list) -> str:
        cells = (
            f'<c r="{chr(65 + i)}{row_no}"{render_cell(value)}'
            for i, value in enumerate(row)
            if value is not None
        )
        return f'<row r="{row_no}">{"".join(cells)}</row>'

    members = {}
    sheet_entries = []
    rels = [("styles", "styles.xml"), ("sharedStrings", "/xl/sharedStrings.xml")]
    for sheet_no, (name, rows) in enumerate(sheets.items(), 1):
        body = "".join(render_row(row_no, row) for row_no, row in enumerate(rows, 1))
        members[f"xl/worksheets/sheet{sheet_no}.xml"] = sheet_overrides.get(
            f"sheet{sheet_no}", build_worksheet_xml(body)
        )
        sheet_entries.append(
            f'<sheet name={quoteattr(name)} sheetId="{sheet_no}" r:id="link{len(rels)}"/>'
        )
        rels.append(("worksheet", f"worksheets/sheet{sheet_no}.xml"))
    workbook_body = f"{options}<sheets>{''.join(sheet_entries)}</sheets>"
    members |= {
        "_rels/.rels": _links([("officeDocument", "xl/workbook.xml")]),
        "xl/_rels/workbook.xml.rels": _links(rels),
        "xl/workbook.xml": f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}">{workbook_body}</workbook>',
        "xl/styles.xml": STYLES_XML,
        "xl/sharedStrings.xml": f'<sst xmlns="{SPREADSHEET_NS}">{"".join(shared_strings)}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in members.items():
            archive.writestr(zipfile.ZipInfo(name), text, packing)
    return buffer.getvalue()


def build_worksheet_xml(rows_xml: str) -> str:
    return f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'


def _links(rels: list[tuple[str, str]]) -> str:
    entries = (
        f'<Relationship Id="link{i}" Type="{RELATIONSHIPS_NS}/{kind}" Target="{target}"/>'
        for i, (kind, target) in enumerate(rels)
    )
    return f"<Relationships>{''.join(entries)}</Relationships>"


def read_workbook(content: bytes) -> dict[str, dict[int, dict[int, str]]] | None:
    """Return cell text keyed by sheet name, row number and column index, or None if the file is not a valid ZIP."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile:
        return None

    def find_elements(member: str, tag: str) -> list:
        if member not in archive.namelist():
            return []
        return minidom.parseString(archive.read(member)).getElementsByTagName(tag)

    def get_text(element, tag: str) -> str:
        return "".join(
            node.data
            for inner in element.getElementsByTagName(tag)
            for node in inner.childNodes
        )

    shared_strings = [
        get_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target")
        for rel in find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    }
    sheets = {}
    for sheet in find_elements("xl/workbook.xml", "sheet"):
        rows = sheets[sheet.getAttribute("name")] = {}
        for cell in find_elements(f"xl/{targets[sheet.getAttribute('r:id')]}", "c"):
            text = get_text(cell, "v") or get_text(cell, "t")
            cell_type = cell.getAttribute("t")
            address = cell.getAttribute("r")
            if cell_type == "s":
                text = shared_strings[int(text)]
            elif text and not cell_type and cell.getAttribute("s") in ("1", "2"):
                text = str(EXCEL_EPOCH + timedelta(seconds=round(float(text) * 86_400)))
            if text:
                rows.setdefault(int(address[1:]), {})[ord(address[0]) - 65] = text
    return sheets
