"""Helpers for building and reading workbooks independently of the code under test."""

import io
import zipfile
from xml.dom import minidom
from xml.sax.saxutils import escape

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def make_workbook_from_xml(sheet_data, shared_strings=""):
    """Build a workbook from raw XML, storing its first sheet after a decoy sheet in the archive."""

    def build_rels_xml(*targets):
        elements = "".join(
            f'<Relationship Id="r{i}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
            for i, (rel_type, target) in enumerate(targets)
        )
        return f"<Relationships>{elements}</Relationships>"

    def build_sheet_xml(data):
        return f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{data}</sheetData></worksheet>'

    parts = {
        "_rels/.rels": build_rels_xml(("officeDocument", "xl/workbook.xml")),
        "xl/_rels/workbook.xml.rels": build_rels_xml(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/workbook.xml": (
            f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>'
            '<sheet name="Ids" r:id="r1"/><sheet name="Decoy" r:id="r0"/></sheets></workbook>'
        ),
        "xl/sharedStrings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{shared_strings}</sst>',
        "xl/worksheets/sheet1.xml": build_sheet_xml(
            '<row r="2"><c r="A2"><v>666</v></c></row>'
        ),
        "xl/worksheets/sheet2.xml": build_sheet_xml(sheet_data),
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in parts.items():
            archive.writestr(zipfile.ZipInfo(name), text)
    return buffer.getvalue()


def make_workbook(*sheet_rows):
    """Build a workbook of inline strings. Each row is a value or a list; None omits the cell."""
    sheet_data = ""
    for row_number, values in enumerate(sheet_rows, start=1):
        cells = zip(
            "ABCDE", values if isinstance(values, list) else [values], strict=False
        )
        cells_xml = "".join(
            f'<c r="{column}{row_number}" t="inlineStr"><is><t>{escape(text)}</t></is></c>'
            for column, text in cells
            if text is not None
        )
        sheet_data += f'<row r="{row_number}">{cells_xml}</row>'
    return make_workbook_from_xml(sheet_data)


def delivered(file_path, content, region="Brussels"):
    return {"file_path": file_path, "region": region, "content": content}


def read_first_sheet(content):
    """Return the first sheet as {(row, column): text}, or None if `content` is not a zip file."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return None
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part, name):
        exists = part in archive.namelist()
        return (
            minidom.parseString(archive.read(part)).getElementsByTagName(name)
            if exists
            else []
        )

    def get_text(node, name):
        return "".join(
            t.data for tag in node.getElementsByTagName(name) for t in tag.childNodes
        )

    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target").removeprefix("/xl/")
        for rel in find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    }
    sheet_path = targets[
        find_elements("xl/workbook.xml", "sheet")[0].getAttribute("r:id")
    ]
    shared_strings = [
        get_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    cells = {}
    for cell in find_elements(f"xl/{sheet_path}", "c"):
        cell_ref = cell.getAttribute("r")
        value = get_text(cell, "v") or get_text(cell, "t")
        value = shared_strings[int(value)] if cell.getAttribute("t") == "s" else value
        if value:
            cells[int(cell_ref[1:]), ord(cell_ref[0]) - ord("A") + 1] = value
    return cells


def read_id_column(content):
    """Return the values under the leftmost EXID header, or None if there is no such column."""
    cells = read_first_sheet(content) or {}
    id_columns = [
        c for (r, c), text in cells.items() if r == 1 and text.upper() == "EXID"
    ]
    if not id_columns:
        return None
    return [text for (r, c), text in cells.items() if r > 1 and c == min(id_columns)]
