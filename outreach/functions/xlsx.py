"""Read and write individual .xlsx workbooks, which Spark does not support natively.

The reader and writer use only the standard library, and the module is pickled by value with each
task, so executors do not need the package installed.
"""

from __future__ import annotations

import io
import posixpath
import re
import struct
import sys
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, suppress
from functools import reduce
from string import digits
from tempfile import TemporaryFile
from xml.etree.ElementTree import Element, TreeBuilder, XMLParser, fromstring
from xml.sax.saxutils import escape

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

Cell = tuple[int, int, str]

# Namespaces and content types of Office Open XML (ECMA-376).
_MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_PACKAGE = "http://schemas.openxmlformats.org/package/2006"
_RELATIONS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_SPREADSHEET = "application/vnd.openxmlformats-officedocument.spreadsheetml"

_PROLOG = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
_SHEET_PART = "xl/worksheets/sheet1.xml"
# Static parts of a single-sheet workbook: everything except the worksheet.
_FIXED_PARTS = {
    "[Content_Types].xml": (
        f'<Types xmlns="{_PACKAGE}/content-types">'
        '<Default Extension="xml" ContentType="application/xml"/><Default Extension="rels" '
        'ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
        f'<Override PartName="/xl/workbook.xml" ContentType="{_SPREADSHEET}.sheet.main+xml"/>'
        f'<Override PartName="/{_SHEET_PART}" ContentType="{_SPREADSHEET}.worksheet+xml"/></Types>'
    ),
    "_rels/.rels": (
        f'<Relationships xmlns="{_PACKAGE}/relationships"><Relationship Id="rId1" '
        f'Type="{_RELATIONS}/officeDocument" Target="xl/workbook.xml"/></Relationships>'
    ),
    "xl/workbook.xml": (
        f'<workbook xmlns="{_MAIN}" xmlns:r="{_RELATIONS}">'
        '<sheets><sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>'
    ),
    "xl/_rels/workbook.xml.rels": (
        f'<Relationships xmlns="{_PACKAGE}/relationships"><Relationship Id="rId1" '
        f'Type="{_RELATIONS}/worksheet" Target="worksheets/sheet1.xml"/></Relationships>'
    ),
}

# OOXML escape sequence for an underscore or a control character in a string.
_ESCAPED_CHARACTER = re.compile(r"_x(00[01][0-9A-Fa-f]|005[Ff])_")
SHEET_ROWS = 1_048_576
# Memory limit per workbook. Larger workbooks are streamed.
MAX_HELD_BYTES = 1024**3
_BYTES_PER_VALUE = 160
_BOUNDS = "<QQ"
_CHUNK_BYTES = 16 * 1024
# Sheet XML is so repetitive that higher compression levels barely reduce the size.
_FAST = 2


class UnreadableWorkbook(ValueError):
    """Raised when the content is not a complete, valid .xlsx workbook."""


class OversizedWorkbook(UnreadableWorkbook):
    """Raised when a workbook exceeds the memory limit and must be streamed."""


def load_first_sheet_cells(
    content: bytes, predicate: Callable[[Cell], bool] | None = None
) -> Iterable[Cell]:
    """Like `read_first_sheet`, but fall back to streaming for oversized workbooks.

    `predicate` is applied to every cell, and any corruption error is raised, before this returns.
    An oversized workbook is therefore read twice: once to validate it, then lazily for its cells.
    """
    with suppress(OversizedWorkbook):
        return read_first_sheet(content, predicate)
    for _ in _stream_first_sheet(content, predicate):
        pass
    return _stream_first_sheet(content, predicate)


def read_first_sheet(
    content: bytes, predicate: Callable[[Cell], bool] | None = None
) -> list[Cell]:
    """Return the first sheet's non-empty cells as (row, column, text), with 1-based indices.

    Numbers are returned as their raw text, so long ids lose no precision. Cells that fail
    `predicate` are dropped during the read and use no memory. Raises OversizedWorkbook if the
    workbook needs more than MAX_HELD_BYTES; `load_first_sheet_cells` handles any size.
    """
    estimated_bytes = 0

    def track_memory(text: str) -> str:
        nonlocal estimated_bytes
        estimated_bytes += _BYTES_PER_VALUE + len(text)
        if estimated_bytes > MAX_HELD_BYTES:
            raise OversizedWorkbook(
                f"the workbook needs more than {MAX_HELD_BYTES} bytes of memory"
            )
        return text

    with _open_workbook(content) as (strings, rows):
        shared = dict(enumerate(map(track_memory, strings)))
        return [
            cell
            for cell in filter(predicate, _iter_cells(rows, shared.__getitem__))
            if track_memory(cell[2])
        ]


def write_column(header: str, values: Iterable[str], comment: bytes = b"") -> bytes:
    """Serialize a single column of text cells as a workbook. The output bytes are deterministic."""
    rows_xml = "".join(
        f'<row r="{number}"><c r="A{number}" t="inlineStr"><is><t>{escape(text)}</t></is></c></row>'
        for number, text in enumerate((header, *values), start=1)
    )
    sheet_xml = (
        f'<worksheet xmlns="{_MAIN}"><sheetData>{rows_xml}</sheetData></worksheet>'
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.comment = comment
        for name, text in {**_FIXED_PARTS, _SHEET_PART: sheet_xml}.items():
            archive.writestr(
                zipfile.ZipInfo(name), _PROLOG + text, zipfile.ZIP_DEFLATED, _FAST
            )
    return buffer.getvalue()


@contextmanager
def _open_workbook(content: bytes) -> Iterator[tuple[Iterator[str], Iterator[Element]]]:
    """Open a workbook and yield iterators over its shared strings and its first sheet's rows."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            sheet_part, strings_part = _locate_parts(archive)
            string_items = (
                _children(archive, strings_part, "{*}sst") if strings_part else ()
            )
            yield map(_string_text, string_items), _children(
                archive, sheet_part, "*/{*}sheetData"
            )
    except (MemoryError, RecursionError, OversizedWorkbook):
        raise
    except Exception as error:
        # OS errors, such as a full disk, do not indicate a corrupt workbook.
        if isinstance(error, OSError) and error.errno:
            raise
        # Corruption can surface as an error from the zip reader, a decompressor or the XML parser.
        raise UnreadableWorkbook(f"{type(error).__name__}: {error}") from error


def _stream_first_sheet(
    content: bytes, predicate: Callable[[Cell], bool] | None
) -> Iterator[Cell]:
    """Yield cells lazily, spilling the shared strings and their offset index to temporary files."""
    with TemporaryFile() as data_file, TemporaryFile() as index_file, _open_workbook(
        content
    ) as (strings, rows):
        count = offset = 0
        for text in strings:
            size = data_file.write(text.encode())
            index_file.write(struct.pack(_BOUNDS, offset, size))
            count, offset = count + 1, offset + size
        entry_size = struct.calcsize(_BOUNDS)

        def read_shared_string(index: int) -> str:
            if not 0 <= index < count:
                raise KeyError(index)
            index_file.seek(index * entry_size)
            start, size = struct.unpack(_BOUNDS, index_file.read(entry_size))
            data_file.seek(start)
            return data_file.read(size).decode()

        yield from filter(predicate, _iter_cells(rows, read_shared_string))


def _locate_parts(archive: zipfile.ZipFile) -> tuple[str, str | None]:
    """Return the archive paths of the first sheet (in workbook order) and the shared strings."""
    workbook_part = dict(_read_relationships(archive, "").values())["officeDocument"]
    relationships = _read_relationships(archive, workbook_part)
    sheet = fromstring(archive.read(workbook_part)).findall("{*}sheets/{*}sheet")[0]
    (relationship_id,) = (
        value for name, value in sheet.items() if name.endswith("}id")
    )
    return relationships[relationship_id][1], dict(relationships.values()).get(
        "sharedStrings"
    )


def _read_relationships(
    archive: zipfile.ZipFile, part: str
) -> dict[str, tuple[str, str]]:
    """Map each relationship id of `part` to its type and the target's archive path."""
    directory, name = posixpath.split(part)
    relationships = fromstring(
        archive.read(posixpath.join(directory, "_rels", f"{name}.rels"))
    )
    return {
        rel.get("Id"): (
            posixpath.basename(rel.get("Type")),
            posixpath.normpath(
                posixpath.join("/", directory, rel.get("Target"))
            ).lstrip("/"),
        )
        for rel in relationships
    }


def _children(
    archive: zipfile.ZipFile, part: str, parent_path: str
) -> Iterator[Element]:
    """Stream the children of the element at `parent_path`, keeping only a few in memory."""
    builder = TreeBuilder()
    document = builder.start("document", {})
    parser = XMLParser(target=builder)
    with archive.open(part) as stream:
        while chunk := stream.read(_CHUNK_BYTES):
            parser.feed(chunk)
            for element in document.findall(parent_path):
                yield from element[:-1]
                del element[:-1]
    parser.close()
    yield from document.findall(f"{parent_path}/*")


def _iter_cells(
    rows: Iterable[Element], shared: Callable[[int], str]
) -> Iterator[Cell]:
    """Yield non-empty cells. A row or cell with no explicit position follows the previous one."""
    row_number, column_cache = 0, {}
    for row in rows:
        row_number = int(row.get("r") or row_number + 1)
        column = 0
        for cell in row:
            column += 1
            if address := cell.get("r"):
                letters = address.rstrip(digits)
                if letters not in column_cache:
                    column_cache[letters] = _column_number(letters)
                row_number = int(address[len(letters) :])
                column = column_cache[letters]
            if not 1 <= row_number <= SHEET_ROWS:
                raise ValueError(f"row {row_number} is outside the sheet")
            if text := _cell_text(cell, shared):
                yield row_number, column, text


def _column_number(letters: str) -> int:
    if not re.fullmatch("[A-Z]{1,3}", letters):
        raise ValueError(f"{letters!r} is not a column")
    return reduce(lambda acc, letter: acc * 26 + ord(letter) - ord("A") + 1, letters, 0)


def _cell_text(cell: Element, shared: Callable[[int], str]) -> str | None:
    cell_type = cell.get("t")
    for child in cell:
        if cell_type == "inlineStr":
            if child.tag.endswith("}is"):
                return _string_text(child)
        elif child.tag.endswith("}v") and child.text:
            return shared(int(child.text)) if cell_type == "s" else child.text
    return None


def _string_text(item: Element) -> str:
    """Concatenate and unescape plain text and rich-text runs, skipping phonetic hints."""
    text = ""
    for child in item:
        if child.tag.endswith("}t"):
            text += child.text or ""
        elif child.tag.endswith("}r"):
            text += child.findtext("{*}t", "")
    if "_x" not in text:
        return text
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
