"""Read and write the first sheet of an XLSX workbook, a zipped XML format that Spark does not support natively."""

from __future__ import annotations

import io
import posixpath
import zlib
from collections.abc import Sequence
from string import ascii_uppercase
from xml.etree import ElementTree
from xml.sax.saxutils import escape
from zipfile import ZIP_DEFLATED, BadZipFile, ZipFile, ZipInfo

Cell = str | float

# Exceptions the standard library raises for truncated, encrypted or otherwise corrupt files.
CORRUPT_FILE_ERRORS = (
    BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

MAX_ROWS = 1 << 20

# Namespaces and content types defined by Office Open XML (ECMA-376).
_SCHEMA_BASE_URI = "http://schemas.openxmlformats.org"
_MAIN = f"{_SCHEMA_BASE_URI}/spreadsheetml/2006/main"
_RELATIONS = f"{_SCHEMA_BASE_URI}/officeDocument/2006/relationships"
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats"


def serialize_workbook(rows: Sequence[Sequence[Cell | None]]) -> bytes:
    """Serialize rows deterministically to a single-sheet workbook of up to 26 columns. ``None`` is an empty cell."""
    if len(rows) > MAX_ROWS:
        raise ValueError(f"a sheet holds at most {MAX_ROWS} rows")

    def build_relationships(rel_type: str, target: str) -> str:
        relationship = f'<Relationship Id="rId1" Type="{_RELATIONS}/{rel_type}" Target="{target}"/>'
        return f'<Relationships xmlns="{_SCHEMA_BASE_URI}/package/2006/relationships">{relationship}</Relationships>'

    def build_override(part: str, part_type: str) -> str:
        return f'<Override PartName="/xl/{part}" ContentType="{_CONTENT_TYPE_PREFIX}-officedocument.spreadsheetml.{part_type}+xml"/>'

    rows_xml = "".join(
        _row_to_xml(row_number, row) for row_number, row in enumerate(rows, start=1)
    )
    parts = {
        "[Content_Types].xml": f'<Types xmlns="{_SCHEMA_BASE_URI}/package/2006/content-types">'
        f'<Default Extension="rels" ContentType="{_CONTENT_TYPE_PREFIX}-package.relationships+xml"/>'
        '<Default Extension="xml" ContentType="application/xml"/>'
        f"{build_override('workbook.xml', 'sheet.main')}{build_override('worksheets/sheet1.xml', 'worksheet')}</Types>",
        "_rels/.rels": build_relationships("officeDocument", "xl/workbook.xml"),
        "xl/workbook.xml": f'<workbook xmlns="{_MAIN}" xmlns:r="{_RELATIONS}">'
        '<sheets><sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": build_relationships(
            "worksheet", "worksheets/sheet1.xml"
        ),
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{_MAIN}"><sheetData>{rows_xml}</sheetData></worksheet>',
    }
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        for name, part_xml in parts.items():
            archive.writestr(
                ZipInfo(name),
                f'<?xml version="1.0" encoding="UTF-8"?>\n{part_xml}',
                ZIP_DEFLATED,
            )
    return buffer.getvalue()


def _row_to_xml(row_number: int, values: Sequence[Cell | None]) -> str:
    def cell_to_xml(address: str, value: Cell) -> str:
        if isinstance(value, str):
            return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        return f'<c r="{address}"><v>{value!r}</v></c>'

    cells = (
        cell_to_xml(f"{ascii_uppercase[i]}{row_number}", value)
        for i, value in enumerate(values)
        if value is not None
    )
    return f'<row r="{row_number}">{"".join(cells)}</row>'


def read_first_sheet(content: bytes) -> list[dict[int, Cell]]:
    """Return the first sheet's rows in order, as dicts of column number to cell value. Empty cells are omitted."""
    with ZipFile(io.BytesIO(content)) as archive:

        def read_part(target: str) -> ElementTree.Element:
            return ElementTree.fromstring(
                archive.read(posixpath.normpath(posixpath.join("/xl", target))[1:])
            )

        rels = {
            rel.attrib["Id"]: rel.attrib for rel in read_part("_rels/workbook.xml.rels")
        }
        string_tables = [
            read_part(rel["Target"])
            for rel in rels.values()
            if rel["Type"].endswith("/sharedStrings")
        ]
        sheet_entry = read_part("workbook.xml").findall("{*}sheets/{*}sheet")[0]
        rel_id = [value for name, value in sheet_entry.items() if name.endswith("}id")][
            0
        ]
        sheet = read_part(rels[rel_id]["Target"])
    ns = sheet.tag.removesuffix("worksheet")
    shared_strings = [
        _parse_string_item(item, ns) for table in string_tables for item in table
    ]
    return [_parse_row_cells(row, shared_strings, ns) for row in sheet.iter(f"{ns}row")]


def _parse_string_item(item: ElementTree.Element, ns: str) -> str:
    """Return the text of a string item, which holds either a single text element or several rich text runs."""
    return item.findtext(f"{ns}t") or "".join(
        run.findtext(f"{ns}t", "") for run in item.findall(f"{ns}r")
    )


def _parse_row_cells(
    row: ElementTree.Element, shared_strings: list[str], ns: str
) -> dict[int, Cell]:
    cells, column = {}, 0
    for cell in row:
        column = _parse_column_number(cell.get("r", "")) or column + 1
        cell_type = cell.get("t", "n")
        value = cell.findtext(f"{ns}v")
        if cell_type == "inlineStr":
            cells[column] = "".join(
                _parse_string_item(item, ns) for item in cell.findall(f"{ns}is")
            )
        elif value:
            cells[column] = (
                float(value)
                if cell_type == "n"
                else shared_strings[int(value)] if cell_type == "s" else value
            )
    return cells


def _parse_column_number(address: str) -> int:
    """Return the 1-based column number of a cell address, e.g. 1 for ``A7`` and 28 for ``AB7``."""
    number = 0
    for letter in address.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number
