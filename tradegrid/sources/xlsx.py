"""Parse cell values from an xlsx file. This is the only Python code that runs on executors.

It depends only on the standard library and is serialized with the tasks that need it.
"""

import io
import lzma
import posixpath
import re
import zipfile
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple
from xml.etree import ElementTree

TEXT = "text"
NUMBER = "number"
BOOLEAN = "boolean"
ERROR = "error"
OK = "ok"
UNREADABLE = "unreadable"
NO_SHEET = "no_sheet"
NO_HEADER = "no_header"

# Exceptions that a truncated, encrypted or otherwise malformed archive or part can raise.
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)
# OOXML escapes for control characters that XML doesn't allow, and for a literal "_" that would start an escape.
_ESCAPE_PATTERN = re.compile(r"_x(00[01][0-9A-Fa-f]|005[Ff])_")

Cells = dict[int, tuple[str, str]]


class Field(NamedTuple):
    """Maps a sheet header to an output column. Duplicate headers are matched left to right."""

    header: str
    column: str
    data_type: str = "string"


class Layout(NamedTuple):
    """The sheet, header row and fields of a feed's workbooks. ``header_row`` is 1-based."""

    name: str
    sheet: str
    header_row: int
    fields: tuple[Field, ...]

    def on_sheet(self, sheet: str) -> "Layout":
        return self._replace(sheet=sheet)


def _unescape(text: str) -> str:
    return (
        _ESCAPE_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _text(holder: ElementTree.Element) -> str:
    """Extract plain or rich text from a string element, ignoring phonetic hints."""
    text = ""
    for child in holder:
        if child.tag.endswith("}t"):
            text += child.text or ""
        elif child.tag.endswith("}r"):
            text += child.findtext("{*}t", "")
    return _unescape(text)


def _parse_column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = number * 26 + int(letter, 36) - 9
    return number


class _Workbook:
    def __init__(self, content: bytes):
        self._archive = zipfile.ZipFile(io.BytesIO(content))
        workbook_path = dict(self._links("").values())["officeDocument"]
        root = self._parse(workbook_path)
        relationships = self._links(workbook_path)
        if not root.tag.endswith("}workbook"):
            raise ValueError("an office document, but not a workbook")
        strings_path = dict(relationships.values()).get(
            "sharedStrings", "xl/sharedStrings.xml"
        )
        has_strings = strings_path in self._archive.namelist()
        self._strings = (
            [_text(item) for item in self._parse(strings_path)] if has_strings else []
        )
        self.sheets = {
            sheet.attrib["name"]: relationships[rel_id][1]
            for sheet in root.iterfind("{*}sheets/{*}sheet")
            for attribute, rel_id in sheet.items()
            if attribute.endswith("}id")
        }

    def _parse(self, part: str) -> ElementTree.Element:
        return ElementTree.fromstring(self._archive.read(part))

    def _links(self, part: str) -> dict[str, tuple[str, str]]:
        """Return the ``(type, target path)`` of each relationship of ``part``, keyed by relationship ID."""
        directory, name = posixpath.split(part)
        return {
            rel.attrib["Id"]: (
                posixpath.basename(rel.attrib["Type"]),
                posixpath.normpath(
                    posixpath.join(directory, rel.attrib["Target"])
                ).lstrip("/"),
            )
            for rel in self._parse(posixpath.join(directory, "_rels", f"{name}.rels"))
        }

    def _value(self, cell: ElementTree.Element, namespace: str) -> tuple[str, str]:
        """Return the ``(type, text)`` of a cell's stored value. The text is empty if the cell has no value."""
        cell_type = cell.get("t", "n")
        text = cell.findtext(f"{namespace}v", "")
        if cell_type == "inlineStr":
            return TEXT, "".join(map(_text, cell.findall(f"{namespace}is")))
        if not text or cell_type in ("str", "d"):
            return TEXT, _unescape(text)
        if cell_type == "s":
            return TEXT, self._strings[int(text)]
        if cell_type == "b":
            return BOOLEAN, "TRUE" if text in ("1", "true") else "FALSE"
        return ERROR if cell_type == "e" else NUMBER, text

    def rows(self, sheet: str) -> Iterator[tuple[int, Cells]]:
        """Yield each row's number and its non-empty cells, keyed by column number."""
        row_no = 0
        with self._archive.open(self.sheets[sheet]) as part:
            for _, row in ElementTree.iterparse(part):
                if not row.tag.endswith("}row"):
                    continue
                namespace, cells, column_no = row.tag.removesuffix("row"), {}, 0
                row_no = int(row.get("r", row_no + 1))
                for cell in row.findall(f"{namespace}c"):
                    cell_ref = cell.get("r")
                    column_no = (
                        _parse_column_number(cell_ref) if cell_ref else column_no + 1
                    )
                    if not (0 < row_no < 2**31 and 0 < column_no < 2**31):
                        raise ValueError(
                            f"no such cell: row {row_no}, column {column_no}"
                        )
                    value = self._value(cell, namespace)
                    if value[1]:
                        cells[column_no] = value
                row.clear()
                yield row_no, cells


def all_values(content: bytes) -> list[tuple]:
    """Return ``(sheet, row, column, type, text)`` for every non-empty cell, or ``[]`` if the file is unreadable."""
    try:
        workbook = _Workbook(content)
        return [
            (sheet, row_no, column_no, *value)
            for sheet in workbook.sheets
            for row_no, cells in workbook.rows(sheet)
            for column_no, value in cells.items()
        ]
    except _CORRUPT_FILE_ERRORS:
        return []


def _find_headers(cells: Cells, fields: Sequence[Field]) -> dict[str, int | None]:
    """Map each field's header to its column number, or ``None`` if missing. A second ``CS`` is keyed as ``CS.1``."""
    header_counts, positions = Counter(), {}
    for header, _, _ in fields:
        columns = sorted(
            column_no for column_no, cell in cells.items() if cell == (TEXT, header)
        )
        index = header_counts[header]
        positions[f"{header}.{index}" if index else header] = (
            columns[index] if index < len(columns) else None
        )
        header_counts[header] += 1
    return positions


def _read_data_rows(
    workbook: _Workbook, layout: Layout
) -> tuple[list[str], list[tuple]]:
    """Return the layout's missing headers and, if there are none, ``(row number, values)`` for each non-empty row."""
    expected_types = [
        TEXT if field.data_type == "string" else NUMBER for field in layout.fields
    ]
    columns, rows = _find_headers({}, layout.fields), []
    for row_no, cells in workbook.rows(layout.sheet):
        if row_no == layout.header_row:
            columns = _find_headers(cells, layout.fields)
        elif row_no > layout.header_row:
            cells_with_types = zip(map(cells.get, columns.values()), expected_types)
            values = [
                cell[1] if cell and cell[0] == value_type else None
                for cell, value_type in cells_with_types
            ]
            if any(values):
                rows.append((row_no, values))
    missing_headers = sorted(
        header for header, column_no in columns.items() if column_no is None
    )
    return missing_headers, [] if missing_headers else rows


def layout_rows(content: bytes, layouts: Sequence[Layout]) -> list[tuple]:
    """Return ``(layout, status, missing headers, row, values)`` tuples for the first layout whose sheet exists.

    A file with no data rows produces one tuple with a null row, so that its status is still reported.
    """
    try:
        workbook = _Workbook(content)
        layout = next(
            (candidate for candidate in layouts if candidate.sheet in workbook.sheets),
            None,
        )
        if layout is None:
            return [(None, NO_SHEET, [], None, None)]
        missing_headers, rows = _read_data_rows(workbook, layout)
    except _CORRUPT_FILE_ERRORS:
        return [(None, UNREADABLE, [], None, None)]
    status = NO_HEADER if missing_headers else OK
    return [
        (layout.name, status, missing_headers, *row) for row in rows or [(None, None)]
    ]
