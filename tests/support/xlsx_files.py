"""Builders for xlsx files. A cell value is a string, number, bool, ``None`` (blank) or ``RawCell`` (raw XML)."""

import io
import zipfile
from typing import NamedTuple
from xml.sax.saxutils import escape, quoteattr

_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)

ORDER_HEADERS = ["Local Sales Region 4", "Pack Size", "CS", "CS"]
STOCK_HEADERS = [
    "Date",
    "Town",
    "Basepack",
    "Proposed qty",
    "Norm qty",
    "Stock on hand",
]
PLAN_HEADERS = [
    "CATEGORY",
    "TOWN NAME",
    "SKU NAME",
    "ALLOCATON [CS]",
    "TOWN x SKU TGT - TP Cr.",
]


class RawCell(NamedTuple):
    kind: str
    inner_xml: str


def _column_letters(index: int) -> str:
    return (_column_letters(index // 26 - 1) if index >= 26 else "") + chr(
        ord("A") + index % 26
    )


def _relationships_xml(relationships: list[tuple[str, str]]) -> str:
    entries = "".join(
        f'<Relationship Id="rId{index}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for index, (rel_type, target) in enumerate(relationships)
    )
    namespace = "http://schemas.openxmlformats.org/package/2006/relationships"
    return f'<Relationships xmlns="{namespace}">{entries}</Relationships>'


def build_workbook(sheets: dict[str, list | str], shared: bool = True) -> bytes:
    """Build an xlsx file. Each sheet is a list of rows or the inner XML of its ``sheetData`` element."""
    shared_strings = []

    def to_raw_cell(value) -> RawCell:
        if isinstance(value, RawCell):
            return value
        if isinstance(value, bool):
            return RawCell("b", f"<v>{int(value)}</v>")
        if not isinstance(value, str):
            return RawCell("n", f"<v>{value}</v>")
        text_xml = f'<t xml:space="preserve">{escape(value)}</t>'
        if not shared:
            return RawCell("inlineStr", f"<is>{text_xml}</is>")
        shared_strings.append(f"<si>{text_xml}</si>")
        return RawCell("s", f"<v>{len(shared_strings) - 1}</v>")

    def build_row_xml(row_no: int, values) -> str:
        cells = [
            (_column_letters(col), to_raw_cell(value))
            for col, value in enumerate(values)
            if value is not None
        ]
        cells_xml = "".join(
            f'<c r="{col}{row_no}" t="{cell_type}">{xml}</c>'
            for col, (cell_type, xml) in cells
        )
        return f'<row r="{row_no}">{cells_xml}</row>'

    parts, relationships, sheets_xml = {}, [], ""
    for index, (name, rows) in enumerate(sheets.items()):
        if not isinstance(rows, str):
            rows = "".join(build_row_xml(*row) for row in enumerate(rows, 1))
        parts[f"xl/s{index}.xml"] = (
            f"<worksheet {_MAIN_XMLNS}><sheetData>{rows}</sheetData></worksheet>"
        )
        relationships.append(
            ("worksheet", f"/xl/s{index}.xml" if index % 2 else f"s{index}.xml")
        )
        sheets_xml += (
            f'<sheet name={quoteattr(name)} sheetId="{index + 1}" r:id="rId{index}"/>'
        )
    if shared_strings:
        parts["xl/strings.xml"] = f"<sst {_MAIN_XMLNS}>{''.join(shared_strings)}</sst>"
        relationships.append(("sharedStrings", "strings.xml"))
    parts["xl/book.xml"] = (
        f'<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>'
    )
    parts["xl/_rels/book.xml.rels"] = _relationships_xml(relationships)
    parts["_rels/.rels"] = _relationships_xml([("officeDocument", "xl/book.xml")])

    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for path, xml in parts.items():
            archive.writestr(path, xml)
    return buffer.getvalue()


def build_order_workbook(*rows, headers=ORDER_HEADERS) -> bytes:
    return build_workbook({"Sheet1": [["Daily orders"], headers, *rows]})


def build_stock_workbook(*rows, headers=STOCK_HEADERS) -> bytes:
    return build_workbook(
        {"Notes": [["none"]], "Replenishment": [headers, *rows]}, shared=False
    )


def build_plan_workbook(*rows, headers=PLAN_HEADERS) -> bytes:
    return build_workbook(
        {"Town x SKU x Case x TGT ": [["Allocation"], [], headers, *rows]}
    )
