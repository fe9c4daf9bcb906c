"""Pure-Python reference parser for the sample mailbox. It shares no code with the library under test."""

import html
import io
import re
import zipfile
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from itertools import product
from pathlib import Path
from string import ascii_uppercase

import pyarrow.parquet as pq

from tests.support.xlsx_files import ORDER_HEADERS, PLAN_HEADERS, STOCK_HEADERS

# Sheet name, header row number, headers, and each column's decimal scale (``None`` for text).
LAYOUTS = {
    "order": ("Sheet1", 2, ORDER_HEADERS, [None, None, 6, 6]),
    "replenishment": ("Replenishment", 1, STOCK_HEADERS, [None, None, None, 6, 6, 6]),
    "plan": ("Town x SKU x Case x TGT ", 3, PLAN_HEADERS, [None, None, None, 6, 12]),
}
_COLUMN_LETTERS = [
    "",
    *ascii_uppercase,
    *map("".join, product(ascii_uppercase, repeat=2)),
]


def _text(xml: str) -> str:
    return html.unescape("".join(re.findall(r"<t(?: [^>]*)?>([^<]*)</t>", xml)))


def _parse_cells(xml: str, shared_strings: list[str]) -> dict:
    cells = {}
    for letters, row, cell_type, inner_xml in re.findall(
        r'<c r="([A-Z]+)(\d+)"(?: t="(\w+)")?>(.*?)</c>', xml
    ):
        raw_value = "".join(re.findall("<v>(.*)</v>", inner_xml))
        if cell_type in ("s", "inlineStr"):
            cell = "text", (
                shared_strings[int(raw_value)] if cell_type == "s" else _text(inner_xml)
            )
        elif cell_type == "b":
            cell = "boolean", str(raw_value == "1").upper()
        else:
            cell = "error" if cell_type == "e" else "number", raw_value
        if cell[1]:
            cells[int(row), _COLUMN_LETTERS.index(letters)] = cell
    return cells


def _parse_sheets(content: bytes) -> dict[str, dict]:
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return {}
    archive = zipfile.ZipFile(io.BytesIO(content))
    parts = {name: archive.read(name).decode() for name in archive.namelist()}
    shared_strings = [
        *map(_text, re.findall("<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", "")))
    ]
    sheet_names = re.findall('<sheet name="(.*?)"', parts["xl/workbook.xml"])
    return {
        html.unescape(name): _parse_cells(
            parts[f"xl/worksheets/sheet{number}.xml"], shared_strings
        )
        for number, name in enumerate(sheet_names, 1)
    }


def _convert_cell(cell: tuple, scale: int | None):
    cell_type, raw_value = cell
    if scale is None:
        return raw_value.upper() if cell_type == "text" else None
    return (
        Decimal(raw_value).quantize(Decimal(10) ** -scale, ROUND_HALF_UP)
        if cell_type == "number"
        else None
    )


def _parse_date(text: str | None, *formats: str) -> date | None:
    for fmt in formats:
        try:
            return datetime.strptime(text or "", fmt).date()
        except ValueError:
            continue
    return None


class SampleMailbox:
    def __init__(
        self,
        data_dir: Path,
        subjects=("secondary ccfot", "replenishment report"),
        fallback_sheet=None,
    ):
        (self.order_subject, self.replenishment_subject), self.spare_sheet = (
            subjects,
            fallback_sheet,
        )
        workbook_rows = pq.read_table(data_dir / "workbooks.parquet").to_pylist()
        self.books = {
            row["file_path"]: _parse_sheets(row["file_bytes"]) for row in workbook_rows
        }
        messages = pq.read_table(data_dir / "deliveries.parquet").to_pylist()
        self.mails = sorted(
            messages,
            key=lambda message: (
                message["sent_at"] or datetime.min,
                message["message_id"],
            ),
        )

    def data_rows(self, path: str, layout: str) -> list[tuple] | None:
        """Return the row number and values of each data row, or ``None`` if the workbook is missing or invalid."""
        sheet_name, header_row, headers, scales = LAYOUTS[layout]
        workbook = self.books.get(path, {})
        cells, columns = (
            workbook.get(sheet_name, workbook.get(self.spare_sheet, {})),
            [],
        )
        for header in headers:
            matching_columns = [
                col
                for (row, col), cell in cells.items()
                if (row, cell[1]) == (header_row, header)
            ]
            columns += [col for col in matching_columns if col not in columns][:1]
        if len(columns) < len(headers):
            return None
        rows = [
            (
                row,
                *[
                    _convert_cell(cells.get((row, col), (None, None)), scale)
                    for col, scale in zip(columns, scales)
                ],
            )
            for row in sorted({row for row, _ in cells if row > header_row})
        ]
        return [row for row in rows if any(value is not None for value in row[1:])]

    def _attached(self, subject: str):
        for message in self.mails:
            for attachment in message["attachments"] or []:
                if (
                    subject in (message["subject"] or "").lower()
                    and attachment
                    and attachment["file_name"]
                ):
                    yield message, attachment["file_name"], attachment["file_path"]

    def order_files(self) -> list[tuple]:
        """Return the file name, date, message ID and data rows for the latest version of each dated order file."""
        latest_by_name = {
            name: (message, path)
            for message, name, path in self._attached(self.order_subject)
        }
        return [
            (name, day, message["message_id"], self.data_rows(path, "order"))
            for name, (message, path) in latest_by_name.items()
            if (date_match := re.fullmatch(r"(?:\S+ ){3}(\d+ \w+ \d{4})\S{9}", name))
            and (day := _parse_date(date_match[1], "%d %b %Y", "%d %B %Y"))
        ]

    def order_lines(self) -> list[tuple]:
        return [
            (name, row_no, message_id, day, *values)
            for name, day, message_id, rows in self.order_files()
            for row_no, *values in rows or []
        ]

    def replenishment_lines(self) -> list[tuple]:
        latest_by_name = {
            f"{message['sent_at']:%Y-%m-%d}_{name}": path
            for message, name, path in self._attached(self.replenishment_subject)
            if message["sent_at"] and "replenishment repot" in name.lower()
        }
        return [
            (name, row_no, day, *values)
            for name, path in latest_by_name.items()
            for row_no, date_text, *values in self.data_rows(path, "replenishment")
            or []
            if (day := _parse_date(date_text, "%d %b %Y"))
        ]
