"""Builders for input table rows, DataFrames and Parquet directories. All names are fictional."""

import uuid
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tradegrid.sources.feeds import load_order_invoice, load_replenishment, load_targets
from tradegrid.sources.schemas import SCHEMAS

_CASES = pa.decimal128(20, 6)
_TEXT = pa.string()
_ID = pa.int64()
_TIME = pa.timestamp("us")
_CELL_FIELDS = {"town": _TEXT, "basepack": _TEXT}
_FILE_FIELDS = {"file_id": _ID, "received_at": _TIME}
_ORDER_FIELDS = {
    **_FILE_FIELDS,
    "kpi_date": pa.date32(),
    **_CELL_FIELDS,
    "ord_qty": _CASES,
    "inv_qty": _CASES,
}
_STOCK_FIELDS = {"proposed_qty": _CASES, "norm_qty": _CASES, "stock": _CASES}
_TARGET_FIELDS = {"tgt_cs": _CASES, "tgt_cr": pa.decimal128(28, 12)}
_ATTACHMENTS_TYPE = pa.list_(pa.struct({"file_name": _TEXT, "file_path": _TEXT}))

COLUMNS = {
    "order_invoice": {**_ORDER_FIELDS, "remark": _TEXT},
    "order_resends": {"resend_id": _ID, **_ORDER_FIELDS, "remark": _TEXT},
    "replenishment": {
        **_FILE_FIELDS,
        "report_date": _TEXT,
        **_CELL_FIELDS,
        **_STOCK_FIELDS,
    },
    "targets": {
        "plan_month": _TEXT,
        "category": _TEXT,
        **_CELL_FIELDS,
        **_TARGET_FIELDS,
    },
    "deliveries": {
        "message_id": _ID,
        "sent_at": _TIME,
        "subject": _TEXT,
        "attachments": _ATTACHMENTS_TYPE,
    },
    "workbooks": {"file_path": _TEXT, "file_bytes": pa.binary()},
    "town_lists": {"list_name": _TEXT, "town": _TEXT},
}


def to_decimals(*numbers) -> list[Decimal | None]:
    return [None if number is None else Decimal(str(number)) for number in numbers]


def _parse_timestamp(text) -> datetime | None:
    return text and datetime.fromisoformat(str(text))


def order(
    day,
    town,
    basepack,
    ordered_qty,
    invoiced_qty,
    file_id=1,
    received=None,
    remark=None,
) -> tuple:
    received = _parse_timestamp(received or f"{day} 20:00")
    day = date.fromisoformat(str(day))
    return (
        file_id,
        received,
        day,
        town,
        basepack,
        *to_decimals(ordered_qty, invoiced_qty),
        remark,
    )


def stock(
    date_text,
    town,
    basepack,
    proposed_qty,
    norm_qty,
    on_hand,
    file_id=1,
    received="2024-02-01",
) -> tuple:
    return (
        file_id,
        _parse_timestamp(received),
        date_text,
        town,
        basepack,
        *to_decimals(proposed_qty, norm_qty, on_hand),
    )


def target(
    category, town, basepack, target_cases, target_value, month="2024-02"
) -> tuple:
    return month, category, town, basepack, *to_decimals(target_cases, target_value)


def mail(message_id, sent_at, subject, *attachments) -> tuple:
    return message_id, _parse_timestamp(sent_at), subject, list(attachments)


def arrow_table(table_name: str, rows) -> pa.Table:
    records = [dict(zip(COLUMNS[table_name], row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, pa.schema(COLUMNS[table_name]))


def make_df(spark, table_name: str, rows):
    return spark.createDataFrame(arrow_table(table_name, rows), SCHEMAS[table_name])


def make_orders_df(spark, rows):
    return load_order_invoice(make_df(spark, "order_invoice", rows))


def make_stock_df(spark, rows):
    return load_replenishment(make_df(spark, "replenishment", rows))


def make_plan_df(spark, rows):
    return load_targets(make_df(spark, "targets", rows))


def make_towns_df(spark, *towns):
    return make_df(spark, "town_lists", [("any", town) for town in towns]).select(
        "town"
    )


def append_parquet_file(data_dir: Path, table_name: str, rows) -> None:
    """Write the rows to a new Parquet file in the table's directory."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    # Write to a hidden file and then rename it, so a running stream never reads a partial file.
    pq.write_table(arrow_table(table_name, rows), table_dir / ".landing")
    (table_dir / ".landing").rename(table_dir / f"{uuid.uuid4().hex}.parquet")


def write_tables(data_dir: Path, num_files: int = 1, **tables) -> str:
    """Write each input table as ``num_files`` files and return the directory. Omitted tables are empty."""
    for table_name in COLUMNS:
        for part in range(num_files):
            append_parquet_file(
                data_dir, table_name, tables.get(table_name, [])[part::num_files]
            )
    return str(data_dir)
