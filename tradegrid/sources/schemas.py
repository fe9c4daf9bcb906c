"""Input table schemas and schema validation."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegralType,
    NullType,
    NumericType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

_ORDER_LINE_SCHEMA = (
    "file_id bigint, received_at timestamp_ntz, kpi_date date, town string, basepack string, "
    "ord_qty decimal(20,6), inv_qty decimal(20,6), remark string"
)

SCHEMAS = {
    "order_invoice": _ORDER_LINE_SCHEMA,
    "order_resends": f"resend_id bigint, {_ORDER_LINE_SCHEMA}",
    "replenishment": (
        "file_id bigint, received_at timestamp_ntz, report_date string, town string, "
        "basepack string, proposed_qty decimal(20,6), norm_qty decimal(20,6), stock decimal(20,6)"
    ),
    "targets": (
        "plan_month string, category string, town string, basepack string, "
        "tgt_cs decimal(20,6), tgt_cr decimal(28,12)"
    ),
    "deliveries": (
        "message_id bigint, sent_at timestamp_ntz, subject string, "
        "attachments array<struct<file_name: string, file_path: string>>"
    ),
    "workbooks": "file_path string, file_bytes binary",
    "town_lists": "list_name string, town string",
}


class SchemaError(ValueError):
    """Raised when a declared column is missing from an input table or has an incompatible type."""


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    if isinstance(actual, NullType):
        return True
    if isinstance(expected, DecimalType):
        return isinstance(actual, NumericType)
    if isinstance(expected, IntegralType):
        return isinstance(actual, IntegralType)
    if isinstance(expected, TimestampNTZType):
        return isinstance(actual, (TimestampNTZType, TimestampType))
    return actual.simpleString() == expected.simpleString()


def conform_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Select the table's declared columns and cast them to their declared types. Extra columns are dropped.

    Raises ``SchemaError``, listing every mismatch, before any data is read.
    """
    actual_types = {field.name: field.dataType for field in df.schema}
    errors, columns = [], []
    for field in StructType.fromDDL(SCHEMAS[table_name]):
        actual = actual_types.get(field.name)
        expected = field.dataType
        if actual is None:
            errors.append(f"{field.name} is missing")
        elif not _is_compatible_type(actual, expected):
            errors.append(
                f"{field.name} is {actual.simpleString()}, not {expected.simpleString()}"
            )
        else:
            columns.append(
                field.name if actual == expected else col(field.name).cast(expected)
            )
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}")
    return df.select(*columns)
