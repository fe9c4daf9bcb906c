"""Read stored workbooks into DataFrames. Files are decoded one at a time, on the executors that read them."""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, get, lit, substr, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tradegrid.files import qualified_path
from tradegrid.sources import xlsx
from tradegrid.sources.xlsx import Field, Layout

# Pickle the parser by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(xlsx)

_CASES, _VALUE = "decimal(20,6)", "decimal(28,12)"

# Sheet names and headers exactly as the depots and the planners spell them.
ORDER_LAYOUT = Layout(
    "order",
    sheet="Sheet1",
    header_row=2,
    fields=(
        Field("Local Sales Region 4", "town"),
        Field("Pack Size", "basepack"),
        Field("CS", "ord_qty", _CASES),
        Field("CS", "inv_qty", _CASES),
    ),
)
REPLENISHMENT_LAYOUT = Layout(
    "replenishment",
    sheet="Replenishment",
    header_row=1,
    fields=(
        Field("Date", "report_date"),
        Field("Town", "town"),
        Field("Basepack", "basepack"),
        Field("Proposed qty", "proposed_qty", _CASES),
        Field("Norm qty", "norm_qty", _CASES),
        Field("Stock on hand", "stock", _CASES),
    ),
)
PLAN_LAYOUT = Layout(
    "plan",
    sheet="Town x SKU x Case x TGT ",
    header_row=3,
    fields=(
        Field("CATEGORY", "category"),
        Field("TOWN NAME", "town"),
        Field("SKU NAME", "basepack"),
        Field("ALLOCATON [CS]", "tgt_cs", _CASES),
        Field("TOWN x SKU TGT - TP Cr.", "tgt_cr", _VALUE),
    ),
)
LAYOUTS = (ORDER_LAYOUT, REPLENISHMENT_LAYOUT, PLAN_LAYOUT)

_ROWS_PER_BATCH = 20_000


def read_workbook_folder(spark: SparkSession, directory: str) -> DataFrame:
    """Read a directory recursively as a ``workbooks`` table, with paths relative to that directory."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(directory)
    )
    prefix = qualified_path(spark, directory)
    return files_df.select(
        substr("path", lit(len(prefix) + 2)).alias("file_path"),
        col("content").alias("file_bytes"),
    )


def repartition_files(files_df: DataFrame) -> DataFrame:
    """Repartition the files if the scan has fewer partitions than cores, since decoding is the bottleneck."""
    parallelism = files_df.sparkSession.sparkContext.defaultParallelism
    return (
        files_df.repartition(parallelism, "file_path")
        if files_df.rdd.getNumPartitions() < parallelism
        else files_df
    )


def _decode_files(
    files_df: DataFrame, decoder: Callable[[bytes], list[tuple]], schema_ddl: str
) -> DataFrame:
    """Expand each file's ``file_bytes`` into the rows returned by ``decoder``, which must match ``schema_ddl``."""
    decoded_schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(decoded_schema)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents = enumerate(batch["file_bytes"])
            rows = (
                (file_index, *row)
                for file_index, content in contents
                for row in decoder(content.as_py())
            )
            while chunk := list(islice(rows, _ROWS_PER_BATCH)):
                file_indices, *decoded_columns = zip(*chunk)
                result = batch.drop_columns("file_bytes").take(list(file_indices))
                for field, values in zip(arrow_schema, decoded_columns):
                    result = result.append_column(field, pa.array(values, field.type))
                yield result

    passthrough_fields = [
        field for field in files_df.schema if field.name != "file_bytes"
    ]
    return files_df.mapInArrow(
        decode_batches, StructType(passthrough_fields + decoded_schema.fields)
    )


def _match_layouts(files_df: DataFrame, layouts: tuple[Layout, ...]) -> DataFrame:
    return _decode_files(
        files_df,
        partial(xlsx.layout_rows, layouts=layouts),
        "layout string, status string, missing_headers array<string>, sheet_row int, "
        "sheet_values array<string>",
    )


def scan_workbooks(
    files_df: DataFrame, layout: Layout, fallback_sheets: Sequence[str] = ()
) -> DataFrame:
    """Parse each workbook into typed data rows, passing through the other columns of ``files_df``.

    Every row includes the file's ``status`` and ``missing_headers``. A file with no data rows, valid or
    not, produces one row with a null ``sheet_row``. Sheets store numbers as doubles, with noise in the
    17th digit, so half-up rounding is applied to the double's shortest decimal form: the value as entered.

    If a file lacks the layout's sheet, the first of ``fallback_sheets`` that it contains is used instead.
    """
    typed_columns = {}
    for position, field in enumerate(layout.fields):
        raw_value = get("sheet_values", position)
        numeric_value = raw_value.try_cast("double").try_cast(field.data_type)
        typed_columns[field.column] = (
            raw_value if field.data_type == "string" else numeric_value
        )
    layouts = (layout, *map(layout.on_sheet, fallback_sheets))
    return (
        _match_layouts(files_df, layouts)
        .withColumns(typed_columns)
        .drop("layout", "sheet_values")
    )


def data_rows(scanned_df: DataFrame) -> DataFrame:
    """Filter the output of ``scan_workbooks`` to sheet rows, dropping status-only rows."""
    return scanned_df.where(col("sheet_row").isNotNull())


def validate_workbooks(
    workbooks_df: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS
) -> DataFrame:
    """Return each file's layout, status, missing headers and data row count (null for invalid files)."""
    matched_df = _match_layouts(repartition_files(workbooks_df), layouts)
    grouped_by_file = matched_df.groupBy(
        "file_path", "layout", "status", "missing_headers"
    )
    is_valid = col("status") == xlsx.OK
    return grouped_by_file.agg(when(is_valid, count("sheet_row")).alias("data_rows"))


def sheet_values(workbooks_df: DataFrame) -> DataFrame:
    """Return every cell value from every sheet, regardless of layout. Unreadable files produce no rows."""
    cells_df = _decode_files(
        repartition_files(workbooks_df),
        xlsx.all_values,
        "sheet_name string, sheet_row int, sheet_col int, value_kind string, stored string",
    )
    is_number = col("value_kind") == xlsx.NUMBER
    raw_value = col("stored")
    typed_columns = {
        "text_value": when(~is_number, raw_value),
        "number_value": when(is_number, raw_value.try_cast("double")),
    }
    return cells_df.withColumns(typed_columns).drop("stored")
