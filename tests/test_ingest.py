"""Tests for ingesting workbooks and raw rows. All emails and corrupt files are synthetic."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support import february
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.tables import (
    append_parquet_file,
    make_df,
    mail,
    order,
    stock,
    write_tables,
)
from tests.support.xlsx_files import (
    RawCell,
    build_order_workbook,
    build_plan_workbook,
    build_stock_workbook,
    build_workbook,
)
from tradegrid.plans import ingest
from tradegrid.sources.inputs import Inputs
from tradegrid.sources.workbooks import (
    ORDER_LAYOUT,
    data_rows,
    validate_workbooks,
    scan_workbooks,
)


def make_order_mail(
    message_id: int, sent_at: str | None, depot: str, day: int, path: str | None
) -> tuple:
    filename = f"Daily fill {depot} {day} Feb 2024_all.xlsx"
    return mail(message_id, sent_at, "FW: Secondary CCFOT", (filename, path))


def make_single_line_workbook(path: str, order_qty: int) -> tuple:
    return path, build_order_workbook(["North", "Soap", order_qty, 1])


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "store")


def test_columns_are_resolved_by_header_and_rounded_half_up(spark):
    content = build_order_workbook(
        [
            "skipped",
            RawCell("n", "<v>1.0000005</v>"),
            "soap ",
            "North",
            RawCell("n", "<v>8.6236499999999994E-2</v>"),
        ],
        ["only a remark"],
        [],
        [None, "ten", 7, True, RawCell("e", "<v>#N/A</v>")],
        [None, 0, "", None, "1"],
        [None, -1.9999995, None, "South", 1e30],
        headers=["Remark", "CS", "Pack Size", "Local Sales Region 4", "CS", "CS"],
    )
    lines_df = data_rows(
        scan_workbooks(make_df(spark, "workbooks", [("a", content)]), ORDER_LAYOUT)
    )
    assert collect_rows(
        lines_df, "sheet_row", "town", "basepack", "ord_qty", "inv_qty"
    ) == [
        (3, "North", "soap ", Decimal("1.000001"), Decimal("0.086237")),
        (7, None, None, 0, None),
        (8, "South", None, -2, None),
    ]


def test_large_workbook_is_not_truncated(spark):
    large_file = "long", build_order_workbook(*[["A", "B", 1, 1]] * 25_000)
    files = [
        make_single_line_workbook("short", 5),
        large_file,
        make_single_line_workbook("last", 7),
    ]
    lines_df = scan_workbooks(
        make_df(spark, "workbooks", files).coalesce(1), ORDER_LAYOUT
    )
    assert_rows_equal(
        lines_df.groupBy("file_path").sum("ord_qty"),
        [("short", 5), ("long", 25_000), ("last", 7)],
    )


def test_validation_reports_failure_reasons(spark):
    files = {
        "empty": b"",
        "cut off": build_order_workbook()[:200],
        "renamed sheet": build_workbook({"sheet1": [[], ["CS"]]}),
        "one CS": build_order_workbook(
            headers=["Local Sales Region 4", "pack size", "CS", "CS.1"]
        ),
        "two layouts": build_workbook({"Replenishment": [], "Sheet1": []}),
        "no rows": build_plan_workbook(),
        "good": build_stock_workbook(["soon", "North"], ["soon", "North"]),
    }
    assert_rows_equal(
        validate_workbooks(make_df(spark, "workbooks", list(files.items()))),
        [
            ("empty", None, "unreadable", [], None),
            ("cut off", None, "unreadable", [], None),
            ("renamed sheet", None, "no_sheet", [], None),
            ("one CS", "order", "no_header", ["CS.1", "Pack Size"], None),
            (
                "two layouts",
                "order",
                "no_header",
                ["CS", "CS.1", "Local Sales Region 4", "Pack Size"],
                None,
            ),
            ("no rows", "plan", "ok", [], 0),
            ("good", "replenishment", "ok", [], 2),
        ],
    )


def test_workbooks_table_can_be_read_from_raw_file_directory(spark, tmp_path):
    relative_path = "plans/2024-02/Süd 50% allocation.xlsx"
    content = build_plan_workbook()
    full_path = tmp_path / "drop box/workbooks" / relative_path
    full_path.parent.mkdir(parents=True)
    full_path.write_bytes(content)
    assert collect_rows(Inputs(spark, f"{tmp_path}/drop box/").table("workbooks")) == [
        (relative_path, content)
    ]


def test_landing_rerun_ingests_only_new_files(spark, tmp_path, root):
    data_dir = write_tables(tmp_path / "data", replenishment=february.REPLENISHMENT * 2)
    ingest.replenishment_landing(spark, data_dir, root)
    new_rows = [
        stock(raw_date, "x", None, 1, 1, 1, file_id=2)
        for raw_date in ("1 Mar 2024", None)
    ]
    append_parquet_file(data_dir, "replenishment", new_rows)
    landed_df = ingest.replenishment_landing(spark, data_dir, root)
    assert_rows_equal(
        landed_df.groupBy("file_id", "quarantined", "bad_date").count(),
        [
            (1, False, None, 10),
            (1, True, "30 Feb 2024", 2),
            (2, False, None, 1),
            (2, True, None, 1),
        ],
    )


def test_history_appends_rows_arriving_after_first_run(spark, tmp_path, root):
    landed_row = order("2024-02-05", "north", "soap", 100, 1)
    mailbox_tables = {
        "deliveries": [make_order_mail(1, "2024-02-05", "A", 5, "a")],
        "workbooks": [make_single_line_workbook("a", 10)],
    }
    data_dir = write_tables(
        tmp_path / "data", order_invoice=[landed_row], **mailbox_tables
    )
    ingest.order_history_append(spark, data_dir, root)
    append_parquet_file(
        data_dir,
        "order_invoice",
        [landed_row, order("2024-02-06", "north", "soap", 5, 1, file_id=2)],
    )
    assert_rows_equal(
        ingest.order_history_append(spark, data_dir, root),
        [("2024-02", "NORTH", "SOAP", 3, 1, 215, 4)],
    )
