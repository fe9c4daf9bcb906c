"""Tests for reprocessing the mailbox with different settings. The emails and workbooks built here are synthetic."""

from tests.support.compare import assert_rows_equal
from tests.support.sample_mailbox import SampleMailbox
from tests.support.tables import mail, write_tables
from tests.support.xlsx_files import ORDER_HEADERS, build_workbook
from tradegrid import Inputs
from tradegrid.kpis import ORDERS
from tradegrid.plans.ingest import mailbox_settings_replay


def sheet(order_qty: int) -> list:
    return [["Daily orders"], ORDER_HEADERS, ["North", "Soap", order_qty, 1]]


# Message ID -> (subject, day in the filename, file content). Message n orders n cases.
SENT_MAILS = {
    1: (
        "Secondary CCFOT",
        1,
        build_workbook({"Export": sheet(99), "Sheet1": sheet(1)}),
    ),
    2: ("Secondary CCFOT", 2, build_workbook({"Export": sheet(2)})),
    3: ("Secondary CCFOT", 3, build_workbook({"export": sheet(3)})),
    4: ("Secondary CCFOT", 4, build_workbook({"Sheet1": sheet(4)})),
    5: ("ccfot, corrected", 4, b"not a workbook"),
    6: ("Secondary CCFOT", 6, build_workbook({"Sheet1": sheet(6)})),
    7: ("ccfot, corrected", 6, build_workbook({"Sheet1": sheet(7)})),
    8: ("Secondary CCFOT", 8, build_workbook({"Export": [["no headers"]]})),
}


def make_mailbox_inputs(spark, data_dir, messages) -> Inputs:
    deliveries = [
        mail(
            message_id,
            "2024-02-10",
            subject,
            (f"Daily fill North {day} Feb 2024_all.xlsx", f"inbox/{message_id}"),
        )
        for message_id, (subject, day, _) in messages.items()
    ]
    files = [
        (f"inbox/{message_id}", content)
        for message_id, (_, _, content) in messages.items()
    ]
    return Inputs(spark, write_tables(data_dir, deliveries=deliveries, workbooks=files))


def test_sample_mailbox_replay_matches_fresh_load(spark, test_data):
    data_dir = test_data / "sf0.01"
    strict_mailbox = SampleMailbox(data_dir)
    lenient_mailbox = SampleMailbox(data_dir, ("ccfot", "replenishment"), "Export")
    lines_df = mailbox_settings_replay(spark, data_dir)
    orders_df = lines_df.where("feed = 'order'").drop(
        "feed", "proposed_qty", "norm_qty", "stock"
    )
    stock_df = lines_df.where("feed = 'replenishment' AND message_id IS NOT NULL")

    strict_lines = set(strict_mailbox.order_lines())
    expected = [
        (*line, line not in strict_lines) for line in lenient_mailbox.order_lines()
    ]
    assert {line[-1] for line in expected} == {False, True}
    assert_rows_equal(orders_df, expected)
    assert_rows_equal(
        stock_df.drop("feed", "message_id", "ord_qty", "inv_qty", "recovered"),
        lenient_mailbox.replenishment_lines(),
    )
