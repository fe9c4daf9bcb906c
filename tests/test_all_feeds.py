"""Check multi-source reports, and corrections to published reports, against SQL over the combined tables."""

import pyarrow.parquet as pq
import pytest
from tests.support.compare import assert_rows_equal, fetch_sql_rows
from tests.support.sample_mailbox import SampleMailbox
from tests.support.tables import order, stock, target, write_tables
from tradegrid.plans import expected_sql
from tradegrid.plans.low_fill import alert_correction_run


def read_stored_rows(folder, table_name: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(folder / f"{table_name}.parquet").to_pylist()
    ]


def matrix_rows(kpi: str, data_dir) -> list[tuple]:
    period_expr, flagged_expr = (
        ("kpi_date::VARCHAR", "false") if kpi == "stock" else ("period_name", "flagged")
    )
    sql = f"""
        SELECT '{kpi}', {period_expr}, row_kind, town, basepack, category, {kpi}::DOUBLE, bp_bc, town_bc, {flagged_expr}
        FROM ({expected_sql(f"{kpi}_matrix")})
    """
    return fetch_sql_rows(sql, data_dir)


@pytest.fixture(scope="module")
def folder(test_data):
    return test_data / "sf0.001"


@pytest.fixture(scope="module")
def mailbox(folder):
    return SampleMailbox(folder)


@pytest.fixture(scope="module")
def corrected(folder, mailbox) -> dict[str, list[tuple]]:
    """Return the sample orders with resends merged in, and the sample targets with plan workbooks applied."""
    revised_targets = [
        (path.split("/")[1], *values)
        for path in mailbox.books
        if path.startswith("plans/")
        for _, *values in mailbox.data_rows(path, "plan") or []
    ]
    revised_months = {row[0] for row in revised_targets}
    assert revised_months
    return {
        "order_invoice": fetch_sql_rows(
            f"SELECT * EXCLUDE resend_id FROM ({expected_sql('order_resend_merge')})",
            folder,
        ),
        "targets": revised_targets
        + [
            row
            for row in read_stored_rows(folder, "targets")
            if row[0] not in revised_months
        ],
    }


def test_alerts_are_updated_after_each_source_is_loaded(
    spark, folder, mailbox, corrected, tmp_path
):
    base_orders = read_stored_rows(folder, "order_invoice")
    base_plan = read_stored_rows(folder, "targets")
    merged_orders = corrected["order_invoice"]
    revised_plan = corrected["targets"]
    mail_orders = [order(*line[3:]) for line in mailbox.order_lines()]
    runs = [
        (base_orders, base_plan),
        (merged_orders, base_plan),
        (merged_orders, revised_plan),
        (merged_orders + mail_orders, revised_plan),
    ]
    alerts_by_day, expected = {}, []
    for run_no, (orders, plan) in enumerate(runs, 1):
        town_lists = read_stored_rows(folder, "town_lists") + list(
            {("alert_focus", line[3]) for line in orders}
        )
        data_dir = write_tables(
            tmp_path / str(run_no),
            order_invoice=orders,
            targets=plan,
            town_lists=town_lists,
        )
        alerts = {
            town: packs
            for town, _, packs, *_ in fetch_sql_rows(
                expected_sql("low_fill_alert_run"), data_dir
            )
        }
        day = max(line[2] for line in orders)
        previous_alerts, alerts_by_day[day] = alerts_by_day.get(day, {}), alerts
        changed_towns = [
            town
            for town in {*alerts, *previous_alerts}
            if alerts.get(town) != previous_alerts.get(town)
        ]
        expected += [
            (run_no, town, day, alerts.get(town, [])) for town in changed_towns
        ]
    assert len({run_no for run_no, *_ in expected}) > 1
    assert_rows_equal(
        alert_correction_run(spark, folder).drop("pack_list", "message"), expected
    )
