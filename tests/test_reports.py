"""Tests for matrices, margins, national metrics, trends and wide layouts against hand-calculated values."""

from dataclasses import replace
from datetime import date

import pytest

from tests.support import february
from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.tables import (
    make_orders_df,
    make_plan_df,
    make_stock_df,
    target,
    make_towns_df,
)
from tradegrid import ACHIEVEMENT, FILL_RATE, MIX_QUALITY, STOCK, Kpi
from tradegrid.functions.periods import DAY, MTD, TDP
from tradegrid.kpis import ORDER_QUANTITIES, ORDERS
from tradegrid.operators.margins import margins, compute_national_metrics
from tradegrid.operators.matrix import matrix, period_cells
from tradegrid.operators.slices import filter_month_to_date
from tradegrid.operators.summary import read_once
from tradegrid.operators.sums import preaggregate, select_axis
from tradegrid.operators.targets import reconcile_targets
from tradegrid.operators.trend import compute_month_benchmark, build_trend_report

NATIONAL_COLUMNS = ("period_name", "national_value", "value_excluding")


@pytest.fixture(scope="module")
def plan(spark):
    return make_plan_df(spark, february.TARGETS)


@pytest.fixture(scope="module")
def orders(spark):
    return make_orders_df(spark, february.ORDERS)


@pytest.fixture(scope="module")
def snapshots(spark):
    return make_stock_df(spark, february.REPLENISHMENT)


@pytest.fixture(scope="module")
def channels(spark):
    return make_towns_df(spark, "TRADE", "TRADE")


def test_matrix_pads_inactive_towns_and_basepacks_but_not_empty_cells(orders, plan):
    columns = (
        "row_kind",
        "basepack",
        "category",
        "town",
        "fill_rate",
        "bp_bc",
        "town_bc",
        "flagged",
    )
    assert_rows_equal(
        matrix(orders, plan, FILL_RATE, [MTD]).select(*columns),
        [
            ("cell", "SHAMPOO", "HAIR", "NORTH", 0.5, 0.5, 0.5, True),
            ("cell", "SHAMPOO", "HAIR", "SOUTH", 1.0, 0.5, 0.2, False),
            ("cell", "SOAP", "SKIN", "NORTH", 0.0, 0.3, 0.5, False),
            ("cell", "SOAP", "SKIN", "TRADE", 1.0, 0.3, 0.1, False),
            ("cell", "GEL", "unspecified", "WEST", 0.75, 0.0, 0.0, False),
            ("basepack_pad", "PASTE", "ORAL", "unspecified", None, 0.2, 0.0, False),
            ("town_pad", "unspecified", "unspecified", "EAST", None, 0.0, 0.2, False),
        ],
    )


def test_future_ten_day_periods_contain_only_padding_rows(orders, plan):
    matrix_df = matrix(
        filter_month_to_date(orders, date(2024, 2, 10)), plan, FILL_RATE, [TDP]
    )
    counts_df = (
        matrix_df.where("period_name > '2024-02-TDP1'")
        .groupBy("period_name", "row_kind")
        .count()
    )
    padding_counts = [("basepack_pad", 3), ("town_pad", 4)]
    assert_rows_equal(
        counts_df,
        [
            (f"2024-02-TDP{period}", *kind_count)
            for period in (2, 3)
            for kind_count in padding_counts
        ],
    )


def test_tied_towns_have_same_cumulative_share(orders, plan):
    towns_df = select_axis(margins(orders, plan, FILL_RATE, [MTD]), "town")
    assert_rows_equal(
        towns_df.select("order_no", "town", "bc", "bc_cum", "fill_rate", "flagged"),
        [
            (1, "NORTH", 0.5, 0.5, 20 / 60, True),
            (2, "EAST", 0.2, 0.9, None, False),
            (3, "SOUTH", 0.2, 0.9, 1.0, False),
            (4, "TRADE", 0.1, 1.0, 1.0, False),
            (5, "WEST", 0.0, 1.0, 0.75, False),
            (6, "unspecified", 0.0, 1.0, None, False),
        ],
    )


def test_national_fill_rate_is_a_ratio_of_sums(orders, plan, channels):
    assert_rows_equal(
        compute_national_metrics(orders, plan, FILL_RATE, channels, [MTD, TDP]).select(
            *NATIONAL_COLUMNS
        ),
        [
            ("2024-02-MTD", 55 / 100, 45 / 90),
            ("2024-02-TDP1", 8 / 10, 8 / 10),
            ("2024-02-TDP2", 22 / 60, 22 / 60),
            ("2024-02-TDP3", 25 / 30, 15 / 20),
        ],
    )


def test_achievement_target_scope_differs_by_report(orders, plan, channels):
    national_df = compute_national_metrics(orders, plan, ACHIEVEMENT, channels, [MTD])
    assert_rows_equal(
        national_df.select(*NATIONAL_COLUMNS), [("2024-02-MTD", 55 / 360, 45 / 350)]
    )
    assert_rows_equal(
        compute_month_benchmark(orders, ACHIEVEMENT, plan).select("benchmark"),
        [(55 / 500,)],
    )
    assert build_trend_report(orders, FILL_RATE).count() == 17
    assert build_trend_report(orders, ACHIEVEMENT, plan).count() == 14
    side_counts_df = reconcile_targets(orders, plan).groupBy("side").count()
    assert_rows_equal(
        side_counts_df, [("both", 4), ("orders_only", 1), ("plan_only", 2)]
    )


def test_achievement_requires_plan(orders):
    with pytest.raises(ValueError, match="needs the plan"):
        build_trend_report(orders, ACHIEVEMENT)


def test_product_in_two_categories_is_not_duplicated(spark, orders):
    plan_df = make_plan_df(
        spark, [*february.TARGETS, target("Bath", "North", "Soap", 0, 0)]
    )
    soap_df = matrix(orders, plan_df, FILL_RATE, [MTD]).where("basepack = 'SOAP'")
    assert_rows_equal(
        soap_df.select("town", "category"), [("NORTH", "BATH"), ("TRADE", "BATH")]
    )


@pytest.mark.parametrize(
    ("kpi", "blank_cell"),
    [(MIX_QUALITY, 0.0), (replace(MIX_QUALITY, null_fill=None), None)],
)
def test_null_quantities_are_filled_unless_null_fill_is_disabled(
    snapshots, plan, kpi, blank_cell
):
    cells_df = matrix(snapshots, plan, kpi, [DAY]).where("row_kind = 'cell'")
    assert_rows_equal(
        cells_df.select("period_name", "town", "basepack", "mix_quality"),
        [
            ("2024-02-10", "NORTH", "SHAMPOO", 0.8),
            ("2024-02-10", "NORTH", "SOAP", -0.01),
            ("2024-02-10", "SOUTH", "SHAMPOO", None),
            ("2024-02-10", "TRADE", "SOAP", blank_cell),
            ("2024-02-11", "NORTH", "SHAMPOO", 0.6),
        ],
    )


def test_stock_is_reported_by_day_only(snapshots, plan, channels):
    national_df = compute_national_metrics(snapshots, plan, STOCK, channels).select(
        *NATIONAL_COLUMNS
    )
    assert_rows_equal(
        national_df, [("2024-02-10", 87.0, 87.0), ("2024-02-11", 60.0, 60.0)]
    )
    for report_fn in (matrix, margins, period_cells):
        with pytest.raises(ValueError, match="stock can be reported by"):
            report_fn(snapshots, plan, STOCK, [DAY, MTD])


def test_custom_kpi_can_be_defined_by_formula(orders, plan):
    unfilled_kpi = Kpi(
        "unfilled",
        ORDERS,
        ORDER_QUANTITIES,
        lambda ordered, invoiced: ordered - invoiced,
        flags=False,
    )
    products_df = select_axis(
        margins(orders, plan, unfilled_kpi, [MTD]), "basepack"
    ).where("unfilled > 0")
    assert_rows_equal(
        products_df.select("basepack", "unfilled"),
        [("SHAMPOO", 20), ("SOAP", 20), ("GEL", 5)],
    )


@pytest.mark.parametrize("kpi", [FILL_RATE, ACHIEVEMENT], ids=lambda kpi: kpi.name)
def test_preaggregated_input_produces_same_reports(spark, kpi):
    tables = generate_edge_case_tables(seed=2)
    orders_df = make_orders_df(spark, tables["order_invoice"])
    plan_df = make_plan_df(spark, tables["targets"])
    early_df, late_df = [
        preaggregate(orders_df.where(predicate), kpi.measures)
        for predicate in ("file_id < 30", "file_id >= 30")
    ]
    with read_once(
        preaggregate(early_df.union(late_df), kpi.measures), kpi.measures
    ) as feed:
        assert_rows_equal(
            matrix(feed, plan_df, kpi), collect_rows(matrix(orders_df, plan_df, kpi))
        )
        assert_rows_equal(
            margins(feed, plan_df, kpi), collect_rows(margins(orders_df, plan_df, kpi))
        )
        assert_rows_equal(
            build_trend_report(feed, kpi, plan_df),
            collect_rows(build_trend_report(orders_df, kpi, plan_df)),
        )
