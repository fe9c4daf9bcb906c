"""Handle re-sent order files. Only a file's latest delivery is used, and it replaces the whole file."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from tradegrid.functions.names import CELL_KEYS
from tradegrid.functions.quantities import sum_cases
from tradegrid.kpis import FILL_RATE, ORDER_QUANTITIES
from tradegrid.operators.slices import label_unspecified
from tradegrid.operators.sums import aggregate_by_month
from tradegrid.session import materialize
from tradegrid.sources.feeds import union_extracts

DELIVERY_KEY = ["file_id", "received_at", "resend_id"]


def delivery_order() -> Column:
    """Return the sort key for a file's deliveries: ``received_at``, then ``resend_id``."""
    return struct("received_at", "resend_id")


def get_latest_deliveries(resends: DataFrame) -> DataFrame:
    """Return the ``DELIVERY_KEY`` columns of each file's latest delivery."""
    deliveries = resends.select(*DELIVERY_KEY).distinct()
    latest = deliveries.groupBy("file_id").agg(F.max(delivery_order()).alias("last"))
    return latest.select("file_id", "last.*")


def find_restated_cells(orders: DataFrame, resends: DataFrame) -> DataFrame:
    """Return the month-to-date cells whose sums change when the re-sent files are applied.

    Each line is flagged as belonging to the old state, the new state or both, so one pass computes both.
    """
    # Materialize so that Spark knows how small this is before deciding whether to shuffle the lines for the join.
    latest = materialize(get_latest_deliveries(resends))
    original_lines = orders.join(
        latest.select("file_id", "resend_id"), "file_id", "left"
    ).withColumns({"old": lit(True), "new": col("resend_id").isNull()})
    resent_lines = resends.join(latest, DELIVERY_KEY, "left_semi").withColumn(
        "new", lit(True)
    )
    sum_exprs = [
        sum_cases(when(col(state), col(quantity))).alias(f"{state}_{quantity}")
        for state in ("old", "new")
        for quantity in ORDER_QUANTITIES
    ]
    cells = label_unspecified(
        aggregate_by_month(
            union_extracts(original_lines, resent_lines), CELL_KEYS, *sum_exprs
        ),
        *CELL_KEYS,
    )
    orders_unchanged = col("old_ord_qty").eqNullSafe(col("new_ord_qty"))
    invoices_unchanged = col("old_inv_qty").eqNullSafe(col("new_inv_qty"))
    fill_rates = {
        "old_fill_rate": FILL_RATE.value(lambda quantity: col(f"old_{quantity}")),
        "new_fill_rate": FILL_RATE.value(lambda quantity: col(f"new_{quantity}")),
    }
    return cells.where(~(orders_unchanged & invoices_unchanged)).withColumns(fill_rates)
