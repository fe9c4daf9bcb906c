"""Streaming tables built from the replenishment feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by
from pyspark.sql.streaming import StreamingQuery

from tradegrid.functions.names import CELL_KEYS
from tradegrid.functions.periods import GRAINS, PERIOD_KEYS
from tradegrid.kpis import MIX_QUALITY
from tradegrid.operators.slices import label_unspecified, filter_non_null_cells
from tradegrid.operators.sums import fill_null_measures, sum_by_period, totals
from tradegrid.sinks.store import RunMetadata, Store, TableSpec
from tradegrid.streaming.runner import TOWN_BUCKETS, follow, upsert_cells

TOWN_MIX = TableSpec(
    "town_mix",
    "kpi_month string, period_name string, town string, proposed_qty decimal(38,6), "
    "norm_qty decimal(38,6), mix_quality double",
    partition_by=("kpi_month",),
)
STOCK_POSITIONS = TableSpec(
    "stock_positions",
    "town string, basepack string, stock_date date, stock decimal(38,6), norm_qty decimal(38,6), "
    "below_norm boolean, bucket int",
    partition_by=("bucket",),
)


def start_town_mix_stream(
    replenishment_df: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains mix quality per town and period in ``TOWN_MIX``.

    Each micro-batch's aggregates are merged into the stored month partitions, so the query is stateless.
    """
    measures = MIX_QUALITY.measures

    def add_mix_quality(aggregated_df: DataFrame) -> DataFrame:
        return aggregated_df.withColumn(MIX_QUALITY.name, MIX_QUALITY.value())

    def merge_aggregates(stored_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return add_mix_quality(
            stored_df.unionByName(updates_df)
            .groupBy(*PERIOD_KEYS, "town")
            .agg(*totals(measures))
        )

    def upsert_batch(batch_df: DataFrame, run_metadata: RunMetadata) -> None:
        store.merge(
            TOWN_MIX,
            add_mix_quality(sum_by_period(batch_df, ["town"], measures, GRAINS)),
            merge_aggregates,
            run_metadata,
        )

    measures_df = fill_null_measures(
        replenishment_df.select("kpi_date", "town", *measures),
        measures,
        MIX_QUALITY.null_fill,
    )
    return follow(
        label_unspecified(measures_df, "town"),
        store,
        {"upsert": upsert_batch},
        interval,
    )


def _get_latest_positions(stock_df: DataFrame) -> DataFrame:
    """Return each cell's totals for its latest ``stock_date``. The result can be re-aggregated with new rows."""
    measures = ("stock", "norm_qty")
    daily_df = stock_df.groupBy(*CELL_KEYS, "stock_date").agg(*totals(measures))
    latest_df = daily_df.groupBy(*CELL_KEYS).agg(
        F.max("stock_date").alias("stock_date"),
        *[max_by(measure, "stock_date").alias(measure) for measure in measures],
    )
    below_norm = coalesce(col("stock") < col("norm_qty"), lit(False))
    return latest_df.withColumn("below_norm", below_norm)


def start_stock_positions_stream(
    replenishment_df: DataFrame,
    store: Store,
    interval: str | None = None,
    buckets: int = TOWN_BUCKETS,
) -> StreamingQuery:
    """Start a stream that maintains each cell's latest stock position in ``STOCK_POSITIONS``.

    Rows for a later date replace the position, rows for the same date are added to it, and rows for
    an earlier date are ignored.
    """

    def merge_positions(stored_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return _get_latest_positions(stored_df.unionByName(updates_df))

    def upsert_batch(batch_df: DataFrame, run_metadata: RunMetadata) -> None:
        upsert_cells(
            store,
            STOCK_POSITIONS,
            _get_latest_positions(batch_df),
            merge_positions,
            buckets,
            run_metadata,
        )

    stock_df = filter_non_null_cells(replenishment_df).select(
        *CELL_KEYS, col("kpi_date").alias("stock_date"), "stock", "norm_qty"
    )
    return follow(stock_df, store, {"upsert": upsert_batch}, interval)
