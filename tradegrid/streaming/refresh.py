"""Incrementally refresh a KPI's published reports as new rows arrive.

Per-cell aggregates are stored for each day, ten-day period and month, and each micro-batch only adds its own to them.
Each report is built from the aggregates of a single period, so a late-arriving row touches one day, one ten-day period
and the month to date. The month's other days and ten-day periods are neither read nor written.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tradegrid.functions.names import CELL_KEYS
from tradegrid.functions.periods import DAY, GRAINS, MTD, month_name, period_start
from tradegrid.jobs.publish import SOURCE_MARK, publish_periods
from tradegrid.jobs.versions import plan_versions, towns_version
from tradegrid.kpis import Kpi
from tradegrid.operators.summary import PeriodSums, summarise_feed
from tradegrid.operators.sums import preaggregate
from tradegrid.operators.targets import precompute_plan_shares
from tradegrid.session import (
    release_materialized,
    run_concurrently,
    map_concurrently,
    small_split_scope,
    materialize,
)
from tradegrid.sinks.reports import ReportStore
from tradegrid.sinks.store import RunMetadata, Partition, TableSpec
from tradegrid.sources.feeds import union_extracts
from tradegrid.streaming.runner import days_table, follow_sums

_KEY_COLUMNS = ("grain", *CELL_KEYS)


def build_period_table(measures: Sequence[str]) -> TableSpec:
    """Return the table spec for pre-aggregated rows, partitioned by grain and period start date."""
    return TableSpec(
        "cell_periods",
        f"grain string, {days_table(measures).columns}",
        ("grain", "kpi_date"),
    )


def _get_stored_grains(kpi: Kpi) -> list[str]:
    # The trend needs the daily grain; its benchmark and the reconciliation need the month-to-date grain.
    return sorted({*kpi.grains, DAY, *([MTD] if kpi.flags or kpi.target else [])})


def _publish_reports(
    reports: ReportStore,
    plan: DataFrame,
    excluded_towns: DataFrame,
    changed: set[Partition],
    marks: RunMetadata,
) -> None:
    spark = reports.spark
    measures = reports.kpi.measures
    grains = _get_stored_grains(reports.kpi)
    table = build_period_table(measures)
    months = sorted({month_name(start_date) for _, start_date in changed})
    plan = plan.where(col("kpi_month").isin(months))
    plan_shares, plan_version_by_month, excluded_towns_version = run_concurrently(
        spark,
        lambda: precompute_plan_shares(plan),
        lambda: plan_versions(plan),
        lambda: towns_version(excluded_towns),
    )
    # A month's unchanged reports remain valid only if this stream built them from the same plan and excluded towns.
    source_versions = {
        f"{SOURCE_MARK} {month}": f"stream {plan_version_by_month.get(month)} {excluded_towns_version}"
        for month in months
    }
    stale_months = {
        month
        for month, (key, version) in zip(months, source_versions.items())
        if reports.marks.get(key) != version
    }
    changed = changed | {
        partition
        for partition in reports.partitions(table)
        if month_name(partition[1]) in stale_months
    }

    def load_period_sums(grain: str) -> PeriodSums:
        stored_df = reports.read(
            table, [partition for partition in changed if partition[0] == grain]
        )
        return PeriodSums(*summarise_feed(stored_df.drop("grain", "run_no"), measures))

    sums_by_grain = dict(zip(grains, map_concurrently(spark, load_period_sums, grains)))
    publish_periods(
        reports,
        sums_by_grain,
        plan_shares,
        excluded_towns,
        changed,
        stale_months,
        {**marks, **source_versions},
    )
    release_materialized(
        plan_shares.shares,
        *(period_sums.names for period_sums in sums_by_grain.values()),
    )


def start_incremental_refresh(
    feed_df: DataFrame,
    plan: DataFrame,
    excluded_towns: DataFrame,
    reports: ReportStore,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that adds each micro-batch to the stored aggregates and republishes the affected periods.

    A late-arriving row updates its MTD and TDP reports and its day in the trend. It may also add a missing daily
    report, but it never changes one that is already published.
    """
    measures = reports.kpi.measures

    def aggregate_by_period(batch_df: DataFrame) -> DataFrame:
        aggregated_df, grain_dfs = batch_df, []
        # Roll up each grain from the next finer one, which has far fewer rows than the batch.
        for grain in sorted(_get_stored_grains(reports.kpi), key=GRAINS.index):
            aggregated_df = materialize(
                preaggregate(
                    aggregated_df.withColumn(
                        "kpi_date", period_start(col("kpi_date"), grain)
                    ),
                    measures,
                )
            )
            grain_dfs.append(aggregated_df.withColumn("grain", lit(grain)))
        return union_extracts(*grain_dfs)

    publish = partial(_publish_reports, reports, plan, excluded_towns)
    # A streaming query retains the session config it was started with.
    with small_split_scope(feed_df.sparkSession):
        return follow_sums(
            feed_df,
            measures,
            reports,
            build_period_table(measures),
            _KEY_COLUMNS,
            aggregate_by_period,
            publish,
            interval,
        )
