"""Containers that pair a feed with its daily sums per town and per product.

Only a report's cells need the lines. Its margins, subtotals, national metrics and calendar can all
be derived from the much smaller sums per town and per product, so a caller that needs several of them
computes those sums once. The report operators accept plain lines, a ``Summarised`` or an ``Arranged`` feed.
"""

from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame

from tradegrid.functions.names import CELL_KEYS
from tradegrid.functions.periods import day_bitmask
from tradegrid.operators.slices import in_months
from tradegrid.operators.sums import (
    AXIS_KEY,
    unpivot_axes,
    preaggregate,
    is_preaggregated,
    select_axis,
)
from tradegrid.session import eager_shuffle_cleanup, release_materialized, materialize


class Summarised(NamedTuple):
    """A feed's raw or pre-aggregated ``lines``, with their sums per day and ``AXIS_KEY`` in ``names``."""

    lines: DataFrame
    names: DataFrame

    def where(self, date_predicate: Column) -> "Summarised":
        """Filter the feed by a predicate on ``kpi_date``."""
        return type(self)(
            self.lines.where(date_predicate), self.names.where(date_predicate)
        )


class PeriodSums(Summarised):
    """A single-grain feed whose ``lines`` have one row per period and cell and are stored by period."""


class Arranged(NamedTuple):
    """Like ``Summarised``, with pre-aggregated ``lines`` that are stored by day and sorted by town and product.

    For a KPI with a target, each line also has its cell's target and a ``planned`` flag.
    ``tdps`` holds the lines aggregated to the first day of their ten-day period, with a ``days`` bitmask.
    """

    lines: DataFrame
    names: DataFrame
    tdps: DataFrame | None

    def where(self, date_predicate: Column) -> "Arranged":
        """Filter the feed by a predicate on ``kpi_date``. Drops ``tdps``, as the filter may split a period."""
        return Arranged(
            self.lines.where(date_predicate), self.names.where(date_predicate), None
        )


Feed = DataFrame | Summarised | Arranged


def get_tdp_sums(feed: Feed) -> DataFrame | None:
    """Return the precomputed sums per cell and ten-day period, or ``None`` if the feed has none."""
    return feed.tdps if isinstance(feed, Arranged) else None


def filter_months(feed: Feed, months: Collection[str]) -> Feed:
    """Filter the feed to whole ``months``, keeping any ten-day period sums."""
    filtered = feed.where(in_months(months))
    tdps = get_tdp_sums(feed)
    return (
        filtered
        if tdps is None
        else filtered._replace(tdps=tdps.where(in_months(months)))
    )


def get_monthly_rows(feed: Feed) -> DataFrame:
    """Return the feed's most aggregated rows that can be summed per month and cell, with a ``days`` bitmask."""
    tdps = get_tdp_sums(feed)
    return (
        get_daily_rows(feed, CELL_KEYS).withColumn("days", day_bitmask("kpi_date"))
        if tdps is None
        else tdps
    )


def get_daily_rows(feed: Feed, keys: Sequence[str] = ()) -> DataFrame:
    """Return the feed's most aggregated rows that can be summed per day and ``keys`` (cell, axis, town or empty)."""
    if isinstance(feed, DataFrame):
        return unpivot_axes(feed) if "axis" in keys else feed
    if "basepack" in keys:
        return feed.lines
    return feed.names if "axis" in keys else select_axis(feed.names, "town")


def summarise_feed(
    lines: DataFrame, measures: Sequence[str], with_cells: bool = True
) -> Summarised:
    """Eagerly pre-aggregate and summarise the feed in one pass over its lines.

    Callers that need no cell-level data can set ``with_cells=False`` to leave the lines as is and avoid a shuffle.
    """
    with eager_shuffle_cleanup(lines.sparkSession):
        if with_cells and not is_preaggregated(lines, measures):
            # Co-locate each cell's days so that longer periods are summed map-side, before the shuffle.
            lines = materialize(
                preaggregate(lines, measures).hint("rebalance", *CELL_KEYS)
            )
        return Summarised(
            lines, materialize(preaggregate(unpivot_axes(lines), measures, AXIS_KEY))
        )


@contextmanager
def read_once(lines: DataFrame, measures: Sequence[str]) -> Iterator[Summarised]:
    """Wrap ``summarise_feed`` for jobs, releasing the DataFrames it materializes on exit."""
    feed = summarise_feed(lines, measures)
    try:
        yield feed
    finally:
        release_materialized(*(df for df in feed if df is not lines))
