"""Distributed rankings that avoid a single-task sort: plain ranks, and Pareto ranks with cumulative shares.

There may be very few groups, and most of a group may be tied. Rows are therefore range-partitioned into *bands*
on the full sort key, including the tie-breaker. Rows are ranked within their band, and a second window, over one
row per band, computes each band's offset.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    first,
    lead,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from tradegrid.functions.quantities import contribution_share, coalesce_zero
from tradegrid.session import materialize

# One digit below the maximum precision, so that adding two of these does not reduce the scale.
_RUNNING_WEIGHT_TYPE = "decimal(37,12)"


def assign_range_bands(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    extra_cols: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add the range partition id (``band``), row number in it (``place``), its size (``names``) and ``extra_cols``.

    Spark resamples the range boundaries on every evaluation, so the result is materialized.
    """
    band_window = Window.partitionBy(*group_cols, "band")
    window_cols = {
        "place": row_number().over(band_window.orderBy(*order_by)),
        "names": count("*").over(band_window),
    }
    banded = df.repartitionByRange(*group_cols, *order_by).withColumn(
        "band", spark_partition_id()
    )
    return materialize(banded.withColumns({**window_cols, **(extra_cols or {})}))


def _sum_preceding_bands(column: str, group_cols: Sequence[str]) -> Column:
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy("band")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce_zero(F.sum(column).over(preceding_window))


def rank_in_order(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    rank_col: str,
) -> DataFrame:
    """Add each row's 1-based rank within its group as ``rank_col``. ``order_by`` must not produce ties."""
    banded = assign_range_bands(df, group_cols, order_by)
    join_keys = [*group_cols, "band"]
    offsets = banded.where(col("place") == 1).select(
        *join_keys, _sum_preceding_bands("names", group_cols).alias("names_before")
    )
    return banded.join(offsets, join_keys).select(
        *df.columns, (col("names_before") + col("place")).alias(rank_col)
    )


def rank_by_value(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    tiebreak_col: str,
    rank_col: str,
) -> DataFrame:
    """Rank rows within each group by ``value_col`` descending, nulls last, breaking ties by ``tiebreak_col``."""
    return rank_in_order(
        df, group_cols, [desc(value_col), tiebreak_col], rank_col
    ).withColumn(rank_col, col(rank_col).cast("int"))


def _compute_band_offsets(
    banded: DataFrame, group_cols: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    """Return each band's row and weight offsets, its group's totals and ``next_tie``, the next band's leading tie."""
    first_rows = banded.where(col("place") == 1).withColumns(
        {
            "names_before": _sum_preceding_bands("names", group_cols),
            "weight_before": _sum_preceding_bands("band_weight", group_cols).cast(
                _RUNNING_WEIGHT_TYPE
            ),
        }
    )
    # A tie that spans several bands ends in the last band that starts with the tied weight.
    tie_window = Window.partitionBy(*group_cols, "weight").orderBy(desc("band"))
    first_rows = first_rows.withColumn(
        "through", first(col("weight_before") + col("running")).over(tie_window)
    )
    group_window = Window.partitionBy(*group_cols)
    return first_rows.select(
        *group_cols,
        "band",
        "names_before",
        "weight_before",
        lead(struct("weight", "through"))
        .over(group_window.orderBy("band"))
        .alias("next_tie"),
        *[
            F.sum(f"band_{column}").over(group_window).alias(f"group_{column}")
            for column in sum_cols
        ],
    )


def add_pareto_ranking(
    df: DataFrame,
    group_cols: Sequence[str],
    tiebreak_col: str,
    group_totals: Sequence[str] = (),
) -> DataFrame:
    """Rank each group's rows by their exact, non-null ``weight`` descending, breaking ties by ``tiebreak_col``.

    Adds ``order_no``, the share ``bc``, the cumulative sum ``bc_cum`` of all shares at least as large (so tied
    rows get the same value), and ``group_<column>`` for each of ``group_totals``.
    """
    band_window = Window.partitionBy(*group_cols, "band")
    sum_cols = ["weight", *group_totals]
    band_totals = {
        f"band_{column}": F.sum(column).over(band_window) for column in sum_cols
    }
    running_weight = (
        F.sum("weight")
        .over(band_window.orderBy(desc("weight")))
        .cast(_RUNNING_WEIGHT_TYPE)
    )
    banded = assign_range_bands(
        df,
        group_cols,
        [desc("weight"), tiebreak_col],
        {**band_totals, "running": running_weight},
    )

    tie_spans_bands = col("weight") == col("next_tie.weight")
    cumulative_weight = when(tie_spans_bands, col("next_tie.through")).otherwise(
        col("weight_before") + col("running")
    )
    return banded.join(
        _compute_band_offsets(banded, group_cols, sum_cols), [*group_cols, "band"]
    ).select(
        *(column for column in df.columns if column != "bc"),
        (col("names_before") + col("place")).cast("int").alias("order_no"),
        contribution_share(col("weight"), col("group_weight")).alias("bc"),
        contribution_share(cumulative_weight, col("group_weight")).alias("bc_cum"),
        *(f"group_{column}" for column in group_totals),
    )
