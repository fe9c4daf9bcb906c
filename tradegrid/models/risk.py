"""Predict, one day ahead, the probability that a cell's fill rate falls below the threshold.

Every feature is computed over a window that ends the day before the predicted day, which prevents
data leakage from that day or any later one.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_sub,
    datediff,
    exp,
    greatest,
    isnotnull,
    lag,
    least,
    lit,
    log,
    struct,
    unix_date,
    when,
    xxhash64,
)

from tradegrid.functions.names import CELL_KEYS
from tradegrid.functions.periods import date_literal
from tradegrid.functions.quantities import (
    LOW_FILL_THRESHOLD,
    is_low_fill,
    coalesce_zero,
    safe_ratio,
)
from tradegrid.jobs.splits import stage_in_small_splits
from tradegrid.operators.joins import lookup_join
from tradegrid.operators.shortfall import build_cell_timeline, previous_snapshot
from tradegrid.operators.slices import get_latest_date
from tradegrid.session import fits_broadcast, materialize, staged_briefly

FEATURES = [
    "stock_known",
    "stock_gap",
    "last_low",
    "second_last_low",
    "recency",
    "recently_low",
    "cell_log_odds",
    "basepack_low_share",
    "town_low_share",
]
# Product shortages last only days, whereas a town's underperformance persists.
_LOOK_BACK_DAYS = {"basepack": 2, "town": 28}


def _smoothed_share(low_days: Column, total_days: Column) -> Column:
    """Return the Laplace-smoothed share of low-fill days, strictly between 0 and 1 even without history."""
    return (coalesce_zero(low_days) + 1) / (coalesce_zero(total_days) + 2)


def _build_examples(
    orders: DataFrame, replenishment: DataFrame, threshold: float
) -> DataFrame:
    """Return one row per cell and day with orders, with its ``label`` and features from the cell's history."""
    # The exact sums are expensive to shuffle and carry through windows, so keep only the derived columns.
    daily_df = build_cell_timeline(orders, replenishment).select(
        "kpi_date",
        *CELL_KEYS,
        "has_stock",
        xxhash64(*CELL_KEYS).alias("cell_hash"),
        when(col("ord_qty") > 0, is_low_fill(threshold)).cast("double").alias("label"),
        safe_ratio(col("stock"), col("norm_qty")).alias("cover"),
    )
    # Windows over plain columns share one sort, which is fastest when the leading key has high cardinality.
    cell_window = Window.partitionBy("cell_hash", *CELL_KEYS).orderBy("kpi_date")
    prev_snapshot = col("before")
    labelled_df = daily_df.withColumn(
        "before", previous_snapshot(["cover"], cell_window)
    ).where(isnotnull("label"))
    cover = prev_snapshot["cover"]
    stock_known = coalesce_zero(
        when(cover.isNotNull(), 1 / datediff("kpi_date", prev_snapshot["kpi_date"]))
    )
    history_window = cell_window.rowsBetween(Window.unboundedPreceding, -1)
    low_share = _smoothed_share(
        F.sum("label").over(history_window), count("label").over(history_window)
    )
    last_low = lag("label", 1, 0.0).over(cell_window)
    recency = coalesce_zero(1 / datediff("kpi_date", lag("kpi_date").over(cell_window)))
    return labelled_df.select(
        "kpi_date",
        *CELL_KEYS,
        "label",
        stock_known.alias("stock_known"),
        (stock_known * (1 - least(greatest(cover, lit(0)), lit(1)))).alias("stock_gap"),
        last_low.alias("last_low"),
        lag("label", 2, 0.0).over(cell_window).alias("second_last_low"),
        recency.alias("recency"),
        (last_low * recency).alias("recently_low"),
        log(low_share / (1 - low_share)).alias("cell_log_odds"),
    )


def _peer_low_share(examples_df: DataFrame, axis: str) -> DataFrame:
    """For each day, compute the low-fill share across a town's or product's cells over the lookback window."""
    daily_df = examples_df.groupBy(axis, "kpi_date").agg(
        F.sum("label").alias("low_cells"), count("*").alias("cells")
    )
    lookback_window = Window.partitionBy(axis).orderBy(unix_date("kpi_date"))
    lookback_window = lookback_window.rangeBetween(-_LOOK_BACK_DAYS[axis], -1)
    share = _smoothed_share(
        F.sum("low_cells").over(lookback_window), F.sum("cells").over(lookback_window)
    )
    return daily_df.select(axis, "kpi_date", share.alias(f"{axis}_low_share"))


def _fit_risk_model(train_df: DataFrame) -> Column:
    """Fit the model and return the risk as an expression over ``FEATURES``, or a constant without both classes."""
    has_both_classes, low_share = train_df.agg(
        F.min("label") < F.max("label"), _smoothed_share(F.sum("label"), count("*"))
    ).first()
    if not has_both_classes:
        return lit(low_share)
    assembled_df = train_df.select(
        "label", array_to_vector(array(*FEATURES)).alias("features")
    )
    model = LogisticRegression(regParam=1e-3, tol=1e-4).fit(assembled_df)
    terms = [
        float(weight) * col(name) for name, weight in zip(FEATURES, model.coefficients)
    ]
    return 1 / (1 + exp(-sum(terms, model.intercept)))


def predict_low_fill_risk(
    orders: DataFrame,
    replenishment: DataFrame,
    threshold: float = LOW_FILL_THRESHOLD,
    held_out_days: int = 14,
) -> DataFrame:
    """Return each cell's predicted ``risk`` and actual ``is_low`` outcome for the last ``held_out_days`` days.

    The model is a logistic regression trained on all earlier days.
    """
    examples_df = features_df = stage_in_small_splits(
        _build_examples(orders, replenishment, threshold)
    )
    for axis in CELL_KEYS:
        peers_df = materialize(_peer_low_share(examples_df, axis))
        features_df = lookup_join(
            features_df,
            peers_df,
            [axis, "kpi_date"],
            struct(*CELL_KEYS),
            fits_broadcast(peers_df),
        )

    is_train = col("kpi_date") <= date_sub(
        date_literal(get_latest_date(orders)), held_out_days
    )
    with staged_briefly(
        features_df.where(is_train).select("label", *FEATURES)
    ) as train_df:
        risk = _fit_risk_model(train_df)
    holdout_df = features_df.where(~is_train)
    return holdout_df.select(
        "kpi_date", *CELL_KEYS, (col("label") == 1).alias("is_low"), risk.alias("risk")
    )
