"""Town and product effects on fill rate, separating underperforming towns from those that order scarce products.

Per month, a cell's rate is modelled as the mean rate plus a town effect and a product effect,
fitted by least squares with a ridge penalty of 1 on every effect.

Given the product effects, each town's optimal effect is the sum of its cells' residuals divided by
(cell count + 1). Substituting that leaves a positive definite system in the product effects alone,
which the conjugate gradient method solves in about a dozen passes over the monthly cells. All months
are solved together, the vectors stay distributed, and each pass collects only a few sums.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, struct, when

from tradegrid.functions.names import CELL_KEYS
from tradegrid.kpis import FILL_RATE, ORDER_QUANTITIES
from tradegrid.operators.calendar import join_calendar
from tradegrid.operators.joins import lookup_join
from tradegrid.operators.slices import filter_non_null_cells
from tradegrid.operators.sums import AXIS_KEY, unpivot_axes, aggregate_by_month, totals
from tradegrid.session import fits_broadcast, release_materialized, materialize

_TOWN = ["kpi_month", "town"]
_PRODUCT = ["kpi_month", "basepack"]


class _Cells(NamedTuple):
    """Monthly cells. ``small`` means that they, and so their per-town or per-product lookups, can be broadcast."""

    rows: DataFrame
    small: bool

    def beside(self, lookup: DataFrame, keys: list[str]) -> "_Cells":
        """Left join a per-town or per-product lookup to the cells, spreading skewed keys across tasks."""
        return self._replace(
            rows=lookup_join(self.rows, lookup, keys, struct(*CELL_KEYS), self.small)
        )


def _fit_town_effects(cells_df: DataFrame, target: Column) -> DataFrame:
    """Fit each town's ridge-penalised effect on ``target`` across its cells."""
    return cells_df.groupBy(*_TOWN).agg(
        (F.sum(target) / (count("*") + 1)).alias("town_fit")
    )


def _sum_town_effects_by_product(
    cells: _Cells, target_df: DataFrame, target_col: str
) -> DataFrame:
    """Return each product's ``cell_count`` and the part of ``target_col`` explained by town effects."""
    fitted_df = cells.beside(_fit_town_effects(target_df, col(target_col)), _TOWN).rows
    return fitted_df.groupBy(*_PRODUCT).agg(
        count("*").alias("cell_count"),
        F.sum("centred").alias("centred"),
        F.sum("town_fit").alias("by_towns"),
    )


def _solve_product_effects(
    cells: _Cells, tolerance: float, max_passes: int
) -> DataFrame:
    """Solve for product effects by conjugate gradients, preconditioned with each product's cell count plus one."""
    effect, residual, direction, matvec, preconditioner = map(
        col, ("effect", "residual", "direction", "image", "scale")
    )
    state_df = materialized_df = materialize(
        _sum_town_effects_by_product(cells, cells.rows, "centred")
        .select(
            *_PRODUCT,
            lit(0.0).alias("effect"),
            (col("centred") - col("by_towns")).alias("residual"),
            (col("cell_count") + 1.0).alias("scale"),
        )
        .withColumn("direction", residual / preconditioner)
    )
    for _ in range(max_passes):
        town_sums_df = _sum_town_effects_by_product(
            cells, cells.beside(state_df, _PRODUCT).rows, "direction"
        )
        state_df = materialize(
            state_df.join(town_sums_df, _PRODUCT).select(
                *state_df.columns,
                (preconditioner * direction - col("by_towns")).alias("image"),
            )
        )
        release_materialized(materialized_df)
        materialized_df = state_df
        sums = state_df.agg(
            F.sum(residual * residual).alias("error"),
            F.sum(residual * residual / preconditioner).alias("size"),
            F.sum(direction * matvec).alias("curvature"),
            F.sum(residual * matvec / preconditioner).alias("overlap"),
            F.sum(matvec * matvec / preconditioner).alias("image_size"),
        ).first()
        # The penalty keeps all eigenvalues above 1, so the residual norm bounds the error of every effect.
        if (sums.error or 0) <= tolerance**2:
            return state_df.select(*_PRODUCT, "effect")
        step_size = sums.size / sums.curvature
        next_sq_norm = (
            sums.size - 2 * step_size * sums.overlap + step_size**2 * sums.image_size
        )
        state_df = (
            state_df.withColumn("effect", effect + step_size * direction)
            .withColumn("residual", residual - step_size * matvec)
            .withColumn(
                "direction",
                residual / preconditioner + next_sq_norm / sums.size * direction,
            )
            .drop("image")
        )
    raise RuntimeError(f"the effects did not settle within {max_passes} passes")


def fit_town_and_product_effects(
    orders: DataFrame, tolerance: float = 1e-9, max_passes: int = 1000
) -> DataFrame:
    """Return each town's and product's mean fill rate, both raw and adjusted for the other axis."""
    monthly_df = aggregate_by_month(
        filter_non_null_cells(orders), CELL_KEYS, *totals(ORDER_QUANTITIES)
    )
    valid_df = monthly_df.where((col("ord_qty") > 0) & col("inv_qty").isNotNull())
    rates_df = materialize(
        valid_df.select("kpi_month", *CELL_KEYS, FILL_RATE.value().alias("rate"))
    )
    means_df = rates_df.groupBy("kpi_month").agg(avg("rate").alias("month_rate"))
    centred_df = join_calendar(rates_df, means_df, "kpi_month").withColumn(
        "centred", col("rate") - col("month_rate")
    )
    cells = _Cells(centred_df, fits_broadcast(rates_df))

    fitted = cells.beside(
        _solve_product_effects(cells, tolerance, max_passes), _PRODUCT
    )
    fitted = fitted.beside(
        _fit_town_effects(fitted.rows, col("centred") - col("effect")), _TOWN
    )
    axis_effect = when(col("axis") == "town", col("town_fit")).otherwise(col("effect"))
    grouped = unpivot_axes(fitted.rows).groupBy("kpi_month", *AXIS_KEY)
    return grouped.agg(
        count("*").alias("cell_count"),
        avg("rate").alias("mean_rate"),
        F.max(col("month_rate") + axis_effect).alias("adjusted_rate"),
    )
