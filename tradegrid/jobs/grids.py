"""Write KPI matrices in wide format, as machine-readable grids."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tradegrid.functions.names import CELL_KEYS
from tradegrid.functions.periods import PERIOD_KEYS, period_start
from tradegrid.functions.quantities import CASES_TYPE
from tradegrid.kpis import Kpi
from tradegrid.operators.layout import matrix_grid, paged_grid
from tradegrid.operators.margins import rank_names_by_plan_share
from tradegrid.operators.matrix import period_cells
from tradegrid.operators.sums import fill_null_measures, select_axis, totals
from tradegrid.session import staged_briefly
from tradegrid.sinks.store import Store, TableSpec, TableWrite


def grid_tables(kpi: Kpi) -> tuple[TableSpec, TableSpec]:
    """Return the specs of a KPI's grid table and of the lookup table that maps array positions to towns."""
    common_fields = "kpi_month string, period_name string, order_no int"
    figure_fields = ", ".join(f"{figure} {CASES_TYPE}" for figure in kpi.figures)
    grid_schema = f"{common_fields}, basepack string, {figure_fields}, town_page int, town_values array<double>"
    towns_schema = f"{common_fields}, town string"
    return TableSpec(f"{kpi.name}_grid", grid_schema, PERIOD_KEYS), TableSpec(
        f"{kpi.name}_grid_towns", towns_schema, PERIOD_KEYS
    )


def publish_grids(
    store: Store,
    lines_df: DataFrame,
    plan_df: DataFrame,
    kpi: Kpi,
    grain: str,
    towns_per_page: int | None = None,
    by_value: bool = False,
) -> DataFrame:
    """Overwrite the grids and town lookups for all periods of one grain, and return the grids.

    Without ``towns_per_page``, all towns are on one page and every product has a row. Names are sorted
    by plan share, like the header rows, or by target value if ``by_value`` is set.
    """
    grid_table, towns_table = grid_tables(kpi)
    # Pre-aggregate to one row per cell and period, dated at the period start, to use in place of the detail rows.
    start_date = period_start(col("kpi_date"), grain).alias("kpi_date")
    by_period = fill_null_measures(lines_df, kpi.measures, kpi.null_fill).groupBy(
        start_date, *CELL_KEYS
    )
    with (
        staged_briefly(by_period.agg(*totals(kpi.measures))) as sums_df,
        staged_briefly(
            rank_names_by_plan_share(sums_df, plan_df, kpi, [grain], by_value=by_value)
        ) as margins_df,
    ):
        periods = grid_table.partitions_of(margins_df)
        cells_df = period_cells(sums_df, plan_df, kpi, [grain])
        if towns_per_page:
            grid_df = paged_grid(cells_df, margins_df, kpi, towns_per_page)
        else:
            grid_df = matrix_grid(cells_df, margins_df, kpi).withColumn(
                "town_page", lit(1)
            )
        store.commit(
            TableWrite(grid_table, grid_df, periods),
            TableWrite(towns_table, select_axis(margins_df, "town"), periods),
        )
    return store.read(grid_table, periods)
