"""Build a KPI's product-by-town matrix in long format, for all periods in a single query plan."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    concat,
    date_add,
    inline,
    lit,
    struct,
    to_date,
    when,
)

from tradegrid.functions.names import CELL_KEYS
from tradegrid.functions.periods import DAY, PERIOD_KEYS, TDP, month_periods
from tradegrid.functions.quantities import (
    flag_below_benchmark,
    coalesce_zero,
    sum_cases,
)
from tradegrid.kpis import Kpi
from tradegrid.operators.calendar import (
    assign_periods,
    get_reporting_periods,
    join_calendar,
    add_period_labels,
)
from tradegrid.operators.slices import label_unspecified
from tradegrid.operators.summary import (
    Arranged,
    Feed,
    PeriodSums,
    get_daily_rows,
    get_monthly_rows,
)
from tradegrid.operators.sums import (
    AXIS_KEY,
    aggregate_by_month,
    sum_by_cell,
    fill_null_measures,
    totals,
)
from tradegrid.operators.targets import (
    MONTH_CELL_KEY,
    Plan,
    cell_targets,
    plan_shares,
    join_plan_shares,
)
from tradegrid.sources.feeds import union_extracts

# The ``row_kind`` of a cell that has lines; the other kinds are ``town_pad`` and ``basepack_pad``.
TRADED_KIND = "cell"


def _select_cell_metrics(
    cell_sums: DataFrame, kpi: Kpi, grains: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Select ``metrics`` from rows that are already aggregated to one row per period and cell."""
    filled = fill_null_measures(cell_sums, kpi.measures, kpi.null_fill)
    return add_period_labels(
        assign_periods(filled.select("kpi_date", *CELL_KEYS, *metrics), grains)
    )


def _join_cell_targets(cells: DataFrame, plan: Plan, kpi: Kpi) -> DataFrame:
    return (
        cells.join(
            cell_targets(plan).select(*MONTH_CELL_KEY, kpi.target),
            MONTH_CELL_KEY,
            "left",
        )
        if kpi.target
        else cells
    )


def _build_cells_from_arranged(
    feed: Arranged, plan: Plan, kpi: Kpi, grains: Sequence[str]
) -> DataFrame:
    cell_dfs = (
        [_select_cell_metrics(feed.lines, kpi, [DAY], kpi.figures)]
        if DAY in grains
        else []
    )
    if coarser_grains := [grain for grain in grains if grain != DAY]:
        filled = fill_null_measures(get_monthly_rows(feed), kpi.measures, kpi.null_fill)
        grain_sums = [
            (
                _select_cell_metrics(feed.tdps, kpi, [TDP], kpi.measures)
                if grain == TDP and feed.tdps is not None
                else sum_by_cell(filled, kpi.measures, [grain])
            )
            for grain in coarser_grains
        ]
        cell_dfs.append(_join_cell_targets(union_extracts(*grain_sums), plan, kpi))
    return union_extracts(*cell_dfs)


def period_cells(
    feed: Feed, plan: Plan, kpi: Kpi, grains: Sequence[str] | None = None
) -> DataFrame:
    """Sum the KPI's input metrics for each period and cell that has lines. Null cell keys stay null."""
    grains = kpi.checked_grains(grains)
    if isinstance(feed, Arranged):
        return _build_cells_from_arranged(feed, plan, kpi, grains)
    if isinstance(feed, PeriodSums):
        cells = _select_cell_metrics(feed.lines, kpi, grains, kpi.measures)
    else:
        cells = sum_by_cell(
            fill_null_measures(
                get_daily_rows(feed, CELL_KEYS), kpi.measures, kpi.null_fill
            ),
            kpi.measures,
            grains,
        )
    return _join_cell_targets(cells, plan, kpi)


def _sum_traded_targets(
    feed: Feed, plan: Plan, target_col: str, grains: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Sum ``target_col`` per period and ``keys``, over the cells that have lines in that period.

    A bitmask of active days lets each cell be joined to its target once per month instead of once per period.
    """
    traded_cells = aggregate_by_month(
        get_monthly_rows(feed), CELL_KEYS, bit_or("days").alias("days")
    )
    cells = traded_cells.join(
        cell_targets(plan).select(*MONTH_CELL_KEY, target_col), MONTH_CELL_KEY
    )

    def sum_period_target(grain: str, offset: int, day_mask: int) -> Column:
        total = sum_cases(when(col("days").bitwiseAND(day_mask) != 0, col(target_col)))
        return struct(
            lit(grain).alias("grain"),
            lit(offset).alias("offset"),
            total.alias(target_col),
        )

    period_totals = array(
        *[
            sum_period_target(*period)
            for period in month_periods()
            if period[0] in grains
        ]
    )
    monthly = (
        get_daily_rows(cells, keys)
        .groupBy("kpi_month", *keys)
        .agg(period_totals.alias("periods"))
    )
    exploded = monthly.select("kpi_month", *keys, inline("periods")).dropna(
        subset=target_col
    )
    start_date = date_add(to_date(concat("kpi_month", lit("-01"))), col("offset"))
    return add_period_labels(
        exploded.select(*keys, target_col, "grain", start_date.alias("period_start"))
    )


def compute_partial_aggregates(
    feed: Feed, plan: Plan, kpi: Kpi, grains: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Return partial sums of the KPI's input metrics per period and ``keys`` (the axis key, town or empty).

    Only the target needs a cell-level join. Other metrics are summed without a cell-level shuffle.
    """
    filled = fill_null_measures(get_daily_rows(feed, keys), kpi.measures, kpi.null_fill)
    daily_sums = filled.groupBy("kpi_date", *keys).agg(*totals(kpi.measures))
    partials = add_period_labels(assign_periods(daily_sums, grains))
    if kpi.target:
        partials = partials.unionByName(
            _sum_traded_targets(feed, plan, kpi.target, grains, keys),
            allowMissingColumns=True,
        )
    return partials.select(*PERIOD_KEYS, *keys, *kpi.figures)


def _build_padding_rows(feed: Feed, plan: Plan, grains: Sequence[str]) -> DataFrame:
    """Build a padding row, with its plan share, for each planned town or product with no lines in a period.

    This replaces a full outer join of the cells with the plan, which could not be broadcast
    and would shuffle all cells again on the skewed town and product keys.
    """
    daily_keys = get_daily_rows(feed, AXIS_KEY).select("kpi_date", *AXIS_KEY).distinct()
    traded = add_period_labels(assign_periods(daily_keys, grains))
    planned = join_calendar(
        plan_shares(plan),
        get_reporting_periods(get_daily_rows(feed), grains),
        "kpi_month",
        "inner",
    )
    unmatched = planned.join(traded, ["period_name", *AXIS_KEY], "left_anti")
    is_town = col("axis") == "town"
    return unmatched.select(
        *PERIOD_KEYS,
        concat("axis", lit("_pad")).alias("row_kind"),
        when(is_town, col("axis_name")).alias("town"),
        when(is_town, col("bc")).alias("town_bc"),
        when(~is_town, col("axis_name")).alias("basepack"),
        when(~is_town, col("bc")).alias("bp_bc"),
        "category",
    )


def matrix(
    feed: Feed, plan: Plan, kpi: Kpi, grains: Sequence[str] | None = None
) -> DataFrame:
    """Return each period's cells with their sums, KPI value, category and plan shares.

    Planned products and towns without lines get one padding row each, so that the report shows what
    is missing. If the KPI has flags, ``flagged`` marks cells at or below the national value.
    """
    grains = kpi.checked_grains(grains)
    cells = period_cells(feed, plan, kpi, grains)
    flag_cols = []
    if kpi.flags:
        by_period = compute_partial_aggregates(feed, plan, kpi, grains).groupBy(
            "period_name"
        )
        cells = join_calendar(
            cells, by_period.agg(kpi.value(F.sum).alias("national")), "period_name"
        )
        flag_cols = [
            flag_below_benchmark(col(kpi.name), col("national")).alias("flagged")
        ]

    padded = (
        join_plan_shares(cells, plan)
        .withColumns({"row_kind": lit(TRADED_KIND), kpi.name: kpi.value()})
        .unionByName(_build_padding_rows(feed, plan, grains), allowMissingColumns=True)
    )
    return label_unspecified(padded, *CELL_KEYS, "category").select(
        *PERIOD_KEYS,
        "row_kind",
        *CELL_KEYS,
        "category",
        *kpi.columns,
        coalesce_zero("bp_bc").alias("bp_bc"),
        coalesce_zero("town_bc").alias("town_bc"),
        *flag_cols,
    )
