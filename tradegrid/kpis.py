"""Definitions of the four KPIs. Every report operator takes a ``Kpi``, so adding a KPI only needs a new instance."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import col

from tradegrid.functions.periods import DAY, GRAINS
from tradegrid.functions.quantities import safe_ratio

ORDERS = "order_invoice"
REPLENISHMENT = "replenishment"
ORDER_QUANTITIES = ("ord_qty", "inv_qty")
REPLENISHMENT_QUANTITIES = ("proposed_qty", "norm_qty", "stock")
QUANTITIES_BY_FEED = {ORDERS: ORDER_QUANTITIES, REPLENISHMENT: REPLENISHMENT_QUANTITIES}


@dataclass(frozen=True)
class Kpi:
    """A KPI definition. At every aggregation level the KPI is computed from sums, never as a mean of ratios.

    Attributes:
        name: The KPI's name, also used as its column name in reports.
        feed: The source feed.
        measures: The feed's quantity columns to sum.
        formula: Computes the KPI from the summed ``figures``, passed in order.
        target: The plan quantity that the KPI is measured against. Targets are monthly, so they
            are joined after aggregation and are never prorated.
        null_fill: The value that replaces null quantities in period reports; ``None`` ignores nulls.
            Trends and benchmarks always ignore them.
        gap: The placeholder for missing values in wide layouts; ``None`` leaves them null.
        grains: The supported time grains.
        flags: Whether values at or below the benchmark are flagged.
    """

    name: str
    feed: str
    measures: tuple[str, ...]
    formula: Callable[..., Column]
    target: str | None = None
    null_fill: Decimal | None = None
    gap: float | None = -0.01
    grains: tuple[str, ...] = GRAINS
    flags: bool = True

    @property
    def figures(self) -> tuple[str, ...]:
        """The formula's input columns: the measures, then the target if there is one."""
        return (*self.measures, self.target) if self.target else self.measures

    @property
    def columns(self) -> tuple[str, ...]:
        """The report's value columns: the figures, then the KPI unless it is already one of them."""
        return tuple(dict.fromkeys((*self.figures, self.name)))

    def value(self, resolve_column: Callable[[str], Column] = col) -> Column:
        """Build the KPI expression, using ``resolve_column`` to map each input name to a column."""
        return self.formula(*map(resolve_column, self.figures))

    def checked_grains(self, grains: Sequence[str] | None) -> tuple[str, ...]:
        """Validate and deduplicate the requested grains, defaulting to all supported grains."""
        grains = self.grains if grains is None else tuple(dict.fromkeys(grains))
        if not grains or not set(grains) <= set(self.grains):
            raise ValueError(
                f"{self.name} can be reported by {self.grains}, not by {grains}"
            )
        return grains


FILL_RATE = Kpi(
    name="fill_rate",
    feed=ORDERS,
    measures=ORDER_QUANTITIES,
    formula=lambda ordered, invoiced: safe_ratio(invoiced, ordered),
    null_fill=Decimal("-0.01"),
)

MIX_QUALITY = Kpi(
    name="mix_quality",
    feed=REPLENISHMENT,
    measures=("proposed_qty", "norm_qty"),
    formula=lambda proposed, norm: 1 - safe_ratio(proposed, norm),
    null_fill=Decimal("-0.01"),
)

ACHIEVEMENT = Kpi(
    name="achievement",
    feed=ORDERS,
    measures=("inv_qty",),
    formula=safe_ratio,
    target="tgt_cs",
    null_fill=Decimal(0),
)

# Stock is a daily snapshot, so it can't be summed across days.
STOCK = Kpi(
    name="stock",
    feed=REPLENISHMENT,
    measures=("stock",),
    formula=lambda on_hand: on_hand,
    gap=-1.0,
    grains=(DAY,),
    flags=False,
)

KPIS = {kpi.name: kpi for kpi in (FILL_RATE, MIX_QUALITY, ACHIEVEMENT, STOCK)}


def measures_by_feed(kpis: Iterable[Kpi]) -> dict[str, list[str]]:
    """Map each source feed of ``kpis`` to the sorted list of measures they need from it."""
    measures: dict[str, set[str]] = {}
    for kpi in kpis:
        measures.setdefault(kpi.feed, set()).update(kpi.measures)
    return {feed: sorted(names) for feed, names in measures.items()}
