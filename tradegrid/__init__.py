"""Distribution KPIs for every product and town, computed and published with Spark."""

from tradegrid.kpis import ACHIEVEMENT, FILL_RATE, KPIS, MIX_QUALITY, STOCK, Kpi
from tradegrid.sources.inputs import Inputs

__all__ = ["ACHIEVEMENT", "FILL_RATE", "KPIS", "MIX_QUALITY", "STOCK", "Inputs", "Kpi"]
