"""Reporting calendar helpers.

A period is a day (``2024-02-05``), a ten-day period (``2024-02-TDP1`` to ``-TDP3``: days 1-10,
11-20 and 21 onwards) or a month to date (``2024-02-MTD``).
"""

from datetime import date, datetime
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    call_function,
    concat,
    concat_ws,
    date_add,
    dayofmonth,
    expr,
    floor,
    inline,
    least,
    length,
    lit,
    substring,
    to_date,
    trunc,
    when,
)

DAY, TDP, MTD = "day", "tdp", "mtd"
GRAINS = (DAY, TDP, MTD)
TDP_LENGTH = 10
TDP_OFFSETS = (0, 10, 20)

# The columns that identify a period; the month is the join key to the plan table.
PERIOD_KEYS = ("kpi_month", "period_name")


def _to_iso_date_string(day: Column | str) -> Column:
    # Unlike a bare cast, concat_ws is non-nullable. Joins on months and period names therefore push
    # no IsNotNull filters down to the fact rows, where they would be expensive and would prevent
    # exchange reuse between branches of the query plan.
    return concat_ws("", to_date(day).cast("string"))


def month_of(day: Column | str) -> Column:
    """Return the month of a date column as ``yyyy-MM``."""
    return substring(_to_iso_date_string(day), 1, 7)


def date_literal(day: date | str | None) -> Column:
    """Convert a Python date or ISO date string to a date literal; ``None`` becomes null."""
    return lit(day and str(day)).cast("date")


def timestamp_ntz_literal(timestamp: datetime | str | None) -> Column:
    """Like ``date_literal``, but for a timestamp without a time zone."""
    return lit(timestamp and str(timestamp)).cast("timestamp_ntz")


def month_name(day: date | str) -> str:
    """Return the month of a Python date or ISO date string as ``yyyy-MM``, like ``month_of``."""
    return str(day)[:7]


def period_start(day: Column, grain: str) -> Column:
    """Return the start date of the period that contains ``day`` at the given grain."""
    if grain == DAY:
        return day
    month_start = trunc(day, "month")
    if grain == MTD:
        return month_start
    if grain == TDP:
        day_offset = dayofmonth(day) - 1
        return date_add(
            month_start,
            least(day_offset - day_offset % TDP_LENGTH, lit(TDP_OFFSETS[-1])),
        )
    raise ValueError(f"unknown grain {grain!r}; expected one of {GRAINS}")


def period_name(start: Column, grain: Column) -> Column:
    """Return the name of the period that begins on ``start`` at the given grain."""
    tdp_no = floor(dayofmonth(start) / TDP_LENGTH) + 1
    suffix = when(grain == MTD, "MTD").otherwise(
        concat(lit("TDP"), tdp_no.cast("string"))
    )
    return when(grain == DAY, _to_iso_date_string(start)).otherwise(
        concat_ws("-", month_of(start), suffix)
    )


def get_period_name(grain: str, day: str) -> str:
    """Return the name of the period that contains an ISO date at the given grain."""
    tdp_no = sum(offset < int(day[-2:]) for offset in TDP_OFFSETS)
    return {
        DAY: day,
        TDP: f"{month_name(day)}-TDP{tdp_no}",
        MTD: f"{month_name(day)}-MTD",
    }[grain]


def grain_of(name: str) -> str:
    """Infer the grain from a period name."""
    return MTD if name.endswith("-MTD") else TDP if "-TDP" in name else DAY


def day_bitmask(day: Column | str) -> Column:
    """Return a bitmask with bit *n* set for day *n* of the month.

    Aggregating these with ``bit_or`` packs a set of days into one long. Unlike a window or a
    collected list, this is reduced by partial aggregation before the shuffle.
    """
    return call_function("shiftleft", lit(1).cast("long"), dayofmonth(day))


def month_periods() -> list[tuple[str, int, int]]:
    """Return ``(grain, offset from the 1st, day bitmask)`` for every possible period of a month."""
    spans = [
        *((DAY, offset, offset + 1) for offset in range(31)),
        *((TDP, *span) for span in pairwise((*TDP_OFFSETS, 31))),
        (MTD, 0, 31),
    ]
    return [(grain, start, (2 << end) - (2 << start)) for grain, start, end in spans]


def explode_month_periods() -> Column:
    """Explode to one row per possible period, with its ``grain``, ``offset`` from the 1st and ``period_days`` mask."""
    structs_sql = ", ".join(
        f"('{grain}', {offset}, {days}L)" for grain, offset, days in month_periods()
    )
    return inline(expr(f"array({structs_sql})")).alias("grain", "offset", "period_days")


def run_ending_on(days: Column, last_day: Column | str) -> Column:
    """Return the length of the streak of consecutive days in the bitmask ``days`` that ends on ``last_day``."""
    # Bit 0 is never set, so there is always a gap to count from.
    gaps = bitwise_not(days).bitwiseAND(day_bitmask(last_day) * 2 - 1)
    last_gap = length(F.bin(gaps)) - 1
    return dayofmonth(last_day) - last_gap
