"""Column expressions for sums, ratios and thresholds.

Quantities are summed as exact decimals and divided once, so results are deterministic regardless
of partitioning.
"""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    try_divide,
    try_mod,
    try_multiply,
    when,
)

CASES_TYPE = "decimal(38,6)"
VALUE_TYPE = "decimal(38,12)"

# A day is low-fill if its fill rate is below the threshold; values below the floor are too small to flag.
LOW_FILL_THRESHOLD = 0.90
FLAG_FLOOR = 0.001

# Mathematically equal ratios computed from different sums can differ by floating-point rounding error.
_TIE_TOLERANCE = 1e-15


def sum_cases(quantity: Column | str) -> Column:
    """Sum a quantity in cases as an exact decimal; null if there are no non-null values."""
    return F.sum(quantity).cast(CASES_TYPE)


def sum_value(value: Column | str) -> Column:
    """Sum a plan value as an exact decimal; null if there are no non-null values."""
    return F.sum(value).cast(VALUE_TYPE)


def coalesce_zero(number: Column | str) -> Column:
    """Replace null with a zero of the same type."""
    return coalesce(number, lit(0))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles; null if the denominator is zero or null."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def prorate_value(cases: Column, value: Column, base_cases: Column) -> Column:
    """Compute ``cases * value / base_cases`` as a double; null if the divisor is zero or null.

    Uses scaled integer division with a remainder, so mathematically equal results from different sums
    give identical doubles. Falls back to floating point only if the product exceeds 38 digits.
    """
    case_scale, value_scale = 10**6, 10**12

    def to_scaled_int(number: Column, scale: int) -> Column:
        return try_multiply(number, lit(scale)).try_cast("decimal(38,0)")

    product = try_multiply(
        to_scaled_int(cases, case_scale), to_scaled_int(value, value_scale)
    )
    divisor = to_scaled_int(base_cases, case_scale)
    remainder = try_mod(product, divisor)
    scaled_result = try_divide(product - remainder, divisor).cast(
        "double"
    ) + safe_ratio(remainder, divisor)
    return coalesce(scaled_result / value_scale, cases * safe_ratio(value, base_cases))


def contribution_share(part: Column, total: Column) -> Column:
    """Return ``part`` as a share of ``total``; 0 if either is null or the total is zero."""
    return coalesce_zero(safe_ratio(part, total))


def below_threshold(numerator: Column, denominator: Column, threshold: float) -> Column:
    """Check whether the ratio is strictly below ``threshold``; null if the ratio is undefined.

    Cross-multiplies to avoid rounding error, so a ratio exactly on the threshold is never below it.
    """
    threshold_fraction = Fraction(str(threshold))
    left = numerator * threshold_fraction.denominator
    right = denominator * threshold_fraction.numerator
    return when(denominator > 0, left < right).when(denominator < 0, left > right)


def is_low_fill(threshold: float = LOW_FILL_THRESHOLD) -> Column:
    """Check whether a row's fill rate, ``inv_qty / ord_qty``, is below ``threshold``."""
    return below_threshold(col("inv_qty"), col("ord_qty"), threshold)


def flag_below_benchmark(
    value: Column, benchmark: Column, floor: float = FLAG_FLOOR
) -> Column:
    """Check ``floor <= value <= benchmark`` within floating-point tolerance; false if either column is null."""
    upper_bound = benchmark + _TIE_TOLERANCE * (F.abs(benchmark) + 1)
    return coalesce(value.between(floor - _TIE_TOLERANCE, upper_bound), lit(False))
