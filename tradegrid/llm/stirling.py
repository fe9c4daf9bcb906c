"""Generalised Stirling numbers: the total weight of all Chinese restaurant process seatings of c customers at t tables.

The recurrence takes O(customers * tables) time, so it is only used to build a lookup table for small inputs.
Larger inputs are computed individually, in constant time per value.
"""

import math

import numpy as np

MAX_TABULATED_CUSTOMERS = 1024

# The contour integral is truncated where its integrand is below exp(-1.3 * (customers - tables)) of the peak.
_MAX_EXCESS_CUSTOMERS = 20
_BISECTION_STEPS = 36
_CONTOUR_STEP, _CONTOUR_TILT = 0.1, np.pi / 8
_BATCH_SIZE = 1000


def log_stirling(max_customers: int, discount: float) -> np.ndarray:
    """Return a table whose entry [c, t] is the log Stirling number for c customers at t tables."""
    table = np.full((max_customers + 1, max_customers + 1), -np.inf)
    np.fill_diagonal(table, 0.0)
    # Track the ratio S(c, t - 1) / S(c, t) for each t. Unlike the raw weights, ratios cannot overflow.
    ratios = np.zeros(max_customers + 1)
    discounts = discount * np.arange(max_customers + 1)
    for customers in range(1, max_customers):
        tables = slice(1, customers + 1)
        growth = ratios[tables] + customers - discounts[tables]
        table[customers + 1, tables] = table[customers, tables] + np.log(growth)
        ratios[2 : customers + 1] *= growth[:-1] / growth[1:]
        ratios[customers + 1] = growth[-1]
    return table


class StirlingNumbers:
    """Stirling numbers for a fixed discount. Small inputs use a lazily built lookup table of at most 8 MB."""

    def __init__(self, discount: float):
        self.discount = discount
        self._triangle = log_stirling(0, discount)

    def triangle(self, max_customers: int) -> np.ndarray:
        """Return a cached ``log_stirling`` table covering at least ``max_customers`` customers."""
        if max_customers >= len(self._triangle):
            self._triangle = log_stirling(max_customers, self.discount)
        return self._triangle

    def log(self, customers: np.ndarray, tables: np.ndarray) -> np.ndarray:
        """Return elementwise log Stirling numbers for inputs of any size with ``1 <= tables <= customers``."""
        log_values = np.empty(len(customers))
        is_small = customers <= MAX_TABULATED_CUSTOMERS
        near_diagonal = customers - tables < _MAX_EXCESS_CUSTOMERS
        log_values[is_small] = self.triangle(customers[is_small].max(initial=0))[
            customers[is_small], tables[is_small]
        ]
        for mask, compute in (
            ~is_small & near_diagonal,
            _log_stirling_by_shared_tables,
        ), (~is_small & ~near_diagonal, _log_stirling_by_contour):
            indices = np.flatnonzero(mask)
            for start in range(0, len(indices), _BATCH_SIZE):
                batch = indices[start : start + _BATCH_SIZE]
                log_values[batch] = compute(
                    customers[batch], tables[batch], self.discount
                )
        return log_values


def _log_associated_stirling(discount: float) -> np.ndarray:
    """Return a table whose entry [j, s] is the log weight of seating j + s customers at s tables with no singletons."""
    table = np.full((_MAX_EXCESS_CUSTOMERS, _MAX_EXCESS_CUSTOMERS), -np.inf)
    table[0, 0] = 0.0
    for excess in range(1, _MAX_EXCESS_CUSTOMERS):
        shared_tables = np.arange(1, excess + 1)
        seated = excess + shared_tables - 1
        log_join_table = table[excess - 1, shared_tables] + np.log(
            seated - discount * shared_tables
        )
        log_new_pair = table[excess - 1, shared_tables - 1] + np.log(
            seated * (1 - discount)
        )
        table[excess, shared_tables] = np.logaddexp(log_join_table, log_new_pair)
    return table


def _log_stirling_by_shared_tables(
    customers: np.ndarray, tables: np.ndarray, discount: float
) -> np.ndarray:
    """Compute log Stirling numbers when most tables are singletons, by summing over the number of shared tables."""
    excess = customers - tables
    k = np.arange(2 * _MAX_EXCESS_CUSTOMERS)
    log_binomials = np.pad(
        np.log((customers[:, None] - k) / (k + 1)).cumsum(axis=1), [(0, 0), (1, 0)]
    )
    log_coefficients = np.take_along_axis(
        log_binomials, excess[:, None] + np.arange(_MAX_EXCESS_CUSTOMERS), axis=1
    )
    return np.logaddexp.reduce(
        log_coefficients + _log_associated_stirling(discount)[excess], axis=1
    )


def _find_saddle_point(
    customers: np.ndarray, tables: np.ndarray, discount: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the real-axis minimum of the ``_log_stirling_by_contour`` integrand and its peak width across the axis."""
    low = np.log((1 - discount) / (2 * customers))
    high = np.log(np.log(customers))
    for _ in range(_BISECTION_STEPS):
        middle = (low + high) / 2
        point = np.exp(middle)
        odds = 1 / np.expm1(point)
        table_size = discount * odds / np.expm1(discount * np.log1p(odds))
        exceeds_target = (tables - 1) * table_size + (
            1 - discount
        ) * odds > customers - 1
        low = np.where(exceeds_target, middle, low)
        high = np.where(exceeds_target, high, middle)
    size_variance = table_size * (1 + (1 - discount) * odds - table_size)
    return point, 1 / np.sqrt(
        (tables - 1) * size_variance + (1 - discount) * odds * (1 + odds)
    )


def _log_stirling_by_contour(
    customers: np.ndarray, tables: np.ndarray, discount: float
) -> np.ndarray:
    """Compute log Stirling numbers from the Cauchy integral of the generating function.

    With f(x) = (1 - (1 - x) ** discount) / discount, the number for c customers and t tables is
    (c - 1)! / (t - 1)! times the coefficient of x ** (c - 1) in f(x) ** (t - 1) * f'(x). The contour is a hyperbola in
    -log(x) that passes through the saddle point and avoids the branch point at zero. The integral is evaluated
    with the trapezoid rule, which converges geometrically here.
    """

    def log_integrand(point: np.ndarray) -> np.ndarray:
        odds = 1 / np.expm1(point)
        # Equivalent to -log1p(odds), which loses precision in NumPy for small complex numbers.
        log_one_minus_x = -np.log1p(
            2 * odds.real + np.abs(odds) ** 2
        ) / 2 - 1j * np.angle(1 + odds)
        log_f = np.log(-np.expm1(discount * log_one_minus_x) / discount)
        return (
            (customers - 1) * point
            + (tables - 1) * log_f
            + (discount - 1) * log_one_minus_x
        )

    saddle, width = _find_saddle_point(customers, tables, discount)
    width = np.minimum(width, 2 * saddle)
    log_peak = log_integrand(saddle).real
    angles = (
        _CONTOUR_TILT
        - 1j
        * np.arange(_CONTOUR_STEP / 2, math.log(160 / (1 - discount)), _CONTOUR_STEP)[
            :, None
        ]
    )
    contour = saddle + width * (np.sin(_CONTOUR_TILT) - np.sin(angles))
    in_principal_strip = contour.imag < np.pi
    samples = np.exp(
        log_integrand(np.where(in_principal_strip, contour, saddle)) - log_peak
    ) * np.cos(angles)
    integral = (
        samples.real.sum(axis=0, where=in_principal_strip)
        * width
        * _CONTOUR_STEP
        / np.pi
    )
    log_gamma = np.vectorize(math.lgamma)
    return log_gamma(customers) - log_gamma(tables) + log_peak + np.log(integral)
