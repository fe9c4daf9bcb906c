"""Gibbs sampling of table counts for the Pitman-Yor Chinese restaurant process.

Predictions depend on the seating arrangement only through each dish's table count, so that count is
sampled directly, for all of the dish's customers at once. Every draw is a deterministic function of a key
and a stream name, so any task can reproduce it and results are unaffected by partitioning or retries.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import xxhash

from tradegrid.llm import arrays
from tradegrid.llm.stirling import StirlingNumbers

MAX_ENUMERATED_CUSTOMERS = 64
_NEWTON_STEPS = 6


@dataclass(frozen=True)
class Draws:
    """Stateless random number generator that derives one value per key from the key and the stream name."""

    keys: np.ndarray
    stream: str

    def __getitem__(self, indices: np.ndarray) -> "Draws":
        return Draws(self.keys[indices], self.stream)

    def uniform(self, name: str) -> np.ndarray:
        seed = np.uint64(xxhash.xxh64_intdigest(f"{self.stream}/{name}".encode()))
        return (
            (arrays.splitmix64(self.keys.astype(np.uint64) ^ seed) >> np.uint64(12))
            + 0.5
        ) / 2.0**52

    def normal(self, name: str) -> np.ndarray:
        radius = np.sqrt(-2 * np.log(self.uniform(f"{name}/radius")))
        return radius * np.cos(2 * np.pi * self.uniform(f"{name}/angle"))

    def gamma(self, shape: np.ndarray) -> np.ndarray:
        """Sample gamma variates for ``shape >= 1`` using Marsaglia and Tsang's rejection method."""
        samples = np.empty(len(shape))
        pending = np.arange(len(shape))
        attempt = 0
        while len(pending):
            rng = self[pending]
            shifted_shape = shape[pending] - 1 / 3
            normal = rng.normal(f"gamma {attempt}")
            cube = np.maximum(1 + normal / np.sqrt(9 * shifted_shape), 1e-100) ** 3
            log_accept_prob = normal**2 / 2 + shifted_shape * (1 - cube + np.log(cube))
            samples[pending] = shifted_shape * cube
            pending = pending[
                np.log(rng.uniform(f"accept {attempt}")) >= log_accept_prob
            ]
            attempt += 1
        return samples


def sample_log_concave(
    log_weight: Callable[[np.ndarray, np.ndarray], np.ndarray],
    max_value: np.ndarray,
    mean: np.ndarray,
    stddev: np.ndarray,
    rng: Draws,
) -> np.ndarray:
    """Sample one integer in ``[1, max_value]`` per row, given a concave ``log_weight(rows, values)``.

    Uses rejection sampling and requires ``max_value >= 3``. A concave function lies below any secant line outside
    that secant's interval, so two secants meeting near ``mean`` give an envelope of four geometric segments, with
    an acceptance rate of about 50%. ``mean`` and ``stddev`` may be approximate: they affect the number of attempts
    but not the sampled distribution.
    """
    pending = np.arange(len(max_value))
    half_width = np.clip(np.ceil(1.5 * stddev), 1, (max_value - 1) // 2).astype(
        np.int64
    )
    centre = np.clip(
        np.rint(mean).astype(np.int64), 1 + half_width, max_value - half_width
    )
    log_left, log_centre, log_right = (
        log_weight(pending, centre + side * half_width) for side in (-1, 0, 1)
    )
    slopes = np.array([log_centre - log_left, log_right - log_centre] * 2) / half_width
    edges = np.array(
        [
            np.ones_like(max_value),
            centre - half_width + 1,
            centre,
            centre + half_width,
            max_value + 1,
        ]
    )

    modes = np.where(slopes > 0, edges[1:] - 1, edges[:-1])
    decay_rates = np.maximum(np.abs(slopes), 1e-100)
    truncated_mass = -np.expm1(-decay_rates * np.diff(edges, axis=0))
    log_peaks = np.where(truncated_mass > 0, slopes * (modes - centre), -np.inf)
    cum_mass = (
        np.exp(log_peaks - log_peaks.max(axis=0))
        * truncated_mass
        / -np.expm1(-decay_rates)
    ).cumsum(axis=0)

    samples, attempt = np.empty_like(max_value), 0
    while len(pending):
        pending_rng = rng[pending]
        segment = (
            cum_mass[:, pending]
            < cum_mass[-1, pending] * pending_rng.uniform(f"piece {attempt}")
        ).sum(axis=0), pending
        steps = (
            -np.log1p(
                -truncated_mass[segment] * pending_rng.uniform(f"steps {attempt}")
            )
            / decay_rates[segment]
        ).astype(np.int64)
        proposals = np.clip(
            modes[segment] + np.where(slopes[segment] > 0, -steps, steps),
            1,
            max_value[pending],
        )
        log_envelope = log_centre[pending] + slopes[segment] * (
            proposals - centre[pending]
        )
        samples[pending] = proposals
        pending = pending[
            np.log(pending_rng.uniform(f"keep {attempt}"))
            >= log_weight(pending, proposals) - log_envelope
        ]
        attempt += 1
    return samples


@dataclass(frozen=True)
class RestaurantLevel:
    """Pitman-Yor parameters shared by all restaurants at one level of the hierarchy."""

    discount: float
    strength: float

    def __post_init__(self):
        if not (0 < self.discount < 1 and self.strength > 0):
            raise ValueError(
                "the discount must lie between 0 and 1, and the strength above 0"
            )

    @cached_property
    def _stirling(self) -> StirlingNumbers:
        return StirlingNumbers(self.discount)

    def predict(self, customers, tables, total_customers, total_tables, parent_prob):
        """Return the predictive probability of a dish, given its probability in the parent restaurant."""
        new_table_mass = (self.strength + self.discount * total_tables) * parent_prob
        return (customers - self.discount * tables + new_table_mass) / (
            self.strength + total_customers
        )

    def draw_appetite(self, total_tables: np.ndarray, rng: Draws) -> np.ndarray:
        """Sample each restaurant's auxiliary new-table weight, given which its dishes are independent."""
        return self.discount * rng.gamma(
            self.strength / self.discount + np.maximum(total_tables, 1)
        )

    def draw_tables(
        self, customers: np.ndarray, weight: np.ndarray, rng: Draws
    ) -> np.ndarray:
        """Sample each dish's table count, where each table multiplies the seating probability by ``weight``.

        Every count is drawn from its exact conditional distribution. Dishes with few customers use enumeration;
        the rest use rejection sampling, so the cost per dish does not grow with its customer count.
        """
        tables = np.minimum(customers, 1)
        multi_customer = np.flatnonzero(customers > 1)
        capped_counts = np.minimum(
            customers[multi_customer], MAX_ENUMERATED_CUSTOMERS + 1
        ).astype(np.uint16)
        order = np.argsort(capped_counts, kind="stable")
        log_stirling = self._stirling.triangle(MAX_ENUMERATED_CUSTOMERS)
        for dishes in np.split(
            multi_customer[order], arrays.run_offsets(capped_counts[order])
        )[1:-1]:
            num_customers = customers[dishes[0]]
            if num_customers > MAX_ENUMERATED_CUSTOMERS:
                tables[dishes] = self._draw_many(
                    customers[dishes], weight[dishes], rng[dishes]
                )
                continue
            table_counts = np.arange(1, num_customers + 1)[:, None]
            log_weights = log_stirling[
                num_customers, table_counts
            ] + table_counts * np.log(weight[dishes])
            cum_weights = np.exp(
                np.maximum(log_weights - log_weights.max(axis=0), -50)
            ).cumsum(axis=0)
            tables[dishes] += (
                cum_weights < cum_weights[-1] * rng[dishes].uniform("tables")
            ).sum(axis=0)
        return tables

    def _draw_many(
        self, customers: np.ndarray, weight: np.ndarray, rng: Draws
    ) -> np.ndarray:
        def log_weight(dishes: np.ndarray, tables: np.ndarray) -> np.ndarray:
            return self._stirling.log(customers[dishes], tables) + tables * np.log(
                weight[dishes]
            )

        return sample_log_concave(
            log_weight, customers, *self._rough_moments(customers, weight), rng
        )

    def _rough_moments(
        self, customers: np.ndarray, weight: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Approximate the mean and standard deviation of each dish's table count."""
        # Solve for the logit of the saddle point x, where weight * x * (1 - x) ** (discount - 1) = customers.
        target = logit = np.log(customers / weight)
        for _ in range(_NEWTON_STEPS):
            softplus = np.logaddexp(0, logit)
            slope = 1 - self.discount * np.exp(logit - softplus)
            logit = logit - (logit - self.discount * softplus - target) / slope
        log_complement = -np.logaddexp(0, logit)
        complement = np.exp(log_complement)
        mean = -weight / self.discount * np.expm1(self.discount * log_complement)
        variance = mean - customers * complement / (
            1 - self.discount * (1 - complement)
        )
        # The first customer always opens a table.
        return 1 + mean * (1 - 1 / customers), np.sqrt(np.maximum(variance, 0))
