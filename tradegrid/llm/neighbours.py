"""Approximate nearest neighbours by cosine similarity, using query-aware LSH (Huang et al., 2015).

Each hash function is a random projection of the unit vectors, stored as a sorted array. A vector
collides with a query if it lies in a window centred on the query's projection. Virtual rehashing
widens all windows with the search radius, without rebuilding the index. Vectors that reach the collision
threshold are scored exactly, and a search stops once its top k lie within the radius.

Vectors are partitioned into cells, and large cells into shards. A query first searches its own cell. The distance
to its k-th neighbour there determines which other cells it must probe, and how wide its windows are in them.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    sqrt,
    xxhash64,
)

from tradegrid.llm import arrays
from tradegrid.llm.vector_cells import cells_within, fit_cells, to_scaled_matrix
from tradegrid.operators.joins import lookup_join
from tradegrid.session import fits_broadcast, materialize, staged_briefly

_SEARCH_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_CELL_KEY = ["dimension", "cell"]
# The maximum Euclidean distance between two unit vectors.
_MAX_UNIT_DISTANCE = 2.0
_ROUNDING_TOLERANCE = 1e-7


@dataclass(frozen=True)
class CollisionCountingConfig:
    """Configuration for the collision-counting index.

    A window's half-width is ``reach`` standard deviations of the projected distance at the current radius, which
    starts at ``first_radius`` and grows by a factor of ``growth``. The collision threshold is ``margin`` binomial
    standard deviations below the expected count for a vector at the radius: a larger margin improves recall but
    verifies more candidates. ``shard_size`` and ``block_size`` are the mean numbers of vectors and queries per task.
    The cells are fitted on a sample of vectors with about ``sample_values`` components in total.
    """

    projections: int = 128
    reach: float = 1.5
    margin: float = 1.0
    first_radius: float = 0.25
    growth: float = 1.25
    shard_size: int = 4096
    block_size: int = 8192
    sample_values: int = 4_000_000
    seed: int = 0

    @property
    def threshold(self) -> int:
        collision_prob = math.erf(self.reach / math.sqrt(2))
        std_dev = math.sqrt(self.projections * collision_prob * (1 - collision_prob))
        return math.ceil(self.projections * collision_prob - self.margin * std_dev)

    def directions(self, dimension: int) -> np.ndarray:
        """Return a (projections, dimension) matrix, built from orthogonal sets to reduce collision count variance."""
        rng = np.random.default_rng(self.seed)
        basis_size = min(dimension, self.projections)
        bases = [
            np.linalg.qr(rng.normal(size=(dimension, basis_size)))[0].T
            for _ in range(0, self.projections, basis_size)
        ]
        return np.vstack(bases)[: self.projections] * math.sqrt(dimension)


class ShardIndex:
    """An index of the sorted projections of one shard's vectors.

    Attributes:
        touched: Number of sorted-array entries scanned by all searches so far.
        verified: Number of exact cosine similarities computed by all searches so far.
    """

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, settings: CollisionCountingConfig
    ):
        self._ids, self._settings = ids, settings
        self._vectors = vectors
        self._norms = np.sqrt((vectors * vectors).sum(axis=1))
        self._directions = settings.directions(vectors.shape[1])
        projected = self._directions @ vectors.T / self._norms
        order = np.argsort(projected, axis=1)
        # Offset the projections by more than the widest window so they can be searched as one sorted array.
        spacing = 4 * (
            math.sqrt(vectors.shape[1]) + settings.reach * _MAX_UNIT_DISTANCE
        )
        self._shifts = np.arange(settings.projections) * spacing
        self._sorted = (
            np.take_along_axis(projected, order, axis=1) + self._shifts[:, None]
        ).ravel()
        self._owners = order.astype(np.min_scalar_type(len(ids))).ravel()
        self.touched = self.verified = 0

    def _entering(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Count how many of the given sorted-array ranges contain each vector."""
        entries = np.concatenate(
            [
                self._owners[start:end]
                for start, end in zip(starts.tolist(), ends.tolist())
            ]
        )
        self.touched += len(entries)
        return np.bincount(entries, minlength=len(self._ids))

    def _nearest(
        self, query_id: int, query: np.ndarray, k: int, limit: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and cosines of one query's top ``k``, counting only new entries as windows widen."""
        settings = self._settings
        norm = math.sqrt((query * query).sum())
        centres = self._directions @ query / norm + self._shifts
        starts = ends = self._sorted.searchsorted(centres)
        collisions = np.zeros(len(self._ids), np.int64)
        is_unverified = self._ids != query_id
        top_indices = np.zeros(0, np.int64)
        scores = np.zeros(0)
        radius = limit if limit < _MAX_UNIT_DISTANCE else settings.first_radius
        while True:
            half_width = settings.reach * radius + _ROUNDING_TOLERANCE
            new_starts, new_ends = self._sorted.searchsorted(
                [centres - half_width, centres + half_width]
            )
            collisions += self._entering(
                np.concatenate([new_starts, ends]), np.concatenate([starts, new_ends])
            )
            starts, ends = new_starts, new_ends

            candidates = np.flatnonzero(
                is_unverified
                & ((collisions >= settings.threshold) | (radius >= _MAX_UNIT_DISTANCE))
            )
            is_unverified[candidates] = False
            self.verified += len(candidates)
            cosines = (self._vectors[candidates] * query).sum(axis=1) / (
                norm * self._norms[candidates]
            )
            top_indices = np.concatenate([top_indices, candidates])
            scores = np.concatenate([scores, cosines])
            order = np.lexsort([self._ids[top_indices], -scores])[:k]
            top_indices = top_indices[order]
            scores = scores[order]
            if len(top_indices) == k:
                limit = min(limit, math.sqrt(max(2 - 2 * scores[-1], 0)))
            if limit <= radius:
                return top_indices, scores
            radius = min(radius * settings.growth, limit)

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        limits: np.ndarray | float = _MAX_UNIT_DISTANCE,
    ) -> pa.Table:
        """Return each query's top ``k`` verified vectors, excluding its own id. ``limits`` caps the search radius."""
        limits = np.broadcast_to(limits, len(queries))
        top_indices, scores = zip(
            *(
                self._nearest(*query_args, k, limit)
                for *query_args, limit in zip(query_ids, queries, limits)
            )
        )
        query_indices = arrays.parent_indices(
            arrays.lengths_to_offsets(list(map(len, top_indices)))
        )
        return pa.table(
            [
                query_ids[query_indices],
                self._ids[np.concatenate(top_indices)],
                np.concatenate(scores),
            ],
            _SEARCH_RESULT_SCHEMA,
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Keep one finite, non-zero ``embedding`` per ``vec_id`` and add its ``dimension``."""

    def is_finite(value: Column) -> Column:
        return coalesce(F.abs(value) < math.inf, lit(False))

    is_valid = forall("embedding", is_finite) & exists(
        "embedding", lambda value: value != 0
    )
    valid_vectors = vectors.where(isnotnull("vec_id") & is_valid)
    deduplicated = valid_vectors.groupBy(
        col("vec_id").cast("long").alias("vec_id")
    ).agg(F.min("embedding").alias("embedding"))
    return deduplicated.withColumn("dimension", F.size("embedding"))


def _matrix(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return rows["vec_id"].to_numpy(), to_scaled_matrix(
        rows["embedding"].combine_chunks()
    )


def _search_cells(
    vectors: DataFrame, probes: DataFrame, k: int, settings: CollisionCountingConfig
) -> DataFrame:
    """Return each query's top ``k`` per shard of its probed cells. A task handles one shard and one query block."""
    sides = {
        "shard": (vectors, settings.shard_size),
        "block": (probes, settings.block_size),
    }
    shard_counts, block_counts = (
        df.groupBy(*_CELL_KEY).agg(
            greatest(F.round(count("*") / size), lit(1)).cast("int").alias(f"{name}s")
        )
        for name, (df, size) in sides.items()
    )
    split_counts = materialize(shard_counts.join(block_counts, _CELL_KEY))

    def assign_to_tasks(side: str, other_side: str) -> DataFrame:
        df = lookup_join(
            sides[side][0],
            split_counts,
            _CELL_KEY,
            col("vec_id"),
            fits_broadcast(split_counts),
        )
        bucket = pmod(xxhash64("vec_id"), f"{side}s")
        other_buckets = sequence(lit(0), col(f"{other_side}s") - 1)
        return df.select(
            *sides[side][0].columns,
            bucket.cast("int").alias(side),
            explode(other_buckets).alias(other_side),
        )

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not len(shard) or not len(block):
            return _SEARCH_RESULT_SCHEMA.empty_table()
        return ShardIndex(*_matrix(shard), settings).search(
            *_matrix(block), k, block["limit"].to_numpy()
        )

    vector_groups, query_groups = (
        assign_to_tasks(*names).groupBy(*_CELL_KEY, *sides)
        for names in (("shard", "block"), ("block", "shard"))
    )
    return vector_groups.cogroup(query_groups).applyInArrow(
        search, "query_id long, vec_id long, score double"
    )


def _best(candidates: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: CollisionCountingConfig = CollisionCountingConfig(),
) -> DataFrame:
    """Find the approximate ``k`` nearest ``vectors`` for each of ``queries``; both have ``vec_id`` and ``embedding``.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact cosine ``score``, with ties broken by the
    smaller id. A query never matches its own id, and returns all candidates if there are fewer than ``k``.
    Only vectors of the same dimension are compared. Rows are dropped if their id is null or their vector
    is null, zero or has a null or non-finite component. Duplicate ids are deduplicated by keeping the
    vector that sorts first. If either input is empty, so is the result. Other columns are ignored. Task memory
    scales with the vector dimension, so lower the shard and block sizes for very high-dimensional vectors.
    """
    with staged_briefly(_filter_valid_vectors(vectors)) as valid_vectors:
        cells = fit_cells(valid_vectors, settings.shard_size, settings.sample_values)
        vectors = materialize(valid_vectors.withColumn("cell", cells_within(cells)[0]))
    own_cell_probes = materialize(
        _filter_valid_vectors(queries).withColumns(
            {"cell": cells_within(cells)[0], "limit": lit(_MAX_UNIT_DISTANCE)}
        )
    )
    own_cell_matches = materialize(
        _best(_search_cells(vectors, own_cell_probes, k, settings), k)
    )

    distance = sqrt(greatest(2 - 2 * col("score"), lit(0.0))).alias("distance")
    kth_distances = own_cell_matches.where(col("rank") == k).select(
        col("query_id").alias("vec_id"), distance
    )
    bounded_probes = own_cell_probes.join(kth_distances, "vec_id", "left").withColumn(
        "limit", least("limit", "distance")
    )
    other_cells = array_remove(cells_within(cells, col("limit")), col("cell"))
    other_cell_matches = _search_cells(
        vectors,
        materialize(bounded_probes.withColumn("cell", explode(other_cells))),
        k,
        settings,
    )
    return _best(own_cell_matches.drop("rank").union(other_cell_matches), k)
