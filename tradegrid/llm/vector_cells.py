"""Voronoi cells on the unit sphere, used to partition vectors and route queries only to cells that may match."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, xxhash64

from tradegrid.llm import arrays

_SAMPLES_PER_CELL = 32
_LLOYD_STEPS = 8
_ROWS_PER_BATCH = 1024
_ROUNDING_TOLERANCE = 1e-6


def to_scaled_matrix(embeddings: pa.Array) -> np.ndarray:
    """Stack equal-length lists as rows, each scaled by a power of two, which is exact and keeps squares in range."""
    vectors = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _fit_centroids(unit_vectors: np.ndarray, k: int) -> np.ndarray:
    """Fit up to ``k`` centroids with spherical k-means."""
    centroids, batches = np.unique(unit_vectors[:k], axis=0), np.array_split(
        unit_vectors, len(unit_vectors) // _ROWS_PER_BATCH + 1
    )
    for _ in range(_LLOYD_STEPS):
        sums = centroids * _ROUNDING_TOLERANCE
        np.add.at(
            sums,
            np.concatenate([(batch @ centroids.T).argmax(axis=1) for batch in batches]),
            unit_vectors,
        )
        centroids = _l2_normalize(sums)
    return centroids


def fit_cells(vectors: DataFrame, cell_size: int, sample_values: int) -> Broadcast:
    """Fit and broadcast centroids per dimension, with about ``cell_size`` vectors each if the sample allows.

    The sample holds about ``sample_values`` vector components in total. The centroids only affect partitioning.
    """
    stride = (vectors.agg(F.sum("dimension")).first()[0] or 0) // sample_values + 1
    hashed_df = vectors.withColumn("lot", xxhash64("vec_id", lit("sample")))
    sample = hashed_df.where(col("lot") % stride == 0).toArrow().sort_by("lot")
    centroids_by_dim = {}
    for dimension in sample["dimension"].unique().to_pylist():
        embeddings = (
            sample["embedding"]
            .filter(sample["dimension"].to_numpy() == dimension)
            .combine_chunks()
        )
        num_cells = min(
            len(embeddings) * stride // cell_size + 1,
            len(embeddings) // _SAMPLES_PER_CELL,
        )
        if num_cells > 1:
            centroids_by_dim[dimension] = _fit_centroids(
                _l2_normalize(to_scaled_matrix(embeddings)), num_cells
            )
    return vectors.sparkSession.sparkContext.broadcast(centroids_by_dim)


def _find_cells_in_radius(
    centroids_by_dim: Mapping[int, np.ndarray], embeddings: pa.Array, radii: pa.Array
) -> pa.Array:
    dimensions = embeddings.value_lengths().to_numpy()
    radii = radii.to_numpy(zero_copy_only=False)
    nearest_cells = np.zeros(len(embeddings), np.int64)
    row_chunks = [np.arange(len(embeddings))]
    cell_chunks = []
    for dimension in centroids_by_dim.keys() & set(dimensions.tolist()):
        centroids = centroids_by_dim[dimension]
        indices = np.flatnonzero(dimensions == dimension)
        for batch in np.array_split(indices, len(indices) // _ROWS_PER_BATCH + 1):
            cosines = (
                _l2_normalize(to_scaled_matrix(embeddings.take(batch))) @ centroids.T
            )
            nearest_cells[batch] = cosines.argmax(axis=1)
            # The search radius overlaps another cell only if it crosses the hyperplane bisecting the two centroids.
            centroid_distances = np.sqrt(
                np.maximum(2 - 2 * centroids[nearest_cells[batch]] @ centroids.T, 0)
            )
            crosses_boundary = (
                cosines.max(axis=1, keepdims=True) - cosines
                <= radii[batch, None] * centroid_distances + _ROUNDING_TOLERANCE
            )
            crosses_boundary[np.arange(len(batch)), nearest_cells[batch]] = False
            row_idx, cell_idx = np.nonzero(crosses_boundary)
            row_chunks.append(batch[row_idx])
            cell_chunks.append(cell_idx)
    row_ids = np.concatenate(row_chunks)
    cells_by_row = np.concatenate([nearest_cells, *cell_chunks])[
        row_ids.argsort(kind="stable")
    ]
    return pa.ListArray.from_arrays(
        arrays.lengths_to_offsets(np.bincount(row_ids)).astype(np.int32), cells_by_row
    )


def cells_within(centroids: Broadcast, radius: Column | None = None) -> Column:
    """Return the cell of each row's ``embedding``, followed by other cells within ``radius`` of its unit vector."""

    def find_cells(embeddings: pa.Array, radii: pa.Array) -> pa.Array:
        return _find_cells_in_radius(centroids.value, embeddings, radii)

    return arrow_udf(find_cells, "array<long>")("embedding", lit(radius).cast("double"))
