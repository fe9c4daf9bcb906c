"""A k-d tree over count vectors, with level-by-level construction and batched range queries.

Ranges are one-sided L1 distances. A query's *surplus* over a point is ``sum(max(query - point, 0))`` and its
*deficit* is ``sum(max(point - query, 0))``. The two add up to the L1 distance.
"""

from collections.abc import Iterator

import numpy as np

from tradegrid.llm import arrays

_UNBOUNDED = np.iinfo(np.int32).max
_QUERY_BATCH_SIZE = 1024


class KdTree:
    """Partitions the whole space into boxes of at most ``leaf_size`` points, unless a box's points are identical.

    Attributes:
        compared: Running count of the (query, point) pairs that searches could not prune by bounding box.
    """

    def __init__(self, points: np.ndarray, leaf_size: int):
        self.compared = 0
        self._leaf_of = np.zeros(len(points), np.int64)
        point_ids = np.arange(len(points))
        sizes = np.array([len(points)])
        first_node = 0
        levels = []
        low = np.zeros((1, points.shape[1]), np.int32)
        high = np.full_like(low, _UNBOUNDED)
        while len(sizes):
            nodes = np.arange(len(sizes))
            offsets = arrays.lengths_to_offsets(sizes)
            values = points[point_ids]
            point_nodes = arrays.parent_indices(offsets)
            means = arrays.list_sums(values, offsets) / np.maximum(sizes, 1)[:, None]
            axis = arrays.list_sums(
                np.abs(values - means[point_nodes]), offsets
            ).argmax(axis=1)
            threshold = means[nodes, axis].astype(np.int32)
            is_right = (
                values[np.arange(len(values)), axis[point_nodes]]
                > threshold[point_nodes]
            )
            is_split = (sizes > leaf_size) & (arrays.list_sums(is_right, offsets) > 0)
            child_offset = 2 * (np.cumsum(is_split) - 1)
            left_child = np.where(is_split, first_node + len(nodes) + child_offset, 0)
            levels.append(
                (left_child, axis, threshold, low[nodes, axis], high[nodes, axis])
            )

            self._leaf_of[point_ids] = first_node + point_nodes
            children = (child_offset[point_nodes] + is_right)[is_split[point_nodes]]
            point_ids = point_ids[is_split[point_nodes]][
                np.argsort(children, kind="stable")
            ]
            sizes = np.bincount(children)
            low, high = (
                np.repeat(bounds[is_split], 2, axis=0) for bounds in (low, high)
            )
            high[child_offset[is_split], axis[is_split]] = threshold[is_split]
            low[child_offset[is_split] + 1, axis[is_split]] = threshold[is_split] + 1
            first_node += len(nodes)
        # Per node: left child (0 for a leaf), split axis, split threshold, and the box's bounds along that axis.
        self._left, self._axis, self._cut, self._low, self._high = map(
            np.concatenate, zip(*levels)
        )

    def boxes_within(
        self, queries: np.ndarray, max_surplus: int, max_deficit: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, leaf) index pairs for which the leaf's box intersects the query's range.

        If both limits are zero, each query matches exactly one leaf.
        """
        query_ids = np.arange(len(queries))
        nodes, surplus, deficit = np.zeros((3, len(queries)), np.int64)
        matches = [(query_ids[:0], nodes[:0])]
        while len(query_ids):
            is_inner = self._left[nodes] > 0
            matches.append((query_ids[~is_inner], nodes[~is_inner]))
            query_ids, nodes, surplus, deficit = (
                query_ids[is_inner],
                nodes[is_inner],
                surplus[is_inner],
                deficit[is_inner],
            )
            # A child's box differs from its parent's in only one bound, so the distance is updated incrementally.
            value, threshold, left_child = (
                queries[query_ids, self._axis[nodes]],
                self._cut[nodes],
                self._left[nodes],
            )
            left_surplus = surplus + np.maximum(
                np.minimum(value, self._high[nodes]) - threshold, 0
            )
            right_deficit = deficit + np.maximum(
                threshold + 1 - np.maximum(value, self._low[nodes]), 0
            )
            visit_left, visit_right = (
                left_surplus <= max_surplus,
                right_deficit <= max_deficit,
            )
            query_ids, nodes, surplus, deficit = (
                np.concatenate([left[visit_left], right[visit_right]])
                for left, right in (
                    (query_ids, query_ids),
                    (left_child, left_child + 1),
                    (left_surplus, surplus),
                    (deficit, right_deficit),
                )
            )
        return tuple(map(np.concatenate, zip(*matches)))

    def points_within(
        self,
        points: np.ndarray,
        queries: np.ndarray,
        max_surplus: int,
        max_deficit: int,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all in-range (query, point) index pairs in batches. ``points`` must be those the tree was built on."""
        leaf_order = np.argsort(self._leaf_of, kind="stable")
        sizes = np.bincount(self._leaf_of, minlength=len(self._left))
        offsets = arrays.lengths_to_offsets(sizes)
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            query_ids, leaves = self.boxes_within(
                queries[start : start + _QUERY_BATCH_SIZE], max_surplus, max_deficit
            )
            query_ids = np.repeat(start + query_ids, sizes[leaves])
            point_ids = leaf_order[arrays.concat_ranges(offsets[leaves], sizes[leaves])]
            self.compared += len(point_ids)
            difference = queries[query_ids] - points[point_ids]
            surplus = np.maximum(difference, 0).sum(axis=1)
            in_range = (surplus <= max_surplus) & (
                surplus - difference.sum(axis=1) <= max_deficit
            )
            yield query_ids[in_range], point_ids[in_range]
