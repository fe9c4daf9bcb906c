"""Exact Jaccard similarity checks on the full shingle sets of near-duplicate candidates."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode

from tradegrid.llm import arrays
from tradegrid.llm.columns import map_blocks
from tradegrid.llm.shingle_sets import ShingleSets
from tradegrid.operators.joins import salted_join

_EDGE_SCHEMA = pa.schema({"a": pa.int64(), "b": pa.int64()})


def _meets_jaccard_threshold(
    intersection_sizes: np.ndarray, summed_sizes: np.ndarray, percent: int
) -> np.ndarray:
    return 100 * intersection_sizes >= percent * (summed_sizes - intersection_sizes)


def _filter_similar_pairs(
    width: int, percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    text_columns = ["node_text", "partner_text"]
    for batch in batches:
        sizes = sum(
            np.diff(arrays.to_byte_buffers(batch[column])[1]) for column in text_columns
        )
        for start, end in arrays.block_bounds(sizes, arrays.MEGABYTE):
            block = batch[start:end]
            codes, distinct_texts = arrays.factorize(
                pa.concat_arrays([block[column] for column in text_columns])
            )
            sets = ShingleSets(distinct_texts, width)
            pair_indices = codes.reshape(2, -1)
            is_similar = _meets_jaccard_threshold(
                np.array(sets.overlaps(*pair_indices)),
                np.diff(sets.offsets)[pair_indices].sum(axis=0),
                percent,
            )
            yield block.drop_columns(text_columns).filter(is_similar)


def _find_spanning_edges(tile: pa.Table, width: int, percent: int) -> pa.Table:
    sets = ShingleSets(tile["text"].combine_chunks(), width)
    is_query = tile["asks"].to_numpy()
    sizes = np.diff(sets.offsets)
    components = tile["component"].to_numpy().copy()
    edges = []
    for query in np.flatnonzero(is_query):
        is_candidate = ~is_query & (components != components[query])
        if is_candidate.any():
            is_similar = _meets_jaccard_threshold(
                sets.overlaps_with_all(query), sizes + sizes[query], percent
            )
            matched_components = np.unique(components[is_candidate & is_similar])
            edges += [
                {"a": components[query], "b": other} for other in matched_components
            ]
            components[np.isin(components, matched_components)] = components[query]
    return pa.Table.from_pylist(edges, _EDGE_SCHEMA)


@dataclass(frozen=True)
class CandidateSets:
    """Sets of ``width``-word shingles. Two sets are similar if their Jaccard similarity is at least ``percent`` percent.

    ``texts`` holds the ``text`` and shingle set ``size`` of each ``node``. Texts are stored instead of hashed sets
    because they are smaller and allow exact comparison.
    """

    texts: DataFrame
    width: int
    percent: int

    def similar_pairs(self, pairs: DataFrame) -> DataFrame:
        """Filter ``pairs`` to the rows whose ``node`` and ``partner`` are similar."""
        with_texts = pairs
        for join_key, salt_col in (("node", "partner"), ("partner", "node")):
            text_lookup = self.texts.select(
                col("node").alias(join_key), col("text").alias(f"{join_key}_text")
            )
            with_texts = salted_join(
                with_texts, text_lookup, [join_key], col(salt_col), "inner"
            )
        with_texts = with_texts.select(*pairs.columns, "node_text", "partner_text")
        return with_texts.mapInArrow(
            partial(_filter_similar_pairs, self.width, self.percent), pairs.schema
        )

    def elements(self, nodes: DataFrame) -> DataFrame:
        """Explode the sets of ``nodes`` into one row per shingle: ``node``, set ``size`` and hashed ``element``."""
        width = self.width

        def hash_shingles(block: pa.Array) -> pa.Array:
            sets = ShingleSets(block, width)
            return pa.ListArray.from_arrays(
                sets.offsets.astype(np.int32), sets.hashes.view(np.int64)
            )

        hashes = map_blocks(col("text"), hash_shingles, "array<long>", arrays.MEGABYTE)
        return self.texts.join(nodes, "node", "left_semi").select(
            "node", "size", explode(hashes).alias("element")
        )

    def spanning_links(self, tiles: DataFrame) -> DataFrame:
        """Within each ``tile``, compare every query ``node`` (``asks`` is true) with the non-query nodes.

        Returns only the edges (``a``, ``b``) between ``component`` ids that are needed to connect all similar nodes.
        """
        width, percent = self.width, self.percent

        def find_tile_edges(tile: pa.Table) -> pa.Table:
            return _find_spanning_edges(tile, width, percent)

        with_texts = tiles.join(self.texts.select("node", "text").hint("merge"), "node")
        return with_texts.groupBy("tile").applyInArrow(
            find_tile_edges, "a long, b long"
        )
