"""Find all pairs of words at edit distance one, using range searches over letter-count vectors.

A substitution moves a word's letter-count vector by an L1 distance of two, and a deletion by a distance of
one. Each vector is therefore queried against the k-d trees for its own length and for one letter fewer. The
top levels of a tree partition the vectors across tasks, and each task builds and searches its own subtree.

Vectors are deduplicated before the search, so anagrams add no search cost. A neighbouring vector determines
which letter to remove and which to add. Letter order is then verified by applying that edit to each word with
the vector and joining on the hash of the result, so the work is per word rather than per pair of words.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    levenshtein,
    monotonically_increasing_id,
    xxhash64,
)

from tradegrid.llm import arrays
from tradegrid.llm.columns import map_blocks
from tradegrid.llm.kd_tree import KdTree
from tradegrid.operators.joins import salted_join
from tradegrid.session import materialize, staged_briefly

# Lowercase ASCII letters, plus the Latin-1 range that contains the accented letters.
LATIN_LETTERS = ascii_lowercase + "".join(map(chr, range(0xC0, 0x100)))

# Vectors are stored sparsely, as their non-zero counts. In an edit, -1 means no letter.
_COUNT_DTYPE = np.dtype([("letter", "<i4"), ("count", "<i4")])
_EDIT_DTYPE = np.dtype([("removed", "<i4"), ("added", "<i4")])
_EDITS_SCHEMA = pa.schema({"vector": pa.binary(), "edits": pa.binary()})
_HASH_BASE = 0x9E3779B97F4A7C15
_BLOCK_SIZE = arrays.MEGABYTE // 4


@dataclass(frozen=True)
class LetterTreeConfig:
    """The ``alphabet`` to count letters over, and k-d tree sizing options, which never affect the result.

    The partition trees are fitted on about ``sample_size`` vectors, targeting ``task_size`` vectors per task.
    Within a task, each leaf holds at most ``leaf_size`` vectors.
    """

    alphabet: str = LATIN_LETTERS
    sample_size: int = 50_000
    task_size: int = 20_000
    leaf_size: int = 3

    def letters_of(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the words' letters as indices into the sorted alphabet, and the word offsets."""
        alphabet = np.array(sorted(map(ord, set(self.alphabet))))
        code_points = np.frombuffer(
            arrays.to_byte_buffers(words)[0].tobytes().decode().encode("utf-32-le"),
            "<u4",
        )
        return alphabet.searchsorted(code_points), arrays.lengths_to_offsets(
            pc.utf8_length(words).to_numpy()
        )

    def dense(self, vectors: pa.Array) -> np.ndarray:
        """Convert packed sparse vectors to a dense count matrix with one row per vector."""
        counts, offsets = _unpack_entries(vectors, _COUNT_DTYPE)
        matrix = np.zeros((len(vectors), len(self.alphabet)), np.int32)
        matrix[arrays.parent_indices(offsets), counts["letter"]] = counts["count"]
        return matrix


class _WordHasher:
    """Polynomial hashes for a block of words. Prefix sums allow hashing an edited word in constant time."""

    def __init__(self, letters: np.ndarray, offsets: np.ndarray):
        self._offsets = offsets
        positions = np.arange(len(letters)) - offsets[arrays.parent_indices(offsets)]
        self._powers = np.cumprod(
            np.full(positions.max(initial=0) + 1, _HASH_BASE, np.uint64)
        )[positions]
        self._sums = np.cumsum(
            np.insert(arrays.splitmix64(letters + 1) * self._powers, 0, 0)
        )

    def unedited(self) -> np.ndarray:
        return np.diff(self._sums[self._offsets]).view(np.int64)

    def edited(
        self, words: np.ndarray, positions: np.ndarray, added: np.ndarray
    ) -> np.ndarray:
        """Hash each of ``words`` after replacing or deleting the letter at the block-relative ``positions``."""
        prefix = self._sums[positions] - self._sums[self._offsets[words]]
        suffix = self._sums[self._offsets[words + 1]] - self._sums[positions + 1]
        shifted_suffix = suffix * np.uint64(pow(_HASH_BASE, -1, 1 << 64))
        replaced_suffix = (
            arrays.splitmix64(added + 1) * self._powers[positions] + suffix
        )
        return (prefix + np.where(added < 0, shifted_suffix, replaced_suffix)).view(
            np.int64
        )


def _unpack_entries(packed: pa.Array, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = arrays.to_byte_buffers(packed)
    return data.view(dtype), offsets // dtype.itemsize


def _pack_entries(
    list_indices: np.ndarray, num_lists: int, dtype: np.dtype, *fields: np.ndarray
) -> pa.Array:
    """Pack entries into one binary value per list. The entries must be sorted by ``list_indices``."""
    offsets = list_indices.searchsorted(np.arange(num_lists + 1))
    return arrays.binary_array(
        np.rec.fromarrays(fields, dtype).view(np.int64), offsets
    ).cast(pa.binary())


def _compute_word_features(trees: LetterTreeConfig, words: pa.Array) -> pa.Array:
    letters, offsets = trees.letters_of(words)
    keys, counts = np.unique(
        arrays.parent_indices(offsets) * len(trees.alphabet) + letters,
        return_counts=True,
    )
    word_indices, letter_indices = np.divmod(keys, len(trees.alphabet))
    vectors = _pack_entries(
        word_indices, len(words), _COUNT_DTYPE, letter_indices, counts
    )
    return pa.StructArray.from_arrays(
        [vectors, _WordHasher(letters, offsets).unedited()], ["vector", "spelling"]
    )


def _fit_partition_trees(
    vectors: DataFrame, trees: LetterTreeConfig
) -> dict[int, KdTree]:
    """Fit a partition tree per word length, on vectors of that length and the longer ones that query it."""
    stride = vectors.count() // trees.sample_size + 1
    sample = (
        vectors.where(xxhash64("vector") % stride == 0)
        .limit(2 * trees.sample_size)
        .toArrow()
    )
    lengths = sample["length"].to_numpy()
    points = trees.dense(sample["vector"].combine_chunks())
    leaf_size = max(trees.task_size // stride, 1)
    partition_trees = {}
    for length in np.union1d(lengths, lengths - 1).tolist():
        tree_points = points[(lengths == length) | (lengths == length + 1)]
        if len(tree_points) > leaf_size:
            partition_trees[length] = KdTree(tree_points, leaf_size)
    return partition_trees


def _assign_vectors_to_boxes(vectors: DataFrame, trees: LetterTreeConfig) -> DataFrame:
    """Replicate each vector to every (``tree``, ``box``) in its search range; ``home`` flags its own box."""
    partition_trees = vectors.sparkSession.sparkContext.broadcast(
        _fit_partition_trees(vectors, trees)
    )

    def assign_boxes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        single_box_tree = KdTree(np.zeros((0, len(trees.alphabet)), np.int32), 1)
        for batch in batches:
            for length in batch["length"].unique().to_pylist():
                packed = batch["vector"].filter(pc.equal(batch["length"], length))
                points = trees.dense(packed)
                home_rows, home_boxes = partition_trees.value.get(
                    length, single_box_tree
                ).boxes_within(points, 0, 0)
                for tree_length, deficit in ((length, 1), (length - 1, 0)):
                    rows, boxes = partition_trees.value.get(
                        tree_length, single_box_tree
                    ).boxes_within(points, 1, deficit)
                    is_home = (boxes == home_boxes[home_rows.argsort()][rows]) & (
                        tree_length == length
                    )
                    columns = (
                        np.full(len(rows), tree_length),
                        boxes,
                        packed.take(rows),
                        is_home,
                    )
                    yield pa.record_batch(
                        list(columns), ["tree", "box", "vector", "home"]
                    )

    return vectors.mapInArrow(
        assign_boxes, "tree long, box long, vector binary, home boolean"
    )


def _search_box(trees: LetterTreeConfig, rows: pa.Table) -> pa.Table:
    """For each vector assigned to a box, find the ``edits`` that turn it into one of the box's ``home`` vectors."""
    packed = rows["vector"].combine_chunks()
    vectors = trees.dense(packed)
    letters = np.flatnonzero(vectors.any(axis=0))
    vectors = np.ascontiguousarray(vectors[:, letters])
    points = vectors[rows["home"].to_numpy()]
    tree = KdTree(points, trees.leaf_size)
    edit_chunks = [np.zeros((3, 0), np.int64)]
    is_same_length = vectors.sum(axis=1) == rows["tree"][0].as_py()
    for query_rows, deficit in (
        (np.flatnonzero(is_same_length), 1),
        (np.flatnonzero(~is_same_length), 0),
    ):
        for query_indices, point_indices in tree.points_within(
            points, vectors[query_rows], 1, deficit
        ):
            difference = vectors[query_rows[query_indices]] - points[point_indices]
            removed = letters[difference.argmax(axis=1)]
            added = np.where(deficit, letters[difference.argmin(axis=1)], -1)
            # Substitutions are found in both directions, so keep only one. This also drops self-matches.
            edit_chunks.append(
                np.stack([query_rows[query_indices], removed, added])[
                    :, added < removed
                ]
            )
    edits = np.concatenate(edit_chunks, axis=1)
    edit_rows, removed, added = edits[:, edits[0].argsort()]
    matched_rows, list_indices = np.unique(edit_rows, return_inverse=True)
    return pa.table(
        [
            packed.take(matched_rows),
            _pack_entries(list_indices, len(matched_rows), _EDIT_DTYPE, removed, added),
        ],
        _EDITS_SCHEMA,
    )


def _apply_edits(
    trees: LetterTreeConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each word's hash (``spelling``) after each edit, applied at each occurrence of the removed letter."""
    for batch in batches:
        letters, offsets = trees.letters_of(batch["word"])
        hasher = _WordHasher(letters, offsets)
        edits, edit_offsets = _unpack_entries(batch["edits"], _EDIT_DTYPE)
        word_indices = arrays.parent_indices(edit_offsets)
        lengths = np.diff(offsets)[word_indices]
        for start, end in arrays.block_bounds(lengths, _BLOCK_SIZE):
            edit_indices = np.repeat(np.arange(start, end), lengths[start:end])
            positions = arrays.concat_ranges(
                offsets[word_indices[start:end]], lengths[start:end]
            )
            # Deleting any letter in a run of equal letters gives the same word, so keep only the first.
            is_duplicate = (
                (edits["added"][edit_indices] < 0)
                & (positions > offsets[word_indices[edit_indices]])
                & (letters[positions] == letters[positions - 1])
            )
            is_valid = (
                letters[positions] == edits["removed"][edit_indices]
            ) & ~is_duplicate
            edited_words = word_indices[edit_indices[is_valid]]
            added = edits["added"][edit_indices[is_valid]]
            yield pa.record_batch(
                {
                    "word_id": batch["word_id"].take(edited_words),
                    "spelling": hasher.edited(edited_words, positions[is_valid], added),
                }
            )


def find_one_edit_pairs(
    words: DataFrame, trees: LetterTreeConfig = LetterTreeConfig()
) -> DataFrame:
    """Return each pair (``word``, ``other``) that differs by one insertion, deletion or substitution, once.

    The ``word`` values in ``words`` must be distinct, non-empty and use only letters from ``trees.alphabet``.
    """
    word = col("word")
    feature_schema = "struct<vector: binary, spelling: long>"
    with_features = words.select(
        word,
        monotonically_increasing_id().alias("word_id"),
        F.length(word).alias("length"),
        map_blocks(
            word, partial(_compute_word_features, trees), feature_schema, _BLOCK_SIZE
        ).alias("description"),
    )

    def search(rows: pa.Table) -> pa.Table:
        return _search_box(trees, rows)

    with (
        staged_briefly(
            with_features.select("word", "word_id", "length", "description.*")
        ) as vocabulary,
        staged_briefly(vocabulary.select("length", "vector").distinct()) as vectors,
    ):
        boxes = _assign_vectors_to_boxes(vectors, trees).groupBy("tree", "box")
        with staged_briefly(
            boxes.applyInArrow(search, "vector binary, edits binary")
        ) as edits:
            word_edits = salted_join(
                vocabulary, edits, ["vector"], word, "inner"
            ).select("word_id", "word", "edits")
            edited_hashes = word_edits.mapInArrow(
                partial(_apply_edits, trees), "word_id long, spelling long"
            )
            hash_matches = edited_hashes.join(
                vocabulary.select("spelling", word.alias("other")), "spelling"
            )
            pairs = hash_matches.join(
                vocabulary.select("word_id", "word"), "word_id"
            ).select("word", "other")
            return materialize(
                pairs.where(levenshtein("word", "other", 1) == 1).distinct()
            )
