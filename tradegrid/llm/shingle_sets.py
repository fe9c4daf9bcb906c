"""Word shingle sets for a batch of texts, with min-max hash signatures and exact intersection sizes."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from tradegrid.llm import arrays


class ShingleSets:
    """The distinct ``width``-word shingles of each text in a batch.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than ``width`` words
    produces a single shingle, and a text with no words produces none.

    Attributes:
        numbers: Concatenated shingle IDs, sorted within each set. IDs are collision-free within the batch.
        offsets: Start offset of each text's set in ``numbers``.
    """

    def __init__(self, texts: pa.Array, width: int):
        data, offsets = arrays.to_byte_buffers(texts)
        words = arrays.split_words(arrays.ascii_lower(data), offsets)
        word_ids, self._words = arrays.factorize(words.values)
        widths = np.minimum(np.diff(words.offsets), width)
        shingle_counts = np.diff(words.offsets) - np.maximum(widths - 1, 0)
        starts, widths = arrays.concat_ranges(
            words.offsets[:-1], shingle_counts
        ), np.repeat(widths, shingle_counts)
        # 1-based word ID at each position of every shingle; short shingles are padded with 0.
        self._places = [
            (word_ids.take(starts + pos, mode="clip") + 1) * (pos < widths)
            for pos in range(width)
        ]

        self._shingles = self._places[0]
        for ids_at_pos in self._places[1:]:
            self._shingles, _ = arrays.factorize(
                pa.array(self._shingles.astype(np.int64) << 32 | ids_at_pos)
            )
        packed_keys = np.sort(
            np.repeat(np.arange(len(texts)), shingle_counts) << 32 | self._shingles
        )
        packed_keys = packed_keys[arrays.run_offsets(packed_keys)[:-1]]
        self.numbers = packed_keys & 0xFFFFFFFF
        self.offsets = packed_keys.searchsorted(np.arange(len(texts) + 1) << 32)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each shingle in ``numbers``. Hashes are stable across batches."""
        word_hashes = np.array(
            [0, *map(xxhash.xxh64_intdigest, self._words.to_pylist())], np.uint64
        )
        hashes = np.zeros(len(self._shingles), np.uint64)
        for ids_at_pos in self._places:
            hashes = arrays.splitmix64(hashes ^ word_hashes[ids_at_pos])
        hashes_by_id = np.zeros(self._shingles.max(initial=0) + 1, np.uint64)
        hashes_by_id[self._shingles] = hashes
        return hashes_by_id[self.numbers]

    def digests(self) -> list[bytes]:
        """Return a 16-byte digest of each set. Texts with equal shingle sets get the same digest."""
        return [
            xxhash.xxh3_128_digest(np.sort(hashes))
            for hashes in np.split(self.hashes, self.offsets[1:-1])
        ]

    def overlaps(self, left: np.ndarray, right: np.ndarray) -> list[int]:
        """Return the intersection size for each pair of text indices in ``left`` and ``right``."""
        sets = np.split(self.numbers, self.offsets[1:-1])
        in_left = np.zeros(self.numbers.max(initial=0) + 1, bool)
        intersection_sizes = []
        for left_index, right_index in zip(left.tolist(), right.tolist()):
            in_left[sets[left_index]] = True
            intersection_sizes.append(np.count_nonzero(in_left[sets[right_index]]))
            in_left[sets[left_index]] = False
        return intersection_sizes

    def overlaps_with_all(self, text_index: int) -> np.ndarray:
        """Return the intersection size between one text's set and every set in the batch."""
        in_text = np.zeros(len(self._shingles) + 1, bool)
        in_text[
            self.numbers[self.offsets[text_index] : self.offsets[text_index + 1]]
        ] = True
        return arrays.list_sums(in_text[self.numbers], self.offsets)


@dataclass(frozen=True)
class MinMaxHash:
    """Min-max hashing (Ji et al., 2013): signatures of ``bands * rows`` values from half as many permutations.

    Under a random permutation, two sets have the same maximum with the same probability as the same minimum: their
    Jaccard similarity. Each permutation therefore yields two unbiased values. One element cannot be both extremes,
    so the pair has lower variance than independent values. To exploit this, minima and maxima go in separate bands.
    """

    bands: int = 64
    rows: int = 8
    seed: int = 0

    def __post_init__(self):
        if self.bands < 2 or self.bands % 2 or self.rows < 1:
            raise ValueError(
                "there must be as many bands of minima as of maxima, each with a row or more"
            )

    @property
    def permutations(self) -> int:
        return self.bands * self.rows // 2

    def miss_chance(self, similarity: float) -> float:
        """Approximate the false negative rate: the probability that two sets of this similarity match in no band."""
        return (1 - similarity**self.rows) ** self.bands

    def signatures(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one column per set: the per-permutation minima followed by the maxima. Empty sets get zeros."""
        seeds = arrays.splitmix64(
            np.arange(1, self.permutations + 1) + (self.seed << 32)
        )
        # An affine map with an odd multiplier is a permutation of the 32-bit integers.
        multipliers = seeds.astype(np.uint32) | 1
        increments = (seeds >> np.uint64(32)).astype(np.uint32)
        elements = hashes.astype(np.uint32)
        non_empty = np.flatnonzero(np.diff(offsets))
        starts = offsets[non_empty]
        permuted = np.empty_like(elements)
        extrema = np.zeros((2, self.permutations, len(offsets) - 1), np.uint32)
        for multiplier, increment, minima, maxima in zip(
            multipliers, increments, *extrema
        ):
            np.multiply(elements, multiplier, out=permuted)
            permuted += increment
            minima[non_empty] = np.minimum.reduceat(permuted, starts)
            maxima[non_empty] = np.maximum.reduceat(permuted, starts)
        return extrema.reshape(2 * self.permutations, -1)

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return one row per set, with a 64-bit LSH bucket key for each band of its signature."""
        keys = arrays.splitmix64(np.arange(1, self.bands + 1))[:, None]
        for values in signatures.reshape(self.bands, self.rows, -1).swapaxes(0, 1):
            keys = arrays.splitmix64(keys ^ values)
        return keys.view(np.int64).T
