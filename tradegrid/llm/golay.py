"""Fuzzy hash keys for 64-bit fingerprints, based on the binary Golay code.

The Golay code is a perfect code: every 23-bit word is within Hamming distance 3 of exactly one of its 4096
codewords. If two words differ in ``t`` bits, each is therefore within ``3 + t`` bits of the other's codeword.

A fingerprint is split into three segments, ordered cyclically. If two fingerprints differ in ``d`` bits, then
by the pigeonhole principle some segment contains at most ``d // 3`` of those bits and, together with the next
segment, at most ``2 * d // 3``. A key concatenates the hashes of such a pair of segments.
"""

from itertools import combinations

import numpy as np

from tradegrid.llm import arrays

# Generator polynomial of the (23, 12) code: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR_POLYNOMIAL = 0b110001110101
WORD_BITS, CHECK_BITS, RADIUS = 23, 11, 3

# (bit offset, width) of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
MAX_DISTANCE = 4


def flip_masks(width: int, max_weight: int) -> list[int]:
    """Return all ``width``-bit masks with at most ``max_weight`` bits set, in order of increasing Hamming weight."""
    bit_positions = (
        bits
        for weight in range(max_weight + 1)
        for bits in combinations(range(width), weight)
    )
    return [sum(1 << bit for bit in bits) for bits in bit_positions]


def syndromes(words: np.ndarray) -> np.ndarray:
    """Return the remainder of each 23-bit word modulo the generator polynomial, which is zero for codewords."""
    for shift in reversed(range(WORD_BITS - CHECK_BITS)):
        words = words ^ ((words >> (CHECK_BITS + shift)) & 1) * (
            GENERATOR_POLYNOMIAL << shift
        )
    return words


class SegmentHasher:
    """Hashes a segment so that its hashes include the first hash of every segment within ``tolerance`` bits."""

    def __init__(self, tolerance: int):
        self._tolerance = tolerance
        error_patterns = np.array(flip_masks(WORD_BITS, RADIUS + tolerance))
        remainders = syndromes(error_patterns)
        self._errors = error_patterns[np.argsort(remainders, kind="stable")]
        self._offsets = arrays.lengths_to_offsets(np.bincount(remainders))

    def hashes(self, segments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the codewords near each segment, nearest first, as (values, offsets).

        With zero tolerance, the segment itself is used as the hash because it is more selective.
        """
        if self._tolerance == 0:
            return segments, np.arange(len(segments) + 1)
        remainders = syndromes(segments)
        counts = np.diff(self._offsets)[remainders]
        error_patterns = self._errors[
            arrays.concat_ranges(self._offsets[remainders], counts)
        ]
        return (
            np.repeat(segments, counts) ^ error_patterns
        ) >> CHECK_BITS, arrays.lengths_to_offsets(counts)


class FuzzyKeys:
    """Generates keys so that two fingerprints within ``max_distance`` bits each have a home key of the other.

    A home key is built from the first hash of both of its segments.
    """

    def __init__(self, max_distance: int):
        if not 0 <= max_distance <= MAX_DISTANCE:
            raise ValueError(f"max_distance must be from 0 to {MAX_DISTANCE}")
        self._hashers = SegmentHasher(max_distance // 3), SegmentHasher(
            2 * max_distance // 3
        )

    def of(
        self, fingerprints: np.ndarray, segment_index: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return parallel (fingerprint, key, is home key) arrays for the given segment paired with the next one."""
        keys = np.full(len(fingerprints), segment_index)
        is_home = np.ones(len(fingerprints), bool)
        for step, hasher in enumerate(self._hashers):
            shift, width = SEGMENTS[(segment_index + step) % len(SEGMENTS)]
            hashes, offsets = hasher.hashes(
                (fingerprints >> shift) & ((1 << width) - 1)
            )
            parent_indices = arrays.parent_indices(offsets)
            fingerprints = fingerprints[parent_indices]
            keys = keys[parent_indices] << WORD_BITS | hashes
            is_home = is_home[parent_indices] & (
                np.arange(len(parent_indices)) == offsets[parent_indices]
            )
        return fingerprints, keys, is_home
