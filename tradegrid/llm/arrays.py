"""Array helpers for tasks, which work on a block of texts at a time rather than text by text.

A list of lists is held as flat values plus ``offsets``: list ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

MEGABYTE = 1 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The offsets of consecutive lists with these lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """For each value, the number of its list."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges from each start over its length, one after another."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def list_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each list, zero for an empty one. Booleans are counted."""
    kind = values.dtype if values.dtype.kind == "f" else np.int64
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), kind)
    filled = np.diff(offsets) > 0
    sums[filled] = np.add.reduceat(values, offsets[:-1][filled], dtype=kind)
    return sums


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The offsets of the runs in which no column changes."""
    edges = np.ones(len(columns[0]) + 1, bool)
    edges[1:-1] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return np.flatnonzero(edges)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each integer. The shifts and factors are those of SplitMix64."""
    mixed = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def to_byte_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and offsets of a string or binary array. A null is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """One binary value per list, holding the list's raw bytes."""
    buffers = [
        None,
        pa.py_buffer(offsets * values.itemsize),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def joined(parts: pa.Array, offsets: np.ndarray) -> pa.Array:
    """One binary value per list of binary parts."""
    data, part_offsets = to_byte_buffers(parts)
    return binary_array(data, part_offsets[offsets])


def block_bounds(sizes: np.ndarray, block_size: int) -> Iterator[tuple[int, int]]:
    """Cut rows into even blocks of about ``block_size`` at most. A larger row is never split."""
    offsets = lengths_to_offsets(sizes)
    count = offsets[-1] // block_size + 1
    return pairwise(run_offsets(offsets[:-1] * count // (offsets[-1] + 1)).tolist())


def iter_text_blocks(texts: pa.Array, block_bytes: int) -> Iterator[pa.Array]:
    """The texts in blocks, so that a task's memory doesn't follow the size of its batches."""
    return (
        texts[start:end]
        for start, end in block_bounds(np.diff(to_byte_buffers(texts)[1]), block_bytes)
    )


def iter_row_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Like ``text_blocks``, for whole rows with a ``text`` column."""
    for batch in batches:
        for start, end in block_bounds(
            np.diff(to_byte_buffers(batch["text"])[1]), block_bytes
        ):
            yield batch[start:end]


def factorize(values: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Each value's number among the distinct values, and those in order of first appearance."""
    encoded = values.dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary


def ascii_lower(data: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with A to Z in lower case."""
    return data + (data - np.uint8(ord("A")) < 26) * np.uint8(32)


def is_space(data: np.ndarray) -> np.ndarray:
    """Which bytes are a space, tab, line feed, vertical tab, form feed or carriage return."""
    return (data == 0x20) | (data - np.uint8(0x09) < 5)


def is_char_start(data: np.ndarray) -> np.ndarray:
    """Which UTF-8 bytes are the first of their code point."""
    return data & 0xC0 != 0x80


class Words(NamedTuple):
    """The words of a block, the byte at which each starts, and the offsets of each text's words."""

    values: pa.Array
    starts: np.ndarray
    offsets: np.ndarray


def split_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Split texts into the runs of bytes between ASCII white space."""
    inside = ~is_space(data)
    goes_on = np.zeros(len(data) + 1, bool)
    goes_on[1:-1] = inside[:-1] & inside[1:]
    goes_on[offsets] = False
    starts = np.flatnonzero(inside & ~goes_on[:-1])
    ends = np.flatnonzero(inside & ~goes_on[1:]) + 1
    values = binary_array(data[inside], lengths_to_offsets(ends - starts))
    return Words(values, starts, np.searchsorted(starts, offsets))
