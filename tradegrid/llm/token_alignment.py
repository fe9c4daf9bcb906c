"""Align the tokens of a byte-level BPE tokenizer (A) with those of a SentencePiece tokenizer (B).

A *group* ends wherever an A token and a B token end at the same byte offset. Neither tokenizer looks past a
space that follows a visible character, so each task encodes and aligns every distinct word once.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length
from sentencepiece import SentencePieceProcessor

from tradegrid.llm import arrays
from tradegrid.llm.columns import valid_text
from tradegrid.llm.tokenizer import (
    ID_TYPE,
    ByteBpe,
    broadcast_tokenizer,
    unpack_ids,
    mark_word_ends,
)

# Packed token ids for each tokenizer, with ``GROUP_END_FLAG`` set on the last id of every group.
ALIGNMENT_COLUMNS = ("tokens_a", "tokens_b")
GROUP_END_FLAG = ID_TYPE.type(1 << 31)

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
_BLOCK_BYTES = 3 * arrays.MEGABYTE
_REMEMBERED_WORDS = 400_000
_WORDS_PER_CALL = 20_000


@dataclass(frozen=True)
class TokenizerPair:
    """Broadcast variables for both tokenizers.

    ``identity`` maps each A id to the B id with the same bytes, or -1. ``b_size`` is B's vocabulary size.
    """

    a: Broadcast
    b: Broadcast
    identity: np.ndarray
    b_size: int

    @classmethod
    def load(cls, spark: SparkSession, a_path: str, b_path: str) -> "TokenizerPair":
        """Load a ``tokenizers`` JSON file and a SentencePiece model. Raises ``ValueError`` if tokens span words."""
        broadcast_a = broadcast_tokenizer(spark, a_path)
        model = Path(b_path).read_bytes()
        processor = SentencePieceProcessor(model_proto=model)
        pieces = [
            _piece_bytes(processor, token_id) for token_id in range(len(processor))
        ]
        if any(b" " in piece.lstrip(b" ") for piece in pieces):
            raise ValueError(f"{b_path} has pieces that span words")
        # If a character has both a regular piece and a byte-fallback piece, encoding uses the regular one.
        byte_fallback_first = sorted(
            range(len(pieces)), key=processor.is_byte, reverse=True
        )
        piece_to_b_id = {
            pieces[token_id]: token_id
            for token_id in byte_fallback_first
            if pieces[token_id]
        }
        identity = np.array(
            [
                piece_to_b_id.get(piece, -1)
                for piece in broadcast_a.value[1].to_pylist()
            ],
            np.int32,
        )
        broadcast_b = spark.sparkContext.broadcast(
            (model, pa.array(pieces, pa.large_binary()))
        )
        return cls(broadcast_a, broadcast_b, identity, len(pieces))


class Tokens(NamedTuple):
    """One tokenizer's flat ``ids`` for a block of alignments, with ``groups`` and ``documents`` as offsets into them."""

    ids: np.ndarray
    groups: np.ndarray
    documents: np.ndarray

    @classmethod
    def of(cls, packed: pa.Array) -> "Tokens":
        flagged_ids, doc_offsets = unpack_ids(packed)
        return cls(
            flagged_ids & ~GROUP_END_FLAG,
            np.insert(np.flatnonzero(flagged_ids >= GROUP_END_FLAG) + 1, 0, 0),
            doc_offsets,
        )


def _piece_bytes(processor: SentencePieceProcessor, number: int) -> bytes:
    piece = processor.id_to_piece(number)
    if processor.is_byte(number):
        return bytes([int(piece.strip("<>"), 16)])
    is_text_piece = not (processor.is_control(number) or processor.is_unknown(number))
    return piece.replace(_SPACE_MARK, " ").encode() if is_text_piece else b""


class _PlainTextBpe(ByteBpe):
    """BPE tokenizer that encodes special-token strings as ordinary text."""

    def __init__(self, definition: str, pieces: pa.Array):
        super().__init__(definition, pieces)
        self._tokenizer.encode_special_tokens = True


class _Aligner:
    """Per-task aligner that holds both tokenizers and caches the alignments of recently seen words."""

    def __init__(self, pair: TokenizerPair):
        (definition, pieces_a), (model, pieces_b) = pair.a.value, pair.b.value
        self._a = _PlainTextBpe(definition, pieces_a)
        self._b = SentencePieceProcessor(model_proto=model)
        self._pieces = pieces_a, pieces_b
        self._forget()

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_binary())
        self._alignments = [self._words] * len(ALIGNMENT_COLUMNS)

    def _encode_b(self, words: pa.Array) -> pa.Array:
        # SentencePiece restores each word's leading space, except when the input is empty.
        space_ids = [self._b.piece_to_id(_SPACE_MARK)]
        encoded = self._b.encode(
            [word[1:] for word in words.cast(pa.large_string()).to_pylist()],
            num_threads=1,
        )
        id_lists = [ids or space_ids for ids in encoded]
        offsets = arrays.lengths_to_offsets(np.fromiter(map(len, id_lists), np.int64))
        return arrays.binary_array(
            np.fromiter(chain.from_iterable(id_lists), ID_TYPE), offsets
        )

    def _align_words(self, words: pa.Array) -> list[pa.Array]:
        """Return the ``ALIGNMENT_COLUMNS`` for each word, empty if either tokenizer fails to round-trip it."""
        encoded = [self._a.encode_few(words), self._encode_b(words)]
        round_trips = []
        for packed, pieces in zip(encoded, self._pieces):
            ids, offsets = unpack_ids(packed)
            round_trips.append(
                pc.equal(arrays.joined(pieces.take(ids), offsets), words)
            )
        sides = [
            unpack_ids(pc.if_else(pc.and_(*round_trips), packed, b""))
            for packed in encoded
        ]

        token_ends = [
            arrays.to_byte_buffers(pieces.take(ids))[1][1:]
            for (ids, _), pieces in zip(sides, self._pieces)
        ]
        group_end_masks = np.isin(*token_ends), np.isin(*token_ends[::-1])
        return [
            arrays.binary_array(ids + GROUP_END_FLAG * mask, offsets)
            for (ids, offsets), mask in zip(sides, group_end_masks)
        ]

    def align(self, texts: pa.Array) -> list[pa.Array]:
        """Return the ``ALIGNMENT_COLUMNS`` for each text, encoded with a leading space."""
        data, offsets = arrays.to_byte_buffers(texts)
        non_empty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][non_empty], ord(" "))
        offsets = offsets + arrays.lengths_to_offsets(non_empty)
        is_boundary = mark_word_ends(data)
        is_boundary[:-1] &= data == ord(" ")
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        if len(self._words) > _REMEMBERED_WORDS:
            self._forget()
        n_cached = len(self._words)
        codes, self._words = arrays.factorize(
            pa.concat_arrays([self._words, arrays.binary_array(data, boundaries)])
        )
        batch_starts = range(n_cached, len(self._words), _WORDS_PER_CALL)
        new_alignments = [
            self._align_words(self._words[start : start + _WORDS_PER_CALL])
            for start in batch_starts
        ]
        self._alignments = [
            pa.concat_arrays(chunks)
            for chunks in zip(self._alignments, *new_alignments)
        ]

        codes = codes[n_cached:]
        word_offsets = boundaries.searchsorted(offsets)
        is_unaligned = np.diff(arrays.to_byte_buffers(self._alignments[0])[1]) == 0
        word_counts = np.diff(word_offsets) * (
            arrays.list_sums(is_unaligned[codes], word_offsets) == 0
        )
        valid_codes = codes[arrays.concat_ranges(word_offsets[:-1], word_counts)]
        return [
            arrays.joined(
                column.take(valid_codes), arrays.lengths_to_offsets(word_counts)
            )
            for column in self._alignments
        ]


def align_tokens(docs_df: DataFrame, pair: TokenizerPair) -> DataFrame:
    """Return ``doc_id``, the ``ALIGNMENT_COLUMNS`` and the token counts ``n_a`` and ``n_b`` for each input row.

    Each text is encoded with a leading space and without special tokens. It yields no tokens if it is null or empty,
    or if either tokenizer fails to round-trip it, as when it contains SentencePiece's own space marker. Long texts
    are not split, so memory use is proportional to text length. Duplicate rows are preserved, other columns are
    ignored, and empty input produces an empty result.
    """

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = None
        for block in arrays.iter_row_blocks(batches, _BLOCK_BYTES):
            aligner = aligner or _Aligner(pair)
            columns = [
                column.cast(pa.binary()) for column in aligner.align(block["text"])
            ]
            yield pa.record_batch(
                [block["doc_id"], *columns], ["doc_id", *ALIGNMENT_COLUMNS]
            )

    id_type = docs_df.schema["doc_id"].dataType.simpleString()
    schema = ", ".join(
        [f"doc_id {id_type}", *(f"{name} binary" for name in ALIGNMENT_COLUMNS)]
    )
    aligned_df = docs_df.select("doc_id", valid_text().alias("text")).mapInArrow(
        align_partition, schema
    )
    n_a, n_b = (
        (length(name) / ID_TYPE.itemsize).cast("long") for name in ALIGNMENT_COLUMNS
    )
    return aligned_df.withColumns({"n_a": n_a, "n_b": n_b})
