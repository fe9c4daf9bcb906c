"""BPE encoding that deduplicates work by encoding passages shared between documents only once.

Texts are split by content-defined chunking with a rolling hash, so a shared passage produces the same
chunks regardless of its position. A chunk found in several documents is encoded once for the whole
corpus. Each document is then assembled from its shared and unshared chunks, and the tokens around every
chunk boundary are re-encoded until they match the assembled ones.
"""

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    lit,
    struct,
)

from tradegrid.llm import arrays
from tradegrid.llm.columns import document_key, map_blocks, valid_text
from tradegrid.llm.tokenizer import (
    ByteBpe,
    decode,
    broadcast_tokenizer,
    unpack_ids,
    word_offsets,
)
from tradegrid.operators.joins import salted_join, unique_column_name
from tradegrid.session import eager_shuffle_cleanup, materialize, staged_briefly

CHUNK_BYTES = 512
HASH_WINDOW = 32
_BLOCK_BYTES = 3 * arrays.MEGABYTE


def chunk_offsets(
    data: np.ndarray, offsets: np.ndarray, chunk_bytes: int
) -> np.ndarray:
    """Return the offsets of the texts' content-defined chunks, which average about ``chunk_bytes``.

    A text is split at character boundaries where the gear hash of the last ``HASH_WINDOW`` bytes is at or
    below a threshold, unless that window contains the start of the text or an earlier candidate boundary.
    """
    rolling_hash = arrays.splitmix64(np.arange(1, 257)).astype(np.uint32)[data]
    for shift in (1 << step for step in range(HASH_WINDOW.bit_length() - 1)):
        rolling_hash[shift:] += rolling_hash[:-shift] << np.uint32(shift)
    is_candidate = np.zeros(len(data) + 1, bool)
    is_candidate[1:-1] = (
        rolling_hash[:-1] <= 0xFFFFFFFF // chunk_bytes
    ) & arrays.is_char_start(data[1:])
    boundaries = np.flatnonzero(is_candidate)
    boundaries = boundaries[
        boundaries - offsets[np.searchsorted(offsets, boundaries, side="right") - 1]
        >= HASH_WINDOW
    ]
    return np.union1d(
        boundaries[np.diff(boundaries, prepend=0) >= HASH_WINDOW], offsets
    )


def _build_chunk_index(texts: DataFrame, chunk_bytes: int) -> DataFrame:
    """Return one row per chunk occurrence, with its ``digest``, ``document``, ``start`` and ``size``."""

    def index_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in arrays.iter_row_blocks(batches, arrays.MEGABYTE // 4):
            data, offsets = arrays.to_byte_buffers(block["text"])
            boundaries = chunk_offsets(data, offsets, chunk_bytes)
            doc_indices = arrays.parent_indices(np.searchsorted(boundaries, offsets))
            digests = [
                xxhash.xxh3_128_digest(chunk)
                for chunk in arrays.binary_array(data, boundaries).to_pylist()
            ]
            yield pa.record_batch(
                {
                    "digest": pa.array(digests, pa.binary()),
                    "document": block["document"].take(doc_indices),
                    "start": (boundaries[:-1] - offsets[doc_indices]).astype(np.int32),
                    "size": np.diff(boundaries).astype(np.int32),
                }
            )

    return texts.mapInArrow(
        index_chunks, "digest binary, document binary, start int, size int"
    ).distinct()


def _compress(values: pa.Array) -> pa.Array:
    """Compress each text or id sequence before a shuffle, since the shuffle codec compresses them much less."""
    compressor = zstandard.ZstdCompressor()
    return pa.array(
        map(compressor.compress, values.cast(pa.large_binary()).to_pylist()),
        pa.binary(),
    )


def _decompress(values: pa.Array) -> pa.Array:
    return pa.array(
        map(zstandard.ZstdDecompressor().decompress, values.to_pylist()),
        pa.large_binary(),
    )


def _compressed_text() -> Column:
    return map_blocks(valid_text(), _compress, "binary", arrays.MEGABYTE)


def _iter_decompressed_blocks(
    texts: pa.Array, chunks: pa.Array
) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array]]:
    """Decompress texts block by block, yielding each block's bytes, offsets and per-text chunk lists."""
    sizes = np.array(
        [zstandard.frame_content_size(text.as_buffer()) for text in texts], np.int64
    )
    for start, end in arrays.block_bounds(sizes, _BLOCK_BYTES):
        yield *arrays.to_byte_buffers(_decompress(texts[start:end])), chunks[start:end]


def _find_chunk_indices(
    chunks: pa.Array, offsets: np.ndarray, boundaries: np.ndarray
) -> np.ndarray:
    """Map the ``start`` of each chunk in the per-text lists to that chunk's index within the block."""
    doc_indices = pc.list_parent_indices(chunks).to_numpy()
    return np.searchsorted(
        boundaries, offsets[doc_indices] + chunks.flatten().field("start").to_numpy()
    )


def _encode_shared_chunks(
    docs: DataFrame, chunk_index: DataFrame, tokenizer: Broadcast, chunk_bytes: int
) -> DataFrame:
    """Return the ``digest`` and compressed ``ids`` of each chunk that occurs in more than one document."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = None
        for batch in batches:
            bpe = bpe or ByteBpe(*tokenizer.value)
            for data, offsets, chunks in _iter_decompressed_blocks(
                batch["text"], batch["chunks"]
            ):
                boundaries = chunk_offsets(data, offsets, chunk_bytes)
                ids = bpe.encode(
                    arrays.binary_array(data, boundaries).take(
                        _find_chunk_indices(chunks, offsets, boundaries)
                    )
                )
                yield pa.record_batch(
                    {"digest": chunks.flatten().field("digest"), "ids": _compress(ids)}
                )

    first_occurrences = (
        chunk_index.groupBy("digest")
        .agg(
            F.min(struct("document", "start")).alias("first"),
            F.max("document").alias("last"),
        )
        .where(col("first.document") != col("last"))
        .groupBy("first.document")
        .agg(collect_list(struct("digest", "first.start")).alias("chunks"))
    )
    texts = docs.select(
        document_key().alias("document"), _compressed_text().alias("text")
    )
    source_texts = texts.dropDuplicates(["document"]).join(
        first_occurrences, "document"
    )
    return source_texts.mapInArrow(encode, "digest binary, ids binary")


def repair_chunk_boundaries(
    bpe: ByteBpe,
    data: np.ndarray,
    offsets: np.ndarray,
    boundaries: np.ndarray,
    ids: np.ndarray,
) -> pa.Array:
    """Return the packed ids of whole texts, given the ``ids`` of their independently encoded chunks.

    Each word that spans a chunk boundary is re-encoded. If its ids change, the adjacent words are
    re-encoded too, and so on until the new ids exactly match the assembled ones.
    """
    word_boundaries = word_offsets(data, offsets)
    words = arrays.binary_array(data, word_boundaries)
    assembled_ids = arrays.binary_array(ids, bpe.token_offsets(ids, word_boundaries))
    encodings = [assembled_ids]
    latest_indices = np.arange(len(words))
    boundary_words = np.searchsorted(word_boundaries, boundaries, side="right") - 1
    pending = np.unique(boundary_words[word_boundaries[boundary_words] != boundaries])
    while len(pending):
        latest_indices[pending] = sum(map(len, encodings)) + np.arange(len(pending))
        encodings.append(bpe.encode_few(words.take(pending)))
        changed = pending[
            np.asarray(pc.not_equal(encodings[-1], assembled_ids.take(pending)))
        ]
        neighbours = np.unique(np.clip([changed - 1, changed + 1], 0, len(words) - 1))
        pending = neighbours[latest_indices[neighbours] == neighbours]
    return arrays.joined(
        pa.concat_arrays(encodings).take(latest_indices),
        np.searchsorted(word_boundaries, offsets),
    )


def _assemble_chunk_ids(
    bpe: ByteBpe,
    data: np.ndarray,
    offsets: np.ndarray,
    boundaries: np.ndarray,
    shared_chunks: pa.Array,
) -> np.ndarray:
    """Return the ids of a block's chunks in order, reusing those of shared chunks and encoding the rest."""
    shared_indices = _find_chunk_indices(shared_chunks, offsets, boundaries)
    unshared_indices = np.setdiff1d(np.arange(len(boundaries) - 1), shared_indices)
    parts = [
        _decompress(shared_chunks.flatten().field("ids")),
        bpe.encode(arrays.binary_array(data, boundaries).take(unshared_indices)),
    ]
    return unpack_ids(
        pa.concat_arrays(parts).take(
            np.argsort(np.concatenate([shared_indices, unshared_indices]))
        )
    )[0]


def encode_documents(
    docs: DataFrame, tokenizer_path: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Tokenize ``docs`` (``doc_id``, ``text``), replacing ``text`` with packed ``ids`` and ``shared_bytes``.

    The ids match the ``tokenizers`` library without added special tokens, truncation or padding, for any
    ``chunk_bytes``. ``shared_bytes`` counts the bytes in chunks that also occur in another document. Null and
    empty texts have no ids, and malformed UTF-8 is read as U+FFFD. Duplicate rows are preserved but count as one
    document. An empty input gives an empty result. Each text is assembled and repaired as a whole, so a very long
    text needs memory proportional to its length.
    """
    spark = docs.sparkSession
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)
    key_col, chunks_col, text_col = (
        unique_column_name(name, docs) for name in ("document", "chunks", "compressed")
    )
    texts = docs.select(document_key().alias("document"), valid_text().alias("text"))
    with (
        eager_shuffle_cleanup(spark),
        staged_briefly(_build_chunk_index(texts, chunk_bytes)) as chunk_index,
        staged_briefly(
            _encode_shared_chunks(docs, chunk_index, tokenizer, chunk_bytes)
        ) as encoded_chunks,
    ):
        shared_occurrences = salted_join(
            chunk_index,
            encoded_chunks,
            ["digest"],
            struct("document", "start"),
            "inner",
        )
        chunk_list = collect_list(struct("start", "size", "ids")).alias(chunks_col)
        shared_by_document = materialize(
            shared_occurrences.groupBy(col("document").alias(key_col)).agg(chunk_list)
        )

    @arrow_udf("binary")
    def encode(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        bpe = None
        for batch in batches:
            bpe = bpe or ByteBpe(*tokenizer.value)
            for data, offsets, shared_chunks in _iter_decompressed_blocks(*batch):
                boundaries = chunk_offsets(data, offsets, chunk_bytes)
                ids = _assemble_chunk_ids(bpe, data, offsets, boundaries, shared_chunks)
                yield repair_chunk_boundaries(bpe, data, offsets, boundaries, ids).cast(
                    pa.binary()
                )

    compressed_docs = docs.withColumns(
        {key_col: document_key(), text_col: _compressed_text()}
    ).drop("text")
    sizes = coalesce(col(chunks_col)["size"], array())
    output_columns = {
        "ids": encode(text_col, chunks_col),
        "shared_bytes": aggregate(
            sizes, lit(0).cast("long"), lambda total, size: total + size
        ),
    }
    return (
        compressed_docs.join(shared_by_document, key_col, "left")
        .withColumns(output_columns)
        .drop(key_col, chunks_col, text_col)
    )


def decoded_text(spark: SparkSession, ids: Column, tokenizer_path: str) -> Column:
    """Decode packed ``ids`` to text, including special tokens. Null ids decode to an empty string."""
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)

    def decode_block(packed: pa.Array) -> pa.Array:
        _, pieces = tokenizer.value
        return pa.array(decode(pieces, packed), pa.string())

    return map_blocks(ids, decode_block, "string", arrays.MEGABYTE)


def round_trip_digests(spark: SparkSession, ids: Column, tokenizer_path: str) -> Column:
    """Return a struct with the ``n_tokens`` and ``ids_sha256`` of packed ``ids`` and the ``decoded_sha256`` of their text.

    When this is the only consumer of freshly encoded ids, it runs in the Python worker that encodes them, so
    neither the ids nor the decoded text pass through the JVM.
    """
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)

    def compute_digests(packed: pa.Array) -> pa.Array:
        _, pieces = tokenizer.value
        columns = {
            "n_tokens": np.diff(unpack_ids(packed)[1]),
            "ids_sha256": [
                sha256(ids or b"").hexdigest() for ids in packed.to_pylist()
            ],
            "decoded_sha256": [
                sha256(text.encode()).hexdigest() for text in decode(pieces, packed)
            ],
        }
        return pa.record_batch(columns).to_struct_array()

    return map_blocks(
        ids,
        compute_digests,
        "n_tokens long, ids_sha256 string, decoded_sha256 string",
        arrays.MEGABYTE,
    )
