import hashlib
import os
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer

from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, generate_text
from tests.support.compare import assert_rows_equal, collect_rows
from tradegrid.llm import arrays, queries, tokenizer
from tradegrid.llm.chunk_reuse import (
    chunk_offsets,
    decoded_text,
    encode_documents,
    repair_chunk_boundaries,
)
from tradegrid.llm.tokenizer import ByteBpe, decode, broadcast_tokenizer, unpack_ids

SPACES = " \n\t\r\x1c\x85\xa0\u1680\u2003\u2028\u205f\u3000"
FRAGMENTS = [*SPACES, *"'.,-1é漢😀", "  ", "the", "ing", "s", "ll", "<|endoftext|>"]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=5
)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(queries.default_tokenizer_path())


@pytest.fixture(scope="module")
def bpe(spark):
    return ByteBpe(*broadcast_tokenizer(spark, queries.default_tokenizer_path()).value)


@pytest.fixture(scope="module")
def pieces(spark):
    return broadcast_tokenizer(spark, queries.default_tokenizer_path()).value[1]


def packed(library, text) -> bytes:
    return np.array(
        library.encode(text or "", add_special_tokens=False).ids, "<u4"
    ).tobytes()


@settings(deadline=None, max_examples=300)
@given(TEXTS)
def test_per_word_encoding_matches_reference_tokenizer(library, bpe, pieces, texts):
    ids = bpe.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [packed(library, text) for text in texts]
    assert decode(pieces, ids) == texts


def test_word_cache_eviction_does_not_change_encoding(library, bpe, monkeypatch):
    monkeypatch.setattr(tokenizer, "REMEMBERED_WORDS", 100)
    for text in (generate_text(seed, 500) for seed in range(3)):
        assert bpe.encode(pa.array([text])).to_pylist() == [packed(library, text)]


@settings(deadline=None)
@given(st.lists(st.integers(0, 300) | st.integers(50_250, 50_260), max_size=12))
def test_decoding_arbitrary_ids_matches_reference_tokenizer(library, pieces, ids):
    decoded = decode(pieces, pa.array([np.array(ids, "<u4").tobytes()]))
    assert decoded == [library.decode(ids, skip_special_tokens=False)]


@settings(deadline=None, max_examples=300)
@given(TEXTS, st.randoms())
def test_repairs_chunk_boundaries_at_arbitrary_split_points(library, bpe, texts, rng):
    data, offsets = arrays.to_byte_buffers(pa.array(texts, pa.string()))
    split_points = [
        position
        for position in np.flatnonzero(arrays.is_char_start(data))
        if rng.random() < 0.3
    ]
    boundaries = np.union1d(np.array(split_points, np.int64), offsets)
    chunk_token_ids = unpack_ids(bpe.encode(arrays.binary_array(data, boundaries)))[0]
    assert repair_chunk_boundaries(
        bpe, data, offsets, boundaries, chunk_token_ids
    ).to_pylist() == [packed(library, text) for text in texts]


def test_chunking_is_content_defined_and_position_independent():
    def split_chunks(*texts: str) -> set[bytes]:
        data, offsets = arrays.to_byte_buffers(pa.array(texts))
        return {
            data[start:end].tobytes()
            for start, end in pairwise(chunk_offsets(data, offsets, 128))
        }

    passage = generate_text(1, 2000, "cc")
    passage_chunks = split_chunks(passage)
    assert len(passage_chunks) > 30 and all(chunk.decode() for chunk in passage_chunks)
    assert passage_chunks <= split_chunks("another text", passage, "and one more")
    assert (
        len(
            passage_chunks
            - split_chunks(f"{generate_text(2, 33)} {passage} {generate_text(3, 20)}")
        )
        <= 4
    )


def test_round_trip_query_digests_match_reference_tokenizer(
    spark, library, test_data, tmp_path
):
    rows = EDGE_CASE_DOCUMENTS + corpus.read_sample_rows(
        test_data, "documents", "doc_id", "text"
    )
    result_df = queries.bpe_round_trip(
        spark, corpus.write_table(tmp_path, "documents", corpus.document_table(rows))
    )

    def compute_digests(text) -> tuple:
        ids = packed(library, text)
        return (
            len(ids) // 4,
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256((text or "").encode()).hexdigest(),
        )

    assert_rows_equal(
        result_df.drop("shared_bytes"),
        [(row[0], *compute_digests(row[1])) for row in rows],
    )
    assert "per_block(encode(" in corpus.physical_plan(result_df)


def test_reuses_shared_chunks_without_changing_encoding(spark, library):
    passage = generate_text("shared", 600)
    unshared_text = generate_text("alone", 300, "bb")
    rows = [
        (doc_id, f"{generate_text(doc_id, 9 + doc_id, 'cc')}{passage}\n{doc_id}")
        for doc_id in range(20)
    ]
    rows += [
        *[(20, unshared_text)] * 2,
        rows[0],
        *((doc_id, passage) for doc_id in range(21, 300)),
    ]
    conflicting_columns = "document", "chunks", "compressed", "digest"
    docs = corpus.with_conflicting_columns(
        documents(spark, rows), *conflicting_columns, "ids"
    )
    encoded_df = encode_documents(
        docs, queries.default_tokenizer_path(), chunk_bytes=64
    )
    corpus.assert_columns_unchanged(encoded_df, *conflicting_columns)
    decoded_col = decoded_text(spark, col("ids"), queries.default_tokenizer_path())
    actual = collect_rows(encoded_df, "doc_id", "ids", decoded_col, "shared_bytes")
    assert_rows_equal(
        [row[:3] for row in actual],
        [(doc_id, packed(library, text), text) for doc_id, text in rows],
    )
    assert all(
        shared == 0 if doc_id == 20 else shared > 0.8 * len(passage)
        for doc_id, *_, shared in actual
    )


def test_handles_empty_input_and_invalid_utf8_and_rejects_unsupported_tokenizer(
    spark, library
):
    path = queries.default_tokenizer_path()
    assert encode_documents(documents(spark, []), path).collect() == []
    # These bytes are deliberately invalid UTF-8.
    malformed_df = spark.range(1).select(
        col("id").alias("doc_id"), lit(b"a\xffb").cast("string").alias("text")
    )
    assert collect_rows(encode_documents(malformed_df, path), "ids") == [
        (packed(library, "a\ufffdb"),)
    ]
    with pytest.raises(ValueError, match="not a plain byte-level"):
        broadcast_tokenizer(
            spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )
