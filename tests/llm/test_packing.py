import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when
from tokenizers import Tokenizer

from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, generate_text
from tests.support.compare import assert_rows_equal, collect_rows
from tradegrid.llm import queries
from tradegrid.llm.packing import (
    assemble_sequences,
    chunk_documents,
    assign_pieces_to_sequences,
    shortest_pack_first,
)


def check_packing_utilization(assignments: list[tuple], max_length: int) -> float:
    """Assert that (sequence, offset, length) rows are contiguous and fit ``max_length``; return the utilization."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(assignments):
        sequences[sequence_id].append((offset, length))
    assert list(sequences) == list(range(len(sequences)))
    for offsets, lengths in (zip(*pieces) for pieces in sequences.values()):
        assert (
            list(offsets) == [0, *accumulate(lengths[:-1])]
            and sum(lengths) <= max_length
        )
    return sum(length for _, _, length in assignments) / (len(sequences) * max_length)


def test_assigns_short_pieces_to_shortest_packs():
    assert shortest_pack_first({7: 1, 6: 2, 3: 1, 1: 1}, 10) == {
        (7,): 1,
        (6, 3): 1,
        (6, 1): 1,
    }
    assert shortest_pack_first({2: 5 * 10**12}, 10) == {(2, 2, 2, 2, 2): 10**12}


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 32), st.integers(1, 10**6)))
def test_plan_assigns_every_piece_with_bounded_pattern_count(histogram):
    plan = shortest_pack_first(histogram, 32)
    assigned_counts = Counter()
    for pattern, count in plan.items():
        assert 0 < sum(pattern) <= 32 and count > 0
        for length in pattern:
            assigned_counts[length] += count
    assert assigned_counts == histogram and len(plan) <= 2 * len(histogram)


def reference_packing(lengths: list[int], max_length: int) -> Counter:
    """Assign pieces, longest first, to the shortest pack.

    If a piece does not fit, open enough new packs for all remaining pieces of that length.
    """
    packs, remaining = [], sorted(lengths)
    while remaining:
        if not packs or min(map(sum, packs)) + remaining[-1] > max_length:
            packs += [
                []
                for _ in range(
                    0, remaining.count(remaining[-1]), max_length // remaining[-1]
                )
            ]
        min(packs, key=lambda pack: (sum(pack), pack)).append(remaining.pop())
    return Counter(map(tuple, packs))


@settings(deadline=None)
@given(st.lists(st.integers(1, 16), max_size=80))
def test_histogram_packing_matches_reference(lengths):
    assert shortest_pack_first(Counter(lengths), 16) == reference_packing(lengths, 16)


def test_sequence_assignment_matches_reference(spark):
    lengths = np.random.default_rng(1).integers(1, 20, 400).tolist()
    sequences = defaultdict(tuple)
    assigned_df = assign_pieces_to_sequences(
        spark.createDataFrame(enumerate(lengths), "doc_id long, length long"), 32
    )
    for sequence_id, _, length in sorted(
        collect_rows(assigned_df, "sequence_id", "offset", "length")
    ):
        sequences[sequence_id] += (length,)
    assert Counter(sequences.values()) == reference_packing(lengths, 32)


def test_packs_every_token_once_with_high_utilization(spark, test_data, tmp_path):
    rows = EDGE_CASE_DOCUMENTS + corpus.read_sample_rows(
        test_data, "documents", "doc_id", "text"
    )
    rows += [(300, " a" * 1023), (301, " a" * 1024)]
    data_dir = corpus.write_table(tmp_path, "documents", corpus.document_table(rows))
    actual = collect_rows(queries.packed_pieces(spark, data_dir))

    tokenizer = Tokenizer.from_file(queries.default_tokenizer_path())
    expected = []
    for doc_id, text, *_ in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        pieces = {
            start: ids[start : start + 1024] for start in range(0, len(ids), 1024)
        }
        expected += [
            (doc_id, start, len(piece), zlib.crc32(piece), len(ids))
            for start, piece in pieces.items()
        ]
    assert_rows_equal([row[:5] for row in actual], expected)
    assert (
        check_packing_utilization([(row[5], row[6], row[2]) for row in actual], 1024)
        > 0.97
    )


def test_assignment_of_skewed_lengths_is_independent_of_partitioning(spark):
    length = when(col("id") % 3 > 0, 4).otherwise(col("id") % 16 + 1)
    conflicting_columns = "piece", "rank", "share", "count", "first_rank"
    pieces = corpus.with_conflicting_columns(
        spark.range(3000).withColumn("length", length), *conflicting_columns, "offset"
    )
    assigned_df = assign_pieces_to_sequences(pieces, 16)
    corpus.assert_columns_unchanged(assigned_df, *conflicting_columns)
    assert (
        check_packing_utilization(
            collect_rows(assigned_df, "sequence_id", "offset", "length"), 16
        )
        > 0.95
    )
    assert_rows_equal(
        assign_pieces_to_sequences(pieces.repartition(3), 16), collect_rows(assigned_df)
    )
    with pytest.raises(ValueError, match="no length from 1 to 15"):
        assign_pieces_to_sequences(pieces, 15)


def test_sequences_contain_pieces_followed_by_padding(spark):
    docs = documents(
        spark, [(doc_id, generate_text(doc_id, 3 * doc_id)) for doc_id in range(12)]
    )
    assigned_df = assign_pieces_to_sequences(
        chunk_documents(docs, queries.default_tokenizer_path(), 32, end_id=7), 32
    )
    sequences = {
        row[0]: row[1:]
        for row in collect_rows(assemble_sequences(assigned_df, 32, pad_id=258))
    }
    for sequence_id, offset, ids in collect_rows(
        assigned_df, "sequence_id", "offset", "ids"
    ):
        assert sequences[sequence_id][0][4 * offset :].startswith(ids)
    for ids, lengths in sequences.values():
        assert np.frombuffer(ids, "<u4")[sum(lengths) :].tolist() == [258] * (
            32 - sum(lengths)
        )


def test_empty_input_produces_no_pieces(spark):
    assert queries.build_packing_layout(documents(spark, [])).collect() == []
