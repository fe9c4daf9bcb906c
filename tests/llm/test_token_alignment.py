import hashlib
import random
from collections import Counter
from itertools import accumulate, pairwise, product

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm import corpus
from tests.support.compare import assert_rows_equal, collect_rows
from tradegrid.llm import token_alignment, token_links
from tradegrid.llm.queries import (
    PIECE_MODEL_FILE,
    default_tokenizer_path,
    tokenizer_alignment,
)
from tradegrid.llm.token_alignment import TokenizerPair, align_tokens
from tradegrid.llm.token_links import (
    SCORE_COLUMNS,
    align_corpus,
    groups_digest,
    token_groups,
)


class ReferenceAligner:
    """Reference implementation that aligns one text at a time, encoding it in full with both tokenizer libraries."""

    def __init__(self):
        self.a = Tokenizer.from_file(default_tokenizer_path())
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(
            model_file=default_tokenizer_path(PIECE_MODEL_FILE)
        )

    def piece(self, token_id: int) -> bytes:
        piece = self.b.id_to_piece(token_id)
        return (
            bytes.fromhex(piece[3:5])
            if self.b.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    def groups(self, text: str | None) -> list[tuple[list[int], list[int]]]:
        ids_b = self.b.encode(text or "")
        if not text or b"".join(map(self.piece, ids_b)) != f" {text}".encode():
            return []
        encoded = self.a.encode(f" {text}", add_special_tokens=False)
        # Byte-level tokens use one character per byte, so string length equals byte length.
        index_a, index_b = (
            {
                end: token_count
                for token_count, end in enumerate(
                    accumulate(map(len, pieces), initial=0)
                )
            }
            for pieces in (encoded.tokens, map(self.piece, ids_b))
        )
        ids_a = encoded.ids
        boundaries = sorted(index_a.keys() & index_b.keys())
        return [
            (ids_a[index_a[start] : index_a[end]], ids_b[index_b[start] : index_b[end]])
            for start, end in pairwise(boundaries)
        ]

    def results(self, rows) -> tuple[list[tuple], list[tuple]]:
        groups = [self.groups(text) for _, text, *_ in rows]
        links = [
            Counter(link for group in doc_groups for link in product(*group))
            for doc_groups in groups
        ]
        counts = Counter(link for doc_links in links for link in doc_links)
        max_counts = Counter()
        for (a_id, _), count in counts.items():
            max_counts[a_id] = max(max_counts[a_id], count)
        scores = []
        for (doc_id, *_), doc_groups, doc_links in zip(rows, groups, links):
            serialized = ";".join(
                "|".join(",".join(map(str, side)) for side in group)
                for group in doc_groups
            )
            token_counts = [
                sum(len(group[side]) for group in doc_groups) for side in (0, 1)
            ]
            n_best = sum(
                n
                for link, n in doc_links.items()
                if counts[link] == max_counts[link[0]]
            )
            count_sum = sum(n * counts[link] for link, n in doc_links.items())
            digest = serialized and hashlib.sha256(serialized.encode()).hexdigest()
            scores.append(
                (
                    doc_id,
                    *token_counts,
                    len(doc_groups),
                    doc_links.total(),
                    n_best,
                    count_sum,
                    digest,
                )
            )
        return scores, [
            (a_id, b_id, count, count == max_counts[a_id])
            for (a_id, b_id), count in counts.items()
        ]


@pytest.fixture(scope="module")
def pair(spark):
    return TokenizerPair.load(
        spark, default_tokenizer_path(), default_tokenizer_path(PIECE_MODEL_FILE)
    )


def select_summary(scored_df, pair):
    return scored_df.select("doc_id", "n_a", "n_b", *SCORE_COLUMNS, groups_digest(pair))


@pytest.mark.parametrize("max_broadcast_pairs", [10**6, 0], ids=["broadcast", "joined"])
def test_edge_case_and_random_texts_match_reference(
    spark, pair, monkeypatch, max_broadcast_pairs
):
    for module, limit_name, value in (
        (token_alignment, "_BLOCK_BYTES", 2000),
        (token_alignment, "_REMEMBERED_WORDS", 300),
        (token_links, "_BLOCK_BYTES", 4000),
        (token_links, "_PAIRS_PER_TALLY", 100),
    ):
        monkeypatch.setattr(module, limit_name, value)
    rng = random.Random(5)
    fragments = [*"  \n\r\t aaeé.'s1漢😀-", "the", "<s>", "<0x41>", "<|endoftext|>"]
    texts = [" ", "a ", "a  ", "▁", "one ▁two three", "<unk> </s>", "=" * 999]
    texts += [
        "".join(rng.choices(fragments, k=rng.randrange(1, 60))) for _ in range(400)
    ]
    rows = [
        *corpus.EDGE_CASE_DOCUMENTS,
        *((1000 + index, text, None, None) for index, text in enumerate(texts)),
    ]
    docs = corpus.with_conflicting_columns(
        corpus.documents(spark, rows), "ids_a", "n_links", "scores", "batch"
    )
    scored_df, counts_df = align_corpus(docs, pair, max_broadcast_pairs)
    expected_scores, expected_counts = ReferenceAligner().results(rows)
    assert (
        corpus.physical_plan(select_summary(scored_df, pair)).count("ArrowEvalPython")
        == 1
    )
    assert_rows_equal(select_summary(scored_df, pair), expected_scores)
    assert_rows_equal(
        counts_df.select("a_id", "b_id", "documents", "best"), expected_counts
    )


def test_sample_documents_match_reference(spark, test_data):
    expected, _ = ReferenceAligner().results(
        corpus.read_sample_rows(test_data, "documents", "doc_id", "text")
    )
    assert_rows_equal(tokenizer_alignment(spark, str(test_data / "sf0.001")), expected)


def test_shared_vocabulary_words_are_counted_via_identity_map(spark, pair):
    _, counts_df = align_corpus(
        corpus.documents(spark, [(1, "the house of the people", None, None)] * 3), pair
    )
    assert collect_rows(counts_df, "documents", "same_bytes") == [(3, True)] * 4
    assert all(
        pair.identity[a_id] == b_id
        for a_id, b_id in collect_rows(counts_df, "a_id", "b_id")
    )


def test_group_with_billions_of_links_is_not_expanded(spark, pair):
    rows = [(1, "zn" * 100_000, None, None)]
    [(groups,)] = collect_rows(
        align_tokens(corpus.documents(spark, rows), pair), token_groups()
    )
    assert [(group["a"], group["b"]) for group in groups] == ReferenceAligner().groups(
        rows[0][1]
    )
    n_links = sum(len(group["a"]) * len(group["b"]) for group in groups)
    assert n_links > 2**31
    assert collect_rows(
        align_corpus(corpus.documents(spark, rows), pair)[0], *SCORE_COLUMNS
    ) == [(len(groups), *[n_links] * 3)]


@pytest.mark.parametrize(
    "rows", [[], [(1, None, None, None)]], ids=["no rows", "no text"]
)
def test_handles_empty_input_and_null_text(spark, pair, rows):
    scored_df, counts_df = align_corpus(corpus.documents(spark, rows), pair)
    assert (
        collect_rows(select_summary(scored_df, pair))
        == [(1, 0, 0, 0, 0, 0, 0, "")] * len(rows)
        and counts_df.isEmpty()
    )
