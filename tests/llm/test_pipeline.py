import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm import corpus
from tests.llm.corpus import documents, generate_text
from tests.support.compare import assert_rows_equal, collect_rows
from tradegrid.llm.queries import default_tokenizer_path
from tradegrid.session import materialize

LANGUAGES = [*corpus.SYLLABLES] * 12
CLEAN_DOCS = [
    (doc_id, generate_text(doc_id, 70, lang), lang, f"host{doc_id % 5}")
    for doc_id, lang in enumerate(LANGUAGES)
]
LONG_DOC = 40, generate_text(40, 20_000), None, None
LOW_QUALITY_DOCS = [
    (50 + index, text, "aa", f"host{index}")
    for index, text in enumerate([None, "", "short", "a b c " * 40])
]
SPAM_DOCS = [
    (60, generate_text(60, 70), "aa", "spam"),
    *((doc_id, "buy now", "aa", "spam") for doc_id in range(100, 130)),
]
UNKNOWN_LANGUAGE_DOCS = [
    (70, " ".join(map(str, range(80))), None, "host3"),
    (
        71,
        " ".join(
            generate_text(71, num_words, lang)
            for lang, num_words in (("aa", 45), ("bb", 30), ("cc", 45))
        ),
        None,
        "host4",
    ),
]
DUPLICATE_DOCS = [
    CLEAN_DOCS[0],
    (80, CLEAN_DOCS[1][1].upper(), None, None),
    (None, *CLEAN_DOCS[2][1:]),
    (81, LONG_DOC[1] + " kato", None, None),
]


def test_each_stage_drops_only_expected_rows(spark):
    rows = [
        *CLEAN_DOCS,
        LONG_DOC,
        *LOW_QUALITY_DOCS,
        *SPAM_DOCS,
        *UNKNOWN_LANGUAGE_DOCS,
        *DUPLICATE_DOCS,
    ]
    conflicting_columns = (
        "kept",
        "score",
        "lang_pred",
        "n_words",
        "others",
        "fingerprint",
        "length",
    )
    docs = corpus.with_conflicting_columns(documents(spark, rows), *conflicting_columns)
    *filters, (_, pack) = corpus_pipeline.STAGES
    for (_, stage), dropped_rows in zip(
        filters,
        [LOW_QUALITY_DOCS + SPAM_DOCS, UNKNOWN_LANGUAGE_DOCS, DUPLICATE_DOCS],
        strict=True,
    ):
        input_dtypes = docs.dtypes
        docs = materialize(stage(spark, docs, ""))
        for row in dropped_rows:
            rows.remove(row)
        assert docs.dtypes == input_dtypes
        assert sorted(collect_rows(docs, *corpus.DOCUMENT_COLUMNS), key=repr) == sorted(
            rows, key=repr
        )
    corpus.assert_columns_unchanged(docs, *conflicting_columns)
    assert sorted(
        collect_rows(pack(spark, docs, "").where("start = 0"), "doc_id")
    ) == sorted(row[:1] for row in rows)


def test_pipeline_handles_empty_input(spark, tmp_path):
    pieces = corpus_pipeline.run(
        spark, corpus.write_table(tmp_path, "documents", corpus.document_table([]))
    )
    assert pieces.collect() == []
    assert pieces.columns == [
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "ids",
        "sequence_id",
        "offset",
    ]


@pytest.mark.parametrize(
    ("name", "kept"), [("language_id", []), ("near_dedup", [50]), ("packing", [50, 51])]
)
def test_downstream_stages_handle_null_and_empty_texts(spark, name, kept):
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, documents(spark, CLEAN_DOCS + LOW_QUALITY_DOCS[:2]), ""
    )
    assert {doc_id for (doc_id,) in collect_rows(result_df, "doc_id")} == {
        *range(len(CLEAN_DOCS)),
        *kept,
    }
    assert name == "packing" or "Exchange hashpartitioning" not in corpus.physical_plan(
        result_df
    )


def test_unlabeled_corpus_packs_every_document_into_sequences(spark, tmp_path):
    unlabeled_rows = [
        (doc_id, text, None, source) for doc_id, text, _, source in CLEAN_DOCS[:6]
    ]
    assert_rows_equal(
        corpus_pipeline.filter_language(
            spark, documents(spark, [*unlabeled_rows, UNKNOWN_LANGUAGE_DOCS[0]]), ""
        ),
        unlabeled_rows,
    )

    data_dir = corpus.write_table(
        tmp_path, "documents", corpus.document_table(unlabeled_rows)
    )
    corpus_pipeline.write_sequences(spark, data_dir, f"{data_dir}/sequences")
    packed_pieces = []
    for ids, lengths in collect_rows(
        spark.read.parquet(f"{data_dir}/sequences"), "ids", "lengths"
    ):
        *pieces, padding = np.split(np.frombuffer(ids, "<u4"), np.cumsum(lengths))
        assert len(ids) == 4 * 1024 and not padding.any()
        packed_pieces += [piece.tolist() for piece in pieces]
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    assert sorted(packed_pieces) == sorted(
        [*tokenizer.encode(row[1], add_special_tokens=False).ids, 0]
        for row in unlabeled_rows
    )
