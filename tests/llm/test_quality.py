from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, generate_text, split_words
from tests.support.compare import assert_rows_equal, collect_rows
from tradegrid.llm import queries
from tradegrid.llm.quality import MEASURES, fit_beta_prior, evaluate_document_quality
from tradegrid.session import BROADCAST_BYTES, BROADCAST_SETTING


def reference_quality_metrics(text):
    words = split_words(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 2 * len(repeated) > len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def test_quality_metrics_match_reference(spark, test_data, tmp_path):
    boundary_cases = [
        (200, generate_text(1, 49)),
        (201, generate_text(1, 50)),
        (202, "a b c " * 10 + generate_text(2, 30)),
    ]
    texts = (
        EDGE_CASE_DOCUMENTS
        + boundary_cases
        + corpus.read_sample_rows(test_data, "documents", "doc_id", "text")
    )
    rows = [(doc_id, text, None, "mostly sound") for doc_id, text, *_ in texts]
    result_df = queries.quality_verdicts(
        spark, corpus.write_table(tmp_path, "documents", corpus.document_table(rows))
    )
    expected = [(doc_id, *reference_quality_metrics(text)) for doc_id, text, *_ in rows]
    assert_rows_equal(
        result_df.select("doc_id", *MEASURES, "base_failed", "kept"),
        [(*row, not row[-1]) for row in expected],
    )


@pytest.mark.parametrize("broadcast_bytes", [0, BROADCAST_BYTES])
def test_drops_valid_documents_from_failing_host_unless_sample_is_too_small(
    spark, broadcast_bytes
):
    spark = spark.newSession()
    spark.conf.set(BROADCAST_SETTING, broadcast_bytes)
    noisy_text = generate_text(0, 60) + " ###" * 5
    good_hosts = {f"good{index}": (27, 3, 0) for index in range(12)}
    counts_by_host = {
        **good_hosts,
        "spam": (4, 30, 30),
        "new": (1, 2, 0),
        None: (1, 9, 1),
    }
    rows = [
        (doc_id, text, None, host)
        for host, (n_valid, n_short, n_noisy) in counts_by_host.items()
        for doc_id, text in enumerate(
            [generate_text(1, 60)] * n_valid
            + ["too short"] * n_short
            + [noisy_text] * n_noisy
        )
    ]
    evaluated_df = evaluate_document_quality(documents(spark, rows), col("source"))
    host_stats_df = evaluated_df.groupBy("source").agg(
        count_if("kept"), F.max("host_failure_rate")
    )
    kept_counts, rates = (
        {row[0]: row[index] for row in collect_rows(host_stats_df)} for index in (1, 2)
    )
    assert (
        kept_counts["good0"],
        kept_counts["spam"],
        kept_counts["new"],
        kept_counts[None],
    ) == (27, 0, 1, 2)
    assert 0.1 < rates["good0"] < rates["new"] < 0.5 < rates["spam"] < 60 / 64
    assert rates[None] is None


def test_recovers_beta_prior_from_simulated_hosts(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 200, 3000)
    failures = rng.binomial(sizes, rng.beta(6, 24, len(sizes)))
    host_stats_df = spark.createDataFrame(
        np.stack([sizes, failures], axis=1), ["documents", "failures"]
    )
    assert fit_beta_prior(host_stats_df, min_documents=1) == pytest.approx(
        (0.2, 30), rel=0.1
    )
    assert fit_beta_prior(
        host_stats_df.withColumn("failures", lit(0)), min_documents=7
    ) == (0.0, 7)


def test_preserves_extra_columns_and_handles_empty_input(spark):
    conflicting_columns = (
        "measures",
        "HOST_KEY",
        "shrunk_rate",
        "salt",
        "count",
        "documents",
    )
    docs = corpus.with_conflicting_columns(
        documents(spark, EDGE_CASE_DOCUMENTS), *conflicting_columns, "kept"
    )
    evaluated_df = evaluate_document_quality(docs, col("source"))
    corpus.assert_columns_unchanged(evaluated_df, *conflicting_columns)
    assert dict(evaluated_df.dtypes)["kept"] == "boolean"
    assert (
        evaluate_document_quality(documents(spark, []), col("source")).collect() == []
    )


def test_host_failure_rates_and_kept_flags_match_reference(spark, tmp_path):
    rng, rows = np.random.default_rng(4), []
    failing_texts = [
        "short",
        generate_text(1, 60) + " ###" * 5,
        generate_text(2, 60) + "\nsame" * 3,
    ]
    for host, failure_rate in enumerate(rng.beta(1, 1.5, 30)):
        for fails in rng.random(rng.integers(1, 40)) < failure_rate:
            rows.append(
                (
                    len(rows),
                    (
                        failing_texts[len(rows) % 3]
                        if fails
                        else generate_text(len(rows), 60)
                    ),
                    None,
                    f"host{host}",
                )
            )
    sizes = Counter(row[3] for row in rows)
    failures = Counter(row[3] for row in rows if row[1] in failing_texts)

    # Pearson's chi-squared exceeds its degrees of freedom by the intra-host correlation times the hosts' effective size.
    mean = failures.total() / len(rows)
    dof = len(sizes) - 1
    chi_squared = sum(
        (failures[host] - size * mean) ** 2 / (size * mean * (1 - mean))
        for host, size in sizes.items()
    )
    prior_weight = (
        sum((size - 1) * (1 - size / len(rows)) for size in sizes.values())
        / (chi_squared - dof)
        - 1
    )
    host_stats_df = spark.createDataFrame(
        [(size, failures[host]) for host, size in sizes.items()],
        ["documents", "failures"],
    )
    assert (
        fit_beta_prior(host_stats_df, 0.0) == pytest.approx((mean, prior_weight))
        and prior_weight < 10
    )

    rates = {
        host: (failures[host] + 10 * mean) / (size + 10) for host, size in sizes.items()
    }
    assert min(rates.values()) < 0.5 < max(rates.values())
    result_df = queries.quality_verdicts(
        spark, corpus.write_table(tmp_path, "documents", corpus.document_table(rows))
    )
    expected = [
        (doc_id, text != "short" and rates[host] <= 0.5, rates[host])
        for doc_id, text, _, host in rows
    ]
    assert_rows_equal(result_df.select("doc_id", "kept", "host_failure_rate"), expected)
