"""Document-level quality filters and per-host failure rates.

If most of a host's documents fail the rules, its remaining documents are unlikely to be reliable. The raw
failure rate is noisy for hosts with few documents, so rates are smoothed with a beta prior fitted across
all hosts (empirical Bayes shrinkage).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct

from tradegrid.llm import arrays
from tradegrid.llm.columns import map_blocks
from tradegrid.operators.joins import lookup_join, unique_column_name
from tradegrid.session import fits_broadcast, materialize

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 3
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. The first two reject a document; the next two only affect its host's failure rate."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_word: float = 0.1
    max_dup_lines_per_word: float = 0.02
    max_host_failure_rate: float = 0.5
    min_prior_documents: float = 10.0

    def rejects(self, measures: Column) -> Column:
        is_repetitive = (
            100 * measures["n_repeat_words"]
            > self.max_repeat_percent * measures["n_words"]
        )
        return (measures["n_words"] < self.min_words) | is_repetitive

    def counts_against_host(self, measures: Column) -> Column:
        too_many_symbols = (
            measures["n_symbols"] > self.max_symbols_per_word * measures["n_words"]
        )
        too_many_dup_lines = (
            measures["n_dup_lines"] > self.max_dup_lines_per_word * measures["n_words"]
        )
        return self.rejects(measures) | too_many_symbols | too_many_dup_lines


def _count_repeated_words(words: arrays.Words) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram occurring more than once in that text."""
    word_ids = arrays.factorize(words.values)[0]
    text_indices = arrays.parent_indices(words.offsets)
    starts = arrays.concat_ranges(
        words.offsets[:-1], np.maximum(np.diff(words.offsets) - REPEAT_WINDOW + 1, 0)
    )
    key_fields = [
        text_indices[starts],
        *(word_ids[starts + shift] for shift in range(REPEAT_WINDOW)),
    ]
    flat_keys = np.stack(key_fields, axis=1, dtype=np.int32).ravel()
    ngram_ids = arrays.factorize(
        arrays.binary_array(flat_keys, np.arange(len(starts) + 1) * len(key_fields))
    )[0]
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    is_covered = np.zeros(len(word_ids), bool)
    for shift in range(REPEAT_WINDOW):
        is_covered[repeated_starts + shift] = True
    return arrays.list_sums(is_covered, words.offsets)


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _compute_text_measures(texts: pa.Array) -> pa.Array:
    data, offsets = arrays.to_byte_buffers(texts)
    words, texts = arrays.split_words(data, offsets), arrays.binary_array(data, offsets)
    measures = [
        np.diff(words.offsets),
        arrays.list_sums(arrays.is_char_start(data) & ~arrays.is_space(data), offsets),
        pc.count_substring_regex(texts, SYMBOL_PATTERN).to_numpy(),
        [_count_duplicate_lines(text) for text in texts.to_pylist()],
        _count_repeated_words(words),
    ]
    return pa.StructArray.from_arrays(
        [pa.array(values, pa.int64()) for values in measures], MEASURES
    )


def text_measures(text: Column) -> Column:
    """Return a struct of quality measures for the full text. All counts are zero for null or empty text.

    ``n_words`` counts words delimited by ASCII whitespace, and ``word_chars`` counts their code points.
    ``n_symbols`` counts matches of ``SYMBOL_PATTERN``, ``n_dup_lines`` counts non-blank lines that duplicate
    an earlier line, and ``n_repeat_words`` counts words covered by a trigram that occurs more than once.
    """
    schema = ", ".join(f"{name} long" for name in MEASURES)
    return map_blocks(
        text.cast("string"), _compute_text_measures, schema, arrays.MEGABYTE // 4
    )


def fit_beta_prior(host_stats: DataFrame, min_documents: float) -> tuple[float, float]:
    """Fit a beta prior to host failure rates and return its mean and weight (a pseudo-count of documents).

    Applies the method of moments to the ``documents`` and ``failures`` columns: the less overdispersed the
    rates are, the greater the prior's weight. ``min_documents`` is both the minimum weight and the fallback
    when the dispersion cannot be estimated.
    """
    documents = col("documents").cast("double")
    failures = col("failures").cast("double")
    num_hosts, total_docs, total_failures, sum_sq_rates, sum_sq_sizes = host_stats.agg(
        count("*"),
        F.sum(documents),
        F.sum(failures),
        F.sum(failures**2 / documents),
        F.sum(documents**2),
    ).first()
    mean = total_failures / total_docs if num_hosts else 0.0
    if num_hosts < 2 or num_hosts == total_docs or mean in (0.0, 1.0):
        return mean, min_documents
    overdispersion = (sum_sq_rates - total_failures * mean) / (mean * (1 - mean)) - (
        num_hosts - 1
    )
    correlation = max(
        overdispersion / (total_docs - sum_sq_sizes / total_docs - (num_hosts - 1)),
        1 / (total_docs + 1),
    )
    return mean, max(1 / correlation - 1, min_documents)


def evaluate_document_quality(
    docs: DataFrame,
    host: Column,
    rules: QualityRules = QualityRules(),
    keep_text: bool = True,
) -> DataFrame:
    """Return ``docs`` (``doc_id``, ``text``) with the ``text_measures`` fields and these quality columns:

    - ``base_failed``: the document itself is too short or too repetitive (always true for null text);
    - ``host_failure_rate``: the smoothed fraction of the host's documents that fail any rule;
    - ``kept``: ``base_failed`` is false and the host failure rate is within the threshold.

    A document with a null ``host`` gets a null rate and is evaluated on document-level rules only. Duplicate
    rows are each counted and returned. Empty input produces an empty result. Rows are materialized with their
    measures, so ``keep_text=False`` avoids rewriting the text and omits it from the result. Long texts are not
    truncated, so memory use is proportional to text length.
    """
    measures_col, host_key, rate_col = (
        unique_column_name(name, docs)
        for name in ("measures", "host_key", "shrunk_rate")
    )
    measures_df = docs.withColumns(
        {measures_col: text_measures(col("text")), host_key: host}
    )
    measures_df = materialize(measures_df if keep_text else measures_df.drop("text"))
    host_stats = (
        measures_df.where(col(host_key).isNotNull())
        .groupBy(host_key)
        .agg(
            count("*").alias("documents"),
            count_if(rules.counts_against_host(col(measures_col))).alias("failures"),
        )
    )
    prior_mean, prior_weight = fit_beta_prior(host_stats, rules.min_prior_documents)
    smoothed_rate = (col("failures") + prior_mean * prior_weight) / (
        col("documents") + prior_weight
    )
    host_rates = materialize(host_stats.select(host_key, smoothed_rate.alias(rate_col)))
    joined_df = lookup_join(
        measures_df,
        host_rates,
        [host_key],
        struct("doc_id", measures_col),
        fits_broadcast(host_rates),
    )

    is_rejected = rules.rejects(col(measures_col))
    output_columns = {
        **{name: col(measures_col)[name] for name in MEASURES},
        "base_failed": is_rejected,
        "kept": ~is_rejected
        & coalesce(col(rate_col) <= rules.max_host_failure_rate, lit(True)),
        "host_failure_rate": col(rate_col),
    }
    return joined_df.withColumns(output_columns).drop(measures_col, host_key, rate_col)
