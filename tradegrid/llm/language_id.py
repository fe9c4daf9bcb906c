"""Span-level language identification for mixed-language texts.

A word's script determines its candidate languages, which are then scored by character n-grams.
Viterbi decoding over the word scores penalizes each language switch, so a loanword takes the
language of its sentence while a longer foreign passage gets its own span.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tradegrid.llm import arrays
from tradegrid.llm.columns import map_blocks, valid_text
from tradegrid.llm.scripts import SCRIPTS, Alphabet, Vocabulary
from tradegrid.operators.joins import unique_column_name

UNDETERMINED = "und"
MAX_LANGUAGES = 256
NGRAM_HASH_BITS = 16
NGRAM_ORDERS = 3
MIN_SCRIPT_SHARE = 0.01
POOLED_WEIGHT = 0.02
SWITCH_PENALTY = 15.0

_NUM_NGRAM_BUCKETS = 1 << NGRAM_HASH_BITS
_BLOCK_BYTES = 4 * arrays.MEGABYTE
_PREDICTION_SCHEMA = "lang_pred string, score double, spans array<struct<start: long, end: long, lang: string>>"


def _hash_ngrams(vocabulary: Vocabulary) -> tuple[list[np.ndarray], np.ndarray]:
    """Return, per order, the hashes of the n-grams ending at each character and word boundary, plus word offsets."""
    offsets = vocabulary.offsets + np.arange(len(vocabulary.offsets))
    characters = np.insert(vocabulary.characters, vocabulary.offsets[1:], ord(" "))
    ngrams = []
    prefix_hashes = np.zeros(len(characters), np.uint32)
    for order in range(1, NGRAM_ORDERS + 1):
        hashes = (prefix_hashes ^ characters) * np.uint32(0x9E3779B1)
        ngrams.append((hashes >> np.uint32(32 - NGRAM_HASH_BITS)).astype(np.int32))
        prefix_hashes = np.roll(hashes ^ (hashes >> np.uint32(15)), 1)
        prefix_hashes[offsets[:-1]] = order << 24
    return ngrams, offsets


def _count_features(alphabet: Alphabet, texts: pa.Array) -> np.ndarray:
    """Return the count of each hashed n-gram in ``texts``, followed by the letter count of each script."""
    words, vocabulary = alphabet.split(texts)
    word_counts = np.bincount(words.numbers, minlength=len(vocabulary.scripts))
    ngrams, offsets = _hash_ngrams(vocabulary)
    weights = np.repeat(word_counts.astype(float), np.diff(offsets))
    ngram_counts = sum(
        np.bincount(buckets, weights, _NUM_NGRAM_BUCKETS) for buckets in ngrams
    )
    script_counts = np.bincount(
        vocabulary.scripts, word_counts * vocabulary.letters, len(SCRIPTS)
    )
    return np.concatenate([ngram_counts, script_counts]).astype(np.int64)


def viterbi_decode(
    scores: np.ndarray, offsets: np.ndarray, penalty: float
) -> np.ndarray:
    """Return each word's label on the highest-scoring path through its text's ``scores`` (words x labels).

    All texts are decoded in lockstep. They are sorted longest first, so those still active at a step form a prefix.
    Ties are broken in favor of staying in the same language, then by the lowest label.
    """
    lengths = np.diff(offsets)
    length_order = np.argsort(-lengths, kind="stable")
    num_active = np.searchsorted(
        -lengths[length_order], -np.arange(lengths.max(initial=0))
    )
    step_offsets = arrays.lengths_to_offsets(num_active)
    word_indices = offsets[
        length_order[arrays.concat_ranges(np.zeros_like(num_active), num_active)]
    ] + arrays.parent_indices(step_offsets)
    transitions = list(
        zip(
            step_offsets[:-2].tolist(),
            step_offsets[1:-1].tolist(),
            num_active[1:].tolist(),
        )
    )

    lattice = scores[word_indices]
    for prev_start, start, count in transitions:
        prev_scores = lattice[prev_start : prev_start + count]
        lattice[start : start + count] += np.maximum(
            prev_scores - prev_scores.max(axis=1, keepdims=True), -penalty
        )

    labels = lattice.argmax(axis=1)
    rows = np.arange(len(lattice))
    can_stay = lattice >= lattice[rows, labels][:, None] - penalty
    for prev_start, start, count in reversed(transitions):
        prev_slice = slice(prev_start, prev_start + count)
        next_labels = labels[start : start + count]
        np.copyto(
            labels[prev_slice],
            next_labels,
            where=can_stay[rows[prev_slice], next_labels],
        )
    path = np.empty_like(labels)
    path[word_indices] = labels
    return path


@dataclass(frozen=True)
class LanguageModel:
    """N-gram log probabilities (n-grams x languages) and the scripts that each language is written in."""

    languages: list[str]
    gram_scores: np.ndarray
    written_in: np.ndarray
    alphabet: Alphabet

    def _word_scores(self, vocabulary: Vocabulary) -> np.ndarray:
        """Return scores (words x languages) relative to each word's best. All languages tie on an unknown script."""
        ngrams, offsets = _hash_ngrams(vocabulary)
        scores = sum(
            arrays.list_sums(self.gram_scores.take(buckets, axis=0), offsets)
            for buckets in ngrams
        )
        is_candidate = self.written_in[vocabulary.scripts]
        scores[~is_candidate] = -np.inf
        scores[~is_candidate.any(axis=1)] = 0
        return (scores - scores.max(axis=1, keepdims=True)) / NGRAM_ORDERS

    def label(self, texts: pa.Array, penalty: float) -> pa.Array:
        """Predict the language, score and spans of each text in a block."""
        words, vocabulary = self.alphabet.split(texts)
        scores = self._word_scores(vocabulary).take(words.numbers, axis=0)
        path = viterbi_decode(scores, words.offsets, penalty)
        text_ids = arrays.parent_indices(words.offsets)
        span_offsets = arrays.run_offsets(text_ids, path)
        first_word = span_offsets[:-1]
        last_word = span_offsets[1:] - 1
        text_ids = text_ids[first_word]
        labels = path[first_word]

        span_scores = arrays.list_sums(scores, span_offsets)
        likelihoods = np.exp(
            span_scores - span_scores.max(axis=1, keepdims=True), dtype=float
        )
        confidence = likelihoods[np.arange(len(labels)), labels] / likelihoods.sum(
            axis=1
        )
        known_letters = (
            vocabulary.letters * self.written_in.any(axis=1)[vocabulary.scripts]
        )
        support = np.zeros((len(texts), len(self.languages)))
        np.add.at(
            support,
            (text_ids, labels),
            confidence * arrays.list_sums(known_letters[words.numbers], span_offsets),
        )
        letter_counts = arrays.list_sums(
            vocabulary.letters[words.numbers], words.offsets
        )

        label_names = pa.array([*self.languages, UNDETERMINED])
        starts = words.starts[first_word] - words.text_starts[text_ids]
        ends = (
            words.starts[last_word]
            + np.diff(vocabulary.offsets)[words.numbers[last_word]]
            - words.text_starts[text_ids]
        )
        span_rows = pa.StructArray.from_arrays(
            [starts, ends, label_names.take(labels)], ["start", "end", "lang"]
        )
        columns = [
            label_names.take(
                np.where(letter_counts > 0, support.argmax(axis=1), len(self.languages))
            ),
            support.max(axis=1) / np.maximum(letter_counts, 1),
            pa.ListArray.from_arrays(
                np.searchsorted(first_word, words.offsets).astype(np.int32), span_rows
            ),
        ]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "spans"])


def _aggregate_feature_counts(
    labeled_df: DataFrame, languages: list[str], alphabet: Alphabet
) -> np.ndarray:
    """Sum feature counts (features x languages) over all rows. Each task emits one partial aggregate of this size."""
    shape = (_NUM_NGRAM_BUCKETS + len(SCRIPTS), len(languages))

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape, np.int64)
        for batch in batches:
            for language in batch["lang"].unique().to_pylist():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                for block in arrays.iter_text_blocks(texts, _BLOCK_BYTES):
                    counts[:, languages.index(language)] += _count_features(
                        alphabet, block
                    )
        nonzero_cells = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": nonzero_cells, "uses": counts.ravel()[nonzero_cells]}
        )

    partial_counts_df = labeled_df.mapInArrow(count_partition, "cell long, uses long")
    totals = (
        partial_counts_df.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    )
    counts = np.zeros(shape)
    counts.ravel()[totals["cell"].to_numpy()] = totals["uses"].to_numpy()
    return counts


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Train a model on the full ``text`` of all ``docs`` with a non-null ``lang``.

    Model size depends only on the number of languages, which must not exceed ``MAX_LANGUAGES``.
    Languages whose texts contain no letters are dropped. Without usable training data, the model labels
    every text ``UNDETERMINED``.
    """
    labeled_df = docs.select(
        col("lang").cast("string"), valid_text().alias("text")
    ).dropna(subset="lang")
    languages = sorted(
        row.lang for row in labeled_df.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    alphabet = Alphabet.build()
    counts = _aggregate_feature_counts(labeled_df, languages, alphabet)
    observed_ids = np.flatnonzero(counts.any(axis=0))
    if not len(observed_ids):
        empty_params = np.zeros((_NUM_NGRAM_BUCKETS, 1), np.float32), np.zeros(
            (len(SCRIPTS), 1), bool
        )
        return LanguageModel([UNDETERMINED], *empty_params, alphabet)

    ngram_probs, script_shares = (
        part / part.sum(axis=0)
        for part in np.split(counts[:, observed_ids], [_NUM_NGRAM_BUCKETS])
    )
    # Interpolate with the pooled distribution to bound the influence of any one n-gram, even with imbalanced samples.
    smoothed = (1 - POOLED_WEIGHT) * ngram_probs + POOLED_WEIGHT * (
        ngram_probs.mean(axis=1, keepdims=True) + 1 / _NUM_NGRAM_BUCKETS
    )
    log_probs = np.ascontiguousarray(np.log(smoothed), np.float32)
    return LanguageModel(
        [languages[i] for i in observed_ids],
        log_probs,
        script_shares >= MIN_SCRIPT_SHARE,
        alphabet,
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``spans`` columns to ``docs``, computed only from each row's full ``text``.

    A span covers code points ``start`` (inclusive) to ``end`` (exclusive). ``score`` is the fraction of the text's
    letters in spans of ``lang_pred``, weighted by span confidence. The language with the highest fraction is
    predicted, with ties broken by name. ``penalty`` is the cost of a language switch, in nats.

    A text that is null or has no letters is ``UNDETERMINED``, with score 0 and no spans. Letters in a script that
    no language uses count toward no language. Duplicate rows are preserved, and empty input gives empty output.
    Long texts are not truncated; memory use is proportional to the number of words times the number of languages.
    """
    block_bytes = min(_BLOCK_BYTES, 8 * _BLOCK_BYTES // len(model.languages))
    temp_col = unique_column_name("labels", docs)
    prediction = map_blocks(
        valid_text(),
        lambda texts: model.label(texts, penalty),
        _PREDICTION_SCHEMA,
        block_bytes,
    )
    output_columns = {
        field: col(temp_col)[field] for field in ("lang_pred", "score", "spans")
    }
    return (
        docs.withColumn(temp_col, prediction).withColumns(output_columns).drop(temp_col)
    )
