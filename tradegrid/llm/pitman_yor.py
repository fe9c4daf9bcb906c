"""Document perplexity under a hierarchical Pitman-Yor bigram language model (Teh, 2006).

In Chinese restaurant process terms, each context word has a restaurant whose customers are the tokens that
follow it. Each of its tables sends one customer to a shared parent restaurant, whose base distribution is
uniform over the vocabulary plus one unknown word.

The corpus is tokenised once into blocks, which are not shuffled again. In each Gibbs sweep, a block
resamples table counts for the word pairs it owns, given the previous sweep's totals, and only per-word
table counts are exchanged. As in other parallel Gibbs samplers, the parent's predictive probabilities are
held fixed within a sweep. Seating arrangements are not stored: scoring replays the same random draws. These
are expensive for frequent pairs, so only the owning block replays them and shares the result with the others.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tradegrid.llm import arrays
from tradegrid.llm.block_totals import (
    Block,
    iter_blocks,
    grand_totals,
    decode_totals,
    pack,
    sum_over_blocks,
    unpack,
)
from tradegrid.llm.seating import MAX_ENUMERATED_CUSTOMERS, Draws, RestaurantLevel
from tradegrid.session import (
    eager_shuffle_cleanup,
    release_materialized,
    materialize,
    tuned,
)

BLOCK_BYTES = 6 * arrays.MEGABYTE
_PAIRS_PER_BATCH = 125_000

# Words are never empty, so the empty string can serve as both the end-of-text token and the initial context.
_BOUNDARY_TOKEN = b""


@dataclass(frozen=True)
class PitmanYorConfig:
    """Hyperparameters for the model's two levels, and the numbers of burn-in and sampling sweeps."""

    contexts: RestaurantLevel = RestaurantLevel(discount=0.85, strength=1.0)
    parent: RestaurantLevel = RestaurantLevel(discount=0.7, strength=100.0)
    burn_in: int = 2
    samples: int = 3
    seed: int = 0


class _SweepTotals(NamedTuple):
    """Corpus totals after a sweep. Sweep 0 is the initial state, with one table per dish."""

    number: int
    vocabulary: int
    tokens: int
    parent_customers: int
    parent_tables: int


class _WordState(NamedTuple):
    """Per-word state of a block: training count, table count of its restaurant and parent probability."""

    count: np.ndarray
    tables: np.ndarray
    in_parent: np.ndarray


class _Pairs(NamedTuple):
    """Bigrams, stored as context and next-word (dish) indices into a block's word hashes, ``words``."""

    words: np.ndarray
    contexts: np.ndarray
    dishes: np.ndarray

    @classmethod
    def of(cls, block: Block) -> "_Pairs":
        return cls(*(unpack(block[name]) for name in cls._fields))

    def only(self, selection: np.ndarray | slice) -> "_Pairs":
        return _Pairs(self.words, self.contexts[selection], self.dishes[selection])

    def keys(self) -> np.ndarray:
        combined_hashes = (
            arrays.splitmix64(self.words).view(np.int64)[self.contexts]
            ^ self.words[self.dishes]
        )
        return (arrays.splitmix64(combined_hashes) >> np.uint64(1)).view(np.int64)


def _extract_token_pairs(texts: pa.Array) -> tuple[_Pairs, np.ndarray]:
    """Return one pair per token, including end-of-text tokens, and the token count of each text."""
    data, offsets = arrays.to_byte_buffers(texts)
    words = arrays.split_words(arrays.ascii_lower(data), offsets)
    codes, unique_words = arrays.factorize(words.values)
    vocabulary = [*unique_words.to_numpy(zero_copy_only=False), _BOUNDARY_TOKEN]
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)
    hashes, ranks = np.unique(
        (hashes >> np.uint64(1)).view(np.int64), return_inverse=True
    )
    tokens = ranks.astype(np.int32)[
        np.insert(codes, words.offsets[1:], len(unique_words))
    ]
    return _Pairs(hashes, np.roll(tokens, 1), tokens), np.diff(words.offsets) + 1


def _build_block_row(block_id: int, docs: pa.RecordBatch) -> pa.RecordBatch:
    """Build a block row: its distinct pairs sorted by key, their counts, and the document of each occurrence."""
    token_pairs, lengths = _extract_token_pairs(docs["text"])
    keys = token_pairs.keys()
    order = np.argsort(keys)
    offsets = arrays.run_offsets(keys[order])
    pairs = token_pairs.only(order[offsets[:-1]])
    doc_indices = np.repeat(np.arange(len(docs), dtype=np.int32), lengths)[order]
    binary_columns = {
        **pairs._asdict(),
        "uses": np.diff(offsets),
        "training_uses": arrays.list_sums(
            ~np.asarray(docs["held_out"])[doc_indices], offsets
        ),
        "users": doc_indices,
    }
    return pa.record_batch(
        {
            "block": [block_id],
            "n_words": [len(pairs.words)],
            "n_pairs": [len(pairs.dishes)],
            **{
                name: pa.ListArray.from_arrays([0, len(docs)], docs[name])
                for name in ("doc_id", "held_out")
            },
            **{name: [pack(values)] for name, values in binary_columns.items()},
        }
    )


def _tokenise_into_blocks(docs: DataFrame, id_type: str, block_bytes: int) -> DataFrame:
    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_block_id = TaskContext.get().partitionId() << 32
        for block_id, block in enumerate(
            arrays.iter_row_blocks(batches, block_bytes), first_block_id
        ):
            yield _build_block_row(block_id, block)

    schema = (
        f"block long, n_words long, n_pairs long, doc_id array<{id_type}>, held_out array<boolean>, "
        "words binary, contexts binary, dishes binary, uses binary, training_uses binary, users binary"
    )
    return docs.mapInArrow(tokenise, schema)


def _compute_word_state(
    model: PitmanYorConfig, block: Block, sweep: _SweepTotals
) -> _WordState:
    _, (count, tables, customers, parent_tables) = decode_totals(
        block[f"sweep_{sweep.number}"]
    )
    uniform_prob = 1 / (sweep.vocabulary + 1)
    parent_probs = model.parent.predict(
        customers,
        parent_tables,
        sweep.parent_customers,
        sweep.parent_tables,
        uniform_prob,
    )
    return _WordState(count, tables, parent_probs)


def _resample_pair_tables(
    model: PitmanYorConfig,
    pairs: _Pairs,
    counts: np.ndarray,
    prev_state: _WordState,
    sweep_number: int,
) -> np.ndarray:
    """Sample each pair's table count for the given sweep. It is deterministic for pairs seen at most once."""
    stream = f"{model.seed}/{sweep_number}"
    repeated_indices = np.flatnonzero(counts > 1)
    if not len(repeated_indices):
        return counts
    pairs = pairs.only(repeated_indices)
    active_contexts = np.flatnonzero(np.bincount(pairs.contexts))
    context_weights = np.zeros(len(pairs.words))
    context_weights[active_contexts] = model.contexts.draw_appetite(
        prev_state.tables[active_contexts], Draws(pairs.words[active_contexts], stream)
    )
    weights = context_weights[pairs.contexts] * prev_state.in_parent[pairs.dishes]
    tables = np.minimum(counts, 1)
    tables[repeated_indices] = model.contexts.draw_tables(
        counts[repeated_indices], weights, Draws(pairs.keys(), stream)
    )
    return tables


def _count_pairs(block: Block) -> tuple[np.ndarray, np.ndarray]:
    return _Pairs.of(block).keys(), unpack(block["training_uses"])[None]


def _compute_word_totals(
    model: PitmanYorConfig, last: _SweepTotals | None, block: Block
) -> tuple[np.ndarray, np.ndarray]:
    """Aggregate the block's owned pairs per word: token count, table count as context and table count as dish."""
    owned, (counts,) = decode_totals(block["pair_counts"])
    owned = np.flatnonzero(owned)
    pairs = _Pairs.of(block).only(owned)
    counts = counts[owned]
    if last is None:
        tables = np.minimum(counts, 1)
    else:
        tables = _resample_pair_tables(
            model,
            pairs,
            counts,
            _compute_word_state(model, block, last),
            last.number + 1,
        )
    measures = (pairs.dishes, counts), (pairs.contexts, tables), (pairs.dishes, tables)
    return pairs.words, np.array(
        [np.bincount(*measure, len(pairs.words)) for measure in measures], np.int64
    )


def _resample_parent_tables(
    model: PitmanYorConfig,
    last: _SweepTotals | None,
    words: np.ndarray,
    totals: np.ndarray,
) -> np.ndarray:
    customers = totals[-1]
    if last is None:
        return np.minimum(customers, 1)
    stream = f"{model.seed}/{last.number + 1}/parent"
    parent_weight = model.parent.draw_appetite(
        np.array([last.parent_tables]), Draws(np.zeros(1, np.int64), stream)
    )
    weights = np.full(len(words), parent_weight[0] / (last.vocabulary + 1))
    return model.parent.draw_tables(customers, weights, Draws(words, stream))


def _join_totals(
    blocks: DataFrame, sweeps: dict[_SweepTotals, DataFrame], **pair_totals: DataFrame
) -> DataFrame:
    """Join the totals onto ``blocks``. All inputs share the same bucketing, so there is no shuffle or sort."""
    totals_by_column = pair_totals | {
        f"sweep_{sweep.number}": df for sweep, df in sweeps.items()
    }
    renamed_dfs = (
        df.withColumnRenamed("totals", name).hint("shuffle_hash")
        for name, df in totals_by_column.items()
    )
    return reduce(lambda joined, df: joined.join(df, "block"), renamed_dfs, blocks)


def _run_gibbs_sampler(
    model: PitmanYorConfig, blocks: DataFrame, pair_counts: DataFrame, n_words: int
) -> dict[_SweepTotals, DataFrame]:
    """Run all sweeps and return the word totals of the sampling sweeps and of the sweep preceding them."""
    sweeps: dict[_SweepTotals, DataFrame] = {}
    last = None
    for sweep_number in range(model.burn_in + model.samples + 1):
        inputs = _join_totals(
            blocks, {last: sweeps[last]} if last else {}, pair_counts=pair_counts
        )
        compute_totals = partial(_compute_word_totals, model, last)
        resample_parent = partial(_resample_parent_tables, model, last)
        totals = sum_over_blocks(inputs, compute_totals, n_words, resample_parent)
        tokens, _, customers, tables = grand_totals(totals, measures=4)
        if last and last.number < model.burn_in:
            release_materialized(sweeps.pop(last))
        last = _SweepTotals(
            sweep_number, last.vocabulary if last else tables, tokens, customers, tables
        )
        sweeps[last] = totals
    return sweeps


def _is_frequent_pair(counts: np.ndarray) -> np.ndarray:
    """Return a mask of the pairs whose table counts are cheaper to look up than to resample."""
    return counts > MAX_ENUMERATED_CUSTOMERS


def _select_lookup_pairs(counts: np.ndarray) -> np.ndarray:
    """Select the frequent pairs plus the first pair, which may have no owner, as each block must emit a key."""
    return _is_frequent_pair(counts) | (np.arange(len(counts)) == 0)


def _sample_frequent_pair_tables(
    model: PitmanYorConfig, sweeps: list[_SweepTotals], block: Block
) -> tuple[np.ndarray, np.ndarray]:
    """Sample each frequent pair's table count for the sweep after each of ``sweeps``; zero unless the block owns it."""
    owned, (counts,) = decode_totals(block["pair_counts"])
    lookup_mask = _select_lookup_pairs(counts)
    pairs = _Pairs.of(block).only(lookup_mask)
    counts = counts[lookup_mask]
    owned = np.flatnonzero(owned[lookup_mask])
    tables = np.zeros((model.samples, len(counts)), np.int64)
    if len(owned):
        for sample, last in zip(tables, sweeps, strict=True):
            prev_state = _compute_word_state(model, block, last)
            sample[owned] = _resample_pair_tables(
                model, pairs.only(owned), counts[owned], prev_state, last.number + 1
            )
    return pairs.keys(), tables


def _mean_predictive_probability(
    model: PitmanYorConfig,
    pairs: _Pairs,
    counts: np.ndarray,
    states: list[_WordState],
    table_samples: Iterable[np.ndarray],
) -> np.ndarray:
    """Average each pair's predictive probability over ``table_samples``, one sample per state transition."""
    prob_sums = np.zeros(len(counts))
    for tables, state in zip(table_samples, states[1:], strict=True):
        context_totals = state.count[pairs.contexts], state.tables[pairs.contexts]
        prob_sums += model.contexts.predict(
            counts, tables, *context_totals, state.in_parent[pairs.dishes]
        )
    return prob_sums / model.samples


def _compute_log_probabilities(
    model: PitmanYorConfig, block: Block, pairs: _Pairs, states: list[_WordState]
) -> np.ndarray:
    _, (counts,) = decode_totals(block["pair_counts"])
    probs = np.empty(len(counts))
    is_frequent = _is_frequent_pair(counts)
    frequent_tables = decode_totals(block["seatings"])[1][
        :, is_frequent[_select_lookup_pairs(counts)]
    ]
    probs[is_frequent] = _mean_predictive_probability(
        model, pairs.only(is_frequent), counts[is_frequent], states, frequent_tables
    )

    # Batch the pairs that need resampling together, so that each context's weight is drawn fewer times.
    infrequent_indices = np.concatenate(
        [np.flatnonzero((counts > 1) & ~is_frequent), np.flatnonzero(counts <= 1)]
    )
    sweep_inputs = list(enumerate(states[:-1], model.burn_in + 1))
    for start in range(0, len(infrequent_indices), _PAIRS_PER_BATCH):
        batch_indices = infrequent_indices[start : start + _PAIRS_PER_BATCH]
        batch = pairs.only(batch_indices), counts[batch_indices]
        resampled_tables = (
            _resample_pair_tables(model, *batch, prev_state, sweep_number)
            for sweep_number, prev_state in sweep_inputs
        )
        probs[batch_indices] = _mean_predictive_probability(
            model, *batch, states, resampled_tables
        )
    return np.log10(probs)


def _score_block(
    model: PitmanYorConfig,
    sweeps: list[_SweepTotals],
    id_type: pa.DataType,
    block: Block,
) -> pa.RecordBatch:
    pairs = _Pairs.of(block)
    states = [_compute_word_state(model, block, sweep) for sweep in sweeps]
    log_probs = _compute_log_probabilities(model, block, pairs, states)

    occurrence_counts = unpack(block["uses"])
    doc_indices = unpack(block["users"])
    train_counts = states[0].count
    corpus_totals = sweeps[0]
    add_one_log_probs = np.log10(
        (train_counts + 1) / (corpus_totals.tokens + corpus_totals.vocabulary + 1)
    )

    def sum_by_document(pair_values: np.ndarray) -> np.ndarray:
        return np.bincount(doc_indices, np.repeat(pair_values, occurrence_counts))

    return pa.record_batch(
        {
            "doc_id": pa.array(block["doc_id"], id_type),
            "held_out": block["held_out"],
            "n_tokens": np.bincount(doc_indices),
            "n_known": sum_by_document((train_counts > 0)[pairs.dishes]).astype(
                np.int64
            ),
            "train_tokens": np.full(len(block["doc_id"]), corpus_totals.tokens),
            "base_score": sum_by_document(add_one_log_probs[pairs.dishes]),
            "score": sum_by_document(log_probs),
        }
    )


def _score_blocks(
    model: PitmanYorConfig, blocks: DataFrame, sweeps: list[_SweepTotals], id_type: str
) -> DataFrame:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in iter_blocks([batch]):
                yield _score_block(
                    model, sweeps, batch["doc_id"].type.value_type, block
                )

    schema = (
        f"doc_id {id_type}, held_out boolean, n_tokens long, n_known long, train_tokens long, "
        "base_score double, score double"
    )
    return blocks.mapInArrow(score, schema)


def _single_block_batch_conf(block_bytes: int) -> dict[str, str]:
    """Return Spark settings for rows that are whole, pre-compressed blocks; the defaults buffer dozens off-heap."""
    return {
        "spark.sql.execution.arrow.maxBytesPerBatch": str(block_bytes * 3 // 4),
        "spark.sql.parquet.compression.codec": "uncompressed",
    }


def score_documents(
    docs: DataFrame,
    held_out: Column,
    model: PitmanYorConfig = PitmanYorConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Score every row of ``docs`` (``doc_id``, ``text``), training on all rows that are not ``held_out``.

    Texts are split on ASCII whitespace, with A to Z lowercased and one end-of-text token appended. Tokens
    are identified by 63-bit hashes. The result has ``doc_id``, ``held_out``, and:

    - ``n_tokens``, of which ``n_known`` occur among the ``train_tokens`` tokens of the training set;
    - ``score``: the log10 probability of the text, with each token's probability averaged over the samples;
    - ``perplexity``: the corresponding inverse probability per token;
    - ``base_score``: the log10 probability under a baseline unigram model with add-one smoothing.

    A null text is treated as empty and so has one token; a null ``held_out`` is treated as false. Duplicate rows
    are each counted and returned. With no training data, every token is the unknown word and scores 0. An empty
    input gives an empty result. A task holds about ``block_bytes`` of text at a time, which does not affect the
    result; texts are never split, so a longer one is scored whole and needs memory proportional to its length.
    """
    if model.samples < 1 or model.burn_in < 0:
        raise ValueError("samples must be positive and burn_in not negative")
    spark = docs.sparkSession
    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select(
        "doc_id",
        col("text").cast("string"),
        coalesce(held_out, lit(False)).alias("held_out"),
    )
    with eager_shuffle_cleanup(spark), tuned(
        spark, _single_block_batch_conf(block_bytes)
    ):
        blocks = materialize(
            _tokenise_into_blocks(texts, id_type, block_bytes), bucket_by="block"
        )
        n_words, n_pairs = (
            total or 0
            for total in blocks.agg(F.sum("n_words"), F.sum("n_pairs")).first()
        )
        pairs = blocks.select("block", *_Pairs._fields)
        pair_counts = sum_over_blocks(
            blocks.select(*pairs.columns, "training_uses"), _count_pairs, n_pairs
        )
        sweeps = _run_gibbs_sampler(model, pairs, pair_counts, n_words)

        *prev_sweeps, _ = sweeps
        sampling_inputs = _join_totals(
            pairs,
            {sweep: sweeps[sweep] for sweep in prev_sweeps},
            pair_counts=pair_counts,
        )
        frequent_tables = sum_over_blocks(
            sampling_inputs,
            partial(_sample_frequent_pair_tables, model, prev_sweeps),
            n_pairs,
        )

        scoring_inputs = _join_totals(
            blocks.drop("training_uses"),
            sweeps,
            pair_counts=pair_counts,
            seatings=frequent_tables,
        )
        scored = materialize(
            _score_blocks(model, scoring_inputs, list(sweeps), id_type)
        )
    release_materialized(blocks, pair_counts, frequent_tables, *sweeps.values())
    return scored.withColumn(
        "perplexity", F.pow(lit(10.0), -col("score") / col("n_tokens"))
    )
