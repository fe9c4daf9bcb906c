"""Corpus-wide sums by key, returned to the text blocks that contain each key.

Each block sends its distinct keys with partial counts and receives the totals for only those keys. Keys are
shuffled in compressed requests, one per block and key-range shard, at about six bytes per key. A key is sent
once per block regardless of its frequency, which avoids shard skew, and no table of all keys is ever built
or broadcast.

The numbers of blocks and shards both grow with the corpus. When there are more shards than the per-block request
limit, relays are added as intermediate aggregation levels. Each relay sums the counts of a few blocks for one part
of the key range, acts as a block for the next level, and forwards the totals back. This keeps the number of requests
from growing quadratically with the corpus size.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import count, pairwise
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, explode, sort_array, struct

from tradegrid.llm import arrays
from tradegrid.session import release_materialized, get_shuffle_partitions, materialize

KEYS_PER_SHARD = 500_000
MAX_PARCELS = 512
KEY_LIMIT = 1 << 63

Block = dict[str, Any]
CountKeysFn = Callable[[Block], tuple[np.ndarray, np.ndarray]]
DeriveMeasuresFn = Callable[[np.ndarray, np.ndarray], np.ndarray]

_REQUEST_SCHEMA = "shard int, block long, keys binary, counts binary"
_RESPONSE_SCHEMA = "shard int, block long, packed binary, sums array<long>"


def pack(values: np.ndarray) -> bytes:
    """Compress non-negative integers by byte plane, which works well for sorted or small values."""
    values = np.ascontiguousarray(values, "<i8").ravel()
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    planes = values.view(np.uint8).reshape(-1, 8)
    return bytes([width]) + zstandard.compress(
        np.stack([planes[:, byte] for byte in range(width)]), 1
    )


def unpack(packed: bytes) -> np.ndarray:
    """Decompress the output of ``pack`` into a flat integer array."""
    planes = np.frombuffer(
        zstandard.decompress(memoryview(packed)[1:]), np.uint8
    ).reshape(packed[0], -1)
    values = planes[-1].astype(np.int64)
    for plane in planes[-2::-1]:
        values <<= 8
        values |= plane
    return values


def iter_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
    """Yield the rows of a block table as dicts, one at a time."""
    for batch in batches:
        for row in range(len(batch)):
            yield batch.slice(row, 1).to_pylist()[0]


class Route(NamedTuple):
    """A multi-level routing plan to ``fan_out ** levels`` shards, with ``hops`` levels remaining.

    At each level a sender splits its key range into ``fan_out`` partitions. A partition has one receiver for each
    shard it spans, so every receiver gets about as many keys as a shard.
    """

    fan_out: int
    levels: int
    hops: int

    @classmethod
    def of(cls, num_keys: int) -> "Route":
        shards = num_keys // KEYS_PER_SHARD + 1
        levels = next(levels for levels in count(1) if MAX_PARCELS**levels >= shards)
        return cls(
            next(fan_out for fan_out in count(1) if fan_out**levels >= shards),
            levels,
            levels,
        )

    @property
    def shards(self) -> int:
        return self.fan_out**self.levels

    def receivers(self, sender: int, keys: np.ndarray) -> np.ndarray:
        """Return the next-hop receiver of each key. The result is sorted if the keys are."""
        shard = (
            keys.view(np.uint64) // np.uint64(-(-KEY_LIMIT // self.shards))
        ).astype(np.int32)
        span = self.fan_out ** (self.hops - 1)
        return (
            shard - shard % span + int(arrays.splitmix64(np.array([sender]))[0]) % span
        )


class _Merged(NamedTuple):
    """One receiver's merged requests: distinct ``keys``, summed ``counts``, and the mapping back to each sender."""

    keys: np.ndarray
    counts: np.ndarray
    senders: list[int]
    offsets: np.ndarray
    numbers: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, requests: list[dict]) -> "_Merged":
        requests = sorted(requests, key=lambda request: request["block"])
        key_arrays = [unpack(request["keys"]) for request in requests]
        counts = [
            unpack(request["counts"]).reshape(-1, len(keys))
            for keys, request in zip(key_arrays, requests)
        ]
        keys, first_indices, inverse = np.unique(
            np.concatenate(key_arrays), return_index=True, return_inverse=True
        )
        sums = np.array(
            [np.bincount(inverse, measure) for measure in np.hstack(counts)], np.int64
        )
        offsets = arrays.lengths_to_offsets(
            [len(sender_keys) for sender_keys in key_arrays]
        )
        return cls(
            keys,
            sums,
            [request["block"] for request in requests],
            offsets,
            inverse,
            first_indices,
        )

    def replies(
        self, receiver: int, owned: np.ndarray | bool, totals: np.ndarray
    ) -> pa.RecordBatch:
        """Build a response per sender with its keys' ``totals``. Each ``owned`` key is assigned to its first sender."""
        is_owner = np.zeros(len(self.numbers), np.int64)
        is_owner[self.first] = owned
        responses = [
            np.vstack([is_owner[a:b], totals[:, self.numbers[a:b]]])
            for a, b in pairwise(self.offsets)
        ]
        return pa.record_batch(
            {
                "shard": np.full(len(responses), receiver, np.int32),
                "block": self.senders,
                "packed": [pack(response) for response in responses],
                "sums": [
                    (response[1:] * response[0]).sum(axis=1).tolist()
                    for response in responses
                ],
            }
        )


def _emit_partial_counts(
    tally: CountKeysFn, route: Route, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches):
        keys, counts = tally(block)
        receivers = route.receivers(block["block"], keys)
        offsets = arrays.run_offsets(receivers)
        yield pa.record_batch(
            {
                "shard": receivers[offsets[:-1]],
                "block": np.full(len(offsets) - 1, block["block"]),
                "keys": [pack(keys[start:end]) for start, end in pairwise(offsets)],
                "counts": [
                    pack(counts[:, start:end]) for start, end in pairwise(offsets)
                ],
            }
        )


def _reduce_shard(derive: DeriveMeasuresFn | None, requests: pa.Table) -> pa.Table:
    merged = _Merged.of(requests.to_pylist())
    totals = (
        merged.counts
        if derive is None
        else np.vstack([merged.counts, derive(merged.keys, merged.counts)])
    )
    return pa.Table.from_batches(
        [merged.replies(requests["shard"][0].as_py(), True, totals)]
    )


def _count_relay_keys(relay: Block) -> tuple[np.ndarray, np.ndarray]:
    merged = _Merged.of(relay["parcels"])
    return merged.keys, merged.counts


def _forward_relay_responses(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for relay in iter_blocks(batches):
        yield _Merged.of(relay["parcels"]).replies(
            relay["block"], *decode_totals(relay["totals"])
        )


def _stage_responses_by_block(responses: DataFrame) -> DataFrame:
    by_block = responses.repartition(
        get_shuffle_partitions(responses.sparkSession), "block"
    ).groupBy("block")
    sorted_responses = sort_array(collect_list(struct("shard", "packed", "sums")))
    return materialize(
        by_block.agg(sorted_responses.alias("totals")), bucket_by="block"
    )


def _shuffle_totals(
    senders: DataFrame,
    tally: CountKeysFn,
    route: Route,
    derive: DeriveMeasuresFn | None,
) -> DataFrame:
    requests = senders.mapInArrow(
        partial(_emit_partial_counts, tally, route), _REQUEST_SCHEMA
    )
    if route.hops == 1:
        by_shard = requests.repartitionById(route.shards, "shard").groupBy("shard")
        return _stage_responses_by_block(
            by_shard.applyInArrow(
                lambda group: _reduce_shard(derive, group), _RESPONSE_SCHEMA
            )
        )

    relay_requests = requests.select(
        col("shard").cast("long"), struct("block", "keys", "counts")
    ).toDF("block", "parcel")
    by_relay = relay_requests.repartition(
        get_shuffle_partitions(senders.sparkSession), "block"
    ).groupBy("block")
    relays = materialize(
        by_relay.agg(collect_list("parcel").alias("parcels")), bucket_by="block"
    )
    relay_totals = _shuffle_totals(
        relays, _count_relay_keys, route._replace(hops=route.hops - 1), derive
    )
    totals = _stage_responses_by_block(
        relays.join(relay_totals.hint("shuffle_hash"), "block").mapInArrow(
            _forward_relay_responses, _RESPONSE_SCHEMA
        )
    )
    release_materialized(relays, relay_totals)
    return totals


def sum_over_blocks(
    blocks: DataFrame,
    tally: CountKeysFn,
    num_keys: int,
    derive: DeriveMeasuresFn | None = None,
) -> DataFrame:
    """Materialize each block's ``totals``, bucketed by ``block``, for ``decode_totals`` and ``grand_totals``.

    ``tally`` returns a block's keys (at least one; sorted hashes below ``KEY_LIMIT``) and its counts (a measures x keys
    matrix). ``num_keys`` is an upper bound on the per-block key counts summed over all blocks, and sets the number of
    shards. ``derive`` optionally computes one more measure from the keys and their totals. No block or relay sends
    more than ``MAX_PARCELS`` requests, regardless of the corpus size.
    """
    return _shuffle_totals(blocks, tally, Route.of(num_keys), derive)


def decode_totals(totals: list[dict]) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the keys a block owns (each key has exactly one owner) and the measures x keys matrix."""
    matrix = np.hstack(
        [
            unpack(response["packed"]).reshape(len(response["sums"]) + 1, -1)
            for response in totals
        ]
    )
    return matrix[0] == 1, matrix[1:]


def grand_totals(totals: DataFrame, measures: int) -> list[int]:
    """Sum each measure over all distinct keys."""
    sums = totals.select(explode("totals.sums").alias("sums"))
    return [
        total or 0
        for total in sums.agg(*(F.sum(col("sums")[i]) for i in range(measures))).first()
    ]
