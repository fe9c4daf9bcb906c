from collections import Counter

import numpy as np
import pytest

from tradegrid.llm import block_totals
from tradegrid.llm.block_totals import (
    KEY_LIMIT,
    Route,
    grand_totals,
    decode_totals,
    sum_over_blocks,
)


@pytest.mark.parametrize(("max_parcels", "levels"), [(512, 1), (4, 2), (2, 4)])
def test_each_block_receives_its_key_totals_across_shards(
    spark, monkeypatch, max_parcels, levels
):
    monkeypatch.setattr(block_totals, "KEYS_PER_SHARD", 50)
    monkeypatch.setattr(block_totals, "MAX_PARCELS", max_parcels)
    rng = np.random.default_rng(0)
    key_pool = rng.integers(0, KEY_LIMIT, 200)
    block_keys = [
        np.union1d(rng.choice(key_pool, 90), [0, KEY_LIMIT - 1]) for _ in range(6)
    ]
    assert Route.of(sum(map(len, block_keys))).levels == levels
    totals = sum_over_blocks(
        spark.range(len(block_keys)).toDF("block"),
        lambda block: (
            block_keys[block["block"]],
            np.full((1, len(block_keys[block["block"]])), block["block"]),
        ),
        sum(map(len, block_keys)),
        derive=lambda keys, sums: 2 * sums[0],
    )

    expected, owned_keys = Counter(), []
    for block_id, keys in enumerate(block_keys):
        expected.update(dict.fromkeys(keys.tolist(), block_id))
    for block in totals.toArrow().to_pylist():
        keys, (owned, (sums, doubled)) = block_keys[block["block"]], decode_totals(
            block["totals"]
        )
        assert (
            sums.tolist()
            == (doubled // 2).tolist()
            == [expected[key] for key in keys.tolist()]
        )
        owned_keys += keys[owned].tolist()
    assert sorted(owned_keys) == sorted(expected)
    assert grand_totals(totals, measures=2) == [expected.total(), 2 * expected.total()]


@pytest.mark.parametrize("listed_keys", [0, 10**7, 10**9, 10**11, 10**13])
def test_sender_fan_out_is_bounded_for_any_corpus_size(listed_keys):
    rng = np.random.default_rng(1)
    route = Route.of(listed_keys)
    shard_width = -(-KEY_LIMIT // route.shards)
    sender = 7 << 32
    low = 0
    high = KEY_LIMIT
    assert (
        route.levels <= 3 and listed_keys / route.shards <= block_totals.KEYS_PER_SHARD
    )
    for hops in range(route.levels, 0, -1):
        keys = np.union1d(rng.integers(low, high, 100_000), [low, high - 1])
        receivers = route._replace(hops=hops).receivers(sender, keys)
        assert len(set(receivers)) == route.fan_out <= block_totals.MAX_PARCELS
        assert (np.diff(receivers) >= 0).all() and receivers[-1] < route.shards

        sender = int(receivers[-1])
        shard_span = route.fan_out ** (hops - 1)
        low = (sender - sender % shard_span) * shard_width
        high = min(low + shard_span * shard_width, KEY_LIMIT)


def test_hot_key_is_balanced_across_relays():
    route = Route.of(10**10)
    block_ids = [
        task_id << 32 | index for task_id in range(1000) for index in range(20)
    ]
    receiver_counts = Counter(
        int(route.receivers(block_id, np.array([12345]))[0]) for block_id in block_ids
    )
    assert len(receiver_counts) == route.fan_out
    assert max(receiver_counts.values()) < 1.5 * len(block_ids) / route.fan_out
