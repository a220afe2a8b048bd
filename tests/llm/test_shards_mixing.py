"""Shards stay stable as their number changes; mixtures meet their weights."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest

from gridrisk.llm import mixing, rendezvous


def test_shards_are_stable_even_and_numbered(spark):
    rows = [(i, "t", 7) for i in range(3000)] + [(None, None, None)] * 3 + [(5, "again", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard int")
    got = rendezvous.assign_shards(docs, "doc_id", [1.0] * 8).collect()
    more = rendezvous.assign_shards(docs, "doc_id", [1.0] * 9).collect()
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert sorted(slots) == list(range(8)) and len(got) == len(rows)
    assert all(sorted(v) == list(range(len(v))) for v in slots.values())
    assert max(map(len, slots.values())) < 1.25 * min(map(len, slots.values()))
    old, new = ({r.doc_id: r.shard for r in x} for x in (got, more))
    moved = [i for i in old if old[i] != new[i]]
    assert all(new[i] == 8 for i in moved) and 0.07 < len(moved) / 3000 < 0.16
    assert rendezvous.assign_shards(docs.limit(0), "doc_id", [1.0] * 8).count() == 0


def test_weights_set_the_size_of_shards(spark, scratch):
    docs = spark.range(6000)
    rendezvous.write_shards(docs, "id", [1, 3], f"{scratch}/shards")
    count = {r.shard: r["count"] for r in spark.read.parquet(f"{scratch}/shards").groupBy("shard").count().collect()}
    assert 0.22 < count[0] / 6000 < 0.28
    with pytest.raises(ValueError):
        rendezvous.shard_of(docs["id"], [1, 0])


def test_mixture_repeats_small_sources_evenly(spark):
    rng = random.Random(1)
    size = {"big": 900, "mid": 300, "low": 200, None: 250}
    rows = [(i, " ".join(["word"] * rng.randint(0, 20)), s, "x") for i, s in enumerate(
        s for s, n in size.items() for _ in range(n))]
    rows += [(None, None, "mid", "x"), rows[0]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, weight string")
    order = mixing.mixed_order(docs, target_entropy=0.97, max_epochs=3.0, block_tokens=4000).collect()
    total, tokens, blocks = Counter(), Counter(), defaultdict(Counter)
    for r in order:
        total[r.source] += r.n_tokens
        tokens[r.source] += r.n_tokens * (r.epoch == 0)
        blocks[r.block][r.source] += r.n_tokens
    weight = {r.source: r.weight for r in order}
    assert sum(r.epoch == 0 for r in order) == len(rows)
    assert math.isclose(sum(weight.values()), 1)
    assert -sum(w * math.log(w) for w in weight.values()) >= 0.97 * math.log(4)
    assert all(abs(total[s] / sum(total.values()) - weight[s]) < 0.01 for s in size)
    assert all(total[s] <= 3.05 * tokens[s] for s in size)
    for held in blocks.values():
        assert all(abs(held[s] / sum(held.values()) - weight[s]) < 0.05 for s in size)
    repeated = mixing.mixed(docs, target_entropy=0.97, max_epochs=3.0)
    assert repeated.columns == docs.columns
    assert abs(repeated.count() - len(order)) <= 2
    assert mixing.mixed(docs.limit(0)).count() == 0 and mixing.mixed_order(docs.limit(0)).count() == 0


def test_readings_of_a_document_lie_apart(spark):
    rows = [(i, f"text {i}", "ab"[i % 10 == 0]) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(6)
    read = [r.doc_id for r in mixing.mixed(docs, target_entropy=1.0, max_epochs=3.0, block_tokens=500).collect()]
    at = defaultdict(list)
    for k, i in enumerate(read):
        at[i].append(k)
    repeated = [places for places in at.values() if len(places) > 1]
    assert len(at) == 4000 and len(repeated) > 300
    assert all(b - a > 500 for places in repeated for a, b in zip(places, places[1:]))


def test_repetition_limit_comes_before_entropy(spark):
    docs = spark.createDataFrame([(i, "a b c", "ab"[i % 100 == 0]) for i in range(2000)],
                                 "doc_id long, text string, source string")
    count = Counter(r.source for r in mixing.mixed_order(docs, target_entropy=1.0, max_epochs=2.0).collect())
    assert count["a"] == 1980 and 39 <= count["b"] <= 41
