"""Slots are shared evenly, move little when a shard goes, and place each key for good."""

from __future__ import annotations

from collections import Counter

import pytest

from orderlens.llm.sharding import fill_slots, place_in_shards, write_shards

SHARDS = [f"s{i}" for i in range(7)]


def test_slots():
    owner = fill_slots(SHARDS, 997)
    assert set(Counter(owner).values()) <= {997 // 7, 997 // 7 + 1}
    fewer = fill_slots(SHARDS[:-1], 997)
    assert sum(a != b for a, b in zip(owner, fewer, strict=True) if a != 6) < 0.1 * 997
    for shards, slots in ((SHARDS, 996), (SHARDS, 5), ([], 7), (["a", "a"], 7)):
        with pytest.raises(ValueError):
            fill_slots(shards, slots)


def test_placement(spark, scratch):
    docs = [(i, f"text {i}", "old") for i in range(3000)] + [(5, "again", "old")] + [(None, f"t{i}", None) for i in range(500)] + [(None, None, None)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, shard string")
    placed = place_in_shards(frame, SHARDS, 997)
    rows = placed.collect()
    assert len(rows) == len(docs)
    assert len({r.shard for r in rows if r.doc_id == 5}) == 1
    for some in ([r for r in rows if r.doc_id is not None], [r for r in rows if r.doc_id is None]):
        assert max(Counter(r.shard for r in some).values()) < 1.5 * len(some) / 7
    assert place_in_shards(frame.limit(0), SHARDS, 997).count() == 0
    write_shards(placed, f"{scratch}/shards")
    stored = spark.read.parquet(f"{scratch}/shards")
    assert sorted(map(str, stored.select("doc_id", "text", "slot", "shard").collect())) == sorted(map(str, placed.select("doc_id", "text", "slot", "shard").collect()))
