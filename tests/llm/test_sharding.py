"""Shards of equal bytes: balance, places and hot texts."""

from __future__ import annotations

from collections import defaultdict

from lodestar.llm.sharding import document_shards, find_boundaries, shard_by_size


def _check(rows, shards: int, total: int, largest: int) -> dict:
    by = defaultdict(list)
    for r in rows:
        by[r.shard].append(r)
    for held in by.values():
        assert sorted(r.slot for r in held) == list(range(len(held)))
        assert abs(sum(r.size for r in held) - total / shards) <= 0.011 * total / shards + 2 * largest
    return by


def test_documents(spark, sf001):
    rows = document_shards(spark, sf001).collect()
    assert len(rows) == 1000 and set(_check(rows, 8, sum(r.size for r in rows), max(r.size for r in rows))) == set(range(8))


def test_hot_text_is_split_and_others_stay_whole(spark):
    rows = [(i, "same text " * 20, 201) for i in range(4000)] + [(10_000 + i, f"text {i // 3} " * 20, 0) for i in range(6000)]
    rows = [(i, t, len(t) + 1, "x") for i, t, _ in rows]
    docs = spark.createDataFrame(rows, "doc_id long, text string, size long, slot string")
    got = shard_by_size(docs, 5, part_bytes=50_000).collect()
    _check(got, 5, sum(r.size for r in got), 250)
    shards = defaultdict(set)
    for r in got:
        shards[r.text].add(r.shard)
    assert sum(len(s) > 1 for s in shards.values()) <= 4 and len(shards["same text " * 20]) >= 2


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, None), (None, None), (1, ""), (1, ""), (2, "x" * 100_000)], "doc_id long, text string")
    got = shard_by_size(docs, 3).collect()
    assert len(got) == 5 and {r.shard for r in got} <= {0, 1, 2}
    assert shard_by_size(docs.limit(0), 3).collect() == []


def test_boundary_between_neighbouring_keys_of_many_rows(spark):
    first = 5 << 32
    keyed = spark.range(200).selectExpr(f"{first}L + id % 2 AS key", "10L AS size")
    assert find_boundaries(keyed, 2)[0] == [first + 1]
