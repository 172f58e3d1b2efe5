"""Exact inner-product search against a full scan."""

from __future__ import annotations

import math

import numpy as np
import pytest

from lodestar.context import table
from lodestar.llm.vector_search import embedding_neighbours, top_inner_products


def _plain(rows: list[tuple[int, list[int]]], queries: list[tuple[int, list[int]]], k: int) -> set:
    found = set()
    for q, v in queries:
        scored = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in rows if i != q and len(w) == len(v))
        found |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(scored[:k])}
    return found


def test_embeddings(spark, sf001):
    rows = [(r.vec_id, [math.floor(64 * x) for x in r.embedding]) for r in table(spark, sf001, "embeddings").collect()]
    got = {tuple(r) for r in embedding_neighbours(spark, sf001).collect()}
    assert got == _plain(rows, [r for r in rows if r[0] % 20 == 0], 20)


@pytest.mark.parametrize("k", [1, 7, 500])
def test_ties_blocks_and_odd_vectors(spark, k):
    rng = np.random.default_rng(4)
    rows = [(i, rng.integers(-2, 3, 5).tolist()) for i in range(300)] + [(300, [0] * 5), (301, [1, 2]), (302, []), (303, [3, 4])]
    frame = spark.createDataFrame([(i, v, 1) for i, v in rows] + [(None, [1] * 5, 1)], "vec_id long, vector array<bigint>, score int")
    asked = frame.filter("vec_id % 20 = 0 or vec_id > 300")
    got = top_inner_products(frame, asked.unionAll(asked), k, block_rows=60, query_rows=7).collect()
    assert sorted(map(tuple, got)) == sorted(_plain(rows, [r for r in rows if r[0] % 20 == 0 or r[0] > 300], k))
    assert top_inner_products(frame.limit(0), asked, k).collect() == []


def test_rows_without_usable_vectors(spark, odd):
    assert embedding_neighbours(spark, odd).count() > 0
