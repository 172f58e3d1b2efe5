"""Hard negatives against scoring every row."""

from __future__ import annotations

import math

import numpy as np
import pytest

from lodestar.context import table
from lodestar.llm.hard_negatives import CoverTree, embedding_hard_negatives, hard_negatives


def _plain(rows, anchors, positives=5, negatives=10, low=30, high=90):
    out = set()
    for a, label, v in anchors:
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, other, w in rows if i != a and len(w) == len(v))
        for p, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fit = [(-s, i) for s, i, other in scored if other != label and low * -p <= 100 * -s <= high * -p]
            out |= {(a, positive, n, i, -p, s) for n, (s, i) in enumerate(fit[:negatives], 1)}
    return out


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_embeddings(spark, tables, request):
    path = request.getfixturevalue(tables)
    rows = []
    for r in table(spark, path, "embeddings").collect():
        if r.label is not None and r.embedding and all(x is not None and math.isfinite(x) for x in r.embedding):
            rows.append((r.vec_id, (r.label + 1) % 10 if r.vec_id % 7 == 0 else r.label, [math.floor(256 * x) for x in r.embedding]))
    got = [tuple(r) for r in embedding_hard_negatives(spark, path).collect()]
    assert got and len(got) == len(set(got)) and set(got) == _plain(rows, [r for r in rows if r[0] % 100 == 0])


def test_ties_copies_and_odd_vectors(spark):
    # Invented vectors: many copies of one, near copies, zeros, other lengths and nulls.
    rng = np.random.default_rng(6)
    rows = [(i, i % 3, rng.integers(-3, 4, 4).tolist()) for i in range(150)] + [(i, i % 2, [5, 5, 5, 5]) for i in range(150, 250)]
    rows += [(i, i % 2, [500, 500, 500, 500 + i % 4]) for i in range(250, 300)] + [(300, 1, [0] * 4), (301, 1, [1, 2]), (302, 0, [2, 1])]
    schema = "vec_id long, label int, vector array<bigint>, id int, score int"
    frame = spark.createDataFrame([(*r, 1, 1) for r in rows] + [(None, 1, [1] * 4, 1, 1), (400, None, [1] * 4, 1, 1), (401, 1, None, 1, 1),
                                                                (402, 1, [1, None, 1, 1], 1, 1), (403, 1, [], 1, 1)], schema)
    asked = frame.filter("vec_id % 10 = 0 or vec_id > 300")
    got = [tuple(r) for r in hard_negatives(frame, asked.unionAll(asked), 3, 4, 50, 95, block_rows=90, anchor_rows=20).collect()]
    assert sorted(got) == sorted(_plain(rows, [r for r in rows if r[0] % 10 == 0 or r[0] > 300], 3, 4, 50, 95))
    assert hard_negatives(frame.limit(0), asked).collect() == []


def test_tree_skips_distant_groups():
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(20, 8)) * 1000
    vectors = np.rint(np.repeat(centres, 100, 0) + rng.normal(size=(2000, 8)) * 10).astype(np.int64)
    tree = CoverTree(np.arange(2000), np.zeros(2000, np.int64), vectors)
    seen = []

    class Counted(np.ndarray):
        def __getitem__(self, rows):
            seen.append(len(rows))
            return np.asarray(self)[rows]

    query = vectors[5]
    usable = np.ones(2000, bool).view(Counted)
    (scores, rows), = tree.best(query, usable, [(-(1 << 62), 1 << 62)], 10)
    assert scores.tolist() == sorted((vectors @ query).tolist(), reverse=True)[:10]
    assert sum(seen) < 1000
