"""Groups of similar shingle sets against comparing all pairs."""

from __future__ import annotations

import re

import numpy as np
import pytest

from lodestar.context import table
from lodestar.llm import shingle_join
from lodestar.llm.shingle_join import document_jaccard_groups, jaccard_groups


def _plain(docs, size=4, percent=85):
    sets = []
    for _, text in docs:
        words = re.findall(rb"[^ \t\n\v\f\r]+", (text or "").encode().lower())
        sets.append({tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    group = list(range(len(docs)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    holders = {}
    for i, one in enumerate(sets):
        for s in one:
            holders.setdefault(s, []).append(i)
    for i, one in enumerate(sets):
        for j in {j for s in one for j in holders[s] if j < i}:
            if 100 * len(one & sets[j]) >= percent * len(one | sets[j]):
                group[max(root(i), root(j))] = min(root(i), root(j))
    ids = {}
    for i, (doc, _) in enumerate(docs):
        ids.setdefault(root(i), []).append(doc)
    return sorted((doc, len(sets[i]), min(ids[root(i)])) for i, (doc, _) in enumerate(docs))


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_documents(spark, tables, request):
    path = request.getfixturevalue(tables)
    docs = [(r.doc_id, r.text) for r in table(spark, path, "documents").collect() if r.doc_id is not None]
    got = sorted(tuple(r) for r in document_jaccard_groups(spark, path).collect() if r.doc_id is not None)
    assert got == _plain(docs)


def _edited(rng, base, edits):
    words = list(base)
    for at in rng.integers(0, len(words), edits):
        words[at] = f"w{rng.integers(0, 9999)}"
    return words


@pytest.mark.parametrize("boundary", [None, 0, 14])
def test_near_copies_of_all_sizes(spark, boundary, monkeypatch):
    # Invented texts: short and long ones with near copies, and a passage that many of them share.
    if boundary is not None:
        monkeypatch.setattr(shingle_join, "_cheapest_boundary", lambda *_: boundary)
    monkeypatch.setattr(shingle_join, "FEW_PAIRS", 0.2)
    rng = np.random.default_rng(8)
    passage, texts = [f"p{i}" for i in range(60)], []
    for length in [*range(1, 26), 60, 150, 400]:
        base = [f"w{w}" for w in rng.integers(0, 5000, length)]
        texts += [_edited(rng, base, edits) for edits in (0, 0, 0, 1, 1, 2, 3)]
        texts += [passage + base, base[:-1], base + ["end"]]
    texts += [_edited(rng, passage * 3 + [f"q{i}" for i in range(300)], 3) for _ in range(60)]
    docs = [(int(i), " ".join(t)) for i, t in zip(rng.permutation(len(texts)), texts)] + [(9000, None), (9001, " \n"), (9002, "")]
    frame = spark.createDataFrame([(i, t, 1, 2) for i, t in docs], "doc_id long, text string, n int, node int")
    assert sorted(map(tuple, jaccard_groups(frame).collect())) == _plain(docs)
    assert jaccard_groups(frame.limit(0)).collect() == []


def test_few_comparisons_in_a_group_of_unlike_copies(spark, monkeypatch):
    # Invented texts: copies of one text, most of them edited too much to be similar to each other.
    rng = np.random.default_rng(5)
    base, compared, similar = [f"w{i}" for i in range(150)], [], shingle_join._similar
    docs = [(i, " ".join(_edited(rng, base, i % 12))) for i in range(360)]

    def counted(pairs, *args):
        compared.append(pairs.count())
        return similar(pairs, *args)

    monkeypatch.setattr(shingle_join, "_similar", counted)
    got = jaccard_groups(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got)) == _plain(docs)
    assert sum(compared) < 10 * len(docs)
