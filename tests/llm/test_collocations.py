"""Collocations against plain counting in Python."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from lodestar.context import table
from lodestar.llm.collocations import _distinct_suffixes, collocations, document_collocations, frequent_prefixes

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _plain(docs, max_words=3, min_count=10, cover=50, top=2000):
    totals, counts = Counter(), defaultdict(Counter)
    for lang, text in docs:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n\v\f\r]", (text or "").translate(LOWER)):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, max_words + 1):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = set()
    for lang, f in counts.items():
        found = []
        phrases = [p for p in f if len(p) > 1 and f[p] >= min_count]
        longer = defaultdict(int)
        for p in phrases:
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    longer[p[i:i + size]] = max(longer[p[i:i + size]], f[p])
        for p in phrases:
            a = f[p]
            if p in longer and 100 * longer[p] >= cover * a:
                continue
            score, k = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            out.add((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return out


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_documents(spark, tables, request):
    path = request.getfixturevalue(tables)
    docs = [(r.lang, r.text) for r in table(spark, path, "documents").collect()]
    got = [tuple(r) for r in document_collocations(spark, path).collect()]
    assert len(got) == len(set(got)) and set(got) == _plain(docs)


def test_frequent_words_are_spread_over_tasks(spark):
    # Invented texts of few words, so that phrases of one leading word lie in several tasks.
    rng = np.random.default_rng(3)
    texts = [" ".join(rng.choice(["a", "B", "c", "É", "d.", "e\te", "ab", "a-b", "b\0", "b\1"], rng.integers(0, 40))) for _ in range(60)]
    docs = [("xx" if i % 3 else None, t) for i, t in enumerate(texts)] + [("yy", None), ("yy", ""), ("zz", " \t.,")]
    frame = spark.createDataFrame([(lang, t, 1, 2, 3) for lang, t in docs], "lang string, text string, n int, a int, phrase int")
    for size in (2, 3, 4):
        got = collocations(frame, max_words=size, min_count=3, top=20, task_bytes=200)
        assert {tuple(r) for r in got.collect()} == _plain(docs, size, 3, 50, 20)
    assert collocations(frame.limit(0)).collect() == []


def test_prefixes_with_weights():
    rng = np.random.default_rng(1)
    keys = rng.integers(0, 4, (3, 500)).astype(np.int32)
    keys[2, ::7] = -1
    weights = rng.integers(1, 5, 500)
    expected = Counter()
    for row, weight in zip(keys.T.tolist(), weights.tolist()):
        for d in range(3):
            if row[d] >= 0:
                expected[tuple(row[:d + 1])] += weight
    member, depth, count = frequent_prefixes(keys, weights, [30, 30, 30])
    got = {tuple(keys[:d + 1, m].tolist()): n for m, d, n in zip(member, depth, count.tolist())}
    assert len(got) == len(member) and got == {p: n for p, n in expected.items() if n >= 30}


def test_suffixes_are_sent_once_in_order():
    rng = np.random.default_rng(4)
    keys = list(rng.integers(-1, 4, (4, 300)))
    rows = list(zip(*(k.tolist() for k in keys)))
    expected = sorted(Counter(rows[:-9]).items())
    for size in (4, 1 << 21):  # with the larger one, the numbers of a row do not fit in one integer
        columns, counts, cuts = _distinct_suffixes(keys, [size] * 4, bounds=9)
        assert list(zip(zip(*(c.tolist() for c in columns)), counts.tolist())) == expected
        assert cuts.tolist() == [sum(row < bound for row, _ in expected) for bound in rows[-9:]]
