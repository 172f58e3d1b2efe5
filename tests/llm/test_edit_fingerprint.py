"""Edit fingerprints: equal texts, few edits, unrelated texts, and the order of documents."""

from __future__ import annotations

import hashlib
import random

from lodestar.context import table
from lodestar.llm import edit_fingerprint


def _words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abcdefghijklmnoprstuvwyz") for _ in range(rng.randrange(2, 9))) for _ in range(n))


def test_documents_and_their_successors(spark, sf001):
    docs = sorted(((r.doc_id, r.text) for r in table(spark, sf001, "documents").collect()), reverse=True)
    got = {r.doc_id: r for r in edit_fingerprint.document_edit_fingerprints(spark, sf001).collect()}
    assert len(got) == len(docs)
    by_text = {}
    for (i, text), (_, after) in zip(docs, [*docs[1:], docs[0]]):
        half = len(text) // 2
        assert got[i].n_chars == len(text)
        assert got[i].edited_sha256 == hashlib.sha256((text[:len(text) - half] + after[:half]).encode()).hexdigest()
        by_text.setdefault(text, set()).add(got[i].fingerprint)
    assert all(len(p) == 1 for p in by_text.values()) and len(set().union(*by_text.values())) == len(by_text)
    assert sum(r.near_edited > r.near_next for r in got.values()) > 0.98 * len(docs)


def test_ranges_keep_successors(spark):
    docs = [(i, f"text {i}") for i in range(0, 3000, 3)] + [(None, "no id"), (9, "text 9"), (9, None)]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    after = {}
    parts = edit_fingerprint.with_next_text(frame, rows_per_range=90).rdd.glom().collect()  # a small table of this test
    for rows in parts:
        for a, b in zip(rows, rows[1:]):
            if not a.guest:
                after.setdefault(a.doc_id, []).append(b.doc_id)
    assert sum(map(len, after.values())) == len(docs)
    assert after[3] == [0] and after[0] == [None] and after[None] == [2997] and sorted(after[9]) == [6, 9, 9] and after[300] == [297]


def test_similar_texts_share_a_class(spark):
    rng = random.Random(6)
    base = [_words(rng, 200) for _ in range(40)]
    rows = [(i, t, 1) for i, t in enumerate(base)] + [(100 + i, t[:400] + "x" + t[401:], 1) for i, t in enumerate(base)]
    rows += [(200, base[0], 1), (None, None, 1), (201, "", 1), (202, "y" * 200_000, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, class_id int")
    got = {r.doc_id: r.class_id for r in edit_fingerprint.similar_by_edits(frame).collect()}
    assert got[200] == got[0] == 0 and got[None] == got[201] == 201 and got[202] == 202
    assert sum(got[100 + i] == i for i in range(40)) >= 34 and all(got[i] == i for i in range(40))
    assert edit_fingerprint.similar_by_edits(frame.limit(0)).collect() == []
