"""Toxicity: the search against a full scan, and accuracy on documents that were held out."""

from __future__ import annotations

import pickle

import numpy as np
import pyarrow as pa
import xxhash

from lodestar.context import table
from lodestar.llm import toxicity


def test_search_equals_full_scan():
    rng = np.random.default_rng(2)
    n, terms = 1500, 40
    weight = rng.uniform(1, 5, terms) / np.arange(1, terms + 1)
    full = np.where(rng.random((n + 50, terms)) < np.linspace(0.3, 0.01, terms), weight, 0)
    full = full[full.any(axis=1)]
    full /= np.sqrt((full ** 2).sum(axis=1, keepdims=True))
    examples, queries = full[:-50], full[-50:]
    index = toxicity.ExampleIndex((examples > 0).sum(axis=1), np.nonzero(examples)[1], examples[examples > 0], terms)
    for query, found in zip(queries, index.nearest([(np.flatnonzero(q), q[q > 0]) for q in queries], 10)):
        plain = sorted(zip((examples @ query).round(9).tolist(), range(len(examples))), reverse=True)[:10]
        assert [round(c, 7) for c, _ in found] == [round(c, 7) for c, _ in plain if c > 0]


def test_copies_of_toxic_examples_are_toxic_whatever_their_words(spark):
    # Invented texts: no word of a toxic example is in another one, and there are few examples.
    rows = [(i, f"snarl{'abcdefghij'[i]} at the grumble{'abcdefghij'[i]} of day", int(i < 3)) for i in range(10)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(100 + i, t) for i, t, _ in rows], "doc_id long, text string")
    model = toxicity.fit_toxicity(docs, spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id long, toxic int"))
    got = {r.doc_id: r.found for r in docs.select("doc_id", toxicity.toxicity(model, "text").alias("found")).collect()}
    assert [got[100 + i].score >= 0.5 for i in range(10)] == [y == 1 for _, _, y in rows]
    assert all(got[100 + i].evidence[0] == str(i) for i in range(10))


def test_held_out_documents(spark, sf001):
    scores = toxicity.document_toxicity(spark, sf001).join(table(spark, sf001, "labels"), "doc_id")
    rows = scores.filter("held_out").collect()
    toxic, clean = ([r.score for r in rows if r.toxic == t] for t in (1, 0))
    wins = sum((a > b) + (a == b) / 2 for a in toxic for b in clean)
    assert wins / len(toxic) / len(clean) > 0.8
    assert sum(r.predicted for r in rows if not r.toxic) <= 0.03 * len(clean)


def test_odd_rows(spark):
    # Invented rows: null ids, texts and labels, contradicting labels, an unlabelled and a clashing column.
    docs = spark.createDataFrame([(i, "you idiot fool" if i % 2 else "good day", 9) for i in range(60)]
                                 + [(None, None, 9), (100, "", 9), (101, "IDIOT " * 50_000, 9)], "doc_id long, text string, score int")
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)] + [(1, 0), (None, 1), (2, None)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    got = {r.doc_id: r.found.score for r in docs.select("doc_id", toxicity.toxicity(model, "text").alias("found")).collect()}
    assert got[1] > 0.5 > got[0] and got[101] > 0.5 > got[100] == got[None]
    nothing = toxicity.fit_toxicity(docs.limit(0), labels.limit(0))
    assert 0 <= nothing.score("anything")[0] < 0.5


def test_words_of_texts():
    # Invented texts: accents, digits and marks between words, repeats, and texts without words.
    texts = ["Élan élan, don't x2y", None, "", "12 !?", "b a B"]
    got = []
    for words, edges, of, counts in toxicity._words(pa.array(texts)):
        got += [dict(zip(words[of[a:b]].tolist(), counts[a:b].tolist())) for a, b in zip(edges[:-1], edges[1:])]
    plain = [{"élan": 2, "don": 1, "t": 1, "x": 1, "y": 1}, {}, {}, {}, {"a": 1, "b": 2}]
    assert got == [{xxhash.xxh3_64_intdigest(w): n for w, n in words.items()} for words in plain]


def test_hashes_of_words():
    words = ["", "a", "élan", "a" * 300]
    assert toxicity._hashes(pa.array(["left out", *words])[1:]).tolist() == [xxhash.xxh3_64_intdigest(w) for w in words]
    assert toxicity._hashes(pa.array([], pa.string())).dtype == np.uint64


def test_search_passes_words_without_list():
    # The last word is in no example; each query ends in another place of the lists.
    index = toxicity.ExampleIndex(np.full(20, 1), np.arange(20, dtype=np.int32), np.ones(20, np.float32), 21)
    queries = [[20], [], [19, 20], [0, 20], [3, 7]]
    found = index.nearest([(np.array(q, int), np.full(len(q), 0.5)) for q in queries], 5)
    assert found == [[], [], [(0.5, 19)], [(0.5, 0)], [(0.5, 7), (0.5, 3)]]


def test_index_is_built_in_parts(monkeypatch):
    rng = np.random.default_rng(6)
    lengths = rng.integers(1, 9, 200)
    terms = np.concatenate([np.sort(rng.choice(30, n, replace=False)) for n in lengths]).astype(np.int32)
    weights = rng.random(len(terms)).astype(np.float32)
    whole = toxicity.ExampleIndex(lengths, terms, weights, 30)._by_term
    monkeypatch.setattr(toxicity, "INDEXED_AT_ONCE", 7)  # parts end inside examples
    parts = toxicity.ExampleIndex(lengths, terms, weights, 30)._by_term
    assert all(np.array_equal(a, b) for a, b in zip(whole, parts))
    column, matrix, first, held, examples, values = parts
    example = np.repeat(np.arange(200), lengths)
    for term in range(30):
        own = terms == term
        if column[term] >= 0:
            assert np.array_equal(matrix[column[term], example[own]], weights[own])
        else:
            at = slice(first[term], first[term] + held[term])
            assert np.array_equal(examples[at], example[own]) and np.array_equal(values[at], weights[own])


def test_index_keeps_each_weight_once():
    rng = np.random.default_rng(3)
    lengths = np.full(2000, 100)
    terms = np.concatenate([np.sort(rng.choice(20_000, 100, replace=False)) for _ in lengths]).astype(np.int32)
    index = toxicity.ExampleIndex(lengths, terms, rng.random(len(terms)).astype(np.float32), 20_000)
    assert index.nearest([(terms[:100], np.full(100, 0.1))], 3)
    assert len(pickle.dumps(index, 5)) < 8 * len(terms) + 24 * 20_000
