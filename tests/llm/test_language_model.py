"""The distributed automaton against a model of plain dictionaries."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest

from lodestar.context import table
from lodestar.llm import language_model


def _plain(docs: list[tuple], weights: tuple[float, ...]) -> dict:
    """Recursive interpolation over plain counts, one word at a time."""
    order = len(weights) + 1
    tokens = {i: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None] for i, t, _ in docs}
    counts = Counter(tuple(tokens[i][j:j + n]) for i, _, learned in docs if learned for n in range(1, order + 1)
                     for j in range(len(tokens[i]) - n + 1))
    total, types = sum(c for g, c in counts.items() if len(g) == 1), sum(len(g) == 1 for g in counts)

    def p(context: tuple, word) -> float:
        if not context:
            return (counts[(word,)] + 0.5) / (total + 0.5 * (types + 1))
        lower = p(context[1:], word)
        w = weights[len(context) - 1]
        return w * counts[(*context, word)] / counts[context] + (1 - w) * lower if counts[context] else lower

    return {i: (len(t), sum(counts[(w,)] > 0 for w in t), total, sum(math.log10(p((), w)) for w in t),
                sum(math.log10(p(tuple(t[max(0, j - order + 1):j]), w)) for j, w in enumerate(t))) for i, t in tokens.items()}


@pytest.mark.parametrize("weights", [(0.1, 0.3), (0.4,), ()])
def test_scores_equal_a_plain_model(spark, sf0001, monkeypatch, weights):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 50_000)  # many blocks and groups
    monkeypatch.setattr(language_model, "GROUP_GRAMS", 20_000)
    docs = [(r.doc_id, r.text, r.doc_id % 5 != 1) for r in table(spark, sf0001, "documents").collect()]
    docs += [(1000, None, True), (1001, " \n ", False), (1002, "A a A a a", True), (1003, " the\tand\x0bthe ", None), (1004, "é É x\x1cy", True)]
    expected = _plain([d for d in docs], weights)
    frame = spark.createDataFrame(docs, "doc_id long, text string, learned boolean")
    got = language_model.score_texts(frame, frame.learned, weights=weights).collect()
    assert len(got) == len(docs)
    for r in got:
        n, known, total, base, score = expected[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (n, known, total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and math.isclose(r.score, score, rel_tol=1e-9)


def test_held_out_documents_are_likelier_than_by_single_words(spark, sf001):
    rows = language_model.document_scores(spark, sf001).collect()
    held = [r for r in rows if r.held_out]
    assert {r.doc_id for r in held} == {r.doc_id for r in rows if zlib.crc32(str(r.doc_id).encode()) % 5 == 1}
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, None, 1.0), (None, "a b", 1.0), (3, "a b", 1.0), (3, "a b", None), (4, "word " * 100_000, None)],
                                 "doc_id long, text string, score double")
    got = language_model.score_texts(docs, docs.doc_id.isNotNull()).collect()
    assert sorted(r.n_tokens for r in got) == [1, 3, 3, 3, 100_001]
    assert language_model.score_texts(docs.limit(0), docs.doc_id.isNotNull()).collect() == []
    assert len(language_model.score_texts(docs, docs.doc_id < 0).collect()) == 5


def test_texts_are_hashed_in_parts(monkeypatch):
    texts = pa.array(["The cat  sat", None, "", " \t on THE\nmat ", "é cat", "mat"] * 5)
    whole, lengths = language_model._tokens(texts)
    rooms = []
    hashed = language_model._hashed
    monkeypatch.setattr(language_model, "HASHED_AT_ONCE", 20)
    monkeypatch.setattr(language_model, "_hashed", lambda some: rooms.append(some.nbytes) or hashed(some))
    tokens, again = language_model._tokens(texts)
    assert len(rooms) > 5 and tokens.tolist() == whole.tolist()
    assert again.tolist() == lengths.tolist() == [4, 1, 1, 4, 3, 2] * 5
