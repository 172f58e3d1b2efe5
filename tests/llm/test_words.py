"""Cutting words in Arrow buffers against regular expressions."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa

from lodestar.llm.words import cut_words, text_runs


def test_words_of_slices():
    # Invented texts with all kinds of separators, non-ASCII letters and nulls.
    rng = np.random.default_rng(2)
    texts = ["".join(rng.choice(list("aBÉß字 \t\n.,"), rng.integers(0, 30))) for _ in range(300)] + [None, "", " ", "x" * 500]
    array = pa.array(texts)
    found, at = [], 0
    for start, count in text_runs(array, 200):
        assert start == at
        at += count
        words, owner, piece = cut_words(array.slice(start, count), b" \t\n", b".,")
        found += zip((owner + start).tolist(), words.to_pylist(), (piece + start * 1000).tolist())
    assert at == len(texts)
    expected, pieces = [], []
    for n, text in enumerate(texts):
        for m, part in enumerate(re.split("[.,]", text or "")):
            for word in re.findall(r"[^ \t\n]+", part):
                expected.append((n, re.sub("[A-Z]", lambda c: c[0].lower(), word)))
                pieces.append((n, m))
    assert [f[:2] for f in found] == expected
    together = [a[2] == b[2] for a, b in zip(found, found[1:])]
    assert together == [a == b for a, b in zip(pieces, pieces[1:])]
