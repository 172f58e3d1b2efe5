"""Packing: exact tokens, exact cover of every document, full sequences."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lodestar.context import table
from lodestar.llm.packing import _WordIds, encode_text, pack_documents

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
# Invented texts with apostrophes, control characters, marks, cased and rare letters, and token names.
ODD = ["", " \n", "It's we'll 'RE o'clock''s", "a\x1cb \x1f c\x00d", "Ünïcödé ÑANDÚ straße ẞ İstanbul ΣΑΣ", "é e ́x", "×÷ªº½²Ⅷ",
       "<|endoftext|> <|startoftext|>x", "漢字かな 한국어 😀👩‍👩‍👧", "x" * 5000, "3.14,15!! --- ~~~`", "  a　b\x85c", "­​", "ŉ ǅ Ǆ ɏ Ɏ"]


def test_word_by_word_encoding_equals_the_tokenizer(spark, sf001):
    plain = Tokenizer.from_file(PATH)
    plain.encode_special_tokens = True
    words = _WordIds(PATH)
    for text in ODD + [r.text for r in table(spark, sf001, "documents").select("text").collect()]:
        ids = memoryview(encode_text(text, words)).cast("I").tolist() if text.strip() else []
        assert ids == plain.encode(text, add_special_tokens=False).ids, text[:100]


@pytest.mark.parametrize("parts", [1, 5])
def test_every_token_lies_in_one_piece_and_sequences_are_full(spark, sf001, parts):
    plain = Tokenizer.from_file(PATH)
    docs = table(spark, sf001, "documents").select("doc_id", "text", F.lit("x").alias("ids")).repartition(parts, "doc_id")
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in pack_documents(docs).collect():
        assert r.length == len(r.ids) > 0
        documents[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for d in docs.collect():
        ids = []
        for r in sorted(documents.pop(d.doc_id), key=lambda r: r.start):
            assert r.start == len(ids)
            ids += r.ids
        assert ids == [*plain.encode(d.text, add_special_tokens=False).ids, 2] and r.doc_tokens == len(ids)
    assert not documents
    unfilled, steps = 0, defaultdict(lambda: [set(), 0])
    for pieces in sequences.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
            steps[r.step_id][0].add(r.context)
            steps[r.step_id][1] += r.length
        assert at <= r.context <= 4096
        unfilled += at < r.context
    assert unfilled <= parts
    assert all(len(sizes) == 1 and tokens <= 65_536 for sizes, tokens in steps.values())


def test_odd_rows(spark):
    rows = [(None, None, 1), (3, "", 1), (3, "", 1), (4, "word " * 30_000, None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, length int").coalesce(1)
    got = pack_documents(docs).collect()
    assert sum(r.length for r in got) == 4 + 30_000
    assert [r.ids for r in got if r.doc_id is None] == [[2]]
    assert pack_documents(docs.limit(0)).collect() == []


def test_plain_words_are_not_translated(monkeypatch):
    words = _WordIds(PATH)
    monkeypatch.setattr(words, "_characters", None)  # only other letters need it
    for word in ("The", "tokenisation", "A1b2-C3", "zqxjkv", "x_y=z;"):
        assert words[word] == words.encode(word)
