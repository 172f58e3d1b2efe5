"""The transducer against the library that made the model, and round trips."""

from __future__ import annotations

import os
import random

import sentencepiece

from lodestar.context import table
from lodestar.llm.piece_transducer import PieceTransducer, decode_pieces, document_pieces, encode_pieces

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_ids_equal_the_library(spark, sf001):
    plain, mine = sentencepiece.SentencePieceProcessor(model_file=PATH), PieceTransducer(PATH)
    rng = random.Random(8)
    # Invented texts: runs of spaces, marks, control characters, rare scripts, random letters.
    texts = [" ", "  a   b    c", "\n\n\tx \x00", "漢字かな交じり文 한국어 العربية", "😀👩‍👩‍👧 é é", "a▁b ▁", "aaaaaaaaaaaaaaaaaaaaaaaa", "<s></s><unk><0x0A>"]
    texts += ["".join(rng.choice("abcdeinorst  ABéß.,\n0123") for _ in range(rng.randrange(1, 80))) for _ in range(3000)]
    for text in texts + [r.text for r in table(spark, sf001, "documents").select("text").collect()]:
        assert memoryview(mine.encode(text)).cast("i").tolist() == plain.encode(text), text[:100]


def test_documents_come_back(spark, sf0001):
    rows = document_pieces(spark, sf0001).collect()
    assert len(rows) == 200 and all(r.round_trip and r.n_pieces > 0 for r in rows)


def test_odd_rows(spark):
    rows = [(None,), ("",), (" lead and trail ",), ("z" * 100_000,), ("é\n" * 1000,)]
    frame = spark.createDataFrame(rows, "text string").coalesce(1).withColumn("ids", encode_pieces("text"))
    assert [r[0] for r in frame.select(decode_pieces("ids")).collect()] == ["", *(r[0] for r in rows[1:])]
    assert frame.limit(0).collect() == []
