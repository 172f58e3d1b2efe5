"""Packing tokenised documents into training sequences of several lengths.

Each document goes to the shortest context size that holds it; longer ones
are cut into full windows first.  Windows of the longest size are filled
first: what a document leaves free is taken by the longest pieces that fit,
from its own size or a shorter one, and a last gap by a cut piece.  Windows
are then dealt to steps that hold one context size and equally many tokens.
"""

from __future__ import annotations

import os
import re
import zlib
from bisect import bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.context import table
from lodestar.llm.storage import each_text

CONTEXTS = (512, 1024, 2048, 4096)
#: Words remembered by a worker; when there are more, the later half goes, since common words come early.
REMEMBERED_WORDS = 200_000
#: A worker packs its documents in pools of this many tokens; what does not fill a window moves on to the next pool.
POOL_TOKENS = 4_000_000
_BASIC_WORD = re.compile(r"[!-&(-~À-ɏ]+")  # no apostrophes, which can start a part of their own
_PARTS = re.compile(r"[a-zß-öø-ɏ]+|[0-9]|[^a-z0-9ß-öø-ɏ]+")


def _byte_characters() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary: itself if printable, else one from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class _WordIds(dict):
    """Token ids of words (without white space in them) as little-endian 32-bit integers, encoded when first asked for.

    The tokenizer never joins text across white space, so a document's ids
    are those of its words in a row.
    """

    def __init__(self, path: str):
        super().__init__()
        self._tokenizer = tokenizers.Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True  # their strings in a document are ordinary text
        self._model = self._tokenizer.model
        self._characters = _byte_characters()
        ids = np.arange(max(self._tokenizer.get_vocab().values()) + 1, dtype="<u4").tobytes()
        self._bytes = [ids[i:i + 4] for i in range(0, len(ids), 4)]

    def _part(self, part: str) -> bytes:
        if known := self.get(part):
            return known
        # The ASCII characters of a basic word are printable, so they stand for themselves.
        characters = part if part.isascii() else part.encode().decode("latin-1").translate(self._characters)
        return b"".join([self._bytes[t.id] for t in self._model.tokenize(characters)])

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            for _ in range(REMEMBERED_WORDS // 2):
                self.popitem()
        if word.isascii() and word.isalpha():
            ids = self._part(word.lower())
        elif _BASIC_WORD.fullmatch(word):  # in normal form, so only case and parts are left to settle
            ids = b"".join(map(self._part, _PARTS.findall(word.lower())))
        else:
            ids = self.encode(word)
        if len(word) <= 64:
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


@lru_cache(maxsize=2)
def _word_ids(path: str) -> _WordIds:
    return _WordIds(path)


def encode_text(text: str, words: _WordIds) -> bytes:
    """Token ids of a whole text, as little-endian 32-bit integers."""
    if any(c in text for c in "\x1c\x1d\x1e\x1f"):  # white space to str.split, but not to the tokenizer
        return words.encode(text)
    return b"".join(map(words.__getitem__, text.split()))


def _windows(pool: list[tuple[int, int, int]], contexts: Sequence[int]) -> Iterator[tuple[int, int, list]]:
    """Empty ``pool`` of ``(length, document, start)`` into windows: ``(context, free tokens, pieces)``.

    Only the last window can have free tokens.
    """
    pool.sort()
    for shorter, context in reversed(list(zip([0, *contexts], contexts))):
        while pool and pool[-1][0] > shorter:
            pieces = [pool.pop()]
            gap = context - pieces[0][0]
            while gap and pool:
                if at := bisect_right(pool, gap, key=lambda p: p[0]):
                    pieces.append(pool.pop(at - 1))
                    gap -= pieces[-1][0]
                else:
                    length, document, start = pool.pop(0)
                    pieces.append((gap, document, start))
                    insort(pool, (length - gap, document, start + gap))
                    gap = 0
            yield context, gap, pieces


def pack_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", tokenizer: str | None = None,
                   end_id: int = 2, contexts: Sequence[int] = CONTEXTS, step_tokens: int = 65_536) -> DataFrame:
    """Tokenise documents and pack all their tokens into sequences.

    Returns one row per piece: the document's id, ``start`` and ``length``
    of the piece among the document's tokens, its ``ids``, ``doc_tokens``,
    ``sequence_id``, ``offset`` in the sequence, the sequence's ``context``
    size and its ``step_id``.  A document's tokens are those of its text and
    then ``end_id``; a null or empty text has that one alone.  Each task
    packs the documents that it reads and leaves at most one sequence that
    is not full.  ``contexts`` ascend; steps of one size hold ``step_tokens``
    tokens, but for the last of each task.  ``tokenizer`` is the path of a
    tokenizer file, by default word_bpe_49k.json in the folder that each
    worker's TOKENIZER_DIR names.  Columns other than the two named are not
    read; an empty table gives no rows.
    """
    contexts = sorted(contexts)
    longest = contexts[-1]
    end = np.array([end_id], "<u4").tobytes()
    id_type = docs.schema[id_column].dataType.simpleString()

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_ids(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
        first = TaskContext.get().partitionId() << 36
        made = defaultdict(int)  # windows of each context size so far
        texts: dict[int, bytes] = {}
        names: dict[int, object] = {}
        pool: list[tuple[int, int, int]] = []
        held = number = 0
        schema = None

        def rows(windows: list[tuple[int, int, list]]) -> pa.RecordBatch:
            columns = defaultdict(list)
            for context, _, pieces in windows:
                nth, sequence, offset = made[context], first + sum(made.values()), 0
                made[context] += 1
                step = first + contexts.index(context) + len(contexts) * (nth * context // step_tokens)
                for length, document, start in pieces:
                    ids = texts[document]
                    row = (names[document], start, length, ids[4 * start:4 * (start + length)], len(ids) // 4, sequence,
                           offset, context, step)
                    for column, value in enumerate(row):
                        columns[column].append(value)
                    offset += length
            ids = columns[3]
            ends = np.cumsum([0, *(len(i) // 4 for i in ids)], dtype=np.int32)
            columns[3] = pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(ids), "<i4"))
            return pa.record_batch([pa.array(columns[k], t) if k != 3 else columns[k] for k, t in enumerate(schema.types)],
                                   schema=schema)

        def settled(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal held
            windows = list(_windows(pool, contexts))
            if windows and windows[-1][1] and not last:
                pool.extend(windows.pop()[2])
            for i in range(0, len(windows), 512):
                yield rows(windows[i:i + 512])
            left = {document for _, document, _ in pool}
            for document in [d for d in texts if d not in left]:
                del texts[document], names[document]
            held = 0

        for batch in batches:
            schema = schema or pa.schema([("id", batch.schema.types[0]), ("start", pa.int64()), ("length", pa.int64()),
                                          ("ids", pa.list_(pa.int32())), ("doc_tokens", pa.int64()),
                                          ("sequence_id", pa.int64()), ("offset", pa.int64()), ("context", pa.int32()),
                                          ("step_id", pa.int64())])
            for name, text in zip(*map(each_text, batch.columns)):
                texts[number], names[number] = encode_text(text or "", words) + end, name
                tokens = len(texts[number]) // 4
                pool += [(min(longest, tokens - start), number, start) for start in range(0, tokens, longest)]
                held += tokens
                number += 1
                if held >= POOL_TOKENS:
                    yield from settled(last=False)
        if schema:
            yield from settled(last=True)

    return docs.select(id_column, text_column).mapInArrow(packed, (
        f"`{id_column}` {id_type}, start long, length long, ids array<int>, doc_tokens long, sequence_id long, offset long, "
        "context int, step_id long"))


def _crc32(ids: pa.Array) -> pa.Array:
    ids = ids.combine_chunks() if isinstance(ids, pa.ChunkedArray) else ids
    values, ends = ids.values.to_numpy(), ids.offsets.to_numpy()
    return pa.array([zlib.crc32(values[a:b].tobytes()) for a, b in zip(ends, ends[1:])], pa.int64())


def document_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pieces of every document in sequences of at most 4096 tokens, each with a checksum of its ids."""
    pieces = pack_documents(table(spark, tables_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.arrow_udf(_crc32, "long")("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "context", "step_id")
