"""Credentials in texts: known forms, and random strings that a tokenizer finds hard to compress.

A byte-pair vocabulary learned from ordinary text spends few tokens on
words and many on random characters.  A long unbroken string with few
characters per token is therefore likely a key or password, unless it is a
digest or identifier of a known form.  Words around a key, as in a path or
behind a name, must not hide it, so stretches of a string are measured too.
"""

from __future__ import annotations

import base64
import os
import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.context import table
from lodestar.llm.spans import SPANS, count_kind, listed, masked, of_kinds
from lodestar.llm.storage import each_text

#: Kinds found by their form, in the order in which spans of one start are listed; random strings come last.
FORMS = ("assign", "access", "hex")
_KEYWORDS = ("passw", "secret", "token", "api")
_ASSIGN = re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
#: MD5, SHA-1, SHA-224, SHA-256, SHA-384 and SHA-512 digests in hexadecimal; UUIDs; plain numbers.
_DIGEST = (r"(?:[0-9A-Fa-f]{32}|[0-9A-Fa-f]{40}|[0-9A-Fa-f]{56}|[0-9A-Fa-f]{64}|[0-9A-Fa-f]{96}|[0-9A-Fa-f]{128}"
           r"|[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12})")
_NUMBER = re.compile(r"[0-9_=/+-]+")
_KNOWN = re.compile(f"{_DIGEST}|{_NUMBER.pattern}")
_KNOWN_PART = re.compile(f"(?<![0-9A-Za-z]){_DIGEST}(?![0-9A-Za-z])")
_SEPARATORS = "/_=+-"
_PART = re.compile(r"[0-9A-Za-z]+")
#: The split pattern of the byte-pair vocabulary.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A string is measured in pieces of this many characters, so that a very long one takes linear time.
_PIECE = 512


@lru_cache(maxsize=2)
def _encoding(folder: str | None) -> tiktoken.Encoding:
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})


def _dense(scores: list[float]) -> list[tuple[int, int]]:
    """The stretches of highest sum: none can be made longer or shorter for a higher one, and none overlap."""
    found: list[tuple] = []  # sum before and with the stretch, its start and stop, and the last one before with a lower sum before
    total = 0.0
    for i, score in enumerate(scores):
        if score > 0:
            before, start = total, i
            while True:
                j = len(found) - 1
                while j >= 0 and found[j][0] >= before:
                    j = found[j][4]
                if j < 0 or found[j][1] >= total + score:
                    break
                before, start = found[j][0], found[j][2]
                del found[j:]
            found.append((before, total + score, start, i + 1, j))
        total += score
    return [(start, stop) for _, _, start, stop, _ in found]


def _hidden(text: str, encoding: tiktoken.Encoding, min_length: int, max_ratio: float) -> list[tuple[int, int]]:
    """Stretches of an unbroken string that are random although the whole is not.

    A stretch is taken with the whole of the parts between separators that it
    begins and ends in, if these are random too.  Separators are no sign of
    randomness: they only add to the length.
    """
    ends, scores = [0], []
    for i in range(0, len(text), _PIECE):
        for token in encoding.encode_ordinary(text[i:i + _PIECE]):
            size = len(encoding.decode_single_token_bytes(token))
            scores.append(max_ratio * bool(text[ends[-1]:ends[-1] + size].strip(_SEPARATORS)) - size)
            ends.append(ends[-1] + size)
    parts = [m.span() for m in _PART.finditer(text)]
    firsts, lasts = [a for a, _ in parts], [b for _, b in parts]
    sums = [0.0, *accumulate(scores)]
    found: list[tuple[int, int]] = []
    for a, b in _dense(scores):
        start, stop = ends[a], ends[b]
        low, high = firsts[bisect_right(firsts, start) - 1], lasts[bisect_left(lasts, stop)]
        if sums[bisect_left(ends, high)] > sums[bisect_right(ends, low) - 1]:
            start, stop = low, high
        if stop - start >= min_length and not _NUMBER.fullmatch(text, start, stop):
            if found and start < found[-1][1]:
                start, stop = min(start, found[-1][0]), max(stop, found.pop()[1])
            found.append((start, stop))
    return found


def _find(text: str, encoding: tiktoken.Encoding, candidate: re.Pattern, min_length: int, max_ratio: float) -> list[dict]:
    found = []
    lower = text.lower()
    if any(k in lower for k in _KEYWORDS):
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    for m in candidate.finditer(text):
        if not _KNOWN.fullmatch(m[0]):
            tokens = sum(len(encoding.encode_ordinary(m[0][i:i + _PIECE])) for i in range(0, len(m[0]), _PIECE))
            if len(m[0]) < max_ratio * tokens:
                found.append((m.start(), 3, m.end()))
                continue
            at = m.start()
            for start, stop in [*(k.span() for k in _KNOWN_PART.finditer(text, *m.span())), (m.end(), m.end())]:
                if start - at >= min_length:
                    found += [(at + a, 3, at + b) for a, b in _hidden(text[at:start], encoding, min_length, max_ratio)]
                at = stop
    kinds = (*FORMS, "random")
    return [{"kind": kinds[k], "start": start, "stop": stop} for start, k, stop in sorted(found)]


def _finder(min_length: int, max_ratio: float, vocabulary_dir: str | None) -> Callable[[str | None], list[dict]]:
    candidate = re.compile(r"[A-Za-z0-9+/_=-]{%d,}" % min_length)
    return lambda text: _find(text, _encoding(vocabulary_dir), candidate, min_length, max_ratio) if text else []


def secret_spans(text: str | Column, min_length: int = 20, max_ratio: float = 1.9, vocabulary_dir: str | None = None) -> Column:
    """Spans of secrets in a text column, by start and then kind.

    ``assign`` is a keyword with an assigned value of 8 or more characters,
    ``access`` an access-key id, ``hex`` 32 or more hexadecimal digits.
    ``random`` is an unbroken string of ``min_length`` or more characters
    with fewer than ``max_ratio`` characters per token that is no digest,
    UUID or number, or else each such stretch of a longer string.  The vocabulary is read from ``vocabulary_dir``, or else
    from the folder that each worker's TOKENIZER_DIR names.  Null and empty
    texts have no spans.
    """
    find = _finder(min_length, max_ratio, vocabulary_dir)

    @F.arrow_udf(SPANS)
    def of(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32())]))
        return pa.array([find(t) for t in each_text(texts)], kind)

    return of(text)


def masked_secrets(text: str | Column, min_length: int = 20, max_ratio: float = 1.9, vocabulary_dir: str | None = None) -> Column:
    """The text with each of its :func:`secret_spans` replaced by its kind in brackets; null stays null.

    Texts are searched and masked in one step.  With a column of spans in
    between, each task would need two Python workers, which stay in memory
    and take their share of later work.
    """
    find = _finder(min_length, max_ratio, vocabulary_dir)

    @F.arrow_udf("string")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([masked(t, find(t)) for t in each_text(texts)], pa.string())

    return of(text)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts of the known forms, a digest of their spans, and all spans."""
    found = table(spark, tables_dir, "documents").select("doc_id", secret_spans("text").alias("spans"))
    return found.select(
        "doc_id", *[count_kind("spans", k).alias(f"n_{k}") for k in FORMS],
        F.sha2(listed(of_kinds("spans", FORMS)), 256).alias("base_sha256"), listed("spans").alias("spans"),
        count_kind("spans", "random").alias("n_random"))
