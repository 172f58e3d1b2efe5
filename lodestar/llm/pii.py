"""Personal data in texts, and the words around it that would still give it away.

Addresses, card and phone numbers are found by their form.  Masking them
is not enough when a neighbouring word (a surname, a job title) points to
the same value again and again: whoever reads that word can guess what was
masked.  How strongly a word reveals a value is estimated from the corpus,
as the share of the word's documents that mention the value beside it, and
as the information this gives over the value's own frequency.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.context import table
from lodestar.llm.spans import SPANS, count_kind, listed, of_kinds
from lodestar.llm.storage import stored

FORMS = ("email", "ip", "card", "phone")
# A run that no address follows is taken whole (the optional group stays empty), so long runs cost linear time.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
_IP = re.compile(r"[0-9]++(\.[0-9]+\.[0-9]+\.[0-9]+)?")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]")
_WORD = re.compile(r"[^\W\d_]{2,}")
_FOUND = (f"struct<spans: {SPANS}, near: array<struct<entity string, context long, "
          "words: array<struct<word string, start int, stop int>>>>>")


def _luhn(digits: str) -> bool:
    doubled = [2 * int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _forms(text: str) -> list[tuple[int, int, int]]:
    found = []
    if "@" in text:
        found += [(0, m.start(), m.end()) for m in _EMAIL.finditer(text) if m[1]]
    if "." in text:
        found += [(1, m.start(), m.end()) for m in _IP.finditer(text)
                  if m[1] and all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        if len(m[0]) >= 16 and 16 <= len(digits := "".join(_DIGITS.findall(m[0]))) <= 19 and _luhn(digits):
            found.append((2, m.start(), m.end()))
    if "+" in text:
        found += [(3, m.start(), m.end()) for m in _PHONE.finditer(text) if 8 <= len(_DIGITS.findall(m[0])) <= 15]
    return found


def _near(text: str, start: int, stop: int, chars: int) -> list[dict]:
    """The words that lie whole within ``chars`` characters before or after a span."""
    words = []
    for low, high in ((max(0, start - chars), start), (stop, min(len(text), stop + chars))):
        for m in _WORD.finditer(text, low, high):
            cut = (m.start() == low and low > 0 and text[low - 1].isalnum()) or (
                m.end() == high and high < len(text) and text[high].isalnum())
            if not cut:
                words.append({"word": m[0].lower(), "start": m.start(), "stop": m.end()})
    return words


def _find(text: str, chars: int) -> dict:
    forms = _forms(text)
    near = []
    for kind, start, stop in forms:
        value = text[start:stop].lower() if kind < 2 else "".join(_DIGITS.findall(text[start:stop]))
        words = _near(text, start, stop, chars)
        near.append({"entity": f"{FORMS[kind]}:{value}", "words": words,
                     "context": _hash(w["word"] for w in words)})
    return {"spans": [{"kind": FORMS[k], "start": a, "stop": b} for k, a, b in forms], "near": near}


def _hash(words: Iterator[str]) -> int:
    """A 63-bit hash that is the same in every process."""
    return xxhash.xxh64_intdigest(" ".join(words)) >> 1


def _personal(text: str | Column, chars: int) -> Column:
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32())])
    word = pa.struct([("word", pa.string()), ("start", pa.int32()), ("stop", pa.int32())])
    kind = pa.struct([("spans", pa.list_(span)), ("near", pa.list_(pa.struct([
        ("entity", pa.string()), ("context", pa.int64()), ("words", pa.list_(word))])))])

    @F.arrow_udf(_FOUND)
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([_find(t or "", chars) for t in texts.to_pylist()], kind)

    return of(text)


def document_frequencies(docs: DataFrame, text: str = "text") -> DataFrame:
    """Number of documents that hold each lower-cased word, as ``(word, documents)``."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Counter()
            for t in batch.column(0).to_pylist():
                counts.update(set(_WORD.findall(t.lower())) if t else ())
            yield pa.record_batch({"word": pa.array(counts.keys(), pa.string()),
                                   "documents": pa.array(counts.values(), pa.int64())})

    parts = docs.select(text).mapInArrow(counted, "word string, documents long")
    return parts.groupBy("word").agg(F.sum("documents").alias("documents"))


def personal_spans(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", near_chars: int = 60,
                   min_contexts: int = 3, min_share: float = 0.5, min_bits: float = 5.0) -> DataFrame:
    """Return ``(id, spans)`` for every row: personal data by form, then the words that reveal it.

    Forms come in the order of ``FORMS`` and then by start.  A word within
    ``near_chars`` characters of a value gets a ``reveals`` span when it
    stands beside that value in ``min_contexts`` or more different
    surroundings (copies of one passage count once), in at least
    ``min_share`` of all documents that hold the word, and when this makes
    the value ``min_bits`` bits likelier than it is in the corpus at large.
    Null texts count as empty; repeated rows and ids stay repeated.
    """
    found = stored(docs.select(F.col(id_column).alias("__id"), F.xxhash64(text_column).alias("__text"),
                               _personal(text_column, near_chars).alias("found")), "personal")
    found = found.select("__id", "__text", "found.spans", "found.near")
    beside = (found.filter(F.size("near") > 0).select("__id", "__text", F.inline("near"))
                   .select("__id", "__text", "entity", "context", F.inline("words")))
    support = (beside.groupBy("entity", "word", "context").agg(F.count_distinct("__id", "__text").alias("together"))
                     .groupBy("entity", "word").agg(F.count("*").alias("contexts"), F.sum("together").alias("together"))
                     .filter(F.col("contexts") >= min_contexts))
    mentions = (found.select("__id", "__text", F.explode(F.array_distinct("near.entity")).alias("entity"))
                     .groupBy("entity").agg(F.count("*").alias("mentions")))
    rows = found.agg(F.count("*").alias("rows"))
    share = F.col("together") / F.greatest("documents", "together")
    revealing = (support.join(document_frequencies(docs, text_column), "word").join(mentions, "entity")
                        .join(F.broadcast(rows))
                        .filter((share >= min_share) & (F.log2(share * F.col("rows") / F.col("mentions")) >= min_bits))
                        .select("entity", "word"))
    extra = (beside.select("__text", "entity", "word", "start", "stop").distinct().join(revealing, ["entity", "word"])
                   .groupBy("__text").agg(F.sort_array(F.collect_set(F.struct(
                       F.lit("reveals").alias("kind"), "start", "stop"))).alias("more")))
    return found.join(extra, "__text", "left").select(
        F.col("__id").alias(id_column), F.concat("spans", F.coalesce("more", F.array().cast(SPANS))).alias("spans"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts by form, a digest of their spans, and all spans."""
    found = personal_spans(table(spark, tables_dir, "documents"))
    return found.select(
        "doc_id", *[count_kind("spans", k).alias(f"n_{k}") for k in FORMS],
        F.sha2(listed(of_kinds("spans", FORMS)), 256).alias("base_sha256"), listed("spans").alias("spans"),
        count_kind("spans", "reveals").alias("n_reveals"))
