"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has one bit per position of a 64-bit hash: the bit
is set when more than half of the document's word shingles have it set, so
texts that share most shingles differ in few bits.  Fingerprints within a
few bits of each other are found by the pigeonhole principle and grouped
into connected components.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.context import table
from lodestar.llm.components import connected_components
from lodestar.llm.storage import each_text, stored

SEED = 42
#: A bucket with more fingerprints than this has more pairs than one-bit neighbours.
PAIRED_BUCKET = 64
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_LANES = np.arange(8) * 256


def _fingerprint(text: bytes | None, shingle_words: int) -> int:
    words = (text or b"").lower().split()  # of bytes: lower-cases A-Z only and splits at ASCII white space only
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        shingles = [joined]
    else:
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
        starts = np.concatenate(([0], ends[:-1] + 1))
        last = len(words) - shingle_words + 1
        shingles = map(joined.__getitem__, map(slice, starts[:last].tolist(), ends[shingle_words - 1:].tolist()))
    hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], dtype="<u8")
    # Count set bits through a histogram of each of the eight bytes.
    histogram = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + _LANES).ravel(), minlength=2048).reshape(8, 256)
    majority = (histogram @ _BYTE_BITS).ravel() * 2 > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<i8")[0])


def simhash(text: str | Column, shingle_words: int = 3) -> Column:
    """The 64-bit fingerprint of a text column, as a long.

    A text of fewer words than a shingle counts as one shingle; a null,
    empty or blank text has fingerprint zero.
    """
    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([_fingerprint(t, shingle_words) for t in each_text(texts.cast(pa.binary()))], pa.int64())

    return of(text)


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _masks(blocks: int, shared: int) -> list[int]:
    """One mask for each choice of ``shared`` out of ``blocks`` nearly equal runs of the 64 bits."""
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    runs = [(1 << hi) - (1 << lo) for lo, hi in zip(cuts, cuts[1:])]
    return [_signed(sum(chosen)) for chosen in combinations(runs, shared)]


def close_fingerprints(prints: DataFrame, max_distance: int = 2, column: str = "fingerprint") -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints at most ``max_distance`` (1 or 2) bits apart.

    The bits are cut into ``max_distance + 2`` blocks.  Two close
    fingerprints differ in at most ``max_distance`` of them, so they agree
    on at least two, and meet in the bucket of such a pair of blocks, where
    the distance is verified.  A crowded bucket would have too many pairs:
    its fingerprints are linked through their one-bit neighbours instead,
    since two values at most two bits apart share one.  Each neighbour has
    at most 65 members, which are all linked to the smallest and lie within
    two bits of it, so this too links nothing but close fingerprints.
    """
    if max_distance not in (1, 2):
        raise ValueError("max_distance must be 1 or 2; equal fingerprints need no links")
    one = prints.select(F.col(column).alias("value")).distinct()
    masks = _masks(max_distance + 2, 2)
    keys = F.array(*[F.struct(F.lit(i).alias("mask"), F.col("value").bitwiseAND(F.lit(m)).alias("bits"))
                     for i, m in enumerate(masks)])
    dealt = one.select("value", F.inline(keys))
    sizes = dealt.groupBy("mask", "bits").agg(F.count("*").alias("size")).filter("size > 1")
    dealt = stored(dealt.join(sizes, ["mask", "bits"]), "buckets")
    distance = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    few = dealt.filter(F.col("size") <= PAIRED_BUCKET)
    pairs = (few.withColumnRenamed("value", "a").join(few.select("mask", "bits", F.col("value").alias("b")), ["mask", "bits"])
                .filter((F.col("a") < F.col("b")) & (distance <= max_distance)).select("a", "b"))
    flips = F.array(F.lit(0).cast("long"), *[F.lit(_signed(1 << i)) for i in range(64)])
    crowded = dealt.filter(F.col("size") > PAIRED_BUCKET).select("value").distinct()
    members = (crowded.select("value", F.explode(flips).alias("flip"))
                      .groupBy(F.col("value").bitwiseXOR(F.col("flip")).alias("near"))
                      .agg(F.collect_set("value").alias("members")).filter(F.size("members") > 1))
    if max_distance == 1:  # only a neighbour that is itself a fingerprint is within one bit of all members
        members = members.filter(F.array_contains("members", F.col("near")))
    hub = F.array_min("members") if max_distance == 2 else F.col("near")
    linked = members.select(hub.alias("a"), F.explode("members").alias("b")).filter("a <> b")
    return pairs.unionAll(linked)


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2, id_column: str = "doc_id",
                          text_column: str = "text", carry: Sequence[str] = ()) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per row of ``docs``: the id, the columns named in
    ``carry``, ``fingerprint`` (16 hexadecimal digits), ``component_id`` (the
    smallest id of the group) and ``group_fingerprint`` (the smallest
    fingerprint of the group, which names it even where all ids are null).
    Other columns of ``docs`` are not read.  Repeated rows and ids stay
    repeated; an empty table gives no rows.
    """
    prints = stored(docs.select(id_column, *carry, simhash(text_column, shingle_words).alias("__print")), "fingerprints")
    roots = connected_components(close_fingerprints(prints, max_distance, "__print"))
    groups = (prints.groupBy("__print").agg(F.min(id_column).alias("__low"))
                    .join(roots.withColumnRenamed("node", "__print"), "__print", "left")
                    .select("__print", "__low", F.coalesce("root", "__print").alias("__root")))
    lowest = groups.groupBy("__root").agg(F.min("__low").alias("component_id"))
    named = groups.join(lowest, "__root").select("__print", "__root", "component_id")
    digits = lambda c: F.lpad(F.lower(F.hex(c)), 16, "0")
    return prints.join(named, "__print").select(
        id_column, *carry, digits("__print").alias("fingerprint"), "component_id", digits("__root").alias("group_fingerprint"))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: 3-word shingles, at most 2 differing bits."""
    return near_duplicate_groups(table(spark, tables_dir, "documents"), shingle_words=3, max_distance=2)
