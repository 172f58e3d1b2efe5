"""Texts that share most of their word shingles, by an exact set-similarity join.

Texts are sets of shingles.  Small and large sets are joined in different
ways.  Two similar small sets share a subset of a fixed size, so each small
set lists its subsets of that size, and equal subsets are links.  That grows
too fast for large sets: they meet in inverted lists, which hold the sets of
each shingle.  Those that meet often enough are compared.  The size where
one way gets dearer than the other is found from the corpus.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.context import table
from lodestar.llm.components import connected_components
from lodestar.llm.storage import stored
from lodestar.llm.words import cut_words, text_runs

#: Sizes of sets for which listing subsets is considered at all.
MAX_LISTED = 24
#: Counters of shingles, which are shared by shingles of equal low bits, and counters in one row.
COUNTERS, COUNTER_ROW = 1 << 20, 1 << 13
#: Pairs left per list entry at which all are compared instead of going on with hubs.
FEW_PAIRS = 4
#: Similar sets must meet in one list, and in one more for so many shingles of the smaller set.
MEET_AGAIN = 64
#: Long integers in a sketch, the parity of a set in a fixed number of bits.
SKETCH = 4
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(31)) * _MIX
    return values ^ values >> np.uint64(29)


def _shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct 64-bit hashes of each text's shingles; a text of fewer words is one shingle."""
    for run in text_runs(texts):
        words, owner, _ = cut_words(texts.slice(*run))
        coded = words.dictionary_encode()
        names = np.array([xxhash.xxh3_64_intdigest(w) for w in coded.dictionary.cast(pa.binary()).to_pylist()], np.uint64)
        hashes = names[coded.indices.to_numpy()] if len(coded) else np.empty(0, np.uint64)
        edges = np.searchsorted(owner, np.arange(run[1] + 1))
        shingles = hashes.copy()
        for k in range(1, size):  # each place takes in the k-th word after it
            shingles[:-k or None] = _mixed(shingles[:-k or None]) + hashes[k:]
        for start, stop in zip(edges[:-1].tolist(), edges[1:].tolist()):
            if stop - start >= size:
                yield np.unique(shingles[start:stop - size + 1])
            elif stop > start:
                whole = xxhash.xxh3_64_intdigest(hashes[start:stop].tobytes(), stop - start)
                yield np.array([whole], np.uint64)
            else:
                yield np.empty(0, np.uint64)


def _parity(shingles: np.ndarray) -> np.ndarray:
    """A bit for each value of the low bits: whether an odd number of shingles has it.  There are over two bits a shingle."""
    width = 1 << max(6, (2 * len(shingles)).bit_length())
    odd = np.bincount((shingles & np.uint64(width - 1)).astype(np.int64), minlength=width) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little")


def _sketch(shingles: np.ndarray) -> list[int]:
    """The parities of the lowest bits of the shingles, in a few long integers."""
    odd = np.bincount((shingles & np.uint64(64 * SKETCH - 1)).astype(np.int64), minlength=64 * SKETCH) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view("<i8").tolist()


def _least_difference(a: np.ndarray, b: np.ndarray) -> int:
    """Bits in which two parities differ; each shingle that only one set has changes one, so there are no fewer of those."""
    while len(a) != len(b):
        a, b = sorted((a, b), key=len)
        b = b[:len(b) // 2] ^ b[len(b) // 2:]
    return int(np.bitwise_count(a ^ b).sum())


def _hashes(text: str, words: int) -> Column:
    """The shingle hashes of a text column."""
    @F.arrow_udf("array<bigint>")
    def of(texts: pa.Array) -> pa.Array:
        sets = list(_shingle_sets(texts, words))
        values = np.concatenate([np.empty(0, np.uint64), *sets]).view(np.int64)
        return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, sets)]), pa.int32()), pa.array(values))

    return of(text)


def _described(text: str, words: int) -> Column:
    """Size, digest, parity and sketch of the shingle set of a text column."""
    kinds = {"n": pa.int32(), "print": pa.binary(), "parity": pa.binary(), "sketch": pa.list_(pa.int64())}

    @F.arrow_udf("struct<n int, print binary, parity binary, sketch array<bigint>>")
    def of(texts: pa.Array) -> pa.Array:
        rows = [(len(s), xxhash.xxh3_128_digest(s.tobytes()), _parity(s).tobytes(), _sketch(s)) for s in _shingle_sets(texts, words)]
        return pa.StructArray.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(kinds.values())], list(kinds))

    return of(text)


def _overlap(a: int, b: int, percent: int) -> int:
    """The least intersection of sets of these sizes that are similar enough."""
    return -(-percent * (a + b) // (100 + percent))


def _partner_sizes(n: int, percent: int) -> range:
    return range(-(-percent * n // 100), 100 * n // percent + 1)


def _subset_rows(n: int, percent: int) -> int:
    return sum(math.comb(n, _overlap(n, m, percent)) for m in _partner_sizes(n, percent))


@functools.cache
def _left_out(n: int, k: int) -> np.ndarray:
    return np.array(list(combinations(range(n), k)), np.int64).reshape(math.comb(n, k), k)


def _counter_of(shingles: np.ndarray) -> np.ndarray:
    return (shingles & np.uint64(COUNTERS - 1)).astype(np.int64)


def _counters(sets: DataFrame, words: int) -> np.ndarray:
    """About how many sets hold each shingle: one number for all shingles with the same low bits."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            held = np.concatenate([np.empty(0, np.uint64), *_shingle_sets(batch.column("text"), words)])
            total += np.bincount(_counter_of(held), minlength=COUNTERS)
        rows = total.reshape(-1, COUNTER_ROW)
        yield pa.record_batch([pa.array(range(len(rows)), pa.int32()), pa.array([r.tobytes() for r in rows], pa.binary())],
                              names=["row", "counts"])

    def added(rows: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(value.as_buffer(), np.int64) for value in rows["counts"])
        return pa.table({"row": rows["row"][:1], "counts": pa.array([total.tobytes()], pa.binary())})

    schema = "row int, counts binary"
    sums = sets.select("text").mapInArrow(counted, schema).groupBy("row").applyInArrow(added, schema).collect()
    total = np.zeros((COUNTERS // COUNTER_ROW, COUNTER_ROW), np.int64)
    for r in sums:
        total[r.row] = np.frombuffer(r.counts, np.int64)
    return total.ravel()


def _rarest(shingles: np.ndarray, counters: np.ndarray, percent: int) -> np.ndarray:
    """The rarest shingles of a set, rarest first: so many that it meets every similar set often enough."""
    order = np.lexsort((shingles, counters[_counter_of(shingles)]))
    return shingles[order[:len(shingles) - -(-percent * len(shingles) // 100) + 1 + len(shingles) // MEET_AGAIN]]


def _cheapest_boundary(sets: DataFrame, counters: np.ndarray, percent: int, words: int) -> int:
    """The largest size of sets for which listing subsets costs less than scanning lists."""
    usual = counters.mean()

    def costs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scans = np.zeros((2, MAX_LISTED + 1))
        for batch in batches:
            for s in _shingle_sets(batch.column("text"), words):
                lists = counters[_counter_of(_rarest(s, counters, percent))]
                scans[:, len(s)] += 1, np.maximum(lists - usual, 1).sum()
        yield pa.record_batch([pa.array(np.arange(MAX_LISTED + 1)), pa.array(scans[0]), pa.array(scans[1])],
                              names=["n", "sets", "scanned"])

    small = sets.filter(F.col("n").between(1, MAX_LISTED)).select("text")
    rows = small.mapInArrow(costs, "n long, sets double, scanned double").groupBy("n").agg(F.sum("sets"), F.sum("scanned"))
    by_size = {n: (count, scanned) for n, count, scanned in rows.collect()}
    saved, best, boundary = 0.0, 0.0, 0
    for n in range(1, MAX_LISTED + 1):
        count, scanned = by_size.get(n, (0.0, 0.0))
        saved += scanned - count * _subset_rows(n, percent)
        if saved >= best:
            best, boundary = saved, n
    return boundary


def _small_links(sets: DataFrame, boundary: int, percent: int, words: int) -> DataFrame:
    """Links ``(a, b)`` that connect all similar sets of at most ``boundary`` shingles, through equal subsets.

    Sets of sizes ``low`` and ``high`` are similar if they share a subset of
    the size needed for both.  All sets with one subset are linked to one of
    the smaller size, since each shares enough with that one.
    """
    def subsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for node, s in zip(batch.column("node"), _shingle_sets(batch.column("text"), words)):
                second = _mixed(s)
                for m in _partner_sizes(len(s), percent):
                    if m <= boundary:
                        out = _left_out(len(s), len(s) - _overlap(len(s), m, percent))
                        keys = [(v.sum() - v[out].sum(axis=1, dtype=np.uint64)).view(np.int64) for v in (s, second)]
                        low, high = min(len(s), m), max(len(s), m)
                        yield pa.record_batch([pa.array(keys[0]), pa.array(keys[1]), pa.array(np.full(len(out), low, np.int32)),
                                               pa.array(np.full(len(out), high, np.int32)), pa.array([node.as_py()] * len(out)),
                                               pa.array(np.full(len(out), len(s) == low))],
                                              names=["first", "second", "low", "high", "node", "smaller"])

    key = ["low", "high", "first", "second"]
    rows = sets.filter(F.col("n").between(1, boundary)).select("node", "text").mapInArrow(
        subsets, "first long, second long, low int, high int, node long, smaller boolean")
    hubs = rows.groupBy(*key).agg(F.min(F.when(F.col("smaller"), F.col("node"))).alias("a"), F.count("*").alias("members"))
    return (rows.join(hubs.filter("members > 1 and a is not null"), key).filter("a <> node")
                .select("a", F.col("node").alias("b")).distinct())


def _list_entries(sets: DataFrame, counters: np.ndarray, boundary: int, percent: int, words: int) -> DataFrame:
    """Inverted lists of the rarest shingles of each set, as rows ``(shingle, node, n, place)``; ``place`` is 0 for the rarest."""
    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen = [_rarest(s, counters, percent) for s in _shingle_sets(batch.column("text"), words)]
            if chosen:
                sizes = [len(c) for c in chosen]
                yield pa.record_batch([pa.array(np.concatenate(chosen).view(np.int64)),
                                       pa.array(np.repeat(batch.column("node").to_numpy(), sizes)),
                                       pa.array(np.repeat(batch.column("n").to_numpy(), sizes)),
                                       pa.array(np.concatenate([np.arange(size, dtype=np.int32) for size in sizes]))],
                                      names=["shingle", "node", "n", "place"])

    within_reach = F.col("n") >= _partner_sizes(boundary + 1, percent)[0]
    return sets.filter(within_reach).select("node", "n", "text").mapInArrow(entries, "shingle long, node long, n int, place int")


def _similar(pairs: DataFrame, sets: DataFrame, percent: int, words: int) -> DataFrame:
    """Those of the ``pairs`` ``(a, b)`` whose sets are similar enough.

    The short parities rule out most of the other pairs, so that hardly any
    set is read in vain.
    """
    @F.arrow_udf("int")
    def apart(left: pa.Array, right: pa.Array) -> pa.Array:
        bits = lambda value: np.frombuffer(value.as_buffer(), np.uint8)
        return pa.array([_least_difference(bits(a), bits(b)) for a, b in zip(left, right)], pa.int32())

    def joined(pairs: DataFrame, sets: DataFrame, column: str) -> DataFrame:
        one = lambda end: sets.select(F.col("node").alias(end), F.col("n").alias(f"n_{end}"), F.col(column).alias(f"set_{end}"))
        return pairs.join(one("b"), "b").join(one("a"), "a")

    size = F.col("n_a") + F.col("n_b")
    near = joined(pairs, sets, "parity").withColumn("apart", apart("set_a", "set_b"))
    near = stored(near.filter((size - F.col("apart")) * (100 + percent) >= size * 2 * percent).select("a", "b"), "near")
    wanted = stored(near.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "wanted")
    both = joined(near, stored(sets.join(wanted, "node").select("node", "n", _hashes("text", words).alias("shingles")), "needed"), "shingles")
    both = both.withColumn("shared", F.size(F.array_intersect("set_a", "set_b")))
    return both.filter(F.col("shared") * (100 + percent) >= size * percent).select("a", "b")


def _large_links(entries: DataFrame, sets: DataFrame, links: DataFrame, boundary: int, percent: int,
                 words: int) -> DataFrame:
    """``links``, and more that connect all similar sets of which one has more than ``boundary`` shingles.

    Every long list first compares its sets with one of them, its hub.  Sets
    that are linked already, directly or not, need no comparison, so a large
    group of near copies is settled by few.  This goes on with what is left of
    the long lists while it helps and many pairs are left; then those sets are
    compared that meet in enough lists, short ones included.

    Two sets can only be similar if few shingles are in one of them alone.
    Their sketches differ in no more bits than that, and the places before
    those where they first meet hold no more shingles.
    """
    size = F.col("n_a") + F.col("n_b")
    again = F.floor(F.least("n_a", "n_b") / MEET_AGAIN)  # meetings that must follow the first
    unlike = sum(F.coalesce(F.bit_count(F.col("sketch_a")[i].bitwiseXOR(F.col("sketch_b")[i])), F.lit(0)) for i in range(SKETCH))
    apart = F.greatest(unlike, F.col("place_a") + F.col("place_b") - 2 * again)
    possible = ((F.col("root_a") != F.col("root_b")) & (F.greatest("n_a", "n_b") > boundary)
                & (F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent)
                & ((size - apart) * (100 + percent) >= size * 2 * percent))
    columns = ["node", "n", "place", "sketch", "root"]
    end = lambda df, name: df.select("shingle", *[F.col(c).alias(f"{c}_{name}") for c in columns])
    same_list = Window.partitionBy("shingle")
    shared = stored(entries.withColumn("held", F.count("*").over(same_list)).filter("held > 1"), "shared")
    is_long = F.col("held") > 2 * FEW_PAIRS + 1
    short = shared.filter(~is_long).select("shingle", "node", "n", "place", F.lit(None).cast("array<bigint>").alias("sketch"),
                                           F.col("node").alias("root"))
    entries = shared.filter(is_long).drop("held").join(sets.select("node", "sketch"), "node")
    helped = True
    while True:
        roots = stored(connected_components(links), "roots")
        rooted = entries.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
        open_ = rooted.withColumn("one", F.min("root").over(same_list)).withColumn("other", F.max("root").over(same_list))
        rooted = stored(open_.filter("one <> other").select("shingle", *columns), "entries")
        entries = rooted.drop("root")
        parts = rooted.groupBy("shingle", "root").agg(F.count("*").cast("double").alias("c"),
                                                      F.min(F.struct("place", "node", "n", "sketch", "root")).alias("first"))
        per_list = parts.groupBy("shingle").agg(F.sum("c").alias("c"), F.sum(F.col("c") * F.col("c")).alias("same"),
                                                F.min(F.struct(-F.col("c"), "first")).alias("hub"))
        pairs_left = (F.col("c") * F.col("c") - F.col("same")) / 2
        rows, left = per_list.agg(F.sum("c"), F.sum(pairs_left)).first()
        last = not rows or left <= FEW_PAIRS * rows or not helped
        if last:
            every = rooted.unionByName(short)
            met = end(every, "a").join(end(every, "b"), "shingle").filter(possible & (F.col("node_a") < F.col("node_b")))
            met = met.groupBy("node_a", "node_b").agg(F.count("*").alias("times"), F.first(again).alias("again")).filter("times > again")
        else:
            hubs = per_list.select("shingle", "hub.first.*")
            met = end(hubs, "a").join(end(rooted, "b"), "shingle").filter(possible).select("node_a", "node_b").distinct()
        pairs = stored(met.select(F.col("node_a").alias("a"), F.col("node_b").alias("b")), "pairs")
        found = stored(_similar(pairs, sets, percent, words), "similar")
        links, helped = links.unionAll(found), not found.isEmpty()
        if last:
            return links


def jaccard_groups(docs: DataFrame, shingle_words: int = 4, percent: int = 85, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """Group documents whose sets of word shingles are similar, directly or through others.

    Two documents are linked when their common shingles are at least
    ``percent`` (over 50) of all their shingles.  Returns the id,
    ``n_shingles`` and ``component_id``, the smallest id of the group, for
    each row.  A text of fewer words than a shingle is one shingle; one
    without words, or a null, is linked with nothing.  Repeated rows stay
    repeated; a null id is never the smallest; other columns are not read.
    An empty table gives no rows.
    """
    # Texts take half the room of their hashes, which are made again where they are needed.
    numbered = docs.select(F.col(id_column).alias("id"), F.monotonically_increasing_id().alias("row"), F.col(text_column).alias("text"),
                           _described(text_column, shingle_words).alias("set"))
    rows = stored(numbered.select("id", "row", "text", "set.*"), "texts")
    # Equal sets are one node, named by its first row.
    nodes = stored(rows.filter("n > 0").groupBy("n", "print").agg(F.min("row").alias("node"), F.min("id").alias("low")), "nodes")
    sets = rows.select(F.col("row").alias("node"), "n", "parity", "sketch", "text")
    copies = stored(rows.filter("n > 0").select(F.col("row").alias("node")).join(nodes, "node", "left_anti"), "copies")
    once = lambda df: df.join(copies, "node", "left_anti")
    counters = _counters(sets, shingle_words)
    boundary = _cheapest_boundary(sets, counters, percent, shingle_words)
    small = once(sets.filter(F.col("n") <= boundary).drop("parity", "sketch"))
    links = stored(_small_links(small, boundary, percent, shingle_words), "small_links")
    entries = once(_list_entries(sets, counters, boundary, percent, shingle_words))
    links = _large_links(entries, sets, links, boundary, percent, shingle_words)
    roots = connected_components(links)
    grouped = nodes.join(roots, "node", "left").select("n", "print", "low", F.coalesce("root", "node").alias("root"))
    lowest = grouped.groupBy("root").agg(F.min("low").alias("component_id"))
    named = grouped.join(lowest, "root").select("n", "print", "component_id")
    return rows.select("id", "n", "print").join(named, ["n", "print"], "left").select(
        F.col("id").alias(id_column), F.col("n").cast("long").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))


def document_jaccard_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their 4-word shingles."""
    return jaccard_groups(table(spark, tables_dir, "documents"))
