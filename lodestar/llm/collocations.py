"""Phrases whose words stand together more often than by chance, mined from all texts of a corpus.

Every word occurrence is a pointer to the suffix that starts there and ends
with its piece of text or after a few words.  Suffixes are routed by their
leading words: each group gets a range of them, in the order of their words,
so that nearly every phrase lies in one group, however frequent its first
word is.  The suffixes that one part of the corpus has for a group travel as
one row.  In a group a multikey quicksort splits the pointers three ways at a
word: those before it, those with it, and those after it.  The pointers with the word are the
occurrences of a phrase and go on with the next word; any part too small to
hold a frequent phrase is abandoned.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.context import table
from lodestar.llm.storage import stored
from lodestar.llm.words import cut_words, text_runs

#: Bytes of text whose suffixes are sorted in one group.
TASK_BYTES = 5_000_000
#: Suffixes drawn for each group, to find where the ranges begin.
DRAWN = 200
BLANKS, BREAKS = b" \t", b".,;:!?\n\v\f\r"
#: Candidates of a language that one task ranks before the last step.
RANKED_AT_ONCE = 500_000


def frequent_prefixes(keys: np.ndarray, weights: np.ndarray, least: Sequence[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count common beginnings of rows by multikey three-way quicksort.

    ``keys[d]`` holds every row's number at depth ``d``, below zero where the
    row has ended.  Returns, for each beginning of ``d + 1`` numbers that
    occurs ``least[d]`` times or more, one row that has it, ``d``, and the
    summed weight of all rows that have it.  All parts of one round are split
    together; a part is dropped once its weight is below the ``least`` it
    could still reach.  A row ends before the first number that is too rare
    at its depth, and rows that are equal then are sorted as one.
    """
    least = np.append(np.asarray(least, np.int64), np.iinfo(np.int64).max)  # nothing is deeper than the last key
    keys, code = keys.copy(), np.zeros(keys.shape[1], np.int64)
    for d, key in enumerate(keys):
        key[np.bincount(key + 1, weights)[key + 1] < least[d]] = -1
        if d:
            key[keys[d - 1] < 0] = -1
        size = int(key.max(initial=-1)) + 2
        if code.max(initial=0) >= (1 << 62) // size:
            code = np.unique(code, return_inverse=True)[1]
        code = code * size + key + 1
    order = np.argsort(code)
    starts = np.flatnonzero(np.diff(code[order], prepend=-1))
    distinct, weights = order[starts], np.add.reduceat(weights[order], starts)
    keys = keys[:, distinct]
    rows = np.random.default_rng(5).permutation(keys.shape[1])  # so that the last pointer of a part is a random pivot
    part, depth = np.zeros(len(rows), np.int64), np.zeros(1, np.int64)
    found = [(np.empty(0, np.int64),) * 3]
    while len(rows):
        key = keys[depth[part], rows]
        pivot = np.empty(len(depth), keys.dtype)
        pivot[part] = key
        split = part * 3 + np.sign(key - pivot[part]) + 1
        size = np.bincount(split, weights[rows], 3 * len(depth)).astype(np.int64)
        member = np.zeros(len(size), np.int64)
        member[split] = rows
        same = size[1::3]
        counted = (pivot >= 0) & (same >= least[depth])
        found.append((member[1::3][counted], depth[counted], same[counted]))
        depth = np.repeat(depth, 3)
        depth[1::3] += 1
        alive = size >= least[depth]
        alive[1::3] &= pivot >= 0
        going = alive[split]
        rows, part, depth = rows[going], (np.cumsum(alive) - 1)[split[going]], depth[alive]
    member, depth, total = (np.concatenate(column) for column in zip(*found))
    return distinct[member], depth, total


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, pa.Array, np.ndarray]]:
    """The words of some texts at a time, each with its language and piece."""
    for batch in batches:
        for run in text_runs(batch.column("text")):
            some = batch.slice(*run)
            words, owner, piece = cut_words(some.column("text"), BLANKS, BREAKS)
            if len(words):
                yield words, some.column("lang").take(pa.array(owner)), piece


def _ranked(values: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """For each string its place among the distinct ones in byte order, and those."""
    coded = values.dictionary_encode()
    order = pc.array_sort_indices(coded.dictionary)
    rank = np.empty(len(order), np.int64)
    rank[order.to_numpy()] = np.arange(len(order))
    return rank[coded.indices.to_numpy()], coded.dictionary.take(order)


def _following(ids: np.ndarray, piece: np.ndarray, k: int) -> np.ndarray:
    """The ``k``-th word after each word, or -1 where its piece has ended."""
    later = np.full(len(ids), -1, np.int64)
    if k < len(ids):
        later[:len(ids) - k] = np.where(piece[k:] == piece[:len(ids) - k], ids[k:], -1)
    return later


def _distinct_suffixes(keys: list[np.ndarray], sizes: list[int], bounds: int) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """The distinct rows of ``keys`` in ascending order, how often each occurs, and where each bound falls among them.

    The last ``bounds`` rows are bounds and are not counted.  ``keys[d]`` is
    -1 or a number below ``sizes[d]``.
    """
    code, span, names = np.zeros(len(keys[0]), np.int64), 1, []
    for key, size in zip(keys, sizes):
        seen = None
        if span > (1 << 62) // (size + 1):  # no room for another key: number the beginnings so far
            seen, code = np.unique(code, return_inverse=True)
            span = len(seen)
        names.append(seen)
        code, span = code * (size + 1) + key + 1, span * (size + 1)
    rows, edges = np.sort(code[:len(code) - bounds]), code[len(code) - bounds:]
    first = np.flatnonzero(np.diff(rows, prepend=-1))
    counts, rows = np.diff(first, append=len(rows)), rows[first]
    cuts, out = np.searchsorted(rows, edges), []
    for seen, size in zip(reversed(names), reversed(sizes)):
        rows, key = np.divmod(rows, size + 1)
        out.append(key - 1)
        rows = rows if seen is None else seen[rows]
    return out[::-1], counts, cuts


def _range_bounds(docs: DataFrame, groups: int, size: int, max_words: int) -> list[tuple[str, ...]]:
    """Language and words of the suffixes at which ranges begin, ascending, for about ``groups`` ranges of equal length.

    They are found from some suffixes of some texts, and only tell where a suffix goes.
    """
    if groups < 2:
        return []
    wanted = DRAWN * groups

    def drawn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, lang, piece in _words(batches):
            at = np.arange(0, len(words), 8)
            follow = np.arange(len(words))
            columns = [lang.take(pa.array(at))]
            for k in range(max_words):
                place = _following(follow, piece, k)[at] if k else at
                columns.append(pc.fill_null(words.take(pa.array(place, mask=place < 0)), ""))
            yield pa.record_batch(columns, names=["lang", *(f"w{k}" for k in range(max_words))])

    share = min(1.0, wanted * 8 * 6 / size)  # a word takes some 6 bytes
    kinds = ", ".join(f"{c} string" for c in ["lang", *(f"w{k}" for k in range(max_words))])
    found = docs.sample(share, seed=7).mapInArrow(drawn, kinds).toArrow()
    found = found.sort_by([(c, "ascending") for c in found.column_names])
    places = np.unique(np.arange(1, groups) * len(found) // groups) if len(found) else np.empty(0, np.int64)
    return sorted(set(zip(*(c.to_pylist() for c in found.take(pa.array(places)).columns))), key=lambda b: [w.encode() for w in b])


def phrase_counts(docs: DataFrame, bounds: list[tuple[str, ...]], max_words: int, min_count: int) -> DataFrame:
    """``lang``, ``phrase``, ``words`` and ``n`` of every phrase of 1 to ``max_words`` words that occurs ``min_count`` times.

    A row of no words holds the number of all words of its language.  The
    suffixes from one of the ``bounds`` to the next are counted in one group.
    Only a phrase that begins a bound can go on in another group; such parts
    are sent whatever their number, and added up.
    """
    bound_langs = pa.array([b[0] for b in bounds], pa.string())
    bound_words = [pa.array([b[k + 1] for b in bounds], pa.string()) for k in range(max_words)]

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, lang, piece in _words(batches):
            ids, names = _ranked(pa.concat_arrays([words, *bound_words]))
            own, at_bounds = ids[:len(words)], ids[len(words):].reshape(max_words, -1)
            langs, lang_names = _ranked(pa.concat_arrays([lang, bound_langs]))
            keys = [np.concatenate((_following(own, piece, k), at_bounds[k])) for k in range(max_words)]
            (langs, *keys), counts, cuts = _distinct_suffixes([langs, *keys], [len(lang_names)] + [len(names)] * max_words, len(bounds))
            parts = [names.take(pa.array(key, mask=key < 0)) for key in keys]
            texts = pc.binary_join_element_wise(*parts, " ", null_handling="skip")
            edges = np.unique(np.concatenate(([0], cuts, np.flatnonzero(np.diff(langs)) + 1, [len(langs)])))
            first = edges[:-1]
            yield pa.record_batch({
                "part": pa.array(np.searchsorted(cuts, first, "right"), pa.int32()),
                "lang": lang_names.take(pa.array(langs[first])),
                "suffixes": pc.binary_join(pa.ListArray.from_arrays(pa.array(edges, pa.int32()), texts), "\n"),
                "counts": pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer((edges * 4).astype(np.int32)),
                                                                          pa.py_buffer(counts.astype("<i4"))])})

    def sorted_counts(rows: pa.Table) -> pa.Table:
        part = rows["part"][0].as_py()
        lists = pc.split_pattern(rows["suffixes"].combine_chunks(), "\n")
        langs = rows["lang"].combine_chunks().dictionary_encode()
        weights = np.frombuffer(b"".join(rows["counts"].to_pylist()), "<i4")
        split = pc.split_pattern(lists.flatten(), " ")
        lengths = pc.list_value_length(split).to_numpy()
        coded = split.flatten().dictionary_encode()
        keys = np.full((max_words + 1, len(weights)), -1, np.int32)
        keys[0] = np.repeat(langs.indices.to_numpy(), pc.list_value_length(lists).to_numpy())
        first, ids = np.cumsum(lengths) - lengths, coded.indices.to_numpy()
        for k in range(max_words):
            has = lengths > k
            keys[k + 1, has] = ids[first[has] + k]
        del lists, split, lengths, first

        shared = {(lang,) for lang in range(len(langs.dictionary))}  # phrases of which other groups may have a part
        for bound in bounds[max(0, part - 1):part + 1]:
            lang, *words = pc.index(langs.dictionary, bound[0]).as_py(), *(pc.index(coded.dictionary, w).as_py() for w in bound[1:])
            for k in range(max_words):
                if lang < 0 or words[k] < 0:
                    break
                shared.add((lang, *words[:k + 1]))
        member, depth, n = (column.tolist() for column in frequent_prefixes(keys, weights, [min_count] * (max_words + 1)))
        whole = [i for i, (m, d) in enumerate(zip(member, depth)) if tuple(keys[:d + 1, m].tolist()) not in shared]
        found = [(member[i], depth[i], n[i]) for i in whole]
        for phrase in shared:
            same = np.flatnonzero(np.all(keys[:len(phrase)] == np.array(phrase, np.int32)[:, None], axis=0))
            if len(same):
                found.append((int(same[0]), len(phrase) - 1, int(weights[same].sum())))
        member, depth, n = (np.array(column, np.int64) for column in zip(*found))
        parts = [coded.dictionary.take(pa.array(keys[k, member], mask=depth < k)) for k in range(1, max_words + 1)]
        parts[0] = pc.fill_null(parts[0], "")
        return pa.table({"lang": langs.dictionary.take(pa.array(keys[0, member])),
                         "phrase": pc.binary_join_element_wise(*parts, " ", null_handling="skip"),
                         "words": pa.array(depth, pa.int32()), "n": n})

    parts = (docs.mapInArrow(suffixes, "part int, lang string, suffixes string, counts binary")
                 .groupBy("part").applyInArrow(sorted_counts, "lang string, phrase string, words int, n long"))
    counts = parts.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n"))
    return counts.filter((F.col("n") >= min_count) | (F.col("words") == 0))


def _first_ranks(rows: DataFrame, k: int, group: str, order: list, parts: int) -> DataFrame:
    """The first ``k`` rows of each group with their ``rank``; a group is ranked in ``parts`` before it comes together."""
    rank = lambda *by: F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    if parts > 1:
        dealt = rows.withColumn("__part", F.pmod(F.xxhash64("phrase"), F.lit(parts)))
        rows = dealt.withColumn("rank", rank(group, "__part")).filter(F.col("rank") <= k).drop("__part", "rank")
    return rows.withColumn("rank", rank(group)).filter(F.col("rank") <= k)


def collocations(docs: DataFrame, max_words: int = 3, min_count: int = 10, cover_percent: int = 50, top: int = 2000,
                 text_column: str = "text", lang_column: str = "lang", task_bytes: int = TASK_BYTES) -> DataFrame:
    """The ``top`` phrases of 2 to ``max_words`` words of each language, by how closely their words belong together.

    Words are cut at spaces and tabs, in lower case (A-Z only); phrases do
    not cross punctuation marks or line breaks.  A phrase that occurs ``a``
    times, cut into two parts that occur ``l`` and ``r`` times, scores
    ``floor(1000000 * a * a / (l * r))`` at its weakest cut, the earlier one
    of equals.  Phrases that occur fewer than ``min_count`` times are left
    out, and so are those inside a longer frequent phrase that makes up
    ``cover_percent`` of their occurrences.  Ties go to the more frequent,
    then to the first in byte order.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all
    words of the language) and ``score``.  Null texts have no words, a null
    language counts as ``und``, repeated rows count each time, and other
    columns are not read.  An empty table gives no rows.
    """
    docs = docs.select(F.coalesce(F.col(lang_column).cast("string"), F.lit("und")).alias("lang"), F.col(text_column).alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bounds = _range_bounds(docs, -(-size // task_bytes), size, max_words)
    counts = stored(phrase_counts(docs, bounds, max_words, min_count), "phrases")
    totals = counts.filter("words = 0").select("lang", "n")

    phrases = counts.filter("words > 1").withColumnRenamed("n", "a")
    split = F.split("phrase", " ")
    joined = lambda start, length: F.array_join(F.slice(split, start, length), " ")
    cuts = phrases.select("lang", "phrase", "words", "a", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")).select(
        "*", joined(1, F.col("k")).alias("head"), joined(F.col("k") + 1, F.col("words")).alias("tail"))
    part = lambda name, count: counts.select("lang", F.col("phrase").alias(name), F.col("n").alias(count))
    cuts = cuts.join(part("head", "l"), ["lang", "head"]).join(part("tail", "r"), ["lang", "tail"])
    a, left, right = (F.col(c).cast("decimal(19,0)") for c in "alr")
    cuts = cuts.withColumn("score", F.call_function("div", a * a * F.lit(1000000).cast("decimal(7,0)"), left * right))
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select(
        "lang", "phrase", "a", "cut.*")

    inner = F.explode(F.flatten(F.transform(F.sequence(F.lit(2), F.col("words") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.col("words") - size + 1), lambda start: joined(start, size)))))
    covered = (phrases.filter("words > 2").select("lang", "a", inner.alias("phrase")).groupBy("lang", "phrase")
                      .agg(F.max("a").alias("longer")))
    kept = (weakest.join(covered, ["lang", "phrase"], "left")
                   .filter(F.coalesce(F.col("longer") * 100 < F.col("a") * cover_percent, F.lit(True)))
                   .select("lang", "phrase", "a", "l", "r", "score"))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    best = _first_ranks(kept, top, "lang", order, -(-counts.count() // RANKED_AT_ONCE))
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 closest phrases of two or three words of each language of all documents."""
    return collocations(table(spark, tables_dir, "documents"))
