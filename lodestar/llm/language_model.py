"""Log-probabilities of texts under a smoothed n-gram model of the whole corpus.

The model is a backoff automaton.  Its states are the n-grams seen in the
training documents, up to one word less than its order.  A state has an arc
for every word that followed it, weighted with the word's interpolated
probability, and a failure arc to the state of one word less.  Scoring
reads a text once from left to right: it carries the state, takes failure
arcs until the next word has an arc, and adds up the weights.

The automaton of a large corpus fits in no single task.  Documents are dealt
to blocks, and each block asks for the counts of its own n-grams only, which
gives it just the arcs that its documents can take.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.context import table
from lodestar.llm.toxicity import held_out
from lodestar.llm.words import cut_words, text_runs

#: Text bytes of a block of documents, and n-grams whose counts are added up in one group.
BLOCK_BYTES = 6_000_000
GROUP_GRAMS = 2_000_000
#: Bytes of text whose words are hashed at a time.
HASHED_AT_ONCE = 1_000_000
#: Share of an n-gram's own estimate in its probability, by order from two on; the rest comes from one word less.
WEIGHTS = (0.1, 0.3)
_RANDOM = np.random.Generator(np.random.PCG64(11)).integers(1, 1 << 63, 257, np.uint64)
_END = _RANDOM[256] & ~np.uint64(1)
_MIX = np.uint64(0x9E3779B97F4A7C15)
_LOW = 40  # bits of an n-gram's hash that are sent within its group


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Even 64-bit hashes of all tokens, and each text's number of them: words cut at ASCII white space, then one end.

    Hashing takes many times the room of the text, so only a part of the texts is hashed at a time.
    """
    parts = [_hashed(texts.slice(*run)) for run in text_runs(texts, HASHED_AT_ONCE)]
    return (np.concatenate([np.empty(0, np.uint64), *(tokens for tokens, _ in parts)]),
            np.concatenate([np.empty(0, np.int64), *(lengths for _, lengths in parts)]))


def _hashed(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words, owner, _ = cut_words(texts)
    tokens = np.full(len(words) + len(texts), _END)
    if len(words):
        # A word's hash is a polynomial with a random number for each byte.
        edges = np.frombuffer(words.buffers()[1], np.int32)
        starts, sizes = edges[:-1], np.diff(edges)
        powers = np.cumprod(np.full(sizes.max(), _MIX))
        chars = np.frombuffer(words.buffers()[2], np.uint8)
        hashes = np.add.reduceat(_RANDOM[chars] * powers[np.arange(len(chars)) - np.repeat(starts, sizes)], starts)
        hashes = (hashes ^ hashes >> np.uint64(32)) * _MIX
        tokens[np.arange(len(owner)) + owner] = (hashes ^ hashes >> np.uint64(32)) & ~np.uint64(1)
    return tokens, np.bincount(owner, minlength=len(texts)) + 1


def _grams(tokens: np.ndarray, lengths: np.ndarray, order: int) -> np.ndarray:
    """Even hashes of the n-grams that end at each token, one row per n; zero where the text has too few before it."""
    place = np.arange(len(tokens)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    grams = np.zeros((order, len(tokens)), np.uint64)
    grams[0] = tokens
    for n in range(1, order):
        before = grams[n - 1][:-1]
        longer = (before * _MIX ^ before >> np.uint64(29)) * _MIX + tokens[1:] * np.uint64(2 * n + 1)
        grams[n, 1:] = (longer ^ longer >> np.uint64(32)) & ~np.uint64(1)
        grams[n, place < n] = 0
    return grams


def _packed(counts: np.ndarray) -> tuple[bytes, bytes]:
    """Counts as single bytes, compressed, and in full where they are 255 or more."""
    return zlib.compress(np.minimum(counts, 255).astype(np.uint8), 1), counts[counts >= 255].astype("<i8").tobytes()


def _unpacked(small: bytes, large: bytes) -> np.ndarray:
    counts = np.frombuffer(zlib.decompress(small), np.uint8).astype(np.int64)
    counts[counts == 255] = np.frombuffer(large, "<i8")
    return counts


def _corpus_size(docs: DataFrame) -> tuple[int, int, int, int]:
    """Text bytes of all documents; tokens and distinct tokens of the training documents; tokens of all."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, lengths = _tokens(batch.column("text"))
            learned = np.repeat(batch.column("learned").to_numpy(zero_copy_only=False).astype(bool), lengths)
            words, counts = np.unique(tokens[learned], return_counts=True)  # with counts it sorts, which is faster here
            size = pc.sum(pc.binary_length(batch.column("text"))).as_py() or 0
            totals = pa.array([None, None], pa.int64())
            yield pa.record_batch({"word": pa.concat_arrays([pa.array(words.view(np.int64)), totals]),
                                   "n": pa.array(np.append(counts, [size, len(tokens)]), pa.int64()),
                                   "kind": pa.array(np.append(np.zeros(len(words), np.int32), [1, 2]), pa.int32())})

    words = (docs.select("text", "learned").mapInArrow(counted, "word long, n long, kind int")
                 .groupBy("kind", "word").agg(F.sum("n").alias("n")))
    found = {r.kind: r for r in words.groupBy("kind").agg(F.sum("n").alias("n"), F.count("*").alias("types")).collect()}
    at = lambda kind: found[kind].n if kind in found else 0
    return at(1), at(0), found[0].types if 0 in found else 0, at(2)


class BackoffAutomaton:
    """The part of the model that one block of documents can reach, with the weights at each of their tokens."""

    def __init__(self, counts: list[np.ndarray], first: np.ndarray, tokens: int, types: int, weights: tuple[float, ...]):
        """``counts[n]`` holds how often the (n+1)-gram ending at each token was seen in training."""
        share = (counts[0] + 0.5) / (tokens + 0.5 * (types + 1))
        self.base = np.log10(share)
        self.arcs = [self.base]
        for n, weight in enumerate(weights[:len(counts) - 1], 1):
            context = np.concatenate(([0], counts[n - 1][:-1]))
            context[first] = 0
            share = np.where(context > 0, weight * counts[n] / np.maximum(context, 1) + (1 - weight) * share, share)
            self.arcs.append(np.where(counts[n] > 0, np.log10(share), np.nan))  # no number: no arc
        self.failure = [0.0, *(math.log10(1 - w) for w in weights)]
        self.known = counts[0] > 0

    def traverse(self, start: int, stop: int) -> float:
        """Log-probability (base 10) of the tokens from ``start`` to ``stop``, which are one text."""
        arcs = [a[start:stop].tolist() for a in self.arcs]
        failure, longest = self.failure, len(arcs) - 1
        total, state = 0.0, 0  # a state is named by its number of words: they are those just read
        for i, known in enumerate(self.known[start:stop].tolist()):
            while (weight := arcs[state][i]) != weight:
                total += failure[state]
                state -= 1
            total += weight
            state = (state + 1 if state < longest else longest) if known else 0
        return total


def score_texts(docs: DataFrame, learned: Column, id_column: str = "doc_id", text_column: str = "text",
                weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """Score every text under a model of the rows for which ``learned`` is true.

    Returns the id, ``learned``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (single words with half a
    count added to each, and to one unknown word) and ``score``, both as
    base-10 logarithms.  The model's order is one more than the number of
    ``weights``.  Only A-Z are lower-cased; words are cut at ASCII white
    space; every text ends in an end token.  Null and empty texts have that
    token alone.  Other columns are not read, repeated rows stay repeated,
    and an empty table gives no rows.
    """
    order = len(weights) + 1
    docs = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"),
                       F.coalesce(learned, F.lit(False)).alias("learned"))
    size, tokens, types, all_tokens = _corpus_size(docs)
    blocks = max(1, -(-size // BLOCK_BYTES))
    bits = min(64 - _LOW, max(0, math.ceil(math.log2(max(1, order * all_tokens) / GROUP_GRAMS))))
    placed = (docs.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(blocks)).cast("int"))
                  .repartition(blocks, "block"))

    def ask(rows: pa.Table) -> pa.Table:
        words, lengths = _tokens(rows.column("text").combine_chunks())
        grams = _grams(words, lengths, order)
        training = np.repeat(rows.column("learned").to_numpy().astype(np.uint64), lengths)
        marked = np.sort((grams | training).ravel())  # the lowest bit tells the n-grams to learn from
        marked = marked[np.searchsorted(marked, 2):]
        starts = np.flatnonzero(np.diff(marked >> np.uint64(1), prepend=np.uint64(0)))
        asked = marked[starts] & ~np.uint64(1)
        seen = np.add.reduceat((marked & np.uint64(1)).astype(np.int64), starts)
        group = (asked >> np.uint64(63 - bits) >> np.uint64(1)).astype(np.int64)
        low = asked >> np.uint64(64 - _LOW - bits) & np.uint64((1 << _LOW) - 1)
        cuts = np.concatenate(([0], np.flatnonzero(np.diff(group)) + 1, [len(group)]))
        block = rows.column("block")[0].as_py()
        made = []
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                part = low[a:b]
                made.append((block, int(group[a]), (part >> np.uint64(32)).astype(np.uint8).tobytes(),
                             part.astype("<u4").tobytes(), *_packed(seen[a:b])))
        kinds = [pa.int32(), pa.int32(), *[pa.binary()] * 4]
        return pa.table([pa.array(c, k) for c, k in zip(zip(*made), kinds)], names=["block", "group", "high", "low", "small", "large"])

    def answer(rows: pa.Table) -> pa.Table:
        columns = {c: rows.column(c).to_pylist() for c in ("block", "group", "high", "low", "small", "large")}
        grams = (np.frombuffer(b"".join(columns["high"]), np.uint8).astype(np.uint64) << np.uint64(32)
                 | np.frombuffer(b"".join(columns["low"]), "<u4"))
        seen = np.concatenate([_unpacked(*c) for c in zip(columns["small"], columns["large"])])
        which = np.unique(grams, return_inverse=True)[1]
        totals = np.bincount(which, seen).astype(np.int64)[which]
        ends = np.cumsum([len(h) for h in columns["high"]])
        replies = [_packed(part) for part in np.split(totals, ends[:-1])]
        return pa.table([pa.array(columns["block"], pa.int32()), pa.array(columns["group"], pa.int32()),
                         *(pa.array(c, pa.binary()) for c in zip(*replies))], names=["block", "group", "small", "large"])

    def score(rows: pa.Table, replies: pa.Table) -> pa.Table:
        words, lengths = _tokens(rows.column("text").combine_chunks())
        grams = _grams(words, lengths, order).ravel()
        replies = replies.sort_by("group")
        totals = np.concatenate([_unpacked(*c) for c in zip(replies.column("small").to_pylist(), replies.column("large").to_pylist())])
        places = np.argsort(grams)
        grams = grams[places]
        which = np.cumsum(np.diff(grams, prepend=np.uint64(0)) > 0)  # 0 for no n-gram, then as they were asked for
        if which[-1] != len(totals):
            raise ValueError("a block's documents changed while it was scored")
        counts = np.empty(len(grams), np.int64)
        counts[places] = np.concatenate(([0], totals))[which]
        counts = list(counts.reshape(order, -1))
        ends = np.cumsum(lengths)
        starts = ends - lengths
        automaton = BackoffAutomaton(counts, starts, tokens, types, weights)
        return pa.table([rows.column("id"), rows.column("learned"), pa.array(lengths, pa.int64()),
                         pa.array(np.add.reduceat(automaton.known.astype(np.int64), starts)),
                         pa.array(np.full(len(lengths), tokens, np.int64)), pa.array(np.add.reduceat(automaton.base, starts)),
                         pa.array(list(map(automaton.traverse, starts.tolist(), ends.tolist())), pa.float64())],
                        names=[id_column, "learned", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    requests = placed.groupBy("block").applyInArrow(ask, "block int, group int, high binary, low binary, small binary, large binary")
    replies = requests.groupBy("group").applyInArrow(answer, "block int, group int, small binary, large binary")
    id_type = docs.schema["id"].dataType.simpleString()
    return placed.groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(score, (
        f"`{id_column}` {id_type}, learned boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document under a three-word model of the documents outside the held-out fold."""
    scored = score_texts(table(spark, tables_dir, "documents"), ~held_out("doc_id", fold=1))
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
