"""Toxicity of texts by their nearest labelled examples.

Texts are compared by the cosine of their word vectors.  Every word of the
examples has a place in them, with its TF-IDF weight times how surely it goes
with toxic examples; a word that does not still counts a little, so each text
that shares any word with an example finds its neighbours, and a copy of an
example finds that example first.  All examples are compared: words that many
of them hold as one matrix product, the others through an inverted index.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.context import table
from lodestar.llm.words import cut_words, text_runs

#: Weight of a word that toxic examples hold no oftener than others, where one standard deviation more adds 1.
PLAIN_WORD = 0.1
#: A word that more than this share of the examples hold is compared by the matrix product.
COMMON = 0.1
#: Texts compared at a time.
AT_ONCE = 32
#: Bytes of text that are cut into words at a time, and words of examples that are put into the inverted index at a time.
CUT_AT_ONCE, INDEXED_AT_ONCE = 1_000_000, 250_000
_NO_LETTERS = bytes(c for c in range(128) if not chr(c).isalpha())


def _hashes(words: pa.Array) -> np.ndarray:
    """64-bit hashes of ``words``, which go through NumPy because ``to_pylist`` takes several times as long."""
    return np.array([xxhash.xxh3_64_intdigest(w) for w in words.cast(pa.binary()).to_numpy(zero_copy_only=False)], np.uint64)


def _words(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """The lower-cased words of consecutive texts, for a part of them at a time.

    Gives the distinct words as ascending 64-bit hashes; where each text
    starts in the two arrays that follow; the places of its distinct words in
    the first one, ascending; and how often each occurs in it.
    """
    for run in text_runs(texts, CUT_AT_ONCE):
        words, owner, _ = cut_words(pc.utf8_lower(texts.slice(*run)), blanks=_NO_LETTERS)
        coded = words.dictionary_encode()
        hashes, place = np.unique(_hashes(coded.dictionary), return_inverse=True)
        of = place[coded.indices.to_numpy()] if len(coded) else np.empty(0, np.int64)
        pairs, counts = np.unique(owner * max(1, len(hashes)) + of, return_counts=True)
        owner, of = np.divmod(pairs, max(1, len(hashes)))
        yield hashes, np.searchsorted(owner, np.arange(run[1] + 1)), of, counts.astype(np.uint32)


def _places(words: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where ``words`` stand in the ascending array ``known``, and which of them do."""
    if not len(known):
        return np.zeros(0, np.int64), np.zeros(len(words), bool)
    at = np.minimum(np.searchsorted(known, words), len(known) - 1)
    held = known[at] == words
    return at[held], held


def _runs(first: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each ``first`` on, as many as its length says, one run after the other."""
    numbers = np.repeat(first - (np.cumsum(lengths) - lengths), lengths)
    numbers += np.arange(len(numbers))
    return numbers


class ExampleIndex:
    """Vectors of length 1, searched for the highest cosines.

    Each weight is kept once, by its term: in a row of a matrix for common
    terms, in a list for the others.  Every worker holds a copy of the index.
    """

    def __init__(self, lengths: np.ndarray, terms: np.ndarray, weights: np.ndarray, n_terms: int):
        """Each vector has the next ``lengths[i]`` of ``terms`` (numbers below ``n_terms``) and ``weights``; none is empty."""
        self.size = len(lengths)
        self._by_term = self._indexed(lengths, terms, weights, n_terms)

    @staticmethod
    def _indexed(lengths: np.ndarray, all_terms: np.ndarray, all_weights: np.ndarray, n_terms: int) -> tuple[np.ndarray, ...]:
        """Built in parts, to take little room beside the result."""
        starts = np.cumsum(lengths) - lengths
        held = np.bincount(all_terms, minlength=n_terms)
        common = np.flatnonzero(held > COMMON * len(lengths))
        column = np.full(n_terms, -1, np.int32)
        column[common] = np.arange(len(common))
        matrix = np.zeros((len(common), len(lengths)), all_weights.dtype)
        held[common] = 0
        first = np.cumsum(held) - held
        examples, weights = np.empty(held.sum(), np.min_scalar_type(len(lengths))), np.empty(held.sum(), all_weights.dtype)
        free = first.copy()  # the next place in each word's list
        for start in range(0, len(all_terms), INDEXED_AT_ONCE):
            terms, values = all_terms[start:start + INDEXED_AT_ONCE], all_weights[start:start + INDEXED_AT_ONCE]
            example = np.searchsorted(starts, np.arange(start, start + len(terms)), "right") - 1
            of = column[terms]
            matrix[of[of >= 0], example[of >= 0]] = values[of >= 0]
            rare = np.flatnonzero(of < 0)
            rare = rare[np.argsort(terms[rare], kind="stable")]
            listed, number = np.unique(terms[rare], return_counts=True)
            place = _runs(free[listed], number)
            examples[place], weights[place] = example[rare], values[rare]
            free[listed] += number
        return column, matrix, first, held, examples, weights

    def nearest(self, queries: Sequence[tuple[np.ndarray, np.ndarray]], k: int) -> list[list[tuple[float, int]]]:
        """For each query, given as terms and weights, the ``k`` highest ``(cosine, example)`` above 0, best first.

        Equal cosines go to the later example.
        """
        n = self.size
        if not n:
            return [[] for _ in queries]
        column, matrix, first, held, examples, weights = self._by_term
        common = np.zeros((len(queries), len(matrix)))
        for row, (terms, values) in zip(common, queries):
            at = column[terms]
            row[at[at >= 0]] = values[at >= 0]
        rough = common.astype(matrix.dtype) @ matrix
        found = []
        for scores, row, (terms, values) in zip(rough, common, queries):
            at = _runs(first[terms], held[terms])
            products = np.repeat(values, held[terms])
            products *= weights.take(at, mode="clip")  # no place is outside; "clip" saves the search for such
            listed = np.bincount(examples.take(at, mode="clip"), products, n)
            scores += listed
            least = np.partition(scores, n - k)[n - k] - 1e-5 if k < n else 0.0  # more than rounding can be off
            near = np.flatnonzero(scores >= max(least, 1e-12))
            used = np.flatnonzero(row)
            cosines = (listed[near] + row[used] @ matrix[np.ix_(used, near)].astype(float)).round(9)
            best = np.lexsort((near, cosines))[::-1][:k]
            found.append(list(zip(cosines[best].tolist(), near[best].tolist())))
        return found


class ToxicityModel:
    """What scoring needs: the examples' words with their weights, and the indexed examples."""

    def __init__(self, examples: Sequence[tuple[object, int, bytes, bytes]], neighbours: int):
        """``examples`` have an id, a label of 0 or 1, and the words and counts of :func:`_words` as bytes."""
        self.neighbours = neighbours
        groups: dict[tuple, list] = {}  # examples of the same words are one point with several votes
        for id_, label, words, counts in sorted(examples, key=lambda e: (str(e[0]), e[2], e[3])):
            group = groups.setdefault((words, counts), [0, 0, id_])
            group[0] += label
            group[1] += 1
        positive, total, _ = groups.pop((b"", b""), [0, 0, None])
        self.unmatched = (positive + 0.1) / (total + 1)
        self.positive, self.total = (np.array([g[i] for g in groups.values()], float) for i in (0, 1))
        self.ids = [g[2] for g in groups.values()]
        self.lengths = np.array([len(words) // 8 for words, _ in groups], np.int64)
        self.words, terms = np.unique(np.frombuffer(b"".join(w for w, _ in groups), np.uint64), return_inverse=True)
        self._terms, self._counts = terms.astype(np.int32), np.frombuffer(b"".join(c for _, c in groups), np.uint32)

    def weigh(self, documents: int, holding: np.ndarray) -> ToxicityModel:
        """Weigh the words, each of which ``holding`` of all ``documents`` hold, and index the examples."""
        n, toxic = self.total.sum(), self.positive.sum()
        all_, a = (np.bincount(self._terms, np.repeat(votes, self.lengths), len(self.words)) for votes in (self.total, self.positive))
        expected = all_ * toxic / max(n, 1)
        spread = np.sqrt(expected * (n - toxic) * (1 - (all_ - 0.5) / max(n, 1)) / max(n, 1))
        surely = np.divide(np.maximum(a - expected, 0), spread, out=np.zeros(len(a)), where=spread > 0)
        self.weights = (np.log((documents + 1) / (holding + 1)) + 1) * (PLAIN_WORD + surely)
        values = self.weights[self._terms] * (1 + np.log(self._counts))
        if len(values):
            values /= np.repeat(np.sqrt(np.add.reduceat(values ** 2, np.cumsum(self.lengths) - self.lengths)), self.lengths)
        self.index = ExampleIndex(self.lengths, self._terms, values.astype(np.float32), len(self.words))
        del self._terms, self._counts
        return self

    def vectors(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each text its words that examples hold, by number, and their weights."""
        for words, edges, of, counts in _words(texts):
            known = np.full(len(words), -1)
            places, held = _places(words, self.words)
            known[held] = places
            terms = known[of]
            values = np.where(terms >= 0, self.weights[terms], 0) * (1 + np.log(counts)) if len(self.words) else np.zeros(len(of))
            for start, stop in zip(edges[:-1].tolist(), edges[1:].tolist()):
                here = terms[start:stop] >= 0
                weights = values[start:stop][here]
                yield terms[start:stop][here], weights / max(np.sqrt((weights ** 2).sum()), 1e-300)

    def scores(self, texts: pa.Array) -> Iterator[tuple[float, list]]:
        """For each text, the share of toxic votes among the nearest examples, and the ids of the nearest three."""
        vectors = self.vectors(texts)
        while some := list(islice(vectors, AT_ONCE)):
            for near in self.index.nearest(some, self.neighbours):
                votes, toxic = 1.0, self.unmatched
                for cosine, example in near:
                    weight = cosine / (1.01 - min(cosine, 1.0))
                    votes += weight * self.total[example]
                    toxic += weight * self.positive[example]
                yield float(toxic / votes), [self.ids[example] for _, example in near[:3]]

    def score(self, text: str | None) -> tuple[float, list]:
        """:meth:`scores` of a single text."""
        return next(self.scores(pa.array([text], pa.string())))


def _word_column(text: str) -> Column:
    """The words and counts of a text, each as bytes."""
    kind = pa.struct([("words", pa.binary()), ("counts", pa.binary())])

    def of(texts: pa.Array) -> pa.Array:
        return pa.array([{"words": words[of[a:b]].tobytes(), "counts": counts[a:b].tobytes()}
                         for words, edges, of, counts in _words(texts) for a, b in zip(edges[:-1], edges[1:])], kind)

    return F.arrow_udf(of, "struct<words binary, counts binary>")(text)


def _document_frequencies(docs: DataFrame, text: str, known: np.ndarray) -> tuple[int, np.ndarray]:
    """Documents in all, and documents that hold each of the known words."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(known) + 1, np.int64)  # the last is for all documents
        for batch in batches:
            for words, _, of, _ in _words(batch.column(0)):
                places, held = _places(words, known)
                counts[places] += np.bincount(of, minlength=len(words))[held]
            counts[-1] += batch.num_rows
        held = np.flatnonzero(counts)
        yield pa.record_batch({"place": pa.array(held, pa.int32()), "n": pa.array(counts[held], pa.int64())})

    found = docs.select(text).mapInArrow(counted, "place int, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(len(known) + 1, np.int64)
    counts[found["place"].to_numpy()] = found["n"].to_numpy()
    return int(counts[-1]), counts[:-1]


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 label_column: str = "toxic", max_examples: int = 20_000, neighbours: int = 25) -> ToxicityModel:
    """Fit on at most about ``max_examples`` labelled documents, drawn by a hash of their ids.

    Document frequencies are counted over all of ``docs``.  Rows without id
    or label are not examples; an id that is labelled twice counts once, as
    toxic if either says so.
    """
    labels = (labels.filter(F.col(label_column).isNotNull() & F.col(id_column).isNotNull())
                    .groupBy(id_column).agg((F.max(label_column) > 0).cast("int").alias("__label")))
    share = min(1.0, max_examples / max(1, labels.count()))
    drawn = labels.filter(F.pmod(F.xxhash64(F.lit("example"), id_column), F.lit(1_000_000)) < int(1_000_000 * share))
    examples = (docs.select(id_column, text_column).join(F.broadcast(drawn), id_column)
                    .select(F.col(id_column).alias("id"), F.col("__label").alias("label"), _word_column(text_column).alias("found"))
                    .select("id", "label", "found.words", "found.counts").toArrow())
    model = ToxicityModel(list(zip(*(c.to_pylist() for c in examples.columns))), neighbours)
    return model.weigh(*_document_frequencies(docs, text_column, model.words))


def toxicity(model: ToxicityModel, text: str | Column) -> Column:
    """A struct of ``score`` (0 to 1, higher: likelier toxic) and ``evidence`` (ids of the nearest examples, as text)."""
    shared = SparkSession.active().sparkContext.broadcast(model)
    kind = pa.struct([("score", pa.float64()), ("evidence", pa.list_(pa.string()))])

    def scored(texts: pa.Array) -> pa.Array:
        return pa.array([{"score": s, "evidence": list(map(str, e))} for s, e in shared.value.scores(texts)], kind)

    return F.arrow_udf(scored, "struct<score double, evidence array<string>>")(text)


def held_out(id_column: str, fold: int = 0, folds: int = 5) -> Column:
    """True for the rows of one fold, dealt by the CRC-32 of the id's text; a null id is in no fold."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % folds == fold, F.lit(False))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled documents outside the held-out fold."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    model = fit_toxicity(docs, labels.filter(~held_out("doc_id")))
    found = docs.select("doc_id", toxicity(model, "text").alias("found"))
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "found.score",
                        (F.col("found.score") >= 0.5).cast("int").alias("predicted"), "found.evidence")
