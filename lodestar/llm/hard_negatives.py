"""Hard negatives for contrastive training: rows of another label that score nearly as high as a positive.

Vectors are searched by inner product through cover trees.  One more
component makes all vectors of a tree equally long, so that they lie on a
sphere and a small angle means a high product.  Each node covers its rows
within an angle that halves from level to level, which bounds their products
with any other vector from both sides.  A search opens the most promising
node first, skips nodes whose products all fall outside its windows, and
scores the rows at the leaves exactly.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.context import table

#: Groups of fewer rows hang directly on the node above.
LEAF_ROWS = 16
_ANY = (-(1 << 62), 1 << 62)


class _Node:
    def __init__(self, rows: np.ndarray, centres: np.ndarray, angles: np.ndarray, children: list[_Node]):
        self.rows, self.centres, self.angles, self.children = rows, centres, angles, children


class CoverTree:
    """Vectors of whole numbers, covered by groups of ever smaller angles."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        real = vectors.astype(np.float64)
        squares = (real * real).sum(axis=1)
        self.length = float(np.sqrt(squares.max())) or 1.0
        if squares.max() < 1 << 52:
            self.vectors = real  # products of such vectors are exact, and faster
        last = np.sqrt(np.maximum(self.length ** 2 - squares, 0))
        self.points = np.column_stack((real, last)) / self.length
        self.root = self._node(np.arange(len(ids)), np.pi / 2)

    def _covers(self, rows: np.ndarray, angle: float) -> list[np.ndarray]:
        """Groups of rows within ``angle`` of their first row; these are farther apart than that."""
        groups, least = [], np.cos(angle)
        while len(rows):
            some = rows[:256]
            near = self.points[some] @ self.points[some].T >= least
            free, centres = np.ones(len(some), bool), []
            for i in range(len(some)):
                if free[i]:
                    centres.append(i)
                    free &= ~near[i]
            centres = some[centres]
            likeness = self.points[rows] @ self.points[centres].T
            likeness[np.searchsorted(rows, centres), np.arange(len(centres))] = 2  # whatever the rounding
            nearest = likeness.argmax(axis=1)
            covered = likeness[np.arange(len(rows)), nearest] >= least
            for n, centre in enumerate(centres):
                members = rows[covered & (nearest == n)] if covered.sum() > len(centres) else centres[n:n + 1]
                groups.append(np.concatenate(([centre], members[members != centre])))
            rows = rows[~covered]
        return groups

    def _node(self, rows: np.ndarray, angle: float) -> _Node:
        groups = self._covers(rows, angle)
        while len(groups) == 1 and angle > 1e-6:
            angle /= 2
            groups = self._covers(rows, angle)
        if angle <= 1e-6:  # equal vectors
            return _Node(rows, np.empty((0, self.points.shape[1])), np.empty(0), [])
        large = [g for g in groups if len(g) >= LEAF_ROWS]
        small = [g for g in groups if len(g) < LEAF_ROWS]
        angles = [np.arccos(np.clip((self.points[g] @ self.points[g[0]]).min(), -1, 1)) for g in large]
        return _Node(np.concatenate([np.empty(0, np.int64), *small]), self.points[[g[0] for g in large]], np.array(angles),
                     [self._node(np.sort(g), angle / 2) for g in large])

    def best(self, query: np.ndarray, usable: np.ndarray, windows: Sequence[tuple[int, int]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window of scores, the ``k`` best usable rows within it as ``(scores, rows)``; ties go to smaller ids."""
        low, high = np.array(windows, np.float64).T
        floor = low.copy()  # what a row must reach to count
        found = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in windows]
        query = query.astype(self.vectors.dtype) if float(query @ query) < 1 << 52 else query
        vectors = self.vectors if query.dtype == self.vectors.dtype else self.vectors.astype(np.int64)
        point = np.append(query, 0).astype(np.float64)
        size = float(np.sqrt(point @ point))
        scale, slack = size * self.length, 1e-6 * size * self.length + 1e-6
        heap, order = [(-np.inf, 0, self.root)], 0
        while heap:
            upper, _, node = heapq.heappop(heap)
            if (-upper < floor).all():
                break
            rows = node.rows[usable[node.rows]]
            if len(rows):
                scores = (vectors[rows] @ query).astype(np.int64)
                for w in range(len(windows)):
                    fit = (scores >= floor[w]) & (scores <= high[w])
                    if fit.any():
                        all_scores = np.concatenate((found[w][0], scores[fit]))
                        all_rows = np.concatenate((found[w][1], rows[fit]))
                        top = np.lexsort((self.ids[all_rows], -all_scores))[:k]
                        found[w] = all_scores[top], all_rows[top]
                        if len(top) == k:
                            floor[w] = max(low[w], found[w][0][-1])
            if node.children:
                between = np.arccos(np.clip(node.centres @ point / (size or 1.0), -1, 1))
                tops = scale * np.cos(np.maximum(between - node.angles, 0)) + slack
                bottoms = scale * np.cos(np.minimum(between + node.angles, np.pi)) - slack
                inside = ((tops[:, None] >= floor) & (bottoms[:, None] <= high)).any(axis=1)
                for n in np.flatnonzero(inside):
                    order += 1
                    heapq.heappush(heap, (-tops[n], order, node.children[n]))
        return found


def _search(vectors: DataFrame, anchors: DataFrame, same_label: bool, k: int, block_rows: int, anchor_rows: int) -> DataFrame:
    """The ``k`` best rows for every anchor and window, of its own or of other labels.

    Anchors are repeated for each block of vectors and blocks for each group
    of anchors, so a task holds one of either; the best of all blocks count.
    """
    blocks = max(1, -(-vectors.count() // block_rows))
    groups = max(1, -(-anchors.count() // anchor_rows))
    dealt = lambda n, salt: F.pmod(F.xxhash64(F.lit(salt), "id", "vector"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dims = F.size("vector").alias("dims")
    left = vectors.select("id", "label", "vector", dims, dealt(blocks, "row").alias("block"), every(groups).alias("part"))
    right = anchors.select("id", "print", "label", "vector", "windows", dims, dealt(groups, "anchor").alias("part"),
                           every(blocks).alias("block"))

    def matrix(rows: pa.Table) -> np.ndarray:
        return rows["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)

    def search(rows: pa.Table, asked: pa.Table) -> pa.Table:
        out: list[list[np.ndarray]] = [[np.empty(0, np.int64)] for _ in range(5)]
        if len(rows) and len(asked):
            tree = CoverTree(rows["id"].to_numpy(), rows["label"].to_numpy(), matrix(rows))
            for own, mark, label, windows, query in zip(asked["id"].to_pylist(), asked["print"].to_pylist(), asked["label"].to_pylist(),
                                                        asked["windows"].to_pylist(), matrix(asked)):
                usable = ((tree.labels == label) == same_label) & (tree.ids != own)
                limits = [(w["low"], w["high"]) for w in windows]
                for n, (scores, places) in enumerate(tree.best(query, usable, limits, k)):
                    for column, values in zip(out, (own, mark, n, tree.ids[places], scores)):
                        column.append(np.broadcast_to(values, len(places)))
        return pa.table([np.concatenate(c).astype(np.int64) for c in out], names=["anchor_id", "print", "window", "id", "score"])

    keys = ["dims", "block", "part"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(
        search, "anchor_id long, print long, window long, id long, score long")
    best = Window.partitionBy("anchor_id", "print", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, low_percent: int = 30,
                   high_percent: int = 90, id_column: str = "vec_id", vector_column: str = "vector", label_column: str = "label",
                   block_rows: int = 8_192, anchor_rows: int = 4_096) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels that score well below the positive.

    Both tables hold a whole-number id, an array of longs and a whole-number
    label.  Scores are inner products with the anchor; equal scores go to the
    smaller id.  Positives are the ``positives`` best other rows of the
    anchor's label.  Negatives are the ``negatives`` best rows of other
    labels that score ``low_percent`` to ``high_percent`` of the positive; a
    positive of a negative score has none.  Returns ``anchor_id``,
    ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``.

    Rows with a null id, label or vector, or a null in the vector, take no
    part.  Only vectors of one length are compared.  Repeated anchors are
    answered once; rows with the anchor's id are never found for it; empty
    tables give no rows; other columns are not read.
    """
    named = [F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("long").alias("label"),
             F.col(vector_column).cast("array<bigint>").alias("vector")]
    whole = F.col("id").isNotNull() & F.col("label").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    vectors, anchors = (df.select(*named).filter(whole & (F.size("vector") > 0)) for df in (vectors, anchors))
    anchors = anchors.distinct().withColumn("print", F.xxhash64("vector", "label"))
    window = lambda low, high: F.struct(F.lit(low).cast("long").alias("low"), F.lit(high).cast("long").alias("high"))
    first = _search(vectors, anchors.withColumn("windows", F.array(window(*_ANY))), True, positives, block_rows, anchor_rows)
    share = lambda percent, rounded: rounded(F.col("score").cast("decimal(20,0)") * percent / 100)
    chosen = first.groupBy("anchor_id", "print").agg(F.sort_array(F.collect_list(F.struct(
        "rank", "id", "score", share(low_percent, F.ceil).cast("long").alias("low"),
        share(high_percent, F.floor).cast("long").alias("high")))).alias("windows"))
    asked = anchors.join(chosen.withColumnRenamed("anchor_id", "id"), ["id", "print"])
    found = _search(vectors, asked, False, negatives, block_rows, anchor_rows)
    positive = F.get(F.col("windows"), F.col("window").cast("int"))
    return found.join(chosen, ["anchor_id", "print"]).select(
        "anchor_id", positive["id"].alias("positive_id"), "rank", F.col("id").alias("negative_id"),
        positive["score"].alias("positive_score"), F.col("score").alias("negative_score"))


def embedding_hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives of every hundredth embedding, in steps of 1/256; every seventh row counts under the next label."""
    x = lambda v: v.cast("double")
    finite = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(x(v)) < float("inf"))
    relabelled = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = (table(spark, tables_dir, "embeddings").filter(F.col("embedding").isNotNull() & F.forall("embedding", finite))
               .select("vec_id", relabelled.alias("label"),
                       F.transform("embedding", lambda v: F.floor(x(v) * 256).cast("long")).alias("vector")))
    return hard_negatives(vectors, vectors.filter(F.col("vec_id") % 100 == 0))
