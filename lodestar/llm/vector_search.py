"""Exact search for the vectors with the highest inner product, by the threshold algorithm.

A block of vectors keeps one list per dimension, sorted by value.  A query
reads all lists from their better end at once, scores each vector it meets,
and stops when no unmet vector can reach the best ones: an unmet vector is
in every dimension at most as good as the entry read last.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.context import table

#: Entries of every list that are read before the first look at the bound; doubled each time.
FIRST_DEPTH = 32


class SortedLists:
    """Vectors of whole numbers with one sorted list per dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        by_id = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[by_id], vectors[by_id]
        self.order = np.argsort(-self.vectors, axis=0, kind="stable").T.copy()  # best first, one row per dimension
        self.sorted = -np.sort(-self.vectors, axis=0).T

    def top(self, query: np.ndarray, own_id: int, k: int) -> list[tuple[int, int]]:
        """The ``k`` best ``(score, id)`` without ``own_id``; equal scores go to the smaller id."""
        rows = len(self.ids)
        up, down = np.flatnonzero(query > 0), np.flatnonzero(query < 0)
        met = self.ids == own_id
        places, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        last, depth = 0, min(FIRST_DEPTH, rows)
        while True:
            fresh = np.zeros(rows, bool)
            fresh[self.order[up, last:depth]] = True
            fresh[self.order[down, rows - depth:rows - last]] = True
            if depth == rows:
                fresh[:] = True  # a query of zeros reads no list
            new = np.flatnonzero(fresh & ~met)
            met[new] = True
            places = np.concatenate((places, new))
            scores = np.concatenate((scores, self.vectors[new] @ query))
            best = np.lexsort((places, -scores))[:k]  # places follow the ids
            places, scores = places[best], scores[best]
            bound = self.sorted[up, depth - 1] @ query[up] + self.sorted[down, rows - depth] @ query[down]
            if depth == rows or (len(best) == k and scores[-1] > bound):
                return list(zip(scores.tolist(), self.ids[places].tolist()))
            last, depth = depth, min(2 * depth, rows)


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 20, id_column: str = "vec_id",
                       vector_column: str = "vector", block_rows: int = 16_384, query_rows: int = 4_096) -> DataFrame:
    """For each row of ``queries``, the ``k`` rows of ``vectors`` with the highest inner product.

    Both tables hold an id and an array of longs without nulls; other
    columns are not read.  Returns ``query_id``, ``rank`` from 1, the found
    id and ``score``.  Equal scores go to the smaller id; a row is never
    found for a query of its own id; only vectors of the query's length are
    compared.  Queries are repeated for each block of vectors and blocks for
    each group of queries, so a task holds one of either.  Rows without an
    id take no part; repeated queries are answered once.
    """
    vectors = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector")).filter("id is not null")
    queries = (queries.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"))
                      .filter("id is not null").distinct())
    blocks = max(1, -(-vectors.count() // block_rows))
    groups = max(1, -(-queries.count() // query_rows))
    dealt = lambda n, salt: F.pmod(F.xxhash64(F.lit(salt), "id", "vector"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    keys = ["dims", "block", "part"]
    left = vectors.select("id", "vector", F.size("vector").alias("dims"), dealt(blocks, "row").alias("block"),
                          every(groups).alias("part"))
    right = queries.select("id", "vector", F.xxhash64("vector").alias("print"), F.size("vector").alias("dims"), dealt(groups, "query").alias("part"),
                           every(blocks).alias("block"))

    def matrix(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        values = rows.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False)
        return rows.column("id").to_numpy(), values.reshape(len(rows), -1)

    def search(rows: pa.Table, asked: pa.Table) -> pa.Table:
        found: list[tuple[int, int, int, int]] = []
        if len(rows) and len(asked):
            lists = SortedLists(*matrix(rows))
            ids, asked_vectors = matrix(asked)
            for own, print_, query in zip(ids.tolist(), asked.column("print").to_pylist(), asked_vectors):
                found += [(own, print_, i, s) for s, i in lists.top(query, own, k)]
        columns = zip(*found) if found else ((), (), (), ())
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["query_id", "print", id_column, "score"])

    best = Window.partitionBy("query_id", "print").orderBy(F.desc("score"), id_column)
    return (left.groupBy(*keys).cogroup(right.groupBy(*keys))
                .applyInArrow(search, f"query_id long, print long, `{id_column}` long, score long")
                .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
                .select("query_id", "rank", id_column, "score"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings, by inner product in steps of 1/64, of every twentieth embedding."""
    x = lambda v: v.cast("double")
    finite = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(x(v)) < float("inf"))
    vectors = (table(spark, tables_dir, "embeddings").filter(F.col("embedding").isNotNull() & F.forall("embedding", finite))
               .select("vec_id", F.transform("embedding", lambda v: F.floor(x(v) * 64).cast("long")).alias("vector")))
    return top_inner_products(vectors, vectors.filter(F.col("vec_id") % 20 == 0), k=20)
