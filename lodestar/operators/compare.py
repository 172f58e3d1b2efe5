"""Comparing whole tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reconcile(source: DataFrame, delivered: DataFrame) -> DataFrame:
    """Each distinct row that two tables of the same columns hold a different number of times.

    Adds ``source_copies``, ``delivered_copies`` and ``difference`` (the
    latter minus the former).  Rows are equal if all columns are, null equal
    to null.  Both tables are counted in one pass: rows carry a count for
    either side, and copies are added up before and after one shuffle, so
    even a row repeated very often is no burden.  Equal tables give no rows.
    """
    marked = lambda df, left, right: df.select("*", F.lit(left).alias("source_copies"), F.lit(right).alias("delivered_copies"))
    both = marked(source, 1, 0).unionByName(marked(delivered, 0, 1))
    counts = both.groupBy(*source.columns).agg(F.sum("source_copies").alias("source_copies"),
                                               F.sum("delivered_copies").alias("delivered_copies"))
    difference = F.col("delivered_copies") - F.col("source_copies")
    return counts.withColumn("difference", difference).filter("difference <> 0")
