"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.llm.storage import stored


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("child", "parent").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """Return ``(node, root)`` for every node that has a link; the root is the smallest node reachable.

    Alternates two contractions until nothing changes, which takes a number
    of steps logarithmic in the length of the longest chain: every larger
    neighbour of a node is attached to the smallest one, then every node's
    parents are attached to its smallest parent.  Only links are shuffled;
    no component is gathered in one place.  Links of a node to itself and
    links with a null end are ignored; no links give no rows.
    """
    a, b = F.col(left), F.col(right)
    edges = stored(links.filter(a != b).select(F.greatest(a, b).alias("child"), F.least(a, b).alias("parent")).distinct(),
                   "links")
    before = _signature(edges)
    while before[0]:
        both = edges.select(F.col("child").alias("node"), F.col("parent").alias("other")).unionAll(
            edges.select(F.col("parent").alias("node"), F.col("child").alias("other")))
        lowest = both.groupBy("node").agg(F.min("other").alias("low")).select("node", F.least("node", "low").alias("low"))
        attached = (both.filter(F.col("other") > F.col("node")).join(lowest, "node")
                        .select(F.col("other").alias("child"), F.col("low").alias("parent")).distinct())
        attached = stored(attached, "attached")
        least = attached.groupBy("child").agg(F.min("parent").alias("low"))
        moved = (attached.join(least, "child").filter(F.col("parent") != F.col("low"))
                         .select(F.col("parent").alias("child"), F.col("low").alias("parent")))
        edges = stored(least.withColumnRenamed("low", "parent").unionAll(moved).distinct(), "links")
        now = _signature(edges)
        if now == before:
            break
        before = now
    roots = edges.select(F.col("parent").alias("node"), F.col("parent").alias("root")).distinct()
    return edges.select(F.col("child").alias("node"), F.col("parent").alias("root")).unionAll(roots)
