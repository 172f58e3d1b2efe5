"""Reporting-tree operators over an adjacency list (employee -> manager).

Chains are followed by pointer doubling: every round joins each id's pointer
to the pointer it leads to, so pointers skip 1, 2, 4, ... links, and a chain
of a million links takes about twenty rounds.  Cycles are found the same way
first and cut open, which leaves a forest; what a cycle adds to the chains
that run into it is put back at the end.  Each round is checkpointed, so
plans stay short and a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.context import ensure_checkpoint_dir


def _nodes(edges: DataFrame, node: str, parent: str) -> DataFrame:
    """One row per id: ``up``, its smallest parent (null for none), and ``listed``, false for ids only named as a parent."""
    ensure_checkpoint_dir(edges.sparkSession)
    links = edges.groupBy(F.col(node).alias("id")).agg(F.min(parent).alias("up")).withColumn("listed", F.lit(True))
    named = links.filter("up IS NOT NULL").selectExpr("up AS id", "CAST(NULL AS BIGINT) AS up", "false AS listed")
    return (links.unionByName(named).groupBy("id").agg(F.max("up").alias("up"), F.max("listed").alias("listed"))
                 .checkpoint())


def _cycles(nodes: DataFrame) -> DataFrame:
    """The ids that lie on a cycle, with the smallest id on it as ``cycle``.

    Ids whose chain ends drop out once their pointer passes the end.  When a
    round loses no id, merges no pointers and finds no smaller id, every
    pointer rests on a cycle and has been round it.
    """
    state = nodes.filter("up IS NOT NULL").selectExpr("id", "up AS jump", "id AS low")
    before = None
    while True:
        ahead = state.selectExpr("id AS jump", "jump AS next_jump", "low AS next_low")
        state = state.join(ahead, "jump").selectExpr(
            "id", "next_jump AS jump", "least(low, next_low) AS low", "next_low < low AS lower").checkpoint()
        left, targets, lowered = state.agg(F.count("*"), F.count_distinct("jump"), F.count_if("lower")).first()
        if left == 0 or (before == (left, targets) and lowered == 0):
            break
        before = (left, targets)
    on_cycle = state.selectExpr("jump AS id").distinct()
    return state.join(on_cycle, "id", "left_semi").selectExpr("id", "low AS cycle").checkpoint()


def _climb(forest: DataFrame) -> DataFrame:
    """Per id of a forest: links up to its root (``depth``), the root (``top``) and the ids below it (``below``)."""
    children = forest.filter("up IS NOT NULL").groupBy(F.col("up").alias("id")).agg(F.count("*").alias("children"))
    state = forest.join(children, "id", "left").selectExpr(
        "id", "up AS jump", "CAST(up IS NOT NULL AS BIGINT) AS depth", "coalesce(up, id) AS top",
        "coalesce(children, 0) AS below").checkpoint()
    while not state.filter("jump IS NOT NULL").isEmpty():
        ahead = state.selectExpr("id AS jump", "jump AS next_jump", "depth AS more_depth", "top AS next_top")
        lower = (state.filter("jump IS NOT NULL").groupBy(F.col("jump").alias("id"))
                      .agg(F.sum("below").alias("more_below")))
        state = state.join(ahead, "jump", "left").join(lower, "id", "left").selectExpr(
            "id", "next_jump AS jump", "depth + coalesce(more_depth, 0) AS depth", "coalesce(next_top, top) AS top",
            "below + coalesce(more_below, 0) AS below").checkpoint()
    return state


def _resolve(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The ids on cycles, and :func:`_climb` over the forest left when those ids lose their parent."""
    cycles = _cycles(nodes)
    forest = nodes.join(cycles, "id", "left").selectExpr("id", "CASE WHEN cycle IS NULL THEN up END AS up")
    return cycles, _climb(forest)


def reporting_chains(edges: DataFrame, node: str = "employee_id", parent: str = "manager_id",
                     depth: str = "depth", top: str = "top_manager_id") -> DataFrame:
    """For every node: links followed upward (``depth``) and the last id reached (``top``).

    A chain ends at a node with no parent or at a parent id that is not a
    node itself (that id is then the top).  A chain that would revisit an id
    stops before the repeat, so one that enters a cycle goes round it once.
    """
    nodes = _nodes(edges, node, parent)
    cycles, climbed = _resolve(nodes)
    lengths = cycles.groupBy("cycle").agg(F.count("*").alias("length"))
    rounds = cycles.join(nodes, "id").join(lengths, "cycle").selectExpr("up AS top", "id AS last", "length - 1 AS more")
    chains = climbed.join(nodes.filter("listed").select("id"), climbed["id"].eqNullSafe(nodes["id"]), "left_semi")
    return chains.join(rounds, "top", "left").select(
        F.col("id").alias(node), F.expr("CAST(depth + coalesce(more, 0) AS INT)").alias(depth),
        F.expr("CAST(coalesce(last, top) AS BIGINT)").alias(top))


def subtree_counts(edges: DataFrame, node: str = "employee_id", parent: str = "manager_id",
                   direct: str = "direct_reports", total: str = "total_reports",
                   out_key: str = "manager_id") -> DataFrame:
    """For every id named as a parent: direct children and all descendants, itself excluded.

    A descendant is a node whose upward chain passes through the id.  Chains
    that enter a cycle pass through all of it, so every id on a cycle has the
    others on it, and all that hang below them, as descendants.
    """
    nodes = _nodes(edges, node, parent)
    cycles, climbed = _resolve(nodes)
    direct_counts = (nodes.filter("up IS NOT NULL").groupBy(F.col("up").alias("id"))
                          .agg(F.count_if(F.col("id") != F.col("up")).alias("direct")))
    whole = climbed.join(cycles, "id").groupBy("cycle").agg(F.sum(F.col("below") + 1).alias("whole"))
    around = cycles.join(whole, "cycle").select("id", "whole")
    return direct_counts.join(climbed, "id").join(around, "id", "left").select(
        F.col("id").alias(out_key), F.col("direct").alias(direct),
        F.expr("coalesce(whole - 1, below)").alias(total))
