"""Sorts, limits and top-k with explicit tie rules.

Per-group rank filters are written as ``rank``/``dense_rank`` over a window
followed by a filter, which Spark turns into a ``WindowGroupLimit`` that
drops losers before the shuffle.  Group maxima are found with an aggregate
and a join instead of a window, so a large group never sorts in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestar.context import ensure_checkpoint_dir
from lodestar.functions import hm_to_minutes


def yes_no(condition: Column) -> Column:
    """'Yes' where ``condition`` holds, else 'No' (null counts as not holding)."""
    return F.when(condition, "Yes").otherwise("No")


def top_k(df: DataFrame, order: Sequence[Column], k: int = 10) -> DataFrame:
    """The first ``k`` rows in ``order``, cutting through ties (a top-k without a full sort)."""
    return df.orderBy(*order).limit(k)


def rank_within(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                dense: bool = False, out: str = "rank") -> DataFrame:
    """Rows whose (dense) rank within ``group`` is at most ``k``; ties share a rank."""
    w = Window.partitionBy(*group).orderBy(*order)
    fn = F.dense_rank() if dense else F.rank()
    return df.withColumn(out, fn.over(w)).filter(F.col(out) <= k)


def top_distinct_per_group(df: DataFrame, group: str, value: str, k: int = 3,
                           out: str = "rank") -> DataFrame:
    """Top ``k`` distinct values per group, null ranking last, with their rank."""
    distinct = df.select(group, value).distinct()
    return rank_within(distinct, [group], [F.col(value).desc_nulls_last()], k, out=out)


def nth_ranked_group(df: DataFrame, group: str, measure: str, n: int, out: str = "total_revenue",
                     rank_out: str = "rank") -> DataFrame:
    """Groups at rank ``n`` by summed ``measure`` (descending; ties skip ranks).

    The ranking runs over the per-group totals, a table with one row per
    group, so the global window is small.
    """
    totals = df.groupBy(group).agg(F.sum(measure).alias(out))
    w = Window.orderBy(F.col(out).desc_nulls_last())
    return totals.withColumn(rank_out, F.rank().over(w)).filter(F.col(rank_out) == n)


def top_winner(df: DataFrame, group: Sequence[str], attr: str, weight: Column | None = None,
               out_score: str = "score") -> DataFrame:
    """Per group, the ``attr`` value with the largest score; a tie goes to the smallest ``attr``.

    The score is the row count of each (group, ``attr``) or, with ``weight``,
    its sum; rows with a null ``attr`` take no part, and a null score ranks
    last.  Scores are aggregated map-side first; the winner is a
    ``row_number() == 1`` filter, which Spark runs as a ``WindowGroupLimit``
    on both sides of the shuffle, so each task sends at most one candidate
    per group and a group holding most of the rows never sorts in one task.
    """
    score = F.count(F.lit(1)) if weight is None else F.sum(weight)
    scores = df.filter(F.col(attr).isNotNull()).groupBy(*group, attr).agg(score.alias(out_score))
    w = Window.partitionBy(*group).orderBy(F.col(out_score).desc_nulls_last(), F.col(attr).asc())
    return scores.withColumn("__pick", F.row_number().over(w)).filter(F.col("__pick") == 1).drop("__pick")


def group_max_rows(df: DataFrame, group: str, value: str) -> DataFrame:
    """Every row equal to its group's maximum non-null value; a null key is a group.

    All-null groups give no row.  The maxima table has one row per group and
    is joined back with null-safe key equality.
    """
    maxima = df.groupBy(group).agg(F.max(value).alias("__max")).filter(F.col("__max").isNotNull())
    maxima = maxima.withColumnRenamed(group, "__grp")
    joined = df.join(maxima, df[group].eqNullSafe(maxima["__grp"]) & (df[value] == maxima["__max"]), "inner")
    return joined.drop("__grp", "__max")


def global_max_rows(df: DataFrame, value: str) -> DataFrame:
    """Every row tied for the largest non-null ``value``."""
    top = df.agg(F.max(value).alias("__max"))
    return df.crossJoin(F.broadcast(top)).filter(F.col(value) == F.col("__max")).drop("__max")


def flag_group_best(df: DataFrame, group: Sequence[str], price: str, duration_text: str,
                    cheapest: str = "cheapest", fastest: str = "fastest") -> DataFrame:
    """Yes/No flags for the cheapest and fastest rows of each group; all ties get Yes.

    ``duration_text`` is ``H:MM``; null or malformed prices and durations
    never win.  Group minima come from one aggregate joined back on the
    group key (null-safe), so a large group is not sorted.
    """
    d = df.withColumn("__dur", hm_to_minutes(duration_text))
    mins = d.groupBy(*group).agg(F.min(price).alias("__min_price"), F.min("__dur").alias("__min_dur"))
    mins = mins.select(*[F.col(g).alias(f"__g_{g}") for g in group], "__min_price", "__min_dur")
    cond = None
    for g in group:
        c = d[g].eqNullSafe(mins[f"__g_{g}"])
        cond = c if cond is None else cond & c
    j = d.join(mins, cond, "inner")
    return (j.withColumn(cheapest, yes_no(F.col(price).isNotNull() & (F.col(price) == F.col("__min_price"))))
             .withColumn(fastest, yes_no(F.col("__dur").isNotNull() & (F.col("__dur") == F.col("__min_dur"))))
             .drop("__dur", "__min_price", "__min_dur", *[f"__g_{g}" for g in group]))


def share_below(df: DataFrame, value: str, group: str | None = None, out: str = "share_below") -> DataFrame:
    """Add the share of rows with a strictly smaller ``value``, among all rows or those of the same ``group``.

    Rows without a value are not counted and get null; a null group is a
    group like any other.  Equal values are counted together and then split
    by range, so no task sorts or holds a whole group: ranks within a range
    are moved up by what lies in the ranges before it.
    """
    ensure_checkpoint_dir(df.sparkSession)
    by = [F.col(group) if group else F.lit(0)]
    counted = df.filter(F.col(value).isNotNull()).groupBy(by[0].alias("__g"), F.col(value).alias("__v")).agg(F.count("*").alias("n"))
    ranges = counted.repartitionByRange("__g", "__v").withColumn("range", F.spark_partition_id()).checkpoint()
    sizes = ranges.groupBy("__g", "range").agg(F.sum("n").alias("size"))
    earlier = F.sum("size").over(Window.partitionBy("__g").orderBy("range")) - F.col("size")
    sizes = sizes.select(F.col("__g").alias("g"), F.col("range").alias("r"), earlier.alias("earlier"),
                         F.sum("size").over(Window.partitionBy("__g")).alias("all"))
    within = F.sum("n").over(Window.partitionBy("__g", "range").orderBy("__v")) - F.col("n")
    ranked = ranges.withColumn("within", within).join(sizes, F.col("__g").eqNullSafe(F.col("g")) & (F.col("range") == F.col("r")))
    ranked = ranked.select("__g", "__v", ((F.col("earlier") + F.col("within")) / F.col("all")).alias(out))
    return df.join(ranked, by[0].eqNullSafe(F.col("__g")) & (F.col(value) == F.col("__v")), "left").drop("__g", "__v")
