"""Join-shaped operators.

Each side is aggregated to its join key before joining where the semantics
allow, so joins move per-key summaries instead of raw rows.  Which side is
broadcast, if any, is left to Spark, which goes by the measured size.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestar.functions import epoch_micros, epoch_seconds


def fact_counts(dim: DataFrame, facts: DataFrame, key: str, label: str, out: str = "count",
                fact_filter: Column | None = None) -> DataFrame:
    """Count of facts per dimension key with the dimension's ``label``, sorted by key.

    Keys without facts and facts of unknown keys are left out.  Facts are
    counted per key before the join.
    """
    f = facts if fact_filter is None else facts.filter(fact_filter)
    counts = f.groupBy(key).agg(F.count(F.lit(1)).alias(out))
    return counts.join(dim.select(key, label), on=key, how="inner").select(key, label, out).orderBy(key)


def named_parent_counts(df: DataFrame, child: str, parent: str, name: str,
                        parent_out: str = "manager_id", name_out: str = "manager_name",
                        out: str = "direct_reports") -> DataFrame:
    """Distinct other children per parent that is itself present, with the parent's name.

    ``parent`` must already hold the parent's id (null for none).  Parents
    absent from the table are dropped.
    """
    counts = (df.filter(F.col(parent) != F.col(child)).select(parent, child).distinct()
                .groupBy(parent).agg(F.count(F.lit(1)).alias(out)))
    names = df.select(F.col(child).alias(parent), F.col(name).alias(name_out)).distinct()
    return counts.join(names, on=parent, how="inner").select(
        F.col(parent).alias(parent_out), name_out, out)


def same_day_activity(events: DataFrame, user: str, ts: str, kind: str, session_value: str,
                      order_value_kind: str, order_id: str, value: str,
                      dedupe_sessions: bool = True) -> DataFrame:
    """Per user and day with both a session start and an order: order count and value.

    With ``dedupe_sessions=False`` both are multiplied by that day's number
    of sessions, as a plain join of sessions to orders would.  Each side is
    aggregated to (user, day) before the join.
    """
    e = events.filter(F.col(user).isNotNull()).withColumn("day", F.to_date(ts))
    sessions = (e.filter(F.col(kind) == session_value).groupBy(user, "day")
                  .agg(F.count(F.lit(1)).alias("__sessions")))
    orders = (e.filter(F.col(kind) == order_value_kind).groupBy(user, "day")
                .agg(F.count(order_id).alias("__orders"), F.sum(value).alias("__value")))
    j = sessions.join(orders, on=[user, "day"], how="inner")
    mult = F.lit(1) if dedupe_sessions else F.col("__sessions")
    return j.select(user, "day", (F.col("__orders") * mult).cast("long").alias("total_orders"),
                    (F.col("__value") * mult).cast("double").alias("total_order_value"))


def cohort_share(events: DataFrame, users: DataFrame, user: str, group: str, attr: str,
                 members: Sequence[str]) -> DataFrame:
    """Per group: active users with an event whose ``attr`` is in ``members``, all active users, share.

    Active users are non-null ``user`` values with an event.  A user counts
    in every distinct ``group`` value of its rows in ``users`` (null is one
    group); active users missing from ``users`` are not counted.
    """
    per_user = (events.filter(F.col(user).isNotNull()).groupBy(user)
                      .agg(F.max(F.col(attr).isin(*members).cast("int")).alias("__in")))
    groups = users.select(user, group).distinct()
    j = per_user.join(groups, on=user, how="inner")
    agg = j.groupBy(group).agg(F.sum(F.coalesce(F.col("__in"), F.lit(0))).cast("long").alias("cohort_users"),
                               F.count(F.lit(1)).alias("total_users"))
    return agg.withColumn("share", F.col("cohort_users") / F.col("total_users"))


def value_per_minute(sessions: DataFrame, group: str, session_key: str, ts: str, value: str,
                     value_filter: Column) -> DataFrame:
    """Per group: mean session minutes, mean of per-session mean values, and their ratio.

    ``sessions`` holds events labelled with ``session_key``.  A session's
    group is the smallest ``group`` among its events; its length is last
    minus first whole-second time; its value is the mean of ``value`` over
    rows passing ``value_filter``.  Sessions without a value are excluded;
    the ratio is 0 when the mean length is 0.
    """
    s = sessions.withColumn("__sec", epoch_seconds(ts))
    per_session = s.groupBy(session_key).agg(
        F.min(group).alias(group),
        ((F.max("__sec") - F.min("__sec")) / F.lit(60.0)).alias("__minutes"),
        F.avg(F.when(value_filter, F.col(value))).alias("__mean"),
    ).filter(F.col("__mean").isNotNull())
    agg = per_session.groupBy(group).agg(F.avg("__minutes").alias("avg_duration"),
                                         F.avg("__mean").alias("avg_transaction_amount"))
    return agg.withColumn(
        "ratio",
        F.when(F.col("avg_duration") == 0, F.lit(0.0))
         .otherwise(F.col("avg_transaction_amount") / F.col("avg_duration")),
    )


def label_extremes(df: DataFrame, value: str, out: str = "salary_type",
                   highest: str = "Highest Salary", lowest: str = "Lowest Salary") -> DataFrame:
    """Label rows holding the table's maximum or minimum ``value`` (maximum wins a tie).

    Extremes are one aggregate row, broadcast to every row.
    """
    ext = df.agg(F.max(value).alias("__max"), F.min(value).alias("__min"))
    j = df.crossJoin(F.broadcast(ext))
    label = F.when(F.col(value) == F.col("__max"), highest).when(F.col(value) == F.col("__min"), lowest)
    return j.withColumn(out, label).drop("__max", "__min")


def k_combinations(df: DataFrame, name: str, cost: str, k: int = 3, prefix: str = "dept_",
                   out: str = "total_cost") -> DataFrame:
    """Every set of ``k`` different names, alphabetical within the row, with summed cost.

    Output grows as C(n, k): use it on small dimension tables only.  Sides
    are joined on strict ``<`` of the names, so each set is built once.
    """
    small = df.select(F.col(name).alias("__n"), F.col(cost).alias("__c")).distinct()
    parts = [small.select(F.col("__n").alias(f"{prefix}{i + 1}"), F.col("__c").alias(f"__c{i + 1}"))
             for i in range(k)]
    combo = parts[0]
    for i in range(1, k):
        combo = combo.join(parts[i], F.col(f"{prefix}{i}") < F.col(f"{prefix}{i + 1}"))
    total = reduce(lambda a, b: a + b, [F.col(f"__c{i + 1}") for i in range(k)])
    return combo.select(*[f"{prefix}{i + 1}" for i in range(k)], total.alias(out))


def as_of_join(left: DataFrame, right: DataFrame, on: str, left_time: str, right_time: str, take: Sequence[str],
               bucket_micros: int = 7 * 86_400_000_000) -> DataFrame:
    """Each row of ``left`` with the ``take`` columns of the latest ``right`` row of its key up to its time.

    Times are timestamps without zone; a right row at the same instant counts.
    Rows of ``left`` without a key, a time or a match get nulls, and none is
    lost or repeated.  Of right rows at one instant any may be taken, but
    always a whole one.

    Keys are split into time buckets, so a key with very many rows does not
    end in one task.  Each bucket starts from the last right row of the
    buckets before it, which is found in a table of one row per bucket.
    """
    key, time = F.col(on), lambda c: epoch_micros(c)
    bucket = F.floor(F.col("t") / bucket_micros).alias("b")
    found = F.struct(*[F.col(c) for c in take])
    usable = key.isNotNull() & F.col(left_time).isNotNull()
    events = left.filter(usable).select(key.alias("k"), time(left_time).alias("t"), F.struct(*left.columns).alias("row"))
    versions = right.filter(key.isNotNull() & F.col(right_time).isNotNull()).select(
        key.alias("k"), time(right_time).alias("t"), found.alias("found"))
    events, versions = events.select("*", bucket), versions.select("*", bucket)
    last = versions.groupBy("k", "b").agg(F.max_by("found", "t").alias("found")).unionByName(
        events.select("k", "b").distinct(), True).groupBy("k", "b").agg(F.max("found").alias("found"))
    before = Window.partitionBy("k").orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    carried = last.select("k", "b", F.last("found", True).over(before).alias("found")).filter("found is not null")
    rows = events.unionByName(versions, True).unionByName(carried, True)  # what is carried has no time and comes first
    so_far = Window.partitionBy("k", "b").orderBy(F.asc_nulls_first("t"), F.col("row").isNotNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    matched = rows.withColumn("found", F.last("found", True).over(so_far)).filter("row is not null").select(
        "row.*", *[F.col(f"found.{c}").alias(c) for c in take])
    return matched.unionByName(left.filter(~usable), True)
