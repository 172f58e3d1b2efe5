"""Active users over any run of days, from small stored summaries of each day.

A summary is a HyperLogLog sketch of the users of one day.  Sketches of
several days can be merged without counting anybody twice, so the event log
is read once, when its events arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.context import ensure_checkpoint_dir, fresh_dir, table
from lodestar.plans.landing import _read_or_none

#: Binary logarithm of a sketch's registers: 16,384 of them keep the usual error below one per cent.
SKETCH_BITS = 14


def update_daily_sketches(events: DataFrame, path: str, user: str = "user_id", time: str = "event_time") -> DataFrame:
    """Take ``events`` into the daily summaries at ``path`` and return all of them as ``(day, users)``.

    Only the days that have events are written again, each in a folder of its
    own.  An event that was taken in before changes nothing, so runs can be
    repeated and late or re-delivered events are welcome.  Events without a
    user make a day known; those without a time are skipped.
    """
    spark = events.sparkSession
    ensure_checkpoint_dir(spark)
    fresh = events.filter(F.col(time).isNotNull()).groupBy(F.to_date(time).alias("day")).agg(
        F.hll_sketch_agg(user, F.lit(SKETCH_BITS)).alias("users"))
    stored = _read_or_none(spark, path, "users binary, day date")
    if stored is not None:
        fresh = fresh.checkpoint()
        touched = stored.join(F.broadcast(fresh.select("day")), "day")  # one row per day
        fresh = touched.unionByName(fresh).groupBy("day").agg(F.hll_union_agg("users").alias("users")).checkpoint()
    fresh.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)
    return spark.read.schema("users binary, day date").parquet(path).select("day", "users")


def active_users(sketches: DataFrame, days: int) -> DataFrame:
    """For each day from the first to the last one known, about how many users were active in the ``days`` days up to it."""
    known = sketches.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    calendar = known.filter("first is not null").select(F.explode(F.sequence("first", "last")).alias("day"))
    reached = sketches.select("users", F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(days - 1)), lambda n: F.date_add("day", n.cast("int")))).alias("day"))
    merged = reached.groupBy("day").agg(F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users"))
    return calendar.join(merged, "day", "left").select("day", F.coalesce("approx_users", F.lit(0)).cast("long").alias("approx_users"))


def active_users_28_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About how many users were active in the 28 days up to each day, from stored daily summaries."""
    sketches = update_daily_sketches(table(spark, tables_dir, "web_events"), fresh_dir(spark, "daily_users"))
    return active_users(sketches, 28)
