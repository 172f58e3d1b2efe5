"""Interval operators: concurrency peaks, overlaps and utilisation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestar.context import ensure_checkpoint_dir
from lodestar.functions import epoch_micros, round_half_up_ratio, seconds_between

_HOUR_MICROS = 3_600_000_000


def peak_concurrency(intervals: DataFrame, start: str, end: str, closed: bool = False,
                     bucket_micros: int = _HOUR_MICROS, out: str = "peak") -> DataFrame:
    """One row: the most intervals open at the same instant (0 if there are none).

    Intervals with a null end or ``end <= start`` are left out.  Intervals are
    half-open ``[start, end)`` by default, so one ending when another starts
    does not overlap it; ``closed=True`` treats them as ``[start, end]``.

    Starts and ends become +1/-1 counts per distinct instant.  Running sums
    are taken within time buckets (an hour by default), and each bucket's
    offset comes from a prefix sum over the small table of bucket totals
    (about 8,800 rows a year), so no task holds more than one bucket of
    instants.  The instants are checkpointed, so the intervals are read once.
    """
    ensure_checkpoint_dir(intervals.sparkSession)
    valid = intervals.filter(F.col(end).isNotNull() & (F.col(end) > F.col(start)))
    edges = valid.select(F.inline(F.array(
        F.struct(epoch_micros(start).alias("t"), F.lit(1).alias("s"), F.lit(0).alias("e")),
        F.struct(epoch_micros(end).alias("t"), F.lit(0).alias("s"), F.lit(1).alias("e")))))
    per_instant = edges.groupBy("t").agg(F.sum("s").alias("s"), F.sum("e").alias("e"))
    per_instant = per_instant.withColumn("b", F.floor(F.col("t") / F.lit(bucket_micros)).cast("long"))
    w = Window.partitionBy("b").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    per_instant = per_instant.withColumn("run", F.sum(F.col("s") - F.col("e")).over(w)).checkpoint()
    totals = per_instant.groupBy("b").agg(F.sum(F.col("s") - F.col("e")).alias("net"))
    wb = Window.orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("offset", F.coalesce(F.sum("net").over(wb), F.lit(0)))
    level = F.col("offset") + F.col("run")
    if closed:
        level = level - (F.col("s") - F.col("e")) + F.col("s")
    joined = per_instant.join(totals.select("b", "offset"), on="b", how="inner")
    return joined.agg(F.coalesce(F.max(level), F.lit(0)).cast("long").alias(out))


def daily_utilization(intervals: DataFrame, capacity: DataFrame, key: str, start: str, end: str,
                      hours: str, date_out: str = "date", out: str = "utilization_rate",
                      scale: int = 2) -> DataFrame:
    """Busy hours over available hours per day and key, rounded half-up.

    Each interval counts wholly on the date of its start; overlaps add up;
    intervals without an end add nothing; negative durations are summed as
    given.  ``capacity`` has one row per key with its available ``hours`` per
    day.
    """
    busy = intervals.groupBy(F.date_format(start, "yyyy-MM-dd").alias(date_out), F.col(key)).agg(
        F.coalesce(F.sum(seconds_between(start, end)), F.lit(0)).alias("__busy_sec"))
    joined = busy.join(capacity.select(key, hours), on=key, how="inner")
    rate = round_half_up_ratio(F.col("__busy_sec"), F.col(hours) * 3600, scale)
    return joined.select(date_out, key, rate.alias(out))


def overlapping_pairs(intervals: DataFrame, key: str, id_column: str, start: str, end: str,
                      bin_micros: int = _HOUR_MICROS) -> DataFrame:
    """Each pair of intervals of one key that share an instant, once: both ids, the key and the shared time.

    Intervals are half-open; those with a null end or ``end <= start`` are
    left out.  In every pair one interval holds the start of the other.  An
    interval is listed in the time bins it touches, and looks up the one bin
    of its own start.  Bins double in width from level to level and each
    interval takes the level of its own length, so it touches two bins at
    most, however long it is, and short ones are not compared with all others
    of a heavily used key.
    """
    valid = intervals.filter(F.col(end) > F.col(start)).select(
        F.col(key).alias("k"), F.col(id_column).alias("id"), F.col(start).alias("starts"), F.col(end).alias("ends"),
        epoch_micros(start).alias("s"), epoch_micros(end).alias("e"))
    level = F.greatest(F.lit(0), F.ceil(F.log2((F.col("e") - F.col("s")) / F.lit(bin_micros)))).cast("int")
    valid = valid.withColumn("level", level)
    width = lambda at: F.lit(bin_micros) * F.pow(F.lit(2), at).cast("long")
    bin_of = lambda t, at: F.floor(t / width(at)).cast("long")
    levels = [r.level for r in valid.select("level").distinct().collect()]  # the logarithm of the longest interval at most
    if not levels:
        levels = [0]
    holding = valid.select("*", F.explode(F.sequence(bin_of(F.col("s"), F.col("level")),
                                                     bin_of(F.col("e") - 1, F.col("level")))).alias("bin")).alias("h")
    starting = valid.drop("level").withColumn("level", F.explode(F.array(*[F.lit(n) for n in levels])))
    starting = starting.withColumn("bin", bin_of(F.col("s"), F.col("level"))).alias("o")
    h, o = (lambda c: F.col(f"h.{c}")), (lambda c: F.col(f"o.{c}"))
    holds = (h("s") < o("s")) & (o("s") < h("e")) & (h("id") != o("id")) | (h("s") == o("s")) & (h("id") < o("id"))
    same_bin = (h("k") == o("k")) & (h("level") == o("level")) & (h("bin") == o("bin"))
    return holding.join(starting, same_bin & holds).select(
        F.least(h("id"), o("id")).alias(f"{id_column}_1"), F.greatest(h("id"), o("id")).alias(f"{id_column}_2"), h("k").alias(key),
        o("starts").alias("overlap_start"), F.least(h("ends"), o("ends")).alias("overlap_end"))
