"""Window operators over ordered events: moving averages, sessions, pairs.

Event logs are skewed: one automated user can own a large share of the rows.
Operators that follow a per-entity order therefore split each entity's
events into time buckets, do the row-level work per (entity, bucket), and
stitch the buckets together through a small per-bucket table, so no task
ever has to sort all of one entity's events.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestar.context import ensure_checkpoint_dir
from lodestar.functions import epoch_seconds, iso_date


def moving_average(daily: DataFrame, keys: Sequence[str], date: str, values: dict[str, str],
                   n: int = 7, calendar: bool = False, date_out: str = "date_ts") -> DataFrame:
    """Means of ``values`` over each row and the ``n - 1`` before it, per ``keys``.

    ``date`` is ``yyyy-MM-dd`` text; rows where it is not a valid date are
    dropped and the parsed date is added as ``date_out``.  By default the frame
    counts rows (missing days stretch it); ``calendar=True`` covers the ``n``
    calendar days ending on the row's date instead.  ``values`` maps output
    name to input column.  The input is one row per key and day, so each
    window partition holds at most one row per day.
    """
    dated = daily.withColumn(date_out, iso_date(date)).filter(F.col(date_out).isNotNull())
    if calendar:
        w = (Window.partitionBy(*keys).orderBy(F.unix_date(F.col(date_out)))
                   .rangeBetween(-(n - 1), 0))
    else:
        w = Window.partitionBy(*keys).orderBy(date_out).rowsBetween(-(n - 1), 0)
    for out, src in values.items():
        dated = dated.withColumn(out, F.avg(src).over(w))
    return dated


def _materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Used where one sorted, bucketed event table feeds both a per-bucket
    summary and the join back to the events: without it Spark would scan,
    shuffle and sort the events twice.  It also cuts the lineage, so a lost
    executor recomputes from the checkpoint rather than from the source.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _bucket(sec: Column, bucket_seconds: int) -> Column:
    return F.floor(sec / F.lit(bucket_seconds)).cast("long")


def sessionize(events: DataFrame, user: str, ts: str, gap_seconds: int = 1800,
               bucket_seconds: int = 3600, out: str = "session_id",
               number_out: str | None = None) -> DataFrame:
    """Label each event ``<user>--S<n>``; a gap strictly over ``gap_seconds`` starts a session.

    Gaps are measured between times truncated to whole seconds; events at the
    same second share a session; ``n`` counts a user's sessions from 0.
    Rows with a null ``user`` are dropped.

    Work is split by (user, time bucket): each bucket numbers its own gaps
    with one sorted window, a small per-bucket table carries the last time of
    the previous bucket and the count of sessions begun before it, and a join
    on (user, bucket) gives every event its global number.
    """
    e = (events.filter(F.col(user).isNotNull())
               .withColumn("__sec", epoch_seconds(ts)))
    e = e.withColumn("__bkt", _bucket(F.col("__sec"), bucket_seconds))
    w = Window.partitionBy(user, "__bkt").orderBy("__sec")
    prev = F.lag("__sec").over(w)
    e = e.withColumn("__inner_new", F.when(F.col("__sec") - prev > gap_seconds, 1).otherwise(0))
    e = e.withColumn("__inner_run", F.sum("__inner_new").over(w))
    e = _materialize(e)

    buckets = e.groupBy(user, "__bkt").agg(
        F.min("__sec").alias("__first"),
        F.max("__sec").alias("__last"),
        F.sum("__inner_new").alias("__inner_total"),
    )
    wb = Window.partitionBy(user).orderBy("__bkt")
    prev_last = F.lag("__last").over(wb)
    buckets = buckets.withColumn(
        "__first_new", F.when(prev_last.isNull() | (F.col("__first") - prev_last > gap_seconds), 1).otherwise(0)
    )
    buckets = buckets.withColumn(
        "__offset",
        F.coalesce(F.sum(F.col("__first_new") + F.col("__inner_total"))
                    .over(wb.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select(user, "__bkt", "__offset", "__first_new")

    numbered = e.join(buckets, on=[user, "__bkt"], how="inner")
    n = (F.col("__offset") + F.col("__first_new") + F.col("__inner_run") - 1).cast("long")
    numbered = numbered.withColumn(number_out or "__n", n)
    numbered = numbered.withColumn(out, F.concat(F.col(user).cast("string"), F.lit("--S"),
                                                 F.col(number_out or "__n").cast("string")))
    drop = ["__sec", "__bkt", "__inner_new", "__inner_run", "__offset", "__first_new"]
    if number_out is None:
        drop.append("__n")
    return numbered.drop(*drop)


def _first_point_after(points: DataFrame, keys: Sequence[str], lead: int, reach: int) -> DataFrame:
    """For each point ``__sec`` of a group, ``__next``: the smallest point over ``__sec + lead``.

    Consecutive points of a group must lie at most ``reach`` apart, so the
    answer, if any, is in ``(__sec + lead, __sec + lead + reach]``.  Points
    and queries are bucketed by ``reach``: a window over each (group,
    bucket), which holds at most ``2 * reach`` rows, answers within the
    query's bucket, and the smallest point of the following bucket answers
    the rest.
    """
    pts = points.select(*keys, F.col("__sec").alias("__v"), F.lit(1).alias("__is_pt"),
                        F.lit(None).cast("long").alias("__origin"))
    queries = points.select(*keys, (F.col("__sec") + F.lit(lead + 1)).alias("__v"), F.lit(0).alias("__is_pt"),
                            F.col("__sec").alias("__origin"))
    both = pts.unionByName(queries).withColumn("__bk", _bucket(F.col("__v"), reach))
    ahead = (Window.partitionBy(*keys, "__bk").orderBy("__v", "__is_pt")
                   .rowsBetween(Window.currentRow, Window.unboundedFollowing))
    found = (both.withColumn("__in", F.min(F.when(F.col("__is_pt") == 1, F.col("__v"))).over(ahead))
                 .filter(F.col("__is_pt") == 0))
    following = pts.groupBy(*keys, (_bucket(F.col("__v"), reach) - 1).alias("__bk")).agg(
        F.min("__v").alias("__following"))
    j = found.join(following, on=[*keys, "__bk"], how="left")
    return j.select(*keys, F.col("__origin").alias("__sec"),
                    F.coalesce(F.col("__in"), F.col("__following")).alias("__next"))


def _chain_from_first(nexts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Each group's chain ``first, next(first), next(next(first)), ...`` with positions ``__idx``.

    Pointer doubling: after a round with jump length ``2^j`` the chain holds
    its first ``2^(j+1)`` members, and the jump table is composed with itself.
    Groups whose chain stopped growing leave the jump table, so later rounds
    only touch long chains.  The number of rounds is the logarithm of the
    longest chain; every round is a join on unique (group, point) keys.
    Each round's new members and jump table are checkpointed, so the chain
    is a union of checkpointed parts and the lineage stays short.
    """
    ensure_checkpoint_dir(nexts.sparkSession)
    jump = _materialize(nexts.filter(F.col("__next").isNotNull())
                             .select(*keys, F.col("__sec").alias("__b"), F.col("__next").alias("__to")))
    chain = nexts.groupBy(*keys).agg(F.min("__sec").alias("__b")).withColumn("__idx", F.lit(0).cast("long"))
    step = 1
    while True:
        added = _materialize(chain.join(jump, on=[*keys, "__b"], how="inner")
                                  .select(*keys, F.col("__to").alias("__b"),
                                          (F.col("__idx") + F.lit(step)).alias("__idx")))
        if added.isEmpty():
            return chain
        chain = chain.unionByName(added)
        live = jump.join(added.select(*keys).distinct(), on=list(keys), how="left_semi")
        second = live.select(*keys, F.col("__b").alias("__to"), F.col("__to").alias("__to2"))
        jump = _materialize(live.join(second, on=[*keys, "__to"], how="inner")
                                .select(*keys, "__b", F.col("__to2").alias("__to")))
        step *= 2


def _last_member_at_or_before(points: DataFrame, chain: DataFrame, keys: Sequence[str],
                              reach: int) -> DataFrame:
    """For each point, ``__idx`` of the last chain member at or before it (within ``reach``).

    Windows run per (group, bucket of ``reach``); a point with no member
    earlier in its bucket takes the last member of the bucket before.
    """
    pts = points.select(*keys, F.col("__sec").alias("__v"), F.lit(1).alias("__is_pt"),
                        F.lit(None).cast("long").alias("__idx"))
    members = chain.select(*keys, F.col("__b").alias("__v"), F.lit(0).alias("__is_pt"), "__idx")
    both = pts.unionByName(members).withColumn("__bk", _bucket(F.col("__v"), reach))
    behind = (Window.partitionBy(*keys, "__bk").orderBy("__v", "__is_pt")
                    .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = (both.withColumn("__in", F.last("__idx", ignorenulls=True).over(behind))
                 .filter(F.col("__is_pt") == 1))
    carried = members.groupBy(*keys, (_bucket(F.col("__v"), reach) + 1).alias("__bk")).agg(
        F.max("__idx").alias("__carry"))
    j = found.join(carried, on=[*keys, "__bk"], how="left")
    return j.select(*keys, F.col("__v").alias("__sec"), F.coalesce(F.col("__in"), F.col("__carry")).alias("__idx"))


def sessionize_capped(events: DataFrame, user: str, ts: str, gap_seconds: int = 1800,
                      cap_seconds: int = 7200, bucket_seconds: int = 3600,
                      out: str = "session_id") -> DataFrame:
    """Sessions split by inactivity and also capped in length.

    Inside each inactivity session, a new session starts at the first event
    whose whole-second time is strictly more than ``cap_seconds`` after the
    current session's first event; the cap then restarts from that event.
    Sessions are numbered per user from 0, as in ``sessionize``.

    Each start depends on the one before, so the starts form a chain.
    Inactivity sessions spanning at most ``cap_seconds`` are one session.
    Longer ones are never gathered: every distinct second ``t`` points to the first second
    after ``t + cap_seconds`` (always within ``gap_seconds`` more, since the
    session has no longer pause), and the chain from the session's first
    second is followed by pointer doubling.  Each second then takes the last
    start at or before it (always within ``cap_seconds + gap_seconds``).
    The windows of every step run per (user, inactivity session, time
    bucket), so no task sorts a whole inactivity session.
    """
    gap = sessionize(events, user, ts, gap_seconds, bucket_seconds, out="__gap_id", number_out="__g")
    gap = _materialize(gap.withColumn("__sec", epoch_seconds(ts)))
    keys = [user, "__g"]
    spans = gap.groupBy(*keys).agg((F.max("__sec") - F.min("__sec")).alias("__span"))
    long_spans = spans.filter(F.col("__span") > cap_seconds)
    points = _materialize(gap.join(long_spans.select(*keys), on=keys, how="left_semi").select(*keys, "__sec").distinct())
    nexts = _first_point_after(points, keys, cap_seconds, max(gap_seconds, 1))
    chain = _materialize(_chain_from_first(nexts, keys))
    idx = _last_member_at_or_before(points, chain, keys, cap_seconds + max(gap_seconds, 1))
    chain_sizes = chain.groupBy(*keys).agg(F.count(F.lit(1)).alias("__size"))
    sizes = spans.join(chain_sizes, on=keys, how="left").select(
        *keys, F.coalesce(F.col("__size"), F.lit(1)).alias("__size"))
    wg = Window.partitionBy(user).orderBy("__g")
    offsets = sizes.select(*keys, F.coalesce(F.sum("__size").over(wg.rowsBetween(Window.unboundedPreceding, -1)),
                                             F.lit(0)).alias("__offset"))
    joined = gap.join(offsets, on=keys, how="inner").join(idx, on=[*keys, "__sec"], how="left")
    n = (F.col("__offset") + F.coalesce(F.col("__idx"), F.lit(0))).cast("long")
    return (joined.withColumn(out, F.concat(F.col(user).cast("string"), F.lit("--S"), n.cast("string")))
                  .drop("__gap_id", "__g", "__sec", "__offset", "__idx"))


def with_previous(df: DataFrame, key: str, order: Sequence[Column], value: str, out: str,
                  bucket: Column) -> DataFrame:
    """Add ``out``: ``value`` of the previous row of the same ``key`` in ``order``.

    ``bucket`` must be a non-decreasing function of the order (for example
    the day of the timestamp).  Rows are ordered within (key, bucket); the
    first row of a bucket takes the last value of the key's previous
    non-empty bucket from a small per-bucket table.  Rows tied on the whole
    ``order`` may come in either order.
    """
    d = df.withColumn("__bkt", bucket).withColumn("__ord", F.struct(*order))
    w = Window.partitionBy(key, "__bkt").orderBy("__ord")
    d = d.withColumn("__prev_in", F.lag(value).over(w)).withColumn("__pos", F.row_number().over(w))
    d = _materialize(d)
    last = d.groupBy(key, "__bkt").agg(F.max_by(F.col(value), F.col("__ord")).alias("__last"))
    wb = Window.partitionBy(key).orderBy("__bkt")
    last = last.withColumn("__prev_bkt_last", F.lag("__last").over(wb)).drop("__last")
    d = d.join(last, on=[key, "__bkt"], how="inner")
    d = d.withColumn(out, F.when(F.col("__pos") == 1, F.col("__prev_bkt_last")).otherwise(F.col("__prev_in")))
    return d.drop("__bkt", "__ord", "__prev_in", "__pos", "__prev_bkt_last")


def punch_hours(punches: DataFrame, key: str, ts: str, flag: str, out_flag: str = "O",
                out: str = "total_time", bucket_seconds: int = 86400) -> DataFrame:
    """Worked hours per key from clock punches.

    Exact repeated punches count once.  ``flag`` is trimmed and upper-cased;
    ``out_flag`` marks an out punch, anything else is not one.  Punches are
    ordered by time, non-out before out at equal times.  Each out punch adds
    the hours since the punch before it, whatever that punch's flag; the
    first punch has no predecessor.  The total is 0 for a key with no out
    punch and null when its only out punch is its first punch.
    """
    p = punch_pairs(punches, key, ts, flag, out_flag, bucket_seconds)
    return p.groupBy(key).agg(
        F.when(F.sum(F.col("is_out").cast("int")) == 0, F.lit(0.0))
         .otherwise(F.sum("hours")).alias(out)
    )


def punch_pairs(punches: DataFrame, key: str, ts: str, flag: str, out_flag: str = "O",
                bucket_seconds: int = 86400) -> DataFrame:
    """Distinct punches with ``is_out`` and, on out punches, ``hours`` since the punch before it.

    The rules are those of :func:`punch_hours`; ``hours`` is null on other
    punches and on an out punch that is its key's first.  The previous
    punch comes from ``with_previous`` over (key, time bucket).
    """
    p = punches.distinct().withColumn("__out", F.upper(F.trim(F.col(flag))) == F.lit(out_flag))
    p = p.withColumn("__out", F.coalesce(F.col("__out"), F.lit(False)))
    p = p.withColumn("__us", F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', `{ts}`)"))
    p = with_previous(p, key, [F.col(ts), F.col("__out").cast("int")], "__us", "__prev_us",
                      _bucket(epoch_seconds(ts), bucket_seconds))
    hours = (F.col("__us") - F.col("__prev_us")) / F.lit(3_600_000_000.0)
    return (p.withColumn("hours", F.when(F.col("__out"), hours)).withColumnRenamed("__out", "is_out")
             .drop("__us", "__prev_us"))


def active_time(events: DataFrame, key: str, ts: str, kind: str, start_value: str, end_value: str,
                tie_break: str, bucket_seconds: int = 3600) -> DataFrame:
    """Active minutes and hours per key, pairing each end marker with the row before it.

    Uses rows whose ``kind`` is ``start_value`` or ``end_value``, ordered by
    time, start before end at equal times, then ``tie_break``.  Each end row
    adds the whole-second gap to the previous row (of either kind) in minutes.
    Keys with no end row are omitted; a key whose only end row is its first
    row gets null.
    """
    m = events.filter(F.col(kind).isin(start_value, end_value))
    m = m.withColumn("__end", F.col(kind) == F.lit(end_value)).withColumn("__sec", epoch_seconds(ts))
    m = with_previous(m, key, [F.col(ts), F.col("__end").cast("int"), F.col(tie_break)], "__sec",
                      "__prev_sec", _bucket(F.col("__sec"), bucket_seconds))
    minutes = (F.col("__sec") - F.col("__prev_sec")) / F.lit(60.0)
    agg = m.groupBy(key).agg(
        F.sum(F.col("__end").cast("int")).alias("__ends"),
        F.sum(F.when(F.col("__end"), minutes)).alias("total_active_minutes"),
    )
    return (agg.filter(F.col("__ends") > 0)
               .select(key, "total_active_minutes",
                       (F.col("total_active_minutes") / 60.0).alias("total_active_hours")))


def direct_transitions(df: DataFrame, key: str, order: Sequence[Column], state: Column,
                       source: str, target: str, bucket: Column) -> DataFrame:
    """Distinct keys where a ``source`` state is immediately followed by ``target``.

    ``state`` should already be normalised; ``source`` and ``target`` are
    compared to it as given.  ``order`` lists plain ascending columns (compared
    as one struct, nulls first); ``bucket`` is a non-decreasing function of
    it, such as the year of a start date.  Each row's predecessor comes from
    ``with_previous``, so a key owning many rows is split by bucket rather
    than sorted in one task.
    """
    s = df.withColumn("__state", state)
    s = with_previous(s, key, order, "__state", "__prev", bucket)
    return (s.filter((F.col("__state") == target) & (F.col("__prev") == source))
             .select(key).distinct())


def validity_ranges(df: DataFrame, key: str, version_date: str, valid_from: str = "valid_from",
                    valid_to: str = "valid_to", current: str = "is_current") -> DataFrame:
    """Type-2 history: each distinct row with the date it was superseded.

    ``valid_to`` is the key's next later version date (null for the newest);
    versions on the same date share their validity.  The next date comes
    from a per-key table of distinct dates, joined back on (key, date).
    """
    rows = df.distinct()
    dates = rows.select(key, version_date).distinct()
    w = Window.partitionBy(key).orderBy(version_date)
    dates = dates.withColumn(valid_to, F.lead(version_date).over(w))
    out = rows.join(dates, on=[key, version_date], how="inner")
    cols = [c for c in df.columns if c != version_date]
    return out.select(*cols, F.col(version_date).alias(valid_from), valid_to,
                      F.col(valid_to).isNull().alias(current))
