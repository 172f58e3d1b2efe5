"""Grouped and global aggregations.

Grouped aggregates are written so Spark can combine partially on the map side
(``HashAggregate`` before the shuffle); a hot key then costs one partial row
per task rather than all of its rows in one task.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Sequence
from itertools import accumulate, combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestar.context import ensure_checkpoint_dir
from lodestar.functions import first_letter_run, safe_ratio

SEGMENT_LABELS = ("Premium", "High", "Medium", "Standard")


def daily_metrics(flat: DataFrame, keys: Sequence[str] = ("date", "country", "category"),
                  txn: str = "transaction_id", amount: str = "payment_amount",
                  fee: str = "transaction_fee", tax: str = "tax",
                  customer: str = "customer_id") -> DataFrame:
    """Per group: transactions, revenue, mean order value, fees, tax, distinct customers.

    Nulls are ignored by each measure; a null key forms its own group.  The
    single distinct count is planned by Spark as a two-level aggregate keyed
    by (keys, customer), so no group's customers are ever held in one buffer.
    """
    return flat.groupBy(*keys).agg(
        F.count(txn).alias("total_transactions"),
        F.sum(amount).alias("total_revenue"),
        F.avg(amount).alias("avg_order_value"),
        F.sum(fee).alias("total_fees"),
        F.sum(tax).alias("total_tax"),
        F.countDistinct(customer).alias("unique_customers"),
    )


def category_share(flat: DataFrame, group: str = "category", txn: str = "transaction_id",
                   amount: str = "payment_amount") -> DataFrame:
    """Revenue, transaction count and 0-1 share of total revenue per group.

    The grand total is taken over the per-group table, which has one row per
    category, so the input is read once.
    """
    return share_of_revenue(flat.groupBy(group).agg(
        F.sum(amount).alias("category_revenue"),
        F.count(txn).alias("category_transactions"),
    ), group)


def share_of_revenue(per_group: DataFrame, group: str = "category") -> DataFrame:
    """Add to each group its 0-1 share of all ``category_revenue``."""
    total = F.sum("category_revenue").over(Window.partitionBy())
    return per_group.withColumn("__total", total).select(
        group, "category_revenue", "category_transactions",
        F.when(F.col("__total") != 0, F.col("category_revenue") / F.col("__total")).alias("revenue_percentage"),
    )


def customer_totals(flat: DataFrame, customer: str = "customer_id", txn: str = "transaction_id",
                    amount: str = "payment_amount") -> DataFrame:
    """Per customer: total spent, purchase count and mean purchase."""
    return flat.groupBy(customer).agg(
        F.sum(amount).alias("total_spent"),
        F.count(txn).alias("purchase_count"),
        F.avg(amount).alias("avg_purchase"),
    )


def exact_discrete_quantiles(df: DataFrame, value: str, probs: Sequence[float]) -> list:
    """Exact discrete quantiles: for each p, the smallest v with at least p of the values <= v.

    Nulls are ignored; without other values every quantile is None.  Equal
    values are counted together first.  The distinct values are then split
    by range, so the driver sees one count per range, and only the ranges
    that hold a wanted rank are sorted, each by a task of its own.
    """
    ensure_checkpoint_dir(df.sparkSession)
    counted = df.select(F.col(value).alias("v")).filter(F.col("v").isNotNull()).groupBy("v").agg(F.count("*").alias("n"))
    ranges = counted.repartitionByRange("v").withColumn("range", F.spark_partition_id()).checkpoint()
    totals = ranges.groupBy("range").agg(F.sum("n").alias("n")).orderBy("range").collect()
    n = sum(r.n for r in totals)
    if n == 0:
        return [None for _ in probs]
    ends = list(accumulate(r.n for r in totals))
    running = F.sum("n").over(Window.partitionBy("range").orderBy("v"))
    wanted = []
    for p in probs:
        rank = max(1, math.ceil(p * n - 1e-9))
        at = bisect_left(ends, rank)
        wanted.append((totals[at].range, rank - ends[at] + totals[at].n))
    ranked = ranges.filter(F.col("range").isin([r for r, _ in wanted])).withColumn("upto", running)
    return list(ranked.agg(*[F.min(F.when((F.col("range") == r) & (F.col("upto") >= k), F.col("v"))).alias(f"q{i}")
                             for i, (r, k) in enumerate(wanted)]).first())


def group_medians(df: DataFrame, group: str, value: str, out: str = "median") -> DataFrame:
    """Exact median of the non-null values of each non-null group; an even number gives the mean of the middle two.

    Equal values are counted together and then split by range over all
    groups, so no task sorts or holds a whole group.
    """
    ensure_checkpoint_dir(df.sparkSession)
    counted = df.select(F.col(group), F.col(value).alias("v")).dropna().groupBy(group, "v").agg(F.count("*").alias("n"))
    ranges = counted.repartitionByRange(group, "v").withColumn("range", F.spark_partition_id()).checkpoint()
    by_group = Window.partitionBy(group)
    sizes = ranges.groupBy(group, "range").agg(F.sum("n").alias("size"))
    earlier = F.sum("size").over(by_group.orderBy("range")) - F.col("size")
    sizes = sizes.select(group, "range", earlier.alias("earlier"), F.sum("size").over(by_group).alias("total"))
    within = F.sum("n").over(Window.partitionBy(group, "range").orderBy("v"))
    ranked = ranges.join(sizes, [group, "range"]).withColumn("upto", F.col("earlier") + within)
    low = F.min(F.when(2 * F.col("upto") >= F.col("total"), F.col("v")))
    high = F.min(F.when(2 * F.col("upto") > F.col("total"), F.col("v")))
    return ranked.groupBy(group).agg(((low + high) / 2).alias(out))


def assign_segments(totals: DataFrame, value: str, cuts: Sequence[Column | float | None],
                    labels: Sequence[str] = SEGMENT_LABELS, out: str = "segment") -> DataFrame:
    """Label rows by ascending cut points ``cuts`` (p40, p70, p90 by default).

    Strictly above the last cut gives ``labels[0]``, above the one before gives
    ``labels[1]`` and so on; anything else, a null value included, gets the
    last label.
    """
    expr = None
    for label, cut in zip(labels, reversed(list(cuts))):
        cond = F.col(value) > (cut if isinstance(cut, Column) else F.lit(cut))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return totals.withColumn(out, expr.otherwise(labels[-1]))


def customer_segments(flat: DataFrame, cuts: Sequence[float] = (0.4, 0.7, 0.9), exact: bool = False,
                      accuracy: int = 20_000, customer: str = "customer_id",
                      txn: str = "transaction_id", amount: str = "payment_amount") -> DataFrame:
    """Per-customer spend statistics with a spend segment.

    Cut points are percentiles of ``total_spent`` over customers with a
    non-null total: approximate ones by default, exact discrete ones with
    ``exact=True``.  The totals are checkpointed, so the input is read once.
    """
    return segment_by_spend(customer_totals(flat, customer, txn, amount), cuts, exact, accuracy)


def segment_by_spend(totals: DataFrame, cuts: Sequence[float] = (0.4, 0.7, 0.9), exact: bool = False,
                     accuracy: int = 20_000) -> DataFrame:
    """Add a segment to each customer's ``total_spent``, cut as in :func:`customer_segments`."""
    ensure_checkpoint_dir(totals.sparkSession)
    totals = totals.checkpoint()
    if exact:
        values = exact_discrete_quantiles(totals, "total_spent", cuts)
    else:
        found = totals.agg(F.percentile_approx("total_spent", list(cuts), accuracy)).first()[0]
        values = found or [None] * len(cuts)
    return assign_segments(totals, "total_spent", values)


def child_counts(df: DataFrame, child: str, parent: str, out: str = "employee_count") -> DataFrame:
    """Number of distinct children per non-null parent, parents without a row included."""
    return (df.filter(F.col(parent).isNotNull())
              .groupBy(parent).agg(F.countDistinct(child).alias(out)))


def monthly_distinct(df: DataFrame, group: str, ts: str, entity: str,
                     out: str = "unique_users") -> DataFrame:
    """Exact distinct non-null ``entity`` per group and ``yyyy-MM`` month."""
    return (df.groupBy(F.col(group), F.date_format(ts, "yyyy-MM").alias("month_year"))
              .agg(F.countDistinct(entity).alias(out)))


def weekday_weekly_avg(df: DataFrame, ts: str, value: str, start: str, end: str,
                       weekday: int = 6) -> DataFrame:
    """Mean ``value`` per ISO week number over one weekday in an inclusive date range.

    ``weekday`` uses Spark's numbering (Sunday 1 ... Saturday 7; Friday is 6).
    The date range is a plain filter on ``ts`` so it reaches the scan.
    """
    lo = F.expr(f"TIMESTAMP_NTZ'{start} 00:00:00'")
    hi = F.expr(f"TIMESTAMP_NTZ'{end} 00:00:00' + INTERVAL 1 DAY")
    return (df.filter((F.col(ts) >= lo) & (F.col(ts) < hi) & (F.dayofweek(ts) == weekday))
              .groupBy(F.weekofyear(ts).alias("week_number"))
              .agg(F.avg(value).alias("avg_amount_spent")))


def max_unique_value(df: DataFrame, value: str, out: str | None = None) -> DataFrame:
    """Largest value occurring exactly once; always one row, null if none qualifies."""
    once = (df.filter(F.col(value).isNotNull()).groupBy(value).count()
              .filter(F.col("count") == 1))
    return once.agg(F.max(value).alias(out or value))


def net_balance(df: DataFrame, key: str, kind: str, amount: str, credit: str = "credit",
                debit: str = "debit", missing_as_zero: bool = False,
                out: str = "total", out_type: str = "decimal(24,2)") -> DataFrame:
    """Credits minus debits per key.

    ``kind`` must already be normalised (for example lower-cased and trimmed).
    By default a key lacking either side gets null; ``missing_as_zero`` counts
    a missing side as 0.
    """
    credits = F.sum(F.when(F.col(kind) == credit, F.col(amount)))
    debits = F.sum(F.when(F.col(kind) == debit, F.col(amount)))
    if missing_as_zero:
        total = F.coalesce(credits, F.lit(0)) - F.coalesce(debits, F.lit(0))
    else:
        total = credits - debits
    return df.groupBy(key).agg(total.cast(out_type).alias(out))


def word_count(df: DataFrame, text: str, pattern: str = "[a-z]+") -> DataFrame:
    """Word frequencies with a simple tokeniser.

    Splits on single spaces, lower-cases each piece, keeps the first run of
    ``pattern`` in it and drops pieces with none.  Counts combine map-side,
    so a very common word does not land all its rows on one task.
    """
    pieces = df.select(F.explode(F.split(F.col(text), " ")).alias("piece"))
    words = pieces.select(first_letter_run(F.lower("piece"), pattern).alias("word"))
    return words.filter(F.col("word") != "").groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def approx_distinct(df: DataFrame, keys: Sequence[Column | str], entity: str,
                    rsd: float = 0.02, out: str = "approx_users") -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null ``entity`` per group."""
    return df.groupBy(*keys).agg(F.approx_count_distinct(entity, rsd).alias(out))


def approx_quantiles(df: DataFrame, group: str, value: str, probs: Sequence[float],
                     names: Sequence[str], accuracy: int = 10_000, count_as: str = "n") -> DataFrame:
    """Per group: exact count and approximate quantiles (actual values of the group)."""
    agg = df.groupBy(group).agg(
        F.count(value).alias(count_as),
        F.percentile_approx(value, list(probs), accuracy).alias("__q"),
    )
    return agg.select(group, count_as, *[F.col("__q")[i].alias(n) for i, n in enumerate(names)])


def share_columns(num: str, den: str) -> Column:
    """0-1 fraction ``num / den`` as a double; null when ``den`` is 0."""
    return safe_ratio(num, den)


def subtotals(df: DataFrame, keys: Sequence[str], value: str, distinct: str, total: str = "total", rows: str = "rows",
              distinct_out: str = "distinct_values") -> DataFrame:
    """Sum, row count and exact distinct count for every subset of ``keys``, from all of them to none.

    ``by_<key>`` tells whether a row is grouped by that key; a null key is a
    group of its own.  The rows are read and shuffled once: they are first
    added up per group and value of ``distinct``, and only those sums are
    repeated for the subsets.  The grand total is likewise put together from
    sums per value, not from rows.
    """
    each = df.groupBy(*keys, distinct).agg(F.sum(value).alias("__v"), F.count("*").alias("__n"))
    subsets = [[*chosen, distinct] for size in range(len(keys), -1, -1) for chosen in combinations(keys, size)]
    flags = [f"by_{k}" for k in keys]
    spread = each.groupingSets(subsets, *keys, distinct).agg(
        *[(F.grouping(k) == 0).alias(f) for k, f in zip(keys, flags)], F.sum("__v").alias("__v"), F.sum("__n").alias("__n"))
    return spread.groupBy(*flags, *keys).agg(F.sum("__v").alias(total), F.sum("__n").alias(rows),
                                             F.count(distinct).alias(distinct_out))
