"""Reshaping and nested-data operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def explode_array(df: DataFrame, keep: Sequence[str], array: str, out: str = "value") -> DataFrame:
    """One row per array element; an empty or null array gives no row."""
    return df.select(*keep, F.explode(array).alias(out))


def split_with_position(df: DataFrame, keep: Sequence[str], text: str, sep: str = " ",
                        pos: str = "pos", out: str = "token") -> DataFrame:
    """One row per piece of ``text`` split on the literal ``sep``, with its 0-based position.

    Empty pieces are kept; null text gives no row.
    """
    pattern = "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)
    return df.select(*keep, F.posexplode(F.split(F.col(text), pattern, -1)).alias(pos, out))


def repeat_rows(df: DataFrame, keep: Sequence[str], times: str) -> DataFrame:
    """Each row ``times`` times; zero, negative or null gives no row."""
    n = F.when(F.col(times) > 0, F.col(times)).otherwise(F.lit(0)).cast("int")
    return df.select(*keep, F.explode(F.array_repeat(F.lit(1), n)).alias("__one")).drop("__one")


def unpivot_columns(df: DataFrame, ids: Sequence[str], values: Sequence[str], name: str = "name",
                    value: str = "value") -> DataFrame:
    """Wide to long: one row per listed column, null values kept."""
    return df.unpivot(list(ids), list(values), name, value)


def collect_sorted_values(df: DataFrame, keys: Sequence[str], value: str, out: str) -> DataFrame:
    """Per group, every non-null ``value`` (duplicates kept) as an ascending array.

    Values are first counted per (group, value), so the shuffle carries one
    row per distinct value; the array is rebuilt from the counts.  A group
    whose values are all null gets an empty array.
    """
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("__n"))
    grouped = counts.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.when(F.col(value).isNotNull(), F.struct(value, "__n")))).alias("__vc"))
    rebuilt = F.flatten(F.transform("__vc", lambda s: F.array_repeat(s[value], s["__n"].cast("int"))))
    return grouped.select(*keys, rebuilt.alias(out))


def collect_item_totals(df: DataFrame, key: str, item: str, weight: str, out: str,
                        item_out: str | None = None, total_out: str = "total") -> DataFrame:
    """Per key, an array of ``{item, total}`` with ``weight`` summed per item, sorted by item.

    Summing per (key, item) first keeps each key's list as long as its
    number of distinct items.  A null item sorts first.
    """
    per_item = df.groupBy(key, item).agg(F.sum(weight).alias(total_out))
    entry = F.struct(F.col(item).alias(item_out or item), F.col(total_out))
    return per_item.groupBy(key).agg(F.array_sort(F.collect_list(entry)).alias(out))


def aligned_arrays(df: DataFrame, key: str, order: Sequence[str], fields: dict[str, str]) -> DataFrame:
    """Per key, one array per field, all in the same row order.

    Rows are collected as one struct per row (so the arrays stay aligned even
    when a field is null) and sorted by ``order``; ``fields`` maps output
    array name to input column.  Each key's arrays hold all of its rows.
    """
    entry = F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"__f{i}") for i, c in enumerate(fields.values())])
    grouped = df.groupBy(key).agg(F.array_sort(F.collect_list(entry)).alias("__rows"))
    return grouped.select(key, *[F.transform("__rows", _field_getter(f"__f{i}")).alias(name)
                                 for i, name in enumerate(fields)])


def _field_getter(field: str):
    def get(row: Column) -> Column:
        return row[field]
    return get


def conversation_context(turns: DataFrame, conv: str, order: str, role: str, text: str,
                         out: str = "messages", speaker: str = "user") -> DataFrame:
    """For each non-blank ``speaker`` turn, the ``{role, content}`` history up to and including it.

    History is every turn of the conversation with ``order`` at most the
    turn's own, in order, system turns and empty turns included.  Output size
    is quadratic in conversation length.
    """
    w = (Window.partitionBy(conv).orderBy(order)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    msg = F.struct(F.col(role).alias("role"), F.col(text).alias("content"))
    h = turns.withColumn(out, F.collect_list(msg).over(w))
    keep = (F.col(role) == speaker) & F.col(text).isNotNull() & (F.length(F.trim(F.col(text))) > 0)
    return h.filter(keep).select(conv, order, out)


def first_by_order(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first in ``order`` (ties broken arbitrarily)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") == 1).drop("__rn")
