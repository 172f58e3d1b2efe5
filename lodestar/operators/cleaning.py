"""Projection, filtering and cleaning operators."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodestar.functions import first_non_blank as _first_non_blank
from lodestar.functions import round_half_up_ratio
from lodestar.sources.schemas import FLAT_SALE_COLUMNS


def _leaf_paths(schema, prefix: str = "") -> list[str]:
    paths = []
    for field in schema.fields:
        path = f"{prefix}{field.name}"
        if hasattr(field.dataType, "fields"):
            paths.extend(_leaf_paths(field.dataType, path + "."))
        else:
            paths.append(path)
    return paths


def dimensions_text(length: str, width: str, height: str, sep: str = "x") -> Column:
    """``length x width x height`` as text, null parts skipped, ``''`` if all are null.

    Each number is written in its shortest round-trip decimal form (12.5, 30.0).
    """
    return F.concat_ws(sep, *[F.col(c).cast("string") for c in (length, width, height)])


def flatten_structs(df: DataFrame, columns: Mapping[str, str | Column] | None = None) -> DataFrame:
    """Struct leaves as flat columns in one projection.

    ``columns`` maps each output name to a dotted path or a Column; by default
    every leaf becomes a column named by its path with dots replaced by ``_``.
    A null parent struct gives nulls in all of its leaves.
    """
    if columns is None:
        columns = {p.replace(".", "_"): p for p in _leaf_paths(df.schema)}
    return df.select(*[
        (F.col(src) if isinstance(src, str) else src).alias(name) for name, src in columns.items()
    ])


def sale_flat_columns(prefix: str = "") -> dict[str, Column]:
    """The 19 flat sale columns, in order, for a nested sale (optionally under ``prefix``)."""
    dims = f"{prefix}product.specifications.dimensions"
    out: dict[str, Column] = {}
    for name, path in FLAT_SALE_COLUMNS:
        if path is None:
            out[name] = dimensions_text(f"{dims}.length", f"{dims}.width", f"{dims}.height")
        else:
            out[name] = F.col(prefix + path)
    return out


def flatten_sales(sales: DataFrame) -> DataFrame:
    """Nested sale records as the flat 19-column sale table; values copied unchanged."""
    return flatten_structs(sales, sale_flat_columns())


def with_first_non_blank(df: DataFrame, cols: Sequence[str], out: str = "name") -> DataFrame:
    """Add ``out``: the first of ``cols`` that is neither null nor ``''``."""
    return df.withColumn(out, _first_non_blank(*cols))


def outside_business_hours(df: DataFrame, ts: str, year: int, month: int,
                           opens: str = "09:00", closes: str = "16:00",
                           holidays: Sequence[int] = (25, 26)) -> DataFrame:
    """Rows of one month on a weekend, on a holiday (day of month) or outside hours.

    Minute precision: with hours 09:00-16:00, 16:00:59 is inside and 16:01:00
    outside.  The month bound is a plain range on ``ts`` so Parquet can skip
    row groups outside it.
    """
    start = f"{year:04d}-{month:02d}-01 00:00:00"
    ny, nm = (year + 1, 1) if month == 12 else (year, month + 1)
    end = f"{ny:04d}-{nm:02d}-01 00:00:00"
    oh, om = (int(x) for x in opens.split(":"))
    ch, cm = (int(x) for x in closes.split(":"))
    minute_of_day = F.hour(ts) * 60 + F.minute(ts)
    in_month = (F.col(ts) >= F.expr(f"TIMESTAMP_NTZ'{start}'")) & (F.col(ts) < F.expr(f"TIMESTAMP_NTZ'{end}'"))
    odd_time = (
        F.dayofweek(ts).isin(1, 7)
        | F.dayofmonth(ts).isin(*holidays)
        | (minute_of_day < oh * 60 + om)
        | (minute_of_day > ch * 60 + cm)
    )
    return df.filter(in_month & odd_time)


def impute_group_mean(df: DataFrame, group: str, value: str, lookup: DataFrame | None = None,
                      lookup_key: str | None = None, scale: int = 2) -> DataFrame:
    """Replace null ``value`` with its group's mean, rounded half-up to ``scale`` places.

    Keeps every row.  ``value`` becomes a double; it stays null when the key is
    null or the whole group is null.  Whole-number columns are averaged in
    exact integer arithmetic; fractional ones as decimals, so a true half
    (0.125 to 0.13) is rounded up rather than lost to binary floating point.  With ``lookup``, its other columns are
    left-joined on the group key (no match gives nulls).
    """
    if isinstance(df.schema[value].dataType, T.IntegralType):
        mean = round_half_up_ratio(F.sum(value), F.count(value), scale)
    else:
        exact_sum = F.sum(F.col(value).try_cast("decimal(38,18)"))
        mean = F.round(F.try_divide(exact_sum, F.count(value)), scale).cast("double")
    means = df.groupBy(group).agg(mean.alias("__mean")).filter(F.col(group).isNotNull())
    out = df.join(means, on=group, how="left").withColumn(
        value, F.coalesce(F.col(value).cast("double"), F.col("__mean"))
    ).drop("__mean")
    if lookup is not None:
        key = lookup_key or group
        if key != group:
            lookup = lookup.withColumnRenamed(key, group)
        out = out.join(lookup, on=group, how="left")
    return out


def exact_dedup(df: DataFrame) -> DataFrame:
    """Collapse rows equal in every column (nulls equal) to one copy."""
    return df.distinct()


def earliest_per_key(df: DataFrame, key: str | Sequence[str], order: str | Sequence[str]) -> DataFrame:
    """One row per key: the row with the smallest ``order``.

    Implemented as a grouped ``min_by`` over a struct of the row, of which
    each task sends one per key, however many copies it has.
    """
    keys = [key] if isinstance(key, str) else list(key)
    orders = [order] if isinstance(order, str) else list(order)
    others = [c for c in df.columns if c not in keys]
    ordering = F.struct(*orders) if len(orders) > 1 else F.col(orders[0])
    picked = df.groupBy(*keys).agg(F.min_by(F.struct(*others), ordering).alias("__row"))
    return picked.select(*keys, *[F.col(f"__row.{c}").alias(c) for c in others]).select(*df.columns)


def latest_per_key(df: DataFrame, key: str | Sequence[str], order: str | Sequence[str]) -> DataFrame:
    """One whole row per key: the row with the largest ``order`` (nulls never win)."""
    keys = [key] if isinstance(key, str) else list(key)
    orders = [order] if isinstance(order, str) else list(order)
    others = [c for c in df.columns if c not in keys]
    ordering = F.struct(*orders) if len(orders) > 1 else F.col(orders[0])
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*others), ordering).alias("__row"))
    return picked.select(*keys, *[F.col(f"__row.{c}").alias(c) for c in others]).select(*df.columns)


def mask_columns(df: DataFrame, tokenize: Sequence[str] = (), redact: Sequence[str] = (),
                 salt: str = "") -> DataFrame:
    """Replace identifiers before data leaves the team.

    ``tokenize`` columns become a salted SHA-256 token (the same input always
    gives the same token, so joins and counts still work, but the value cannot
    be read back); ``redact`` columns become null.  Nulls stay null.
    Tokenising needs a secret ``salt``: without one, anybody could hash all
    possible identifiers and look the tokens up.
    """
    if tokenize and not salt:
        raise ValueError("tokenising needs a secret salt")
    out = df
    for c in tokenize:
        token = F.sha2(F.concat(F.lit(salt), F.col(c).cast("string")), 256)
        out = out.withColumn(c, F.when(F.col(c).isNotNull(), token))
    for c in redact:
        out = out.withColumn(c, F.lit(None).cast(df.schema[c].dataType))
    return out
