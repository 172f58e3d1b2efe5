"""Flat sales laid out so that filters on date, on customer or on both read little of them.

Dates and customers are each cut into ranges that hold about equally many
sales.  The two range numbers of a sale, with their bits interleaved, give
its place on a Z-order curve, on which sales near each other in both lie
close together.  Files are even stretches of the curve, so the least and
greatest values that Parquet keeps of each file and row group rule most of
them out.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.context import fresh_dir, table
from lodestar.functions import iso_date
from lodestar.operators.cleaning import flatten_sales
from lodestar.operators.ranking import share_below
from lodestar.plans.sales import FLAT_SALES_SQL

#: Binary logarithm of the number of ranges that a column is cut into.
RANGE_BITS = 5


def _interleaved(*numbers: Column) -> Column:
    places = [F.shiftleft(F.shiftright(n, bit).bitwiseAND(1), bit * len(numbers) + i)
              for i, n in enumerate(numbers) for bit in range(RANGE_BITS)]
    return reduce(Column.bitwiseOR, places)


def write_clustered(df: DataFrame, columns: tuple[str, str], path: str, file_rows: int = 1_000_000) -> None:
    """Write ``df`` to the new folder ``path`` in files of about ``file_rows`` rows, clustered by both ``columns``.

    A value with very many rows is spread over the files by the other
    column, and after that by all columns, so it makes no file larger.
    """
    files = max(1, -(-df.count() // file_rows))
    ranges = []
    for i, column in enumerate(columns):
        share = share_below(df.select(column), column, out="share").groupBy(column).agg(F.first("share").alias("share"))
        number = F.floor(F.coalesce("share", F.lit(0)) * (1 << RANGE_BITS)).cast("int")
        ranges.append(share.select(F.col(column).alias(f"__c{i}"), number.alias(f"__r{i}")))
    for i, (column, numbers) in enumerate(zip(columns, ranges)):
        df = df.join(numbers, F.col(column).eqNullSafe(F.col(f"__c{i}"))).drop(f"__c{i}")
    placed = df.withColumn("__z", _interleaved(F.col("__r0"), F.col("__r1"))).drop("__r0", "__r1")
    order = ["__z", *columns]
    spread = F.xxhash64(*[c for c in df.columns if not c.startswith("__")])
    (placed.repartitionByRange(files, *order, spread).sortWithinPartitions(*order).drop("__z")
           .write.option("parquet.block.size", 16 << 20).parquet(path))


def customer_period(spark: SparkSession, path: str, customer: str, first: str, last: str) -> DataFrame:
    """All sales of a customer with a valid date from ``first`` to ``last``, read from clustered sales at ``path``."""
    sales = spark.read.parquet(path)
    in_text = F.col("date").between(first, last)  # reaches the files' statistics; valid dates sort like text
    days = iso_date("date").between(dt.date.fromisoformat(first), dt.date.fromisoformat(last))
    return sales.filter((F.col("customer_id") == customer) & in_text & days)


SALES_CLUSTERED_LAYOUT_SQL = f"""
SELECT * FROM ({FLAT_SALES_SQL}) WHERE customer_id = 'CUST-1000' AND regexp_full_match(date, '\\d{{4}}-\\d{{2}}-\\d{{2}}')
 AND TRY_CAST(date AS DATE) BETWEEN DATE '2025-03-01' AND DATE '2025-03-31'
"""


def sales_clustered_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite all flat sales by date and customer, and read one customer's March 2025 from them."""
    path = fresh_dir(spark, "clustered_sales")
    write_clustered(flatten_sales(table(spark, tables_dir, "sales_records")), ("date", "customer_id"), path)
    return customer_period(spark, path, "CUST-1000", "2025-03-01", "2025-03-31")
