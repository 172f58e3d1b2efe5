"""The two sales batch jobs: flatten nested sales, then compute the metric tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.context import fresh_dir
from lodestar.operators.aggregates import daily_metrics, segment_by_spend, share_of_revenue
from lodestar.operators.cleaning import flatten_sales
from lodestar.operators.ranking import rank_within
from lodestar.operators.sequences import moving_average
from lodestar.sources.files import (
    BLANK_KEYS,
    mark_blank_keys,
    read_json_files,
    read_parquet,
    restore_blank_keys,
    write_parquet,
)
from lodestar.sources.schemas import FLAT_SALE_SCHEMA, SALE_SCHEMA

log = logging.getLogger("lodestar.jobs")
log.setLevel(logging.INFO)

FLAT_PARTITIONS = ("country", "category")
DAILY_KEYS = ("date", "country", "category")
DAILY_COLUMNS = ["date", "country", "category", "total_transactions", "total_revenue", "avg_order_value",
                 "total_fees", "total_tax", "unique_customers"]
MOVING_COLUMNS = DAILY_COLUMNS + ["date_ts", "revenue_7d_avg", "transactions_7d_avg"]
TOP_PRODUCT_COLUMNS = ["product_id", "name", "category", "product_revenue", "sales_count", "rank"]
SEGMENT_COLUMNS = ["customer_id", "total_spent", "purchase_count", "avg_purchase", "segment"]
CATEGORY_COLUMNS = ["category", "category_revenue", "category_transactions", "revenue_percentage"]


def read_sales(spark: SparkSession, src: str, fmt: str = "parquet") -> DataFrame:
    """Nested sale records read with the declared schema (never inferred)."""
    return read_json_files(spark, src, SALE_SCHEMA) if fmt == "json" else read_parquet(spark, src, SALE_SCHEMA)


def read_flat_sales(spark: SparkSession, path: str, country: str | None = None) -> DataFrame:
    """The flat sales dataset, or only the folders of one ``country``; partition columns are text."""
    flat = read_parquet(spark, path, f"{FLAT_SALE_SCHEMA.toDDL()}, {BLANK_KEYS} array<string>")
    if country is not None:
        flat = flat.filter(F.col("country") == country)
    return restore_blank_keys(flat, FLAT_PARTITIONS).select(*FLAT_SALE_SCHEMA.fieldNames())


def flatten_sales_job(spark: SparkSession, src: str, dst: str, fmt: str = "parquet") -> DataFrame:
    """Nested sales at ``src`` -> flat Parquet at ``dst``, partitioned by country then category.

    Overwrites ``dst``.  Rows are rebalanced by the partition columns before
    the write so each partition folder gets a few well-sized files.  Returns
    the flat table as written (read back) and logs its number of records,
    which Spark takes from the Parquet footers.
    """
    flat = flatten_sales(read_sales(spark, src, fmt))
    write_parquet(mark_blank_keys(flat, FLAT_PARTITIONS), dst, FLAT_PARTITIONS)
    log.info("flatten_sales_job wrote %d records to %s", spark.read.parquet(dst).count(), dst)
    return read_flat_sales(spark, dst)


def daily_with_moving_average(flat: DataFrame, calendar: bool = False) -> DataFrame:
    """Daily metrics per (date, country, category) with 7-row (or 7-day) averages."""
    return with_moving_average(daily_metrics(flat, DAILY_KEYS), calendar)


def with_moving_average(daily: DataFrame, calendar: bool = False) -> DataFrame:
    """Add 7-row (or 7-day) averages of revenue and transactions to daily metrics."""
    out = moving_average(daily, ["country", "category"], "date",
                         {"revenue_7d_avg": "total_revenue", "transactions_7d_avg": "total_transactions"},
                         n=7, calendar=calendar)
    return out.select(*MOVING_COLUMNS)


def top_products(flat: DataFrame, k: int = 10) -> DataFrame:
    """Products of the ``k`` highest revenue levels per category, with dense rank."""
    per_product = flat.groupBy("product_id", "name", "category").agg(
        F.sum("payment_amount").alias("product_revenue"),
        F.count("transaction_id").alias("sales_count"),
    )
    return rank_products(per_product, k)


def rank_products(per_product: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest levels of ``product_revenue`` per category, with dense rank."""
    return rank_within(per_product, ["category"], [F.col("product_revenue").desc_nulls_last()], k,
                       dense=True).select(*TOP_PRODUCT_COLUMNS)


def summed_sales(flat: DataFrame) -> DataFrame:
    """Sums and counts of flat sales at two levels, from one pass over them.

    Rows where ``of_products`` is false are per day, country, category and
    customer; the others are per product.  Columns that a level does not
    group by are null in it.
    """
    products = ["product_id", "name", "category"]
    days = [*DAILY_KEYS, "customer_id"]
    return flat.groupingSets([days, products], *days, "product_id", "name").agg(
        (F.grouping("customer_id") == 1).alias("of_products"),
        F.count("transaction_id").alias("transactions"), F.sum("payment_amount").alias("revenue"),
        F.count("payment_amount").alias("priced"), F.sum("transaction_fee").alias("fees"), F.sum("tax").alias("tax"))


def metric_tables(summed: DataFrame) -> dict[str, DataFrame]:
    """The four metric tables from the result of :func:`summed_sales`.

    Daily metrics, category shares and customer segments add up the rows of
    customers' days; each customer has one row there per day, country and
    category, so counting rows counts distinct customers.
    """
    days, products = summed.filter("not of_products"), summed.filter("of_products")
    transactions, revenue = F.sum("transactions"), F.sum("revenue")
    average = F.try_divide(revenue, F.sum("priced"))
    daily = days.groupBy(*DAILY_KEYS).agg(
        transactions.alias("total_transactions"), revenue.alias("total_revenue"), average.alias("avg_order_value"),
        F.sum("fees").alias("total_fees"), F.sum("tax").alias("total_tax"), F.count("customer_id").alias("unique_customers"))
    categories = products.groupBy("category").agg(revenue.alias("category_revenue"), transactions.alias("category_transactions"))
    customers = days.groupBy("customer_id").agg(
        revenue.alias("total_spent"), transactions.alias("purchase_count"), average.alias("avg_purchase"))
    per_product = products.select("product_id", "name", "category", F.col("revenue").alias("product_revenue"),
                                  F.col("transactions").alias("sales_count"))
    return {
        "daily_metrics": with_moving_average(daily),
        "category_performance": share_of_revenue(categories),
        "top_products": rank_products(per_product),
        "customer_segments": segment_by_spend(customers).select(*SEGMENT_COLUMNS),
    }


def sales_metrics_job(spark: SparkSession, src: str, dst: str) -> dict[str, DataFrame]:
    """Flat sales at ``src`` -> four metric datasets under ``dst``.

    Writes ``daily_metrics`` (with moving averages, partitioned by country),
    ``category_performance``, ``top_products`` (partitioned by category) and
    ``customer_segments``; each write overwrites its folder, so a rerun
    leaves the same datasets.  Every row counts, whatever its payment status.
    The flat sales are read once, into sums that are stored and serve all
    four.  Returns the four datasets as written (read back).
    """
    summed = summed_sales(read_flat_sales(spark, src))
    sums = fresh_dir(spark, "summed_sales")
    summed.write.parquet(sums)
    partitions = {"daily_metrics": ("country",), "top_products": ("category",)}
    result = {}
    for name, df in metric_tables(read_parquet(spark, sums, schema=summed.schema)).items():
        parts, cols = partitions.get(name, ()), df.columns
        path = f"{dst.rstrip('/')}/{name}"
        write_parquet(df, path, parts)
        result[name] = read_parquet(spark, path, schema=df.schema).select(*cols)
        log.info("sales_metrics_job wrote %s", path)
    return result
