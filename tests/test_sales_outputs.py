"""Sales outputs beyond single reports: the metrics job and its rerun, nested lists, JSON, empty keys and the catalog."""

from __future__ import annotations

import logging
import os

import pytest
from pyspark.sql import functions as F

from lodestar.context import fresh_dir
from lodestar.plans import landing, sales
from lodestar.plans.sales_jobs import flatten_sales_job, read_flat_sales, sales_metrics_job, summed_sales
from tests.conftest import assert_same, data_root, duck, rows_of, sql_rows


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request):
    return os.path.join(data_root(), request.param)


def test_metrics_job_leaves_the_same_four_tables_when_run_again(spark, tables):
    root = fresh_dir(spark, "metrics")
    flatten_sales_job(spark, f"{tables}/sales_records.parquet", f"{root}/flat")
    sales_metrics_job(spark, f"{root}/flat", f"{root}/out")
    written = sales_metrics_job(spark, f"{root}/flat", f"{root}/out")
    con = duck(tables)
    for name, sql in {"daily_metrics": sales.DAILY_SALES_MOVING_AVERAGE_SQL,
                      "category_performance": sales.CATEGORY_REVENUE_SHARE_SQL,
                      "top_products": sales.TOP_PRODUCTS_PER_CATEGORY_SQL}.items():
        assert_same(rows_of(written[name]), sql_rows(con, sql, written[name].columns))
    spend = written["customer_segments"].drop("segment")
    assert_same(rows_of(spend), sql_rows(con, sales.CUSTOMER_SPEND_SEGMENTS_EXACT_SQL, spend.columns))


def test_customer_category_totals(spark, tables):
    got = sales.customer_category_totals(spark, tables).select("customer_id", F.inline("total_items"))
    sql = f"""SELECT customer_id, category, sum(payment_amount) AS total_amount
              FROM ({sales.FLAT_SALES_SQL}) GROUP BY customer_id, category"""
    assert_same(rows_of(got), sql_rows(duck(tables), sql, got.columns))


def test_json_round_trip_keeps_every_record(spark, tables):
    records = spark.read.parquet(f"{tables}/sales_records.parquet").select(F.to_json(F.struct("*")))
    assert rows_of(sales.sales_json_round_trip(spark, tables).select(F.to_json(F.struct("*")))) == rows_of(records)


def test_landed_sales_to_daily_metrics(spark, tables):
    df = landing.landing_to_daily_metrics(spark, tables)
    assert_same(rows_of(df), sql_rows(duck(tables), landing.LANDING_TO_DAILY_METRICS_SQL, df.columns))


def test_daily_metrics_are_the_same_when_batches_come_in_two_runs(spark, sf001):
    lines, root = spark.read.parquet(f"{sf001}/sales_landing.parquet"), fresh_dir(spark, "daily_runs")
    middle = lines.agg(F.median("batch_id")).first()[0]
    for part in (lines.filter(F.col("batch_id") <= middle), lines, lines):
        df = landing.restate_daily_metrics(part, f"{root}/sales", f"{root}/daily")
    assert_same(rows_of(df), sql_rows(duck(sf001), landing.LANDING_TO_DAILY_METRICS_SQL, df.columns))


def test_daily_metrics_are_the_same_when_the_lines_of_a_batch_come_in_two_runs(spark, sf001):
    lines, root = spark.read.parquet(f"{sf001}/sales_landing.parquet"), fresh_dir(spark, "daily_parts")
    for odd in (0, 1):
        df = landing.restate_daily_metrics(lines.filter(F.col("line_no") % 2 == odd), f"{root}/sales", f"{root}/daily")
    assert_same(rows_of(df), sql_rows(duck(sf001), landing.LANDING_TO_DAILY_METRICS_SQL, df.columns))


def test_flat_sales_keep_empty_keys_and_log_their_number(spark, caplog):
    root = fresh_dir(spark, "empty_keys")
    rows = [("a", "", "Books"), ("b", None, ""), ("c", "Japan", None)]
    nested = spark.createDataFrame(rows, "transaction_id string, country string, category string").select(
        "transaction_id", F.struct(F.struct("country").alias("location")).alias("customer"), F.struct("category").alias("product"))
    nested.write.json(f"{root}/in")
    with caplog.at_level(logging.INFO):
        flat = flatten_sales_job(spark, f"{root}/in", f"{root}/out", fmt="json")
    assert sorted(map(tuple, flat.select("transaction_id", "country", "category").collect())) == rows
    assert [r.transaction_id for r in read_flat_sales(spark, f"{root}/out", "Japan").collect()] == ["c"]
    assert "wrote 3 records" in caplog.text


def test_catalog_keeps_the_entries_of_earlier_runs(spark, sf0001):
    catalog = fresh_dir(spark, "catalog")
    runs = [sales.sales_metadata_catalog(spark, sf0001, catalog).count() for _ in range(2)]
    kept = spark.read.parquet(catalog)
    assert kept.count() == sum(runs) and kept.select("path").distinct().count() == 2


def test_reports_with_totals_read_the_sales_once(spark, sf0001):
    plan = sales.category_revenue_share(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1


def test_sums_behind_all_metric_tables_take_one_scan(spark, sf0001):
    summed = summed_sales(sales.flatten_sales(spark.read.parquet(f"{sf0001}/sales_records.parquet")))
    assert summed._jdf.queryExecution().executedPlan().toString().count("FileScan parquet") == 1
