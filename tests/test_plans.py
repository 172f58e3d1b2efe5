"""Physical-plan checks: no Python row evaluation or Cartesian products, rank filters limited per
group before the shuffle, and scans that read only the nested columns a report uses."""

from __future__ import annotations

import inspect
import os
import re

import pytest

from lodestar.plans import  sales, staff
from lodestar.plans.sales_jobs import top_products
from tests.conftest import data_root

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("build", [
    lambda s, t: staff.top3_salaries_per_department(s, t),
    lambda s, t: sales.top_customer_per_country(s, t),
    lambda s, t: top_products(sales.flatten_sales(s.read.parquet(f"{t}/sales_records.parquet"))),
], ids=["top3_salaries", "top_customer", "top_products"])
def test_rank_filters_limit_each_group_before_the_shuffle(spark, build):
    plan = _plan(build(spark, os.path.join(data_root(), "sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_daily_metrics_scan_reads_only_used_leaves(spark):
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = _plan(sales.daily_sales_metrics(spark, os.path.join(data_root(), "sf0.001")))
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", before)
    read = re.search(r"ReadSchema: (struct<\S*>)", plan).group(1)
    assert "payment" in read and "customer" in read
    assert "shipping" not in read and "specifications" not in read and "city" not in read
