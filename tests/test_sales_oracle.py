"""Sales reports against their SQL statements, run in DuckDB on the same tables."""

from __future__ import annotations

import pytest

from lodestar.plans import sales
from tests.conftest import assert_same, duck, rows_of, sql_rows

CASES = [
    (sales.daily_sales_metrics, sales.DAILY_SALES_METRICS_SQL),
    (sales.daily_sales_moving_average, sales.DAILY_SALES_MOVING_AVERAGE_SQL),
    (sales.daily_sales_calendar_average, sales.DAILY_SALES_CALENDAR_AVERAGE_SQL),
    (sales.completed_sales_daily_metrics, sales.COMPLETED_SALES_DAILY_METRICS_SQL),
    (sales.category_revenue_share, sales.CATEGORY_REVENUE_SHARE_SQL),
    (sales.top_products_per_category, sales.TOP_PRODUCTS_PER_CATEGORY_SQL),
    (sales.customer_spend_segments_exact, sales.CUSTOMER_SPEND_SEGMENTS_EXACT_SQL),
    (sales.daily_revenue_by_segment, sales.DAILY_REVENUE_BY_SEGMENT_SQL),
    (sales.nth_country_revenue, sales.NTH_COUNTRY_REVENUE_SQL),
    (sales.unpivot_sales_charges, sales.UNPIVOT_SALES_CHARGES_SQL),
    (sales.product_name_tokens, sales.PRODUCT_NAME_TOKENS_SQL),
    (sales.duplicate_transaction_report, sales.DUPLICATE_TRANSACTION_REPORT_SQL),
    (sales.flatten_sales_to_parquet, sales.FLAT_SALES_SQL),
    (sales.flat_sales_partition_read, sales.FLAT_SALES_JAPAN_SQL),
    (sales.sales_exact_dedup, sales.SALES_EXACT_DEDUP_SQL),
    (sales.sales_metrics, sales.DAILY_SALES_MOVING_AVERAGE_SQL),
    (sales.top_customer_per_country, sales.TOP_CUSTOMER_PER_COUNTRY_SQL),
    (sales.category_month_over_month, sales.CATEGORY_MONTH_OVER_MONTH_SQL),
    (sales.repeat_buyer_rate, sales.REPEAT_BUYER_RATE_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, query, sql, dataset):
    import os

    from tests.conftest import data_root

    tables = os.path.join(data_root(), dataset)
    df = query(spark, tables)
    expected = sql_rows(duck(tables), sql, df.columns)
    assert_same(rows_of(df), expected)
