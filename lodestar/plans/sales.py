"""Sales reports over the nested ``sales_records`` table.

Reports read the nested records and project only the leaves they use, so
the Parquet scan reads just those nested columns.  Amounts are summed as
given: no currency conversion, every payment status, repeated rows included,
unless a report says otherwise.
"""

from __future__ import annotations

import datetime as _dt
import json
import secrets

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.context import ensure_checkpoint_dir, fresh_dir, table, work_root
from lodestar.functions import iso_date
from lodestar.operators.aggregates import (
    assign_segments,
    category_share,
    customer_segments,
    daily_metrics,
    exact_discrete_quantiles,
    subtotals,
)
from lodestar.operators.cleaning import flatten_sales, mask_columns
from lodestar.operators.ranking import nth_ranked_group, share_below, top_winner
from lodestar.operators.reshape import collect_item_totals, split_with_position, unpivot_columns
from lodestar.plans.sales_jobs import (
    CATEGORY_COLUMNS,
    DAILY_COLUMNS,
    SEGMENT_COLUMNS,
    daily_with_moving_average,
    flatten_sales_job,
    read_flat_sales,
    read_sales,
    sales_metrics_job,
    top_products,
)
from lodestar.sources.files import read_csv, read_json, write_csv, write_json, write_parquet
from lodestar.sources.schemas import FLAT_SALE_SCHEMA, SALE_SCHEMA

FLAT_COLUMNS = FLAT_SALE_SCHEMA.fieldNames()


def _sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "sales_records")


def _flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flatten_sales(_sales(spark, tables_dir))


# ---------------------------------------------------------------- flat table

FLAT_SALES_SQL = """
SELECT transaction_id, date, product.id AS product_id, product.name AS name, product.category AS category,
       product.specifications.weight AS weight,
       concat_ws('x', CAST(product.specifications.dimensions.length AS VARCHAR),
                      CAST(product.specifications.dimensions.width AS VARCHAR),
                      CAST(product.specifications.dimensions.height AS VARCHAR)) AS dimensions,
       customer.id AS customer_id, customer.location.country AS country, customer.location.city AS city,
       payment.method AS payment_method, payment.amount AS payment_amount, payment.currency AS currency,
       payment.status AS status, payment.details.transaction_fee AS transaction_fee,
       payment.details.tax AS tax, shipping.method AS shipping_method, shipping.cost AS shipping_cost,
       shipping.estimated_days AS estimated_days
FROM sales_records
"""


def flatten_sales_to_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nested sales -> flat 19-column Parquet partitioned by country, category; the rows written."""
    dst = fresh_dir(spark, "flat_sales")
    return flatten_sales_job(spark, f"{tables_dir.rstrip('/')}/sales_records.parquet", dst)


FLAT_SALES_JAPAN_SQL = f"SELECT * FROM ({FLAT_SALES_SQL}) WHERE country = 'Japan'"


def flat_sales_partition_read(spark: SparkSession, tables_dir: str, country: str = "Japan") -> DataFrame:
    """One country's slice of the partitioned flat sales, read through partition pruning."""
    dst = fresh_dir(spark, "flat_sales")
    flatten_sales_job(spark, f"{tables_dir.rstrip('/')}/sales_records.parquet", dst)
    return read_flat_sales(spark, dst, country)


SALES_EXACT_DEDUP_SQL = f"SELECT DISTINCT * FROM ({FLAT_SALES_SQL})"


def sales_exact_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat sales with exact repeated records collapsed to one, written as Parquet."""
    dst = fresh_dir(spark, "sales_dedup")
    write_parquet(_flat(spark, tables_dir).distinct(), dst)
    return spark.read.schema(FLAT_SALE_SCHEMA).parquet(dst).select(*FLAT_COLUMNS)


def sales_json_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales written as JSON lines and read back with the declared nested schema."""
    dst = fresh_dir(spark, "sales_json")
    write_json(_sales(spark, tables_dir), dst)
    return read_json(spark, dst, schema=SALE_SCHEMA)


# ------------------------------------------------------------- daily metrics

_FLAT_VIEW = f"({FLAT_SALES_SQL})"

DAILY_SALES_METRICS_SQL = f"""
SELECT date, country, category,
       count(transaction_id) AS total_transactions, sum(payment_amount) AS total_revenue,
       avg(payment_amount) AS avg_order_value, sum(transaction_fee) AS total_fees, sum(tax) AS total_tax,
       count(DISTINCT customer_id) AS unique_customers
FROM {_FLAT_VIEW} GROUP BY date, country, category
"""


def daily_sales_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions, revenue, mean order, fees, tax and distinct customers per date/country/category."""
    return daily_metrics(_flat(spark, tables_dir)).select(*DAILY_COLUMNS)


_DATED_DAILY = f"""
SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
               THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS date_ts
FROM ({DAILY_SALES_METRICS_SQL})
"""

DAILY_SALES_MOVING_AVERAGE_SQL = f"""
SELECT *, avg(total_revenue) OVER w AS revenue_7d_avg, avg(total_transactions) OVER w AS transactions_7d_avg
FROM ({_DATED_DAILY}) WHERE date_ts IS NOT NULL
WINDOW w AS (PARTITION BY country, category ORDER BY date_ts ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""


def daily_sales_moving_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily metrics with revenue and transaction means over the row and six before it."""
    return daily_with_moving_average(_flat(spark, tables_dir))


DAILY_SALES_CALENDAR_AVERAGE_SQL = f"""
SELECT *, avg(total_revenue) OVER w AS revenue_7d_avg, avg(total_transactions) OVER w AS transactions_7d_avg
FROM ({_DATED_DAILY}) WHERE date_ts IS NOT NULL
WINDOW w AS (PARTITION BY country, category ORDER BY date_ts
             RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
"""


def daily_sales_calendar_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily metrics with revenue and transaction means over the 7 calendar days ending that day."""
    return daily_with_moving_average(_flat(spark, tables_dir), calendar=True)


COMPLETED_SALES_DAILY_METRICS_SQL = f"""
SELECT date, country, category,
       count(transaction_id) AS total_transactions, sum(payment_amount) AS total_revenue,
       avg(payment_amount) AS avg_order_value, sum(transaction_fee) AS total_fees, sum(tax) AS total_tax,
       count(DISTINCT customer_id) AS unique_customers
FROM (SELECT DISTINCT * FROM ({FLAT_SALES_SQL.replace('FROM sales_records', '''FROM (SELECT DISTINCT * FROM sales_records
      WHERE payment.status = 'completed' AND upper(trim(payment.currency)) = 'USD')''')}))
GROUP BY date, country, category
"""


def completed_sales_daily_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily metrics over completed US-dollar sales, exact repeated records counted once."""
    sales = _sales(spark, tables_dir)
    kept = sales.filter((F.col("payment.status") == "completed")
                        & (F.upper(F.trim(F.col("payment.currency"))) == "USD")).distinct()
    return daily_metrics(flatten_sales(kept)).select(*DAILY_COLUMNS)


# ------------------------------------------------------- category / product

CATEGORY_REVENUE_SHARE_SQL = f"""
WITH g AS (SELECT category, sum(payment_amount) AS category_revenue,
                  count(transaction_id) AS category_transactions FROM {_FLAT_VIEW} GROUP BY category)
SELECT category, category_revenue, category_transactions,
       category_revenue / nullif(sum(category_revenue) OVER (), 0) AS revenue_percentage
FROM g
"""


def category_revenue_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, transactions and 0-1 share of total revenue per category as given."""
    return category_share(_flat(spark, tables_dir)).select(*CATEGORY_COLUMNS)


TOP_PRODUCTS_PER_CATEGORY_SQL = f"""
SELECT * FROM (
  SELECT product_id, name, category, sum(payment_amount) AS product_revenue,
         count(transaction_id) AS sales_count,
         CAST(dense_rank() OVER (PARTITION BY category ORDER BY sum(payment_amount) DESC NULLS LAST) AS INTEGER) AS rank
  FROM {_FLAT_VIEW} GROUP BY product_id, name, category)
WHERE rank <= 10
"""


def top_products_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products at the ten highest revenue levels of each category, written partitioned by category."""
    dst = fresh_dir(spark, "top_products")
    result = top_products(_flat(spark, tables_dir))
    write_parquet(result, dst, ("category",))
    return spark.read.schema(result.schema).parquet(dst).select(*result.columns)


def customer_spend_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-customer spend with a segment cut at approximate 40th/70th/90th percentiles."""
    return customer_segments(_flat(spark, tables_dir)).select(*SEGMENT_COLUMNS)


_CUSTOMER_TOTALS = f"""
SELECT customer_id, sum(payment_amount) AS total_spent, count(transaction_id) AS purchase_count,
       avg(payment_amount) AS avg_purchase
FROM {_FLAT_VIEW} GROUP BY customer_id
"""

CUSTOMER_SPEND_SEGMENTS_EXACT_SQL = f"""
WITH t AS ({_CUSTOMER_TOTALS}),
     c AS (SELECT quantile_disc(total_spent, 0.4) AS p40, quantile_disc(total_spent, 0.7) AS p70,
                  quantile_disc(total_spent, 0.9) AS p90 FROM t)
SELECT customer_id, total_spent, purchase_count, avg_purchase,
       CASE WHEN total_spent > p90 THEN 'Premium' WHEN total_spent > p70 THEN 'High'
            WHEN total_spent > p40 THEN 'Medium' ELSE 'Standard' END AS segment
FROM t, c
"""


def customer_spend_segments_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-customer spend with a segment cut at exact discrete 40th/70th/90th percentiles."""
    return customer_segments(_flat(spark, tables_dir), exact=True).select(*SEGMENT_COLUMNS)


DAILY_REVENUE_BY_SEGMENT_SQL = f"""
WITH s AS ({CUSTOMER_SPEND_SEGMENTS_EXACT_SQL})
SELECT f.date, s.segment, sum(f.payment_amount) AS revenue, count(f.transaction_id) AS transactions,
       count(DISTINCT f.customer_id) AS buyers
FROM {_FLAT_VIEW} f JOIN s ON f.customer_id IS NOT DISTINCT FROM s.customer_id
GROUP BY f.date, s.segment
"""


def daily_revenue_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily revenue, transactions and buyers per exact customer spend segment.

    Sales are first summed per (date, customer), so the join to the segment
    table moves one row per customer and day, however hot a customer is.  The
    customers' totals come from the same sums, so sales are read once.
    """
    ensure_checkpoint_dir(spark)
    per_day = _flat(spark, tables_dir).groupBy("date", "customer_id").agg(
        F.sum("payment_amount").alias("__rev"), F.count("transaction_id").alias("__n")).checkpoint()
    totals = per_day.groupBy(F.col("customer_id").alias("__cust")).agg(F.sum("__rev").alias("total_spent")).checkpoint()
    cuts = exact_discrete_quantiles(totals, "total_spent", (0.4, 0.7, 0.9))
    segments = assign_segments(totals, "total_spent", cuts).select("__cust", "segment")
    j = per_day.join(segments, per_day["customer_id"].eqNullSafe(segments["__cust"]), "inner")
    return j.groupBy("date", "segment").agg(
        F.sum("__rev").alias("revenue"), F.sum("__n").cast("long").alias("transactions"),
        F.count("customer_id").alias("buyers"))


NTH_COUNTRY_REVENUE_SQL = f"""
SELECT country, total_revenue, rank FROM (
  SELECT country, sum(payment_amount) AS total_revenue,
         CAST(rank() OVER (ORDER BY sum(payment_amount) DESC NULLS LAST) AS INTEGER) AS rank
  FROM {_FLAT_VIEW}
  WHERE CASE WHEN regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
             THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END >= DATE '2025-12-31' - INTERVAL 28 DAY
  GROUP BY country)
WHERE rank = 5
"""


def nth_country_revenue(spark: SparkSession, tables_dir: str, as_of: str = "2025-12-31", n: int = 5,
                        days: int = 28) -> DataFrame:
    """Country at revenue rank ``n`` over sales dated from ``as_of`` minus ``days`` on."""
    flat = _flat(spark, tables_dir)
    recent = flat.filter(iso_date("date") >= F.date_sub(F.lit(as_of).cast("date"), days))
    return nth_ranked_group(recent, "country", "payment_amount", n).select("country", "total_revenue", "rank")


# ---------------------------------------------------------------- reshaping

UNPIVOT_SALES_CHARGES_SQL = """
SELECT transaction_id, 'payment_amount' AS charge, payment.amount AS value FROM sales_records
UNION ALL SELECT transaction_id, 'transaction_fee', payment.details.transaction_fee FROM sales_records
UNION ALL SELECT transaction_id, 'tax', payment.details.tax FROM sales_records
UNION ALL SELECT transaction_id, 'shipping_cost', shipping.cost FROM sales_records
"""


def unpivot_sales_charges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sale's four money columns as (charge, value) rows, nulls kept."""
    wide = _sales(spark, tables_dir).select(
        "transaction_id",
        F.col("payment.amount").alias("payment_amount"),
        F.col("payment.details.transaction_fee").alias("transaction_fee"),
        F.col("payment.details.tax").alias("tax"),
        F.col("shipping.cost").alias("shipping_cost"),
    )
    return unpivot_columns(wide, ["transaction_id"], ["payment_amount", "transaction_fee", "tax", "shipping_cost"],
                           "charge", "value")


def customer_category_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer, ``{category, total_amount}`` for each category bought, sorted by category."""
    flat = _flat(spark, tables_dir)
    return collect_item_totals(flat, "customer_id", "category", "payment_amount", "total_items",
                               item_out="category", total_out="total_amount")


PRODUCT_NAME_TOKENS_SQL = """
SELECT product_id, product_name, CAST(pos - 1 AS INTEGER) AS pos, token FROM (
  SELECT product_id, product_name, unnest(string_split(product_name, ' ')) AS token,
         generate_subscripts(string_split(product_name, ' '), 1) AS pos
  FROM (SELECT DISTINCT product.id AS product_id, product.name AS product_name FROM sales_records)
  WHERE product_name IS NOT NULL)
"""


def product_name_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct product's name split on spaces, one row per piece with its position."""
    products = (_sales(spark, tables_dir)
                .select(F.col("product.id").alias("product_id"), F.col("product.name").alias("product_name"))
                .filter(F.col("product_name").isNotNull()).distinct())
    return split_with_position(products, ["product_id", "product_name"], "product_name")


DUPLICATE_TRANSACTION_REPORT_SQL = """
SELECT transaction_id, sum(n) AS copies, count(*) AS versions,
       list_sort(list_distinct(list(status) FILTER (WHERE status IS NOT NULL))) AS statuses
FROM (SELECT transaction_id, date, product, customer, payment, shipping, payment.status AS status, count(*) AS n
      FROM sales_records GROUP BY ALL)
GROUP BY transaction_id HAVING sum(n) > 1
"""


def duplicate_transaction_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction ids delivered more than once: copies, differing versions, statuses seen.

    Rows are first counted per distinct record, so each id's summary is
    built from its versions rather than its raw copies.
    """
    sales = _sales(spark, tables_dir)
    versions = sales.groupBy(*sales.columns).agg(F.count(F.lit(1)).alias("__n"))
    return (versions.groupBy("transaction_id").agg(
                F.sum("__n").alias("copies"), F.count(F.lit(1)).alias("versions"),
                F.sort_array(F.collect_set("payment.status")).alias("statuses"))
            .filter(F.col("copies") > 1))


# --------------------------------------------------------- window analysis

def sales_window_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily revenue per country with running totals and period comparisons.

    Per country and valid sale date: revenue and transactions; the running
    revenue since the first day; the previous day's revenue (previous row)
    and the change from it; the mean over this and the six previous rows;
    the day's share of its calendar month; and its dense rank within the
    month.  All windows run over the small per-day table, partitioned by
    country (and month).
    """
    flat = _flat(spark, tables_dir).withColumn("date_ts", iso_date("date")).filter(F.col("date_ts").isNotNull())
    daily = flat.groupBy("country", "date_ts").agg(F.sum("payment_amount").alias("revenue"),
                                                   F.count("transaction_id").alias("transactions"))
    daily = daily.withColumn("month", F.date_format("date_ts", "yyyy-MM"))
    w = Window.partitionBy("country").orderBy("date_ts")
    wm = Window.partitionBy("country", "month")
    return daily.select(
        "country", "date_ts", "month", "revenue", "transactions",
        F.sum("revenue").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("running_revenue"),
        F.lag("revenue").over(w).alias("prev_day_revenue"),
        (F.col("revenue") - F.lag("revenue").over(w)).alias("revenue_change"),
        F.try_divide(F.col("revenue") - F.lag("revenue").over(w), F.lag("revenue").over(w)).alias("revenue_change_pct"),
        F.avg("revenue").over(w.rowsBetween(-6, 0)).alias("revenue_7d_avg"),
        F.try_divide(F.col("revenue"), F.sum("revenue").over(wm)).alias("month_share"),
        F.dense_rank().over(wm.orderBy(F.col("revenue").desc_nulls_last())).alias("rank_in_month"),
    )


# ------------------------------------------------------------ data quality

CANONICAL_CATEGORIES = ("Electronics", "Clothing", "Home & Garden", "Books", "Sports")
CANONICAL_COUNTRIES = ("USA", "UK", "Canada", "Australia", "Germany", "France", "Japan")
PAYMENT_STATUSES = ("completed", "pending", "failed")


def _quality_rules() -> list[tuple[str, str, object]]:
    amount = F.col("payment.amount")
    return [
        ("transaction_id_format", "transaction_id is TRX- and 11 digits",
         ~F.coalesce(F.col("transaction_id").rlike("^TRX-[0-9]{11}$"), F.lit(False))),
        ("date_iso", "date is a valid yyyy-MM-dd date", iso_date("date").isNull()),
        ("amount_present", "payment amount is not null", amount.isNull()),
        ("amount_non_negative", "payment amount is not negative", F.coalesce(amount < 0, F.lit(False))),
        ("currency_code", "currency is an upper-case three-letter code",
         ~F.coalesce(F.col("payment.currency").rlike("^[A-Z]{3}$"), F.lit(False))),
        ("status_known", "payment status is completed, pending or failed",
         ~F.coalesce(F.col("payment.status").isin(*PAYMENT_STATUSES), F.lit(False))),
        ("category_canonical", "category is one of the five catalogue categories as written",
         ~F.coalesce(F.col("product.category").isin(*CANONICAL_CATEGORIES), F.lit(False))),
        ("country_known", "customer country is one of the served countries",
         ~F.coalesce(F.col("customer.location.country").isin(*CANONICAL_COUNTRIES), F.lit(False))),
        ("city_present", "customer location and city are present", F.col("customer.location.city").isNull()),
        ("specifications_present", "product specifications with all three dimensions are present",
         F.col("product.specifications.dimensions.length").isNull()
         | F.col("product.specifications.dimensions.width").isNull()
         | F.col("product.specifications.dimensions.height").isNull()),
        ("fees_present", "transaction fee and tax are present",
         F.col("payment.details.transaction_fee").isNull() | F.col("payment.details.tax").isNull()),
        ("delivery_days_present", "estimated delivery days are present", F.col("shipping.estimated_days").isNull()),
    ]


def sales_quality_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failures per data-quality rule: rule, description, failed and checked rows, failure rate.

    Row rules are counted in one aggregate pass.  Two table rules follow:
    ``exact_duplicate_rows`` counts surplus copies of identical records and
    ``reissued_transaction_id`` counts rows whose id also appears with
    different content.
    """
    sales = _sales(spark, tables_dir)
    rules = _quality_rules()
    row_pass = sales.agg(F.count(F.lit(1)).alias("__rows"),
                         *[F.sum(F.when(cond, 1).otherwise(0)).alias(name) for name, _, cond in rules])
    desc = {name: d for name, d, _ in rules}
    versions = sales.groupBy(*sales.columns).agg(F.count(F.lit(1)).alias("__n"))
    per_id = versions.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("__v"), F.sum("__n").alias("__c"))
    table_pass = versions.agg(F.sum(F.col("__n") - 1).alias("exact_duplicate_rows")).crossJoin(
        per_id.agg(F.sum(F.when(F.col("__v") > 1, F.col("__c")).otherwise(0)).alias("reissued_transaction_id")))
    desc["exact_duplicate_rows"] = "surplus copies of records identical in every field"
    desc["reissued_transaction_id"] = "rows whose transaction_id also appears with different content"
    both = row_pass.crossJoin(table_pass)
    names = [name for name, _, _ in rules] + ["exact_duplicate_rows", "reissued_transaction_id"]
    long = both.select("__rows", F.explode(F.array(*[
        F.struct(F.lit(n).alias("rule"), F.lit(desc[n]).alias("description"), F.col(n).cast("long").alias("failed_rows"))
        for n in names])).alias("r"))
    return long.select("r.rule", "r.description", "r.failed_rows", F.col("__rows").alias("checked_rows"),
                       F.try_divide(F.col("r.failed_rows").cast("double"), F.col("__rows")).alias("failure_rate"))


# ------------------------------------------------------------------ sharing

def mask_customer_identifiers(spark: SparkSession, tables_dir: str, salt: str | None = None) -> DataFrame:
    """Flat sales safe to share: customer and transaction ids tokenised, cities removed.

    The token is a salted SHA-256 digest, stable for a given salt, so the
    receiver can still count and join customers without seeing their ids.
    Keep the salt secret; without one, a new random salt is used, and tokens
    of two exports do not match.
    Country stays as a coarse location; city is dropped to null.
    """
    flat = _flat(spark, tables_dir)
    return mask_columns(flat, tokenize=["customer_id", "transaction_id"], redact=["city"],
                        salt=salt or secrets.token_hex(32))


# ----------------------------------------------------------------- catalog

CATALOG_COLUMNS = ["dataset", "path", "format", "partition_columns", "country", "category", "rows", "files",
                   "schema_json", "written_at"]


def catalog_entries(spark: SparkSession, dataset: str, path: str, partition_columns: list[str],
                    written_at: _dt.datetime) -> DataFrame:
    """Metadata rows for one written Parquet dataset: one per partition folder.

    Row and file counts come from scanning the dataset (file paths from the
    ``_metadata`` column), so they describe what is on storage.
    """
    data = spark.read.parquet(path)
    schema_json = json.dumps(json.loads(data.schema.json()), sort_keys=True)
    with_file = data.select(*partition_columns, F.col("_metadata.file_path").alias("__file"))
    grouped = with_file.groupBy(*partition_columns).agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("__file").alias("files"))
    return grouped.select(
        F.lit(dataset).alias("dataset"), F.lit(path).alias("path"), F.lit("parquet").alias("format"),
        F.lit(",".join(partition_columns)).alias("partition_columns"),
        *[F.col(c).cast("string").alias(c) for c in partition_columns],
        "rows", "files", F.lit(schema_json).alias("schema_json"),
        F.lit(written_at).cast("timestamp_ntz").alias("written_at"),
    )


def sales_metadata_catalog(spark: SparkSession, tables_dir: str, catalog: str | None = None) -> DataFrame:
    """Write the flat sales dataset and record its metadata in the ``catalog`` table.

    Every run adds one row per partition folder that it wrote, and returns
    these; earlier entries stay.  By default the catalog lies in the shared
    folder for intermediate data.
    """
    catalog = catalog or f"{work_root(spark)}/sales_catalog"
    flat_path = fresh_dir(spark, "flat_sales")
    written_at = _dt.datetime.now().replace(microsecond=0)
    flatten_sales_job(spark, f"{tables_dir.rstrip('/')}/sales_records.parquet", flat_path)
    entries = catalog_entries(spark, "flat_sales", flat_path, ["country", "category"], written_at)
    entries.write.mode("append").parquet(catalog)
    return spark.read.parquet(catalog).filter(F.col("path") == flat_path).select(*CATALOG_COLUMNS)


# ------------------------------------------------------ customers and months

TOP_CUSTOMER_PER_COUNTRY_SQL = f"""
SELECT country, customer_id, total_spent FROM (
  SELECT country, customer_id, sum(payment_amount) AS total_spent FROM {_FLAT_VIEW}
  WHERE customer_id IS NOT NULL GROUP BY country, customer_id)
QUALIFY row_number() OVER (PARTITION BY country ORDER BY total_spent DESC NULLS LAST, customer_id) = 1
"""


def top_customer_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The single best-spending customer of each country; a tie goes to the smallest customer id.

    Spend sums every payment amount as given (all statuses, repeated rows
    included), like the other spend reports; a record without a country forms
    a group of its own.
    """
    best = top_winner(_flat(spark, tables_dir), ["country"], "customer_id", F.col("payment_amount"),
                      out_score="total_spent")
    return best.select("country", "customer_id", "total_spent")


CATEGORY_MONTH_OVER_MONTH_SQL = f"""
WITH m AS (
  SELECT category, strftime(CAST(try_strptime(date, '%Y-%m-%d') AS DATE), '%Y-%m') AS month,
         sum(payment_amount) AS revenue
  FROM {_FLAT_VIEW}
  WHERE regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_strptime(date, '%Y-%m-%d') IS NOT NULL
  GROUP BY 1, 2)
SELECT m.category, m.month, m.revenue, p.revenue AS previous_revenue, m.revenue - p.revenue AS revenue_change
FROM m LEFT JOIN m p ON m.category IS NOT DISTINCT FROM p.category
  AND strftime(CAST(m.month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m') = p.month
"""


def category_month_over_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per category (as given) and calendar month, with the month before and the change.

    Sales with no valid ``yyyy-MM-dd`` date are left out.  The previous
    month is the calendar month before, not the previous row: a category
    with no sales that month gets a null previous revenue and change.  The
    window runs over monthly totals (one row per category and month), never
    over sale rows.
    """
    flat = _flat(spark, tables_dir).withColumn("__d", iso_date("date")).filter(F.col("__d").isNotNull())
    monthly = flat.groupBy("category", F.date_format("__d", "yyyy-MM").alias("month"),
                           (F.year("__d") * 12 + F.month("__d")).alias("__m")).agg(
        F.sum("payment_amount").alias("revenue"))
    w = Window.partitionBy("category").orderBy("__m").rangeBetween(-1, -1)
    return (monthly.withColumn("previous_revenue", F.max("revenue").over(w))
                   .withColumn("revenue_change", F.col("revenue") - F.col("previous_revenue"))
                   .select("category", "month", "revenue", "previous_revenue", "revenue_change"))


REPEAT_BUYER_RATE_SQL = f"""
WITH d AS (
  SELECT country, customer_id,
         count(DISTINCT CASE WHEN regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                             THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END) AS days
  FROM {_FLAT_VIEW} WHERE customer_id IS NOT NULL GROUP BY country, customer_id)
SELECT country, count(*) AS customers, count(*) FILTER (WHERE days >= 2) AS repeat_customers,
       (count(*) FILTER (WHERE days >= 2))::DOUBLE / count(*) AS repeat_rate
FROM d GROUP BY country
"""


def repeat_buyer_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country: buying customers, those who bought on two or more distinct days, and the share.

    A customer counts once per country they bought in; purchase days are
    valid ``yyyy-MM-dd`` dates, so a sale without one adds the customer but
    no day.  Distinct (country, customer, day) triples are found with a
    map-side partial distinct, so a customer holding a large share of the
    rows sends at most one row per day from each task.
    """
    flat = _flat(spark, tables_dir).filter(F.col("customer_id").isNotNull())
    days = flat.groupBy("country", "customer_id").agg(F.count_distinct(iso_date("date")).alias("__days"))
    per_country = days.groupBy("country").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count(F.when(F.col("__days") >= 2, True)).alias("repeat_customers"))
    return per_country.withColumn("repeat_rate", F.col("repeat_customers") / F.col("customers"))


# ------------------------------------------------------------------ jobs

def sales_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run both sales jobs (flatten, then the four metric tables); the daily metrics written."""
    root = fresh_dir(spark, "sales_metrics")
    flatten_sales_job(spark, f"{tables_dir.rstrip('/')}/sales_records.parquet", f"{root}/flat")
    return sales_metrics_job(spark, f"{root}/flat", f"{root}/metrics")["daily_metrics"]


def csv_round_trip(df: DataFrame, path: str, typed: dict[str, str]) -> DataFrame:
    """Write ``df`` as CSV with a header, read it back as text and cast per ``typed``."""
    write_csv(df, path)
    back = read_csv(df.sparkSession, path)
    return back.select(*[F.col(c).try_cast(t).alias(c) if t != "string" else F.col(c) for c, t in typed.items()])


__all__ = [
    "category_month_over_month", "category_revenue_share", "completed_sales_daily_metrics", "customer_category_totals",
    "customer_spend_segments", "customer_spend_segments_exact", "daily_revenue_by_segment",
    "daily_sales_calendar_average", "daily_sales_metrics", "daily_sales_moving_average",
    "duplicate_transaction_report", "flat_sales_partition_read", "flatten_sales_to_parquet",
    "mask_customer_identifiers", "nth_country_revenue", "product_name_tokens", "read_sales", "repeat_buyer_rate",
    "sales_exact_dedup", "sales_json_round_trip", "sales_metadata_catalog", "sales_metrics",
    "sales_quality_checks", "sales_window_analysis", "top_customer_per_country", "top_products_per_category",
    "unpivot_sales_charges",
]


SALES_SUBTOTALS_SQL = """
WITH s AS (SELECT customer.location.country AS country, product.category AS category, payment.amount AS amount,
                  customer.id AS customer_id,
                  CASE WHEN regexp_full_match(date, '\\d{4}-\\d{2}-\\d{2}') THEN strftime(TRY_CAST(date AS DATE), '%Y-%m') END AS month
           FROM sales_records)
SELECT grouping(country) = 0 AS by_country, grouping(category) = 0 AS by_category, grouping(month) = 0 AS by_month,
       country, category, month, sum(amount) AS revenue, count(*) AS sales, count(DISTINCT customer_id) AS customers
FROM s GROUP BY CUBE (country, category, month)
"""


def sales_subtotals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, sales and distinct customers by country, category and month, with all subtotals and the grand total."""
    rows = _sales(spark, tables_dir).select(
        F.col("customer.location.country").alias("country"), F.col("product.category").alias("category"),
        F.date_format(iso_date("date"), "yyyy-MM").alias("month"), F.col("customer.id").alias("customer_id"),
        F.col("payment.amount").alias("amount"))
    return subtotals(rows, ["country", "category", "month"], "amount", "customer_id", "revenue", "sales", "customers")


CUSTOMER_SPEND_PERCENTILE_SQL = """
WITH c AS (SELECT customer.id AS customer_id, customer.location.country AS country,
                  sum(CAST(payment.amount AS DECIMAL(24, 2))) AS country_spent FROM sales_records GROUP BY 1, 2),
     t AS (SELECT customer_id, sum(country_spent) AS total_spent FROM c GROUP BY 1),
     tp AS (SELECT *, CASE WHEN total_spent IS NOT NULL THEN (rank() OVER (PARTITION BY total_spent IS NULL ORDER BY total_spent) - 1)
                      / count(total_spent) OVER () END AS total_percentile FROM t),
     cp AS (SELECT *, CASE WHEN country_spent IS NOT NULL
                      THEN (rank() OVER (PARTITION BY country, country_spent IS NULL ORDER BY country_spent) - 1)
                      / count(country_spent) OVER (PARTITION BY country) END AS country_percentile FROM c)
SELECT cp.customer_id, country, country_spent, total_spent, country_percentile, total_percentile
FROM cp JOIN tp ON cp.customer_id IS NOT DISTINCT FROM tp.customer_id
"""


def customer_spend_percentile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The share of customers who spent less, for each customer, over all countries and in each country they bought in."""
    cents = F.col("payment.amount").cast("decimal(24,2)")
    spent = lambda c: F.sum(c).cast("decimal(24,2)")
    local = _sales(spark, tables_dir).groupBy(F.col("customer.id").alias("customer_id"), F.col("customer.location.country").alias(
        "country")).agg(spent(cents).alias("country_spent"))
    overall = share_below(local.groupBy(F.col("customer_id").alias("id")).agg(spent("country_spent").alias("total_spent")),
                          "total_spent", out="total_percentile")
    local = share_below(local, "country_spent", "country", "country_percentile")
    return local.join(overall, F.col("customer_id").eqNullSafe(F.col("id"))).select(
        "customer_id", "country", "country_spent", "total_spent", "country_percentile", "total_percentile")
