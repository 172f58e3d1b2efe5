"""App-user and job-history reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.context import fresh_dir, table
from lodestar.functions import epoch_micros, folded
from lodestar.operators.aggregates import group_medians
from lodestar.operators.cleaning import latest_per_key, with_first_non_blank
from lodestar.operators.sequences import direct_transitions, validity_ranges
from lodestar.sources.files import write_parquet

TRANSITION_SOURCE = "Northwind Labs"
TRANSITION_TARGET = "Bluefield Analytics"


def _users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "app_users")


LATEST_USER_RECORD_SQL = """
SELECT user_id, max(record_date) AS record_date FROM app_users GROUP BY user_id
"""


def latest_user_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exactly one row per user: a record of its most recent record date, unchanged."""
    return latest_per_key(_users(spark, tables_dir), "user_id", "record_date")


FIRST_NON_BLANK_NAME_SQL = """
SELECT user_id, record_date, coalesce(nullif(first_name, ''), nullif(middle_name, ''), nullif(last_name, '')) AS name
FROM app_users
"""


def first_non_blank_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every user record, the first of first, middle and last name that is not null or empty."""
    return with_first_non_blank(_users(spark, tables_dir), ["first_name", "middle_name", "last_name"]).select(
        "user_id", "record_date", "name")


USER_HISTORY_VERSIONS_SQL = """
WITH r AS (SELECT DISTINCT * FROM app_users),
     d AS (SELECT user_id, record_date, lead(record_date) OVER (PARTITION BY user_id ORDER BY record_date) AS nxt
           FROM (SELECT DISTINCT user_id, record_date FROM r))
SELECT r.user_id, user_name, first_name, middle_name, last_name, email, language, company_id, created_at,
       activated_at, state, r.record_date AS valid_from, d.nxt AS valid_to, d.nxt IS NULL AS is_current
FROM r JOIN d ON r.user_id = d.user_id AND r.record_date = d.record_date
"""


def user_history_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity-dated history of user records, written as a table and read back."""
    history = validity_ranges(_users(spark, tables_dir), "user_id", "record_date")
    path = fresh_dir(spark, "user_history")
    write_parquet(history, path)
    return spark.read.schema(history.schema).parquet(path).select(*history.columns)


USER_ACTIVATION_LAG_SQL = """
WITH u AS (SELECT min(created_at) AS created, min(activated_at) AS activated FROM app_users
           WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT strftime(created, '%Y-%m') AS created_month, count(activated) AS activated_users,
       median(epoch_us(activated) - epoch_us(created)) / 3600000000 AS median_hours
FROM u WHERE created IS NOT NULL GROUP BY 1
"""


def user_activation_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month of account creation: users ever activated, and the exact median of hours it took them."""
    per_user = (_users(spark, tables_dir).filter("user_id IS NOT NULL").groupBy("user_id")
                .agg(F.min("created_at").alias("created"), F.min("activated_at").alias("activated"))
                .filter("created IS NOT NULL"))
    lags = per_user.select(F.date_format("created", "yyyy-MM").alias("created_month"),
                           (epoch_micros("activated") - epoch_micros("created")).alias("lag"))
    activated = lags.groupBy("created_month").agg(F.count("lag").alias("activated_users"))
    return activated.join(group_medians(lags, "created_month", "lag"), "created_month", "left").select(
        "created_month", "activated_users", (F.col("median") / 3_600_000_000).alias("median_hours"))


EMPLOYER_TRANSITIONS_SQL = """
WITH j AS (SELECT user_id, lower(trim(employer)) AS emp,
                  lead(lower(trim(employer))) OVER (PARTITION BY user_id
                       ORDER BY start_date, end_date NULLS LAST, lower(trim(employer)), position) AS nxt
           FROM job_history)
SELECT DISTINCT user_id FROM j WHERE emp = 'northwind labs' AND nxt = 'bluefield analytics'
"""


def employer_transitions(spark: SparkSession, tables_dir: str, source: str = TRANSITION_SOURCE,
                         target: str = TRANSITION_TARGET) -> DataFrame:
    """People whose job at ``source`` was immediately followed by a job at ``target``."""
    jobs = table(spark, tables_dir, "job_history")
    order = [F.col("start_date"), F.col("end_date").isNull(), F.col("end_date"), folded("employer"), F.col("position")]
    return direct_transitions(jobs, "user_id", order, folded("employer"), source.strip().lower(),
                              target.strip().lower(), F.year("start_date"))
