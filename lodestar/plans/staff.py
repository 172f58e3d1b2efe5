"""Staff, department and time-clock reports.

``staff.manager_id`` is text: digits name the manager's ``employee_id``,
while ``'NULL'``, the empty string or null mean the employee has no manager.
Reports that follow reporting lines read it through ``digits_to_long``.
``departments`` is a small dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.context import table
from lodestar.functions import digits_to_long
from lodestar.operators.aggregates import max_unique_value
from lodestar.operators.cleaning import impute_group_mean
from lodestar.operators.hierarchy import reporting_chains, subtree_counts
from lodestar.operators.joins import k_combinations, label_extremes, named_parent_counts
from lodestar.operators.ranking import global_max_rows, group_max_rows, top_distinct_per_group
from lodestar.operators.reshape import collect_sorted_values, explode_array, repeat_rows
from lodestar.operators.sequences import punch_hours as _punch_hours
from lodestar.operators.sequences import punch_pairs
from lodestar.sources.files import read_json


def _staff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "staff")


def _departments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "departments")


def _links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(employee_id, manager_id as a number or null) over distinct staff rows.

    Rows equal in ``employee_id`` are copies, so only the two columns used
    are read and de-duplicated.
    """
    return (_staff(spark, tables_dir).select("employee_id", "manager_id").distinct()
            .select("employee_id", digits_to_long("manager_id").alias("manager_id")))


IMPUTE_SALARY_DEPT_MEAN_SQL = """
WITH m AS (SELECT department_id, sum(salary) AS s, count(salary) AS n FROM staff
           WHERE department_id IS NOT NULL GROUP BY department_id)
SELECT st.employee_id, st.first_name, st.department_id, d.department_name,
       coalesce(CAST(st.salary AS DOUBLE),
                CASE WHEN m.n > 0 THEN CAST((200 * m.s + m.n) // (2 * m.n) AS DOUBLE) / 100 END) AS salary
FROM staff st LEFT JOIN m ON st.department_id = m.department_id
LEFT JOIN departments d ON st.department_id = d.department_id
"""


def impute_salary_dept_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every staff row with a missing salary filled by its department's mean (half-up, 2 places)."""
    staff = _staff(spark, tables_dir).select("employee_id", "first_name", "department_id", "salary")
    out = impute_group_mean(staff, "department_id", "salary",
                            lookup=_departments(spark, tables_dir).select("department_id", "department_name"))
    return out.select("employee_id", "first_name", "department_id", "department_name", "salary")


DIRECT_REPORTS_NAMED_SQL = """
WITH s AS (SELECT DISTINCT * FROM staff),
     l AS (SELECT DISTINCT employee_id, CAST(manager_id AS BIGINT) AS m FROM s
           WHERE regexp_full_match(manager_id, '[0-9]+')),
     c AS (SELECT m, count(DISTINCT employee_id) AS n FROM l WHERE m <> employee_id GROUP BY m)
SELECT c.m AS manager_id, e.first_name AS manager_name, c.n AS direct_reports
FROM c JOIN (SELECT DISTINCT employee_id, first_name FROM s) e ON e.employee_id = c.m
"""


def direct_reports_named(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Managers present in the staff table with their first name and distinct direct reports."""
    staff = (_staff(spark, tables_dir).select("employee_id", "manager_id", "first_name").distinct()
                  .withColumn("__mgr", digits_to_long("manager_id")))
    return named_parent_counts(staff, "employee_id", "__mgr", "first_name")


DIRECT_REPORT_COUNTS_SQL = """
SELECT manager_id, count(DISTINCT employee_id) AS employee_count
FROM staff WHERE regexp_full_match(manager_id, '[0-9]+') GROUP BY manager_id
"""


def direct_report_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct direct reports for every manager id named, present in the table or not."""
    named = _staff(spark, tables_dir).filter(F.col("manager_id").rlike("^[0-9]+$"))
    return named.groupBy("manager_id").agg(F.countDistinct("employee_id").alias("employee_count"))


SALARY_EXTREME_LABELS_SQL = """
WITH e AS (SELECT max(salary) AS mx, min(salary) AS mn FROM staff)
SELECT s.employee_id, s.first_name, s.salary, d.department_name,
       CASE WHEN s.salary = e.mx THEN 'Highest Salary' WHEN s.salary = e.mn THEN 'Lowest Salary' END AS salary_type
FROM staff s JOIN departments d ON s.department_id = d.department_id CROSS JOIN e
"""


def salary_extreme_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staff rows matched to a department, labelled when they hold the company-wide max or min salary."""
    labelled = label_extremes(_staff(spark, tables_dir), "salary")
    depts = _departments(spark, tables_dir).select("department_id", "department_name")
    return labelled.join(depts, on="department_id", how="inner").select(
        "employee_id", "first_name", "salary", "department_name", "salary_type")


MAX_UNIQUE_SALARY_SQL = """
SELECT max(salary) AS salary FROM (
  SELECT salary FROM (SELECT DISTINCT * FROM staff) WHERE salary IS NOT NULL
  GROUP BY salary HAVING count(*) = 1)
"""


def max_unique_salary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The largest salary held by exactly one (distinct) staff row; one row, null if none.

    Staff rows equal in ``employee_id`` are copies, so distinct (id, salary)
    pairs stand for distinct rows and the scan reads just those two columns.
    """
    return max_unique_value(_staff(spark, tables_dir).select("employee_id", "salary").distinct(), "salary")


TOP3_SALARIES_PER_DEPARTMENT_SQL = """
SELECT department_id, salary, CAST(rank AS INTEGER) AS rank FROM (
  SELECT department_id, salary, rank() OVER (PARTITION BY department_id ORDER BY salary DESC NULLS LAST) AS rank
  FROM (SELECT DISTINCT department_id, salary FROM staff))
WHERE rank <= 3
"""


def top3_salaries_per_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three highest distinct salaries per department (null ranks last), with rank."""
    return top_distinct_per_group(_staff(spark, tables_dir), "department_id", "salary", 3).select(
        "department_id", "salary", "rank")


TOP_SALARY_ROWS_PER_DEPARTMENT_SQL = """
SELECT s.department_id, s.employee_id, s.first_name, s.salary
FROM staff s JOIN (SELECT department_id, max(salary) AS mx FROM staff GROUP BY department_id) m
  ON s.department_id IS NOT DISTINCT FROM m.department_id AND s.salary = m.mx
"""


def top_salary_rows_per_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every staff row earning its department's maximum salary, ties and repeats included."""
    staff = _staff(spark, tables_dir).select("department_id", "employee_id", "first_name", "salary")
    return group_max_rows(staff, "department_id", "salary")


GLOBAL_TOP_SALARY_TITLES_SQL = """
WITH j AS (SELECT s.*, d.department_name FROM staff s JOIN departments d ON s.department_id = d.department_id)
SELECT employee_id, first_name, salary, title AS best_paid_title, department_name
FROM j WHERE salary = (SELECT max(salary) FROM j)
"""


def global_top_salary_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best-paid staff across departments (ranked after the join), with title and department."""
    depts = _departments(spark, tables_dir).select("department_id", "department_name")
    joined = _staff(spark, tables_dir).join(depts, on="department_id", how="inner")
    return global_max_rows(joined, "salary").select(
        "employee_id", "first_name", "salary", F.col("title").alias("best_paid_title"), "department_name")


PUNCH_HOURS_SQL = """
WITH q AS (SELECT emp_id, punch_time, coalesce(upper(trim(flag)) = 'O', false) AS is_out
           FROM (SELECT DISTINCT * FROM time_punches)),
     r AS (SELECT *, lag(punch_time) OVER (PARTITION BY emp_id ORDER BY punch_time, is_out) AS prev FROM q)
SELECT emp_id,
       CASE WHEN sum(CAST(is_out AS INTEGER)) = 0 THEN 0.0
            ELSE sum(CASE WHEN is_out THEN date_diff('microsecond', prev, punch_time) / 3600000000.0 END) END
         AS total_time
FROM r GROUP BY emp_id
"""


def punch_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Worked hours per employee from in/out punches."""
    return _punch_hours(table(spark, tables_dir, "time_punches"), "emp_id", "punch_time", "flag")


DEPARTMENT_BUDGET_TRIPLES_SQL = """
WITH d AS (SELECT DISTINCT department_name AS n, monthly_budget AS b FROM departments)
SELECT a.n AS dept_1, b.n AS dept_2, c.n AS dept_3, a.b + b.b + c.b AS total_budget
FROM d a JOIN d b ON a.n < b.n JOIN d c ON b.n < c.n
"""


def department_budget_triples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every set of three departments with their combined monthly budget, most expensive first.

    ``departments`` is a fixed, small dimension; the output is C(d, 3) rows.
    """
    combos = k_combinations(_departments(spark, tables_dir), "department_name", "monthly_budget", 3,
                            prefix="dept_", out="total_budget")
    return combos.select("dept_1", "dept_2", "dept_3", F.col("total_budget").cast("decimal(14,2)")).orderBy(
        F.col("total_budget").desc(), "dept_1", "dept_2", "dept_3")


DEPARTMENT_SALARY_LISTS_SQL = """
SELECT department_id, coalesce(list_sort(list(salary) FILTER (WHERE salary IS NOT NULL)), []) AS salaries
FROM staff GROUP BY department_id
"""


def department_salary_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each department's salaries (every row, repeats kept) as one ascending list."""
    return collect_sorted_values(_staff(spark, tables_dir), ["department_id"], "salary", "salaries")


DEPARTMENT_REPEAT_ROWS_SQL = """
SELECT d.department_id, d.department_name FROM departments d, generate_series(1, d.department_id) g
"""


def department_repeat_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each department's name repeated as many times as its id."""
    return repeat_rows(_departments(spark, tables_dir), ["department_id", "department_name"], "department_id")


def staff_reporting_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Management levels above every employee and the top manager of their chain."""
    return reporting_chains(_links(spark, tables_dir), "employee_id", "manager_id", "depth", "top_manager_id")


def manager_total_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Direct and all-depth report counts for every id named as a manager."""
    return subtree_counts(_links(spark, tables_dir), "employee_id", "manager_id")


def roster_rows(spark: SparkSession, rosters: str) -> DataFrame:
    """One row per department and entry of its list of employee ids, from JSON records in the folder ``rosters``."""
    records = read_json(spark, rosters, "dept_id bigint, e_id array<bigint>")
    return explode_array(records, ["dept_id"], "e_id", "e_id")


SALARY_BAND_WIDTH = 25_000

STAFF_SALARY_BANDS_SQL = """
WITH s AS (SELECT DISTINCT employee_id, department_id, salary FROM staff)
SELECT s.department_id, d.department_name, CAST(floor(s.salary / 25000) * 25000 AS BIGINT) AS salary_band,
       count(*) AS staff_count
FROM s LEFT JOIN departments d ON s.department_id = d.department_id
GROUP BY 1, 2, 3
"""


def staff_salary_bands(spark: SparkSession, tables_dir: str, width: int = SALARY_BAND_WIDTH) -> DataFrame:
    """Employees per department and salary band (``width`` wide, named by its lower bound).

    Repeated staff rows count once.  A missing salary gives a null band and
    an unknown or missing department a null name; both are kept as groups.
    Counts are taken per (department, band) before the small department
    table is attached.
    """
    staff = _staff(spark, tables_dir).select("employee_id", "department_id", "salary").distinct()
    band = (F.floor(F.col("salary") / width) * width).cast("long")
    counts = staff.groupBy("department_id", band.alias("salary_band")).agg(F.count(F.lit(1)).alias("staff_count"))
    depts = _departments(spark, tables_dir).select("department_id", "department_name")
    return counts.join(depts, on="department_id", how="left").select(
        "department_id", "department_name", "salary_band", "staff_count")


PUNCH_OVERTIME_DAYS_SQL = """
WITH q AS (SELECT emp_id, punch_time, coalesce(upper(trim(flag)) = 'O', false) AS is_out
           FROM (SELECT DISTINCT * FROM time_punches)),
     r AS (SELECT *, lag(punch_time) OVER (PARTITION BY emp_id ORDER BY punch_time, is_out) AS prev FROM q),
     d AS (SELECT emp_id, CAST(punch_time AS DATE) AS day,
                  sum(date_diff('microsecond', prev, punch_time) / 3600000000.0) AS worked_hours
           FROM r WHERE is_out GROUP BY emp_id, CAST(punch_time AS DATE))
SELECT emp_id, day, worked_hours,
       CASE WHEN worked_hours > 8 THEN worked_hours - 8 WHEN worked_hours IS NOT NULL THEN 0.0 END AS overtime_hours
FROM d
"""

WORKDAY_HOURS = 8


def punch_overtime_days(spark: SparkSession, tables_dir: str, workday_hours: int = WORKDAY_HOURS) -> DataFrame:
    """Per employee and day with an out punch: hours worked and hours over a ``workday_hours`` day.

    Each out punch adds the hours since the punch before it (the rules of
    ``punch_hours``) to the day of the out punch, so a night shift counts on
    the day it ends.  A day whose only out punch has no punch before it gets
    null hours and null overtime.
    """
    pairs = punch_pairs(table(spark, tables_dir, "time_punches"), "emp_id", "punch_time", "flag")
    days = pairs.filter(F.col("is_out")).groupBy("emp_id", F.to_date("punch_time").alias("day")).agg(
        F.sum("hours").alias("worked_hours"))
    worked = F.col("worked_hours")
    over = F.when(worked > workday_hours, worked - workday_hours).when(worked.isNotNull(), F.lit(0.0))
    return days.select("emp_id", "day", "worked_hours", over.alias("overtime_hours"))
