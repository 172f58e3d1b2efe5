"""Staff reports against their SQL statements, run in DuckDB on the same tables."""

from __future__ import annotations

import os

import pytest

from lodestar.plans import staff
from tests.conftest import assert_same, data_root, duck, rows_of, sql_rows

CASES = [
    (staff.impute_salary_dept_mean, staff.IMPUTE_SALARY_DEPT_MEAN_SQL),
    (staff.direct_reports_named, staff.DIRECT_REPORTS_NAMED_SQL),
    (staff.direct_report_counts, staff.DIRECT_REPORT_COUNTS_SQL),
    (staff.salary_extreme_labels, staff.SALARY_EXTREME_LABELS_SQL),
    (staff.max_unique_salary, staff.MAX_UNIQUE_SALARY_SQL),
    (staff.top3_salaries_per_department, staff.TOP3_SALARIES_PER_DEPARTMENT_SQL),
    (staff.top_salary_rows_per_department, staff.TOP_SALARY_ROWS_PER_DEPARTMENT_SQL),
    (staff.global_top_salary_titles, staff.GLOBAL_TOP_SALARY_TITLES_SQL),
    (staff.punch_hours, staff.PUNCH_HOURS_SQL),
    (staff.department_budget_triples, staff.DEPARTMENT_BUDGET_TRIPLES_SQL),
    (staff.department_salary_lists, staff.DEPARTMENT_SALARY_LISTS_SQL),
    (staff.department_repeat_rows, staff.DEPARTMENT_REPEAT_ROWS_SQL),
    (staff.staff_salary_bands, staff.STAFF_SALARY_BANDS_SQL),
    (staff.punch_overtime_days, staff.PUNCH_OVERTIME_DAYS_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, query, sql, dataset):
    tables = os.path.join(data_root(), dataset)
    df = query(spark, tables)
    expected = sql_rows(duck(tables), sql, df.columns)
    assert_same(rows_of(df), expected)
