"""Click-stream, user and chat reports against their SQL statements in DuckDB."""

from __future__ import annotations

import os

import pytest

from lodestar.plans import chat, users
from tests.conftest import assert_same, data_root, duck, rows_of, sql_rows


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_latest_user_record_keeps_latest_date(spark, dataset):
    tables = os.path.join(data_root(), dataset)
    df = users.latest_user_record(spark, tables)
    got = rows_of(df.select("user_id", "record_date"))
    assert_same(got, sql_rows(duck(tables), users.LATEST_USER_RECORD_SQL, ["user_id", "record_date"]))
    # every returned row is one of the user's real rows
    assert df.subtract(users._users(spark, tables)).count() == 0
