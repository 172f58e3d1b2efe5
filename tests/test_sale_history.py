"""The sale history against SQL, and against the current-state table after each batch."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from lodestar.context import fresh_dir, table
from lodestar.plans import history, landing
from tests.conftest import assert_same, data_root, duck, rows_of, sql_rows
from tests.test_landing import ODD_LINES, _lines


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_matches_sql(spark, dataset):
    tables = os.path.join(data_root(), dataset)
    df = history.landing_sale_history(spark, tables)
    assert_same(rows_of(df), sql_rows(duck(tables), history.LANDING_SALE_HISTORY_SQL, df.columns))


def test_every_batch_can_be_read_back_and_closed_rows_keep_their_files(spark, sf0001):
    lines = table(spark, sf0001, "sales_landing")
    batches = sorted(r.batch_id for r in lines.select("batch_id").distinct().collect())
    root, files = fresh_dir(spark, "history_runs"), set()
    cuts = [batches[0] - 1, batches[len(batches) // 3], batches[2 * len(batches) // 3], batches[-1]]
    for low, high in zip(cuts, cuts[1:]):
        found = history.extend_history(lines.filter(F.col("batch_id").between(low + 1, high)), root, buckets=4)
        now = {(r[0], r[1]) for r in spark.read.format("binaryFile").option("recursiveFileLookup", True).load(f"{root}/closed")
               .select("path", "modificationTime").collect()}
        assert files <= now
        files = now
    again = history.extend_history(lines, root)
    whole = history.extend_history(lines, fresh_dir(spark, "history_once"))
    assert rows_of(again) == rows_of(whole) == rows_of(found)
    for batch in (batches[0], batches[len(batches) // 2], batches[-1]):
        current = landing.merge_landing(lines.filter(F.col("batch_id") <= batch), fresh_dir(spark, "current"))
        assert rows_of(history.state_after(whole, batch)) == rows_of(current.drop("batch_id", "line_no"))


def test_states_that_return_and_batches_that_changed(spark):
    # Invented sale lines: pending, completed and back again, once within a batch and once over three.
    sale = lambda status: f'{{"transaction_id":"T1","payment":{{"status":"{status}"}}}}'
    rows = [(1, 1, sale("pending")), (2, 1, sale("completed")), (2, 2, sale("pending")), (3, 1, sale("completed")),
            (4, 1, sale("completed")), (5, 1, sale("pending")), (5, 2, "broken")]
    root = fresh_dir(spark, "returning")
    for batch in range(1, 6):
        found = history.extend_history(_lines(spark, [r for r in rows if r[0] == batch]), root, buckets=2)
    assert sorted((r.valid_from_batch, r.valid_to_batch, r.status, r.is_current) for r in found.collect()) == [
        (1, 3, "pending", False), (3, 5, "completed", False), (5, None, "pending", True)]
    assert spark.read.parquet(f"{root}/quarantine").count() == 1
    with pytest.raises(ValueError, match="first is 2"):
        history.extend_history(_lines(spark, rows[1:2]), root)
    empty = history.extend_history(_lines(spark, ODD_LINES[2:4]), fresh_dir(spark, "only_broken"))
    assert empty.count() == 0
