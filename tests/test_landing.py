"""Landing ingestion: parsing rules, quarantine, upsert idempotence and the batch audit."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from lodestar.plans import landing
from tests.conftest import assert_same, data_root, duck, rows_of, sql_rows

CASES = [
    (landing.landing_ingest_quarantine, landing.LANDING_INGEST_QUARANTINE_SQL),
    (landing.landing_upsert_current, landing.LANDING_UPSERT_CURRENT_SQL),
    (landing.landing_batch_audit, landing.LANDING_BATCH_AUDIT_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, query, sql, dataset):
    tables = os.path.join(data_root(), dataset)
    df = query(spark, tables)
    expected = sql_rows(duck(tables), sql, df.columns)
    assert_same(rows_of(df), expected)


def _lines(spark, rows):
    t = dt.datetime(2026, 1, 2, 3, 4, 5)
    data = [(b, f"f{b}.json", n, t, v) for b, n, v in rows]
    return spark.createDataFrame(data, "batch_id long, file_name string, line_no long, received_at timestamp_ntz, "
                                       "value string")


# Invented sale lines for the test, including deliberately broken ones.
ODD_LINES = [
    (1, 1, '{"transaction_id":"T1","payment":{"amount":"68.51","status":"completed"},"channel":"web"}'),
    (1, 2, '{"transaction_id":"T2","payment":{"amount":12.5,"details":{"tax":1,"discount":0.5}}}'),
    (1, 3, '{"transaction_id":"T3","payment":'),
    (1, 4, "<html>gateway timeout</html>"),
    (1, 5, '[{"transaction_id":"T4"}]'),
    (1, 6, '{"transaction_id":""}'),
    (1, 7, '{"transaction_id":17}'),
    (1, 8, '{"transaction_id":"T8"} trailing'),
    (1, 9, '{"transaction_id":"T9"}{"transaction_id":"T10"}'),
    (1, 10, '{"transaction_id":"T11"},{"transaction_id":"T12"}'),
    (1, 11, '{"transaction_id":"T13","transaction_id":"T14"}'),
    (1, 12, None),
    (1, 13, '{"transaction_id":"T15"},"end"] junk'),
    (2, 1, '{"transaction_id":"T1","payment":{"amount":60.0,"status":"refunded"}}'),
    (2, 2, '{"transaction_id":"T2","payment":{"amount":12.5,"details":{"tax":1,"discount":0.5}}}'),
]


def test_parse_rules(spark):
    parsed = landing.parse_lines(_lines(spark, ODD_LINES))
    flags = {(r.batch_id, r.line_no): r.is_corrupt for r in parsed.collect()}
    assert [k for k, v in sorted(flags.items()) if v] == [(1, n) for n in range(3, 14)]
    flat = {(r.batch_id, r.line_no): r for r in landing.flat_landed(parsed).collect()}
    assert flat[(1, 1)].payment_amount == 68.51 and flat[(1, 1)].channel == "web"
    assert flat[(1, 2)].discount == 0.5 and flat[(1, 2)].channel is None
    assert flat[(1, 2)].dimensions == ""


def test_upsert_in_runs_equals_one_run_and_rerun_is_noop(spark, tmp_path):
    lines = _lines(spark, ODD_LINES)
    one = landing.merge_landing(lines, str(tmp_path / f"one-{uuid.uuid4().hex}"))
    root = str(tmp_path / f"runs-{uuid.uuid4().hex}")
    landing.merge_landing(lines.filter(F.col("batch_id") == 2), root)
    landing.merge_landing(lines.filter(F.col("batch_id") == 1), root)
    again = landing.merge_landing(lines.filter(F.col("batch_id") == 1), root)
    assert sorted(rows_of(again)) == sorted(rows_of(one))
    winners = {r.transaction_id: (r.batch_id, r.line_no, r.status) for r in one.collect()}
    assert winners == {"T1": (2, 1, "refunded"), "T2": (2, 2, None)}
    quarantine = spark.read.parquet(f"{root}/quarantine")
    assert quarantine.count() == 11


def test_audit_counts(spark):
    audit = {r.batch_id: r for r in landing.batch_audit(_lines(spark, ODD_LINES)).collect()}
    assert (audit[1].lines, audit[1].valid, audit[1].malformed, audit[1].new_ids, audit[1].repeat_ids) == (13, 2, 11, 2, 0)
    assert (audit[2].lines, audit[2].valid, audit[2].new_ids, audit[2].repeat_ids) == (2, 2, 0, 2)


def _many_lines(spark, batch, ids, status):
    # Invented sale lines for the test.
    rows = [(batch, i + 1, f'{{"transaction_id":"T{t}","payment":{{"amount":{t}.5,"status":"{status}"}}}}')
            for i, t in enumerate(ids)]
    return _lines(spark, rows)


def test_merge_rewrites_only_touched_buckets(spark, tmp_path):
    root = str(tmp_path / f"buckets-{uuid.uuid4().hex}")
    landing.merge_landing(_many_lines(spark, 1, range(200), "pending"), root, buckets=16)
    first, count = landing._bucket_map(spark, root, 1)
    assert len(first) == 16 and count == 16
    state = landing.merge_landing(_many_lines(spark, 2, [5], "completed"), root, buckets=99)  # count is kept
    second, count = landing._bucket_map(spark, root, 2)
    assert count == 16
    changed = [b for b in second if second[b] != first[b]]
    assert len(changed) == 1
    got = {r.transaction_id: r.status for r in state.collect()}
    assert len(got) == 200 and got["T5"] == "completed" and got["T6"] == "pending"


def test_stale_bucket_map_of_a_crashed_merge_is_ignored(spark, tmp_path):
    root = str(tmp_path / f"crash-{uuid.uuid4().hex}")
    landing.merge_landing(_many_lines(spark, 1, range(50), "pending"), root, buckets=8)
    # A merge that died after writing its bucket map but before its ledger entry.
    spark.createDataFrame([(0, f"{root}/data/missing/bucket=0", 8)], "bucket int, path string, buckets int").write.parquet(
        f"{root}/manifest/v=2")
    assert landing.read_current(spark, root).count() == 50
    replay = landing.merge_landing(_many_lines(spark, 2, range(40, 60), "completed"), root, buckets=8)
    got = {r.transaction_id: r.status for r in replay.collect()}
    assert len(got) == 60 and got["T45"] == "completed" and got["T10"] == "pending"
    assert landing.current_version(spark, root) == 2


def test_one_file_in_many_merges_and_a_restarted_stream_loses_no_line(spark, tmp_path):
    from lodestar.streaming.landing_upsert import start_landing_upsert

    # Invented sale lines of a single file, every fifth one broken, stored in parts.
    rows = [(1, n, f'{{"transaction_id":"T{n}"}}' if n % 5 else "broken") for n in range(1, 41)]
    source, root, checkpoint = (str(tmp_path / f"{name}-{uuid.uuid4().hex}") for name in ("source", "table", "checkpoint"))
    for part in range(4):
        _lines(spark, rows[part * 10:part * 10 + 10]).coalesce(1).write.mode("append").parquet(source)
        if part in (1, 3):  # the stream stops in between and starts again from its checkpoint
            start_landing_upsert(spark, source, root, checkpoint, max_files_per_trigger=1, buckets=4).awaitTermination()
    assert sorted(r.line_no for r in landing.read_current(spark, root).collect()) == [n for n in range(1, 41) if n % 5]
    landing.merge_landing(_lines(spark, rows), root)
    assert sorted(r.line_no for r in spark.read.parquet(f"{root}/quarantine").collect()) == list(range(5, 41, 5))
    assert landing.read_current(spark, root).count() == 32
