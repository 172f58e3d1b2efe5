"""Reports without a fixed SQL statement: checked by laws, brute force or bounds."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from lodestar.operators.sequences import sessionize_capped
from lodestar.plans import landing, sales
from tests.conftest import data_root, duck


def _tables(name):
    return os.path.join(data_root(), name)


def _capped_brute(times_by_user, gap=1800, cap=7200):
    out = {}
    for user, events in times_by_user.items():
        n, start, prev = -1, None, None
        for eid, sec in sorted(events, key=lambda x: x[1]):
            if prev is None or sec - prev > gap or sec - start > cap:
                if prev is None or sec != prev:
                    n += 1
                    start = sec
            prev = sec
            out[eid] = f"{user}--S{n}"
    return out


def test_capped_sessions_small_case(spark):
    base = dt.datetime(2025, 1, 1, 8, 0, 0)
    offsets = [0, 1000, 2000, 3000, 4000, 5000, 6000, 7000, 7200, 7201, 7300, 20000, 20000, 21801]
    rows = [(i, 1, base + dt.timedelta(seconds=s, microseconds=250)) for i, s in enumerate(offsets)]
    df = spark.createDataFrame(rows, "event_id long, user_id long, event_time timestamp_ntz")
    got = {r.event_id: r.session_id for r in sessionize_capped(df, "user_id", "event_time").collect()}
    expected = _capped_brute({1: [(i, s) for i, s in enumerate(offsets)]})
    assert got == expected
    assert got[8] == "1--S0" and got[9] == "1--S1" and got[12] == got[11]


def test_capped_sessions_long_unbroken_activity(spark):
    import random

    rnd = random.Random(5)
    base = dt.datetime(2025, 3, 1, 0, 0, 0)
    rows, by_user, eid = [], {}, 0
    for user, steps in ((7, 900), (8, 40), (9, 3)):
        sec = rnd.randint(0, 5000)
        for _ in range(steps):  # user 7 never pauses over 30 minutes for days: one long inactivity session
            sec += rnd.choice([0, 1, 7, 600, 1799, 1800, 1800, rnd.randint(0, 1800)])
            if user != 7 and rnd.random() < 0.1:
                sec += 1801
            rows.append((eid, user, base + dt.timedelta(seconds=sec, microseconds=rnd.randint(0, 999999))))
            by_user.setdefault(user, []).append((eid, sec))
            eid += 1
    df = spark.createDataFrame(rows, "event_id long, user_id long, event_time timestamp_ntz")
    expected = _capped_brute(by_user)
    assert len({v for k, v in expected.items() if v.startswith("7--")}) > 40
    assert {r.event_id: r.session_id for r in sessionize_capped(df, "user_id", "event_time").collect()} == expected


def test_approx_segments_only_differ_near_cuts(spark, sf001):
    approx = {r.customer_id: r for r in sales.customer_spend_segments(spark, sf001).collect()}
    exact = {r.customer_id: r for r in sales.customer_spend_segments_exact(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    differ = [k for k in approx if approx[k].segment != exact[k].segment]
    assert len(differ) <= max(3, len(approx) // 1000)


def test_parse_landing_json_flags_and_types(spark, sf001):
    df = landing.parse_landing_json(spark, sf001)
    assert df.schema["payment"].dataType.simpleString() == (
        "struct<method:string,amount:double,currency:string,status:string,"
        "details:struct<transaction_fee:double,tax:double>>")
    corrupt = df.filter("is_corrupt").filter(F.col("transaction_id").isNotNull()).count()
    assert corrupt == 0
    lines = duck(sf001).sql("SELECT count(*) FROM sales_landing").fetchall()[0][0]
    assert df.count() == lines
    valid = {(r.batch_id, r.line_no) for r in df.filter(~F.col("is_corrupt")).select("batch_id", "line_no").collect()}
    ingested = {(r.batch_id, r.line_no) for r in landing.landing_ingest_quarantine(spark, sf001).collect()}
    assert valid == ingested


def test_quality_checks_cover_all_rows(spark, odd):
    rows = {r.rule: r for r in sales.sales_quality_checks(spark, odd).collect()}
    total = duckdb.sql(f"SELECT count(*) FROM '{odd}/sales_records.parquet'").fetchall()[0][0]
    assert all(r.checked_rows == total for r in rows.values())
    assert rows["amount_non_negative"].failed_rows == duckdb.sql(
        f"SELECT count(*) FROM '{odd}/sales_records.parquet' WHERE payment.amount < 0").fetchall()[0][0]
    dups = duckdb.sql(f"""SELECT count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM
                           '{odd}/sales_records.parquet')) FROM '{odd}/sales_records.parquet'""").fetchall()[0][0]
    assert rows["exact_duplicate_rows"].failed_rows == dups


def test_masking_is_stable_and_hides_ids(spark, sf001):
    masked = sales.mask_customer_identifiers(spark, sf001)
    raw = sales._flat(spark, sf001)
    assert masked.count() == raw.count()
    assert masked.filter(F.col("city").isNotNull()).count() == 0
    ids = {r.customer_id for r in raw.select("customer_id").distinct().collect()}
    tokens = {r.customer_id for r in masked.select("customer_id").distinct().collect()}
    assert len(tokens) == len(ids) and not (tokens & ids)


def test_catalog_counts_every_row(spark, sf001):
    cat = sales.sales_metadata_catalog(spark, sf001)
    total = duckdb.sql(f"SELECT count(*) FROM '{sf001}/sales_records.parquet'").fetchall()[0][0]
    assert cat.agg(F.sum("rows")).first()[0] == total
    assert cat.filter(F.col("files") < 1).count() == 0


def test_window_analysis_running_total(spark, sf001):
    rows = sales.sales_window_analysis(spark, sf001).filter(F.col("country") == "Japan").orderBy("date_ts").collect()
    running = 0.0
    for r in rows:
        running += r.revenue or 0.0
        assert math.isclose(r.running_revenue, running, rel_tol=1e-9)
