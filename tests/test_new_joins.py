"""As-of joins, overlaps, subtotals, percentiles, comparisons, sketches and the clustered layout."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lodestar.context import fresh_dir, table
from lodestar.operators.compare import reconcile
from lodestar.operators.intervals import overlapping_pairs
from lodestar.operators.joins import as_of_join
from lodestar.operators.ranking import share_below
from lodestar.plans import activity, flights, sales, sales_layout
from tests.conftest import assert_same, data_root, duck, rows_of, sql_rows

CASES = [
    (flights.aircraft_double_bookings, flights.AIRCRAFT_DOUBLE_BOOKINGS_SQL),
    (sales.sales_subtotals, sales.SALES_SUBTOTALS_SQL),
    (sales.customer_spend_percentile, sales.CUSTOMER_SPEND_PERCENTILE_SQL),
    (sales_layout.sales_clustered_layout, sales_layout.SALES_CLUSTERED_LAYOUT_SQL),
]
T0 = dt.datetime(2025, 1, 1)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, query, sql, dataset):
    tables = os.path.join(data_root(), dataset)
    df = query(spark, tables)
    assert_same(rows_of(df), sql_rows(duck(tables), sql, df.columns))


def test_as_of_join_with_one_heavy_key(spark):
    # Invented events, most of them of one user, and versions at odd and equal times.
    rng = np.random.default_rng(1)
    at = lambda n: T0 + dt.timedelta(minutes=int(n))
    left = [(i, None if i % 50 == 0 else int(rng.choice([1, 1, 1, 2, 3])), None if i % 70 == 0 else at(rng.integers(0, 9000)))
            for i in range(600)]
    right = [(int(rng.integers(1, 3)), at(rng.integers(-500, 9000)), n) for n in range(80)] + [(None, T0, -1), (1, None, -2)]
    got = as_of_join(spark.createDataFrame(left, "id int, k int, t timestamp_ntz"),
                     spark.createDataFrame(right, "k int, since timestamp_ntz, version int"), "k", "t", "since", ["since", "version"],
                     bucket_micros=3_600_000_000).collect()
    assert sorted(r.id for r in got) == list(range(600))
    for r in got:
        known = [(since, version) for k, since, version in right if k is not None and k == r.k and since and r.t and since <= r.t]
        assert r.since == max((s for s, _ in known), default=None) and (not known or (r.since, r.version) in known)


def test_overlaps_of_long_and_short_intervals(spark):
    # Invented intervals from a minute to months, many with equal ends and starts.
    rng = np.random.default_rng(2)
    rows = []
    for i in range(300):
        start = int(rng.integers(0, 500)) * 10
        rows.append((i, int(i % 3 == 0), T0 + dt.timedelta(minutes=start),
                     T0 + dt.timedelta(minutes=start + int(rng.choice([-5, 0, 1, 10, 10, 60, 1000, 100_000])))))
    got = overlapping_pairs(spark.createDataFrame([*rows, (999, 0, T0, None)], "id int, k int, s timestamp_ntz, e timestamp_ntz"),
                            "k", "id", "s", "e").collect()
    good = [r for r in rows if r[3] > r[2]]
    expected = {(a[0], b[0], a[1], max(a[2], b[2]), min(a[3], b[3])) for a in good for b in good
                if a[0] < b[0] and a[1] == b[1] and a[2] < b[3] and b[2] < a[3]}
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_share_below_with_ties_and_nulls(spark):
    rows = [(g, v) for g in ("a", "b", None) for v in (1, 1, 2, 5, 5, 5, None, 9)]
    frame = spark.createDataFrame(rows, "g string, v int")
    for group in (None, "g"):
        for r in share_below(frame, "v", group).collect():
            among = [v for g, v in rows if v is not None and (group is None or g == r.g)]
            assert r.share_below == (None if r.v is None else sum(v < r.v for v in among) / len(among))


def test_reconcile_counts_copies(spark):
    source, delivered = [(1, None)] * 3 + [(2, "x"), (3, "y")], [(1, None), (3, "y"), (4, "z"), (2, "X"), (2, "x")]
    frames = [spark.createDataFrame(rows, "a int, b string") for rows in (source, delivered)]
    counts = [Counter(source), Counter(delivered)]
    expected = {(*k, *[c[k] for c in counts], counts[1][k] - counts[0][k]) for k in set(source + delivered)
                if counts[0][k] != counts[1][k]}
    assert {tuple(r) for r in reconcile(*frames).collect()} == expected
    assert {(*r[:2], r[3], r[2], -r[4]) for r in reconcile(*frames[::-1]).collect()} == expected
    assert reconcile(frames[0], frames[0]).count() == 0


def test_active_users_from_daily_sketches(spark, sf001):
    events = table(spark, sf001, "web_events")
    days = {}
    for r in events.select(F.to_date("event_time").alias("d"), "user_id").distinct().collect():
        days.setdefault(r.d, set()).add(r.user_id)
    path = fresh_dir(spark, "sketches")
    for part in (0, 1, 1):  # the second half late, and delivered twice
        sketches = activity.update_daily_sketches(events.filter(F.col("event_id") % 2 == part), path)
    for length, found in ((28, activity.active_users_28_days(spark, sf001)), (3, activity.active_users(sketches, 3))):
        got = {r.day: r.approx_users for r in found.collect()}
        first, last = min(days), max(days)
        assert sorted(got) == [first + dt.timedelta(n) for n in range((last - first).days + 1)]
        for day, estimate in got.items():
            exact = len(set().union(*[days.get(day - dt.timedelta(n), set()) for n in range(length)]) - {None})
            assert abs(estimate - exact) <= max(1, 0.05 * exact)


def test_clustered_files_are_even_and_mostly_skipped(spark, sf001):
    import pyarrow.dataset as ds

    flat = sales.flatten_sales(table(spark, sf001, "sales_records"))
    path = fresh_dir(spark, "clustered")
    sales_layout.write_clustered(flat, ("date", "customer_id"), path, file_rows=250)
    assert rows_of(spark.read.parquet(path)) == rows_of(flat)
    files = list(ds.dataset(path.removeprefix("file:"), format="parquet").get_fragments())
    sizes = [f.count_rows() for f in files]
    assert len(files) > 40 and max(sizes) < 3 * np.mean(sizes)

    def read(columns):
        kept = 0
        for f in files:
            group = f.metadata.row_group(0)
            stats = {group.column(i).path_in_schema: group.column(i).statistics for i in range(group.num_columns)}
            kept += all(stats[c].has_min_max and stats[c].min <= high and stats[c].max >= low for c, (low, high) in columns.items())
        return kept / len(files)

    month, customer = {"date": ("2025-03-01", "2025-03-31")}, {"customer_id": ("CUST-2000", "CUST-2000")}
    assert read(month) < 0.4 and read(customer) < 0.4 and read(month | customer) < 0.15
