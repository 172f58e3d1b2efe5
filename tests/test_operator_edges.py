"""Operators on small hand-built rows: boundaries, ties, nulls and empty groups, with expected
values worked out by hand, plus brute-force comparisons on random rows."""

from __future__ import annotations

import datetime as dt
import math
import random
from decimal import Decimal

from lodestar.operators.aggregates import exact_discrete_quantiles, max_unique_value, net_balance, word_count
from lodestar.operators.cleaning import impute_group_mean, outside_business_hours
from lodestar.operators.intervals import peak_concurrency
from lodestar.operators.joins import k_combinations
from lodestar.operators.ranking import flag_group_best, top_distinct_per_group
from lodestar.operators.reshape import repeat_rows
from lodestar.operators.sequences import sessionize

T0 = dt.datetime(2025, 3, 3, 8, 0, 0)


def _at(minutes: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def _intervals(spark, pairs):
    return spark.createDataFrame([(s, e) for s, e in pairs], "s timestamp_ntz, e timestamp_ntz")


def test_peak_concurrency_half_open_and_closed(spark):
    pairs = [(_at(0), _at(60)), (_at(60), _at(120)), (_at(30), _at(90)), (_at(90), _at(105)),
             (_at(10), None), (_at(50), _at(40))]  # an open interval and a reversed one take no part
    df = _intervals(spark, pairs)
    assert peak_concurrency(df, "s", "e").first()["peak"] == 2
    assert peak_concurrency(df, "s", "e", closed=True).first()["peak"] == 3


def test_peak_concurrency_empty_input_is_zero(spark):
    assert peak_concurrency(_intervals(spark, [(_at(5), None)]), "s", "e").first()["peak"] == 0


def test_peak_concurrency_matches_brute_force_across_days(spark):
    rnd = random.Random(3)
    pairs = []
    for _ in range(300):
        start = rnd.randint(0, 4 * 24 * 60)
        pairs.append((start, start + rnd.choice([15, 60, 240, 900, 1500])))
    df = _intervals(spark, [(_at(s), _at(e)) for s, e in pairs])
    half_open = max(sum(1 for s, e in pairs if s <= t < e) for t, _ in pairs)
    closed = max(sum(1 for s, e in pairs if s <= t <= e) for t, _ in pairs)
    assert peak_concurrency(df, "s", "e", bucket_micros=3_600_000_000).first()["peak"] == half_open
    assert peak_concurrency(df, "s", "e", closed=True, bucket_micros=3_600_000_000).first()["peak"] == closed


def test_net_balance_missing_side(spark):
    rows = [(1, "credit", Decimal("10.50")), (1, "debit", Decimal("3.25")), (2, "credit", Decimal("5.00")),
            (3, "debit", Decimal("2.00")), (3, "debit", None)]
    df = spark.createDataFrame(rows, "k long, kind string, amt decimal(12,2)")
    strict = {r.k: r.total for r in net_balance(df, "k", "kind", "amt").collect()}
    signed = {r.k: r.total for r in net_balance(df, "k", "kind", "amt", missing_as_zero=True).collect()}
    assert strict == {1: Decimal("7.25"), 2: None, 3: None}
    assert signed == {1: Decimal("7.25"), 2: Decimal("5.00"), 3: Decimal("-2.00")}


def test_word_count_keeps_first_letter_run_of_each_piece(spark):
    df = spark.createDataFrame([("Ships  leave; ships' bells",), ("7 bells",), ("co-op BELLS",), (None,)], "value string")
    got = {r.word: r["count"] for r in word_count(df, "value").collect()}
    assert got == {"ships": 2, "leave": 1, "bells": 3, "co": 1}


def test_repeat_rows_counts(spark):
    df = spark.createDataFrame([(1, 3), (2, 0), (3, -1), (4, None), (5, 1)], "id long, n long")
    assert sorted(r.id for r in repeat_rows(df, ["id"], "n").collect()) == [1, 1, 1, 5]


def test_sessionize_gap_boundaries_and_shared_instants(spark):
    secs = [0.9, 1800.5, 1800.5, 1800.5 + 1801, 1800.5 + 1801 + 1800]  # 1800 s apart joins, 1801 s splits
    rows = [(i, 1, T0 + dt.timedelta(seconds=s)) for i, s in enumerate(secs)] + [(9, None, T0)]
    df = spark.createDataFrame(rows, "event_id long, user_id long, event_time timestamp_ntz")
    got = {r.event_id: r.session_id for r in sessionize(df, "user_id", "event_time").collect()}
    assert got == {0: "1--S0", 1: "1--S0", 2: "1--S0", 3: "1--S1", 4: "1--S1"}


def test_outside_business_hours_minute_precision(spark):
    times = {
        1: "2022-12-01 16:00:59",  # Thursday, still inside
        2: "2022-12-01 16:01:00",  # after hours
        3: "2022-12-01 08:59:59",  # before hours
        4: "2022-12-01 09:00:00",  # inside
        5: "2022-12-03 10:00:00",  # Saturday
        6: "2022-12-26 10:00:00",  # holiday
        7: "2022-11-30 20:00:00",  # other month
        8: "2023-01-01 10:00:00",  # other month
    }
    df = spark.createDataFrame([(k, dt.datetime.fromisoformat(v)) for k, v in times.items()],
                               "id long, ts timestamp_ntz")
    assert sorted(r.id for r in outside_business_hours(df, "ts", 2022, 12).collect()) == [2, 3, 5, 6]


def test_flag_group_best_ties_nulls_and_bad_durations(spark):
    rows = [("A", "r1", 100, "2:30"), ("A", "r2", 100, "3:00"), ("A", "r3", None, "1:00"),
            ("A", "r4", 120, "7h05"), ("B", "r5", None, None)]
    df = spark.createDataFrame(rows, "route string, leg string, price long, dur string")
    got = {r.leg: (r.cheapest, r.fastest) for r in flag_group_best(df, ["route"], "price", "dur").collect()}
    assert got == {"r1": ("Yes", "No"), "r2": ("Yes", "No"), "r3": ("No", "Yes"), "r4": ("No", "No"),
                   "r5": ("No", "No")}


def test_max_unique_value_one_row_even_when_none_qualifies(spark):
    df = spark.createDataFrame([(5,), (5,), (3,), (None,)], "v long")
    assert [r.v for r in max_unique_value(df, "v").collect()] == [3]
    only_ties = spark.createDataFrame([(5,), (5,)], "v long")
    assert [r.v for r in max_unique_value(only_ties, "v").collect()] == [None]


def test_top_distinct_per_group_null_ranks_last(spark):
    rows = [("X", 100), ("X", 100), ("X", 90), ("X", None), ("Y", 50), ("Y", 70), ("Y", 60), ("Y", 40)]
    df = spark.createDataFrame(rows, "dept string, sal long")
    got = sorted((r.dept, r.sal, r["rank"]) for r in top_distinct_per_group(df, "dept", "sal").collect()
                 if r.sal is not None)
    nulls = [(r.dept, r["rank"]) for r in top_distinct_per_group(df, "dept", "sal").collect() if r.sal is None]
    assert got == [("X", 90, 2), ("X", 100, 1), ("Y", 50, 3), ("Y", 60, 2), ("Y", 70, 1)]
    assert nulls == [("X", 3)]


def test_k_combinations_count_and_order(spark):
    df = spark.createDataFrame([("d", 4), ("b", 2), ("a", 1), ("c", 3), ("a", 1)], "name string, cost long")
    got = sorted((r.dept_1, r.dept_2, r.dept_3, r.total_cost) for r in k_combinations(df, "name", "cost").collect())
    assert got == [("a", "b", "c", 6), ("a", "b", "d", 7), ("a", "c", "d", 8), ("b", "c", "d", 9)]


def test_impute_group_mean_rounds_half_up_and_keeps_null_groups(spark):
    rows = [(1, "g1", 0.125), (2, "g1", 0.125), (3, "g1", None), (4, "g2", None), (5, None, None),
            (6, None, 7.0)]
    df = spark.createDataFrame(rows, "id long, g string, v double")
    got = {r.id: r.v for r in impute_group_mean(df, "g", "v").collect()}
    assert got == {1: 0.125, 2: 0.125, 3: 0.13, 4: None, 5: None, 6: 7.0}
    assert impute_group_mean(df, "g", "v").count() == len(rows)


def test_sessionize_keeps_order_when_split_over_buckets(spark):
    rnd = random.Random(9)
    rows, secs = [], []
    t = 0
    for i in range(500):
        t += rnd.choice([0, 5, 600, 1800, 1801, 5000])
        rows.append((i, 1, T0 + dt.timedelta(seconds=t)))
        secs.append(t)
    df = spark.createDataFrame(rows, "event_id long, user_id long, event_time timestamp_ntz")
    got = {r.event_id: r.session_id for r in sessionize(df, "user_id", "event_time", bucket_seconds=600).collect()}
    n, expected = -1, {}
    for i, s in enumerate(secs):
        if i == 0 or s - secs[i - 1] > 1800:
            n += 1
        expected[i] = f"1--S{n}"
    assert got == expected


def test_same_day_activity_counts_orders_once_per_session_or_per_day(spark):
    from lodestar.operators.joins import same_day_activity

    noon, next_day = dt.datetime(2025, 8, 30, 12), dt.datetime(2025, 8, 31, 0, 0, 1)
    rows = [("ann", noon, "begin", None, None), ("ann", noon, "begin", None, None), ("ann", noon, "buy", "a", 7.25),
            ("ann", next_day, "buy", "b", 50.0),   # no session on that day
            ("bob", noon, "begin", None, None),    # no order
            ("cyd", next_day, "begin", None, None), ("cyd", next_day, "buy", "c", 1.5), ("cyd", next_day, "buy", "d", None)]
    df = spark.createDataFrame(rows, "who string, at timestamp_ntz, what string, oid string, paid double")
    args = ("who", "at", "what", "begin", "buy", "oid", "paid")
    once = {r.who: (r.total_orders, r.total_order_value) for r in same_day_activity(df, *args).collect()}
    each = {r.who: (r.total_orders, r.total_order_value)
            for r in same_day_activity(df, *args, dedupe_sessions=False).collect()}
    assert once == {"ann": (1, 7.25), "cyd": (2, 1.5)} and each == {"ann": (2, 14.5), "cyd": (2, 1.5)}


def test_label_extremes_highest_wins_when_all_equal(spark):
    from lodestar.operators.joins import label_extremes

    df = spark.createDataFrame([(1, 50), (2, 50), (3, None)], "id long, salary long")
    got = {r.id: r.salary_type for r in label_extremes(df, "salary").collect()}
    assert got == {1: "Highest Salary", 2: "Highest Salary", 3: None}


def test_group_and_global_maxima_keep_ties_and_skip_all_null_groups(spark):
    from lodestar.operators.ranking import global_max_rows, group_max_rows

    rows = [("p", "north", -4), ("q", "north", -9), ("r", "south", None), ("s", "east", 3), ("t", "east", 3), ("u", None, 2)]
    df = spark.createDataFrame(rows, "site string, region string, level long")
    assert sorted(r.site for r in group_max_rows(df, "region", "level").collect()) == ["p", "s", "t", "u"]
    assert sorted(r.site for r in global_max_rows(df, "level").collect()) == ["s", "t"]


def test_latest_per_key_null_order_never_wins(spark):
    from lodestar.operators.cleaning import latest_per_key

    rows = [(1, "a", dt.date(2023, 6, 1)), (1, "b", dt.date(2023, 6, 15)), (1, "c", None), (2, "d", None)]
    df = spark.createDataFrame(rows, "user_id long, name string, created date")
    got = {r.user_id: r.name for r in latest_per_key(df, "user_id", "created").collect()}
    assert got[1] == "b" and 2 in got


def test_moving_average_rows_versus_calendar_days(spark):
    from lodestar.operators.sequences import moving_average

    rows = [("k", "2025-01-01", 10.0), ("k", "2025-01-02", 20.0), ("k", "2025-01-10", 30.0), ("k", "bad", 99.0)]
    df = spark.createDataFrame(rows, "key string, date string, v double")
    by_rows = {r.date: r.avg_v for r in moving_average(df, ["key"], "date", {"avg_v": "v"}, n=2).collect()}
    by_days = {r.date: r.avg_v for r in moving_average(df, ["key"], "date", {"avg_v": "v"}, n=2,
                                                        calendar=True).collect()}
    assert by_rows == {"2025-01-01": 10.0, "2025-01-02": 15.0, "2025-01-10": 25.0}
    assert by_days == {"2025-01-01": 10.0, "2025-01-02": 15.0, "2025-01-10": 30.0}


def test_punch_hours_pairs_with_previous_punch_of_any_flag(spark):
    from lodestar.operators.sequences import punch_hours

    h = dt.timedelta(hours=1)
    base = dt.datetime(2025, 2, 3, 8, 0, 0)
    rows = [(1, base, "I"), (1, base + 4 * h, "O"), (1, base + 5 * h, " i"), (1, base + 7 * h, "O"),
            (1, base + 8 * h, "O"),                      # two outs in a row: the second pairs with the first
            (1, base + 8 * h, "O"),                      # a double tap counts once
            (2, base, "I"),                              # only an in punch
            (3, base, "O")]                              # a lone out punch has nothing before it
    df = spark.createDataFrame(rows, "emp long, t timestamp_ntz, flag string")
    got = {r.emp: r.total_time for r in punch_hours(df, "emp", "t", "flag").collect()}
    assert got == {1: 7.0, 2: 0.0, 3: None}


def test_aligned_arrays_stay_aligned_with_null_fields(spark):
    from lodestar.operators.reshape import aligned_arrays

    rows = [(1, 3, "c", None), (1, 1, "a", 1.5), (1, 2, None, 2.5), (2, 1, "z", None)]
    df = spark.createDataFrame(rows, "k long, pos long, s string, v double")
    got = {r.k: (r.ss, r.vs) for r in aligned_arrays(df, "k", ["pos"], {"ss": "s", "vs": "v"}).collect()}
    assert got == {1: (["a", None, "c"], [1.5, 2.5, None]), 2: (["z"], [None])}


def test_conversation_context_skips_blank_user_turns_but_keeps_them_in_history(spark):
    from lodestar.operators.reshape import conversation_context

    # Made-up chat turns for the test.
    rows = [(1, 0, "system", "be brief"), (1, 1, "user", "hi"), (1, 2, "assistant", "hello"),
            (1, 3, "user", "   "), (1, 4, "user", "bye"), (2, 0, "user", None)]
    df = spark.createDataFrame(rows, "conv long, turn long, role string, content string")
    got = {(r.conv, r.turn): [(m.role, m.content) for m in r.messages]
           for r in conversation_context(df, "conv", "turn", "role", "content").collect()}
    assert got == {(1, 1): [("system", "be brief"), ("user", "hi")],
                   (1, 4): [("system", "be brief"), ("user", "hi"), ("assistant", "hello"), ("user", "   "),
                            ("user", "bye")]}


def test_exact_quantiles_with_heavy_ties(spark):
    values = [5.0] * 900 + [float(v) for v in range(100)] + [None] * 7
    df = spark.createDataFrame([(v,) for v in values], "v double")
    known = sorted(v for v in values if v is not None)
    probs = [0.001, 0.005, 0.4, 0.905, 0.906, 0.95, 1.0]
    assert exact_discrete_quantiles(df, "v", probs) == [known[math.ceil(p * 1000 - 1e-9) - 1] for p in probs]
    assert exact_discrete_quantiles(df.filter("v is null"), "v", [0.5, 0.9]) == [None, None]
