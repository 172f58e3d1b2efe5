"""Top-winner picks and the checked broadcast, against brute force on small built rows."""

from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql import functions as F

from lodestar.operators.ranking import top_winner


def _brute_winner(rows, weighted):
    scores = defaultdict(lambda: None)
    for group, attr, weight in rows:
        if attr is None:
            continue
        key = (group, attr)
        add = (weight if weighted else 1)
        if add is None:
            scores.setdefault(key, None)
            continue
        scores[key] = add if scores[key] is None else scores[key] + add
    best = {}
    for (group, attr), score in scores.items():
        cur = best.get(group)
        rank = (score is None, -(score or 0), attr)
        if cur is None or rank < cur[0]:
            best[group] = (rank, attr, score)
    return sorted(((g, a, s) for g, (_, a, s) in best.items()), key=repr)


def test_top_winner_counts_ties_and_nulls(spark):
    rows = [
        ("US", "b", 1), ("US", "a", 1), ("US", "b", 1), ("US", "a", 1),  # tie on count: smallest attr wins
        ("UK", "z", 1), ("UK", None, 1), ("UK", None, 1),                  # null attr never wins
        (None, "q", 1), (None, "q", 1), (None, "p", 1),                    # a null group is a group
    ]
    df = spark.createDataFrame(rows, "g string, a string, w long")
    got = sorted(((r["g"], r["a"], r["score"]) for r in top_winner(df, ["g"], "a").collect()), key=repr)
    assert got == sorted([(None, "q", 2), ("UK", "z", 1), ("US", "a", 2)], key=repr)


def test_top_winner_weighted_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    for _ in range(600):
        group = rnd.choice(["A", "B", "C", None])
        attr = rnd.choice(["x", "y", "z", "w", None])
        weight = rnd.choice([1, 2, 3, 5, None])
        rows.append((group, attr, weight))
    rows += [("H", "hot", 1)] * 400 + [("H", "cold", 2)] * 200  # one group with most rows; exact tie 400 = 400
    df = spark.createDataFrame(rows, "g string, a string, w long").repartition(7)
    got = sorted(((r["g"], r["a"], r["score"]) for r in top_winner(df, ["g"], "a", F.col("w")).collect()), key=repr)
    assert got == _brute_winner(rows, weighted=True)
    assert ("H", "cold", 400) in got


def test_top_winner_plan_limits_before_shuffle(spark):
    df = spark.createDataFrame([("g", "a")], "g string, a string")
    plan = top_winner(df, ["g"], "a")._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_direct_transitions_match_walk_with_heavy_key(spark):
    import datetime as dt

    from lodestar.operators.sequences import direct_transitions

    rnd = random.Random(11)
    rows = []
    for key in range(40):
        n = 400 if key == 0 else rnd.randint(0, 6)  # key 0 owns most rows, over many years
        for i in range(n):
            day = dt.date(2000, 1, 1) + dt.timedelta(days=rnd.randint(0, 9000))
            rows.append((key, day, rnd.choice(["a", "b", "c"]), i))
    df = spark.createDataFrame(rows, "k long, d date, s string, i long")
    got = {r["k"] for r in direct_transitions(df, "k", [F.col("d"), F.col("i")], F.col("s"), "a", "b",
                                              F.year("d")).collect()}
    expected = set()
    by_key = defaultdict(list)
    for k, d, s, i in rows:
        by_key[k].append((d, i, s))
    for k, items in by_key.items():
        items.sort()
        if any(x[2] == "a" and y[2] == "b" for x, y in zip(items, items[1:])):
            expected.add(k)
    assert got == expected
    assert 0 in got
