"""Reporting-tree operators against a plain Python walk of the same links."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from lodestar.operators.hierarchy import reporting_chains, subtree_counts
from lodestar.plans import staff
from tests.conftest import data_root


def _brute(links: dict[int, int | None]):
    depth, top, below = {}, {}, {}
    for e in links:
        seen = [e]
        cur = e
        while True:
            up = links.get(cur)
            if up is None or up in seen:
                break
            seen.append(up)
            cur = up
            if up not in links:
                break
        depth[e] = len(seen) - 1
        top[e] = seen[-1]
        for anc in seen[1:]:
            below.setdefault(anc, set()).add(e)
    return depth, top, below


def _links_from_rows(rows):
    out = {}
    for e, m in rows:
        if m is not None:
            out[e] = m if out.get(e) is None else min(out[e], m)
        else:
            out.setdefault(e, None)
    return out


def _check(spark, rows):
    df = spark.createDataFrame(rows, "employee_id long, manager_id long")
    links = _links_from_rows(rows)
    depth, top, below = _brute(links)
    got = {r.employee_id: (r.depth, r.top_manager_id) for r in reporting_chains(df).collect()}
    assert got == {e: (depth[e], top[e]) for e in links}
    named = {m for m in links.values() if m is not None}
    direct = {m: sum(1 for e, v in links.items() if v == m and e != m) for m in named}
    got_totals = {r.manager_id: (r.direct_reports, r.total_reports) for r in subtree_counts(df).collect()}
    assert got_totals == {m: (direct[m], len(below.get(m, ()))) for m in named}


def test_tree_with_absent_manager_cycle_and_two_managers(spark):
    rows = [
        (1, None), (2, 1), (3, 1), (4, 2), (5, 4), (6, 5),   # a chain of depth 4
        (7, 99), (8, 7),                                      # 99 is not on staff
        (10, 11), (11, 12), (12, 10), (13, 12), (14, 13),     # a cycle with a tail
        (20, 21), (20, 22), (21, None), (22, None),           # two managers: the smaller wins
        (30, 30),                                             # manages itself
    ]
    _check(spark, rows)


def test_only_roots(spark):
    _check(spark, [(1, None), (2, None)])


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_staff_tables_match_walk(spark, dataset):
    tables = os.path.join(data_root(), dataset)
    raw = pd.read_parquet(os.path.join(tables, "staff.parquet")).drop_duplicates()
    rows = []
    for e, m in zip(raw["employee_id"], raw["manager_id"]):
        mgr = int(m) if isinstance(m, str) and m.isdigit() else None
        rows.append((int(e), mgr))
    links = _links_from_rows(rows)
    depth, top, below = _brute(links)
    got = {r.employee_id: (r.depth, r.top_manager_id)
           for r in staff.staff_reporting_depth(spark, tables).collect()}
    assert got == {e: (depth[e], top[e]) for e in links}
    named = {m for m in links.values() if m is not None}
    got_totals = {r.manager_id: r.total_reports for r in staff.manager_total_reports(spark, tables).collect()}
    assert got_totals == {m: len(below.get(m, ())) for m in named}
