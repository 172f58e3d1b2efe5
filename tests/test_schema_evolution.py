"""Fields of landed sales against a walk over the parsed JSON."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from lodestar.context import fresh_dir, table
from lodestar.plans import schema_evolution as evolution
from tests.conftest import data_root
from tests.test_landing import _lines

KINDS = {dict: "object", list: "array", str: "string", bool: "boolean", int: "number", float: "number", type(None): "null"}


def _plain(lines):
    found = {}
    for batch, value in lines:
        try:
            sale = json.loads(value)
        except (TypeError, ValueError):
            continue
        if not isinstance(sale, dict) or not isinstance(sale.get("transaction_id"), str) or not sale["transaction_id"]:
            continue
        todo = [("", sale)]
        while todo:
            prefix, value = todo.pop()
            for key, member in value.items():
                kinds, batches = found.setdefault(prefix + key, (set(), []))
                kinds.add(KINDS[type(member)])
                batches.append(batch)
                if isinstance(member, dict):
                    todo.append((f"{prefix}{key}.", member))
    return {f: (sorted(k), len(b), min(b), max(b), f in evolution.DECLARED) for f, (k, b) in found.items()}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_landed_fields(spark, dataset):
    tables = os.path.join(data_root(), dataset)
    lines = [(r.batch_id, r.value) for r in table(spark, tables, "sales_landing").collect()]
    got = evolution.landing_schema_evolution(spark, tables).collect()
    assert {r.field: tuple(r)[1:] for r in got} == _plain(lines) and len(got) == len({r.field for r in got})


def test_new_fields_are_kept_and_null_before(spark):
    # Invented sale lines whose fields grow, go deeper and change their kind.
    rows = [(1, 1, '{"transaction_id":"A","payment":{"amount":1}}'), (1, 2, "broken"),
            (2, 1, ' { "gift" : {"wrap":{"paper":{"colour":"red"}}, "note":null}, "transaction_id":"B","payment":{"amount":"2"}}'),
            (3, 1, '{"transaction_id":"C","gift":true,"tags":["x",{"y":1}],"payment":{"amount":null,"details":{}}}')]
    root = fresh_dir(spark, "evolved")
    lines = _lines(spark, rows)
    evolution.take_lines(lines.filter("batch_id = 1"), root)
    evolution.take_lines(lines.filter(F.col("batch_id").isin(1, 3)), root)
    got = {r.field: tuple(r)[1:] for r in evolution.take_lines(lines, root).collect()}
    assert got == _plain([(b, v) for b, _, v in rows])
    sales = {r.transaction_id: r.asDict() for r in evolution.read_evolved_sales(spark, root).collect()}
    assert [sales[t]["gift.wrap.paper.colour"] for t in "ABC"] == [None, "red", None]
    assert [sales[t]["gift"] for t in "ABC"] == [None, None, "true"] and sales["C"]["tags"] == '["x",{"y":1}]'
    assert sales["B"]["payment"]["amount"] == 2.0 and spark.read.parquet(f"{root}/quarantine").count() == 1


def test_lines_are_stored_once_while_walked(spark, monkeypatch):
    # Invented sale lines: one is as deep as declared sales, one is malformed, one is null.
    lines = _lines(spark, [(1, 1, '{"transaction_id":"A","product":{"specifications":{"dimensions":{"length":1}}}}'), (1, 2, "{"), (1, 3, None)])
    stored, checkpoint = [], type(lines).checkpoint
    monkeypatch.setattr(type(lines), "checkpoint", lambda df, *a: stored.append(1) or checkpoint(df, *a))
    root = fresh_dir(spark, "evolved")
    assert evolution.take_lines(lines, root).count() == 5 and len(stored) == 1
    assert sorted(r.line_no for r in spark.read.parquet(f"{root}/quarantine").filter("value is null or value = '{'").collect()) == [2, 3]


def test_objects_deeper_than_declared_ones(spark):
    # Invented sale lines with objects in objects, some of them empty.
    deep = '{"transaction_id":"A","a":{"b":{"c":{"d":{"e":{"f":{"g":1},"h":{}}}}}}}'
    rows = [(1, 1, deep), (2, 1, '{"transaction_id":"B","a":{}}')]
    got = {r.field: tuple(r)[1:] for r in evolution.take_lines(_lines(spark, rows), fresh_dir(spark, "evolved")).collect()}
    assert got == _plain([(b, v) for b, _, v in rows])
