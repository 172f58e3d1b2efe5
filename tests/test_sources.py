"""File readers and writers: exact round trips on small built rows."""

from __future__ import annotations

import json
import os

from lodestar.sources.files import read_csv, read_json, read_json_files, read_parquet, write_csv, write_json, write_parquet


def test_multiline_json_array_gives_one_row_per_element(spark, tmp_path):
    path = tmp_path / "doc.json"
    doc = [{"id": 1, "tags": [1, 2]}, {"id": 2, "tags": []}, {"id": 3, "nested": {"a": "x"}}]
    path.write_text(json.dumps(doc, indent=2))
    rows = sorted(read_json(spark, str(path), multiline=True).collect(), key=lambda r: r.id)
    assert [r.id for r in rows] == [1, 2, 3]
    assert rows[0].tags == [1, 2] and rows[2].nested.a == "x"


def test_json_lines_round_trip_with_declared_schema(spark, tmp_path):
    df = spark.createDataFrame([(1, "a", [1.5, None]), (2, None, [])], "id long, s string, v array<double>")
    out = str(tmp_path / "lines")
    write_json(df, out)
    back = read_json(spark, out, schema=df.schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_csv_round_trip_text_and_inferred(spark, tmp_path):
    df = spark.createDataFrame([(1, " padded ", 2.5), (2, "", None)], "id long, s string, x double")
    out = str(tmp_path / "csv")
    write_csv(df, out, single_file=True)
    assert len([f for f in os.listdir(out) if f.endswith(".csv")]) == 1
    text = read_csv(spark, out)
    assert {f.dataType.simpleString() for f in text.schema.fields} == {"string"}
    assert sorted(r.s for r in text.collect() if r.s is not None) == [" padded "]
    inferred = read_csv(spark, out, infer=True)
    assert dict((f.name, f.dataType.simpleString()) for f in inferred.schema.fields)["id"] == "int"


def test_partitioned_parquet_read_one_folder_keeps_partition_columns(spark, tmp_path):
    df = spark.createDataFrame([(1, "US", "Books"), (2, "US", "Home"), (3, "JP", "Books")],
                               "id long, country string, category string")
    out = str(tmp_path / "flat")
    write_parquet(df, out, ("country", "category"))
    one = read_parquet(spark, f"{out}/country=US", base_path=out)
    assert sorted((r.id, r.country, r.category) for r in one.collect()) == [(1, "US", "Books"), (2, "US", "Home")]
    assert read_parquet(spark, out).count() == 3


def test_csv_keeps_microseconds_quotes_and_line_breaks(spark, tmp_path):
    import datetime as dt

    from lodestar.sources.files import read_csv, write_csv

    rows = [(1, dt.datetime(2025, 1, 2, 3, 4, 5, 678901), 'two\nlines, "quoted" \\'), (2, dt.datetime(2025, 1, 2), " x ")]
    df = spark.createDataFrame(rows, "id long, at timestamp_ntz, note string")
    write_csv(df, str(tmp_path / "out"))
    assert sorted(tuple(r) for r in read_csv(spark, str(tmp_path / "out"), df.schema, multi_line=True).collect()) == rows


def test_json_files_of_each_form(spark, tmp_path):
    # Invented files; some are deliberately broken.
    files = [('{"id":1}\n{"id":2}\n\n{"id":null}', [1, 2, None]), ('\n  {"id":3}\n{"id":3}', [3, 3]), ('[{"id":4},{"id":5}]', [4, 5]),
             ('\n [\n{\n"id":6\n}\n,\n{"id":7}]', [6, 7]), ('[\n{\n"id":\n8}\n]', [8]), ("[\n]", []), ("", []),
             ('x\n{"id":9}', [9, None]), ('[\n{"id":10},\n{"id"', [None]), ('[\n{"id":11,"a":1,"a":2}\n]', [11]), ('"text"\n{"id":12}', [12, None])]
    for i, (text, ids) in enumerate(files):
        path = tmp_path / f"part {i}%20.json"
        path.write_text(text)
        assert sorted((r.id for r in read_json_files(spark, str(path), "id long").collect()), key=str) == ids


def test_json_files_are_not_searched_to_find_their_form(spark, tmp_path, monkeypatch):
    (tmp_path / "lines.json").write_text('{"id":1}\n{"id":2}')
    (tmp_path / "array.json").write_text('[\n{"id":3}]')
    monkeypatch.delattr(type(spark.read), "text")
    assert sorted(r.id for r in read_json_files(spark, str(tmp_path), "id long").collect()) == [1, 2, 3]
