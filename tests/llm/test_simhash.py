"""SimHash groups against a plain comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from lodestar.context import table
from lodestar.llm import simhash


def _plain_fingerprint(text: str | None, n: int = 3) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + n]).encode(), 42) for i in range(max(1, len(words) - n + 1))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _plain_groups(prints: list[tuple[int, int]], distance: int) -> dict[int, int]:
    group = {i: i for i, _ in prints}
    changed = True
    while changed:
        changed = False
        for i, a in prints:
            for j, b in prints:
                if (a ^ b).bit_count() <= distance and group[j] > group[i]:
                    group[j], changed = group[i], True
    return group


def test_small_table_matches_all_pairs(spark, sf0001):
    docs = table(spark, sf0001, "documents")
    prints = [(r.doc_id, _plain_fingerprint(r.text)) for r in docs.collect()]
    expected = _plain_groups(prints, 2)
    got = simhash.document_near_duplicates(spark, sf0001).collect()
    assert {(r.doc_id, int(r.fingerprint, 16), r.component_id) for r in got} == {(i, p, expected[i]) for i, p in prints}


@pytest.mark.parametrize("distance", [1, 2])
def test_crowded_buckets_lose_no_link(spark, distance):
    rng = random.Random(3)
    base = rng.getrandbits(64)
    near = {base ^ (1 << rng.randrange(20)) ^ (1 << rng.randrange(20)) ^ (1 << rng.randrange(20)) for _ in range(300)}
    values = sorted(near | {rng.getrandbits(64) for _ in range(50)})
    prints = list(enumerate(values))
    expected = _plain_groups(prints, distance)
    rows = [(i, simhash._signed(v)) for i, v in prints]
    links = simhash.close_fingerprints(spark.createDataFrame(rows, "id long, fingerprint long"), distance)
    assert links.filter(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) > distance).count() == 0
    from lodestar.llm.components import connected_components
    root = {r.node: r.root for r in connected_components(links).collect()}
    mine = {}
    for i, v in rows:
        mine.setdefault(root.get(v, v), []).append(i)
    theirs = {}
    for i, g in expected.items():
        theirs.setdefault(g, []).append(i)
    assert sorted(mine.values()) == sorted(theirs.values())


def test_odd_rows(spark):
    # Invented rows: null ids and texts, blank and repeated texts, a clashing extra column.
    rows = [(1, None, 5), (2, "", 5), (3, " \n\t", 5), (None, "a b c d", 5), (None, "a b c d", 5), (7, "One two", 5),
            (7, "one two", 5), (8, "x" * 200_000, None), (9, "é é é é", 1), (10, "É É É É", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint int")
    got = simhash.near_duplicate_groups(docs).collect()
    assert len(got) == len(rows)
    by = {}
    for r in got:
        by.setdefault(r.doc_id, set()).add((r.fingerprint, r.component_id))
    assert by[1] == by[2] == by[3] == {("0" * 16, 1)}
    assert len(by[7]) == 1 and {c for _, c in by[None]} == {None} and by[9] != by[10]
    assert simhash.near_duplicate_groups(docs.limit(0)).collect() == []
