"""Dealing rows to shards of equal size by histogram sort.

Rows are ordered by a hash of their text and then of their id, so copies of
one text lie together.  The keys at which one shard ends and the next
begins are searched by counting: each pass counts the exact bytes below a
set of candidate keys over all partitions at once, and narrows the range in
which a boundary can lie.  Only counts leave the tasks until all boundaries
stand; then every row moves once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.context import table
from lodestar.llm.storage import stored

#: Candidates for each boundary in one pass.
PROBES = 256
#: Keys of one text differ in the lower 32 bits only.
_TEXT = 1 << 32


def text_key(text: str, row_id: str) -> Column:
    """A non-negative long: 31 bits of the text's hash, then 32 bits of the id's."""
    return (F.shiftleft(F.xxhash64(text).bitwiseAND(F.lit(0x7FFFFFFF)), 32)
             .bitwiseOR(F.xxhash64(row_id).bitwiseAND(F.lit(0xFFFFFFFF))))


def _bytes_below(keyed: DataFrame, probes: np.ndarray) -> np.ndarray:
    """Exact sum of ``size`` over the rows with a key below each of the sorted ``probes``."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(len(probes) + 1, np.int64)
        for batch in batches:
            keys, sizes = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            np.add.at(cells, np.searchsorted(probes, keys, side="right"), sizes)
        full = np.flatnonzero(cells)
        yield pa.record_batch({"cell": pa.array(full, pa.int64()), "size": pa.array(cells[full], pa.int64())})

    cells = np.zeros(len(probes) + 1, np.int64)
    sums = keyed.select("key", "size").mapInArrow(counted, "cell long, size long").groupBy("cell").agg(F.sum("size"))
    for cell, size in sums.collect():  # one row for each cell at most
        cells[cell] = size
    return np.cumsum(cells)[:-1]


def find_boundaries(keyed: DataFrame, parts: int, tolerance: float = 0.005) -> tuple[list[int], int]:
    """Keys that cut ``keyed(key, size)`` into ``parts`` of equal size, and the number of passes taken.

    A boundary is as near to its place as whole rows allow, or within
    ``tolerance`` of a part's size.  It falls between two texts where that
    is near enough, so that copies stay together unless they are too many.
    """
    total = keyed.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    wanted = [total * i / parts for i in range(1, parts)]
    # Of each boundary: the highest key known to be too low and the lowest known to be too high, with the bytes below.
    low, high = [(0, 0)] * len(wanted), [(1 << 63, total)] * len(wanted)
    found: dict[int, int] = {} if total else dict.fromkeys(range(len(wanted)), 0)
    passes = 0
    while len(found) < len(wanted):
        probes = set()
        for i in set(range(len(wanted))) - found.keys():
            span = high[i][0] - low[i][0]
            unit = _TEXT if span > _TEXT else 1
            points = {low[i][0] + span * k // (PROBES + 1) // unit * unit for k in range(1, PROBES + 1)}
            points |= {low[i][0] // unit * unit + unit}
            probes |= {p for p in points if low[i][0] < p < high[i][0]}
        if probes:
            passes += 1
            ordered = np.array(sorted(probes), np.int64)
            below = list(zip(ordered.tolist(), _bytes_below(keyed, ordered).tolist()))
        for i in set(range(len(wanted))) - found.keys():
            inside = [p for p in below if low[i][0] < p[0] < high[i][0]] if probes else []
            low[i] = max([low[i], *(p for p in inside if p[1] <= wanted[i])])
            high[i] = min([high[i], *(p for p in inside if p[1] > wanted[i])])
            nearest = min(low[i], high[i], key=lambda p: abs(p[1] - wanted[i]))
            if (abs(nearest[1] - wanted[i]) <= tolerance * total / parts or high[i][0] - low[i][0] <= 1
                    or high[i][1] == low[i][1]):
                found[i] = nearest[0]
    return [found[i] for i in range(len(wanted))], passes


def shard_by_size(docs: DataFrame, shards: int, id_column: str = "doc_id", text_column: str = "text",
                  tolerance: float = 0.005, part_bytes: int = 128 << 20, max_parts: int = 4096) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (the row's place in its shard, gapless from 0) to every row.

    Shards hold nearly equal bytes of text, each row counting one byte more
    than its text.  Null texts count as empty.  Rows that agree in text and
    id stay together.  A shard is sorted in parts of about ``part_bytes``,
    but in ``max_parts`` over all shards at most.  Columns of ``docs`` named
    ``shard`` or ``slot`` are replaced; an empty table gives no rows.
    """
    size = F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long") + 1
    keyed = stored(docs.select(text_key(text_column, id_column).alias("key"), size.alias("size")), "keys")
    total = keyed.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    each = max(1, min(-(-total // (shards * part_bytes)), max_parts // shards))
    bounds = np.array(find_boundaries(keyed, shards * each, tolerance)[0], np.int64)

    def part_of(keys: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(bounds, keys.to_numpy(zero_copy_only=False), side="right"), pa.int32())

    part = F.arrow_udf(part_of, "int")
    before = Window.partitionBy("__shard").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (keyed.groupBy(part("key").alias("__part")).agg(F.count("*").alias("rows"))
                    .withColumn("__shard", F.floor(F.col("__part") / each))
                    .select("__part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("__before")))
    order = Window.partitionBy("__part").orderBy("__key", id_column)
    dealt = (docs.drop("shard", "slot").withColumn("__key", text_key(text_column, id_column))
                 .withColumn("__part", part("__key")).withColumn("__row", F.row_number().over(order))
                 .join(F.broadcast(offsets), "__part"))  # at most max_parts rows
    return dealt.withColumns({"shard": F.floor(F.col("__part") / each).cast("int"),
                              "slot": (F.col("__before") + F.col("__row") - 1).cast("long")}).drop(
        "__key", "__part", "__row", "__before")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in eight shards of nearly equal bytes."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    placed = shard_by_size(docs.withColumns({
        "size": F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1,
        "text_crc32": F.crc32(F.coalesce("text", F.lit("")).cast("binary"))}), shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
