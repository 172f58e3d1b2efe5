"""Fingerprints under which texts that differ by few edits stay alike.

A walk over a text writes one character per step and then stays or moves
on, as a table of random bits says for that step and character.  All texts
share the table, so two walks that an edit has set apart soon fall into step
again, and the edit distance of the texts becomes a Hamming distance of what
the walks wrote.  A fingerprint keeps a sample of the written characters;
bands of it bring similar texts together, and the whole of it verifies them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.context import table
from lodestar.llm.components import connected_components
from lodestar.llm.storage import stored

#: Sampled characters; each is one byte of the fingerprint.
SAMPLES = 128
#: Rows of random bits; the walk takes them in turn.
_TABLE = 8192
#: Texts are walked side by side in groups of at most this many characters.
GROUP_CHARS = 16_000_000
_BITS = np.random.Generator(np.random.PCG64(20_240_607)).integers(0, 2, (_TABLE, 256), np.uint8).astype(np.int64)


def _kept_steps() -> Iterator[tuple[int, int]]:
    """Steps at which a sample is written, with its place.

    Step ``s`` belongs to place ``s % SAMPLES`` and has a random priority; it
    is kept if none before it at its place has a higher one.  So a text's
    sample at each place is the step of highest priority that its walk
    reached: an even choice over the whole walk, and for walks of similar
    length mostly the same one.
    """
    rng = np.random.Generator(np.random.PCG64(7))
    highest, step = np.zeros(SAMPLES), 0
    while True:
        priority = rng.random(SAMPLES)
        for place in np.flatnonzero(priority > highest):
            yield step + int(place), int(place)
        highest = np.maximum(highest, priority)
        step += SAMPLES


def _classes(text: str) -> np.ndarray:
    """One of 255 classes for each code point; 255 stands for the end of a text."""
    points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    return np.where(points < 255, points, points * np.uint32(2_654_435_761) >> np.uint32(24)).astype(np.uint8) % 255


def _walk(texts: Sequence[np.ndarray]) -> np.ndarray:
    """Fingerprints of texts given as character classes, longest first."""
    lengths = np.array([len(t) for t in texts])
    chars = np.concatenate([*(np.append(t, 255) for t in texts)]).astype(np.uint8)
    at = np.concatenate(([0], np.cumsum(lengths + 1)[:-1]))
    ends = at + lengths
    prints = np.full((len(texts), SAMPLES), 255, np.uint8)
    kept = _kept_steps()
    next_step, place = next(kept)
    active = int(np.count_nonzero(lengths))
    step = 0
    order = np.arange(len(texts))
    while active:
        now = chars[at[:active]]
        while step == next_step:
            prints[order[:active], place] = now
            next_step, place = next(kept)
        at[:active] += _BITS[step % _TABLE][now]
        step += 1
        if step % 64 == 0:  # drop the texts whose walk has ended
            going = np.flatnonzero(at[:active] < ends[:active])
            if len(going) < active:
                at, ends, order = at[going], ends[going], order[going]
                active = len(going)
        else:  # until then they wait at their end
            np.minimum(at[:active], ends[:active], out=at[:active])
    return prints


def edit_fingerprints(texts: Sequence[str]) -> np.ndarray:
    """One row of ``SAMPLES`` bytes for each text."""
    prints = np.full((len(texts), SAMPLES), 255, np.uint8)
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    group: list[int] = []
    held = 0
    for i in [*order, None]:
        if group and (i is None or held + len(texts[i]) > GROUP_CHARS):
            prints[group] = _walk([_classes(texts[j]) for j in group])
            group, held = [], 0
        if i is not None:
            group.append(i)
            held += len(texts[i])
    return prints


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal samples, from 0 to 1, row by row."""
    return (a == b).mean(axis=1)


def edit_fingerprint(text: str | Column) -> Column:
    """The fingerprint of a text column as binary; null counts as empty."""
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([p.tobytes() for p in edit_fingerprints([t or "" for t in texts.to_pylist()])], pa.binary())

    return F.arrow_udf(of, "binary")(text)


def similar_by_edits(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_likeness: float = 0.8,
                     bands: int = 16) -> DataFrame:
    """Return the id of every row and ``class_id``, the smallest id among the texts found similar to it.

    Fingerprints that agree in a whole band of samples meet in its bucket,
    where each is verified against one of them, the same for the whole
    bucket; verified links join classes.  Equal texts are always of one
    class; for others the bands find a pair with a chance that rises with
    its likeness.  Null texts count as empty; repeated rows stay repeated.
    """
    prints = stored(docs.select(id_column, edit_fingerprint(text_column).alias("__print")), "edit-fingerprints")
    nodes = stored(prints.groupBy("__print").agg(F.min(id_column).alias("low"))
                         .withColumn("node", F.xxhash64("__print")), "edit-nodes")
    width = SAMPLES // bands
    keys = F.array(*[F.struct(F.lit(b).alias("band"), F.substring("__print", b * width + 1, width).alias("key"))
                     for b in range(bands)])
    dealt = nodes.select("node", "__print", F.inline(keys))
    hubs = dealt.groupBy("band", "key").agg(F.min(F.struct("node", "__print")).alias("hub"), F.count("*").alias("n")).filter("n > 1")
    pairs = (dealt.join(hubs, ["band", "key"]).filter(F.col("node") != F.col("hub.node"))
                  .select(F.col("hub.node").alias("a"), F.col("node").alias("b"), F.col("hub.__print").alias("p"),
                          F.col("__print").alias("q")).dropDuplicates(["a", "b"]))

    def compare(p: pa.Array, q: pa.Array) -> pa.Array:
        rows = [np.frombuffer(b"".join(x.to_pylist()), np.uint8).reshape(-1, SAMPLES) for x in (p, q)]
        return pa.array(likeness(*rows))

    links = pairs.filter(F.arrow_udf(compare, "double")("p", "q") >= min_likeness).select("a", "b")
    classes = (nodes.join(connected_components(links), "node", "left")
                    .select("__print", "low", F.coalesce("root", "node").alias("root")))
    lowest = classes.groupBy("root").agg(F.min("low").alias("class_id"))
    return prints.join(classes.join(lowest, "root").select("__print", "class_id"), "__print").select(id_column, "class_id")


def with_next_text(docs: DataFrame, rows_per_range: int = 8192, max_ranges: int = 4096) -> DataFrame:
    """Order ``docs(doc_id, text)`` by descending id and lay it out so that each row's successor follows it.

    Returns ``range``, ``place``, ``doc_id``, ``text`` and ``guest``, sorted
    within partitions.  Each range of ids lies in one partition and ends with
    a guest row: the first row of the next range (after the last: of the
    first), which is there for its text only.  Texts move once.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumns({
        "place": F.coalesce(-F.col("doc_id"), F.lit((1 << 63) - 1)), "tie": F.xxhash64("text")})
    ranges = max(1, min(max_ranges, -(-docs.count() // rows_per_range)))
    cuts = [] if ranges == 1 else docs.select(F.col("place").cast("double").alias("p")).approxQuantile(
        "p", [i / ranges for i in range(1, ranges)], 0.2 / ranges)
    bounds = np.array(sorted(set(cuts)), float)
    range_of = F.arrow_udf(lambda p: pa.array(np.searchsorted(bounds, p.to_numpy(zero_copy_only=False).astype(float)), pa.int32()), "int")
    dealt = docs.withColumn("range", range_of("place"))
    firsts = [tuple(r) for r in dealt.groupBy("range").agg(F.min(F.struct("place", "tie")).alias("first"))
                                     .select("range", "first.*").orderBy("range").collect()]  # max_ranges rows at most
    if not firsts:
        return dealt.withColumn("guest", F.lit(False)).drop("tie")
    following = [(place, tie, before[0]) for before, (_, place, tie) in zip(firsts, [*firsts[1:], firsts[0]])]
    heads = docs.sparkSession.createDataFrame(following, "place long, tie long, range int")
    guests = docs.join(F.broadcast(heads), ["place", "tie"]).dropDuplicates(["range"])
    columns = ["range", "place", "tie", "doc_id", "text"]
    return (dealt.select(*columns, F.lit(False).alias("guest")).unionAll(guests.select(*columns, F.lit(True)))
                 .repartition(ranges, "range").sortWithinPartitions("range", "guest", "place", "tie"))


def document_edit_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, and how alike it is to that and to the next document.

    The edited text has its second half replaced by the beginning of the
    next document in descending order of ids.
    """
    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        carried = 0

        def settled(rows: list[tuple]) -> pa.RecordBatch:
            pairs = [(a[0], a[1], b[1]) for a, b in zip(rows, rows[1:]) if not a[2]]
            edited = [t[:len(t) - len(t) // 2] + after[:len(t) // 2] for _, t, after in pairs]
            own = edit_fingerprints([r[1] for r in rows])
            theirs = edit_fingerprints(edited)
            at = [i for i, r in enumerate(rows[:-1]) if not r[2]]
            mine, following = own[at], own[[i + 1 for i in at]]
            return pa.record_batch({
                "doc_id": pa.array([p[0] for p in pairs], pa.int64()), "n_chars": pa.array([len(p[1]) for p in pairs], pa.int64()),
                "edited_sha256": pa.array([hashlib.sha256(e.encode()).hexdigest() for e in edited], pa.string()),
                "fingerprint": pa.array([p.tobytes().hex() for p in mine], pa.string()),
                "edited_fingerprint": pa.array([p.tobytes().hex() for p in theirs], pa.string()),
                "near_edited": pa.array(likeness(mine, theirs), pa.float64()),
                "near_next": pa.array(likeness(mine, following), pa.float64())})

        for batch in batches:
            for row in zip(*(batch.column(i).to_pylist() for i in range(3))):
                held.append(row)
                carried += len(row[1])
                if carried > GROUP_CHARS and len(held) > 1:
                    yield settled(held)
                    held, carried = held[-1:], len(row[1])
        if len(held) > 1:
            yield settled(held)

    laid = with_next_text(table(spark, tables_dir, "documents"))
    return laid.select("doc_id", "text", "guest").mapInArrow(compared, (
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, "
        "near_next double"))
