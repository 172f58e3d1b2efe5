"""Every past state of each landed sale.

The history has one row for each state that a sale had after a batch, with
the batch that brought it and the batch that replaced it.  A row that has
been replaced is closed: it is written once, to a folder of the run that
closed it, and never again.  Rows still in force are kept in hash buckets of
the transaction id, of which a run rewrites only those that its sales fall in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.context import ensure_checkpoint_dir, fresh_dir, table
from lodestar.operators.cleaning import latest_per_key
from lodestar.plans.landing import (CURRENT_BUCKETS, LANDED_FLAT_SQL, _bucket_map, _bucket_of, _read_or_none, current_version,
                                    flat_landed, parse_lines, quarantined)
from lodestar.sources.files import write_parquet

HISTORY_COLUMNS = ["valid_from_batch", "valid_to_batch"]

LANDING_SALE_HISTORY_SQL = f"""
WITH l AS (SELECT * EXCLUDE (batch_id, line_no), batch_id AS valid_from_batch FROM ({LANDED_FLAT_SQL})
           QUALIFY row_number() OVER (PARTITION BY transaction_id, batch_id ORDER BY line_no DESC) = 1),
     s AS (SELECT l AS state, transaction_id, valid_from_batch,
                  to_json(struct_update(l, valid_from_batch := 0)) AS now FROM l),
     c AS (SELECT * FROM s
           QUALIFY now IS DISTINCT FROM lag(now) OVER (PARTITION BY transaction_id ORDER BY valid_from_batch))
SELECT unnest(state), lead(valid_from_batch) OVER w AS valid_to_batch, lead(valid_from_batch) OVER w IS NULL AS is_current
FROM c WINDOW w AS (PARTITION BY transaction_id ORDER BY valid_from_batch)
"""


def _new_batches(parsed: DataFrame, root: str, version: int) -> DataFrame:
    """Lines of batches after the last one taken; a batch taken before may only come again as it was."""
    spark = parsed.sparkSession
    taken = _read_or_none(spark, f"{root}/ledger", "batch_id long, lines long, version int") if version else None
    if taken is None:
        return parsed
    last = taken.agg(F.max("batch_id")).first()[0]
    again = parsed.filter(F.col("batch_id") <= last).groupBy("batch_id").agg(F.count("*").alias("now"))
    changed = again.join(taken, "batch_id", "left").filter(~F.col("now").eqNullSafe(F.col("lines"))).agg(
        F.count("*"), F.min("batch_id")).first()
    if changed[0]:
        raise ValueError(f"{changed[0]} batches up to {last} are not as they were taken into the history, the first is {changed[1]}")
    return parsed.filter(F.col("batch_id") > last)


def extend_history(lines: DataFrame, root: str, buckets: int = CURRENT_BUCKETS) -> DataFrame:
    """Take the landed ``lines`` of new batches into the history at ``root`` and return all of it.

    Batches are taken whole and in order.  Lines of batches taken before are
    skipped, so a run can be repeated; if such a batch now has more or fewer
    lines, nothing is written and a ``ValueError`` names it.  Malformed lines
    go to ``quarantine/v=<run>``.  A state counts once per batch, as its last
    valid line left it, and only if any column differs from the state before.
    ``buckets`` is fixed by the first run.
    """
    spark = lines.sparkSession
    ensure_checkpoint_dir(spark)
    version = current_version(spark, root)
    parsed = _new_batches(parse_lines(lines).checkpoint(), root, version)
    if parsed.isEmpty():
        return read_history(spark, root)
    nxt = version + 1
    bucket_map, known = _bucket_map(spark, root, version)
    buckets = known or buckets
    landed = latest_per_key(flat_landed(parsed), ["transaction_id", "batch_id"], "line_no").drop("line_no")
    fresh = landed.withColumnRenamed("batch_id", "valid_from_batch").withColumn("bucket", _bucket_of("transaction_id", buckets))
    touched = sorted(r.bucket for r in fresh.select("bucket").distinct().collect())
    held = [bucket_map[b] for b in touched if b in bucket_map]
    if held:
        in_force = spark.read.schema(fresh.drop("bucket").schema).parquet(*held)
        fresh = fresh.unionByName(in_force.withColumn("bucket", _bucket_of("transaction_id", buckets)))
    # One row for each sale and batch at most, so even a sale that is corrected all the time is a small group.
    by_sale = Window.partitionBy("bucket", "transaction_id").orderBy("valid_from_batch")
    state = F.struct(*[c for c in fresh.columns if c not in ("valid_from_batch", "bucket")])
    changes = fresh.withColumn("same", state.eqNullSafe(F.lag(state).over(by_sale))).filter("not same").drop("same")
    states = changes.withColumn("valid_to_batch", F.lead("valid_from_batch").over(by_sale)).checkpoint()

    write_parquet(quarantined(parsed), f"{root}/quarantine/v={nxt}")
    write_parquet(states.filter("valid_to_batch is not null").drop("bucket"), f"{root}/closed/v={nxt}")
    data = f"{root}/open/{fresh_dir(spark, f'v{nxt}').rsplit('/', 1)[1]}"
    (states.filter("valid_to_batch is null").drop("valid_to_batch").repartition("bucket")
           .write.partitionBy("bucket").parquet(data))
    bucket_map.update({b: f"{data}/bucket={b}" for b in touched})
    entries = [(b, path, buckets) for b, path in sorted(bucket_map.items())]
    write_parquet(spark.createDataFrame(entries, "bucket int, path string, buckets int"), f"{root}/manifest/v={nxt}")
    batches = parsed.groupBy("batch_id").agg(F.count("*").alias("lines")).withColumn("version", F.lit(nxt))
    batches.coalesce(1).write.mode("append").parquet(f"{root}/ledger")
    return read_history(spark, root)


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """All states in the history at ``root``; ``valid_to_batch`` is null and ``is_current`` true for those in force."""
    version = current_version(spark, root)
    columns = flat_landed(parse_lines(spark.createDataFrame([], "batch_id long, line_no long, value string"))).drop(
        "line_no").withColumnRenamed("batch_id", "valid_from_batch").schema
    paths = sorted(_bucket_map(spark, root, version)[0].values())
    rows = spark.read.schema(columns).parquet(*paths) if paths else spark.createDataFrame([], columns)
    rows = rows.withColumn("valid_to_batch", F.lit(None).cast("long"))
    closed = _read_or_none(spark, f"{root}/closed", f"{rows.schema.toDDL()}, v int")
    if closed is not None:
        rows = rows.unionByName(closed.filter(F.col("v") <= version).drop("v"))
    return rows.withColumn("is_current", F.col("valid_to_batch").isNull())


def state_after(history: DataFrame, batch_id: int) -> DataFrame:
    """The sales as they stood after a batch, one row for each transaction id."""
    valid = (F.col("valid_from_batch") <= batch_id) & (F.col("is_current") | (F.col("valid_to_batch") > batch_id))
    return history.filter(valid).drop(*HISTORY_COLUMNS, "is_current")


def landing_sale_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All states that each landed sale has had, by the batches that brought and replaced them."""
    return extend_history(table(spark, tables_dir, "sales_landing"), fresh_dir(spark, "sale_history"))
