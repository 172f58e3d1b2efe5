"""Landing-folder ingestion of JSON sale lines.

Lines land in files, in batches of increasing ``batch_id``.  A line is a
valid sale when its text is one JSON object whose ``transaction_id`` is a
non-empty string; everything else goes to a quarantine with its file, line
number, raw text and arrival time, and never fails the job.

The current-state table keeps one row per ``transaction_id``: the line
latest in arrival order (``batch_id``, then ``line_no``).  Merging is a
max-by-arrival, so merging files in any grouping or order gives the same
table.  The table is kept in hash buckets of ``transaction_id``; a merge
rewrites only the buckets it touches, writes a new bucket map, and then
commits its version in a ledger.  Lines that come again change nothing, so a
batch can be run again, and a merge interrupted before its ledger entry is
simply redone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from lodestar.context import ensure_checkpoint_dir, fresh_dir, table
from lodestar.operators.aggregates import daily_metrics
from lodestar.operators.cleaning import latest_per_key, sale_flat_columns
from lodestar.sources.files import BLANK_KEYS, mark_blank_keys, restore_blank_keys, write_parquet
from lodestar.sources.json_records import parse_sale_json
from lodestar.sources.schemas import FLAT_SALE_SCHEMA, LANDING_SCHEMA

FLAT_COLUMNS = FLAT_SALE_SCHEMA.fieldNames()
LANDED_COLUMNS = FLAT_COLUMNS + ["channel", "discount", "batch_id", "line_no"]
QUARANTINE_COLUMNS = ["batch_id", "file_name", "line_no", "value", "received_at"]
SALE_FIELDS = ["transaction_id", "date", "product", "customer", "payment", "shipping"]


_J = "json_extract_string(value, '$.{}')"
_NUM = "TRY_CAST(" + _J + " AS {})"
_VALID = ("CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' "
          "AND json_type(value, '$.transaction_id') = 'VARCHAR' "
          "AND length(json_extract_string(value, '$.transaction_id')) > 0 ELSE false END")

LANDED_FLAT_SQL = f"""
SELECT {_J.format('transaction_id')} AS transaction_id, {_J.format('date')} AS date,
       {_J.format('product.id')} AS product_id, {_J.format('product.name')} AS name,
       {_J.format('product.category')} AS category,
       {_NUM.format('product.specifications.weight', 'DOUBLE')} AS weight,
       concat_ws('x', CAST({_NUM.format('product.specifications.dimensions.length', 'DOUBLE')} AS VARCHAR),
                      CAST({_NUM.format('product.specifications.dimensions.width', 'DOUBLE')} AS VARCHAR),
                      CAST({_NUM.format('product.specifications.dimensions.height', 'DOUBLE')} AS VARCHAR))
         AS dimensions,
       {_J.format('customer.id')} AS customer_id, {_J.format('customer.location.country')} AS country,
       {_J.format('customer.location.city')} AS city, {_J.format('payment.method')} AS payment_method,
       {_NUM.format('payment.amount', 'DOUBLE')} AS payment_amount, {_J.format('payment.currency')} AS currency,
       {_J.format('payment.status')} AS status,
       {_NUM.format('payment.details.transaction_fee', 'DOUBLE')} AS transaction_fee,
       {_NUM.format('payment.details.tax', 'DOUBLE')} AS tax, {_J.format('shipping.method')} AS shipping_method,
       {_NUM.format('shipping.cost', 'DOUBLE')} AS shipping_cost,
       {_NUM.format('shipping.estimated_days', 'BIGINT')} AS estimated_days,
       {_J.format('channel')} AS channel, {_NUM.format('payment.details.discount', 'DOUBLE')} AS discount,
       batch_id, line_no
FROM sales_landing WHERE {_VALID}
"""

LANDING_INGEST_QUARANTINE_SQL = LANDED_FLAT_SQL

LANDING_UPSERT_CURRENT_SQL = f"""
SELECT * FROM ({LANDED_FLAT_SQL})
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY batch_id DESC, line_no DESC) = 1
"""

LANDING_BATCH_AUDIT_SQL = f"""
WITH p AS (SELECT batch_id, received_at, ({_VALID}) IS TRUE AS ok,
                  CASE WHEN ({_VALID}) IS TRUE THEN json_extract_string(value, '$.transaction_id') END AS tid
           FROM sales_landing),
     f AS (SELECT tid, min(batch_id) AS first_batch FROM p WHERE ok GROUP BY tid),
     i AS (SELECT d.batch_id, sum(CASE WHEN f.first_batch = d.batch_id THEN 1 ELSE 0 END) AS new_ids,
                  sum(CASE WHEN f.first_batch < d.batch_id THEN 1 ELSE 0 END) AS repeat_ids
           FROM (SELECT DISTINCT batch_id, tid FROM p WHERE ok) d JOIN f ON d.tid = f.tid GROUP BY d.batch_id)
SELECT p.batch_id, count(*) AS lines, count(*) FILTER (WHERE ok) AS valid, count(*) FILTER (WHERE NOT ok) AS malformed,
       coalesce(any_value(i.new_ids), 0) AS new_ids, coalesce(any_value(i.repeat_ids), 0) AS repeat_ids,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM p LEFT JOIN i ON p.batch_id = i.batch_id GROUP BY p.batch_id
"""


def _landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "sales_landing")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Landing lines with ``is_corrupt`` and the parsed ``sale`` struct (null when corrupt)."""
    return parse_sale_json(lines, "value", "sale", "is_corrupt")


def flat_landed(parsed: DataFrame) -> DataFrame:
    """Valid parsed lines as flat sale rows plus channel, discount and the line's position."""
    cols = sale_flat_columns("sale.")
    return parsed.filter(~F.col("is_corrupt")).select(
        *[c.alias(n) for n, c in cols.items()],
        F.col("sale.channel").alias("channel"),
        F.col("sale.payment.details.discount").alias("discount"),
        "batch_id", "line_no",
    )


def quarantined(parsed: DataFrame) -> DataFrame:
    """Malformed lines as they arrived."""
    return parsed.filter(F.col("is_corrupt")).select(*QUARANTINE_COLUMNS)


def parse_landing_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landing line with its parsed nested sale columns and a corrupt flag."""
    parsed = parse_lines(_landing(spark, tables_dir))
    return parsed.select(
        "batch_id", "line_no", "is_corrupt",
        *[(F.col(f"sale.{f}").dropFields("details.discount") if f == "payment" else F.col(f"sale.{f}")).alias(f)
          for f in SALE_FIELDS],
    )


def parse_once(lines: DataFrame) -> DataFrame:
    """Parsed landing lines checkpointed, so several outputs share one JSON parse."""
    ensure_checkpoint_dir(lines.sparkSession)
    return parse_lines(lines).checkpoint(eager=True)


def ingest_parsed(parsed: DataFrame, valid_path: str, quarantine_path: str) -> DataFrame:
    """Write valid parsed lines (by country, category) and the quarantine; return the valid rows.

    Both writes overwrite their folders.
    """
    valid = mark_blank_keys(flat_landed(parsed), ("country", "category"))
    write_parquet(valid, valid_path, ("country", "category"))
    write_parquet(quarantined(parsed), quarantine_path)
    written = parsed.sparkSession.read.schema(valid.schema).parquet(valid_path)
    return restore_blank_keys(written, ("country", "category")).select(*LANDED_COLUMNS)


def ingest_landing(lines: DataFrame, valid_path: str, quarantine_path: str) -> DataFrame:
    """Parse landed lines once; write valid rows (by country, category) and the quarantine.

    Both writes overwrite their folders.  Returns the valid rows as written.
    """
    return ingest_parsed(parse_once(lines), valid_path, quarantine_path)


def landing_ingest_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid landing lines flattened and stored; malformed lines set aside in a quarantine."""
    root = fresh_dir(spark, "landing_ingest")
    return ingest_landing(_landing(spark, tables_dir), f"{root}/sales", f"{root}/quarantine")


# ------------------------------------------------------------- current state

def _read_or_none(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """The Parquet dataset at ``path``, or None if there is none; any other fault is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as fault:
        if fault.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def current_version(spark: SparkSession, root: str) -> int:
    """Latest committed snapshot version of the current-state table at ``root`` (0 if none)."""
    ledger = _read_or_none(spark, f"{root}/ledger", "version int")
    if ledger is None:
        return 0
    return ledger.agg(F.max("version")).first()[0] or 0


CURRENT_BUCKETS = 64


def _bucket_of(key: str, buckets: int):
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def _bucket_map(spark: SparkSession, root: str, version: int) -> tuple[dict[int, str], int | None]:
    """Bucket -> data folder of the committed ``version``, and the table's bucket count.

    The map has at most one row per bucket.  The count is None while the
    table holds no rows.
    """
    if version == 0:
        return {}, None
    rows = spark.read.parquet(f"{root}/manifest/v={version}").collect()
    return {r["bucket"]: r["path"] for r in rows}, (rows[0]["buckets"] if rows else None)


def _landed_schema(spark: SparkSession):
    empty = spark.createDataFrame([], LANDING_SCHEMA)
    return flat_landed(parse_lines(empty)).schema


def _read_buckets(spark: SparkSession, paths: list[str]) -> DataFrame:
    schema = _landed_schema(spark)
    if not paths:
        return spark.createDataFrame([], schema).select(*LANDED_COLUMNS)
    return spark.read.schema(schema).parquet(*sorted(paths)).select(*LANDED_COLUMNS)


def read_current(spark: SparkSession, root: str) -> DataFrame | None:
    """The current-state table at ``root``, or None before the first merge."""
    version = current_version(spark, root)
    if version == 0:
        return None
    return _read_buckets(spark, list(_bucket_map(spark, root, version)[0].values()))


def _not_quarantined(malformed: DataFrame, root: str, version: int) -> DataFrame:
    """Malformed lines without those that a merge up to ``version`` has set aside."""
    schema = f"{malformed.schema.toDDL()}, v int"
    held = _read_or_none(malformed.sparkSession, f"{root}/quarantine", schema)
    if held is None:
        return malformed
    held = held.filter(F.col("v") <= version).select(*[F.col(c).alias(f"__{c}") for c in QUARANTINE_COLUMNS])
    same = [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in ("batch_id", "file_name", "line_no", "value")]
    return malformed.join(held, same, "left_anti")


def merge_landing(lines: DataFrame, root: str, buckets: int = CURRENT_BUCKETS) -> DataFrame:
    """Upsert landed ``lines`` into the current-state table at ``root``; return the new state.

    See :func:`commit_landing` for how the merge works.
    """
    commit_landing(lines, root, buckets)
    current = read_current(lines.sparkSession, root)
    return _read_buckets(lines.sparkSession, []) if current is None else current


def commit_landing(lines: DataFrame, root: str, buckets: int = CURRENT_BUCKETS) -> int:
    """Upsert landed ``lines`` into the current-state table at ``root``; return the committed version.

    The table is split into hash buckets of ``transaction_id``; ``buckets``
    sets their number when the table gets its first rows (choose it so one
    bucket holds about a file's worth of rows) and is ignored afterwards.
    A merge rewrites only the buckets its valid lines fall in, so its cost
    follows the batch, not the table.  Each attempt writes its buckets to a
    folder of its own, then the complete bucket map of the new version, and
    commits by recording the merged files in the ledger; a replay after a
    crash rewrites the map and commits, and readers only ever follow the
    map of the last committed version.  The latest-arriving line of an id
    wins, so lines that come again change nothing, and the lines of one file
    may come in any number of merges.  Malformed lines that are not in the
    quarantine yet go to ``quarantine/v=<version>``.  Lines are parsed once;
    the merge shuffles once, by bucket, and each task then picks the latest
    line per id and writes its buckets.
    """
    spark = lines.sparkSession
    ensure_checkpoint_dir(spark)
    version = current_version(spark, root)
    parsed = parse_lines(lines).checkpoint(eager=True)
    if parsed.isEmpty():
        return version
    nxt = version + 1
    bucket_map, stored = _bucket_map(spark, root, version)
    buckets = stored or buckets
    write_parquet(_not_quarantined(quarantined(parsed), root, version), f"{root}/quarantine/v={nxt}")
    candidates = flat_landed(parsed).withColumn("bucket", _bucket_of("transaction_id", buckets))
    touched = sorted(r["bucket"] for r in candidates.select("bucket").distinct().collect())
    old_paths = [bucket_map[b] for b in touched if b in bucket_map]
    if old_paths:
        current = _read_buckets(spark, old_paths).withColumn("bucket", _bucket_of("transaction_id", buckets))
        candidates = current.unionByName(candidates)
    by_bucket = candidates.repartition("bucket")
    merged = latest_per_key(by_bucket, ["bucket", "transaction_id"], ["batch_id", "line_no"])
    attempt = fresh_dir(spark, f"v{nxt}").rsplit("/", 1)[1]
    data = f"{root}/data/{attempt}"
    merged.select(*LANDED_COLUMNS, "bucket").write.mode("overwrite").partitionBy("bucket").parquet(data)
    bucket_map.update({b: f"{data}/bucket={b}" for b in touched})
    entries = [(b, path, buckets) for b, path in sorted(bucket_map.items())]
    spark.createDataFrame(entries, "bucket int, path string, buckets int").write.mode("overwrite").parquet(
        f"{root}/manifest/v={nxt}")
    files = parsed.select("batch_id", "file_name").distinct().withColumn("version", F.lit(nxt))
    files.write.mode("append").parquet(f"{root}/ledger")
    return nxt


def landing_upsert_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current-state sales: one row per transaction id, the latest-arriving valid line."""
    root = fresh_dir(spark, "sales_current")
    return merge_landing(_landing(spark, tables_dir), root)


LANDING_TO_DAILY_METRICS_SQL = f"""
SELECT date, country, category, count(*) AS total_transactions, sum(payment_amount) AS total_revenue,
       avg(payment_amount) AS avg_order_value, sum(transaction_fee) AS total_fees, sum(tax) AS total_tax,
       count(DISTINCT customer_id) AS unique_customers
FROM ({LANDING_UPSERT_CURRENT_SQL}) GROUP BY date, country, category
"""


def restate_daily_metrics(lines: DataFrame, root: str, metrics_path: str) -> DataFrame:
    """Merge ``lines`` into the table at ``root`` and rewrite the daily metrics from it.

    A corrected sale moves to the group it has now.  Lines merged before
    change nothing, so a run can be repeated, and the lines of one batch may
    come in any number of runs.
    """
    spark = lines.sparkSession
    daily = mark_blank_keys(daily_metrics(merge_landing(lines, root)), ["country"])
    write_parquet(daily, metrics_path, ["country"])
    return restore_blank_keys(spark.read.schema(daily.schema).parquet(metrics_path), ["country"]).select(
        *[c for c in daily.columns if c != BLANK_KEYS])


def landing_to_daily_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily metrics of the current state of all landed sales, stored by country."""
    root = fresh_dir(spark, "landed_daily")
    return restate_daily_metrics(_landing(spark, tables_dir), f"{root}/sales", f"{root}/daily")


# ------------------------------------------------------------------ audit

def batch_audit(lines: DataFrame) -> DataFrame:
    """Per batch: lines, valid, malformed, new and repeated sale ids, arrival span.

    An id is new in the first batch where it appears in a valid line.
    """
    return audit_parsed(parse_lines(lines))


def audit_parsed(parsed: DataFrame) -> DataFrame:
    """:func:`batch_audit` over lines already parsed by :func:`parse_lines`."""
    parsed = parsed.select("batch_id", "received_at", "is_corrupt", F.col("sale.transaction_id").alias("tid"))
    first_seen = (parsed.filter(~F.col("is_corrupt")).groupBy("tid")
                        .agg(F.min("batch_id").alias("__first")))
    per_batch_ids = (parsed.filter(~F.col("is_corrupt")).select("batch_id", "tid").distinct()
                           .join(first_seen, on="tid", how="inner")
                           .groupBy("batch_id")
                           .agg(F.sum((F.col("__first") == F.col("batch_id")).cast("long")).alias("new_ids"),
                                F.sum((F.col("__first") < F.col("batch_id")).cast("long")).alias("repeat_ids")))
    lines_agg = parsed.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum((~F.col("is_corrupt")).cast("long")).alias("valid"),
        F.sum(F.col("is_corrupt").cast("long")).alias("malformed"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    out = lines_agg.join(per_batch_ids, on="batch_id", how="left")
    return out.select("batch_id", "lines", "valid", "malformed",
                      F.coalesce("new_ids", F.lit(0)).alias("new_ids"),
                      F.coalesce("repeat_ids", F.lit(0)).alias("repeat_ids"),
                      "first_received", "last_received")


def landing_batch_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed batch: arrivals, parse results and new versus seen sale ids, stored with the data."""
    root = fresh_dir(spark, "landing_ingest")
    parsed = parse_once(_landing(spark, tables_dir))
    ingest_parsed(parsed, f"{root}/sales", f"{root}/quarantine")
    audit = audit_parsed(parsed)
    write_parquet(audit, f"{root}/audit")
    return spark.read.schema(audit.schema).parquet(f"{root}/audit").select(*audit.columns)
