"""The fields of landed sales, which change from batch to batch.

Senders add fields that no schema declares.  Each valid line is walked down
all its nested objects, however deep.  Fields that are not declared are
stored beside the declared columns as text under their path, so a new field
needs no change of older files, and reads as null from them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodestar.context import ensure_checkpoint_dir, fresh_dir, table
from lodestar.plans.landing import QUARANTINE_COLUMNS, SALE_FIELDS, _read_or_none, current_version
from lodestar.sources.files import write_parquet
from lodestar.sources.json_records import sale_variants
from lodestar.sources.schemas import SALE_SCHEMA, SALE_TYPE

LINE = ["batch_id", "file_name", "line_no"]


def _declared_paths(schema: T.StructType, prefix: str = "") -> list[str]:
    out = []
    for field in schema.fields:
        out.append(prefix + field.name)
        if isinstance(field.dataType, T.StructType):
            out += _declared_paths(field.dataType, f"{prefix}{field.name}.")
    return out


DECLARED = _declared_paths(SALE_SCHEMA)
DECLARED_DEPTH = 1 + max(path.count(".") for path in DECLARED)


def _kind(value: Column) -> Column:
    """The kind of a JSON value: array, boolean, null, number, object or string."""
    kinds = {"ARRAY": "array", "BOOLEAN": "boolean", "OBJECT": "object", "STRING": "string", "VOID": "null"}
    named = F.create_map(*[F.lit(text) for pair in kinds.items() for text in pair])
    return F.coalesce(F.try_element_at(named, F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)), F.lit("number"))


def walk_fields(rows: DataFrame, record: str, out: str = "fields", levels: int = DECLARED_DEPTH) -> DataFrame:
    """Replace the variant column ``record`` by ``out``: the path, kind and text of every field of its objects.

    The first ``levels`` levels of nested objects are opened in one pass, and
    deeper ones level by level until none is left.  Arrays are not looked
    into.  Objects with fields of their own have no text.  A null record
    gives null.  The result is stored, so it can be used several times.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    members = lambda value: F.map_entries(F.try_variant_get(value, "$", "map<string,variant>"))
    described = lambda prefix: lambda e: F.struct(F.concat(prefix, e["key"]).alias("path"), _kind(e["value"]).alias("kind"),
                                                  e["value"].alias("value"))
    texts = F.transform("__new", lambda f: F.struct(
        f["path"].alias("path"), f["kind"].alias("kind"),
        F.when((f["kind"] != "object") | (F.size(members(f["value"])) == 0), f["value"].cast("string")).alias("text")))
    deeper = F.transform(F.filter("__new", lambda f: f["kind"] == "object"),
                         lambda f: F.transform(members(f["value"]), described(F.concat(f["path"], F.lit(".")))))
    level = rows.withColumn("__new", F.transform(members(F.col(record)), described(F.lit("")))).drop(record)
    level = level.withColumn(out, F.array().cast("array<struct<path:string,kind:string,text:string>>"))
    while True:
        for _ in range(levels):
            level = level.withColumns({out: F.concat(out, texts), "__new": F.flatten(deeper)})
        level = level.checkpoint()
        if level.filter(F.size("__new") > 0).isEmpty():
            return level.drop("__new")
        levels = 1


def take_lines(lines: DataFrame, root: str) -> DataFrame:
    """Store the valid sales of landed ``lines`` with all their fields at ``root``; return what is known of the fields.

    Lines stored before, by batch, file and line number, are skipped, so runs
    can be repeated and a batch may come in parts.  Malformed lines go to a
    quarantine.  A run counts once its entry is in the ledger; a run that
    was cut off before is done again.
    """
    spark = lines.sparkSession
    version = current_version(spark, root)
    key = ", ".join(f"{c} {lines.schema[c].dataType.simpleString()}" for c in LINE)
    for part in ("sales", "quarantine"):
        stored = _read_or_none(spark, f"{root}/{part}", f"{key}, v int")
        if stored is not None:
            lines = lines.join(stored.filter(F.col("v") <= version).select(*LINE), LINE, "left_anti")
    # Valid and malformed lines stay together until the walk has stored them, so that each is parsed once.
    records = sale_variants(lines).select(*QUARANTINE_COLUMNS, "record", F.try_variant_get("record", "$", SALE_TYPE).alias("sale"))
    walked = walk_fields(records.withColumn("value", F.when(F.col("record").isNull(), F.col("value"))), "record")
    nxt = version + 1
    write_parquet(walked.filter("fields is null").select(*QUARANTINE_COLUMNS), f"{root}/quarantine/v={nxt}")
    fields = walked.filter("fields is not null")
    # Keys with dots can give two fields of a line one path; of equal ones the first stays.
    extra = F.transform(F.filter("fields", lambda f: ~f["path"].isin(DECLARED) & f["text"].isNotNull()),
                        lambda f: F.struct(f["path"].alias("path"), f["text"].alias("text")))
    write_parquet(fields.select(*LINE, *[f"sale.{c}" for c in SALE_FIELDS], extra.alias("extra")), f"{root}/sales/v={nxt}")
    kinds = F.array_distinct(F.transform("fields", lambda f: F.struct(f["path"].alias("field"), f["kind"].alias("kind"))))
    counted = fields.select("batch_id", F.inline(kinds)).groupBy("field").agg(
        F.collect_set("kind").alias("types"), F.count("*").alias("lines"), F.min("batch_id").alias("first_batch_id"),
        F.max("batch_id").alias("last_batch_id"))
    write_parquet(counted, f"{root}/fields/v={nxt}")
    spark.createDataFrame([(nxt,)], "version int").write.mode("append").parquet(f"{root}/ledger")
    return read_fields(spark, root)


def read_fields(spark: SparkSession, root: str) -> DataFrame:
    """Each field found so far: its kinds of value, number of lines, first and last batch, and whether it is declared."""
    parts = spark.read.parquet(f"{root}/fields").filter(F.col("v") <= current_version(spark, root))
    return parts.groupBy("field").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("types")))).alias("types"), F.sum("lines").alias("lines"),
        F.min("first_batch_id").alias("first_batch_id"), F.max("last_batch_id").alias("last_batch_id")).withColumn(
        "declared", F.col("field").isin(DECLARED))


def read_evolved_sales(spark: SparkSession, root: str) -> DataFrame:
    """All stored sales: the declared columns, and a text column for each other field, null where a sale lacks it."""
    sales = spark.read.parquet(f"{root}/sales").filter(F.col("v") <= current_version(spark, root))
    new = [r.field for r in read_fields(spark, root).filter("not declared and types <> array('object')").orderBy("field").collect()]
    text = lambda path: F.get(F.filter("extra", lambda f: f["path"] == path), F.lit(0))["text"]
    return sales.select(*LINE, *SALE_FIELDS, *[text(path).alias(path) for path in new])


def landing_schema_evolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the fields of landed sales changed, from the first batch to the last."""
    return take_lines(table(spark, tables_dir, "sales_landing"), fresh_dir(spark, "evolved_sales"))
