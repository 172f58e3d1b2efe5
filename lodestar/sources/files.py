"""File readers and writers.

Writers overwrite their target folder (the datasets are rebuilt whole, so a
rerun leaves the same files) and spread rows by the partition columns before
writing, so each partition folder gets a few well-sized files instead of one
small file per upstream task.
"""

from __future__ import annotations

from collections.abc import Sequence

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BLANK_KEYS = "blank_keys"


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None,
             infer: bool = False, multi_line: bool = False) -> DataFrame:
    """CSV with a header row.

    ``multi_line`` reads text that holds line breaks; each file is then read
    by one task, so leave it off for large files without them.

    With ``schema`` the columns are typed by it; otherwise every column is
    text unless ``infer`` asks Spark to guess types (an extra pass).
    """
    reader = (spark.read.option("header", True).option("multiLine", multi_line).option("escape", '"')
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", infer).csv(path)


def read_json(spark: SparkSession, path: str | list[str], schema: T.StructType | str | None = None,
              multiline: bool = False) -> DataFrame:
    """JSON records; one object per line, or whole-file documents with ``multiline``.

    A top-level array in a multi-line document gives one row per element.
    """
    reader = spark.read.option("multiLine", multiline)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | str | None = None,
                 base_path: str | None = None) -> DataFrame:
    """Parquet dataset; partition columns are recovered from folder names.

    ``base_path`` lets a caller read a few partition folders directly while
    keeping their partition columns.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if base_path is not None:
        reader = reader.option("basePath", base_path)
    return reader.parquet(path)


def _holds_array(spark: SparkSession, path: str) -> dict[str, bool]:
    """For each JSON file under ``path`` that is not empty, whether it holds an array rather than one object per line.

    The first value of a file tells: reading stops behind it, after one line
    where each has an object.  Files whose first value is neither an object
    nor an array with elements, is broken or is too large for a variant are
    searched for a line that opens an array.
    """
    first = spark.read.options(multiLine=True, singleVariantColumn="first", recursiveFileLookup=True).json(path).select(
        "_metadata.file_path", F.try_variant_get("first", "$[0]", "variant").isNotNull().alias("array"),
        F.try_variant_get("first", "$", "map<string,variant>").isNotNull().alias("object")).collect()
    found = {unquote(r.file_path): r.array for r in first if r.array or r.object}
    unclear = [unquote(r.file_path) for r in first if not (r.array or r.object)]
    if unclear:
        opens = F.max(F.col("value").rlike(r"^\s*\[")).alias("array")
        lines = spark.read.text(unclear).select("value", "_metadata.file_path")
        found |= {unquote(r.file_path): r.array for r in lines.groupBy("file_path").agg(opens).collect()}
    return found


def read_json_files(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """JSON files that hold either one object per line or one array of objects, over any number of lines.

    Each file with an array is read whole by one task; all others are split
    as usual.
    """
    rows = spark.createDataFrame([], schema)
    files = _holds_array(spark, path)
    for array in (False, True):
        chosen = [f for f, is_array in files.items() if is_array == array]
        if chosen:
            rows = rows.unionByName(read_json(spark, chosen, schema, multiline=array))
    return rows


def mark_blank_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Name the ``keys`` that are empty text in a column of its own: partition folders keep empty text as null."""
    return df.withColumn(BLANK_KEYS, F.array_compact(F.array(*[F.when(F.col(k) == "", k) for k in keys])))


def restore_blank_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Undo :func:`mark_blank_keys` after reading.  Filter on the partition columns first, so that folders are skipped."""
    blank = {k: F.when(F.array_contains(BLANK_KEYS, k), "").otherwise(F.col(k)) for k in keys}
    return df.withColumns(blank).drop(BLANK_KEYS)


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite ``path`` with ``df`` as Parquet, partitioned by ``partition_by``."""
    cols = list(partition_by)
    if cols:
        df = df.hint("rebalance", *cols)
    writer = df.write.mode("overwrite")
    if cols:
        writer = writer.partitionBy(*cols)
    writer.parquet(path)


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Overwrite ``path`` with ``df`` as CSV with a header row.

    Text is written exactly as it is, outer spaces and line breaks included,
    and times with their microseconds; ``read_csv`` gives both back.

    ``single_file`` funnels every row through one task; use it only for
    small exports meant for people.
    """
    if single_file:
        df = df.coalesce(1)
    (df.write.mode("overwrite").option("header", True)
       .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")
       .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][XXX]").option("escape", '"')
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def write_json(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with ``df`` as JSON lines (one object per line, splittable)."""
    df.write.mode("overwrite").json(path)
