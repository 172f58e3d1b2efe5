"""From a raw documents table to training sequences, in four stages.

Toxic documents go, near-duplicates are reduced to one document, secrets
are masked, and what remains is packed into sequences.  Every stage takes
the table that the stage before it wrote, so a lost machine costs no more
than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.context import table
from lodestar.llm.packing import pack_documents
from lodestar.llm.secret_scan import masked_secrets
from lodestar.llm.simhash import near_duplicate_groups
from lodestar.llm.storage import stored
from lodestar.llm.toxicity import fit_toxicity, held_out, toxicity


def _row_key() -> list[Column]:
    """Two hashes that tell rows apart by id and text."""
    return [F.xxhash64("doc_id", "text").alias("__row"), F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("__sum")]


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without those that are more likely toxic than not, judged by the labelled ones.

    Null and empty texts are judged alike, as texts without words; repeated
    rows go or stay together; an empty table stays empty.  Each row is judged
    where it is read, so no text is sent between machines.
    """
    labels = table(spark, tables_dir, "labels").filter(~held_out("doc_id"))
    return docs.filter(toxicity(fit_toxicity(docs, labels), "text")["score"] < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id, or with any text where ids are null."""
    groups = near_duplicate_groups(docs.select("doc_id", "text", *_row_key()), shingle_words=3, max_distance=2,
                                   carry=("__row", "__sum"))
    kept = (groups.filter(F.col("doc_id").eqNullSafe(F.col("component_id"))).groupBy("group_fingerprint")
                  .agg(F.min(F.struct("__row", "__sum")).alias("row")).select("row.*"))
    return (docs.select("*", *_row_key()).join(kept, ["__row", "__sum"], "left_semi")
                .dropDuplicates(["__row", "__sum"]).select(*docs.columns))


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with every secret in their text replaced by its kind in brackets.

    Null texts stay null, and repeated rows stay repeated.  A column
    ``n_chars``, where there is one, gets the new length.
    """
    masked = docs.withColumn("text", masked_secrets("text"))
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Training sequences: one row per piece of a document, with its token ids.

    A null text counts as empty; an empty table gives no rows.
    """
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each to the stored result of the one before."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
