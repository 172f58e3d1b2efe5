"""Streaming upsert of landed sale lines into the current-state sales table.

The stream reads landing files (declared schema); each micro-batch is merged
with ``lodestar.plans.landing.commit_landing``.  The merge keeps the
latest-arriving line of each sale and rewrites only the hash buckets of the
table that the micro-batch touches, so a micro-batch replayed after a crash
or a restart changes nothing, one file's lines may come in several
micro-batches, and a micro-batch costs work in proportion to itself, not to
the table.
Malformed lines go to the table's quarantine as a side output.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from lodestar.context import ensure_checkpoint_dir
from lodestar.plans.landing import CURRENT_BUCKETS, commit_landing, read_current
from lodestar.sources.schemas import LANDING_SCHEMA


def start_landing_upsert(spark: SparkSession, source_dir: str, table_root: str, checkpoint_dir: str,
                         available_now: bool = True, max_files_per_trigger: int | None = None,
                         processing_time: str = "1 minute", buckets: int = CURRENT_BUCKETS) -> StreamingQuery:
    """Start the stream from ``source_dir`` into the current-state table at ``table_root``.

    ``available_now`` processes what has landed and stops (a scheduled run);
    otherwise the stream keeps polling every ``processing_time``.  ``buckets``
    sets the table's number of hash buckets when it gets its first rows.
    """
    ensure_checkpoint_dir(spark)
    reader = spark.readStream.schema(LANDING_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.parquet(source_dir)

    def upsert(batch, epoch_id):
        commit_landing(batch, table_root, buckets)

    writer = lines.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def current_table(spark: SparkSession, table_root: str):
    """The current-state table the stream maintains (None before its first merge)."""
    return read_current(spark, table_root)
