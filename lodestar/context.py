"""Where jobs keep intermediate and output datasets.

Jobs that write (flattened sales, metric tables, upserted state, stream
checkpoints) need a folder every executor can reach.  The cluster names one
in ``spark.checkpoint.dir``; it is read from the session and used as is.
Only when no checkpoint folder is configured at all (a bare local session)
does this module pick one under the session's warehouse folder and register
it as the checkpoint folder, so ``DataFrame.checkpoint()`` works too.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

_FALLBACK_SUBDIR = "_lodestar_work"


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    try:
        current = spark.sparkContext.getCheckpointDir()
    except Exception:
        current = None
    return current or None


def work_root(spark: SparkSession) -> str:
    """Shared folder for this library's datasets, creating the setting if unset."""
    configured = _configured_checkpoint_dir(spark)
    if configured:
        return configured.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    root = f"{warehouse}/{_FALLBACK_SUBDIR}"
    spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the work root (not yet created)."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder to write to."""
    try:
        current = spark.sparkContext.getCheckpointDir()
    except Exception:
        current = None
    if not current:
        spark.sparkContext.setCheckpointDir(work_root(spark))


def table(spark: SparkSession, tables_dir: str, name: str):
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
