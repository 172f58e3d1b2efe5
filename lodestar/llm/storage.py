"""Intermediate tables in the folder that all executors share, and texts in the memory of a worker."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from lodestar.context import fresh_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    This cuts the lineage: later steps survive lost executors without
    repeating the work, and several readers share one computation.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def each_text(texts: pa.Array, at_once: int = 128) -> Iterator:
    """The values of an Arrow array as Python objects, of which a worker makes only a few at a time."""
    for start in range(0, len(texts), at_once):
        yield from texts.slice(start, at_once).to_pylist()
