"""Marked stretches of text: how they are listed, counted and masked.

A span is a struct of ``kind``, ``start`` and ``stop``, in code points, with
``stop`` exclusive.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

SPANS = "array<struct<kind string, start int, stop int>>"


def count_kind(spans: str, kind: str) -> Column:
    """Number of spans of one kind, as a long."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def of_kinds(spans: str, kinds: Sequence[str]) -> Column:
    """The spans of the given kinds, in the order they had."""
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def listed(spans: Column | str) -> Column:
    """``kind:start:stop`` of each span, joined by commas; empty for none."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def masked(text: str | None, spans: list | None) -> str | None:
    """One text with every span replaced by its kind in brackets; overlapping spans become one."""
    if not text or not spans:
        return text
    kept, at = [], 0
    for start, stop, kind in sorted((s["start"], s["stop"], s["kind"]) for s in spans):
        if start >= at:
            kept += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, stop)
    return "".join(kept) + text[at:]


@F.arrow_udf(StringType())
def mask_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """:func:`masked` for a column of texts and one of their spans."""
    return pa.array([masked(t, s) for t, s in zip(texts.to_pylist(), spans.to_pylist())], pa.string())
