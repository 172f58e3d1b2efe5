"""Time helpers for wall-clock (``timestamp_ntz``) columns.

Event tables store wall-clock times without a zone.  ``unix_timestamp`` on
such a column goes through the session time zone, which shifts values and
breaks durations around daylight-saving changes, so durations here are taken
with ``timestampdiff`` against a wall-clock epoch, which never consults a zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(ts) -> Column:
    """Whole seconds since the wall-clock epoch, the fraction truncated."""
    return F.expr(f"timestampdiff(SECOND, {_EPOCH}, {_sql(ts)})")


def epoch_micros(ts) -> Column:
    """Microseconds since the wall-clock epoch."""
    return F.expr(f"timestampdiff(MICROSECOND, {_EPOCH}, {_sql(ts)})")


def seconds_between(start, end) -> Column:
    """``end - start`` in seconds, each time first truncated to whole seconds."""
    return epoch_seconds(end) - epoch_seconds(start)


def wall_to_instant(ts) -> Column:
    """Wall-clock time as a ``timestamp`` with the same digits in UTC.

    Structured Streaming watermarks and session windows need ``timestamp``;
    this mapping keeps durations exact whatever the session time zone is.
    """
    return F.timestamp_micros(epoch_micros(ts))


def instant_to_wall(ts) -> Column:
    """Inverse of :func:`wall_to_instant`."""
    return F.expr(f"timestampadd(MICROSECOND, unix_micros({_sql(ts)}), {_EPOCH})")


def iso_date(text) -> Column:
    """``yyyy-MM-dd`` text as a date; any other text (or an invalid day) is null."""
    return F.expr(f"try_to_date({_sql(text)}, 'yyyy-MM-dd')")


def _sql(c) -> str:
    if isinstance(c, str):
        return ".".join(f"`{part}`" for part in c.split("."))
    raise TypeError("time helpers take column names")
