"""Exact ratios and half-up rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_ratio(numerator, denominator) -> Column:
    """``numerator / denominator`` as a double, null when the divisor is 0 or null."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def round_half_up_ratio(numerator, denominator, scale: int = 2) -> Column:
    """``numerator / denominator`` rounded half away from zero, as a double.

    Both inputs must be integral (sums of whole seconds, sums of whole salary
    units, counts).  The rounding is done in exact integer arithmetic, so a
    true half is never lost to binary floating point; null when the divisor is
    0 or null.
    """
    num = _col(numerator).cast("long")
    den = _col(denominator).cast("long")
    factor = 10 ** scale
    magnitude = F.call_function("div", F.abs(num) * (2 * factor) + F.abs(den), F.abs(den) * 2)
    signed = F.when((num < 0) != (den < 0), -magnitude).otherwise(magnitude)
    return F.when(den != 0, (signed.cast("double") / factor))
