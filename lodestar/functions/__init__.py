"""Column-expression helpers shared by the operators.

All helpers return ``pyspark.sql.Column`` objects built from Spark built-ins,
so they stay inside whole-stage code generation.
"""

from lodestar.functions.numbers import round_half_up_ratio, safe_ratio
from lodestar.functions.time import (
    epoch_micros,
    epoch_seconds,
    instant_to_wall,
    iso_date,
    seconds_between,
    wall_to_instant,
)

__all__ = [
    "epoch_micros",
    "epoch_seconds",
    "instant_to_wall",
    "iso_date",
    "round_half_up_ratio",
    "safe_ratio",
    "seconds_between",
    "wall_to_instant",
]
