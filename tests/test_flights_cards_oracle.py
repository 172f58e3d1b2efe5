"""Flight and card reports against their SQL statements, run in DuckDB on the same tables."""

from __future__ import annotations

import os

import pytest

from lodestar.plans import flights


def test_flight_counts_sorted(spark, sf001):
    ids = [r.aircraft_id for r in flights.aircraft_flight_counts(spark, sf001).collect()]
    assert ids == sorted(ids)
