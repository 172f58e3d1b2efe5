"""Readers, writers and declared schemas."""

from lodestar.sources.files import (
    read_csv,
    read_json,
    read_parquet,
    write_csv,
    write_json,
    write_parquet,
)
from lodestar.sources.json_records import parse_json_records, parse_sale_json
from lodestar.sources.schemas import (
    FLAT_SALE_COLUMNS,
    LANDING_SALE_TYPE,
    LANDING_SCHEMA,
    SALE_SCHEMA,
    SALE_TYPE,
)

__all__ = [
    "FLAT_SALE_COLUMNS",
    "LANDING_SALE_TYPE",
    "LANDING_SCHEMA",
    "SALE_SCHEMA",
    "SALE_TYPE",
    "parse_json_records",
    "parse_sale_json",
    "read_csv",
    "read_json",
    "read_parquet",
    "write_csv",
    "write_json",
    "write_parquet",
]
