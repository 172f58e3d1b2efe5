"""JSON text columns to typed, nested columns.

Parsing goes through Spark's variant type: ``try_parse_json`` reads any JSON
text (null when it is not JSON), and ``try_variant_get`` casts the value to a
declared struct field by field, so a number sent as text (``"68.51"``) reads
as that number, unknown fields are ignored, and a field of the wrong shape
becomes null without losing the rest of the record.

``try_parse_json`` stops at the end of the first value and ignores what
follows.  The text is therefore read as the first element of a list with an
end mark behind it: text that holds anything but one value has no mark there.
The mark is the text's own hash, which no text can hold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.sources.schemas import LANDING_SALE_TYPE


def _single_value(column: str) -> str:
    """SQL for the variant that the text of ``column`` holds, null unless it is exactly one JSON value.

    An object that names a key twice is ambiguous, and null too.
    """
    mark = f"md5(CAST(`{column}` AS BINARY))"
    listed = f"try_parse_json(concat('[', `{column}`, ',\"', {mark}, '\"]'))"
    return (f"CASE WHEN try_variant_get({listed}, '$[1]', 'string') = {mark} AND try_variant_get({listed}, '$[2]') IS NULL "
            f"THEN try_variant_get({listed}, '$[0]') END")


def parse_json_records(df: DataFrame, column: str, type_ddl: str, out: str = "parsed") -> DataFrame:
    """Add ``out``: the JSON text in ``column`` cast to the struct ``type_ddl``.

    Text that is not JSON, or JSON that is not an object, gives null.
    """
    return df.withColumn(out, F.expr(f"try_variant_get({_single_value(column)}, '$', '{type_ddl}')"))


def _is_sale_object() -> Column:
    """True when the parsed value ``__v`` is an object whose ``transaction_id`` is non-empty text."""
    tid_type = F.expr("schema_of_variant(try_variant_get(__v, '$.transaction_id'))")
    tid_text = F.expr("try_variant_get(__v, '$.transaction_id', 'string')")
    return F.coalesce((tid_type == F.lit("STRING")) & (F.length(tid_text) > 0), F.lit(False))


def sale_variants(df: DataFrame, column: str = "value", out: str = "record") -> DataFrame:
    """Add ``out``: the JSON value in ``column``, with all its fields, or null where it is no valid sale."""
    return (df.withColumn("__v", F.expr(_single_value(column))).withColumn(out, F.when(_is_sale_object(), F.col("__v")))
              .drop("__v"))


def parse_sale_json(df: DataFrame, column: str = "value", out: str = "sale",
                    flag: str = "is_corrupt") -> DataFrame:
    """Parse landed sale JSON into ``out`` (the landing sale struct) and ``flag``.

    A line is a valid sale when it is one JSON object whose ``transaction_id``
    is a non-empty string; for any other line ``out`` is null and ``flag``
    is true.  Malformed input never fails the job.
    """
    with_variant = df.withColumn("__v", F.expr(_single_value(column)))
    valid = _is_sale_object()
    parsed = F.expr(f"try_variant_get(__v, '$', '{LANDING_SALE_TYPE}')")
    return (
        with_variant.withColumn(flag, ~valid)
        .withColumn(out, F.when(valid, parsed))
        .drop("__v")
    )
