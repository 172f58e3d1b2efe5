"""Declared schemas of the sales data.

Readers use these instead of inference: inference costs an extra pass over
the input and silently changes types when a file happens to hold odd values.
"""

from __future__ import annotations

from pyspark.sql import types as T

_PRODUCT = (
    "struct<id:string,name:string,category:string,"
    "specifications:struct<weight:double,dimensions:struct<length:double,width:double,height:double>>>"
)
_CUSTOMER = "struct<id:string,location:struct<country:string,city:string>>"
_PAYMENT = (
    "struct<method:string,amount:double,currency:string,status:string,"
    "details:struct<transaction_fee:double,tax:double>>"
)
_SHIPPING = "struct<method:string,cost:double,estimated_days:bigint>"

# One nested sale record as the sales files deliver it.
SALE_TYPE = (
    f"struct<transaction_id:string,date:string,product:{_PRODUCT},customer:{_CUSTOMER},"
    f"payment:{_PAYMENT},shipping:{_SHIPPING}>"
)


def _f(name: str, dtype: T.DataType) -> T.StructField:
    return T.StructField(name, dtype, True)


def _struct(*fields: T.StructField) -> T.StructType:
    return T.StructType(list(fields))


_S, _D, _L = T.StringType(), T.DoubleType(), T.LongType()

SALE_SCHEMA = _struct(
    _f("transaction_id", _S),
    _f("date", _S),
    _f("product", _struct(
        _f("id", _S), _f("name", _S), _f("category", _S),
        _f("specifications", _struct(
            _f("weight", _D),
            _f("dimensions", _struct(_f("length", _D), _f("width", _D), _f("height", _D))))))),
    _f("customer", _struct(_f("id", _S), _f("location", _struct(_f("country", _S), _f("city", _S))))),
    _f("payment", _struct(
        _f("method", _S), _f("amount", _D), _f("currency", _S), _f("status", _S),
        _f("details", _struct(_f("transaction_fee", _D), _f("tax", _D))))),
    _f("shipping", _struct(_f("method", _S), _f("cost", _D), _f("estimated_days", _L))),
)

# Landed sale lines may also carry a sales channel and a payment discount.
_LANDING_PAYMENT = (
    "struct<method:string,amount:double,currency:string,status:string,"
    "details:struct<transaction_fee:double,tax:double,discount:double>>"
)
LANDING_SALE_TYPE = (
    f"struct<transaction_id:string,date:string,product:{_PRODUCT},customer:{_CUSTOMER},"
    f"payment:{_LANDING_PAYMENT},shipping:{_SHIPPING},channel:string>"
)

# A landed line: which batch and file it came in, and its raw JSON text.
LANDING_SCHEMA = _struct(
    _f("batch_id", _L), _f("file_name", _S), _f("line_no", _L), _f("received_at", T.TimestampNTZType()),
    _f("value", _S),
)

# The flat sale table, in column order, with the nested path of each column.
# ``dimensions`` is derived (length x width x height) rather than copied.
FLAT_SALE_COLUMNS: list[tuple[str, str | None]] = [
    ("transaction_id", "transaction_id"),
    ("date", "date"),
    ("product_id", "product.id"),
    ("name", "product.name"),
    ("category", "product.category"),
    ("weight", "product.specifications.weight"),
    ("dimensions", None),
    ("customer_id", "customer.id"),
    ("country", "customer.location.country"),
    ("city", "customer.location.city"),
    ("payment_method", "payment.method"),
    ("payment_amount", "payment.amount"),
    ("currency", "payment.currency"),
    ("status", "payment.status"),
    ("transaction_fee", "payment.details.transaction_fee"),
    ("tax", "payment.details.tax"),
    ("shipping_method", "shipping.method"),
    ("shipping_cost", "shipping.cost"),
    ("estimated_days", "shipping.estimated_days"),
]

_FLAT_TYPES = {"weight": _D, "payment_amount": _D, "transaction_fee": _D, "tax": _D, "shipping_cost": _D,
               "estimated_days": _L}
FLAT_SALE_SCHEMA = _struct(*[_f(name, _FLAT_TYPES.get(name, _S)) for name, _ in FLAT_SALE_COLUMNS])
