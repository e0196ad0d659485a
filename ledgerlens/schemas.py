"""Declared schemas of the extracts, the analysis tables and the feature table.

Extracts are always read with these schemas, binding columns by name, so an
extra index column or a different column order in a file does not matter.
"""

from __future__ import annotations

from pyspark.sql import types as T

EXTRACT_NAMES = (
    "aggregated_transaction",
    "aggregated_user",
    "map_transaction",
    "map_user",
    "top_transaction",
    "top_user",
)

_S = T.StringType()
_I = T.IntegerType()
_L = T.LongType()
_D = T.DoubleType()
_TS = T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


EXTRACT_SCHEMAS: dict[str, T.StructType] = {
    "aggregated_transaction": _struct(
        ("states", _S), ("year", _I), ("quarter", _I), ("trans_type", _S),
        ("trans_counts", _L), ("amount", _D), ("extracted_at", _TS)),
    "aggregated_user": _struct(
        ("states", _S), ("year", _I), ("quarter", _I), ("brand", _S),
        ("user_counts", _L), ("percentage", _D), ("extracted_at", _TS)),
    "map_transaction": _struct(
        ("states", _S), ("year", _I), ("quarter", _I), ("district", _S),
        ("trans_counts", _L), ("amount", _D), ("extracted_at", _TS)),
    "map_user": _struct(
        ("states", _S), ("year", _I), ("quarter", _I), ("district", _S),
        ("registered_user_counts", _L), ("extracted_at", _TS)),
    "top_transaction": _struct(
        ("states", _S), ("year", _I), ("quarter", _I), ("district", _S),
        ("trans_counts", _L), ("amount", _D), ("extracted_at", _TS)),
    "top_user": _struct(
        ("states", _S), ("year", _I), ("quarter", _I), ("district", _S),
        ("registered_user_counts", _L), ("extracted_at", _TS)),
}

# Business key of each extract: the columns that name one reported figure.
BUSINESS_KEYS: dict[str, tuple[str, ...]] = {
    "aggregated_transaction": ("states", "year", "quarter", "trans_type"),
    "aggregated_user": ("states", "year", "quarter", "brand"),
    "map_transaction": ("states", "district", "year", "quarter"),
    "map_user": ("states", "district", "year", "quarter"),
    "top_transaction": ("states", "district", "year", "quarter"),
    "top_user": ("states", "district", "year", "quarter"),
}

# Numeric measures of each extract, audited for outliers.
MEASURES: dict[str, tuple[str, ...]] = {
    "aggregated_transaction": ("trans_counts", "amount"),
    "aggregated_user": ("user_counts", "percentage"),
    "map_transaction": ("trans_counts", "amount"),
    "map_user": ("registered_user_counts",),
    "top_transaction": ("trans_counts", "amount"),
    "top_user": ("registered_user_counts",),
}

STATE_TRANS_USER = _struct(
    ("states", _S), ("year", _I), ("quarter", _I), ("trans_type", _S),
    ("trans_counts", _L), ("amount", _D), ("brand", _S), ("user_counts", _L),
    ("percentage", _D))

DISTRICT_TRANSACTIONS = _struct(
    ("states", _S), ("year", _I), ("quarter", _I), ("district", _S),
    ("trans_counts", _L), ("amount", _D), ("registered_user_counts", _L))

TOP_TRANSACTIONS = DISTRICT_TRANSACTIONS

STATE_YEARLY_TRANSACTIONS = _struct(
    ("states", _S), ("year", _I), ("total_transactions", _L), ("total_amount", _D))


def with_id(schema: T.StructType) -> T.StructType:
    """The schema with a leading bigint surrogate key `id`."""
    return T.StructType([T.StructField("id", _L, True), *schema.fields])


BOUNDARY_TABLE = _struct(("feature_no", _L), ("source", _S), ("feature", _S))

POLYGONS = T.ArrayType(T.ArrayType(T.ArrayType(T.ArrayType(_D))))

FEATURES = T.StructType([
    T.StructField("feature_no", _L, True),
    T.StructField("geom_type", _S, True),
    T.StructField("region_key", _S, True),
    T.StructField("properties", T.MapType(_S, _S), True),
    T.StructField("polygons", POLYGONS, True),
    T.StructField("point", T.ArrayType(_D), True),
])
