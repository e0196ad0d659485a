"""Reference SQL of the data-quality reports, for checking them in DuckDB.

Built from the declared schemas, keys and measures, so each report covers
exactly the columns its Spark job covers. DuckDB's DISTINCT treats nulls as
equal, as the reports do.
"""

from __future__ import annotations

from pyspark.sql import types as T

from ledgerlens.plans.catalog_sql import clean_sql
from ledgerlens.schemas import BUSINESS_KEYS, EXTRACT_NAMES, EXTRACT_SCHEMAS, MEASURES


def _missing(name: str, data_type: T.DataType) -> str:
    if isinstance(data_type, T.DoubleType):
        return f"{name} IS NULL OR isnan({name})"
    return f"{name} IS NULL"


def _profile(table: str) -> str:
    fields = EXTRACT_SCHEMAS[table].fields
    counts = ", ".join(
        f"count(*) FILTER (WHERE {_missing(f.name, f.dataType)}) AS m{i}" for i, f in enumerate(fields))
    rows = " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, '{f.dataType.simpleString()}' AS data_type, "
        f"n AS row_count, {len(fields)} AS column_count, m{i} AS null_count, dups AS duplicate_rows FROM s, d"
        for i, f in enumerate(fields))
    return (f"SELECT * FROM (WITH s AS (SELECT CAST(count(*) AS BIGINT) AS n, {counts} FROM {table}), "
            f"d AS (SELECT CAST((SELECT count(*) FROM {table}) - (SELECT count(*) FROM "
            f"(SELECT DISTINCT * FROM {table})) AS BIGINT) AS dups) {rows})")


PROFILE_EXTRACTS_SQL = " UNION ALL ".join(_profile(t) for t in EXTRACT_NAMES)


def _key_repeats(table: str) -> str:
    keys = BUSINESS_KEYS[table]
    cols = ", ".join(clean_sql(k) if k in ("states", "district") else k for k in keys)
    return (f"SELECT '{table}' AS table_name, '{','.join(keys)}' AS key_columns, "
            f"CAST((SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT {cols} FROM {table})) "
            "AS BIGINT) AS duplicate_keys")


EXTRACT_KEY_DUPLICATES_SQL = " UNION ALL ".join(_key_repeats(t) for t in EXTRACT_NAMES)


def _audit(table: str, column: str) -> str:
    v = f"CAST({column} AS DOUBLE)"
    values = f"SELECT {v} AS v FROM {table} WHERE {column} IS NOT NULL AND NOT isnan({v})"
    return (
        f"SELECT * FROM (WITH vals AS ({values}), q AS (SELECT quantile_cont(v, 0.25) AS q1, "
        "quantile_cont(v, 0.75) AS q3 FROM vals), f AS (SELECT q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lf, "
        "q3 + 1.5 * (q3 - q1) AS uf, q3 - 1.5 * (q3 - q1) AS rf FROM q) "
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, q1, q3, iqr, lf AS lower_fence, "
        "uf AS upper_fence, CAST((SELECT count(*) FROM vals WHERE v < lf OR v > uf) AS BIGINT) AS outliers, "
        "rf AS reference_upper_fence, "
        "CAST((SELECT count(*) FROM vals WHERE v < lf OR v > rf) AS BIGINT) AS reference_outliers FROM f)")


EXTRACT_OUTLIER_AUDIT_SQL = " UNION ALL ".join(
    _audit(t, c) for t in EXTRACT_NAMES for c in MEASURES[t]) + " ORDER BY table_name, column_name"
