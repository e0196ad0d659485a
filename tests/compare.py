"""Comparing a Spark result with a DuckDB reference query over the same files."""

from __future__ import annotations

import math
from datetime import date, datetime, timezone
from pathlib import Path

import duckdb
import pandas as pd

TABLES = ("aggregated_transaction", "aggregated_user", "map_transaction", "map_user",
          "top_transaction", "top_user", "state_boundaries")


def duck(source: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(source) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime):
        return v.astimezone(timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, date):  # DuckDB's frames hold dates as timestamps
        return datetime(v.year, v.month, v.day)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if pd.isna(v) if not isinstance(v, (list, tuple, dict)) else False:
        return None
    if hasattr(v, "item"):
        return v.item()
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else v) for v in row)


def rows_equal(a: list, b: list, rel: float = 1e-9) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if x is None or y is None:
            if x is not y and not (x is None and y is None):
                return False
            continue
        if isinstance(x, float) or isinstance(y, float):
            if not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-9):
                return False
        elif x != y:
            return False
    return True


def assert_same(spark_df, expected: pd.DataFrame, ordered: bool = False, rel: float = 1e-9):
    """Equal column names and rows; floats within `rel`; order checked when asked."""
    got_cols = spark_df.columns
    assert list(got_cols) == list(expected.columns), (got_cols, list(expected.columns))
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    exp = [tuple(_norm(v) for v in r) for r in expected.itertuples(index=False, name=None)]
    assert len(got) == len(exp), f"{len(got)} rows, expected {len(exp)}"
    if not ordered:
        got = sorted(got, key=_key)
        exp = sorted(exp, key=_key)
    bad = [(g, e) for g, e in zip(got, exp) if not rows_equal(list(g), list(e), rel)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"


def rows_of(df) -> list[tuple]:
    """All rows as sorted tuples, repeats included."""
    return sorted(map(tuple, df.collect()), key=str)
