"""Keeping the latest arriving version of each business key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_versions(df: DataFrame, keys: Sequence[str], arrival: str = "extracted_at") -> DataFrame:
    """One row per key (nulls equal nulls): the row with the greatest arrival time.

    Written as an aggregate, so each task first reduces its own rows to one
    per key before the shuffle; a key with many versions never gathers them
    in one place. Exact repeats collapse; between different rows tied on the
    arrival time, the one with the greatest values is kept, whatever the input order.
    """
    cols = df.columns
    row = F.struct(*[F.col(c) for c in cols])
    latest = F.max_by(row, F.struct(F.col(arrival), row))
    return df.groupBy(*keys).agg(latest.alias("_row")).select(*[F.col(f"_row.{c}").alias(c) for c in cols])


def latest_value(measure: str, arrival: str = "extracted_at", when: Column | None = None) -> Column:
    """Aggregate: the measure's largest non-null value among a key's latest rows, else null.

    A null sorts below every value, so the greatest (arrival, measure) pair holds it.
    Rows for which `when` is not true are left out.
    """
    pair = F.struct(F.col(arrival).alias("at"), F.col(measure).alias("value"))
    return F.max(pair if when is None else F.when(when, pair))["value"]
