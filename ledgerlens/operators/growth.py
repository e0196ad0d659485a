"""Growth of yearly series: against the previous calendar year or previous row."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.numeric import growth_rate


def calendar_growth(
    df: DataFrame, partition: Sequence[str], year: str, measure: str, out: str
) -> DataFrame:
    """Growth against exactly the year before, in one scan.

    Rows must be unique per (partition, year). The base is the value of the
    row whose year is one less (a range frame of [-1, -1]); a missing year, a
    zero or null base, or a null value gives null.
    """
    w = Window.partitionBy(*partition).orderBy(F.col(year)).rangeBetween(-1, -1)
    before = F.first(measure).over(w)
    return df.withColumn(out, F.when(F.col(year).isNotNull(), growth_rate(F.col(measure), before)))


def previous_row_growth(
    df: DataFrame, partition: Sequence[str], order: str, measures: Mapping[str, str]
) -> DataFrame:
    """Growth against the previous row of each partition, whatever its year.

    A null value is first replaced by the last earlier non-null value of the
    partition; growth is then (x - p) / p with p the previous row's filled
    value, null on the first row or when p is null or 0. `measures` maps a
    measure to its output column.
    """
    w = Window.partitionBy(*partition).orderBy(F.asc_nulls_first(order))
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = df
    for m, name in measures.items():
        filled = F.last(F.col(m), ignorenulls=True).over(running)
        out = out.withColumn(f"_filled_{m}", filled)
        out = out.withColumn(name, growth_rate(F.col(f"_filled_{m}"), F.lag(f"_filled_{m}").over(w)))
    return out.drop(*[f"_filled_{m}" for m in measures])
