"""Data-quality operators: profiles, repeats, quantiles and outlier fences.

Measures of several tables are handled as one long table of
(table_name, column_name, value) rows, so every audit is one distributed job
whatever the number of tables and columns.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.session import ensure_checkpoint_dir

GROUP = ("table_name", "column_name")


def missing(c: str, data_type: T.DataType) -> Column:
    """Null, or NaN for floating-point columns."""
    col = F.col(f"`{c}`")
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def duplicate_count(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row, `duplicates`: rows minus distinct rows on `columns` (all by default).

    Nulls equal nulls. Repeats are combined on the map side before the
    shuffle, so a heavily repeated row costs one record per task.
    """
    cols = list(columns) if columns is not None else df.columns
    groups = df.groupBy(*[F.col(f"`{c}`") for c in cols]).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("duplicates"))


def long_values(tables: Mapping[str, DataFrame], measures: Mapping[str, Sequence[str]]) -> DataFrame:
    """(table_name, column_name, value) for every non-null, non-NaN measure value."""
    parts = []
    for name, cols in measures.items():
        df = tables[name]
        for c in cols:
            v = F.col(c).cast("double")
            parts.append(df.where(v.isNotNull() & ~F.isnan(v)).select(
                F.lit(name).alias("table_name"), F.lit(c).alias("column_name"), v.alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ranked_values(values: DataFrame, groups: Sequence[str] = GROUP, salt_seed: int = 17) -> DataFrame:
    """(*groups, value, _rank): each value's rank in the whole table sorted by group and value, pinned.

    Values are sorted by a distributed range sort; a random tiebreaker
    spreads a heavily repeated value over many tasks. Each row's rank is its
    partition's offset (from one count per partition) plus its index in the
    partition, so no group is ever gathered in one place.
    """
    ensure_checkpoint_dir(values.sparkSession)
    keyed = values.withColumn("_salt", F.rand(salt_seed))
    ordered = keyed.repartitionByRange(*groups, "value", "_salt").sortWithinPartitions(*groups, "value", "_salt")
    pinned = ordered.withColumn("_position", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright(F.col("_position"), 33)
    index = F.col("_position").bitwiseAND(F.lit((1 << 33) - 1))
    counts = pinned.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    # One row per partition: bounded by the partition count.
    return pinned.join(F.broadcast(offsets), part == F.col("_part")).select(
        *groups, "value", (F.col("_offset") + index).alias("_rank"))


def exact_quantiles(values: DataFrame, probs: Mapping[str, float], accuracy: int = 10000) -> DataFrame:
    """Linearly interpolated quantiles per (table_name, column_name), exactly.

    The q-quantile of n sorted values v_0..v_{n-1} is v_lo + (pos - lo)(v_hi - v_lo)
    with pos = q (n - 1), lo = floor(pos), hi = ceil(pos). Sketches bracket each quantile
    between two values. The values below a bracket are counted, and only those inside it are
    sorted: about 4 / `accuracy` of all, repeats aside. `values` is read three times.
    """
    points = [min(max(q + d, 0.0), 1.0) for q in probs.values() for d in (-2 / accuracy, 2 / accuracy)]
    sketch = values.groupBy(*GROUP).agg(F.percentile_approx("value", points, accuracy).alias("_at"))
    named = F.array(*[F.struct(F.lit(name).alias("_q"), F.lit(float(q)).alias("_prob"), F.col("_at")[2 * i].alias("_least"), F.col("_at")[2 * i + 1].alias("_most"))
                      for i, (name, q) in enumerate(probs.items())])
    ensure_checkpoint_dir(values.sparkSession)
    brackets = sketch.select(*GROUP, F.inline(named)).checkpoint()

    # One row per quantile and measure: bounded by the number of measures.
    placed = values.join(F.broadcast(brackets), list(GROUP))
    v, least, most = F.col("value"), F.col("_least"), F.col("_most")
    counts = placed.groupBy(*GROUP, "_q", "_prob").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(v < least).alias("_below"), F.count_if(v <= most).alias("_upto"),
        F.max(F.when(v < least, v)).alias("_before"), F.min(F.when(v > most, v)).alias("_behind"))
    inside = ranked_values(placed.where((v >= least) & (v <= most)).select(*GROUP, "_q", "value"), (*GROUP, "_q"))
    first = inside.groupBy(*GROUP, "_q").agg(F.min("_rank").alias("_first"))
    position = F.col("_prob") * (F.col("_n") - 1).cast("double")
    wanted = counts.join(F.broadcast(first), [*GROUP, "_q"]).withColumn("_pos", position)
    wanted = wanted.withColumn("_lo", F.floor("_pos")).withColumn("_hi", F.ceil("_pos")).checkpoint()
    at = F.col("_rank") - F.col("_first") + F.col("_below")
    hits = inside.join(F.broadcast(wanted), [*GROUP, "_q"]).where((at == F.col("_lo")) | (at == F.col("_hi")))
    hits = hits.groupBy(*GROUP, "_q").agg(F.max(F.when(at == F.col("_lo"), v)).alias("_vlo"), F.max(F.when(at == F.col("_hi"), v)).alias("_vhi"))
    found = wanted.join(F.broadcast(hits), [*GROUP, "_q"], "left")

    # A rank just outside of the bracket belongs to the nearest value there.
    def value(rank: str, hit: str) -> Column:
        return F.when(F.col(rank) < F.col("_below"), F.col("_before")).when(F.col(rank) >= F.col("_upto"), F.col("_behind")).otherwise(F.col(hit))

    lo, hi = value("_lo", "_vlo"), value("_hi", "_vhi")
    found = found.withColumn("_v", lo + (F.col("_pos") - F.col("_lo")) * (hi - lo))
    return found.groupBy(*GROUP).pivot("_q", list(probs)).agg(F.first("_v"))


def approx_quantiles(values: DataFrame, probs: Mapping[str, float], accuracy: int = 10000) -> DataFrame:
    """Quantiles per (table_name, column_name) from mergeable sketches.

    Each result is a value of the column whose rank is within n / accuracy
    of the exact rank. Sketches are built per task and merged, so the job
    never holds all values of a column.
    """
    names = list(probs)
    sketch = F.percentile_approx("value", [float(probs[n]) for n in names], accuracy)
    out = values.groupBy(*GROUP).agg(sketch.alias("_qs"))
    return out.select(*GROUP, *[F.col("_qs")[i].alias(n) for i, n in enumerate(names)])


def iqr_fences(quartiles: DataFrame, k: float = 1.5) -> DataFrame:
    """Adds iqr, lower_fence, upper_fence and the original rule's upper fence (q3 - k iqr)."""
    iqr = F.col("q3") - F.col("q1")
    return quartiles.select(
        *GROUP, "q1", "q3", iqr.alias("iqr"),
        (F.col("q1") - F.lit(k) * iqr).alias("lower_fence"),
        (F.col("q3") + F.lit(k) * iqr).alias("upper_fence"),
        (F.col("q3") - F.lit(k) * iqr).alias("reference_upper_fence"))


def count_outside(values: DataFrame, fences: DataFrame) -> DataFrame:
    """Counts values strictly outside each measure's fences, under both upper fences."""
    # One row per measure: bounded by the number of audited columns.
    joined = values.join(F.broadcast(fences.select(*GROUP, "lower_fence", "upper_fence",
                                                   "reference_upper_fence")), list(GROUP))
    v = F.col("value")
    below = v < F.col("lower_fence")
    return joined.groupBy(*GROUP).agg(
        F.count_if(below | (v > F.col("upper_fence"))).alias("outliers"),
        F.count_if(below | (v > F.col("reference_upper_fence"))).alias("reference_outliers"))
