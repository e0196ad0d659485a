"""Dense surrogate ids 1..n for a DataFrame of any size.

The rows are first pinned (each gets a position from its partition number
and its index inside the partition), then written out so the positions can
never change if a task is rerun. Per-partition row counts - one row per
partition - give each partition its starting offset; the id is offset plus
index. Nothing passes through the Spark driver and no window runs over all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import ensure_checkpoint_dir

_INDEX_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def with_row_ids(df: DataFrame, column: str = "id", start: int = 1) -> DataFrame:
    """`df` with a leading column of distinct ids start..start+n-1."""
    ensure_checkpoint_dir(df.sparkSession)
    pinned = df.withColumn("_position", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright(F.col("_position"), _INDEX_BITS)
    index = F.col("_position").bitwiseAND(F.lit((1 << _INDEX_BITS) - 1))
    counts = pinned.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    # One row per partition of `pinned`: bounded by its partition count.
    numbered = pinned.join(F.broadcast(offsets), part == F.col("_part"), "inner")
    ids = (F.col("_offset") + index + F.lit(start)).cast("long").alias(column)
    return numbered.select(ids, *df.columns)
