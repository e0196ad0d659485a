"""Top-k lists, per-group top-n and leaders, with ties broken deterministically."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import ensure_checkpoint_dir


def largest_first(measure: str, tie_keys: Sequence[str]) -> list[Column]:
    """Sort order: measure descending with nulls last, then keys ascending."""
    return [F.desc_nulls_last(measure), *[F.asc_nulls_first(k) for k in tie_keys]]


def top_k(df: DataFrame, measure: str, k: int, tie_keys: Sequence[str]) -> DataFrame:
    """The k rows with the largest measure; planned as a single top-k sort."""
    return df.orderBy(*largest_first(measure, tie_keys)).limit(k)


def top_n_per_group(
    df: DataFrame, group: Sequence[str], measure: str, n: int, tie_keys: Sequence[str]
) -> DataFrame:
    """The first n rows of each group by descending measure, exactly n on ties.

    Spark plans the rank filter as a group limit that also runs before the
    shuffle, so a large group sends at most n rows per task.
    """
    w = Window.partitionBy(*group).orderBy(*largest_first(measure, tie_keys))
    ranked = df.withColumn("_rank", F.row_number().over(w))
    return ranked.where(F.col("_rank") <= n).drop("_rank")


def leader_per_group(df: DataFrame, group: Sequence[str], measure: str, tie_keys: Sequence[str]) -> DataFrame:
    """The single top row of each group."""
    return top_n_per_group(df, group, measure, 1, tie_keys)


def groups_at(counts: DataFrame, keys: Sequence[str], skip: int, size: int) -> tuple[DataFrame, int]:
    """The groups that hold the rows `skip` + 1 to `skip` + `size` of a table sorted by `keys` first.

    `counts` has one row (*keys, count) for each group. Comes with how many of those groups'
    first rows lie before the wanted ones. The groups are dealt out by range, and the ranges' sums tell in which ones
    to look, so no task sees all groups.
    """
    ensure_checkpoint_dir(counts.sparkSession)
    ranged = counts.repartitionByRange(*keys).withColumn("_part", F.spark_partition_id()).checkpoint()
    wanted, start, before = [], 0, 0
    # One row for each partition.
    for part, n in ranged.groupBy("_part").agg(F.sum("count")).orderBy("_part").collect():
        if before < skip + size and skip < before + n:
            start = start if wanted else before
            wanted.append(part)
        before += n
    upto = F.sum("count").over(Window.orderBy(*[F.asc_nulls_first(k) for k in keys])) + start
    found = ranged.where(F.col("_part").isin(wanted)).withColumn("_upto", upto).withColumn("_from", F.col("_upto") - F.col("count"))
    found = found.where((F.col("_from") < skip + size) & (F.col("_upto") > skip))
    first = found.agg(F.min("_from")).first()[0]
    return found.select(*keys), 0 if first is None else skip - first
