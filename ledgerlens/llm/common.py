"""Helpers shared by the corpus operators: reading, pinning and skew-safe joins."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import ensure_checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source.rstrip('/')}/{name}.parquet")


def text_of(column: str = "text") -> Column:
    """The text column with null read as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def pin(df: DataFrame) -> DataFrame:
    """Stores `df` in the shared checkpoint folder and reads it back.

    Later jobs neither recompute it nor lose it with an executor, and Spark
    knows its real size when it chooses between broadcast and shuffle joins.
    """
    path = f"{ensure_checkpoint_dir(df.sparkSession)}/pinned-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_per_key(rows: DataFrame, per_key: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Joins `rows` with a table that has at most one row for each key.

    The extra hash key keeps Spark from reusing the partitioning of an
    aggregation below the join. Both sides are then dealt out for the join
    alone, so adaptive execution can split the partition of a hot key.
    """
    def keyed(df: DataFrame) -> DataFrame:
        return df.withColumn("_deal", F.xxhash64(*keys))

    return keyed(rows).join(keyed(per_key), ["_deal", *keys], how).drop("_deal")


def broadcast_keys(keys: DataFrame, most: int = 2_000_000) -> DataFrame:
    """`keys`, a stored table of one or two numbers a row, marked for broadcast if it has at most `most` rows.

    Beyond that, Spark chooses the join.
    """
    return F.broadcast(keys) if keys.count() <= most else keys


def whole_groups(batches: Iterator[pa.RecordBatch], keys: int = 1) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """The rows of sorted batches, so that no group of equal first `keys` columns is torn apart.

    With the rows come the places where their groups begin, the end included. A group may span a few batches.
    """
    def edges(rows: pa.Table) -> np.ndarray:
        columns = [rows.column(i).to_numpy() for i in range(keys)]
        new = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
        return np.concatenate([[0], np.flatnonzero(new) + 1, [rows.num_rows]])

    held = None
    for batch in batches:
        if batch.num_rows:
            rows = pa.Table.from_batches([batch])
            rows = pa.concat_tables([held, rows]) if held is not None else rows
            at = edges(rows)
            if len(at) > 2:
                yield rows.slice(0, at[-2]), at[:-1]
            held = rows.slice(at[-2])
    if held is not None:
        yield held, edges(held)


def without_ids(docs: DataFrame, dropped: DataFrame, key: str = "doc_id") -> DataFrame:
    """The rows of `docs` whose key is not in `dropped`, columns unchanged."""
    gone = pin(dropped.select(F.col(key).alias("_gone")).distinct())
    return docs.join(gone, docs[key] == gone["_gone"], "left_anti")
