"""Connected components of a large graph, as repeated joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import join_per_key, pin


def _hang_on_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Links every neighbour of a node to the smallest node near it.

    With `larger_only`, a node sees all its neighbours and moves those larger
    than itself; otherwise it sees only smaller ones and moves itself as well.
    """
    if larger_only:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("_m"))
        moved = join_per_key(both.where("b > a"), smallest, ["a"])
        moved = moved.select(F.col("b").alias("a"), F.least("a", "_m").alias("b"))
    else:
        smallest = links.groupBy("a").agg(F.min("b").alias("_m"))
        moved = join_per_key(links, smallest, ["a"])
        moved = moved.select(F.col("b").alias("a"), F.col("_m").alias("b")).unionByName(
            smallest.select("a", F.col("_m").alias("b")))
    return moved.where("a != b").distinct()


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For each linked node, the smallest node that it can reach.

    `links` has two bigint columns `a` and `b`, in any direction, repeats
    allowed. Returns rows (node, root) for every node that has a link to another
    one, except the roots themselves. The number of passes grows with the
    logarithm of a component's size; no component is gathered in one place.
    """
    found = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    found, state = pin(found), None
    while True:
        digest = found.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if digest == state or not digest[0]:
            return found.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = digest
        found = pin(_hang_on_smallest(_hang_on_smallest(found, larger_only=True), larger_only=False))
