"""Near-duplicate detection on 64-bit SimHash fingerprints.

A fingerprint is embedded as the number of set bits in each of its 32
two-bit segments. One differing bit moves one of these counts by one, so the
Manhattan distance of two embeddings never exceeds the number of differing
bits. Fingerprints within two bits therefore always share a grid cell that is
at most one step from both embeddings. That makes the range join an equality
join on cells: each fingerprint enters its own cell and the next ones.

Cells with a single fingerprint go. In the others, the exact check looks for a
64-bit pattern that is at most one bit from both fingerprints. At most 65
fingerprints can surround one pattern, and all of them are within two bits of
each other, so each is linked to the smallest: no pairs are formed, whatever
the size of a group of copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.common import join_per_key, pin, read_table, text_of, without_ids
from ledgerlens.llm.components import smallest_reachable

SEGMENT_BITS = 2
_LOW_BITS = np.uint64(0x5555555555555555)
_BLOCK = 1 << 16  # shingles counted at a time


def fingerprint(text: bytes, shingle_words: int = 3, seed: int = 42) -> int:
    """SimHash of a UTF-8 text: bit i is set if it is set in over half of the shingles' hashes."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    size = min(shingle_words, len(words))
    n = len(words) - size + 1
    ones = np.zeros(64, np.int64)
    for i in range(0, n, _BLOCK):
        spans = zip(starts[i:min(i + _BLOCK, n)].tolist(), ends[i + size - 1:i + size - 1 + _BLOCK].tolist())
        hashes = b"".join([xxhash.xxh64_digest(joined[a:b], seed) for a, b in spans])
        ones += np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 3) -> DataFrame:
    """Rows (`key`, fingerprint) with the fingerprint as a bigint, one for each row of `docs`."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(found, pa.int64())], names=[key, "fingerprint"])

    # As bytes: Python needs no decoded text, and only A-Z change case.
    source = docs.select(F.col(key).cast("bigint").alias(key), text_of(text).cast("binary").alias("text"))
    return source.mapInArrow(run, f"`{key}` bigint, fingerprint bigint")


def _embedding(prints: np.ndarray) -> np.ndarray:
    """The set bits of each two-bit segment, counted in place."""
    return prints - ((prints >> np.uint64(1)) & _LOW_BITS)


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each fingerprint with its own cell and every cell one step away."""
    for batch in batches:
        signed = batch.column(0).to_numpy(zero_copy_only=False)
        counts = _embedding(signed.view(np.uint64))
        cells, owners = [counts], [signed]
        for shift in range(0, 64, SEGMENT_BITS):
            one = np.uint64(1 << shift)
            here = (counts >> np.uint64(shift)) & np.uint64(3)
            for there, more in ((counts + one, here < SEGMENT_BITS), (counts - one, here > 0)):
                cells.append(there[more])
                owners.append(signed[more])
        yield pa.record_batch([np.concatenate(cells).view(np.int64), np.concatenate(owners)], names=["cell", "fingerprint"])


def _midpoints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The patterns at most one bit from a fingerprint that lie in the given cell."""
    for batch in batches:
        cell = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
        signed = batch.column(1).to_numpy(zero_copy_only=False)
        prints = signed.view(np.uint64)
        same = _embedding(prints) == cell
        patterns, owners = [prints[same]], [signed[same]]
        for bit in range(64):
            flipped = prints ^ np.uint64(1 << bit)
            near = _embedding(flipped) == cell
            patterns.append(flipped[near])
            owners.append(signed[near])
        yield pa.record_batch([np.concatenate(patterns).view(np.int64), np.concatenate(owners)], names=["pattern", "fingerprint"])


def links_within_two_bits(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints at 2 or fewer differing bits.

    Not every such pair is listed, but each is joined by a chain of links, and
    every link is such a pair.
    """
    cells = prints.select("fingerprint").mapInArrow(_cells, "cell bigint, fingerprint bigint")
    shared = cells.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("cell"))).where("_n > 1").drop("_n")
    near = shared.mapInArrow(_midpoints, "pattern bigint, fingerprint bigint")
    around = near.groupBy("pattern").agg(F.collect_set("fingerprint").alias("all")).where(F.size("all") > 1)
    return around.select(F.explode("all").alias("a"), F.array_min("all").alias("b")).where("a != b").distinct()


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 3) -> DataFrame:
    """One row for each row of `docs`: `key`, fingerprint (hex) and component_id.

    Documents are linked when their fingerprints differ in 2 or fewer bits;
    component_id is the smallest key that a document reaches over such links,
    itself included. Texts of fewer words than a shingle are hashed whole. Null
    and empty texts have fingerprint zero and are linked like any other. Rows
    with a null key get the component of their fingerprint. Other columns of
    `docs` are ignored; an empty table gives an empty result.
    """
    rows = pin(fingerprints(docs, key, text, shingle_words))
    prints = pin(rows.groupBy("fingerprint").agg(F.min(key).alias("_first")))
    roots = smallest_reachable(links_within_two_bits(prints))
    prints = join_per_key(prints, roots.withColumnRenamed("node", "fingerprint"), ["fingerprint"], "left")
    prints = pin(prints.withColumn("root", F.coalesce("root", "fingerprint")))
    components = prints.groupBy("root").agg(F.min("_first").alias("component_id"))
    named = pin(join_per_key(prints, components, ["root"]).select("fingerprint", "component_id"))
    return join_per_key(rows, named, ["fingerprint"]).select(
        key, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """The documents table's near-duplicate components."""
    return near_duplicate_groups(read_table(spark, source, "documents"))


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """`docs` with the smallest doc_id left of each near-duplicate component."""
    return without_ids(docs, near_duplicate_groups(docs).where("doc_id != component_id"))
