"""Writes token ids as compressed blocks and reads them back.

The documents are sorted by key over the partitions, and each partition's ids
are cut into blocks of a million. A stored row is one block: its place, its coded ids, the
CRC-32 of the ids, and which documents lie in it. Blocks are coded independently,
so any of them can be read alone. They are stored as Parquet, which Spark writes
and reads on any file system and commits as a whole.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm import range_coder
from ledgerlens.llm.common import read_table, text_of
from ledgerlens.llm.range_coder import BLOCK_IDS, ROW_IDS
from ledgerlens.llm.tokens import load_tokenizer, word_tokenizer_path
from ledgerlens.session import ensure_checkpoint_dir

_PIECE = "struct<doc: bigint, key: bigint, start: bigint, length: bigint>"
_PIECE_ARROW = pa.struct([(n, pa.int64()) for n in ("doc", "key", "start", "length")])


def _coded(ids: np.ndarray) -> list[bytes]:
    """One block's ids, coded in rows. The last row is filled up with zeros."""
    return range_coder.encode(np.pad(ids, (0, -len(ids) % ROW_IDS)).reshape(-1, ROW_IDS))


def _coded_blocks(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int) -> Iterator[pa.RecordBatch]:
    encoder, end, part = load_tokenizer(tokenizer), np.uint32(end_id).tobytes(), TaskContext.get().partitionId()
    held, pieces, size, doc, block = [], [], 0, 0, 0

    def flush(last: bool) -> Iterator[pa.RecordBatch]:
        nonlocal held, pieces, size, block
        ids = np.frombuffer(b"".join(held), "<u4")
        whole = len(ids) if last else len(ids) // BLOCK_IDS * BLOCK_IDS
        if whole:
            coded = [_coded(ids[i:min(i + BLOCK_IDS, whole)]) for i in range(0, whole, BLOCK_IDS)]
            inside, rest = [[] for _ in coded], []
            for d, key, start, length in pieces:  # cut at the edges of blocks
                while length:
                    at = start // BLOCK_IDS
                    if at >= len(coded):
                        rest.append((d, key, start - whole, length))
                        break
                    n = min(length, (at + 1) * BLOCK_IDS - start)
                    inside[at].append({"doc": d, "key": key, "start": start % BLOCK_IDS, "length": n})
                    start, length = start + n, length - n
            sizes = [min(BLOCK_IDS, whole - i * BLOCK_IDS) for i in range(len(coded))]
            sums = [zlib.crc32(ids[i * BLOCK_IDS:i * BLOCK_IDS + n].tobytes()) for i, n in enumerate(sizes)]
            yield pa.record_batch([
                pa.array([part] * len(coded), pa.int32()), pa.array(range(block, block + len(coded)), pa.int64()), pa.array(sizes, pa.int64()),
                pa.array(coded, pa.list_(pa.binary())), pa.array(sums, pa.int64()), pa.array(inside, pa.list_(_PIECE_ARROW)),
            ], names=["part", "block", "n_ids", "coded", "crc32", "pieces"])
            held, pieces, size, block = [ids[whole:].tobytes()], rest, len(ids) - whole, block + len(coded)

    for batch in batches:
        for key, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1))):
            ids += end
            held.append(ids)
            pieces.append((doc, key, size, len(ids) // 4))
            size, doc = size + len(ids) // 4, doc + 1
            if size >= BLOCK_IDS:
                yield from flush(last=False)
    yield from flush(last=True)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1, key: str = "doc_id", text: str = "text") -> None:
    """Writes the ids of `docs` to `path` in ascending order of `key`, a null key first.

    `end_id` follows each text; null and empty texts consist of it alone. Ids must be below 65536.
    """
    source = docs.select(F.col(key).cast("bigint").alias("key"), text_of(text).cast("binary").alias("text"))
    ordered = source.repartitionByRange("key").sortWithinPartitions("key")
    ordered.mapInArrow(
        lambda batches: _coded_blocks(batches, tokenizer, end_id),
        f"part int, block bigint, n_ids bigint, coded array<binary>, crc32 bigint, pieces array<{_PIECE}>").write.parquet(path)


def _decoded_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(batch.num_rows):
            part, block, n, coded, crc, pieces = (batch.column(c)[at].as_py() for c in ("part", "block", "n_ids", "coded", "crc32", "pieces"))
            ids = range_coder.decode(coded, ROW_IDS).astype("<u4").ravel()
            if zlib.crc32(ids[:n]) != crc:
                raise ValueError(f"block {block} of part {part} is damaged")
            out = [(part, p["doc"], p["key"], block * BLOCK_IDS + p["start"], p["length"],
                    zlib.crc32(ids[p["start"]:p["start"] + p["length"]])) for p in pieces]
            yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*out)], names=["part", "doc", "key", "at", "n", "crc"])


def _joined_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds up each document's pieces, which come one after the other."""
    current = None
    for batch in batches:
        out = []
        for part, doc, key, at, n, crc in zip(*(c.to_pylist() for c in batch.columns)):
            if current and current[:2] == [part, doc]:
                zeros = bytes(4 * n)
                current[4] += n
                current[5] = zlib.crc32(zeros, current[5]) ^ zlib.crc32(zeros) ^ crc
            else:
                if current:
                    out.append(current)
                current = [part, doc, key, at, n, crc]
        if out:
            yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*out)], names=batch.schema.names)
    if current:
        yield pa.record_batch([pa.array([c], pa.int64()) for c in current], names=["part", "doc", "key", "at", "n", "crc"])


def read_token_index(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """Decodes all blocks under `path`: each document's start, number of ids and their CRC-32.

    A block whose checksum doesn't fit raises an error.
    """
    blocks = spark.read.parquet(path)
    kind = "part bigint, doc bigint, key bigint, at bigint, n bigint, crc bigint"
    pieces = blocks.mapInArrow(_decoded_pieces, kind)
    docs = pieces.repartition("part", "doc").sortWithinPartitions("part", "doc", "at").mapInArrow(_joined_pieces, kind)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = blocks.groupBy(F.col("part").alias("_part")).agg(F.sum("n_ids").alias("_n"))
    parts = parts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    # One row for each partition that was written.
    return docs.join(F.broadcast(parts), docs["part"] == parts["_part"]).select(
        F.col("key").alias(key), (F.col("_before") + F.col("at")).alias("start"), F.col("n").alias("n_tokens"), F.col("crc").alias("ids_crc32"))


def document_token_files(spark: SparkSession, source: str) -> DataFrame:
    """Writes the documents table's token ids below the checkpoint folder and reads them back."""
    path = f"{ensure_checkpoint_dir(spark)}/tokens-{uuid.uuid4().hex}"
    write_token_files(read_table(spark, source, "documents"), path, word_tokenizer_path())
    return read_token_index(spark, path)
