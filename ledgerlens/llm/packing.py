"""Packs tokenised documents into fixed-length training sequences.

Each sequence has three limits: tokens, segments and loss-bearing tokens. It
takes one piece after another: of those that fit, the one whose demands have the
largest dot product with the room left. When none fits any more, a
piece is cut to fill the sequence.

Documents are dealt at random into groups of some hundred sequences, and each
group is packed on its own, so at most one sequence of a group stays partly empty.
Only token counts and checksums are shuffled, never texts or ids: the checksums cover
cells of 64 ids, and pieces are cut at the edges of cells.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.common import pin, read_table, text_of
from ledgerlens.llm.tokens import load_tokenizer, word_tokenizer_path

CELL = 64
_ZEROS = bytes(4 * CELL)


def joined_crc32(parts: list[int], last_bytes: int) -> int:
    """The CRC-32 of the cells' bytes in a row, from each cell's CRC-32. Only the last may be short."""
    total = parts[0]
    for i, part in enumerate(parts[1:], 2):
        zeros = _ZEROS[:last_bytes] if i == len(parts) else _ZEROS
        total = zlib.crc32(zeros, total) ^ zlib.crc32(zeros) ^ part
    return total


def token_cells(docs: DataFrame, tokenizer: str, end_id: int, key: str, text: str) -> DataFrame:
    """Each document's number of ids, end id included, and the CRC-32 of each cell of 64 ids."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Packing often follows other steps on the same executors, so it takes less memory and more time.
        encoder, end = load_tokenizer(tokenizer, 150_000, 1 << 21), end_id.to_bytes(4, "little")
        for batch in batches:
            sizes, cells = [], []
            for ids in encoder.encode(batch.column(1)):
                ids = memoryview(ids + end)
                sizes.append(len(ids) // 4)
                cells.append([zlib.crc32(ids[i:i + 4 * CELL]) for i in range(0, len(ids), 4 * CELL)])
            yield pa.record_batch([batch.column(0), pa.array(sizes, pa.int64()), pa.array(cells, pa.list_(pa.int64()))],
                                  names=[key, "doc_tokens", "cells"])

    source = docs.select(key, text_of(text).cast("binary").alias("text"))
    return source.mapInArrow(run, f"`{key}` {docs.schema[key].dataType.simpleString()}, doc_tokens bigint, cells array<bigint>")


def pack(sizes: np.ndarray, losses: np.ndarray, limits: tuple[int, int, int], cell: int = CELL) -> list[tuple[int, int, int, int, int]]:
    """Packs items of `sizes` tokens, `losses` of them loss-bearing, into sequences.

    `limits` are a sequence's tokens, segments and loss-bearing tokens. Items are
    cut at multiples of `cell` where that is needed. The loss-bearing tokens of a
    cut item count in full for each part, up to the part's length.
    Returns (item, start, length, sequence, offset) tuples.
    """
    most = np.array(limits, np.int64)
    if most[1] < 1 or min(most[0], most[2]) < cell:
        raise ValueError("a sequence must hold a segment of one cell")
    need = np.stack([sizes, np.ones_like(sizes), np.minimum(losses, sizes)], axis=1).astype(np.int64)
    start = np.zeros(len(sizes), np.int64)
    share = need / most
    placed, room, sequence, offset = [], most.copy(), 0, 0
    left = need[:, 0] > 0
    while left.any():
        fits = left & (need <= room).all(axis=1)
        if fits.any():
            item = int(np.argmax(np.where(fits, share @ (room / most), -1.0)))
            length = int(need[item, 0])
        else:
            length = int(min(room[0], room[2])) // cell * cell
            item = int(np.argmax(np.where(left, need[:, 0], 0)))
            if room[1] < 1 or not 0 < length < need[item, 0]:
                sequence, offset, room = sequence + 1, 0, most.copy()
                continue
        placed.append((item, int(start[item]), length, sequence, offset))
        room -= (length, 1, min(length, int(need[item, 2])))
        start[item] += length
        offset += length
        need[item, 0] -= length
        need[item, 2] = min(need[item, 2], need[item, 0])
        share[item] = need[item] / most
        left[item] = need[item, 0] > 0
    return placed


def _packed_group(rows: pd.DataFrame, limits: tuple[int, int, int], key: str) -> pd.DataFrame:
    """Packs the documents of one group; long ones enter as items of a sequence's length."""
    unit = min(limits[0], limits[2]) // CELL * CELL
    sizes = rows["doc_tokens"].to_numpy(np.int64)
    units = -(-sizes // unit)
    owner = np.repeat(np.arange(len(rows)), units)
    base = (np.arange(len(owner)) - np.repeat(np.cumsum(units) - units, units)) * unit
    tokens = np.minimum(unit, sizes[owner] - base)
    bearing = np.ceil(rows["loss_tokens"].to_numpy(np.float64)[owner]).astype(np.int64)
    cells, keys, group = rows["cells"].to_list(), rows[key].to_list(), int(rows["_group"].iloc[0])
    out = []
    for item, start, length, sequence, offset in pack(tokens, bearing, limits):
        doc, start = int(owner[item]), int(base[item]) + start
        parts = cells[doc][start // CELL:-(-(start + length) // CELL)]
        crc = joined_crc32([int(c) for c in parts], 4 * ((length - 1) % CELL + 1))
        out.append((keys[doc], start, length, crc, int(sizes[doc]), (group << 32) + sequence, offset))
    return pd.DataFrame(out, columns=[key, "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 4096, segments: int = 256, loss: int | None = None,
                   end_id: int = 2, key: str = "doc_id", text: str = "text", loss_column: str | None = None,
                   group_tokens: int = 1 << 20, group_rows: int = 1024) -> DataFrame:
    """Pieces of `docs` and their places in sequences of at most `length` tokens.

    A sequence also holds at most `segments` pieces and `loss` loss-bearing tokens
    (default: `length`). `loss_column` counts a document's loss-bearing tokens; by
    default all are. Every id, `end_id` after each text included, lies in exactly
    one piece. Null and empty texts consist of the end id. Repeated rows are
    packed separately, under the same key. An empty table gives an empty result.

    Returns `key`, start, length, ids_crc32, doc_tokens, sequence_id and offset.
    """
    limits = (length, segments, loss or length)
    if loss_column:
        bearing = docs.select(key, text, F.coalesce(loss_column, F.lit(0)).cast("bigint").alias("loss_tokens"))
        named = bearing.select(F.struct(key, "loss_tokens").alias("_row"), text)
        cells = token_cells(named, tokenizer, end_id, "_row", text).select("_row.*", "doc_tokens", "cells")
    else:
        cells = token_cells(docs, tokenizer, end_id, key, text).withColumn("loss_tokens", F.col("doc_tokens"))
    cells = pin(cells)
    tokens, n = cells.agg(F.coalesce(F.sum("doc_tokens"), F.lit(0)), F.count(F.lit(1))).first()
    groups = max(1, tokens // group_tokens, n // group_rows)
    # The position spreads rows that repeat a key.
    group = F.pmod(F.xxhash64(key, F.monotonically_increasing_id()), F.lit(groups))
    kind = cells.schema[key].dataType.simpleString()
    return cells.withColumn("_group", group).groupBy("_group").applyInPandas(
        lambda rows: _packed_group(rows, limits, key),
        f"`{key}` {kind}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint")


def packed_documents(spark: SparkSession, source: str) -> DataFrame:
    """The documents table packed into sequences of 4096 tokens."""
    return pack_documents(read_table(spark, source, "documents"), word_tokenizer_path())
