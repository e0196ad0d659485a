"""Compresses vectors to one byte for each part, with codebooks learned on all of them.

Vectors are cut into parts, and each part is replaced by the number of its codebook's
nearest entry. Space is divided into a grid of boxes, and for each box that holds a part the
entries are listed that can be nearest to some point in it: those whose
least distance to the box does not exceed the smallest greatest distance of any entry. The list
is remembered, so further parts in the box are only compared with the entries on it.

Components are integers, so distances, sums and means are exact and every run gives the same codes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.common import join_per_key, pin, read_table

_REACH = 32  # boxes to each side of zero; the outermost ones have no end
_FAR = np.int64(1) << 60
_LARGEST = 1 << 26  # of a component, so that squared distances fit 64 bits
_ROWS = 1024  # compared at a time


class GridCoder:
    """Finds the nearest codebook entry of parts, by boxes of `width` in each dimension."""

    def __init__(self, entries: np.ndarray, width: int, remembered: int = 100_000):
        self.entries, self.width, self._limit = entries, width, remembered
        self._near: dict[bytes, np.ndarray] = {}
        low = np.arange(-_REACH, _REACH, dtype=np.int64)[:, None, None] * width
        below, above = low - entries.T, entries.T - (low + width - 1)  # box, dimension, entry
        below[0], above[-1] = -_FAR, -_FAR
        self._least = np.maximum(np.maximum(below, above), 0) ** 2
        most = np.maximum(np.abs(low - entries.T), np.abs(low + width - 1 - entries.T)) ** 2
        most[[0, -1]] = _FAR >> 8
        self._most = most

    def _candidates(self, boxes: np.ndarray) -> np.ndarray:
        """For each box, given by a number in each dimension, which entries can be nearest in it."""
        least = sum(self._least[boxes[:, i], i] for i in range(boxes.shape[1]))
        most = sum(self._most[boxes[:, i], i] for i in range(boxes.shape[1]))
        return least <= most.min(axis=1, keepdims=True)

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each part's entry and squared distance; ties go to the lower index."""
        codes, errors = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
        for at in range(0, len(parts), _ROWS):
            codes[at:at + _ROWS], errors[at:at + _ROWS] = self._nearest(parts[at:at + _ROWS])
        return codes, errors

    def _nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        boxes = np.clip(parts // self.width + _REACH, 0, 2 * _REACH - 1).astype(np.uint8)
        keys = [b.tobytes() for b in boxes]
        if len(self._near) > self._limit:
            self._near = {}
        new = {k: i for i, k in enumerate(keys) if k not in self._near}
        if new:
            self._near.update(zip(new, self._candidates(boxes[list(new.values())])))
        part, entry = np.nonzero(np.stack([self._near[k] for k in keys]))
        distance = ((parts[part] - self.entries[entry]) ** 2).sum(axis=1)
        first = np.searchsorted(part, np.arange(len(parts)))
        errors = np.minimum.reduceat(distance, first)
        best = np.flatnonzero(distance == errors[part])
        return entry[best[np.searchsorted(part[best], np.arange(len(parts)))]], errors


def _matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _coders(codebooks: np.ndarray, width: int) -> list[GridCoder]:
    return [GridCoder(entries, width) for entries in codebooks]


def _updated(vectors: DataFrame, codebooks: np.ndarray, width: int) -> np.ndarray:
    """The codebooks with each entry moved to the mean of its parts. Unused entries stay."""
    parts, entries, size = codebooks.shape
    shared = vectors.sparkSession.sparkContext.broadcast(codebooks)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coders = _coders(shared.value, width)
        total, used = np.zeros((parts * entries, size), np.int64), np.zeros(parts * entries, np.int64)
        for batch in batches:
            rows = _matrix(batch.column(0))
            for i, coder in enumerate(coders):
                own = rows[:, i * size:(i + 1) * size]
                codes = coder.nearest(own)[0] + i * entries
                np.add.at(total, codes, own)
                np.add.at(used, codes, 1)
        there = np.flatnonzero(used)
        yield pa.record_batch([pa.array(there, pa.int32()), pa.array(used[there]), pa.array(list(total[there]), pa.list_(pa.int64()))],
                              names=["entry", "n", "sums"])

    # At most one row for each entry and task is shuffled, and one for each entry is returned.
    found = vectors.select("_v").mapInArrow(sums, "entry int, n bigint, sums array<bigint>")
    added = [F.sum(F.col("sums")[i]) for i in range(size)]
    moved = codebooks.reshape(-1, size).copy()
    for row in found.groupBy("entry").agg(F.sum("n"), F.array(*added)).collect():
        moved[row[0]] = np.array(row[2]) // row[1]
    shared.destroy()
    return moved.reshape(codebooks.shape)


def compress_vectors(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024, width: int = 32,
                     key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """One row for each usable row of `vectors`: its code, its error and its label's.

    Each component x becomes floor(`scale` * x). A codebook starts as its part of the
    `entries` vectors with the smallest keys. A round assigns all parts and moves each entry to the
    floor of its parts' mean. `width` is the side of a box in these integers and has no influence on the result.

    Rows whose vector is null, empty, or holds null or non-finite components are left out, as are those of another
    length than most. Null keys come last, and rows that repeat a key are coded separately, in the order of
    their vectors. With fewer rows than `entries`, the codebooks are as much smaller. An empty table gives an empty result.
    Components of 65,536 or more raise an error at the default scale, as their distances need over 64 bits.

    Returns `key`, code (two hexadecimal digits for each part), error (the squared
    distance), label_error (summed over the label, null labels together) and codebooks_sha256.
    """
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * F.lit(float(scale))))
    rows = pin(vectors.where(F.coalesce(sound, F.lit(False)) & (F.size(vector) > 0)).select(F.col(key).alias("_id"), F.col(label).alias("_label"), whole.alias("_v")))
    length = rows.agg(F.mode(F.size("_v"), True)).first()[0]
    kind = vectors.schema[key].dataType.simpleString()
    result = f"`{key}` {kind}, code string, error bigint, label_error bigint, codebooks_sha256 string"
    if length is None:
        return vectors.sparkSession.createDataFrame([], result)
    if length % parts or not 1 <= entries <= 256:
        raise ValueError("the vectors' length must be a multiple of the parts, and there can be 256 entries at most")
    rows = rows.where(F.size("_v") == length)
    if rows.agg(F.max(F.greatest(F.array_max("_v"), -F.array_min("_v")))).first()[0] >= _LARGEST:
        raise ValueError("components are too large for exact distances")

    first = rows.orderBy(F.asc_nulls_last("_id"), "_v").select("_v").limit(entries).toArrow().column("_v").combine_chunks()
    codebooks = np.ascontiguousarray(_matrix(first).reshape(-1, parts, length // parts).swapaxes(0, 1))
    codebooks = reduce(lambda books, _: _updated(rows, books, width), range(rounds), codebooks)
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    shared, size = rows.sparkSession.sparkContext.broadcast(codebooks), length // parts

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coders = _coders(shared.value, width)
        for batch in batches:
            found = _matrix(batch.column(2))
            codes, errors = zip(*[coder.nearest(found[:, i * size:(i + 1) * size]) for i, coder in enumerate(coders)])
            names = [bytes(c).hex() for c in np.stack(codes, axis=1).astype(np.uint8)]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(names), pa.array(sum(errors))], names=["_id", "_label", "code", "error"])

    coded = pin(rows.mapInArrow(code, f"_id {kind}, _label {vectors.schema[label].dataType.simpleString()}, code string, error bigint"))
    # A null label joins as a value of its own.
    named = coded.withColumn("_label", F.struct("_label"))
    errors = named.groupBy("_label").agg(F.sum("error").alias("label_error"))
    return join_per_key(named, errors, ["_label"]).select(
        F.col("_id").alias(key), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def embedding_codes(spark: SparkSession, source: str) -> DataFrame:
    """Codes of four bytes for the embeddings table."""
    return compress_vectors(read_table(spark, source, "embeddings"))
