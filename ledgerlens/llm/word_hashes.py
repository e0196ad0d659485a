"""64-bit hashes of all words of many texts at once, on numpy columns."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

_LONG = 1 << 12  # bytes of a word that is hashed on its own
_STEP = 1 << 16  # bytes hashed at a time
_LOWER = bytes(range(256)).lower()


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit numbers over all bits; different numbers stay different."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_BYTES = mixed(np.arange(1, 257, dtype=np.uint64))[np.frombuffer(_LOWER, np.uint8)]
_PLACES = mixed(np.arange(1001, 1001 + _LONG, dtype=np.uint64)) | np.uint64(1)


def slices(batches: Iterator[pa.RecordBatch], text: int, most: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """The batches in slices of at most `most` bytes in column `text`, or of one longer text."""
    for batch in batches:
        _, edges = text_bytes(batch.column(text))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(edges, edges[at] + most, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def text_bytes(column: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts of an Arrow column without nulls, and where each text begins, the end included."""
    edges = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    return np.frombuffer(data, np.uint8)[edges[0]:edges[-1]] if data else np.zeros(0, np.uint8), edges - edges[0]


def word_hashes(data: np.ndarray, edges: np.ndarray, blanks: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, starts and ends of the words of texts that lie one behind the other.

    Words are runs of bytes outside `blanks`, and none goes over an edge. A-Z count as a-z.
    """
    blank = np.zeros(256, bool)
    blank[list(blanks)] = True
    inside = ~blank[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    inner = edges[(edges > 0) & (edges < len(data))]
    first[inner] |= inside[inner]
    last[inner - 1] |= inside[inner - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    hashes = np.zeros(len(starts), np.uint64)
    values = np.where(blank, np.uint64(0), _BYTES)
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(starts, starts[at] + _STEP)))
        begin, end = starts[at], ends[to - 1]
        own = starts[at:to] - begin
        place = np.arange(end - begin) - np.repeat(own, np.diff(own, append=end - begin))
        hashes[at:to] = np.add.reduceat(values[data[begin:end]] * _PLACES[np.minimum(place, _LONG - 1)], own)
        at = to
    for i in np.flatnonzero(ends - starts >= _LONG):
        hashes[i] = xxhash.xxh64_intdigest(data[starts[i]:ends[i]].tobytes().lower())
    return mixed(hashes), starts, ends
