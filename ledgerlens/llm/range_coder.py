"""An adaptive range coder for token ids that codes many rows of ids in step.

All rows of a block share one model. An id is predicted by how often it came before in
any of them: after the same two ids (order 2), after the same one (order 1) and anywhere
(order 0). Each order gets a share of the code range that shrinks with the number of
different ids its context has had; what is left goes to all ids alike. The
longest context that knows an id codes it.

The counts are renewed whenever the rows' known part has grown fourfold, so each renewal is one
sort of its ids. The arithmetic runs on whole numpy columns, one id of every row at a time.
"""

from __future__ import annotations

import numpy as np

ROW_IDS = 256
BLOCK_IDS = 1 << 20  # the most ids that may share a model
_IDS = 1 << 16
_PAIRS = 1 << 18  # contexts told apart at order 2
_TABLE = 1 << 20  # places where an id is looked up
_SCALE = 31  # bits of the code range that the orders share
_LOW = 0xFFFFFFFF
_LOW_WORD = np.uint64(_LOW)
_WORD = np.uint64(32)


def _pair(before: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The context of order 2 that follows two ids."""
    return (before * 0x9E3779B1 + last * 0x85EBCA6B >> 20) & _PAIRS - 1


def _mixed(keys: np.ndarray) -> np.ndarray:
    """A place in a table for each id in its context."""
    return (keys * 0x9E3779B1 >> 24) & _TABLE - 1


def _segments(steps: int) -> list[tuple[int, int]]:
    """Stretches of the rows that are coded with the same counts."""
    edges = [0, 1]
    while edges[-1] < steps:
        edges.append(4 * edges[-1])
    return [(a, min(b, steps)) for a, b in zip(edges, edges[1:]) if a < steps]


class _Counts:
    """What the ids so far predict, at orders 2, 1 and 0.

    An entry describes an id in its context: the id, how many of the context's ids are
    smaller, and how many are the same. A context is described by its share of the range in
    4096ths, the number of its ids, and the place of its first id among all that are sorted by context.
    """

    def __init__(self, ids: np.ndarray, pair: np.ndarray, last: np.ndarray):
        self.keys, self.entries, self.same, self.known = [], [], [], []
        for order, context in enumerate((pair, last, None)):
            if context is None:
                counts = np.bincount(ids.ravel(), minlength=_IDS)
                keys = np.flatnonzero(counts)
                same = counts[keys]
            else:
                every = np.sort((context << 16 | ids).ravel().astype((np.int64, np.uint32)[order]))
                new = np.ones(len(every), bool)
                np.not_equal(every[1:], every[:-1], out=new[1:])
                at = np.flatnonzero(new)
                keys, same = every[at].astype(np.int64), np.diff(at, append=len(every))
            at, slot = np.cumsum(same) - same, keys >> 16
            heads = np.flatnonzero(np.diff(slot, prepend=-1))  # each context's first different id
            kinds, first = np.diff(heads, append=len(keys)), at[heads]
            total = np.diff(first, append=ids.size)
            known = np.zeros((_PAIRS, _IDS, 1)[order], np.int64)
            # At least a 32nd is left to lower orders.
            known[slot[heads]] = np.minimum(total * 4096 // (total + kinds), 3968) << 45 | total << 24 | first + order * ids.size
            self.keys.append(keys)
            self.entries.append(keys & _IDS - 1 | at - np.repeat(first, kinds) << 16 | same << 36)
            self.same.append(same)
            self.known.append(known)
        self.uniform = 3 * ids.size

    def by_place(self) -> np.ndarray:
        """The entry at each place among the sorted ids of all orders, then those of all ids alike."""
        return np.concatenate([*map(np.repeat, self.entries, self.same), np.arange(_IDS) * (1 + _IDS) | 1 << 36])

    def split(self, pair: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each order and for the rest: start and width of its part of the range, and its context."""
        start, width, context = (np.empty((4, len(last)), np.int64) for _ in range(3))
        context[0], context[1], context[2] = self.known[0].take(pair), self.known[1].take(last), self.known[2][0]
        context[3] = _IDS << 24 | self.uniform
        left, start[0] = 1 << _SCALE, 0
        for order in range(3):
            np.right_shift(left * (context[order] >> 45), 12, out=width[order])
            left = left - width[order]
            np.add(start[order], width[order], out=start[order + 1])
        width[3] = left
        return start, width, context

    def by_id(self) -> list[np.ndarray]:
        """For each order, where `find` looks for an id in a context. Of two that meet there, one is found."""
        tables = []
        for keys in self.keys:
            tables.append(np.zeros(_TABLE, np.int32))
            tables[-1][_mixed(keys)] = np.arange(len(keys))
        return tables

    def find(self, tables: list[np.ndarray], ids: np.ndarray, pair: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and width of each id's part of the range, in the longest context in which it is found."""
        starts, widths = np.empty((2, len(ids)), np.int64)
        left, start = np.arange(len(ids)), np.zeros(len(ids), np.int64)
        for order, slot in enumerate((pair, last, np.zeros_like(last))):
            if not len(self.keys[order]):
                continue
            slot = slot.take(left)
            context = self.known[order].take(slot)
            width = ((1 << _SCALE) - start) * (context >> 45) >> 12
            wanted = slot << 16 | ids.take(left)
            place = tables[order].take(_mixed(wanted))
            known = self.keys[order].take(place) == wanted
            at, rest = np.flatnonzero(known), np.flatnonzero(~known)
            found = left.take(at)
            starts[found], widths[found] = _part(self.entries[order].take(place.take(at)), start.take(at), width.take(at), _size(context.take(at)))
            left, start = left.take(rest), (start + width).take(rest)
        starts[left], widths[left] = _part(ids.take(left) * (1 + _IDS) | 1 << 36, start, (1 << _SCALE) - start, _IDS)
        return starts, widths


def _size(context: np.ndarray) -> np.ndarray:
    """The number of a context's ids."""
    return context >> 24 & 2 * BLOCK_IDS - 1


def _quotient(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """a // b, exact for a below 2^51 with a quotient below 2^31 and b below 2^21, or the other way round."""
    return (a / b).astype(np.int64)


def _part(entry: np.ndarray, start: np.ndarray, width: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and width of an entry's part of the range, given those of its context and the number of its ids."""
    below = entry >> 16 & BLOCK_IDS - 1
    lower = _quotient(below * width, size)
    return start + lower, _quotient((below + (entry >> 36)) * width, size) - lower


def _narrow(low: np.ndarray, width: np.ndarray) -> np.ndarray:
    """Rows whose range is used up. Where it spans two upper words it is cut to the first."""
    full = np.flatnonzero(width <= _LOW_WORD)
    a, w = low[full], width[full]
    split = (a >> _WORD) != (a + w - np.uint64(1)) >> _WORD
    width[full] = np.where(split, (~a + np.uint64(1)) & _LOW_WORD, w) << _WORD
    return full


def encode(ids: np.ndarray) -> list[bytes]:
    """Codes the rows of a matrix of at most `BLOCK_IDS` ids below 65536. They can only be decoded together."""
    if ids.size > BLOCK_IDS:
        raise ValueError(f"at most {BLOCK_IDS} ids can be coded together")
    rows, steps = ids.shape
    padded = np.zeros((steps + 2, rows), np.int64)
    padded[2:] = ids.T
    ids, lasts = padded[2:], padded[1:-1]
    pairs = _pair(padded[:-2], lasts)
    low, width = np.zeros(rows, np.uint64), np.full(rows, (1 << 64) - 1, np.uint64)
    words, used = np.zeros((rows, steps + 2), "<u4"), np.zeros(rows, np.int64)
    for a, b in _segments(steps):
        counts = _Counts(ids[:a], pairs[:a], lasts[:a])
        tables = counts.by_id()
        for at in range(a, b, 8):  # bounds the memory of one round
            here, pair, last = (x[at:min(at + 8, b)].ravel() for x in (ids, pairs, lasts))
            start, share = (x.astype(np.uint64).reshape(-1, rows) for x in counts.find(tables, here, pair, last))
            for first, part in zip(start, share):
                unit = width >> np.uint64(_SCALE)
                low += unit * first
                width = unit * part
                full = _narrow(low, width)
                words[full, used[full]] = low[full] >> _WORD
                used[full] += 1
                low[full] <<= _WORD
    # The range is wider than a word, so one more that is rounded up lies in it.
    words[np.arange(rows), used] = (low + _LOW_WORD) >> _WORD
    return [w[:n + 1].tobytes() for w, n in zip(words, used)]


def decode(coded: list[bytes], steps: int) -> np.ndarray:
    """The matrix of ids, with `steps` columns, that `encode` has coded."""
    rows = len(coded)
    words = np.zeros((rows, max(map(len, coded)) // 4 + 2), np.uint64)
    for row, data in zip(words, coded):
        row[:len(data) // 4] = np.frombuffer(data, "<u4")
    lanes, padded, pairs = np.arange(rows), np.zeros((steps + 2, rows), np.int64), np.zeros((steps, rows), np.int64)
    ids, lasts = padded[2:], padded[1:-1]
    low, width = np.zeros(rows, np.uint64), np.full(rows, (1 << 64) - 1, np.uint64)
    code, used = words[:, 0] << _WORD | words[:, 1], np.full(rows, 2)
    for a, b in _segments(steps):
        counts = _Counts(ids[:a], pairs[:a], lasts[:a])
        entries = counts.by_place()
        for step in range(a, b):
            pairs[step] = _pair(padded[step], lasts[step])
            starts, widths, contexts = counts.split(pairs[step], lasts[step])
            unit = width >> np.uint64(_SCALE)
            point = np.minimum(((code - low) // unit).astype(np.int64), (1 << _SCALE) - 1)
            at = lanes + rows * (point >= starts[1])
            for order in (2, 3):
                at += rows * (point >= starts[order])
            start, share, context = starts.take(at), widths.take(at), contexts.take(at)
            size = _size(context)
            entry = entries.take((context & (1 << 24) - 1) + _quotient((point - start + 1) * size - 1, share))
            start, share = _part(entry, start, share, size)
            low += unit * start.astype(np.uint64)
            width = unit * share.astype(np.uint64)
            full = _narrow(low, width)
            low[full] <<= _WORD
            code[full] = code[full] << _WORD | words[full, np.minimum(used[full], words.shape[1] - 1)]
            used[full] += 1
            ids[step] = entry & _IDS - 1
    return ids.T
