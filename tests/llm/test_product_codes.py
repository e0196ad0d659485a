"""Vector compression against comparing every part with every entry."""

from __future__ import annotations

import hashlib
import math

import numpy as np

from ledgerlens.llm.product_codes import GridCoder, compress_vectors

SCHEMA = "vec_id bigint, embedding array<float>, label int, code string"


def coded(rows: list[tuple]) -> list[tuple]:
    sound = [r for r in rows if r[1] and all(x is not None and math.isfinite(x) for x in r[1])]
    sound.sort(key=lambda r: r[0])
    vectors = np.array([[math.floor(1024 * x) for x in np.float32(r[1]).astype(float)] for r in sound])
    books, found = [], []
    for part in np.split(vectors, 4, axis=1):
        book = part[:256].copy()
        for step in range(5):
            away = ((part[:, None] - book) ** 2).sum(axis=2)
            nearest = away.argmin(axis=1)
            for i in set(nearest) if step < 4 else ():
                book[i] = part[nearest == i].sum(axis=0) // (nearest == i).sum()
        books.append(book)
        found.append((nearest, away.min(axis=1)))
    errors = sum(e for _, e in found)
    labels = [r[2] for r in sound]
    digest = hashlib.sha256(",".join(str(x) for b in books for x in b.ravel()).encode()).hexdigest()
    return [(r[0], "".join(f"{c[i]:02x}" for c, _ in found), int(errors[i]), sum(int(e) for e, other in zip(errors, labels) if other == r[2]), digest)
            for i, r in enumerate(sound)]


def test_codes_equal_comparing_all_entries(spark):
    draw = np.random.default_rng(5)
    rows = [(i, draw.normal(0, 0.3, 8).tolist(), int(i % 3) if i % 7 else None, "old") for i in range(600)]
    rows += [(600 + i, rows[i % 2][1], 1, "old") for i in range(300)]
    rows += [(-3, None, 1, "old"), (-2, [None] + [0.1] * 7, 1, "old"), (-1, [float("nan")] * 8, 1, "old"), (1000, [float("-inf")] * 8, 1, "old"),
             (1001, [0.0] * 8, None, None), (1002, [30.0, -30.0] * 4, 9, "old")]
    found = compress_vectors(spark.createDataFrame(rows, SCHEMA).repartition(6))
    assert sorted(map(tuple, found.collect())) == coded(rows)


def test_few_vectors_and_none(spark):
    rows = [(7, [0.5] * 4, None, None), (7, [0.5] * 4, None, None), (8, [-0.25] * 4, 1, None)]
    assert [r[2] for r in compress_vectors(spark.createDataFrame(rows, SCHEMA)).collect()] == [0, 0, 0]
    assert compress_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_boxes_of_any_width_give_the_nearest_entry():
    draw = np.random.default_rng(2)
    parts, entries = draw.integers(-3000, 3000, (400, 3)), draw.integers(-2000, 2000, (50, 3))
    entries[9] = entries[4]
    away = ((parts[:, None] - entries) ** 2).sum(axis=2)
    for width in (1, 32, 500):
        codes, errors = GridCoder(entries, width).nearest(parts)
        assert (codes == away.argmin(axis=1)).all() and (errors == away.min(axis=1)).all()
