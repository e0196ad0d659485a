"""Nearest neighbours against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import nearest
from ledgerlens.llm.common import read_table

SCHEMA = "vec_id bigint, embedding array<float>, score string"


def brute_force(rows, k):
    good = [(i, np.array(v, np.float32).astype(float)) for i, v, _ in rows if v and None not in v and np.isfinite(v).all() and any(v) and len(v) == 24]
    for i, q in good:
        if i % 20 == 0:
            yield i, sorted((-round(float(q @ v), 12), j) for j, v in good if j != i)[:k]


@pytest.mark.parametrize("probed", [1.0, 0.65])
def test_recall_with_copies_and_odd_vectors(spark, probed):
    rng = np.random.default_rng(8)
    rows = [(i, (rng.normal(size=24) * rng.uniform(0.5, 2)).tolist(), None) for i in range(1500)]
    rows += [(2000 + i, rows[5][1], "copy") for i in range(700)]
    rows += [(5000, None, None), (5020, [0.0] * 24, None), (5040, [float("nan")] * 24, None), (5060, [None] + [1.0] * 23, None), (5080, [1.0] * 3, None)]
    got = nearest.nearest_vectors(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0, probed=probed, group_rows=300).toPandas()
    want = dict(brute_force(rows, 20))
    assert set(got.query_id) == set(want)
    hits = 0
    for q, found in got.groupby("query_id"):
        found = found.sort_values("rank")
        assert found["rank"].tolist() == list(range(1, 21))
        assert q not in set(found.vec_id)
        assert all(found.score.diff().dropna() <= 1e-12)
        hits += len(set(found.vec_id) & {j for _, j in want[q]})
        if probed == 1 and q >= 2000:  # a copy, too, finds exactly the nearest
            best = [j for _, j in want[q]]
            assert found.vec_id.tolist() == best
    assert hits / (20 * len(want)) >= (0.97 if probed == 1 else 0.9)


@pytest.mark.parametrize("folder", ["sf0001", "sf001"])
def test_recall_on_stored_embeddings(spark, folder, request):
    source = request.getfixturevalue(folder)
    rows = read_table(spark, source, "embeddings").select("vec_id", "embedding").toPandas()
    ids, vectors = rows.vec_id.to_numpy(), np.stack(rows.embedding.to_list()).astype(float)
    got = nearest.nearest_embeddings(spark, source).toPandas().groupby("query_id").vec_id.agg(set)
    recalls = []
    for i in np.flatnonzero(ids % 20 == 0):
        others = np.delete(np.arange(len(ids)), i)
        best = others[np.argsort(-(vectors[others] @ vectors[i]), kind="stable")[:20]]
        recalls.append(len(got[ids[i]] & set(ids[best])) / 20)
    assert np.mean(recalls) >= 0.9


def test_few_vectors(spark):
    docs = spark.createDataFrame([(0, [1.0, 0.0], None), (1, [0.5, 0.5], None), (2, [-1.0, 0.0], None)], SCHEMA)
    got = nearest.nearest_vectors(docs, F.lit(True)).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id, r.score) for r in got] == [(0, 1, 0.5), (0, 2, -1.0), (1, 0, 0.5), (1, 2, -0.5), (2, 1, -0.5), (2, 0, -1.0)]
    assert nearest.nearest_vectors(docs.limit(0), F.lit(True)).count() == 0
