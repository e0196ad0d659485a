"""Approximate nearest neighbours by inner product, with an adaptive dimension scan.

Vectors are divided among lists around centroids, and a query looks into the
lists nearest to it. Within a list, the rotated vectors are read in blocks of
columns. After each block, the distance so far is scaled up to all dimensions; a
candidate whose estimate is over the query's present k-th distance by more than
chance allows is abandoned, and the rest of its columns are not read. Survivors are ranked by
their exact inner product.

One more coordinate makes all vectors equally long, so that the nearest vector is
the one with the largest inner product. Of equal vectors a list needs only the first
k + 1 ids, however many copies there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, sqrt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.common import pin, read_table

BLOCK = 16  # columns read between two tests
_QUERIES = 256  # compared with a list at a time


def usable(vector: Column) -> Column:
    """Whether a vector is not null, not zero and finite throughout."""
    broken = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~broken & F.exists(vector, lambda x: x != 0), F.lit(False))


def _lifted(vectors: np.ndarray, longest: float, rotation: np.ndarray, query: bool = False) -> np.ndarray:
    """The vectors with the coordinate that makes them equally long, rotated. It is zero for queries."""
    rest = np.zeros(len(vectors)) if query else np.sqrt(np.maximum(longest ** 2 - (vectors ** 2).sum(axis=1), 0))
    return np.column_stack([vectors, rest]) @ rotation


def fit_centroids(sample: np.ndarray, lists: int, rounds: int = 10) -> np.ndarray:
    """Plain k-means on the sample."""
    centres = sample[np.linspace(0, len(sample) - 1, lists).astype(int)]
    for _ in range(rounds):
        nearest = ((centres ** 2).sum(axis=1) - 2 * sample @ centres.T).argmin(axis=1)
        centres = np.array([sample[nearest == i].mean(axis=0) if (nearest == i).any() else c for i, c in enumerate(centres)])
    return centres


def scan_list(queries: np.ndarray, vectors: np.ndarray, k: int, looseness: float = 2.1) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs (query, vector) that may be among a query's `k` nearest, by an adaptive scan of rotated columns.

    Distances are in single precision and all tests allow for its error, since
    they only decide which pairs are worth an exact product.
    """
    width = queries.shape[1]
    if len(vectors) <= k:
        return np.divmod(np.arange(len(queries) * len(vectors)), len(vectors))
    scale = max(np.abs(queries).max(), np.abs(vectors).max()) or 1.0
    queries, vectors = (queries / scale).astype(np.float32), (vectors / scale).astype(np.float32)
    slack = np.float32(1e-5) * ((queries ** 2).sum(axis=1) + (vectors ** 2).sum(axis=1).max())

    def part(block: slice) -> np.ndarray:
        a, b = queries[:, block], vectors[:, block]
        out = (-2 * a) @ b.T
        out += (a ** 2).sum(axis=1)[:, None]
        out += (b ** 2).sum(axis=1)
        return out

    seen = min(BLOCK, width)
    distances = part(slice(0, seen))
    # The distances of the k most promising vectors bound the k-th distance.
    likely = np.argpartition(distances, k - 1, axis=1)[:, :k]
    bound = ((queries[:, None] - vectors[likely]) ** 2).sum(axis=2).max(axis=1) + slack

    def limit() -> np.ndarray:
        """The greatest distance over the columns seen so far that is still likely to end within the bound."""
        return bound if seen == width else bound * np.float32((1 + looseness / sqrt(seen)) ** 2 * seen / width)

    alive = distances <= limit()[:, None]
    while seen < width and alive.mean() > 0.05:  # as a matrix product while many are left
        block = slice(seen, min(seen + BLOCK, width))
        distances += part(block)
        seen = block.stop
        alive &= distances <= limit()[:, None]
    np.put_along_axis(alive, likely, True, axis=1)
    if seen == width:
        distances[~alive] = np.inf
        return np.nonzero(distances <= (np.partition(distances, k - 1, axis=1)[:, k - 1] + 2 * slack)[:, None])
    q, v = np.nonzero(alive)
    distances = distances[q, v]
    while seen < width:
        block = slice(seen, min(seen + BLOCK, width))
        distances, seen = distances + ((queries[q, block] - vectors[v, block]) ** 2).sum(axis=1), block.stop
        near = distances <= limit()[q]
        q, v, distances = q[near], v[near], distances[near]
    return q, v


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20, probed: float = 0.8, sample_rows: int = 20_000,
                    group_rows: int = 4096, seed: int = 7, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The `k` nearest rows of each row that satisfies `is_query`, itself excluded.

    Returns query_id, rank, `key` and score, the inner product in double precision; ties go
    to the smaller key. Vectors that are null, zero or not finite take no part,
    nor do those of another length than most. A repeated key counts once for each different vector.
    The centroids come from at most `sample_rows` vectors, but every vector is
    in a list, and a query looks into the share `probed` of them. Neighbours are missed only in
    the other lists; the default keeps recall over 0.9 on vectors that hardly cluster. No task
    gets more than about `group_rows` vectors and as many queries.
    """
    spark = vectors.sparkSession
    rows = vectors.where(F.col(key).isNotNull() & usable(F.col(vector))).select(
        F.col(key).cast("bigint").alias("id"), F.col(vector).cast("array<double>").alias("v"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    square = F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x)
    width = rows.agg(F.mode(F.size("v"), True)).first()[0]
    result = f"query_id bigint, rank int, {key} bigint, score double"
    if width is None:
        return spark.createDataFrame([], result)
    rows = rows.where(F.size("v") == width)
    copies = Window.partitionBy("v").orderBy("id")
    firsts = rows.select("id", "v").withColumn("_n", F.row_number().over(copies)).where(F.col("_n") <= k + 1)
    distinct = pin(firsts.groupBy("v").agg(F.sort_array(F.collect_set("id")).alias("ids")))
    n, longest = distinct.agg(F.count(F.lit(1)), F.sqrt(F.max(square))).first()

    sample = distinct.orderBy(F.xxhash64("v"), "v").select("v").limit(sample_rows).toArrow().column("v")
    rng = np.random.default_rng(seed)
    rotation = np.linalg.qr(rng.normal(size=(width + 1, width + 1)))[0]
    sample = _lifted(np.array(sample.to_pylist()), longest, rotation)
    lists = max(1, min(ceil(sqrt(n) / 2), len(sample) // 10))
    probes = ceil(lists * probed)
    shared = spark.sparkContext.broadcast((fit_centroids(sample, lists), rotation, longest))

    def assigned(count: int, query: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            centres, rotation, longest = shared.value
            for batch in batches:
                flat = batch.column("v").flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
                # All vectors are equally long, so a list's mean distance follows from the product alone.
                away = (0 if query else (centres ** 2).sum(axis=1)) - 2 * _lifted(flat, longest, rotation, query) @ centres.T
                near = np.argsort(away, axis=1, kind="stable")[:, :count].astype(np.int32)
                yield batch.append_column("lists", pa.array(list(near), pa.list_(pa.int32())))
        return run

    base = pin(distinct.mapInArrow(assigned(1, False), "v array<double>, ids array<bigint>, lists array<int>"))
    asked = pin(rows.where("asks").select("id", "v").distinct().mapInArrow(assigned(probes, True), "id bigint, v array<double>, lists array<int>"))

    # Long lists, and lists that many queries look into, are split into pieces.
    def pieces(df: DataFrame) -> list[int]:
        sizes = {r["list"]: r["count"] for r in df.select(F.explode("lists").alias("list")).groupBy("list").count().collect()}
        return [max(1, ceil(sizes.get(i, 0) / group_rows)) for i in range(lists)]

    base_pieces, query_pieces = pieces(base), pieces(asked)

    def dealt(df: DataFrame, own: list[int], other: list[int], own_name: str, other_name: str) -> DataFrame:
        def of(counts: list[int]) -> Column:
            return F.element_at(F.lit(counts), F.col("list") + 1)

        df = df.withColumn("list", F.explode("lists")).drop("lists").withColumn(own_name, F.pmod(F.xxhash64("v", "list"), of(own)).cast("int"))
        return df.withColumn(other_name, F.explode(F.sequence(F.lit(0), of(other) - 1)))

    def search(asked: pd.DataFrame, base: pd.DataFrame) -> pd.DataFrame:
        _, rotation, longest = shared.value
        out = []
        if len(asked) and len(base):
            vectors = np.stack(base["v"].to_list())
            turned, ids = _lifted(vectors, longest, rotation), base["ids"].to_numpy()
            for start in range(0, len(asked), _QUERIES):
                part = asked.iloc[start:start + _QUERIES]
                queries = np.stack(part["v"].to_list())
                q, v = scan_list(_lifted(queries, longest, rotation, query=True), turned, min(k + 1, len(vectors)))
                scores = np.einsum("ij,ij->i", queries[q], vectors[v])
                order = np.lexsort((np.array([i[0] for i in ids])[v], -scores, q))
                q, v, scores = q[order], v[order], scores[order]
                place = np.arange(len(q)) - np.searchsorted(q, q)
                best = place <= k
                out.append(pd.DataFrame({"query_id": part["id"].to_numpy()[q[best]], "ids": list(ids[v[best]]), "score": scores[best]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": pd.Series(dtype="int64"), "ids": pd.Series(dtype=object), "score": pd.Series(dtype=float)})

    groups = ["list", "piece", "part"]
    found = dealt(asked, query_pieces, base_pieces, "part", "piece").groupBy(*groups).cogroup(
        dealt(base, base_pieces, query_pieces, "piece", "part").groupBy(*groups)).applyInPandas(
        search, "query_id bigint, ids array<bigint>, score double")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), F.col("ids")[0])
    found = found.withColumn("_n", F.row_number().over(ranked)).where(F.col("_n") <= k + 1)
    found = found.select("query_id", "score", F.explode("ids").alias(key)).where(F.col(key) != F.col("query_id")).groupBy("query_id", key).agg(F.max("score").alias("score"))
    final = Window.partitionBy("query_id").orderBy(F.desc("score"), key)
    return found.withColumn("rank", F.row_number().over(final)).where(F.col("rank") <= k).select("query_id", "rank", key, "score")


def nearest_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest_vectors(read_table(spark, source, "embeddings"), F.col("vec_id") % 20 == 0)
