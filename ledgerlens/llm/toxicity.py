"""Toxicity scores from a sparse logistic regression trained with FTRL-proximal.

Features are hashed single words, pairs of neighbours and pairs with one word
between them. Each coordinate has its own learning rate, and the L1 penalty leaves
few weights, so the model is small enough to broadcast whatever the corpus size.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.common import read_table, text_of

BITS = 20
_MARKS = b".,;:!?\"'()[]"


def features(text: bytes) -> np.ndarray:
    """The distinct hashed features of a UTF-8 text."""
    words = np.array([zlib.crc32(w.strip(_MARKS)) for w in text.lower().split()], np.uint64)
    far, near = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
    mixed = [words * near, (words[:-1] * far) ^ (words[1:] * near), (words[:-2] * far) ^ (words[2:] * near) ^ far]
    return np.unique(np.concatenate(mixed) >> np.uint64(64 - BITS)).astype(np.int64)


def ftrl(examples: list[np.ndarray], labels: np.ndarray, passes: int = 5, alpha: float = 1.0, beta: float = 1.0,
         l1: float = 12.0, l2: float = 0.1, positive: float = 3.0) -> tuple[np.ndarray, np.ndarray, float]:
    """Indexes and values of the weights that are not zero, and the intercept.

    The intercept is the log odds of the labels, drawn towards 5 in 100. Examples
    with label 1 are few and count `positive` times.
    """
    z, n = np.zeros(1 << BITS), np.zeros(1 << BITS)

    def weights(at) -> np.ndarray:
        return np.where(np.abs(z[at]) <= l1, 0.0, -(z[at] - np.sign(z[at]) * l1) / ((beta + np.sqrt(n[at])) / alpha + l2))

    base = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 19)))
    order = np.random.default_rng(0)
    for _ in range(passes):
        for i in order.permutation(len(examples)):
            at = examples[i]
            w = weights(at)
            error = 1 / (1 + np.exp(-np.clip(base + w.sum(), -35, 35))) - labels[i]
            error *= positive if labels[i] else 1.0
            step = (np.sqrt(n[at] + error * error) - np.sqrt(n[at])) / alpha
            z[at] += error - step * w
            n[at] += error * error
    kept = np.flatnonzero(np.abs(z) > l1)
    return kept, weights(kept), base


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = 10_000, key: str = "doc_id", text: str = "text",
          label: str = "toxic") -> tuple[np.ndarray, np.ndarray, float]:
    """Fits the model on at most `sample_rows` labelled documents, drawn by a hash of the key."""
    chosen = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull()).groupBy(F.col(key).alias("_labelled")).agg(F.max(label).alias("_label"))
    chosen = chosen.orderBy(F.xxhash64("_labelled"), "_labelled").limit(sample_rows)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(t.as_py()) for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), batch.column(2), pa.array(found, pa.list_(pa.int64()))], names=["id", "label", "found"])

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("id").sort_values("id")
        at, values, base = ftrl(rows["found"].to_list(), rows["label"].to_numpy(np.float64))
        return pd.DataFrame({"at": [at], "weights": [values], "base": [base]})

    # At most `sample_rows` rows on the right.
    sample = docs.join(F.broadcast(chosen), docs[key] == chosen["_labelled"]).select(
        F.col("_labelled").alias("id"), text_of(text).cast("binary").alias("text"), F.col("_label").cast("int").alias("label"))
    found = sample.mapInArrow(extract, "id bigint, label int, found array<bigint>")
    model = found.groupBy().applyInPandas(fit, "at array<bigint>, weights array<double>, base double").first()
    if model is None:
        return ftrl([], np.zeros(0))
    return np.array(model["at"], np.int64), np.array(model["weights"]), model["base"]


def score(docs: DataFrame, model: tuple[np.ndarray, np.ndarray, float], key: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows (`key`, score), one for each row of `docs`. Null texts count as empty and get the base rate."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, values, base = shared.value
        weights = np.zeros(1 << BITS)
        weights[at] = values
        for batch in batches:
            total = np.array([base + weights[features(t.as_py())].sum() for t in batch.column(1)])
            yield pa.record_batch([batch.column(0), pa.array(1 / (1 + np.exp(-np.clip(total, -35, 35))), pa.float64())], names=[key, "score"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text_of(text).cast("binary").alias("text")).mapInArrow(run, f"`{key}` {kind}, score double")


def document_toxicity(spark: SparkSession, source: str) -> DataFrame:
    """Toxicity of each document; a fifth of the keys is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = read_table(spark, source, "documents")
    model = train(docs, read_table(spark, source, "labels").where(~held_out))
    return score(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
