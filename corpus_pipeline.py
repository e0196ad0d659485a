"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, docs, source): it takes the documents that
the stage before it kept and returns a DataFrame. Between the stages the documents
are written out and read again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.llm import exact_dedup, mixing, packing, perplexity, simhash
from ledgerlens.llm.tokens import word_tokenizer_path
from ledgerlens.session import ensure_checkpoint_dir


def quality_classifier(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Drops documents whose perplexity is too high for their language."""
    return perplexity.drop_low_quality(docs, perplexity.trusted_documents(spark, source))


def exact_deduplication(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Leaves one document of each group of equal texts."""
    return exact_dedup.keep_first_copies(docs)


def near_deduplication(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Leaves one document of each group of near duplicates."""
    return simhash.keep_one_of_each_group(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Samples or repeats documents so that the sources reach their target weights."""
    return mixing.repeat_by_mix(docs)


def sequence_packing(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Places the documents' tokens in training sequences."""
    return packing.pack_documents(docs, word_tokenizer_path())


STAGES = [
    ("quality classifier", quality_classifier),
    ("exact dedup", exact_deduplication),
    ("near dedup", near_deduplication),
    ("source mixing", source_mixing),
    ("packing", sequence_packing),
]


def run(spark: SparkSession, source: str) -> DataFrame:
    """Applies all stages to the documents table under `source`."""
    folder = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{source.rstrip('/')}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
