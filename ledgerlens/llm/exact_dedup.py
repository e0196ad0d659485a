"""Exact deduplication through content-defined chunk recipes.

A text is cut where its own content says so: after at least 512 characters, at
the next doubled character. Equal texts therefore give equal chunks. Each
chunk is represented by a 128-bit identifier, and a text by the ordered list
of its chunks' identifiers, its recipe. A pass over the distinct chunks
verifies that no identifier stands for two different chunks; if one did, all
identifiers are taken anew with another seed. From then on only recipes are
shuffled and compared, never whole texts.

Everything runs on Spark's own functions.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.common import join_per_key, pin, read_table, text_of, without_ids

BLANKS = " \t\n\x0b\f\r"

# A chunk ends at the first doubled character after 512 characters, or, where
# there is none, after 4096.
CHUNK = r"(?s)(?:.{512,4094}?(.)\1|.{1,4096})"


def normalised(text: Column) -> Column:
    """The text without ASCII blanks."""
    return F.translate(text, BLANKS, "")


def _chunks(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def _identifier(chunk: Column, seed: int) -> list[Column]:
    """Two 64-bit hashes of a chunk, from independent seeds."""
    return [F.xxhash64(F.lit(seed), chunk), F.xxhash64(chunk, F.lit(seed))]


def _verified_seed(texts: DataFrame) -> int:
    """The first seed under which different chunks have different identifiers."""
    chunks = texts.select(F.explode(_chunks(F.col("_text"))).alias("chunk"))
    for seed in count(1):
        a, b = _identifier(F.col("chunk"), seed)
        distinct = chunks.select(a.alias("a"), b.alias("b"), "chunk").distinct()
        clashes = distinct.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        if clashes.count() == 0:
            return seed


def duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each row of `docs`, with the row that its group of equal texts keeps.

    Texts are equal when they are identical without ASCII blanks; null counts
    as the empty text, and all empty texts are equal. Of a group the row with
    the most characters stays, then the one with the smallest key. Rows that
    repeat a key are one document: they stay or go together. Other columns of
    `docs` are ignored. An empty table gives an empty result.

    Returns `key`, keep_id, group_size, kept and text_sha256.
    """
    source = docs.select(F.col(key).alias("_id"), text_of(text).alias("_raw"))
    texts = source.select("_id", F.length("_raw").alias("_chars"), normalised(F.col("_raw")).alias("_text"))
    seed = _verified_seed(texts)
    recipe = F.flatten(F.transform(_chunks(F.col("_text")), lambda c: F.array(*_identifier(c, seed))))
    recipes = pin(texts.select("_id", "_chars", recipe.alias("_recipe"), F.sha2("_text", 256).alias("text_sha256")))
    groups = recipes.groupBy("_recipe").agg(
        F.min(F.struct(-F.col("_chars"), F.col("_id"))).getField("_id").alias("keep_id"),
        F.count(F.lit(1)).alias("group_size"))
    return join_per_key(recipes, groups, ["_recipe"]).select(
        F.col("_id").alias(key), "keep_id", "group_size",
        F.col("_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def exact_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """The documents table's groups of equal texts and the row that each keeps."""
    return duplicate_groups(read_table(spark, source, "documents"))


def keep_first_copies(docs: DataFrame) -> DataFrame:
    """`docs` with one document left of each group of equal texts."""
    return without_ids(docs, duplicate_groups(docs).where(~F.col("kept")))
