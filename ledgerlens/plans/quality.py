"""Data-quality reports over the six raw extracts.

Profiles (sizes, types, missing values, whole-row repeats), business-key
repeats after name cleaning, interquartile outlier audits (exact, or from
sketches for very large tables) and random samples for inspection. Nothing
is removed from the data: these jobs only report.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.quality import (
    GROUP,
    approx_quantiles,
    count_outside,
    duplicate_count,
    exact_quantiles,
    iqr_fences,
    long_values,
    missing,
)
from ledgerlens.schemas import BUSINESS_KEYS, EXTRACT_NAMES, MEASURES
from ledgerlens.sources.extracts import Extracts, read_extract, read_stored_extract


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def profile_table(name: str, df: DataFrame) -> DataFrame:
    """One row per column: type, row and column counts, missing values, whole-row repeats."""
    fields = df.schema.fields
    repeats = duplicate_count(df).scalar()
    stats = df.agg(
        F.count(F.lit(1)).alias("row_count"),
        *[F.count_if(missing(f.name, f.dataType)).alias(f"_missing_{i}") for i, f in enumerate(fields)])
    per_column = F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col(f"_missing_{i}").alias("null_count"))
        for i, f in enumerate(fields)])
    rows = stats.select("row_count", F.explode(per_column).alias("c"))
    return rows.select(
        F.lit(name).alias("table_name"), "c.column_name", "c.data_type", "row_count",
        F.lit(len(fields)).alias("column_count"), F.col("c.null_count").cast("long").alias("null_count"),
        repeats.alias("duplicate_rows"))


def profile_extracts(spark: SparkSession, source: str) -> DataFrame:
    """Profile of every column of the six extracts as stored.

    Columns that no schema declares are profiled too. Light per-row work (null checks, one
    aggregation per table), so the scans are used as they are split.
    """
    return _union([profile_table(n, read_stored_extract(spark, source, n)) for n in EXTRACT_NAMES])


def extract_key_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Rows repeating an earlier row's business key, per extract, after name cleaning."""
    extracts = Extracts(spark, source)
    parts = []
    for name in EXTRACT_NAMES:
        keys = list(BUSINESS_KEYS[name])
        parts.append(duplicate_count(extracts.clean(name), keys).select(
            F.lit(name).alias("table_name"), F.lit(",".join(keys)).alias("key_columns"),
            F.col("duplicates").alias("duplicate_keys")))
    return _union(parts)


def _measure_list(spark: SparkSession, measures: dict[str, tuple[str, ...]]) -> DataFrame:
    rows = [(t, c) for t, cols in measures.items() for c in cols]
    return spark.createDataFrame(rows, "table_name string, column_name string")


def extract_outlier_audit(spark: SparkSession, source: str, k: float = 1.5) -> DataFrame:
    """Exact interquartile fences and outlier counts for every measure of every extract.

    Reports both the standard upper fence (q3 + k iqr) and the original
    rule's (q3 - k iqr), with their outlier counts; removes nothing. Only
    values near a quartile are sorted.
    """
    extracts = Extracts(spark, source)
    values = long_values(extracts.all_raw(), MEASURES)
    fences = iqr_fences(exact_quantiles(values, {"q1": 0.25, "q3": 0.75}), k)
    counts = count_outside(values, fences)
    audit = _measure_list(spark, MEASURES).join(fences, list(GROUP), "left").join(counts, list(GROUP), "left")
    return audit.select(
        *GROUP, "q1", "q3", "iqr", "lower_fence", "upper_fence",
        F.coalesce("outliers", F.lit(0)).cast("long").alias("outliers"),
        "reference_upper_fence",
        F.coalesce("reference_outliers", F.lit(0)).cast("long").alias("reference_outliers"),
    ).orderBy(*GROUP)


DISTRICT_MEASURES = {"map_transaction": ("trans_counts", "amount"), "map_user": ("registered_user_counts",)}


def approx_outlier_fences(spark: SparkSession, source: str, k: float = 1.5, accuracy: int = 10000) -> DataFrame:
    """Sketch-based interquartile fences and outlier counts for the district measures.

    Quartiles are column values within n / accuracy ranks of the exact ones;
    fences and counts follow exactly from them.
    """
    extracts = Extracts(spark, source)
    values = long_values({n: extracts.raw(n) for n in DISTRICT_MEASURES}, DISTRICT_MEASURES)
    quartiles = approx_quantiles(values, {"q1": 0.25, "q3": 0.75}, accuracy)
    fences = iqr_fences(quartiles, k)
    counts = count_outside(values, fences)
    audit = _measure_list(spark, DISTRICT_MEASURES).join(fences, list(GROUP), "left") \
        .join(counts, list(GROUP), "left")
    return audit.select(
        *GROUP, "q1", "q3", "iqr", "lower_fence", "upper_fence",
        F.coalesce("outliers", F.lit(0)).cast("long").alias("outliers"),
    ).orderBy(*GROUP)


def sample_rows(spark: SparkSession, source: str, n: int = 5, seed: int | None = 42,
                table: str = "map_transaction") -> DataFrame:
    """min(n, rows) rows drawn uniformly without replacement, as stored.

    Each row's random key comes from the seed and its place in the files, so the
    same seed and files give the same rows however the scan is split. Each task
    keeps only its n best keys. Without a seed every call draws anew.
    """
    seed = secrets.randbits(62) if seed is None else seed
    df = read_extract(spark, source, table)
    place = [F.col("_metadata.file_name"), F.col("_metadata.row_index")]
    drawn = df.select("*", F.xxhash64(F.lit(seed), *place).alias("_draw"), F.struct(*place).alias("_place"))
    return drawn.orderBy("_draw", "_place").limit(n).drop("_draw", "_place")
