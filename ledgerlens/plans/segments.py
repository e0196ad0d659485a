"""Segments of districts by payment activity."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.plans.insights import district_facts, last_registrations
from ledgerlens.session import ensure_checkpoint_dir
from ledgerlens.sources.extracts import Extracts

SEGMENTS = ("urban", "semi-urban", "rural")  # by falling mean activity
MEASURES = ("transactions", "amount", "registered_users")


def district_segments(spark: SparkSession, source: str, year: int | None = None, starts: int = 6) -> DataFrame:
    """Urban, semi-urban and rural districts of one year (default: the latest with transactions).

    Districts are grouped by k-means on the standardised logarithms of their
    transactions, amount and registered users; the best of `starts` runs counts. Districts
    without a positive value of each are left out.
    """
    ensure_checkpoint_dir(spark)
    if year is None:
        year = Extracts(spark, source).raw("map_transaction").agg(F.max("year")).first()[0]
    totals = district_facts(spark, source).where(F.col("year") == F.lit(year)).groupBy("states", "district").agg(
        F.sum("transaction_counts").alias("transactions"), F.sum("transaction_amount").alias("amount"),
        last_registrations().alias("registered_users"))
    active = totals.where(" AND ".join(f"{m} > 0" for m in MEASURES)).checkpoint()
    groups = active.select(*MEASURES).distinct().limit(len(SEGMENTS)).count()
    if groups < 2:
        return active.withColumn("segment", F.lit(SEGMENTS[0]))

    stats = active.agg(*[f(F.log(m)).alias(f"{p}{m}") for m in MEASURES for p, f in (("_mean_", F.avg), ("_sd_", F.stddev_pop))]).first()
    scaled = active.withColumns({
        f"_{m}": (F.log(m) - stats[f"_mean_{m}"]) / stats[f"_sd_{m}"] if stats[f"_sd_{m}"] > 1e-12 else F.lit(0.0) for m in MEASURES})
    points = VectorAssembler(inputCols=[f"_{m}" for m in MEASURES], outputCol="_point").transform(scaled).persist()
    # Five initial steps find enough different starting points even among a handful of districts.
    models = [KMeans(k=groups, featuresCol="_point", predictionCol="_group", seed=seed, initSteps=5, maxIter=100, tol=1e-6).fit(points)
              for seed in range(starts)]
    best = min(models, key=lambda m: (m.summary.clusterSizes.count(0), m.summary.trainingCost))
    centers = best.clusterCenters()
    by_activity = sorted(range(len(centers)), key=lambda g: -centers[g][0])
    names = F.create_map(*[F.lit(v) for g, name in zip(by_activity, SEGMENTS) for v in (g, name)])
    out = best.transform(points).select(*active.columns, names[F.col("_group")].alias("segment"))
    points.unpersist()
    return out
