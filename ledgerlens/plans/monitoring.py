"""Watching what arrives: growth by contributor, missing quarters, revised totals and odd payments.

Like `insights`, these queries use each key's current value, so repeated rows and the order of
arrival don't matter. Null keys are keys like any other unless a query says otherwise.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.numeric import growth_rate
from ledgerlens.functions.text import clean_name, strip_blanks
from ledgerlens.operators.joins import null_safe_on
from ledgerlens.operators.versions import latest_value
from ledgerlens.plans.insights import quarter_before
from ledgerlens.plans.model import DISTRICT_KEYS
from ledgerlens.sources.extracts import Extracts

# The extracts that every state or district must report, with the column that names a series within a state.
REPORTED = {"aggregated_transaction": "trans_type", "aggregated_user": "brand", "map_transaction": "district", "map_user": "district"}


def quarter_start(arrived: str = "extracted_at") -> Column:
    """First day of a timestamp's calendar quarter in UTC, whatever the session's time zone."""
    days = F.floor(F.unix_micros(arrived) / F.lit(86_400_000_000)).cast("int")
    return F.trunc(F.date_from_unix_date(days), "quarter")


def growth_contributions(spark: SparkSession, source: str) -> DataFrame:
    """Each state's and payment type's yearly growth, and its part of the national growth.

    A year's contributions add up to its national growth. Only years whose year before is also there count.
    """
    kind = F.lower(strip_blanks("trans_type")).alias("trans_type")
    rows = Extracts(spark, source).clean("aggregated_transaction").where("year IS NOT NULL")
    current = rows.groupBy("states", kind, "year", "quarter").agg(latest_value("trans_counts").alias("n"))
    yearly = current.groupBy("states", "trans_type", "year").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"))
    # Each yearly sum counts for its own year and as the base of the next, which takes no self-join.
    sides = F.explode(F.array(F.struct(F.col("year"), F.lit(True).alias("own")), F.struct((F.col("year") + 1).alias("year"), F.lit(False).alias("own"))))
    compared = yearly.select("states", "trans_type", "n", sides.alias("_side")).groupBy("states", "trans_type", F.col("_side.year").alias("year")).agg(
        F.coalesce(F.sum(F.when(F.col("_side.own"), F.col("n"))), F.lit(0)).alias("transactions"),
        F.coalesce(F.sum(F.when(~F.col("_side.own"), F.col("n"))), F.lit(0)).alias("previous_transactions"),
        F.bool_or("_side.own").alias("_now"), F.bool_or(~F.col("_side.own")).alias("_before"))
    years = compared.groupBy("year").agg(F.sum("previous_transactions").alias("_base"), F.bool_or("_now").alias("_a"), F.bool_or("_before").alias("_b"))
    difference = F.col("transactions") - F.col("previous_transactions")
    return compared.join(years.where("_a AND _b").select("year", "_base"), "year").select(
        "states", "trans_type", "year", "transactions", "previous_transactions",
        growth_rate("transactions", "previous_transactions").alias("growth"),
        F.when(F.col("_base") != 0, difference / F.col("_base")).alias("contribution"))


def missing_reports(spark: SparkSession, source: str) -> DataFrame:
    """Runs of quarters in which a series delivered no row, from its first quarter to the extract's latest.

    A series is a district, payment type or brand of a state. Rows without one of these, or without a valid period, are ignored.
    """
    extracts, number = Extracts(spark, source), (F.col("year") * 4 + F.col("quarter") - 1).alias("_n")
    rows = reduce(DataFrame.unionByName, [
        extracts.clean(name).where(F.col("year").isNotNull() & F.col("quarter").between(1, 4)).select(
            F.lit(name).alias("table_name"), "states", clean_name(member).alias("member"), number)
        for name, member in REPORTED.items()])
    reported = rows.where("states IS NOT NULL AND member IS NOT NULL").distinct()
    latest = reported.groupBy("table_name").agg(F.max("_n").alias("_latest"))  # one row for each extract
    # A series has one row a quarter, so its window stays small.
    series = Window.partitionBy("table_name", "states", "member").orderBy("_n")
    gaps = reported.withColumn("_next", F.lead("_n").over(series)).join(F.broadcast(latest), "table_name").select(
        "table_name", "states", "member", (F.col("_n") + 1).alias("_first"),
        F.coalesce(F.col("_next") - 1, F.col("_latest")).alias("_last"), F.isnull("_next").alias("ongoing"))

    def period(n: str, name: str) -> list[Column]:
        return [F.floor(F.col(n) / 4).cast("int").alias(f"{name}_year"), (F.pmod(n, F.lit(4)) + 1).cast("int").alias(f"{name}_quarter")]

    return gaps.where("_first <= _last").select(
        "table_name", "states", "member", *period("_first", "first"), *period("_last", "last"),
        (F.col("_last") - F.col("_first") + 1).cast("bigint").alias("missing_quarters"), "ongoing")


def revision_history(spark: SparkSession, source: str) -> DataFrame:
    """A state's quarterly totals as they were known after each release that touched them.

    A release is a calendar quarter of arrival. A payment type keeps its value until a later release restates it.
    """
    period = ["states", "year", "quarter"]
    rows = Extracts(spark, source).clean("aggregated_transaction").withColumn("release_start", quarter_start())
    versions = rows.groupBy(*period, "trans_type", "release_start").agg(
        latest_value("trans_counts").alias("n"), latest_value("amount").alias("a"))
    following = F.lead("release_start").over(Window.partitionBy(*period, "trans_type").orderBy("release_start"))
    versions = versions.withColumn("_until", following)
    releases = versions.select(*[F.col(c).alias(f"_{c}") for c in period], F.col("release_start").alias("_at")).distinct()
    # At each release exactly one version of a payment type holds, so this gives one row for each type and release.
    holds = (F.col("release_start") <= F.col("_at")) & (F.col("_until").isNull() | (F.col("_at") < F.col("_until")))
    totals = versions.join(releases, null_safe_on(period, "_") & holds).groupBy(*period, F.col("_at").alias("release_start")).agg(
        F.sum("n").alias("transactions"), F.sum("a").alias("amount"))
    before = F.lag("transactions").over(Window.partitionBy(*period).orderBy("release_start"))
    return totals.withColumn("change", F.col("transactions") - before)


def payment_value_alerts(spark: SparkSession, source: str, year: int | None = None, states: int = 5, k: float = 1.5) -> DataFrame:
    """Districts of the highest-value states whose average payment changed unusually against the quarter before.

    The fences lie `k` interquartile ranges outside the quartiles of all changes in the same
    state and quarter. The year defaults to the latest one.
    """
    rows = Extracts(spark, source).clean("map_transaction")
    year = rows.agg(F.max("year")).first()[0] if year is None else year
    recent = rows.where(F.col("year").isin(year - 1, year) if year is not None else F.lit(False))
    average = F.col("amount") / F.when(F.col("n") != 0, F.col("n"))
    facts = recent.groupBy(*DISTRICT_KEYS).agg(latest_value("trans_counts").alias("n"), latest_value("amount").alias("amount")).withColumn(
        "average_value", average).where("states IS NOT NULL AND quarter IS NOT NULL AND average_value IS NOT NULL")
    chosen = facts.where(F.col("year") == year).groupBy("states").agg(F.sum("amount").alias("_sum")).orderBy(F.desc("_sum"), "states").limit(states)
    watched = facts.join(F.broadcast(chosen.select("states")), "states")  # `states` rows at most
    changes = watched.withColumn("change", growth_rate("average_value", quarter_before("average_value", ["states", "district"]))).where(F.col("year") == year)
    quartiles = changes.groupBy("states", "quarter").agg(F.percentile("change", F.array(F.lit(0.25), F.lit(0.75))).alias("_q"))
    q1, q3 = F.col("_q")[0], F.col("_q")[1]
    outside = (F.col("change") < F.col("lower_fence")) | (F.col("change") > F.col("upper_fence"))
    return changes.join(quartiles, ["states", "quarter"]).withColumns(
        {"lower_fence": q1 - k * (q3 - q1), "upper_fence": q3 + k * (q3 - q1)}).select(
        *DISTRICT_KEYS, "average_value", "change", "lower_fence", "upper_fence", F.coalesce(outside, F.lit(False)).alias("is_alert"))
