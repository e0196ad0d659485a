"""Taking in extracts with checks: unusable rows are set aside, the rest updates the current tables.

Every row of an extract is either accepted or stored with the reason why it was not.
"""

from __future__ import annotations

from datetime import date, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.text import strip_blanks
from ledgerlens.plans.concurrent import run_all
from ledgerlens.plans.model import PaymentsModel
from ledgerlens.plans.monitoring import quarter_start
from ledgerlens.plans.restatements import upsert_latest
from ledgerlens.plans.tables import ANALYSIS_TABLES, analysis_table, table_store
from ledgerlens.schemas import BUSINESS_KEYS, EXTRACT_NAMES, EXTRACT_SCHEMAS, MEASURES
from ledgerlens.session import source_store
from ledgerlens.sources.extracts import Extracts, clean_extract
from ledgerlens.sources.store import TableStore

REPEAT = "repeat"


def member_column(name: str) -> str:
    """The column that names an extract's series within a state: district, trans_type or brand."""
    return next(k for k in BUSINESS_KEYS[name] if k not in ("states", "year", "quarter"))


def rejection(name: str) -> Column:
    """Why a raw row of the extract is unusable, null if it is usable. The first reason that applies counts."""
    def any_of(columns, test) -> Column:
        return reduce(or_, [F.coalesce(test(F.col(c)), F.lit(False)) for c in columns])

    names, measures = ("states", member_column(name)), MEASURES[name]
    doubles = [m for m in measures if EXTRACT_SCHEMAS[name][m].dataType.typeName() == "double"]
    invalid = any_of(measures, lambda c: c < 0)
    missing = any_of(measures, F.isnull)
    if doubles:
        missing |= any_of(doubles, F.isnan)
        invalid |= any_of(doubles, lambda c: c == float("inf"))
    if "percentage" in measures:
        invalid |= any_of(["percentage"], lambda c: c > 1)
    return (F.when(any_of(BUSINESS_KEYS[name], F.isnull) | any_of(names, lambda c: strip_blanks(c) == ""), "missing key")
            .when(~F.col("quarter").between(1, 4), "invalid period")
            .when(missing, "missing measure").when(invalid, "invalid measure"))


def checked_rows(rows: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """The accepted rows of a raw extract, and the rejected ones with their reason.

    Of k equal usable rows one is accepted. Equal rows are counted where they lie, so
    a row repeated very often doesn't gather in one task.
    """
    marked = rows.withColumn("reason", rejection(name))
    counted = marked.where("reason IS NULL").groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies"))
    further = counted.where("_copies > 1").select(*rows.columns, F.explode(F.array_repeat(F.lit(REPEAT), (F.col("_copies") - 1).cast("int"))).alias("reason"))
    return counted.select(*rows.columns), marked.where("reason IS NOT NULL").unionByName(further)


def _alike(rejected: DataFrame, name: str) -> DataFrame:
    """Rejected rows of any extract in one form, with values as stored."""
    counts, value = MEASURES[name][0], MEASURES[name][1:]
    return rejected.select(
        F.lit(name).alias("table_name"), "reason", "states", "year", "quarter", F.col(member_column(name)).alias("member"),
        F.col(counts).alias("counts"), (F.col(value[0]) if value else F.lit(None).cast("double")).alias("value"), "extracted_at")


def quarantine_extract_rows(spark: SparkSession, source: str, store: str | None = None) -> DataFrame:
    """Stores each extract's accepted rows as `accepted_<extract>`, and all rejected ones as `rejected_rows`; returns the latter.

    Accepted and rejected rows together are the extract, each row once. A rerun replaces the tables.
    """
    tables, extracts = table_store(spark, source, store), Extracts(spark, source)
    parts = {name: checked_rows(extracts.raw(name), name) for name in EXTRACT_NAMES}  # all resolve before any write
    rejected = reduce(DataFrame.unionByName, [_alike(bad, name) for name, (_, bad) in parts.items()])
    run_all([lambda n=name, good=good: tables.replace(good, f"accepted_{n}") for name, (good, _) in parts.items()]
            + [lambda: tables.replace(rejected, "rejected_rows")])
    return tables.read("rejected_rows")


class CurrentExtracts:
    """The current tables of a store, for the builds that otherwise read cleaned extracts."""

    def __init__(self, tables: TableStore):
        self.tables = tables

    def clean(self, name: str) -> DataFrame:
        return self.tables.read(f"current_{name}")


def _arrivals(usable: DataFrame, every: DataFrame, name: str) -> DataFrame:
    """The report's rows of one extract, from its usable cleaned rows and all its rows."""
    keys = BUSINESS_KEYS[name]
    releases = every.groupBy("release_start").agg(
        F.count(F.lit(1)).alias("arrived"), F.count("reason").alias("rejected"))
    # A key's releases number one for each quarter at most.
    merged = usable.groupBy(*keys).agg(F.array_sort(F.collect_set("release_start")).alias("_all")).select(
        F.posexplode("_all").alias("_n", "release_start")).groupBy("release_start").agg(
        F.count_if(F.col("_n") == 0).alias("new_keys"), F.count_if(F.col("_n") > 0).alias("updated_keys"))
    size = F.sum("new_keys").over(Window.orderBy("release_start"))  # one row for each release
    filled = releases.join(merged, "release_start", "left").fillna(0, ["new_keys", "updated_keys"])
    return filled.withColumn("table_rows", size).select(
        F.lit(name).alias("table_name"), "release_start", "arrived", "rejected", "new_keys", "updated_keys", "table_rows")


def quarterly_release(spark: SparkSession, source: str, before: date | None = None, store: str | None = None) -> DataFrame:
    """Takes in all releases up to the day `before` (default: all) and returns a report of each.

    A release is the rows that arrived in one calendar quarter. Unusable rows are stored with reason
    and release as `release_rejects`. The others update six current tables, from which the four analysis
    tables are built anew. All lie in a store of their own, so they don't mix with tables of other jobs.

    Only releases that the stored report lacks are merged. The report is stored last, so a rerun after a stop
    merges the open releases again, which changes nothing that was already merged.
    """
    tables, extracts = TableStore(spark, f"{source_store(spark, source, store)}/releases"), Extracts(spark, source)
    done = tables.read("release_report").agg(F.max("release_start")).first()[0] if tables.exists("release_report") else None
    if before and done:
        before = max(before, done + timedelta(days=1))  # what has been taken in stays
    reports, rejects, merges = [], [], []
    for name in EXTRACT_NAMES:
        rows = extracts.raw(name).withColumns({"reason": rejection(name), "release_start": quarter_start()})
        rows = rows if before is None else rows.where(F.col("release_start") < F.lit(before))
        usable = clean_extract(rows.where("reason IS NULL").drop("reason"))
        reports.append(_arrivals(usable, rows, name))
        rejects.append(_alike(rows.where("reason IS NOT NULL"), name).withColumn("release_start", quarter_start()))
        arrived = usable if done is None else usable.where(F.col("release_start") > F.lit(done))
        merges.append(lambda n=name, new=arrived.drop("release_start"): upsert_latest(tables, f"current_{n}", new, BUSINESS_KEYS[n]))
    run_all([*merges, lambda: tables.replace(reduce(DataFrame.unionByName, rejects), "release_rejects")])
    model = PaymentsModel(spark, CurrentExtracts(tables))
    run_all([lambda n=name: tables.replace(analysis_table(model, n), n, partition_by=["year"]) for name in ANALYSIS_TABLES])
    return tables.replace(reduce(DataFrame.unionByName, reports), "release_report")
