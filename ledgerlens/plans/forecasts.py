"""Forecasts of each district's transactions for the coming year, with a backtest.

Single districts are too noisy for a trend of their own, so they share the nation's. A district's
level is its mean over the last year. It grows as all districts together have grown, and
each quarter lies above the mean of the year that ends with it as it did in earlier years.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.operators.versions import latest_value
from ledgerlens.plans.tables import table_store
from ledgerlens.sources.extracts import Extracts

HORIZON = 4  # quarters forecast
SEASONS = 3  # earlier years that show how quarters differ


def _at(by_quarter: Column | str, number: Column) -> Column:
    return F.try_element_at(by_quarter, number.cast("int"))


def _total(values: Sequence[Column]) -> Column:
    return reduce(add, [F.coalesce(v.cast("double"), F.lit(0.0)) for v in values])


def _mean(values: Sequence[Column]) -> Column:
    """Mean of the values that are not null; null without any."""
    known = _total([v.isNotNull().cast("int") for v in values])
    return F.when(known > 0, _total(values) / known)


def national_course(facts: DataFrame) -> DataFrame:
    """One row with `course`: for each quarter its ratio to the mean of the year that ends with it, and the sums that give yearly growth."""
    district = Window.partitionBy("states", "district").orderBy("n")
    year_before = F.first("count").over(district.rangeBetween(-4, -4))
    quarters = facts.withColumns({"_mean": F.avg("count").over(district.rangeBetween(-3, 0)), "_before": year_before}).groupBy("n").agg(
        (F.sum("count") / F.nullif(F.sum("_mean"), F.lit(0.0))).alias("ratio"),
        F.sum(F.when(F.col("_before").isNotNull(), F.col("count"))).alias("now"), F.sum("_before").alias("before"))
    return quarters.agg(F.max("n").alias("latest"), F.map_from_entries(F.collect_list(F.struct("n", F.struct("ratio", "now", "before")))).alias("course"))


def expected_counts(history: Column, course: Column | str, end: Column) -> list[Column]:
    """The expected counts of the `HORIZON` quarters after `end`, which use only what was known by then.

    `history` maps a district's quarters up to `end` to its counts. A district without a count in its last year keeps its last one.
    """
    last_year = [end - i for i in range(4)]
    last = _at(history, F.array_max(F.map_keys(history))).cast("double")
    level = F.coalesce(_mean([_at(history, n) for n in last_year]), last)
    now, before = (_total([_at(course, n)[side] for n in last_year]) for side in ("now", "before"))
    growth = F.when((before > 0) & (now > 0), now / before).otherwise(1.0)
    seasons = [F.coalesce(_mean([_at(course, end + h - 4 * y)["ratio"] for y in range(1, SEASONS + 1)]), F.lit(1.0)) for h in range(1, HORIZON + 1)]
    return [F.greatest(F.lit(0.0), level * F.pow(growth, F.lit(h / 4)) * season) for h, season in enumerate(seasons, 1)]


def district_forecasts(spark: SparkSession, source: str) -> DataFrame:
    """Forecasts for the four quarters after the latest one, and backtests of the last four from the facts before them."""
    rows = Extracts(spark, source).clean("map_transaction").where("year IS NOT NULL AND quarter IS NOT NULL")
    number = (F.col("year") * 4 + F.col("quarter") - 1).alias("n")
    facts = rows.groupBy("states", "district", number).agg(latest_value("trans_counts").alias("count")).where(F.col("count").isNotNull())
    # A district has one entry for each quarter, and so has the nation.
    districts = facts.groupBy("states", "district").agg(F.map_from_entries(F.collect_list(F.struct("n", "count"))).alias("history"))
    districts = districts.crossJoin(F.broadcast(national_course(facts)))  # one row

    def part(name: str, history: Column, end: Column) -> Column:
        return F.array(*[F.struct(F.lit(name).alias("part"), (end + h).alias("n"), count.alias("forecast"))
                         for h, count in enumerate(expected_counts(history, "course", end), 1)])

    latest = F.col("latest")
    earlier = F.map_filter("history", lambda n, _: n <= latest - HORIZON)
    backtest = F.when(F.size(earlier) > 0, part("backtest", earlier, latest - HORIZON)).otherwise(F.array())
    out = districts.select("states", "district", "history", F.explode(F.concat(part("forecast", F.col("history"), latest), backtest)).alias("_f"))
    n = F.col("_f.n")
    return out.select("states", "district", F.floor(n / 4).cast("int").alias("year"), (F.pmod(n, F.lit(4)) + 1).cast("int").alias("quarter"),
                      F.col("_f.part").alias("part"), _at("history", n).alias("actual"), F.col("_f.forecast").alias("forecast"))


def forecast_districts(spark: SparkSession, source: str, store: str | None = None) -> DataFrame:
    """Stores the forecasts and backtests as `district_forecasts`; a rerun replaces them."""
    return table_store(spark, source, store).replace(district_forecasts(spark, source), "district_forecasts")
