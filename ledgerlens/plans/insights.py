"""Analyses of the extracts' current figures: trends, alerts, activation and reconciliation.

Extracts repeat rows and restate figures later. These queries take each key's
current value of a measure (`latest_value`), so repeats and the order of arrival
don't matter. Null keys are keys like any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.numeric import growth_rate
from ledgerlens.operators.growth import calendar_growth
from ledgerlens.operators.versions import latest_value
from ledgerlens.plans.catalog import PEER_TO_PEER
from ledgerlens.plans.model import DISTRICT_KEYS
from ledgerlens.sources.extracts import Extracts

MERCHANT = "Merchant payments"


def district_facts(spark: SparkSession, source: str) -> DataFrame:
    """Current transaction_counts, transaction_amount and registered_users per district and quarter.

    A key that only one of the two district extracts has is kept. Both are read into
    one aggregation, so there is no join and each task first reduces its own rows.
    """
    extracts = Extracts(spark, source)
    trans = extracts.clean("map_transaction").withColumn("_trans", F.lit(True))
    users = extracts.clean("map_user").withColumn("_trans", F.lit(False))
    return trans.unionByName(users, allowMissingColumns=True).groupBy(*DISTRICT_KEYS).agg(
        latest_value("trans_counts", when=F.col("_trans")).alias("transaction_counts"),
        latest_value("amount", when=F.col("_trans")).alias("transaction_amount"),
        latest_value("registered_user_counts", when=~F.col("_trans")).alias("registered_users"))


def quarter_before(measure: str, by: Sequence[str]) -> Column:
    """The measure in the same group's row of exactly the quarter before, else null.

    Rows must be unique per group, year and quarter.
    """
    number = F.col("year") * 4 + F.col("quarter")
    before = F.first(measure).over(Window.partitionBy(*by).orderBy(number).rangeBetween(-1, -1))
    return F.when(number.isNotNull(), before)


def brand_share_trend(spark: SparkSession, source: str) -> DataFrame:
    """Each brand's reported share of a state's users per quarter, with its change since the quarter before."""
    rows = Extracts(spark, source).clean("aggregated_user")
    shares = rows.groupBy("states", "year", "quarter", "brand").agg(latest_value("percentage").alias("share"))
    return shares.withColumn("change", F.col("share") - quarter_before("share", ["states", "brand"]))


def _current_state_figures(spark: SparkSession, source: str) -> DataFrame:
    rows = Extracts(spark, source).clean("aggregated_transaction")
    return rows.groupBy("states", "year", "quarter", "trans_type").agg(
        latest_value("trans_counts").alias("transactions"), latest_value("amount").alias("amount"))


def state_dip_alerts(spark: SparkSession, source: str, k: float = 1.5) -> DataFrame:
    """Quarterly transactions per state, flagging growth below the state's own lower fence.

    The fence lies `k` interquartile ranges under the first quartile of all the
    state's growth rates. A state has one row per quarter, so its window stays small.
    """
    known = F.col("year").isNotNull() & F.col("quarter").isNotNull()
    totals = _current_state_figures(spark, source).where(known).groupBy("states", "year", "quarter").agg(
        F.sum("transactions").alias("transactions"))
    grown = totals.withColumn("growth", growth_rate("transactions", quarter_before("transactions", ["states"])))
    quartiles = F.percentile("growth", F.array(F.lit(0.25), F.lit(0.75))).over(Window.partitionBy("states"))
    q1, q3 = F.col("_q")[0], F.col("_q")[1]
    fenced = grown.withColumn("_q", quartiles).withColumn("lower_fence", q1 - k * (q3 - q1)).drop("_q")
    return fenced.withColumn("is_dip", F.coalesce(F.col("growth") < F.col("lower_fence"), F.lit(False)))


def user_activation(spark: SparkSession, source: str) -> DataFrame:
    """New registrations and payments per registered user, for each district and quarter.

    Registrations are a running total: a missing one takes the district's last known value.
    """
    in_time = Window.partitionBy("states", "district").orderBy("year", "quarter")
    facts = district_facts(spark, source).where("year IS NOT NULL AND quarter IS NOT NULL")
    filled = facts.withColumn("registered_users", F.last("registered_users", ignorenulls=True).over(in_time))
    transactions, users = F.col("transaction_counts"), F.col("registered_users")
    return filled.select(
        *DISTRICT_KEYS, transactions.alias("transactions"), users,
        (users - F.lag(users).over(in_time)).alias("new_users"),
        F.when(users != 0, transactions / users).alias("transactions_per_user"),
        (users > transactions).alias("underused"))


def _compared_lists(extracts: Extracts, list_name: str, top: str, whole: str, measure: str) -> DataFrame:
    def rows(name: str, listed: bool) -> DataFrame:
        short = F.regexp_replace("district", r" district\z", "")
        return extracts.clean(name).withColumns({"district": short, "_listed": F.lit(listed)})

    return rows(top, True).unionByName(rows(whole, False)).groupBy("states", "year", "quarter", "district").agg(
        F.lit(list_name).alias("list_name"), F.bool_or("_listed").alias("on_list"),
        latest_value(measure, when=F.col("_listed")).alias("list_value"),
        latest_value(measure, when=~F.col("_listed")).alias("map_value"))


def reconcile_top_lists(spark: SparkSession, source: str, size: int = 10) -> DataFrame:
    """Districts that are on a top list or belong there by the district extracts, with both figures."""
    extracts = Extracts(spark, source)
    both = _compared_lists(extracts, "transactions", "top_transaction", "map_transaction", "trans_counts").unionByName(
        _compared_lists(extracts, "users", "top_user", "map_user", "registered_user_counts"))
    # Districts without a figure form a group of their own and get no rank.
    group = Window.partitionBy("list_name", "states", "year", "quarter", F.isnull("map_value"))
    rank = F.row_number().over(group.orderBy(F.desc("map_value"), F.asc_nulls_last("district")))
    ranked = both.withColumn("map_rank", F.when(F.col("map_value").isNotNull(), rank))
    return ranked.where(F.col("on_list") | (F.col("map_rank") <= size)).select(
        "list_name", "states", "year", "quarter", "district", "on_list", "map_rank", "list_value", "map_value",
        growth_rate("list_value", "map_value").alias("difference"))


def last_registrations() -> Column:
    """Aggregate: registered_users of the last quarter that has them."""
    known = F.col("quarter").isNotNull() & F.col("registered_users").isNotNull()
    return F.max(F.when(known, F.struct("quarter", "registered_users")))["registered_users"]


def yearly_insights(spark: SparkSession, source: str) -> DataFrame:
    """Headline figures of each year: totals, growth, payment mix, festive-quarter lift and users.

    Users are each district's registrations at its last reported quarter of the year.
    """
    def amount_of(trans_type: str) -> Column:
        return F.sum(F.when(F.col("trans_type") == trans_type, F.col("amount")))

    def transactions_in(quarter: int) -> Column:
        return F.sum(F.when(F.col("quarter") == quarter, F.col("transactions")))

    years = _current_state_figures(spark, source).where("year IS NOT NULL").groupBy("year").agg(
        F.sum("transactions").alias("total_transactions"), F.sum("amount").alias("total_amount"),
        amount_of(MERCHANT).alias("_merchant"), amount_of(PEER_TO_PEER).alias("_p2p"),
        *[transactions_in(q).alias(f"_q{q}") for q in (1, 2, 3, 4)])
    users = district_facts(spark, source).where("year IS NOT NULL").groupBy("year", "states", "district").agg(
        last_registrations().alias("_users")).groupBy("year").agg(F.sum("_users").alias("registered_users"))
    out = years.join(users, "year", "left")
    # One row per year, so a window over all of them is small.
    for measure, name in (("total_transactions", "transaction_growth"), ("total_amount", "amount_growth"),
                          ("registered_users", "user_growth"), ("_merchant", "merchant_growth"), ("_p2p", "p2p_growth")):
        out = calendar_growth(out, [], "year", measure, name)
    usual = (F.col("_q1") + F.col("_q2") + F.col("_q3")) / 3
    return out.select(
        "year", "total_transactions", "total_amount", "registered_users", "transaction_growth", "amount_growth",
        "user_growth", "merchant_growth", "p2p_growth",
        F.when(F.col("total_amount") != 0, F.col("_p2p") / F.col("total_amount")).alias("p2p_share"),
        growth_rate("_q4", usual).alias("festive_lift"))
