"""The query catalogue: roll-ups, rankings and growth lists over the model.

Each query is a function `(spark, source, **params) -> DataFrame` over the
extracts under `source`: a folder, the stored cleaned tables (`StoredExtracts`) or
the stored analysis tables (`StoredAnalysis`). State queries sum the type-by-brand paired table
(ST) as stored, so their totals carry its fan-out; `state_amount_native`
and `fanout_audit` show the extract's own totals. "Latest year" parameters
default to 2022; pass any year.

Sums skip nulls and are null when every input is null; a null key is a group
of its own. Rankings break ties by the remaining keys, ascending, and rank a
null measure last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.operators.growth import calendar_growth, previous_row_growth
from ledgerlens.operators.ranking import largest_first, leader_per_group, top_k, top_n_per_group
from ledgerlens.plans.model import PaymentsModel

DEFAULT_YEAR = 2022
DEFAULT_QUARTER = 1
RECHARGE = "Recharge & bill payments"
PEER_TO_PEER = "Peer-to-peer payments"

TXN = {"total_transactions": "trans_counts"}
AMT = {"total_amount": "amount"}
TXN_AMT = {"total_transactions": "trans_counts", "total_amount": "amount"}


def _model(spark: SparkSession, source) -> PaymentsModel:
    return source if isinstance(source, PaymentsModel) else PaymentsModel(spark, source)


# -- all-time state roll-ups -------------------------------------------------

def state_amount(spark: SparkSession, source: str) -> DataFrame:
    """Total amount per state over all periods, largest first (ST figures)."""
    out = _model(spark, source).state_totals(["states"], {"total_transaction_amount": "amount"})
    return out.orderBy(*largest_first("total_transaction_amount", ["states"]))


def state_count(spark: SparkSession, source: str) -> DataFrame:
    """Total transaction count per state over all periods, largest first."""
    out = _model(spark, source).state_totals(["states"], {"total_transaction_count": "trans_counts"})
    return out.orderBy(*largest_first("total_transaction_count", ["states"]))


def state_amount_native(spark: SparkSession, source: str) -> DataFrame:
    """Total amount per state from the state extract itself, without brand pairing."""
    trans = _model(spark, source).state_trans()
    out = trans.groupBy("states").agg(F.sum("amount").alias("total_transaction_amount"))
    return out.orderBy(*largest_first("total_transaction_amount", ["states"]))


def fanout_audit(spark: SparkSession, source: str) -> DataFrame:
    """Each state's true totals next to the totals inflated by the brand pairing."""
    m = _model(spark, source)
    native = m.state_trans().groupBy("states").agg(
        F.sum("trans_counts").alias("native_transactions"), F.sum("amount").alias("native_amount"))
    joined = m.state_totals(
        ["states"], {"joined_transactions": "trans_counts", "joined_amount": "amount"})
    joined = joined.select(F.col("states").alias("_j_states"), "joined_transactions", "joined_amount")
    out = native.join(joined, F.col("states").eqNullSafe(F.col("_j_states")), "left").drop("_j_states")
    inflation = F.when(F.col("native_transactions") != 0,
                       F.col("joined_transactions").cast("double") / F.col("native_transactions"))
    return out.withColumn("inflation", inflation).orderBy("states")


def top_states_users_all_time(spark: SparkSession, source: str, k: int = 10) -> DataFrame:
    """The states with the most brand users summed over all periods."""
    out = _model(spark, source).state_totals(["states"], {"total_users": "user_counts"})
    return top_k(out, "total_users", k, ["states"])


def state_brand_users(spark: SparkSession, source: str) -> DataFrame:
    """Users per state and brand over all periods, by state then users descending."""
    out = _model(spark, source).state_totals(["states", "brand"], {"total_users": "user_counts"})
    return out.orderBy(F.asc_nulls_first("states"), *largest_first("total_users", ["brand"]))


def brands_per_state(spark: SparkSession, source: str, n: int = 5) -> DataFrame:
    """The n brands with the most users in each state over all periods."""
    out = _model(spark, source).state_totals(["states", "brand"], {"total_users": "user_counts"})
    top = top_n_per_group(out, ["states"], "total_users", n, ["brand"])
    return top.orderBy(F.asc_nulls_first("states"), *largest_first("total_users", ["brand"]))


def state_yearly(spark: SparkSession, source: str) -> DataFrame:
    """Yearly transaction count and amount per state."""
    return _model(spark, source).state_yearly().orderBy("states", "year")


def state_quarterly(spark: SparkSession, source: str) -> DataFrame:
    """Quarterly transaction count and amount per state."""
    out = _model(spark, source).state_totals(["states", "year", "quarter"], TXN_AMT)
    return out.orderBy("states", "year", "quarter")


def national_yearly(spark: SparkSession, source: str) -> DataFrame:
    """National transaction count and amount per year."""
    return _model(spark, source).state_totals(["year"], TXN_AMT).orderBy("year")


def national_quarterly(spark: SparkSession, source: str) -> DataFrame:
    """National transaction count and amount per year and quarter."""
    return _model(spark, source).state_totals(["year", "quarter"], TXN_AMT).orderBy("year", "quarter")


# -- yearly leaders and calendar growth ---------------------------------------

def yearly_leader_amount(spark: SparkSession, source: str) -> DataFrame:
    """For each year, the state with the largest total amount."""
    sy = _model(spark, source).state_yearly()
    top = leader_per_group(sy, ["year"], "total_amount", ["states"])
    return top.select("year", "states", "total_amount").orderBy("year")


def yearly_leader_count(spark: SparkSession, source: str) -> DataFrame:
    """For each year, the state with the largest transaction count."""
    sy = _model(spark, source).state_yearly()
    top = leader_per_group(sy, ["year"], "total_transactions", ["states"])
    return top.select("year", "states", "total_transactions").orderBy("year")


def state_yoy_calendar(spark: SparkSession, source: str) -> DataFrame:
    """Yearly transactions per state with growth against the previous calendar year."""
    yearly = _model(spark, source).state_totals(["states", "year"], {"total_txn": "trans_counts"})
    out = calendar_growth(yearly, ["states"], "year", "total_txn", "yoy_growth")
    return out.orderBy("states", "year")


def _calendar_growth_into(spark: SparkSession, source: str, year: int, measure: str, column: str) -> DataFrame:
    """State totals of one year with growth on the year before; no other year is read."""
    yearly = _model(spark, source).state_totals(["states", "year"], {measure: column}, year=[year - 1, year])
    return calendar_growth(yearly, ["states"], "year", measure, "yoy").where(F.col("year") == F.lit(year))


def yoy_top_count(spark: SparkSession, source: str, year: int = DEFAULT_YEAR, k: int = 10) -> DataFrame:
    """The states with the highest calendar growth in transaction count for a year."""
    g = _calendar_growth_into(spark, source, int(year), "total_transactions", "trans_counts")
    return top_k(g, "yoy", k, ["states"]).select("states", "year", "total_transactions", "yoy")


def yoy_top_amount(spark: SparkSession, source: str, year: int = DEFAULT_YEAR, k: int = 10) -> DataFrame:
    """The states with the highest calendar growth in amount for a year."""
    g = _calendar_growth_into(spark, source, int(year), "total_amount", "amount")
    return top_k(g, "yoy", k, ["states"]).select("states", "year", "total_amount", "yoy")


def yoy_decliners(spark: SparkSession, source: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """States whose transaction count fell against the previous calendar year."""
    g = _calendar_growth_into(spark, source, int(year), "total_transactions", "trans_counts")
    g = g.where(F.col("yoy") < 0)
    return g.select("states", "year", "yoy").orderBy(F.asc("yoy"), F.asc_nulls_first("states"))


# -- previous-row growth ------------------------------------------------------

def state_yoy_previous_row(spark: SparkSession, source: str) -> DataFrame:
    """Yearly state totals with growth against each state's previous reported year."""
    sy = _model(spark, source).state_yearly()
    out = previous_row_growth(sy, ["states"], "year",
                              {"total_transactions": "txn_yoy", "total_amount": "amt_yoy"})
    return out.orderBy("states", "year")


def _previous_row_for_year(spark: SparkSession, source: str, year: int) -> DataFrame:
    return state_yoy_previous_row(spark, source).where(F.col("year") == F.lit(int(year)))


def fastest_states_count(spark: SparkSession, source: str, year: int = DEFAULT_YEAR, k: int = 10) -> DataFrame:
    """The states whose transaction count grew fastest into `year` (previous-row growth)."""
    g = _previous_row_for_year(spark, source, year)
    return top_k(g, "txn_yoy", k, ["states"]).select("states", "year", "total_transactions", "txn_yoy")


def fastest_states_amount(spark: SparkSession, source: str, year: int = DEFAULT_YEAR, k: int = 10) -> DataFrame:
    """The states whose amount grew fastest into `year` (previous-row growth)."""
    g = _previous_row_for_year(spark, source, year)
    return top_k(g, "amt_yoy", k, ["states"]).select("states", "year", "total_amount", "amt_yoy")


def declining_states(spark: SparkSession, source: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """States whose transaction count fell into `year`, steepest fall first."""
    g = _previous_row_for_year(spark, source, year).where(F.col("txn_yoy") < 0)
    return g.select("states", "year", "total_transactions", "txn_yoy").orderBy(
        F.asc("txn_yoy"), F.asc_nulls_first("states"))


def growth_movers(spark: SparkSession, source: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Four growth lists for a year: risers this year and last, decliners, amount risers.

    One pass over the yearly series: each row of years Y and Y - 1 is
    tagged with the lists it can enter, and one rank per list picks the
    entries. The ranked rows are yearly state totals, bounded by the number
    of states.
    """
    g = state_yoy_previous_row(spark, source)
    y = int(year)
    is_y, is_prior = F.col("year") == F.lit(y), F.col("year") == F.lit(y - 1)
    # (list name, membership, growth column, largest first, size)
    lists = [
        ("txn_top", is_y, "txn_yoy", True, 10),
        ("txn_top_prior", is_prior, "txn_yoy", True, 10),
        ("txn_decline", is_y & (F.col("txn_yoy") < 0), "txn_yoy", False, 20),
        ("amt_top", is_y, "amt_yoy", True, 10),
    ]
    entries = F.array(*[
        F.when(member, F.struct(F.lit(name).alias("list_name"), F.col(col).alias("growth"),
                                F.lit(largest).alias("largest"), F.lit(size).alias("size")))
        for name, member, col, largest, size in lists])
    tagged = g.where(is_y | is_prior).select(
        "states", "year", "total_transactions", "total_amount",
        F.explode(F.filter(entries, lambda e: e.isNotNull())).alias("e")).select("*", "e.*").drop("e")
    rank_key = F.when(F.col("largest"), -F.col("growth")).otherwise(F.col("growth"))
    w = Window.partitionBy("list_name").orderBy(F.asc_nulls_last(rank_key), F.asc_nulls_first("states"))
    ranked = tagged.withColumn("position", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("position") <= F.col("size")).select(
        "list_name", "position", "states", "year", "total_transactions", "total_amount", "growth",
    ).orderBy("list_name", "position")


# -- district queries ----------------------------------------------------------

def districts_per_state_amount(spark: SparkSession, source: str, n: int = 5) -> DataFrame:
    """The n districts of each state with the largest amount over all periods."""
    out = _model(spark, source).district_totals(["states", "district"], AMT)
    top = top_n_per_group(out, ["states"], "total_amount", n, ["district"])
    return top.orderBy(F.asc_nulls_first("states"), *largest_first("total_amount", ["district"]))


def districts_per_state_count(spark: SparkSession, source: str, n: int = 5) -> DataFrame:
    """The n districts of each state with the most transactions over all periods."""
    out = _model(spark, source).district_totals(["states", "district"], TXN)
    top = top_n_per_group(out, ["states"], "total_transactions", n, ["district"])
    return top.orderBy(F.asc_nulls_first("states"), *largest_first("total_transactions", ["district"]))


def district_yearly_count(spark: SparkSession, source: str) -> DataFrame:
    """Yearly transaction count per district."""
    out = _model(spark, source).district_totals(["states", "district", "year"], TXN)
    return out.orderBy("states", "district", "year")


def district_yearly_amount(spark: SparkSession, source: str) -> DataFrame:
    """Yearly amount per district."""
    out = _model(spark, source).district_totals(["states", "district", "year"], AMT)
    return out.orderBy("states", "district", "year")


def district_quarterly(spark: SparkSession, source: str) -> DataFrame:
    """Quarterly transaction count and amount per district."""
    out = _model(spark, source).district_totals(["states", "district", "year", "quarter"], TXN_AMT)
    return out.orderBy("states", "district", "year", "quarter")


def district_yoy_calendar(spark: SparkSession, source: str) -> DataFrame:
    """Yearly transactions per district with growth against the previous calendar year."""
    yearly = _model(spark, source).district_totals(["states", "district", "year"], TXN)
    out = calendar_growth(yearly, ["states", "district"], "year", "total_transactions", "yoy_growth")
    return out.orderBy("states", "district", "year")


def district_yearly_top(spark: SparkSession, source: str, k: int = 100) -> DataFrame:
    """The k district-years with the largest amounts, latest year first."""
    out = _model(spark, source).district_totals(["states", "district", "year"], TXN_AMT)
    order = [F.desc_nulls_last("year"), F.desc_nulls_last("total_amount"),
             F.asc_nulls_first("states"), F.asc_nulls_first("district")]
    return out.orderBy(*order).limit(k).select(
        "states", "district", "year", "total_transactions", "total_amount")


def top_districts_count(spark: SparkSession, source: str, year: int = DEFAULT_YEAR, k: int = 5) -> DataFrame:
    """The districts with the most transactions in a year."""
    out = _model(spark, source).district_totals(["states", "district"], TXN, year=year)
    return top_k(out, "total_transactions", k, ["states", "district"])


def top_districts_amount(spark: SparkSession, source: str, year: int = DEFAULT_YEAR, k: int = 5) -> DataFrame:
    """The districts with the largest amount in a year."""
    out = _model(spark, source).district_totals(["states", "district"], AMT, year=year)
    return top_k(out, "total_amount", k, ["states", "district"])


def top_districts_users(spark: SparkSession, source: str, year: int = DEFAULT_YEAR, k: int = 5) -> DataFrame:
    """The districts with the most registered users in a year, quarters summed."""
    out = _model(spark, source).district_totals(
        ["states", "district"], {"total_users": "registered_user_counts"}, year=year)
    return top_k(out, "total_users", k, ["states", "district"])


def period_districts_amount(spark: SparkSession, source: str, year: int = DEFAULT_YEAR,
                            quarter: int = DEFAULT_QUARTER, k: int = 10) -> DataFrame:
    """The districts with the largest amount in one year and quarter."""
    out = _model(spark, source).district_totals(["states", "district"], AMT, year=year, quarter=quarter)
    return top_k(out, "total_amount", k, ["states", "district"])


def period_districts_count(spark: SparkSession, source: str, year: int = DEFAULT_YEAR,
                           quarter: int = DEFAULT_QUARTER, k: int = 10) -> DataFrame:
    """The districts with the most transactions in one year and quarter."""
    out = _model(spark, source).district_totals(["states", "district"], TXN, year=year, quarter=quarter)
    return top_k(out, "total_transactions", k, ["states", "district"])


def period_districts_registered(spark: SparkSession, source: str, year: int = DEFAULT_YEAR,
                                quarter: int = DEFAULT_QUARTER, k: int = 10) -> DataFrame:
    """The districts with the most registered users in one year and quarter."""
    out = _model(spark, source).district_totals(
        ["states", "district"], {"total_users": "registered_user_counts"}, year=year, quarter=quarter)
    return top_k(out, "total_users", k, ["states", "district"])


def period_states_registered(spark: SparkSession, source: str, year: int = DEFAULT_YEAR,
                             quarter: int = DEFAULT_QUARTER, k: int = 10) -> DataFrame:
    """The states with the most registered users in one period, from the district table."""
    out = _model(spark, source).district_totals(
        ["states"], {"total_users": "registered_user_counts"}, year=year, quarter=quarter)
    return top_k(out, "total_users", k, ["states"])


# -- one-year state queries ------------------------------------------------------

def top_states_users(spark: SparkSession, source: str, year: int = DEFAULT_YEAR, k: int = 5) -> DataFrame:
    """The states with the most brand users in a year (ST rows, quarters summed)."""
    out = _model(spark, source).state_totals(["states"], {"total_users": "user_counts"}, year=year)
    return top_k(out, "total_users", k, ["states"])


def top_states_amount(spark: SparkSession, source: str, year: int = DEFAULT_YEAR, k: int = 5) -> DataFrame:
    """The states with the largest amount in a year."""
    out = _model(spark, source).state_totals(["states"], AMT, year=year)
    return top_k(out, "total_amount", k, ["states"])


def top_states_for_type(spark: SparkSession, source: str, trans_type: str,
                        year: int = DEFAULT_YEAR, k: int = 5) -> DataFrame:
    """The states with the largest amount of one payment type (exact spelling) in a year."""
    out = _model(spark, source).state_totals(["states"], AMT, year=year, trans_type=trans_type)
    return top_k(out, "total_amount", k, ["states"])


def top_states_recharge(spark: SparkSession, source: str, year: int = DEFAULT_YEAR, k: int = 5) -> DataFrame:
    """The states with the largest 'Recharge & bill payments' amount in a year."""
    return top_states_for_type(spark, source, RECHARGE, year, k)


def top_states_p2p(spark: SparkSession, source: str, year: int = DEFAULT_YEAR, k: int = 5) -> DataFrame:
    """The states with the largest 'Peer-to-peer payments' amount in a year."""
    return top_states_for_type(spark, source, PEER_TO_PEER, year, k)


def type_count(spark: SparkSession, source: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Transaction count per payment type (as stored) in a year, largest first."""
    out = _model(spark, source).state_totals(["trans_type"], TXN, year=year)
    return out.orderBy(*largest_first("total_transactions", ["trans_type"]))


def type_amount(spark: SparkSession, source: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Amount per payment type (as stored) in a year, largest first."""
    out = _model(spark, source).state_totals(["trans_type"], AMT, year=year)
    return out.orderBy(*largest_first("total_amount", ["trans_type"]))


def type_trend(spark: SparkSession, source: str, trans_type: str = RECHARGE) -> DataFrame:
    """Yearly amount and transactions of one payment type, all years; empty sums are 0."""
    out = _model(spark, source).state_totals(["year"], TXN_AMT, trans_type=trans_type)
    return out.select(
        "year",
        F.coalesce("total_amount", F.lit(0.0)).alias("total_amount"),
        F.coalesce("total_transactions", F.lit(0).cast("long")).alias("total_transactions"),
    ).orderBy("year")


# -- one-period state queries ---------------------------------------------------

def period_state_amount(spark: SparkSession, source: str, year: int = DEFAULT_YEAR,
                        quarter: int = DEFAULT_QUARTER) -> DataFrame:
    """Amount per state in one year and quarter, largest first."""
    out = _model(spark, source).state_totals(["states"], AMT, year=year, quarter=quarter)
    return out.orderBy(*largest_first("total_amount", ["states"]))


def period_state_count(spark: SparkSession, source: str, year: int = DEFAULT_YEAR,
                       quarter: int = DEFAULT_QUARTER) -> DataFrame:
    """Transaction count per state in one year and quarter, largest first."""
    out = _model(spark, source).state_totals(["states"], TXN, year=year, quarter=quarter)
    return out.orderBy(*largest_first("total_transactions", ["states"]))


def period_state_users(spark: SparkSession, source: str, year: int = DEFAULT_YEAR,
                       quarter: int = DEFAULT_QUARTER) -> DataFrame:
    """Brand users per state in one year and quarter, largest first."""
    out = _model(spark, source).state_totals(["states"], {"total_users": "user_counts"},
                                              year=year, quarter=quarter)
    return out.orderBy(*largest_first("total_users", ["states"]))


def period_state_brands(spark: SparkSession, source: str, year: int = DEFAULT_YEAR,
                        quarter: int = DEFAULT_QUARTER) -> DataFrame:
    """Users per state and brand in one period, every brand listed."""
    out = _model(spark, source).state_totals(["states", "brand"], {"total_users": "user_counts"},
                                              year=year, quarter=quarter)
    return out.orderBy(F.asc_nulls_first("states"), *largest_first("total_users", ["brand"]))
