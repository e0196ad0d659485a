"""The analysis tables built from the cleaned extracts.

* state_trans_user (ST): aggregated_transaction x aggregated_user on
  states, year, quarter. Many-to-many: a period's t type rows and b brand
  rows give t x b rows, so totals over ST are inflated by design.
* district_transactions (DT): map_transaction x map_user on
  states, district, year, quarter.
* top_transactions: top_transaction x top_user on the same keys.
* state_yearly_transactions (SY): ST summed per states and year.

Stored tables are built with `pair_join`. Every query answers its sums with
`paired_sums`, which gives the same figures without materialising the pairs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.joins import pair_join, paired_sums, semi_join
from ledgerlens.schemas import DISTRICT_TRANSACTIONS, STATE_TRANS_USER
from ledgerlens.sources.extracts import Extracts

STATE_KEYS = ("states", "year", "quarter")
DISTRICT_KEYS = ("states", "district", "year", "quarter")


def _value(v) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def period_filter(year=None, quarter=None) -> Column | None:
    """The rows of a year and quarter; each may be a number, a list of numbers or a Column."""
    cond = None
    for name, value in (("year", year), ("quarter", quarter)):
        if value is not None:
            if isinstance(value, (list, tuple)):
                c = F.col(name).isin(*[int(v) for v in value])
            else:
                c = F.col(name) == (value if isinstance(value, Column) else F.lit(int(value)))
            cond = c if cond is None else cond & c
    return cond


def where_period(df: DataFrame, cond: Column | None) -> DataFrame:
    return df if cond is None else df.where(cond)


class PaymentsModel:
    """The cleaned extracts of one source and the joined tables over them."""

    def __init__(self, spark: SparkSession, source):
        """Over the raw extracts in a folder, or over any object with `clean(name)`."""
        self.spark = spark
        self.extracts = Extracts(spark, source) if isinstance(source, str) else source

    # -- cleaned extracts -------------------------------------------------
    def state_trans(self) -> DataFrame:
        return self.extracts.clean("aggregated_transaction").drop("extracted_at")

    def state_users(self) -> DataFrame:
        return self.extracts.clean("aggregated_user").drop("extracted_at")

    def district_trans(self) -> DataFrame:
        return self.extracts.clean("map_transaction").drop("extracted_at")

    def district_users(self) -> DataFrame:
        return self.extracts.clean("map_user").drop("extracted_at")

    def top_trans(self) -> DataFrame:
        return self.extracts.clean("top_transaction").drop("extracted_at")

    def top_users(self) -> DataFrame:
        return self.extracts.clean("top_user").drop("extracted_at")

    # -- stored (paired) tables ---------------------------------------------
    def state_trans_user(self) -> DataFrame:
        """ST, with every type row paired with every brand row of its period."""
        st = pair_join(self.state_trans(), self.state_users(), STATE_KEYS)
        return st.select(*STATE_TRANS_USER.fieldNames())

    def district_transactions(self, year: int | None = None) -> DataFrame:
        """DT, with every district figure paired with its registered users; all years or one."""
        period = period_filter(year)
        dt = pair_join(where_period(self.district_trans(), period), where_period(self.district_users(), period), DISTRICT_KEYS)
        return dt.select(*DISTRICT_TRANSACTIONS.fieldNames())

    def top_transactions(self) -> DataFrame:
        """The top lists paired the same way; a district on one list only drops out."""
        tt = pair_join(self.top_trans(), self.top_users(), DISTRICT_KEYS)
        return tt.select(*DISTRICT_TRANSACTIONS.fieldNames())

    # -- sums over the paired tables, without the pairs -----------------------
    def state_totals(
        self,
        by: Sequence[str],
        sums: Mapping[str, str],
        year: int | Sequence[int] | Column | None = None,
        quarter: int | Column | None = None,
        trans_type: str | Column | None = None,
        brand: str | Column | None = None,
    ) -> DataFrame:
        """Grouped sums over ST, optionally for one period slice, type or brand.

        Slice values may be literals or Columns such as scalar subqueries.
        """
        period = period_filter(year, quarter)
        trans = where_period(self.state_trans(), period)
        users = where_period(self.state_users(), period)
        if trans_type is not None:
            trans = trans.where(F.col("trans_type") == _value(trans_type))
        if brand is not None:
            users = users.where(F.col("brand") == _value(brand))
        return paired_sums(trans, users, STATE_KEYS, by, sums)

    def district_totals(
        self,
        by: Sequence[str],
        sums: Mapping[str, str],
        year: int | Sequence[int] | Column | None = None,
        quarter: int | Column | None = None,
    ) -> DataFrame:
        """Grouped sums over DT, optionally for one year or period."""
        period = period_filter(year, quarter)
        trans = where_period(self.district_trans(), period)
        users = where_period(self.district_users(), period)
        return paired_sums(trans, users, DISTRICT_KEYS, by, sums)

    def state_yearly(self) -> DataFrame:
        """SY: total_transactions and total_amount per states and year of ST."""
        return self.state_totals(
            ["states", "year"], {"total_transactions": "trans_counts", "total_amount": "amount"})

    def paired_state_trans(self) -> DataFrame:
        """Transaction rows of periods that have brand rows: those present in ST."""
        users = self.state_users().select(*STATE_KEYS).distinct()
        return semi_join(self.state_trans(), users, STATE_KEYS)
