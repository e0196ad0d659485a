"""The query explorer: named queries over the stored analysis tables, browsing and a stored report."""

from __future__ import annotations

import inspect
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.plans import catalog
from ledgerlens.plans.dashboard import slice_frame
from ledgerlens.plans.model import PaymentsModel
from ledgerlens.plans.tables import ANALYSIS_TABLES, StoredAnalysis, StoredExtracts, refresh_analysis_tables, table_store

QUERIES = {query.__name__: query for query in (
    catalog.period_state_amount, catalog.period_state_count, catalog.period_state_users, catalog.period_state_brands,
    catalog.state_yearly, catalog.national_yearly, catalog.national_quarterly,
    catalog.yoy_top_count, catalog.yoy_top_amount, catalog.yoy_decliners, catalog.district_yearly_top,
    catalog.period_districts_amount, catalog.period_districts_count,
    catalog.period_states_registered, catalog.period_districts_registered)}

KEYS = {"states": "string", "district": "string", "brand": "string", "year": "int", "quarter": "int"}
FIGURES = {"total_amount": "double", "total_transactions": "bigint", "total_users": "bigint", "yoy": "double"}
CHARTED = 20  # bars of the automatic chart


def run_query(spark: SparkSession, source: str | PaymentsModel, name: str, **period: int) -> DataFrame:
    """One named query; `year` and `quarter` are bound where the query has them.

    An unknown query name or parameter raises.
    """
    if name not in QUERIES:
        raise KeyError(f"unknown query {name!r}; have {sorted(QUERIES)}")
    unknown = set(period) - {"year", "quarter"}
    if unknown:
        raise TypeError(f"unknown parameters {sorted(unknown)}")
    accepted = inspect.signature(QUERIES[name]).parameters
    return QUERIES[name](spark, source, **{k: v for k, v in period.items() if k in accepted})


def browse(result: DataFrame, equal: Mapping[str, object] | None = None, sort_by: str | None = None,
           descending: bool = False, page: int = 1, size: int = 20) -> DataFrame:
    """One page of a result, filtered and sorted by any of its columns; the other columns break ties."""
    equal = equal or {}
    unknown = {*equal, *([sort_by] if sort_by else [])} - set(result.columns)
    if unknown or page < 1 or size < 1:
        raise ValueError(f"unknown columns {sorted(unknown)}" if unknown else "page and size start at 1")
    for column, value in equal.items():
        result = result.where(F.col(column).eqNullSafe(F.lit(value)))
    first = [F.desc_nulls_last(sort_by) if descending else F.asc_nulls_last(sort_by)] if sort_by else []
    rest = [F.asc_nulls_last(c) for c in result.columns if c != sort_by]
    return result.orderBy(*first, *rest).offset((page - 1) * size).limit(size)


def _report_rows(name: str, result: DataFrame) -> DataFrame:
    columns = {c: F.col(c) if c in result.columns else F.lit(None) for c in [*KEYS, *FIGURES]}
    rows = result.select(F.lit(name).alias("query"), *[columns[c].cast(t).alias(c) for c, t in (KEYS | FIGURES).items()])
    if "states" not in result.columns:
        return rows.withColumn("charted", F.lit(True))
    height = next(f.name for f in result.schema.fields if isinstance(f.dataType, T.NumericType))
    # Results hold a few rows for each state, so ranking one in a single task is cheap.
    order = Window.partitionBy("query").orderBy(F.desc_nulls_last(height), *[F.asc_nulls_last(c) for c in ("states", "district", "brand")])
    return rows.withColumn("charted", F.row_number().over(order) <= CHARTED)


def query_catalog_report(spark: SparkSession, source: str, year: int | None = None, quarter: int | None = None,
                         store: str | None = None) -> DataFrame:
    """Runs every named query for one period on the stored analysis tables and stores all results.

    The tables are built first when one is missing. An unset year or quarter takes the
    dashboard's default. A rerun replaces the report.
    """
    tables = table_store(spark, source, store)
    if not all(tables.exists(name) for name in ANALYSIS_TABLES):
        refresh_analysis_tables(spark, source, store)
    if year is None or quarter is None:
        chosen = slice_frame(PaymentsModel(spark, StoredExtracts(tables))).first()
        year = chosen["_year"] if year is None else year
        quarter = chosen["_quarter"] if quarter is None else quarter
    if year is None or quarter is None:
        raise ValueError("the stored tables hold no period to report on")
    stored = StoredAnalysis(tables)
    results = [_report_rows(name, run_query(spark, stored, name, year=year, quarter=quarter)) for name in QUERIES]
    return tables.replace(reduce(DataFrame.unionByName, results), "query_report")
