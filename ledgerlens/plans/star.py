"""The district data as a star schema: two dimensions and one fact table.

A member keeps the id it was first given. A rerun numbers only names that are new
and appends them, so facts and reports that hold older ids stay valid.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.joins import null_safe_on
from ledgerlens.operators.row_ids import with_row_ids
from ledgerlens.plans.insights import district_facts
from ledgerlens.plans.tables import table_store
from ledgerlens.schemas import with_id
from ledgerlens.session import ensure_checkpoint_dir
from ledgerlens.sources.store import TableStore


def _matching(dimension: DataFrame, keys: Sequence[str], prefix: str) -> DataFrame:
    return dimension.select("id", *[F.col(k).alias(f"{prefix}{k}") for k in keys])


def grow_dimension(tables: TableStore, name: str, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Adds the keys of `rows` that the stored dimension lacks; returns the dimension (id, keys)."""
    members = rows.select(*keys).distinct()
    tables.create_if_absent(name, with_id(members.schema))
    stored = tables.read(name)
    fresh = members.join(_matching(stored, keys, "_"), null_safe_on(keys, "_"), "left_anti")
    last = stored.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    numbered = with_row_ids(fresh, start=last + 1)
    if not numbered.isEmpty():
        tables.append(numbered, name)
    return tables.read(name)


def build_star_schema(spark: SparkSession, source: str, store: str | None = None) -> DataFrame:
    """Stores dim_state, dim_district and fact_transactions; returns the facts with their names.

    The facts are published only when every id in them exists in its dimension.
    """
    tables = table_store(spark, source, store)
    ensure_checkpoint_dir(spark)
    facts = district_facts(spark, source).checkpoint()
    dimensions = {"state_id": ("dim_state", ["states"]), "district_id": ("dim_district", ["states", "district"])}
    keyed = facts
    for column, (name, keys) in dimensions.items():
        members = _matching(grow_dimension(tables, name, facts, keys), keys, "_").withColumnRenamed("id", column)
        keyed = keyed.join(members, null_safe_on(keys, "_"), "left").drop(*[f"_{k}" for k in keys])
    measures = ["year", "quarter", "transaction_counts", "transaction_amount", "registered_users"]
    keyed = keyed.select(*dimensions, *measures)

    version = tables.new_version()
    tables.write_version(keyed, "fact_transactions", version, ["year"])
    parts = [f"version={version}"]
    written = tables.read_parts("fact_transactions", keyed.schema, parts)
    for column, (name, _) in dimensions.items():
        known = tables.read(name).select(F.col("id").alias(column))
        if not written.join(known, column, "left_anti").isEmpty():
            raise ValueError(f"fact_transactions has a {column} that {name} lacks")
    tables.publish("fact_transactions", version, keyed.schema, parts)

    states = tables.read("dim_state").select(F.col("id").alias("state_id"), "states")
    districts = tables.read("dim_district").select(F.col("id").alias("district_id"), "district")
    return tables.read("fact_transactions").join(states, "state_id").join(districts, "district_id").select(
        "state_id", "states", "district_id", "district", *measures)
