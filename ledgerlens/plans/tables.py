"""Jobs that build and store tables: cleaned extracts, analysis tables, id tables.

Every job takes the source folder of the raw extracts and an optional store
root (default: `spark.ledgerlens.store`, else a folder in the warehouse).
Tables are replaced atomically (see `TableStore`), so a rerun - also one
after a stop part-way - gives the same tables and readers never see a
half-written one. Tables are partitioned by year, the filter most queries use.
"""

from __future__ import annotations

import json

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.row_ids import with_row_ids
from ledgerlens.plans.concurrent import run_all
from ledgerlens.plans.model import PaymentsModel, period_filter, where_period
from ledgerlens.schemas import (
    DISTRICT_TRANSACTIONS,
    EXTRACT_NAMES,
    EXTRACT_SCHEMAS,
    STATE_TRANS_USER,
    STATE_YEARLY_TRANSACTIONS,
    TOP_TRANSACTIONS,
    with_id,
)
from ledgerlens.session import source_store
from ledgerlens.sources.extracts import Extracts, read_csv_extract
from ledgerlens.sources.store import NULL_PARTITION, TableStore, partition_folder

ANALYSIS_TABLES = ("state_trans_user", "district_transactions", "top_transactions",
                   "state_yearly_transactions")


def table_store(spark: SparkSession, source: str, store: str | None = None) -> TableStore:
    """The store of tables derived from `source`."""
    return TableStore(spark, source_store(spark, source, store))


# The extracts that each analysis table is built from.
ANALYSIS_INPUTS = {
    "state_trans_user": ("aggregated_transaction", "aggregated_user"),
    "district_transactions": ("map_transaction", "map_user"),
    "top_transactions": ("top_transaction", "top_user"),
    "state_yearly_transactions": ("aggregated_transaction", "aggregated_user"),
}


class StoredExtracts:
    """The cleaned extracts as stored by `clean_extracts`.

    Catalogue queries take it in place of the source folder; a filter on the
    year then reads only that year's files.
    """

    def __init__(self, tables: TableStore):
        self.tables = tables

    def clean(self, name: str) -> DataFrame:
        return self.tables.read(f"clean_{name}")


class StoredAnalysis(PaymentsModel):
    """The analysis tables as stored by `refresh_analysis_tables`.

    Catalogue queries take it in place of the source folder and then sum the
    stored rows; a filter on the year reads only that year's files.
    """

    def __init__(self, tables: TableStore):
        super().__init__(tables.spark, StoredExtracts(tables))
        self.tables = tables

    def _totals(self, name, by, sums, year, quarter, **equal) -> DataFrame:
        rows = where_period(self.tables.read(name), period_filter(year, quarter))
        for column, value in equal.items():
            rows = rows if value is None else rows.where(F.col(column) == value)
        return rows.groupBy(*by).agg(*[F.sum(column).alias(out) for out, column in sums.items()])

    def state_totals(self, by, sums, year=None, quarter=None, trans_type=None, brand=None) -> DataFrame:
        return self._totals("state_trans_user", by, sums, year, quarter, trans_type=trans_type, brand=brand)

    def district_totals(self, by, sums, year=None, quarter=None) -> DataFrame:
        return self._totals("district_transactions", by, sums, year, quarter)

    def state_yearly(self) -> DataFrame:
        return self.tables.read("state_yearly_transactions")


def import_csv(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Imports `<folder>/<extract>.csv` of all six extracts into typed tables; returns map_transaction.

    Columns are bound by their header names and an unnamed index column is
    dropped. A missing file or column and a count that is not whole raise; the
    first two do so before any table changes. A rerun replaces the tables.
    """
    tables, rows = table_store(spark, folder, store), {}
    for name in EXTRACT_NAMES:
        try:
            rows[name] = read_csv_extract(spark, f"{folder.rstrip('/')}/{name}.csv", EXTRACT_SCHEMAS[name])
        except AnalysisException as error:
            raise FileNotFoundError(f"no readable {name}.csv in {folder}") from error
    run_all([lambda n=name, df=df: tables.replace(df, f"imported_{n}") for name, df in rows.items()])
    return tables.read("imported_map_transaction")


def store_clean_extracts(spark: SparkSession, source: str, tables: TableStore) -> None:
    """Writes the six cleaned extracts, each replaced as a whole."""
    extracts = Extracts(spark, source)
    cleaned = {name: extracts.clean(name) for name in EXTRACT_NAMES}  # all resolve before any write
    run_all([lambda n=name, df=df: tables.replace(df, f"clean_{n}", partition_by=["year"])
             for name, df in cleaned.items()])


def clean_extracts(spark: SparkSession, source: str, store: str | None = None) -> DataFrame:
    """Cleans and stores the six extracts; returns the cleaned map_transaction.

    One output row per input row; names become join keys, NaN becomes null,
    types follow the declared schemas.
    """
    tables = table_store(spark, source, store)
    store_clean_extracts(spark, source, tables)
    return tables.read("clean_map_transaction")


def _build(spark: SparkSession, source: str, store: str | None, name: str) -> DataFrame:
    tables = table_store(spark, source, store)
    model = PaymentsModel(spark, source)
    df = analysis_table(model, name)
    partition = ["year"]
    return tables.replace(df, name, partition_by=partition)


def analysis_table(model: PaymentsModel, name: str) -> DataFrame:
    """The rows of one of the ANALYSIS_TABLES."""
    if name == "state_trans_user":
        return model.state_trans_user().select(*STATE_TRANS_USER.fieldNames())
    if name == "district_transactions":
        return model.district_transactions().select(*DISTRICT_TRANSACTIONS.fieldNames())
    if name == "top_transactions":
        return model.top_transactions().select(*TOP_TRANSACTIONS.fieldNames())
    if name == "state_yearly_transactions":
        return model.state_yearly().select(*STATE_YEARLY_TRANSACTIONS.fieldNames())
    raise KeyError(name)


def build_state_trans_user(spark: SparkSession, source: str, store: str | None = None) -> DataFrame:
    """Stores ST: every state transaction row paired with every brand row of its period."""
    return _build(spark, source, store, "state_trans_user")


def build_district_transactions(spark: SparkSession, source: str, store: str | None = None) -> DataFrame:
    """Stores DT: district transaction rows paired with their registered-user rows."""
    return _build(spark, source, store, "district_transactions")


def build_top_transactions(spark: SparkSession, source: str, store: str | None = None) -> DataFrame:
    """Stores the top-district lists paired with the top-user lists."""
    return _build(spark, source, store, "top_transactions")


def build_state_yearly_transactions(spark: SparkSession, source: str, store: str | None = None) -> DataFrame:
    """Stores SY: yearly totals per state of ST, the base of leader and growth queries."""
    return _build(spark, source, store, "state_yearly_transactions")


def year_digests(df: DataFrame) -> dict[str, str]:
    """For each year's partition folder, a digest of its rows that doesn't depend on their order."""
    # Two sums of hashes of 64 bits each, so that repeated rows count.
    row = [F.xxhash64(F.lit(seed), *df.columns).cast("decimal(38,0)") for seed in (1, 2)]
    sums = df.groupBy("year").agg(F.count(F.lit(1)), *[F.sum(r) for r in row])
    # One row for each year.
    return {partition_folder("year", r[0]): f"{r[1]}:{r[2]}:{r[3]}" for r in sums.collect()}


def refresh_years(tables: TableStore, name: str, df: DataFrame, digests: dict[str, str]) -> None:
    """Replaces the years of a table whose digest is not the stored one.

    The digests are kept in the table's marker, in the commit that changes the rows. A
    table without digests, or of another schema, is written as a whole.
    """
    now = tables.current(name)
    known = json.loads(now.note or "{}") if now and now.schema == df.schema else {}
    same = {year for year, digest in digests.items() if known.get(year) == digest}
    if known == digests:
        return
    held = [year.partition("=")[2] for year in same]
    years = [int(y) for y in held if y != NULL_PARTITION]
    changed = ~F.coalesce(F.col("year").isin(years), F.lit(False)) if years else F.lit(True)
    if NULL_PARTITION in held:
        changed &= F.col("year").isNotNull()
    kept = [p for p in now.parts if p.rsplit("/", 1)[-1] in same] if same else []
    tables.replace_partitions(df.where(changed), name, "year", kept, json.dumps(digests))


def refresh_analysis_tables(spark: SparkSession, source: str, store: str | None = None) -> DataFrame:
    """Brings the four analysis tables up to date with the six extracts; returns their sizes.

    Cleans and stores the extracts first, then builds every table from the
    stored cleaned tables, so each build reads compact, typed, year-
    partitioned input instead of re-cleaning the raw files. Only years in which an
    extract's rows have changed are written anew; a late row costs one year. Fails when an
    extract is missing, before anything is written.
    """
    tables = table_store(spark, source, store)
    extracts = Extracts(spark, source)
    cleaned = {name: extracts.clean(name) for name in EXTRACT_NAMES}  # all resolve before any write
    digests: dict[str, dict[str, str]] = {}

    def digest(name: str) -> None:
        digests[name] = year_digests(cleaned[name])

    run_all([lambda n=name: digest(n) for name in EXTRACT_NAMES])
    run_all([lambda n=name: refresh_years(tables, f"clean_{n}", cleaned[n], digests[n]) for name in EXTRACT_NAMES])
    model = PaymentsModel(spark, StoredExtracts(tables))

    def rebuild(name: str) -> None:
        inputs = [digests[n] for n in ANALYSIS_INPUTS[name]]
        years = {year: " ".join(d.get(year, "-") for d in inputs) for year in set().union(*inputs)}
        refresh_years(tables, name, analysis_table(model, name), years)

    run_all([lambda n=name: rebuild(n) for name in ANALYSIS_TABLES])
    sizes = [
        tables.read(name).groupBy().agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "row_count")
        for name in ANALYSIS_TABLES
    ]
    out = sizes[0]
    for other in sizes[1:]:
        out = out.unionByName(other)
    return out


ID_TABLES = {
    "state_level": ("state_trans_user", STATE_TRANS_USER),
    "district_level": ("district_transactions", DISTRICT_TRANSACTIONS),
    "top_districts": ("top_transactions", TOP_TRANSACTIONS),
}


def build_id_tables(spark: SparkSession, source: str, store: str | None = None) -> DataFrame:
    """Stores the three paired tables with a dense surrogate id; returns district_level.

    Each table is created with its declared schema when absent. Rows that it does
    not hold yet are appended and numbered on from its greatest id; of k equal
    rows, those beyond the stored ones are new. Stored rows keep their ids, and a rerun on
    unchanged extracts changes nothing.
    """
    tables = table_store(spark, source, store)
    model = PaymentsModel(spark, source)

    def build(name: str, base: str, schema) -> None:
        declared = with_id(schema)
        tables.create_if_absent(name, declared)
        rows = analysis_table(model, base).select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        stored = tables.read(name)
        greatest = stored.agg(F.max("id")).first()[0] or 0
        # Counts equal rows on both sides, whatever their order and number.
        new = rows.exceptAll(stored.drop("id")) if greatest else rows
        numbered = with_row_ids(new, start=greatest + 1)
        if not numbered.isEmpty():
            tables.append(numbered, name)

    run_all([lambda n=name, b=base, s=schema: build(n, b, s) for name, (base, schema) in ID_TABLES.items()])
    return tables.read("district_level")
