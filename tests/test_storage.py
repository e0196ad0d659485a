"""Stored tables: atomic replacement, reruns and exactly-once window appends."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

import pytest

from ledgerlens.plans import catalog, restatements, tables
from ledgerlens.sources.store import TableStore
from tests.compare import rows_of


def test_replace_publishes_whole_versions(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    assert not store.exists("t")
    store.replace(spark.range(5).withColumn("year", F.lit(2020)), "t", partition_by=["year"])
    first = store.current_version("t")
    # A version that was written but never published is invisible.
    store.write_version(spark.range(100).withColumn("year", F.lit(2021)), "t", store.new_version(), ["year"])
    assert store.current_version("t") == first and store.read("t").count() == 5
    store.replace(spark.range(7).withColumn("year", F.lit(2021)), "t", partition_by=["year"])
    assert store.read("t").count() == 7 and store.read("t").columns == ["id", "year"]


def test_empty_table_keeps_declared_schema(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    schema = spark.createDataFrame([], "a bigint, b string, year int").schema
    store.create_if_absent("e", schema)
    assert store.read("e").schema == schema and store.read("e").count() == 0


def test_rerun_gives_the_same_tables(spark, sf0001):
    root = tempfile.mkdtemp(prefix="store-")
    first = sorted(tuple(r) for r in tables.refresh_analysis_tables(spark, sf0001, store=root).collect())
    again = sorted(tuple(r) for r in tables.refresh_analysis_tables(spark, sf0001, store=root).collect())
    assert first == again


def test_cleaned_table_keeps_every_row(spark, sf0001):
    root = tempfile.mkdtemp(prefix="store-")
    out = tables.clean_extracts(spark, sf0001, store=root)
    raw = spark.read.parquet(f"{sf0001}/map_transaction.parquet")
    assert out.count() == raw.count()
    again = tables.clean_extracts(spark, sf0001, store=root)
    assert again.count() == raw.count()


def test_id_tables_number_rows_once(spark, sf0001):
    root = tempfile.mkdtemp(prefix="store-")
    for _ in range(2):
        ids = tables.build_id_tables(spark, sf0001, store=root)
        stats = ids.agg(F.min("id"), F.max("id"), F.countDistinct("id"), F.count("*")).first()
        n = tables.build_district_transactions(spark, sf0001, store=root).count()
        assert tuple(stats) == (1, n, n, n)


def test_window_appends_are_exactly_once(spark, sf0001):
    root = tempfile.mkdtemp(prefix="store-")
    total = spark.read.parquet(f"{sf0001}/map_transaction.parquet").count()

    def append(a, b):
        return restatements.append_extract_batch(spark, sf0001, a, b, store=root).count()

    first = append(None, "2021-01-01")
    assert append(None, "2021-01-01") == first
    append("2020-06-01", "2023-01-01")
    assert append(None, "2021-01-01") > 0
    assert append("2022-06-01", None) == total
    assert append(None, None) == total

    split = tempfile.mkdtemp(prefix="store-")
    restatements.append_extract_batch(spark, sf0001, None, "2021-01-01", store=split)
    two = restatements.append_extract_batch(spark, sf0001, "2021-01-01", None, store=split)
    whole = restatements.append_extract_batch(spark, sf0001, None, None, store=tempfile.mkdtemp(prefix="store-"))
    assert sorted(map(tuple, two.collect()), key=str) == sorted(map(tuple, whole.collect()), key=str)


def test_a_stop_before_publishing_loses_no_window(spark, sf0001, monkeypatch):
    root = tempfile.mkdtemp(prefix="store-")
    before = rows_of(restatements.append_extract_batch(spark, sf0001, None, "2021-01-01", store=root))

    def stop(*args, **kwargs):
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patch:
        patch.setattr(TableStore, "publish", stop)
        with pytest.raises(RuntimeError):
            restatements.append_extract_batch(spark, sf0001, "2020-01-01", None, store=root)
    assert rows_of(tables.table_store(spark, sf0001, root).read("arrivals_map_transaction")) == before
    whole = restatements.append_extract_batch(spark, sf0001, "2020-01-01", None, store=root)
    assert rows_of(whole) == rows_of(tables.clean_extracts(spark, sf0001, store=root))


def test_gaps_of_a_window():
    held = restatements.merged_intervals([(5, 7), (1, 3), (3, 4)])
    assert held == [[1, 4], [5, 7]]
    assert restatements.uncovered(0, 9, held) == [(0, 1), (4, 5), (7, 9)]
    assert restatements.uncovered(2, 6, held) == [(4, 5)]
    assert restatements.uncovered(8, 9, held) == [(8, 9)]
    assert restatements.uncovered(5, 7, held) == []


def test_upsert_leaves_other_years_in_place(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    ddl = "k string, year int, v int, extracted_at timestamp"

    def rows(*values):
        data = spark.createDataFrame(list(values), "k string, year int, v int, t string")
        return data.selectExpr("k", "year", "v", "timestamp(t) AS extracted_at")

    keys = ["k", "year"]
    restatements.upsert_latest(store, "t", rows(("a", 2020, 1, "2020-02-01"), ("a", None, 2, "2020-02-01"),
                                                ("b", 2021, 3, "2021-02-01")), keys)
    kept = [p for p in store.current("t").parts if p.endswith("=2020")]
    restatements.upsert_latest(store, "t", rows(("b", 2021, 9, "2021-01-01"), ("a", None, 5, "2022-02-01"),
                                                ("c", 2021, 4, "2021-02-01")), keys)
    restatements.upsert_latest(store, "t", spark.createDataFrame([], ddl), keys)
    assert kept[0] in store.current("t").parts
    got = {(r.k, r.year, r.v) for r in store.read("t").collect()}
    assert got == {("a", 2020, 1), ("a", None, 5), ("b", 2021, 3), ("c", 2021, 4)}


def test_catalogue_over_stored_tables(spark, sf0001):
    root = tempfile.mkdtemp(prefix="store-")
    tables.clean_extracts(spark, sf0001, store=root)
    stored = tables.StoredExtracts(tables.table_store(spark, sf0001, root))
    for query in (catalog.top_districts_count, catalog.yoy_top_count, catalog.period_state_count):
        assert rows_of(query(spark, stored)) == rows_of(query(spark, sf0001))
    plan = catalog.top_districts_count(spark, stored)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan


def test_merge_is_idempotent(spark, sf0001):
    root = tempfile.mkdtemp(prefix="store-")
    once = restatements.merge_restatements(spark, sf0001, store=root)
    a = sorted(map(tuple, once.collect()), key=str)
    twice = restatements.merge_restatements(spark, sf0001, store=root)
    assert sorted(map(tuple, twice.collect()), key=str) == a
