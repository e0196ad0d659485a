"""Tables that grow or change in part: stored ids, refreshed years, and pages found by counts."""

from __future__ import annotations

import json
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import dashboard, tables
from ledgerlens.schemas import EXTRACT_NAMES


@pytest.fixture(scope="module")
def grown(spark, odd):
    """Two source folders: the extracts, and the extracts with late rows of 2021, one of them repeated."""
    root = tempfile.mkdtemp(prefix="grown-")
    for name in EXTRACT_NAMES:
        rows = spark.read.parquet(f"{odd}/{name}.parquet")
        rows.write.parquet(f"{root}/before/{name}.parquet")
        if name == "map_transaction":
            late = rows.where("year = 2021 AND states IS NOT NULL AND district IS NOT NULL AND quarter IS NOT NULL").orderBy("states", "district", "quarter", "amount").limit(1)
            rows = rows.unionByName(late).unionByName(late).unionByName(late.withColumn("amount", F.lit(12.5)))
        rows.write.parquet(f"{root}/after/{name}.parquet")
    return f"{root}/before", f"{root}/after"


def build_ids(spark, monkeypatch, source):
    """Builds the id tables of any source in one and the same store."""
    root = build_ids.store
    monkeypatch.setattr(tables, "source_store", lambda *_: root)
    return {name: {tuple(r) for r in tables.table_store(spark, source).read(name).collect()} for name in tables.ID_TABLES} \
        if tables.build_id_tables(spark, source) is not None else {}


def test_stored_rows_keep_their_ids(spark, grown, monkeypatch):
    build_ids.store = tempfile.mkdtemp(prefix="store-")
    before, after = grown
    first = build_ids(spark, monkeypatch, before)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # another join gives rows in another order
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        assert build_ids(spark, monkeypatch, before) == first
        later = build_ids(spark, monkeypatch, after)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert first["district_level"] < later["district_level"] and later["state_level"] == first["state_level"]
    assert sorted(r[0] for r in later["district_level"]) == list(range(1, len(later["district_level"]) + 1))
    full = tables.build_district_transactions(spark, after, store=tempfile.mkdtemp(prefix="store-"))
    assert Counter(r[1:] for r in later["district_level"]) == Counter(map(tuple, full.collect()))


def test_a_late_row_rewrites_one_year(spark, grown, monkeypatch):
    before, after = grown
    root = tempfile.mkdtemp(prefix="store-")
    monkeypatch.setattr(tables, "source_store", lambda *_: root)
    store = tables.table_store(spark, before)
    tables.refresh_analysis_tables(spark, before)
    old = {n: store.current(n) for n in ("clean_map_transaction", "clean_map_user", *tables.ANALYSIS_TABLES)}
    tables.refresh_analysis_tables(spark, before)
    assert {n: store.current(n) for n in old} == old

    tables.refresh_analysis_tables(spark, after)
    for name in old:
        new = [p for p in store.current(name).parts if p not in old[name].parts]
        assert [p.split("/")[-1] for p in new] == (["year=2021"] if name in ("clean_map_transaction", "district_transactions") else [])

    def rows(tables_of) -> dict[str, Counter]:  # sums of doubles differ in their last digits
        return {n: Counter(tuple(round(v, 2) if isinstance(v, float) else v for v in r) for r in tables_of.read(n).collect()) for n in tables.ANALYSIS_TABLES}

    found = rows(store)
    root = tempfile.mkdtemp(prefix="store-")
    tables.refresh_analysis_tables(spark, after)
    assert found == rows(tables.table_store(spark, after))


def test_pages_follow_one_another(spark, odd):
    whole = dashboard.page_district_rows(spark, odd, 2021, 1, 100_000).collect()
    assert len(whole) > 40
    for size in (1, 7, len(whole)):
        for page in {1, 2, len(whole) // size, len(whole) // size + 1, 10_000}:
            assert dashboard.page_district_rows(spark, odd, 2021, page, size).collect() == whole[(page - 1) * size:page * size]


# Made up for the tests: shapes with odd geometries.
FEATURES = [
    {"type": "Feature", "properties": {"NAME_1": "Ona & Tuva"}, "geometry": {"type": "Polygon", "coordinates": [[[70.5, 10], [71, 10.25], [71, 11], [70.5, 11]]]}},
    {"type": "Feature", "properties": {"NAME_1": "Gone"}, "geometry": None},
    {"type": "Feature", "properties": {"NAME_1": "Typeless"}, "geometry": {"coordinates": [1, 2]}},
    {"type": "Feature", "properties": {}, "geometry": {}},
]


def test_documents_are_numbered_in_order(spark):
    folder = tempfile.mkdtemp(prefix="documents-")
    for name, features, indent in (("b.geojson", FEATURES, 2), ("a.geojson", FEATURES[:1], None), ("c.geojson", [], None)):
        with open(f"{folder}/{name}", "w") as f:
            json.dump({"type": "FeatureCollection", "name": "x", "features": features}, f, indent=indent)
    with open(f"{folder}/d.geojson", "w") as f:
        f.write("\n\n".join(map(json.dumps, FEATURES)) + "\n")
    names = ["d.geojson", "b.geojson", "c.geojson", "a.geojson"]
    store = tempfile.mkdtemp(prefix="store-")
    for _ in range(2):
        rows = sorted(dashboard.import_boundary_documents(spark, folder, names, store=store).collect())
        assert [(r["feature_no"], r["source"][0], r["geom_type"]) for r in rows] == [
            (1, "a", "Polygon"), (2, "b", "Polygon"), (4, "b", None), (5, "b", None), (6, "d", "Polygon"), (8, "d", None), (9, "d", None)]
    assert [r[3:] for r in rows if r["source"][0] == "b"] == [r[3:] for r in rows if r["source"][0] == "d"]
    with pytest.raises(FileNotFoundError):
        dashboard.import_boundary_documents(spark, folder, ["a.geojson", "missing.geojson"], store=store)


def test_odd_geometries_give_valid_json(spark, sf0001, monkeypatch):
    rows = spark.createDataFrame([(i, "made up", json.dumps(f)) for i, f in enumerate(FEATURES)], "feature_no bigint, source string, feature string")
    monkeypatch.setattr(dashboard, "read_boundary_table", lambda *_: rows)
    written = {r["feature_no"]: json.loads(r["feature"]) for r in dashboard.enriched_features(spark, sf0001).collect()}
    assert sorted(written) == [0, 2, 3]
    assert written[2]["geometry"] == written[3]["geometry"] == {"type": None, "coordinates": None}


def test_a_leader_without_a_name_stays_null(spark, sf0001, monkeypatch):
    schema = "states string, total_amount double, total_transactions bigint"
    for rows, leader in (([(None, 5.0, 1), ("a", 4.0, 1)], None), ([], "")):
        monkeypatch.setattr(dashboard, "state_snapshot", lambda *_, rows=rows: spark.createDataFrame(rows, schema))
        assert dashboard.slice_kpis(spark, sf0001).first()["top_state"] == leader
