"""Dashboard datasets: made-up features with known values, and SQL over the tables."""

from __future__ import annotations

import json
import math
from datetime import datetime

import pytest

from ledgerlens.plans import dashboard
from ledgerlens.schemas import BOUNDARY_TABLE, EXTRACT_SCHEMAS
from tests.compare import duck

# Made up: one slice of three states. Green & Gold has two brands, so its totals count twice.
TRANSACTIONS = [("north-hills", 10, 100.0), ("green-&-gold", 5, 150.0), ("lone-coast", 4, 500.0)]
USERS = [("north-hills", "A"), ("green-&-gold", "A"), ("green-&-gold", "B"), ("lone-coast", "A")]

# An open ring, a shape with latitude first, a point, and two features that give no row.
FEATURES = [
    {"properties": {"NAME_1": "North Hills"}, "geometry": {"type": "Polygon", "coordinates": [[[70, 10], [72, 10], [72, 12], [70, 12]]]}},
    {"properties": {"st_nm": "Green & Gold"}, "geometry": {"type": "MultiPolygon", "coordinates": [[[[20, 95], [20, 97], [22, 97], [20, 95]]]]}},
    {"properties": {"name": "far island"}, "geometry": {"type": "Point", "coordinates": [80.5, 7.25]}},
    {"properties": {"NAME_1": "Lone Coast"}, "geometry": None},
    {"properties": {"NAME_1": "Lone Coast"}, "geometry": {"type": "Polygon", "coordinates": [[[70, 10], [72, "x"], [72, 12], [70, 10]]]}},
]


@pytest.fixture(scope="module")
def made(spark, tmp_path_factory):
    folder, now = tmp_path_factory.mktemp("made"), datetime(2025, 1, 1)
    trans = [(s, 2024, 1, "Others", n, a, now) for s, n, a in TRANSACTIONS]
    users = [(s, 2024, 1, b, 7, 0.5, now) for s, b in USERS]
    shapes = [(i, "made.geojson", json.dumps({"type": "Feature", **f})) for i, f in enumerate(FEATURES, 1)]
    for name, rows, schema in (("aggregated_transaction", trans, EXTRACT_SCHEMAS["aggregated_transaction"]),
                               ("aggregated_user", users, EXTRACT_SCHEMAS["aggregated_user"]), ("state_boundaries", shapes, BOUNDARY_TABLE)):
        names = [f.name for f in schema.fields]
        spark.createDataFrame([r[:len(names)] for r in rows], schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_state_snapshot(spark, made):
    got = {r.states: (r.total_amount, r.total_transactions, r.lon, r.lat) for r in dashboard.state_snapshot(spark, made).collect()}
    assert got["north hills"] == pytest.approx((100.0, 10, 70.8, 10.8))
    assert got["green and gold"] == pytest.approx((300.0, 10, 96.0, 20.5))
    assert got["lone coast"] == pytest.approx((500.0, 4, 78.9629, 22.5937))  # no shape: the middle of the map
    assert len(got) == 3


def test_explicit_slices(spark, made):
    assert dashboard.state_snapshot(spark, made, year=2024, quarter=1, trans_type="Others").count() == 3
    assert dashboard.state_snapshot(spark, made, year=2024, quarter=2, trans_type="Others").count() == 0


def test_point_layer(spark, made):
    got = {r.state: (r.color, r.elev) for r in dashboard.point_layer(spark, made).collect()}
    assert {s: c for s, (c, _) in got.items()} == {
        "North Hills": [40, 220, 200], "Green And Gold": [147, 130, 120], "Lone Coast": [255, 40, 40]}
    assert got["Lone Coast"][1] == pytest.approx(500 / 1.025)


def test_area_layer_and_written_features(spark, made):
    got = {r.feature_no: r for r in dashboard.area_layer(spark, made).collect()}
    assert {n: (r.display_name, r.matched, r.amount, r.transactions, r.fill_color) for n, r in got.items()} == {
        1: ("North Hills", True, 100.0, 10, [40, 220, 200]),
        2: ("Green & Gold", True, 300.0, 10, [147, 130, 120]),
        3: ("Far Island", False, 0.0, 0, [0, 255, 240])}
    assert got[2].elevation == pytest.approx(300 / 1.01)
    written = {r.feature_no: json.loads(r.feature) for r in dashboard.write_enriched_features(spark, made).collect()}
    assert set(written) == set(got)
    for no, body in written.items():
        assert body["type"] == "Feature"
        assert body["properties"]["amount"] == got[no].amount
        assert body["properties"]["state_name"] == got[no].display_name


def test_choropleth_pairs(spark, made):
    got = {(r.states, r.feature_no, r.total_amount, r.total_transactions) for r in dashboard.choropleth_data(spark, made).collect()}
    assert got == {("north hills", 1, 100.0, 10), ("green and gold", 2, 300.0, 10)}


def test_axis_flags_read_the_first_vertex_only(spark, made):
    got = {r.feature_no: (r.first_a, r.first_b, r.swapped) for r in dashboard.boundary_axis_flags(spark, made).collect()}
    assert got == {1: (70.0, 10.0, False), 2: (20.0, 95.0, True), 3: (80.5, 7.25, False), 5: (70.0, 10.0, False)}


@pytest.fixture(scope="module", params=["sf001", "odd"])
def source(request):
    return request.getfixturevalue(request.param)


def test_all_slice_snapshots_agree_with_one_slice(spark, source):
    stored = dashboard.all_slice_snapshots(spark, source)
    one = dashboard.state_snapshot(spark, source)
    slice_row = dashboard.filter_options(spark, source).where("is_default").collect()
    pick = {r["dimension"]: r["value"] for r in slice_row}
    part = stored.where(f"year = {pick['year']} AND quarter = {pick['quarter']}") \
        .where(stored.trans_type == pick["trans_type"]).drop("year", "quarter", "trans_type")
    a = sorted(tuple(r) for r in part.collect())
    b = sorted(tuple(r) for r in one.collect())
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert x[0] == y[0] and x[2] == y[2] and math.isclose(x[1], y[1], rel_tol=1e-9)
