"""Analyses of current figures, the star schema, segments, the explorer and the CSV import."""

from __future__ import annotations

import math

import pytest

from ledgerlens.plans import dashboard, dashboard_sql, explorer, insights, insights_sql, segments, star, tables
from ledgerlens.schemas import EXTRACT_NAMES, EXTRACT_SCHEMAS
from tests.compare import assert_same, duck, rows_of

CASES = {
    "slice_defaults": (dashboard.slice_defaults, dashboard_sql.SLICE_DEFAULTS_SQL),
    "brand_share_trend": (insights.brand_share_trend, insights_sql.BRAND_SHARE_TREND_SQL),
    "state_dip_alerts": (insights.state_dip_alerts, insights_sql.STATE_DIP_ALERTS_SQL),
    "user_activation": (insights.user_activation, insights_sql.USER_ACTIVATION_SQL),
    "reconcile_top_lists": (insights.reconcile_top_lists, insights_sql.RECONCILE_TOP_LISTS_SQL),
    "yearly_insights": (insights.yearly_insights, insights_sql.YEARLY_INSIGHTS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_matches_reference(spark, request, folder, name):
    source = request.getfixturevalue(folder)
    query, sql = CASES[name]
    assert_same(query(spark, source), duck(source, sql))


def _extracts(spark, folder, **rows):
    """Writes small extracts that the test makes up; the ones not given are empty."""
    for name in EXTRACT_NAMES:
        text = rows.get(name, [])
        schema = EXTRACT_SCHEMAS[name]
        given = spark.createDataFrame(text, ", ".join(f"{f.name} string" for f in schema)) if text else spark.createDataFrame([], schema)
        given.select(*[given[f.name].cast(f.dataType) for f in schema]).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_activation_fills_missing_registrations(spark, tmp_path):
    at = "2021-01-01 00:00:00"
    trans = [("goa", "2020", str(q), "north", str(n), "1", at) for q, n in ((1, 50), (2, 200), (3, 130))]
    users = [("goa", "2020", str(q), "north", n, at) for q, n in ((1, "100"), (2, None), (3, "130"))]
    out = insights.user_activation(spark, _extracts(spark, tmp_path, map_transaction=trans, map_user=users)).orderBy("quarter")
    assert [tuple(r)[-3:] for r in out.collect()] == [(None, 0.5, True), (0, 2.0, False), (30, 1.0, False)]


def test_star_ids_survive_new_rows(spark, tmp_path, odd):
    store, at = str(tmp_path / "store"), "2021-01-01 00:00:00"
    first = [("goa", "2020", "1", "north", "5", at), (None, "2020", "1", None, "6", at)]
    source = _extracts(spark, tmp_path / "in", map_user=first)
    before = {(r.states, r.district): (r.state_id, r.district_id) for r in star.build_star_schema(spark, source, store).collect()}
    _extracts(spark, tmp_path / "in", map_user=[("assam", "2020", "1", "north", "7", at), *first])
    after = {(r.states, r.district): (r.state_id, r.district_id) for r in star.build_star_schema(spark, source, store).collect()}
    assert len(before) == 2 and before.items() <= after.items()
    assert len({s for s, _ in after.values()}) == len({d for _, d in after.values()}) == 3

    whole = star.build_star_schema(spark, odd, store).drop("state_id", "district_id")
    assert_same(whole.select("states", "district", "year", "quarter", "transaction_counts", "transaction_amount", "registered_users"),
                duck(odd, insights_sql.STAR_ROWS_SQL))


def test_segments_separate_three_levels_of_activity(spark, tmp_path):
    at, trans, users = "2021-01-01 00:00:00", [], []
    for level, size in enumerate((10, 1_000, 100_000)):
        for i in range(5):
            trans.append(("goa", "2020", "1", f"d{level}{i}", str(size + i), str(size * 3), at))
            users.append(("goa", "2020", "1", f"d{level}{i}", str(size), at))
    users.append(("goa", "2020", "1", "no payments", "5", at))
    out = segments.district_segments(spark, _extracts(spark, tmp_path, map_transaction=trans, map_user=users)).collect()
    assert len(out) == 15
    assert {(r.district[1], r.segment) for r in out} == {("0", "rural"), ("1", "semi-urban"), ("2", "urban")}


def test_segments_of_few_or_no_districts(spark, tmp_path):
    at = "2021-01-01 00:00:00"
    assert segments.district_segments(spark, _extracts(spark, tmp_path)).count() == 0
    one = _extracts(spark, tmp_path, map_transaction=[("goa", "2020", "1", "a", "5", "6", at)], map_user=[("goa", "2020", "1", "a", "7", at)])
    assert [r.segment for r in segments.district_segments(spark, one).collect()] == ["urban"]


def test_report_holds_every_query(spark, sf0001, tmp_path):
    report = explorer.query_catalog_report(spark, sf0001, 2022, 1, store=str(tmp_path))
    assert {r[0] for r in report.select("query").distinct().collect()} == set(explorer.QUERIES)
    for name in ("period_state_brands", "yoy_top_count", "district_yearly_top"):  # the same from the raw extracts
        direct = explorer.run_query(spark, sf0001, name, year=2022, quarter=1)
        stored = report.where(report["query"] == name).select(*direct.columns).collect()
        assert len(stored) == direct.count()
        for a, b in zip(sorted(map(tuple, stored), key=str), sorted(map(tuple, direct.collect()), key=str)):
            assert all(x == y or math.isclose(x, y, rel_tol=1e-9) for x, y in zip(a, b))
    brands = report.where("query = 'period_state_brands'")
    drawn = sorted((r.total_users for r in brands.where("total_users IS NOT NULL").collect()), reverse=True)[:20]
    assert sorted((r.total_users for r in brands.where("charted").collect()), reverse=True) == drawn


def test_explorer_refuses_unknown_names(spark, sf0001):
    with pytest.raises(KeyError):
        explorer.run_query(spark, sf0001, "no_such_query")
    with pytest.raises(TypeError):
        explorer.run_query(spark, sf0001, "state_yearly", month=1)
    with pytest.raises(ValueError):
        explorer.browse(spark.range(3), sort_by="size")


def test_pages_cover_a_result_once(spark):
    rows = spark.range(45).selectExpr("id", "id % 2 AS odd")
    pages = [explorer.browse(rows, {"odd": 1}, "id", descending=True, page=p, size=10).collect() for p in (1, 2, 3, 4)]
    assert [r.id for page in pages for r in page] == list(range(43, 0, -2))


def test_csv_import_keeps_text_and_finds_missing_files(spark, tmp_path):
    for name in EXTRACT_NAMES:
        columns = EXTRACT_SCHEMAS[name].fieldNames()[::-1]
        values = {"states": '" a, ""b""\r\nc "', "year": "2020.0", "quarter": "1", "district": "n/a", "trans_type": "<NA>",
                  "brand": "x", "extracted_at": "2020-05-01 00:00:00.123456+00:00"}
        (tmp_path / f"{name}.csv").write_text(
            f",{','.join(columns)}\n0,{','.join(values.get(c, '5.0') for c in columns)}\n", newline="")
    store = str(tmp_path / "store")
    row = tables.import_csv(spark, str(tmp_path), store).first()
    assert (row.states, row.year, row.district, row.trans_counts) == (' a, "b"\r\nc ', 2020, None, 5)
    assert row.extracted_at.microsecond == 123456
    (tmp_path / "top_user.csv").rename(tmp_path / "elsewhere.csv")
    with pytest.raises(FileNotFoundError):
        tables.import_csv(spark, str(tmp_path), store)
    assert len(rows_of(tables.table_store(spark, str(tmp_path), store).read("imported_top_user"))) == 1
