"""Dashboard datasets of a chosen slice and page."""

from __future__ import annotations

from ledgerlens.plans import dashboard
from ledgerlens.plans.model import PaymentsModel
from tests.compare import rows_of


def test_choosing_the_defaults_changes_nothing(spark, sf0001):
    year, quarter, trans_type = dashboard.slice_defaults(spark, sf0001).first()
    for dataset in (dashboard.state_snapshot, dashboard.slice_kpis):
        assert rows_of(dataset(spark, sf0001, year, quarter, trans_type)) == rows_of(dataset(spark, sf0001))
    chosen = dashboard.top_districts_in_slice(spark, sf0001, year, quarter)
    assert rows_of(chosen) == rows_of(dashboard.top_districts_in_slice(spark, sf0001))


def test_a_slice_holds_only_its_rows(spark, sf0001):
    snapshot = dashboard.state_snapshot(spark, sf0001, 2020, 3, "Others").collect()
    pairs = PaymentsModel(spark, sf0001).state_trans_user().where("year = 2020 AND quarter = 3 AND trans_type = 'Others'")
    expected = {r.states: r.n for r in pairs.groupBy("states").agg({"trans_counts": "sum"}).toDF("states", "n").collect()}
    assert expected and {r.states: r.total_transactions for r in snapshot} == {k: v or 0 for k, v in expected.items()}
    leaders = dashboard.top_states_in_slice(spark, sf0001, 2020, 3, "Others", k=3).collect()
    assert [r.states for r in leaders] == [r.states for r in snapshot[:3]]


def test_pages_follow_each_other(spark, sf0001):
    pages = [dashboard.page_district_rows(spark, sf0001, 2021, page, 15).collect() for page in (1, 2)]
    assert pages[0] + pages[1] == dashboard.page_district_rows(spark, sf0001, 2021, 1, 30).collect()
