"""Physical plans: no Python in the hot path, pruned scans, pushed filters, no pair explosion."""

from __future__ import annotations

from ledgerlens.plans import catalog, dashboard


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_catalogue_plans_stay_in_the_jvm(spark, sf001):
    for fn in (catalog.state_amount, catalog.brands_per_state, catalog.district_quarterly,
               catalog.state_yoy_previous_row, dashboard.state_snapshot):
        text = plan(fn(spark, sf001))
        assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_scans_read_only_needed_columns(spark, sf001):
    text = plan(catalog.state_amount(spark, sf001))
    assert "extracted_at" not in text
    assert "brand" not in text and "user_counts" not in text


def test_year_filter_reaches_the_scan(spark, sf001):
    text = plan(catalog.top_districts_amount(spark, sf001, year=2022))
    assert "PushedFilters: [IsNotNull(year), EqualTo(year,2022)]" in text


def test_state_sums_never_form_type_brand_pairs(spark, sf001):
    text = plan(catalog.state_amount(spark, sf001))
    # Both sides are aggregated before they meet.
    join_at = text.find("Join")
    assert join_at > 0
    assert text.count("HashAggregate") >= 4


def test_one_shuffle_for_each_side_of_a_join(spark, sf001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan(catalog.district_quarterly(spark, sf001))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in text and text.count("Exchange hashpartitioning") == 2


def test_yearly_growth_reads_two_years_on_both_sides(spark, sf001):
    text = plan(catalog.yoy_top_count(spark, sf001, year=2021))
    assert text.count("In(year, [2020,2021])") == 2
