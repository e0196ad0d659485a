"""Each catalogue query against its brute-force DuckDB reference.

The references pair every type row with every brand row; the Spark plans
never form those pairs, so agreement checks the pair-free sums too.
"""

from __future__ import annotations

import pytest

from ledgerlens.plans import catalog
from ledgerlens.plans import catalog_sql as sql
from tests.compare import assert_same, duck

CASES = {
    "state_amount": sql.STATE_AMOUNT_SQL,
    "state_count": sql.STATE_COUNT_SQL,
    "state_amount_native": sql.STATE_AMOUNT_NATIVE_SQL,
    "fanout_audit": sql.FANOUT_AUDIT_SQL,
    "top_states_users_all_time": sql.TOP_STATES_USERS_ALL_TIME_SQL,
    "state_brand_users": sql.STATE_BRAND_USERS_SQL,
    "brands_per_state": sql.BRANDS_PER_STATE_SQL,
    "state_yearly": sql.STATE_YEARLY_SQL,
    "state_quarterly": sql.STATE_QUARTERLY_SQL,
    "national_yearly": sql.NATIONAL_YEARLY_SQL,
    "national_quarterly": sql.NATIONAL_QUARTERLY_SQL,
    "yearly_leader_amount": sql.YEARLY_LEADER_AMOUNT_SQL,
    "yearly_leader_count": sql.YEARLY_LEADER_COUNT_SQL,
    "state_yoy_calendar": sql.STATE_YOY_CALENDAR_SQL,
    "yoy_top_count": sql.YOY_TOP_COUNT_SQL,
    "yoy_top_amount": sql.YOY_TOP_AMOUNT_SQL,
    "yoy_decliners": sql.YOY_DECLINERS_SQL,
    "state_yoy_previous_row": sql.STATE_YOY_PREVIOUS_ROW_SQL,
    "fastest_states_count": sql.FASTEST_STATES_COUNT_SQL,
    "fastest_states_amount": sql.FASTEST_STATES_AMOUNT_SQL,
    "declining_states": sql.DECLINING_STATES_SQL,
    "growth_movers": sql.GROWTH_MOVERS_SQL,
    "districts_per_state_amount": sql.DISTRICTS_PER_STATE_AMOUNT_SQL,
    "districts_per_state_count": sql.DISTRICTS_PER_STATE_COUNT_SQL,
    "district_yearly_count": sql.DISTRICT_YEARLY_COUNT_SQL,
    "district_yearly_amount": sql.DISTRICT_YEARLY_AMOUNT_SQL,
    "district_quarterly": sql.DISTRICT_QUARTERLY_SQL,
    "district_yearly_top": sql.DISTRICT_YEARLY_TOP_SQL,
    "district_yoy_calendar": sql.DISTRICT_YOY_CALENDAR_SQL,
    "top_districts_count": sql.TOP_DISTRICTS_COUNT_SQL,
    "top_districts_amount": sql.TOP_DISTRICTS_AMOUNT_SQL,
    "top_districts_users": sql.TOP_DISTRICTS_USERS_SQL,
    "period_districts_amount": sql.PERIOD_DISTRICTS_AMOUNT_SQL,
    "period_districts_count": sql.PERIOD_DISTRICTS_COUNT_SQL,
    "period_districts_registered": sql.PERIOD_DISTRICTS_REGISTERED_SQL,
    "period_states_registered": sql.PERIOD_STATES_REGISTERED_SQL,
    "top_states_users": sql.TOP_STATES_USERS_SQL,
    "top_states_amount": sql.TOP_STATES_AMOUNT_SQL,
    "top_states_recharge": sql.TOP_STATES_RECHARGE_SQL,
    "top_states_p2p": sql.TOP_STATES_P2P_SQL,
    "type_count": sql.TYPE_COUNT_SQL,
    "type_amount": sql.TYPE_AMOUNT_SQL,
    "type_trend": sql.TYPE_TREND_SQL,
    "period_state_amount": sql.PERIOD_STATE_AMOUNT_SQL,
    "period_state_count": sql.PERIOD_STATE_COUNT_SQL,
    "period_state_users": sql.PERIOD_STATE_USERS_SQL,
    "period_state_brands": sql.PERIOD_STATE_BRANDS_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_query_matches_reference(spark, request, folder, name):
    source = request.getfixturevalue(folder)
    got = getattr(catalog, name)(spark, source)
    assert_same(got, duck(source, CASES[name]))
