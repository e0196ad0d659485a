"""Monitoring queries against reference SQL and small cases worked out by hand."""

from __future__ import annotations

import pytest

from ledgerlens.plans import monitoring, monitoring_sql
from tests.compare import assert_same, duck

CASES = {
    "growth_contributions": (monitoring.growth_contributions, monitoring_sql.GROWTH_CONTRIBUTIONS_SQL),
    "missing_reports": (monitoring.missing_reports, monitoring_sql.MISSING_REPORTS_SQL),
    "revision_history": (monitoring.revision_history, monitoring_sql.REVISION_HISTORY_SQL),
    "payment_value_alerts": (monitoring.payment_value_alerts, monitoring_sql.PAYMENT_VALUE_ALERTS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference(spark, request, folder, name):
    source = request.getfixturevalue(folder)
    query, sql = CASES[name]
    assert_same(query(spark, source), duck(source, sql))


def test_contributions_add_up(spark, sf0001):
    years = monitoring.growth_contributions(spark, sf0001).groupBy("year").agg(
        {"contribution": "sum", "transactions": "sum", "previous_transactions": "sum"}).collect()
    assert years
    for r in years:
        now, before = r["sum(transactions)"], r["sum(previous_transactions)"]
        assert r["sum(contribution)"] == pytest.approx((now - before) / before)
