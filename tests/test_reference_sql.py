"""Builds, quality reports, dashboard lists and streams against DuckDB references."""

from __future__ import annotations

import pytest

from ledgerlens.plans import dashboard, quality, restatements, tables
from ledgerlens.plans import dashboard_sql, quality_sql, tables_sql
from ledgerlens.streaming import jobs as streams
from ledgerlens.streaming import jobs_sql
from tests.compare import assert_same, duck

CASES = {
    "clean_extracts": (tables.clean_extracts, tables_sql.CLEAN_MAP_TRANSACTION_SQL),
    "build_state_trans_user": (tables.build_state_trans_user, tables_sql.STATE_TRANS_USER_SQL),
    "build_district_transactions": (tables.build_district_transactions, tables_sql.DISTRICT_TRANSACTIONS_SQL),
    "build_top_transactions": (tables.build_top_transactions, tables_sql.TOP_TRANSACTIONS_SQL),
    "build_state_yearly_transactions": (tables.build_state_yearly_transactions,
                                        tables_sql.STATE_YEARLY_TRANSACTIONS_SQL),
    "refresh_analysis_tables": (tables.refresh_analysis_tables, tables_sql.ANALYSIS_TABLE_SIZES_SQL),
    "append_extract_batch": (restatements.append_extract_batch, tables_sql.CLEAN_MAP_TRANSACTION_SQL),
    "profile_extracts": (quality.profile_extracts, quality_sql.PROFILE_EXTRACTS_SQL),
    "extract_key_duplicates": (quality.extract_key_duplicates, quality_sql.EXTRACT_KEY_DUPLICATES_SQL),
    "extract_outlier_audit": (quality.extract_outlier_audit, quality_sql.EXTRACT_OUTLIER_AUDIT_SQL),
    "filter_options": (dashboard.filter_options, dashboard_sql.FILTER_OPTIONS_SQL),
    "slice_kpis": (dashboard.slice_kpis, dashboard_sql.SLICE_KPIS_SQL),
    "top_districts_in_slice": (dashboard.top_districts_in_slice, dashboard_sql.TOP_DISTRICTS_IN_SLICE_SQL),
    "page_district_rows": (dashboard.page_district_rows, dashboard_sql.PAGE_DISTRICT_ROWS_SQL),
    "stream_national_quarterly": (streams.stream_national_quarterly, jobs_sql.NATIONAL_QUARTERLY_ALL_ROWS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_reference(spark, request, folder, name):
    source = request.getfixturevalue(folder)
    job, sql = CASES[name]
    assert_same(job(spark, source), duck(source, sql))
