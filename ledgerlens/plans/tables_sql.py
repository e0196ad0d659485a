"""Reference SQL of the stored tables, for checking the builds in DuckDB.

Each constant is one DuckDB query over the raw extracts registered as views
under their own names; it gives the rows the matching job stores.
"""

from __future__ import annotations

from ledgerlens.plans.catalog_sql import WITH_DT, WITH_ST, WITH_SY, clean_sql, nan_sql

CLEAN_MAP_TRANSACTION_SQL = (
    f"SELECT {clean_sql('states')} AS states, year, quarter, {clean_sql('district')} AS district, "
    f"trans_counts, {nan_sql('amount')} AS amount, extracted_at FROM map_transaction")

STATE_TRANS_USER_SQL = WITH_ST + "SELECT * FROM st"

DISTRICT_TRANSACTIONS_SQL = WITH_DT + (
    "SELECT states, year, quarter, district, trans_counts, amount, registered_user_counts FROM dt")

TOP_TRANSACTIONS_SQL = (
    f"WITH t AS (SELECT {clean_sql('states')} AS states, year, quarter, {clean_sql('district')} AS district, "
    f"trans_counts, {nan_sql('amount')} AS amount FROM top_transaction), "
    f"u AS (SELECT {clean_sql('states')} AS states, year, quarter, {clean_sql('district')} AS district, "
    "registered_user_counts FROM top_user) "
    "SELECT t.states, t.year, t.quarter, t.district, t.trans_counts, t.amount, u.registered_user_counts "
    "FROM t JOIN u ON t.states IS NOT DISTINCT FROM u.states AND t.district IS NOT DISTINCT FROM u.district "
    "AND t.year IS NOT DISTINCT FROM u.year AND t.quarter IS NOT DISTINCT FROM u.quarter")

STATE_YEARLY_TRANSACTIONS_SQL = WITH_SY + "SELECT * FROM sy"

ANALYSIS_TABLE_SIZES_SQL = (
    f"SELECT 'state_trans_user' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM ({STATE_TRANS_USER_SQL}) "
    f"UNION ALL SELECT 'district_transactions', CAST(count(*) AS BIGINT) FROM ({DISTRICT_TRANSACTIONS_SQL}) "
    f"UNION ALL SELECT 'top_transactions', CAST(count(*) AS BIGINT) FROM ({TOP_TRANSACTIONS_SQL}) "
    f"UNION ALL SELECT 'state_yearly_transactions', CAST(count(*) AS BIGINT) FROM ({STATE_YEARLY_TRANSACTIONS_SQL})")
