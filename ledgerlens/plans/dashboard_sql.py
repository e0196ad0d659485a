"""Reference SQL of the dashboard datasets that need no boundary geometry.

DuckDB queries over the raw extracts registered as views under their own
names. The default slice is chosen as the dashboard chooses it: the latest
year, the lowest quarter and the first payment type of the paired rows.
"""

from __future__ import annotations

from ledgerlens.plans.catalog_sql import (
    CLEAN_DISTRICT_TRANS,
    CLEAN_DISTRICT_USERS,
    CLEAN_STATE_TRANS,
    CLEAN_STATE_USERS,
    WITH_DT,
    WITH_ST,
)

_PAIRED = (
    f"WITH t AS ({CLEAN_STATE_TRANS}), u AS ({CLEAN_STATE_USERS}), "
    "p AS (SELECT * FROM t WHERE EXISTS (SELECT 1 FROM u WHERE t.states IS NOT DISTINCT FROM u.states "
    "AND t.year IS NOT DISTINCT FROM u.year AND t.quarter IS NOT DISTINCT FROM u.quarter)), "
    "slice AS (SELECT max(year) AS y, min(quarter) AS q, min(trans_type) AS ty FROM p) ")

FILTER_OPTIONS_SQL = _PAIRED + (
    "SELECT 'year' AS dimension, CAST(year AS VARCHAR) AS value, year = (SELECT y FROM slice) AS is_default "
    "FROM (SELECT DISTINCT year FROM p WHERE year IS NOT NULL) "
    "UNION ALL SELECT 'quarter', CAST(quarter AS VARCHAR), quarter = (SELECT q FROM slice) "
    "FROM (SELECT DISTINCT quarter FROM p WHERE quarter IS NOT NULL) "
    "UNION ALL SELECT 'trans_type', trans_type, trans_type = (SELECT ty FROM slice) "
    "FROM (SELECT DISTINCT trans_type FROM p WHERE trans_type IS NOT NULL) ORDER BY dimension, value")

_SNAPSHOT = WITH_ST + (
    ", p AS (SELECT DISTINCT states, year, quarter, trans_type FROM st), "
    "slice AS (SELECT max(year) AS y, min(quarter) AS q, min(trans_type) AS ty FROM p), "
    "snap AS (SELECT states, COALESCE(SUM(amount), 0.0) AS total_amount, "
    "CAST(COALESCE(SUM(trans_counts), 0) AS BIGINT) AS total_transactions FROM st "
    "WHERE year = (SELECT y FROM slice) AND quarter = (SELECT q FROM slice) "
    "AND trans_type = (SELECT ty FROM slice) GROUP BY states) ")

SLICE_KPIS_SQL = _SNAPSHOT + (
    ", k AS (SELECT CAST(COALESCE(SUM(total_transactions), 0) AS BIGINT) AS total_transactions, "
    "COALESCE(SUM(total_amount), 0.0) AS total_amount, "
    "COALESCE(arg_min(states, (-total_amount, states)), '') AS top_state FROM snap) "
    "SELECT total_transactions, total_amount, "
    "CASE WHEN total_transactions <> 0 THEN total_amount / total_transactions ELSE 0.0 END AS avg_value, "
    "top_state, format('{:,}', total_transactions) AS transactions_text, "
    "printf('%.2f B', total_amount / 1e9) AS amount_text, "
    "format('{:,.2f}', CASE WHEN total_transactions <> 0 THEN total_amount / total_transactions ELSE 0.0 END) "
    "AS average_text FROM k")

TOP_DISTRICTS_IN_SLICE_SQL = _PAIRED + (
    f", dtr AS ({CLEAN_DISTRICT_TRANS}), dur AS ({CLEAN_DISTRICT_USERS}), "
    "dt AS (SELECT dtr.states, dtr.district, dtr.trans_counts, dtr.amount FROM dtr JOIN dur "
    "ON dtr.states IS NOT DISTINCT FROM dur.states AND dtr.district IS NOT DISTINCT FROM dur.district "
    "AND dtr.year IS NOT DISTINCT FROM dur.year AND dtr.quarter IS NOT DISTINCT FROM dur.quarter "
    "WHERE dtr.year = (SELECT y FROM slice) AND dtr.quarter = (SELECT q FROM slice)) "
    "SELECT states, district, COALESCE(SUM(amount), 0.0) AS total_amount, "
    "CAST(COALESCE(SUM(trans_counts), 0) AS BIGINT) AS total_transactions FROM dt GROUP BY states, district "
    "ORDER BY total_amount DESC NULLS LAST, states NULLS FIRST, district NULLS FIRST LIMIT 10")

PAGE_DISTRICT_ROWS_SQL = WITH_DT + (
    "SELECT states, year, quarter, district, trans_counts, amount, registered_user_counts FROM dt "
    "WHERE year = 2022 ORDER BY states NULLS FIRST, district NULLS FIRST, quarter NULLS FIRST, "
    "trans_counts NULLS FIRST, amount NULLS FIRST, registered_user_counts NULLS FIRST LIMIT 20")

SLICE_DEFAULTS_SQL = WITH_ST + (
    "SELECT max(year) AS year, min(quarter) AS quarter, min(trans_type) AS trans_type FROM st")
