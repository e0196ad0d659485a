"""Reference SQL of the streaming jobs' final tables, for checking them in DuckDB.

After a stream has read every row, its table equals these batch queries over
the raw extracts registered as views under their own names.
"""

from __future__ import annotations

from ledgerlens.plans.catalog_sql import nan_sql

NATIONAL_QUARTERLY_ALL_ROWS_SQL = (
    "SELECT year, quarter, CAST(SUM(trans_counts) AS BIGINT) AS total_transactions, "
    f"SUM({nan_sql('amount')}) AS total_amount FROM aggregated_transaction GROUP BY year, quarter "
    "ORDER BY year, quarter")
