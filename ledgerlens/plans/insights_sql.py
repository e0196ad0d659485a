"""Reference SQL of the analyses of current figures, for checking them in DuckDB.

Each constant is one DuckDB query over the raw extracts registered as views.
"""

from __future__ import annotations

from ledgerlens.plans.catalog_sql import clean_sql, nan_sql

_DISTRICT = "year, quarter, district"


def _current(table: str, keys: str, district: str = "") -> str:
    """The rows of each key's last arrival, names cleaned. Grouping them by the key gives current values."""
    names = f"{clean_sql('states')} AS states" + (f", {district or clean_sql('district')} AS district" if "district" in keys else "")
    return (f"(SELECT * FROM (SELECT * REPLACE ({names}) FROM {table}) "
            f"QUALIFY extracted_at = max(extracted_at) OVER (PARTITION BY states, {keys}))")


def _growth(now: str, before: str) -> str:
    return f"CAST({now} - {before} AS DOUBLE) / NULLIF({before}, 0)"


_AMOUNT = f"max({nan_sql('amount')})"
_STATE_FIGURES = (
    f"s AS (SELECT states, year, quarter, trans_type, max(trans_counts) AS n, {_AMOUNT} AS amount "
    f"FROM {_current('aggregated_transaction', 'year, quarter, trans_type')} GROUP BY ALL)")
_FACTS = (
    f"t AS (SELECT states, {_DISTRICT}, max(trans_counts) AS n, {_AMOUNT} AS amount "
    f"FROM {_current('map_transaction', _DISTRICT)} GROUP BY ALL), "
    f"u AS (SELECT states, {_DISTRICT}, max(registered_user_counts) AS users FROM {_current('map_user', _DISTRICT)} GROUP BY ALL), "
    f"k AS (SELECT states, {_DISTRICT} FROM t UNION SELECT states, {_DISTRICT} FROM u), "
    "f AS (SELECT k.*, n, amount, users FROM k "
    + " ".join(f"LEFT JOIN {x} ON " + " AND ".join(f"k.{c} IS NOT DISTINCT FROM {x}.{c}" for c in ("states", "district", "year", "quarter"))
               for x in ("t", "u")) + ")")

BRAND_SHARE_TREND_SQL = (
    f"WITH b AS (SELECT states, year, quarter, brand, max({nan_sql('percentage')}) AS share "
    f"FROM {_current('aggregated_user', 'year, quarter, brand')} GROUP BY ALL) "
    "SELECT b.*, b.share - p.share AS change FROM b LEFT JOIN b p ON b.states IS NOT DISTINCT FROM p.states "
    "AND b.brand IS NOT DISTINCT FROM p.brand AND b.year * 4 + b.quarter = p.year * 4 + p.quarter + 1")

STATE_DIP_ALERTS_SQL = (
    f"WITH {_STATE_FIGURES}, q AS (SELECT states, year, quarter, CAST(sum(n) AS BIGINT) AS transactions FROM s "
    "WHERE year IS NOT NULL AND quarter IS NOT NULL GROUP BY ALL), "
    f"g AS (SELECT q.*, {_growth('q.transactions', 'p.transactions')} AS growth FROM q LEFT JOIN q p "
    "ON q.states IS NOT DISTINCT FROM p.states AND q.year * 4 + q.quarter = p.year * 4 + p.quarter + 1), "
    "e AS (SELECT states, quantile_cont(growth, 0.25) AS a, quantile_cont(growth, 0.75) AS b FROM g GROUP BY states) "
    "SELECT g.*, a - 1.5 * (b - a) AS lower_fence, coalesce(growth < a - 1.5 * (b - a), false) AS is_dip "
    "FROM g JOIN e ON g.states IS NOT DISTINCT FROM e.states")

USER_ACTIVATION_SQL = (
    f"WITH {_FACTS}, r AS (SELECT * REPLACE (last_value(users IGNORE NULLS) OVER (PARTITION BY states, district "
    "ORDER BY year, quarter ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS users) FROM f "
    "WHERE year IS NOT NULL AND quarter IS NOT NULL) "
    "SELECT states, district, year, quarter, n AS transactions, users AS registered_users, "
    "users - lag(users) OVER (PARTITION BY states, district ORDER BY year, quarter) AS new_users, "
    "CAST(n AS DOUBLE) / NULLIF(users, 0) AS transactions_per_user, users > n AS underused FROM r")

STAR_ROWS_SQL = (
    f"WITH {_FACTS} SELECT states, district, year, quarter, n AS transaction_counts, amount AS transaction_amount, "
    "users AS registered_users FROM f")


def _compared(name: str, top: str, whole: str, measure: str) -> str:
    short = f"regexp_replace({clean_sql('district')}, ' district$', '')"
    a, b = (f"(SELECT states, {_DISTRICT}, max({measure}) AS v FROM {_current(x, _DISTRICT, short)} GROUP BY ALL)" for x in (top, whole))
    same = " AND ".join(f"a.{c} IS NOT DISTINCT FROM b.{c}" for c in ("states", "year", "quarter", "district"))
    ranked = (f"(SELECT *, CASE WHEN v IS NOT NULL THEN CAST(row_number() OVER (PARTITION BY states, year, quarter "
              f"ORDER BY v DESC NULLS LAST, district NULLS LAST) AS INT) END AS map_rank FROM {b})")
    return (f"SELECT '{name}' AS list_name, b.states, b.year, b.quarter, b.district, false AS on_list, map_rank, "
            f"CAST(NULL AS BIGINT) AS list_value, b.v AS map_value FROM {ranked} b "
            f"WHERE map_rank <= 10 AND NOT EXISTS (SELECT 1 FROM {a} a WHERE {same}) "
            f"UNION ALL SELECT '{name}', a.states, a.year, a.quarter, a.district, true, map_rank, a.v, b.v FROM {a} a LEFT JOIN {ranked} b ON {same}")


RECONCILE_TOP_LISTS_SQL = (
    f"SELECT *, {_growth('list_value', 'map_value')} AS difference FROM ("
    + _compared("transactions", "top_transaction", "map_transaction", "trans_counts") + " UNION ALL "
    + _compared("users", "top_user", "map_user", "registered_user_counts") + ")")

YEARLY_INSIGHTS_SQL = (
    f"WITH {_STATE_FIGURES}, {_FACTS}, y AS (SELECT year, CAST(sum(n) AS BIGINT) AS c, sum(amount) AS a, "
    "sum(amount) FILTER (trans_type = 'Merchant payments') AS m, sum(amount) FILTER (trans_type = 'Peer-to-peer payments') AS p, "
    + ", ".join(f"sum(n) FILTER (quarter = {q}) AS q{q}" for q in (1, 2, 3, 4)) + " FROM s WHERE year IS NOT NULL GROUP BY year), "
    "l AS (SELECT year, users FROM f WHERE quarter IS NOT NULL AND users IS NOT NULL "
    "QUALIFY row_number() OVER (PARTITION BY states, district, year ORDER BY quarter DESC) = 1), "
    "z AS (SELECT y.*, r FROM y LEFT JOIN (SELECT year, CAST(sum(users) AS BIGINT) AS r FROM l GROUP BY year) USING (year)) "
    "SELECT z.year, z.c AS total_transactions, z.a AS total_amount, z.r AS registered_users, "
    + ", ".join(f"{_growth('z.' + c, 'b.' + c)} AS {name}_growth" for c, name in
                (("c", "transaction"), ("a", "amount"), ("r", "user"), ("m", "merchant"), ("p", "p2p")))
    + ", z.p / NULLIF(z.a, 0) AS p2p_share, z.q4 / NULLIF((z.q1 + z.q2 + z.q3) / 3, 0) - 1 AS festive_lift "
    "FROM z LEFT JOIN z b ON z.year = b.year + 1")
