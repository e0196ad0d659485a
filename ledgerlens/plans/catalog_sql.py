"""Reference SQL of the catalogue queries, for checking them in DuckDB.

Each constant is one DuckDB query over the raw extracts registered as views
under their own names. They form the paired tables by brute force (every
type row with every brand row), so they check the pair-free plans of
`catalog`. Parameters are the catalogue defaults: year 2022, quarter 1.
"""

from __future__ import annotations

# Characters Python's str.strip() removes, as an RE2 class.
_BLANK = (r"[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
          r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")


def clean_sql(x: str) -> str:
    """DuckDB text of clean_name(x)."""
    strip = f"'^{_BLANK}+|{_BLANK}+$'"
    inner = f"regexp_replace(lower({x}), {strip}, '', 'g')"
    spelled = f"translate(replace({inner}, '&', 'and'), '-_', '  ')"
    return f"regexp_replace({spelled}, {strip}, '', 'g')"


def nan_sql(x: str) -> str:
    """DuckDB text turning NaN into null."""
    return f"CASE WHEN isnan({x}) THEN NULL ELSE {x} END"


CLEAN_STATE_TRANS = (
    f"SELECT {clean_sql('states')} AS states, year, quarter, trans_type, trans_counts, "
    f"{nan_sql('amount')} AS amount FROM aggregated_transaction")
CLEAN_STATE_USERS = (
    f"SELECT {clean_sql('states')} AS states, year, quarter, brand, user_counts, "
    f"{nan_sql('percentage')} AS percentage FROM aggregated_user")
CLEAN_DISTRICT_TRANS = (
    f"SELECT {clean_sql('states')} AS states, year, quarter, {clean_sql('district')} AS district, "
    f"trans_counts, {nan_sql('amount')} AS amount FROM map_transaction")
CLEAN_DISTRICT_USERS = (
    f"SELECT {clean_sql('states')} AS states, year, quarter, {clean_sql('district')} AS district, "
    f"registered_user_counts FROM map_user")

# The paired tables, built by brute force.
WITH_ST = (
    f"WITH t AS ({CLEAN_STATE_TRANS}), u AS ({CLEAN_STATE_USERS}), "
    "st AS (SELECT t.states, t.year, t.quarter, t.trans_type, t.trans_counts, t.amount, "
    "u.brand, u.user_counts, u.percentage FROM t JOIN u ON t.states IS NOT DISTINCT FROM u.states "
    "AND t.year IS NOT DISTINCT FROM u.year AND t.quarter IS NOT DISTINCT FROM u.quarter) ")
WITH_DT = (
    f"WITH t AS ({CLEAN_DISTRICT_TRANS}), u AS ({CLEAN_DISTRICT_USERS}), "
    "dt AS (SELECT t.states, t.year, t.quarter, t.district, t.trans_counts, t.amount, "
    "u.registered_user_counts FROM t JOIN u ON t.states IS NOT DISTINCT FROM u.states "
    "AND t.district IS NOT DISTINCT FROM u.district AND t.year IS NOT DISTINCT FROM u.year "
    "AND t.quarter IS NOT DISTINCT FROM u.quarter) ")
WITH_SY = (
    WITH_ST + ", sy AS (SELECT states, year, CAST(SUM(trans_counts) AS BIGINT) AS total_transactions, "
    "SUM(amount) AS total_amount FROM st GROUP BY states, year) ")
WITH_SY_PREV = (
    WITH_SY + ", f AS (SELECT *, "
    "last_value(total_transactions IGNORE NULLS) OVER (PARTITION BY states ORDER BY year NULLS FIRST "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ft, "
    "last_value(total_amount IGNORE NULLS) OVER (PARTITION BY states ORDER BY year NULLS FIRST "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fa FROM sy), "
    "g AS (SELECT states, year, total_transactions, total_amount, "
    "(ft - lag(ft) OVER w) * 1.0 / NULLIF(lag(ft) OVER w, 0) AS txn_yoy, "
    "(fa - lag(fa) OVER w) / NULLIF(lag(fa) OVER w, 0) AS amt_yoy FROM f "
    "WINDOW w AS (PARTITION BY states ORDER BY year NULLS FIRST)) ")


def _yoy(measure: str, keys: str) -> str:
    """Growth against the year exactly one before, found through a window one year back."""
    return (
        f"CASE WHEN year IS NOT NULL THEN {measure} * 1.0 / NULLIF(max({measure}) OVER "
        f"(PARTITION BY {keys} ORDER BY year RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING), 0) - 1 END")


def _calendar(measure: str, column: str, cast: str = "") -> str:
    total = f"CAST(SUM({column}) AS BIGINT)" if cast == "bigint" else f"SUM({column})"
    return (
        WITH_ST + f", s AS (SELECT states, year, {total} AS {measure} FROM st GROUP BY states, year), "
        f"g AS (SELECT states, year, {measure}, {_yoy(measure, 'states')} AS yoy FROM s) ")


STATE_AMOUNT_SQL = WITH_ST + (
    "SELECT states, SUM(amount) AS total_transaction_amount FROM st GROUP BY states "
    "ORDER BY total_transaction_amount DESC NULLS LAST, states")

STATE_COUNT_SQL = WITH_ST + (
    "SELECT states, CAST(SUM(trans_counts) AS BIGINT) AS total_transaction_count FROM st "
    "GROUP BY states ORDER BY total_transaction_count DESC NULLS LAST, states")

STATE_AMOUNT_NATIVE_SQL = (
    f"WITH t AS ({CLEAN_STATE_TRANS}) SELECT states, SUM(amount) AS total_transaction_amount "
    "FROM t GROUP BY states ORDER BY total_transaction_amount DESC NULLS LAST, states")

FANOUT_AUDIT_SQL = WITH_ST + (
    ", n AS (SELECT states, CAST(SUM(trans_counts) AS BIGINT) AS native_transactions, "
    "SUM(amount) AS native_amount FROM t GROUP BY states), "
    "j AS (SELECT states, CAST(SUM(trans_counts) AS BIGINT) AS joined_transactions, "
    "SUM(amount) AS joined_amount FROM st GROUP BY states) "
    "SELECT n.states, native_transactions, native_amount, joined_transactions, joined_amount, "
    "CAST(joined_transactions AS DOUBLE) / NULLIF(native_transactions, 0) AS inflation "
    "FROM n LEFT JOIN j ON n.states IS NOT DISTINCT FROM j.states ORDER BY n.states")

TOP_STATES_USERS_ALL_TIME_SQL = WITH_ST + (
    "SELECT states, CAST(SUM(user_counts) AS BIGINT) AS total_users FROM st GROUP BY states "
    "ORDER BY total_users DESC NULLS LAST, states NULLS FIRST LIMIT 10")

STATE_BRAND_USERS_SQL = WITH_ST + (
    "SELECT states, brand, CAST(SUM(user_counts) AS BIGINT) AS total_users FROM st "
    "GROUP BY states, brand ORDER BY states NULLS FIRST, total_users DESC NULLS LAST, brand NULLS FIRST")

BRANDS_PER_STATE_SQL = WITH_ST + (
    ", b AS (SELECT states, brand, CAST(SUM(user_counts) AS BIGINT) AS total_users FROM st "
    "GROUP BY states, brand) SELECT states, brand, total_users FROM (SELECT *, row_number() OVER "
    "(PARTITION BY states ORDER BY total_users DESC NULLS LAST, brand NULLS FIRST) AS rn FROM b) "
    "WHERE rn <= 5 ORDER BY states NULLS FIRST, total_users DESC NULLS LAST, brand NULLS FIRST")

STATE_YEARLY_SQL = WITH_SY + "SELECT * FROM sy ORDER BY states, year"

STATE_QUARTERLY_SQL = WITH_ST + (
    "SELECT states, year, quarter, CAST(SUM(trans_counts) AS BIGINT) AS total_transactions, "
    "SUM(amount) AS total_amount FROM st GROUP BY states, year, quarter ORDER BY states, year, quarter")

NATIONAL_YEARLY_SQL = WITH_ST + (
    "SELECT year, CAST(SUM(trans_counts) AS BIGINT) AS total_transactions, SUM(amount) AS total_amount "
    "FROM st GROUP BY year ORDER BY year")

NATIONAL_QUARTERLY_SQL = WITH_ST + (
    "SELECT year, quarter, CAST(SUM(trans_counts) AS BIGINT) AS total_transactions, "
    "SUM(amount) AS total_amount FROM st GROUP BY year, quarter ORDER BY year, quarter")

YEARLY_LEADER_AMOUNT_SQL = WITH_SY + (
    "SELECT year, states, total_amount FROM (SELECT *, row_number() OVER (PARTITION BY year "
    "ORDER BY total_amount DESC NULLS LAST, states NULLS FIRST) AS rn FROM sy) WHERE rn = 1 ORDER BY year")

YEARLY_LEADER_COUNT_SQL = WITH_SY + (
    "SELECT year, states, total_transactions FROM (SELECT *, row_number() OVER (PARTITION BY year "
    "ORDER BY total_transactions DESC NULLS LAST, states NULLS FIRST) AS rn FROM sy) WHERE rn = 1 "
    "ORDER BY year")

STATE_YOY_CALENDAR_SQL = _calendar("total_txn", "trans_counts", "bigint") + (
    "SELECT states, year, total_txn, yoy AS yoy_growth FROM g ORDER BY states, year")

YOY_TOP_COUNT_SQL = _calendar("total_transactions", "trans_counts", "bigint") + (
    "SELECT states, year, total_transactions, yoy FROM g WHERE year = 2022 "
    "ORDER BY yoy DESC NULLS LAST, states NULLS FIRST LIMIT 10")

YOY_TOP_AMOUNT_SQL = _calendar("total_amount", "amount") + (
    "SELECT states, year, total_amount, yoy FROM g WHERE year = 2022 "
    "ORDER BY yoy DESC NULLS LAST, states NULLS FIRST LIMIT 10")

YOY_DECLINERS_SQL = _calendar("total_transactions", "trans_counts", "bigint") + (
    "SELECT states, year, yoy FROM g WHERE year = 2022 AND yoy < 0 ORDER BY yoy, states")

STATE_YOY_PREVIOUS_ROW_SQL = WITH_SY_PREV + "SELECT * FROM g ORDER BY states, year"

FASTEST_STATES_COUNT_SQL = WITH_SY_PREV + (
    "SELECT states, year, total_transactions, txn_yoy FROM g WHERE year = 2022 "
    "ORDER BY txn_yoy DESC NULLS LAST, states NULLS FIRST LIMIT 10")

FASTEST_STATES_AMOUNT_SQL = WITH_SY_PREV + (
    "SELECT states, year, total_amount, amt_yoy FROM g WHERE year = 2022 "
    "ORDER BY amt_yoy DESC NULLS LAST, states NULLS FIRST LIMIT 10")

DECLINING_STATES_SQL = WITH_SY_PREV + (
    "SELECT states, year, total_transactions, txn_yoy FROM g WHERE year = 2022 AND txn_yoy < 0 "
    "ORDER BY txn_yoy, states")

GROWTH_MOVERS_SQL = WITH_SY_PREV + (
    ", l AS ("
    "SELECT 'txn_top' AS list_name, row_number() OVER (ORDER BY txn_yoy DESC NULLS LAST, states NULLS FIRST) "
    "AS position, states, year, total_transactions, total_amount, txn_yoy AS growth FROM g WHERE year = 2022 "
    "UNION ALL SELECT 'txn_top_prior', row_number() OVER (ORDER BY txn_yoy DESC NULLS LAST, states NULLS FIRST), "
    "states, year, total_transactions, total_amount, txn_yoy FROM g WHERE year = 2021 "
    "UNION ALL SELECT 'txn_decline', row_number() OVER (ORDER BY txn_yoy, states NULLS FIRST), "
    "states, year, total_transactions, total_amount, txn_yoy FROM g WHERE year = 2022 AND txn_yoy < 0 "
    "UNION ALL SELECT 'amt_top', row_number() OVER (ORDER BY amt_yoy DESC NULLS LAST, states NULLS FIRST), "
    "states, year, total_transactions, total_amount, amt_yoy FROM g WHERE year = 2022) "
    "SELECT list_name, CAST(position AS INTEGER) AS position, states, year, total_transactions, "
    "total_amount, growth FROM l WHERE position <= CASE WHEN list_name = 'txn_decline' THEN 20 ELSE 10 END "
    "ORDER BY list_name, position")


def _district_rank(measure_sql: str, measure: str, where: str, k: int) -> str:
    return WITH_DT + (
        f"SELECT states, district, {measure_sql} AS {measure} FROM dt {where} GROUP BY states, district "
        f"ORDER BY {measure} DESC NULLS LAST, states NULLS FIRST, district NULLS FIRST LIMIT {k}")


def _per_state_districts(measure_sql: str, measure: str) -> str:
    return WITH_DT + (
        f", d AS (SELECT states, district, {measure_sql} AS {measure} FROM dt GROUP BY states, district) "
        f"SELECT states, district, {measure} FROM (SELECT *, row_number() OVER (PARTITION BY states "
        f"ORDER BY {measure} DESC NULLS LAST, district NULLS FIRST) AS rn FROM d) WHERE rn <= 5 "
        f"ORDER BY states NULLS FIRST, {measure} DESC NULLS LAST, district NULLS FIRST")


DISTRICTS_PER_STATE_AMOUNT_SQL = _per_state_districts("SUM(amount)", "total_amount")
DISTRICTS_PER_STATE_COUNT_SQL = _per_state_districts("CAST(SUM(trans_counts) AS BIGINT)", "total_transactions")

DISTRICT_YEARLY_COUNT_SQL = WITH_DT + (
    "SELECT states, district, year, CAST(SUM(trans_counts) AS BIGINT) AS total_transactions FROM dt "
    "GROUP BY states, district, year ORDER BY states, district, year")

DISTRICT_YEARLY_AMOUNT_SQL = WITH_DT + (
    "SELECT states, district, year, SUM(amount) AS total_amount FROM dt "
    "GROUP BY states, district, year ORDER BY states, district, year")

DISTRICT_QUARTERLY_SQL = WITH_DT + (
    "SELECT states, district, year, quarter, CAST(SUM(trans_counts) AS BIGINT) AS total_transactions, "
    "SUM(amount) AS total_amount FROM dt GROUP BY states, district, year, quarter "
    "ORDER BY states, district, year, quarter")

DISTRICT_YOY_CALENDAR_SQL = WITH_DT + (
    ", s AS (SELECT states, district, year, CAST(SUM(trans_counts) AS BIGINT) AS total_transactions FROM dt "
    "GROUP BY states, district, year) SELECT states, district, year, total_transactions, "
    + _yoy("total_transactions", "states, district") + " AS yoy_growth FROM s ORDER BY states, district, year")

DISTRICT_YEARLY_TOP_SQL = WITH_DT + (
    "SELECT states, district, year, CAST(SUM(trans_counts) AS BIGINT) AS total_transactions, "
    "SUM(amount) AS total_amount FROM dt GROUP BY states, district, year "
    "ORDER BY year DESC NULLS LAST, total_amount DESC NULLS LAST, states NULLS FIRST, district NULLS FIRST "
    "LIMIT 100")

TOP_DISTRICTS_COUNT_SQL = _district_rank(
    "CAST(SUM(trans_counts) AS BIGINT)", "total_transactions", "WHERE year = 2022", 5)
TOP_DISTRICTS_AMOUNT_SQL = _district_rank("SUM(amount)", "total_amount", "WHERE year = 2022", 5)
TOP_DISTRICTS_USERS_SQL = _district_rank(
    "CAST(SUM(registered_user_counts) AS BIGINT)", "total_users", "WHERE year = 2022", 5)
PERIOD_DISTRICTS_AMOUNT_SQL = _district_rank(
    "SUM(amount)", "total_amount", "WHERE year = 2022 AND quarter = 1", 10)
PERIOD_DISTRICTS_COUNT_SQL = _district_rank(
    "CAST(SUM(trans_counts) AS BIGINT)", "total_transactions", "WHERE year = 2022 AND quarter = 1", 10)
PERIOD_DISTRICTS_REGISTERED_SQL = _district_rank(
    "CAST(SUM(registered_user_counts) AS BIGINT)", "total_users", "WHERE year = 2022 AND quarter = 1", 10)

PERIOD_STATES_REGISTERED_SQL = WITH_DT + (
    "SELECT states, CAST(SUM(registered_user_counts) AS BIGINT) AS total_users FROM dt "
    "WHERE year = 2022 AND quarter = 1 GROUP BY states "
    "ORDER BY total_users DESC NULLS LAST, states NULLS FIRST LIMIT 10")


def _state_rank(measure_sql: str, measure: str, where: str, k: int) -> str:
    return WITH_ST + (
        f"SELECT states, {measure_sql} AS {measure} FROM st {where} GROUP BY states "
        f"ORDER BY {measure} DESC NULLS LAST, states NULLS FIRST LIMIT {k}")


TOP_STATES_USERS_SQL = _state_rank("CAST(SUM(user_counts) AS BIGINT)", "total_users", "WHERE year = 2022", 5)
TOP_STATES_AMOUNT_SQL = _state_rank("SUM(amount)", "total_amount", "WHERE year = 2022", 5)
TOP_STATES_RECHARGE_SQL = _state_rank(
    "SUM(amount)", "total_amount", "WHERE year = 2022 AND trans_type = 'Recharge & bill payments'", 5)
TOP_STATES_P2P_SQL = _state_rank(
    "SUM(amount)", "total_amount", "WHERE year = 2022 AND trans_type = 'Peer-to-peer payments'", 5)

TYPE_COUNT_SQL = WITH_ST + (
    "SELECT trans_type, CAST(SUM(trans_counts) AS BIGINT) AS total_transactions FROM st WHERE year = 2022 "
    "GROUP BY trans_type ORDER BY total_transactions DESC NULLS LAST, trans_type NULLS FIRST")

TYPE_AMOUNT_SQL = WITH_ST + (
    "SELECT trans_type, SUM(amount) AS total_amount FROM st WHERE year = 2022 "
    "GROUP BY trans_type ORDER BY total_amount DESC NULLS LAST, trans_type NULLS FIRST")

TYPE_TREND_SQL = WITH_ST + (
    "SELECT year, COALESCE(SUM(amount), 0.0) AS total_amount, "
    "CAST(COALESCE(SUM(trans_counts), 0) AS BIGINT) AS total_transactions FROM st "
    "WHERE trans_type = 'Recharge & bill payments' GROUP BY year ORDER BY year")


def _period_states(measure_sql: str, measure: str) -> str:
    return WITH_ST + (
        f"SELECT states, {measure_sql} AS {measure} FROM st WHERE year = 2022 AND quarter = 1 "
        f"GROUP BY states ORDER BY {measure} DESC NULLS LAST, states NULLS FIRST")


PERIOD_STATE_AMOUNT_SQL = _period_states("SUM(amount)", "total_amount")
PERIOD_STATE_COUNT_SQL = _period_states("CAST(SUM(trans_counts) AS BIGINT)", "total_transactions")
PERIOD_STATE_USERS_SQL = _period_states("CAST(SUM(user_counts) AS BIGINT)", "total_users")

PERIOD_STATE_BRANDS_SQL = WITH_ST + (
    "SELECT states, brand, CAST(SUM(user_counts) AS BIGINT) AS total_users FROM st "
    "WHERE year = 2022 AND quarter = 1 GROUP BY states, brand "
    "ORDER BY states NULLS FIRST, total_users DESC NULLS LAST, brand NULLS FIRST")
