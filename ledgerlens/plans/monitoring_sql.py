"""Reference SQL of the monitoring queries, for checking them in DuckDB over the raw extracts."""

from __future__ import annotations

from ledgerlens.plans.catalog_sql import _BLANK, clean_sql, nan_sql
from ledgerlens.plans.insights_sql import _current

_KIND = f"regexp_replace(lower(trans_type), '^{_BLANK}+|{_BLANK}+$', '', 'g')"

GROWTH_CONTRIBUTIONS_SQL = (
    f"WITH r AS (SELECT * REPLACE ({clean_sql('states')} AS states, {_KIND} AS trans_type) FROM aggregated_transaction WHERE year IS NOT NULL), "
    "c AS (SELECT states, trans_type, year, quarter, max(trans_counts) AS n FROM (SELECT * FROM r "
    "QUALIFY extracted_at = max(extracted_at) OVER (PARTITION BY states, trans_type, year, quarter)) GROUP BY ALL), "
    "y AS (SELECT states, trans_type, year, coalesce(sum(n), 0) AS n FROM c GROUP BY ALL), "
    "k AS (SELECT states, trans_type, year FROM y UNION SELECT states, trans_type, year + 1 FROM y), "
    "j AS (SELECT k.*, CAST(coalesce(a.n, 0) AS BIGINT) AS transactions, CAST(coalesce(b.n, 0) AS BIGINT) AS previous_transactions FROM k "
    + " ".join(f"LEFT JOIN y {t} ON k.states IS NOT DISTINCT FROM {t}.states AND k.trans_type IS NOT DISTINCT FROM {t}.trans_type AND k.year = {t}.year + {d}"
               for t, d in (("a", 0), ("b", 1)))
    + " WHERE k.year IN (SELECT year FROM y) AND k.year - 1 IN (SELECT year FROM y)) "
    "SELECT *, CAST(transactions - previous_transactions AS DOUBLE) / NULLIF(previous_transactions, 0) AS growth, "
    "CAST(transactions - previous_transactions AS DOUBLE) / NULLIF(sum(previous_transactions) OVER (PARTITION BY year), 0) AS contribution FROM j")


def _reported(table: str, member: str) -> str:
    return (f"SELECT DISTINCT '{table}' AS table_name, {clean_sql('states')} AS states, {clean_sql(member)} AS member, year * 4 + quarter - 1 AS n "
            f"FROM {table} WHERE states IS NOT NULL AND {member} IS NOT NULL AND year IS NOT NULL AND quarter BETWEEN 1 AND 4")


# Lists every expected quarter, removes the delivered ones and numbers the rest within runs.
MISSING_REPORTS_SQL = (
    "WITH r AS (" + " UNION ALL ".join(_reported(t, m) for t, m in (
        ("aggregated_transaction", "trans_type"), ("aggregated_user", "brand"), ("map_transaction", "district"), ("map_user", "district")))
    + "), l AS (SELECT table_name, max(n) AS latest FROM r GROUP BY table_name), "
    "b AS (SELECT table_name, states, member, latest, min(n) AS a FROM r JOIN l USING (table_name) GROUP BY ALL), "
    "e AS (SELECT table_name, states, member, latest, unnest(range(a, latest + 1)) AS n FROM b), "
    "m AS (SELECT *, n - row_number() OVER (PARTITION BY table_name, states, member ORDER BY n) AS run "
    "FROM e ANTI JOIN r USING (table_name, states, member, n)) "
    "SELECT table_name, states, member, min(n) // 4 AS first_year, min(n) % 4 + 1 AS first_quarter, max(n) // 4 AS last_year, max(n) % 4 + 1 AS last_quarter, "
    "count(*) AS missing_quarters, max(n) = latest AS ongoing FROM m GROUP BY table_name, states, member, run, latest")

# Looks up every key's value anew for each release.
REVISION_HISTORY_SQL = (
    f"WITH r AS (SELECT {clean_sql('states')} AS states, year, quarter, trans_type, trans_counts AS n, {nan_sql('amount')} AS a, extracted_at AS at, "
    "CAST(date_trunc('quarter', extracted_at) AS DATE) AS release_start FROM aggregated_transaction), "
    "p AS (SELECT DISTINCT states, year, quarter, release_start FROM r), "
    "v AS (SELECT p.*, r.trans_type, r.n, r.a FROM p JOIN r ON p.states IS NOT DISTINCT FROM r.states AND p.year IS NOT DISTINCT FROM r.year "
    "AND p.quarter IS NOT DISTINCT FROM r.quarter AND r.release_start <= p.release_start "
    "QUALIFY r.at = max(r.at) OVER (PARTITION BY p.states, p.year, p.quarter, p.release_start, r.trans_type)), "
    "k AS (SELECT states, year, quarter, release_start, trans_type, max(n) AS n, max(a) AS a FROM v GROUP BY ALL), "
    "t AS (SELECT states, year, quarter, release_start, CAST(sum(n) AS BIGINT) AS transactions, sum(a) AS amount FROM k GROUP BY ALL) "
    "SELECT *, transactions - lag(transactions) OVER (PARTITION BY states, year, quarter ORDER BY release_start) AS change FROM t")

PAYMENT_VALUE_ALERTS_SQL = (
    f"WITH f AS (SELECT states, district, year, quarter, max({nan_sql('amount')}) AS amount, max({nan_sql('amount')}) / NULLIF(max(trans_counts), 0) AS v "
    f"FROM {_current('map_transaction', 'year, quarter, district')} WHERE states IS NOT NULL AND year IS NOT NULL AND quarter IS NOT NULL "
    "GROUP BY ALL HAVING v IS NOT NULL), y AS (SELECT max(year) AS y FROM map_transaction), "
    "s AS (SELECT states FROM f WHERE year = (FROM y) GROUP BY states ORDER BY sum(amount) DESC, states LIMIT 5), "
    "c AS (SELECT f.*, f.v / NULLIF(p.v, 0) - 1 AS change FROM f LEFT JOIN f p ON f.states = p.states AND f.district IS NOT DISTINCT FROM p.district "
    "AND f.year * 4 + f.quarter = p.year * 4 + p.quarter + 1 WHERE f.year = (FROM y) AND f.states IN (FROM s)), "
    "q AS (SELECT states, quarter, quantile_cont(change, 0.25) AS a, quantile_cont(change, 0.75) AS b FROM c GROUP BY ALL) "
    "SELECT states, district, year, quarter, v AS average_value, change, a - 1.5 * (b - a) AS lower_fence, b + 1.5 * (b - a) AS upper_fence, "
    "coalesce(change < lower_fence OR change > upper_fence, false) AS is_alert FROM c JOIN q USING (states, quarter)")
