"""SQL statements of what a query returns, for comparison in tests."""

EXACT_DUPLICATES_SQL = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS bare
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER copies AS keep_id,
       count(*) OVER (PARTITION BY bare) AS group_size,
       doc_id = first_value(doc_id) OVER copies AS kept,
       sha256(bare) AS text_sha256
FROM texts
WINDOW copies AS (PARTITION BY bare ORDER BY chars DESC, doc_id)
"""
