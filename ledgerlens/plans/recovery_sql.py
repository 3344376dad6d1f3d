"""Reference SQL (DuckDB) for rejected lines that are read again."""

from ledgerlens.plans.sql_fragments import AMOUNT_OF, FEED_FIELDS, FEED_TYPED, LEDGER_RECORDS, LEDGER_TYPED, NORMALIZED_OF

_NO_SIGN = "regexp_replace(amount_text, '^\\s*R\\$\\s*', '')"
_DATE = """
CASE WHEN regexp_full_match(date_text, '\\s*[0-9]{4}-[0-9]{2}-[0-9]{2}\\s*') THEN TRY_CAST(trim(date_text) AS DATE)
     WHEN regexp_full_match(date_text, '\\s*[0-9]{1,2}(/[0-9]{1,2}/|-[0-9]{1,2}-)([0-9]{4}|[0-9]{2})\\s*')
     THEN TRY_CAST(lpad(split_part(replace(trim(date_text), '-', '/'), '/', 3), 4, '20') || '-' ||
                   lpad(split_part(replace(trim(date_text), '-', '/'), '/', 2), 2, '0') || '-' ||
                   lpad(split_part(replace(trim(date_text), '-', '/'), '/', 1), 2, '0') AS DATE) END
"""

REJECTED_LINE_RECOVERY_SQL = f"""
SELECT source, line, amount, txn_date, amount IS NOT NULL AND txn_date IS NOT NULL AS recovered
FROM (SELECT 'wire_feed' AS source, value AS line, {AMOUNT_OF.format(c=_NO_SIGN)} AS amount, {_DATE} AS txn_date
      FROM ({FEED_FIELDS})
      WHERE seq IN (SELECT seq FROM ({FEED_TYPED}) WHERE amount IS NULL OR txn_date IS NULL)
      UNION ALL
      SELECT 'ledger_lines', r.line, {AMOUNT_OF.format(c=NORMALIZED_OF.format(c=_NO_SIGN))}, {_DATE}
      FROM ({LEDGER_RECORDS}) r
      WHERE (file_id, line_no) IN (SELECT (file_id, line_no) FROM ({LEDGER_TYPED}) WHERE amount IS NULL OR txn_date IS NULL))
"""
