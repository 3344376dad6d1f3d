"""Reference SQL (DuckDB) for the queries over ``ledger_lines``."""

from ledgerlens.plans.sql_fragments import (
    LEDGER_RECORDS, LEDGER_TYPED, NORMALIZED_OF, hourly_series_of, institution_ranking_of, kpi_of,
    master_of, monthly_series_of, rejected_of, valid_of,
)

LEDGER_VALID = valid_of(LEDGER_TYPED)
LEDGER_MASTER = master_of(LEDGER_VALID)

SCAN_LEDGER_CSV_SQL = f"""
SELECT file_id, line_no, txn_id, amount_text, date_text, time_text, institution, txn_type FROM ({LEDGER_RECORDS})
"""

NORMALIZE_AMOUNTS_SQL = f"""
SELECT file_id, line_no, amount_text, {NORMALIZED_OF.format(c='amount_text')} AS normalized FROM ({LEDGER_RECORDS})
"""

ENCODED_WIRE_SQL = f"""
SELECT file_id, line_no,
       concat_ws(';', txn_id, {NORMALIZED_OF.format(c='amount_text')}, date_text, time_text, institution, txn_type)
         AS value
FROM ({LEDGER_RECORDS})
"""

PARSE_LEDGER_TRANSACTIONS_SQL = f"""
SELECT file_id, line_no, txn_id, amount, txn_date, month, hour, institution, txn_type FROM ({LEDGER_VALID})
"""

LOAD_LEDGER_TYPED_SQL = f"""
SELECT file_id, line_no, txn_id, amount, txn_date, hour, institution, txn_type FROM ({LEDGER_TYPED})
"""

LEDGER_MONTHLY_SERIES_SQL = monthly_series_of(LEDGER_MASTER)

LEDGER_INSTITUTION_RANKING_SQL = institution_ranking_of(LEDGER_MASTER)

LEDGER_HOURLY_SERIES_SQL = hourly_series_of(LEDGER_MASTER)

REJECTED_LEDGER_LINES_SQL = f"SELECT file_id, line_no, line, reason FROM ({rejected_of(LEDGER_TYPED)})"

LEDGER_REPLAY_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY modified_at, file_name, line_no, file_id) AS BIGINT) AS position,
       file_id, line_no, value
FROM (SELECT file_id, line_no, file_name, modified_at,
             concat_ws(';', txn_id, {NORMALIZED_OF.format(c='amount_text')}, date_text, time_text,
                       institution, txn_type) AS value
      FROM ({LEDGER_RECORDS}))
"""

LEDGER_MASTER_SQL = LEDGER_MASTER


LEDGER_KPI_SUMMARY_SQL = kpi_of(LEDGER_MASTER)

STATEMENT_FILE_QUALITY_SQL = f"""
WITH f AS (SELECT file_id, max(file_name) AS file_name, max(modified_at) AT TIME ZONE 'UTC' AS modified_at,
                  COUNT(*) AS lines
           FROM ledger_lines GROUP BY file_id),
s AS (SELECT file_id, COUNT(*) AS records,
             COUNT(*) FILTER (WHERE amount IS NOT NULL AND txn_date IS NOT NULL) AS valid,
             COUNT(*) FILTER (WHERE amount IS NULL AND txn_date IS NOT NULL) AS bad_amount,
             COUNT(*) FILTER (WHERE amount IS NOT NULL AND txn_date IS NULL) AS bad_date,
             COUNT(*) FILTER (WHERE amount IS NULL AND txn_date IS NULL) AS bad_both
      FROM ({LEDGER_TYPED}) GROUP BY file_id)
SELECT f.file_id, f.file_name, f.modified_at, f.lines,
       COALESCE(s.records, 0) AS records, COALESCE(s.valid, 0) AS valid, COALESCE(s.bad_amount, 0) AS bad_amount,
       COALESCE(s.bad_date, 0) AS bad_date, COALESCE(s.bad_both, 0) AS bad_both
FROM f LEFT JOIN s ON f.file_id = s.file_id
"""
