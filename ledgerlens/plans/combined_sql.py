"""Reference SQL (DuckDB) for the queries across all three sources."""

from ledgerlens.plans.sql_fragments import FEED_TYPED, LEDGER_TYPED, kpi_of, master_of, valid_of

ALL_VALID = f"""
SELECT txn_id, amount, month, hour, institution, txn_type FROM ({valid_of('SELECT * FROM txn_records')})
UNION ALL
SELECT txn_id, amount, month, hour, institution, txn_type FROM ({valid_of(FEED_TYPED)})
UNION ALL
SELECT txn_id, amount, month, hour, institution, txn_type FROM ({valid_of(LEDGER_TYPED)})
"""

COMBINED_MASTER_SQL = master_of(ALL_VALID)

COMBINED_KPI_SUMMARY_SQL = kpi_of(COMBINED_MASTER_SQL)


def _counts(source: str, typed: str) -> str:
    return f"""
SELECT '{source}' AS source, COUNT(*) AS records,
       COUNT(*) FILTER (WHERE amount IS NOT NULL AND txn_date IS NOT NULL) AS valid,
       COUNT(*) FILTER (WHERE amount IS NULL AND txn_date IS NOT NULL) AS bad_amount,
       COUNT(*) FILTER (WHERE amount IS NOT NULL AND txn_date IS NULL) AS bad_date,
       COUNT(*) FILTER (WHERE amount IS NULL AND txn_date IS NULL) AS bad_both
FROM ({typed})
"""


VALIDATION_SUMMARY_SQL = " UNION ALL ".join([
    _counts("txn_records", "SELECT * FROM txn_records"),
    _counts("wire_feed", FEED_TYPED),
    _counts("ledger_lines", LEDGER_TYPED),
])

FEED_STATEMENT_RECONCILIATION_SQL = f"""
SELECT month, institution, feed_count, statement_count, feed_count - statement_count AS count_gap,
       feed_total, statement_total, CAST(feed_total - statement_total AS DECIMAL(28,2)) AS total_gap
FROM (SELECT month, institution, COUNT(*) FILTER (WHERE fed) AS feed_count,
             COUNT(*) FILTER (WHERE NOT fed) AS statement_count,
             CAST(COALESCE(SUM(amount) FILTER (WHERE fed), 0) AS DECIMAL(28,2)) AS feed_total,
             CAST(COALESCE(SUM(amount) FILTER (WHERE NOT fed), 0) AS DECIMAL(28,2)) AS statement_total
      FROM (SELECT month, institution, amount, true AS fed FROM ({valid_of(FEED_TYPED)})
            UNION ALL SELECT month, institution, amount, false FROM ({valid_of(LEDGER_TYPED)}))
      GROUP BY month, institution)
"""
