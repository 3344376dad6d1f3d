"""Reference SQL (DuckDB) for the stored table of all transactions."""

from ledgerlens.plans.ledger_sql import LEDGER_VALID
from ledgerlens.plans.sql_fragments import TYPED_VALID
from ledgerlens.plans.wire_sql import FEED_VALID

TRANSACTION_STORE_SQL = f"""
SELECT month, source, COUNT(*) AS row_count, CAST(SUM(amount) AS DECIMAL(28,2)) AS total_amount, MIN(txn_date) AS first_date,
       MAX(txn_date) AS last_date, COUNT(DISTINCT institution) AS institutions
FROM (SELECT 'txn_records' AS source, month, amount, txn_date, institution FROM ({TYPED_VALID})
      UNION ALL SELECT 'wire_feed', month, amount, txn_date, institution FROM ({FEED_VALID})
      UNION ALL SELECT 'ledger_lines', month, amount, txn_date, institution FROM ({LEDGER_VALID}))
GROUP BY 1, 2
"""
