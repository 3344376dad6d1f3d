"""Reference SQL (DuckDB) for the queries over ``wire_feed``."""

from ledgerlens.plans.sql_fragments import (
    AMOUNT_OF, DATE_OF, FEED_FIELDS, FEED_TYPED, HOUR_OF, MONTH_OF, feed_fields, feed_typed, hourly_series_of,
    institution_ranking_of, kpi_of, master_of, monthly_series_of, rejected_of, valid_of,
)

FEED_VALID = valid_of(FEED_TYPED)
FEED_MASTER = master_of(FEED_VALID)

SPLIT_FIELDS_SQL = f"SELECT seq, txn_id, amount_text, date_text, time_text, institution, txn_type FROM ({FEED_FIELDS})"

CAST_AMOUNT_SQL = f"SELECT seq, amount_text, {AMOUNT_OF.format(c='amount_text')} AS amount FROM ({FEED_FIELDS})"

PARSE_DATE_SQL = f"""
SELECT seq, date_text, txn_date, {MONTH_OF.format(c='txn_date')} AS month
FROM (SELECT seq, date_text, {DATE_OF.format(c='date_text')} AS txn_date FROM ({FEED_FIELDS}))
"""

DERIVE_HOUR_SQL = f"SELECT seq, time_text, {HOUR_OF.format(c='time_text')} AS hour FROM ({FEED_FIELDS})"

PARSE_WIRE_TRANSACTIONS_SQL = f"""
SELECT seq, txn_id, amount, txn_date, month, hour, institution, txn_type FROM ({FEED_VALID})
"""

WIRE_KPI_SUMMARY_SQL = kpi_of(FEED_MASTER)

WIRE_MONTHLY_SERIES_SQL = monthly_series_of(FEED_MASTER)

WIRE_INSTITUTION_RANKING_SQL = institution_ranking_of(FEED_MASTER)

WIRE_HOURLY_SERIES_SQL = hourly_series_of(FEED_MASTER)

REJECTED_WIRE_LINES_SQL = f"SELECT seq, value, reason FROM ({rejected_of(FEED_TYPED)})"

WIRE_MASTER_SQL = FEED_MASTER

FEED_GROUP_COUNT_SQL = f"SELECT COUNT(*) AS group_count FROM ({FEED_MASTER})"

FEED_ARRIVAL_LAG_SQL = f"""
SELECT arrival_month, COUNT(*) AS valid_lines, COUNT(*) FILTER (WHERE lag > 0) AS late_lines,
       COUNT(*) FILTER (WHERE lag < 0) AS future_lines, CAST(MAX(lag) AS INTEGER) AS max_lag_months
FROM (SELECT strftime(received_at AT TIME ZONE 'UTC', '%Y-%m') AS arrival_month,
             (year(received_at AT TIME ZONE 'UTC') * 12 + month(received_at AT TIME ZONE 'UTC'))
               - (year(txn_date) * 12 + month(txn_date)) AS lag
      FROM ({valid_of(feed_typed('received_at'))}))
GROUP BY arrival_month
"""

FEED_SILENCES_SQL = f"""
WITH lines AS (SELECT institution, received_at FROM ({feed_fields('received_at')}) WHERE institution IS NOT NULL),
gaps AS (
  SELECT institution, received_at AS start, MAX(received_at) OVER (PARTITION BY institution) AS last,
         COUNT(*) OVER (PARTITION BY institution) AS line_count,
         LEAD(received_at, 1, (SELECT MAX(received_at) FROM wire_feed))
           OVER (PARTITION BY institution ORDER BY received_at) AS until
  FROM lines)
SELECT institution, line_count, CAST(start AS TIMESTAMP) AS silence_start, CAST(until AS TIMESTAMP) AS silence_end,
       CAST((epoch_us(until) - epoch_us(start)) // 1000000 AS BIGINT) AS silence_seconds, last < until AS ongoing
FROM gaps
QUALIFY ROW_NUMBER() OVER (PARTITION BY institution ORDER BY epoch_us(until) - epoch_us(start) DESC, start) = 1
"""
