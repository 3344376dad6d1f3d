"""Reference SQL (DuckDB) for the queries over ``txn_records``."""

from ledgerlens.plans.sql_fragments import (
    MONTH_OF, TYPED_VALID, currency_of, hourly_of, hourly_series_of, institution_ranking_of,
    institution_totals_of, kpi_of, master_of, monthly_of, monthly_series_of,
)

TYPED_MASTER = master_of(TYPED_VALID)

MASTER_AGGREGATE_SQL = TYPED_MASTER

FILTER_VALID_SQL = TYPED_VALID

BOOKING_MONTHS_SQL = f"""
SELECT DISTINCT txn_date, {MONTH_OF.format(c='txn_date')} AS month FROM txn_records WHERE txn_date IS NOT NULL
"""

KPI_SUMMARY_SQL = kpi_of(TYPED_MASTER)

GRAND_TOTALS_SQL = f"SELECT total_amount, txn_count FROM ({kpi_of(TYPED_MASTER, keep_empty=True)})"

AVERAGE_TICKET_SQL = f"SELECT avg_amount FROM ({kpi_of(TYPED_MASTER, keep_empty=True)})"

AMOUNT_EXTREMES_SQL = f"SELECT max_amount, min_amount FROM ({kpi_of(TYPED_MASTER, keep_empty=True)})"

PEAK_HOUR_SQL = f"SELECT peak_hour FROM ({kpi_of(TYPED_MASTER, keep_empty=True)})"

TOP_TYPE_SQL = f"SELECT top_type FROM ({kpi_of(TYPED_MASTER, keep_empty=True)})"

MONTHLY_SUMMARY_SQL = monthly_of(TYPED_MASTER)

INSTITUTION_TOTALS_SQL = institution_totals_of(TYPED_MASTER)

HOURLY_DISTRIBUTION_SQL = hourly_of(TYPED_MASTER)

GROUP_COUNT_SQL = f"SELECT COUNT(*) AS group_count FROM ({TYPED_MASTER})"

INSTITUTION_RANKING_SQL = institution_ranking_of(TYPED_MASTER)

HOURLY_SERIES_SQL = hourly_series_of(TYPED_MASTER)

MONTHLY_SERIES_SQL = monthly_series_of(TYPED_MASTER)

KPI_CARDS_SQL = f"""
SELECT {currency_of('total_amount')} AS total_card, CAST(txn_count AS VARCHAR) AS count_card,
       {currency_of('avg_amount')} AS avg_card, {currency_of('max_amount')} AS max_card,
       {currency_of('min_amount')} AS min_card, CAST(peak_hour AS VARCHAR) || ':00h' AS hour_card,
       top_type AS type_card
FROM ({KPI_SUMMARY_SQL})
"""

RANKING_LABELS_SQL = f"""
SELECT position, institution, total_amount, {currency_of('total_amount')} AS total_label
FROM ({INSTITUTION_RANKING_SQL})
"""

WRITE_SNAPSHOTS_SQL = f"""
SELECT 'kpis' AS report, CAST(COUNT(*) AS BIGINT) AS data_rows FROM ({KPI_SUMMARY_SQL})
UNION ALL SELECT 'month', CAST(COUNT(*) AS BIGINT) FROM ({MONTHLY_SUMMARY_SQL})
UNION ALL SELECT 'institution', CAST(COUNT(*) AS BIGINT) FROM ({INSTITUTION_TOTALS_SQL})
UNION ALL SELECT 'hour', CAST(COUNT(*) AS BIGINT) FROM ({HOURLY_DISTRIBUTION_SQL})
"""

INSTITUTION_NAME_VARIANTS_SQL = f"""
WITH n AS (SELECT institution, CAST(SUM(txn_count) AS BIGINT) AS txn_count, SUM(total_amount) AS total,
                  nfc_normalize(lower(trim(institution))) AS k
           FROM ({TYPED_MASTER}) WHERE institution IS NOT NULL GROUP BY institution),
g AS (SELECT k, arg_min(institution, (-txn_count, institution)) AS canonical, COUNT(*) AS variant_count
      FROM n GROUP BY k HAVING COUNT(*) > 1)
SELECT g.canonical, n.institution, n.txn_count, CAST(n.total AS DOUBLE) AS total_amount, g.variant_count
FROM n JOIN g ON n.k = g.k
"""

INSTITUTION_RANK_MOVEMENT_SQL = f"""
WITH t AS (SELECT month, institution, SUM(amount) AS total FROM ({TYPED_VALID})
           WHERE institution IS NOT NULL GROUP BY month, institution),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY month ORDER BY total DESC, institution) AS position FROM t)
SELECT r.month, CAST(r.position AS INTEGER) AS position, r.institution, CAST(r.total AS DECIMAL(28,2)) AS total_amount,
       CAST(p.position AS INTEGER) AS previous_position, CAST(p.position - r.position AS INTEGER) AS movement,
       CAST(r.total - p.total AS DECIMAL(28,2)) AS total_change
FROM r LEFT JOIN r AS p ON p.institution = r.institution
  AND CAST(p.month || '-01' AS DATE) + INTERVAL 1 MONTH = CAST(r.month || '-01' AS DATE)
"""

KPI_DRILLDOWN_SQL = f"""
WITH v AS ({TYPED_VALID}),
c AS (SELECT 'all' AS level, NULL AS m, NULL AS i, * FROM v
      UNION ALL SELECT 'month', month, NULL, * FROM v
      UNION ALL SELECT 'institution', NULL, institution, * FROM v WHERE institution IS NOT NULL
      UNION ALL SELECT 'month_institution', month, institution, * FROM v WHERE institution IS NOT NULL),
t AS (SELECT level, m, i, CAST(SUM(amount) AS DOUBLE) AS total, COUNT(txn_id) AS n, MAX(amount) AS hi, MIN(amount) AS lo
      FROM c GROUP BY level, m, i),
h AS (SELECT level, m, i, hour, ROW_NUMBER() OVER (PARTITION BY level, m, i ORDER BY COUNT(txn_id) DESC, hour) AS r
      FROM c WHERE hour IS NOT NULL GROUP BY level, m, i, hour),
y AS (SELECT level, m, i, txn_type,
             ROW_NUMBER() OVER (PARTITION BY level, m, i ORDER BY COUNT(txn_id) DESC, txn_type) AS r
      FROM c WHERE txn_type IS NOT NULL GROUP BY level, m, i, txn_type)
SELECT t.level, t.m AS month, t.i AS institution, total AS total_amount, n AS txn_count, total / n AS avg_amount,
       CAST(hi AS DOUBLE) AS max_amount, CAST(lo AS DOUBLE) AS min_amount, hour AS peak_hour, txn_type AS top_type
FROM t
LEFT JOIN h ON h.r = 1 AND h.level = t.level AND h.m IS NOT DISTINCT FROM t.m AND h.i IS NOT DISTINCT FROM t.i
LEFT JOIN y ON y.r = 1 AND y.level = t.level AND y.m IS NOT DISTINCT FROM t.m AND y.i IS NOT DISTINCT FROM t.i
WHERE n > 0
"""
