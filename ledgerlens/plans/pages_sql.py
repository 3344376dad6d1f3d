"""Reference SQL (DuckDB) for the page built from replayed statement files."""

from ledgerlens.plans.ledger_sql import ENCODED_WIRE_SQL
from ledgerlens.plans.sql_fragments import currency_of, institution_ranking_of, kpi_of, master_of, monthly_series_of
from ledgerlens.plans.wire_sql import FEED_VALID

_MASTER = f"(WITH wire_feed AS (SELECT 0 AS seq, value FROM ({ENCODED_WIRE_SQL})) {master_of(FEED_VALID)})"
_CARDS = [("total", currency_of("total_amount")), ("max", currency_of("max_amount")), ("min", currency_of("min_amount")),
          ("avg", currency_of("avg_amount")), ("count", "CAST(txn_count AS VARCHAR)"),
          ("hour", "CAST(peak_hour AS VARCHAR) || ':00h'"), ("type", "top_type")]

STATEMENT_REPLAY_PAGE_SQL = " UNION ALL ".join(
    f"SELECT 'card' AS section, {n} AS position, '{label}' AS label, {text} AS text, CAST(NULL AS DOUBLE) AS total_amount, "
    f"CAST(NULL AS BIGINT) AS txn_count, CAST(NULL AS DOUBLE) AS avg_amount FROM ({kpi_of(_MASTER)})"
    for n, (label, text) in enumerate(_CARDS, 1)) + f"""
UNION ALL SELECT 'month', position, month, NULL, total_amount, txn_count, avg_amount FROM ({monthly_series_of(_MASTER)})
UNION ALL SELECT 'institution', position, institution, {currency_of('total_amount')}, total_amount, NULL, NULL
FROM ({institution_ranking_of(_MASTER)})
"""
