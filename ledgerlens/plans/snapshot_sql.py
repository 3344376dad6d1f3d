"""Reference SQL (DuckDB) for the queries over published snapshot lines."""

CSV_FIELDS_OF = (
    "list_transform(regexp_extract_all(',' || regexp_replace({c}, '\\r$', ''), "
    "',(\"(?:[^\"]|\"\")*\"|[^,]*)', 1), "
    "lambda f: CASE WHEN starts_with(f, '\"') THEN replace(substr(f, 2, length(f) - 2), '\"\"', '\"') ELSE f END)"
)

NEWEST_COMMITTED = """
SELECT run_id, report, batch_id, snapshot_id FROM (
  SELECT run_id, report, batch_id, snapshot_id,
         ROW_NUMBER() OVER (PARTITION BY run_id, report
                            ORDER BY batch_id DESC, written_at DESC, snapshot_id DESC) AS rn
  FROM (SELECT DISTINCT run_id, report, batch_id, snapshot_id, written_at FROM report_files WHERE committed))
WHERE rn = 1
"""

SNAPSHOT_FIELDS = f"""
SELECT c.run_id, c.report, c.batch_id, c.snapshot_id, d.line_no,
       {CSV_FIELDS_OF.format(c='h.line')} AS header, {CSV_FIELDS_OF.format(c='d.line')} AS fields
FROM ({NEWEST_COMMITTED}) c
JOIN report_files h ON h.snapshot_id = c.snapshot_id AND h.line_no = 0
JOIN report_files d ON d.snapshot_id = c.snapshot_id AND d.line_no >= 1
"""

READ_SNAPSHOT_SQL = f"""
SELECT run_id, report, batch_id, snapshot_id, line_no,
       map_from_entries(list_filter(list_transform(header, lambda x, i: {{'key': x, 'value': fields[i]}}),
                                    lambda e, i: NOT list_contains(header[1:i - 1], e.key))) AS record
FROM ({SNAPSHOT_FIELDS})
"""


def _field(name: str) -> str:
    return f"fields[list_position(header, '{name}')]"


def _int(name: str, kind: str) -> str:
    return f"COALESCE(TRY_CAST({_field(name)} AS {kind}), TRY_CAST(TRY_CAST({_field(name)} AS DOUBLE) AS {kind}))"


def _default(name: str, value: str, zero: str) -> str:
    return f"CASE WHEN list_contains(header, '{name}') THEN {value} ELSE {zero} END AS {name}"


KPI_DEFAULTS_SQL = f"""
SELECT run_id,
       {_default('total_amount', f"TRY_CAST({_field('total_amount')} AS DOUBLE)", '0.0')},
       {_default('txn_count', _int('txn_count', 'BIGINT'), 'CAST(0 AS BIGINT)')},
       {_default('avg_amount', f"TRY_CAST({_field('avg_amount')} AS DOUBLE)", '0.0')},
       {_default('max_amount', f"TRY_CAST({_field('max_amount')} AS DOUBLE)", '0.0')},
       {_default('min_amount', f"TRY_CAST({_field('min_amount')} AS DOUBLE)", '0.0')},
       {_default('peak_hour', _int('peak_hour', 'INTEGER'), 'CAST(0 AS INTEGER)')},
       {_default('top_type', _field('top_type'), "'N/A'")}
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY run_id ORDER BY line_no) AS rn
      FROM ({SNAPSHOT_FIELDS}) WHERE report = 'kpis')
WHERE rn = 1
"""


def _currency(c: str) -> str:
    return f"'R$ ' || format('{{:,.2f}}', CAST({c} AS DOUBLE))"


KPI_CARDS_SQL = f"""
SELECT run_id, {_currency('total_amount')} AS total_card, CAST(txn_count AS VARCHAR) AS count_card,
       {_currency('avg_amount')} AS avg_card, {_currency('max_amount')} AS max_card,
       {_currency('min_amount')} AS min_card, CAST(peak_hour AS VARCHAR) || ':00h' AS hour_card,
       top_type AS type_card
FROM ({KPI_DEFAULTS_SQL})
"""

RANKING_LABELS_SQL = f"""
SELECT run_id,
       CAST(ROW_NUMBER() OVER (PARTITION BY run_id ORDER BY total_amount DESC, institution, line_no) AS INTEGER)
         AS position,
       institution, total_amount, {_currency('total_amount')} AS total_label
FROM (SELECT run_id, line_no, {_field('institution')} AS institution,
             TRY_CAST({_field('total_amount')} AS DOUBLE) AS total_amount
      FROM ({SNAPSHOT_FIELDS}) WHERE report = 'institution')
"""

SNAPSHOT_MONTHLY_SERIES_SQL = f"""
SELECT run_id, CAST(ROW_NUMBER() OVER (PARTITION BY run_id ORDER BY month, line_no) AS INTEGER) AS position,
       month, total_amount, txn_count, avg_amount
FROM (SELECT run_id, line_no, {_field('month')} AS month,
             TRY_CAST({_field('total_amount')} AS DOUBLE) AS total_amount,
             {_int('txn_count', 'BIGINT')} AS txn_count,
             TRY_CAST({_field('avg_amount')} AS DOUBLE) AS avg_amount
      FROM ({SNAPSHOT_FIELDS}) WHERE report = 'month')
"""

SNAPSHOT_RETENTION_SQL = """
WITH s AS (SELECT snapshot_id, any_value(run_id) AS run_id, any_value(batch_id) AS batch_id,
                  bool_or(committed) AS committed
           FROM report_files GROUP BY snapshot_id),
k AS (SELECT run_id, batch_id FROM (
        SELECT run_id, batch_id, ROW_NUMBER() OVER (PARTITION BY run_id ORDER BY batch_id DESC) AS rn
        FROM (SELECT DISTINCT run_id, batch_id FROM s WHERE committed)) WHERE rn <= 3)
SELECT s.snapshot_id, s.run_id, s.batch_id, s.committed AND k.run_id IS NOT NULL AS keep
FROM s LEFT JOIN k ON s.run_id = k.run_id AND s.batch_id = k.batch_id
"""

PUBLISHED_HOURLY_SERIES_SQL = f"""
SELECT run_id,
       CAST(ROW_NUMBER() OVER (PARTITION BY run_id ORDER BY hour NULLS LAST, line_no) AS INTEGER) AS position,
       hour, txn_count, total_amount
FROM (SELECT run_id, line_no, {_int('hour', 'INTEGER')} AS hour, {_int('txn_count', 'BIGINT')} AS txn_count,
             TRY_CAST({_field('total_amount')} AS DOUBLE) AS total_amount
      FROM ({SNAPSHOT_FIELDS}) WHERE report = 'hour')
"""


def pages_of(lines: str) -> str:
    """Finished pages of published lines that hold one batch per run."""
    def over(sql: str) -> str:
        return f"(WITH report_files AS ({lines}) {sql})"

    cards = ", ".join(f"{{'at': {n}, 'label': '{c}', 'text': {c}_card}}" for n, c in enumerate(
        ["total", "max", "min", "avg", "count", "hour", "type"], 1))
    return f"""
SELECT p.run_id, b.batch_id, section, CAST(position AS INTEGER) AS position, label, text, total_amount, txn_count, avg_amount
FROM (
  SELECT run_id, 'card' AS section, c.at AS position, c.label AS label, c.text AS text,
         CAST(NULL AS DOUBLE) AS total_amount, CAST(NULL AS BIGINT) AS txn_count, CAST(NULL AS DOUBLE) AS avg_amount
  FROM (SELECT run_id, unnest([{cards}]) AS c FROM {over(KPI_CARDS_SQL)})
  UNION ALL
  SELECT run_id, 'month', position, month, NULL, total_amount, txn_count, avg_amount FROM {over(SNAPSHOT_MONTHLY_SERIES_SQL)}
  UNION ALL
  SELECT run_id, 'institution', position, institution, total_label, total_amount, NULL, NULL FROM {over(RANKING_LABELS_SQL)}) p
JOIN (SELECT run_id, MAX(batch_id) AS batch_id FROM ({lines}) WHERE report = 'kpis' AND committed AND line_no >= 1
      GROUP BY run_id) b USING (run_id)
"""


_EACH_BATCH = """
SELECT run_id, report, batch_id, snapshot_id FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY run_id, batch_id, report ORDER BY written_at DESC, snapshot_id DESC) AS rn
  FROM (SELECT DISTINCT run_id, report, batch_id, snapshot_id, written_at FROM report_files WHERE committed))
WHERE rn = 1
"""

PUBLISHED_REPORT_AUDIT_SQL = f"""
WITH kept AS ({_EACH_BATCH}),
fields AS (SELECT c.run_id, c.batch_id, c.report, d.line_no, {CSV_FIELDS_OF.format(c='h.line')} AS header,
                  {CSV_FIELDS_OF.format(c='d.line')} AS fields
           FROM kept c JOIN report_files h ON h.snapshot_id = c.snapshot_id AND h.line_no = 0
           JOIN report_files d ON d.snapshot_id = c.snapshot_id AND d.line_no >= 1),
numbers AS (SELECT run_id, batch_id, report, line_no, {_int('txn_count', 'BIGINT')} AS n,
                   TRY_CAST({_field('total_amount')} AS DOUBLE) AS total FROM fields),
sums AS (SELECT k.run_id, k.batch_id, k.report, COALESCE(SUM(n), 0) AS n, COALESCE(SUM(total), 0) AS total,
                ARG_MIN({{'n': n, 'total': total}}, line_no) AS first
         FROM kept k LEFT JOIN numbers USING (run_id, batch_id, report) GROUP BY 1, 2, 3),
batches AS (SELECT run_id, batch_id,
                   MAX(first.n) FILTER (report = 'kpis') AS txn_count, MAX(first.total) FILTER (report = 'kpis') AS total_amount,
                   CAST(MAX(n) FILTER (report = 'month') AS BIGINT) AS month_count, MAX(total) FILTER (report = 'month') AS month_total,
                   CAST(MAX(n) FILTER (report = 'hour') AS BIGINT) AS hour_count, MAX(total) FILTER (report = 'hour') AS hour_total,
                   MAX(total) FILTER (report = 'institution') AS institution_total
            FROM sums GROUP BY 1, 2)
SELECT *, COALESCE(month_count = txn_count AND ABS(month_total - total_amount) < 0.005 AND hour_count <= txn_count, FALSE) AS agrees,
       COALESCE(txn_count < LAG(txn_count) OVER (PARTITION BY run_id ORDER BY batch_id), FALSE) AS count_fell
FROM batches
"""
