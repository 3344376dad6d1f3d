"""Reference SQL building blocks (DuckDB dialect) stating what the queries return.

Each fragment is plain SQL text; the modules beside the plans compose them
into one statement per query, over the tables registered as views under
their own names.
"""

# Field semantics, as SQL expressions over a column named in braces.
AMOUNT_OF = (
    "CASE WHEN regexp_full_match({c}, '\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*') "
    "THEN TRY_CAST(trim({c}) AS DECIMAL(18,2)) END"
)
DATE_OF = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
    "THEN CAST(try_strptime({c}, '%d/%m/%Y') AS DATE) END"
)
HOUR_OF = (
    "CASE WHEN regexp_full_match(split_part({c}, ':', 1), '\\s*[+-]?[0-9]+\\s*') "
    "THEN TRY_CAST(trim(split_part({c}, ':', 1)) AS INTEGER) END"
)
NORMALIZED_OF = "replace(replace({c}, '.', ''), ',', '.')"
MONTH_OF = "strftime({c}, '%Y-%m')"

def feed_fields(extra: str = "") -> str:
    """Feed lines split into the six fields, with ``seq``, ``value`` and ``extra`` columns."""
    more = f"{extra}, " if extra else ""
    return f"""
SELECT seq, value, {more}
       p[1] AS txn_id, p[2] AS amount_text, p[3] AS date_text,
       p[4] AS time_text, p[5] AS institution, p[6] AS txn_type
FROM (SELECT seq, value, {more}string_split(value, ';') AS p FROM wire_feed)
"""


def feed_typed(extra: str = "") -> str:
    """Feed lines typed, nulls where unreadable, with ``seq``, ``value`` and ``extra`` columns."""
    more = f"{extra}, " if extra else ""
    return f"""
SELECT seq, value, {more}txn_id,
       {AMOUNT_OF.format(c='amount_text')} AS amount,
       {DATE_OF.format(c='date_text')} AS txn_date,
       {HOUR_OF.format(c='time_text')} AS hour,
       institution, txn_type
FROM ({feed_fields(extra)})
"""


FEED_FIELDS = feed_fields()

FEED_TYPED = feed_typed()

LEDGER_RECORDS = """
SELECT file_id, line_no, line, file_name, modified_at,
       coalesce(p[1], '') AS txn_id, coalesce(p[2], '') AS amount_text,
       coalesce(p[3], '') AS date_text, coalesce(p[4], '') AS time_text,
       coalesce(p[5], '') AS institution, coalesce(p[6], '') AS txn_type
FROM (
  SELECT file_id, line_no, line, file_name, modified_at,
         list_transform(
           regexp_extract_all(',' || body, ',("(?:[^"]|"")*"|[^,]*)', 1),
           lambda f: CASE WHEN starts_with(f, '"') THEN replace(substr(f, 2, length(f) - 2), '""', '"') ELSE f END
         ) AS p
  FROM (SELECT *, regexp_replace(line, '\\r$', '') AS body FROM ledger_lines WHERE line_no <> 0)
  WHERE body <> ''
)
"""

LEDGER_TYPED = f"""
SELECT file_id, line_no, line, file_name, modified_at, txn_id,
       {AMOUNT_OF.format(c=NORMALIZED_OF.format(c='amount_text'))} AS amount,
       {DATE_OF.format(c='date_text')} AS txn_date,
       {HOUR_OF.format(c='time_text')} AS hour,
       institution, txn_type
FROM ({LEDGER_RECORDS})
"""

TYPED_VALID = f"""
SELECT txn_id, amount, txn_date, hour, institution, txn_type, {MONTH_OF.format(c='txn_date')} AS month
FROM txn_records WHERE amount IS NOT NULL AND txn_date IS NOT NULL
"""


def valid_of(typed: str) -> str:
    return f"SELECT *, {MONTH_OF.format(c='txn_date')} AS month FROM ({typed}) " \
           "WHERE amount IS NOT NULL AND txn_date IS NOT NULL"


def rejected_of(typed: str) -> str:
    return f"""SELECT *, CASE WHEN amount IS NULL AND txn_date IS NULL THEN 'amount_and_date'
                   WHEN amount IS NULL THEN 'amount' ELSE 'date' END AS reason
               FROM ({typed}) WHERE amount IS NULL OR txn_date IS NULL"""


def master_of(valid: str) -> str:
    return f"""
SELECT month, institution, txn_type, hour,
       CAST(SUM(amount) AS DECIMAL(28,2)) AS total_amount, COUNT(txn_id) AS txn_count,
       MAX(amount) AS max_amount, MIN(amount) AS min_amount
FROM ({valid}) GROUP BY month, institution, txn_type, hour
"""


def kpi_of(master: str, keep_empty: bool = False) -> str:
    where = "" if keep_empty else "WHERE txn_count > 0"
    return f"""
WITH m AS ({master}),
t AS (SELECT SUM(total_amount) AS total, CAST(COALESCE(SUM(txn_count), 0) AS BIGINT) AS txn_count,
             MAX(max_amount) AS mx, MIN(min_amount) AS mn FROM m),
h AS (SELECT hour, SUM(txn_count) AS c FROM m WHERE hour IS NOT NULL GROUP BY hour),
y AS (SELECT txn_type, SUM(txn_count) AS c FROM m WHERE txn_type IS NOT NULL GROUP BY txn_type)
SELECT CAST(total AS DOUBLE) AS total_amount, txn_count,
       COALESCE(CAST(total AS DOUBLE) / NULLIF(txn_count, 0), 0.0) AS avg_amount,
       CAST(mx AS DOUBLE) AS max_amount, CAST(mn AS DOUBLE) AS min_amount,
       (SELECT hour FROM h ORDER BY c DESC, hour LIMIT 1) AS peak_hour,
       (SELECT txn_type FROM y ORDER BY c DESC, txn_type LIMIT 1) AS top_type
FROM t {where}
"""


def monthly_of(master: str) -> str:
    return f"""
SELECT month, CAST(SUM(total_amount) AS DOUBLE) AS total_amount, CAST(SUM(txn_count) AS BIGINT) AS txn_count,
       CAST(SUM(total_amount) AS DOUBLE) / NULLIF(SUM(txn_count), 0) AS avg_amount
FROM ({master}) GROUP BY month
"""


def monthly_series_of(master: str) -> str:
    return f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY month) AS INTEGER) AS position, *
FROM ({monthly_of(master)})
"""


def institution_totals_of(master: str) -> str:
    return f"""
SELECT institution, CAST(SUM(total_amount) AS DOUBLE) AS total_amount
FROM ({master}) WHERE institution IS NOT NULL GROUP BY institution
"""


def institution_ranking_of(master: str) -> str:
    return f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY exact DESC, institution) AS INTEGER) AS position,
       institution, CAST(exact AS DOUBLE) AS total_amount
FROM (SELECT institution, SUM(total_amount) AS exact FROM ({master})
      WHERE institution IS NOT NULL GROUP BY institution)
"""


def hourly_of(master: str) -> str:
    return f"""
SELECT hour, CAST(SUM(txn_count) AS BIGINT) AS txn_count, CAST(SUM(total_amount) AS DOUBLE) AS total_amount
FROM ({master}) WHERE hour IS NOT NULL GROUP BY hour
"""


def hourly_series_of(master: str) -> str:
    return f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY hour) AS INTEGER) AS position, *
FROM ({hourly_of(master)})
"""


def currency_of(c: str) -> str:
    return f"'R$ ' || format('{{:,.2f}}', CAST({c} AS DOUBLE))"
