"""Column expressions: parsing, normalising and formatting transaction fields.

Every function takes and returns a :class:`pyspark.sql.Column` built only from
built-in Spark expressions, so it stays inside whole-stage code generation and
behaves the same whatever the session's ANSI or time-parser settings.
"""

from ledgerlens.functions.amounts import normalize_brazilian_amount, parse_amount
from ledgerlens.functions.csv_text import csv_fields, csv_record, strip_carriage_return
from ledgerlens.functions.dates import month_key, parse_day_first_date
from ledgerlens.functions.hours import hour_of

__all__ = [
    "csv_fields",
    "csv_record",
    "hour_of",
    "month_key",
    "normalize_brazilian_amount",
    "parse_amount",
    "parse_day_first_date",
    "strip_carriage_return",
]
