"""Strict day-first dates and calendar-month keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exactly dd/MM/yyyy with ASCII digits.
DAY_FIRST_DATE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"


def parse_day_first_date(text: Column) -> Column:
    """``dd/MM/yyyy`` text to a date; null unless it names a real calendar day.

    The pattern guard rejects unpadded, two-digit-year and ISO forms even under
    the lenient legacy parser, and the round trip through ``date_format``
    rejects dates such as 31/02 that a lenient parser would roll over.
    """
    parsed = F.try_to_date(text, "dd/MM/yyyy")
    return F.when(text.rlike(DAY_FIRST_DATE) & (F.date_format(parsed, "dd/MM/yyyy") == text), parsed)


def month_key(date: Column) -> Column:
    """Calendar-month key ``yyyy-MM`` of a date."""
    return F.date_format(date, "yyyy-MM")
