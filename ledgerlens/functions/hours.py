"""Hour of day from booking-time text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed run of ASCII digits with optional surrounding blanks.
INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"


def hour_of(time_text: Column) -> Column:
    """Integer read from the text before the first ':'; no range check.

    ``25:00`` gives 25, ``1730`` gives 1730 and ``9:15:07`` gives 9, while
    ``xx``, ``19h03`` and ``''`` give null, as do values beyond the int range.
    """
    head = F.substring_index(time_text, ":", 1)
    return F.when(head.rlike(INTEGER_TEXT), F.trim(head, F.lit(" \t\n\r\f\u000b")).try_cast("int"))
