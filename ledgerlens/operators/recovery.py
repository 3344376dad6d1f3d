"""Rejected records read again the way a person would read them.

Amount and date texts are rewritten into the strict forms and then parsed as
always, so whatever was readable before keeps its value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.parse import typed_fields

# The currency sign of the real before an amount, with blanks around it.
CURRENCY_SIGN = r"^\s*R\$\s*"
ISO_DATE = r"^\s*([0-9]{4})-([0-9]{2})-([0-9]{2})\s*$"
# Day, month, year, with the same separator twice; the year has four digits or two.
LOOSE_DATE = r"^\s*([0-9]{1,2})([/-])([0-9]{1,2})\2([0-9]{4}|[0-9]{2})\s*$"


def day_first_text(text: Column) -> Column:
    """``5/1/25``, ``05-01-2025`` and ``2025-01-05`` as ``05/01/2025``; other text unchanged."""
    day, month, year = (F.regexp_extract(text, LOOSE_DATE, group) for group in (1, 3, 4))
    full_year = F.when(F.length(year) == 2, F.concat(F.lit("20"), year)).otherwise(year)
    return (F.when(text.rlike(ISO_DATE), F.regexp_replace(text, ISO_DATE, "$3/$2/$1"))
            .when(text.rlike(LOOSE_DATE), F.concat_ws("/", F.lpad(day, 2, "0"), F.lpad(month, 2, "0"), full_year))
            .otherwise(text))


def read_leniently(records: DataFrame, keep: tuple[str, ...], brazilian_amounts: bool) -> DataFrame:
    """Records typed as by ``typed_fields``, with a leading ``R$`` and loosely written dates understood."""
    clear = records.withColumns({"amount_text": F.regexp_replace("amount_text", CURRENCY_SIGN, ""),
                                 "date_text": day_first_text(F.col("date_text"))})
    return typed_fields(clear, keep=keep, brazilian_amounts=brazilian_amounts, with_month=False)
