"""Lenient reading of rejected records, and silences of made-up senders."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.recovery import read_leniently
from ledgerlens.operators.silences import longest_silences
from ledgerlens.schemas import RAW_FIELDS

# Made-up texts: amount, date, whether the amount is Brazilian, expected amount and date.
TEXTS = [
    ("R$ 1,00", "5/1/25", True, "1.00", dt.date(2025, 1, 5)),
    ("  R$1.234,56", "05-01-2025", True, "1234.56", dt.date(2025, 1, 5)),
    ("R$ 2.50", " 2024-02-29 ", False, "2.50", dt.date(2024, 2, 29)),
    ("1.234.56", "31/02/2025", False, None, None),
    ("NaN", "2025-02-30", False, None, None),
    ("", "", True, None, None),
    ("R$", "1/2-2025", False, None, None),
    ("R$ R$ 1", "1/2/025", False, None, None),
    ("7.10", "01/02/2025", False, "7.10", dt.date(2025, 2, 1)),
    (None, None, True, None, None),
]


@pytest.mark.parametrize("brazilian", [True, False])
def test_clear_amounts_and_dates_are_read(spark, brazilian):
    cases = [case for case in TEXTS if case[2] == brazilian]
    rows = [(str(i), amount, date, "09:00", "Alfa", "PIX") for i, (amount, date, *_) in enumerate(cases)]
    records = spark.createDataFrame(rows, ", ".join(f"{name} string" for name in RAW_FIELDS))
    got = {int(r.txn_id): (r.amount, r.txn_date) for r in read_leniently(records, (), brazilian).collect()}
    for i, (*_, amount, date) in enumerate(cases):
        assert got[i] == (None if amount is None else Decimal(amount), date), cases[i]


def test_longest_silence_within_between_and_after_hours(spark):
    def at(hour, minute, second=0):
        return dt.datetime(2025, 1, 1, hour, minute, second)

    lines = [("inner", at(1, 0)), ("inner", at(1, 50)), ("inner", at(2, 0)), ("inner", at(2, 45)), ("inner", at(3, 30)),
             ("between", at(0, 59)), ("between", at(2, 1)), ("between", at(3, 3)), ("between", at(3, 30)),
             ("stopped", at(1, 0)), ("stopped", at(1, 0)), ("", at(3, 30)), (None, at(3, 30)), ("stopped", at(1, 1, 1))]
    df = spark.createDataFrame(lines, "institution string, received_at timestamp")
    got = {r.institution: tuple(r)[1:] for r in longest_silences(df.withColumn("other", F.lit(1))).collect()}
    assert got == {
        "inner": (5, at(1, 0), at(1, 50), 3000, False),
        "between": (4, at(0, 59), at(2, 1), 3720, False),
        "stopped": (3, at(1, 1, 1), at(3, 30), 8939, True),
        "": (1, at(3, 30), at(3, 30), 0, False),
    }
