"""Field-level parsing rules on small hand-built rows, under ANSI on and off."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions import (
    csv_fields, hour_of, month_key, normalize_brazilian_amount, parse_amount,
    parse_day_first_date,
)
from ledgerlens.schemas import RAW_RECORD
from ledgerlens.functions.csv_text import csv_record


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def session(spark, request):
    old_ansi = spark.conf.get("spark.sql.ansi.enabled")
    old_parser = spark.conf.get("spark.sql.legacy.timeParserPolicy")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    spark.conf.set("spark.sql.legacy.timeParserPolicy", "CORRECTED" if request.param == "true" else "LEGACY")
    yield spark
    spark.conf.set("spark.sql.ansi.enabled", old_ansi)
    spark.conf.set("spark.sql.legacy.timeParserPolicy", old_parser)


def _one(spark, values, fn, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


AMOUNTS = {
    "150": Decimal("150.00"), "-25.00": Decimal("-25.00"), "1.005": Decimal("1.01"), "-1.005": Decimal("-1.01"),
    " 204.98 ": Decimal("204.98"), "1e3": Decimal("1000.00"), "+5": Decimal("5.00"), ".5": Decimal("0.50"),
    "5.": Decimal("5.00"), "12.345": Decimal("12.35"), "9999999999999999.99": Decimal("9999999999999999.99"),
    "1.234.56": None, "abc": None, "NaN": None, "Infinity": None, "-Infinity": None, "": None, "-": None,
    "R$ 10.00": None, "1,00": None, "10000000000000000": None, "1_0": None, "17.5.": None, None: None,
}


def test_parse_amount(session):
    keys = list(AMOUNTS)
    assert _one(session, keys, parse_amount) == [AMOUNTS[k] for k in keys]


def test_normalize_brazilian_amount(spark):
    cases = {"1.234,56": "1234.56", "12.50": "1250", "1,234.56": "1.23456", "R$ 1,00": "R$ 1.00", "": "",
             "204,98 ": "204.98 ", "--": "--"}
    assert _one(spark, list(cases), normalize_brazilian_amount) == list(cases.values())


DATES = {
    "05/01/2025": dt.date(2025, 1, 5), "29/02/2024": dt.date(2024, 2, 29), "01/01/1900": dt.date(1900, 1, 1),
    "5/1/2025": None, "05/01/25": None, "2025-01-05": None, "31/02/2025": None, "29/02/2023": None, "": None,
    "05/01/20250": None, " 05/01/2025": None, "05/13/2025": None, None: None,
}


def test_parse_day_first_date(session):
    keys = list(DATES)
    assert _one(session, keys, parse_day_first_date) == [DATES[k] for k in keys]


def test_month_key(spark):
    df = spark.createDataFrame([(dt.date(1900, 1, 1),), (dt.date(2025, 3, 31),), (None,)], "d date")
    assert [r[0] for r in df.select(month_key(F.col("d"))).collect()] == ["1900-01", "2025-03", None]


HOURS = {"17:30": 17, "25:00": 25, "1730": 1730, "09:15:07": 9, "9:15:07": 9, "xx": None, "19h03": None,
         "": None, " 8:00": 8, "-1:00": -1, "99999999999:00": None, None: None}


def test_hour_of(session):
    keys = list(HOURS)
    assert _one(session, keys, hour_of) == [HOURS[k] for k in keys]


def test_csv_record_and_fields(spark):
    # Made-up statement lines covering quotes, doubled quotes, blanks, CR and short/long rows.
    lines = ['1,"1.234,56",05/01/2025,09:15,"Banco ""A""",Cartão', '2,"-10,00",06/01/2025,10:00,,PIX\r',
             '4,"R$ 1,00",08/01/2025,12:00,Beta,TED,extra', '5,"5,00",09/01/2025', ' x ,a']
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    recs = [tuple(r) for r in df.select(csv_record(F.col("line"), RAW_RECORD).alias("r")).select("r.*").collect()]
    assert recs[0] == ("1", "1.234,56", "05/01/2025", "09:15", 'Banco "A"', "Cartão")
    assert recs[1] == ("2", "-10,00", "06/01/2025", "10:00", None, "PIX")
    assert recs[2] == ("4", "R$ 1,00", "08/01/2025", "12:00", "Beta", "TED")
    assert recs[3] == ("5", "5,00", "09/01/2025", None, None, None)
    assert recs[4] == (" x ", "a", None, None, None, None)
    arrays = [r[0] for r in df.select(csv_fields(F.col("line"))).collect()]
    assert arrays[0] == ["1", "1.234,56", "05/01/2025", "09:15", 'Banco "A"', "Cartão"]
    assert arrays[1] == ["2", "-10,00", "06/01/2025", "10:00", "", "PIX"]
    assert arrays[2][-1] == "extra"


def test_very_long_lines_parse(spark, scratch):
    import os

    from ledgerlens.sources.ledger import read_ledger_files

    # Made-up statement lines with tens of thousands of extra fields or one huge extra field.
    many = '1,"5,00",05/01/2025,10:00,"A, ""x""",PIX' + ",x" * 30000
    huge = '2,"5,00",05/01/2025,10:00,Alfa,PIX,"' + "y" * 200000 + '"'
    glued = '"7"x,"5,00",05/01/2025,10:00,Beta,TED' + ",z" * 25000
    df = spark.createDataFrame([(many,), (huge,), (glued,)], "line string")
    recs = [tuple(r) for r in df.select(csv_record(F.col("line"), RAW_RECORD).alias("r")).select("r.*").collect()]
    assert recs[0] == ("1", "5,00", "05/01/2025", "10:00", 'A, "x"', "PIX")
    assert recs[1] == ("2", "5,00", "05/01/2025", "10:00", "Alfa", "PIX")
    assert recs[2][1:] == ("5,00", "05/01/2025", "10:00", "Beta", "TED")
    folder = os.path.join(scratch, "files")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.csv"), "w", encoding="utf-8") as fh:
        fh.write("id,valor,data,hora,inst,tipo\n" + many + "\n")
    rows = [tuple(r)[2:] for r in read_ledger_files(spark, folder).collect()]
    assert rows == [("1", "5,00", "05/01/2025", "10:00", 'A, "x"', "PIX")]


def test_statement_amounts_end_to_end(spark):
    cases = {"1.234,56": Decimal("1234.56"), "12.50": Decimal("1250.00"), "1,234.56": Decimal("1.23"),
             "204,98 ": Decimal("204.98"), "NaN": None, "--": None, "R$ 1,00": None, "": None,
             "-10,00": Decimal("-10.00")}
    got = _one(spark, list(cases), lambda c: parse_amount(normalize_brazilian_amount(c)))
    assert got == list(cases.values())
