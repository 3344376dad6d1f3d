"""Reports on a small made-up feed: ties, null keys, duplicates, late rows and empty inputs."""

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import reports
from ledgerlens.operators.master import group_count, master_aggregate, merge_masters
from ledgerlens.operators.parse import typed_fields
from ledgerlens.operators.validate import is_valid
from ledgerlens.sources.wire import split_feed_lines

# Made-up feed lines: bad amount, impossible and unpadded dates, bad hour, a short line,
# an empty id with hour 25 and an old month, and a repeated line.
FEED = [
    "1;100.00;05/01/2025;09:15;Alfa;PIX",
    "2;1234.56;20/01/2025;09:40;Beta;TED",
    "3;50.44;03/02/2025;17:30;Alfa;PIX",
    "4;-25.00;04/02/2025;17:05;Beta;TED",
    "5;abc;05/02/2025;10:00;Alfa;PIX",
    "6;10.00;31/02/2025;10:00;Alfa;PIX",
    "7;180.44;06/02/2025;xx;Gama;Cartão",
    "8;60.00;07/02/2025",
    ";20.00;15/12/2024;25:00;;Cartão;extra",
    "1;100.00;05/01/2025;09:15;Alfa;PIX",
    "11;70.00;10/02/2025;17:59;Gama;TED",
    "12;5.00;5/2/2025;08:00;Alfa;PIX",
]


def feed_master(spark, lines):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "seq long, value string")
    typed = typed_fields(split_feed_lines(df), keep=("seq",), brazilian_amounts=False)
    return master_aggregate(typed.where(is_valid()))


@pytest.mark.parametrize("ansi,parser", [("true", "CORRECTED"), ("false", "LEGACY")])
def test_kpis_of_feed(spark, ansi, parser):
    before = (spark.conf.get("spark.sql.ansi.enabled"), spark.conf.get("spark.sql.legacy.timeParserPolicy"))
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    spark.conf.set("spark.sql.legacy.timeParserPolicy", parser)
    try:
        row = reports.kpi_summary(feed_master(spark, FEED)).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before[0])
        spark.conf.set("spark.sql.legacy.timeParserPolicy", before[1])
    assert [tuple(r) for r in row] == [(1790.44, 9, 198.9377777777778, 1234.56, -25.0, 9, "PIX")]


def test_kpis_grow_batch_by_batch(spark):
    expected = [(1360.0, 4, 340.0, 1234.56, -25.0, 9, "PIX"), (1600.44, 6, 266.74, 1234.56, -25.0, 9, "PIX")]
    for n, want in zip([4, 8], expected):
        assert tuple(reports.kpi_summary(feed_master(spark, FEED[:n])).first()) == pytest.approx(want)


def test_monthly_institution_hourly(spark):
    master = feed_master(spark, FEED)
    months = [tuple(r) for r in reports.monthly_series(master).orderBy("position").collect()]
    assert months == [(1, "2024-12", 20.0, 1, 20.0), (2, "2025-01", 1434.56, 3, 478.18666666666667),
                      (3, "2025-02", 335.88, 5, 67.176)]
    ranking = [tuple(r) for r in reports.institution_ranking(master).orderBy("position").collect()]
    assert ranking == [(1, "Beta", 1209.56), (2, "Alfa", 250.44), (3, "Gama", 250.44), (4, "", 20.0)]
    hours = [tuple(r) for r in reports.hourly_series(master).orderBy("position").collect()]
    assert hours == [(1, 9, 3, 1434.56), (2, 17, 3, 95.44), (3, 25, 1, 20.0)]
    assert group_count(master).first()[0] == 8


def test_null_ids_are_not_counted(spark):
    df = spark.createDataFrame([(None, "5.00", "01/01/2025")], "txn_id string, amount_text string, date_text string")
    typed = typed_fields(df.select("txn_id", "amount_text", "date_text", F.lit("10:00").alias("time_text"),
                                   F.lit("X").alias("institution"), F.lit("PIX").alias("txn_type")),
                         keep=(), brazilian_amounts=False)
    master = master_aggregate(typed.where(is_valid()))
    assert tuple(reports.grand_totals(master).first()) == (5.0, 0)
    assert reports.average_ticket(master).first()[0] == 0.0
    assert reports.kpi_summary(master).count() == 0
    assert reports.monthly_summary(master).first().avg_amount is None


def test_ties_use_code_point_order(spark):
    lines = ["1;1.00;01/01/2025;10:00;b;pix", "2;1.00;01/01/2025;11:00;a;PIX", "3;1.00;01/01/2025;12:00;a;",
             "4;1.00;01/01/2025;12:00;a;PIX "]
    row = reports.kpi_summary(feed_master(spark, lines)).first()
    assert row.peak_hour == 12 and row.top_type == ""


def test_merge_of_split_masters_equals_whole(spark):
    whole = feed_master(spark, FEED)
    merged = merge_masters(feed_master(spark, FEED[:5]), feed_master(spark, FEED[5:]))
    assert sorted(map(tuple, whole.collect()), key=str) == sorted(map(tuple, merged.collect()), key=str)


def test_name_variants_group_case_blanks_and_unicode_form(spark):
    import unicodedata

    from ledgerlens.operators.quality import name_variants

    decomposed = unicodedata.normalize("NFD", "Ipê")
    lines = [f"{i};1.00;01/01/2025;10:00;{name};PIX" for i, name in
             enumerate(["Ipê", "Ipê", "ipê", " Ipê", decomposed, "Ipe", "Sol", "Lua", "lua"])]
    rows = {(r.canonical, r.institution): (r.txn_count, r.variant_count)
            for r in name_variants(feed_master(spark, lines)).collect()}
    assert rows == {("Ipê", "Ipê"): (2, 4), ("Ipê", "ipê"): (1, 4), ("Ipê", " Ipê"): (1, 4),
                    ("Ipê", decomposed): (1, 4), ("Lua", "Lua"): (1, 2), ("Lua", "lua"): (1, 2)}


def test_arrival_lag_uses_utc_months(spark):
    import datetime as dt

    from ledgerlens.operators.quality import arrival_lag

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        rows = [(dt.date(2024, 1, 15), 1706749200), (dt.date(2023, 11, 2), 1706749200),
                (dt.date(2024, 3, 1), 1706749200)]
        df = spark.createDataFrame(rows, "txn_date date, secs long").select(
            "txn_date", F.timestamp_seconds("secs").alias("received_at"))
        got = [tuple(r) for r in arrival_lag(df).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    # 1706749200 is 2024-02-01 01:00 UTC, still January in Sao Paulo.
    assert got == [("2024-02", 3, 2, 1, 3)]
