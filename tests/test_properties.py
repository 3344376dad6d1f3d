"""Random feed lines against a brute-force Python version of the same rules."""

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlens.operators import reports
from ledgerlens.operators.master import master_aggregate
from ledgerlens.operators.parse import typed_fields
from ledgerlens.operators.validate import keep_valid
from ledgerlens.sources.wire import split_feed_lines

# Made-up field values, good and odd, from which random feed lines are drawn.
IDS = ["1", "2", "77", "", "1"]
AMOUNTS = ["10.00", "-25.00", "0", "1.005", "150", "abc", "NaN", "", "-", "1e2", " 5.5 ", "1.234.56", "R$ 1.00",
           "99999999999999999"]
DATES = ["05/01/2025", "20/01/2025", "03/02/2025", "15/12/2019", "01/01/1900", "5/1/2025", "31/02/2025", "",
         "2025-01-05"]
TIMES = ["09:15", "17:30", "25:00", "1730", "xx", "", "9:15:07", "-1:00", "19h03"]
NAMES = ["Alfa", "alfa", " Alfa", "", "Beta", "Sol; Sul", "Ipê", "Ipê"]
TYPES = ["PIX", "pix", "TED", "", "Cartão"]

NUMERAL = re.compile(r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*")


def amount_of(text):
    if text is None or not NUMERAL.fullmatch(text):
        return None
    try:
        value = Decimal(text.strip()).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return value if abs(value) < Decimal(10) ** 16 else None


def date_of(text):
    if text is None or not re.fullmatch(r"[0-9]{2}/[0-9]{2}/[0-9]{4}", text):
        return None
    try:
        return dt.datetime.strptime(text, "%d/%m/%Y").date()
    except ValueError:
        return None


def hour_of(text):
    if text is None:
        return None
    head = text.split(":", 1)[0]
    if not re.fullmatch(r"\s*[+-]?[0-9]+\s*", head):
        return None
    value = int(head.strip())
    return value if -(2 ** 31) <= value < 2 ** 31 else None


def brute_master(lines):
    groups = {}
    for line in lines:
        parts = line.split(";")

        def field(i, parts=parts):
            return parts[i] if i < len(parts) else None

        amount, date = amount_of(field(1)), date_of(field(2))
        if amount is None or date is None:
            continue
        key = (date.strftime("%Y-%m"), field(4), field(5), hour_of(field(3)))
        total, count, hi, lo = groups.get(key, (Decimal(0), 0, amount, amount))
        groups[key] = (total + amount, count + (field(0) is not None), max(hi, amount), min(lo, amount))
    return groups


def brute_kpis(groups):
    count = sum(g[1] for g in groups.values())
    if count == 0:
        return None
    total = sum(g[0] for g in groups.values())
    by_hour, by_type = {}, {}
    for (month, inst, kind, hour), g in groups.items():
        if hour is not None:
            by_hour[hour] = by_hour.get(hour, 0) + g[1]
        if kind is not None:
            by_type[kind] = by_type.get(kind, 0) + g[1]
    peak = min(by_hour, key=lambda h: (-by_hour[h], h)) if by_hour else None
    top = min(by_type, key=lambda t: (-by_type[t], t.encode("utf-8"))) if by_type else None
    return (float(total), count, float(total) / count, float(max(g[2] for g in groups.values())),
            float(min(g[3] for g in groups.values())), peak, top)


line = st.builds(
    lambda parts, cut: ";".join(parts[:cut]),
    st.tuples(st.sampled_from(IDS), st.sampled_from(AMOUNTS), st.sampled_from(DATES), st.sampled_from(TIMES),
              st.sampled_from(NAMES), st.sampled_from(TYPES), st.sampled_from(["", "extra"])),
    st.integers(1, 7),
)


def spark_master(spark, lines, parts):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "seq long, value string").repartition(parts)
    typed = typed_fields(split_feed_lines(df, keep=()), keep=(), brazilian_amounts=False)
    return master_aggregate(keep_valid(typed))


@settings(max_examples=12, deadline=None)
@given(st.lists(line, min_size=0, max_size=40), st.integers(1, 5))
def test_master_and_kpis_match_brute_force(spark, lines, parts):
    master = spark_master(spark, lines, parts)
    got = {(r.month, r.institution, r.txn_type, r.hour): (r.total_amount, r.txn_count, r.max_amount, r.min_amount)
           for r in master.collect()}
    want = brute_master(lines)
    assert got == want
    kpis = [tuple(r) for r in reports.kpi_summary(master).collect()]
    expected = brute_kpis(want)
    assert kpis == ([] if expected is None else [expected])
    if expected is not None:
        row = kpis[0]
        assert row[4] <= row[2] <= row[3]
        monthly = reports.monthly_summary(master).agg(F.sum("txn_count")).first()[0]
        assert monthly == row[1]
