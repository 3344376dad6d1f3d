"""Usual limits against plain sorting, and alerts from a small made-up feed."""

import random
from decimal import Decimal

from ledgerlens.operators.limits import usual_limits
from ledgerlens.streaming.alerts import amount_alerts, start_amount_alerts, stored_alerts
from ledgerlens.sources.wire import stream_feed_lines


def test_limits_equal_plain_sorting(spark):
    rng = random.Random(5)
    history = {"many": [Decimal(rng.randrange(-5000, 90000)) / 100 for _ in range(3000)],
               "ties": [Decimal("7.00")] * 1500 + [Decimal("7.01")] * 2, "few": [Decimal("-3.10"), Decimal("0.00")],
               "": [Decimal("9999999999999999.99"), Decimal("9999999999999999.98")], None: [Decimal("1.00")],
               "exact": [Decimal(i) for i in range(1000)]}
    rows = [(name, amount) for name, amounts in history.items() for amount in amounts]
    df = spark.createDataFrame(rows, "institution string, amount decimal(18,2)")
    for one_in in (1000, 7):
        want = {name: sorted(amounts, reverse=True)[len(amounts) // one_in]
                for name, amounts in history.items() if name is not None}
        got = usual_limits(df, one_in).collect()
        assert len(got) == len(want) and {r.institution: r.usual_limit for r in got} == want


def test_only_greater_amounts_raise_alerts_and_restarts_add_none(spark, scratch):
    lines = ["1;10.00;01/01/2025;09:00;Alfa;PIX", "2;10.01;01/01/2025;09:00;Alfa;PIX", "2;10.01;01/01/2025;09:00;Alfa;PIX",
             "3;99.00;01/01/2025;09:00;alfa;PIX", "4;99.00;bad;09:00;Alfa;PIX", "5;1.00;01/01/2025;09:00;;PIX", "6;99.00;01/01/2025"]
    limits = spark.createDataFrame([("Alfa", Decimal("10.00")), ("", Decimal("0.50"))], "institution string, usual_limit decimal(18,2)")
    feed = spark.createDataFrame(list(enumerate(lines)), "seq long, value string")
    assert sorted(r.seq for r in amount_alerts(feed, limits).collect()) == [1, 2, 5]
    feed.repartition(3).write.parquet(f"{scratch}/feed")
    assert stored_alerts(spark, f"{scratch}/alerts").count() == 0
    for _ in range(2):
        stream = stream_feed_lines(spark, f"{scratch}/feed", "parquet", 1, schema="seq long, value string")
        start_amount_alerts(stream, limits, f"{scratch}/alerts", f"{scratch}/ck").awaitTermination()
        assert sorted(r.seq for r in stored_alerts(spark, f"{scratch}/alerts").collect()) == [1, 2, 5]
