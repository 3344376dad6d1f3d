"""Tables that a feed is loaded into: each line once, each source once, each hour on its own clock."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerlens.sources.ledger import ledger_records, read_ledger_files
from ledgerlens.sources.transaction_store import load_source, store_overview, stored_transactions
from ledgerlens.sources.wire import stream_feed_lines
from ledgerlens.streaming.activity import hourly_activity
from ledgerlens.streaming.load_once import loaded_transactions, start_load_once

GOOD = "1;10.00;05/01/2024;09:00;Banco;PIX"


def land(spark, folder, values):
    spark.createDataFrame([(v,) for v in values], "value string").coalesce(1).write.mode("append").parquet(folder)


def test_retransmissions_are_loaded_once_also_after_a_restart(spark, scratch):
    feed, table, state = f"{scratch}/feed", f"{scratch}/table", f"{scratch}/state"
    assert loaded_transactions(spark, table).count() == 0

    def run():
        start_load_once(stream_feed_lines(spark, feed, "parquet", max_files_per_trigger=1), table, state).awaitTermination()
        return sorted(r.value for r in loaded_transactions(spark, table).collect())

    first = [GOOD, GOOD, "bad", GOOD + ";more", GOOD.lower()]
    land(spark, feed, first)
    land(spark, feed, [GOOD, ""])
    assert run() == sorted({GOOD, GOOD + ";more", GOOD.lower()})
    land(spark, feed, first + ["2" + GOOD[1:]])
    assert run() == sorted({GOOD, GOOD + ";more", GOOD.lower(), "2" + GOOD[1:]})
    assert run() == sorted({GOOD, GOOD + ";more", GOOD.lower(), "2" + GOOD[1:]})


def test_loading_a_source_again_replaces_its_rows(spark, scratch):
    rows = [("", 1, "2024-01-31", None, "A"), (None, 2, "2024-02-01", 9, ""), (None, 2, "2024-02-01", 9, ""), ("x", 3, "2024-02-02", 9, None)]
    valid = spark.createDataFrame(rows, "txn_id string, cents int, day string, hour int, institution string").selectExpr(
        "txn_id", "CAST(cents AS DECIMAL(18,2)) AS amount", "CAST(day AS DATE) AS txn_date", "hour", "institution",
        "'PIX' AS txn_type", "substring(day, 1, 7) AS month")
    assert stored_transactions(spark, scratch).count() == 0
    for source in ("feed", "files", "feed"):
        load_source(valid, scratch, source)
    load_source(valid.where("month = '2024-01'"), scratch, "files")
    load_source(valid.limit(0), scratch, "none")
    stored = stored_transactions(spark, scratch)
    assert {(r.month, r.source, r.row_count, int(r.total_amount), r.institutions) for r in store_overview(stored).collect()} == {
        ("2024-01", "feed", 1, 1, 1), ("2024-02", "feed", 3, 7, 1), ("2024-01", "files", 1, 1, 1)}
    assert {r.txn_id for r in stored.where("source = 'feed'").collect()} == {"", None, "x"}
    plan = stored.where("month = '2024-02'")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in plan.replace("\n", " ")


def test_hours_follow_utc_in_any_session_time_zone(spark):
    lines = [(GOOD, "2024-01-05 10:00:00"), (GOOD, "2024-01-05 10:59:59.999"), ("bad", "2024-01-05 10:30:00"),
             ("", "2024-01-05 11:00:00"), (GOOD, None)]
    feed = spark.createDataFrame(lines, "value string, at string").select(
        "value", F.to_timestamp(F.concat("at", F.lit("Z"))).alias("received_at"))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for other in ("UTC", "Asia/Kolkata", "America/Sao_Paulo"):
            spark.conf.set("spark.sql.session.timeZone", other)
            got = hourly_activity(feed).select(F.unix_timestamp("arrival_hour").alias("at"), "line_count", "rejected_count",
                                               F.col("total_amount").cast("string").alias("total")).collect()
            hour = int(dt.datetime(2024, 1, 5, 10, tzinfo=dt.timezone.utc).timestamp())
            assert {tuple(r) for r in got} == {(hour, 3, 1, "20.00"), (hour + 3600, 1, 1, "0.00")}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_statement_files_keep_control_characters(spark, scratch):
    # Made up for the test: deliberately damaged fields.
    lines = ["id,valor,data,hora,instituicao,tipo", "1,\"1,00\",05/01/2024,09:00,Ban\x01co,PIX", "\x002,2,05/01/2024,09:00,A,TED"]
    with open(f"{scratch}/one.csv", "w", encoding="utf-8") as file:
        file.write("\n".join(lines) + "\n")
    got = {(r.txn_id, r.institution, r.txn_type) for r in read_ledger_files(spark, scratch).collect()}
    table = spark.createDataFrame([(1, n, line) for n, line in enumerate(lines)], "file_id long, line_no int, line string")
    assert got == {(r.txn_id, r.institution, r.txn_type) for r in ledger_records(table).collect()}
    assert ("1", "Ban\x01co", "PIX") in got
