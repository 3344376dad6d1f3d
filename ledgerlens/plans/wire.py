"""Queries over the feed table ``wire_feed``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.amounts import parse_amount
from ledgerlens.functions.dates import month_key, parse_day_first_date
from ledgerlens.functions.hours import hour_of
from ledgerlens.operators import reports
from ledgerlens.operators.master import master_aggregate, single_transactions
from ledgerlens.operators.quality import arrival_lag
from ledgerlens.operators.silences import longest_silences
from ledgerlens.operators.validate import keep_rejected
from ledgerlens.plans.inputs import feed_typed, feed_valid
from ledgerlens.sources.wire import split_feed_lines
from ledgerlens.sinks import write_table
from ledgerlens.tables import load_table, scratch_dir


def _fields(spark: SparkSession, base_dir: str) -> DataFrame:
    return split_feed_lines(load_table(spark, base_dir, "wire_feed", ["seq", "value"]))


def feed_fields(spark, base_dir):
    """Every feed line split into its six positional text fields."""
    return _fields(spark, base_dir)


def feed_amounts(spark, base_dir):
    """Amount text of every line and its exact two-decimal value."""
    return _fields(spark, base_dir).select("seq", "amount_text", parse_amount(F.col("amount_text")).alias("amount"))


def feed_dates(spark, base_dir):
    """Date text of every line, its strict day-first date and month."""
    dated = _fields(spark, base_dir).select(
        "seq", "date_text", parse_day_first_date(F.col("date_text")).alias("txn_date"))
    return dated.withColumn("month", month_key(F.col("txn_date")))


def feed_hours(spark, base_dir):
    """Time text of every line and the hour before its first ':'."""
    return _fields(spark, base_dir).select("seq", "time_text", hour_of(F.col("time_text")).alias("hour"))


def feed_transactions(spark, base_dir):
    """Typed, valid transactions of the feed, one per valid line."""
    return feed_valid(spark, base_dir, keep=("seq",)).select(
        "seq", "txn_id", "amount", "txn_date", "month", "hour", "institution", "txn_type")


def feed_master(spark, base_dir):
    return master_aggregate(feed_valid(spark, base_dir))


def feed_kpi_summary(spark, base_dir):
    return reports.kpi_summary(single_transactions(feed_valid(spark, base_dir)))


def feed_monthly_series(spark, base_dir):
    return reports.monthly_series(single_transactions(feed_valid(spark, base_dir)))


def feed_institution_ranking(spark, base_dir):
    return reports.institution_ranking(single_transactions(feed_valid(spark, base_dir)))


def feed_hourly_series(spark, base_dir):
    return reports.hourly_series(single_transactions(feed_valid(spark, base_dir)))


def rejected_feed_rows(spark, base_dir):
    """Feed lines parsing drops, unchanged, each with the reason it was dropped."""
    rejected = keep_rejected(feed_typed(spark, base_dir, keep=("seq", "value")))
    return rejected.select("seq", "value", "reason")


def quarantine_feed_lines(spark, base_dir):
    """Write the dropped feed lines to a quarantine table and return it."""
    return write_table(rejected_feed_rows(spark, base_dir), f"{scratch_dir(spark, 'quarantine-feed')}/rows")


def feed_arrival_lag(spark, base_dir):
    """Per arrival month: valid lines, how many book into earlier or later months, longest lag."""
    return arrival_lag(feed_valid(spark, base_dir, keep=("received_at",)))


def feed_silences(spark, base_dir):
    """Per institution: its lines, valid or not, and the longest time it sent none."""
    feed = load_table(spark, base_dir, "wire_feed", ["value", "received_at"])
    return longest_silences(split_feed_lines(feed, keep=("received_at",)).select("institution", "received_at"))
