"""Data-quality views: how names and files split or spoil the reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.validate import rejection_reason


def loose_name(name: Column) -> Column:
    """A name compared loosely: case, surrounding blanks and Unicode form ignored.

    The ``UNICODE`` collation compares composed and decomposed accents as
    equal while keeping different accents apart.
    """
    return F.collate(F.lower(F.trim(name)), "UNICODE")


def name_variants(master: DataFrame) -> DataFrame:
    """Institution names that differ only loosely, one row per exact spelling.

    ``canonical`` is the spelling with the most transactions in its group
    (ties to the smallest in code-point order); only groups with at least
    two spellings appear.  Both steps are aggregates, so one spelling
    holding most rows is combined map-side.
    """
    names = (master.where(F.col("institution").isNotNull()).groupBy("institution")
             .agg(F.sum("txn_count").alias("txn_count"), F.sum("total_amount").alias("_total"))
             .withColumn("_key", loose_name(F.col("institution"))))
    groups = names.groupBy("_key").agg(
        F.min_by("institution", F.struct(-F.col("txn_count"), F.col("institution"))).alias("canonical"),
        F.count(F.lit(1)).alias("variant_count"),
    ).where(F.col("variant_count") > 1)
    return names.join(groups, "_key").select(
        "canonical", "institution", "txn_count", F.col("_total").cast("double").alias("total_amount"),
        "variant_count")


def file_quality(lines: DataFrame, typed_records: DataFrame) -> DataFrame:
    """Per statement file: lines, records, and records kept or dropped per reason.

    ``lines`` has one row per physical line (``file_id, file_name,
    modified_at``); ``typed_records`` one row per parsed record with its
    ``file_id``.  A file holding only its header appears with zero records.
    """
    files = lines.groupBy("file_id").agg(
        F.max("file_name").alias("file_name"), F.max("modified_at").alias("modified_at"),
        F.count(F.lit(1)).alias("lines"))
    reason = rejection_reason()
    stats = typed_records.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(reason.isNull()).alias("valid"),
        F.count_if(reason == "amount").alias("bad_amount"),
        F.count_if(reason == "date").alias("bad_date"),
        F.count_if(reason == "amount_and_date").alias("bad_both"),
    )
    counts = ["records", "valid", "bad_amount", "bad_date", "bad_both"]
    return files.join(stats, "file_id", "left").select(
        "file_id", "file_name", "modified_at", "lines",
        *[F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c) for c in counts])


def _month_index(date: Column) -> Column:
    return F.year(date) * 12 + F.month(date)


def utc_date(ts: Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def arrival_lag(valid: DataFrame) -> DataFrame:
    """Per arrival month: valid lines, lines booked into earlier or later months, longest lag.

    ``valid`` holds valid transactions with ``txn_date`` and ``received_at``.
    A late line updates a month that was already published; the longest lag
    says how far back such updates reach.
    """
    arrived = utc_date(F.col("received_at"))
    lag = _month_index(arrived) - _month_index(F.col("txn_date"))
    tagged = valid.select(F.date_format(arrived, "yyyy-MM").alias("arrival_month"), lag.alias("_lag"))
    return tagged.groupBy("arrival_month").agg(
        F.count(F.lit(1)).alias("valid_lines"),
        F.count_if(F.col("_lag") > 0).alias("late_lines"),
        F.count_if(F.col("_lag") < 0).alias("future_lines"),
        F.max("_lag").cast("int").alias("max_lag_months"),
    )
