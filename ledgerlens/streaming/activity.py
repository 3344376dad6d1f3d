"""What a live feed does hour by hour: lines arrived, lines rejected, money moved."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.parse import typed_fields
from ledgerlens.operators.validate import is_valid
from ledgerlens.schemas import TOTAL
from ledgerlens.sources.wire import split_feed_lines


def hourly_activity(lines: DataFrame) -> DataFrame:
    """``arrival_hour, line_count, rejected_count, total_amount`` of lines with ``value`` and ``received_at``.

    Hours are clock hours in UTC, whatever the session's time zone, and an
    hour begins with its first instant.  As a stream this is a running
    aggregate without a lateness limit: its state holds one row per hour, so
    every line still counts in its own hour however late it is read.  Lines
    without an arrival time are left out.
    """
    typed = typed_fields(split_feed_lines(lines, keep=("received_at",)), keep=("received_at",), brazilian_amounts=False)
    judged = typed.select("received_at", "amount", is_valid().alias("valid"))
    return judged.groupBy(F.window("received_at", "1 hour").alias("hour")).agg(
        F.count(F.lit(1)).alias("line_count"), F.count_if(~F.col("valid")).alias("rejected_count"),
        F.coalesce(F.sum(F.when(F.col("valid"), F.col("amount"))), F.lit(0)).cast(TOTAL).alias("total_amount")
    ).select(F.col("hour.start").alias("arrival_hour"), "line_count", "rejected_count", "total_amount")
