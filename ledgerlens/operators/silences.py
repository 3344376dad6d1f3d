"""The longest time each sender of a feed stayed silent."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _gap(start: str, end: str):
    """A silence as a struct whose greatest value is the longest one, the earliest of equals."""
    start_us, end_us = F.unix_micros(start), F.unix_micros(end)
    return F.when(F.col(end).isNotNull(), F.struct((end_us - start_us).alias("length"), (-start_us).alias("early"),
                                                   F.col(start).alias("start"), F.col(end).alias("end")))


def longest_silences(lines: DataFrame) -> DataFrame:
    """Per non-null ``institution``: its lines and its longest silence by ``received_at``.

    A silence runs from one line to the next, or from the last one to the
    newest line of all.  Lines are first reduced to distinct moments, then
    each hour to its first and last moment and its longest inner silence, so
    an institution that sends a third of all lines is shared out by hours.
    """
    newest = lines.agg(F.max("received_at").alias("newest"))
    moments = (lines.where(F.col("institution").isNotNull()).groupBy("institution", "received_at")
               .agg(F.count(F.lit(1)).alias("lines")).withColumn("hour", F.date_trunc("hour", "received_at")))
    inside = moments.withColumn("next", F.lead("received_at").over(
        Window.partitionBy("institution", "hour").orderBy("received_at")))
    hours = inside.groupBy("institution", "hour").agg(
        F.sum("lines").alias("lines"), F.min("received_at").alias("first"), F.max("received_at").alias("last"),
        F.max(_gap("received_at", "next")).alias("inner"))
    between = hours.withColumn("next", F.lead("first").over(Window.partitionBy("institution").orderBy("hour")))
    longest = between.groupBy("institution").agg(
        F.sum("lines").alias("line_count"), F.max("last").alias("last"),
        F.max(F.greatest("inner", _gap("last", "next"))).alias("past")).withColumn("newest", newest.scalar())
    return (longest.withColumn("_g", F.greatest("past", _gap("last", "newest")))
            .select("institution", "line_count", F.col("_g.start").alias("silence_start"), F.col("_g.end").alias("silence_end"),
                    F.floor(F.col("_g.length") / 1_000_000).cast("long").alias("silence_seconds"),
                    (F.col("last") < F.col("_g.end")).alias("ongoing")))
