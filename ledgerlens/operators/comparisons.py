"""Reports that compare: institutions over months, filter choices side by side, feed against statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.ordering import report_position, with_position
from ledgerlens.operators.reports import kpi_summary
from ledgerlens.schemas import AMOUNT, TOTAL

PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
#: Percentiles may be off by one part in this many of a group's rows.
PERCENTILE_ACCURACY = 10_000
#: Up to here a double tells all cents apart.
LARGEST_EXACT = 90_000_000_000_000


def rank_movement(valid: DataFrame) -> DataFrame:
    """Institutions ranked by total within each month, with their change since the calendar month before.

    Without a row in that month the change is null; longer gaps are not
    bridged.
    """
    totals = (valid.where(F.col("institution").isNotNull()).groupBy("month", "institution")
              .agg(F.sum("amount").alias("total_amount")))
    ranked = with_position(totals, [F.col("total_amount").desc(), F.col("institution").asc()], partition_by=["month"])
    # One row per month, so an institution's window stays small however many transactions it has.
    history = Window.partitionBy("institution").orderBy("month")
    next_month = F.date_format(F.add_months(F.to_date(F.concat("month", F.lit("-01"))), 1), "yyyy-MM")
    before = F.lag(F.struct(next_month.alias("next"), "position", "total_amount")).over(history)
    compared = ranked.withColumn("_lag", before).withColumn(
        "_before", F.when(F.col("_lag.next") == F.col("month"), F.col("_lag")))
    return compared.select(
        "month", report_position(), "institution", "total_amount",
        F.col("_before.position").cast("int").alias("previous_position"),
        (F.col("_before.position") - F.col("position")).cast("int").alias("movement"),
        (F.col("total_amount") - F.col("_before.total_amount")).cast(TOTAL).alias("total_change"))


def kpi_choices(master: DataFrame) -> DataFrame:
    """The KPI row of every filter a reader can choose: all, a month, an institution, or both.

    ``level`` says which of ``month`` and ``institution`` name the choice; the
    other is null.  Rows without an institution count only where none is
    chosen.
    """
    none = F.lit(None).cast("string")

    def choice(level: str, month, institution):
        return F.struct(F.lit(level).alias("level"), month.alias("month"), institution.alias("institution"))

    month, institution = F.col("month"), F.col("institution")
    choices = F.array(choice("all", none, none), choice("month", month, none),
                      choice("institution", none, institution), choice("month_institution", month, institution))
    offered = F.when(institution.isNull(), F.slice(choices, 1, 2)).otherwise(choices)
    rows = master.select(F.explode(offered).alias("choice"), "hour", "txn_type", "total_amount", "txn_count",
                         "max_amount", "min_amount").select("choice.*", "*").drop("choice")
    return kpi_summary(rows, keys=("level", "month", "institution"))


def ticket_percentiles(valid: DataFrame) -> DataFrame:
    """Median and high amounts per month and non-null type, each one of the group's own amounts.

    Percentiles are found in floating point, which holds every cent up to 90
    trillion.  Groups with larger amounts are read once more, for the amount
    behind the number found.
    """
    typed = valid.where(F.col("txn_type").isNotNull()).select("month", "txn_type", "amount")
    shares = F.array(*map(F.lit, PERCENTILES.values()))
    value = F.col("amount").cast("double")
    found = typed.groupBy("month", "txn_type").agg(
        F.count(F.lit(1)).alias("row_count"), F.max(F.abs("amount")).alias("_largest"),
        F.percentile_approx(value, shares, F.lit(PERCENTILE_ACCURACY)).alias("_found"))
    exact = F.col("_largest") <= LARGEST_EXACT
    names = {name: F.get("_found", F.lit(n)) for n, name in enumerate(PERCENTILES)}
    plain = found.where(exact).select("month", "txn_type", "row_count", *[c.cast(AMOUNT).alias(n) for n, c in names.items()])
    keys = ["month", "txn_type"]
    huge = typed.join(found.where(~exact), keys).groupBy(*keys, "row_count").agg(
        *[F.max(F.when(value <= c, F.col("amount"))).alias(n) for n, c in names.items()])
    return plain.unionByName(huge)


def reconcile(feed: DataFrame, statements: DataFrame) -> DataFrame:
    """Counts and exact totals of both sides per month and institution, and the gaps between them.

    A null institution is a group of its own; a side without rows has zeros.
    """
    columns = ["month", "institution", "amount"]
    both = feed.select(*columns, F.lit(True).alias("_fed")).union(statements.select(*columns, F.lit(False)))

    def total(side):
        return F.coalesce(F.sum(F.when(side, F.col("amount"))), F.lit(0)).cast(TOTAL)

    fed = F.col("_fed")
    sides = both.groupBy("month", "institution").agg(
        F.count_if(fed).alias("feed_count"), F.count_if(~fed).alias("statement_count"),
        total(fed).alias("feed_total"), total(~fed).alias("statement_total"))
    return sides.select(
        "month", "institution", "feed_count", "statement_count",
        (F.col("feed_count") - F.col("statement_count")).alias("count_gap"), "feed_total", "statement_total",
        (F.col("feed_total") - F.col("statement_total")).cast(TOTAL).alias("total_gap"))
