"""The four dashboard reports and their parts, rolled up from the master or from single transactions.

Money stays exact (decimal) through every sum and is converted to double only
in the output; averages are total over count, never averages of averages.

Expressions are given as text: a live dashboard builds its reports anew after
every micro-batch, and a column built call by call takes milliseconds a call.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.ordering import report_position, with_position

# grouping_id() bits for grouping sets over (hour, txn_type): a set keeps its
# own column (bit 0) and aggregates the other (bit 1).
_BY_HOUR, _BY_TYPE, _OVERALL = 1, 2, 3


def _headline_parts(master: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Per ``keys``: overall sums plus per-hour and per-type counts, from one row per hour and type."""
    fine = master.groupBy(*keys, "hour", "txn_type").agg(
        F.expr("sum(total_amount) AS total_amount"), F.expr("sum(txn_count) AS txn_count"),
        F.expr("max(max_amount) AS max_amount"), F.expr("min(min_amount) AS min_amount"))
    sets = [[*keys, "hour"], [*keys, "txn_type"], [*keys]]
    return fine.groupingSets(sets, *keys, "hour", "txn_type").agg(
        F.expr("grouping_id() AS _set"),
        F.expr("sum(total_amount) AS _total"),
        F.expr("sum(txn_count) AS _count"),
        F.expr("max(max_amount) AS _max"),
        F.expr("min(min_amount) AS _min"),
    )


def _top(key: str, set_id: int, name: str) -> Column:
    """Key with the largest count in its grouping set; ties to the smallest key."""
    return F.expr(f"min_by({key}, struct(-_count, {key})) FILTER (WHERE _set = {set_id} AND {key} IS NOT NULL) AS {name}")


def _overall(aggregate: str, name: str) -> Column:
    return F.expr(f"{aggregate} FILTER (WHERE _set = {_OVERALL}) AS {name}")


def headline(master: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """One row, or one per ``keys``: exact total, count, extremes, average, peak hour and top type.

    ``total_amount`` stays decimal here; ``txn_count`` is 0 and the money
    columns null when the master is empty.
    """
    row = _headline_parts(master, keys).groupBy(*keys).agg(
        _overall("sum(_total)", "total_amount"),
        _overall("sum(_count)", "_counted"),
        _overall("max(_max)", "max_amount"),
        _overall("min(_min)", "min_amount"),
        _top("hour", _BY_HOUR, "peak_hour"),
        _top("txn_type", _BY_TYPE, "top_type"),
    )
    return row.selectExpr(
        *(f"`{key}`" for key in keys), "total_amount", "coalesce(_counted, 0L) AS txn_count", "max_amount", "min_amount", "peak_hour",
        "top_type", "coalesce(try_divide(CAST(total_amount AS double), _counted), 0D) AS avg_amount")


def grand_totals(master: DataFrame) -> DataFrame:
    return headline(master).select(F.col("total_amount").cast("double").alias("total_amount"), "txn_count")


def average_ticket(master: DataFrame) -> DataFrame:
    return headline(master).select("avg_amount")


def amount_extremes(master: DataFrame) -> DataFrame:
    return headline(master).select(F.col("max_amount").cast("double").alias("max_amount"),
                                   F.col("min_amount").cast("double").alias("min_amount"))


def peak_hour(master: DataFrame) -> DataFrame:
    by_hour = master.where(F.col("hour").isNotNull()).groupBy("hour").agg(F.sum("txn_count").alias("_count"))
    return by_hour.agg(F.min_by("hour", F.struct(-F.col("_count"), F.col("hour"))).alias("peak_hour"))


def top_type(master: DataFrame) -> DataFrame:
    by_type = (master.where(F.col("txn_type").isNotNull()).groupBy("txn_type")
               .agg(F.sum("txn_count").alias("_count")))
    return by_type.agg(F.min_by("txn_type", F.struct(-F.col("_count"), F.col("txn_type"))).alias("top_type"))


def kpi_summary(master: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """The headline KPI report: one row (with ``keys``, one for each), or none when nothing is counted."""
    return headline(master, keys).where("txn_count > 0").selectExpr(
        *(f"`{key}`" for key in keys),
        "CAST(total_amount AS double) AS total_amount",
        "txn_count",
        "avg_amount",
        "CAST(max_amount AS double) AS max_amount",
        "CAST(min_amount AS double) AS min_amount",
        "peak_hour",
        "top_type",
    )


def monthly_summary(master: DataFrame) -> DataFrame:
    """Per month: exact total as double, count, and total over count (null for 0)."""
    by_month = master.groupBy("month").agg(F.expr("sum(total_amount) AS _total"), F.expr("sum(txn_count) AS txn_count"))
    return by_month.selectExpr("month", "CAST(_total AS double) AS total_amount", "txn_count",
                               "try_divide(CAST(_total AS double), txn_count) AS avg_amount")


def _institution_exact(master: DataFrame) -> DataFrame:
    return master.where("institution IS NOT NULL").groupBy("institution").agg(F.expr("sum(total_amount) AS _total"))


def institution_totals(master: DataFrame) -> DataFrame:
    """Per non-null institution, compared exactly: total valid amount as double."""
    return _institution_exact(master).select("institution", F.col("_total").cast("double").alias("total_amount"))


def hourly_distribution(master: DataFrame) -> DataFrame:
    """Per non-null hour over all dates: count and exact total as double."""
    by_hour = (master.where("hour IS NOT NULL").groupBy("hour")
               .agg(F.expr("sum(txn_count) AS txn_count"), F.expr("sum(total_amount) AS _total")))
    return by_hour.selectExpr("hour", "txn_count", "CAST(_total AS double) AS total_amount")


def institution_ranking(master: DataFrame) -> DataFrame:
    """All institutions, largest exact total first; ties by name in code-point order."""
    ranked = with_position(_institution_exact(master), [F.col("_total").desc(), F.col("institution").asc()])
    return ranked.select(report_position(), "institution", F.col("_total").cast("double").alias("total_amount"))


def hourly_series(master: DataFrame) -> DataFrame:
    """The hour distribution in ascending hour order, gaps not filled."""
    return with_position(hourly_distribution(master), [F.col("hour").asc()]).select(
        report_position(), "hour", "txn_count", "total_amount")


def monthly_series(master: DataFrame) -> DataFrame:
    """The monthly summary in calendar order ('yyyy-MM' text order), gaps not filled."""
    return with_position(monthly_summary(master), [F.col("month").asc()]).select(
        report_position(), "month", "total_amount", "txn_count", "avg_amount")


def all_reports(master: DataFrame) -> dict[str, DataFrame]:
    """The four published reports, each sorted in its display order.

    Published files carry row order, not positions.  Each report is one file,
    so its rows are sorted inside the one partition that writes it.
    """
    ranking = _institution_exact(master).repartition(1).sortWithinPartitions(F.desc("_total"), "institution")
    return {
        "kpis": kpi_summary(master),
        "month": monthly_summary(master).repartition(1).sortWithinPartitions("month"),
        "institution": ranking.selectExpr("institution", "CAST(_total AS double) AS total_amount"),
        "hour": hourly_distribution(master).repartition(1).sortWithinPartitions("hour"),
    }
