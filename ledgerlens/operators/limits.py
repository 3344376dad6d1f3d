"""The amount that nearly no transaction of an institution exceeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: One amount in so many may lie above an institution's usual limit.
ONE_IN = 1000
# Amounts of one class differ by about half a percent.
CLASSES = 200


def _amount_class() -> Column:
    """A number that never falls as amounts grow, with at most some 15,000 values."""
    amount = F.col("amount").cast("double")
    return F.floor(F.signum(amount) * F.log1p(F.abs(amount)) * CLASSES)


def _above(order: str) -> Column:
    """How many amounts of the institution lie in rows above this one."""
    return F.sum("n").over(Window.partitionBy("institution").orderBy(F.desc(order))) - F.col("n")


def usual_limits(valid: DataFrame, one_in: int = ONE_IN) -> DataFrame:
    """Per institution the smallest of its amounts that at most one in ``one_in`` exceeds.

    Repeated amounts count each time; null institutions have no limit.  The
    result is exact.  Amounts are first counted by class, which tells the one
    class that holds the limit; only the amounts in it are then put in order.
    """
    amounts = valid.where(F.col("institution").isNotNull()).select("institution", "amount", _amount_class().alias("class"))
    classes = amounts.groupBy("institution", "class").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("institution"))
    # So many amounts may be exceeded upwards; the next one down is the limit.
    placed = classes.withColumns({"above": _above("class"), "allowed": F.floor(total / one_in)})
    holding = placed.where(F.col("allowed").between(F.col("above"), F.col("above") + F.col("n") - 1)).select(
        "institution", "class", (F.col("allowed") - F.col("above")).alias("left"))
    inside = amounts.join(holding, ["institution", "class"]).groupBy("institution", "amount", "left").agg(F.count(F.lit(1)).alias("n"))
    ordered = inside.withColumn("above", _above("amount"))
    return (ordered.where(F.col("left").between(F.col("above"), F.col("above") + F.col("n") - 1))
            .select("institution", F.col("amount").alias("usual_limit")))
