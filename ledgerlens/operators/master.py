"""The master aggregate: every report is a roll-up of it.

Sum, count, max and min are mergeable, so one fine-grained aggregate per
(month, institution, type, hour) serves all reports, merges across sources
and micro-batches, and is skew-proof: Spark combines each key map-side before
the shuffle, so a key holding a third of all rows ships one partial row per
task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.schemas import MASTER_KEYS, TOTAL

TXN_COLUMNS = ["txn_id", "amount", "month", "hour", "institution", "txn_type"]


def master_aggregate(valid: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """Per-group exact total, count of non-null ids, largest and smallest amount.

    A null key is a group of its own, '' an ordinary value, and keys compare
    exactly (case, blanks and Unicode form make different groups).  Columns
    named in ``within`` split the groups further.
    """
    return valid.groupBy(*within, *MASTER_KEYS).agg(
        F.sum("amount").alias("total_amount"),
        F.count("txn_id").alias("txn_count"),
        F.max("amount").alias("max_amount"),
        F.min("amount").alias("min_amount"),
    )


def single_transactions(valid: DataFrame) -> DataFrame:
    """Valid rows in the master's columns, each a group of one.

    A report that is wanted alone is computed from these: one shuffle on its
    own key, where the master's finer groups would hardly shrink the data.
    """
    return valid.select(*MASTER_KEYS, F.col("amount").alias("total_amount"),
                        F.col("txn_id").isNotNull().cast("long").alias("txn_count"),
                        F.col("amount").alias("max_amount"), F.col("amount").alias("min_amount"))


def merge_masters(*masters: DataFrame) -> DataFrame:
    """Fold several masters into one, as if their rows had been aggregated together.

    Groups present in several inputs add their totals and counts and keep the
    larger maximum and smaller minimum; null keys match each other.
    """
    both = reduce(DataFrame.unionByName, masters)
    return both.groupBy(*MASTER_KEYS).agg(
        F.sum("total_amount").cast(TOTAL).alias("total_amount"),
        F.sum("txn_count").alias("txn_count"),
        F.max("max_amount").alias("max_amount"),
        F.min("min_amount").alias("min_amount"),
    )


def group_count(master: DataFrame) -> DataFrame:
    """One row: the number of master groups (not transactions)."""
    return master.agg(F.count(F.lit(1)).alias("group_count"))
