"""Incremental load: add newly landed statement files to a stored master."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.validate import keep_valid
from ledgerlens.plans.inputs import ledger_typed
from ledgerlens.sources import master_table
from ledgerlens.tables import load_table, scratch_dir


def merge_landed_files(spark: SparkSession, base_dir: str, table_dir: str, since=None, until=None) -> None:
    """Add the statement files modified in ``[since, until)`` to the master table.

    Files that the table already holds change nothing, so windows may overlap.
    """
    typed = ledger_typed(spark, base_dir, keep=("modified_at",))
    if since is not None:
        typed = typed.where(F.col("modified_at") >= F.lit(since))
    if until is not None:
        typed = typed.where(F.col("modified_at") < F.lit(until))
    master_table.add_transactions(keep_valid(typed), table_dir, F.format_string("statement-file/%d", "file_id"))


def landing_times(spark: SparkSession, base_dir: str, loads: int) -> list:
    """Modification times that divide the statement files into about ``loads`` equal loads."""
    files = load_table(spark, base_dir, "ledger_lines", ["modified_at"])
    shares = [i / loads for i in range(1, loads)]
    return files.agg(F.percentile_approx("modified_at", shares).alias("times")).first().times or []


def incremental_master(spark: SparkSession, base_dir: str, table_dir: str | None = None) -> DataFrame:
    """Load the older half of the statement files, then merge the newer half (twice).

    The cutoff is the median modification time; the stored master after the
    merges equals the master of all files whatever the cutoff, and the second
    merge of the same files changes nothing.
    """
    table = table_dir or scratch_dir(spark, "master-table")
    cutoff = next(iter(landing_times(spark, base_dir, 2)), None)
    merge_landed_files(spark, base_dir, table, until=cutoff)
    master_table.fold_changes(spark, table)
    merge_landed_files(spark, base_dir, table, since=cutoff)
    merge_landed_files(spark, base_dir, table, since=cutoff)
    return master_table.read_master(spark, table)
