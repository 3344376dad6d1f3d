"""Bring back transactions from the rejected lines of the feed and the statement files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.recovery import read_leniently
from ledgerlens.operators.validate import is_valid
from ledgerlens.plans.ledger import rejected_statement_rows
from ledgerlens.plans.wire import rejected_feed_rows
from ledgerlens.schemas import TRANSACTION
from ledgerlens.sinks import write_table
from ledgerlens.sources.ledger import ledger_records
from ledgerlens.sources.wire import split_feed_lines
from ledgerlens.tables import scratch_dir


def reread_rejected_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every rejected line of both sources with ``source``, ``line`` and its leniently read transaction."""
    feed = split_feed_lines(rejected_feed_rows(spark, base_dir).withColumn("line", F.col("value")), keep=("line",))
    statements = ledger_records(rejected_statement_rows(spark, base_dir), keep=("line",))
    parts = [read_leniently(records, ("line",), brazilian).select(F.lit(source).alias("source"), "line", *TRANSACTION.fieldNames())
             for source, records, brazilian in (("wire_feed", feed, False), ("ledger_lines", statements, True))]
    return parts[0].unionByName(parts[1])


def recover_rejected_lines(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store recovered transactions and the lines still unreadable; return what became of each line.

    ``<out>/reread`` holds every line, ``<out>/transactions`` the recovered
    ones in the layout of the typed table, ``<out>/quarantine`` the rest.
    """
    out = (out_dir or scratch_dir(spark, "recovered-lines")).rstrip("/")
    lines = write_table(reread_rejected_lines(spark, base_dir), f"{out}/reread")
    write_table(lines.where(is_valid()).select(*TRANSACTION.fieldNames()), f"{out}/transactions")
    write_table(lines.where(~is_valid()).select("source", "line"), f"{out}/quarantine")
    return lines.select("source", "line", "amount", "txn_date", is_valid().alias("recovered"))
