"""The three sources' valid transactions in one stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.plans.inputs import feed_valid, ledger_valid, typed_valid
from ledgerlens.sources.transaction_store import load_source, store_overview, stored_transactions
from ledgerlens.tables import scratch_dir

SOURCES = {"txn_records": typed_valid, "wire_feed": feed_valid, "ledger_lines": ledger_valid}


def load_transactions(spark: SparkSession, base_dir: str, table_dir: str, sources=tuple(SOURCES)) -> None:
    """Store the valid transactions of the named tables, each in place of its earlier rows."""
    for source in sources:
        load_source(SOURCES[source](spark, base_dir), table_dir, source)


def transaction_store(spark: SparkSession, base_dir: str, table_dir: str | None = None) -> DataFrame:
    """Load all sources, then the feed once more, and describe what the stored table holds per month and source."""
    table = table_dir or scratch_dir(spark, "transaction-store")
    load_transactions(spark, base_dir, table)
    load_transactions(spark, base_dir, table, ["wire_feed"])
    return store_overview(stored_transactions(spark, table))
