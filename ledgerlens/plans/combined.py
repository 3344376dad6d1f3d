"""Queries across the three sources: typed table, feed lines and statement files."""

from __future__ import annotations

from ledgerlens.operators import reports
from ledgerlens.operators.comparisons import reconcile
from ledgerlens.operators.master import master_aggregate, single_transactions
from ledgerlens.operators.validate import validation_counts
from ledgerlens.plans.inputs import (
    all_sources_valid, feed_typed, feed_valid, ledger_typed, ledger_valid, typed_records,
)


def validation_report(spark, base_dir):
    """Per source: records offered, kept, and dropped for amount, date or both."""
    typed = validation_counts(typed_records(spark, base_dir), "txn_records")
    feed = validation_counts(feed_typed(spark, base_dir), "wire_feed")
    ledger = validation_counts(ledger_typed(spark, base_dir), "ledger_lines")
    return typed.unionByName(feed).unionByName(ledger)


def combined_master(spark, base_dir):
    """One master aggregate over the valid rows of all three sources."""
    return master_aggregate(all_sources_valid(spark, base_dir))


def combined_kpi_summary(spark, base_dir):
    """The headline KPI row over all three sources together."""
    return reports.kpi_summary(single_transactions(all_sources_valid(spark, base_dir)))


def feed_statement_reconciliation(spark, base_dir):
    """Where the live feed and the statement files disagree, per month and institution."""
    return reconcile(feed_valid(spark, base_dir), ledger_valid(spark, base_dir))
