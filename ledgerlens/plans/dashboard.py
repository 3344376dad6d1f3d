"""Batch dashboard jobs: validate, aggregate, publish four reports as one snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators.master import master_aggregate
from ledgerlens.operators.reports import all_reports
from ledgerlens.plans.inputs import ledger_valid, typed_valid
from ledgerlens.sinks import write_table
from ledgerlens.sources.snapshots import (
    attempt_path, is_published, new_attempt, publish_reports, read_report, report_row_counts,
)
from ledgerlens.tables import scratch_dir


def publish_dashboard(valid: DataFrame, out_dir: str, batch_id: int = 0) -> DataFrame:
    """Write the master table and the four reports of ``valid`` rows; return the KPI report.

    The master is stored first, inside the publish attempt's folder, and the
    reports are rolled up from the stored table, so the raw input is read once
    and the reports survive executor loss without recomputing the scan.  A
    batch already published is returned as it is.
    """
    spark = valid.sparkSession
    snapshots = f"{out_dir}/snapshots"
    if not is_published(spark, snapshots, batch_id):
        attempt = new_attempt()
        master = write_table(master_aggregate(valid), f"{attempt_path(snapshots, batch_id, attempt)}/master")
        publish_reports(all_reports(master), snapshots, batch_id, group_count=master.count(), attempt=attempt)
    return read_report(spark, snapshots, batch_id, "kpis")


def typed_dashboard(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Dashboard of the typed ledger table, published as one committed snapshot."""
    return publish_dashboard(typed_valid(spark, base_dir), out_dir or scratch_dir(spark, "typed-dashboard"))


def statement_dashboard(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Dashboard of the statement files, published as one committed snapshot."""
    return publish_dashboard(ledger_valid(spark, base_dir), out_dir or scratch_dir(spark, "ledger-dashboard"))


def typed_snapshot_rows(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                        batch_id: int = 0) -> DataFrame:
    """Publish the typed table's reports as batch ``batch_id`` (twice, to show a
    rewrite keeps one copy) and return each report's data-row count."""
    out = out_dir or scratch_dir(spark, "typed-snapshots")
    master = write_table(master_aggregate(typed_valid(spark, base_dir)), f"{out}/master")
    reports = all_reports(master)
    publish_reports(reports, f"{out}/snapshots", batch_id, group_count=master.count())
    publish_reports(reports, f"{out}/snapshots", batch_id, group_count=master.count())
    return report_row_counts(spark, f"{out}/snapshots", batch_id)
