"""Queries over statement files stored one row per line in ``ledger_lines``."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import reports
from ledgerlens.operators.master import master_aggregate, single_transactions
from ledgerlens.operators.ordering import with_position
from ledgerlens.operators.quality import file_quality
from ledgerlens.operators.validate import keep_rejected
from ledgerlens.plans.inputs import ledger_typed, ledger_valid
from ledgerlens.sinks import append_table, write_table
from ledgerlens.sources.ledger import encode_wire, ledger_records, normalized_amounts, record_lines
from ledgerlens.tables import load_table, scratch_dir

TYPED_LAYOUT = ["file_id", "line_no", "txn_id", "amount", "txn_date", "hour", "institution", "txn_type"]


def _records(spark: SparkSession, base_dir: str, keep: tuple[str, ...] = ()):
    return ledger_records(load_table(spark, base_dir, "ledger_lines", ["file_id", "line_no", "line", *keep]), keep=keep)


def statement_records(spark, base_dir):
    """Six positional text fields per record, headers and blank lines skipped."""
    return _records(spark, base_dir)


def statement_amounts(spark, base_dir):
    """Amount text of every record and its plain-decimal normalisation."""
    return normalized_amounts(_records(spark, base_dir))


def statement_wire_lines(spark, base_dir):
    """Every record encoded as a feed line, written to a table of lines."""
    return write_table(encode_wire(_records(spark, base_dir)), f"{scratch_dir(spark, 'encoded-feed')}/lines")


def statement_transactions(spark, base_dir):
    """Typed, valid transactions of the statement files, one per valid record."""
    return ledger_valid(spark, base_dir).select("file_id", "line_no", "txn_id", "amount", "txn_date", "month",
                                                "hour", "institution", "txn_type")


def load_statements_typed(spark, base_dir, table_path: str | None = None):
    """Append every record, typed, to a table in the typed layout; unreadable values null."""
    typed = ledger_typed(spark, base_dir).select(*TYPED_LAYOUT)
    return append_table(typed, table_path or scratch_dir(spark, "typed-statements"))


def statement_master(spark, base_dir):
    return master_aggregate(ledger_valid(spark, base_dir))


def statement_monthly_series(spark, base_dir):
    return reports.monthly_series(single_transactions(ledger_valid(spark, base_dir)))


def statement_institution_ranking(spark, base_dir):
    return reports.institution_ranking(single_transactions(ledger_valid(spark, base_dir)))


def statement_hourly_series(spark, base_dir):
    return reports.hourly_series(single_transactions(ledger_valid(spark, base_dir)))


def rejected_statement_rows(spark, base_dir):
    """Records parsing drops, with origin, stored text and reason."""
    rejected = keep_rejected(ledger_typed(spark, base_dir, keep=("line",)))
    return rejected.select("file_id", "line_no", "line", "reason")


def quarantine_statement_rows(spark, base_dir):
    """Write the dropped records to a quarantine table and return it."""
    return write_table(rejected_statement_rows(spark, base_dir), f"{scratch_dir(spark, 'quarantine-ledger')}/rows")


def replay_statements_as_feed(spark, base_dir, feed_dir: str | None = None):
    """Replay every statement file as feed lines, in file then line order.

    Order is modification time, then file name, then line number.  The lines
    are written as text into ``feed_dir`` in that order (part files follow
    the order) and returned with their 1-based ``position``.
    """
    # A sequence number taken at the scan, before any shuffle, tells identical
    # copies apart, so a group of copies too large for one task is still
    # split across range partitions.
    raw = load_table(spark, base_dir, "ledger_lines", ["file_id", "line_no", "line", "file_name", "modified_at"])
    lines = record_lines(raw.withColumn("_seq", F.monotonically_increasing_id()))
    order = [F.col("modified_at"), F.col("file_name"), F.col("line_no"), F.col("file_id"), F.col("_seq")]
    # Lines take their positions as they are and are parsed once, afterwards.
    records = ledger_records(with_position(lines, order), keep=("position",))
    positioned = encode_wire(records, keep=("position",)).select("position", "file_id", "line_no", "value")
    # Positions come range-partitioned and sorted, so part files follow replay order.
    # The feed folder must be new; nothing already there is replaced.
    target = feed_dir or f"{scratch_dir(spark, 'replayed-feed')}/lines"
    positioned.select("value").write.mode("errorifexists").text(target)
    return positioned


def statement_file_quality(spark, base_dir):
    """Per statement file: lines, records, and records kept or dropped per reason."""
    lines = load_table(spark, base_dir, "ledger_lines", ["file_id", "file_name", "modified_at"])
    return file_quality(lines, ledger_typed(spark, base_dir))
