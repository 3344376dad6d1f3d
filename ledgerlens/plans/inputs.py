"""Valid transactions of each source, in one shared column layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from ledgerlens.operators.master import TXN_COLUMNS
from ledgerlens.operators.parse import typed_fields
from ledgerlens.operators.validate import filter_valid, keep_valid
from ledgerlens.sources.ledger import ledger_records
from ledgerlens.sources.wire import split_feed_lines
from ledgerlens.tables import load_table

TYPED_COLUMNS = ["txn_id", "amount", "txn_date", "hour", "institution", "txn_type"]


def typed_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table(spark, base_dir, "txn_records", TYPED_COLUMNS)


def typed_valid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid rows of the typed table with their month."""
    return filter_valid(typed_records(spark, base_dir))


def feed_typed(spark: SparkSession, base_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every feed line typed: ``<keep>`` plus transaction columns, nulls where unreadable.

    Only ``value`` and the ``keep`` columns are read.
    """
    feed = load_table(spark, base_dir, "wire_feed", list(dict.fromkeys(["value", *keep])))
    return typed_fields(split_feed_lines(feed, keep=keep), keep=keep, brazilian_amounts=False)


def feed_valid(spark: SparkSession, base_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return keep_valid(feed_typed(spark, base_dir, keep=keep))


def ledger_typed(spark: SparkSession, base_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every statement record typed: ``file_id, line_no, <keep>`` plus transaction columns."""
    lines = load_table(spark, base_dir, "ledger_lines", ["file_id", "line_no", "line", *keep])
    records = ledger_records(lines, keep=keep)
    return typed_fields(records, keep=("file_id", "line_no", *keep), brazilian_amounts=True)


def ledger_valid(spark: SparkSession, base_dir: str) -> DataFrame:
    return keep_valid(ledger_typed(spark, base_dir))


def all_sources_valid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid transactions of the three sources taken together, no cross-source matching."""
    parts = [typed_valid(spark, base_dir), feed_valid(spark, base_dir), ledger_valid(spark, base_dir)]
    selected = [p.select(*TXN_COLUMNS) for p in parts]
    return selected[0].unionByName(selected[1]).unionByName(selected[2])

