"""Physical plans: no Python UDFs, pruned scans with pushed filters, map-side aggregation."""

import re

from ledgerlens.plans import ledger, typed, wire
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation(spark):
    for df in (typed.typed_kpi_summary(spark, data_dir("sf0.001")), wire.feed_kpi_summary(spark, data_dir("sf0.001")),
               ledger.statement_master(spark, data_dir("sf0.001"))):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_typed_scan_is_pruned_and_filtered(spark):
    plan = _plan(typed.typed_master(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(amount), IsNotNull(txn_date)]" in plan
    assert "ReadSchema: struct<txn_id:string,amount:decimal(18,2),txn_date:date,hour:int,institution:string," \
           "txn_type:string>" in plan


def test_master_aggregates_map_side(spark):
    plan = _plan(typed.typed_master(spark, data_dir("sf0.001")))
    assert plan.count("HashAggregate") >= 2 and "partial_sum" in plan


def test_feed_scan_reads_only_the_line(spark):
    plan = _plan(wire.feed_kpi_summary(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<value:string>" in plan


def test_each_line_is_parsed_once(spark):
    plan = _plan(ledger.statement_master(spark, data_dir("sf0.001")))
    assert plan.count("from_csv(") == 1
    feed = _plan(wire.feed_master(spark, data_dir("sf0.001")))
    assert feed.count("split(value") == 1


def test_single_reports_shuffle_on_their_own_key(spark):
    plan = _plan(typed.typed_monthly_summary(spark, data_dir("sf0.001")))
    assert plan.count("Exchange hashpartitioning(month") == 1 and plan.count("Exchange") == 1


def test_kpi_row_needs_no_join(spark):
    plan = _plan(typed.typed_kpi_summary(spark, data_dir("sf0.001")))
    assert "Join" not in plan and "Expand" in plan
