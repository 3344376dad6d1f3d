"""Queries over the typed ledger table ``txn_records``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.dates import month_key
from ledgerlens.operators import comparisons, reports
from ledgerlens.operators.display import kpi_cards_of, ranking_labels_of
from ledgerlens.operators.master import group_count, master_aggregate, single_transactions
from ledgerlens.operators.quality import name_variants
from ledgerlens.plans.inputs import typed_records, typed_valid


def typed_master(spark: SparkSession, base_dir: str) -> DataFrame:
    """Master aggregate of the typed table's valid rows."""
    return master_aggregate(typed_valid(spark, base_dir))


def filter_valid_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows with an amount and a date, unchanged, plus ``month``."""
    return typed_valid(spark, base_dir)


def booking_months(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct non-null booking date with its ``yyyy-MM`` month key."""
    dates = typed_records(spark, base_dir).select("txn_date").where(F.col("txn_date").isNotNull()).distinct()
    return dates.select("txn_date", month_key(F.col("txn_date")).alias("month"))


def typed_grand_totals(spark, base_dir):
    return reports.grand_totals(single_transactions(typed_valid(spark, base_dir)))


def typed_average_ticket(spark, base_dir):
    return reports.average_ticket(single_transactions(typed_valid(spark, base_dir)))


def typed_amount_extremes(spark, base_dir):
    return reports.amount_extremes(single_transactions(typed_valid(spark, base_dir)))


def typed_peak_hour(spark, base_dir):
    return reports.peak_hour(single_transactions(typed_valid(spark, base_dir)))


def typed_top_type(spark, base_dir):
    return reports.top_type(single_transactions(typed_valid(spark, base_dir)))


def typed_kpi_summary(spark, base_dir):
    return reports.kpi_summary(single_transactions(typed_valid(spark, base_dir)))


def typed_monthly_summary(spark, base_dir):
    return reports.monthly_summary(single_transactions(typed_valid(spark, base_dir)))


def typed_institution_totals(spark, base_dir):
    return reports.institution_totals(single_transactions(typed_valid(spark, base_dir)))


def typed_hourly_distribution(spark, base_dir):
    return reports.hourly_distribution(single_transactions(typed_valid(spark, base_dir)))


def typed_group_count(spark, base_dir):
    return group_count(typed_master(spark, base_dir))


def typed_institution_ranking(spark, base_dir):
    return reports.institution_ranking(single_transactions(typed_valid(spark, base_dir)))


def typed_hourly_series(spark, base_dir):
    return reports.hourly_series(single_transactions(typed_valid(spark, base_dir)))


def typed_monthly_series(spark, base_dir):
    return reports.monthly_series(single_transactions(typed_valid(spark, base_dir)))


def typed_kpi_cards(spark, base_dir):
    """The seven dashboard card strings of the typed table's KPI row."""
    return kpi_cards_of(reports.kpi_summary(single_transactions(typed_valid(spark, base_dir))))


def typed_ranking_labels(spark, base_dir):
    """The institution ranking with currency labels, ordered by the number."""
    return ranking_labels_of(reports.institution_ranking(single_transactions(typed_valid(spark, base_dir))))


def institution_name_variants(spark, base_dir):
    """Institutions whose names differ only by case, blanks or Unicode form, per spelling."""
    return name_variants(single_transactions(typed_valid(spark, base_dir)))


def institution_rank_movement(spark, base_dir):
    """Each month's institution ranking and how far each climbed or fell since the month before."""
    return comparisons.rank_movement(typed_valid(spark, base_dir))


def kpi_drilldown(spark, base_dir):
    """The KPI row for everything, each month, each institution and each institution in each month."""
    return comparisons.kpi_choices(typed_master(spark, base_dir))


def ticket_percentiles(spark, base_dir):
    """Typical and high amounts per month and payment type, which rare huge transfers do not distort."""
    return comparisons.ticket_percentiles(typed_valid(spark, base_dir))
