"""Validity: a transaction counts only with both an amount and a booking date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.dates import month_key


def is_valid() -> Column:
    """Only the amount and the date decide; zero, negative, odd hours and blank names stay."""
    return F.col("amount").isNotNull() & F.col("txn_date").isNotNull()


def rejection_reason() -> Column:
    """``amount``, ``date`` or ``amount_and_date``; null for a valid row."""
    bad_amount, bad_date = F.col("amount").isNull(), F.col("txn_date").isNull()
    return (F.when(bad_amount & bad_date, F.lit("amount_and_date"))
            .when(bad_amount, F.lit("amount"))
            .when(bad_date, F.lit("date")))


def _keep_where(typed: DataFrame, condition: Column, extra: dict[str, Column] | None = None) -> DataFrame:
    """Rows of ``typed`` meeting ``condition``, decided where the row is built.

    A plain filter on parsed fields is pushed below the parsing projection,
    and the optimizer then inlines the parsers into the predicate, running
    them again for every conjunct.  Emitting each row through ``inline`` of a
    one-element array (or of null, which emits nothing) keeps the decision
    on the already parsed values: each line is parsed exactly once.
    """
    cols = [F.col(c) for c in typed.columns] + [v.alias(k) for k, v in (extra or {}).items()]
    return typed.select(F.inline(F.when(condition, F.array(F.struct(*cols)))))


def keep_valid(typed: DataFrame) -> DataFrame:
    """Parsed rows with an amount and a date, each line parsed once."""
    return _keep_where(typed, is_valid())


def keep_rejected(typed: DataFrame) -> DataFrame:
    """Parsed rows missing an amount or a date, with their ``reason``."""
    return _keep_where(typed, ~is_valid(), {"reason": rejection_reason()})


def filter_valid(typed: DataFrame) -> DataFrame:
    """Typed rows with an amount and a date, plus their ``month`` key."""
    return typed.where(is_valid()).withColumn("month", month_key(F.col("txn_date")))


def validation_counts(typed: DataFrame, source: str) -> DataFrame:
    """One row: records offered, kept, and dropped per reason."""
    reason = rejection_reason()
    return typed.agg(
        F.lit(source).alias("source"),
        F.count(F.lit(1)).alias("records"),
        F.count_if(reason.isNull()).alias("valid"),
        F.count_if(reason == "amount").alias("bad_amount"),
        F.count_if(reason == "date").alias("bad_date"),
        F.count_if(reason == "amount_and_date").alias("bad_both"),
    )
