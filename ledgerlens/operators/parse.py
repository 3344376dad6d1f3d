"""Typed transactions from positional text fields."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.amounts import normalize_brazilian_amount, parse_amount
from ledgerlens.functions.dates import month_key, parse_day_first_date
from ledgerlens.functions.hours import hour_of


def typed_fields(records: DataFrame, keep: tuple[str, ...], brazilian_amounts: bool,
                 with_month: bool = True) -> DataFrame:
    """``keep`` columns plus ``txn_id, amount, txn_date, [month], hour, institution, txn_type``.

    ``brazilian_amounts`` applies the statement-file normalisation before the
    cast; feed lines already carry plain decimal text.  Unreadable values are
    null and the record is kept.
    """
    amount_text = F.col("amount_text")
    if brazilian_amounts:
        amount_text = normalize_brazilian_amount(amount_text)
    dated = records.select(*keep, "txn_id", parse_amount(amount_text).alias("amount"),
                           parse_day_first_date(F.col("date_text")).alias("txn_date"),
                           hour_of(F.col("time_text")).alias("hour"), "institution", "txn_type")
    cols = [*keep, "txn_id", "amount", "txn_date"]
    if with_month:
        cols.append(month_key(F.col("txn_date")).alias("month"))
    return dated.select(*cols, "hour", "institution", "txn_type")
