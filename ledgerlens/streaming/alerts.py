"""Alerts for feed transactions far larger than their institution's usual ones."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.operators.parse import typed_fields
from ledgerlens.operators.validate import keep_valid
from ledgerlens.sources.wire import split_feed_lines

ALERT = "seq bigint, institution string, amount decimal(18,2), usual_limit decimal(18,2)"


def amount_alerts(lines: DataFrame, limits: DataFrame) -> DataFrame:
    """Valid lines (``seq``, ``value``) whose amount is greater than their institution's ``usual_limit``.

    Institutions without a limit raise no alert; a line sent again raises another.
    """
    valid = keep_valid(typed_fields(split_feed_lines(lines), keep=("seq",), brazilian_amounts=False))
    return (valid.join(limits, "institution").where(F.col("amount") > F.col("usual_limit"))
            .select("seq", "institution", "amount", "usual_limit"))


def start_amount_alerts(lines: DataFrame, limits: DataFrame, alerts_dir: str, checkpoint_dir: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Store each micro-batch's alerts in ``alerts_dir``; one that runs again adds none twice.

    Give ``limits`` as a stored table, since every micro-batch reads it.
    """
    return (amount_alerts(lines, limits).writeStream.format("parquet").outputMode("append")
            .option("path", alerts_dir).option("checkpointLocation", checkpoint_dir)
            .trigger(**(trigger or {"availableNow": True})).start())


def stored_alerts(spark: SparkSession, alerts_dir: str) -> DataFrame:
    """The alerts of all finished micro-batches."""
    try:
        return spark.read.schema(ALERT).parquet(alerts_dir)
    except AnalysisException:  # nothing stored yet
        return spark.createDataFrame([], ALERT)
