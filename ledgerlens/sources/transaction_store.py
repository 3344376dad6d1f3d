"""Valid transactions of all sources in one stored table, split by source and month.

    <table>/rows/source=<name>/load=<token>/month=<yyyy-MM>/   the rows of one load
    <table>/loads/<name>/<token>/                              marker, written when all rows are there

A source's newest marked load counts, so loading a source again replaces its
rows at one instant, and an interrupted load is never read.  A report for one
month reads that month's folders only.  Older loads stay until the owner of
the table removes them.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.schemas import TOTAL, TRANSACTION
from ledgerlens.tables import empty_frame, one_row

STORED = T.StructType([*TRANSACTION.fields, *[T.StructField(name, T.StringType()) for name in ("source", "load", "month")]])
COLUMNS = ["source", "txn_id", "amount", "txn_date", "month", "hour", "institution", "txn_type"]
LOAD = T.StructType([T.StructField("source", T.StringType()), T.StructField("load", T.StringType()),
                     T.StructField("loaded_at", T.TimestampType())])


def load_source(valid: DataFrame, table_dir: str, source: str) -> str:
    """Store the ``valid`` transactions as the rows of ``source``, in place of any earlier ones.

    Rows are gathered by month before writing, and a month that holds very
    many is divided, so files are neither tiny nor written by one task.
    """
    spark, root, load = valid.sparkSession, table_dir.rstrip("/"), "l" + uuid.uuid4().hex[:16]
    rows = valid.select(*TRANSACTION.fieldNames(), "month").hint("rebalance", "month")
    rows.write.mode("errorifexists").partitionBy("month").parquet(f"{root}/rows/source={source}/load={load}")
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    one_row(spark, LOAD, (source, load, now)).write.mode("errorifexists").json(f"{root}/loads/{source}/{load}")
    return load


def current_loads(spark: SparkSession, table_dir: str) -> dict[str, str]:
    """Source -> its newest finished load; one entry per source reaches the driver."""
    try:
        marks = spark.read.schema(LOAD).json(f"{table_dir.rstrip('/')}/loads/*/*")
    except AnalysisException:
        return {}
    newest = marks.groupBy("source").agg(F.max_by("load", F.struct("loaded_at", "load")).alias("load"))
    return {row.source: row.load for row in newest.collect()}


def stored_transactions(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every source's current rows.  Filters on ``month`` and ``source`` choose folders instead of reading rows."""
    root = f"{table_dir.rstrip('/')}/rows"
    folders = [f"{root}/source={source}/load={load}" for source, load in current_loads(spark, table_dir).items()]
    if not folders:
        return empty_frame(spark, STORED).select(COLUMNS)
    return spark.read.schema(STORED).option("basePath", root).parquet(*folders).select(COLUMNS)


def store_overview(stored: DataFrame) -> DataFrame:
    """Per month and source: rows, exact total, first and last date, and distinct institution names."""
    return stored.groupBy("month", "source").agg(
        F.count(F.lit(1)).alias("row_count"), F.sum("amount").cast(TOTAL).alias("total_amount"),
        F.min("txn_date").alias("first_date"), F.max("txn_date").alias("last_date"),
        F.count_distinct("institution").alias("institutions"))
