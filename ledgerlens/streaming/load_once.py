"""A feed loaded into a transaction table that holds every transmitted line once.

The stream remembers a digest of every valid line it has loaded, without an
age limit, under its checkpoint; a retransmission is recognised however late
it arrives, also after a restart.  The table is written by Spark's file sink,
which records the files of each finished micro-batch beside the data, so a
micro-batch that runs twice adds its rows once.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.operators.parse import typed_fields
from ledgerlens.operators.validate import keep_valid
from ledgerlens.schemas import TRANSACTION
from ledgerlens.sources.wire import split_feed_lines
from ledgerlens.tables import empty_frame

LOADED = T.StructType([T.StructField("value", T.StringType()), *TRANSACTION.fields[:3], T.StructField("month", T.StringType()),
                       *TRANSACTION.fields[3:]])


def first_transmissions(lines: DataFrame) -> DataFrame:
    """Valid transactions of a stream of ``value`` lines, one for each distinct line.

    Lines are compared exactly, by a digest: 32 bytes of state for each,
    however long it is.
    """
    typed = keep_valid(typed_fields(split_feed_lines(lines, keep=("value",)), keep=("value",), brazilian_amounts=False))
    return (typed.withColumn("_digest", F.unhex(F.sha2("value", 256))).dropDuplicates(["_digest"])
            .select(*LOADED.fieldNames()))


def start_load_once(lines: DataFrame, table_dir: str, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Append the first transmission of every valid line to the table in ``table_dir``.

    Keep one checkpoint per table.  Its state grows with the number of
    distinct lines; ``jobs.use_rocksdb_state`` keeps it off the heap.
    """
    return (first_transmissions(lines).writeStream.format("parquet").outputMode("append")
            .option("path", table_dir).option("checkpointLocation", checkpoint_dir)
            .trigger(**(trigger or {"availableNow": True})).start())


def loaded_transactions(spark: SparkSession, table_dir: str) -> DataFrame:
    """The loaded table; rows of unfinished micro-batches are not in it."""
    try:
        return spark.read.schema(LOADED).parquet(table_dir)
    except AnalysisException:
        return empty_frame(spark, LOADED)
