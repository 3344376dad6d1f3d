"""How long each refresh of the live dashboard took, and how many lines it read."""

from __future__ import annotations

import threading
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from ledgerlens.operators.master import master_aggregate
from ledgerlens.operators.parse import typed_fields
from ledgerlens.operators.validate import is_valid, keep_valid
from ledgerlens.sources.wire import split_feed_lines
from ledgerlens.streaming.jobs import start_dashboard
from ledgerlens.tables import empty_frame, one_row

#: The dashboard's refresh interval; a refresh that takes longer delays the next.
ON_TIME_MS = 5000
REFRESH = T.StructType([
    T.StructField("batch_id", T.LongType()), T.StructField("started_at", T.TimestampType()),
    T.StructField("duration_ms", T.LongType()), T.StructField("input_lines", T.LongType()),
    T.StructField("valid_lines", T.LongType()),
])


class RefreshRecorder(StreamingQueryListener):
    """Stores one row for every finished micro-batch of the query called ``name`` that read lines.

    The lines are counted while the micro-batch runs, by the observation of
    the same name.  ``finished`` is set once the query's last row is stored.
    """

    def __init__(self, spark: SparkSession, out_dir: str, name: str):
        self.spark, self.out_dir, self.name = spark, out_dir.rstrip("/"), name
        self.run_id, self.finished = None, threading.Event()

    def onQueryStarted(self, event) -> None:
        if event.name == self.name:
            self.run_id = event.runId

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        lines = progress.observedMetrics.get(self.name)
        if progress.runId != self.run_id or lines is None or not lines.input_lines:
            return
        row = (progress.batchId, progress.timestamp, progress.batchDuration, lines.input_lines, lines.valid_lines)
        target = f"{self.out_dir}/{progress.batchId}-{uuid.uuid4().hex[:12]}"
        one_row(self.spark, REFRESH, row).coalesce(1).write.mode("errorifexists").json(target)

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        if event.runId == self.run_id:
            self.finished.set()


def start_timed_dashboard(lines: DataFrame, out_dir: str, checkpoint_dir: str, times_dir: str,
                          trigger: dict | None = None) -> tuple[StreamingQuery, RefreshRecorder]:
    """The live dashboard over feed ``lines``, with every refresh's time and line counts stored in ``times_dir``.

    Once the query has ended and ``finished`` is set, remove the recorder from
    ``spark.streams``.
    """
    spark, name = lines.sparkSession, f"dashboard-{uuid.uuid4().hex[:12]}"
    typed = typed_fields(split_feed_lines(lines, keep=()), keep=(), brazilian_amounts=False)
    counted = typed.observe(name, F.count(F.lit(1)).alias("input_lines"), F.count_if(is_valid()).alias("valid_lines"))
    recorder = RefreshRecorder(spark, times_dir, name)
    spark.streams.addListener(recorder)
    return start_dashboard(master_aggregate(keep_valid(counted)), out_dir, checkpoint_dir, trigger, name), recorder


def refresh_times(spark: SparkSession, times_dir: str) -> DataFrame:
    """One row per micro-batch, also while the dashboard runs; of a repeated one, its last run."""
    try:
        rows = spark.read.schema(REFRESH).json(f"{times_dir.rstrip('/')}/*")
    except AnalysisException:  # no refresh yet
        rows = empty_frame(spark, REFRESH)
    last = rows.groupBy("batch_id").agg(F.max_by(F.struct(*REFRESH.fieldNames()[1:]), "started_at").alias("_last"))
    return last.select("batch_id", "_last.*", (F.col("_last.duration_ms") <= ON_TIME_MS).alias("on_time"))
