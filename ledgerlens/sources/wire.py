"""The ';'-delimited feed: one transaction per line, amount already plain text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.schemas import RAW_FIELDS

#: A century: longer than any file has existed.
NO_AGE_LIMIT = "36500d"


def split_feed_lines(feed: DataFrame, keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Split ``value`` at every ';' into the six positional text fields.

    No quoting: a field beyond the end of the line is null, an empty one is
    '', and fields after the sixth are ignored.
    """
    # Split once into an array column, then take the fields from it.
    split = feed.select(*keep, F.split(F.col("value"), ";", -1).alias("_parts"))
    return split.select(*keep, *[F.get(F.col("_parts"), i).alias(name) for i, name in enumerate(RAW_FIELDS)])


def stream_feed_lines(spark: SparkSession, path: str, fmt: str = "text",
                      max_files_per_trigger: int | None = None, max_file_age: str = NO_AGE_LIMIT,
                      schema: str = "value string", **options: str) -> DataFrame:
    """An unbounded stream of feed lines as one ``value`` text column.

    ``fmt`` is ``text`` (one line per row of files landing in ``path``),
    ``parquet`` (files with a ``value`` column, and others if ``schema`` names them) or ``socket`` (``host`` and
    ``port`` options; it cannot replay after a restart, so prefer files).
    Files of any age count, however late they land.  The source remembers the
    names of all files it has read; where old files never arrive late, a
    ``max_file_age`` (behind the newest file) lets it forget them.
    """
    reader = spark.readStream
    if max_files_per_trigger is not None and fmt != "socket":
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt != "socket":
        reader = reader.option("maxFileAge", max_file_age)
    reader = reader.options(**options)
    if fmt == "text":
        return reader.text(path)
    if fmt == "parquet":
        return reader.schema(schema).parquet(path)
    if fmt == "socket":
        return reader.format("socket").load()
    raise ValueError(f"unsupported feed format: {fmt}")
