"""Table sinks: write a result once and read it back, cutting its lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: For tables with a marker of their own: Spark's ``_SUCCESS`` file would say the same again.
UNMARKED = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as parquet under the new folder ``path`` and return the stored table.

    By default the folder must not exist yet: nothing already stored is
    replaced.
    """
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def append_table(df: DataFrame, path: str) -> DataFrame:
    """Append ``df`` to the parquet table under ``path`` and return the whole table."""
    return write_table(df, path, mode="append")


def write_marker_file(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Put a new file of one line into ``folder``, on any storage that Spark reaches.

    It appears whole or not at all.  No Spark job runs for it, which would
    cost a small micro-batch as much as its data.
    """
    hadoop = spark._jvm.org.apache.hadoop.fs
    hidden, target = hadoop.Path(f"{folder}/_{name}"), hadoop.Path(f"{folder}/{name}")
    files = target.getFileSystem(spark._jsc.hadoopConfiguration())
    out = files.create(hidden, False)
    try:
        out.write(bytearray(f"{text}\n".encode()))
    finally:
        out.close()
    if not files.rename(hidden, target):
        raise OSError(f"could not create {folder}/{name}")


def has_files(spark: SparkSession, pattern: str) -> bool:
    """Whether a file that readers see matches ``pattern``, on any storage that Spark reaches."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or ()
    return any(not status.getPath().getName().startswith(("_", ".")) for status in found)
