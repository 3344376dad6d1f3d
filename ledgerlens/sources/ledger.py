"""CSV statement files.

Two physical layouts carry the same records:

* a *line table* with one row per physical line (``file_id``, ``line_no``,
  ``line`` and file metadata), as files land in a lake, and
* a folder of ``.csv`` files, of which Spark's reader takes whole lines.

Both skip each file's header (line 0) and blank lines, parse every other line
as one CSV record with an explicit all-string six-field schema, and give ''
for missing fields.  Nothing is trimmed, case-folded or re-encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.amounts import normalize_brazilian_amount
from ledgerlens.functions.csv_text import WHOLE_LINES, csv_record, strip_carriage_return
from ledgerlens.schemas import RAW_FIELDS, RAW_RECORD
from ledgerlens.sources.wire import NO_AGE_LIMIT


def _filled_fields(struct_col: str) -> list:
    return [F.coalesce(F.col(f"{struct_col}.{name}"), F.lit("")).alias(name) for name in RAW_FIELDS]


def record_lines(lines: DataFrame) -> DataFrame:
    """The lines of a line table that hold records: no headers (line 0) and no blank lines."""
    return lines.where((F.col("line_no") != 0) & (strip_carriage_return(F.col("line")) != ""))


def ledger_records(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Records of a line table: ``file_id, line_no, <keep...>, <six text fields>``.

    Line 0 of every file is its header; a line that is empty once a trailing
    carriage return is removed is blank.  Both are skipped.  Repeated lines
    stay repeated.
    """
    parsed = record_lines(lines).select("file_id", "line_no", *keep, csv_record(F.col("line"), RAW_RECORD).alias("_rec"))
    return parsed.select("file_id", "line_no", *keep, *_filled_fields("_rec"))


def read_ledger_files(spark: SparkSession, path: str) -> DataFrame:
    """Records of a folder of statement CSV files, with each file's path and time."""
    return _file_records(spark.read.schema("line string").options(**WHOLE_LINES).csv(path))


def stream_ledger_files(spark: SparkSession, path: str, max_files_per_trigger: int = 1,
                        max_file_age: str = NO_AGE_LIMIT) -> DataFrame:
    """Streaming records of a statement-file folder, oldest files first.

    At most ``max_files_per_trigger`` files enter each micro-batch; the
    checkpoint of the consuming query remembers which files were consumed.
    Files of any age count, however late they land, unless ``max_file_age``
    limits how far they may lie behind the newest.
    """
    return _file_records(spark.readStream.schema("line string").options(**WHOLE_LINES)
                         .option("maxFilesPerTrigger", max_files_per_trigger).option("latestFirst", "false")
                         .option("maxFileAge", max_file_age).csv(path))


def _file_records(lines: DataFrame) -> DataFrame:
    """Whole lines parsed as those of a line table are; the reader has dropped headers and empty lines."""
    body = lines.where(strip_carriage_return(F.col("line")) != "").select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_modification_time").alias("modified_at"),
        csv_record(F.col("line"), RAW_RECORD).alias("_rec"))
    return body.select("file_name", "modified_at", *_filled_fields("_rec"))


def normalized_amounts(records: DataFrame) -> DataFrame:
    """``file_id, line_no, amount_text, normalized`` for every record."""
    return records.select("file_id", "line_no", "amount_text",
                          normalize_brazilian_amount(F.col("amount_text")).alias("normalized"))


def encode_wire(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Each record as one ';'-joined feed line with its amount normalised.

    Always six fields and five separators; there is no quoting, so a ';'
    inside a field stays and shifts fields when the line is split again.
    """
    text = [F.coalesce(F.col(n), F.lit("")) for n in RAW_FIELDS]
    fields = [normalize_brazilian_amount(c) if n == "amount_text" else c for n, c in zip(RAW_FIELDS, text)]
    return records.select("file_id", "line_no", *keep, F.concat_ws(";", *fields).alias("value"))
