"""CSV records of any length and shape read alike from line tables and from files."""

import os

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.csv_text import csv_fields
from ledgerlens.schemas import RAW_FIELDS
from ledgerlens.sources.ledger import ledger_records, read_ledger_files, stream_ledger_files
from ledgerlens.sources.wire import stream_feed_lines

NAME = "b" * 999_998
# Made up for the test: a very long quoted name, very many fields, and quotes that never close.
LINES = {
    f'1,"1,00",01/02/2024,10:00,"{NAME},x",PIX': ("1", "1,00", "01/02/2024", "10:00", NAME + ",x", "PIX"),
    "2,3,01/02/2024,10:00,bank,TED" + ",x" * 300_000: ("2", "3", "01/02/2024", "10:00", "bank", "TED"),
    '3,"4,d,t,i,k,l,m': ("3", "4,d,t,i,k,l,m", "", "", "", ""),
    '3,"4,d,t,i,k,l,m' + "z" * 30_000: ("3", "4,d,t,i,k,l,m" + "z" * 30_000, "", "", "", ""),
}


def test_both_layouts_agree_on_every_line(spark, scratch):
    with open(os.path.join(scratch, "a.csv"), "w", encoding="utf-8") as out:
        out.write("\n".join(["header", *LINES]) + "\n")
    table = spark.createDataFrame([(1, n, line) for n, line in enumerate(["header", *LINES])],
                                  "file_id long, line_no int, line string")
    from_table = [tuple(r) for r in ledger_records(table).orderBy("line_no").select(*RAW_FIELDS).collect()]
    from_files = [tuple(r) for r in read_ledger_files(spark, scratch).select(*RAW_FIELDS).collect()]
    assert sorted(from_table) == sorted(from_files)
    assert from_table == list(LINES.values())


def test_long_quoted_snapshot_field(spark):
    line = spark.range(1).select(F.lit(f'"{NAME}""",2').alias("line"))
    assert line.select(csv_fields(F.col("line")).alias("f")).first().f == [NAME + '"', "2"]


@pytest.mark.parametrize("source", ["feed", "statements"])
def test_files_of_any_age_count_after_a_restart(spark, scratch, source):
    folder, out, check = (os.path.join(scratch, n) for n in ("in", "out", "check"))
    os.makedirs(folder)

    def land(name, modified):
        path = os.path.join(folder, name)
        with open(path, "w", encoding="utf-8") as new:
            new.write("header\nx,1,01/01/2024,10:00,b,PIX\n")
        os.utime(path, (modified, modified))

    def drain():
        lines = stream_feed_lines(spark, folder) if source == "feed" else stream_ledger_files(spark, folder)
        query = (lines.writeStream.format("parquet").option("path", out).option("checkpointLocation", check)
                 .trigger(availableNow=True).start())
        query.awaitTermination()
        return spark.read.parquet(out).count()

    land("new.csv", 1_700_000_000)
    first = drain()
    land("old.csv", 1_700_000_000 - 20 * 365 * 86_400)
    assert drain() == 2 * first
