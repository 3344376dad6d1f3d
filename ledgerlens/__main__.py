"""Command line: run a dashboard job or print a report over a folder of tables.

    python -m ledgerlens typed-dashboard --tables DIR --out DIR
    python -m ledgerlens statement-dashboard --tables DIR --out DIR
    python -m ledgerlens report --tables DIR --name monthly_series --source feed
    python -m ledgerlens page --published DIR
    python -m ledgerlens feed-stream --landing DIR --out DIR --checkpoint DIR [--format text]

The Spark session comes from the environment (``spark-submit`` or the
defaults); set ``spark.checkpoint.dir`` to shared storage on a cluster.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from ledgerlens.operators import reports
from ledgerlens.plans import dashboard, ledger, typed, wire
from ledgerlens.plans.pages import published_pages
from ledgerlens.sources.wire import stream_feed_lines
from ledgerlens.streaming import jobs
from ledgerlens.streaming.master_stream import feed_master_stream

MASTERS = {"typed": typed.typed_master, "feed": wire.feed_master, "statements": ledger.statement_master}
REPORTS = {
    "kpi_summary": reports.kpi_summary,
    "monthly_series": reports.monthly_series,
    "institution_ranking": reports.institution_ranking,
    "hourly_series": reports.hourly_series,
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ledgerlens", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("typed-dashboard", "statement-dashboard"):
        job = sub.add_parser(name, help="publish the four reports as one committed snapshot")
        job.add_argument("--tables", required=True, help="folder holding <table>.parquet")
        job.add_argument("--out", required=True, help="output folder for the master and the snapshot")
    report = sub.add_parser("report", help="print one report")
    report.add_argument("--tables", required=True)
    report.add_argument("--name", choices=sorted(REPORTS), required=True)
    report.add_argument("--source", choices=sorted(MASTERS), default="typed")
    report.add_argument("--rows", type=int, default=50, help="rows to print")
    page = sub.add_parser("page", help="print the finished dashboard page of a published folder")
    page.add_argument("--published", required=True, help="output folder of a dashboard job, or a folder of run=<id> folders")
    page.add_argument("--rows", type=int, default=100, help="rows to print")
    stream = sub.add_parser("feed-stream", help="run the live dashboard over a landing folder of feed lines")
    stream.add_argument("--landing", required=True)
    stream.add_argument("--out", required=True)
    stream.add_argument("--checkpoint", required=True)
    stream.add_argument("--format", choices=["text", "parquet"], default="text")
    stream.add_argument("--files-per-batch", type=int, default=None)
    stream.add_argument("--until-idle", action="store_true", help="stop once the landed files are processed")
    stream.add_argument("--rocksdb", action="store_true", help="keep the running master in RocksDB")
    return parser


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = build_parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"ledgerlens {args.command}").getOrCreate()
    if args.command == "typed-dashboard":
        dashboard.typed_dashboard(spark, args.tables, args.out).show(truncate=False)
    elif args.command == "statement-dashboard":
        dashboard.statement_dashboard(spark, args.tables, args.out).show(truncate=False)
    elif args.command == "report":
        master = MASTERS[args.source](spark, args.tables)
        result = REPORTS[args.name](master)
        if "position" in result.columns:
            result = result.orderBy("position")
        result.show(args.rows, truncate=False)
    elif args.command == "page":
        published_pages(spark, args.published).orderBy("run_id", "section", "position").show(args.rows, truncate=False)
    elif args.command == "feed-stream":
        if args.rocksdb:
            jobs.use_rocksdb_state(spark)
        lines = stream_feed_lines(spark, args.landing, args.format, max_files_per_trigger=args.files_per_batch)
        query = jobs.start_dashboard(feed_master_stream(lines), args.out, args.checkpoint)
        if args.until_idle:
            jobs.drain(query)
        else:
            query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
