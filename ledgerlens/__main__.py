"""Command line: build the alert feed from a folder of ledger tables and write it as CSV.

    python -m ledgerlens feed TABLES_FOLDER OUTPUT_FOLDER [--from-uploads | --uuid]
    python -m ledgerlens quarantine TABLES_FOLDER QUARANTINE_FOLDER

The output folder is replaced whole with headed CSV part files. The session's
``spark.checkpoint.dir`` must name a folder every executor can reach.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from ledgerlens.plans import jobs
from ledgerlens.sources import cells, tables


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ledgerlens")
    sub = parser.add_subparsers(dest="command", required=True)
    job = sub.add_parser("feed", help="write the numbered alert feed as headed CSV")
    job.add_argument("tables", help="folder with invoice.parquet, line_item.parquet, csv_upload.parquet")
    job.add_argument("output", help="folder to replace with the feed's CSV part files")
    source = job.add_mutually_exclusive_group()
    source.add_argument("--from-uploads", action="store_true", help="read invoices and lines from csv_upload")
    source.add_argument("--uuid", action="store_true", help="name alerts by content-derived UUID-shaped ids")
    bad = sub.add_parser("quarantine", help="write failing invoice cells to a parquet table")
    bad.add_argument("tables", help="folder with invoice.parquet")
    bad.add_argument("output", help="folder to replace with the quarantine table")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"ledgerlens-{args.command}").getOrCreate()
    if args.command == "quarantine":
        cells.quarantine_invoices(tables.raw_invoices(spark, args.tables), args.output)
        return
    if args.from_uploads:
        build = jobs.alert_feed_from_uploads
    elif args.uuid:
        build = jobs.alert_feed_uuid
    else:
        build = jobs.alert_feed
    build(spark, args.tables, args.output)


if __name__ == "__main__":
    main()
