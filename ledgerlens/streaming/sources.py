"""Streaming readers over folders where ledger files arrive.

A table is ``<name>.parquet``, one file or a folder of part files, or any number of files or
folders named ``<name>-<anything>.parquet``, or both. Each micro-batch picks up the files not
seen before, oldest first, so a whole table streams like one that is still growing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens import schema as S


def _stream(spark: SparkSession, folder: str, name: str, schema, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{folder.rstrip('/')}/{name}{{,-*}}.parquet")


def invoice_stream(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    return _stream(spark, folder, "invoice", S.RAW_INVOICE_SCHEMA, max_files)


def line_item_stream(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    return _stream(spark, folder, "line_item", S.RAW_LINE_ITEM_SCHEMA, max_files)


def upload_stream(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    return _stream(spark, folder, "csv_upload", S.CSV_UPLOAD_SCHEMA, max_files)
