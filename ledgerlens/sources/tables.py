"""Parquet ledger tables kept side by side in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.sources import cells

INVOICE = "invoice"
LINE_ITEM = "line_item"
CSV_UPLOAD = "csv_upload"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def raw_invoices(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, INVOICE)


def raw_line_items(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LINE_ITEM)


def uploads(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CSV_UPLOAD)


def typed_invoices(spark: SparkSession, folder: str) -> DataFrame:
    return cells.parse_invoice_dates(raw_invoices(spark, folder))


def typed_line_items(spark: SparkSession, folder: str) -> DataFrame:
    return cells.parse_line_item_dates(raw_line_items(spark, folder))
