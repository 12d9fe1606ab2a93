"""Shared Spark session and builders for small, hand-made ledgers."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import DataFrame, SparkSession

from ledgerlens import schema as S
from ledgerlens.plans.feed import Ledger
from ledgerlens.sources import cells


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        SparkSession.builder.master("local[4]")
        .appName("ledgerlens-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="ledgerlens-tests-", dir="/tmp"))
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd table folders."""
    return os.environ["TEST_DATA_DIR"]


_EXTRACTED = dt.datetime(2024, 1, 1)


def raw_invoices(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Raw invoice rows from dicts of text cells; unlisted cells are NULL."""
    names = S.RAW_INVOICE_SCHEMA.fieldNames()
    data = []
    for i, r in enumerate(rows):
        full = {n: None for n in names}
        full["source_file"] = "test.csv"
        full["extracted_at"] = _EXTRACTED + dt.timedelta(seconds=i)
        full.update(r)
        data.append(tuple(full[n] for n in names))
    return spark.createDataFrame(data, S.RAW_INVOICE_SCHEMA)


def raw_lines(spark: SparkSession, rows: list[dict]) -> DataFrame:
    names = S.RAW_LINE_ITEM_SCHEMA.fieldNames()
    data = []
    for i, r in enumerate(rows):
        full = {n: None for n in names}
        full["extracted_at"] = _EXTRACTED + dt.timedelta(seconds=i)
        full.update(r)
        data.append(tuple(full[n] for n in names))
    return spark.createDataFrame(data, S.RAW_LINE_ITEM_SCHEMA)


def ledger_of(spark: SparkSession, invoices: list[dict], lines: list[dict] | None = None) -> Ledger:
    inv = cells.parse_invoice_dates(raw_invoices(spark, invoices))
    li = cells.parse_line_item_dates(raw_lines(spark, lines or []))
    return Ledger(inv, li)


def rows(df: DataFrame, *cols: str) -> list[tuple]:
    picked = df.select(*cols) if cols else df
    return sorted((tuple(r) for r in picked.collect()), key=repr)


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)
