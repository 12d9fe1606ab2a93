"""Ledger health checks: orphan lines, lineless invoices, repeats, id conflicts, versions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens import schema as S
from ledgerlens.functions import dates


def lines_without_invoice(lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """Line rows whose invoice id is NULL or names no invoice row, all columns.

    Lines without an id bypass the join, where they would all meet in one task.
    """
    ids = invoices.where(F.col(S.INVOICE_ID).isNotNull()).select(S.INVOICE_ID)
    named = lines.where(F.col(S.INVOICE_ID).isNotNull()).join(ids, S.INVOICE_ID, "left_anti")
    return named.select(*lines.columns).unionByName(lines.where(F.col(S.INVOICE_ID).isNull()))


def orphan_line_items(lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """Id, invoice id, canonical id and extraction time of each line row without an invoice."""
    return lines_without_invoice(lines.select("line_item_id", S.INVOICE_ID, "canonical_line_item_id", "extracted_at"), invoices)


def invoices_without_lines(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """Invoice ids no line names, with how many invoice rows carry each."""
    counted = invoices.where(F.col(S.INVOICE_ID).isNotNull()).groupBy(S.INVOICE_ID).agg(
        F.count(F.lit(1)).alias("rows")
    )
    named = lines.where(F.col(S.INVOICE_ID).isNotNull()).select(S.INVOICE_ID).distinct()
    return counted.join(named, S.INVOICE_ID, "left_anti")


def repeated_invoices(invoices: DataFrame) -> DataFrame:
    """Invoice ids on two or more rows: rows, distinct versions, first and last extraction."""
    cols = invoices.columns
    versions = invoices.where(F.col(S.INVOICE_ID).isNotNull()).groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return (
        versions.groupBy(S.INVOICE_ID)
        .agg(
            F.sum("_n").cast(T.LongType()).alias("rows"),
            F.count(F.lit(1)).cast(T.LongType()).alias("versions"),
            F.min("extracted_at").alias("first_extracted"),
            F.max("extracted_at").alias("last_extracted"),
        )
        .where(F.col("rows") >= 2)
    )


def canonical_line_item_conflicts(lines: DataFrame) -> DataFrame:
    """Raw line ids mapped to two or more canonical ids, with those ids sorted."""
    pairs = (
        lines.where(F.col("line_item_id").isNotNull() & F.col("canonical_line_item_id").isNotNull())
        .select("line_item_id", "canonical_line_item_id")
        .distinct()
    )
    return (
        pairs.groupBy("line_item_id")
        .agg(
            F.count(F.lit(1)).cast(T.LongType()).alias("canonical_ids"),
            F.sort_array(F.collect_list("canonical_line_item_id"))
            .cast(T.ArrayType(T.StringType(), True))
            .alias("canonical_line_item_ids"),
        )
        .where(F.col("canonical_ids") >= 2)
    )


def latest_versions(invoices: DataFrame, rows: Column | None = None) -> DataFrame:
    """Per invoice id: the most recently extracted row as stored, and the row count.

    ``rows`` counts the rows of an id where one row can stand for several.

    The greatest ``struct(extracted_at, ...)`` picks the latest row; among rows with
    equal extraction times it picks one deterministically.
    """
    cells = [c for c in S.RAW_INVOICE_SCHEMA.fieldNames() if c != "extracted_at"]
    latest = F.max(F.struct(F.col("extracted_at"), *[F.col(c) for c in cells])).alias("_latest")
    return (
        invoices.where(F.col(S.INVOICE_ID).isNotNull())
        .groupBy(S.INVOICE_ID)
        .agg(latest, (F.count(F.lit(1)) if rows is None else rows).cast(T.LongType()).alias("versions"))
        .select(*[F.col(f"_latest.{c}").alias(c) for c in S.RAW_INVOICE_SCHEMA.fieldNames()], "versions")
    )


def approx_active_vendors_by_month(typed_invoices: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct vendors per billed month (mergeable, one pass)."""
    dated = typed_invoices.where(F.col(S.INVOICE_DATE).isNotNull())
    return dated.groupBy(dates.month_start(F.col(S.INVOICE_DATE)).alias("month_start")).agg(
        F.approx_count_distinct(S.VENDOR, relative_error).cast(T.DoubleType()).alias("active_vendors")
    )
