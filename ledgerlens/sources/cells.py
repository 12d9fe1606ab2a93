"""Lenient typing of exported ledger cells.

Exports carry every cell as text. Dates are accepted only as a four-digit year, a
one- or two-digit month and a one- or two-digit day joined by hyphens, naming a real
date between 1677-09-22 and 2262-04-11 (the range a 64-bit nanosecond timestamp can
hold, which earlier alert files were limited to). Amounts are accepted only
as an optional minus, digits, and at most two decimals. Anything else becomes NULL;
no row is dropped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens import schema as S
from ledgerlens.sources.publish import replace_folder

DATE_TEXT = r"\A[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
AMOUNT_TEXT = r"\A-?[0-9]+(\.[0-9]{1,2})?\z"
# Inclusive range of dates the typed ledger accepts.
EARLIEST_DATE = dt.date(1677, 9, 22)
LATEST_DATE = dt.date(2262, 4, 11)


def lenient_date(text: Column) -> Column:
    """DATE for well-formed, real, in-range text; NULL for anything else."""
    parsed = F.when(text.rlike(DATE_TEXT), F.try_to_date(text, "yyyy-M-d"))
    # Named once, so that each cell is parsed once.
    in_range = F.filter(F.array(parsed), lambda d: d.between(F.lit(EARLIEST_DATE), F.lit(LATEST_DATE)))
    return F.get(in_range, F.lit(0))


def exact_amount(text: Column) -> Column:
    """DECIMAL(18,2) for plain decimal text with at most two decimals; else NULL."""
    return F.when(text.rlike(AMOUNT_TEXT), text.try_cast(S.AMOUNT_TYPE))


def type_invoice_cells(raw: DataFrame) -> DataFrame:
    """Type the date and amount cells of invoice rows in place; other columns pass through."""
    typed = {c: lenient_date(F.col(c)) for c in S.INVOICE_DATE_CELLS}
    typed[S.INVOICE_AMOUNT_CELL] = exact_amount(F.col(S.INVOICE_AMOUNT_CELL))
    return raw.withColumns(typed)


def type_line_item_cells(raw: DataFrame) -> DataFrame:
    """Type the period dates and amount of line item rows in place."""
    typed = {c: lenient_date(F.col(c)) for c in S.LINE_ITEM_DATE_CELLS}
    typed[S.LINE_ITEM_AMOUNT_CELL] = exact_amount(F.col(S.LINE_ITEM_AMOUNT_CELL))
    return raw.withColumns(typed)


def parse_invoice_dates(raw_invoice: DataFrame) -> DataFrame:
    """Typed invoice table: the seven cells typed, load metadata copied."""
    cols = S.INVOICE_CELLS + ["source_file", "extracted_at"]
    return type_invoice_cells(raw_invoice.select(*cols))


def parse_line_item_dates(raw_line_item: DataFrame) -> DataFrame:
    """Typed line item table: period dates and amount typed, the rest copied."""
    cols = S.LINE_ITEM_CELLS + ["extracted_at"]
    return type_line_item_cells(raw_line_item.select(*cols))


def _blank(c: Column) -> Column:
    return F.trim(c, F.lit(" \t\r\n\f\u000b")) == ""


def invoice_cell_failures(raw_invoice: DataFrame) -> DataFrame:
    """One row per raw invoice cell that fails typing, or per missing id.

    A typed cell fails when its text is present and not blank but types to NULL;
    ``invoice_id`` and ``canonical_vendor_id`` fail when they are NULL.
    """
    checks = []
    for c in (S.INVOICE_ID, S.VENDOR):
        checks.append(F.when(F.col(c).isNull(), F.struct(F.lit(c).alias("field"), F.col(c).alias("value"))))
    typers = {c: lenient_date for c in S.INVOICE_DATE_CELLS}
    typers[S.INVOICE_AMOUNT_CELL] = exact_amount
    for c, typer in typers.items():
        raw = F.col(c)
        failed = raw.isNotNull() & ~_blank(raw) & typer(raw).isNull()
        checks.append(F.when(failed, F.struct(F.lit(c).alias("field"), raw.alias("value"))))
    failures = F.filter(F.array(*checks), lambda x: x.isNotNull())
    return (
        raw_invoice.select(S.INVOICE_ID, "source_file", "extracted_at", F.explode(failures).alias("f"))
        .select(S.INVOICE_ID, "source_file", "extracted_at", "f.field", "f.value")
    )


def quarantine_invoices(raw_invoice: DataFrame, quarantine_path: str) -> DataFrame:
    """Write every failing cell of ``raw_invoice`` to the quarantine table at
    ``quarantine_path``, in place of an earlier run's, and return the typed rows, failing
    cells NULL, for the jobs downstream."""
    failures = invoice_cell_failures(raw_invoice)
    replace_folder(raw_invoice.sparkSession, quarantine_path, failures.write.parquet)
    return parse_invoice_dates(raw_invoice)
