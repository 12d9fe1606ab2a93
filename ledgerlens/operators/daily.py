"""The vendor-day aggregate every calendar detector starts from.

Invoices reduce to one row per (vendor, invoice date) before any window runs. The
aggregate combines map-side, so a vendor holding a large share of all rows ships at
most one partial row per day and task; and since the date span is fixed, no vendor
ever has more rows here than there are days in it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens import schema as S


def vendor_days(typed_invoices: DataFrame) -> DataFrame:
    """(vendor, invoice_date) -> rows, first_id, spend, for validly dated rows.

    The vendor may be NULL: such rows still bound the calendar. ``first_id`` is the
    smallest non-null invoice id of the day, NULL when all are NULL, which is the
    row that comes first when ids sort ascending with NULLs last. ``spend`` counts a
    NULL amount as 0.
    """
    return (
        typed_invoices.where(F.col(S.INVOICE_DATE).isNotNull())
        .groupBy(S.VENDOR, S.INVOICE_DATE)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min(S.INVOICE_ID).alias("first_id"),
            F.sum(F.coalesce(F.col(S.INVOICE_AMOUNT_CELL), F.lit(0).cast(S.AMOUNT_TYPE))).alias("spend"),
        )
    )


def known_vendor_days(days: DataFrame) -> DataFrame:
    return days.where(F.col(S.VENDOR).isNotNull())


def distinct_billing_dates(days: DataFrame) -> DataFrame:
    return known_vendor_days(days).select(S.VENDOR, S.INVOICE_DATE)
