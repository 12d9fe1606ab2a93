"""Silences between a vendor's invoices, and the vendor-not-seen-in-a-while alert."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens import schema as S
from ledgerlens import session
from ledgerlens.functions import numbers
from ledgerlens.operators import daily, ids
from ledgerlens.operators.alerts import alert_projection

GAP_DAYS = 90


def day_gaps(days: DataFrame) -> DataFrame:
    """Per known vendor and billing day: days since the vendor's previous billing day."""
    w = Window.partitionBy(S.VENDOR).orderBy(S.INVOICE_DATE)
    known = daily.known_vendor_days(days)
    return known.withColumn("day_gap", F.datediff(F.col(S.INVOICE_DATE), F.lag(S.INVOICE_DATE).over(w)))


def invoice_gaps(typed_invoices: DataFrame, days: DataFrame) -> DataFrame:
    """Days since the vendor's previous dated invoice row, for every dated row.

    Rows are ordered by date, then invoice id with NULLs last. Only the first row of a
    day can have a positive gap; the others have 0. Rows are counted per (vendor, day,
    id) and expanded again, so no window ever holds all rows of one vendor.
    """
    dated = typed_invoices.where(F.col(S.VENDOR).isNotNull() & F.col(S.INVOICE_DATE).isNotNull())
    groups = dated.groupBy(S.VENDOR, S.INVOICE_DATE, S.INVOICE_ID).agg(F.count(F.lit(1)).alias("n"))
    gaps = day_gaps(days).select(S.VENDOR, S.INVOICE_DATE, "first_id", "day_gap")
    joined = groups.join(gaps, [S.VENDOR, S.INVOICE_DATE])
    is_first = F.col(S.INVOICE_ID).eqNullSafe(F.col("first_id"))
    return joined.select(
        S.VENDOR,
        S.INVOICE_ID,
        S.INVOICE_DATE,
        "day_gap",
        is_first.alias("_first"),
        F.explode(F.sequence(F.lit(1), F.col("n").cast("int"))).alias("_k"),
    ).select(
        S.VENDOR,
        S.INVOICE_ID,
        S.INVOICE_DATE,
        F.when(F.col("_first") & (F.col("_k") == 1), F.col("day_gap")).otherwise(F.lit(0)).cast("int").alias("gap_days"),
    )


def vendor_timeline(typed_invoices: DataFrame) -> DataFrame:
    """Each known vendor's rows numbered from 1 by date, then id, NULLs last in both.

    All rows are numbered in one order, vendor by vendor, and each vendor's first number
    is taken off, so no busy vendor is ever ordered in a single task.
    """
    rows = typed_invoices.where(F.col(S.VENDOR).isNotNull()).select(S.VENDOR, S.INVOICE_ID, S.INVOICE_DATE)
    numbered = ids.ordinal_ids(rows, [S.VENDOR, S.INVOICE_DATE, S.INVOICE_ID], "_n")
    # Written, so that Spark can split a busy vendor's side of the join.
    first = session.materialised(numbered.groupBy(S.VENDOR).agg(F.min("_n").alias("_first")), "vendor-starts")
    return numbered.join(first, S.VENDOR).select(
        S.VENDOR, (F.col("_n") - F.col("_first") + 1).alias("position"), S.INVOICE_ID, S.INVOICE_DATE
    )


def months_text(gap_days: Column) -> Column:
    """gap / 30 rounded to two decimals, printed shortest: 3.03, 4.0, 12.5."""
    return numbers.short_decimal(numbers.hundredths(numbers.half_even_quotient(gap_days * 100, F.lit(30))))


def vendor_not_seen_in_a_while(days: DataFrame, gap_days: int = GAP_DAYS, detector: int | None = None) -> DataFrame:
    """Alert on a billing day more than ``gap_days`` after the vendor's previous one.

    The alert names the day's first invoice (smallest id, NULLs last); later rows of
    the same day have a gap of 0 and never fire.
    """
    fired = day_gaps(days).where(F.col("day_gap") > gap_days)
    text = F.concat(
        F.lit("First new bill in "), months_text(F.col("day_gap")), F.lit(" months from vendor "), F.col(S.VENDOR)
    )
    return alert_projection(
        fired,
        glean_date=F.col(S.INVOICE_DATE),
        glean_text=text,
        glean_type=S.TYPE_VENDOR_NOT_SEEN,
        glean_location=S.LOCATION_INVOICE,
        invoice_id=F.col("first_id"),
        vendor=F.col(S.VENDOR),
        detector=detector,
    )


def vendor_gap_summary(days: DataFrame, gap_days: int = GAP_DAYS) -> DataFrame:
    """Per vendor with at least one gap: silences over the threshold, longest gap, last return.

    Gaps between rows of one day are 0, so the longest gap is the longest gap between
    billing days, or 0 for a vendor whose dated rows all share one day.
    """
    g = day_gaps(days)
    over = F.col("day_gap") > gap_days
    return (
        g.groupBy(S.VENDOR)
        .agg(
            F.sum("rows").alias("_rows"),
            F.count(F.when(over, 1)).alias("gaps_over_90"),
            F.max("day_gap").alias("_longest"),
            F.max(F.when(over, F.col(S.INVOICE_DATE))).alias("last_return"),
        )
        .where(F.col("_rows") >= 2)
        .select(
            S.VENDOR,
            F.col("gaps_over_90").cast("long"),
            F.coalesce(F.col("_longest"), F.lit(0)).cast("int").alias("longest_gap_days"),
            "last_return",
        )
    )
