"""Vendor profiles built on the shared ledger tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens import schema as S
from ledgerlens.functions import dates
from ledgerlens.operators import cadence, daily, gaps, spend
from ledgerlens.plans.feed import Ledger


def month_states(ledger: Ledger) -> DataFrame:
    """The dense vendor-month grid with spend, invoice count, billed flag and first date."""
    m = ledger.months
    return ledger.month_grid().join(m, [S.VENDOR, "month_start"], "left").select(
        S.VENDOR,
        "month_start",
        F.coalesce("spend", F.lit(0).cast(S.SPEND_TYPE)).cast(S.SPEND_TYPE).alias("spend"),
        F.coalesce("invoices", F.lit(0)).cast(T.LongType()).alias("invoices"),
        F.col("first_date").isNotNull().cast(T.IntegerType()).alias("billed"),
        "first_date",
    )


def vendor_month_profile(ledger: Ledger) -> DataFrame:
    states = month_states(ledger)
    with_mean = spend.with_trailing_mean(states, ledger.bounds)
    with_streak = cadence.billing_streak(with_mean, cadence.MONTHLY)
    return with_streak.select(
        S.VENDOR, "month_start", "spend", "invoices", "avg12", "billed", "armed", "first_date"
    )


def vendor_month_days(ledger: Ledger) -> DataFrame:
    """Every vendor-day of the calendar with its month's billing state.

    Each grid month expands to its own days (the last month only to ``hi``), so the
    state is carried without joining a day grid to the months.
    """
    states = month_states(ledger)
    last = F.least(F.last_day(F.col("month_start")), ledger.bounds.hi)
    return states.select(
        S.VENDOR,
        F.explode(F.sequence(F.col("month_start"), last)).alias("day"),
        "month_start",
        (F.col("billed") == 1).alias("billed"),
        "first_date",
    )


def vendor_quarter_days(ledger: Ledger) -> DataFrame:
    """Every day of every calendar quarter, per vendor, with the quarter's billing state.

    Days before the first calendar quarter (when lo falls inside a quarter) belong to
    no calendar quarter and are not listed; the last quarter stops at ``hi``.
    """
    presence = cadence.period_presence(ledger.quarter_grid(), ledger.days, cadence.QUARTERLY)
    last = F.least(F.date_sub(F.add_months(F.col("quarter_start"), 3), 1), ledger.bounds.hi)
    return presence.select(
        S.VENDOR,
        F.explode(F.sequence(F.col("quarter_start"), last)).alias("day"),
        "quarter_start",
        (F.col("billed") == 1).alias("billed"),
        "first_date",
    )


def vendor_billing_cadence(ledger: Ledger) -> DataFrame:
    known = daily.known_vendor_days(ledger.days)
    d = F.col(S.INVOICE_DATE)
    span = known.groupBy(S.VENDOR).agg(
        F.sum("rows").cast(T.LongType()).alias("invoices"),
        F.min(d).alias("first_date"),
        F.max(d).alias("last_date"),
        F.countDistinct(dates.month_start(d)).cast(T.LongType()).alias("months_billed"),
        F.countDistinct(dates.quarter_start(d)).cast(T.LongType()).alias("quarters_billed"),
    )
    longest = gaps.day_gaps(ledger.days).groupBy(S.VENDOR).agg(F.max("day_gap").alias("_longest"))
    um = cadence.usual_billing_day(ledger.days, cadence.MONTHLY).select(
        S.VENDOR, F.col("usual_day").alias("usual_day_month")
    )
    uq = cadence.usual_billing_day(ledger.days, cadence.QUARTERLY).select(
        S.VENDOR, F.col("usual_day").alias("usual_day_quarter")
    )
    joined = (
        ledger.vendors.join(span, S.VENDOR, "left")
        .join(longest, S.VENDOR, "left")
        .join(um, S.VENDOR, "left")
        .join(uq, S.VENDOR, "left")
    )
    invoices = F.coalesce("invoices", F.lit(0))
    return joined.select(
        S.VENDOR,
        invoices.cast(T.LongType()).alias("invoices"),
        "first_date",
        "last_date",
        F.coalesce("months_billed", F.lit(0)).cast(T.LongType()).alias("months_billed"),
        F.coalesce("quarters_billed", F.lit(0)).cast(T.LongType()).alias("quarters_billed"),
        F.coalesce("usual_day_month", F.lit(0)).cast(T.IntegerType()).alias("usual_day_month"),
        F.coalesce("usual_day_quarter", F.lit(0)).cast(T.IntegerType()).alias("usual_day_quarter"),
        F.when(invoices >= 2, F.coalesce("_longest", F.lit(0))).cast(T.IntegerType()).alias("longest_gap_days"),
    )


def overdue_vendors_at_end(ledger: Ledger) -> DataFrame:
    """Vendors overdue on the last day of the data's final month, per cadence."""
    as_of = F.date_sub(ledger.bounds.hi, 1)
    parts = []
    for c in (cadence.MONTHLY, cadence.QUARTERLY):
        iv = cadence.overdue_intervals(ledger.days, ledger.bounds, c)
        parts.append(
            iv.where((F.col("first_alert") <= as_of) & (F.col("last_alert") >= as_of)).select(
                S.VENDOR,
                F.lit(c.name).alias("cadence"),
                "usual_day",
                F.col("first_alert").alias("overdue_since"),
            )
        )
    return parts[0].unionByName(parts[1])
