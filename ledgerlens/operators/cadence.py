"""Billing cadence: usual billing day, billed periods, streaks and overdue invoices.

A vendor's period (month or quarter) is *armed* when the ``streak`` periods just
before it are in the calendar and each holds an invoice. In an armed period every
day after the usual billing day, up to ``hi``, is overdue until the period's first
invoice arrives. Those days are contiguous, so the detectors compute one interval
per armed period from the billed periods alone and expand only the overdue days;
the dense vendor-by-day grid is never built.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens import schema as S
from ledgerlens.functions import dates
from ledgerlens.operators import daily
from ledgerlens.operators.alerts import alert_projection
from ledgerlens.operators.calendar import Bounds


@dataclass(frozen=True)
class Cadence:
    name: str
    months: int
    streak: int

    @property
    def period_col(self) -> str:
        return f"{self.name}_start"

    def period_start(self, d: Column) -> Column:
        return dates.month_start(d) if self.months == 1 else dates.quarter_start(d)

    def day_number(self, d: Column) -> Column:
        return F.dayofmonth(d) if self.months == 1 else dates.day_of_quarter(d)

    def calendar_start(self, bounds: Bounds) -> Column:
        return bounds.lo if self.months == 1 else bounds.first_quarter


MONTHLY = Cadence("month", 1, 3)
QUARTERLY = Cadence("quarter", 3, 2)


def usual_billing_day(days: DataFrame, cadence: Cadence) -> DataFrame:
    """Per vendor with dated rows: the most frequent day number (ties to the smallest).

    Rows are first counted per vendor and day number, at most 92 rows per vendor.
    """
    counts = (
        daily.known_vendor_days(days)
        .groupBy(S.VENDOR, cadence.day_number(F.col(S.INVOICE_DATE)).alias("_dn"))
        .agg(F.sum("rows").alias("_occ"))
    )
    best = counts.groupBy(S.VENDOR).agg(F.max(F.struct(F.col("_occ"), (-F.col("_dn")).alias("_neg_dn"))).alias("_best"))
    return best.select(
        S.VENDOR,
        (-F.col("_best._neg_dn")).cast(T.IntegerType()).alias("usual_day"),
        F.col("_best._occ").cast(T.LongType()).alias("occurrences"),
    )


def usual_billing_day_all(vendors: DataFrame, usual: DataFrame) -> DataFrame:
    """The usual day for every vendor; 0 (and 0 occurrences) without a valid date."""
    return vendors.join(usual, S.VENDOR, "left").select(
        S.VENDOR,
        F.coalesce("usual_day", F.lit(0)).cast(T.IntegerType()).alias("usual_day"),
        F.coalesce("occurrences", F.lit(0)).cast(T.LongType()).alias("occurrences"),
    )


def first_invoice_in_period(days: DataFrame, cadence: Cadence) -> DataFrame:
    """Per known vendor and billed period (before lo too): the first invoice date."""
    return (
        daily.known_vendor_days(days)
        .groupBy(S.VENDOR, cadence.period_start(F.col(S.INVOICE_DATE)).alias(cadence.period_col))
        .agg(F.min(S.INVOICE_DATE).alias("first_date"))
    )


def overdue_intervals(days: DataFrame, bounds: Bounds, cadence: Cadence) -> DataFrame:
    """One row per armed period with overdue days: usual day, first and last alert day.

    Works on billed in-calendar periods only (at most one per vendor and period):
    ``lag`` checks that the ``streak`` billed periods ending at p are consecutive,
    which arms p plus one period; ``lead`` finds that period's first invoice if it
    was billed.
    """
    p = cadence.period_col
    n, k = cadence.months, cadence.streak
    billed = first_invoice_in_period(days, cadence).where(F.col(p) >= cadence.calendar_start(bounds))
    w = Window.partitionBy(S.VENDOR).orderBy(p)
    run_start = F.lag(p, k - 1).over(w) if k > 1 else F.col(p)
    armed = billed.select(
        S.VENDOR,
        F.add_months(F.col(p), n).alias("_armed"),
        (run_start == F.add_months(F.col(p), -n * (k - 1))).alias("_run"),
        F.lead(p).over(w).alias("_next"),
        F.lead("first_date").over(w).alias("_next_first"),
    ).where(F.col("_run") & (F.col("_armed") <= bounds.hi))
    arrived = F.when(F.col("_next") == F.col("_armed"), F.col("_next_first"))
    usual = usual_billing_day(days, cadence)
    first_alert = F.date_add(F.col("_armed"), F.col("usual_day"))
    last_alert = F.least(
        F.date_sub(F.add_months(F.col("_armed"), n), 1), bounds.hi, F.date_sub(arrived, 1)
    )
    return (
        armed.join(usual, S.VENDOR)
        .select(
            S.VENDOR,
            F.col("_armed").alias(p),
            F.col("usual_day"),
            first_alert.alias("first_alert"),
            last_alert.alias("last_alert"),
        )
        .where(F.col("first_alert") <= F.col("last_alert"))
        .withColumn("days", (F.datediff("last_alert", "first_alert") + 1).cast(T.IntegerType()))
    )


def no_invoice_text(vendor: Column, usual: Column, day: Column, cadence: Cadence) -> Column:
    return F.concat(
        vendor,
        F.lit(" generally charges between on "),
        usual.cast(T.StringType()),
        F.lit(f" day of each {cadence.name} invoices are sent. On "),
        F.date_format(day, "yyyy-MM-dd"),
        F.lit(", an invoice from "),
        vendor,
        F.lit(" has not been received"),
    )


def no_invoice_received(
    days: DataFrame, bounds: Bounds, cadence: Cadence, detector: int | None = None
) -> DataFrame:
    """One alert per overdue day of every armed period."""
    return overdue_alerts(overdue_intervals(days, bounds, cadence), cadence, detector)


def overdue_alerts(intervals: DataFrame, cadence: Cadence, detector: int | None = None) -> DataFrame:
    """One alert per day of each of ``intervals``, as ``overdue_intervals`` gives them."""
    each_day = intervals.select(
        S.VENDOR, "usual_day", F.explode(F.sequence("first_alert", "last_alert")).alias("_day")
    )
    return alert_projection(
        each_day,
        glean_date=F.col("_day"),
        glean_text=no_invoice_text(F.col(S.VENDOR), F.col("usual_day"), F.col("_day"), cadence),
        glean_type=S.TYPE_NO_INVOICE_RECEIVED,
        glean_location=S.LOCATION_VENDOR,
        invoice_id=None,
        vendor=F.col(S.VENDOR),
        detector=detector,
    )


def period_presence(grid: DataFrame, days: DataFrame, cadence: Cadence) -> DataFrame:
    """The dense vendor-period grid with billed 1/0 and the period's first invoice date."""
    p = cadence.period_col
    first = first_invoice_in_period(days, cadence)
    return grid.join(first, [S.VENDOR, p], "left").select(
        S.VENDOR,
        p,
        F.col("first_date").isNotNull().cast(T.IntegerType()).alias("billed"),
        "first_date",
    )


def billing_streak(presence: DataFrame, cadence: Cadence) -> DataFrame:
    """Consecutive billed periods ending at each grid period, and whether it is armed."""
    p = cadence.period_col
    w = Window.partitionBy(S.VENDOR).orderBy(p)
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    idx = F.row_number().over(w) - 1
    with_idx = presence.withColumn("_idx", idx)
    last_gap = F.max(F.when(F.col("billed") == 0, F.col("_idx"))).over(upto)
    streaked = with_idx.withColumn(
        "streak",
        F.when(F.col("billed") == 1, F.col("_idx") - F.coalesce(last_gap, F.lit(-1))).otherwise(0).cast(T.IntegerType()),
    )
    return streaked.withColumn(
        "armed", F.coalesce(F.lag("streak").over(w) >= cadence.streak, F.lit(False))
    ).drop("_idx")


def vendor_cadence_class(days: DataFrame, min_share: float = 0.8, max_monthly_share_for_quarterly: float = 0.5) -> DataFrame:
    """Classify each dated vendor's rhythm as monthly, quarterly or irregular.

    The active span runs from the vendor's first to its last billed month. A vendor
    is ``monthly`` when it billed in at least 3 months and in at least ``min_share``
    of the months of its span; ``quarterly`` when it billed in at least 2 quarters
    and ``min_share`` of the quarters of its span, while billing in at most
    ``max_monthly_share_for_quarterly`` of the months; otherwise ``irregular``. The
    alert inbox can use it to keep the overdue alerts that fit a vendor's cadence.
    """
    d = F.col(S.INVOICE_DATE)
    per_vendor = daily.known_vendor_days(days).groupBy(S.VENDOR).agg(
        F.countDistinct(dates.month_start(d)).cast(T.LongType()).alias("months_billed"),
        F.countDistinct(dates.quarter_start(d)).cast(T.LongType()).alias("quarters_billed"),
        F.min(d).alias("_first"),
        F.max(d).alias("_last"),
    )
    span_months = (dates.months_between_starts(dates.month_start(F.col("_last")), dates.month_start(F.col("_first"))) + 1)
    span_quarters = (
        dates.months_between_starts(dates.quarter_start(F.col("_last")), dates.quarter_start(F.col("_first"))) / 3 + 1
    ).cast(T.LongType())
    month_share = F.col("months_billed") / F.col("span_months")
    quarter_share = F.col("quarters_billed") / F.col("span_quarters")
    cls = (
        F.when((F.col("months_billed") >= 3) & (month_share >= min_share), "monthly")
        .when(
            (F.col("quarters_billed") >= 2) & (quarter_share >= min_share) & (month_share <= max_monthly_share_for_quarterly),
            "quarterly",
        )
        .otherwise("irregular")
    )
    return (
        per_vendor.withColumn("span_months", span_months.cast(T.LongType()))
        .withColumn("span_quarters", span_quarters)
        .select(S.VENDOR, cls.alias("cadence"), "months_billed", "span_months", "quarters_billed", "span_quarters")
    )
