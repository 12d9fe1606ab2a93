"""The alert calendar: bounds, month, quarter and day calendars, dense vendor grids.

``lo`` is the first day of the month of the earliest valid invoice date and ``hi`` the
first day of the month after the latest one; ``hi`` is inside the calendar. Both are
taken over every typed invoice row. They reach other plans as scalar subqueries, so a
bound is one aggregate evaluated once per query and never a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens import schema as S
from ledgerlens.functions import dates


def calendar_bounds(typed_invoices: DataFrame) -> DataFrame:
    """One row (lo, hi), or none when no invoice date is valid."""
    d = F.col(S.INVOICE_DATE)
    return (
        typed_invoices.agg(F.min(d).alias("_min"), F.max(d).alias("_max"))
        .where(F.col("_min").isNotNull())
        .select(dates.month_start(F.col("_min")).alias("lo"), dates.next_month(F.col("_max")).alias("hi"))
    )


class Bounds:
    """lo and hi of a set of dated rows, as fields of one scalar subquery.

    All three bounds come from a single struct-valued subquery, so however often a
    plan refers to them Spark evaluates one aggregate and reuses its result.
    """

    def __init__(self, dated: DataFrame, date_col: str = S.INVOICE_DATE):
        d = F.col(date_col)
        self._agg = dated.agg(
            dates.month_start(F.min(d)).alias("lo"), dates.next_month(F.max(d)).alias("hi")
        )
        self._struct = self._agg.select(
            F.struct("lo", "hi", dates.first_quarter_on_or_after(F.col("lo")).alias("q0")).alias("b")
        )

    def _field(self, name: str) -> Column:
        return self._struct.scalar().getField(name)

    @property
    def lo(self) -> Column:
        return self._field("lo")

    @property
    def hi(self) -> Column:
        return self._field("hi")

    @property
    def first_quarter(self) -> Column:
        """The first quarter start on or after lo."""
        return self._field("q0")

    def frame(self) -> DataFrame:
        """A one-row frame holding the bounds (NULLs when there are none)."""
        return self._agg


def month_calendar(bounds: Bounds) -> DataFrame:
    return bounds.frame().select(
        F.explode(F.sequence(F.col("lo"), F.col("hi"), F.expr("INTERVAL 1 MONTH"))).alias("month_start")
    )


def quarter_calendar(bounds: Bounds) -> DataFrame:
    q0 = dates.first_quarter_on_or_after(F.col("lo"))
    seq = F.when(q0 <= F.col("hi"), F.sequence(q0, F.col("hi"), F.expr("INTERVAL 3 MONTHS")))
    return bounds.frame().select(F.explode(seq).alias("quarter_start"))


def day_calendar(bounds: Bounds) -> DataFrame:
    return bounds.frame().select(
        F.explode(F.sequence(F.col("lo"), F.col("hi"), F.expr("INTERVAL 1 DAY"))).alias("day")
    )


def distinct_vendors(typed_invoices: DataFrame) -> DataFrame:
    return typed_invoices.where(F.col(S.VENDOR).isNotNull()).select(S.VENDOR).distinct()


def vendor_month_grid(vendors: DataFrame, bounds: Bounds) -> DataFrame:
    """Every vendor with every calendar month, generated per vendor row (no join)."""
    seq = F.sequence(bounds.lo, bounds.hi, F.expr("INTERVAL 1 MONTH"))
    return vendors.select(S.VENDOR, F.explode(seq).alias("month_start"))


def vendor_quarter_grid(vendors: DataFrame, bounds: Bounds) -> DataFrame:
    q0, hi = bounds.first_quarter, bounds.hi
    seq = F.when(q0 <= hi, F.sequence(q0, hi, F.expr("INTERVAL 3 MONTHS")))
    return vendors.select(S.VENDOR, F.explode(seq).alias("quarter_start"))


def vendor_day_grid(vendors: DataFrame, bounds: Bounds) -> DataFrame:
    seq = F.sequence(bounds.lo, bounds.hi, F.expr("INTERVAL 1 DAY"))
    return vendors.select(S.VENDOR, F.explode(seq).alias("day"))


def date_features(typed_invoices: DataFrame) -> DataFrame:
    """Calendar parts of every validly dated invoice row."""
    d = F.col(S.INVOICE_DATE)
    return typed_invoices.where(d.isNotNull()).select(
        S.INVOICE_ID,
        S.INVOICE_DATE,
        dates.month_start(d).alias("month_start"),
        dates.quarter_start(d).alias("quarter_start"),
        dates.next_month(d).alias("next_month"),
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.quarter(d).alias("quarter"),
        F.dayofmonth(d).alias("day_of_month"),
        dates.day_of_quarter(d).alias("day_of_quarter"),
        F.datediff(F.col("period_end_date"), d).alias("days_to_period_end"),
    )
