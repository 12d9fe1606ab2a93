"""Calendar expressions over DATE columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(d: Column) -> Column:
    """First day of the month of ``d``."""
    return F.trunc(d, "month")


def quarter_start(d: Column) -> Column:
    """First day of the calendar quarter of ``d`` (a DATE, unlike date_trunc)."""
    return F.trunc(d, "quarter")


def next_month(d: Column) -> Column:
    return F.add_months(month_start(d), 1)


def day_of_quarter(d: Column) -> Column:
    """1 on the first day of the quarter, up to 92."""
    return F.datediff(d, quarter_start(d)) + 1


def first_quarter_on_or_after(d: Column) -> Column:
    """The first quarter start that is not before ``d``."""
    return F.when(d == quarter_start(d), d).otherwise(F.add_months(quarter_start(d), 3))


def month_number(d: Column) -> Column:
    """Months since year 0, so consecutive months differ by one."""
    return F.year(d) * 12 + F.month(d) - 1


def months_between_starts(later: Column, earlier: Column) -> Column:
    """Whole months from one month start to another."""
    return month_number(later) - month_number(earlier)
