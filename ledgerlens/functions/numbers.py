"""Exact decimal rounding and number rendering for alert texts."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INT = T.DecimalType(38, 0)


def half_even_quotient(num: Column, den: Column) -> Column:
    """Round num / den to the nearest integer, ties to even, exactly.

    Both inputs must hold integral values. The quotient is truncated toward zero
    with SQL ``div`` and the remainder decides the rounding, so no floating point
    is involved.
    """
    n = num.cast(_INT)
    d = den.cast(_INT)
    quotient = F.call_function("div", n, d)
    remainder = n - quotient.cast(_INT) * d
    twice = F.abs(remainder) * 2
    mag = F.abs(d)
    bump = F.when(twice > mag, 1).when((twice == mag) & (quotient % 2 != 0), 1).otherwise(0)
    negative = (n < 0) != (d < 0)
    return quotient + F.when(negative, -bump).otherwise(bump)


def hundredths(units: Column) -> Column:
    """An integer count of hundredths as an exact DECIMAL(38,2)."""
    return (units.cast(T.DecimalType(36, 0)) * F.lit(Decimal("0.01"))).cast(T.DecimalType(38, 2))


def short_decimal(value: Column) -> Column:
    """Render a two-decimal value with one trailing zero dropped: 4.0, 3.03, 12.5.

    For values with at most two decimals this is the shortest text that keeps at
    least one digit after the point.
    """
    text = value.cast(T.DecimalType(38, 2)).cast(T.StringType())
    return F.regexp_replace(text, r"(\.[0-9])0$", "$1")


def half_away_quotient(num: Column, den: Column) -> Column:
    """Round num / den to the nearest integer, ties away from zero, exactly; ``den`` is above zero."""
    n, d = num.cast(_INT), den.cast(_INT)
    quotient = F.call_function("div", F.abs(n) * 2 + d, d * 2)
    return F.when(n < 0, -quotient).otherwise(quotient)
