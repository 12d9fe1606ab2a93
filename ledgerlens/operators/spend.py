"""Monthly spend, its trailing twelve-month mean, and the large-month-increase alert."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens import schema as S
from ledgerlens.functions import dates, numbers
from ledgerlens.operators import daily
from ledgerlens.operators.alerts import alert_projection
from ledgerlens.operators.calendar import Bounds

TRAILING_MONTHS = 12


@dataclass(frozen=True)
class SpendTiers:
    """Amount bands and the multiple of the trailing mean each must exceed.

    A month with total x fires when x > top_floor and x > top_multiple * mean, when
    middle_floor < x < top_floor and x > middle_multiple * mean, or when low_floor <= x
    < middle_floor and x > low_multiple * mean. Totals equal to a floor between bands
    (1000 and 10000 by default) fall in no band. The top band fires on spend above
    half the mean, so it also flags months below the mean.
    """

    top_floor: int = 10000
    middle_floor: int = 1000
    low_floor: int = 100
    # Multiples as (numerator, denominator) so comparisons stay exact.
    top_multiple: tuple[int, int] = (1, 2)
    middle_multiple: tuple[int, int] = (2, 1)
    low_multiple: tuple[int, int] = (5, 1)


DEFAULT_TIERS = SpendTiers()


def vendor_months(days: DataFrame) -> DataFrame:
    """Per known vendor and billed month: exact spend, invoice rows and first invoice date."""
    return (
        daily.known_vendor_days(days)
        .groupBy(S.VENDOR, dates.month_start(F.col(S.INVOICE_DATE)).alias("month_start"))
        .agg(
            F.sum("spend").cast(S.SPEND_TYPE).alias("spend"),
            F.sum("rows").cast(T.LongType()).alias("invoices"),
            F.min(S.INVOICE_DATE).alias("first_date"),
        )
    )


def monthly_spend(days: DataFrame) -> DataFrame:
    return vendor_months(days).select(S.VENDOR, "month_start", "spend", "invoices")


def monthly_spend_filled(months: DataFrame, month_grid: DataFrame) -> DataFrame:
    """Spend on the dense vendor-month grid, 0 for months without invoices."""
    return month_grid.join(months.select(S.VENDOR, "month_start", "spend"), [S.VENDOR, "month_start"], "left").select(
        S.VENDOR, "month_start", F.coalesce(F.col("spend"), F.lit(0).cast(S.SPEND_TYPE)).cast(S.SPEND_TYPE).alias("spend")
    )


def _trailing_sum(spend: Column, window) -> Column:
    return F.sum(spend).over(window).cast(S.SPEND_TYPE)


def with_trailing_mean(filled: DataFrame, bounds: Bounds, months: int = TRAILING_MONTHS) -> DataFrame:
    """Add s12 and avg12 to a dense vendor-month series; NULL until the window is full.

    The warm-up counts from the calendar start, so a vendor that starts later is
    padded with zero months and is judged from its first month.
    """
    w = Window.partitionBy(S.VENDOR).orderBy("month_start").rowsBetween(1 - months, 0)
    full = dates.months_between_starts(F.col("month_start"), bounds.lo) >= months - 1
    s12 = F.when(full, _trailing_sum(F.col("spend"), w))
    return filled.withColumn("s12", s12).withColumn("avg12", F.col("s12").cast(T.DoubleType()) / months)


def trailing_12m_average(filled: DataFrame, bounds: Bounds, months: int = TRAILING_MONTHS) -> DataFrame:
    return with_trailing_mean(filled, bounds, months).select(S.VENDOR, "month_start", "s12", "avg12")


def spend_tiers(
    months: DataFrame, bounds: Bounds, tiers: SpendTiers = DEFAULT_TIERS, trailing: int = TRAILING_MONTHS
) -> DataFrame:
    """Billed vendor-months past the warm-up with their band and whether they fire.

    Empty months add nothing to a trailing sum, so the sum runs over billed months
    only, framed by a month-number range instead of a dense grid.
    """
    w = Window.partitionBy(S.VENDOR).orderBy(dates.month_number(F.col("month_start"))).rangeBetween(1 - trailing, 0)
    x = F.col("x")
    s12 = F.col("s12")
    tier = (
        F.when(x > tiers.top_floor, "top")
        .when((x > tiers.middle_floor) & (x < tiers.top_floor), "middle")
        .when((x >= tiers.low_floor) & (x < tiers.middle_floor), "low")
        .otherwise("none")
    )

    def beats(multiple: tuple[int, int]) -> Column:
        num, den = multiple
        # x > (num / den) * (s12 / trailing)  <=>  trailing * den * x > num * s12
        return x * (trailing * den) > s12 * num

    fires = (
        ((F.col("tier") == "top") & beats(tiers.top_multiple))
        | ((F.col("tier") == "middle") & beats(tiers.middle_multiple))
        | ((F.col("tier") == "low") & beats(tiers.low_multiple))
    )
    judged = F.col("month_start") >= F.add_months(bounds.lo, trailing - 1)
    return (
        months.select(S.VENDOR, "month_start", F.col("spend").alias("x"), _trailing_sum(F.col("spend"), w).alias("s12"))
        .where(judged)
        .withColumn("tier", tier)
        .withColumn("fires", F.coalesce(fires, F.lit(False)))
        .select(S.VENDOR, "month_start", "x", "s12", "tier", "fires")
    )


def percent_of_mean_text(x: Column, s12: Column, trailing: int = TRAILING_MONTHS) -> Column:
    """x / (s12 / trailing) * 100, rounded half-even to two decimals; ``inf`` for a zero sum."""
    x_cents = (x * 100).cast(T.DecimalType(38, 0))
    s12_cents = (s12 * 100).cast(T.DecimalType(38, 0))
    hundredths_of_pct = numbers.half_even_quotient(x_cents * (trailing * 100 * 100), s12_cents)
    return F.when(s12 == 0, F.lit("inf")).otherwise(numbers.short_decimal(numbers.hundredths(hundredths_of_pct)))


def large_month_increase_mtd(
    months: DataFrame, bounds: Bounds, tiers: SpendTiers = DEFAULT_TIERS, detector: int | None = None
) -> DataFrame:
    """Alert on each vendor-month whose spend passes its band's threshold, dated the 1st."""
    fired = spend_tiers(months, bounds, tiers).where(F.col("fires"))
    text = F.concat(
        F.lit("Monthly spend with "),
        F.col(S.VENDOR),
        F.lit(" is $"),
        numbers.short_decimal(F.col("x")),
        F.lit(" ("),
        percent_of_mean_text(F.col("x"), F.col("s12")),
        F.lit("%) higher than average."),
    )
    return alert_projection(
        fired,
        glean_date=F.col("month_start"),
        glean_text=text,
        glean_type=S.TYPE_LARGE_MONTH_INCREASE,
        glean_location=S.LOCATION_VENDOR,
        invoice_id=None,
        vendor=F.col(S.VENDOR),
        detector=detector,
    )
