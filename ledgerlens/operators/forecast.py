"""Next month's spend of every vendor, from whichever simple rule has served that vendor best."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens import schema as S
from ledgerlens.operators.calendar import Bounds

BACKTEST_MONTHS = 12


def spend_series(months: DataFrame, bounds: Bounds) -> DataFrame:
    """``spend`` of every vendor in ``months`` and each month from its first one to the calendar's last."""
    first = months.groupBy(S.VENDOR).agg(F.min("month_start").alias("_first"))
    grid = first.select(S.VENDOR, F.explode(F.sequence(F.col("_first"), bounds.hi, F.expr("INTERVAL 1 MONTH"))).alias("month_start"))
    return grid.join(months.select(S.VENDOR, "month_start", "spend"), [S.VENDOR, "month_start"], "left").select(
        S.VENDOR, "month_start", F.coalesce("spend", F.lit(0).cast(S.SPEND_TYPE)).alias("spend")
    )


def _middle(values: Column) -> Column:
    """Median of an array; the mean of the middle two if their number is even."""
    ordered, n = F.array_sort(values), F.size(values)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2


def candidates(past: Column) -> list[Column]:
    """Forecasts from ``past``, the spend of the last twelve months, the latest last."""
    ago = lambda months: F.get(past, F.lit(12 - months))
    total = F.aggregate(past, F.lit(0.0), lambda a, b: a + b)
    return [
        _middle(past),
        _middle(F.slice(past, 7, 6)),
        _middle(F.slice(past, 10, 3)),
        _middle(F.array(ago(3), ago(6), ago(9))),
        ago(3),
        total / 12,
    ]


def monthly_spend_forecast(series: DataFrame, bounds: Bounds, backtest_months: int = BACKTEST_MONTHS) -> DataFrame:
    """Expected spend of each vendor in the calendar's last month and in the ``backtest_months`` before it.

    ``series`` is as ``spend_series`` gives it. Several rules (medians and means of the
    last months, or the same month of past quarters) forecast every month from those before it, and
    the rule whose forecasts were off by least over the last twelve months is used. So a
    forecast follows from earlier invoices alone. A vendor is forecast from the month after its first
    invoice; months before that count as zero.
    """
    by_month = Window.partitionBy(S.VENDOR).orderBy("month_start")
    before = by_month.rowsBetween(-12, -1)
    spend = F.col("spend").cast("double")
    listed = F.collect_list("_x").over(before)
    past = F.concat(F.array_repeat(F.lit(0.0), 12 - F.size("_past")), F.col("_past"))
    with_past = series.select(S.VENDOR, "month_start", spend.alias("_x")).withColumns({"_past": listed, "_started": F.row_number().over(by_month) > 1})
    guessed = with_past.withColumn("_past", past).withColumn("_guesses", F.array(*candidates(F.col("_past"))))
    rules = range(len(candidates(F.col("_past"))))
    off = [F.coalesce(F.sum(F.abs(F.get("_guesses", F.lit(i)) - F.col("_x"))).over(before), F.lit(0.0)) for i in rules]
    # Of rules that were off alike, the first counts.
    best = F.array_min(F.array(*[F.struct(o.alias("off"), F.lit(i).alias("rule")) for i, o in enumerate(off)]))["rule"]
    wanted = (F.col("month_start") >= F.add_months(bounds.hi, -backtest_months)) & F.col("_started")
    return guessed.withColumn("_rule", best).where(wanted).select(S.VENDOR, "month_start", F.get("_guesses", "_rule").alias("forecast"))
