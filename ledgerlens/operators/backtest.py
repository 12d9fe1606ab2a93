"""Overdue alerts as each day's run would have sent them, against what is known in the end.

An invoice counts from two days on: its own date, and the day it was extracted. Running the
detector once for every day would read the ledger thousands of times. Instead, each thing an
alert depends on is turned into the day from which it holds: when each billed period was first
known to be billed, when the period's own invoice was known, how the vendor's usual day moved,
and how the calendar grew. One pass over these tables then judges all days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens import schema as S
from ledgerlens.functions import dates
from ledgerlens.operators import cadence as C
from ledgerlens.operators.calendar import Bounds

SEEN = "seen"


def known_days(typed_invoices: DataFrame) -> DataFrame:
    """Rows of every vendor, invoice date and ``seen``, the day of extraction, which a run of that day includes."""
    return (
        typed_invoices.where(F.col(S.INVOICE_DATE).isNotNull())
        .groupBy(S.VENDOR, S.INVOICE_DATE, F.to_date("extracted_at").alias(SEEN))
        .agg(F.count("*").alias("rows"))
    )


def calendar_by_day(known: DataFrame) -> DataFrame:
    """The calendar's ``_lo`` as the run of each ``_day`` knew it; only days up to the calendar's last one of then."""
    daily = known.where(F.col(SEEN).isNotNull()).groupBy(SEEN).agg(F.min(S.INVOICE_DATE).alias("_min"), F.max(S.INVOICE_DATE).alias("_max"))
    # At most one row for each day of extraction.
    order = Window.orderBy(SEEN)
    last = F.least(F.date_sub(F.lead(SEEN).over(order), 1), dates.next_month(F.max("_max").over(order)))
    spans = daily.select(SEEN, dates.month_start(F.min("_min").over(order)).alias("_lo"), last.alias("_last"))
    return spans.where(F.col(SEEN) <= F.col("_last")).select("_lo", F.explode(F.sequence(SEEN, "_last")).alias("_day"))


def usual_day_changes(known: DataFrame, cadence: C.Cadence) -> DataFrame:
    """Each vendor's usual billing day from every day on which new rows were seen.

    Counts only grow, so the day number that leads is the largest count reached so far.
    """
    counted = known.groupBy(S.VENDOR, SEEN, cadence.day_number(F.col(S.INVOICE_DATE)).alias("_dn")).agg(F.sum("rows").alias("_n"))
    upto = F.sum("_n").over(Window.partitionBy(S.VENDOR, "_dn").orderBy(SEEN))
    reached = counted.withColumn("_reached", F.struct(upto.alias("n"), (-F.col("_dn")).alias("day")))
    daily = reached.groupBy(S.VENDOR, SEEN).agg(F.max("_reached").alias("_reached"))
    leading = F.max("_reached").over(Window.partitionBy(S.VENDOR).orderBy(SEEN))
    return daily.select(S.VENDOR, F.col(SEEN).alias("_day"), (-leading["day"]).alias("_usual"))


def sent_alerts(known: DataFrame, cadence: C.Cadence) -> DataFrame:
    """``canonical_vendor_id`` and ``glean_date`` of every overdue alert that the run of its own day gave."""
    known = known.where(F.col(S.VENDOR).isNotNull() & F.col(SEEN).isNotNull())
    months, streak = cadence.months, cadence.streak
    periods = known.groupBy(S.VENDOR, cadence.period_start(F.col(S.INVOICE_DATE)).alias("_p")).agg(
        F.min(SEEN).alias("_billed"), F.min(F.greatest(S.INVOICE_DATE, SEEN)).alias("_arrived")
    )
    # Every billed period speaks for itself and for those that it helps to arm.
    said = periods.select(S.VENDOR, "_p", "_billed", "_arrived", F.explode(F.sequence(F.lit(0), F.lit(streak))).alias("_back"))
    armed = (
        said.groupBy(S.VENDOR, F.add_months("_p", F.col("_back") * months).alias("_p"))
        .agg(
            F.count(F.when(F.col("_back") > 0, 1)).alias("_run"),
            F.max(F.when(F.col("_back") > 0, F.col("_billed"))).alias("_from"),
            F.min(F.when(F.col("_back") == 0, F.col("_arrived"))).alias("_arrived"),
        )
        .where(F.col("_run") == streak)
    )
    last = F.least(F.date_sub(F.add_months("_p", months), 1), F.date_sub("_arrived", 1))
    spans = armed.select(S.VENDOR, "_p", F.greatest("_p", "_from").alias("_first"), last.alias("_last")).where("_first <= _last")
    days = spans.select(S.VENDOR, "_p", F.explode(F.sequence("_first", "_last")).alias("_day"))
    # Changes of a day come before the day itself, whose run has seen them.
    none = F.lit(None)
    both = days.withColumns({"_usual": none.cast("int"), "_asked": F.lit(1)}).unionByName(
        usual_day_changes(known, cadence).withColumns({"_p": none.cast("date"), "_asked": F.lit(0)})
    )
    latest = F.last("_usual", ignorenulls=True).over(Window.partitionBy(S.VENDOR).orderBy("_day", "_asked"))
    return both.withColumn("_usual", latest).where((F.col("_asked") == 1) & (cadence.day_number(F.col("_day")) > F.col("_usual")))


def overdue_alert_backtest(known: DataFrame, vendor_days: DataFrame, bounds: Bounds) -> DataFrame:
    """Overdue alerts that were sent on their day, are final, or both: ``confirmed``, ``refuted`` or ``missed``.

    ``known`` is as ``known_days`` gives it; ``vendor_days`` and ``bounds`` are those of the whole ledger.
    Rows without a time of extraction were seen by no run and count in the final alerts alone.
    """
    calendar = calendar_by_day(known)
    parts = []
    for cadence in (C.MONTHLY, C.QUARTERLY):
        whole = F.add_months("_p", -cadence.months * cadence.streak) >= F.col("_lo")
        sent = sent_alerts(known, cadence).join(calendar, "_day").where(whole)
        final = C.overdue_intervals(vendor_days, bounds, cadence).select(S.VENDOR, F.explode(F.sequence("first_alert", "last_alert")).alias("glean_date"))
        parts.append(sent.select(S.VENDOR, F.lit(cadence.name).alias("cadence"), F.col("_day").alias("glean_date"), F.lit(1).alias("_side")))
        parts.append(final.select(S.VENDOR, F.lit(cadence.name).alias("cadence"), "glean_date", F.lit(2).alias("_side")))
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])
    outcome = F.get(F.array(F.lit("refuted"), F.lit("missed"), F.lit("confirmed")), (F.sum("_side") - 1).cast("int"))
    return rows.groupBy(S.VENDOR, "cadence", "glean_date").agg(outcome.alias("outcome"))
