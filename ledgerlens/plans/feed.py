"""The alert feed: five detectors over one typed ledger, stacked and numbered.

``Ledger`` holds the typed inputs and the intermediates the detectors share. The
vendor-day aggregate feeds four detectors and the calendar bounds. It is small (at
most one row per vendor and day, and the date span is fixed) but costs a full scan
and shuffle of the invoices, so it is computed once and written to the shared
folder; every detector and bound then reads the materialised table, and a lost
executor does not send the plan back to the raw scan.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens import schema as S
from ledgerlens import session
from ledgerlens.operators import accrual, cadence, calendar, daily, gaps, ids, spend
from ledgerlens.operators.alerts import without_detector


class Ledger:
    """Typed invoices and line items with their shared derived tables."""

    def __init__(self, invoices: DataFrame, lines: DataFrame, materialise: bool = True):
        self.invoices = invoices
        self.lines = lines
        self.materialise = materialise

    @cached_property
    def days(self) -> DataFrame:
        """The vendor-day aggregate, materialised on first use unless the plan reads it once."""
        days = daily.vendor_days(self.invoices)
        return session.materialised(days, "vendor-days") if self.materialise else days

    @cached_property
    def bounds(self) -> calendar.Bounds:
        return calendar.Bounds(self.days)

    @cached_property
    def scanned_bounds(self) -> calendar.Bounds:
        """The same bounds straight from the invoices, for plans that need no vendor-days."""
        return calendar.Bounds(self.invoices)

    @property
    def vendors(self) -> DataFrame:
        return calendar.distinct_vendors(self.invoices)

    @property
    def months(self) -> DataFrame:
        return spend.vendor_months(self.days)

    def month_grid(self) -> DataFrame:
        return calendar.vendor_month_grid(self.vendors, self.scanned_bounds)

    def quarter_grid(self) -> DataFrame:
        return calendar.vendor_quarter_grid(self.vendors, self.scanned_bounds)


CADENCES = {S.DETECTOR_NO_INVOICE_MONTHLY: cadence.MONTHLY, S.DETECTOR_NO_INVOICE_QUARTERLY: cadence.QUARTERLY}


def _invoice_alerts(ledger: Ledger) -> list[DataFrame]:
    """The alerts that an invoice or a billed month gives rise to."""
    return [
        gaps.vendor_not_seen_in_a_while(ledger.days, detector=S.DETECTOR_VENDOR_NOT_SEEN),
        accrual.accrual_alert(ledger.invoices, ledger.lines, detector=S.DETECTOR_ACCRUAL),
        spend.large_month_increase_mtd(ledger.months, ledger.bounds, detector=S.DETECTOR_LARGE_MONTH_INCREASE),
    ]


def detector_alerts(ledger: Ledger) -> DataFrame:
    """The bag union of all five detectors, tagged with the detector number."""
    overdue = [cadence.no_invoice_received(ledger.days, ledger.bounds, each, detector=number) for number, each in CADENCES.items()]
    return reduce(DataFrame.unionByName, _invoice_alerts(ledger) + overdue)


def differing_alerts(old: Ledger, new: Ledger) -> tuple[DataFrame, DataFrame]:
    """The alerts of two ledgers as ``detector_alerts`` gives them, without overdue alerts that both have.

    Overdue alerts are most of a feed, one for each day of an interval. Intervals found in both
    ledgers are left out before they are spread over their days.
    """
    sides = _invoice_alerts(old), _invoice_alerts(new)
    for number, each in CADENCES.items():
        before, after = (cadence.overdue_intervals(ledger.days, ledger.bounds, each) for ledger in (old, new))
        signed = after.withColumn("_side", F.lit(1)).unionByName(before.withColumn("_side", F.lit(-1)))
        net = signed.groupBy(*after.columns).agg(F.sum("_side").alias("_side")).where(F.col("_side") != 0)
        changed = session.materialised(net, "changed-intervals")
        for parts, side in zip(sides, (-1, 1)):
            parts.append(cadence.overdue_alerts(changed.where(F.col("_side") == side), each, detector=number))
    return reduce(DataFrame.unionByName, sides[0]), reduce(DataFrame.unionByName, sides[1])


def number_alerts(alerts: DataFrame) -> DataFrame:
    """Add glean_id 0..n-1 ordered by detector, vendor, date, invoice id and text."""
    order = ["detector", S.VENDOR, "glean_date", "invoice_id", "glean_text"]
    return ids.ordinal_ids(alerts, order, "glean_id").select(*S.FEED_COLUMNS)


def alert_feed(ledger: Ledger) -> DataFrame:
    """All alerts, numbered. The union is materialised once, since Spark reads it a first
    time to find even ranges and again to sort it."""
    return number_alerts(session.materialised(detector_alerts(ledger), "alerts"))


def content_ids(alerts: DataFrame) -> DataFrame:
    """Add content-derived ids: MD5 of detector|vendor|date|invoice|text|k.

    ``k`` ranks otherwise identical rows of one detector from 0, so every id is
    distinct and an alert keeps its id while its content and rank stay the same.
    """
    same = ["detector"] + S.ALERT_COLUMNS
    # Only the accrual alert can repeat: it judges invoice rows, the others a vendor's day or month.
    # So the many overdue alerts pass through and are not held for counting.
    repeats = F.col("detector") == S.DETECTOR_ACCRUAL
    copies = alerts.where(repeats).groupBy(*same).agg(F.count(F.lit(1)).alias("_n"))
    ranked = copies.select(*same, F.explode(F.sequence(F.lit(0), F.col("_n").cast("int") - 1)).alias("_k"))
    ranked = ranked.unionByName(alerts.where(~repeats).select(*same, F.lit(0).alias("_k")))
    key = F.concat_ws(
        "|",
        F.col("detector").cast(T.StringType()),
        F.coalesce(F.col(S.VENDOR), F.lit("")),
        F.coalesce(F.date_format("glean_date", "yyyy-MM-dd"), F.lit("")),
        F.coalesce(F.col("invoice_id"), F.lit("")),
        F.coalesce(F.col("glean_text"), F.lit("")),
        F.col("_k").cast(T.StringType()),
    )
    return ranked.select(*S.ALERT_COLUMNS, ids.uuid_shaped_md5(key).alias("glean_id"))


def alert_feed_uuid(ledger: Ledger) -> DataFrame:
    """The feed with ids that follow from each alert's content."""
    return content_ids(detector_alerts(ledger))


def alert_counts_by_vendor(ledger: Ledger) -> DataFrame:
    return (
        without_detector(detector_alerts(ledger))
        .groupBy(S.VENDOR, "glean_type")
        .agg(
            F.count(F.lit(1)).cast(T.LongType()).alias("alerts"),
            F.min("glean_date").alias("first_date"),
            F.max("glean_date").alias("last_date"),
        )
    )


def alert_daily_counts(ledger: Ledger) -> DataFrame:
    return (
        without_detector(detector_alerts(ledger))
        .groupBy("glean_date", "glean_type")
        .agg(
            F.count(F.lit(1)).cast(T.LongType()).alias("alerts"),
            F.countDistinct(S.VENDOR).cast(T.LongType()).alias("vendors"),
        )
    )


def alert_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Added and withdrawn copies of each distinct alert row between two feeds.

    Both feeds are tagged +1/-1 and summed per distinct row in a single
    aggregation, so no join is needed and NULL fields compare equal.
    """
    signed = without_detector(new).withColumn("_d", F.lit(1)).unionByName(
        without_detector(old).withColumn("_d", F.lit(-1))
    )
    net = signed.groupBy(*S.ALERT_COLUMNS).agg(F.sum("_d").alias("_net")).where(F.col("_net") != 0)
    return net.select(
        *S.ALERT_COLUMNS,
        F.when(F.col("_net") > 0, "added").otherwise("withdrawn").alias("change"),
        F.abs("_net").cast(T.LongType()).alias("copies"),
    )
