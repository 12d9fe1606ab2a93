"""Jobs over a folder of ledger tables: one function per report, each (spark, folder).

The folder holds ``invoice.parquet``, ``line_item.parquet`` and ``csv_upload.parquet``.
Every function returns a DataFrame. Plans that read an intermediate result more than once
write it when they are built; the rest runs when the result is written or collected. Jobs
with an ``output`` write it first and return what they wrote.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens import schema as S
from ledgerlens import session
from ledgerlens.operators import accrual, backtest, cadence, calendar, current, daily, forecast, gaps, item_names, payments, prices, quality, recovery, service_cost, spend
from ledgerlens.plans import feed, profiles
from ledgerlens.sources import cells, csv_sink, csv_text, tables
from ledgerlens.sources.publish import replace_folder


def ledger(spark: SparkSession, folder: str, materialise: bool = True) -> feed.Ledger:
    """The typed ledger; ``materialise=False`` for reports that read the vendor-day table once."""
    return feed.Ledger(tables.typed_invoices(spark, folder), tables.typed_line_items(spark, folder), materialise)


def upload_ledger(spark: SparkSession, folder: str) -> feed.Ledger:
    """The ledger typed from raw CSV uploads; parsed once, then shared by every detector."""
    up = tables.uploads(spark, folder)
    return feed.Ledger(
        session.materialised(csv_text.scan_invoices(up), "upload-invoices"),
        session.materialised(csv_text.scan_line_items(up), "upload-lines"),
    )


# Calendar ----------------------------------------------------------------------------

def calendar_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """lo (first month with a valid invoice date) and hi (the month after the last); one row or none."""
    return calendar.calendar_bounds(tables.typed_invoices(spark, folder))


def month_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Month starts from lo to hi, both included: the months the monthly detectors judge."""
    return calendar.month_calendar(ledger(spark, folder).scanned_bounds)


def quarter_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Quarter starts in [lo, hi]; a quarter that begins before lo is left out."""
    return calendar.quarter_calendar(ledger(spark, folder).scanned_bounds)


def day_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Every day from lo to hi, both included."""
    return calendar.day_calendar(ledger(spark, folder).scanned_bounds)


def distinct_vendors(spark: SparkSession, folder: str) -> DataFrame:
    """Every non-null vendor id, dated or not: the vendors the detectors run over."""
    return ledger(spark, folder).vendors


def vendor_month_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Every vendor with every calendar month, for gap-filled monthly series."""
    return ledger(spark, folder).month_grid()


def vendor_quarter_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Every vendor with every calendar quarter, for gap-filled quarterly series."""
    return ledger(spark, folder).quarter_grid()


def vendor_day_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Every vendor with every calendar day; large by design (vendors x days)."""
    lg = ledger(spark, folder)
    return calendar.vendor_day_grid(lg.vendors, lg.scanned_bounds)


def vendor_month_days(spark: SparkSession, folder: str) -> DataFrame:
    """Each vendor-day with its month's billed flag and first invoice date, as a daily overdue test reads it."""
    return profiles.vendor_month_days(ledger(spark, folder))


def vendor_quarter_days(spark: SparkSession, folder: str) -> DataFrame:
    """Each vendor-day of the calendar quarters with its quarter's billed flag and first invoice date."""
    return profiles.vendor_quarter_days(ledger(spark, folder))


def date_features(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar parts of every validly dated invoice row: period starts, day numbers, days to period end."""
    return calendar.date_features(tables.typed_invoices(spark, folder))


# Profiles ----------------------------------------------------------------------------

def vendor_month_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per vendor and month: spend, invoice count, trailing mean, billed and armed flags, first invoice."""
    return profiles.vendor_month_profile(ledger(spark, folder))


def vendor_billing_cadence(spark: SparkSession, folder: str) -> DataFrame:
    """Per vendor: dated rows, span, billed months and quarters, usual days and longest silence."""
    return profiles.vendor_billing_cadence(ledger(spark, folder))


def vendor_gap_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per vendor with gaps: silences over 90 days, the longest gap and the last return after one."""
    return gaps.vendor_gap_summary(ledger(spark, folder, materialise=False).days)


def overdue_vendors_at_end(spark: SparkSession, folder: str) -> DataFrame:
    """Vendors overdue on the last day of the data's final month, per cadence, and since when."""
    return profiles.overdue_vendors_at_end(ledger(spark, folder))


# Gaps and timeline -------------------------------------------------------------------

def invoice_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Days since the vendor's previous dated invoice row, for every dated row."""
    lg = ledger(spark, folder, materialise=False)
    return gaps.invoice_gaps(lg.invoices, lg.days)


def vendor_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Each vendor's rows numbered from 1 by date then id, undated rows last."""
    return gaps.vendor_timeline(tables.typed_invoices(spark, folder))


def distinct_billing_dates(spark: SparkSession, folder: str) -> DataFrame:
    """One row per vendor and billing date."""
    return daily.distinct_billing_dates(ledger(spark, folder, materialise=False).days)


# Period ends -------------------------------------------------------------------------

def invoice_line_period_ends(spark: SparkSession, folder: str) -> DataFrame:
    """Invoice rows paired with their lines and the later of the two period ends."""
    lg = ledger(spark, folder)
    return accrual.invoice_line_period_ends(lg.invoices, lg.lines)


def latest_period_end(spark: SparkSession, folder: str) -> DataFrame:
    """Per invoice id: the latest period end over its headers and lines."""
    lg = ledger(spark, folder)
    return accrual.latest_period_end(lg.invoices, lg.lines)


def invoice_period_end_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every invoice row with its id's latest period end and the days between, for the accrual test."""
    lg = ledger(spark, folder)
    return accrual.invoice_period_end_join(lg.invoices, lg.lines)


# Spend -------------------------------------------------------------------------------

def monthly_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Exact spend and invoice count per vendor and billed month."""
    return spend.monthly_spend(ledger(spark, folder, materialise=False).days)


def monthly_spend_filled(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly spend on the dense vendor-month grid, 0 for months without invoices."""
    lg = ledger(spark, folder)
    return spend.monthly_spend_filled(lg.months, lg.month_grid())


def trailing_12m_average(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing twelve-month sum and mean of the filled monthly spend, NULL during warm-up."""
    lg = ledger(spark, folder)
    return spend.trailing_12m_average(spend.monthly_spend_filled(lg.months, lg.month_grid()), lg.bounds)


def spend_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """Judged vendor-months with their spend band and whether they pass its threshold."""
    lg = ledger(spark, folder)
    return spend.spend_tiers(lg.months, lg.bounds)


def approx_active_vendors_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog estimate of active vendors per billed month, within 5% of exact."""
    return quality.approx_active_vendors_by_month(tables.typed_invoices(spark, folder))


# Cadence -----------------------------------------------------------------------------

def usual_billing_day_month(spark: SparkSession, folder: str) -> DataFrame:
    """Each vendor's most frequent day of month (ties to the smallest; 0 without dates)."""
    lg = ledger(spark, folder)
    return cadence.usual_billing_day_all(lg.vendors, cadence.usual_billing_day(lg.days, cadence.MONTHLY))


def usual_billing_day_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Each vendor's most frequent day of quarter (ties to the smallest; 0 without dates)."""
    lg = ledger(spark, folder)
    return cadence.usual_billing_day_all(lg.vendors, cadence.usual_billing_day(lg.days, cadence.QUARTERLY))


def first_invoice_in_month(spark: SparkSession, folder: str) -> DataFrame:
    """Each vendor's first invoice date in every month it billed."""
    return cadence.first_invoice_in_period(ledger(spark, folder, materialise=False).days, cadence.MONTHLY)


def first_invoice_in_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Each vendor's first invoice date in every quarter it billed."""
    return cadence.first_invoice_in_period(ledger(spark, folder, materialise=False).days, cadence.QUARTERLY)


def month_presence(spark: SparkSession, folder: str) -> DataFrame:
    """The dense vendor-month grid with billed 1/0."""
    lg = ledger(spark, folder)
    return cadence.period_presence(lg.month_grid(), lg.days, cadence.MONTHLY).drop("first_date")


def quarter_presence(spark: SparkSession, folder: str) -> DataFrame:
    """The dense vendor-quarter grid with billed 1/0."""
    lg = ledger(spark, folder)
    return cadence.period_presence(lg.quarter_grid(), lg.days, cadence.QUARTERLY).drop("first_date")


def monthly_billing_streak(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of consecutive billed months and the months a run of 3 arms."""
    return cadence.billing_streak(month_presence(spark, folder), cadence.MONTHLY)


def quarterly_billing_streak(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of consecutive billed quarters and the quarters a run of 2 arms."""
    return cadence.billing_streak(quarter_presence(spark, folder), cadence.QUARTERLY)


def vendor_cadence_class(spark: SparkSession, folder: str) -> DataFrame:
    """Each vendor labelled monthly, quarterly or irregular by how fully it bills its span."""
    return cadence.vendor_cadence_class(ledger(spark, folder).days)


def overdue_intervals_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Each overdue stretch of a vendor's month as one interval of alert days."""
    lg = ledger(spark, folder)
    return cadence.overdue_intervals(lg.days, lg.bounds, cadence.MONTHLY)


def overdue_intervals_quarterly(spark: SparkSession, folder: str) -> DataFrame:
    """Each overdue stretch of a vendor's quarter as one interval of alert days."""
    lg = ledger(spark, folder)
    return cadence.overdue_intervals(lg.days, lg.bounds, cadence.QUARTERLY)


# Detectors and the feed --------------------------------------------------------------

def vendor_not_seen_in_a_while(spark: SparkSession, folder: str) -> DataFrame:
    """Alert on invoices dated more than 90 days after the vendor's previous one."""
    return gaps.vendor_not_seen_in_a_while(ledger(spark, folder, materialise=False).days)


def accrual_alert(spark: SparkSession, folder: str) -> DataFrame:
    """Alert on invoice rows whose service periods end more than 90 days after the invoice date."""
    lg = ledger(spark, folder)
    return accrual.accrual_alert(lg.invoices, lg.lines)


def large_month_increase_mtd(spark: SparkSession, folder: str) -> DataFrame:
    """Alert on vendor-months whose spend passes its band's multiple of the trailing mean."""
    lg = ledger(spark, folder)
    return spend.large_month_increase_mtd(lg.months, lg.bounds)


def no_invoice_received_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """One alert per overdue day of a month armed by three billed months."""
    lg = ledger(spark, folder)
    return cadence.no_invoice_received(lg.days, lg.bounds, cadence.MONTHLY)


def no_invoice_received_quarterly(spark: SparkSession, folder: str) -> DataFrame:
    """One alert per overdue day of a quarter armed by two billed quarters."""
    lg = ledger(spark, folder)
    return cadence.no_invoice_received(lg.days, lg.bounds, cadence.QUARTERLY)


def output_folder(spark: SparkSession, folder: str, name: str) -> str:
    """Where a job writes unless told otherwise: one place for each job and folder of tables,
    so that a rerun replaces what the last run wrote."""
    return f"{session.shared_root(spark)}/ledgerlens/output/{name}-{hashlib.md5(folder.encode()).hexdigest()[:12]}"


def _published(spark: SparkSession, folder: str, name: str, alerts: DataFrame, output: str | None) -> DataFrame:
    """``alerts``, also written as headed CSV part files."""
    csv_sink.write_feed_csv(alerts, output or output_folder(spark, folder, name))
    return alerts


def alert_feed(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The whole alert job: all five detectors, numbered glean_id 0..n-1, written as a headed CSV folder."""
    return _published(spark, folder, "alert-feed", feed.alert_feed(ledger(spark, folder)), output)


def alert_feed_from_uploads(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The alert feed computed from the raw CSV uploads, written as a headed CSV folder."""
    return _published(spark, folder, "alert-feed-from-uploads", feed.alert_feed(upload_ledger(spark, folder)), output)


def alert_feed_uuid(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The alert feed with content-derived UUID-shaped ids that survive reruns, written as a headed CSV folder."""
    alerts = session.materialised(feed.alert_feed_uuid(ledger(spark, folder)), "alert-feed-uuid")
    # Ids in no order of their own need no sorting.
    csv_sink.write_csv(alerts.select(*S.FEED_COLUMNS), output or output_folder(spark, folder, "alert-feed-uuid"))
    return alerts


def alert_counts_by_vendor(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts per vendor and type, with first and last alert date, for triage."""
    return feed.alert_counts_by_vendor(ledger(spark, folder))


def alert_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts and distinct vendors per day and type: the daily inbox volume."""
    return feed.alert_daily_counts(ledger(spark, folder))


# Cutoffs compared by default: the ends of the last two full years of extraction.
DEFAULT_OLD_CUTOFF = dt.datetime(2023, 12, 31, 23, 59, 59, 999999)
DEFAULT_NEW_CUTOFF = dt.datetime(2024, 12, 31, 23, 59, 59, 999999)


def alert_changes_between_cutoffs(
    spark: SparkSession,
    folder: str,
    old_cutoff: dt.datetime = DEFAULT_OLD_CUTOFF,
    new_cutoff: dt.datetime = DEFAULT_NEW_CUTOFF,
) -> DataFrame:
    """Alerts added or withdrawn when rows extracted after ``old_cutoff`` arrive."""
    inv = tables.typed_invoices(spark, folder)
    lines = tables.typed_line_items(spark, folder)

    def as_of(t: dt.datetime) -> feed.Ledger:
        cut = F.lit(t).cast(T.TimestampNTZType())
        return feed.Ledger(inv.where(F.col("extracted_at") <= cut), lines.where(F.col("extracted_at") <= cut))

    return feed.alert_changes(*feed.differing_alerts(as_of(old_cutoff), as_of(new_cutoff)))


def alert_csv_sink(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the feed in place of the last run's CSV folder and read it back as text."""
    out = output or output_folder(spark, folder, "alert-feed-csv")
    csv_sink.write_feed_csv(feed.alert_feed(ledger(spark, folder)), out)
    return csv_sink.read_feed_csv(spark, out)


# The inbox already has what was extracted before this.
DEFAULT_SINCE = dt.datetime(2024, 12, 1)


def alert_feed_delta_csv(
    spark: SparkSession, folder: str, since: dt.datetime = DEFAULT_SINCE, output: str | None = None
) -> DataFrame:
    """Write only the alerts that rows extracted from ``since`` on add or withdraw, as a headed CSV folder."""
    inv, lines = tables.typed_invoices(spark, folder), tables.typed_line_items(spark, folder)
    known = F.col("extracted_at") < F.lit(since).cast(T.TimestampNTZType())
    alerts = feed.differing_alerts(feed.Ledger(inv.where(known), lines.where(known)), feed.Ledger(inv, lines))
    old, new = map(feed.content_ids, alerts)
    # An id follows from its alert's content, so equal ids are equal rows.
    both = new.withColumn("_side", F.lit(1)).unionByName(old.withColumn("_side", F.lit(-1)))
    net = both.groupBy(*S.FEED_COLUMNS).agg(F.sum("_side").alias("_net")).where(F.col("_net") != 0)
    change = F.when(F.col("_net") > 0, "added").otherwise("withdrawn").alias("change")
    delta = session.materialised(net.select(*S.FEED_COLUMNS, change), "alert-feed-delta")
    csv_sink.write_csv(delta, output or output_folder(spark, folder, "alert-feed-delta"))
    return delta


# The current ledger ------------------------------------------------------------------

def _received(spark: SparkSession, folder: str, uploads: bool = True) -> tuple[DataFrame, DataFrame]:
    """Typed invoice and line rows with the time they were received, from exports and uploads."""
    stamp = F.col("extracted_at").alias(current.RECEIVED)
    inv = tables.typed_invoices(spark, folder).select(*S.INVOICE_CELLS, stamp)
    lines = tables.typed_line_items(spark, folder).select(*S.LINE_ITEM_CELLS, stamp)
    if not uploads:
        return inv, lines
    up = tables.uploads(spark, folder)
    times = up.select("upload_id", F.col("uploaded_at").alias(current.RECEIVED))
    more = [scan(up).join(times, "upload_id") for scan in (csv_text.scan_invoices, csv_text.scan_line_items)]
    return inv.unionByName(more[0].select(*inv.columns)), lines.unionByName(more[1].select(*lines.columns))


def _latest(received: tuple[DataFrame, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Current invoices and lines, for reports that read each once."""
    inv, lines = received
    return current.latest_rows(inv, S.INVOICE_ID, S.INVOICE_CELLS), current.latest_rows(lines, current.LINE_ID, S.LINE_ITEM_CELLS)


def _current(received: tuple[DataFrame, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """The same, written for reports that read them more than once."""
    inv, lines = _latest(received)
    return session.materialised(inv, "current-invoices"), session.materialised(lines, "current-lines")


def current_ledger(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write exports and uploads as one clean ledger, each invoice once with its lines totalled.

    Four tables are written under ``output``: ``ledger``, which is returned, and what it leaves
    out: ``invoices_without_id``, ``lines_without_id`` and ``lines_without_invoice``.
    """
    out = output or output_folder(spark, folder, "current-ledger")
    received = tuple(session.materialised(rows, "received") for rows in _received(spark, folder))
    inv, lines = _current(received)
    results = {
        "ledger": current.current_ledger(inv, lines),
        "invoices_without_id": received[0].where(F.col(S.INVOICE_ID).isNull()),
        "lines_without_id": received[1].where(F.col(current.LINE_ID).isNull()),
        "lines_without_invoice": quality.lines_without_invoice(lines, inv),
    }
    for name, rows in results.items():
        replace_folder(spark, f"{out}/{name}", rows.write.parquet)
    return spark.read.parquet(f"{out}/ledger")


def possible_duplicate_invoices(spark: SparkSession, folder: str, days: int = 14) -> DataFrame:
    """Current invoices that repeat the vendor and amount of one at most ``days`` days earlier."""
    inv, _ = _received(spark, folder)
    return current.possible_duplicates(current.latest_rows(inv, S.INVOICE_ID, S.INVOICE_CELLS), days)


def spend_increase_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """The three line items whose spend rose most, for each large-month-increase alert."""
    inv, lines = _latest(_received(spark, folder, uploads=False))
    return current.spend_increase_drivers(large_month_increase_mtd(spark, folder), inv, lines)


def service_cost_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Current line amounts spread over the months of their service, beside what each month billed."""
    inv, lines = _current(_received(spark, folder))
    return service_cost.service_cost_by_month(lines, inv)


def service_days_billed_twice(spark: SparkSession, folder: str) -> DataFrame:
    """Current lines with service days that an earlier invoice already billed for the same item."""
    inv, lines = _latest(_received(spark, folder))
    return recovery.service_days_billed_twice(lines, inv)


def credit_note_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The current invoice that each credit note cancels or reduces."""
    inv, _ = _received(spark, folder)
    return recovery.credit_note_matches(current.latest_rows(inv, S.INVOICE_ID, S.INVOICE_CELLS))


def payment_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """What falls due per vendor and day, missing due dates filled in from the vendor's usual term."""
    inv, _ = _received(spark, folder)
    return payments.payment_calendar(current.latest_rows(inv, S.INVOICE_ID, S.INVOICE_CELLS))


def restated_monthly_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Closed months whose spend late or corrected invoices changed, with the spend before and after."""
    return payments.restated_monthly_spend(_received(spark, folder)[0])


def line_item_price_changes(spark: SparkSession, folder: str) -> DataFrame:
    """When a vendor lastingly raised or cut the price of an item."""
    inv, lines = _current(_received(spark, folder))
    return prices.line_item_price_changes(lines, inv)


def unusual_invoice_amounts(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Current invoices far above their vendor's median in the year before.

    The summary table that the medians come from, one small sketch for each vendor and month, is
    written to ``output``.
    """
    out = output or output_folder(spark, folder, "monthly-amounts")
    inv, _ = _received(spark, folder)
    judged = session.materialised(current.latest_rows(inv, S.INVOICE_ID, S.INVOICE_CELLS), "current-invoices")
    replace_folder(spark, out, prices.monthly_amounts(judged).write.parquet)
    return prices.unusual_invoice_amounts(judged, spark.read.parquet(out))


# Looking back and ahead --------------------------------------------------------------

def overdue_alert_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Overdue alerts as each day's run would have sent them: confirmed, refuted or missed by what came later."""
    inv = tables.typed_invoices(spark, folder)
    book = feed.Ledger(inv, tables.typed_line_items(spark, folder))
    known = session.materialised(backtest.known_days(inv), "known-days")
    return backtest.overdue_alert_backtest(known, book.days, book.bounds)


def monthly_spend_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Expected spend of each vendor next month, and what would have been expected in the twelve months before."""
    book = ledger(spark, folder)
    return forecast.monthly_spend_forecast(forecast.spend_series(book.months, book.bounds), book.bounds)


# CSV uploads and typing --------------------------------------------------------------

def csv_scan_invoice(spark: SparkSession, folder: str) -> DataFrame:
    """Invoice uploads parsed by header name and typed."""
    return csv_text.scan_invoices(tables.uploads(spark, folder))


def csv_scan_line_item(spark: SparkSession, folder: str) -> DataFrame:
    """Line item uploads parsed by header name and typed."""
    return csv_text.scan_line_items(tables.uploads(spark, folder))


def csv_scan_untyped(spark: SparkSession, folder: str) -> DataFrame:
    """Invoice uploads parsed by header name, cells left as text."""
    return csv_text.scan_invoice_text(tables.uploads(spark, folder))


def csv_scan_line_item_untyped(spark: SparkSession, folder: str) -> DataFrame:
    """Line item uploads parsed by header name, cells left as text."""
    return csv_text.scan_line_item_text(tables.uploads(spark, folder))


def parse_invoice_dates(spark: SparkSession, folder: str) -> DataFrame:
    """The invoice table with dates and amounts typed leniently; every row kept."""
    return tables.typed_invoices(spark, folder)


def parse_line_item_dates(spark: SparkSession, folder: str) -> DataFrame:
    """The line item table with period dates and amounts typed leniently; every row kept."""
    return tables.typed_line_items(spark, folder)


def invoice_quarantine(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write one row per invoice cell that fails typing, or per missing id, and return them.

    ``parse_invoice_dates`` gives the typed rows, failing cells NULL, that flow on.
    """
    out = output or output_folder(spark, folder, "invoice-quarantine")
    cells.quarantine_invoices(tables.raw_invoices(spark, folder), out)
    return spark.read.parquet(out)


# Ledger health -----------------------------------------------------------------------

def orphan_line_items(spark: SparkSession, folder: str) -> DataFrame:
    """Line rows whose invoice id is NULL or names no invoice."""
    return quality.orphan_line_items(tables.raw_line_items(spark, folder), tables.raw_invoices(spark, folder))


def invoices_without_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Invoice ids no line names, with their row counts."""
    return quality.invoices_without_lines(tables.raw_invoices(spark, folder), tables.raw_line_items(spark, folder))


def repeated_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """Invoice ids on several rows: rows, distinct versions, first and last extraction."""
    return quality.repeated_invoices(tables.raw_invoices(spark, folder).select(*S.RAW_INVOICE_SCHEMA.fieldNames()))


def line_item_name_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Line item descriptions that are likely one item written differently, under one name."""
    return item_names.line_item_name_groups(tables.raw_line_items(spark, folder))


def canonical_line_item_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Raw line ids mapped to more than one canonical id."""
    return quality.canonical_line_item_conflicts(tables.raw_line_items(spark, folder))


def invoice_latest_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Each invoice id's most recently extracted row, with its row count."""
    return quality.latest_versions(tables.raw_invoices(spark, folder))
