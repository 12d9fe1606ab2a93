"""Streaming jobs that keep alert and spend tables current as ledger files arrive.

Every job reads its inputs with Structured Streaming, runs until the files present
are consumed (``availableNow``) or forever on a processing-time trigger, and keeps
its results in a ``KeptState`` under ``state_root``. Passing the same ``state_root``
again resumes from the stream checkpoint stored there. After every batch the kept
tables equal the batch report over all rows read so far.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens import schema as S
from ledgerlens import session
from ledgerlens.functions import dates
from ledgerlens.operators import accrual, cadence, daily, gaps, quality
from ledgerlens.operators.calendar import Bounds
from ledgerlens.plans import feed
from ledgerlens.sources import cells, csv_text
from ledgerlens.streaming import sources
from ledgerlens.streaming.kept import KeptState

ALERTS = S.ALERT_SCHEMA
DAYS = T.StructType(
    [
        T.StructField(S.VENDOR, T.StringType()),
        T.StructField(S.INVOICE_DATE, T.DateType()),
        T.StructField("rows", T.LongType()),
        T.StructField("first_id", T.StringType()),
        T.StructField("spend", T.DecimalType(28, 2)),
    ]
)
SPEND = T.StructType(
    [
        T.StructField(S.VENDOR, T.StringType()),
        T.StructField("month_start", T.DateType()),
        T.StructField("spend", S.SPEND_TYPE),
        T.StructField("invoices", T.LongType()),
    ]
)
ROWS = T.StructType(
    [
        T.StructField(S.INVOICE_ID, T.StringType()),
        T.StructField(S.VENDOR, T.StringType()),
        T.StructField(S.INVOICE_DATE, T.DateType()),
    ]
)
ENDS = T.StructType(
    [
        T.StructField(S.INVOICE_ID, T.StringType()),
        T.StructField("latest", T.DateType()),
        T.StructField("on_invoice", T.BooleanType()),
    ]
)
LATEST = T.StructType(list(S.RAW_INVOICE_SCHEMA.fields) + [T.StructField("versions", T.LongType())])
TYPED_INVOICES = T.StructType(
    [
        T.StructField(S.INVOICE_ID, T.StringType()),
        T.StructField(S.VENDOR, T.StringType()),
        T.StructField(S.INVOICE_DATE, T.DateType()),
        T.StructField("due_date", T.DateType()),
        T.StructField("period_start_date", T.DateType()),
        T.StructField("period_end_date", T.DateType()),
        T.StructField("total_amount", S.AMOUNT_TYPE),
    ]
)
TYPED_LINES = T.StructType(
    [T.StructField(c, T.StringType()) for c in ("line_item_id", "invoice_id", "canonical_line_item_id", "description")]
    + [
        T.StructField("period_start_date", T.DateType()),
        T.StructField("period_end_date", T.DateType()),
        T.StructField("amount", S.AMOUNT_TYPE),
    ]
)
FEED = T.StructType(list(S.ALERT_SCHEMA.fields) + [T.StructField("glean_id", T.LongType())])


def _run(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str, trigger: dict | None) -> None:
    """Feed each micro-batch to ``process``, until the files present are read unless ``trigger`` says otherwise.

    The stream itself only reads files. All that must outlast a batch is in the kept tables,
    so a batch that comes again after a stop can be skipped without a trace.
    """
    trigger = trigger or {"availableNow": True}
    query = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint).trigger(**trigger).start()
    if trigger.get("availableNow"):
        query.awaitTermination()


def _state(spark: SparkSession, state_root: str | None, purpose: str, schemas: dict) -> KeptState:
    root = state_root or session.fresh_folder(spark, purpose)
    return KeptState(spark, root, schemas).open()


def _merged(old: DataFrame, new: DataFrame, keys: list[str], totals: dict[str, Column]) -> DataFrame:
    """Rows of both frames added up by ``keys``; ``totals`` says how each other column adds."""
    both = old.unionByName(new.select(*old.columns))
    return both.groupBy(*keys).agg(*[total.alias(c) for c, total in totals.items()]).select(*old.columns)


def _merged_days(old: DataFrame, new: DataFrame) -> DataFrame:
    totals = {"rows": F.sum("rows"), "first_id": F.min("first_id"), "spend": F.sum("spend").cast(DAYS["spend"].dataType)}
    return _merged(old, new, [S.VENDOR, S.INVOICE_DATE], totals)


def _new_days(batch: DataFrame) -> DataFrame:
    """The vendor-days of one micro-batch of raw invoices."""
    return daily.vendor_days(cells.type_invoice_cells(batch)).withColumn("spend", F.col("spend").cast(DAYS["spend"].dataType))


def monthly_spend_stream(
    spark: SparkSession,
    folder: str,
    state_root: str | None = None,
    trigger: dict | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Add each batch's vendor-months to the kept spend table."""
    state = _state(spark, state_root, "monthly-spend-stream", {"spend": SPEND})

    def merge(batch: DataFrame, batch_id: int) -> None:
        if state.seen(batch_id):
            return
        typed = cells.type_invoice_cells(batch)
        months = (
            typed.where(F.col(S.VENDOR).isNotNull() & F.col(S.INVOICE_DATE).isNotNull())
            .groupBy(S.VENDOR, dates.month_start(F.col(S.INVOICE_DATE)).alias("month_start"))
            .agg(
                F.sum(F.coalesce(F.col("total_amount"), F.lit(0).cast(S.AMOUNT_TYPE))).cast(S.SPEND_TYPE).alias("spend"),
                F.count(F.lit(1)).alias("invoices"),
            )
        )
        new = state.batch_input(batch_id, months)
        touched = state.touched(new, [S.VENDOR])
        totals = {"spend": F.sum("spend").cast(S.SPEND_TYPE), "invoices": F.sum("invoices")}
        spend = _merged(state.read("spend", touched), new, [S.VENDOR, "month_start"], totals)
        state.publish(batch_id, {"spend": state.stage_buckets("spend", batch_id, spend, [S.VENDOR], touched)})

    _run(sources.invoice_stream(spark, folder, max_files), merge, f"{state.root}/checkpoint", trigger)
    return state.read("spend")


def vendor_gap_stream(
    spark: SparkSession,
    folder: str,
    state_root: str | None = None,
    trigger: dict | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Keep vendor-not-seen alerts current; only the vendor buckets a batch touches are
    recomputed and rewritten."""
    state = _state(spark, state_root, "vendor-gap-stream", {"days": DAYS, "alerts": ALERTS})

    def merge(batch: DataFrame, batch_id: int) -> None:
        if state.seen(batch_id):
            return
        new = state.batch_input(batch_id, _new_days(batch).where(F.col(S.VENDOR).isNotNull()))
        touched = state.touched(new, [S.VENDOR])
        days = _merged_days(state.read("days", touched), new)
        alerts = gaps.vendor_not_seen_in_a_while(days)
        state.publish(
            batch_id,
            {
                "days": state.stage_buckets("days", batch_id, days, [S.VENDOR], touched),
                "alerts": state.stage_buckets("alerts", batch_id, alerts, [S.VENDOR], touched),
            },
        )

    _run(sources.invoice_stream(spark, folder, max_files), merge, f"{state.root}/checkpoint", trigger)
    return state.read("alerts")


def accrual_alert_stream(
    spark: SparkSession,
    folder: str,
    state_root: str | None = None,
    trigger: dict | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Keep accrual alerts current while invoices and lines arrive in any order.

    Invoice rows and per-id latest period ends are kept, bucketed by invoice id; a
    line whose invoice has not arrived waits in the ends table. Each batch recomputes
    and rewrites only the invoice-id buckets it touched.
    """
    state = _state(spark, state_root, "accrual-stream", {"rows": ROWS, "ends": ENDS, "alerts": ALERTS})
    inv = cells.type_invoice_cells(sources.invoice_stream(spark, folder, max_files)).select(
        S.INVOICE_ID, S.VENDOR, S.INVOICE_DATE, F.col("period_end_date").alias("_end"), F.lit(True).alias("_on_invoice")
    )
    lines = cells.type_line_item_cells(sources.line_item_stream(spark, folder, max_files)).select(
        S.INVOICE_ID,
        F.lit(None).cast(T.StringType()).alias(S.VENDOR),
        F.lit(None).cast(T.DateType()).alias(S.INVOICE_DATE),
        F.col("period_end_date").alias("_end"),
        F.lit(False).alias("_on_invoice"),
    )
    both = inv.unionByName(lines).where(F.col(S.INVOICE_ID).isNotNull())

    def merge(batch: DataFrame, batch_id: int) -> None:
        if state.seen(batch_id):
            return
        batch = state.batch_input(batch_id, batch)
        key = [S.INVOICE_ID]
        touched = state.touched(batch, key)
        rows = state.read("rows", touched).unionByName(batch.where("_on_invoice").select(*ROWS.fieldNames()))
        ends = (
            state.read("ends", touched)
            .select(S.INVOICE_ID, F.col("latest").alias("_end"), F.col("on_invoice").alias("_on_invoice"))
            .unionByName(batch.select(S.INVOICE_ID, "_end", "_on_invoice"))
            .groupBy(S.INVOICE_ID)
            .agg(F.max("_end").alias("latest"), F.max("_on_invoice").alias("on_invoice"))
        )
        heads = rows.withColumn("period_end_date", F.lit(None).cast(T.DateType()))
        known = ends.where("on_invoice").select(S.INVOICE_ID, F.col("latest").alias("period_end_date"))
        alerts = accrual.accrual_alert(heads, known)
        state.publish(
            batch_id,
            {
                "rows": state.stage_buckets("rows", batch_id, rows, key, touched),
                "ends": state.stage_buckets("ends", batch_id, ends, key, touched),
                "alerts": state.stage_buckets("alerts", batch_id, alerts, key, touched),
            },
        )

    _run(both, merge, f"{state.root}/checkpoint", trigger)
    return state.read("alerts")


def no_invoice_received_stream(
    spark: SparkSession,
    folder: str,
    state_root: str | None = None,
    trigger: dict | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Keep the monthly and quarterly overdue alerts current.

    New rows can move the calendar bounds and usual days, so the alerts are
    rebuilt from the kept vendor-day table (small: one row per vendor and day)
    after every batch; the vendor-day table itself only rewrites touched buckets.
    """
    state = _state(spark, state_root, "no-invoice-stream", {"days": DAYS, "alerts": ALERTS})

    def merge(batch: DataFrame, batch_id: int) -> None:
        if state.seen(batch_id):
            return
        new = state.batch_input(batch_id, _new_days(batch))
        touched = state.touched(new, [S.VENDOR])
        changed = _merged_days(state.read("days", touched), new)
        day_parts = state.stage_buckets("days", batch_id, changed, [S.VENDOR], touched)
        days = state.read_parts("days", {**state.parts("days"), **day_parts})
        bounds = Bounds(days)
        alerts = cadence.no_invoice_received(days, bounds, cadence.MONTHLY).unionByName(
            cadence.no_invoice_received(days, bounds, cadence.QUARTERLY)
        )
        state.publish(batch_id, {"days": day_parts, "alerts": state.stage_whole("alerts", batch_id, alerts)})

    _run(sources.invoice_stream(spark, folder, max_files), merge, f"{state.root}/checkpoint", trigger)
    return state.read("alerts")


def invoice_latest_versions_stream(
    spark: SparkSession,
    folder: str,
    state_root: str | None = None,
    trigger: dict | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Upsert each invoice id's most recently extracted row and its row count."""
    state = _state(spark, state_root, "latest-versions-stream", {"latest": LATEST})

    def merge(batch: DataFrame, batch_id: int) -> None:
        if state.seen(batch_id):
            return
        new = state.batch_input(batch_id, quality.latest_versions(batch))
        key = [S.INVOICE_ID]
        touched = state.touched(new, key)
        old = state.read("latest", touched)
        rows = old.unionByName(new.select(*old.columns)).withColumnRenamed("versions", "_rows")
        latest = quality.latest_versions(rows, F.sum("_rows"))
        state.publish(batch_id, {"latest": state.stage_buckets("latest", batch_id, latest, key, touched)})

    _run(sources.invoice_stream(spark, folder, max_files), merge, f"{state.root}/checkpoint", trigger)
    return state.read("latest")


def alert_feed_incremental(
    spark: SparkSession,
    folder: str,
    state_root: str | None = None,
    trigger: dict | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Republish the whole alert feed after each batch of CSV uploads.

    The typed rows of each batch of files are kept as one new segment; the feed is
    rebuilt from all segments because new files move bounds and usual days, which
    renumbers the ids.
    """
    schemas = {"invoices": TYPED_INVOICES, "lines": TYPED_LINES, "feed": FEED}
    state = _state(spark, state_root, "feed-incremental", schemas)
    uploads = sources.upload_stream(spark, folder, max_files)

    def merge(batch: DataFrame, batch_id: int) -> None:
        if state.seen(batch_id):
            return
        batch = state.batch_input(batch_id, batch)
        inv = state.stage_segment("invoices", batch_id, csv_text.scan_invoices(batch))
        lines = state.stage_segment("lines", batch_id, csv_text.scan_line_items(batch))
        ledger = feed.Ledger(
            state.read_parts("invoices", {**state.parts("invoices"), **inv}),
            state.read_parts("lines", {**state.parts("lines"), **lines}),
        )
        published = state.stage_whole("feed", batch_id, feed.alert_feed(ledger))
        state.publish(batch_id, {"invoices": inv, "lines": lines, "feed": published})
        state.compact_segments("invoices")
        state.compact_segments("lines")

    _run(uploads, merge, f"{state.root}/checkpoint", trigger)
    return state.read("feed")
