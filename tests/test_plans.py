"""Physical plans stay inside the JVM and never window over all rows of a large table."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from ledgerlens import schema as S
from ledgerlens import session
from ledgerlens.operators import daily, ids
from ledgerlens.plans import feed, jobs
from ledgerlens.sources import tables

PLANNED = ["alert_feed", "accrual_alert", "no_invoice_received_quarterly", "invoice_gaps", "vendor_timeline",
           "csv_scan_invoice", "alert_feed_uuid", "vendor_month_profile"]


@pytest.mark.parametrize("name", PLANNED)
def test_no_python_evaluation(spark, data_dir, name):
    plan = getattr(jobs, name)(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "EvalPython" not in plan and "ArrowEvalPython" not in plan


def _read_schemas(df) -> list[str]:
    return re.findall(r"ReadSchema: struct<([^>]*)>", df._jdf.queryExecution().executedPlan().toString())


def test_scans_read_only_needed_columns(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    accrual_scans = _read_schemas(jobs.accrual_alert(spark, folder))
    assert len(accrual_scans) >= 2
    assert all("total_amount" not in s and "description" not in s and "source_file" not in s for s in accrual_scans)
    day_scans = _read_schemas(daily.vendor_days(tables.typed_invoices(spark, folder)))
    assert day_scans == ["invoice_id:string,canonical_vendor_id:string,invoice_date:string,total_amount:string"]


def _plan(df):
    root = df._jdf.queryExecution().executedPlan()
    return root.inputPlan() if root.getClass().getSimpleName() == "AdaptiveSparkPlanExec" else root


def _nodes(node, name):
    if node.getClass().getSimpleName() == name:
        yield node
    for child in _children(node):
        yield from _nodes(child, name)


def test_numbering_windows_only_over_partition_counts(spark):
    """The one window without a partition reads one row for each partition, never the numbered rows."""
    rows = spark.range(100).withColumn("text", F.concat(F.lit("INV-"), "id"))
    windows = list(_nodes(_plan(ids.ordinal_ids(rows, ["text"], "n")), "WindowExec"))
    assert len(windows) == 1 and windows[0].partitionSpec().isEmpty()
    grouped = next(_nodes(windows[0], "HashAggregateExec"))
    assert re.match(r"HashAggregate\(keys=\[_part#", grouped.simpleString(100))


@pytest.mark.parametrize("name", ["month_calendar", "vendor_day_grid"])
def test_calendars_need_no_vendor_days(spark, data_dir, name):
    """Bounds come straight from the invoices: nothing is grouped by vendor and day or written first."""
    plan = getattr(jobs, name)(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "vendor-days" not in plan and "invoice.parquet" in plan


_AGGREGATES = {"HashAggregateExec", "SortAggregateExec", "ObjectHashAggregateExec"}
_VENDOR_LEVEL = [
    "vendor_not_seen_in_a_while", "large_month_increase_mtd", "no_invoice_received_monthly",
    "no_invoice_received_quarterly", "invoice_gaps", "vendor_timeline", "vendor_billing_cadence",
    "vendor_gap_summary", "spend_tiers", "overdue_intervals_quarterly",
]


def _children(node):
    kids = node.children()
    return [kids.apply(i) for i in range(kids.size())]


def _reads_raw_rows(node) -> bool:
    """True when a path from ``node`` down to a file scan passes no aggregate."""
    name = node.getClass().getSimpleName()
    if name in _AGGREGATES:
        return False
    if name == "FileSourceScanExec":
        return "invoice.parquet" in node.toString()
    return any(_reads_raw_rows(c) for c in _children(node))


def _windows(node):
    if node.getClass().getSimpleName() == "WindowExec":
        yield node
    for c in _children(node):
        yield from _windows(c)


@pytest.mark.parametrize("name", _VENDOR_LEVEL)
def test_vendor_windows_never_read_raw_invoice_rows(spark, data_dir, monkeypatch, name):
    # Planned in one piece, so that no written table hides what feeds a window.
    monkeypatch.setattr(session, "materialised", lambda df, purpose="": df)
    for w in _windows(_plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))):
        spec = w.partitionSpec()
        keys = [spec.apply(i).toString().split("#")[0] for i in range(spec.size())]
        if keys == ["canonical_vendor_id"]:
            assert not _reads_raw_rows(w), f"{name}: a vendor window reads raw invoice rows"


def test_overdue_alerts_get_content_ids_without_being_counted(spark, monkeypatch):
    columns = ["date '2024-01-01' AS glean_date", "string(id) AS glean_text", "1 AS glean_type", "1 AS glean_location", "string(null) AS invoice_id", "'v' AS canonical_vendor_id"]
    alerts = spark.range(3).selectExpr(*columns, f"{S.DETECTOR_NO_INVOICE_MONTHLY} AS detector")
    monkeypatch.setattr(feed, "detector_alerts", lambda ledger: alerts)
    ids_given = feed.alert_feed_uuid(None)
    assert "Aggregate" not in ids_given._jdf.queryExecution().optimizedPlan().toString()
    assert ids_given.select("glean_id").distinct().count() == 3
