"""Feed ids are 0..n-1, follow the documented order, and ignore input order and partitioning."""

from __future__ import annotations

import datetime as dt

from ledgerlens import schema as S
from ledgerlens.operators import cadence, gaps
from ledgerlens.plans import feed, jobs
from ledgerlens.plans.jobs import ledger
from ledgerlens.sources import tables
from tests.conftest import ledger_of, raw_invoices, raw_lines


def test_duplicate_rows_get_distinct_ids(spark):
    row = {"invoice_id": "a2", "canonical_vendor_id": "v", "invoice_date": "2020-01-01", "period_end_date": "2020-04-01"}
    out = feed.alert_feed(ledger_of(spark, [row, row])).collect()
    assert sorted(r["glean_id"] for r in out) == [0, 1]
    assert len({r["glean_text"] for r in out}) == 1


def test_ids_are_dense_ordered_and_stable(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    base = feed.alert_feed(ledger(spark, folder))
    got = [tuple(r) for r in base.orderBy("glean_id").collect()]
    assert [r[-1] for r in got] == list(range(len(got)))
    shuffled = feed.Ledger(
        tables.typed_invoices(spark, folder).repartition(7).orderBy("extracted_at", ascending=False),
        tables.typed_line_items(spark, folder).repartition(3),
    )
    again = [tuple(r) for r in feed.alert_feed(shuffled).orderBy("glean_id").collect()]
    assert again == got


def test_uuid_ids_are_distinct(spark, data_dir):
    out = feed.alert_feed_uuid(ledger(spark, f"{data_dir}/odd"))
    n = out.count()
    assert out.select("glean_id").distinct().count() == n
    assert out.where("glean_id NOT RLIKE '^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$'").count() == 0


def test_no_overdue_alert_on_or_after_first_invoice(spark, data_dir):
    lg = ledger(spark, f"{data_dir}/odd")
    alerts = feed.detector_alerts(lg).where("detector IN (4, 5)")
    days = lg.days.where("canonical_vendor_id IS NOT NULL").select("canonical_vendor_id", "invoice_date")
    clash = alerts.join(days, (alerts.canonical_vendor_id == days.canonical_vendor_id) & (alerts.glean_date == days.invoice_date))
    assert clash.count() == 0


def test_ids_that_all_start_alike(spark):
    """Numbers follow the whole id, also where a busy vendor's ids differ only at their ends."""
    ids = [f"INV-2020-{i:06d}" for i in range(400)]
    rows = [
        {"invoice_id": i, "canonical_vendor_id": "v", "invoice_date": "2020-01-01", "period_end_date": "2020-12-31"} for i in reversed(ids)
    ]
    ledger = ledger_of(spark, rows)
    assert [r["invoice_id"] for r in feed.alert_feed(ledger).orderBy("glean_id").collect()] == ids
    timeline = gaps.vendor_timeline(ledger.invoices).orderBy("position").collect()
    assert [(r["position"], r["invoice_id"]) for r in timeline] == list(enumerate(ids, 1))


def test_overdue_alerts_of_both_ledgers_are_not_spread_over_their_days(spark, tmp_path, monkeypatch):
    billed = [{"invoice_id": f"i{m}", S.VENDOR: "v", "invoice_date": f"2023-{m:02d}-05", "total_amount": "5"} for m in (1, 2, 3, 4, 8)]
    raw_invoices(spark, billed).write.parquet(str(tmp_path / "invoice.parquet"))
    raw_lines(spark, []).write.parquet(str(tmp_path / "line_item.parquet"))
    spread, plain = [], cadence.alert_projection

    def counted(df, **columns):
        spread.append(df.count())
        return plain(df, **columns)

    monkeypatch.setattr(cadence, "alert_projection", counted)
    jobs.alert_feed_uuid(spark, str(tmp_path), output=str(tmp_path / "feed"))
    assert sum(spread) > 0
    spread.clear()
    assert jobs.alert_feed_delta_csv(spark, str(tmp_path), since=dt.datetime(2999, 1, 1), output=str(tmp_path / "delta")).isEmpty()
    assert spread and sum(spread) == 0
