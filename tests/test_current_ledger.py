"""The current ledger, possible duplicates, spend drivers and the feed's delta, worked out by hand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerlens import schema as S
from ledgerlens import session
from ledgerlens.plans import jobs
from ledgerlens.sources import csv_sink
from tests.conftest import raw_invoices, raw_lines

AT = [dt.datetime(2024, 1, 1, hour) for hour in range(6)]


def test_delta_turns_the_old_feed_into_the_new(spark, data_dir):
    folder, out = f"{data_dir}/sf0.001", session.fresh_folder(spark, "test-delta")
    delta = [tuple(r) for r in jobs.alert_feed_delta_csv(spark, folder, output=out).collect()]
    new = {tuple(r) for r in jobs.alert_feed_uuid(spark, folder).collect()}
    added, withdrawn = ({r[:-1] for r in delta if r[-1] == change} for change in ("added", "withdrawn"))
    assert added and added <= new and not withdrawn & new
    assert spark.read.option("header", True).option("multiLine", True).csv(out).count() == len(delta)
    # Nothing was extracted after this: the folder still has its header.
    assert jobs.alert_feed_delta_csv(spark, folder, since=dt.datetime(2100, 1, 1), output=out).count() == 0
    assert [r[0] for r in spark.read.text(out).collect()] == [",".join([*S.FEED_COLUMNS, "change"])]


def test_the_job_sets_aside_what_the_ledger_leaves_out(spark, data_dir):
    folder, out = f"{data_dir}/odd", session.fresh_folder(spark, "test-ledger")
    ledger = jobs.current_ledger(spark, folder, out)
    assert ledger.count() == ledger.select("invoice_id").distinct().count() > 0
    assert spark.read.parquet(f"{out}/invoices_without_id").where("invoice_id is not null").count() == 0
    orphans = spark.read.parquet(f"{out}/lines_without_invoice")
    current_lines = ledger.agg(F.sum("lines")).first()[0] + orphans.count()
    received = jobs._received(spark, folder)[1]
    assert current_lines == received.where("line_item_id is not null").select("line_item_id").distinct().count()


def test_rows_that_are_read_once_are_not_written_first(spark, tmp_path, monkeypatch):
    raw_invoices(spark, [{"invoice_id": "i", "canonical_vendor_id": "v", "invoice_date": "2024-01-05", "total_amount": "5"}]).write.parquet(str(tmp_path / "invoice.parquet"))
    raw_lines(spark, [{"line_item_id": "l", "invoice_id": "i", "amount": "5"}]).write.parquet(str(tmp_path / "line_item.parquet"))
    written, plain = [], session.materialised
    monkeypatch.setattr(session, "materialised", lambda df, purpose="materialised": written.append(purpose) or plain(df, purpose))
    jobs.spend_increase_drivers(spark, str(tmp_path))
    assert not {"current-invoices", "current-lines"} & set(written)
