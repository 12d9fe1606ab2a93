"""Streaming jobs equal the batch reports after every arrival, across stops and restarts."""

from __future__ import annotations

import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerlens import schema as S
from ledgerlens.operators import accrual, cadence, daily, gaps, quality, spend
from ledgerlens.plans import feed
from ledgerlens.sources import cells, csv_text
from ledgerlens.streaming import jobs as stream_jobs
from ledgerlens.streaming.kept import KeptState

CHUNKS = 3


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _split(table, column, parts):
    """Cut an Arrow table into ``parts`` slices by ascending ``column``."""
    ordered = table.sort_by(column)
    step = -(-ordered.num_rows // parts)
    return [ordered.slice(i * step, step) for i in range(parts)]


@pytest.fixture(scope="module")
def arrivals(data_dir):
    folder = f"{data_dir}/sf0.001"
    inv = _split(pq.read_table(f"{folder}/invoice.parquet"), "extracted_at", CHUNKS)
    lines = _split(pq.read_table(f"{folder}/line_item.parquet"), "extracted_at", CHUNKS)
    ups = pq.read_table(f"{folder}/csv_upload.parquet").sort_by("uploaded_at")
    return inv, lines, ups


def _batch_alerts_gap(spark, inv):
    typed = cells.parse_invoice_dates(inv)
    return gaps.vendor_not_seen_in_a_while(daily.vendor_days(typed))


def _run_arrivals(spark, arrivals, job, expected_of, with_lines=False):
    inv_parts, line_parts, _ = arrivals
    source = tempfile.mkdtemp(prefix="stream-src-", dir="/tmp")
    state = tempfile.mkdtemp(prefix="stream-state-", dir="/tmp")
    for k in range(CHUNKS):
        pq.write_table(inv_parts[k], f"{source}/invoice-{k:03d}.parquet")
        if with_lines:
            pq.write_table(line_parts[k], f"{source}/line_item-{k:03d}.parquet")
        got = job(spark, source, state_root=state)
        inv_so_far = spark.read.schema(S.RAW_INVOICE_SCHEMA).parquet(*[f"{source}/invoice-{i:03d}.parquet" for i in range(k + 1)])
        lines_so_far = (
            spark.read.schema(S.RAW_LINE_ITEM_SCHEMA).parquet(*[f"{source}/line_item-{i:03d}.parquet" for i in range(k + 1)])
            if with_lines else None
        )
        assert _bag(got) == _bag(expected_of(inv_so_far, lines_so_far)), f"after arrival {k}"


def test_vendor_gap_stream(spark, arrivals):
    _run_arrivals(spark, arrivals, stream_jobs.vendor_gap_stream, lambda inv, _: _batch_alerts_gap(spark, inv))


def test_monthly_spend_stream(spark, arrivals):
    def expected(inv, _):
        return spend.monthly_spend(daily.vendor_days(cells.parse_invoice_dates(inv)))

    _run_arrivals(spark, arrivals, stream_jobs.monthly_spend_stream, expected)


def test_no_invoice_received_stream(spark, arrivals):
    def expected(inv, _):
        lg = feed.Ledger(cells.parse_invoice_dates(inv), spark.createDataFrame([], S.RAW_LINE_ITEM_SCHEMA))
        return cadence.no_invoice_received(lg.days, lg.bounds, cadence.MONTHLY).unionByName(
            cadence.no_invoice_received(lg.days, lg.bounds, cadence.QUARTERLY)
        )

    _run_arrivals(spark, arrivals, stream_jobs.no_invoice_received_stream, expected)


def test_accrual_alert_stream_with_late_lines(spark, arrivals):
    def expected(inv, lines):
        return accrual.accrual_alert(cells.parse_invoice_dates(inv), cells.parse_line_item_dates(lines))

    _run_arrivals(spark, arrivals, stream_jobs.accrual_alert_stream, expected, with_lines=True)


def test_latest_versions_stream(spark, arrivals):
    _run_arrivals(spark, arrivals, stream_jobs.invoice_latest_versions_stream, lambda inv, _: quality.latest_versions(inv))


def test_many_files_in_one_run_use_several_batches(spark, arrivals):
    inv_parts, _, _ = arrivals
    source = tempfile.mkdtemp(prefix="stream-src-", dir="/tmp")
    state = tempfile.mkdtemp(prefix="stream-state-", dir="/tmp")
    for k in range(CHUNKS):
        pq.write_table(inv_parts[k], f"{source}/invoice-{k:03d}.parquet")
    got = stream_jobs.vendor_gap_stream(spark, source, state_root=state, max_files=1)
    assert KeptState(spark, state, {}).last_batch() == CHUNKS - 1
    inv = spark.read.schema(S.RAW_INVOICE_SCHEMA).parquet(source)
    assert _bag(got) == _bag(_batch_alerts_gap(spark, inv))


def test_feed_incremental_from_uploads(spark, arrivals):
    _, _, ups = arrivals
    source = tempfile.mkdtemp(prefix="stream-src-", dir="/tmp")
    state = tempfile.mkdtemp(prefix="stream-state-", dir="/tmp")
    for k in range(ups.num_rows):
        pq.write_table(ups.slice(k, 1), f"{source}/csv_upload-{k:03d}.parquet")
        got = stream_jobs.alert_feed_incremental(spark, source, state_root=state)
        so_far = spark.read.schema(S.CSV_UPLOAD_SCHEMA).parquet(*[f"{source}/csv_upload-{i:03d}.parquet" for i in range(k + 1)])
        expected = feed.alert_feed(feed.Ledger(csv_text.scan_invoices(so_far), csv_text.scan_line_items(so_far)))
        assert _bag(got) == _bag(expected)


def test_replayed_batch_is_skipped(spark):
    root = tempfile.mkdtemp(prefix="kept-", dir="/tmp")
    schema = S.ALERT_SCHEMA
    state = KeptState(spark, root, {"t": schema}).open()
    one = spark.createDataFrame([(None, "x", 1, 1, "i", "v")], schema)
    state.publish(0, {"t": state.stage_whole("t", 0, one)})
    assert state.seen(0) and not state.seen(1)
    assert state.read("t").count() == 1
    reopened = KeptState(spark, root, {"t": schema}).open()
    assert reopened.last_batch() == 0 and reopened.read("t").where(F.col("glean_text") == "x").count() == 1


def test_bucketed_parts_rewrite_only_touched_buckets(spark):
    root = tempfile.mkdtemp(prefix="kept-", dir="/tmp")
    schema = S.ALERT_SCHEMA
    state = KeptState(spark, root, {"t": schema}, buckets=8).open()
    rows = spark.createDataFrame([(None, f"t{i}", 1, 1, f"i{i}", f"v{i}") for i in range(40)], schema)
    every = state.touched(rows, [S.VENDOR])
    state.publish(0, {"t": state.stage_buckets("t", 0, rows, [S.VENDOR], every)})
    change = spark.createDataFrame([(None, "new", 1, 1, "i3", "v3")], schema)
    hit = state.touched(change, [S.VENDOR])
    kept = state.read("t", hit).where("canonical_vendor_id <> 'v3'").unionByName(change)
    state.publish(1, {"t": state.stage_buckets("t", 1, kept, [S.VENDOR], hit)})
    parts = state.parts("t")
    assert len(hit) == 1 and len(set(parts.values())) == 2
    got = {r["canonical_vendor_id"]: r["glean_text"] for r in state.read("t").collect()}
    assert len(got) == 40 and got["v3"] == "new" and got["v4"] == "t4"


def test_compaction_keeps_rows_and_batch(spark):
    root = tempfile.mkdtemp(prefix="kept-", dir="/tmp")
    schema = S.ALERT_SCHEMA
    state = KeptState(spark, root, {"t": schema}, buckets=4).open()
    for b in range(3):
        seg = spark.createDataFrame([(None, f"t{b}-{i}", 1, 1, f"i{i}", f"v{i}") for i in range(5)], schema)
        state.publish(b, {"t": state.stage_segment("t", b, seg)})
    before = _bag(state.read("t"))
    state.compact("t", [S.VENDOR])
    assert _bag(state.read("t")) == before and len(before) == 15
    assert state.last_batch() == 2 and len(set(state.parts("t").values())) == 1


def test_crash_inside_a_batch_is_replayed_once(spark, arrivals, monkeypatch):
    inv_parts, _, _ = arrivals
    source = tempfile.mkdtemp(prefix="stream-src-", dir="/tmp")
    state = tempfile.mkdtemp(prefix="stream-state-", dir="/tmp")
    for k in range(2):
        pq.write_table(inv_parts[k], f"{source}/invoice-{k:03d}.parquet")
    real_publish = KeptState.publish
    failed = []

    def failing_publish(self, batch_id, changes):
        if batch_id == 1 and not failed:
            failed.append(batch_id)
            # Parts of batch 1 are staged, then the job dies before publishing them.
            raise RuntimeError("simulated executor loss")
        return real_publish(self, batch_id, changes)

    monkeypatch.setattr(KeptState, "publish", failing_publish)
    with pytest.raises(Exception):
        stream_jobs.monthly_spend_stream(spark, source, state_root=state, max_files=1)
    assert KeptState(spark, state, {}).last_batch() == 0
    got = stream_jobs.monthly_spend_stream(spark, source, state_root=state, max_files=1)
    assert KeptState(spark, state, {}).last_batch() == 1
    inv = spark.read.schema(S.RAW_INVOICE_SCHEMA).parquet(source)
    assert _bag(got) == _bag(spend.monthly_spend(daily.vendor_days(cells.parse_invoice_dates(inv))))


def _as_part_files(spark, folder):
    """The tables of ``folder``, each a folder of three part files, beside one with a similar name."""
    out = tempfile.mkdtemp(prefix="stream-src-", dir="/tmp")
    for name in ("invoice", "line_item", "csv_upload"):
        spark.read.parquet(f"{folder}/{name}.parquet").repartition(3).write.parquet(f"{out}/{name}.parquet")
    spark.read.parquet(f"{folder}/invoice.parquet").write.parquet(f"{out}/invoice_archive.parquet")
    return out


@pytest.mark.parametrize("name", ["monthly_spend_stream", "vendor_gap_stream", "accrual_alert_stream",
                                  "no_invoice_received_stream", "invoice_latest_versions_stream", "alert_feed_incremental"])
def test_tables_of_part_files_stream_whole(spark, data_dir, name):
    folder = f"{data_dir}/sf0.001"
    job = getattr(stream_jobs, name)
    whole = _bag(job(spark, folder))
    assert whole and _bag(job(spark, _as_part_files(spark, folder))) == whole


@pytest.mark.parametrize("name", ["monthly_spend_stream", "vendor_gap_stream", "no_invoice_received_stream", "invoice_latest_versions_stream"])
def test_first_restart_after_a_stop_behind_publish(spark, arrivals, monkeypatch, name):
    """The batch is published, but the stream stops before it has noted so, and gets the batch again."""
    job, (inv_parts, _, _) = getattr(stream_jobs, name), arrivals
    source, state = (tempfile.mkdtemp(prefix=f"stream-{x}-", dir="/tmp") for x in ("src", "state"))
    pq.write_table(inv_parts[0], f"{source}/invoice-000.parquet")
    publish = KeptState.publish

    def stop_after(self, batch_id, changes):
        publish(self, batch_id, changes)
        raise RuntimeError("made to stop here")

    with monkeypatch.context() as patched, pytest.raises(Exception, match="made to stop here"):
        patched.setattr(KeptState, "publish", stop_after)
        job(spark, source, state_root=state)
    job(spark, source, state_root=state)
    pq.write_table(inv_parts[1], f"{source}/invoice-001.parquet")
    assert _bag(job(spark, source, state_root=state)) == _bag(job(spark, source))


def test_newest_record_is_found_across_folders(spark):
    state = KeptState(spark, tempfile.mkdtemp(prefix="kept-", dir="/tmp"), {"t": S.ALERT_SCHEMA}).open()
    for batch in (0, 998, 999, 1000, 12_345):
        state.publish(batch, {"t": {f"s{batch}": "folder"}})
        assert state.last_batch() == batch
    assert len(state.parts("t")) == 5


def test_segments_are_compacted(spark):
    state = KeptState(spark, tempfile.mkdtemp(prefix="kept-", dir="/tmp"), {"t": S.ALERT_SCHEMA}).open()
    row = spark.createDataFrame([(None, "x", 1, 1, "i", "v")], S.ALERT_SCHEMA)
    for batch in range(18):
        state.publish(batch, {"t": state.stage_segment("t", batch, row)})
        state.compact_segments("t")
    assert len(state.parts("t")) == 2 and state.read("t").count() == 18
