"""CSV uploads: header binding, quoting, missing-value tokens, short rows; lenient typing; the sink."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlens import schema as S
from ledgerlens.plans.feed import Ledger, alert_feed
from ledgerlens.sources import cells, csv_sink, csv_text
from ledgerlens import session
from tests.conftest import d, raw_invoices


def _uploads(spark, files):
    data = [(i, kind, f"f{i}.csv", dt.datetime(2025, 1, 1, 0, 0, i), text) for i, (kind, text) in enumerate(files)]
    return spark.createDataFrame(data, S.CSV_UPLOAD_SCHEMA)


def test_invoice_upload_binding_and_tokens(spark):
    # Made-up export: columns reordered, an unknown column, quoted cells and CRLF endings.
    text = (
        'memo,total_amount,invoice_date,canonical_vendor_id,invoice_id\r\n'
        'hello,12.5,2020-1-5,"x ""y"", z",i1\r\n'
        '"multi\nline",abc,2020-02-30,NA,i2\r\n'
        '\r\n'
        ',1234,2020-01-05 10:00:00,null,"i3"\r\n'
        'short,7\n'
    )
    got = csv_text.scan_invoices(_uploads(spark, [("invoice", text)])).orderBy("record").collect()
    assert [r["record"] for r in got] == [1, 2, 3, 4]
    r1, r2, r3, r4 = got
    assert (r1["invoice_id"], r1["canonical_vendor_id"], r1["invoice_date"], str(r1["total_amount"])) == (
        "i1", 'x "y", z', d("2020-01-05"), "12.50")
    assert r1["due_date"] is None
    assert (r2["invoice_id"], r2["canonical_vendor_id"], r2["invoice_date"], r2["total_amount"]) == ("i2", None, None, None)
    assert (r3["invoice_id"], r3["canonical_vendor_id"], r3["invoice_date"]) == ("i3", None, None)
    assert (r4["invoice_id"], r4["invoice_date"], str(r4["total_amount"])) == (None, None, "7.00")


def test_untyped_scan_keeps_text(spark):
    text = "invoice_id,invoice_date,total_amount\ni1,2020-1-5,1.234\ni2,N/A,\n"
    got = csv_text.scan_invoice_text(_uploads(spark, [("invoice", text)])).orderBy("record").collect()
    assert (got[0]["invoice_date"], got[0]["total_amount"]) == ("2020-1-5", "1.234")
    assert (got[1]["invoice_date"], got[1]["total_amount"]) == (None, None)


def test_line_item_description_kept_exactly(spark):
    text = 'line_item_id,invoice_id,description,amount,quantity\nl1,i1,"Café, ""Gold""  \n tier  ",5,3\n'
    row = csv_text.scan_line_items(_uploads(spark, [("line_item", text)])).first()
    assert row["description"] == 'Café, "Gold"  \n tier  '
    assert str(row["amount"]) == "5.00" and row["period_end_date"] is None


def test_lenient_dates_and_amounts(spark):
    raw = raw_invoices(spark, [
        {"invoice_date": v, "total_amount": a}
        for v, a in [("2020-01-05", "1234.50"), ("2020-1-5", "1234.5"), ("2021-02-30", "1,234.50"),
                     ("9999-12-31", "USD 12.00"), ("05/03/2021", "12.00-"), ("20210305", "-12"),
                     ("2021-03-05T00:00:00Z", "1.234"), (" 2021-03-05", "n/a"), ("1677-09-21", "0"), ("2262-04-11", None)]
    ])
    got = [(r["invoice_date"], None if r["total_amount"] is None else str(r["total_amount"]))
           for r in cells.parse_invoice_dates(raw).collect()]
    assert got == [(d("2020-01-05"), "1234.50"), (d("2020-01-05"), "1234.50"), (None, None), (None, None),
                   (None, None), (None, "-12.00"), (None, None), (None, None), (None, "0.00"), (d("2262-04-11"), None)]


def test_quarantine_job_writes_failures_and_passes_typed_rows(spark):
    raw = raw_invoices(spark, [{"invoice_id": "a", "canonical_vendor_id": "v", "invoice_date": "2021-13-05"}])
    out = session.fresh_folder(spark, "test-quarantine")
    typed = cells.quarantine_invoices(raw, out)
    assert typed.first()["invoice_date"] is None
    assert [(r["field"], r["value"]) for r in spark.read.parquet(out).collect()] == [("invoice_date", "2021-13-05")]


def test_quarantine_lists_each_failing_cell(spark):
    raw = raw_invoices(spark, [
        {"invoice_id": None, "canonical_vendor_id": "v", "invoice_date": "TBD", "due_date": "  ", "total_amount": "n/a"},
        {"invoice_id": "ok", "canonical_vendor_id": "v", "invoice_date": "2020-01-01", "total_amount": "1"},
    ])
    got = sorted((r["field"], r["value"]) for r in cells.invoice_cell_failures(raw).collect())
    assert got == [("invoice_date", "TBD"), ("invoice_id", None), ("total_amount", "n/a")]


def test_feed_csv_round_trip(spark):
    # Made-up vendor ids carrying commas, quotes, a line break and blanks at the ends.
    vendor = ' ven, "dor"\nx  '
    inv = raw_invoices(spark, [
        {"invoice_id": "a", "canonical_vendor_id": vendor, "invoice_date": "2020-01-01", "period_end_date": "2020-12-31"},
        {"invoice_id": "b", "canonical_vendor_id": None, "invoice_date": "2020-01-01", "period_end_date": "2020-12-31"},
    ])
    lines = spark.createDataFrame([], S.RAW_LINE_ITEM_SCHEMA)
    feed = alert_feed(Ledger(cells.parse_invoice_dates(inv), cells.parse_line_item_dates(lines)))
    out = session.fresh_folder(spark, "test-sink")
    csv_sink.write_feed_csv(feed, out)
    back = sorted(tuple(r) for r in csv_sink.read_feed_csv(spark, out).collect())
    expected = sorted(
        tuple(None if v is None else str(v) for v in r)
        for r in feed.select([F.col(c).cast("string") for c in S.FEED_COLUMNS]).collect()
    )
    assert back == expected and len(back) == 2
    header = spark.read.text(out).first()[0]
    assert header == ",".join(S.FEED_COLUMNS)


def test_sink_replaces_previous_feed_whole(spark):
    inv = [{"invoice_id": f"a{i}", "canonical_vendor_id": "v", "invoice_date": "2020-01-01",
            "period_end_date": "2020-12-31"} for i in range(5)]
    lines = spark.createDataFrame([], S.RAW_LINE_ITEM_SCHEMA)
    out = session.fresh_folder(spark, "test-sink-replace")
    big = alert_feed(Ledger(cells.parse_invoice_dates(raw_invoices(spark, inv)), cells.parse_line_item_dates(lines)))
    csv_sink.write_feed_csv(big, out)
    small = alert_feed(Ledger(cells.parse_invoice_dates(raw_invoices(spark, inv[:2])), cells.parse_line_item_dates(lines)))
    csv_sink.write_feed_csv(small, out)
    back = csv_sink.read_feed_csv(spark, out).collect()
    assert sorted(r["invoice_id"] for r in back) == ["a0", "a1"]


def test_a_failed_rerun_leaves_the_previous_feed(spark):
    rows = [(None, "text", 1, 1, f"i{i}", "v", i) for i in range(3)]
    feed = spark.createDataFrame(rows, "glean_date date, glean_text string, glean_type int, glean_location int, "
                                 "invoice_id string, canonical_vendor_id string, glean_id long")
    out = session.fresh_folder(spark, "test-sink-failure")
    csv_sink.write_feed_csv(feed, out)
    # The last row fails while earlier tasks have already written theirs.
    broken = feed.repartition(3).withColumn("glean_text", F.when(F.col("glean_id") == 2, F.raise_error(F.lit("made to fail"))).otherwise("new"))
    with pytest.raises(Exception, match="made to fail"):
        csv_sink.write_feed_csv(broken, out)
    assert sorted((r["glean_id"], r["glean_text"]) for r in csv_sink.read_feed_csv(spark, out).collect()) == [
        ("0", "text"), ("1", "text"), ("2", "text")
    ]


def test_quarantine_rerun_does_not_double(spark):
    raw = raw_invoices(spark, [{"invoice_id": "a", "canonical_vendor_id": "v", "invoice_date": "TBD"}])
    out = session.fresh_folder(spark, "test-quarantine-rerun")
    for _ in range(2):
        cells.quarantine_invoices(raw, out)
    assert spark.read.parquet(out).count() == 1


def test_intermediate_tables_go_when_they_are_deleted(spark):
    kept, made = list(session._written), spark.range(3)
    session._written.clear()
    table = session.materialised(made, "test-intermediate")
    path = session._written[0][1]
    assert table.count() == 3
    session.delete_intermediate()
    fs, hadoop_path = session.file_system(spark, path)
    assert not fs.exists(hadoop_path) and not session._written
    session._written.extend(kept)


def test_no_csv_file_holds_more_than_its_share_of_records(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_sink, "MAX_FILE_ROWS", 3, raising=False)
    csv_sink.write_csv(spark.range(0, 10, 1, 1).selectExpr("string(id) AS id"), str(tmp_path / "out"))
    files = [f.read_text().splitlines() for f in (tmp_path / "out").glob("*.csv")]
    assert sorted(len(f) for f in files) == [2, 4, 4, 4] and all(f[0] == "id" for f in files)
