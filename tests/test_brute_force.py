"""Reports without reference SQL, checked against brute-force versions built another way."""

from __future__ import annotations

import collections
import csv
import io

import duckdb
import pandas as pd
from pyspark.sql import functions as F

from ledgerlens import schema as S
from ledgerlens.plans import jobs, reference_sql
from ledgerlens.operators import quality
from ledgerlens.sources import csv_text, tables

MISSING = set(csv_text.MISSING_TOKENS)


def _python_csv(content: str, columns: list[str] = S.INVOICE_CELLS) -> list[dict]:
    """Records bound by header name with the standard library's CSV reader."""
    reader = csv.reader(io.StringIO(content, newline=""))
    records = [r for r in reader if r]
    header = records[0]
    header[0] = header[0].lstrip("﻿")
    out = []
    for rec in records[1:]:
        row = {}
        for name in columns:
            idx = header.index(name) if name in header else None
            value = rec[idx] if idx is not None and idx < len(rec) else None
            row[name] = None if value is None or value in MISSING else value
        out.append(row)
    return out


def test_untyped_scan_equals_python_csv_reader(spark, data_dir):
    for sub in ("sf0.001", "odd", "sf0.1"):
        folder = f"{data_dir}/{sub}"
        ups = tables.uploads(spark, folder).where("kind = 'invoice'").select("upload_id", "content").collect()
        expected = sorted(
            (u["upload_id"], i + 1, *[r[c] for c in S.INVOICE_CELLS])
            for u in ups
            for i, r in enumerate(_python_csv(u["content"]))
        )
        got = sorted(tuple(r) for r in jobs.csv_scan_untyped(spark, folder).collect())
        assert got == expected, sub


def test_active_vendor_estimates_within_five_percent(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    est = dict(tuple(r) for r in jobs.approx_active_vendors_by_month(spark, folder).collect())
    exact = dict(
        tuple(r)
        for r in tables.typed_invoices(spark, folder)
        .where("invoice_date IS NOT NULL")
        .groupBy(F.trunc("invoice_date", "month"))
        .agg(F.countDistinct(S.VENDOR))
        .collect()
    )
    assert set(est) == set(exact)
    assert all(abs(est[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_line_item_scan_equals_python_csv_reader(spark, data_dir):
    for sub in ("sf0.001", "odd", "sf0.1"):
        ups = tables.uploads(spark, f"{data_dir}/{sub}").where("kind = 'line_item'")
        expected = sorted(
            (u["upload_id"], i + 1, *[r[c] for c in S.LINE_ITEM_CELLS])
            for u in ups.select("upload_id", "content").collect()
            for i, r in enumerate(_python_csv(u["content"], S.LINE_ITEM_CELLS))
        )
        got = sorted(tuple(r) for r in csv_text.scan_line_item_text(ups).collect())
        assert got == expected, sub


def test_latest_versions_pick_a_latest_row(spark, data_dir):
    folder = f"{data_dir}/odd"
    kept = quality.latest_versions(tables.raw_invoices(spark, folder))
    got = {r["invoice_id"]: tuple(r) for r in kept.collect()}
    con = duckdb.connect()
    con.execute(f"CREATE VIEW invoice AS SELECT * FROM read_parquet('{folder}/invoice.parquet')")
    stats = con.execute(
        "SELECT invoice_id, max(extracted_at), count(*) FROM invoice WHERE invoice_id IS NOT NULL GROUP BY 1"
    ).fetchall()
    rows = {tuple(r) for r in con.execute("SELECT * FROM invoice WHERE invoice_id IS NOT NULL").fetchall()}
    assert set(got) == {s[0] for s in stats}
    for invoice_id, latest, n in stats:
        row = got[invoice_id]
        assert row[-1] == n and row[-2] == latest and row[:-1] in rows
