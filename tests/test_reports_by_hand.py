"""Reports over a few invoices, with every result worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerlens.operators import cadence, quality
from ledgerlens.plans import profiles
from tests.conftest import d, ledger_of, raw_invoices, raw_lines, rows


def _bills(vendor: str, *days: str, amount: str = "100") -> list[dict]:
    return [
        {"invoice_id": f"{vendor}-{day}", "canonical_vendor_id": vendor, "invoice_date": day, "total_amount": amount} for day in days
    ]


def test_overdue_vendors_at_end(spark):
    """The data ends in April 2020, so vendors are judged on April 30."""
    ledger = ledger_of(
        spark,
        _bills("late", "2020-01-10", "2020-02-10", "2020-03-10")  # armed for April, usual day 10
        + _bills("paid", "2020-01-10", "2020-02-10", "2020-03-10", "2020-04-20")  # came on the 20th
        + _bills("gap", "2020-01-05", "2020-03-05")  # no three months running
        + _bills("end", "2020-01-30", "2020-02-28", "2020-03-30"),  # usual day 30: nothing is overdue on the 30th
    )
    # No vendor billed two whole quarters running before the last one.
    assert rows(profiles.overdue_vendors_at_end(ledger)) == [("late", "month", 10, d("2020-04-11"))]


def test_vendor_month_profile(spark):
    ledger = ledger_of(spark, _bills("v", "2020-01-10", "2020-01-20", "2020-02-05", "2020-03-07", amount="60"))
    got = profiles.vendor_month_profile(ledger).orderBy("month_start").collect()
    # month, spend, invoices, billed, armed, first date; April follows the last invoice and is armed by three months.
    assert [(r.month_start, r.spend, r.invoices, r.billed, r.armed, r.first_date) for r in got] == [
        (d("2020-01-01"), Decimal("120.00"), 2, 1, False, d("2020-01-10")),
        (d("2020-02-01"), Decimal("60.00"), 1, 1, False, d("2020-02-05")),
        (d("2020-03-01"), Decimal("60.00"), 1, 1, False, d("2020-03-07")),
        (d("2020-04-01"), Decimal("0.00"), 0, 0, True, None),
    ]


def test_monthly_billing_streak(spark):
    ledger = ledger_of(spark, _bills("v", "2020-01-10", "2020-02-10", "2020-03-10", "2020-04-10", "2020-06-10"))
    presence = cadence.period_presence(ledger.month_grid(), ledger.days, cadence.MONTHLY)
    got = cadence.billing_streak(presence, cadence.MONTHLY).orderBy("month_start").collect()
    assert [(r.month_start.month, r.streak, r.armed) for r in got] == [
        (1, 1, False), (2, 2, False), (3, 3, False), (4, 4, True), (5, 0, True), (6, 1, False), (7, 0, False),
    ]


def test_repeated_invoices(spark):
    at = lambda hour: dt.datetime(2024, 1, 1, hour)
    raw = raw_invoices(spark, [
        {"invoice_id": "same", "total_amount": "5", "extracted_at": at(1)},
        {"invoice_id": "same", "total_amount": "5", "extracted_at": at(1)},
        {"invoice_id": "changed", "total_amount": "5", "extracted_at": at(2)},
        {"invoice_id": "changed", "total_amount": "6", "extracted_at": at(4)},
        {"invoice_id": "once", "extracted_at": at(3)},
        {"invoice_id": None, "extracted_at": at(3)},
        {"invoice_id": None, "extracted_at": at(3)},
    ])
    assert rows(quality.repeated_invoices(raw)) == [("changed", 2, 2, at(2), at(4)), ("same", 2, 1, at(1), at(1))]


def test_orphan_line_items(spark):
    invoices = raw_invoices(spark, [{"invoice_id": "a"}, {"invoice_id": "a"}, {"invoice_id": None}])
    lines = raw_lines(spark, [
        {"line_item_id": "1", "invoice_id": "a"},
        {"line_item_id": "2", "invoice_id": "A"},
        {"line_item_id": "3", "invoice_id": None},
        {"line_item_id": "3", "invoice_id": None},
    ])
    assert rows(quality.orphan_line_items(lines, invoices), "line_item_id", "invoice_id") == [("2", "A"), ("3", None), ("3", None)]
