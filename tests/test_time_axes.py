"""Backtest, service costs and forecast against day-by-day and line-by-line restatements in plain Python."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens import schema as S
from ledgerlens.operators import backtest, forecast
from ledgerlens.plans import jobs
from tests.conftest import d, ledger_of, rows

DAY = dt.timedelta(days=1)


def month_after(day: dt.date, months: int) -> dt.date:
    n = day.year * 12 + day.month - 1 + months
    return dt.date(n // 12, n % 12 + 1, 1)


def overdue_days(known: list[tuple], months: int, streak: int) -> set[tuple]:
    """(vendor, day) of every overdue alert over ``known`` rows of (vendor, invoice date)."""
    if not known:
        return set()
    lo = month_after(min(day for _, day in known), 0)
    hi = month_after(max(day for _, day in known), 1)
    start = lambda day: month_after(day, -((day.month - 1) % months))
    out = set()
    for vendor in {v for v, _ in known if v}:
        own = [day for v, day in known if v == vendor]
        numbers = Counter((day - start(day)).days + 1 for day in own)
        usual = min(numbers, key=lambda n: (-numbers[n], n))
        billed = {start(day) for day in own}
        day = lo
        while day <= hi:
            p = start(day)
            before = [month_after(p, -months * i) for i in range(1, streak + 1)]
            arrived = any(start(o) == p and o <= day for o in own)
            if min(before) >= lo and billed >= set(before) and not arrived and (day - p).days + 1 > usual:
                out.add((vendor, day))
            day += DAY
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_backtest_equals_a_run_for_every_day(spark, seed):
    rng = random.Random(seed)
    data = []
    for vendor in ("a", "b", None, "c"):
        for month in range(14):
            for _ in range(rng.choice([0, 1, 1, 1, 1, 2]) if vendor else rng.choice([0, 0, 1])):
                billed = month_after(dt.date(2020, 2, 1), month) + DAY * rng.choice([3, 3, 9, 9, 9, 20])
                seen = billed + DAY * rng.choice([0, 0, 1, 2, 20, 45, -3, 200])
                data.append((vendor, billed, seen))
    ledger = ledger_of(spark, [
        {"invoice_id": str(i), S.VENDOR: v, "invoice_date": str(day), "extracted_at": dt.datetime.combine(seen, dt.time(rng.choice([0, 12, 23]), 59))}
        for i, (v, day, seen) in enumerate(data)
    ])
    got = backtest.overdue_alert_backtest(backtest.known_days(ledger.invoices), ledger.days, ledger.bounds)
    expected = set()
    for name, months, streak in (("month", 1, 3), ("quarter", 3, 2)):
        final = overdue_days([r[:2] for r in data], months, streak)
        sent, day = set(), min(r[2] for r in data)
        while day <= dt.date(2022, 1, 1):
            sent |= {a for a in overdue_days([r[:2] for r in data if r[2] <= day], months, streak) if a[1] == day}
            day += DAY
        expected |= {(v, name, day, "confirmed" if (v, day) in final & sent else "missed" if (v, day) in final else "refuted") for v, day in final | sent}
    assert {"confirmed", "missed", "refuted"} <= {r[3] for r in expected}
    assert rows(got) == sorted(expected, key=repr)


def slow_costs(invoices: dict[str, dict], lines: list[dict]) -> dict[tuple, list]:
    out: dict[tuple, list] = defaultdict(lambda: [Decimal(0), Decimal(0)])
    ends = lambda row: (row.get("period_start_date"), row.get("period_end_date"))
    for line in lines:
        head = invoices.get(line["invoice_id"])
        if head is None:
            continue
        billed, amount = head.get("invoice_date"), Decimal(line.get("amount") or 0)
        first, last = next(((a, b) for a, b in (ends(line), ends(head)) if a and b and a <= b), (billed, billed))
        out[head.get(S.VENDOR), billed and billed[:8] + "01"][1] += amount
        if first is None:
            out[head.get(S.VENDOR), None][0] += amount
            continue
        day, period = d(first), (d(last) - d(first)).days + 1
        at = lambda n: (amount * n / period).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for n in range(period):
            out[head.get(S.VENDOR), str((day + DAY * n).replace(day=1))][0] += at(n + 1) - at(n)
    return out


def test_cost_and_billed_totals_agree(spark, data_dir):
    totals = jobs.service_cost_by_month(spark, f"{data_dir}/odd").groupBy(S.VENDOR).agg(F.sum("cost").alias("c"), F.sum("billed").alias("b"))
    assert totals.count() > 10 and totals.where("c <> b").isEmpty()


def forecasts(ledger) -> dict[tuple, float]:
    series = forecast.spend_series(ledger.months, ledger.bounds)
    return {(r[0], r.month_start): r.forecast for r in forecast.monthly_spend_forecast(series, ledger.bounds).collect()}


def test_forecasts_follow_from_earlier_invoices_alone(spark):
    rng = random.Random(6)
    bill = lambda v, month, amount: {S.VENDOR: v, "invoice_date": str(month_after(dt.date(2020, 1, 1), month) + DAY * 4), "total_amount": str(amount)}
    old = [bill(v, m, rng.randrange(100, 900)) for v in "abc" for m in range(0, 24, "abc".index(v) + 1)]
    first = forecasts(ledger_of(spark, old + [bill("a", 29, 1)]))
    later = forecasts(ledger_of(spark, old + [bill("a", 29, 7), bill("b", 25, 99999), bill("new", 24, 5)]))
    cut = dt.date(2022, 1, 1)
    known = {key: value for key, value in first.items() if key[1] <= cut}
    assert known and known == {key: value for key, value in later.items() if key[1] <= cut}
    assert {m for v, m in later if v == "new"} == {month_after(cut, i) for i in range(1, 7)}
    assert len({m for v, m in first if v == "a"}) == 13


def test_forecasts_beat_the_plain_mean(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    spend = {(r[0], r.month_start): float(r.spend) for r in jobs.monthly_spend(spark, folder).collect() if r[0]}
    hi = jobs.calendar_bounds(spark, folder).first().hi
    off = mean_off = 0.0
    for vendor, month, guess in jobs.monthly_spend_forecast(spark, folder).collect():
        assert guess is not None and abs(guess) < float("inf")
        if month < hi:
            actual = spend.get((vendor, month), 0.0)
            off += abs(guess - actual)
            mean_off += abs(sum(spend.get((vendor, month_after(month, -i)), 0.0) for i in range(1, 13)) / 12 - actual)
    assert 0 < off <= 0.9 * mean_off
