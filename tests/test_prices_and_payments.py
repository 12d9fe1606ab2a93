"""Due dates, restated months, price changes and unusual amounts against plain Python over small random ledgers."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens import schema as S
from ledgerlens.operators import payments, prices
from tests.conftest import d, ledger_of, rows


def month(n: int) -> dt.date:
    return dt.date(2021 + n // 12, n % 12 + 1, 1)


def amount(text: str | None) -> Decimal:
    return Decimal(text or 0)


def random_invoices(seed: int, n: int, ids: int) -> list[dict]:
    """Invoices with several versions, received in any order."""
    rng = random.Random(seed)
    out = []
    for _ in range(n):
        billed = month(rng.randrange(8)) + dt.timedelta(days=rng.randrange(28))
        out.append({
            "invoice_id": rng.choice([f"i{rng.randrange(ids)}"] * 20 + [None]),
            S.VENDOR: rng.choice(["v", "v", "w", "x", None]),
            "invoice_date": rng.choice([str(billed)] * 8 + [None]),
            "due_date": rng.choice([str(billed + dt.timedelta(days=rng.choice([14, 30]))), None, None]),
            "total_amount": rng.choice(["10", "20.50", "-10", "7", "900", None]),
            "extracted_at": dt.datetime.combine(month(rng.randrange(10)), dt.time()) + dt.timedelta(days=rng.randrange(3)) - dt.timedelta(microseconds=rng.randrange(2)),
        })
    return out


def latest(data: list[dict], before: dt.datetime = dt.datetime.max) -> list[dict]:
    newest: dict[str, tuple] = {}
    for r in data:
        if r["invoice_id"] and r["extracted_at"] < before:
            cells = [r.get(c) for c in S.INVOICE_CELLS]
            key = (r["extracted_at"], *[(c is not None, amount(c) if name == "total_amount" else c or "") for name, c in zip(S.INVOICE_CELLS, cells)])
            if r["invoice_id"] not in newest or key > newest[r["invoice_id"]][0]:
                newest[r["invoice_id"]] = (key, r)
    return [r for _, r in newest.values()]


@pytest.mark.parametrize("seed", [1, 2])
def test_payment_calendar(spark, seed):
    data = [r | {"invoice_id": str(i)} for i, r in enumerate(random_invoices(seed, 300, 300))]
    terms = defaultdict(Counter)
    for r in data:
        if r[S.VENDOR] and r["invoice_date"] and r["due_date"]:
            terms[r[S.VENDOR]][(d(r["due_date"]) - d(r["invoice_date"])).days] += 1
    expected = defaultdict(lambda: [Decimal(0), 0, 0])
    for r in data:
        due, estimated = r["due_date"] and d(r["due_date"]), 0
        if not due and r["invoice_date"] and r[S.VENDOR] in terms:
            usual = min(terms[r[S.VENDOR]].items(), key=lambda t: (-t[1], t[0]))[0]
            due, estimated = d(r["invoice_date"]) + dt.timedelta(days=usual), 1
        group = expected[r[S.VENDOR], due]
        group[0], group[1], group[2] = group[0] + amount(r["total_amount"]), group[1] + 1, group[2] + estimated
    got = rows(payments.payment_calendar(ledger_of(spark, data).invoices))
    assert got == sorted(((*k, v[0].quantize(Decimal("0.01")), v[1], v[2]) for k, v in expected.items()), key=repr)


def plain_changes(series: list[tuple[dt.date, int]]) -> list[tuple]:
    out, i = [], 3
    level = sorted(p for _, p in series[:3])[1] if len(series) >= 3 else None
    while i + 3 <= len(series):
        three = [p for _, p in series[i : i + 3]]
        if all(10 * p > 11 * level for p in three) or all(10 * p < 9 * level for p in three):
            out.append((series[i][0], level, sorted(three)[1]))
            level, i = sorted(three)[1], i + 3
        else:
            i += 1
    return out


def test_price_changes(spark):
    rng = random.Random(5)
    invoices, lines, expected = [], [], []
    for item in range(60):
        level, series = 100, []
        for m in range(20):
            level = rng.choice([level] * 6 + [110, 90, 120, 150, 80])
            if rng.random() < 0.1:
                continue
            bill = f"{item}-{m}"
            invoices.append({"invoice_id": bill, S.VENDOR: f"v{item % 7}", "invoice_date": str(month(m)), "total_amount": rng.choice(["5", None])})
            asked = sorted(level + rng.choice([0, 0, 0, 40, -30]) for _ in range(rng.randrange(1, 5)))
            lines += [{"invoice_id": bill, "canonical_line_item_id": f"item{item}", "amount": str(a)} for a in asked]
            series.append((month(m), asked[(len(asked) - 1) // 2]))
        expected += [(f"v{item % 7}", f"item{item}", *change) for change in plain_changes(series)]
    # None of these count.
    invoices += [{"invoice_id": "credit", S.VENDOR: "v0", "invoice_date": str(month(3)), "total_amount": "-1"}, {"invoice_id": "undated", S.VENDOR: "v0"}]
    lines += [{"invoice_id": i, "canonical_line_item_id": "item0", "amount": "1"} for i in ("credit", "undated", "none", None)]
    lines += [{"invoice_id": "0-0", "canonical_line_item_id": item, "amount": a} for item, a in (("item0", "0"), ("item0", None), (None, "3"))]
    ledger = ledger_of(spark, invoices, lines)
    got = [(v, i, m, int(old), int(new)) for v, i, m, old, new in rows(prices.line_item_price_changes(ledger.lines, ledger.invoices))]
    assert len(expected) > 20
    assert got == sorted(expected, key=repr)


def test_unusual_amounts(spark):
    data = [r | {"invoice_id": str(i)} for i, r in enumerate(random_invoices(4, 300, 300))]
    data += [{"invoice_id": f"y{i}", S.VENDOR: "y", "invoice_date": str(month(m)), "total_amount": a} for i, (m, a) in enumerate([(0, "1.10"), (1, "1.10"), (2, "1.10"), (12, "3.30"), (12, "3.31"), (13, "9"), (14, "9")])]
    use = [(r["invoice_id"], r[S.VENDOR], d(r["invoice_date"]), amount(r["total_amount"])) for r in data if r[S.VENDOR] and r["invoice_date"] and amount(r["total_amount"]) > 0]
    number = lambda day: day.year * 12 + day.month
    expected = []
    for i, vendor, day, total in use:
        past = sorted(a for _, v, other, a in use if v == vendor and 1 <= number(day) - number(other) <= 12)
        if len(past) >= 3 and total > 3 * past[(len(past) - 1) // 2]:
            expected.append((i, vendor, day, total.quantize(Decimal("0.01")), len(past), float(past[(len(past) - 1) // 2])))
    inv = ledger_of(spark, data).invoices
    assert len(expected) > 5 and "y4" in {e[0] for e in expected} and "y3" not in {e[0] for e in expected}
    assert rows(prices.unusual_invoice_amounts(inv, prices.monthly_amounts(inv))) == sorted(expected, key=repr)


def test_median_of_many_invoices(spark):
    """Far more invoices than a sketch holds: the median stays within one in a hundred ranks."""
    many = spark.range(200_000).select(
        F.col("id").cast("string").alias("invoice_id"), F.lit("v").alias(S.VENDOR), F.add_months(F.lit(month(0)), (F.col("id") % 12).cast("int")).alias("invoice_date"),
        (F.col("id") + 1).cast("decimal(18,2)").alias("total_amount"),
    )
    last = spark.createDataFrame([("last", "v", month(12), Decimal(900_000))], many.schema)
    found = prices.unusual_invoice_amounts(last, prices.monthly_amounts(many.unionByName(last))).first()
    assert found.history == 200_000 and 98_000 <= found.typical <= 102_000
