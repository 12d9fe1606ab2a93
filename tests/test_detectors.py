"""Detector rules on small ledgers built by hand, including every boundary."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerlens.operators import accrual, cadence, gaps, spend
from ledgerlens.plans import feed
from tests.conftest import d, ledger_of, rows


def test_vendor_not_seen_gaps(spark):
    lg = ledger_of(
        spark,
        [
            {"invoice_id": "g1-1", "canonical_vendor_id": "g1", "invoice_date": "2020-01-01"},
            {"invoice_id": "g1-2", "canonical_vendor_id": "g1", "invoice_date": "2020-03-31"},
            {"invoice_id": "g1-3", "canonical_vendor_id": "g1", "invoice_date": "2020-06-30"},
            {"invoice_id": "g1-5", "canonical_vendor_id": "g1", "invoice_date": "2020-10-28"},
            {"invoice_id": "g1-4", "canonical_vendor_id": "g1", "invoice_date": "2020-10-28"},
            {"invoice_id": "g1-6", "canonical_vendor_id": "g1", "invoice_date": None},
            {"invoice_id": "g2-1", "canonical_vendor_id": "g2", "invoice_date": "2020-12-01"},
        ],
    )
    got = rows(gaps.vendor_not_seen_in_a_while(lg.days), "invoice_id", "glean_date", "glean_text", "glean_type", "glean_location")
    assert got == [
        ("g1-3", d("2020-06-30"), "First new bill in 3.03 months from vendor g1", 1, 1),
        ("g1-4", d("2020-10-28"), "First new bill in 4.0 months from vendor g1", 1, 1),
    ]


def test_invoice_gaps_and_timeline_with_repeats(spark):
    inv = [
        {"invoice_id": "b", "canonical_vendor_id": "v", "invoice_date": "2020-01-01"},
        {"invoice_id": "a", "canonical_vendor_id": "v", "invoice_date": "2020-01-01"},
        {"invoice_id": "a", "canonical_vendor_id": "v", "invoice_date": "2020-01-01"},
        {"invoice_id": None, "canonical_vendor_id": "v", "invoice_date": "2020-02-01"},
        {"invoice_id": "c", "canonical_vendor_id": "v", "invoice_date": "2020-02-01"},
        {"invoice_id": "z", "canonical_vendor_id": "v", "invoice_date": "bad"},
    ]
    lg = ledger_of(spark, inv)
    assert rows(gaps.invoice_gaps(lg.invoices, lg.days), "invoice_id", "invoice_date", "gap_days") == sorted(
        [("a", d("2020-01-01"), None), ("a", d("2020-01-01"), 0), ("b", d("2020-01-01"), 0),
         ("c", d("2020-02-01"), 31), (None, d("2020-02-01"), 0)],
        key=repr,
    )
    timeline = rows(gaps.vendor_timeline(lg.invoices), "position", "invoice_id")
    assert timeline == [(1, "a"), (2, "a"), (3, "b"), (4, "c"), (5, None), (6, "z")]


def test_accrual_alert_rules(spark):
    inv = [
        {"invoice_id": "a1", "canonical_vendor_id": "v", "invoice_date": "2020-01-01", "period_end_date": "2020-03-31"},
        {"invoice_id": "a2", "canonical_vendor_id": "v", "invoice_date": "2020-01-01", "period_end_date": "2020-04-01"},
        {"invoice_id": "a3", "canonical_vendor_id": "v", "invoice_date": "2020-01-01"},
        {"invoice_id": "a4", "canonical_vendor_id": "v", "invoice_date": "2020-01-01", "period_end_date": "2020-06-30"},
        {"invoice_id": "a5", "canonical_vendor_id": "v", "invoice_date": "2020-01-01"},
        {"invoice_id": "a6", "canonical_vendor_id": "v", "period_end_date": "2021-01-01"},
        {"invoice_id": "a7", "canonical_vendor_id": None, "invoice_date": "2020-01-01", "period_end_date": "2020-05-01"},
    ]
    lines = [
        {"invoice_id": "a3", "period_end_date": "2020-02-01"},
        {"invoice_id": "a3", "period_end_date": "2020-12-31"},
        {"invoice_id": "a4", "period_end_date": "2020-02-01"},
        {"invoice_id": "a5", "period_end_date": None},
        {"invoice_id": "zz", "period_end_date": "2022-01-01"},
    ]
    lg = ledger_of(spark, inv, lines)
    got = rows(accrual.accrual_alert(lg.invoices, lg.lines), "invoice_id", "glean_text")
    assert got == [
        ("a2", "Line items from vendor v in this invoice cover future periods (through 2020-04-01)"),
        ("a3", "Line items from vendor v in this invoice cover future periods (through 2020-12-31)"),
        ("a4", "Line items from vendor v in this invoice cover future periods (through 2020-06-30)"),
        ("a7", "Line items from vendor nan in this invoice cover future periods (through 2020-05-01)"),
    ]
    latest = dict(rows(accrual.latest_period_end(lg.invoices, lg.lines)))
    assert "zz" not in latest and latest["a5"] is None and latest["a3"] == d("2020-12-31")


def _spend_ledger(spark):
    inv = []

    def bill(vendor, month, amount):
        inv.append({"invoice_id": f"{vendor}-{month}", "canonical_vendor_id": vendor,
                    "invoice_date": f"2020-{month:02d}-15", "total_amount": amount})

    for m in range(1, 12):
        bill("s1", m, "20000")
        bill("s2", m, "30000")
        bill("s3", m, "1000")
        bill("s4", m, "1000")
        bill("s5", m, "50")
        bill("s6", m, "100")
    for vendor, amount in [("s1", "12000"), ("s2", "12000"), ("s3", "5000"), ("s4", "2200"), ("s5", "900"),
                           ("s6", "700"), ("s7", "100"), ("s8", "99.99"), ("s9", "1000"), ("s10", "10000"),
                           ("s12", "500")]:
        bill(vendor, 12, amount)
    bill("s11", 11, "50000")
    bill("s12", 11, "-500")
    return ledger_of(spark, inv)


def test_large_month_increase_tiers(spark):
    lg = _spend_ledger(spark)
    got = rows(spend.large_month_increase_mtd(lg.months, lg.bounds), "canonical_vendor_id", "glean_date", "glean_text")
    assert got == sorted(
        [
            ("s1", d("2020-12-01"), "Monthly spend with s1 is $12000.0 (62.07%) higher than average."),
            ("s3", d("2020-12-01"), "Monthly spend with s3 is $5000.0 (375.0%) higher than average."),
            ("s5", d("2020-12-01"), "Monthly spend with s5 is $900.0 (744.83%) higher than average."),
            ("s7", d("2020-12-01"), "Monthly spend with s7 is $100.0 (1200.0%) higher than average."),
            ("s12", d("2020-12-01"), "Monthly spend with s12 is $500.0 (inf%) higher than average."),
        ],
        key=repr,
    )
    tiers = dict((r[0], r[1]) for r in rows(spend.spend_tiers(lg.months, lg.bounds), "canonical_vendor_id", "tier"))
    assert tiers["s9"] == "none" and tiers["s10"] == "none" and tiers["s8"] == "none"


def test_percent_rounds_half_even_exactly(spark):
    df = spark.createDataFrame([("0.01", "96.00")], "x string, s string").select(
        F.col("x").cast("decimal(28,2)").alias("x"), F.col("s").cast("decimal(28,2)").alias("s")
    )
    # 1200 * 0.01 / 96 = 0.125 exactly: half-even keeps 0.12.
    assert df.select(spend.percent_of_mean_text(F.col("x"), F.col("s"))).first()[0] == "0.12"


def _cadence_ledger(spark, dates_by_vendor):
    inv = []
    for vendor, dates in dates_by_vendor.items():
        for i, day in enumerate(dates):
            inv.append({"invoice_id": f"{vendor}-{i}", "canonical_vendor_id": vendor, "invoice_date": day})
    return ledger_of(spark, inv)


def test_monthly_overdue(spark):
    lg = _cadence_ledger(
        spark,
        {
            "m1": ["2020-01-25", "2020-02-25", "2020-03-25"],
            "m2": ["2020-01-10", "2020-02-10", "2020-03-10", "2020-04-13"],
            "m3": ["2020-01-05", "2020-03-05"],
            "m4": ["2020-01-31", "2020-02-29", "2020-03-31"],
            "m5": ["2020-01-28", "2020-02-27", "2020-03-29"],
        },
    )
    alerts = cadence.no_invoice_received(lg.days, lg.bounds, cadence.MONTHLY)
    by_vendor = {}
    for v, day in rows(alerts, "canonical_vendor_id", "glean_date"):
        by_vendor.setdefault(v, []).append(day)
    assert by_vendor["m1"] == [d(f"2020-04-{x}") for x in range(26, 31)]
    assert by_vendor["m2"] == [d("2020-04-11"), d("2020-04-12")]
    assert by_vendor["m5"] == [d("2020-04-28"), d("2020-04-29"), d("2020-04-30")]
    assert set(by_vendor) == {"m1", "m2", "m5"}
    first = alerts.where("canonical_vendor_id = 'm1' AND glean_date = '2020-04-26'").first()["glean_text"]
    assert first == ("m1 generally charges between on 25 day of each month invoices are sent. "
                     "On 2020-04-26, an invoice from m1 has not been received")


def test_quarterly_overdue_streak_is_per_vendor(spark):
    lg = _cadence_ledger(
        spark,
        {"q1": ["2020-01-15", "2020-04-15"], "q2": ["2020-01-10", "2020-04-10", "2020-07-13"], "q3": ["2020-07-05"]},
    )
    alerts = cadence.no_invoice_received(lg.days, lg.bounds, cadence.QUARTERLY)
    counts = dict(rows(alerts.groupBy("canonical_vendor_id").agg(F.count("*"), F.min("glean_date"), F.max("glean_date")).select("canonical_vendor_id", F.struct("count(1)", "min(glean_date)", "max(glean_date)"))))
    assert counts["q1"] == (17, d("2020-07-16"), d("2020-08-01"))
    assert counts["q2"] == (2, d("2020-07-11"), d("2020-07-12"))
    assert "q3" not in counts


def test_partial_first_quarter_is_not_in_calendar(spark):
    lg = _cadence_ledger(spark, {"p1": ["2020-02-10", "2020-05-11"], "p2": ["2020-09-15"]})
    assert cadence.no_invoice_received(lg.days, lg.bounds, cadence.QUARTERLY).count() == 0


def test_no_valid_dates_gives_empty_feed(spark):
    lg = ledger_of(spark, [{"invoice_id": "x", "canonical_vendor_id": "v", "invoice_date": "TBD"}])
    out = feed.alert_feed(lg)
    assert out.count() == 0
    assert out.columns == ["glean_date", "glean_text", "glean_type", "glean_location", "invoice_id",
                           "canonical_vendor_id", "glean_id"]


def test_vendor_cadence_class(spark):
    lg = _cadence_ledger(
        spark,
        {
            "mo": [f"2020-{m:02d}-10" for m in range(1, 11)] + ["2020-10-20"],
            "qu": ["2020-01-15", "2020-04-15", "2020-07-15", "2020-10-15"],
            "ir": ["2020-01-01", "2020-06-01", "2021-06-01"],
        },
    )
    got = {r[0]: r[1:] for r in rows(cadence.vendor_cadence_class(lg.days))}
    assert got["mo"] == ("monthly", 10, 10, 4, 4)
    assert got["qu"] == ("quarterly", 4, 10, 4, 4)
    assert got["ir"][0] == "irregular"
