"""Service periods that end far beyond the invoice date (the accrual alert)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens import schema as S
from ledgerlens.operators.alerts import alert_projection

AHEAD_DAYS = 90
END = "period_end_date"


def invoice_line_period_ends(typed_invoices: DataFrame, typed_lines: DataFrame) -> DataFrame:
    """Every invoice row paired with each of its lines (or alone), and the later end date."""
    heads = typed_invoices.select(S.INVOICE_ID, F.col(END).alias("header_end"))
    lines = typed_lines.where(F.col(S.INVOICE_ID).isNotNull()).select(S.INVOICE_ID, F.col(END).alias("line_end"))
    return heads.join(lines, S.INVOICE_ID, "left").select(
        S.INVOICE_ID, "header_end", "line_end", F.greatest("header_end", "line_end").alias("later_end")
    )


def latest_period_end(typed_invoices: DataFrame, typed_lines: DataFrame) -> DataFrame:
    """Per invoice id of the invoice table: the latest valid period end of its headers and lines.

    Header and line ends are stacked and reduced by id in one aggregation, which
    combines map-side; ids seen only on lines are dropped after the reduction.
    """
    heads = typed_invoices.where(F.col(S.INVOICE_ID).isNotNull()).select(
        S.INVOICE_ID, F.col(END).alias("_end"), F.lit(True).alias("_on_invoice")
    )
    lines = typed_lines.where(F.col(S.INVOICE_ID).isNotNull()).select(
        S.INVOICE_ID, F.col(END).alias("_end"), F.lit(False).alias("_on_invoice")
    )
    return (
        heads.unionByName(lines)
        .groupBy(S.INVOICE_ID)
        .agg(F.max("_end").alias("latest"), F.max("_on_invoice").alias("_on_invoice"))
        .where(F.col("_on_invoice"))
        .select(S.INVOICE_ID, "latest")
    )


def invoice_period_end_join(typed_invoices: DataFrame, typed_lines: DataFrame) -> DataFrame:
    """Every invoice row with an id, its id's latest period end and the days between."""
    rows = typed_invoices.where(F.col(S.INVOICE_ID).isNotNull()).select(S.INVOICE_ID, S.VENDOR, S.INVOICE_DATE)
    latest = latest_period_end(typed_invoices, typed_lines)
    return rows.join(latest, S.INVOICE_ID, "inner").select(
        S.INVOICE_ID,
        S.VENDOR,
        S.INVOICE_DATE,
        "latest",
        F.datediff(F.col("latest"), F.col(S.INVOICE_DATE)).alias("days_ahead"),
    )


def accrual_alert(
    typed_invoices: DataFrame, typed_lines: DataFrame, ahead_days: int = AHEAD_DAYS, detector: int | None = None
) -> DataFrame:
    """Alert on each invoice row whose latest period end is over ``ahead_days`` past its date.

    One alert per invoice row, so repeated rows repeat the alert. A NULL vendor is
    printed as ``nan``, as earlier alert files showed a missing vendor.
    """
    fired = invoice_period_end_join(typed_invoices, typed_lines).where(F.col("days_ahead") > ahead_days)
    text = F.concat(
        F.lit("Line items from vendor "),
        F.coalesce(F.col(S.VENDOR), F.lit("nan")),
        F.lit(" in this invoice cover future periods (through "),
        F.date_format(F.col("latest"), "yyyy-MM-dd"),
        F.lit(")"),
    )
    return alert_projection(
        fired,
        glean_date=F.col(S.INVOICE_DATE),
        glean_text=text,
        glean_type=S.TYPE_ACCRUAL,
        glean_location=S.LOCATION_INVOICE,
        invoice_id=F.col(S.INVOICE_ID),
        vendor=F.col(S.VENDOR),
        detector=detector,
    )
