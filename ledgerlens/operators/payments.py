"""When money is due, and which closed months later invoices have changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens import schema as S
from ledgerlens.functions import dates
from ledgerlens.operators.current import RECEIVED
from ledgerlens.session import materialised

DUE, AMOUNT = "due_date", S.INVOICE_AMOUNT_CELL


def payment_calendar(invoices: DataFrame) -> DataFrame:
    """What falls due per vendor and day: ``amount``, ``invoices`` and how many of these are ``estimated``.

    An invoice without a due date is due after its vendor's usual term, the number of days that most
    of the vendor's invoices give (of several, the fewest). Where that is unknown too, the due date
    stays null, so the amounts always add up to those of all invoices. Null amounts count 0, and the
    null vendor is a group without a usual term.

    Invoices are summed up by vendor and dates first, so a vendor with very many is small afterwards.
    """
    amount = F.coalesce(AMOUNT, F.lit(0).cast(S.AMOUNT_TYPE))
    summed = invoices.groupBy(S.VENDOR, S.INVOICE_DATE, DUE).agg(F.sum(amount).alias("_amount"), F.count("*").alias("_n"))
    days = materialised(summed, "due-totals").withColumn("_term", F.datediff(DUE, S.INVOICE_DATE))
    terms = days.where(F.col(S.VENDOR).isNotNull() & F.col("_term").isNotNull()).groupBy(S.VENDOR, "_term").agg(F.sum("_n").alias("_n"))
    usual = terms.groupBy(S.VENDOR).agg((-F.max(F.struct("_n", (-F.col("_term")).alias("less")))["less"]).alias("_usual"))
    estimate = F.when(F.col(DUE).isNull(), F.date_add(S.INVOICE_DATE, F.col("_usual")))
    return (
        days.join(usual, S.VENDOR, "left")
        .select(S.VENDOR, F.coalesce(DUE, estimate).alias(DUE), "_amount", "_n", F.when(estimate.isNotNull(), F.col("_n")).otherwise(0).alias("_estimated"))
        .groupBy(S.VENDOR, DUE)
        .agg(F.sum("_amount").cast(S.SPEND_TYPE).alias("amount"), F.sum("_n").alias("invoices"), F.sum("_estimated").alias("estimated"))
    )


def restated_monthly_spend(received: DataFrame) -> DataFrame:
    """Months whose spend a later month's invoices or corrections changed, per vendor.

    ``received`` has every version of every invoice with the time it came in. Books close at the end
    of each month with the latest versions received by then. A row says that the spend of
    ``month_start`` was ``spend_before`` when the month before ``closed_month`` closed, and
    ``spend_after`` when ``closed_month`` did. Null amounts count 0, and the null vendor is a group.

    Each version adds its amount to its month's spend and takes back that of the version before, so
    the books of all months follow from one running sum over these changes.
    """
    newest = F.max(F.struct(RECEIVED, *S.INVOICE_CELLS)).alias("_row")
    closing = received.where(F.col(S.INVOICE_ID).isNotNull()).groupBy(
        F.col(S.INVOICE_ID).alias("_key"), dates.month_start(F.col(RECEIVED).cast("date")).alias("closed_month")
    ).agg(newest)
    amount = F.coalesce(F.col(f"_row.{AMOUNT}"), F.lit(0)).cast(S.SPEND_TYPE)
    booked = F.struct(F.col(f"_row.{S.VENDOR}"), dates.month_start(F.col(f"_row.{S.INVOICE_DATE}")).alias("month_start"), amount.alias("amount"))
    versions = closing.select("_key", "closed_month", booked.alias("_new"))
    old = F.lag("_new").over(Window.partitionBy("_key").orderBy("closed_month"))
    taken_back = F.struct(F.col("_old")[S.VENDOR].alias(S.VENDOR), F.col("_old.month_start"), (-F.col("_old.amount")).cast(S.SPEND_TYPE).alias("amount"))
    changes = versions.withColumn("_old", old).select("closed_month", F.inline(F.array("_new", taken_back))).where("month_start is not null")
    month = [S.VENDOR, "month_start"]
    summed = changes.groupBy(*month, "closed_month").agg(F.sum("amount").alias("_change"))
    after = F.sum("_change").over(Window.partitionBy(*month).orderBy("closed_month"))
    return summed.withColumn("_after", after).where("_change <> 0 and closed_month > month_start").select(
        *month, "closed_month", (F.col("_after") - F.col("_change")).cast(S.SPEND_TYPE).alias("spend_before"), F.col("_after").cast(S.SPEND_TYPE).alias("spend_after")
    )
