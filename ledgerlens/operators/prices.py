"""Amounts out of the usual: lasting price changes of an item, and invoices far above their vendor's others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens import schema as S
from ledgerlens.functions import dates

ITEM, AMOUNT = "canonical_line_item_id", S.INVOICE_AMOUNT_CELL

#: Size of the amount sketches: a median is then well within one in a hundred ranks of the exact one.
SKETCH_SIZE = 2000

_MONTH = "struct<month:date,price:decimal(18,2)>"
_CHANGE = "struct<month_start:date,old_price:decimal(18,2),new_price:decimal(18,2)>"
_STATE = f"struct<level:decimal(18,2),recent:array<{_MONTH}>,changes:array<{_CHANGE}>>"


def monthly_prices(lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """``price`` of each vendor's item in each month: the middle amount of its lines, the lower of two.

    Equal amounts are counted first, so an item with very many lines takes little room.
    """
    usable = F.col(S.VENDOR).isNotNull() & F.col(S.INVOICE_DATE).isNotNull() & (F.coalesce(AMOUNT, F.lit(0)) >= 0)
    heads = invoices.where(usable).select(S.INVOICE_ID, S.VENDOR, dates.month_start(F.col(S.INVOICE_DATE)).alias("month"))
    month = [S.VENDOR, ITEM, "month"]
    counted = lines.where(F.col(ITEM).isNotNull() & (F.col("amount") > 0)).join(heads, S.INVOICE_ID).groupBy(*month, "amount").agg(F.count("*").alias("_n"))
    whole = Window.partitionBy(*month)
    ranked = counted.withColumns({"_upto": F.sum("_n").over(whole.orderBy("amount")), "_all": F.sum("_n").over(whole)})
    return ranked.where("2 * _upto >= _all").groupBy(*month).agg(F.min("amount").alias("price"))


def _next_month(state: Column, month: Column, rise: int, fall: int) -> Column:
    """State of the search after one more month."""
    level, three = state["level"], F.concat(state["recent"], F.array(month))
    prices = F.transform(three, lambda m: m["price"])
    middle = F.get(F.array_sort(prices), F.lit(1))
    apart = F.forall(prices, lambda p: p * 100 > level * (100 + rise)) | F.forall(prices, lambda p: p * 100 < level * (100 - fall))
    full = F.size(three) == 3
    settled = full & (level.isNull() | apart)
    change = F.struct(F.get(three, F.lit(0))["month"], level, middle).cast(_CHANGE)
    return F.struct(
        F.when(settled, middle).otherwise(level).alias("level"),
        F.when(settled, F.slice(three, 1, 0)).when(full, F.slice(three, 2, 2)).otherwise(three).alias("recent"),
        F.when(settled & level.isNotNull(), F.concat(state["changes"], F.array(change))).otherwise(state["changes"]).alias("changes"),
    ).cast(_STATE)


def line_item_price_changes(lines: DataFrame, invoices: DataFrame, rise: int = 10, fall: int = 10) -> DataFrame:
    """Lasting changes of the price that a vendor asks for an item: since when, from what and to what.

    The price has changed when three months in a row are all more than ``rise`` percent above the level
    so far, or all more than ``fall`` percent below it. Their middle price is then the new level. The
    first level is the middle price of the first three months. Months without lines are skipped.
    Credit notes are left out, as are lines without an amount above 0, vendor, item or invoice date.
    """
    # One entry for each month of the calendar at most.
    history = F.array_sort(F.collect_list(F.struct("month", "price")))
    start = F.struct(F.lit(None), F.array(), F.array()).cast(_STATE)
    found = F.aggregate("_history", start, lambda state, month: _next_month(state, month, rise, fall), lambda state: state["changes"])
    months = monthly_prices(lines, invoices).groupBy(S.VENDOR, ITEM).agg(history.alias("_history"))
    return months.select(S.VENDOR, ITEM, F.inline(found))


def _judged(invoices: DataFrame) -> DataFrame:
    whole = F.col(S.VENDOR).isNotNull() & F.col(S.INVOICE_DATE).isNotNull() & (F.col(AMOUNT) > 0)
    return invoices.where(whole).withColumns({"month": dates.month_start(F.col(S.INVOICE_DATE)), "_cents": (F.col(AMOUNT) * 100).cast("long")})


def monthly_amounts(invoices: DataFrame) -> DataFrame:
    """``amounts`` of each vendor and month: a small sketch of its invoices' amounts in cents.

    Sketches of any months merge into one that gives their number and quantiles. Only
    invoices with a vendor, a date and an amount above 0 count.
    """
    return _judged(invoices).groupBy(S.VENDOR, "month").agg(F.kll_sketch_agg_bigint("_cents", SKETCH_SIZE).alias("amounts"))


def unusual_invoice_amounts(invoices: DataFrame, amounts: DataFrame, times: int = 3, months: int = 12, least: int = 3) -> DataFrame:
    """Invoices of more than ``times`` the vendor's median in the ``months`` before their own.

    ``amounts`` is as ``monthly_amounts`` gives it. ``history`` is the number of invoices in those
    months, at least ``least``, and ``typical`` their median, exact while there are few and
    otherwise at most one in a hundred ranks off.
    """
    later = F.explode(F.sequence(F.add_months("month", 1), F.add_months("month", months), F.expr("INTERVAL 1 MONTH")))
    asked = amounts.select(S.VENDOR, "month")
    past = amounts.select(S.VENDOR, "amounts", later.alias("month")).join(asked, [S.VENDOR, "month"]).groupBy(S.VENDOR, "month").agg(
        F.kll_merge_agg_bigint("amounts", SKETCH_SIZE).alias("_past")
    )
    known = past.select(S.VENDOR, "month", F.kll_sketch_get_n_bigint("_past").alias("history"), F.kll_sketch_get_quantile_bigint("_past", F.lit(0.5)).alias("_median"))
    above = F.col("_cents").cast("decimal(20,0)") > F.col("_median").cast("decimal(20,0)") * times
    return _judged(invoices).join(known.where(F.col("history") >= least), [S.VENDOR, "month"]).where(above).select(
        S.INVOICE_ID, S.VENDOR, S.INVOICE_DATE, AMOUNT, "history", (F.col("_median") / 100).alias("typical")
    )
