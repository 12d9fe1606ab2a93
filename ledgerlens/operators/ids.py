"""Dense, deterministic row numbers without a single-task sort, and content-derived ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens import session

_LOCAL_BITS = 33  # Spark's row ids: partition number above, place in the partition below


def ordinal_ids(df: DataFrame, keys: list[str], id_col: str) -> DataFrame:
    """Number rows from 0 in the order of ``keys``, ascending with NULLs last.

    The rows are range-partitioned by all keys, sorted within partitions, and written
    once with their partition and their place in it. What comes before each partition is
    then a running sum over one count per partition. Only rows equal in every key must
    share a partition, and these take their numbers in any order.
    """
    order = [F.col(k).asc_nulls_last() for k in keys]
    placed = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_place", F.monotonically_increasing_id())
    rows = session.materialised(placed, "sorted-rows").withColumn("_part", F.shiftright("_place", _LOCAL_BITS))
    counts = rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    starts = counts.select("_part", F.coalesce(before, F.lit(0)).alias("_start"))
    local = F.col("_place").bitwiseAND((1 << _LOCAL_BITS) - 1)
    # One row for each partition that was written.
    numbered = rows.join(F.broadcast(starts), "_part")
    return numbered.withColumn(id_col, (F.col("_start") + local).cast(T.LongType())).drop("_part", "_place", "_start")


def uuid_shaped_md5(text: Column) -> Column:
    """MD5 of UTF-8 text as lower-case hex grouped 8-4-4-4-12."""
    h = F.md5(text)
    return F.concat_ws(
        "-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4), F.substring(h, 17, 4), F.substring(h, 21, 12)
    )
