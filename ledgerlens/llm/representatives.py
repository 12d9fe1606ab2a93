"""One row of each class of alike rows, for tables in which ids may repeat or be missing."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import materialised


def one_of_each(docs: DataFrame, classes_of: Callable[[DataFrame], DataFrame], id_column: str, text_column: str, largest: bool) -> DataFrame:
    """``docs`` with one row of each class, all columns as they are.

    ``classes_of`` takes rows of ``row`` (a number of its own for each) and ``text``, and returns ``row``
    and ``class``. The row with the smallest id stays, or with the ``largest``; one without an id only
    where its class has none.
    """
    # Written, so that every use below sees the same numbers; boxed, so that no column name clashes.
    boxed = docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    numbered = materialised(boxed, "numbered-rows")
    box = F.col("doc")
    classes = materialised(classes_of(numbered.select("row", box[text_column].alias("text"))), "row-classes")
    order = F.struct(box[id_column].isNull() != F.lit(largest), box[id_column], "row").alias("order")
    ranked = classes.join(numbered.select("row", order), "row")
    staying = ranked.groupBy("class").agg((F.max if largest else F.min)("order").alias("order")).select("order.row")
    gone = materialised(classes.select("row").join(staying, "row", "left_anti"), "copies")
    return numbered.join(gone, "row", "left_anti").select(*[box[c].alias(c) for c in docs.columns])
