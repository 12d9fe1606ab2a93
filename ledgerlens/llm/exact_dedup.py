"""Exact deduplication of whole texts by naming blocks.

Texts are cut into blocks of a fixed number of bytes. All different blocks are sorted and
each gets an integer name; then adjacent pairs of names are sorted and named in turn, which
halves the number of names per text each time, until one name is left. Two texts end with
the same name exactly when they are equal: a hash only decides which blocks meet to be
sorted, never whether two of them are the same.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.representatives import one_of_each
from ledgerlens.session import materialised

BLOCK_BYTES = 4096


def normalised(text: Column) -> Column:
    """The text as it is compared: A-Z in lower case, every other character as it is; null is empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def _blocks(data: Column, size: int) -> Column:
    """Byte blocks of ``data`` in order; empty data has one empty block."""
    last = F.greatest(F.lit(0), F.floor((F.length(data) - 1) / size)).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.substring(data, i * size + 1, F.lit(size)))


def _named(parts: DataFrame) -> DataFrame:
    """Replace column ``part`` of any sortable type by its integer ``name``.

    Equal parts are merged on the map side, so a part that a third of all rows share is
    moved once per task. Parts meet by a 64-bit hash; those that share a hash are told
    apart by their place in sorted order. The different parts that share a hash with
    another are kept in a table of their own, as good as always empty, which Spark
    broadcasts by its size; only names, hashes and places are joined at full length.
    """
    parts = parts.withColumn("slot", F.xxhash64("part"))
    members = parts.groupBy("slot").agg(F.array_sort(F.collect_set("part")).alias("members"))
    table = materialised(
        members.sortWithinPartitions("slot")
        .select("slot", F.posexplode("members").alias("place", "part"), (F.size("members") > 1).alias("shared"))
        .select("slot", "place", F.when(F.col("shared"), F.col("part")).alias("part"), F.monotonically_increasing_id().alias("name")),
        "block-names",
    )
    shared = materialised(table.where(F.col("part").isNotNull()).select("slot", "part", "place"), "shared-slots")
    placed = parts.join(shared, ["slot", "part"], "left").drop("part").withColumn("place", F.coalesce("place", F.lit(0)))
    return placed.join(table.select("slot", "place", "name"), ["slot", "place"]).drop("slot", "place")


def exact_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Group documents whose texts are equal but for the case of A-Z.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the largest id of its group),
    ``group_size`` (rows in the group), ``kept`` (whether it is the row that stays) and
    ``text_sha256`` (of the normalised text in UTF-8).

    A null text equals an empty one. Rows that repeat both id and text are counted each and
    have the same verdict. A null id is smaller than any other; in a group without any id,
    ``keep_id`` is null and all rows stay. Other columns of ``docs`` play no part.
    """
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id_column).alias("doc_id"),
        normalised(F.col(text_column)).cast("binary").alias("data"),
    )
    cut = rows.select("row", "doc_id", F.sha2("data", 256).alias("sha"), _blocks(F.col("data"), block_bytes).alias("blocks"))
    parts = cut.select("row", "doc_id", "sha", F.size("blocks").alias("n"), F.posexplode("blocks").alias("pos", "part"))
    # Only the first block of a row carries its digest on.
    parts = parts.withColumn("sha", F.when(F.col("pos") == 0, F.col("sha")))
    level = 0
    names = materialised(_named(parts), "named-blocks")
    whole = names.where("n = 1").select("row", "doc_id", "sha", F.lit(level).alias("level"), "name")
    names = names.where("n > 1")
    while not names.isEmpty():
        level += 1
        pairs = names.groupBy("row", F.floor(F.col("pos") / 2).cast("int").alias("pos")).agg(
            F.first("doc_id").alias("doc_id"),
            F.max("sha").alias("sha"),
            F.ceil(F.first("n") / 2).cast("int").alias("n"),
            F.struct(
                F.max(F.when(F.col("pos") % 2 == 0, F.col("name"))).alias("left"),
                F.coalesce(F.max(F.when(F.col("pos") % 2 == 1, F.col("name"))), F.lit(-1)).alias("right"),
            ).alias("part"),
        )
        names = materialised(_named(pairs), "named-pairs")
        whole = whole.unionByName(names.where("n = 1").select("row", "doc_id", "sha", F.lit(level).alias("level"), "name"))
        names = names.where("n > 1")
    groups = materialised(
        whole.groupBy("level", "name").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")), "text-groups"
    )
    return whole.join(groups, ["level", "name"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("sha").alias("text_sha256")
    )


def drop_exact_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, the one with the largest id, all columns as they are.

    Of rows that repeat id and text one stays, and a row without an id stays only where all
    rows of its group have none.
    """
    groups = lambda rows: exact_groups(rows, "row", "text").select(F.col("doc_id").alias("row"), F.col("keep_id").alias("class"))
    return one_of_each(docs, groups, id_column, text_column, largest=True)
