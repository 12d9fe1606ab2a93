"""Names of line items that are likely one item written differently."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.operators.components import connected_components
from ledgerlens.session import materialised

NAME = "description"


def name_words(name: str) -> list[str]:
    """Different words of a name in order: runs of letters, without case and accents."""
    plain = unicodedata.normalize("NFD", name.lower())
    kinds = {c: unicodedata.category(c)[0] for c in set(plain)}
    spaced = "".join(c if kinds[c] == "L" else "" if kinds[c] == "M" else " " for c in plain)
    return sorted(set(re.findall("[^ ]+", spaced)))


@F.pandas_udf(T.ArrayType(T.StringType()))
def _words(names: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in names:
        yield batch.map(name_words)


def alike_sets(sets: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of word sets that share at least three quarters of all their words.

    ``sets`` has ``id`` and ``words``, each set once. With its words in order from the rarest on, two such
    sets share one of the first few: those left over when three quarters are taken from the end. So
    sets are joined on these words, and on the size of the larger set, and then compared in full.
    """
    single = sets.select("id", F.size("words").alias("n"), F.explode("words").alias("word"))
    ranked = single.join(single.groupBy("word").agg(F.count("*").alias("uses")), "word")
    needed = lambda n: F.ceil(n * 3 / 4).cast("int")
    # As many entries as the set has words.
    ordered = ranked.groupBy("id", "n").agg(F.array_sort(F.collect_list(F.struct("uses", "word")))["word"].alias("words"))
    first = materialised(ordered.select("id", "n", F.explode(F.slice("words", 1, F.col("n") - needed(F.col("n")) + 1)).alias("word")), "rare-words")
    smaller = first.select(F.col("id").alias("b"), "word", F.explode(F.sequence("n", F.floor(F.col("n") * 4 / 3).cast("int"))).alias("size"), F.col("n").alias("m"))
    larger = first.select(F.col("id").alias("a"), "word", F.col("n").alias("size"))
    pairs = larger.join(smaller, ["word", "size"]).where("m < size or a < b").select("a", "b").distinct()
    words = lambda side: sets.select(F.col("id").alias(side), F.col("words").alias(f"{side}_words"))
    shared = F.size(F.array_intersect("a_words", "b_words"))
    return pairs.join(words("a"), "a").join(words("b"), "b").where(7 * shared >= 3 * (F.size("a_words") + F.size("b_words"))).select("a", "b")


def line_item_name_groups(lines: DataFrame) -> DataFrame:
    """``group_name`` of every different ``description``: the smallest one that it is linked to.

    Names are alike when the words they share make up three quarters of all words in both. Case,
    accents, numbers, signs, repeats and the order of words don't matter. A chain of alike names makes one group.
    A name without words is alone; nulls are left out.
    """
    named = lines.where(F.col(NAME).isNotNull()).select(NAME).distinct().withColumn("words", _words(NAME))
    names = materialised(named.withColumn("id", F.when(F.size("words") > 0, F.md5(F.array_join("words", " ").cast("binary")))), "item-names")
    sets = materialised(names.where("id is not null").groupBy("id").agg(F.first("words").alias("words")), "word-sets")
    linked = connected_components(alike_sets(sets)).select(F.col("node").alias("id"), "component")
    grouped = materialised(names.select(NAME, "id").join(linked, "id", "left").select(NAME, F.coalesce("component", "id").alias("_group")), "linked-names")
    smallest = grouped.where("_group is not null").groupBy("_group").agg(F.min(NAME).alias("group_name"))
    return grouped.join(smallest, "_group", "left").select(NAME, F.coalesce("group_name", NAME).alias("group_name"))
