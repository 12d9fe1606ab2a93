"""Places of pattern matches in text columns, with Spark's own functions only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<start:int,rank:int,end:int,value:string>"


def bound(value: Column, use) -> Column:
    """``use(value)``, with ``value`` worked out once however often ``use`` names it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def find_spans(text: Column, pattern: str, rank: int, group: int = 0) -> Column:
    """Leftmost, non-overlapping matches of ``pattern`` in ``text``, in order.

    Each has ``start`` and ``end`` in code points (end exclusive), ``rank`` as given, and
    ``value``, the text of ``group``. The text between matches gives the places, so the
    pattern must not match an empty string. A null text has no matches.
    """
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), hits.alias("hit"), values.alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def step(done: Column, part: Column) -> Column:
        begin = done["at"] + F.length(part["gap"])
        end = begin + F.length(part["hit"])
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), part["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    # The last gap has no match behind it.
    found = F.aggregate(F.slice(parts, 1, F.greatest(F.size(parts) - 1, F.lit(0))), start, step, lambda done: done["spans"])
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(f"array<{SPAN}>"))


def replace_spans(text: Column, spans: Column, mark: str) -> Column:
    """``text`` with each run of overlapping ``spans`` (sorted by start) replaced by ``mark``."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(done: Column, span: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        out = F.when(span["start"] < done["at"], done["out"]).otherwise(F.concat(done["out"], gap, F.lit(mark)))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), out.alias("out"))

    def finish(done: Column) -> Column:
        return F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text)))

    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, finish)).otherwise(text)
