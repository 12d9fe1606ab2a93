"""How filters of a corpus overlap: what each removes in every order in which they can run.

Every document either passes or fails each of the five filters, so a part of the corpus is fully
described by 32 counts, a 2x2x2x2x2 tensor with one axis for each filter. What a step of any order
keeps or removes is a contraction of that tensor: take ``pass`` along the axes of the filters
that ran before, ``fail`` or ``pass`` along its own, and both along the rest. So the texts are read once,
and all orders follow from the counts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.batches import map_texts
from ledgerlens.session import materialised

#: Too short, repetitive, shouting, marked up, and a copy of an earlier document.
FILTERS = "ABCDE"
MIN_WORDS, MIN_DISTINCT_PERCENT, MAX_CAPITAL_PERCENT = 50, 65, 5
SYMBOLS = b"#$%&*|"
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
#: Bytes of UTF-8 that do not start a character.
_CONTINUED = bytes(range(0x80, 0xC0))
_LONGS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def text_failures(text: bytes) -> int:
    """Which of the first four filters a text in UTF-8 fails, one bit each, the first filter the lowest."""
    words = text.split()
    points = len(text) if text.isascii() else len(text.translate(None, _CONTINUED))
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    return (
        (len(words) < MIN_WORDS)
        | (100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words)) << 1
        | (100 * capitals > MAX_CAPITAL_PERCENT * points) << 2
        | (len(text.translate(None, SYMBOLS)) < len(text)) << 3
    )


def judged_texts(docs: DataFrame, id_column: str, text_column: str, part_column: str) -> DataFrame:
    """``doc_id``, ``part``, ``failed`` (see ``text_failures``) and a SHA-256 digest of every text."""

    def run(batches: Iterator) -> Iterator:
        for batch in batches:
            texts = [t.as_py() for t in batch.column(2).cast(pa.large_binary())]
            failed = pa.array([text_failures(t) for t in texts], pa.int32())
            digests = pa.array([hashlib.sha256(t).digest() for t in texts], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], failed, digests], ["doc_id", "part", "failed", "digest"])

    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    picked = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(part_column).cast("string"), F.lit("")).alias("part"), text.alias("text"))
    return map_texts(picked, run, f"doc_id {picked.schema['doc_id'].dataType.simpleString()}, part string, failed int, digest binary")


def outcome_counts(judged: DataFrame, labels: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Documents of each ``part`` and ``failed`` (now with the copies' bit): ``n``, ``good`` and ``toxic``.

    Copies are first counted together, so neither a text nor a part with very many rows meets
    in one task. All of them fail but the one with the smallest id, which is then taken out.
    """
    marks = labels.groupBy(F.col(id_column).alias("doc_id")).agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic")
    )
    none = F.lit(0).cast("long")
    rows = judged.join(marks, "doc_id", "left").withColumns({"good": F.coalesce("good", none), "toxic": F.coalesce("toxic", none)})
    # Null ids come last: a row with an id is the earlier one.
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "part", "good", "toxic")).alias("first")
    # Written, so that the texts are read once for both uses below.
    alike = materialised(rows.groupBy("digest", "part", "failed", "good", "toxic").agg(F.count("*").alias("n"), first), "equal-texts")
    row = lambda n, good, toxic, part, copy: F.struct(
        part.alias("part"), (F.col("failed") + copy).alias("failed"), n.alias("n"), good.alias("good"), toxic.alias("toxic")
    )
    n = F.col("n")
    copies = alike.select(row(n, n * F.col("good"), n * F.col("toxic"), F.col("part"), 16).alias("row")).select("row.*")
    earliest = alike.groupBy("digest", "failed").agg(F.min("first").alias("first"))
    moved = earliest.select(
        F.explode(
            F.array(*[row(F.lit(by).cast("long"), by * F.col("first.good"), by * F.col("first.toxic"), F.col("first.part"), copy) for by, copy in ((1, 0), (-1, 16))])
        ).alias("row")
    ).select("row.*")
    return copies.unionByName(moved).groupBy("part", "failed").agg(*[F.sum(c).alias(c) for c in ("n", "good", "toxic")])


def interactions(counts: np.ndarray) -> dict[str, np.ndarray]:
    """Every order of the filters, step by step, from ``counts``.

    ``counts`` has the axes part, measure (all, good and toxic documents) and one for each filter,
    0 for pass and 1 for fail. Each result has a row for every part and a column for every step
    of every order, the orders sorted.
    """
    filters = counts.ndim - 2
    orders = np.array(list(permutations(range(filters))))
    place = np.argsort(orders, axis=1)  # when each filter runs
    own, axis = orders.ravel(), place[:, None, :]
    steps = np.arange(filters)[None, :, None]
    passed, failed, either = np.array([[1, 0], [0, 1], [1, 1]])
    before, now = (axis < steps)[..., None], (axis == steps)[..., None]
    letters = "abcdefgh"[:filters]
    spec = f"pm{letters},{','.join('s' + x for x in letters)}->pms"

    def taken(choice: np.ndarray) -> np.ndarray:
        """Sum of the cells that ``choice`` (order, step, filter, pass or fail) selects."""
        choice = choice.reshape(-1, filters, 2)
        return np.einsum(spec, counts, *[choice[:, f] for f in range(filters)], optimize="greedy")

    removed = taken(np.where(before, passed, np.where(now, failed, either)))
    failing = taken(np.where(now, failed, either) + 0 * before)[:, 0]
    shares = np.stack([removed[:, 0][:, own == f].sum(axis=1) for f in range(filters)], axis=1)
    return {
        "kept": taken(np.where(before | now, passed, either))[:, 0],
        "removed": removed[:, 0],
        "redundant": failing - removed[:, 0],
        "unique_fails": taken(np.where(now, failed, passed) + 0 * before)[:, 0],
        "good_lost": removed[:, 1],
        "toxic_lost": removed[:, 2],
        "shapley": shares[:, own],
    }


def audit_filters(docs: DataFrame, labels: DataFrame, part_column: str = "source", id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """What every filter does at every place of every order, for each value of ``part_column``.

    ``labels`` has ``id_column``, ``quality`` and ``toxic``. Returns ``part``, ``filter_order`` (letters of
    ``FILTERS``), ``step`` (from 1) and counts of documents: ``kept`` after the step, ``removed`` by it,
    ``redundant`` (failing its filter but removed before), ``unique_fails`` (failing its filter alone),
    ``good_lost`` and ``toxic_lost`` among those removed, and ``shapley``, what its filter removes over all
    orders together.

    A null text is empty and a null part is an empty string. Of rows that repeat id and text, one
    counts as the earlier. A row without an id has no labels and comes after those with one.
    An empty table gives no rows.
    """
    counted = outcome_counts(judged_texts(docs, id_column, text_column, part_column), labels, id_column)
    cells = counted.groupBy("part").agg(F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("cells"))  # 32 at most
    orders = ["".join(FILTERS[f] for f in order) for order in permutations(range(len(FILTERS)))]

    def run(batches: Iterator) -> Iterator:
        for batch in batches:
            for part, row in zip(batch.column(0), batch.column(1)):
                counts = np.zeros((1, 3, 32), np.int64)
                for cell in row.as_py():
                    counts[0, :, cell["failed"]] = cell["n"], cell["good"], cell["toxic"]
                # The lowest bit, the first filter's, varies fastest.
                found = interactions(counts.reshape(1, 3, *[2] * len(FILTERS)).transpose(0, 1, *range(6, 1, -1)))
                n = len(orders) * len(FILTERS)
                names = [o for o in orders for _ in FILTERS]
                steps = np.tile(np.arange(1, len(FILTERS) + 1, dtype=np.int32), len(orders))
                columns = [pa.array([part.as_py()] * n, pa.string()), pa.array(names), pa.array(steps), *[pa.array(found[c][0]) for c in _LONGS]]
                yield pa.RecordBatch.from_arrays(columns, ["part", "filter_order", "step", *_LONGS])

    return cells.mapInArrow(run, "part string, filter_order string, step int, " + ", ".join(f"{c} bigint" for c in _LONGS))
