"""Nearest vectors against comparing every query with every vector."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from ledgerlens.llm import vector_search as V

SCHEMA = "vec_id long, embedding array<float>, bits string, block int"


def table(spark, rows: list[tuple]):
    """Vectors beside columns whose names the search uses itself."""
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], "x", 1) for i, v in rows], SCHEMA)


def found(spark, rows: list[tuple], every: int = 10, **options) -> dict[int, list[tuple]]:
    index = V.Index(table(spark, rows).repartition(3))
    out: dict[int, list[tuple]] = {}
    for r in V.search(index, index.vectors.where(F.col("vec_id") % every == 0), **options).orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    return out


def slow(rows: list[tuple], every: int = 10, k: int = 10) -> dict[int, list[tuple]]:
    ids = np.array([i for i, _ in rows])
    vectors = np.array([v for _, v in rows], np.float32).astype(float)
    out = {}
    for query, vector in zip(ids, vectors):
        if query % every == 0:
            apart = np.sqrt(((vectors - vector) ** 2).sum(axis=1))
            order = [i for i in np.lexsort([ids, apart]) if ids[i] != query][:k]
            out[int(query)] = [(n, int(ids[i]), float(apart[i])) for n, i in enumerate(order, 1)]
    return out


def test_recall_and_distances(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((5, 48)) * 2 + 3
    rows = [(i, centres[i % 5] + rng.standard_normal(48)) for i in range(3000)]
    got, expected = found(spark, rows), slow(rows)
    assert got.keys() == expected.keys()
    shares = [len({r[1] for r in got[q]} & {r[1] for r in expected[q]}) / 10 for q in expected]
    assert np.mean(shares) > 0.98
    distance = {(q, r[1]): r[2] for q in expected for r in expected[q]}
    assert all(np.isclose(score, distance[q, i], rtol=1e-12) for q in got for _, i, score in got[q] if (q, i) in distance)


def test_copies_and_ties_go_to_the_smaller_id(spark):
    """Most rows hold one vector, and the rest lie on a grid, so nearly all distances tie."""
    rows = [(i, [1, 1, 2]) for i in range(600)] + [(i, [i % 3, i % 2, i % 5]) for i in range(601, 800) if i % 30]
    assert found(spark, rows, error_width=1e9) == slow(rows)


def test_few_and_unusable_vectors(spark):
    inf, nan = float("inf"), float("nan")
    odd = [(20, None), (30, [0, 0]), (40, [1, None]), (50, [nan, 1]), (60, [inf, 1]), (70, []), (None, [1, 2]), (80, [1, 2, 3])]
    rows = [(0, [1, 0]), (1, [0, 1]), (2, [3e38, -3e38]), (10, [1, 0])]
    got = found(spark, [*rows, (1, [0, 1]), *odd])
    assert {q: [r[:2] for r in found] for q, found in got.items()} == {0: [(1, 10), (2, 1), (3, 2)], 10: [(1, 0), (2, 1), (3, 2)]}
    assert found(spark, [(0, [1, 2])]) == {} == found(spark, [])
