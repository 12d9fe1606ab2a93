"""Nearest vectors by randomly rotated one-bit codes, checked on the vectors themselves.

A vector is kept as the signs of its components after a shift to the common centre and a random
rotation: one bit each. Two scalars go with the bits, the length of the shifted vector and how
well the bits point along it. From them follows an unbiased estimate of the inner product with
any query, and a bound of its error, so the bits tell which few vectors can be among the
nearest. Only those are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NEIGHBOURS = 10
#: Width of the error bound; at 2 about one estimate in twenty-five lies outside it.
ERROR_WIDTH = 2.0
SEED = 7
#: Most vectors and most queries that one task compares; bounds memory only.
BLOCK_ROWS, BLOCK_QUERIES = 1 << 16, 1 << 14
#: Estimates that a task holds at a time.
_AT_A_TIME = 1 << 21


def usable(vector: Column) -> Column:
    """Whether ``vector`` has a direction: only finite components, and not all of them zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def rotation(dimensions: int, seed: int = SEED) -> np.ndarray:
    """A random rotation; the same for equal arguments."""
    return np.linalg.qr(np.random.default_rng(seed).standard_normal((dimensions, dimensions)))[0]


def encode(vectors: np.ndarray, centre: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs of each row, its distance from ``centre``, and the cosine between it and its signs."""
    shifted = (vectors - centre) @ turn
    length = np.linalg.norm(shifted, axis=1)
    cosine = np.abs(shifted).sum(axis=1) / np.maximum(length, 1e-300) / np.sqrt(shifted.shape[1])
    return np.packbits(shifted > 0, axis=1), length, np.where(length > 0, cosine, 1.0)


def _rows(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    parts = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    return np.concatenate([np.zeros((0, width)), *[p.flatten().to_numpy(zero_copy_only=False).reshape(-1, width) for p in parts]])


def _centre(vectors: DataFrame, width: int) -> np.ndarray:
    """Mean of all vectors; one row a task comes to the driver."""

    def run(batches: Iterator) -> Iterator:
        total, n = np.zeros(width), 0
        for batch in batches:
            total += _rows(batch.column(0), width).sum(axis=0)
            n += batch.num_rows
        yield pa.RecordBatch.from_pydict({"total": pa.array([total], pa.list_(pa.float64())), "n": pa.array([n], pa.int64())})

    sums = vectors.select("vector").mapInArrow(run, "total array<double>, n bigint").collect()
    return np.sum([r["total"] for r in sums], axis=0) / max(sum(r["n"] for r in sums), 1) if sums else np.zeros(width)


class Index:
    """Vectors with their codes: ``codes`` has ``vec_id``, ``vector``, ``bits``, ``length`` and ``cosine``."""

    def __init__(self, vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", seed: int = SEED):
        """Encode every usable row of ``vectors``.

        Left out are rows without an id and vectors that are null, all zero, or hold a null or
        non-finite component; also those of another length than most.
        """
        picked = vectors.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).cast("array<double>").alias("vector"))
        picked = picked.where(F.col("vec_id").isNotNull() & usable(F.col("vector")))
        self.width = width = picked.agg(F.mode(F.size("vector"), True)).first()[0] or 1
        self.vectors = picked.where(F.size("vector") == width)
        self.centre, self.turn = _centre(self.vectors, width), rotation(width, seed)
        self.codes = self._encoded()

    def _encoded(self) -> DataFrame:
        width, centre, turn = self.width, self.centre, self.turn

        def run(batches: Iterator) -> Iterator:
            for batch in batches:
                bits, length, cosine = encode(_rows(batch.column(1), width), centre, turn)
                more = [pa.array([b.tobytes() for b in bits], pa.binary()), pa.array(length), pa.array(cosine)]
                yield pa.RecordBatch.from_arrays([*batch.columns, *more], ["vec_id", "vector", "bits", "length", "cosine"])

        return self.vectors.mapInArrow(run, "vec_id bigint, vector array<double>, bits binary, length double, cosine double")


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(a - b).sum(axis=1))


def _one_each(ids: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Places of the rows to keep, by ascending id; of rows that share an id, the one whose vector sorts first."""
    order = np.argsort(ids, kind="stable")
    if (np.diff(ids[order]) == 0).any():
        order = np.lexsort([*vectors.T[::-1], ids])
    return order[np.diff(ids[order], prepend=ids[order[0]] - 1 if len(ids) else 0) != 0]


def _without_copies(vectors: np.ndarray, most: int) -> np.ndarray:
    """Places of the rows that can be among the nearest: the first ``most`` of those that are equal."""
    whole = np.ascontiguousarray(vectors + 0.0).view(f"V{vectors.shape[1] * 8}").ravel()
    _, group = np.unique(whole, return_inverse=True)
    order = np.argsort(group, kind="stable")
    sizes = np.bincount(group)
    place = np.arange(len(order)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return np.sort(order[place < most])


def nearest_in_block(
    query_ids: np.ndarray, queries: np.ndarray, rows: dict[str, np.ndarray], centre: np.ndarray, turn: np.ndarray, k: int, width: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The ``k`` nearest rows of one block for each query: query ids, row ids and distances.

    ``rows`` has ``vec_id``, ``vector``, ``bits``, ``length`` and ``cosine``. The best estimates are
    checked first. The ``k``-th distance among them is a limit, and every further row whose
    estimate may be below it, by the error bound, is checked too.
    """
    ids, vectors, length, cosine = (rows[c] for c in ("vec_id", "vector", "length", "cosine"))
    dimensions = vectors.shape[1]
    turned = (queries - centre) @ turn
    far = np.linalg.norm(turned, axis=1)
    # In units of the longest vector, single precision is enough for estimates of any size.
    unit = max(length.max(), far.max(), 1e-300)
    signs = np.unpackbits(rows["bits"], axis=1, count=dimensions) * 2.0 - 1.0
    spread = length * np.sqrt(np.maximum(1 - cosine**2, 0)) / cosine * width / np.sqrt(max(dimensions - 1, 1))
    # Squared distance less that of the query from the centre, and how far it can be off: each one product.
    code = np.column_stack([signs * (-2 * length / cosine / unit / np.sqrt(dimensions))[:, None], (length / unit) ** 2]).astype(np.float32)
    off = (2 * spread / unit).astype(np.float32)
    asked = np.column_stack([turned / unit, np.ones(len(far))]).astype(np.float32)
    first = min(4 * k + 1, len(ids))
    step = max(1, _AT_A_TIME // max(len(ids), 1))
    for at in range(0, len(queries), step):
        own, some, reach = query_ids[at : at + step], queries[at : at + step], (far[at : at + step] / unit)[:, None]
        about = asked[at : at + step] @ code.T
        best = np.argpartition(about, first - 1, axis=1)[:, :first]
        who = np.repeat(np.arange(len(some)), first)
        checked = _distances(some[who], vectors[best.ravel()]).reshape(-1, first)
        checked[own[:, None] == ids[best]] = np.inf
        limit = np.sort(checked, axis=1)[:, min(k, first) - 1]
        about -= reach.astype(np.float32) * off
        who, found = np.nonzero(about <= ((limit[:, None] / unit) ** 2 - reach**2 + 1e-5).astype(np.float32))
        other = own[who] != ids[found]
        who, found = who[other], found[other]
        # In parts, so that the vectors taken stay as small as the estimates.
        cuts = range(0, len(who), max(1, _AT_A_TIME // dimensions))
        apart = [_distances(some[who[i : i + cuts.step]], vectors[found[i : i + cuts.step]]) for i in cuts]
        apart = np.concatenate([np.zeros(0), *apart])
        close = np.flatnonzero(apart <= limit[who])
        close = close[np.lexsort([ids[found[close]], apart[close], who[close]])]
        who, found, apart = who[close], found[close], apart[close]
        place = np.arange(len(who)) - np.searchsorted(who, who)
        kept = place < k
        yield own[who[kept]], ids[found[kept]], apart[kept]


def search(index: Index, queries: DataFrame, k: int = NEIGHBOURS, error_width: float = ERROR_WIDTH) -> DataFrame:
    """The ``k`` nearest vectors of ``index`` for each of ``queries`` (``vec_id``, ``vector``), itself left out.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the Euclidean distance; ties go
    to the smaller id, and a query with fewer than ``k`` others has a row for each. Rows that
    share an id count as one, with the vector that sorts first.

    Vectors and queries are dealt into blocks by hashes of their ids, whatever their values, and
    each task compares one block with another; of equal vectors in a block only the first few are
    compared. The work is queries times vectors, an eighth of a byte read for each component.
    """
    spark = queries.sparkSession
    n_rows, n_queries = index.vectors.count(), queries.count()
    blocks = max(-(-n_rows // BLOCK_ROWS), min(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-n_rows // 256)), 1)
    shares = max(-(-n_queries // BLOCK_QUERIES), 1)
    part = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = queries.select("vec_id", "vector", part(shares).alias("share"), every(blocks).alias("block"))
    right = index.codes.select("*", part(blocks).alias("block"), every(shares).alias("share"))
    width, centre, turn = index.width, index.centre, index.turn

    def run(asked: pa.Table, held: pa.Table) -> pa.Table:
        own, some = asked["vec_id"].to_numpy(), _rows(asked["vector"], width)
        chosen = _one_each(own, some)
        own, some = own[chosen], some[chosen]
        rows = {c: held[c].to_numpy() for c in ("vec_id", "length", "cosine")}
        rows["vector"] = _rows(held["vector"], width)
        rows["bits"] = np.frombuffer(b"".join(held["bits"].to_pylist()), np.uint8).reshape(len(held), -1)
        for choose in (lambda: _one_each(rows["vec_id"], rows["vector"]), lambda: _without_copies(rows["vector"], k + 1)):
            if len(rows["vec_id"]):
                chosen = choose()
                rows = {c: v[chosen] for c, v in rows.items()}
        found = list(nearest_in_block(own, some, rows, centre, turn, k, error_width)) if len(own) and len(rows["vec_id"]) else []
        none = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        return pa.table([np.concatenate(c) for c in zip(none, *found)], ["query_id", "vec_id", "score"])

    near = left.groupBy("block", "share").cogroup(right.groupBy("block", "share")).applyInArrow(run, "query_id bigint, vec_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
