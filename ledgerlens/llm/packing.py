"""Packing of tokenised documents into training sequences of several lengths.

Sequences come in tiers: 2048, 1024, 512 and 256 tokens, say. A document gives whole
sequences of the longest tier first; what is left of it is routed to the shortest tier it
fits in. Then each tier is packed, the longest first. A sequence opens with the longest piece
of its tier, and its gap is filled with the longest pieces that fit from the shorter tiers;
where none fits, one is cut. So sequences are full but for the last ones of a task.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from heapq import heapreplace
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.batches import map_texts

TIERS = (2048, 1024, 512, 256)
#: Tokens of a step group: the sequences that one optimiser step reads together.
GROUP_TOKENS = 16 * 2048
#: Step groups that sequences are dealt to at a time.
GROUPS_AT_ONCE = 16


@dataclass(frozen=True)
class Piece:
    """Consecutive ids of one document."""

    doc_id: Any
    start: int
    ids: Any  # numpy array
    doc_tokens: int

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return (
            Piece(self.doc_id, self.start, self.ids[:at], self.doc_tokens),
            Piece(self.doc_id, self.start + at, self.ids[at:], self.doc_tokens),
        )


class _Shelf:
    """Pieces by length; those of equal length leave in the order they came."""

    def __init__(self) -> None:
        self._keys: list[tuple[int, int]] = []
        self._pieces: dict[int, Piece] = {}
        self._count = 0

    def __len__(self) -> int:
        return len(self._keys)

    def add(self, piece: Piece) -> None:
        self._count += 1
        self._pieces[self._count] = piece
        insort(self._keys, (len(piece.ids), -self._count))

    def longest(self, most: int) -> Piece | None:
        """Take the longest piece of at most ``most`` tokens."""
        at = bisect_right(self._keys, (most, 0))
        return self._pieces.pop(-self._keys.pop(at - 1)[1]) if at else None

    def shortest_above(self, length: int) -> Piece | None:
        at = bisect_left(self._keys, (length + 1, -self._count - 1))
        return self._pieces.pop(-self._keys.pop(at)[1]) if at < len(self._keys) else None


def pack(pieces: Sequence[Piece], tiers: Sequence[int], last: bool) -> tuple[list[list[Piece]], list[Piece]]:
    """Sequences made of ``pieces``, and what is left over for the next call.

    Every sequence is exactly as long as a tier, unless ``last``: then nothing is left over
    and one sequence, shorter than the shortest tier, may follow.
    """
    tiers = sorted(tiers, reverse=True)
    out: list[list[Piece]] = []
    shelf = _Shelf()
    for piece in pieces:
        while len(piece.ids) >= tiers[0]:
            whole, piece = piece.cut(tiers[0])
            out.append([whole])
        if len(piece.ids):
            shelf.add(piece)
    for tier, shorter in zip(tiers, [*tiers[1:], 0]):
        # A piece belongs to the shortest tier that holds it.
        while (first := shelf.longest(tier)) is not None:
            if len(first.ids) <= shorter:
                shelf.add(first)
                break
            row, gap = [first], tier - len(first.ids)
            while gap and len(shelf):
                piece = shelf.longest(gap)
                if piece is None:
                    piece, rest = shelf.shortest_above(gap).cut(gap)
                    shelf.add(rest)
                row.append(piece)
                gap -= len(piece.ids)
            if not gap:
                out.append(row)
                continue
            # Nothing is left to fill the gap: hand the pieces down, cut to the shorter tiers.
            for piece in row:
                while shorter and len(piece.ids) > shorter:
                    part, piece = piece.cut(shorter)
                    shelf.add(part)
                shelf.add(piece)
            break
    left = []
    while (piece := shelf.longest(tiers[0])) is not None:
        left.append(piece)
    if last and left:
        out.append(left)
        left = []
    return out, left


def step_groups(sizes: Sequence[int], group_tokens: int) -> list[int]:
    """Deal sequences of the given lengths to groups of about ``group_tokens``; returns the group of each.

    The longest go first, each to the group with the fewest tokens, so groups are near equal and
    have a like mix of lengths.
    """
    groups = [(0, g) for g in range(max(1, round(sum(sizes) / group_tokens)))]
    out = [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        tokens, out[i] = groups[0]
        heapreplace(groups, (tokens + sizes[i], out[i]))
    return out


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    tiers: Sequence[int] = TIERS,
    group_tokens: int = GROUP_TOKENS,
) -> DataFrame:
    """Tokenise every document and pack it into sequences; each id lies in exactly one piece.

    ``tokenizer_file`` is a file of the ``tokenizers`` library that every executor can open.
    Returns one row per piece: ``doc_id``, ``start`` (ids of the document before it), ``ids``
    (unsigned 32-bit little-endian), ``doc_tokens`` (ids of its document, end id included),
    ``sequence_id``, ``offset`` (ids before it in the sequence) and ``group_id``: sequences
    for one training step, about ``group_tokens`` tokens in all, with the same mix of lengths as
    other groups (see ``step_groups``).

    Each task packs what it reads, so nothing is shuffled; only the last sequence of a task
    can be shorter than the shortest tier. A null or empty text is one end id. Repeated rows
    are packed each, null ids are returned as they are.
    """

    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa
        from pyspark import TaskContext

        from ledgerlens.llm.batches import bounded
        from ledgerlens.llm.token_ids import word_tokenizer

        tokenizer = word_tokenizer(tokenizer_file)
        base = TaskContext.get().partitionId() << 33
        sequences = groups = 0

        def table(rows: list[list[Piece]], kind: pa.DataType) -> pa.RecordBatch:
            nonlocal sequences, groups
            columns: list[list] = [[] for _ in range(7)]
            dealt = step_groups([sum(len(p.ids) for p in row) for row in rows], group_tokens)
            for i in sorted(range(len(rows)), key=dealt.__getitem__):
                offset = 0
                for piece in rows[i]:
                    values = (piece.doc_id, piece.start, piece.ids.tobytes(), piece.doc_tokens, base + sequences, offset, base + groups + dealt[i])
                    for column, value in zip(columns, values):
                        column.append(value)
                    offset += len(piece.ids)
                sequences += 1
            groups += max(dealt, default=-1) + 1
            kinds = [kind, pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int64()]
            names = ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset", "group_id"]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        left: list[Piece] = []
        ready: list[list[Piece]] = []
        kind = None
        for batch in bounded(batches):
            ids, ends = tokenizer.encode(batch.column(1))
            kind = batch.column(0).type
            pieces = [Piece(doc, 0, ids[a:b], int(b - a)) for doc, a, b in zip(batch.column(0).to_pylist(), ends, ends[1:])]
            rows, left = pack([*left, *pieces], tiers, last=False)
            # Copied, so that a few ids do not keep the whole batch in memory.
            left = [Piece(p.doc_id, p.start, p.ids.copy(), p.doc_tokens) for p in left]
            ready += rows
            if sum(len(p.ids) for row in ready for p in row) >= GROUPS_AT_ONCE * group_tokens:
                yield table(ready, kind)
                ready = []
        if left:
            ready += pack(left, tiers, last=True)[0]
        if ready:
            yield table(ready, kind)

    picked = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    kind = picked.schema["doc_id"].dataType.simpleString()
    return map_texts(
        picked, run, f"doc_id {kind}, start bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint, group_id bigint"
    )
