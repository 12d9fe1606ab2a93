"""Spelling variants of a corpus's words: which word is a slip or variant of which commoner one.

Two words are near if one edit turns one into the other: a character inserted, deleted or
replaced. To find such pairs without comparing all words, every letter is reduced to one of a few
symbols, so that many words share a reduced form. Near words have reduced forms that are equal or
one edit apart. So the one-edit neighbourhood of every reduced form is generated, joined with
the reduced forms that occur, and each pair of words found that way is verified letter by letter.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.batches import map_texts
from ledgerlens.session import materialised

MIN_LENGTH, MIN_COUNT = 7, 2
#: How much commoner than a word its standard form must be.
MIN_RATIO = 10
#: Latin letters, by falling frequency in European texts, are dealt to the symbols in turn, there and back.
LETTERS = "enairtsoludchmgpbvfzwkqjyxéüóäßíáñöúàèçêâîôûùïë"
SYMBOLS = 6
#: Words that a task counts before it hands them on; bounds memory only.
_MOST_WORDS = 1 << 18
_CELLS = 1 << 18
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse below
_INVERSE = pow(_BASE, -1, 1 << 64)

_KEPT = {*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC0, 0x100)}
_TO_WORDS = bytes(c + 32 if 0x41 <= c <= 0x5A else c if c in _KEPT else 0x20 for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Runs of Latin letters (A to Z, and all from U+00C0 to U+00FF) in Latin-1, A to Z in lower case."""
    return (text or "").encode("latin-1", "replace").translate(_TO_WORDS).split()


def word_counts(docs: DataFrame, text_column: str = "text", min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and ``n`` for every word of all texts that is long and common enough; a null text has none."""

    def run(batches: Iterator) -> Iterator:
        counts: Counter = Counter()

        def rows() -> pa.RecordBatch:
            words = pa.array([w.decode("latin-1") for w in counts], pa.string())
            return pa.RecordBatch.from_arrays([words, pa.array(list(counts.values()), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                counts.update([w for w in words_of(text.as_py()) if len(w) >= min_length])
                if len(counts) > _MOST_WORDS:
                    yield rows()
                    counts.clear()
        yield rows()

    counted = map_texts(docs.select(F.col(text_column).cast("string").alias("text")), run, "word string, n bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _symbol_table() -> np.ndarray:
    """Symbol of every Latin-1 character, from 1 on."""
    turns = [*range(SYMBOLS), *reversed(range(SYMBOLS))]
    table = np.arange(256) % SYMBOLS + 1
    for place, letter in enumerate(LETTERS):
        table[ord(letter)] = turns[place % len(turns)] + 1
    return table.astype(np.uint64)


def _terms(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of equally long words (one row each), and the weight of every place in a reduced form's code."""
    weights = np.full(words.shape[1], _BASE, np.uint64)
    weights[0] = 1
    return _symbol_table()[words], np.cumprod(weights, dtype=np.uint64)


def _by_length(words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of words of one length, and their characters; not many at a time."""
    sizes = np.array([len(w) for w in words], np.int64)
    for size in np.unique(sizes[sizes > 0]):
        places = np.flatnonzero(sizes == size)
        step = max(1, _CELLS // int(size))
        for i in range(0, len(places), step):
            some = places[i : i + step]
            yield some, np.frombuffer(b"".join([words[j] for j in some]), np.uint8).reshape(len(some), -1)


def codes(words: list[bytes]) -> np.ndarray:
    """A number for the reduced form of each word."""
    out = np.zeros(len(words), np.uint64)
    for places, chars in _by_length(words):
        symbols, weights = _terms(chars)
        out[places] = (symbols * weights).sum(axis=1, dtype=np.uint64)
    return out.view(np.int64)


def neighbourhood(words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Codes of reduced forms, and of those at most one edit away that are no longer.

    What an insertion gives is left out, since the longer form finds the pair by a deletion.
    Of two forms of one length only the one with the smaller code names the other.
    """
    for _, chars in _by_length(words):
        symbols, weights = _terms(chars)
        terms = symbols * weights
        upto = np.cumsum(terms, axis=1, dtype=np.uint64)
        own = upto[:, -1].copy()
        yield own.view(np.int64), own.view(np.int64)
        # Of equal symbols in a row, the last one stands for all.
        last = np.column_stack([symbols[:, 1:] != symbols[:, :-1], np.ones(len(chars), bool)])
        without = upto - terms + (own[:, None] - upto) * np.uint64(_INVERSE)
        yield np.broadcast_to(own[:, None], last.shape)[last].view(np.int64), without[last].view(np.int64)
        for other in range(1, SYMBOLS + 1):
            replaced = own[:, None] + (np.uint64(other) - symbols) * weights
            new = (symbols != other) & (replaced.view(np.int64) > own.view(np.int64)[:, None])
            yield np.broadcast_to(own[:, None], new.shape)[new].view(np.int64), replaced[new].view(np.int64)


def _latin(column: pa.Array) -> list[bytes]:
    return [w.encode("latin-1", "replace") for w in column.to_pylist()]


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of ``words`` (``word``, ``n``; each word once) that are one edit apart, each in both directions.

    Returns ``word``, ``n``, ``near`` and ``near_n``.
    """

    def coded(batches: Iterator) -> Iterator:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(codes(_latin(batch.column(0))))], ["word", "n", "code"])

    def generated(batches: Iterator) -> Iterator:
        for batch in batches:
            for own, near in neighbourhood(_latin(batch.column(0))):
                yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(near)], ["code", "near"])

    vocabulary = materialised(words.mapInArrow(coded, "word string, n bigint, code bigint"), "vocabulary")
    # Any word of a reduced form gives the whole form's neighbourhood.
    reduced = vocabulary.groupBy("code").agg(F.min("word").alias("word"))
    around = reduced.select("word").mapInArrow(generated, "code bigint, near bigint")
    links = around.join(reduced.select(F.col("code").alias("near")), "near")
    one, other = (vocabulary.select([F.col(c).alias(f"{c}_{side}") for c in vocabulary.columns]) for side in "ab")
    found = links.join(one, F.col("code") == F.col("code_a")).join(other, F.col("near") == F.col("code_b"))
    size_a, size_b = F.length("word_a"), F.length("word_b")
    # Within one reduced form both orders of a pair meet.
    once = (size_a == size_b + 1) | ((size_a == size_b) & ((F.col("code_a") != F.col("code_b")) | (F.col("word_a") < F.col("word_b"))))
    pairs = found.where(once & (F.levenshtein("word_a", "word_b", 1) == 1))
    sides = [F.struct(*[F.col(f"{c}_{s}").alias(name) for s, names in zip(order, (("word", "n"), ("near", "near_n"))) for c, name in zip(("word", "n"), names)]) for order in ("ab", "ba")]
    return pairs.select(F.explode(F.array(*sides)).alias("pair")).select("pair.*")


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last form that each word of ``forms`` (``word``, ``form``) leads to.

    Every step leads to a far commoner word, so there are no cycles and few steps; each turn
    doubles the steps taken.
    """
    state = materialised(forms.select("word", F.col("form").alias("root")), "word-forms")
    while True:
        further = state.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        joined = state.join(further, "root", "left")
        moved = materialised(joined.select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("moved")), "word-roots")
        state = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return state


def group_spellings(words: DataFrame, min_ratio: int = MIN_RATIO) -> DataFrame:
    """Standard form of every word in ``words`` (``word`` and ``n``, as ``word_counts`` returns them).

    Returns ``word``; ``form``, the commonest word one edit away (of equally common ones, the first by
    code point) if it is at least ``min_ratio`` times as common, else null; ``root``, where following the
    forms ends; ``n``; ``n_near``, how many words are one edit away; and ``form_n``. An empty table gives
    no rows. Copies of a text count each, and all other columns of the texts play no part.
    """
    words = materialised(words.select("word", "n"), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    common = -F.col("best.n") >= min_ratio * F.col("n")
    found = materialised(
        words.join(near, "word", "left").select(
            "word", F.when(common, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(common, -F.col("best.n")).alias("form_n")
        ),
        "spellings",
    )
    roots = _roots(found.where(F.col("form").isNotNull()))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
