"""Quality rules for web text, run as a short-circuit cascade.

Every text is measured and held to two base rules. What passes them runs through further
rules until one rejects it. A text stays only if no rule rejects it, so the order of the
rules never changes a verdict, only its price. Each task finds the order on the first texts
it reads: it runs every rule on them, takes the time and the rejections of each, and from
then on asks first the rule that rejects most per second among texts the earlier ones pass.
"""

from __future__ import annotations

import re
import time
import zlib
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.batches import map_texts

#: Texts on which each task runs all rules to find their order.
SAMPLE_TEXTS = 256

_BLANKS = b" \t\n\v\f\r"
_SYMBOLS = b"#*$%&|<>"
_LETTER = re.compile(r"[^\W\d_]")

MEASURES = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"


class Text:
    """A text in UTF-8 with its words (between ASCII blanks) and measures, each taken when first asked for."""

    def __init__(self, data: bytes):
        self.data = data
        self.words = data.split()
        self.n_words = len(self.words)

    @cached_property
    def solid(self) -> bytes:
        return self.data.translate(None, _BLANKS)

    @cached_property
    def word_chars(self) -> int:
        return len(self.solid.decode("utf-8", "replace"))

    @cached_property
    def n_symbols(self) -> int:
        return len(self.solid) - len(self.solid.translate(None, _SYMBOLS))

    @cached_property
    def lines(self) -> list[bytes]:
        """Lines that hold a word."""
        return [line for line in self.data.split(b"\n") if line and not line.isspace()]

    @cached_property
    def n_dup_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words that lie in a three-word window found more than once."""
        windows = list(zip(self.words, self.words[1:], self.words[2:]))
        if len(set(windows)) == len(windows):
            return 0
        found = Counter(windows)
        covered = end = 0
        for i, window in enumerate(windows):
            if found[window] > 1:
                covered += i + 3 - max(i, end)
                end = i + 3
        return covered

    def measures(self) -> tuple[int, int, int, int, int]:
        return self.n_words, self.word_chars, self.n_symbols, self.n_dup_lines, self.n_repeat_words

    def base_failed(self) -> bool:
        """Under 50 words, or over half of the words in repeated windows."""
        return self.n_words < 50 or 100 * self.n_repeat_words > 50 * self.n_words


@dataclass(frozen=True)
class Rule:
    """``rejects`` sees only texts with at least one word."""

    name: str
    rejects: Callable[[Text], bool]


def _repeats_lines(text: Text) -> bool:
    """By their share of the text, so that a short header that returns as a footer does no harm."""
    if not text.n_dup_lines:
        return False
    return 10 * (sum(map(len, text.lines)) - sum(map(len, set(text.lines)))) > 3 * len(text.data)


def _few_letters(text: Text) -> bool:
    with_letter = sum(1 for w in text.words if w.isalpha() or _LETTER.search(w.decode("utf-8", "replace")))
    return 10 * with_letter < 8 * text.n_words


def _shouting(text: Text) -> bool:
    letters = text.solid.decode("utf-8", "replace")
    upper = sum(map(str.isupper, letters))
    return 10 * upper > 3 * len(letters)


def _bullets(text: Text) -> bool:
    marked = sum(line.lstrip().startswith((b"- ", b"* ", "•".encode())) for line in text.lines)
    return 10 * marked > 9 * len(text.lines)


def _cut_lines(text: Text) -> bool:
    cut = sum(line.rstrip().endswith((b"...", "…".encode())) for line in text.lines)
    return 10 * cut > 3 * len(text.lines)


RULES = (
    Rule("symbols", lambda t: 10 * t.n_symbols > t.n_words),
    Rule("word_length", lambda t: not 3 * t.n_words <= t.word_chars <= 10 * t.n_words),
    Rule("duplicate_lines", _repeats_lines),
    Rule("few_letters", _few_letters),
    Rule("shouting", _shouting),
    Rule("bullets", _bullets),
    Rule("cut_lines", _cut_lines),
    Rule("compresses", lambda t: len(zlib.compress(t.data, 1)) * 8 < len(t.data)),
)


def cascade_order(seconds: Sequence[float], rejections: Sequence[frozenset[int]]) -> list[int]:
    """Order of rules by rejections per second.

    ``seconds`` is what each rule cost on the sample; ``rejections`` names, for each sampled
    text, the rules that reject it. Next comes always the rule that rejects most per second
    of the texts that the rules before it pass; rules that reject none come last, the
    cheapest first.
    """
    left, passed, order = set(range(len(seconds))), list(rejections), []
    while left:
        counts = Counter(i for text in passed for i in text)
        best = min(left, key=lambda i: (-counts[i] / max(seconds[i], 1e-9), seconds[i], i))
        order.append(best)
        left.remove(best)
        passed = [text for text in passed if best not in text]
    return order


class Cascade:
    """Rules that learn their order from the first ``sample_texts`` texts."""

    def __init__(self, rules: Sequence[Rule] = RULES, sample_texts: int = SAMPLE_TEXTS):
        self.rules = list(rules)
        self._left = sample_texts
        self._seconds = [0.0] * len(self.rules)
        self._rejections: list[frozenset[int]] = []

    def rejects(self, data: bytes, text: Text) -> bool:
        if self._left <= 0:
            return any(rule.rejects(text) for rule in self.rules)
        rejecting = set()
        for i, rule in enumerate(self.rules):
            fresh = Text(data)  # so that no rule is charged less for what another has measured
            start = time.perf_counter()
            if rule.rejects(fresh):
                rejecting.add(i)
            self._seconds[i] += time.perf_counter() - start
        self._rejections.append(frozenset(rejecting))
        self._left -= 1
        if self._left == 0:
            self.rules = [self.rules[i] for i in cascade_order(self._seconds, self._rejections)]
            self._rejections = []
        return bool(rejecting)


def quality_verdicts(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", rules: Sequence[Rule] = RULES, sample_texts: int = SAMPLE_TEXTS
) -> DataFrame:
    """Measures and verdict of every row, in one pass without a shuffle.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed`` and ``kept``. A null text has no words and fails.
    Repeated rows get equal results; null ids are returned as they are.
    """

    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa

        cascade = Cascade(rules, sample_texts)
        for batch in batches:
            columns: list[list] = [[] for _ in range(7)]
            for value in batch.column(1).cast(pa.large_binary()):
                data = value.as_py() or b""
                text = Text(data)
                failed = text.base_failed()
                for column, x in zip(columns, (*text.measures(), failed, not failed and not cascade.rejects(data, text))):
                    column.append(x)
            arrays = [pa.array(c, pa.int64()) for c in columns[:5]] + [pa.array(c, pa.bool_()) for c in columns[5:]]
            names = ["doc_id", *(m.split()[0] for m in MEASURES.split(", ")), "base_failed", "kept"]
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], names)

    picked = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    kind = picked.schema["doc_id"].dataType.simpleString()
    return map_texts(picked, run, f"doc_id {kind}, {MEASURES}, base_failed boolean, kept boolean")


def keep_good_texts(docs: DataFrame, text_column: str = "text", rules: Sequence[Rule] = RULES, sample_texts: int = SAMPLE_TEXTS) -> DataFrame:
    """The rows of ``docs`` that the base rules and the cascade keep, all columns as they are."""
    place = docs.columns.index(text_column)

    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa

        cascade = Cascade(rules, sample_texts)
        for batch in batches:
            kept = []
            for value in batch.column(place).cast(pa.large_binary()):
                data = value.as_py() or b""
                text = Text(data)
                kept.append(not text.base_failed() and not cascade.rejects(data, text))
            yield batch.filter(pa.array(kept, pa.bool_()))

    return map_texts(docs, run, docs.schema)
