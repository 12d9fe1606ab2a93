"""Secrets in texts: known forms by pattern, unknown ones by how random their characters look.

Two Markov models of characters, one of ordinary identifiers and one of random strings, give
each token the logarithm of how much likelier it is as a random string. Tokens above a
threshold are secrets of kind ``random``. The labelled samples for both models are made from words
that several texts share: joined the way people join them in names, paths and constants they
are ordinary identifiers, and their digests, written in the usual encodings, are random strings.
A secret is in no such word, so however many a corpus holds, nothing is learnt from them. All of
it runs in Spark's own functions.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.spans import SPAN, bound, find_spans, replace_spans
from ledgerlens.session import materialised

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
#: Runs of at least 32; a shorter run holds no match, so it need not be found first.
HEX = r"[0-9a-f]{32,}"
TOKEN = r"[A-Za-z0-9+/_=-]{16,}"
#: Words in prose and in identifiers such as userName; shorter ones turn up in random strings.
WORD = r"[A-Z][a-z]{4,14}|[a-z]{5,15}|[A-Z]{5,15}"
#: The models learn from about so many different texts at most, and from words that so many of them share.
MAX_TEXTS, MIN_TEXTS = 10_000, 3
MIN_RANDOM = 2000
#: What a pair of characters counts for; the rest is how common the second one is by itself, so
#: that a word of a language the corpus lacks is not taken for a random string.
PAIR_SHARE = 0.9
#: Pairs that each character is taken to have had before any are counted.
PRIOR_PAIRS = 3
KINDS = ("assign", "access", "hex", "random")

ALPHABET = string.ascii_letters + string.digits + "+/_=-"
_STATES = len(ALPHABET) + 1
#: Secrets are rare among long tokens: a token must be e**12 times likelier as a random string.
MIN_LOG_RATIO = 12.0
MASK = "[SECRET]"


def known_secrets(text: Column) -> Column:
    """Spans of assigned credentials, access keys and hexadecimal keys, by start, then kind."""
    assigned = F.filter(find_spans(text, ASSIGN, 0, 2), lambda s: F.length(s["value"]) >= 8)
    access = F.filter(find_spans(text, ACCESS, 1), lambda s: F.length(s["value"]) >= 16)
    return F.array_sort(F.concat(assigned, access, find_spans(text, HEX, 2)))


def _states(token: Column) -> Column:
    """Place of each character in the alphabet, from 1; 0 for any other."""
    return F.transform(F.split(token, ""), lambda c: F.instr(F.lit(ALPHABET), c))


def shared_words(texts: DataFrame, max_texts: int = MAX_TEXTS) -> DataFrame:
    """``word``, in lower case: those that at least ``MIN_TEXTS`` different ones of the ``texts`` have.

    Of more than ``max_texts`` texts, about so many are taken by their hashes, so a larger corpus
    teaches no other words than a smaller one of the same kind.
    """
    share = min(1.0, max_texts / max(texts.count(), 1))
    key = F.xxhash64("text")
    taken = texts.where(F.pmod(key, F.lit(1 << 20)) < int(share * (1 << 20)) + 1)
    words = F.array_distinct(F.transform(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), F.lower))
    found = taken.select(key.alias("key"), F.explode(words).alias("word")).distinct()
    return found.groupBy("word").count().where(F.col("count") >= MIN_TEXTS).select("word")


def labelled_samples(words: DataFrame) -> DataFrame:
    """``token`` and ``is_random``: identifiers made of each ``word``, and random strings.

    Few words give several random strings each, so that those are well known in any case.
    """
    turns = F.sequence(F.lit(1), F.lit(1 + MIN_RANDOM // max(words.count(), 1)))
    word, number = F.col("word"), F.abs(F.xxhash64("word")).cast("string")
    name, short = F.initcap("word"), F.substring(number, 1, 3)
    joined = [F.concat(word, F.lit(mark), word) for mark in "_-/"]
    joined += [F.concat(F.upper("word"), F.lit("_"), F.upper("word")), F.concat(word, name, name), F.concat(name, short, F.lit("_"), word, short)]
    # Numbers and ruled lines are long tokens too.
    line = F.repeat(F.substring(F.lit("=-_+/"), F.pmod(F.hash("word"), F.lit(5)) + 1, F.lit(1)), F.lit(20))
    ordinary = words.select(F.explode(F.array(*joined, number, line)).alias("token"), F.lit(False).alias("is_random"))
    digest = F.unhex(F.sha2(F.concat("word", F.col("turn").cast("string")), 512))
    coded = F.array(F.lower(F.hex(digest)), F.base64(digest), F.upper(F.base64(digest)))
    strings = words.select("word", F.explode(turns).alias("turn")).select(F.explode(coded).alias("token"))
    return ordinary.unionByName(strings.select(F.substring("token", 1, 40).alias("token"), F.lit(True).alias("is_random")))


def train(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of each character after another, from ``token`` and ``is_random``.

    The table has one entry for each pair of states, whatever the samples; it is all that
    comes to the driver. Without any samples all ratios are zero.
    """
    states = _states(F.col("token"))
    pairs = bound(states, lambda s: F.zip_with(F.slice(s, 1, F.size(s) - 1), F.slice(s, 2, F.size(s)), lambda a, b: a * _STATES + b))
    counted = (
        samples.where(F.length("token") > 1).select("is_random", F.explode(pairs).alias("pair")).groupBy("is_random", "pair").count().collect()
    )
    counts = {label: [0] * _STATES**2 for label in (False, True)}
    for row in counted:
        counts[row["is_random"]][row["pair"]] += row["count"]
    logs = {}
    for label, table in counts.items():
        ends = [sum(table[i::_STATES]) + 0.5 for i in range(_STATES)]
        share = [n / sum(ends) for n in ends]
        totals = [sum(table[i : i + _STATES]) for i in range(0, len(table), _STATES)]
        pairs = ((n + PRIOR_PAIRS * share[i % _STATES]) / (totals[i // _STATES] + PRIOR_PAIRS) for i, n in enumerate(table))
        logs[label] = [math.log(PAIR_SHARE * p + (1 - PAIR_SHARE) * share[i % _STATES]) for i, p in enumerate(pairs)]
    return [r - o for r, o in zip(logs[True], logs[False])]


def log_ratio(token: Column, model: list[float]) -> Column:
    """How much likelier ``token`` is as a random string than as an identifier, as a logarithm."""
    table = F.lit(model)
    start = F.struct(F.lit(-1).alias("last"), F.lit(0.0).alias("sum"))

    def step(done: Column, state: Column) -> Column:
        gain = F.when(done["last"] < 0, 0.0).otherwise(F.get(table, done["last"] * _STATES + state))
        return F.struct(state.alias("last"), (done["sum"] + gain).alias("sum"))

    return F.aggregate(_states(token), start, step, lambda done: done["sum"])


def model_of(docs: DataFrame) -> list[float]:
    """The model that the column ``text`` of ``docs`` gives by itself."""
    return train(labelled_samples(materialised(shared_words(docs.select("text")), "shared-words")))


def scan(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    model: list[float] | None = None,
    min_log_ratio: float = MIN_LOG_RATIO,
) -> DataFrame:
    """Secrets of every row: ``doc_id``, ``text`` and ``spans``.

    A span has ``start`` and ``end`` in code points (end exclusive), ``rank`` (its place in
    ``KINDS``) and ``value``. Tokens that touch a known secret are not judged again. Without a
    ``model`` (see ``train``) the texts give their own. A null text is empty; repeated rows
    get equal results; null ids are returned as they are.
    """
    texts = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(text_column, F.lit("")).alias("text"))
    return with_secrets(texts, model or model_of(texts), min_log_ratio)


def with_secrets(docs: DataFrame, model: list[float], min_log_ratio: float = MIN_LOG_RATIO) -> DataFrame:
    """``docs`` with a further column ``spans``, from its column ``text`` (see ``scan``)."""
    text = F.col("text")
    tokens = F.filter(find_spans(text, TOKEN, 3), lambda s: log_ratio(s["value"], model) > min_log_ratio)

    def with_random(known: Column) -> Column:
        apart = F.filter(tokens, lambda t: ~F.exists(known, lambda k: (k["start"] < t["end"]) & (t["start"] < k["end"])))
        return F.array_sort(F.concat(known, apart))

    return docs.withColumn("spans", bound(known_secrets(text), with_random).cast(f"array<{SPAN}>"))


def describe(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"], s["end"])), ",")


def mask_secrets(docs: DataFrame, text_column: str = "text", mask: str = MASK) -> DataFrame:
    """``docs`` with every secret in the text replaced by ``mask``; a null text stays null, all else as it is."""
    # Apart from the columns of docs, whatever their names.
    boxed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.coalesce(text_column, F.lit("")).alias("text"))
    masked = replace_spans(F.col("text"), F.col("spans"), mask)
    clean = F.when(F.col("row")[text_column].isNotNull(), masked)
    return with_secrets(boxed, model_of(boxed)).select(*[clean.alias(c) if c == text_column else F.col("row")[c].alias(c) for c in docs.columns])
