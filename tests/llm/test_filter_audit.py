"""Filter audit against running the filters one after the other in every order."""

from __future__ import annotations

import random
import re
from itertools import permutations

from tests.llm.corpus import ODD_TEXTS, documents

from ledgerlens.llm import filter_audit as A

SCHEMA = "doc_id long, quality int, toxic int"


def slow_audit(rows: list[tuple], labels: dict[int, tuple]) -> set[tuple]:
    """``rows`` are (id, part, text)."""
    fails = []
    for place, (doc, part, text) in enumerate(rows):
        text = text or ""
        words = re.findall("[^\x20\x09-\x0d]+", text)
        copy = any((t or "") == text and (i is None, i or 0, n) < (doc is None, doc or 0, place) for n, (i, _, t) in enumerate(rows))
        checks = [
            len(words) < 50,
            100 * len(set(words)) < 65 * len(words),
            100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            bool(re.search("[#$%&*|]", text)),
            copy,
        ]
        fails.append((part or "", "".join(f for f, bad in zip("ABCDE", checks) if bad), labels.get(doc, (0, 0))))
    out = {}
    for part in {f[0] for f in fails}:
        own = [f[1:] for f in fails if f[0] == part]
        total = dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, letter in enumerate(order, 1):
                gone = [f for f in left if letter in f[0]]
                left = [f for f in left if letter not in f[0]]
                total[letter] += len(gone)
                counts = [len(left), len(gone), sum(letter in f[0] for f in own) - len(gone), sum(f[0] == letter for f in own)]
                out[part, order, step] = (*counts, sum(f[1][0] == 1 for f in gone), sum(f[1][1] == 1 for f in gone))
        for (where, order, step), counts in out.items():
            if where == part:
                out[where, order, step] = (*counts, total[order[step - 1]])
    return {(*key, *counts) for key, counts in out.items()}


def corpus(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    words = [f"word{i}" for i in range(200)] + ["Ünder", "LOUD", "BIG", "naïve"]
    texts = [" ".join(rng.choices(words[: rng.choice([30, 204])], k=rng.choice([20, 60, 90]))) + rng.choice(["", "", " #", " |"]) for _ in range(60)]
    texts += rng.choices(texts, k=40) + ["SHOUT " * 60, None, ""]
    return [(i, rng.choice(["web", "books", None, ""]), t) for i, t in enumerate(texts)]


def test_every_order_equals_running_the_filters(spark):
    rows = corpus(5)
    labels = {i: (i % 2, int(i % 5 == 0)) for i, _, _ in rows[::3]}
    docs = spark.createDataFrame([(i, p, t, "x", 1) for i, p, t in rows], "doc_id long, source string, text string, digest string, failed int")
    told = spark.createDataFrame([(i, *v) for i, v in labels.items()] + [(999, 1, 1), (rows[1][0], None, None)], SCHEMA)
    got = A.audit_filters(docs.repartition(5), told).collect()
    assert len(got) == 600 * len({p or "" for _, p, _ in rows})
    assert {tuple(r) for r in got} == slow_audit(rows, labels)


def test_odd_rows_and_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    got = A.audit_filters(documents(spark), none, part_column="name").collect()
    assert {tuple(r) for r in got} == slow_audit([(i, "x", t) for i, t in ODD_TEXTS], {})
    assert A.audit_filters(documents(spark, []), none, part_column="name").count() == 0
