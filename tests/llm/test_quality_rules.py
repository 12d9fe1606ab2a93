"""Measures against plain re-statements, the order of the cascade, and its verdicts on labelled texts."""

from __future__ import annotations

import os
import re

import pytest
from tests.llm.corpus import ODD_TEXTS, documents, rows_of

from ledgerlens.llm import quality_rules as Q


def slow_measures(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    repeated = {w for w in windows if windows.count(w) > 1} if len(windows) < 500 else set(windows)
    covered = {i + k for i, w in enumerate(windows) if w in repeated for k in range(3)}
    dup = sum(line in lines[:i] for i, line in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(covered)


MADE_UP = [(20, "a b c a b c d"), (21, "x x x x"), (22, "a b c d a b c\na b c d a b c\n # *$%&|<> \n"), (23, "é ü   x")]


def test_measures(spark):
    rows = [r for r in ODD_TEXTS if len(r[1] or "") < 5000] + MADE_UP
    got = rows_of(Q.quality_verdicts(documents(spark, rows)))
    expected = []
    for i, text in rows:
        m = slow_measures(text)
        failed = m[0] < 50 or 100 * m[4] > 50 * m[0]
        expected.append((i, *m, failed, False))
    assert [r[:7] for r in got] == [r[:7] for r in sorted(expected, key=repr)]
    assert not any(r[7] for r in got if r[6])


def test_order_is_by_rejections_per_second_among_what_is_left():
    # Rule 1 rejects most, but all that it rejects rule 2 has rejected for a tenth of the price.
    rejections = [frozenset({1, 2})] * 6 + [frozenset({0})] * 2 + [frozenset()] * 5
    assert Q.cascade_order([1.0, 1.0, 0.1, 0.5], rejections) == [2, 0, 3, 1]


def test_the_order_never_changes_a_verdict():
    texts = [" ".join(f"word{i}{j}{'***' * (i % 3 == 0)}" for j in range(60)) + "\nsame line" * (i % 7) for i in range(60)]
    verdicts = []
    for sample in (0, 5, 1000):
        cascade = Q.Cascade(sample_texts=sample)
        verdicts.append([cascade.rejects(t.encode(), Q.Text(t.encode())) for t in texts])
    assert verdicts[0] == verdicts[1] == verdicts[2]
    assert any(verdicts[0]) and not all(verdicts[0])


def test_labelled_texts(spark):
    """Against labels: all junk goes, and of good texts only those too short for the base rules."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("needs the labelled tables")
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    judged = Q.quality_verdicts(spark.read.parquet(f"{folder}/documents.parquet")).join(labels, "doc_id").collect()
    assert not [r.doc_id for r in judged if r.quality == 0 and r.kept]
    assert not [r.doc_id for r in judged if r.quality == 1 and not r.kept and not r.base_failed]


def test_filter_keeps_whole_rows(spark):
    good = " ".join(f"plain{i} words{i}" for i in range(60))
    docs = documents(spark, [*ODD_TEXTS, (50, good), (None, good)])
    kept = Q.keep_good_texts(docs)
    assert kept.columns == docs.columns
    assert rows_of(kept, "doc_id", "text", "row") == [(50, good, "spans"), (None, good, "spans")]
    assert Q.keep_good_texts(documents(spark, [])).count() == 0
