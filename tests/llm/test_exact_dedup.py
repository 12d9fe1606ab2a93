"""Exact groups against a dictionary of whole texts."""

from __future__ import annotations

import hashlib
import random
import string
from collections import defaultdict

import pytest
from tests.llm.corpus import ODD_TEXTS, documents, rows_of

from ledgerlens.llm.exact_dedup import drop_exact_copies, exact_groups

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def expected(rows):
    groups = defaultdict(list)
    for i, text in rows:
        groups[(text or "").translate(LOWER)].append(i)
    out = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        out += [(i, keep, len(ids), i == keep, digest) for i in ids]
    return sorted(out, key=repr)


@pytest.mark.parametrize("block", [3, 4096])
def test_odd_texts(spark, block):
    rows = [r for r in ODD_TEXTS if block > 3 or len(r[1] or "") < 100]
    assert rows_of(exact_groups(documents(spark, rows), block_bytes=block)) == expected(rows)


def test_random_texts_in_tiny_blocks(spark):
    """Many equal blocks in other places, and texts that are others' starts."""
    rng = random.Random(7)
    rows = [(i, "".join(rng.choice("aAb") for _ in range(rng.randrange(12)))) for i in range(600)]
    assert rows_of(exact_groups(documents(spark, rows), block_bytes=1)) == expected(rows)


def test_empty_table(spark):
    assert exact_groups(documents(spark, [])).count() == 0


def test_drop_keeps_one_row_of_each_and_all_columns(spark):
    docs = documents(spark)
    kept = drop_exact_copies(docs)
    assert kept.schema == docs.schema
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 2, 3, 5, 6, 8, 9, 10]


def test_repeated_and_missing_ids(spark):
    rows = [(1, "copy"), (1, "unique"), (2, "copy"), (2, "COPY"), (None, "copy"), (None, "no id"), (None, "no id"), (3, None), (None, "")]
    assert rows_of(drop_exact_copies(documents(spark, rows)), "doc_id") == [(1,), (2,), (3,), (None,)]
