"""Spelling groups against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from tests.llm.corpus import ODD_TEXTS, documents

from ledgerlens.llm import spelling_groups as G


def edited(word: str, letters: str) -> set[str]:
    cuts = range(len(word) + 1)
    out = {word[:i] + word[i + 1 :] for i in cuts[:-1]}
    out |= {word[:i] + c + word[i:] for i in cuts for c in letters}
    out |= {word[:i] + c + word[i + 1 :] for i in cuts[:-1] for c in letters}
    return out - {word}


def slow_groups(counts: dict[str, int]) -> set[tuple]:
    letters = "".join(sorted(set("".join(counts))))
    near = {w: edited(w, letters) & counts.keys() for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        form[word] = best if best and counts[best] >= 10 * counts[word] else None
    rows = set()
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        rows.add((word, form[word], root, n, len(near[word]), counts.get(form[word])))
    return rows


def slow_counts(texts: list[str | None]) -> dict[str, int]:
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(lower)))
    return {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}


def texts(seed: int) -> list[str]:
    """Made-up words over few letters, so that many are near; some are slips of common ones."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("aénÉ", k=rng.randrange(6, 10))) for _ in range(300)]
    common = ["internationalisation", "kilometre", "kilometer", "straßenbahn", "aaaaaaaa"]
    slips = [rng.choice(sorted(edited(w, "aet"))) for w in common for _ in range(15)]
    again = [rng.choice(sorted(edited(w, "xy"))) for w in slips[:20]]
    bag = common * 250 + slips * 20 + again * 2 + words * 2 + words[:40] + ["Kilometre", "KILOMETER", "日本kilometre语"]
    rng.shuffle(bag)
    return [" ".join(bag[i : i + 50]) for i in range(0, len(bag), 50)]


@pytest.mark.parametrize("seed", [1, 2])
def test_groups_equal_a_comparison_of_all_pairs(spark, seed):
    rows = ODD_TEXTS + list(enumerate(texts(seed), 100))
    counts = slow_counts([t for _, t in rows])
    got = G.group_spellings(G.word_counts(documents(spark, rows))).collect()
    assert len(got) == len(counts)
    assert {tuple(r) for r in got} == slow_groups(counts)
    assert any(r.root != r.form and r.form for r in got)


def test_very_long_words_and_empty_table(spark):
    words = [("a" * 5000 + "b", 3), ("a" * 5000, 40), ("c" * 7, 2)]
    got = {r.word: (r.form, r.n_near) for r in G.group_spellings(spark.createDataFrame(words, "word string, n long")).collect()}
    assert got == {words[0][0]: (words[1][0], 1), words[1][0]: (None, 1), words[2][0]: (None, 0)}
    assert G.group_spellings(G.word_counts(documents(spark, []))).count() == 0
