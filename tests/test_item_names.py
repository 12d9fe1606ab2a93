"""Groups of item names against a comparison of all pairs."""

from __future__ import annotations

import random

from ledgerlens.operators.item_names import line_item_name_groups, name_words
from tests.conftest import raw_lines, rows


def test_name_words():
    assert name_words("Café CRÈME, 2x café_noir\t½ ﬁn") == ["cafe", "creme", "noir", "x", "ﬁn"]
    assert name_words(" 12-34 ́ ") == []
    assert name_words("ΑΒΓ дом 東京") == ["αβγ", "дом", "東京"]


def plain_groups(names: set[str]) -> list[tuple]:
    words = {n: set(name_words(n)) for n in names}
    group = {n: n for n in names}
    changed = True
    while changed:
        changed = False
        for a in names:
            for b in names:
                alike = words[a] and words[b] and 4 * len(words[a] & words[b]) >= 3 * len(words[a] | words[b])
                if alike and group[b] < group[a]:
                    group[a], changed = group[b], True
    return sorted(group.items(), key=repr)


def test_groups_equal_all_pairs(spark):
    rng = random.Random(2)
    vocabulary = [f"{a}{b}" for a in "kmpst" for b in ("a", "é", "io")]
    names = {"", " ", "12", "12 ", "KA, mé", "me-ka 3", "long " + " ".join(a + b + c for a in "abcdefgh" for b in "xyz" for c in "uvw")}
    for _ in range(60):
        base = rng.sample(vocabulary, rng.randrange(1, 9))
        for _ in range(4):
            changed = [w.upper() if rng.random() < 0.3 else w for w in base if rng.random() > 0.12] + rng.sample(vocabulary, rng.random() < 0.3)
            rng.shuffle(changed)
            names.add(rng.choice([" ", ", ", " 7 "]).join(changed))
    lines = [{"description": n} for n in [*names, *list(names)[:50], None]]
    expected = plain_groups(names)
    assert 20 < len({g for _, g in expected}) < len(names) - 50
    assert rows(line_item_name_groups(raw_lines(spark, lines))) == expected


def test_no_names(spark):
    assert line_item_name_groups(raw_lines(spark, [{"description": None}])).count() == 0
    assert rows(line_item_name_groups(raw_lines(spark, [{"description": "a"}, {"description": "-"}]))) == [("-", "-"), ("a", "a")]
