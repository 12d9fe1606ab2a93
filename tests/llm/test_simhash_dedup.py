"""Fingerprints and near-duplicate classes against brute force over all pairs."""

from __future__ import annotations

import random
import re

import pytest
import xxhash
from tests.llm.corpus import ODD_TEXTS, documents, rows_of

from ledgerlens.llm.simhash_dedup import drop_near_duplicates, fingerprint, links, near_duplicates
from ledgerlens.operators.components import connected_components


def slow_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_classes(points: dict, distance: int = 3) -> dict:
    """Smallest reachable key of each key, by flooding."""
    label = {}
    for start in sorted(points):
        queue = [start] if start not in label else []
        while queue:
            at = queue.pop()
            if at not in label:
                label[at] = start
                queue += [o for o in points if o not in label and (points[o] ^ points[at]).bit_count() <= distance]
    return label


def test_fingerprints():
    for _, text in ODD_TEXTS:
        assert fingerprint((text or "").encode()) == slow_fingerprint(text)


def near_texts(n: int = 160) -> list[tuple]:
    """Copies of two long texts with a few words changed, among texts of their own."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    bases = [[word() for _ in range(400)] for _ in range(2)]
    rows = []
    for i in range(n):
        words = list(bases[i % 2]) if i % 5 else [word() for _ in range(60)]
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = word()
        rows.append((i, " ".join(words)))
    return rows


@pytest.mark.parametrize("rows", [[r for r in ODD_TEXTS if r[0]], near_texts()], ids=["odd", "near"])
def test_classes_equal_brute_force(spark, rows):
    points = {i: slow_fingerprint(t) for i, t in rows}
    label = slow_classes(points)
    expected = sorted(((i, f"{points[i]:016x}", label[i]) for i, _ in rows), key=repr)
    assert rows_of(near_duplicates(documents(spark, rows))) == expected


def test_links_miss_no_pair(spark):
    """Every place of up to three differing bits, also where both halves are close."""
    rng = random.Random(5)
    bits = {rng.getrandbits(64) for _ in range(20)}
    for base in list(bits):
        for _ in range(25):
            flipped = base
            for b in rng.sample(range(64), rng.randrange(1, 5)):
                flipped ^= 1 << b
            bits.add(flipped)
    bits = sorted(bits)
    signed = [(b - (1 << 64) if b >> 63 else b, i) for i, b in enumerate(bits)]
    found = links(spark.createDataFrame(signed, "bits long, node long"))
    assert {tuple(sorted(r)) for r in found.collect()} == {
        (i, j) for j in range(len(bits)) for i in range(j) if (bits[i] ^ bits[j]).bit_count() <= 3
    }


def test_components_of_chains_stars_and_loops(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(300, 420)]
    edges = chain + star + [(1, 2), (2, 1), (2, 2), (5, 5), (420, 419), (None, 3)]
    got = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert got == {**{i: 100 for i in range(100, 161)}, 7: 7, **{i: 7 for i in range(300, 421)}, 1: 1, 2: 1}


def test_empty_table_and_missing_ids(spark):
    assert near_duplicates(documents(spark, [])).count() == 0
    got = near_duplicates(documents(spark, [(None, "a b c"), (None, "d e f"), (4, "d e f")]))
    assert {(r.doc_id, r.component_id) for r in got.collect()} == {(None, None), (None, 4), (4, 4)}


def test_drop_keeps_the_smallest_id_of_each_class(spark):
    rows = near_texts()
    label = slow_classes({i: slow_fingerprint(t) for i, t in rows})
    assert {r.doc_id for r in drop_near_duplicates(documents(spark, rows)).collect()} == set(label.values())


def test_drop_with_repeated_and_missing_ids(spark):
    rows = [(3, "a b c"), (3, "a b c"), (None, "A b c"), (5, "d e f g h"), (3, "i j k l"), (None, "m n o p"), (None, "m n o p")]
    kept = drop_near_duplicates(documents(spark, rows))
    assert sorted((r.text.lower() for r in kept.collect())) == ["a b c", "d e f g h", "i j k l", "m n o p"]
    assert {r.doc_id for r in kept.collect()} == {3, 5, None}


def test_index_is_never_sent_whole_through_the_driver(spark, tmp_path):
    path = str(tmp_path / "points")
    spark.range(100).selectExpr("id AS bits", "id AS node").write.parquet(path)
    plan = links(spark.read.parquet(path))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
