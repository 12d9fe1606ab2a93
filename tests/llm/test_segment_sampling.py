"""Sampled segmentations against the list of all segmentations of short texts."""

from __future__ import annotations

import math
import os
from collections import Counter

import numpy as np
import pytest
from tests.llm.corpus import ODD_TEXTS, documents, rows_of

from ledgerlens.llm.segment_sampling import _CHUNK, SPACE, Pieces, Sampler, _cut, decode, sample_segmentations


@pytest.fixture(scope="module")
def model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def small_model() -> Pieces:
    """Five made-up pieces; c has none of its own and is spelt in bytes."""
    pieces = Pieces.__new__(Pieces)
    weights = {"▁": 0.2, "a": 0.3, "b": 0.1, "ab": 0.15, "▁a": 0.15, "ba": 0.1}
    pieces.plant({t: (i, math.log(w)) for i, (t, w) in enumerate(weights.items())})
    pieces.byte_ids = list(range(256))
    return pieces


def every_segmentation(pieces: Pieces, text: str) -> dict[tuple, float]:
    if not text:
        return {(): 1.0}
    out: dict[tuple, float] = {}
    for end in (1, 2):
        head = text[:end]
        if len(head) == end and (head in pieces.known or end == 1):
            index, log = pieces.known.get(head) or (-2 - ord(head), pieces.rarest)
            for tail, p in every_segmentation(pieces, text[end:]).items():
                out[(index, *tail)] = math.exp(log) * p
    return out


def test_samples_are_distinct_and_drawn_by_probability():
    pieces, text, n = small_model(), "abac ba", 6000
    every = every_segmentation(pieces, "▁abac▁ba")
    total = sum(every.values())
    keys = np.random.default_rng(1).integers(0, 2**63, n).astype(np.uint64)
    sampler = Sampler(pieces, [text] * n, keys)
    first, included, weighed = Counter(), Counter(), Counter()
    for found in sampler.sample(3):
        cuts = [tuple(sampler.lattices.piece[path].tolist()) for path, _, _ in found]
        assert len(set(cuts)) == 3
        first[cuts[0]] += 1
        for cut, (_, log, inclusion) in zip(cuts, found):
            assert math.isclose(math.exp(log), every[cut] / total, rel_tol=1e-9)
            included[cut] += 1
            weighed[cut] += math.exp(log - inclusion)
    for cut, weight in every.items():
        p = weight / total
        assert abs(first[cut] / n - p) < 5 * math.sqrt(p / n) + 1e-3
        # Weighed by the inclusion scores, every segmentation counts by its probability again.
        assert abs(weighed[cut] / n - p) < 0.02
    # Without replacement, in order: the second draw follows the shares of what is left.
    p = {c: w / total for c, w in every.items()}
    top = max(p, key=p.get)
    in_two = p[top] + sum(p[c] * p[top] / (1 - p[c]) for c in p if c != top)
    two = sum(top in [tuple(sampler.lattices.piece[path].tolist()) for path, _, _ in found] for found in sampler.sample(2))
    assert abs(two / n - in_two) < 0.03


def test_all_segmentations_come_once_where_there_are_few():
    pieces = small_model()
    sampler = Sampler(pieces, ["ab", ""], np.array([5, 6], np.uint64))
    whole, empty = sampler.sample(50)
    assert {tuple(sampler.lattices.piece[path].tolist()) for path, _, _ in whole} == set(every_segmentation(pieces, "▁ab"))
    assert len(whole) == len(every_segmentation(pieces, "▁ab")) and all(inclusion == 0.0 for _, _, inclusion in whole)
    assert len(empty) == 1 and not len(empty[0][0])


def test_texts_come_back_from_every_sample(spark, model_file):
    rows = [*ODD_TEXTS, (20, "  two  spaces\r\n\tand 梦 \U0001f600 ë́ "), (21, "\n"), (22, "a")]
    docs = documents(spark, rows)
    drawn = sample_segmentations(docs, model_file, samples=3)
    texts = dict(rows)
    back = decode(drawn, model_file).collect()
    assert {r.doc_id for r in back} == set(texts)
    for r in back:
        assert r.text == (texts[r.doc_id] or "")
    assert rows_of(drawn) == rows_of(sample_segmentations(docs.repartition(7), model_file, samples=3))
    assert rows_of(drawn) != rows_of(sample_segmentations(docs, model_file, samples=3, seed=1))
    assert sample_segmentations(documents(spark, []), model_file).count() == 0


def test_no_piece_crosses_a_cut(model_file):
    """Texts are cut into chunks first; every piece must fit into one, whatever stands before it."""
    for piece in Pieces(model_file).known:
        for before in ("", "a", "é", "1", "."):
            text = before + piece
            ends = {m.end() for m in _CHUNK.finditer(text)}
            assert "".join(_CHUNK.findall(text)) == text
            assert not ends & set(range(len(before) + 1, len(text))), text


def test_texts_are_cut_as_the_pattern_says():
    rng = np.random.default_rng(2)
    made_up = ["".join(rng.choice(list("aZé1 \n.,▁×梦\U0001f600\x00"), n)) for n in range(60)]
    texts = [*made_up, *(t or "" for _, t in ODD_TEXTS), "", "..a..b. ,c,", " ", "\n\n "]
    chunks, places, ends = _cut(texts)
    expected = [[(m.start(), m[0]) for m in _CHUNK.finditer(SPACE + t.replace(" ", SPACE))] if t else [] for t in texts]
    assert list(zip(places.tolist(), chunks.to_pylist())) == [c for row in expected for c in row]
    assert ends.tolist() == np.cumsum([len(row) for row in expected]).tolist()
    assert [len(x) for x in _cut([])] == [0, 0, 0] and [len(x) for x in _cut([""])] == [0, 0, 1]


def test_many_rare_characters_are_spelt_in_bytes(spark, model_file):
    """Every character of a text may lack a piece of its own."""
    text = "".join(map(chr, range(0x13000, 0x13400))) + "é a\x00" + "".join(map(chr, range(0x700, 0x740)))
    back = decode(sample_segmentations(documents(spark, [(1, text), (2, None), (3, text[::-1])]), model_file), model_file).collect()
    assert {(r.doc_id, r.text) for r in back} == {(1, text), (2, ""), (3, text[::-1])}
