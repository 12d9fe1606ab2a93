"""Huffman codes against a search over all lengths; stored ids come back bit for bit."""

from __future__ import annotations

import itertools
import os

import numpy as np
import pyarrow as pa
import pytest
from tests.llm.corpus import ODD_TEXTS, documents

from ledgerlens.llm import huffman
from ledgerlens.llm.token_ids import WordTokenizer
from ledgerlens.llm.token_store import read_tokens, write_tokens
from ledgerlens.session import fresh_folder


@pytest.mark.parametrize("counts", [[1, 1, 1, 1, 1], [100, 1, 1, 1, 1], [5, 0, 9, 2, 30, 1], [1, 2, 4, 8, 16, 32]])
@pytest.mark.parametrize("limit", [3, 4])
def test_lengths_are_the_best_within_the_limit(counts, limit):
    lengths = huffman.code_lengths(np.array(counts), limit)
    used = [c for c in counts if c]
    best = min(
        sum(c * n for c, n in zip(used, ns)) for ns in itertools.product(range(1, limit + 1), repeat=len(used)) if sum(2.0**-n for n in ns) <= 1
    )
    assert (lengths[np.array(counts) == 0] == 0).all() and lengths.max() <= limit
    assert int((lengths * np.array(counts)).sum()) == best


@pytest.mark.parametrize("symbols, n", [(1, 5), (2, 1), (300, 0), (300, 1000), (49_000, 200_000), (70_000, 300_000)])
def test_codes_round_trip(symbols, n):
    rng = np.random.default_rng(n)
    ids = np.minimum(rng.zipf(1.2, n), symbols) - 1 if n < 100_000 else np.concatenate([np.arange(symbols), rng.integers(0, symbols, n)])
    lengths = huffman.code_lengths(np.bincount(ids, minlength=symbols))
    data, checkpoints = huffman.encode(ids, lengths, huffman.canonical_codes(lengths))
    assert len(data) == (int(lengths[ids].sum()) + 7) // 8
    assert (huffman.Decoder(lengths).decode(data, checkpoints, len(ids)) == ids).all()


def test_documents_come_back_in_order(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = fresh_folder(spark, "test-store")
    write_tokens(documents(spark), path, folder)
    got = sorted(read_tokens(spark, folder).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted((i for i, _ in ODD_TEXTS), key=lambda i: -1 if i is None else i)
    tokenizer, texts, start = WordTokenizer(path), dict(ODD_TEXTS), 0
    for r in got:
        assert r.start == start
        assert r.ids == tokenizer.encode(pa.array([texts[r.doc_id]], pa.string()))[0].tobytes()
        start += len(r.ids) // 4


def test_empty_table(spark):
    folder = fresh_folder(spark, "test-store")
    write_tokens(documents(spark, []), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), folder)
    assert read_tokens(spark, folder).count() == 0
