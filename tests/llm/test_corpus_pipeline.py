"""The whole pipeline over a few made-up documents: what goes, what stays, and in what form."""

from __future__ import annotations

import os
import random

from tokenizers import Tokenizer

import corpus_pipeline
from ledgerlens.llm.queries import tokenizer_file
from ledgerlens.session import fresh_folder

KEY = "AKIA" + "Q7RT" * 4  # made up for the test


def prose(seed: int, words: int = 150) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefghij") for _ in range(rng.randrange(3, 8))) for _ in range(words)]


def test_stages_keep_clean_documents_and_drop_the_rest(spark):
    base, other, secret = prose(1, 400), prose(2), prose(3)
    near = [*base[:200], "changed", *base[201:]]
    texts = {
        1: " ".join(base),
        2: " ".join(other),
        3: " ".join(other).upper().lower(),  # an exact copy
        4: " ".join(w + "***" for w in prose(4)),  # junk
        5: "too short",
        6: " ".join([*secret, KEY]),
        7: None,
    }
    rows = [(i, t, "en", "made up", len(t or "")) for i, t in texts.items()]
    folder = fresh_folder(spark, "test-corpus")
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([*rows, (8, " ".join(near), None, None, None)], schema).write.parquet(f"{folder}/documents.parquet")

    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"] and docs.schema["n_chars"].dataType.simpleString() == "bigint"
        kept[name] = {r.doc_id: r for r in docs.collect()}
    assert set(kept["quality rules"]) == {1, 2, 3, 6, 8}
    assert set(kept["exact dedup"]) == {1, 3, 6, 8}
    assert {1, 3, 6} <= set(kept["near dedup"])
    assert kept["secret scan"][6].text == " ".join([*secret, "[SECRET]"]) and kept["secret scan"][6].n_chars == len(kept["secret scan"][6].text)
    assert kept["secret scan"][1] == kept["near dedup"][1]

    pieces = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in pieces} == set(kept["near dedup"])
    tokenizer = Tokenizer.from_file(tokenizer_file(folder=os.environ["TOKENIZER_DIR"]))
    expected = {i: len(tokenizer.encode(r.text, add_special_tokens=False)) + 1 for i, r in kept["secret scan"].items()}
    assert {r.doc_id: r.doc_tokens for r in pieces} == expected


def test_an_empty_table_goes_through(spark):
    folder = fresh_folder(spark, "test-corpus-empty")
    spark.createDataFrame([], "doc_id long, text string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0


def test_repeated_rows_missing_ids_and_lengths(spark):
    """A file loaded twice, and texts without an id, reach the sequences once."""
    first, second = " ".join(prose(5)), " ".join(prose(6))
    rows = [(1, first), (1, first), (None, first), (None, second), (None, second), (2, None)]
    folder = fresh_folder(spark, "test-corpus-repeats")
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    pieces = corpus_pipeline.run(spark, folder).collect()
    lengths = {r.doc_id: r.doc_tokens for r in pieces}
    assert lengths.keys() == {1, None}
    assert sum(len(r.ids) // 4 for r in pieces) == sum(lengths.values())
