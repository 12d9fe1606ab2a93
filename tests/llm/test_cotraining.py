"""Held-out accuracy of the two-view classifier, what co-training adds where labels are few, and a plain restatement."""

from __future__ import annotations

import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tests.llm.corpus import ODD_TEXTS, documents

from ledgerlens.llm.cotraining import fit, form_features, quality_scores
from ledgerlens.llm.quality_rules import Text


def scores(spark, docs, labels, **options):
    return quality_scores(docs, labels, page_columns=("name", "row"), **options)


def test_held_out_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")
    shown = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0)
    judged = quality_scores(docs, shown).join(labels.join(shown, "doc_id", "left_anti"), "doc_id").select("quality", "good").collect()
    right = [r.good == bool(r.quality) for r in judged]
    assert len(right) > 1500 and np.mean(right) > 0.95
    # Bad documents are the rare class, so they are asked for apart.
    assert np.mean([not r.good for r in judged if r.quality == 0]) > 0.85


def two_views(n: int, labelled: int, seed: int = 0):
    """Made-up documents: the page names the quality, the words only lean towards it."""
    rng = random.Random(seed)
    docs, truth = [], {}
    for i in range(n):
        good = truth[i] = rng.random() < 0.5
        words = [f"{'good' if (rng.random() < 0.62) == good else 'bad'}{rng.randrange(60)}" for _ in range(12)]
        docs.append((i, " ".join(words), f"{'fine' if good else 'poor'}{rng.randrange(2)}", "same"))
    return docs, truth, [(i, int(truth[i])) for i in range(labelled)]


def frames(spark, docs, labels):
    return spark.createDataFrame(docs, "doc_id long, text string, name string, row string").repartition(3), spark.createDataFrame(labels, "doc_id long, quality int")


def test_each_view_learns_from_the_other(spark):
    """With few labels, those that the clear view gives teach the blurred one."""
    docs, truth, labels = two_views(3000, 60)
    right = []
    for rounds in (0, 3):
        got = scores(spark, *frames(spark, docs, labels), rounds=rounds, sure=0.8).collect()
        right.append(np.mean([(r.text_score > 0.5) == truth[r.doc_id] for r in got]))
    assert right[1] > right[0] + 0.05


def plain_scores(docs, labels, held, rounds, sure):
    """The same classifier over sets of words, one document at a time."""
    kinds = {i: [set(text.split()), set(form_features(Text(text.encode()))), {(0, name), (1, row)}] for i, text, name, row in docs}
    views = [(0, 1), (2,)]
    label = dict(labels)
    base = {i: label[i] for i in label if i not in held}
    taught = [{}, {}]
    sigmoid = lambda odds: 1 / (1 + math.exp(-odds))
    for turn in range(rounds + 1):
        odds = []
        for view, more in zip(views, taught):
            by_kind = []
            for k in view:
                told = base | more
                def share(feature, side):
                    having = [feature in kinds[i][k] for i, said in told.items() if said == side]
                    return (sum(having) + 1) / (len(having) + 2)
                ratio = {f: math.log(share(f, 1) / share(f, 0)) for f in set().union(*(d[k] for d in kinds.values()))}
                by_kind.append({i: sum(ratio[f] for f in d[k]) / max(len(d[k]), 1) for i, d in kinds.items()})
            order = sorted(held)
            w = fit(np.array([[e[i] for e in by_kind] for i in order]), np.array([label[i] for i in order], float))
            odds.append({i: sum(a * e[i] for a, e in zip(w, by_kind)) + w[-1] for i in kinds})
        if turn < rounds:
            least = math.log(sure / (1 - sure))
            taught = [{i: int(o > 0) for i, o in odds[1 - v].items() if i not in label and abs(o) > least} for v in (0, 1)]
    prior = math.log((sum(label.values()) + 1) / (len(label) - sum(label.values()) + 1))
    return {i: (sigmoid(odds[0][i]), sigmoid(odds[1][i]), sigmoid(odds[0][i] + odds[1][i] - prior)) for i in kinds}, taught


def test_equals_plain_restatement(spark):
    docs, _, labels = two_views(240, 80, seed=3)
    docs += [(1000, "", "fine0", "same")]
    held = {r.id for r in spark.range(80).where(F.pmod(F.xxhash64("id"), F.lit(5)) == 4).collect()}
    expected, taught = plain_scores(docs, labels, held, 2, 0.7)
    assert all(len(t) > 20 for t in taught)
    got = {r.doc_id: (r.text_score, r.page_score, r.score) for r in scores(spark, *frames(spark, docs, labels), rounds=2, sure=0.7).collect()}
    assert got.keys() == expected.keys()
    for i, values in expected.items():
        assert got[i] == pytest.approx(values, abs=1e-6)


def test_odd_rows_and_missing_labels(spark):
    none = spark.createDataFrame([(None, 1), (4, None), (999, 0)], "doc_id long, quality int")
    got = scores(spark, documents(spark), none).collect()
    assert len(got) == len(ODD_TEXTS) and {r.score for r in got} == {0.5}
    some = spark.createDataFrame([(1, 0), (2, 0), (7, 1), (8, 1), (4, 1)], "doc_id long, quality int")
    got = scores(spark, documents(spark), some).collect()
    assert len(got) == len(ODD_TEXTS) and all(0 <= r.score <= 1 for r in got)
    assert scores(spark, documents(spark, []), none).count() == 0
