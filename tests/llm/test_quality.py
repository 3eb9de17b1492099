"""The quality classifier on made-up prose and junk: held-out accuracy and odd tables."""

import random

import numpy as np

from bizlens.llm.quality import OTHER, Pooler, index_vectors, keep_good, score_quality

LABELS = "doc_id long, quality int, toxic int"


def corpus(n):
    pick = random.Random(3)
    words = ["the", "of", "river", "old", "and", "house", "went", "to", "bright", "morning", "garden", "slow"]
    prose = lambda: " ".join(pick.choices(words, k=40)) + "."
    junk = [lambda: " ".join(w + "$$$" for w in pick.choices(words, k=40)),
            lambda: " ".join(w.upper() + "!!" for w in pick.choices(words, k=40)),
            lambda: " ".join(w for w in pick.choices(words, k=3) for _ in range(20))]
    return [(k, 0, pick.choice(junk)()) if k % 4 == 0 else (k, 1, prose()) for k in range(n)]


def test_held_out_accuracy(spark, make_docs):
    rows = corpus(900)
    docs = make_docs(*[(k, text) for k, _, text in rows])
    labels = spark.createDataFrame([(k, good, 0) for k, good, _ in rows], LABELS)
    truth = {k: good for k, good, _ in rows}
    found = score_quality(docs, labels).collect()
    held = [r for r in found if r.held_out]
    assert len(found) == 900 and 200 < len(held) < 400
    assert sum(r.predicted == truth[r.doc_id] for r in held) / len(held) > 0.97
    assert all(0 <= r.score <= 1 for r in found)
    kept = keep_good(docs, labels)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in found if r.predicted}


def test_every_token_has_a_vector_of_its_own():
    vectors = index_vectors(["rare", "rarer", OTHER, "known"])
    pooler = Pooler([OTHER, "known"], vectors[2:])
    rare, rarer, known = pooler.token_vectors(["rare", "rarer", "known"])
    assert (rare == vectors[0]).all() and (rarer == vectors[1]).all() and (known == vectors[3]).all()
    assert (rare != rarer).any() and np.abs(vectors).sum(1).max() <= 8


def test_odd_tables(spark, make_docs, odd_docs):
    no_labels = spark.createDataFrame([], LABELS)
    assert {r.score for r in score_quality(odd_docs, no_labels).collect()} == {0.5}
    labels = spark.createDataFrame([(1, 1, 0), (3, None, 0), (4, 1, 0), (4, 0, 0), (None, 0, 0), (6, 0, 1)], LABELS)
    assert score_quality(odd_docs, labels).count() == odd_docs.count()
    assert score_quality(make_docs(), labels).count() == 0
