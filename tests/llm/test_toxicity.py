"""Toxicity on texts made up for the test, with invented insults."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from boxlog.llm import toxicity as tx


def texts(n, seed):
    rng = random.Random(seed)
    for i in range(n):
        words = [f"{rng.choice('abcdefgh')}{rng.randrange(60)}" for _ in range(rng.randrange(5, 120))]
        bad = i % 4 == 0
        if bad:
            words[rng.randrange(len(words))] = "grumpf" + rng.choice(["", "en", "isch", str(rng.randrange(99))])
        yield i, " ".join(words), rng.choice(["x", "y", None]), int(bad)


def test_learns_from_labels_and_scores_unseen_texts(spark):
    rows = list(texts(1500, 1))
    docs = spark.createDataFrame([(i, t, lang, "other") for i, t, lang, _ in rows] + [(-1, None, None, None), (-2, "", "x", None), (None, "grumpf", "x", None)],
                                 "doc_id bigint, text string, lang string, toxic string")
    labels = spark.createDataFrame([(i, b) for i, _, _, b in rows] + [(None, 1), (3, None)], "doc_id bigint, toxic int")
    net, thresholds = tx.train(docs.drop("toxic"), labels)
    scored = tx.score(docs, net).withColumn("held", tx.held_out(F.col("doc_id"))).collect()
    assert len(scored) == len(rows) + 3 and all(0 <= r.score <= 1 for r in scored)
    truth = {i: b for i, _, _, b in rows}
    held = [r for r in scored if r.held and r.doc_id in truth]
    assert len(held) > 200 and np.mean([(r.score >= 0.5) == truth[r.doc_id] for r in held]) > 0.95
    assert set(thresholds) <= {"x", "y", "None"}


def test_a_rare_language_gets_its_threshold_from_all_labels(spark):
    rows = [(i, t, "rare" if i % 40 < 2 else "x", b) for i, t, _, b in texts(6000, 2)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, toxic int")
    _, thresholds = tx.train(table.drop("toxic"), table.select("doc_id", "toxic"), sample=300)
    assert set(thresholds) == {"rare", "x"}


def test_score_does_not_depend_on_neighbours():
    rng = np.random.default_rng(1)
    net = tx.Network(rng.normal(size=(tx.BUCKETS, tx.SIZE)).astype(np.float32), rng.normal(size=(3, tx.SIZE, tx._EACH)).astype(np.float32), np.zeros(tx._EACH, np.float32), np.ones(tx._EACH, np.float32), 0.0)
    net.words[0] = 0
    some, table = ["a b c", "", "d", "e f " * 50], net.responses()
    together = tx.logits(net, table, *tx._buckets(some))
    assert np.allclose(together, [tx.logits(net, table, *tx._buckets([t]))[0] for t in some], rtol=1e-4)


def test_labels_of_one_kind_are_refused(spark):
    docs = spark.createDataFrame([(i, "a", "x") for i in range(9)], "doc_id bigint, text string, lang string")
    with pytest.raises(ValueError, match="toxic and others"):
        tx.train(docs, docs.selectExpr("doc_id", "0 as toxic"))


def test_empty_table(spark):
    net = tx.Network(np.zeros((tx.BUCKETS, tx.SIZE), np.float32), np.zeros((3, tx.SIZE, tx._EACH), np.float32), np.zeros(tx._EACH, np.float32), np.zeros(tx._EACH, np.float32), 0.0)
    assert tx.score(spark.createDataFrame([], "doc_id int, text string"), net).collect() == []
