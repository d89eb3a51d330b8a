"""The perplexity model against its definition, and the verdicts on texts made up for the test."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from boxlog.llm import perplexity as px

SCHEMA = "doc_id bigint, text string, lang string, level string"


def discounted(counts):
    n1, n2, n3, n4 = (sum(c == k for c in counts.values()) for k in (1, 2, 3, 4))
    y = n1 / (n1 + 2 * n2)
    takes = [k - (k + 1) * y * high / low if low else 0.5 for k, low, high in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
    return lambda c: min(max(takes[min(c, 3) - 1], 0.05), min(c, 3) - 0.05)


def test_perplexity_follows_the_definition(spark):
    """With few slots most n-grams are found by the join, with many all are looked up in place."""
    rng = random.Random(2)
    texts = ["".join(rng.choice("aaaabbbccde ") for _ in range(rng.randrange(1, 40))) for _ in range(60)]
    padded = [f"\2{t}\3" for t in texts]
    counts = {px.ORDER: Counter(s[i:i + px.ORDER] for s in padded for i in range(len(s) - px.ORDER + 1))}
    for k in range(px.ORDER - 1, 0, -1):
        counts[k] = Counter(g[1:] for g in counts[k + 1])
        if k > 1:
            counts[k] += Counter(s[:k] for s in padded if len(s) >= k)
    off = {k: discounted(c) for k, c in counts.items() if k > 1}
    n = counts[1]
    kinds = [sum(x == k for x in n.values()) for k in (1, 2)]
    off[1] = discounted(n) if all(kinds) else lambda c: 0.5

    def p(history, c):
        k = len(history) + 1
        known = {g: x for g, x in counts[k].items() if g[:-1] == history}
        shorter = p(history[1:], c) if history else 1 / (len(n) + 1)
        if not known:
            return shorter
        x, total = counts[k][history + c], sum(known.values())
        return ((x - off[k](x)) if x else 0) / total + sum(map(off[k], known.values())) / total * shorter

    asked = texts[:5] + ["zebra", "a", "", None, "abcabc" * 5, texts[0]]
    model = px.train(spark.createDataFrame([(t,) for t in texts], "text string"))
    for slots in (64, 1 << 16):
        docs = spark.createDataFrame(list(enumerate(asked)), "doc_id bigint, text string")
        found = {r.doc_id: (r.total, r.length) for r in px.add_surprise(docs, model, slots=slots).collect()}
        for i, text in enumerate(asked):
            s = f"\2{text}\3"
            total = -sum(math.log(p(s[max(0, j - px.ORDER + 1):j], s[j])) for j in range(1, len(s))) if text else 0
            assert found[i] == (pytest.approx(total, rel=1e-5), len(text) + 1 if text else 0)


def test_long_texts_are_cut_without_losing_or_adding_an_ngram(monkeypatch):
    monkeypatch.setattr(px, "BLOCK", 6)
    texts = ["x" * 3, "", "abcdefghijklmnopqrstuvwxyz", "klmno", "0123456789", "abcde\1fghij"]
    found = Counter()
    for codes, owner, room in px._blocks(texts):
        for n, hashes in px._grams(codes):
            at = np.flatnonzero(room[:len(hashes)] >= n)
            found.update(zip(owner[at].tolist(), px._strings(codes, at, n)))
    padded = ["\2" + t + "\3" for t in texts]
    assert found == Counter((i, p[k:k + n]) for i, p in enumerate(padded) for n in range(1, px.ORDER + 1) for k in range(len(p) - n + 1))


@pytest.fixture
def rows():
    rng = random.Random(3)
    good = lambda: " ".join(rng.choice(["the", "house", "garden", "tree", "water", "stone"]) for _ in range(rng.randrange(1, 60)))
    junk = lambda: "".join(rng.choice("#$%&XQZ!* ") for _ in range(rng.randrange(200, 300)))
    return [(i, good() if i % 10 else junk(), ("en", "xx")[i % 2], "other") for i in range(600)] + [(None, None, None, None), (7000, "", "zz", None), (7001, "the garden " * 300_000, "en", None)]


def test_junk_goes_and_good_text_stays(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    trusted = spark.createDataFrame([(i,) for i in range(300) if i % 10], "doc_id bigint")
    kept = {r.doc_id: r.kept for r in px.classify(docs, trusted).collect()}
    assert len(kept) == len(rows) and kept[None] and kept[7000] and kept[7001]
    assert not any(kept[i] for i in range(0, 600, 10)) and np.mean([kept[i] for i in range(600) if i % 10]) > 0.98
    stay = px.keep_good(docs, trusted)
    assert stay.columns == docs.columns and {r.doc_id for r in stay.select("doc_id").collect()} == {i for i, k in kept.items() if k}


def test_without_trusted_text_everything_stays(spark, rows):
    docs = spark.createDataFrame(rows[:50], SCHEMA)
    assert px.keep_good(docs, docs.select("doc_id").limit(0)).count() == 50
    assert px.classify(docs.limit(0), docs.select("doc_id")).collect() == []
