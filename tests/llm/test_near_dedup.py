"""Near-duplicate links against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from boxlog.llm import near_dedup as nd

SCHEMA = "doc_id bigint, text string, component_id string"


def shingles(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows, percent):
    sets = [shingles(t) for _, t, _ in rows]
    label = list(range(len(rows)))

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                label[root(i)] = root(j)
    groups = {}
    for i, row in enumerate(rows):
        groups.setdefault(root(i), []).append(row[0])
    return {row[0]: (len(sets[i]), min(groups[root(i)])) for i, row in enumerate(rows)}


def edited(rng, words, n):
    words = list(words)
    for _ in range(n):
        k = rng.randrange(len(words))
        words[k:k + 1] = rng.choice([[], [f"new{rng.random()}"], [words[k], f"new{rng.random()}"]])
    return " ".join(words)


@pytest.mark.parametrize("percent", [80, 85])
def test_components_equal_those_of_all_pairs(spark, percent):
    rng = random.Random(percent)
    fresh = lambda n: [f"w{rng.randrange(10**9)}" for _ in range(n)]
    passage = fresh(60)
    texts = [None, "", " \n", "one two", "One  two", "one two three", "a b c d e", "a b c d e f"]
    base = fresh(150)
    texts += [edited(rng, base, rng.randrange(6)) for _ in range(150)]  # a large group near the threshold
    chain = fresh(120)
    for _ in range(12):
        texts.append(" ".join(chain))
        chain = edited(rng, chain, 1).split()
    texts += [" ".join(fresh(rng.randrange(5, 80)) + passage) for _ in range(150)]  # a passage that many share
    texts += [" ".join(base)] * 20 + [" ".join(fresh(40)) for _ in range(50)]
    rng.shuffle(texts)
    rows = [(i, t, "other") for i, t in enumerate(texts)]
    got = nd.near_duplicates(spark.createDataFrame(rows, SCHEMA), percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == expected(rows, percent)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got) and len(got) == len(rows)


def test_dropping_keeps_one_of_each_component(spark):
    text = " ".join(f"w{i}" for i in range(100))
    docs = spark.createDataFrame([(1, text, "x"), (2, text + " more", None), (3, "other", None), (4, None, None), (5, None, None), (None, "alone here", None)], SCHEMA)
    kept = nd.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {1, 3, 4, 5, None}


def test_dropping_tells_rows_with_the_same_id_or_none_apart(spark):
    a, b, c = (" ".join(f"{x}{i}" for i in range(100)) for x in "abc")
    rows = [(7, a, None), (7, b, None), (3, a + " more", None), (5, c, None), (5, c, None), (None, c + " more", None), (None, "x", None), (None, "x", None)]
    kept = nd.drop_near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.text[:2], r.doc_id) for r in kept) == [("a0", 3), ("b0", 7), ("c0", 5), ("x", None)]


def test_chain_of_links_is_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101)], "a bigint, b bigint")
    assert {r.node: r.component for r in nd.components(edges).collect()} == {i: 0 for i in range(61)} | {100: 100, 101: 100}


def test_empty_table(spark):
    assert nd.near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []
