"""Exact duplicates against a plain comparison of all texts."""

from __future__ import annotations

import hashlib
import random

import pytest

from boxlog.llm import exact_dedup as ed

SCHEMA = "doc_id bigint, text string, keep_id string"
TEXTS = [None, "", " \t\n", "a b", "ab", "a  b", "ab ", "A b", "a b", "é", "é", "x" * 70_000, "x" * 70_000 + " ", "x" * 69_999 + "y", "b a"]


def expected(rows):
    strip = str.maketrans("", "", " \t\n\v\f\r")
    groups = {}
    for i, text, _ in rows:
        groups.setdefault((text or "").translate(strip), []).append((-len(text or ""), i is None, i or 0, i))
    return sorted((str(i), min(groups[t])[3], len(groups[t]), i == min(groups[t])[3], hashlib.sha256(t.encode()).hexdigest())
                  for i, text, _ in rows for t in [(text or "").translate(strip)])


@pytest.mark.parametrize("bits", [62, 1])
def test_equals_plain_comparison_also_when_fingerprints_collide(spark, bits):
    rows = [(i, t, "other column") for i, t in enumerate(TEXTS + TEXTS[3:6] * 5)] + [(None, "null id", None), (None, "null id", None), (3, "a b", None)]
    got = ed.exact_duplicates(spark.createDataFrame(rows, SCHEMA), bits=bits).collect()
    assert sorted((str(r[0]), *r[1:]) for r in got) == expected(rows)


def test_dropping_leaves_one_row_of_each_group_and_all_columns(spark):
    docs = spark.createDataFrame([(i, t, str(i)) for i, t in enumerate(TEXTS)], SCHEMA)
    kept = ed.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 5, 7, 8, 9, 10, 12, 13, 14]


def test_dropping_tells_rows_with_the_same_id_or_none_apart(spark):
    rows = [(7, "A", None), (7, "B", None), (3, "A", None), (5, "C", "x"), (5, "C", "x"), (None, "D", None), (None, "D", None), (None, "E", None), (None, "B", None)]
    kept = ed.drop_exact_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.text, r.doc_id) for r in kept) == [("A", 3), ("B", 7), ("C", 5), ("D", None), ("E", None)]


def test_empty_table(spark):
    assert ed.exact_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


def test_hashes_of_pieces_combine():
    rng = random.Random(1)
    for n in (0, 1, 5, 4096, 4097, 20_000, ed.HASHED, ed.HASHED + 5000):
        data = rng.randbytes(n)
        cut = rng.randint(0, n)
        whole = tuple(sum(b * pow(base, n - 1 - i, p) for i, b in enumerate(data)) % p for base, p in zip(ed.BASES, ed.PRIMES)) if n < 5000 else ed.polynomial(data)
        assert ed.polynomial(data) == whole == ed.combine(ed.polynomial(data[:cut]), ed.polynomial(data[cut:]), n - cut)
