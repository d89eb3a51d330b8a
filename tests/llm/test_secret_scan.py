"""Secrets against a plain search with the same patterns.  All credentials here are made up for the test."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from boxlog.llm import secret_scan as sc
from boxlog.session import settings

SCHEMA = "doc_id bigint, text string, found string"
TEXTS = [None, "", "password = 'abcdefghijkl'", "Token: short token=api_key:abcdefghijklmnop", "é😀 SECRET:  \"0123456789abcdef0123\" x",
         "AKIA" + "A1" * 7, "AKIA" + "A1" * 6, "AKIAAKIA" + "B" * 14 + " AKIAC", "deadbeefdeadbeef deadbeef DEADBEEFDEADBEEF", "apikey==abcdefghijkl",
         "ghp_" + "a1" * 20, "-----BEGIN RSA PRIVATE KEY-----", "-----BEGIN PRIVATE KEY-----\nabc", "to ken:abcdefghijklmnop", "api_key=" + "f" * 40_000]
PLAIN = {"assign": r"""((?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)([A-Za-z0-9+/_.=-]+)""", "access": r"AKIA[A-Z0-9]+", "hex": r"[0-9a-f]+"}


def expected(text):
    found = []
    for order, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text or ""):
            if len(m[2] if kind == "assign" else m[0]) >= (12, 18, 16)[order]:
                found.append((m.start(), order, kind, m.end()))
    return [(k, s, e) for s, _, k, e in sorted(found)]


def test_base_spans_equal_a_plain_search(spark):
    rng = random.Random(6)
    parts = ["password", "Token", "api_key", "=", ":", " ", "'", '"', "abcdef012345", "AKIA", "ABCDEFGH", "12345678", "é", "\n"]
    texts = TEXTS + ["".join(rng.choice(parts) for _ in range(rng.randrange(40))) for _ in range(400)]
    docs = spark.createDataFrame([(i, t, "other") for i, t in enumerate(texts)] + [(None, "token=abcdefghijklmnop", None)], SCHEMA).withColumnRenamed("found", "other")
    rows = sc.find_secrets(docs).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        text = texts[row.doc_id] if row.doc_id is not None else "token=abcdefghijklmnop"
        assert [(s.kind, s.start, s.end) for s in row.found if s.order < sc.BASE] == expected(text), text


def test_further_kinds(spark):
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(TEXTS)], SCHEMA).drop("found")
    kinds = {r.doc_id: {s.kind for s in r.found} for r in sc.find_secrets(docs).collect()}
    assert kinds[10] == {"github", "hex"} and kinds[11] == kinds[12] == {"private_key"}


@pytest.mark.parametrize("pattern, texts", [(r"abcd?e", {"abce", "abcde"}), (r"(?:foo|ba[rz])qux", {"fooqux", "barqux", "bazqux"}), (r"[a-z]+", {"a"}), (r"x+yz", {"xxyz"}), (r"api_?key", {"apikey", "api_key"})])
def test_matches_hold_the_trigrams_of_one_alternative(pattern, texts):
    query = sc.trigram_query(pattern)
    for text in texts:
        assert re.fullmatch(pattern, text)
        assert not query or any(all(t in text for t in way) for way in query)
    assert bool(query) == (pattern not in (r"[a-z]+", r"x+yz"))


def test_very_many_matches(spark):
    text = "é token=abcdefghijklmnop x" * 20_000 + "0123456789abcdef" * 3
    found = sc.find_secrets(spark.createDataFrame([(1, text)], "doc_id bigint, text string")).first().found
    assert [(s.kind, s.start, s.end) for s in found if s.order < sc.BASE] == expected(text)


def test_empty_table(spark):
    assert sc.find_secrets(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []


def test_rows_that_share_an_id_or_have_none(spark):
    ids = [None, None, 7, 7, 7, 7, 8]
    texts = ["token=abcdefghijklmnop", "x token=abcdefghijklmnop", "AKIA" + "A1" * 7, "AKIA" + "A1" * 7, "0123456789abcdef", None, ""]
    docs = spark.createDataFrame([(i, t, str(k)) for k, (i, t) in enumerate(zip(ids, texts, strict=True))], "doc_id bigint, text string, place string")
    rows = sorted(sc.find_secrets(docs.withColumn("nothing", F.lit(None))).collect(), key=lambda row: row.place)
    assert [(r.doc_id, r.nothing, [(s.kind, s.start, s.end) for s in r.found]) for r in rows] == [(i, None, expected(t)) for i, t in zip(ids, texts, strict=True)]


def _joined_columns(plan):
    """The columns on both sides of all joins of an optimized plan."""
    below = [plan.children().apply(k) for k in range(plan.children().size())]
    here = [child.output().apply(k).name() for child in below for k in range(child.output().size())] if plan.nodeName() == "Join" else []
    return here + [name for child in below for name in _joined_columns(child)]


def test_only_texts_of_candidates_are_shuffled(spark, tmp_path):
    spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "doc_id bigint, text string").write.parquet(f"{tmp_path}/docs")
    docs = spark.read.parquet(f"{tmp_path}/docs")
    columns = _joined_columns(sc.find_secrets(docs)._jdf.queryExecution().optimizedPlan())
    assert "doc_id" in columns and "text" not in columns

    texts = docs.select(F.col("doc_id").alias("row"), "text")
    sc.candidates(texts, id_col="row").write.parquet(f"{tmp_path}/named")
    with settings(spark, sc.CHOOSE_TEXTS):
        plan = sc.indexed_spans(texts, spark.read.parquet(f"{tmp_path}/named"))._jdf.queryExecution().executedPlan().toString()
    assert "might_contain" in plan and "Broadcast" not in plan
