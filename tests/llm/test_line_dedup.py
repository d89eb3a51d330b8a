"""Dropped lines against a plain count over all documents."""

from __future__ import annotations

import hashlib
import random

from boxlog.llm import line_dedup

WHITE = " \t\n\v\f\r"
SCHEMA = "doc_id bigint, text string, key string, n_lines string"


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def expected(rows):
    """Per row: lines, dropped lines and what stays."""
    holders = {}
    for i, text, *_ in rows:
        for line in (text or "").split("\n"):
            holders.setdefault(lower(line.strip(WHITE)), set()).add(-1 if i is None else i)
    out = []
    for i, text, *_ in rows:
        lines = (text or "").split("\n")
        stay = []
        for line in lines:
            key = lower(line.strip(WHITE))
            if len(key) < 20 or len(holders[key]) < 3 or max(holders[key]) == (-1 if i is None else i):
                stay.append(line)
        out.append((i, len(lines), len(lines) - len(stay), "\n".join(stay)))
    return out


def rows():
    rng = random.Random(5)
    lines = ["All rights reserved, 2020", "  all RIGHTS reserved, 2020\t", "exactly twenty chars", "nineteen characters", "", " ",
             "É" * 20, "é" * 20, "ü" * 19, "A line that is found in few of the documents", "\v\fAll rights reserved, 2020\r"]
    made = [(i, "\n".join(rng.choices(lines + [f"only in {i}, whatever else happens"], k=rng.randint(1, 12))), "a", "b") for i in range(60)]
    # Repeated rows, a repeated id with another text, missing ids and texts, and a text that loses every line.
    return made + made[:3] + [(4, "exactly twenty chars\nother", None, None), (None, "exactly twenty chars", None, None), (None, None, "x", "y"),
                              (61, None, None, None), (62, "", None, None), (0, "\n".join(["exactly twenty chars"] * 5000), None, None)]


def test_equals_plain_count(spark):
    docs = spark.createDataFrame(rows(), SCHEMA).repartition(5)
    got = line_dedup.drop_repeated_lines(docs)
    assert got.columns == docs.columns
    order = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted(((r.doc_id, r.text) for r in got.collect()), key=order) == sorted(((i, t) for i, _, _, t in expected(rows())), key=order)


def test_counts_and_digests(spark, tmp_path):
    made = [r for r in rows() if r[0] is not None]
    spark.createDataFrame(made, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    got = line_dedup.document_lines(spark, str(tmp_path))
    assert got.dtypes == [("doc_id", "bigint"), ("n_lines", "bigint"), ("n_dropped", "bigint"), ("kept_sha256", "string")]
    assert sorted(tuple(r) for r in got.collect()) == sorted((i, n, d, hashlib.sha256(t.encode()).hexdigest()) for i, n, d, t in expected(made))


def test_empty_table(spark):
    assert line_dedup.drop_repeated_lines(spark.createDataFrame([], SCHEMA)).collect() == []
