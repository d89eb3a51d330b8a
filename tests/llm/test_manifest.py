"""Proofs of the manifest against trees that are built level by level in plain Python."""

from __future__ import annotations

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from boxlog.llm import manifest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, root string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(i, text, lang, source, n_chars):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, source, lang, n_chars, text)))


def tree(nodes):
    """The last digest, and the neighbours of each node up to it as (left, right)."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, k in enumerate(at):
            first = k - k % 8
            proofs[i].append(("".join(nodes[first:k]), "".join(nodes[k + 1:first + 8])))
            at[i] = k // 8
        nodes = [sha("".join(nodes[k:k + 8])) for k in range(0, len(nodes), 8)]
    return nodes[0], proofs


def expected(rows):
    groups = {}
    for i, text, lang, source, n_chars, *_ in rows:
        low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text) if text else text
        true = leaf(i, text, lang, source, n_chars)
        changed = i is not None and zlib.crc32(str(i).encode()) % 3 == 0
        groups.setdefault(lang, []).append((i is not None, i or 0, true, leaf(i, low, lang, source, n_chars) if changed else true, i))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [tree([m[2] for m in sorted(groups[g])]) for g in names]
    root, upper = tree([t[0] for t in trees]) if trees else ("", [])
    out = []
    for g, (subroot, proofs), above in zip(names, trees, upper):
        for (_, _, true, used, i), own in zip(sorted(groups[g]), proofs):
            node = used
            for left, right in own + above:
                node = sha(left + node + right)
            out.append((i, true, subroot, root, sha("".join(a + b for a, b in own + above)), node, node == root))
    return sorted(out, key=str)


def check(spark, tmp_path, rows):
    spark.createDataFrame(rows, SCHEMA).repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    got = manifest.document_manifest(spark, str(tmp_path))
    assert got.dtypes == [("doc_id", "bigint"), *((c, "string") for c in ("leaf", "subroot", "root", "proof_sha256", "folded_root")), ("verified", "boolean")]
    assert sorted((tuple(r) for r in got.collect()), key=str) == expected(rows)


def test_equals_plain_trees(spark, tmp_path):
    # One group of several blocks, whole and broken runs, lone leaves, and no group name beside an empty one.
    rows = [(i * 7 % 4801, f"Text {i} é", "de", f"s{i % 3}", i, "x") for i in range(4_700)]
    rows += [(10_000 + i, f"Text {i}" if i % 3 else "no capitals", lang, None, None, None)
             for lang, n in (("en", 8), ("fr", 9), ("es", 1), ("", 2), (None, 65), ("Ω", 64), ("it", 512), ("pt", 513), ("a b", 1)) for i in range(n)]
    rows += rows[-1:] * 3 + [(None, None, "fr", None, None, None), (None, "T" * 200_000, "fr", "s", 5, None), (10_001, "", "fr", "s", 5, None)]
    check(spark, tmp_path, rows)


@pytest.mark.parametrize("rows", [[], [(1, "A", None, None, None, None)]])
def test_none_and_one(spark, tmp_path, rows):
    check(spark, tmp_path, rows)


def test_other_columns_stay(spark):
    rows = spark.range(20).select("id", F.lit("g").alias("lang"), F.sha2(F.col("id").cast("string"), 256).alias("leaf"), F.lit(1).alias("root"), F.lit(2).alias("tree"))
    got = manifest.prove(rows, order_col="id")
    assert got.columns == ["id", "lang", "leaf", "tree", "subroot", "root", "steps"]
    assert got.where(manifest.folded(F.col("leaf")) != F.col("root")).isEmpty() and got.count() == 20
