"""Mixing comes near its targets, repeats no more than allowed and runs the same way twice."""

from __future__ import annotations

import itertools
import random

from pyspark.sql import functions as F

from boxlog.llm import mixing as mx

SCHEMA = "doc_id bigint, text string, source string, copies string"


def test_flow_meets_the_quotas_with_the_fewest_repeats():
    supplies = {("a",): 10, ("a", "b"): 10, ("b", "c"): 4}
    for a, b, c in itertools.product((0, 5, 14, 30), repeat=3):
        quotas = {"a": a, "b": b, "c": c}
        given = mx.flow(supplies, quotas)
        met = {s: sum(g.get(s, 0) for g in given.values()) for s in quotas}
        assert all(met[s] <= quotas[s] for s in quotas) and all(0 <= sum(g.values()) <= 2 * supplies[k] for k, g in given.items())
        best = max((sum(f), -sum(max(0, u - n) for u, n in zip(f, supplies.values())))
                   for f in itertools.product(range(0, 21), range(0, 21), range(0, 9))
                   if all(sum(n for n, k in zip(f, supplies) if set(k) <= set(s)) <= sum(quotas[x] for x in s) for r in (1, 2, 3) for s in itertools.combinations("abc", r)))
        used = [sum(g.values()) for g in given.values()]
        assert (sum(used), -sum(max(0, u - n) for u, n in zip(used, supplies.values()))) == best


def test_targets_stop_at_two_copies_and_share_out_the_excess():
    targets = mx.weighted_targets({"a": 100, "b": 1000, "c": 1000}, {"a": 3, "b": 1, "c": 2})
    assert targets["a"] == 200 and round(sum(targets.values())) == 3150 and round(targets["c"] / targets["b"], 6) == 2


def docs(spark):
    rng = random.Random(7)
    rows = [(i, "w " * rng.randrange(0, 60), rng.choice(["x", "x", "x", "y", "z", None]), "other") for i in range(3000)]
    return rows + [(None, "a b", "x", None), (5000, None, "y", None), (1, rows[1][1], rows[1][2], None)]


def test_taken_words_come_near_the_targets(spark):
    table = spark.createDataFrame(docs(spark), SCHEMA).drop("copies")
    sized, add = mx.plan_mix(table, mx.usual_targets)
    taken = add(sized).collect()
    assert len(taken) == 3003 and max(r.copies for r in taken) <= 2
    sizes = {}
    for r in taken:
        sizes[r.key] = sizes.get(r.key, 0) + r["size"]
    targets = mx.usual_targets({None if k == "-" else k[1:]: n for k, n in sizes.items()})
    for key in sizes:
        got = sum(r["size"] * r.copies for r in taken if r.key == key)
        assert abs(got - targets[None if key == "-" else key[1:]]) <= 10
    again = mx.plan_mix(table.repartition(5), mx.usual_targets)
    assert sorted((r.doc_id or -1, r.copies) for r in again[1](again[0]).collect()) == sorted((r.doc_id or -1, r.copies) for r in taken)


def test_mixed_documents_repeat_whole_rows(spark):
    table = spark.createDataFrame(docs(spark), SCHEMA)
    mixed = mx.mix_documents(table)
    assert mixed.schema == table.schema
    assert mixed.groupBy("doc_id").count().agg(F.max("count")).first()[0] <= 4  # two rows of one id, twice each


def test_documents_in_several_sources(spark):
    rows = [(i, "w " * 10, "ab" if i % 2 else "a") for i in range(100)]
    table = spark.createDataFrame(rows, "doc_id int, text string, tags string")
    sized, add = mx.plan_mix(table, lambda sizes: {"a": 500, "b": 500}, sources=F.split("tags", "(?!^)"))
    assert add(sized).agg(F.sum(F.col("size") * F.col("copies"))).first()[0] == 1000


def test_smaller_documents_fill_the_gap_that_a_long_one_leaves(spark):
    rows = [(1000 * s + i, "w " * (1000 if i == 0 else 10), f"s{s}") for s in range(8) for i in range(201)]
    table = spark.createDataFrame(rows, "doc_id int, text string, source string")
    sized, add = mx.plan_mix(table, lambda sizes: {s: n // 2 for s, n in sizes.items()})
    taken = add(sized).groupBy("key").agg(F.sum(F.col("size") * F.col("copies")).alias("words")).collect()
    assert [r.words for r in taken] == [1500] * 8
    assert add(table).groupBy("source").agg(F.sum(F.size(F.split(F.trim("text"), " ")) * F.col("copies")).alias("words")).where("words = 1500").count() == 8


def test_empty_table(spark):
    assert mx.mix_documents(spark.createDataFrame([], SCHEMA)).collect() == []


def test_names_of_any_form_and_thousands_of_sources(spark, tmp_path):
    names = ["a\nb", "a", "b", "a\\nb", "\n", "", "=", "-", None, "\\"] + [f"s{i}" for i in range(2500)]
    rows = [(10 * i + k, "w " * (k + 1), s) for i, s in enumerate(names) for k in range(3)]
    spark.createDataFrame(rows, "doc_id bigint, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    mixed = mx.document_mix(spark, str(tmp_path))
    assert mixed.dtypes == [("doc_id", "bigint"), ("size", "bigint"), ("source_size", "bigint"), ("target", "double"), ("taken", "bigint")]
    targets = mx.usual_targets({s: 6 for s in names})
    taken = {}
    for r in mixed.collect():
        source = names[r.doc_id // 10]
        assert (r["size"], r.source_size, r.target) == (r.doc_id % 10 + 1, 6, targets[source]) and r.taken in (0, r["size"], 2 * r["size"])
        taken.setdefault(source, []).append(r.taken)
    assert len(taken) == len(names) and all(len(t) == 3 and 0 <= targets[s] - sum(t) < 3 for s, t in taken.items())
