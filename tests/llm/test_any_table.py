"""Every operator on tables with columns named like its own, without rows, and with a long text."""

from __future__ import annotations

import pytest

from boxlog.llm import byte_pairs, exact_dedup, line_dedup, main_text, manifest, mixing, near_dedup, perplexity, quality_rules, secret_scan, source_audit, toxicity

NAMES = ["ids", "score", "found", "n_words", "kept", "_kinds", "_key", "_row", "_number", "_copies", "copies", "row", "size", "key", "draw", "dropped", "term", "root", "_id"]
SCHEMA = "doc_id bigint, text string, lang string, source string, " + ", ".join(f"{n} string" for n in NAMES)
ROWS = [(i, text, "en", "s", *NAMES) for i, text in enumerate([None, "", "one two three four five six", "some words " * 50_000])]

#: What each operator does to a table, and the columns that it replaces or drops.
OPERATORS = {
    "perplexity": (lambda docs: perplexity.keep_good(docs, docs.select("doc_id")), set()),
    "exact copies": (exact_dedup.drop_exact_duplicates, set()),
    "near copies": (near_dedup.drop_near_duplicates, set()),
    "lines": (line_dedup.drop_repeated_lines, set()),
    "mixing": (mixing.mix_documents, set()),
    "tokens": (lambda docs: byte_pairs.encode(docs, byte_pairs.read_tokenizer()), {"text", "ids"}),
    "decoded": (lambda docs: byte_pairs.decode(byte_pairs.encode(docs.withColumnRenamed("score", "x"), byte_pairs.read_tokenizer(), ids_col="score"), byte_pairs.read_tokenizer(), ids_col="score"), {"text", "score"}),
    "secrets": (secret_scan.find_secrets, {"text", "found"}),
    "rules": (quality_rules.apply_rules, {"text", "n_words", "kept"}),
    "main text": (lambda docs: main_text.extract(docs, html_col="text", name="found"), {"text", "found"}),
    "proofs": (lambda docs: manifest.prove(docs, leaf_col="source"), {"root"}),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_columns_named_like_those_of_the_operator(spark, name):
    apply, replaced = OPERATORS[name]
    docs = spark.createDataFrame(ROWS, SCHEMA)
    got = apply(docs)
    rows = got.collect()
    assert len(got.columns) == len(set(got.columns)) and rows
    for column in set(NAMES) - replaced:
        if column in got.columns:
            assert {r[column] for r in rows} == {column}
        else:
            assert name == "decoded" and column == "score"
    assert apply(docs.limit(0)).collect() == []


def test_scores_without_examples(spark, tmp_path):
    spark.createDataFrame(ROWS, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(2, 1, 0)], "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert [(r.score, r.predicted) for r in toxicity.document_toxicity(spark, str(tmp_path)).collect()] == [(0.0, 0)] * 4


def test_audit_ignores_other_columns(spark):
    assert source_audit.audit(spark.createDataFrame(ROWS, SCHEMA)).collect() == []
