"""Rules on the form of a text, judged per document and per host.

A host whose documents fail a rule too often is rejected as a whole.  A host with few documents says little, so
its failure rate is drawn towards the usual one: the hosts' rates give a beta prior for each rule, and a host is
judged by its posterior mean.  Everything is a DataFrame expression; a document's measures are found in its row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boxlog.llm.blocks import WHITE, save, text_or_empty, words

#: Words in a window that counts as repeated.
WINDOW = 8
#: A host is rejected when a rule's expected failure rate there is above this share.
HOST_LIMIT = 0.5
#: What makes a document fail, by rule.  The first two reject the document itself; all of them count for its host.
RULES = {
    "short": "n_words < 20",
    "repetitive": "100 * n_repeat_words > 30 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "copied_lines": "n_dup_lines > n_words / 20",
}
OWN_RULES = ("short", "repetitive")
#: The columns that judging documents adds.
ADDED = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "host_rejected", "kept")


def _once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that later expressions can use many times while they are computed once."""
    row = F.struct(*(c.alias(name) for name, c in columns.items()))
    return df.select("*", F.inline(F.array(row)))


def text_measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace the text by its measures, all bigint.  Null and blank texts have zero of everything.

    ``n_words``; ``word_chars``, the characters in words; ``n_symbols``, how many of ``#*$%&|<>``;
    ``n_dup_lines``, the lines with a word that equal an earlier one; ``n_repeat_words``, the words in windows of
    eight that occur twice or more.  Windows are compared by 64-bit hashes.
    """
    text = text_or_empty(text_col)
    df = _once(
        docs, _words=words(text_col), n_symbols=F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("bigint"),
        _lines=F.filter(F.split(text, "\n", -1), lambda line: F.btrim(line, F.lit(WHITE)) != "")).drop(text_col)
    df = _once(
        df, n_words=F.size("_words").cast("bigint"), word_chars=F.length(F.array_join("_words", "")).cast("bigint"),
        n_dup_lines=(F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint"),
        _hashes=F.transform("_words", lambda w: F.xxhash64(w))).drop("_words", "_lines")
    # Sorted by hash, equal windows are neighbours.
    df = _once(df, _windows=F.when(F.size("_hashes") > WINDOW, F.transform(
        F.sequence(F.lit(1), F.size("_hashes") - WINDOW + 1), lambda i: F.xxhash64(F.slice("_hashes", i, WINDOW))))).drop("_hashes")
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    df = _once(df, _sorted=F.when(repeats, F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))).drop("_windows")
    none = F.array(F.lit(None).cast("struct<h:bigint,i:int>"))
    rest = F.size("_sorted") - 1
    before = F.zip_with("_sorted", F.concat(none, F.slice("_sorted", 1, rest)),
                        lambda a, b: F.struct(a.h.alias("h"), a.i.alias("i"), a.h.eqNullSafe(b.h).alias("twice")))
    places = F.zip_with(before, F.concat(F.slice("_sorted", 2, rest), none),
                        lambda a, b: F.when(a.twice | a.h.eqNullSafe(b.h), a.i))
    df = _once(df, _places=F.when(F.col("_sorted").isNotNull(), F.sort_array(F.filter(places, lambda i: i.isNotNull())))).drop("_sorted")
    # In order of place, each window adds the words up to the next one.
    following = F.concat(F.slice("_places", 2, F.size("_places") - 1), F.array(F.lit(None).cast("int")))
    added = F.zip_with("_places", following, lambda a, b: F.coalesce(F.least(b - a, F.lit(WINDOW)), F.lit(WINDOW)))
    covered = F.aggregate(added, F.lit(0).cast("bigint"), lambda total, n: total + n)
    return df.withColumn("n_repeat_words", F.when(F.col("_places").isNotNull(), covered).otherwise(F.lit(0).cast("bigint"))).drop("_places")


def host_verdicts(measured: DataFrame, host_col: str, limit: float = HOST_LIMIT) -> DataFrame:
    """Per host and rule: documents, failures, the expected failure rate and whether it is above ``limit``.

    A null host is a host like any other.
    """
    rule = F.explode(F.map_from_arrays(F.array(*map(F.lit, RULES)), F.array(*(F.expr(x).cast("int") for x in RULES.values()))))
    hosts = measured.select(F.col(host_col).alias("host"), rule.alias("rule", "failed")).groupBy("host", "rule").agg(
        F.count("*").alias("n_docs"), F.sum("failed").alias("n_failed"))
    total, share = F.sum("n_docs"), F.sum("n_failed") / F.sum("n_docs")
    rate = F.col("n_failed") / F.col("n_docs")
    # Spread of the hosts' rates beyond what chance gives, by moments.
    usual = hosts.groupBy("rule").agg(
        share.alias("mean"), (F.sum(rate * F.col("n_failed")) / total - share * share).alias("spread"), (F.count("*") / total).alias("chance"))
    noise = F.col("mean") * (1 - F.col("mean"))
    between = F.greatest(F.col("spread") - noise * F.col("chance"), noise / 1e6)
    usual = usual.select("rule", "mean", F.when(noise > 0, F.greatest(noise / between - 1, F.lit(1.0))).otherwise(1.0).alias("weight"))
    expected = (F.col("n_failed") + F.col("mean") * F.col("weight")) / (F.col("n_docs") + F.col("weight"))
    return hosts.join(usual, "rule").select("host", "rule", "n_docs", "n_failed", expected.alias("expected_rate"), (expected > limit).alias("rejected"))


def apply_rules(docs: DataFrame, text_col: str = "text", host_col: str = "source", limit: float = HOST_LIMIT) -> DataFrame:
    """Judge every document: its measures, ``base_failed``, ``host_rejected`` and ``kept``.

    All columns but the text stay; those named like a new one are replaced.  A document is kept unless it fails a rule of its own or its host is rejected.
    """
    measured = save(text_measures(docs.drop(*ADDED), text_col), "quality_rules")
    rejected = host_verdicts(measured, host_col, limit).groupBy("host").agg(F.bool_or("rejected").alias("host_rejected"))
    judged = measured.join(rejected, measured[host_col].eqNullSafe(rejected.host), "left").drop("host")
    failed = F.expr(" or ".join(f"({RULES[r]})" for r in OWN_RULES))
    return judged.withColumn("base_failed", failed).withColumn("kept", ~failed & ~F.col("host_rejected"))


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge all documents by the rules, with their source as the host."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "source", "text")
    return apply_rules(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "host_rejected")
