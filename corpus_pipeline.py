"""From raw documents to tokens for training a language model, in stages.

Each stage works on all that the one before it kept, and is written as a table before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boxlog.llm import byte_pairs, exact_dedup, mixing, near_dedup, perplexity
from boxlog.llm.blocks import save


def good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that read unlike trusted text of their language."""
    return perplexity.keep_good(docs, perplexity.trusted_documents(spark, sf_dir))


def distinct_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group with equal text."""
    return exact_dedup.drop_exact_duplicates(docs)


def unlike_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_dedup.drop_near_duplicates(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents, some of them twice, so that the sources come near their targets."""
    return mixing.mix_documents(docs)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the text by its token ids."""
    return byte_pairs.encode(docs, byte_pairs.read_tokenizer())


STAGES = [
    ("good text", good_text),
    ("distinct text", distinct_text),
    ("unlike text", unlike_text),
    ("mixed sources", mixed_sources),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir), "corpus_" + name.replace(" ", "_"))
    return docs
