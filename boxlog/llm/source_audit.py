"""How the sources of a language differ in their words.

Every source of a language, and the language as a whole, gives each known term a share, smoothed so that rare terms
count for little.  Two sources differ by the sum of the differences of their shares; a source's own terms are those
with a larger share there than in the language.

Many terms have the same counts, and what counts alike ranks alike.  Terms are therefore grouped into cells by (count in
the source, count in the language).  Values are worked out per cell, cells with equal values are merged and ranked, and
only the few cells that reach the wanted ranks are expanded into their terms.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boxlog.llm.blocks import save, text_or_empty

#: So many documents of a language must have a term before it counts.
MIN_DOCS = 30
#: Ranks that are listed of a source's own terms.
TOP_TERMS = 50
#: What every term gets on top of its count.
ADDED = 5
SCALE = 1_000_000_000

#: Bytes that end a term become spaces, A to Z become lower case; everything beyond ASCII belongs to terms.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))
_BYTES_AT_ONCE = 4_000_000
_TERMS_AT_ONCE = 400_000
#: Terms and sources whose shares are compared in one step.
TERMS, SOURCES = 4096, 256


def _terms(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text, a very long one in parts."""
    text, start = text.translate(_FOLD), 0
    while len(text) - start > _BYTES_AT_ONCE and (end := text.find(b" ", start + _BYTES_AT_ONCE)) > 0:
        yield text[start:end].split()
        start = end
    yield text[start:].split()


def term_counts(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Per ``lang``, ``source`` and ``term``: its occurrences ``n`` and the documents ``n_docs`` that have it.

    A row with a null term counts the documents of the source, so that a source without terms has a row, too.  Null
    texts, languages and sources count as empty.
    """
    rows = docs.select(*(text_or_empty(c).cast("binary") for c in (lang_col, source_col, text_col)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict = defaultdict(lambda: (Counter(), Counter()))

        def part() -> pa.RecordBatch:
            lines = [(*group, term, n[term], n_docs) for group, (n, docs) in found.items() for term, n_docs in docs.items()]
            found.clear()
            columns = list(zip(*lines)) or [()] * 5
            texts = [pa.array(c, pa.binary()).view(pa.string()) for c in columns[:3]]
            return pa.RecordBatch.from_arrays([*texts, *(pa.array(c, pa.int64()) for c in columns[3:])], names=["lang", "source", "term", "n", "n_docs"])

        for batch in batches:
            for lang, source, text in zip(*(c.to_pylist() for c in batch.columns[:2]), batch.column(2)):
                n, n_docs = found[lang, source]
                seen = {None}
                for terms in _terms(text.as_py()):
                    n.update(terms)
                    seen.update(terms)
                n_docs.update(seen)
                if sum(len(d) for _, d in found.values()) > _TERMS_AT_ONCE:
                    yield part()
        yield part()

    counted = rows.mapInArrow(count, "lang string, source string, term string, n bigint, n_docs bigint")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))


def _share(n: str, total: str) -> Column:
    """The smoothed share of a term in billionths, from whole numbers alone; ``terms`` holds the known terms."""
    return F.expr(f"1 + cast({SCALE} as decimal(10, 0)) * cast({n} + {ADDED} as decimal(20, 0)) div cast({total} + {ADDED} * terms as decimal(20, 0))")


def _known(counts: DataFrame, min_docs: int) -> tuple[DataFrame, DataFrame]:
    """The counts of known terms with their count in the whole language, and all sources with their totals."""
    terms = counts.where(F.col("term").isNotNull())
    known = terms.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("n_docs").alias("n_docs")).where(F.col("n_docs") >= min_docs).drop("n_docs")
    held = save(terms.drop("n_docs").join(known, ["lang", "term"]), "audit_terms")
    langs = held.groupBy("lang").agg(F.count_distinct("term").alias("terms"), F.sum("n").alias("lang_total"))
    totals = held.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = counts.where(F.col("term").isNull()).select("lang", "source").join(langs, "lang", "left").join(totals, ["lang", "source"], "left")
    return held, save(sources.na.fill(0), "audit_sources")


def _own_terms(held: DataFrame, sources: DataFrame, top: int) -> DataFrame:
    """The terms with a larger share in a source than in its language, by cells of equal counts."""
    source = ["lang", "source"]
    cells = held.groupBy(*source, "n", "lang_n").agg(F.count("*").alias("held")).join(sources, source)
    cells = cells.withColumn("value", _share("n", "total") - _share("lang_n", "lang_total")).where("value > 0").select(*source, "n", "lang_n", "held", "value")
    # A value has a term at least, so that no more values than wanted ranks can matter.
    falling = Window.partitionBy(*source).orderBy(F.desc("value"))
    values = cells.groupBy(*source, "value").agg(F.sum("held").alias("held")).withColumn("place", F.row_number().over(falling)).where(F.col("place") <= top)
    values = values.withColumn("before", F.sum("held").over(falling.rowsBetween(Window.unboundedPreceding, 0)) - F.col("held")).where(F.col("before") < top)
    chosen = cells.join(values.select(*source, "value", "before"), [*source, "value"])
    equal = Window.partitionBy(*source, "value").orderBy("term")
    terms = held.join(chosen.drop("held"), [*source, "n", "lang_n"]).withColumn("place", F.row_number().over(equal)).where(F.col("place") <= top)
    rank = (F.col("before") + F.col("place")).cast("int")
    return terms.where(rank <= top).select(*source, F.lit("term").alias("part"), F.col("term").alias("item"), "value", rank.alias("rank"))


def _source_pairs(held: DataFrame, sources: DataFrame) -> DataFrame:
    """The difference of every two sources of a language.

    A task compares a block of terms and at most two blocks of sources as one table of shares, and returns a sum for every
    two of these sources; no row is made per term and pair.  These sums are what the terms that occur there add to the
    difference that two sources would have without any terms.
    """
    numbered = sources.withColumn("number", F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1)
    numbered = numbered.withColumn("tiles", F.ceil(F.count("*").over(Window.partitionBy("lang")) / SOURCES).cast("int"))
    numbered = numbered.withColumn("blocks", F.greatest(F.ceil(F.col("terms") / TERMS), F.lit(1)).cast("int"))
    absent = F.when(F.col("terms") > 0, _share("0", "total")).otherwise(0).alias("share")
    numbered = save(numbered.select("*", absent), "audit_numbers")
    shares = held.join(numbered.drop("share"), ["lang", "source"]).select(
        "lang", "number", "tiles", "term", _share("n", "total").alias("share"), F.pmod(F.xxhash64("term"), "blocks").cast("int").alias("block"))
    # One row without a term brings the share of all terms that a source lacks.
    fill = numbered.select("lang", "number", "tiles", F.lit(None).cast("string").alias("term"), "share", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    tile, other = F.floor(F.col("number") / SOURCES).cast("int"), F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other")
    rows = shares.unionByName(fill).select("lang", "block", "number", "term", "share", tile.alias("tile"), other)
    rows = rows.withColumn("low", F.least("tile", "other")).withColumn("high", F.greatest("tile", "other")).drop("tile", "other")

    def compare(table: pa.Table) -> pa.Table:
        number, share = table["number"].to_numpy(), table["share"].to_numpy()
        low, high = table["low"][0].as_py(), table["high"][0].as_py()
        terms = pc.dictionary_encode(table["term"].combine_chunks())
        is_fill = terms.indices.is_null().to_numpy(zero_copy_only=False)
        names, column = np.unique(number, return_inverse=True)
        usual = np.zeros(len(names), np.int64)
        usual[column[is_fill]] = share[is_fill]
        shares = np.tile(usual[:, None], (1, len(terms.dictionary)))
        shares[column[~is_fill], terms.indices.drop_null().to_numpy()] = share[~is_fill]
        pairs: list[tuple[int, int, int]] = []
        for i, a in enumerate(names):
            # In a step on two blocks of sources, pairs within one of them are left to that block's own step.
            others = np.flatnonzero((names > a) & ((names // SOURCES == high) & (a // SOURCES == low)))
            sums = np.abs(shares[others] - shares[i]).sum(axis=1) - shares.shape[1] * np.abs(usual[others] - usual[i])
            pairs.extend(zip([int(a)] * len(others), names[others].tolist(), sums.tolist()))
        a, b, value = zip(*pairs) if pairs else ((), (), ())
        lang = pa.array([table["lang"][0].as_py()] * len(pairs), pa.string())
        return pa.table({"lang": lang, "a": pa.array(a, pa.int32()), "b": pa.array(b, pa.int32()), "value": pa.array(value, pa.int64())})

    sums = rows.groupBy("lang", "block", "low", "high").applyInArrow(compare, "lang string, a int, b int, value bigint")
    pairs = sums.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    both = pairs.select("lang", F.inline(F.array(F.struct("a", "b", "value"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"), "value"))))
    named = both.join(numbered.select("lang", "terms", F.col("number").alias("a"), "source", F.col("share").alias("absent")), ["lang", "a"]).join(
        numbered.select("lang", F.col("number").alias("b"), F.col("source").alias("item"), "share"), ["lang", "b"])
    named = named.withColumn("value", F.col("value") + F.col("terms") * F.abs(F.col("absent") - F.col("share")))
    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return named.select("lang", "source", F.lit("pair").alias("part"), "item", "value", place.alias("rank"))


def audit(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
          min_docs: int = MIN_DOCS, top: int = TOP_TERMS) -> DataFrame:
    """Rows of ``lang, source, part, item, value, rank``.

    Part ``pair`` ranks the other sources of the language by how much they differ; part ``term`` lists the ``top`` terms
    that a source has more of than its language.  Equal values are ranked by the item, in UTF-8 order.  A term counts
    if ``min_docs`` documents of the language have it; where none has, sources differ by 0.  Repeated rows count as
    documents of their own.  Null texts, languages and sources count as empty.
    """
    held, sources = _known(save(term_counts(docs, text_col, lang_col, source_col), "audit_counts"), min_docs)
    return _source_pairs(held, sources).unionByName(_own_terms(held, sources, top))


def document_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the sources of all documents differ, by language."""
    return audit(spark.read.parquet(f"{tables_dir}/documents.parquet"))
