"""A quality classifier: perplexity under a Kneser-Ney model of character n-grams, learned from trusted text.

The n-grams of all trusted texts are counted, and modified Kneser-Ney smoothing is worked out by joins of the count
tables: n-grams with the totals of their histories and with the next shorter model.  The tables have no bound; they
grow with the trusted text.

The model is stored as one number for each n-gram, so that a text's log probability is the sum of the numbers of all
n-grams in it.  That turns scoring into a join by n-gram.  The most frequent ones are looked up where the text is; the
others are listed once for every block of texts, joined with the table of all n-grams, and added up by text.  A small filter
keeps out nearly all that the model doesn't hold; the join removes the rest.

A text's perplexity is per character.  Short texts say little, so each text is scored as if it went on for
:data:`PRIOR` characters of the usual kind.  A document is rejected when it is above the level that nearly all
trusted documents of its language stay below.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boxlog.llm.blocks import FILTER_TEXTS, mix, save, spans, text_or_empty
from boxlog.session import settings

#: Characters in the longest n-grams.
ORDER = 4
#: Places in the table of frequent n-grams that every task has; a quarter of them is used.
SLOTS = 1 << 21
PRIOR = 100
#: Share of the trusted documents of a language that must pass.
QUANTILE = 0.999
#: One in so many trusted documents isn't learned from but sets the levels, as text that the model knows looks too good.
HELD_BACK = 5
#: Levels found from n documents are higher by this over the root of n, because few documents don't show the rare cases.
SLACK = 0.5
#: Characters that are worked on at once.  Longer texts are cut; each part sees the start of the next one.
BLOCK = 1_000_000
#: Words of 64 bits in the filter that tells which n-grams the model may hold.
FILTER = 1 << 21
#: Mark the edges of a text; control characters in the text itself up to END count as OTHER.
OTHER, START, END = 1, 2, 3

_TIMES = np.random.default_rng(7).integers(0, 1 << 63, ORDER, np.uint64) * np.uint64(2) + np.uint64(1)


def _blocks(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of code points with edges, the number of the text that each belongs to, and how many follow in it.

    A part of a long text ends with the first characters of the next part, from which no n-gram starts (none follow).
    """
    parts = [(i, k, min(k + BLOCK + ORDER - 1, len(t) + 2)) for i, t in enumerate(texts) for k in range(0, len(t) + 2, BLOCK)]
    for low, high in spans([end - k for _, k, end in parts], BLOCK):
        block = parts[low:high]
        lengths = np.array([end - k for _, k, end in block])
        ends = np.cumsum(lengths)
        text = "".join(" " * (k == 0) + texts[i][max(k - 1, 0):end - 1] + " " * (end == len(texts[i]) + 2) for i, k, end in block)
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        codes = np.where(codes <= END, np.uint32(OTHER), codes)
        codes[(ends - lengths)[[k == 0 for _, k, _ in block]]] = START
        codes[(ends - 1)[[end == len(texts[i]) + 2 for i, _, end in block]]] = END
        place = np.arange(len(codes))
        room = np.where(place - np.repeat(ends - lengths, lengths) < BLOCK, np.repeat(ends, lengths) - place, 0)
        yield codes, np.repeat([i for i, _, _ in block], lengths), room


def _grams(codes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For each length, the hashes of the n-grams that start at each place."""
    hashes = np.zeros(len(codes), np.uint64)
    for n in range(1, min(ORDER, len(codes)) + 1):
        hashes = hashes[:len(codes) - n + 1] + codes[n - 1:] * _TIMES[n - 1]
        yield n, hashes


def _strings(codes: np.ndarray, at: np.ndarray, n: int) -> list[str]:
    return np.ascontiguousarray(codes[at[:, None] + np.arange(n)]).view(f"<U{n}").ravel().tolist()


def count_grams(texts: DataFrame) -> DataFrame:
    """How often each n-gram of the longest kind, and each shorter one at the start of a text, is in ``texts``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for codes, _, room in _blocks(batch.column(0).to_pylist()):
                for n, hashes in _grams(codes):
                    at = np.flatnonzero((room[:len(hashes)] >= n) & ((codes[:len(hashes)] == START) | (n == ORDER)))
                    if n > 1 and len(at):
                        _, first, times = np.unique(hashes[at], return_index=True, return_counts=True)
                        yield pa.RecordBatch.from_arrays([pa.array(_strings(codes, at[first], n), pa.string()), pa.array(times, pa.int64())], names=["gram", "seen"])

    return texts.mapInArrow(count, "gram string, seen bigint").groupBy("gram").agg(F.sum("seen").alias("seen"))


def _discounts(counts: DataFrame) -> Column:
    """What modified Kneser-Ney takes off a count of 1, 2, and 3 or more, from how many counts are 1, 2, 3 and 4.

    Where there are too few counts to tell, it takes off a half.
    """
    n1, n2, n3, n4 = counts.agg(*(F.count_if(F.col("n") == k) for k in (1, 2, 3, 4))).first()
    usual = n1 / (n1 + 2 * n2) if n1 and n2 else 0.0
    off = [k - (k + 1) * usual * high / low if low and usual else 0.5 for k, low, high in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
    one, two, more = (min(max(x, 0.05), k - 0.05) for k, x in enumerate(off, 1))
    return F.when(F.col("n") == 1, one).when(F.col("n") == 2, two).otherwise(more)


@dataclass(frozen=True)
class Model:
    """``values`` has a number for each n-gram; ``unseen`` is the log probability of a character never seen."""

    values: DataFrame
    unseen: float


def train(texts: DataFrame) -> Model:
    """Learn from all ``texts``, a DataFrame of one text column without nulls.

    An n-gram's value is what it adds to the log probability that the shorter model gives to its last character,
    and the weight that it leaves to shorter n-grams as the history of the next one.  Without any text, no
    character is a surprise.
    """
    with settings(texts.sparkSession, FILTER_TEXTS):
        counted = save(count_grams(texts), "perplexity")
    levels = {ORDER: counted.where(F.length("gram") == ORDER).withColumn("n", F.col("seen"))}
    for k in range(ORDER - 1, 0, -1):  # shorter n-grams count by the different characters before them
        longer = levels[k + 1].groupBy(F.substring("gram", 2, k).alias("gram")).agg(F.sum("seen").alias("seen"), F.count("*").alias("n"))
        levels[k] = save(longer.unionByName(counted.where(F.length("gram") == k).withColumn("n", F.col("seen"))), "perplexity")
    single = levels[1].withColumn("off", _discounts(levels[1]))
    total, off, kinds = single.agg(F.sum("n"), F.sum("off"), F.count("*")).first()
    unseen = off / total / (kinds + 1) if total else 1.0
    shorter = single.select("gram", "seen", ((F.col("n") - F.col("off")) / F.lit(total or 1) + unseen).alias("p"))
    values = [shorter.select("gram", "seen", F.log(F.col("p") / unseen).alias("value"))]
    for k in range(2, ORDER + 1):
        counts = levels[k].withColumn("off", _discounts(levels[k])).withColumn("history", F.substring("gram", 1, k - 1))
        totals = counts.groupBy("history").agg(F.sum("n").alias("total"), (F.sum("off") / F.sum("n")).alias("rest"), F.sum("seen").alias("followed"))
        below = shorter.select(F.col("gram").alias("suffix"), F.col("p").alias("q"))
        joined = counts.join(totals, "history").join(below, F.substring("gram", 2, k - 1) == F.col("suffix"))
        joined = save(joined.withColumn("p", (F.col("n") - F.col("off")) / F.col("total") + F.col("rest") * F.col("q")).select("gram", "seen", "p", "q", "rest"), "perplexity")
        values += [joined.select("gram", "seen", F.log(F.col("p") / F.col("rest") / F.col("q")).alias("value")),
                   totals.select(F.col("history").alias("gram"), F.col("followed").alias("seen"), F.log("rest").alias("value"))]
        shorter = joined
    every = values[0]
    for more in values[1:]:
        every = every.unionByName(more)
    return Model(save(every.groupBy("gram").agg(F.sum("value").alias("value"), F.max("seen").alias("seen")), "perplexity"), float(np.log(unseen)))


def _slots(hashes: np.ndarray, slots: int) -> np.ndarray:
    return ((hashes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(40)).astype(np.int64) % slots


def _hashes(grams: list[str]) -> np.ndarray:
    """The hashes of n-grams, as :func:`_grams` finds them in texts."""
    codes = np.array(grams, f"<U{ORDER}").view(np.uint32).reshape(-1, ORDER)
    return (codes * _TIMES).sum(1, dtype=np.uint64)


def _bits(hashes: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The word of the filter that an n-gram belongs to, and its three bits there."""
    mixed = mix(hashes)
    one = np.uint64(1)
    bits = [one << (mixed >> np.uint64(shift) & np.uint64(63)) for shift in (0, 6, 12)]
    return (mixed >> np.uint64(20)).astype(np.int64) % words, bits[0] | bits[1] | bits[2]


def _held(model: Model, words: int) -> np.ndarray:
    """A filter that all n-grams of the model pass and few others.  Its size is fixed; a larger model lets more others pass."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                word, bits = _bits(_hashes(batch.column(0).to_pylist()), words)
                yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(bits.view(np.int64))], names=["word", "bits"])

    rows = model.values.select("gram").mapInArrow(mark, "word bigint, bits bigint").groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    held = np.zeros(words, np.uint64)
    held[rows["word"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return held


def _frequent(model: Model, slots: int) -> tuple[np.ndarray, np.ndarray]:
    """A table of the most frequent n-grams by hash; where two meet, the more frequent one stays."""
    rows = model.values.orderBy(F.desc("seen"), "gram").limit(slots // 4).select("gram", "value").toArrow()
    table, values = np.zeros(slots, np.uint64), np.zeros(slots, np.float32)
    if len(rows):
        hashes = _hashes(rows["gram"].to_pylist())
        at, first = np.unique(_slots(hashes, slots), return_index=True)
        table[at], values[at] = hashes[first], rows["value"].to_numpy()[first]
    return table, values


def add_surprise(docs: DataFrame, model: Model, text_col: str = "text", slots: int = SLOTS) -> DataFrame:
    """Replace the text by ``total``, its negative log probability, and ``length``, the characters it is made of.

    The length counts the end of the text as a character.  It is 0 for null and empty texts, and so is their total.
    """
    shared = docs.sparkSession.sparkContext.broadcast((*_frequent(model, slots), _held(model, FILTER), model.unseen))
    others = [c for c in docs.columns if c != text_col]
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in others)).alias("row"), F.monotonically_increasing_id().alias("mark"), text_or_empty(F.col(text_col)).alias("text"))
    kind = rows.schema["row"].dataType
    names = ["row", "mark", "total", "length", "gram", "marks", "times"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, values, held, unseen = shared.value
        for batch in batches:
            marks, texts = batch.column(1).to_numpy(), batch.column(2).to_pylist()
            total, length = np.zeros(len(texts)), np.zeros(len(texts), np.int64)
            for codes, owner, room in _blocks(texts):
                length += np.bincount(owner[(codes != START) & (room > 0)], minlength=len(texts))
                for n, hashes in _grams(codes):
                    at = _slots(hashes, len(table))
                    known, inside = table[at] == hashes, room[:len(hashes)] >= n
                    total -= np.bincount(owner[:len(hashes)], np.where(known & inside, values[at], 0), len(texts))
                    rest = np.flatnonzero(inside & ~known)
                    word, bits = _bits(hashes[rest], len(held))
                    rest = rest[held[word] & bits == bits]
                    if len(rest):
                        yield _posted(batch.schema.field("row").type, codes, n, hashes, owner, rest, marks)
            total -= unseen * length
            blank = np.array([not t for t in texts], bool)
            total[blank], length[blank] = 0, 0
            none = [pa.nulls(len(texts), t) for t in (pa.string(), pa.list_(pa.int64()), pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(total), pa.array(length), *none], names=names)

    def _posted(row: pa.DataType, codes: np.ndarray, n: int, hashes: np.ndarray, owner: np.ndarray, rest: np.ndarray, marks: np.ndarray) -> pa.RecordBatch:
        """A row for each n-gram at the places ``rest``, with the texts that hold it and how often."""
        rest = rest[np.lexsort((owner[rest], hashes[rest]))]
        new_gram = np.concatenate([[True], hashes[rest[1:]] != hashes[rest[:-1]]])
        new = np.flatnonzero(new_gram | np.concatenate([[True], owner[rest[1:]] != owner[rest[:-1]]]))
        first = np.flatnonzero(new_gram)
        offsets = pa.array(np.append(np.searchsorted(new, first), len(new)).astype(np.int32))
        held = [pa.ListArray.from_arrays(offsets, pa.array(x)) for x in (marks[owner[rest[new]]], np.diff(np.append(new, len(rest))))]
        none = [pa.nulls(len(first), t) for t in (row, pa.int64(), pa.float64(), pa.int64())]
        return pa.RecordBatch.from_arrays([*none, pa.array(_strings(codes, rest[first], n), pa.string()), *held], names=names)

    schema = f"row {kind.simpleString()}, mark bigint, total double, length bigint, gram string, marks array<bigint>, times array<bigint>"
    scored = save(rows.mapInArrow(score, schema), "perplexity")
    found = scored.where("gram is not null").join(model.values.select("gram", "value"), "gram")
    added = found.select("value", F.inline(F.arrays_zip("marks", "times"))).groupBy(F.col("marks").alias("_mark")).agg(
        F.sum(F.col("value") * F.col("times")).alias("more"))
    texts = scored.where("gram is null").join(added, F.col("mark") == F.col("_mark"), "left")
    total = F.when(F.col("length") > 0, F.col("total") - F.coalesce("more", F.lit(0.0))).otherwise(F.lit(0.0))
    return texts.select("row.*", total.alias("total"), "length")


def levels(scored: DataFrame, trusted: DataFrame, id_col: str = "doc_id", lang_col: str = "lang", quantile: float = QUANTILE) -> DataFrame:
    """Per language, the surprise that the share ``quantile`` of its trusted documents stays below, and :data:`SLACK`.

    A null language stands for all of them.

    ``scored`` needs ids, languages and ``surprise``; ``trusted`` has ids.
    """
    good = scored.join(trusted.select(id_col).distinct(), id_col, "left_semi")
    level = (F.percentile_approx("surprise", quantile, 10_000) + SLACK / F.sqrt(F.count("surprise"))).alias("level")
    return good.where(F.col(lang_col).isNotNull()).groupBy(F.col(lang_col).alias("_lang")).agg(level).unionByName(
        good.agg(level).select(F.lit(None).cast(scored.schema[lang_col].dataType).alias("_lang"), "level"))


def judge(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", slots: int = SLOTS) -> DataFrame:
    """Per document: id, language, ``content`` (a hash of the text), ``surprise``, the ``level`` of its language and ``kept``.

    The model is learned from four fifths of the documents whose ids are in ``trusted``; the others set the levels.  Null and empty texts count as usual text
    and are kept.  Documents without a language, or of one that no trusted document has, are held to the level of
    all trusted documents.  Without any of these there is no level, and everything passes.
    """
    good = trusted.select(id_col)
    back = F.pmod(F.xxhash64(id_col), F.lit(HELD_BACK)) == 0
    model = train(docs.where(F.col(text_col).isNotNull()).join(good.where(~back), id_col, "left_semi").select(text_col))
    good = good.where(back).distinct()
    rows = docs.select(id_col, lang_col, F.xxhash64(text_col).alias("content"), text_col)
    scored = save(add_surprise(rows, model, text_col, slots), "perplexity")
    total, length = scored.join(good, id_col, "left_semi").agg(F.sum("total"), F.sum("length")).first()
    usual = total / length if length else 0.0
    scored = scored.withColumn("surprise", (F.col("total") + PRIOR * usual) / (F.col("length") + PRIOR)).drop("total", "length")
    level = save(levels(scored, good, id_col, lang_col), "perplexity")
    overall = level.where("_lang is null").first()["level"]
    by_language = level.where("_lang is not null").withColumnRenamed("level", "_level")
    joined = scored.join(by_language, scored[lang_col] == by_language["_lang"], "left")
    joined = joined.withColumn("level", F.coalesce("_level", F.lit(overall).cast("double"))).drop("_lang", "_level")
    return joined.withColumn("kept", F.coalesce(F.col("surprise") <= F.col("level"), F.lit(True)))


def classify(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", slots: int = SLOTS) -> DataFrame:
    """Per document: id, language, ``perplexity``, the ``threshold`` of its language and ``kept``, as :func:`judge` finds.

    Rows that repeat an id are scored each by its own text.
    """
    return judge(docs, trusted, id_col, text_col, lang_col, slots).select(
        id_col, lang_col, F.exp("surprise").alias("perplexity"), F.exp("level").alias("threshold"), "kept")


def keep_good(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The documents that :func:`judge` keeps, with all their columns."""
    bad = judge(docs, trusted, id_col, text_col, lang_col).where(~F.col("kept")).select(
        F.col(id_col).alias("_id"), F.col("content").alias("_content")).distinct()
    return docs.join(bad, docs[id_col].eqNullSafe(bad["_id"]) & (F.xxhash64(docs[text_col]) == bad["_content"]), "left_anti")


def trusted_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ids of the documents labelled as good text."""
    return spark.read.parquet(f"{tables_dir}/labels.parquet").where("quality = 1").select("doc_id")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify all documents by their perplexity, learned from those labelled as good text."""
    return classify(spark.read.parquet(f"{tables_dir}/documents.parquet"), trusted_documents(spark, tables_dir))
