"""Toxicity scores from a small convolutional network over hashed words.

Words become 16 numbers each by two hashes, of the word and of its first characters, which its other forms share.  Filters of one to three words slide over the whole text, each keeps its
largest response, and a logistic unit weighs these.  Training runs in numpy on a bounded sample of labelled
documents.  All other labelled documents set the score so that 0.5 is the best single threshold, and a threshold for
each language.  Scoring reads every word of every text and nothing but the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boxlog.llm.blocks import list_array, lower_words, save, spans, text_lengths, text_or_empty

BUCKETS, SIZE, FILTERS, WIDTHS = 1 << 16, 16, 8, (1, 2, 3)
#: Documents of each label that the network learns from, at most.
SAMPLE = 3000
BLOCK = 500_000
#: First characters of a word that have a vector of their own.
STEM = 4
#: Documents of each label that a language needs for a threshold of its own, and score bins for each unit of the logit.
LEAST, BINS = 20, 50
_EACH = FILTERS * len(WIDTHS)


@dataclass
class Network:
    """Word vectors, the filters' weights by place (zero beyond a filter's width), and the last unit."""

    words: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    offset: float

    def responses(self) -> np.ndarray:
        """What each word adds to each filter at each place; word 0 is the space between texts and adds nothing."""
        return np.einsum("vd,kdf->kvf", self.words, self.filters, optimize=True)


def _buckets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Two buckets for each word, and each text's number of words."""
    found, counts = lower_words(texts)
    both = np.stack([found, lower_words(texts, STEM)[0] ^ np.uint64(1)], 1)
    return (both % np.uint64(BUCKETS - 1)).astype(np.int32) + 1, counts


def _slide(table: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The filters' responses at every word; ``words`` ends with two zeros."""
    n = len(words) - 2
    out = np.zeros((n, _EACH), np.float32)
    for k, width in enumerate((_EACH, _EACH - FILTERS, _EACH - 2 * FILTERS)):  # wider filters stand last
        for half in (0, 1):
            out[:, _EACH - width:] += table[k][words[k:n + k, half], _EACH - width:]
    return out


def fit(texts: list[np.ndarray], toxic: np.ndarray, rounds: int = 12, seed: int = 1) -> Network:
    """Train by gradient steps on batches of 64 texts, given as word buckets."""
    rng = np.random.default_rng(seed)
    net = Network(rng.normal(0, 0.3, (BUCKETS, SIZE)).astype(np.float32), rng.normal(0, 0.3, (3, SIZE, _EACH)).astype(np.float32),
                  np.zeros(_EACH, np.float32), rng.normal(0, 0.3, _EACH).astype(np.float32), 0.0)
    net.words[0] = 0
    allowed = np.array([[k < w for w in WIDTHS for _ in range(FILTERS)] for k in range(3)])[:, None, :]
    net.filters *= allowed
    square = [np.full_like(x, 1e-3) for x in (net.words, net.filters, net.bias, net.weights)] + [np.array(1e-3)]
    for _ in range(rounds):
        order = rng.permutation(len(texts))
        for low in range(0, len(order), 64):
            batch, table = order[low:low + 64], net.responses()
            top, place = np.zeros((len(batch), _EACH), np.float32), np.zeros((len(batch), _EACH, 3, 2), np.int32)
            for i, t in enumerate(batch):
                words = np.concatenate([texts[t], np.zeros((3, 2), np.int32)])
                found = _slide(table, words)
                at = found.argmax(0)
                top[i] = found[at, np.arange(_EACH)]
                place[i] = words[at[:, None] + np.arange(3)]
            active = np.maximum(top + net.bias, 0)
            wrong = (1 / (1 + np.exp(-np.clip(active @ net.weights + net.offset, -30, 30))) - toxic[batch]) / len(batch)
            back = wrong[:, None] * net.weights * (active > 0)  # into each filter's best place
            g_filters, g_words = np.zeros_like(net.filters), np.zeros_like(net.words)
            for k in range(3):
                vectors = net.words[place[:, :, k]].sum(2)
                g_filters[k] = np.einsum("bf,bfd->df", back, vectors)
                np.add.at(g_words, place[:, :, k], (back[:, :, None] * net.filters[k].T)[:, :, None])
            g_words[0] = 0
            steps = (g_words, g_filters * allowed + 1e-5 * net.filters, back.sum(0), active.T @ wrong + 1e-4 * net.weights, wrong.sum())
            for s, g in zip(square, steps):
                s += g * g
            for x, g, s in zip((net.words, net.filters, net.bias, net.weights), steps, square):
                x -= 0.05 * g / np.sqrt(s)
            net.offset -= 0.05 * float(steps[4] / np.sqrt(square[4]))
    return net


def logits(net: Network, table: np.ndarray, words: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The network's output for texts whose words follow each other."""
    gap = 3  # no filter reaches from one text into the next
    starts = np.cumsum(counts + gap) - counts - gap
    spaced = np.zeros((int((counts + gap).sum()) + 2, 2), np.int32)
    spaced[np.arange(len(words)) + np.repeat(np.arange(len(counts)) * gap, counts)] = words
    edges = np.stack([starts, starts + counts + 1], 1).ravel()
    top = np.maximum.reduceat(_slide(table, spaced), edges)[::2]
    return np.maximum(top + net.bias, 0) @ net.weights + net.offset


def _best(scores: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> float:
    """The threshold with the best F1."""
    order = np.argsort(-scores)
    right = np.cumsum(toxic[order] * weight[order])
    f1 = 2 * right / (np.cumsum(weight[order]) + (toxic * weight).sum())
    k = int(f1.argmax())
    return float(scores[order[k]] + scores[order[min(k + 1, len(order) - 1)]]) / 2


def held_out(ids: Column) -> Column:
    """The fifth of the documents that is never learned from."""
    return F.crc32(ids.cast("string").cast("binary")) % 5 == 0


def _usable(labels: DataFrame, id_col: str) -> DataFrame:
    return labels.where(F.col(id_col).isNotNull() & F.col("toxic").isin(0, 1) & ~held_out(F.col(id_col))).select(id_col, "toxic").distinct()


class TooFewLabels(ValueError):
    """There are no documents of one of the two labels."""


def learn(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample: int = SAMPLE) -> tuple[Network, DataFrame]:
    """The network and the ids it was fitted to, at most ``sample`` labelled documents of each label.

    A fifth of the labelled documents is left for the thresholds, however few there are.
    """
    for_fit = _usable(labels, id_col).where(F.floor(F.crc32(F.col(id_col).cast("string").cast("binary")) / 5) % 5 != 0)
    chosen = [for_fit.where(F.col("toxic") == k).orderBy(F.xxhash64(id_col), id_col).limit(sample) for k in (0, 1)]
    texts = docs.join(F.broadcast(chosen[0].unionByName(chosen[1])), id_col).select(
        F.col(id_col).alias("id"), F.col("toxic").cast("int").alias("toxic"), text_or_empty(text_col).alias("text"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in spans(text_lengths(batch.column(2)), BLOCK):
                part = batch.slice(low, high - low)
                words, counts = _buckets(part.column(2).to_pylist())
                yield pa.RecordBatch.from_arrays([*part.columns[:2], list_array(words.ravel(), 2 * counts)], names=["id", "toxic", "words"])

    kind = texts.schema["id"].dataType.simpleString()
    rows = texts.mapInArrow(hashed, f"id {kind}, toxic int, words array<int>").toArrow().sort_by("id")
    words, toxic = [np.array(w.as_py(), np.int32).reshape(-1, 2) for w in rows["words"]], rows["toxic"].to_numpy()
    if len(set(toxic.tolist())) < 2:
        raise TooFewLabels("training needs labelled documents that are toxic and others that aren't")
    return fit(words, toxic), docs.sparkSession.createDataFrame(rows.select(["id"])).distinct()


def levels(scored: DataFrame, labels: DataFrame, fitted: DataFrame, id_col: str = "doc_id", lang_col: str = "lang") -> tuple[float, dict[str, float]]:
    """The best threshold for all documents and those by language, as logits, from all labelled ones that weren't fitted.

    They are counted by language, label and score bin.  Fitted ones only say how common each label is.
    """
    logit = F.log(F.col("score") / (1 - F.col("score")))
    seen = fitted.select(F.col("id").alias("_fitted"))
    rows = scored.join(_usable(labels, id_col), id_col).join(F.broadcast(seen), F.col(id_col) == F.col("_fitted"), "left")
    counts = rows.groupBy(F.col(lang_col).cast("string").alias("lang"), F.col("toxic").cast("int").alias("toxic"),
                          F.when(F.col("_fitted").isNull(), F.floor(logit * BINS)).alias("bin")).count().toPandas()
    new = counts[counts["bin"].notna()]

    def best(new, counts) -> float:
        """Each label weighs as much as it has documents, fitted ones too."""
        share = counts.groupby("toxic")["count"].sum() / new.groupby("toxic")["count"].sum()
        weighed = new.assign(all=new["count"] * new["toxic"].map(share))
        bins = weighed.assign(bad=weighed["all"] * weighed["toxic"]).groupby("bin")[["all", "bad"]].sum()
        return _best((bins.index.to_numpy(float) + 0.5) / BINS, (bins["bad"] / bins["all"]).to_numpy(), bins["all"].to_numpy())

    general = best(new, counts) if new["toxic"].nunique() == 2 else 0.0
    own = {}
    for lang, part in new.groupby("lang"):
        found = part.groupby("toxic")["count"].sum()
        if len(found) == 2 and found.min() >= LEAST:
            own[lang] = best(part, counts[counts["lang"] == lang])
    return general, own


def _thresholds(general: float, own: dict[str, float]) -> dict[str, float]:
    return {lang: float(1 / (1 + np.exp(general - level))) for lang, level in own.items()}


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", sample: int = SAMPLE) -> tuple[Network, dict[str, float]]:
    """The network, fitted to at most ``sample`` documents of each label, and the thresholds by language from all others.

    Documents that are held out, without an id or without a label aren't learned from.  Raises an error unless
    there are documents of both labels.
    """
    net, fitted = learn(docs, labels, id_col, text_col, sample)
    labelled = docs.select(id_col, lang_col, text_col).join(_usable(labels, id_col).select(id_col).distinct(), id_col, "left_semi")
    general, own = levels(score(labelled, net, text_col), labels, fitted, id_col, lang_col)
    net.offset -= general
    return net, _thresholds(general, own)


def score(docs: DataFrame, net: Network, text_col: str = "text", name: str = "score") -> DataFrame:
    """Replace the text, and a column called ``name``, by its toxicity from 0 to 1.  Null and empty texts get the score of no words."""
    shared = docs.sparkSession.sparkContext.broadcast(net)
    others = [c for c in docs.columns if c not in (text_col, name)]
    rows = docs.select(*(F.col(f"`{c}`") for c in others), text_or_empty(text_col).alias(text_col))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = shared.value
        table = net.responses()
        for batch in batches:
            for low, high in spans(text_lengths(batch.column(batch.num_columns - 1)), BLOCK):
                part = batch.slice(low, high - low)
                out = logits(net, table, *_buckets(part.column(part.num_columns - 1).to_pylist()))
                value = 1 / (1 + np.exp(-np.clip(out.astype(np.float64), -30, 30)))
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(value)], names=[*others, name])

    return rows.mapInArrow(run, rows.drop(text_col).withColumn(name, F.lit(0.0)).schema)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents; ``flagged`` compares the score with the threshold of the document's language.

    Where no document, or every one, is labelled as toxic, nothing can be learned, and all scores are 0.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "lang", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    try:
        net, fitted = learn(docs, labels)
    except TooFewLabels:
        return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.lit(0.0).alias("score"), F.lit(0).alias("predicted"), F.lit(False).alias("flagged"))
    # Every text is scored once, for the thresholds and for the result.
    scored = save(score(docs, net), "toxicity")
    general, own = levels(scored, labels, fitted)
    thresholds = _thresholds(general, own)
    odds = F.col("score") / (1 - F.col("score"))
    scored = scored.withColumn("score", odds / (odds + float(np.exp(general))))
    known = F.lit(0.5)
    for lang, level in thresholds.items():
        known = F.when(F.col("lang") == lang, level).otherwise(known)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), (F.col("score") >= known).alias("flagged"))
