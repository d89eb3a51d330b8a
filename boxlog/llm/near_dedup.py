"""Near-duplicate documents by an inverted index of MinHash coordinates.

A document is the set of its five-word shingles.  A signature has one coordinate for each of :data:`COORDINATES`
hash functions; two documents agree in a coordinate with the probability of their Jaccard similarity.
Similar documents agree in at least ``t`` coordinates but for a chance of about one in 100,000.

1. Documents with the same set are one node from here on, so copies cost nothing further.
2. Every node is posted under its coordinate values.  A value that no other node has can't collide, so a node with
   fewer than ``t`` shared values has no partner.  Of the others, the rarest values are enough: two nodes that agree
   in ``t`` values share one of the ``m - t + 1`` rarest of either, where ``m`` is how many it shares with anyone.
   Postings of common passages are skipped this way.
3. In each posting, all nodes are compared with the one in the middle of it, first by signature and then by the
   full sets.  That joins large groups of near copies with as many comparisons as they have members.
4. Postings in which several components remain may hide further links.  Their nodes are joined exactly: by their
   rarest shingles, within the range of sizes that a partner can have, and only across components.

Links become components by letting every node point to its smallest neighbour until nothing changes.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxlog.llm.blocks import kept_rows, list_array, lower_words, mix, save, spans, text_lengths, text_or_empty

SHINGLE = 5
COORDINATES = 64
BLOCK = 1_000_000
#: Ratio of neighbouring size classes in the exact join.
SIZE_STEP = 1.02

_RANDOM = np.random.default_rng(20_240_229)
_FLIP = _RANDOM.integers(0, 1 << 63, COORDINATES, np.uint64)
_TIMES = _RANDOM.integers(0, 1 << 63, COORDINATES, np.uint64) * np.uint64(2) + np.uint64(1)
_PLACES = _RANDOM.integers(0, 1 << 63, SHINGLE, np.uint64) * np.uint64(2) + np.uint64(1)


def least_matches(percent: int, coordinates: int = COORDINATES) -> int:
    """Coordinates in which documents of the given similarity agree, but for a chance of about one in 100,000."""
    share = percent / 100
    return max(1, math.floor(coordinates * share - 4.3 * math.sqrt(coordinates * share * (1 - share))))


def _shingles(texts: list[str]) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    found, counts = lower_words(texts)
    whole = np.zeros(max(len(found) - SHINGLE + 1, 0), np.uint64)
    for k in range(SHINGLE):
        whole += found[k:len(found) - SHINGLE + 1 + k] * _PLACES[k]
    whole, start = mix(whole), 0
    for n in counts.tolist():
        if n >= SHINGLE:
            yield np.unique(whole[start:start + n - SHINGLE + 1])
        elif n:
            yield mix((found[start:start + n] * _PLACES[:n]).sum(keepdims=True) + np.uint64(n))
        else:
            yield np.zeros(0, np.uint64)
        start += n


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest hash of the set under each function, marked with the coordinate's number."""
    low = np.full(COORDINATES, np.iinfo(np.uint64).max)
    for i in range(0, len(shingles), 4096):
        part = shingles[i:i + 4096, None] ^ _FLIP
        part *= _TIMES
        np.minimum(low, part.min(0), out=low)
    return mix(low + np.arange(COORDINATES, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)).view(np.int64)


def _sets(docs: DataFrame, full: bool) -> DataFrame:
    """Per row of ids and texts: the digest of its set, the set's size, the signature, and with ``full`` the set."""
    names = ["id", "node", "n", "coordinates"] + ["shingles"] * full

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in spans(text_lengths(batch.column(1)), BLOCK):
                part = batch.slice(low, high - low)
                sets = list(_shingles(part.column(1).to_pylist()))
                sizes = np.array([len(s) for s in sets])
                signed = np.concatenate([signature(s) for s in sets])
                columns = [part.column(0), pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                           pa.array(sizes), list_array(signed, np.full(len(sets), COORDINATES))]
                if full:
                    columns.append(list_array(np.concatenate(sets).view(np.int64), sizes))
                yield pa.RecordBatch.from_arrays(columns, names=names)

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"id {kind}, node binary, n bigint, coordinates array<bigint>" + ", shingles array<bigint>" * full)


def components(edges: DataFrame) -> DataFrame:
    """Per node of the links ``a``, ``b``: the smallest node of its component.

    In each round, the larger and then the smaller neighbours of a node are linked to its smallest one.  Stops
    when a round changes nothing.
    """
    def star(edges: DataFrame, larger: bool) -> DataFrame:
        around = edges.unionByName(edges.select(F.col("a").alias("b"), F.col("b").alias("a"))) if larger else edges.select(
            F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        lowest = around.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        joined = around.join(lowest, "a")
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")) if larger else joined.where("b <> low").select(
            F.col("b").alias("a"), F.col("low").alias("b")).unionByName(lowest.select("a", F.col("low").alias("b")))
        return moved.where("a <> b").distinct()

    state = None
    while True:
        edges = save(star(star(edges, True), False), "components")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        state = now


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int, matches: int) -> DataFrame:
    """The pairs that agree in enough coordinates and whose full sets are similar enough."""
    a, b = (sets.select(F.col("node").alias(x), F.col("n").alias(f"n{x}"), F.col("coordinates").alias(f"c{x}"), F.col("shingles").alias(f"s{x}")) for x in "ab")
    both = pairs.join(a, "a").join(b, "b")
    both = both.where(F.size(F.array_intersect("ca", "cb")) >= matches)
    common = F.size(F.array_intersect("sa", "sb"))
    return both.where(common * (100 + percent) >= (F.col("na") + F.col("nb")) * percent).select("a", "b")


def _postings(nodes: DataFrame, matches: int) -> DataFrame:
    """The rarest shared coordinate values of each node that may have a partner, and how central it is."""
    posted = nodes.select("node", F.explode("coordinates").alias("value"))
    shared = posted.groupBy("value").agg(F.count("*").alias("df")).where("df > 1")
    listed = posted.join(shared, "value").groupBy("node").agg(
        F.sort_array(F.collect_list(F.struct("df", "value"))).alias("values"), F.sum("df").alias("weight"))
    rarest = F.slice("values", 1, F.size("values") - matches + 1)
    return listed.where(F.size("values") >= matches).select("node", "weight", F.explode(rarest["value"]).alias("value"))


def _remaining(postings: DataFrame, labels: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of nodes in different components that may be similar, from an exact join by rare shingles."""
    share = percent / 100
    labelled = postings.select("node", "value").join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = labelled.groupBy("value").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high").select("value")
    inside = save(labelled.join(mixed, "value").select("node", "component").distinct(), "near_dedup_open")
    sizes = inside.groupBy("component").agg(F.count("*").alias("members"))
    nodes = sets.select("node", "n", "shingles").join(inside.join(sizes, "component"), "node")
    flat = nodes.select("node", F.explode("shingles").alias("shingle"))
    shared = flat.groupBy("shingle").agg(F.count("*").alias("df")).where("df > 1")
    listed = flat.join(shared, "shingle").groupBy("node").agg(F.sort_array(F.collect_list(F.struct("df", "shingle"))).alias("listed"))
    # Shingles that no other node has come first; ``at`` counts them, too.
    first = F.col("n") - F.size("listed")
    placed = nodes.drop("shingles").join(listed, "node").select(
        "node", "n", "component", "members", first.alias("first"),
        F.posexplode(F.slice("listed", 1, F.greatest(F.lit(0), F.floor(F.col("n") * (1 - share) + 1e-9) + 1 - first).cast("int"))).alias("place", "entry"))
    placed = save(placed.select("node", "n", "component", "members", (F.col("first") + F.col("place")).alias("at"), F.col("entry.shingle").alias("shingle")), "near_dedup_open")
    band = lambda n: F.floor(F.log(n.cast("double")) / math.log(SIZE_STEP)).cast("int")
    # The smaller document waits in the class of its size; the larger one asks in the classes that its place still allows.
    most = F.least(F.col("n").cast("double"), (F.col("n") - F.col("at")) * ((1 + share) / share) - F.col("n") + 1e-6)
    least = F.greatest(F.ceil(F.col("n") * share - 1e-9), F.lit(1))
    waiting = placed.where((F.col("n") - F.col("at")) * (1 + share) >= 2 * share * F.col("n") - 1e-6).withColumn("class", band(F.col("n")))
    asking = placed.where(most >= least).withColumn("class", F.explode(F.sequence(band(least), band(most))))
    # Where one component fills a posting, its members are compared with the others only.
    key = ["shingle", "class"]
    major = waiting.unionByName(asking).groupBy(key).agg(
        F.max_by("component", F.struct("members", "component")).alias("major"), F.min("component").alias("low"), F.max("component").alias("high"))
    major = major.where("low <> high").select(*key, "major")
    side = lambda df, x: df.join(major, key).select(
        *key, F.col("node").alias(x), F.col("n").alias(f"n{x}"), F.col("at").alias(f"at{x}"), F.col("component").alias(f"c{x}"), (F.col("component") == F.col("major")).alias(f"major{x}"))
    a, b = save(side(asking, "a"), "near_dedup_open"), save(side(waiting, "b"), "near_dedup_open")
    enough = F.expr(f"ca <> cb and nb <= na and (na > nb or a <> b) and least(na - ata, nb - atb) * {1 + share} >= {share} * (na + nb) - 1e-6")
    joined = a.where("not majora").join(b, key).where(enough).select("a", "b").unionByName(
        a.where("majora").join(b.where("not majorb"), key).where(enough).select("a", "b"))
    return joined.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def near_duplicates(docs: DataFrame, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    Returns a row per input row: id, ``n_shingles``, ``component_id`` (the smallest id that links lead to) and
    ``kept``, true where that is the row's own id.  A text of fewer than five words is one shingle.  Null, empty
    and blank texts have none and are linked with nothing.  Rows that repeat an id are one document's; rows with a
    null id are linked like others, and kept only where no row of their component has an id.
    """
    matches = least_matches(percent)
    rows = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    signed = save(_sets(rows, False), "near_dedup")
    nodes = signed.where("n > 0").groupBy("node").agg(F.min("id").alias("id"), F.first("coordinates").alias("coordinates"))
    postings = save(_postings(nodes, matches), "near_dedup_postings")
    # Only documents that may have a partner are read again for their full sets.
    asked = signed.where("n > 0").groupBy("node").agg(F.min("id").alias("id")).join(postings.select("node").distinct(), "node", "left_semi")
    texts = rows.join(asked.select(F.col("id").alias("_id")).distinct(), F.col("id").eqNullSafe(F.col("_id")), "left_semi")
    sets = save(_sets(texts, True).join(postings.select("node").distinct(), "node", "left_semi").dropDuplicates(["node"]), "near_dedup_sets")
    middle = postings.groupBy("value").agg(F.max_by("node", F.struct("weight", "node")).alias("middle"))
    pairs = postings.join(middle, "value").where("node <> middle").select(F.least("node", "middle").alias("a"), F.greatest("node", "middle").alias("b")).distinct()
    links = save(_confirmed(pairs, sets, percent, matches), "near_dedup_links")
    labels = components(links)
    further = save(_confirmed(_remaining(postings, labels, sets, percent), sets, percent, 0), "near_dedup_links")
    labels = components(labels.select(F.col("node").alias("a"), F.col("component").alias("b")).where("a <> b").unionByName(further))
    marked = signed.join(labels, "node", "left").withColumn("component", F.when(F.col("n") > 0, F.coalesce("component", "node")))
    smallest = marked.where("n > 0").groupBy("component").agg(F.min("id").alias("smallest"))
    named = marked.join(smallest, "component", "left").withColumn("component_id", F.when(F.col("n") > 0, F.col("smallest")).otherwise(F.col("id")))
    return named.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each component, with all its columns: the one with the smallest id, null last.

    Rows are told apart even if they share an id or have none.
    """
    return kept_rows(docs, id_col, "near_dedup_rows", lambda rows, row: near_duplicates(rows, percent, row, text_col))


def linked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicates among all documents, linked from a similarity of 0.85."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"), 85)
