"""A Merkle manifest of a dataset: one digest for all rows, and a short proof for each of them.

A row's leaf is the SHA-256 of its columns.  The leaves of a group, in order, are the lowest level of its tree, and every
eight neighbours become one digest of the next level until one is left.  The groups' last digests go through the same
steps and give the root.  A proof holds the neighbours that are needed to work out the root from the leaf alone.

A task works on an aligned block of a tree's nodes.  It keeps each level as one string of hexadecimal digests, so
that a parent is the hash of a substring and its neighbours are the substrings beside it.  The blocks' last digests are
the nodes of the next round.  A round has 512 times fewer of them, and no task needs more than one block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boxlog.llm.blocks import save

#: Neighbours that become one digest, and their digits.
FAN = 8
DIGITS = 64
#: Levels worked out in one task, and the nodes of the lowest of them.
LEVELS = 3
BLOCK = FAN ** LEVELS

#: The columns of a document that its leaf covers.
DOCUMENT = ("doc_id", "source", "lang", "n_chars", "text")
NO_STEPS = "array<struct<left:string,right:string>>"


def digest(*values: Column) -> Column:
    """SHA-256 of values of any kind: each as its length in bytes, a colon and its text, or a dash if it's null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _numbered(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Number the leaves of each ``tree`` from 0 (``pos``) and add their number (``size``).

    The rows are sorted over all tasks and saved; a row's number is its place in its part plus the rows of earlier parts.
    """
    rows = save(leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                .withColumn("row", F.monotonically_increasing_id()), "manifest_leaves").withColumn("part", F.shiftright("row", 33))
    parts = rows.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy("tree")
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("tree", "part", "first", F.sum("n").over(whole).alias("size"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return rows.join(parts, ["tree", "part"]).select("tree", "size", (F.col("row") - F.col("first") + F.col("before")).alias("pos"), "node", "item")


def _parents(level: Column) -> Column:
    """The next level's string: a digest of every eight."""
    runs = F.sequence(F.lit(0), F.floor((F.length(level) - 1) / (FAN * DIGITS)).cast("int"))
    return F.array_join(F.transform(runs, lambda i: F.sha2(F.substr(level, i * (FAN * DIGITS) + 1, F.lit(FAN * DIGITS)), 256)), "")


def _blocks(nodes: DataFrame) -> DataFrame:
    """Aligned blocks of the nodes with their levels as strings; a null level means that the tree ended below it."""
    blocks = nodes.groupBy("tree", "size", F.floor(F.col("pos") / BLOCK).alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("pos", "node", "item"))).alias("members"))
    blocks = blocks.select("tree", "size", "block", F.array_join("members.node", "").alias("level0"), F.col("members.item").alias("items"))
    for k in range(LEVELS):
        level = F.col(f"level{k}")
        blocks = blocks.withColumn(f"level{k + 1}", F.when((F.col("size") > BLOCK) | (F.length(level) > DIGITS), _parents(level)))
    top = F.coalesce(*(F.col(f"level{k}") for k in range(LEVELS, -1, -1)))
    return save(blocks.withColumn("top", top), "manifest_blocks")


def _climb(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The blocks of each round from the leaves up, and the last digest (``node``) of every tree."""
    rounds = []
    while True:
        rounds.append(_blocks(nodes))
        nodes = rounds[-1].select("tree", F.ceil(F.col("size") / BLOCK).alias("size"), F.col("block").alias("pos"), F.col("top").alias("node"),
                                  F.lit(None).cast("boolean").alias("item"))
        if nodes.where("size > 1").isEmpty():
            return rounds, nodes


def _descend(rounds: list[DataFrame], above: DataFrame) -> DataFrame:
    """Follow the rounds down to the leaves and put each node's neighbours before the steps of its block.

    ``above`` has ``tree, pos, steps`` and further columns that all nodes below take over.
    """
    taken = [c for c in above.columns if c not in ("tree", "pos", "steps")]
    for blocks in reversed(rounds):
        nodes = blocks.join(above.drop("item").withColumnRenamed("pos", "block"), ["tree", "block"]).select(
            "*", F.posexplode("items").alias("i", "item"))
        steps = []
        for k in range(LEVELS):
            level, at = F.col(f"level{k}"), F.floor(F.col("i") / FAN ** k).cast("int")
            first = at - at % FAN
            step = F.struct(F.substr(level, first * DIGITS + 1, (at - first) * DIGITS).alias("left"),
                            F.substr(level, (at + 1) * DIGITS + 1, (first + FAN - 1 - at) * DIGITS).alias("right"))
            steps.append(F.when(F.col(f"level{k + 1}").isNotNull(), F.array(step)).otherwise(F.array().cast(NO_STEPS)))
        above = nodes.select("tree", (F.col("block") * BLOCK + F.col("i")).alias("pos"), F.concat(*steps, "steps").alias("steps"), "item", *taken)
    return above


def prove(rows: DataFrame, leaf_col: str = "leaf", group_col: str = "lang", order_col: str = "doc_id") -> DataFrame:
    """All rows with ``subroot`` of their group, ``root`` of all groups, and ``steps`` from their leaf to the root.

    Groups are trees of their own, ordered by name, with null before all.  Leaves are ordered by ``order_col``, null first,
    and by their digest where it is the same.  A step holds the digests on the ``left`` and on the ``right`` of the node.
    No rows give no rows.  Columns of ``rows`` named like a new one are replaced.
    """
    group = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))  # null sorts before the empty name
    kept = [c for c in rows.columns if c not in ("subroot", "root", "steps")]
    leaves = rows.select(group.alias("tree"), F.col(order_col).alias("place"), F.col(leaf_col).alias("node"), F.struct(*kept).alias("item"))
    rounds, subroots = _climb(_numbered(leaves, ["place", "node"]))
    upper, top = _climb(_numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("place"), "node", F.struct("tree", "node").alias("item")), ["place"]))
    none = F.array().cast(NO_STEPS)
    groups = _descend(upper, top.select("tree", "pos", none.alias("steps"), F.col("node").alias("root")))
    groups = groups.select("item.tree", F.lit(0).cast("bigint").alias("pos"), "steps", F.col("item.node").alias("subroot"), "root")
    return _descend(rounds, groups).select("item.*", "subroot", "root", "steps")


def proof_digest(steps: str = "steps") -> Column:
    """SHA-256 of all neighbours in a proof, from left to right and from the leaf up."""
    return F.sha2(F.array_join(F.transform(steps, lambda s: F.concat(s.left, s.right)), ""), 256)


def folded(leaf: Column, steps: str = "steps") -> Column:
    """The root that a leaf and its neighbours give."""
    return F.aggregate(steps, leaf, lambda node, s: F.sha2(F.concat(s.left, node, s.right), 256))


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manifest of all documents by language, and a test of its proofs.

    About a third of the documents, chosen by a checksum of their id, is altered: A to Z become lower case.  Their proofs
    must fail, unless the text has no such letters, and those of all others must hold.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    capitals = "".join(map(chr, range(65, 91)))
    altered = digest(*(F.translate("text", capitals, capitals.lower()) if c == "text" else F.col(c) for c in DOCUMENT))
    chosen = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    # Saved, so that the texts are read once although the leaves are sorted.
    leaves = save(docs.select("doc_id", "lang", digest(*map(F.col, DOCUMENT)).alias("leaf"), F.when(chosen, altered).alias("altered")), "document_leaves")
    proofs = prove(leaves).select(
        "doc_id", "leaf", "subroot", "root", proof_digest().alias("proof_sha256"), folded(F.coalesce("altered", "leaf")).alias("folded_root"))
    return proofs.withColumn("verified", F.col("folded_root") == F.col("root"))
