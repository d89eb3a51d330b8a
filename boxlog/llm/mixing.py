"""Mix sources to target weights, where a document may belong to several sources.

Documents are first summed by the set of sources they belong to.  A minimum-cost flow routes the words of each
such set to the quotas of its sources; every further copy of a document costs more than the one before, so
nothing is repeated while fresh text is left.  The flow says how many words to take from each set.  Which documents
give them is drawn by a seeded hash: in its order, each document that still fits is taken.  The places where one
doesn't are found by summing ever smaller ranges of the hash, so no task or driver ever holds the documents of a source.
The driver holds a few numbers for each set of sources.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boxlog.llm.blocks import save, words

#: Times that a document may be taken.
COPIES = 2
#: The plans of so many sets of sources are sent to every task; if there are more, the documents are joined with them.
MOST_SETS = 2000
#: Parts that a range of the hash is split into, and the documents of a set that are few enough to go through one by one.
PARTS, FEW = 256, 256
#: Sums that the driver takes in one step; with very many sets, ranges are split into fewer parts.
SUMS = 200_000
HASH_BITS = 62
_NOTHING = object()  # None is a source


def flow(supplies: dict[tuple, int], quotas: dict, copies: int = COPIES) -> dict[tuple, dict]:
    """The words that each set of sources gives to each of its sources.

    ``supplies`` has the words of each set.  As much of the quotas is met as can be, with the fewest repeated words:
    paths of least cost are filled one after another.  The k-th copy of a set costs k.
    """
    given = {group: dict.fromkeys(group, 0) for group in supplies}
    used = dict.fromkeys(supplies, 0)
    left = dict(quotas)
    holders: dict = {}
    for group in supplies:
        for source in group:
            holders.setdefault(source, []).append(group)
    for copy in range(1, copies + 1):
        # All paths now cost ``copy``: moving words between sources costs nothing.
        for start, size in supplies.items():
            while used[start] < copy * size:
                back, queue, end = {start: _NOTHING}, deque([start]), _NOTHING
                while queue and end is _NOTHING:
                    group = queue.popleft()
                    for source in group:
                        if ("to", source) in back:
                            continue
                        back["to", source] = group
                        if left.get(source, 0) > 0:
                            end = source
                            break
                        for other in holders[source]:
                            if other not in back and given[other][source] > 0:
                                back[other] = source
                                queue.append(other)
                if end is _NOTHING:
                    break
                path, source = [], end
                while True:
                    group = back["to", source]
                    path.append((group, source, back[group]))
                    if back[group] is _NOTHING:
                        break
                    source = back[group]
                amount = min(copy * size - used[start], left[end], *(given[g][s] for g, _, s in path if s is not _NOTHING))
                for group, source, taken_from in path:
                    given[group][source] += amount
                    if taken_from is not _NOTHING:
                        given[group][taken_from] -= amount
                left[end] -= amount
                used[start] += amount
    return given


def weighted_targets(sizes: dict, weights: dict, share: float = 1.5, most: float = COPIES) -> dict:
    """Split ``share`` times all words among the sources by weight, at most ``most`` times a source's own words each.

    What is above that is shared out again among the others.
    """
    targets = {s: 0.0 for s in sizes}
    rest, open_ = share * sum(sizes.values()), {s for s in sizes if weights[s] > 0}
    while open_:
        total = sum(weights[s] for s in open_)
        full = {s for s in open_ if rest * weights[s] / total >= most * sizes[s]}
        if not full:
            return targets | {s: rest * weights[s] / total for s in open_}
        targets |= {s: float(most * sizes[s]) for s in full}
        rest, open_ = rest - sum(targets[s] for s in full), open_ - full
    return targets


def _key(sources: str | Column) -> Column:
    """A text that is the same for the same set of sources; null is a source too."""
    plain = lambda s: F.replace(F.replace(s, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))
    named = F.transform(sources, lambda s: F.coalesce(F.concat(F.lit("="), plain(s)), F.lit("-")))
    return F.array_join(F.array_sort(F.array_distinct(named)), "\n")


def _sources(key: str) -> tuple:
    """The sources that a key stands for.  Line feeds in their names are written as a backslash and an n."""
    name = lambda part: re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], part[1:])
    return tuple(name(part) if part[0] == "=" else None for part in key.split("\n")) if key else ()


def _for_sets(table: DataFrame, sets: int) -> DataFrame:
    """A table with a row for each set of sources, marked for sending to every task if there are few."""
    return F.broadcast(table) if sets <= MOST_SETS else table


def _draw(ids: Column, text: Column, seed: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), ids, text), 64 - HASH_BITS)


def _bands(sized: DataFrame, wanted: dict[str, int]) -> dict[str, list[tuple[int, int, int]]]:
    """Per set, ranges of the hash and the size up to which their documents are taken.

    Documents are gone through in the order of their hash, and each that still fits is taken.  The place where one
    doesn't fit is found by sums over ever smaller ranges; from there on, only documents no larger than what is left
    are looked at, until none is left that fits.
    """
    end, spark = 1 << HASH_BITS, sized.sparkSession
    bands: dict[str, list[tuple[int, int, int]]] = {k: [] for k in wanted}
    rest = {k: n for k, n in wanted.items() if n > 0}
    # Where each set's last band starts, the size it takes at most, and the range that is searched now.
    open_ = {k: (0, end, 0, end) for k in rest}

    def inside(ranges: dict[str, tuple[int, int, int]]) -> DataFrame:
        """The documents with words in ranges given as their first hash, the one behind them and the largest size."""
        table = spark.createDataFrame([(k, *r) for k, r in ranges.items()], "key string, low bigint, high bigint, most bigint")
        return sized.join(_for_sets(table, len(ranges)), "key").where("draw >= low and draw < high and size > 0 and size <= most")

    while open_:
        cells: dict[str, list] = {}
        parts = max(2, min(PARTS, SUMS // len(open_)))
        cell = F.expr(f"(draw - low) div ((high - low + {parts - 1}) div {parts})").alias("cell")
        for r in inside({k: (low, high, most) for k, (_, most, low, high) in open_.items()}).groupBy("key", cell).agg(
                F.sum("size").alias("size"), F.count("*").alias("docs")).orderBy("cell").collect():
            cells.setdefault(r["key"], []).append(r)
        few: dict[str, tuple[int, int, int]] = {}
        for key, (start, most, low, high) in list(open_.items()):
            part, found = -(-(high - low) // parts), cells.get(key, [])
            at = 0
            while at < len(found) and found[at]["size"] <= rest[key]:
                rest[key] -= found[at]["size"]
                at += 1
            if at == len(found):  # all that is left fits
                bands[key].append((start, end, most))
                del open_[key]
                continue
            first, docs, last = low + found[at]["cell"] * part, found[at]["docs"], at + 1
            while last < len(found) and docs + found[last]["docs"] <= FEW:
                docs += found[last]["docs"]
                last += 1
            behind = min(low + found[last - 1]["cell"] * part + part, high)
            open_[key] = (start, most, first, behind)
            if docs <= FEW or part == 1:
                few[key] = (first, behind, most)
        if not few:
            continue
        for r in inside(few).groupBy("key", "draw").agg(F.sum("size").alias("size"), F.max("size").alias("one")).orderBy("key", "draw").collect():
            key = r["key"]
            start, most, low, high = open_[key]
            if r["one"] > most:
                continue
            if r["size"] <= rest[key]:
                rest[key] -= r["size"]
            else:
                bands[key].append((start, r["draw"], most))
                open_[key] = (r["draw"] + 1, rest[key], low, high)
        for key in few:
            start, most, _, high = open_[key]
            bands[key].append((start, high, most))
            open_[key] = (high, rest[key], high, end)
            if not rest[key] or high == end:
                del open_[key]
    return bands


def plan_mix(docs: DataFrame, targets: Callable[[dict], dict], *, id_col: str = "doc_id", text_col: str = "text",
             sources: Column | None = None, seed: int = 0, copies: int = COPIES) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """Decide how often each document is taken so that the sources' words come near their targets.

    ``targets`` gets the words of each source and gives its quota.  ``sources`` is an array of the sources a document
    belongs to, by default its ``source`` alone; null is a source like any other.  Returns the documents' sizes with
    their ``key`` and ``draw``, and a function that adds ``copies`` to such rows or to the documents themselves.
    Documents without words, null ones too, fill no quota; they are taken up to the hash where a document of their set
    first doesn't fit.  Rows that share an id and a text are taken together.  A run with the same seed and documents takes the same ones.
    """
    sources = F.array("source") if sources is None else sources
    marks = {"size": F.size(words(text_col)).cast("bigint"), "key": _key(sources), "draw": _draw(F.col(id_col), F.col(text_col), seed)}
    sized = save(docs.select(F.col(id_col), *(c.alias(n) for n, c in marks.items())), "mixing")
    totals = sized.groupBy("key").agg(F.sum("size").alias("size")).collect()  # a row for each set of sources
    supplies = {r["key"]: int(r["size"]) for r in sorted(totals, key=lambda r: r["key"])}
    by_source: dict = {}
    for key, size in supplies.items():
        for source in _sources(key):
            by_source[source] = by_source.get(source, 0) + size
    quotas = {s: int(n) for s, n in targets(by_source).items()}
    routed = flow({_sources(k): n for k, n in supplies.items()}, quotas, copies)
    wanted = {k: sum(routed[_sources(k)].values()) for k in supplies}
    whole = {k: wanted[k] // n if n else 0 for k, n in supplies.items()}
    bands = _bands(sized, {k: wanted[k] - whole[k] * n for k, n in supplies.items()})
    sets = docs.sparkSession.createDataFrame(
        [(k, whole[k], bands[k]) for k in supplies], "_key string, _whole bigint, _bands array<struct<low: bigint, high: bigint, most: bigint>>")

    def add_copies(rows: DataFrame, name: str = "copies") -> DataFrame:
        own = {f"_own_{n}": F.col(n) if rows is sized else c for n, c in marks.items()}
        size, draw = F.col("_own_size"), F.col("_own_draw")
        rows = rows.withColumns(own).join(_for_sets(sets, len(supplies)), F.col("_own_key") == F.col("_key"))
        extra = F.exists("_bands", lambda b: (draw >= b["low"]) & (draw < b["high"]) & (size <= b["most"]) & ((size > 0) | (b["low"] == 0)))
        return rows.withColumn(name, F.col("_whole") + extra.cast("bigint")).drop("_key", "_whole", "_bands", *own)

    return sized, add_copies


def usual_targets(sizes: dict) -> dict:
    """Weights 3, 1 and 2 in turn for the sources in order of their names, null last."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    return weighted_targets(sizes, {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)})


def mix_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mixed documents: each row as often as it is taken, with its columns as they were."""
    rows = docs.select("doc_id", "source", "text", F.struct("*").alias("row"))  # no name in it can clash
    _, add_copies = plan_mix(rows, usual_targets, seed=seed)
    copied = add_copies(rows).where("copies > 0")
    return copied.select("row", F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int")))).select("row.*")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all documents by source: what each source holds and should give, and the words taken from each document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "source", "text")
    sized, add_copies = plan_mix(docs, usual_targets)
    totals = sized.groupBy("key").agg(F.sum("size").alias("size")).collect()
    keys = {_sources(r["key"])[0]: r["key"] for r in totals}
    sizes = {_sources(r["key"])[0]: int(r["size"]) for r in totals}
    targets = usual_targets(sizes)
    table = spark.createDataFrame([(keys[s], sizes[s], targets[s]) for s in sizes], "key string, source_size bigint, target double")
    return add_copies(sized).join(_for_sets(table, len(sizes)), "key").select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
