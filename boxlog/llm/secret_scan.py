"""Find passwords, keys and tokens with regular expressions, behind an inverted index of trigrams.

Every text that matches a pattern holds certain runs of three characters.  From each pattern comes a list of
alternatives, each a set of such trigrams.  The index posts every document under the trigrams it holds; a
document is a candidate for a rule when the postings of all trigrams of one alternative have it.  Only
candidates are searched with the expression.  A pattern without such trigrams is searched in every text.

Texts are long and few of them are candidates, so only theirs are shuffled to meet the index.  Patterns that every
text is searched for are searched where the text is read, and only the places of their matches move on.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from re import _constants as kinds
from re import _parser as parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boxlog.llm.blocks import FILTER_TEXTS, save, text_or_empty, unused
from boxlog.session import settings

#: More alternatives than this are cut back to shorter, less selective ones.
MOST_ALTERNATIVES = 64


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, and the shortest value that counts where ``value`` leads up to one."""

    kind: str
    pattern: str
    least: int = 0
    value: str = ""


ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
#: The first three are the base rules, in the order of ties.  The others add well-known key formats.
RULES = (
    Rule("assign", ASSIGN + r"[A-Za-z0-9+/_.=-]+", 12, ASSIGN),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
)
BASE = 3
#: Matches whose places are added up together.  Appending copies a list, so one list of all matches would take quadratic time.
TOGETHER = 128
#: The list of candidates grows with the documents, so it isn't broadcast.  Tasks that read texts get a Bloom filter of it instead,
#: which has 1 MB at any size.  It suits about a million candidates; with many more, other texts are shuffled too.
CHOOSE_TEXTS = FILTER_TEXTS | {"spark.sql.autoBroadcastJoinThreshold": "-1"}
#: Stands for any text between two literal runs.
GAP = "\n"


def _alternatives(nodes: list) -> list[str]:
    """The literal runs that a match must hold, as strings with gaps; one string for each way to match."""
    found = [""]
    for kind, value in nodes:
        if kind is kinds.LITERAL:
            ways = [chr(value)]
        elif kind is kinds.BRANCH:
            ways = [w for branch in value[1] for w in _alternatives(branch)]
        elif kind is kinds.SUBPATTERN:
            ways = _alternatives(value[3])
        elif kind is kinds.IN and all(k is kinds.LITERAL for k, _ in value) and len(value) <= 8:
            ways = [chr(v) for _, v in value]
        elif kind in (kinds.MAX_REPEAT, kinds.MIN_REPEAT) and value[1] == 1:
            ways = ["", *_alternatives(value[2])]
        else:
            ways = [GAP]
        if len(found) * len(ways) > MOST_ALTERNATIVES:
            ways = [GAP]
        found = [a + b for a in found for b in ways]
    return found


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Sets of lower-case trigrams; a match holds all of at least one set.  Empty if a match may hold none."""
    runs = ([run.lower() for run in way.split(GAP)] for way in _alternatives(parser.parse(pattern)))
    sets = {frozenset(run[i:i + 3] for run in way for i in range(len(run) - 2)) for way in runs}
    return [] if frozenset() in sets else sorted((s for s in sets if not any(o < s for o in sets)), key=sorted)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where the value is worked out once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _starts(blocks: Column) -> Column:
    """Where each block begins: the sum of the lengths before it."""
    start = F.struct(F.lit(0).alias("end"), F.array().cast("array<int>").alias("starts"))
    return F.aggregate(blocks, start, lambda sofar, block: F.struct(
        (sofar["end"] + block["end"]).alias("end"), F.concat(sofar["starts"], F.array(sofar["end"])).alias("starts")), lambda total: total["starts"])


def _found(text: Column, rule: Rule) -> Column:
    """The spans of a rule's matches, in code points: the lengths between matches tell where they are."""
    matches = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    value = (lambda m: F.length(F.regexp_replace(m, f"^{rule.value}", ""))) if rule.value else F.length
    steps = F.zip_with(F.slice(F.split(text, rule.pattern, -1), 1, F.size(matches)), matches, lambda gap, match: F.struct(
        F.length(gap).alias("gap"), F.length(match).alias("size"), value(match).alias("value")))
    none = F.struct(F.lit(0).alias("end"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def add(sofar: Column, step: Column) -> Column:
        begin = sofar["end"] + step["gap"]
        end = begin + step["size"]
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        spans = F.when(step["value"] >= rule.least, F.concat(sofar["spans"], span)).otherwise(sofar["spans"])
        return F.struct(end.alias("end"), spans.alias("spans"))

    blocks = _with(steps, lambda steps: F.transform(
        F.sequence(F.lit(0), F.size(steps), F.lit(TOGETHER)), lambda at: F.aggregate(F.slice(steps, at + 1, TOGETHER), none, add)))
    return _with(blocks, lambda blocks: F.flatten(F.zip_with(blocks, _starts(blocks), lambda block, first: F.transform(
        block["spans"], lambda s: F.struct((s["start"] + first).alias("start"), (s["end"] + first).alias("end"))))))


def _named(spans: Column, order: int, kind: str) -> Column:
    return F.transform(F.coalesce(spans, F.array().cast("array<struct<start:int,end:int>>")), lambda s: F.struct(
        s["start"].alias("start"), F.lit(order).alias("order"), F.lit(kind).alias("kind"), s["end"].alias("end")))


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _no_spans() -> Column:
    return F.array().cast("array<struct<start:int,order:int,kind:string,end:int>>")


def postings(docs: DataFrame, trigrams: list[str], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The inverted index of the given trigrams: a row for each of them and each document that holds it."""
    lower = docs.select(F.col(id_col).alias("id"), F.inline(F.array(F.struct(F.lower(text_or_empty(text_col)).alias("text")))))
    held = F.array(*(F.when(F.contains("text", F.lit(t)), F.lit(t)) for t in trigrams))
    return lower.select("id", F.explode(F.array_compact(held)).alias("trigram"))


def candidates(docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document that may hold a secret, the kinds to search it for: the intersections of the postings."""
    ways = [(rule.kind, way, trigram, 1 << bit, (1 << len(trigrams)) - 1) for rule in rules
            for way, trigrams in enumerate(trigram_query(rule.pattern)) for bit, trigram in enumerate(sorted(trigrams))]
    query = docs.sparkSession.createDataFrame(ways, "kind string, way int, trigram string, bit bigint, every bigint")
    listed = postings(docs, sorted({w[2] for w in ways}), id_col, text_col).join(F.broadcast(query), "trigram")
    whole = listed.groupBy("id", "kind", "way").agg(F.bit_or("bit").alias("bits"), F.first("every").alias("every"))
    return whole.where("bits = every").groupBy("id").agg(F.collect_set("kind").alias("kinds"))


def indexed_spans(texts: DataFrame, named: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The spans that the candidates in ``named`` hold of the kinds they are named for, by ``row`` and ``digest`` of the text."""
    # Spark drops other texts before the shuffle only if the table that chooses them is under a condition.
    chosen = texts.join(named.where(F.size("kinds") > 0), texts["row"] == named["id"])
    each = [_named(F.when(F.array_contains("kinds", rule.kind), _found(F.col("text"), rule)), order, rule.kind)
            for order, rule in enumerate(rules) if trigram_query(rule.pattern)]
    return chosen.select("row", _digest(F.col("text")).alias("digest"), F.concat(_no_spans(), *each).alias("spans")).dropDuplicates(["row", "digest"])


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The spans of all secrets in each text: ``found`` has a start and end for every match of every kind.

    Positions are code points, the end exclusive, in the order of start and then of ``rules``.  The text is dropped,
    all other columns stay, but one called ``found`` is replaced.  Null and empty texts have no secrets.  Rows may share
    an id or have none.  Finding the spans of one text takes memory for all its matches.  The candidates and the spans
    found in them are saved at once; the other patterns are searched when the result is read.
    """
    text = text_or_empty(docs[text_col])
    # The number spreads rows over tasks, also those without an id.  The digest says for certain which text was searched.
    number, digest = F.xxhash64(docs[id_col], text), _digest(text)
    texts = docs.select(number.alias("row"), text.alias("text"))
    named = save(candidates(texts, rules, "row", "text"), "secret_scan_candidates")
    with settings(docs.sparkSession, CHOOSE_TEXTS):
        indexed = save(indexed_spans(texts, named, rules), "secret_scan_spans")

    row, sha, rest = (unused(name, docs) for name in ("_row", "_digest", "_spans"))
    each = [_named(_found(text, rule), order, rule.kind) for order, rule in enumerate(rules) if not trigram_query(rule.pattern)]
    others = [c for c in docs.columns if c not in (text_col, "found")]
    searched = docs.select(*(docs[c] for c in others), number.alias(row), digest.alias(sha), F.concat(_no_spans(), *each).alias(rest))
    joined = searched.join(indexed.hint("merge"), (searched[row] == indexed["row"]) & (searched[sha] == indexed["digest"]), "left")
    found = F.array_sort(F.concat(searched[rest], F.coalesce(indexed["spans"], _no_spans())))
    return joined.select(*(searched[c] for c in others), F.inline(F.array(F.struct(found.alias("found")))))


def _listed(found: Column) -> Column:
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in all documents: counts by base kind, a digest of the base spans, and all spans."""
    found = find_secrets(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("bigint")
    base = F.filter("found", lambda s: s["order"] < BASE)
    return found.select("doc_id", *(count(r.kind).alias(f"n_{r.kind}") for r in RULES[:BASE]),
                        F.sha2(_listed(base).cast("binary"), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"))
