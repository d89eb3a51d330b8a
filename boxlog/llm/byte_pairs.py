"""Byte-pair encoding and decoding of whole texts with a public tokenizer's vocabulary.

Each task cuts its texts into words by the tokenizer's split rule, finds the distinct words, and encodes these
together.  An index maps every mergeable pair to all its positions in the block.  The active merge ranks are
applied in ascending order; each merge replaces its positions at once and enters the new neighbours into the
lists of their pairs.  A merge always makes a new, later pair, so one ascending pass is exact.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import sys
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxlog.llm.blocks import CUT, list_array, ranges, spans, text_lengths, text_or_empty, word_hashes

#: Characters that a task encodes at a time; a longer text is cut between words.
BLOCK = 1_500_000
OTHER, LETTER, NUMBER, SPACE, EDGE = range(5)
#: Unicode's white space, as the tokenizer's split rule has it.
SPACES = [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
ENDINGS = ("s", "t", "m", "d", "re", "ve", "ll")


@lru_cache(1)
def _classes() -> np.ndarray:
    """Letter, number, white space or other for every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.array([kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(sys.maxunicode + 1)], np.uint8)
    table[SPACES] = SPACE
    return table


def _byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file."""
    shown = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Vocabulary:
    """The ids, merges and special tokens of a byte-level tokenizer file, given as its JSON text."""

    def __init__(self, text: str) -> None:
        data = json.loads(text)
        letters, ids = _byte_letters(), data["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        size = max([*ids.values(), *self.special.values()]) + 1
        tokens = [b""] * size
        for token, i in ids.items():
            tokens[i] = bytes(letters[c] for c in token) if token not in self.special else token.encode()
        for token, i in self.special.items():
            tokens[i] = token.encode()
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.of_byte = np.zeros(256, np.int64)
        for c, b in letters.items():
            self.of_byte[b] = ids[c]
        merges = [m.split(" ") if isinstance(m, str) else m for m in data["model"]["merges"]]
        self.left = np.array([ids[a] for a, _ in merges], np.int64)
        self.right = np.array([ids[b] for _, b in merges], np.int64)
        self.merged = np.array([ids[a + b] for a, b in merges], np.int64)
        self.size = size
        pairs = self.left * size + self.right
        self.rank = np.argsort(pairs, kind="stable")
        self.pairs = pairs[self.rank]
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair; the number of merges where there is none."""
        pairs = left * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where((self.pairs[at] == pairs) & (left >= 0) & (right >= 0), self.rank[at], len(self.pairs))


def word_starts(codes: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Where words begin in texts that follow each other; ``firsts`` has the first position of each text.

    A word is a contraction's ending, or a run of letters, of numbers or of other characters, each with one space
    before it if there is one, or a run of white space up to the character that goes with the next word.
    """
    kinds = _classes()[codes]
    before = np.concatenate([[EDGE], kinds[:-1]])
    before[firsts] = EDGE
    after_space = np.concatenate([[False], codes[:-1] == 0x20])
    after_space[firsts] = False
    space = kinds == SPACE
    last = np.zeros(len(codes), bool)  # white space with a word after it, in the same text
    last[:-1] = space[:-1] & ~space[1:]
    last[firsts[firsts > 0] - 1] = False
    start = np.where(space, (before != SPACE) | last, (kinds != before) & ~after_space)
    quotes = np.flatnonzero(start & (codes == ord("'")))
    if len(quotes):
        follow = np.concatenate([codes, [0, 0]])
        edges = np.zeros(len(codes) + 2, bool)
        edges[firsts] = True
        edges[len(codes):] = True
        for ending in ENDINGS:
            hit = np.ones(len(quotes), bool)
            for k, c in enumerate(ending, 1):
                at = np.minimum(quotes + k, len(codes))
                hit &= (follow[at] == ord(c)) & ~edges[at]
            ends = quotes[hit] + len(ending) + 1
            start[quotes[hit] + 1] = False
            start[ends[ends < len(codes)]] = True
    return np.flatnonzero(start)


def merge_words(vocabulary: Vocabulary, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Encode distinct words together: their ids one after another, and each word's number of ids."""
    sizes = np.array([len(w) + 1 for w in words], np.int64)
    token = vocabulary.of_byte[np.frombuffer(b"\0".join(words) + b"\0", np.uint8)]
    ends = np.cumsum(sizes) - 1
    token[ends] = -1  # no pair reaches over the end of a word
    n, none = len(token), len(vocabulary.pairs)
    following = np.arange(1, n + 1)
    previous = np.arange(-1, n - 1)
    places: dict[int, list[np.ndarray]] = {}
    active: list[int] = []

    def enter(ranks: np.ndarray, at: np.ndarray) -> None:
        """Add positions to the lists of their pairs."""
        real = ranks < none
        ranks, at = ranks[real], at[real]
        order = np.argsort(ranks, kind="stable")
        ranks, at = ranks[order], at[order]
        cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
        firsts = [0, *cuts.tolist()] if len(ranks) else []
        for low, high in zip(firsts, [*firsts[1:], len(ranks)]):
            rank = int(ranks[low])
            if rank not in places:
                places[rank] = []
                heapq.heappush(active, rank)
            places[rank].append(at[low:high])

    enter(vocabulary.ranks(token[:-1], token[1:]), np.arange(n - 1))
    while active:
        rank = heapq.heappop(active)
        lists = places.pop(rank)
        at = lists[0] if len(lists) == 1 else np.unique(np.concatenate(lists))
        a, b = vocabulary.left[rank], vocabulary.right[rank]
        at = at[token[at] == a]
        at = at[token[following[at]] == b]
        if a == b and len(at) > 1:  # of overlapping places, the first goes, then every second one
            at = np.unique(at)
            fresh = np.concatenate([[True], following[at[:-1]] != at[1:]])
            run = np.maximum.accumulate(np.where(fresh, np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - run) % 2 == 0]
        if not len(at):
            continue
        gone = following[at]
        token[at], token[gone] = vocabulary.merged[rank], -2
        after = following[gone]
        following[at], previous[after] = after, at
        ahead = previous[at]
        ahead = ahead[ahead >= 0]
        both = np.concatenate([ahead, at])
        enter(vocabulary.ranks(token[both], token[following[both]]), both)
    left = token >= 0
    return token[left], np.add.reduceat(left, np.concatenate([[0], ends[:-1] + 1])).astype(np.int64)


def _distinct(text: str, codes: np.ndarray, starts: np.ndarray) -> tuple[list[str], np.ndarray]:
    """The distinct words of ``text``, and for each word in order which of them it is."""
    ends = np.append(starts[1:], len(codes))
    _, first, each = np.unique(word_hashes(codes, starts, ends), return_index=True, return_inverse=True)
    words = [text[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist())]
    lengths = ends - starts
    same = (lengths[first][each] == lengths).all() and (codes[ranges(starts[first][each], lengths)] == codes).all()
    if not same:  # two words share a hash: compare the words themselves
        found: dict[str, int] = {}
        each = np.array([found.setdefault(text[a:b], len(found)) for a, b in zip(starts.tolist(), ends.tolist())])
        words = list(found)
    return words, each


def encode_texts(vocabulary: Vocabulary, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts one after another, and each text's number of ids."""
    pieces: list[str] = []
    owner: list[int] = []
    marks: list[int] = []  # a special token's id, or -1
    for i, text in enumerate(texts):
        parts = vocabulary.split_special.split(text) if vocabulary.split_special else [text]
        for k, part in enumerate(parts):
            if part:
                pieces.append(part)
                owner.append(i)
                marks.append(vocabulary.special[part] if k % 2 else -1)
    if not pieces:
        return np.zeros(0, np.int32), np.zeros(len(texts), np.int64)
    joined = "".join(pieces)
    codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    lengths = np.array([len(p) for p in pieces], np.int64)
    firsts = np.cumsum(lengths) - lengths
    starts = word_starts(codes, firsts)
    special = np.array(marks)
    if (special >= 0).any():  # a special token is one word
        inside = np.zeros(len(codes), bool)
        inside[ranges(firsts[special >= 0] + 1, lengths[special >= 0] - 1)] = True
        starts = starts[~inside[starts]]
    found, each = _distinct(joined, codes, starts)
    ids, sizes = merge_words(vocabulary, [w.encode("utf-8") for w in found])
    at = np.cumsum(sizes) - sizes
    piece = np.searchsorted(firsts, starts, "right") - 1
    counts = sizes[each]
    if (special >= 0).any():
        ids = np.concatenate([ids, special[special >= 0]])
        single = special[piece] >= 0
        counts = np.where(single, 1, counts)
        begin = at[each]
        begin[single] = len(ids) - (special >= 0).sum() + np.arange(single.sum())
    else:
        begin = at[each]
    total = np.bincount(np.array(owner)[piece], counts, len(texts)).astype(np.int64)
    return ids[ranges(begin, counts)].astype(np.int32), total


def _cut(text: str) -> list[str]:
    """A long text in parts that are encoded as they would be in the whole."""
    parts, start = [], 0
    while len(text) - start > BLOCK and (place := CUT.search(text, start + BLOCK - 1)):
        parts.append(text[start:place.start()])
        start = place.start()
    return [*parts, text[start:]]



@lru_cache(2)
def _parsed(text: str) -> Vocabulary:
    return Vocabulary(text)


def encode(docs: DataFrame, tokenizer: str, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """Replace the text column by the column of its token ids, as the tokenizer's own library encodes it.

    Special tokens that stand in a text are encoded as such; none are added.  A null or empty text has no ids.
    All other columns stay as they are, but one named like the ids is replaced.  ``tokenizer`` is the file's content; see :func:`read_tokenizer`.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    others = [c for c in docs.columns if c not in (text_col, ids_col)]
    rows = docs.select(*(F.col(f"`{c}`") for c in others), text_or_empty(text_col).alias(text_col))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _parsed(shared.value)
        for batch in batches:
            column = batch.column(batch.num_columns - 1)
            for low, high in spans(text_lengths(column), BLOCK):
                texts = column.slice(low, high - low).to_pylist()
                if len(texts) == 1:
                    parts = [encode_texts(vocabulary, [p])[0] for p in _cut(texts[0])]
                    ids, sizes = np.concatenate(parts), np.array([sum(map(len, parts))])
                else:
                    ids, sizes = encode_texts(vocabulary, texts)
                kept = [c.slice(low, high - low) for c in batch.columns[:-1]]
                yield pa.RecordBatch.from_arrays([*kept, list_array(ids, sizes)], names=[*others, ids_col])

    schema = rows.drop(text_col).withColumn(ids_col, F.array().cast("array<int>")).schema
    return rows.mapInArrow(run, schema)


def decode(tokens: DataFrame, tokenizer: str, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """Add the text that the ids stand for, in place of a column of that name; bytes that aren't UTF-8 become replacement characters.

    Special tokens appear as their text.  Null or empty ids give the empty text; an id outside the vocabulary
    raises an error.
    """
    shared = tokens.sparkSession.sparkContext.broadcast(tokenizer)
    rows = tokens.drop(text_col).withColumn(ids_col, F.coalesce(F.col(ids_col), F.array().cast("array<int>")))
    names = [*rows.columns, text_col]
    at = names.index(ids_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _parsed(shared.value)
        for batch in batches:
            sizes = batch.column(at).value_lengths().to_numpy()
            for low, high in spans(sizes.tolist(), BLOCK):
                part = batch.slice(low, high - low)
                ids = part.column(at).flatten().to_numpy()
                if len(ids) and not 0 <= ids.min() <= ids.max() < vocabulary.size:
                    raise ValueError("a token id is outside the vocabulary")
                lengths = vocabulary.lengths[ids]
                data = vocabulary.bytes[ranges(vocabulary.starts[ids], lengths)].tobytes()
                ends = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(sizes[low:high])])].tolist()
                texts = [data[a:b].decode("utf-8", "replace") for a, b in zip(ends, ends[1:])]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names=names)

    return rows.mapInArrow(run, rows.withColumn(text_col, F.lit("")).schema)


def read_tokenizer(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The content of a tokenizer file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode all documents; per document the number of tokens and digests of the ids and the text."""
    tokenizer = read_tokenizer()
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    decoded = decode(encode(docs, tokenizer), tokenizer)
    return decoded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
