"""Exact duplicates by composable polynomial fingerprints, confirmed by comparing the texts chunk by chunk.

Texts are equal when nothing but white space tells them apart.  A text's fingerprint is the value of the
polynomial whose coefficients are its UTF-8 bytes, modulo two primes.  Chunks are hashed independently of
each other, and the hash of two neighbours is ``left * base ** len(right) + right``, so a text of any length
is hashed in fixed-size pieces.

Texts whose fingerprint occurs more than once are then compared; all others are read, but not moved.  Each chunk is a
row keyed by fingerprint and position, and a group is confirmed when the smallest and the largest chunk at every position are the same.  Both are
aggregated before the shuffle: ten thousand copies in one task leave it as one row.  Should different texts
ever share a fingerprint, that group is told apart by SHA-256.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxlog.llm.blocks import FILTER_TEXTS, WHITE, kept_rows, save, text_or_empty
from boxlog.session import settings

#: Two primes just below 2 ** 31; a byte times a power, summed over a chunk, stays exact in a double.
PRIMES = (2147483647, 2147483629)
BASES = (1103515245, 1566083941)
CHUNK = 4096
COMPARED = 1 << 16
#: Bytes that are hashed at once.  They take eight times the memory meanwhile.
HASHED = 256 * CHUNK

_POWERS = np.empty((CHUNK, 2))
for _k in range(2):
    _value = 1
    for _i in range(CHUNK - 1, -1, -1):
        _POWERS[_i, _k] = _value
        _value = _value * BASES[_k] % PRIMES[_k]


def combine(left: tuple[int, int], right: tuple[int, int], right_length: int) -> tuple[int, int]:
    """The hash of two neighbouring pieces from their hashes and the length of the second."""
    a, b = ((x * pow(base, right_length, p) + y) % p for x, y, base, p in zip(left, right, BASES, PRIMES))
    return a, b


def polynomial(data: bytes) -> tuple[int, int]:
    """Hash ``data`` chunk by chunk; the first chunk is the one that may be short."""
    codes, short = np.frombuffer(data, np.uint8), len(data) % CHUNK
    value = tuple((codes[:short] @ _POWERS[CHUNK - short:]).astype(np.int64) % np.array(PRIMES))
    value = int(value[0]), int(value[1])
    for k in range(short, len(data), HASHED):
        chunks = (codes[k:k + HASHED].reshape(-1, CHUNK) @ _POWERS).astype(np.int64) % np.array(PRIMES)
        for a, b in chunks.tolist():
            value = combine(value, (a, b), CHUNK)
    return value


def _normal(text: str) -> bytes:
    return text.encode("utf-8", "surrogatepass").translate(None, WHITE.encode())


def _fingerprint(data: bytes, bits: int) -> int:
    a, b = polynomial(data)
    return (a << 31 | b) & ((1 << bits) - 1)


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", bits: int = 62) -> DataFrame:
    """Per row: id, ``n_chars`` of the text as it stands, ``n_bytes``, ``fingerprint`` and ``text_sha256`` of the
    text without white space.  Null counts as the empty text; null ids stay null."""
    rows = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            for text in batch.column(1):
                text = text.as_py()
                data = _normal(text)
                out.append((len(text), len(data), _fingerprint(data, bits), hashlib.sha256(data).hexdigest()))
            columns = list(zip(*out)) or [(), (), (), ()]
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                names=["id", "n_chars", "n_bytes", "fingerprint", "text_sha256"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(digest, f"id {kind}, n_chars bigint, n_bytes bigint, fingerprint bigint, text_sha256 string")


def _repeated(docs: DataFrame, marks: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The texts whose fingerprint occurs more than once, and perhaps a few others.

    They are chosen by a hash of their ids, which spreads a large group of copies over all tasks.
    """
    copies = marks.groupBy("n_bytes", "fingerprint").agg(F.count("*").alias("copies")).where("copies > 1")
    ids = save(marks.join(copies, ["n_bytes", "fingerprint"]).select(F.xxhash64("id").alias("id"), "copies"), "exact_dedup_repeated")
    # Spark makes a filter only from tables under a condition, so this one is stated again.
    return docs.select(F.xxhash64(F.col(id_col)).alias("id"), text_or_empty(text_col).alias("text")).join(ids.where("copies > 1"), "id", "left_semi").select("text")


def _unequal(texts: DataFrame, bits: int) -> DataFrame:
    """The fingerprints that different texts share, found by comparing chunk by chunk."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys: list[tuple[int, int, int]] = []
            chunks: list[bytes] = []
            for text in batch.column(0):
                data = _normal(text.as_py())
                mark = _fingerprint(data, bits)
                for k in range(0, len(data), COMPARED):
                    keys.append((len(data), mark, k))
                    chunks.append(data[k:k + COMPARED])
            columns = list(zip(*keys)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(c, pa.int64()) for c in columns), pa.array(chunks, pa.binary())],
                names=["n_bytes", "fingerprint", "at", "chunk"])

    chunks = texts.mapInArrow(cut, "n_bytes bigint, fingerprint bigint, at bigint, chunk binary")
    compared = chunks.groupBy("n_bytes", "fingerprint", "at").agg(F.min("chunk").alias("low"), F.max("chunk").alias("high"))
    return compared.where("low <> high").select("n_bytes", "fingerprint").distinct()


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", bits: int = 62) -> DataFrame:
    """Group the rows of ``docs`` by equal text and name the row of each group that stays.

    Returns a row per input row: the id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.  The row with
    the most characters stays, then the one with the smallest id (a null id comes last).  Null, empty and blank
    texts are equal to each other.  Rows that repeat an id and its text get the same verdict.  ``bits`` shortens
    the fingerprint, which only tests need.
    """
    marks = save(fingerprints(docs, id_col, text_col, bits), "exact_dedup")
    with settings(docs.sparkSession, FILTER_TEXTS):
        unequal = save(_unequal(_repeated(docs, marks, id_col, text_col), bits), "exact_dedup_unequal").withColumn("apart", F.lit(True))
    key = ["n_bytes", "fingerprint", "apart"]
    marks = marks.join(unequal, ["n_bytes", "fingerprint"], "left").withColumn(
        "apart", F.when(F.col("apart"), F.col("text_sha256")).otherwise(""))
    groups = marks.groupBy(key).agg(
        F.min_by("id", F.struct(-F.col("n_chars"), F.col("id").isNull(), "id")).alias("keep_id"),
        F.count("*").alias("group_size"))
    return marks.join(groups, key).select(
        F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each group of equal texts, with all its columns, chosen as in :func:`exact_duplicates`.

    Rows are told apart even if they share an id or have none.
    """
    return kept_rows(docs, id_col, "exact_dedup_rows", lambda rows, row: exact_duplicates(rows, row, text_col))


def document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact duplicates among all documents."""
    return exact_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
