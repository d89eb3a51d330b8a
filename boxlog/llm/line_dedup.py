"""Drop lines that many documents share, such as menus, notices and licence texts.

Every line is brought to a common form and hashed.  Documents are counted per hash, and a line that enough documents
hold stays only in the last of them.  Lines are dropped by their position, and the rest is put together in order.
Only hashes and positions are shuffled to find these lines; texts meet the positions once, at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxlog.llm.blocks import WHITE, save, text_or_empty

#: Lines with fewer characters are too common to say anything.
MIN_CHARS = 20
#: So many documents must hold a line before it is dropped.
MIN_DOCS = 3

_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
_ROWS_AT_ONCE = 100_000


def _long(line: bytes, min_chars: int) -> bool:
    """Whether UTF-8 text has at least ``min_chars`` characters; it is only decoded where its bytes leave this open."""
    return len(line) >= min_chars and (len(line) >= 4 * min_chars or len(line.decode("utf-8", "replace")) >= min_chars)


def line_keys(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = MIN_CHARS) -> DataFrame:
    """The lines that are long enough: ``id``, ``version`` of the text, ``at`` (from 0) and ``key``, a 128-bit hash.

    White space at both ends of a line and the case of A to Z don't count.  ``version`` tells apart different texts
    that share an id.
    """
    text = text_or_empty(text_col)
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("version"), text.cast("binary").alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[tuple[int, int, bytes]] = []

            def part() -> pa.RecordBatch:
                row, at, key = zip(*found) if found else ((), (), ())
                row = pa.array(row, pa.int32())
                return pa.RecordBatch.from_arrays(
                    [batch.column(0).take(row), batch.column(1).take(row), pa.array(at, pa.int32()), pa.array(key, pa.binary())],
                    names=["id", "version", "at", "key"])

            for row, text in enumerate(batch.column(2)):
                for at, line in enumerate(text.as_py().translate(_LOWER).split(b"\n")):
                    line = line.strip(WHITE.encode())
                    if _long(line, min_chars):
                        found.append((row, at, hashlib.blake2b(line, digest_size=16).digest()))
                        if len(found) == _ROWS_AT_ONCE:
                            yield part()
                            found.clear()
            yield part()

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(cut, f"id {kind}, version bigint, at int, key binary")


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """Where lines are to be dropped: ``id``, ``version`` of the text and the sorted positions ``dropped``."""
    keys = save(line_keys(docs, id_col, text_col, min_chars), "line_keys")
    # In a struct, a missing id counts as an id, below all others.
    holders = keys.groupBy("key").agg(F.count_distinct(F.struct("id")).alias("docs"), F.max(F.struct("id")).alias("last"))
    # Saved, so that Spark knows both sides of the join by size and splits the lines that very many documents hold.
    common = save(holders.where(F.col("docs") >= min_docs).select("key", F.col("last.id").alias("last_id")), "common_lines")
    extra = keys.join(common, "key").where(~F.col("id").eqNullSafe(F.col("last_id")))
    return extra.groupBy("id", "version").agg(F.sort_array(F.collect_set("at")).alias("dropped"))


def _shortened(docs: DataFrame, id_col: str, text_col: str, min_chars: int, min_docs: int) -> DataFrame:
    """Each row of ``docs`` as the struct ``row``, with the new ``text``, ``n_lines`` before and ``n_dropped``."""
    dropped = repeated_lines(docs, id_col, text_col, min_chars, min_docs)
    text = text_or_empty(text_col)
    rows = docs.select(F.struct("*").alias("row"), text.alias("text"), F.xxhash64(text).alias("text_version"), F.col(id_col).alias("row_id"))
    same = (F.col("text_version") == F.col("version")) & F.col("row_id").eqNullSafe(F.col("id"))
    found = rows.join(dropped, same, "left").select(
        "row", F.coalesce("dropped", F.array().cast("array<int>")).alias("dropped"), F.split("text", "\n", -1).alias("lines"))
    # A generator keeps the split from being repeated for every piece below.
    found = found.select(F.inline(F.array(F.struct("row", "dropped", "lines"))))
    starts = F.concat(F.array(F.lit(1)), F.transform("dropped", lambda at: at + 2))
    ends = F.concat("dropped", F.array(F.size("lines")))
    pieces = F.zip_with(starts, ends, lambda start, end: F.slice("lines", start, end - start + 1))
    return found.select(
        "row", F.array_join(F.flatten(pieces), "\n").alias("text"),
        F.size("lines").cast("bigint").alias("n_lines"), F.size("dropped").cast("bigint").alias("n_dropped"))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """All rows and columns of ``docs``, their texts without the lines that documents share.

    A line of at least ``min_chars`` characters that at least ``min_docs`` documents hold stays only in the document
    with the largest id, there as often as it occurs.  Rows that share an id are one document; so are
    all rows without an id, which come before the others.  A null text counts as one empty line and comes back as the
    empty text, as does a text that loses all its lines.
    """
    kept = _shortened(docs, id_col, text_col, min_chars, min_docs)
    return kept.select(*(F.col("text").alias(c) if c == text_col else F.col("row").getField(c).alias(c) for c in docs.columns))


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its lines, how many of them are dropped as repeated, and the SHA-256 of what stays."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return _shortened(docs, "doc_id", "text", MIN_CHARS, MIN_DOCS).select(
        "row.doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
