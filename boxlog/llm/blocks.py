"""Helpers shared by the text operators: saved intermediate tables, Arrow columns and blocks of whole texts."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxlog.session import run_dir

#: The characters that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE = " \t\n\v\f\r"
#: A place where a long text may be cut: between a word character and a space before another one.
CUT = re.compile(r"(?<=\w) (?=\w)")
#: Where texts are chosen by a join, Spark drops most others before it shuffles texts.  By default it does so for large tables only.
FILTER_TEXTS = {"spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0",
                "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "1TB"}


def save(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet into the cluster's shared folder and read it again.

    Later steps then start from the written table, whichever executors are lost meanwhile.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused(name: str, df: DataFrame) -> str:
    """``name``, made longer until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def kept_rows(df: DataFrame, id_col: str, name: str, verdicts: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """The rows of ``df`` that ``verdicts`` doesn't mark as not ``kept``.

    ``verdicts`` gets the rows and the name of a column to use as their id.  It is different for every row, also where
    ``id_col`` is repeated or null, and sorts like ``id_col`` with null last.  It is saved, so it stays the same.
    """
    number = F.struct(F.col(id_col).isNull().alias("none"), F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("number"))
    row = unused("_row", df)
    rows = save(df.withColumn(row, number), name)
    dropped = verdicts(rows, row).where(~F.col("kept")).select(F.col(row).getField("number").alias("dropped"))
    return rows.join(dropped, rows[row].getField("number") == dropped["dropped"], "left_anti").drop(row)


def text_or_empty(column: str | Column) -> Column:
    """The text, with null as the empty text."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def words(column: str | Column) -> Column:
    """The words of a text: what stands between white space.  Null and blank texts have none."""
    trimmed = F.btrim(text_or_empty(column), F.lit(WHITE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))


def spans(lengths: list[int], most: int) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold at most ``most`` in total, or a single larger row."""
    start = total = 0
    for i, n in enumerate(lengths):
        if i > start and total + n > most:
            yield start, i
            start, total = i, 0
        total += n
    if start < len(lengths):
        yield start, len(lengths)


def text_lengths(column: pa.Array) -> list[int]:
    """Bytes of each text in an Arrow column."""
    return pc.fill_null(pc.binary_length(column), 0).to_pylist()


def list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """An Arrow list column from its flat values and each row's number of them."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of each range, one range after another."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))




#: An odd multiplier and its inverse modulo 2 ** 64, for hashes of all words of a block at once.
_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, 1 << 20), base, np.uint64)
        known[0] = 1
        known = np.cumprod(known)
        if n <= 1 << 22:
            _powers[base] = known
    return known[:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly, so that neighbours get unrelated values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each slice of ``codes``, from one running sum over all of them."""
    running = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * _power(_STEP, len(codes)), out=running[1:])
    return mix((running[ends] - running[starts]) * _power(_BACK, len(codes) + 1)[starts])


_BLANK = re.compile(r"[\x20\x09-\x0D]")
_WORDS_AT_ONCE = 1_000_000


def _hashed(text: str, first: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.where((codes >= 65) & (codes <= 90), codes + 32, codes)
    edge = np.ones(len(codes) + 2, bool)
    edge[1:-1] = (codes == 32) | ((codes >= 9) & (codes <= 13))
    starts, ends = np.flatnonzero(edge[:-2] & ~edge[1:-1]), np.flatnonzero(~edge[1:-1] & edge[2:]) + 1
    return word_hashes(codes, starts, ends if first is None else np.minimum(ends, starts + first)), starts


def lower_words(texts: list[str], first: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, A to Z in lower case, and each text's number of words.

    With ``first``, only so many characters of each word count.

    A single long text is cut between words, so memory beyond it grows with its words alone.
    """
    if len(texts) == 1:
        text, parts, start = texts[0], [], 0
        while len(text) - start > _WORDS_AT_ONCE and (place := _BLANK.search(text, start + _WORDS_AT_ONCE)):
            parts.append(_hashed(text[start:place.start()], first)[0])
            start = place.start()
        parts.append(_hashed(text[start:], first)[0])
        found = np.concatenate(parts)
        return found, np.array([len(found)])
    found, starts = _hashed("\n".join(texts), first)
    firsts = np.cumsum([0] + [len(t) + 1 for t in texts])
    return found, np.diff(np.searchsorted(starts, firsts))
