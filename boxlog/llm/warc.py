"""Web archives in WARC form, each record compressed on its own with a Zstandard dictionary.

The dictionary is built from a bounded sample of the records.  Every archive file starts with it, in a
skippable frame, so that a file can be read without any other.  Each record follows as a frame of its own.
Spark's text writer puts the files in place, so that an archive can lie in any store that Spark reaches and a
task that is lost is simply run again; the "line separator" is an empty skippable frame, which readers pass over.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxlog.llm.blocks import text_or_empty
from boxlog.session import run_dir

#: First bytes of the skippable frame with the dictionary, and a whole skippable frame without content.
DICTIONARY_FRAME = bytes.fromhex("5D2A4D18")
EMPTY_FRAME = bytes.fromhex("502A4D1800000000")
#: Records that the dictionary is built from, at most so many bytes of each, and its own size.
SAMPLE, SAMPLE_BYTES, DICTIONARY_BYTES = 1000, 16_384, 65_536
READ = 1 << 16


def build_dictionary(pages: DataFrame, html_col: str = "html", sample: int = SAMPLE) -> bytes:
    """A Zstandard dictionary from a seeded sample of the payloads; empty where they are too few to learn from.

    Rows are drawn in proportion to their number, so that all partitions together send about ``sample`` of them.
    """
    payload = F.substring(text_or_empty(html_col), 1, SAMPLE_BYTES // 4)
    share = min(1.0, sample / max(pages.count(), 1))
    rows = pages.select(payload.alias("payload")).sample(share, seed=0).limit(sample).collect()
    samples = [r.payload.encode() for r in rows if r.payload]
    if len(samples) < 10:
        return b""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:  # samples too small or too much alike
        return b""


def _record(page: dict, date: str) -> bytes:
    """A response with its payload, or a revisit that names the response with the same payload."""
    revisit = page["refers_to"] is not None
    payload = page["html"].encode("utf-8", "surrogatepass")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, str(page['page_id']))}>",
        "WARC-Date": date,
        "WARC-Target-URI": "".join(c for c in page["url"] or "" if c >= " ") or None,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "WARC-Refers-To": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, str(page['refers_to']))}>" if revisit else None,
        "X-Page-ID": page["page_id"],
        "X-Refers-To-Page-ID": page["refers_to"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(body),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode() + body + b"\r\n\r\n"


def write_archive(pages: DataFrame, path: str, *, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                  min_revisit_bytes: int = 0, date: str = "1970-01-01T00:00:00Z", sample: int = SAMPLE) -> None:
    """Write a record for every row of ``pages`` to archive files in the new folder ``path``.

    Of equal payloads of at least ``min_revisit_bytes`` bytes, the row with the smallest id becomes the response
    and the others revisit it.  Null payloads are empty ones, a null id is written as no id and never revisits,
    and rows that repeat both id and payload are each written as a response.
    """
    dictionary = build_dictionary(pages, html_col, sample)
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), text_or_empty(html_col).alias("html"))
    rows = rows.withColumn("payload_key", F.sha2(F.col("html").cast("binary"), 256))
    first = rows.where(F.octet_length("html") >= min_revisit_bytes).groupBy("payload_key").agg(F.min("page_id").alias("first_id"))
    rows = rows.join(first, "payload_key", "left").select(
        "page_id", "url", "html", F.when(F.col("first_id") < F.col("page_id"), F.col("first_id")).alias("refers_to"))

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compressor = zstandard.ZstdCompressor(level=3, dict_data=known, write_checksum=True)
        frames = [DICTIONARY_FRAME + struct.pack("<I", len(dictionary)) + dictionary]
        for batch in batches:
            for i in range(batch.num_rows):
                page = {name: batch.column(k)[i].as_py() for k, name in enumerate(("page_id", "url", "html", "refers_to"))}
                frames.append(compressor.compress(_record(page, date)))
                if len(frames) >= 1000:
                    yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], names=["frame"])
                    frames = []
            if frames:
                yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], names=["frame"])
                frames = []

    frames = rows.mapInArrow(compress, "frame binary").select(F.col("frame").cast("string").alias("value"))
    frames.write.option("lineSep", EMPTY_FRAME.decode("ascii")).option("compression", "none").text(path)


def _frames(content: memoryview) -> Iterator[bytes]:
    """The decompressed frames of an archive file; skippable frames but for the dictionary are passed over."""
    decompressor, at = zstandard.ZstdDecompressor(), 0
    while at < len(content):
        magic = bytes(content[at:at + 4])
        if magic[1:] == DICTIONARY_FRAME[1:] and magic[0] & 0xF0 == 0x50:
            size = struct.unpack("<I", content[at + 4:at + 8])[0]
            if magic == DICTIONARY_FRAME and size:
                known = zstandard.ZstdCompressionDict(bytes(content[at + 8:at + 8 + size]))
                decompressor = zstandard.ZstdDecompressor(dict_data=known)
            at += 8 + size
            continue
        frame, parts = decompressor.decompressobj(), []
        while not frame.eof:
            if at >= len(content):
                raise ValueError("an archive file ends within a record")
            piece = content[at:at + READ]
            parts.append(frame.decompress(piece))
            at += len(piece) - len(frame.unused_data)
        yield b"".join(parts)


def _parse(record: bytes) -> tuple:
    """The fields of one record; a response's digest is checked against its payload."""
    head, _, body = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = body[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = next(int(line.split(b": ")[1]) for line in http.split(b"\r\n") if line.startswith(b"Content-Length"))
    digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"]
    if kind == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"the payload of record {fields['WARC-Record-ID']} doesn't match its digest")
    number = lambda name: int(fields[name]) if name in fields else None
    return (number("X-Page-ID"), fields.get("WARC-Target-URI"), kind, size, digest, number("X-Refers-To-Page-ID"),
            payload.decode("utf-8", "surrogatepass") if kind == "response" else None)


_COLUMNS = {"page_id": pa.int64(), "url": pa.string(), "record_type": pa.string(), "payload_bytes": pa.int64(),
            "payload_digest": pa.string(), "refers_to": pa.int64(), "html": pa.string()}


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archive files in ``path``: ids, url, type, size and digest of the full payload, and html.

    ``html`` is null for revisits.  A damaged file raises an error.
    """

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []

        def ready() -> pa.RecordBatch:
            columns = list(zip(*out)) or [()] * len(_COLUMNS)
            out.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, _COLUMNS.values())], names=list(_COLUMNS))

        for batch in batches:
            for content in batch.column(0):
                size = 0
                for record in _frames(memoryview(content.as_buffer())):
                    out.append(_parse(record))
                    size += len(record)
                    if size > 1 << 23:
                        yield ready()
                        size = 0
                yield ready()

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    return files.mapInArrow(unpack, "page_id bigint, url string, record_type string, payload_bytes bigint, "
                                    "payload_digest string, refers_to bigint, html string")


def page_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages and list the records read back from the archive."""
    path = run_dir(spark, "page_archive")
    write_archive(spark.read.parquet(f"{tables_dir}/pages.parquet"), path)
    return read_archive(spark, path).drop("html").select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
