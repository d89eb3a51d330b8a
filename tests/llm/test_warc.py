"""Archives read back equal what was written; the files are valid for a plain Zstandard reader."""

from __future__ import annotations

import base64
import glob
import hashlib

import pytest

from boxlog.llm import warc
from boxlog.session import run_dir

SCHEMA = "page_id bigint, url string, html string, refers_to string"


def pages(spark):
    html = [None, "", "<p>a</p>", "<p>a</p>", "<p>\r\n\r\nWARC/1.1 é</p>", "x" * 300_000, "<p>a</p>"] + [f"<p>page {i} of many {i * i}</p>" * 9 for i in range(60)]
    rows = [(i, f"http://example.com/{i}\n" if i else None, h, "other") for i, h in enumerate(html)]
    return rows + [(None, "http://example.com/none", "<p>a</p>", None)]


@pytest.mark.parametrize("least", [0, 5])
def test_round_trip(spark, least):
    rows = pages(spark)
    path = run_dir(spark, "archive_test")
    warc.write_archive(spark.createDataFrame(rows, SCHEMA).repartition(3), path, min_revisit_bytes=least)
    found = {r.page_id: r for r in warc.read_archive(spark, path).collect()}
    assert len(found) == len(rows)
    first = {}
    for i, url, html, _ in rows:
        data = (html or "").encode()
        row = found[i]
        leader = first.setdefault(data, i) if len(data) >= least and i is not None else i
        assert (row.payload_bytes, row.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert (row.record_type, row.refers_to) == (("response", None) if leader == i else ("revisit", leader))
        assert row.html == ((html or "") if leader == i else None)
        assert row.url == (url and url.strip())


def test_dictionary_leads_every_file_and_damage_is_noticed(spark):
    path = run_dir(spark, "archive_test")
    warc.write_archive(spark.createDataFrame(pages(spark), SCHEMA), path)
    files = [open(f, "rb").read() for f in glob.glob(f"{path}/part-*")]
    assert all(f.startswith(warc.DICTIONARY_FRAME) for f in files if f)
    whole = max(files, key=len)
    assert sum(1 for _ in warc._frames(memoryview(whole))) > 1
    with pytest.raises(ValueError, match="ends within a record"):
        list(warc._frames(memoryview(whole[:-20])))


def test_empty_table(spark):
    path = run_dir(spark, "archive_test")
    warc.write_archive(spark.createDataFrame([], SCHEMA), path)
    assert warc.read_archive(spark, path).collect() == []
