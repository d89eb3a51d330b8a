"""Daily device health per firmware and region, on rows worked out by hand."""

from __future__ import annotations

import datetime as dt

from boxlog.operators.enrich import device_health_by_firmware
from conftest import make_log

LINE = 's^0^0^t^<d>{}</d>^{}'


def test_health_by_firmware_and_region(spark):
    log = make_log(spark, [
        LINE.format('<nv n="Temperature" v="40"/>', "A"),
        LINE.format('<nv n="Temperature" v=" 60.5 "/><nv n="BadBlocks" v="3"/>', "A"),
        LINE.format('<nv n="Temperature" v="70"/>', "B"),
        LINE.format('<nv n="Temperature" v="hot"/><nv n="Snr" v="9"/>', "B"),
        LINE.format('<nv n="MemFree" v="5"/><x n="MemFree" v="1e1"/><nv n="MemFree" v=""/>', "C"),  # not registered
        's^0^0^t^<d ver="2"><nv n="BadBlocks" v="3"/></d>^B',  # bad blocks behind another root don't count
        LINE.format('<nv n="Temperature" v="99"/>', ""),  # no device
        LINE.format('<nv n="Temperature" v="20"/>', "A"),  # as the next version is registered
    ])
    log = log.unionByName(log.where("line_id <= 2"))  # copies
    early, later = dt.datetime(2026, 1, 1), dt.datetime(2026, 3, 2, 8, 7)
    registry = spark.createDataFrame(
        [("A", 1, "f1", "north", early), ("A", 1, "f2", "north", later), ("B", 2, "f1", "north", early)],
        "device_id STRING, household_id BIGINT, firmware STRING, region_code STRING, updated_at TIMESTAMP")
    day = dt.date(2026, 3, 2)
    assert [tuple(r) for r in device_health_by_firmware(log, registry).collect()] == [
        (day, None, None, 1, 1, 0, 0.0, None, None, None, 10.0),
        (day, "f1", "north", 5, 2, 1, 0.5, (40 + 60.5 + 70) / 3, None, 9.0, None),
        (day, "f2", "north", 1, 1, 0, 0.0, 20.0, None, None, None),
    ]
