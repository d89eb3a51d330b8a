"""Recordings matched to broadcasts, against a plain search and on rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import random

from boxlog.operators import recordings
from conftest import make_log

DAY = dt.datetime(2026, 3, 2)
LINE = 's^0^{}^t^<d><nv n="ProgramId" v="{}"/><nv n="DurationSecs" v="{}"/></d>{}'
AIRINGS = "airing_id BIGINT, channel_number INT, program_id STRING, starts_at TIMESTAMP, ends_at TIMESTAMP"
LINEUP = "channel_number INT, channel_name STRING"


def at(hours):
    return DAY + dt.timedelta(hours=hours)


def test_latest_start_simulcasts_and_long_waits(spark):
    lines = [LINE.format(115, "p", 10, "^A"), LINE.format(118, "p", 20, "^A"), LINE.format(115, "p", "many", "^A"), LINE.format(115, "p", 40, "^"),
             LINE.format(115, "q", 50, "^B"), LINE.format(115, "new", 60, "^B"), LINE.format(115, "", 70, "^B"), LINE.format(118, "p", 80, "")]
    log = make_log(spark, lines, DAY, 6 * 3600)  # a line every six hours
    log = log.unionByName(log.where("line_id = 1"))  # a copy
    airings = spark.createDataFrame([
        (9, 5, "p", at(0), None), (8, 4, "p", at(0), at(1)), (7, 4, "p", at(0), at(1)), (1, None, "p", at(0), at(1)),  # start together
        (2, 5, "p", at(18), at(19)),  # starts as the fourth line arrives
        (3, 5, "q", at(-24 * 40), at(-24 * 39)), (4, 5, "q", at(25), at(26)),  # long before, and after, the recording
        (5, 6, "new", at(31), at(32)), (6, 6, None, at(0), at(1))], AIRINGS)
    expected = [(2, 5, "p", at(18), 2, 1, 120), (3, 5, "q", at(-24 * 40), 1, 1, 50), (7, 4, "p", at(0), 2, 1, 30)]
    assert sorted(tuple(r) for r in recordings.recordings_by_airing(log, airings).collect()) == expected
    lineup = spark.createDataFrame([(4, "Four"), (5, None), (7, "Seven")], LINEUP)
    got = recordings.recordings_by_channel(log, airings, lineup).collect()
    assert sorted((tuple(r) for r in got), key=str) == sorted([
        (4, "Four", 2, 1, 2, 1, 30, 0.5), (5, None, 4, 2, 3, 2, 170, 0.5), (6, None, 2, 0, 0, 0, 0, 0.0), (None, None, 1, 0, 0, 0, 0, 0.0)], key=str)


def test_equals_a_plain_search(spark):
    rng = random.Random(4)
    shown = [(i, rng.randint(1, 9), f"p{rng.randint(0, 9)}", at(rng.randint(-300, 500)), None) for i in range(300)]
    made = [(f"p{min(rng.randint(0, 12), rng.randint(0, 12))}", rng.randint(1, 99), rng.choice("ABCDEF")) for _ in range(400)]
    log = make_log(spark, [LINE.format(115, p, d, f"^{who}") for p, d, who in made], DAY, 3600)
    expected = {}
    for i, (program, secs, who) in enumerate(made):
        before = [(-(a[3] - DAY).total_seconds(), a[1], a[0], a) for a in shown if a[2] == program and a[3] <= at(i)]
        if before:
            n, devices, total = expected.get(min(before)[3][:4], (0, set(), 0))
            expected[min(before)[3][:4]] = (n + 1, devices | {who}, total + secs)
    airings = spark.createDataFrame(shown, AIRINGS)
    got = recordings.recordings_by_airing(log, airings)
    assert sorted(tuple(r) for r in got.collect()) == sorted((*a, n, len(d), t) for a, (n, d, t) in expected.items())
    by_channel = recordings.recordings_by_channel(log, airings, spark.createDataFrame([], LINEUP))
    assert by_channel.groupBy().sum("recordings").first() == got.groupBy().sum("recordings").first()
    assert by_channel.groupBy().sum("airings").first()[0] == len(shown)
