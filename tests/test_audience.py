"""Audience figures against a count of every second of a small made-up log."""

from __future__ import annotations

import datetime as dt
import random

from boxlog.operators import audience
from conftest import make_log

START = dt.datetime(2026, 3, 2, 8)
TUNING = 's^0^100^t^<d><nv n="Duration" v="{}"/><nv n="ChannelNumber" v="{}"/><nv n="ChannelType" v="{}"/></d>^{}'
AIRINGS = "airing_id BIGINT, channel_number INT, program_id STRING, starts_at TIMESTAMP, ends_at TIMESTAMP"


def events():
    """(arrival, duration, channel, type, device) of each line; many overlap, some last for hours."""
    rng = random.Random(2)
    kinds = ["LiveTVMediaChannel"] * 9 + ["VodMediaChannel"]
    return [(60 * i, rng.choice([0, -5, 1, 59, 60, 61, 600, 900, 4000, 20_000]), rng.randint(1, 3), rng.choice(kinds), rng.choice("ABCD"))
            for i in range(150)] + [(9000, 100, 1, kinds[0], "")]


def log(spark):
    lines = make_log(spark, [TUNING.format(d, c, t, who) for _, d, c, t, who in events()], START)
    return lines.unionByName(lines.where("line_id % 7 = 0"))  # copies


def seconds():
    """The (channel, device, second) triples with viewing; second 0 is the one that starts at 8:00."""
    return {(c, who, s) for at, d, c, t, who in events() if t == "LiveTVMediaChannel" and who for s in range(at - d, at)}


def test_quarters_equal_a_count_of_seconds(spark):
    seen = {}
    for c, who, s in seconds():
        devices = seen.setdefault((s // 900, c), {})
        devices[who] = devices.get(who, 0) + 1
    total = {}
    for (q, _), devices in seen.items():
        total[q] = total.get(q, 0) + sum(devices.values())
    expected = sorted((START + dt.timedelta(seconds=900 * q), c, len(d), float(sum(d.values())), round(sum(d.values()) / total[q], 9)) for (q, c), d in seen.items())
    got = audience.channel_audience_by_quarter_hour(log(spark)).collect()
    assert sorted((*r[:4], round(r.share, 9)) for r in got) == expected


def test_airings_equal_a_count_of_seconds(spark):
    shown = [(1, 1, "p", 0, 3600), (2, 1, "q", 3300, 5000), (3, 2, None, -20_000, 9_000), (4, 2, "p", 100, 101), (5, 9, "p", 0, 60),
             (6, 1, "p", 7_200, None), (7, 1, "p", 600, 600), (8, 3, "r", 50_000, 50_100), (9, None, "r", 0, 3600)]
    time = lambda s: None if s is None else START + dt.timedelta(seconds=s)
    airings = spark.createDataFrame([(i, c, p, time(a), time(b)) for i, c, p, a, b in shown], AIRINGS)
    watched, expected = seconds(), []
    for i, c, p, a, b in shown:
        if b is not None and b > a:
            during = [who for channel, who, s in watched if channel == c and a <= s < b]
            expected.append((i, c, p, time(a), len(set(during)), float(len(during)), round(len(during) / (b - a), 9)))
    got = audience.airing_audience(log(spark), airings, slot_secs=1000).collect()
    assert sorted((*r[:6], round(r.avg_audience, 9)) for r in got) == expected


def test_flow_equals_a_count_of_seconds(spark):
    shown = [(1, 1, "p", 0, 3600), (2, 1, "q", 3600, 5000), (3, 1, "r", 4700, 9000), (4, 1, "s", 9000, None), (5, 1, "t", 9100, 9200),
             (6, 2, "p", 100, 2000), (7, 2, None, 2000, 2060), (8, 3, "p", 0, 7000), (10, 3, "b", 7000, 7300), (9, 3, "a", 7000, 7001), (11, 9, "p", 0, 9)]
    time = lambda s: None if s is None else START + dt.timedelta(seconds=s)
    airings = spark.createDataFrame([(i, c, p, time(a), time(b)) for i, c, p, a, b in shown], AIRINGS)
    watched = seconds()
    during = lambda a, b, wanted: {who for channel, who, s in watched if wanted(channel) and a <= s < b}
    expected = []
    for channel in (1, 2, 3, 9):
        order = sorted((r for r in shown if r[1] == channel), key=lambda r: (r[3], r[0]))
        for (i, c, p, a, b), (j, _, q, start, end) in zip(order, order[1:]):
            if b is not None and end is not None:
                here, after = during(a, b, lambda x: x == c), during(start, end, lambda x: x == c)
                moved = (here - after) & during(start, end, lambda x: x != c)
                expected.append((i, c, p, time(a), j, q, len(here), len(after), len(here & after), len(moved), len(here - after - moved),
                                 len(here & after) / len(here) if here else None))
    assert sorted(tuple(r) for r in audience.audience_flow(log(spark), airings, slot_secs=1000).collect()) == sorted(expected)
    assert any(r[9] for r in expected)  # somebody switched


def test_peak_load_equals_a_count_of_seconds(spark):
    rng = random.Random(5)
    night = dt.datetime(2026, 3, 2, 22)
    made = [(60 * i, rng.choice([0, -1, 1, 60, 61, 3000, 90_000]), rng.choice("ABCDE")) for i in range(200)]
    lines = make_log(spark, [TUNING.format(d, 1, "VodMediaChannel", who) for _, d, who in made], night)
    registry = spark.createDataFrame(
        [(who, 1, "m", "f", region, None, night + dt.timedelta(seconds=at), "active") for who, region, at in
         [("A", "N", -9), ("B", "N", -9), ("B", "S", 6000), ("C", None, -9), ("D", "S", 3000)]],
        "device_id STRING, household_id BIGINT, model STRING, firmware STRING, region_code STRING, activated_on DATE, updated_at TIMESTAMP, status STRING")
    region = lambda who, at: {"A": "N", "B": "S" if at >= 6000 else "N", "D": "S" if at >= 3000 else None}.get(who)
    load = {}
    for at, d, who in made:
        for s in range(at - d, at):
            load.setdefault((region(who, at), (night + dt.timedelta(seconds=s)).date()), {}).setdefault(s, set()).add(who)
    expected = []
    for (where, day), by_second in load.items():
        peak = max(map(len, by_second.values()))
        first = min(s for s, devices in by_second.items() if len(devices) == peak)
        expected.append((where or "", day, peak, night + dt.timedelta(seconds=first), float(sum(map(len, by_second.values())))))
    got = audience.vod_peak_load(lines.unionByName(lines), registry).collect()
    assert sorted((r[0] or "", *r[1:]) for r in got) == sorted(expected)


def test_a_log_without_viewing(spark):
    airings = spark.createDataFrame([(1, 1, "p", START, START + dt.timedelta(hours=1))], AIRINGS)
    assert [tuple(r)[4:] for r in audience.airing_audience(make_log(spark, [""]), airings).collect()] == [(0, 0.0, 0.0)]
    assert audience.channel_audience_by_quarter_hour(make_log(spark, [""])).collect() == []
    assert audience.airing_audience(log(spark), airings.limit(0)).collect() == []
