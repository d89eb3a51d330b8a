"""The reach plan against a plain greedy choice over every household."""

from __future__ import annotations

import datetime as dt
import random

from boxlog.operators.reach import channel_reach_plan, reach_steps
from conftest import make_log

HOUSEHOLDS = "household_id BIGINT, channels ARRAY<INT>"


def greedy(households):
    """The same steps, chosen one at a time with all households in memory."""
    steps, reached = [], set()
    watched = {c: {h for h, channels in households if c in channels} for _, cs in households for c in cs}
    total = len(set().union(*watched.values())) if watched else 0
    while len(reached) < total:
        added, channel = min((-len(who - reached), c) for c, who in watched.items())
        reached |= watched[channel]
        steps.append((len(steps) + 1, channel, len(watched[channel]), -added, len(reached) / total))
    return steps


def test_steps_equal_a_plain_greedy_choice(spark):
    rng = random.Random(4)
    for together in (1, 3, 12):
        rows = [(h, sorted({int(rng.paretovariate(0.6)) % 40 for _ in range(rng.randint(1, 4))})) for h in range(150)]
        assert reach_steps(spark.createDataFrame(rows, HOUSEHOLDS), together) == greedy(rows)
    assert reach_steps(spark.createDataFrame([], HOUSEHOLDS)) == []


def test_only_known_boxes_and_channels_count(spark):
    line = 's^0^100^t^<d><nv n="Duration" v="{}"/><nv n="ChannelNumber" v="{}"/><nv n="ChannelType" v="LiveTVMediaChannel"/></d>^{}'
    made = [(9, 1, "A"), (9, 1, "B"), (9, 2, "C"), (9, 2, "stranger"), (9, 3, "C"), (0, 3, "A"), (9, 77, "A"), (9, 1, "")]
    log = make_log(spark, [line.format(*m) for m in made])
    start = dt.datetime(2026, 3, 1)
    registry = spark.createDataFrame(
        [("A", 9, start), ("A", 5, start + dt.timedelta(days=99)), ("B", 5, start), ("C", 6, start)], "device_id STRING, household_id BIGINT, updated_at TIMESTAMP")
    lineup = spark.createDataFrame([(1, "One"), (2, "Two"), (3, "Three")], "channel_number INT, channel_name STRING")
    spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    rows = [tuple(r) for r in channel_reach_plan(log.unionByName(log), registry, lineup).collect()]
    assert rows == [(1, 1, "One", 1, 1, 0.5), (2, 2, "Two", 1, 1, 1.0)]
