"""Properties over generated records: decoding undoes rendering, and results ignore row order and partitioning."""

from __future__ import annotations

import datetime as dt
from xml.sax.saxutils import quoteattr

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from boxlog.functions import xml
from boxlog.operators import analyses, sessions

NAMES = st.text(alphabet="abcXYZ019_", min_size=1, max_size=6)
# Printable text with the characters XML must escape; tabs and newlines are left out because XML
# normalises them to spaces inside attribute values.
VALUES = st.one_of(st.none(), st.text(alphabet=" abc&<>\"'=/;é€", max_size=8))
ATTRS = st.lists(st.tuples(NAMES, VALUES), max_size=5)
TAGS = st.sampled_from(["nv", "key", "a"])


def _render(pairs, tag):
    children = "".join(
        f"<{tag} n={quoteattr(n)}" + ("" if v is None else f" v={quoteattr(v)}") + "/>" for n, v in pairs)
    return f"<d>{children}</d>"


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(ATTRS, TAGS), min_size=1, max_size=20))
def test_decoding_undoes_rendering(spark, records):
    payloads = [(i, _render(pairs, tag)) for i, (pairs, tag) in enumerate(records)]
    df = spark.createDataFrame(payloads, "i INT, payload STRING")
    parsed = df.select("i", "payload", xml.parse_payload("payload").alias("p"))
    bad = xml.is_bad_xml(F.col("payload"), F.col("p"))
    rows = parsed.select("i", bad.alias("bad"), xml.attributes(F.col("p"), bad).alias("attrs")).collect()
    got = {r.i: (r.bad, [(a.name, a.value) for a in r.attrs]) for r in rows}
    assert got == {i: (False, pairs) for i, (pairs, _tag) in enumerate(records)}


# Made-up tuning and power lines: a few devices, channels and states, with re-delivered copies.
LINE = st.one_of(
    st.tuples(st.just(100), st.sampled_from("ABC"), st.integers(0, 9), st.integers(0, 5000),
              st.sampled_from(["LiveTVMediaChannel", "VodMediaChannel"])),
    st.tuples(st.just(101), st.sampled_from("ABC"), st.sampled_from(["ON", "OFF", "On"])),
)


def _text(rec):
    if rec[0] == 100:
        _, dev, ch, dur, kind = rec
        return (f's^0^100^t^<d><nv n="Duration" v="{dur}"/><nv n="ChannelNumber" v="{ch}"/>'
                f'<nv n="ChannelType" v="{kind}"/></d>^{dev}')
    _, dev, state = rec
    return f's^0^101^t^<d><nv n="PowerState" v="{state}"/></d>^{dev}'


def _results(log):
    return {
        "top": [tuple(r) for r in analyses.top_devices_by_duration(log).collect()],
        "live": [tuple(r) for r in analyses.live_tv_events_by_device(log).collect()],
        "power": [tuple(r) for r in analyses.power_state_device_totals(log).collect()],
        "switches": sorted(tuple(r) for r in sessions.channel_transitions(log).collect()),
        "sessions": sorted(tuple(r) for r in sessions.viewing_sessions(log).collect()),
        "cycles": sorted(tuple(r) for r in sessions.power_cycle_counts(log).collect()),
    }


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(LINE, st.integers(0, 240), st.booleans()), min_size=1, max_size=40), st.randoms())
def test_results_ignore_row_order_and_partitions(spark, recs, rnd):
    start = dt.datetime(2026, 3, 2, 8, 0)
    rows = []
    for i, (rec, minute, copied) in enumerate(recs):
        row = (i + 1, start + dt.timedelta(minutes=minute), "edge00/20260302/stb_08_test.log", _text(rec))
        rows += [row, row] if copied else [row]
    schema = "line_id BIGINT, received_at TIMESTAMP, source_file STRING, line STRING"
    base = _results(spark.createDataFrame(rows, schema).coalesce(1))
    rnd.shuffle(rows)
    shuffled = spark.createDataFrame(rows, schema).repartition(rnd.randint(2, 7))
    assert _results(shuffled) == base
