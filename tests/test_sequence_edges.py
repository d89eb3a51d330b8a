"""Hand-worked edges of the per-device sequence jobs: power cycles and purchases after video-on-demand tuning."""

from __future__ import annotations

import datetime as dt

from boxlog.operators import sessions


def _power(state, device):
    return f's^0^101^t^<d><nv n="PowerState" v="{state}"/></d>^{device}'


def test_hand_worked_cycles(spark):
    t0 = dt.datetime(2026, 3, 2, 8, 0, 0)
    rows = [
        # device A: OFF ON | ON (copy) OFF On OFF | ON  -> two cycles; hours 8, 9 and 11
        (1, t0, _power("OFF", "A")),
        (2, t0 + dt.timedelta(minutes=59), _power("ON", "A")),
        (2, t0 + dt.timedelta(minutes=59), _power("ON", "A")),
        (3, t0 + dt.timedelta(minutes=70), _power("OFF", "A")),
        (4, t0 + dt.timedelta(minutes=80), _power("On", "A")),
        (5, t0 + dt.timedelta(minutes=90), _power("OFF", "A")),
        (6, t0 + dt.timedelta(hours=3), _power("ON", "A")),
        # device B: only ON -> no cycle
        (7, t0, _power("ON", "B")),
        # device C: same instant, line id decides the order: OFF(8) then ON(9) -> one cycle
        (9, t0 + dt.timedelta(hours=5), _power("ON", "C")),
        (8, t0 + dt.timedelta(hours=5), _power("OFF", "C")),
        # device D: only a state that is not exactly ON or OFF -> no row
        (10, t0, _power(" ON ", "D")),
    ]
    log = spark.createDataFrame(
        [(i, ts, "edge00/20260302/stb_08_test.log", line) for i, ts, line in rows],
        "line_id BIGINT, received_at TIMESTAMP, source_file STRING, line STRING")
    got = {r.device_id: r.power_cycles for r in sessions.power_cycle_counts(log).collect()}
    assert got == {"A": 2, "B": 0, "C": 1}
    assert got == {r.device_id: r.power_cycles for r in sessions.power_cycle_counts(log, bucket_secs=60).collect()}


def _vod(device):
    return (f's^0^100^t^<d><nv n="Duration" v="60"/><nv n="ChannelNumber" v="900"/>'
            f'<nv n="ChannelType" v="VodMediaChannel"/></d>^{device}')


def _buy(offer, device):
    return f's^0^102^t^<d><nv n="OfferId" v="{offer}"/><nv n="Price" v="3.99"/></d>^{device}'


def test_purchases_after_vod_tuning_window_edges(spark):
    t0 = dt.datetime(2026, 3, 2, 8, 59, 30)  # the window crosses the 09:00 bucket boundary
    h = dt.timedelta(hours=1)
    rows = [
        (1, t0, _vod("A")),
        (2, t0 + h, _buy("o1", "A")),  # exactly one hour later: counts
        (3, t0 + h + dt.timedelta(seconds=1), _buy("o1", "A")),  # one second too late
        (4, t0 + h, _buy("o2", "B")),  # another device's tuning does not count
        (5, t0, _buy("o2", "A")),  # same instant as the tuning: counts
        (5, t0, _buy("o2", "A")),  # a copy of that purchase counts once
    ]
    log = spark.createDataFrame(
        [(i, ts, "edge00/20260302/stb_08_test.log", line) for i, ts, line in rows],
        "line_id BIGINT, received_at TIMESTAMP, source_file STRING, line STRING")
    got = {r.offer_id: (r.purchases, r.after_vod_tuning) for r in sessions.purchases_after_vod_tuning(log).collect()}
    assert got == {"o1": (2, 1), "o2": (2, 1)}
