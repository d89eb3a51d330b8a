"""Weekly retention on a hand-worked log with a silent week, and key-press pairs with copies."""

from __future__ import annotations

import datetime as dt

from boxlog.operators import profiles, sessions


def _line(device, code=107):
    return f's^0^{code}^t^<d><nv n="ButtonName" v="Ok"/></d>^{device}'


def _log(spark, rows):
    return spark.createDataFrame(
        [(i, ts, "edge00/20260302/stb_08_test.log", line) for i, ts, line in rows],
        "line_id BIGINT, received_at TIMESTAMP, source_file STRING, line STRING")


def test_weeks_with_a_silent_week(spark):
    monday = dt.datetime(2026, 3, 2, 10, 0)
    week = dt.timedelta(days=7)
    rows = [
        (1, monday, _line("A")), (2, monday + dt.timedelta(days=6, hours=13), _line("A")),  # Sunday, same week
        (3, monday, _line("B")),
        (4, monday + week, _line("A")),
        # the third week is silent
        (5, monday + 3 * week, _line("B")), (6, monday + 3 * week, _line("C")),
        (7, monday + 3 * week, 's^0^x^t^<d/>^D'),  # no integer code: not activity
        (8, monday + 3 * week, _line("")),  # no device id: not activity
    ]
    got = [tuple(r) for r in profiles.weekly_device_retention(_log(spark, rows)).collect()]
    d = monday.date()
    assert got == [
        (d, 2, 2, 0, 0, 0),
        (d + week, 1, 0, 1, 0, 1),
        (d + 2 * week, 0, 0, 0, 0, 1),
        (d + 3 * week, 2, 1, 0, 1, 0),
    ]


def _press(button, device):
    return f's^0^107^t^<d><nv n="ButtonName" v="{button}"/></d>^{device}'


def test_button_pairs_keep_repeats_and_skip_copies(spark):
    t0 = dt.datetime(2026, 3, 2, 8, 0)
    rows = [
        (1, t0, _press("Up", "A")),
        (2, t0 + dt.timedelta(minutes=1), _press("Up", "A")),
        (2, t0 + dt.timedelta(minutes=1), _press("Up", "A")),  # a re-delivered copy
        (3, t0 + dt.timedelta(hours=2), _press("Ok", "A")),  # the next hour bucket
        (4, t0, _press("Ok", "B")),
    ]
    got = {(r.from_button, r.to_button): r.transitions for r in sessions.button_transitions(_log(spark, rows)).collect()}
    assert got == {("Up", "Up"): 1, ("Up", "Ok"): 1}
