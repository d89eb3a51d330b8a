"""Jobs over a log that grows, ends within a week or is split another way."""

from __future__ import annotations

import datetime as dt

from boxlog.operators import models, sketches
from conftest import make_log


def test_forecast_starts_after_the_last_day_and_uses_all_days(spark):
    start = dt.date(2026, 3, 2)
    lines = ['s^1^100^t^<d><nv n="Duration" v="5"/><nv n="ChannelNumber" v="7"/></d>^A'] * 27
    log = make_log(spark, lines, start=dt.datetime(2026, 3, 2, 8), step_secs=86_400)
    rows = sorted(models.daily_volume_forecast(log).collect(), key=lambda r: r.day)
    assert [r.day for r in rows] == [start + dt.timedelta(days=27 + i) for i in range(7)]
    assert all(abs(r.forecast_events - 1) < 1e-9 for r in rows)


def test_sample_is_the_same_however_the_log_is_split(spark):
    log = make_log(spark, [f"line {i}" for i in range(20_000)])
    log = log.unionByName(log.where("line_id <= 5000"))
    draw = lambda n, seed=42: sorted(r.line_id for r in sketches.sample_box_log_by_code(log.repartition(n), 0.02, seed).collect())
    assert draw(3) == draw(7) != draw(3, seed=1)
    assert 380 < len(draw(3)) < 620
    both = log.where("line_id <= 5000").count() - 5000
    assert both == 5000 and len(set(draw(3)) & set(range(1, 5001))) > 130  # copies are drawn on their own
