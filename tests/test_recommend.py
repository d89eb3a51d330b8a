"""Suggested programs: who gets what, against a plain ranking, and on devices with clear tastes (made up for the test)."""

from __future__ import annotations

import random

import numpy as np
import pytest

from boxlog.operators import recommend
from boxlog.session import shared_dir
from conftest import make_log

LINE = 's^0^115^t^<d><nv n="ProgramId" v="{}"/><nv n="DurationSecs" v="60"/></d>^{}'


@pytest.fixture
def tastes(spark):
    """Devices that record crime or sport; each has missed some programs of its kind."""
    shared_dir(spark)
    rng = random.Random(1)
    lines = [LINE.format(f"{kind}{i:02}", f"{kind}-fan{who}") for kind in ("crime", "sport") for who in range(30) for i in rng.sample(range(15), 10)]
    lines += [LINE.format("not in the guide", "crime-fan1"), LINE.format("crime00", ""), LINE.format("news", "only-news")]
    guide = spark.createDataFrame([(f"{kind}{i:02}",) for kind in ("crime", "sport") for i in range(15)] + [("news",), ("never recorded",)], "program_id STRING")
    return make_log(spark, lines), guide


def test_devices_get_programs_of_their_kind(tastes):
    log, guide = tastes
    got = recommend.program_recommendations(log.unionByName(log.where("line_id < 9")), guide, k=4, rank=4).collect()
    own = {(r.device_id, r.program_id) for r in recommend.recorded_programs(log, guide).collect()}
    by_device = {}
    for r in got:
        assert (r.device_id, r.program_id) not in own and r.program_id != "never recorded" and r.score is not None
        by_device.setdefault(r.device_id, []).append(r)
    assert len(by_device) == 61
    for device, rows in by_device.items():
        rows.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == [1, 2, 3, 4]
        assert [(-r.score, r.program_id) for r in rows] == sorted((-r.score, r.program_id) for r in rows)
        if device != "only-news":
            assert all(r.program_id[:5] == device[:5] for r in rows)
    everything = recommend.program_recommendations(log, guide, k=99, rank=4)
    assert everything.where("device_id = 'only-news'").count() == 30 and everything.where("device_id = 'crime-fan3'").count() == 21


def test_learned_suggestions_beat_the_most_recorded_here(tastes):
    rates = {r.method: r for r in recommend.recommendation_hit_rates(*tastes, k=5, rank=4).collect()}
    assert rates["learned"].devices == rates["most_recorded"].devices == 60
    assert rates["learned"].hit_rate > 0.5 > rates["most_recorded"].hit_rate


def test_blocks_give_the_plain_ranking(spark, monkeypatch):
    monkeypatch.setattr(recommend, "PROGRAMS", 7)
    rng = np.random.default_rng(3)
    programs, devices = rng.integers(0, 3, (40, 2)).astype(float), rng.integers(0, 3, (20, 2)).astype(float)  # many ties
    own = [sorted(rng.choice(40, rng.integers(0, 38), replace=False).tolist()) for _ in devices]
    best = recommend.best_programs(
        spark.createDataFrame([(i, f.tolist(), o) for i, (f, o) in enumerate(zip(devices, own))], "device INT, features ARRAY<DOUBLE>, own ARRAY<INT>"),
        spark.createDataFrame([(i, f.tolist()) for i, f in enumerate(programs)], "program INT, features ARRAY<DOUBLE>"), 5)
    expected = [(i, rank, p) for i in range(20) for rank, (_, p) in enumerate(
        sorted((-devices[i] @ programs[p], p) for p in range(40) if p not in own[i])[:5], 1)]
    assert sorted((r.device, r["rank"], r.program) for r in recommend._ranked(best, 5).collect()) == expected


def test_a_log_without_recordings(spark, tastes):
    log = make_log(spark, [""])
    assert recommend.program_recommendations(log, tastes[1]).collect() == recommend.recommendation_hit_rates(log, tastes[1]).collect() == []
