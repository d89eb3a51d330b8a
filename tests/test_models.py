"""Forecast and model jobs: exact checks on built inputs, held-out accuracy on the tables."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from boxlog.operators import analyses, models, profiles
from boxlog.sources.box_log import read_box_log, read_table
from conftest import make_log


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


def _brute_forecast(volume, first_day, weeks, horizon=7):
    """Weekday means scaled by the least-squares trend of weekly totals, in plain numpy."""
    out = {}
    for channel in {c for c, _, _ in volume}:
        grid = np.zeros((weeks, 7))
        for c, day, events in volume:
            offset = (day - first_day).days
            if c == channel and 0 <= offset < 7 * weeks:
                grid[offset // 7, offset % 7] += events
        totals = grid.sum(axis=1)
        k = np.arange(weeks)
        slope = np.polyfit(k, totals, 1)[0] if weeks > 1 else 0.0
        mean = totals.mean()
        next_week = max(mean + slope * (weeks - k.mean()), 0.0)
        scale = next_week / mean if mean > 0 else 0.0
        for h in range(horizon):
            day = first_day + dt.timedelta(days=7 * weeks + h)
            out[(channel, day)] = grid[:, (7 * weeks + h) % 7].mean() * scale
    return out


def test_forecast_matches_brute_force(spark):
    first = dt.date(2026, 3, 2)
    rng = np.random.default_rng(3)
    volume = []
    for channel in (1, 7, 42):
        for offset in range(28):
            if rng.random() < 0.8:  # some days have no events at all
                growth = 1 + 0.1 * (offset // 7) * (channel % 3)
                volume.append((channel, first + dt.timedelta(days=offset), int(rng.integers(1, 50) * growth)))
    df = spark.createDataFrame(volume, "channel_number INT, day DATE, events BIGINT")
    got = {(r.channel_number, r.day): r.forecast_events for r in models.forecast_from_volume(df, first, 4).collect()}
    want = _brute_forecast(volume, first, 4)
    assert set(got) == set(want)
    for key, value in want.items():
        assert got[key] == pytest.approx(value, rel=1e-9, abs=1e-9)


def test_flat_weekly_pattern_is_repeated(spark):
    first = dt.date(2026, 3, 2)
    pattern = [5, 0, 3, 9, 1, 0, 7]
    volume = [(3, first + dt.timedelta(days=7 * w + d), pattern[d]) for w in range(4) for d in range(7) if pattern[d]]
    df = spark.createDataFrame(volume, "channel_number INT, day DATE, events BIGINT")
    got = sorted((r.day, r.forecast_events) for r in models.forecast_from_volume(df, first, 4).collect())
    assert [v for _, v in got] == pytest.approx([float(p) for p in pattern])
    assert got[0][0] == first + dt.timedelta(days=28)


def test_daily_volume_forecast_on_tables(spark, tables):
    log = read_box_log(spark, tables)
    result = models.daily_volume_forecast(log)
    rows = result.collect()
    channels = {r.channel_number for r in models.daily_tuning_volume(log).select("channel_number").distinct().collect()}
    assert {r.channel_number for r in rows} == channels
    assert len(rows) == 7 * len(channels)
    assert all(r.forecast_events >= 0 for r in rows)


# Two made-up kinds of box: one only tunes live channels, the other only presses keys and records.
def _two_kinds_log(spark):
    lines = []
    for i in range(12):
        dev = f"T{i:02d}"
        for j in range(6 + i % 3):
            lines.append(f's^{len(lines)}^100^t^<d><nv n="Duration" v="{600 + 10 * j}"/><nv n="ChannelNumber" '
                         f'v="{j % 4}"/><nv n="ChannelType" v="LiveTVMediaChannel"/></d>^{dev}')
    for i in range(12):
        dev = f"K{i:02d}"
        for j in range(6 + i % 3):
            lines.append(f's^{len(lines)}^107^t^<d><nv n="ButtonName" v="Play"/></d>^{dev}')
            lines.append(f's^{len(lines)}^118^t^<d><nv n="ProgramId" v="p{j}"/><nv n="DurationSecs" v="1800"/>'
                         f'<nv n="Frequency" v="Once"/></d>^{dev}')
    return make_log(spark, lines)


def test_clusters_separate_distinct_behaviours(spark):
    rows = models.device_viewing_clusters(_two_kinds_log(spark), k=2).collect()
    assert len(rows) == 24
    by_kind = {}
    for r in rows:
        by_kind.setdefault(r.device_id[0], set()).add(r.cluster)
    assert len(by_kind["T"]) == 1 and len(by_kind["K"]) == 1
    assert by_kind["T"] != by_kind["K"]


def test_clusters_cover_every_device_once(spark, tables):
    log = read_box_log(spark, tables)
    result = models.device_viewing_clusters(log)
    devices = models.device_features(log).select("device_id")
    assert result.count() == devices.count() == result.select("device_id").distinct().count()
    assert {r.cluster for r in result.select("cluster").distinct().collect()} <= set(range(6))


def _held_out_auc(table, label, fit):
    fold = F.pmod(F.xxhash64("device_id"), F.lit(3))
    train, test = table.where(fold != 0), table.where(fold == 0)
    model = fit(train)
    evaluator = BinaryClassificationEvaluator(labelCol=label, rawPredictionCol="rawPrediction")
    return evaluator.evaluate(model.transform(test))


def test_fault_model_beats_chance_on_held_out_devices(spark, tables):
    log = read_box_log(spark, tables)
    table = models.fault_training_table(log, read_table(spark, tables, "device_registry"),
                                        dt.datetime(2026, 3, 23)).cache()
    assert table.where("faulty = 1").count() > 0
    assert _held_out_auc(table, "faulty", models.fit_fault_model) > 0.6


def test_fault_classifier_scores_every_recent_device(spark, tables):
    log = read_box_log(spark, tables)
    rows = models.device_fault_classifier(log, read_table(spark, tables, "device_registry")).collect()
    assert rows and len({r.device_id for r in rows}) == len(rows)
    assert all(0.0 <= r.fault_probability <= 1.0 for r in rows)


def test_purchase_model_beats_chance_on_held_out_devices(spark, tables):
    log = read_box_log(spark, tables)
    table = models.purchase_training_table(log, read_table(spark, tables, "vod_offers"), dt.date(2026, 3, 23)).cache()
    assert 0 < table.where("bought = 1").count() < table.count()
    assert _held_out_auc(table, "bought", models.fit_purchase_model) > 0.6


def test_purchases_are_those_after_the_features(spark):
    line = lambda device, code, pairs: f"s^1^{code}^2026-03-02 08:00:00^<d>{pairs}</d>^{device}"
    buy = '<nv n="OfferId" v="O1"/><nv n="Price" v="4.99"/>'
    log = make_log(spark, [line("early", 102, buy), line("late", 107, ""), line("other", 107, ""), line("late", 102, buy), line("new", 102, buy)], step_secs=86_400)
    table = {r.device_id: (r.lines, r.purchases, r.bought) for r in models.purchase_training_table(log, None, dt.date(2026, 3, 5)).collect()}
    assert table == {"early": (1, 1, 0.0), "late": (1, 0, 1.0), "other": (1, 0, 0.0)}
    short = models.offer_purchase_propensity(log).collect()
    assert {r.device_id for r in short} == {"early", "late", "other", "new"} and all(r.propensity is None for r in short)


def test_propensity_scores_every_device(spark, tables):
    log = read_box_log(spark, tables)
    rows = models.offer_purchase_propensity(log, read_table(spark, tables, "vod_offers")).collect()
    assert len({r.device_id for r in rows}) == len(rows) == models.device_features(log).count()
    assert all(0.0 <= r.propensity <= 1.0 for r in rows)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_daily_sums_equal_whole_log_counts(spark, data_root, name):
    log = read_box_log(spark, os.path.join(data_root, name))
    feats = {r.device_id: r for r in models.device_features(log).collect()}
    profile = {r.device_id: r for r in profiles.device_activity_profile(log).collect()}
    assert set(feats) == set(profile)
    assert all((feats[d].lines, feats[d].purchases, feats[d].diagnostics)
               == (p.lines, p.purchases, p.diagnostics) for d, p in profile.items())
    junk = {r.device_id: r["count"] for r in analyses.junk_rows(log).groupBy("device_id").count().collect()}
    assert all(feats[d].bad_block_lines == junk.get(d, 0) for d in feats)
    # A window is the sum of its days: two halves add up to the whole.
    daily = models.device_daily_activity(log).cache()
    days = sorted({r.day for r in daily.select("day").distinct().collect()})
    mid = days[len(days) // 2]
    halves = [models.features_from_daily(daily, None, mid), models.features_from_daily(daily, mid, None)]
    summed = {}
    for half in halves:
        for r in half.collect():
            summed[r.device_id] = summed.get(r.device_id, 0) + r.lines
    assert summed == {d: p.lines for d, p in profile.items()}
