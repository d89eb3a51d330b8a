"""Approximate answers stay within their stated error of the exact answers."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from boxlog.functions.fields import CLOCK_FIELD, field, parse_clock
from boxlog.operators import analyses as an
from boxlog.operators import profiles, sketches
from boxlog.operators.decode import split_log
from boxlog.sources.box_log import read_box_log


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def log(spark, data_root, request):
    return read_box_log(spark, os.path.join(data_root, request.param))


def _exact_devices_by(log, key):
    rows = profiles._well_formed_records(log).where(F.col("device_id") != "")
    return {r[0]: r[1] for r in rows.groupBy(key).agg(F.count_distinct("device_id")).collect()}


def test_distinct_devices_by_code(log):
    exact = _exact_devices_by(log, "event_code")
    got = {r.event_code: r.approx_devices for r in sketches.approx_distinct_devices_by_code(log).collect()}
    assert set(got) == set(exact)
    for code, n in exact.items():
        assert got[code] == n if n <= 100 else abs(got[code] - n) <= 0.05 * n


def test_daily_active_devices(log):
    exact = {r.day: r.active_devices for r in profiles.daily_active_devices(log).collect() if r.active_devices}
    got = {r.day: r.approx_active_devices for r in sketches.approx_daily_active_devices(log).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - n) <= 0.05 * n for d, n in exact.items())


def _rank_ok(values, estimate, q):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == estimate]
    return any(abs(r - target) <= 0.01 * n + 1 for r in ranks)


def test_duration_quantiles(log):
    rows = an.tuning_rows(log, min_fields=5).where(F.col("duration").isNotNull() & F.col("channel_number").isNotNull())
    by_channel = {r.channel_number: r.d for r in rows.groupBy("channel_number").agg(F.collect_list("duration").alias("d")).collect()}
    for r in sketches.approx_duration_quantiles_by_channel(log).collect():
        values = by_channel[r.channel_number]
        assert r.events == len(values)
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(values, est, q), (r.channel_number, q)


def test_offer_price_median(log):
    by_offer = {r.offer_id: r.p for r in profiles.priced_purchases(log).groupBy("offer_id")
                .agg(F.collect_list("price").alias("p")).collect()}
    for r in sketches.approx_offer_price_median(log).collect():
        assert r.purchases == len(by_offer[r.offer_id])
        assert _rank_ok(by_offer[r.offer_id], r.median_price, 0.5)


def test_heavy_hitters(log):
    rows = profiles._well_formed_records(log).where(F.col("device_id") != "")
    n = rows.count()
    exact = {r.device_id: r[1] for r in rows.groupBy("device_id").count().collect()}
    got = {r.device_id: r.approx_lines for r in sketches.approx_heavy_hitter_devices(log).collect()}
    assert {d for d, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[d] >= 0.009 * n for d in got)
    assert all(abs(got[d] - exact[d]) <= 0.001 * n for d in got)


def test_sample_is_reproducible_and_within_bounds(log):
    a = sketches.sample_box_log_by_code(log, 0.01, 7)
    b = sketches.sample_box_log_by_code(log, 0.01, 7)
    assert sorted(a.collect()) == sorted(b.collect())
    code = F.col("event_code")
    strata = {r[0]: r[1] for r in split_log(log).groupBy("event_code").count().collect()}
    kept = {r[0]: r[1] for r in split_log(a.select("line_id", "received_at", "line")).groupBy(code).count().collect()}
    for key, n in strata.items():
        assert abs(kept.get(key, 0) - n * 0.01) <= 5 * math.sqrt(n * 0.01 * 0.99) + 1


def _exact_rank_value(values, p):
    ordered = sorted(values)
    return ordered[max(math.ceil(p * len(ordered)) - 1, 0)]


def test_clock_skew_against_exact_ranks(log):
    lines = split_log(profiles.dedupe_box_log(log)).where(F.col("device_id") != "")
    clock = parse_clock(field("fields", CLOCK_FIELD))
    delays = lines.select("device_id", F.floor((F.unix_micros("received_at") - F.unix_micros(clock)) / 1_000_000)
                          .cast("bigint").alias("d")).where(F.col("d").isNotNull()).collect()
    per_device = {}
    for r in delays:
        per_device.setdefault(r.device_id, []).append(r.d)
    got = {r.device_id: r for r in profiles.device_clock_skew(log).collect()}
    assert set(got) == set(per_device)
    for device, values in per_device.items():
        row = got[device]
        assert (row.clocked_lines, row.min_delay_secs, row.max_delay_secs) == (len(values), min(values), max(values))
        # Fewer values than the sketch accuracy: the sketch keeps them all, so the ranks are exact.
        assert row.approx_median_delay_secs == _exact_rank_value(values, 0.5)
        assert row.approx_p95_delay_secs == _exact_rank_value(values, 0.95)
