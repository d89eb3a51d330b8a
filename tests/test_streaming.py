"""Streaming jobs survive stops and restarts: landing the log in slices gives the batch result."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from compare import assert_same
from pyspark.sql import functions as F

from boxlog.operators import analyses, profiles, sessions, usage
from boxlog.sources import changes
from boxlog.sources.box_log import BOX_LOG_SCHEMA, read_box_log
from boxlog.streaming import box_log_streams as streams
from boxlog.streaming import daily


def _land_in_slices(spark, source_dir, landing, slices=3):
    """Yield after each slice of the log lands as a new file in ``landing``."""
    log = read_box_log(spark, source_dir).withColumn("slice", F.pmod(F.col("line_id"), F.lit(slices)))
    for i in range(slices):
        log.where(F.col("slice") == i).drop("slice").coalesce(1).write.mode("append").parquet(landing)
        yield i


RESTARTABLE = [
    ("run_live_tv_events_by_device", analyses.live_tv_events_by_device, False),
    ("run_once_events_by_device", analyses.once_events_by_device, False),
    ("run_max_price_by_offer", analyses.max_price_by_offer, False),
    ("run_top_devices_by_duration", analyses.top_devices_by_duration, True),
    ("run_power_state_device_totals", analyses.power_state_device_totals, True),
    ("run_dedupe", profiles.dedupe_box_log, False),
    ("run_junk_alerts", lambda log: analyses.junk_rows(log).select("line_id", "received_at", "raw_line"), False),
]


@pytest.mark.parametrize("runner, batch, ordered", RESTARTABLE)
def test_restarts_between_slices_match_batch(spark, data_root, tmp_path, runner, batch, ordered):
    source = os.path.join(data_root, "sf0.001")
    tables_dir = str(tmp_path / "tables")
    landing = os.path.join(tables_dir, "box_log.parquet")
    work = str(tmp_path / "work")
    run = getattr(streams, runner)
    for _ in _land_in_slices(spark, source, landing):
        result = run(spark, tables_dir, work)
    result = run(spark, tables_dir, work)  # a restart with nothing new changes nothing
    expected = batch(read_box_log(spark, tables_dir))
    assert_same(result.collect(), expected.collect(), ordered, runner)


DAILY = [
    (daily.run_viewing_sessions, sessions.viewing_sessions),
    (daily.run_device_day_usage, lambda log: usage.usage_by_day(usage.usage_lines(log).dropDuplicates(["line_id"]))),
]


@pytest.mark.parametrize("run, batch", DAILY)
def test_daily_results_equal_the_batch_result_after_every_slice(spark, data_root, tmp_path, run, batch):
    """Each slice holds lines of all days, and the later ones also copies of earlier lines."""
    source, tables_dir, work = os.path.join(data_root, "sf0.001"), str(tmp_path / "tables"), str(tmp_path / "work")
    landing = os.path.join(tables_dir, "box_log.parquet")
    for i in _land_in_slices(spark, source, landing):
        if i:
            read_box_log(spark, source).where(F.pmod("line_id", F.lit(5)) == 0).write.mode("append").parquet(landing)
        for _ in range(2):  # the second run finds nothing new
            assert_same(run(spark, tables_dir, work).collect(), batch(read_box_log(spark, tables_dir)).collect(), False, f"slice {i}")


def test_late_events_extend_and_join_written_sessions(spark, tmp_path):
    line = 's^0^100^t^<d><nv n="Duration" v="{}"/></d>^A'
    # Minutes around midnight; the last slice joins all.
    slices = [[(-10, 1)], [(55, 2)], [(5, 4), (30, 8)]]
    start, expected = dt.datetime(2026, 3, 3), [[(-10, -10, 1, 1)], [(-10, -10, 1, 1), (55, 55, 1, 2)], [(-10, 55, 4, 15)]]
    tables_dir, number = str(tmp_path / "tables"), 0
    for events, sessions_now in zip(slices, expected):
        rows = []
        for minute, duration in events:
            number += 1
            rows.append((number, start + dt.timedelta(minutes=minute), None, line.format(duration)))
        spark.createDataFrame(rows, BOX_LOG_SCHEMA).write.mode("append").parquet(f"{tables_dir}/box_log.parquet")
        got = daily.run_viewing_sessions(spark, tables_dir, str(tmp_path / "work")).collect()
        at = lambda minute: start + dt.timedelta(minutes=minute)
        assert sorted(tuple(r) for r in got) == [("A", at(a), at(b), n, d) for a, b, n, d in sessions_now]


def test_a_slice_that_failed_can_be_repeated(spark, data_root, tmp_path):
    log, work = read_box_log(spark, os.path.join(data_root, "sf0.001")), str(tmp_path)
    daily.create(spark, work, daily.DEVICE_DAY_USAGE)
    for batch, rows in ((0, log.where("line_id % 2 = 0")), (1, log), (1, log), (2, log.limit(10))):
        daily.add_slice(rows, work, daily.DEVICE_DAY_USAGE, batch)
    got = changes.newest(spark, f"{work}/result", usage.USAGE, usage.USAGE_KEYS).collect()
    assert_same(got, DAILY[1][1](log).collect(), False, "usage")


def test_files_of_any_age_are_read(spark, tmp_path):
    """A file that is a year older than those read before still counts."""
    landing = tmp_path / "tables" / "box_log.parquet"
    for i in range(2):
        line = f's^0^100^t^<d><nv n="Duration" v="{i + 1}"/></d>^{i}'
        spark.createDataFrame([(i, dt.datetime(2026, 3, 3), None, line)], BOX_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(str(landing))
        if i:
            for name in set(landing.glob("*.parquet")) - seen:
                os.utime(name, (1_600_000_000, 1_600_000_000))
        seen = set(landing.glob("*.parquet"))
        assert streams.run_top_devices_by_duration(spark, str(tmp_path / "tables"), str(tmp_path / "work")).count() == i + 1
