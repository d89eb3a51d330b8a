"""One box owning a third of the log: the sequence and per-device jobs still match DuckDB exactly."""

from __future__ import annotations

import os

import pytest
from compare import assert_same, duckdb_connection
from pyspark.sql import functions as F

from boxlog.operators import duckdb as duck
from boxlog.plans import analyses, sessions, tables
from boxlog.sources.box_log import read_box_log

HOT = "HOT-BOX-0001"  # a made-up device id


@pytest.fixture(scope="module")
def hot_tables(spark, data_root, tmp_path_factory):
    """sf0.01 with every third line id moved to one device; copies of a line move together."""
    out = str(tmp_path_factory.mktemp("skew"))
    log = read_box_log(spark, os.path.join(data_root, "sf0.01"))
    fields = F.split("line", r"\^", -1)
    moved = F.array_join(F.transform(fields, lambda x, i: F.when(i == 5, F.lit(HOT)).otherwise(x)), "^")
    hot = (F.pmod(F.col("line_id"), F.lit(3)) == 0) & (F.size(fields) >= 6)
    log.withColumn("line", F.when(hot, moved).otherwise(F.col("line"))).write.parquet(f"{out}/box_log.parquet")
    return out


def test_hot_device_holds_a_third(spark, hot_tables):
    log = read_box_log(spark, hot_tables)
    share = log.where(F.col("line").endswith(f"^{HOT}") | F.col("line").contains(f"^{HOT}^")).count() / log.count()
    assert share > 0.3


@pytest.mark.parametrize("name, job, ordered", [
    ("viewing_sessions", sessions.viewing_sessions, False),
    ("channel_transitions", sessions.channel_transitions, False),
    ("power_cycle_counts", sessions.power_cycle_counts, False),
    ("button_transitions", sessions.button_transitions, False),
    ("live_tv_events_by_device", analyses.live_tv_events_by_device, True),
    ("devices_by_button", analyses.devices_by_button, True),
    ("weekly_device_retention", tables.weekly_device_retention, True),
])
def test_jobs_match_duckdb_with_a_hot_device(spark, hot_tables, name, job, ordered):
    rows = job(spark, hot_tables).collect()
    expected = duckdb_connection(hot_tables).execute(duck.statement(name)).fetchall()
    assert_same(rows, expected, ordered, name)
