"""Every query that has DuckDB SQL returns the same rows from Spark and from DuckDB."""

from __future__ import annotations

import importlib
import os

import pytest
from compare import assert_same, duckdb_connection

from boxlog.operators import duckdb as duck

JOB_MODULES = ("analyses", "tables", "enrich", "incremental", "sessions", "sketches", "streams")

# Queries whose row order is part of the result.
ORDERED = {
    "top_devices_by_duration", "top_channels_by_duration", "live_tv_events_by_device",
    "power_state_events_by_device", "power_state_device_totals", "max_price_by_offer", "devices_by_button",
    "once_events_by_device", "attribute_catalogue", "event_code_profile", "redelivery_report",
    "channel_viewing_summary", "channel_viewing_with_lineup", "offer_price_stats", "offer_price_vs_list",
    "top_programs_by_recordings", "bad_blocks_by_firmware", "unregistered_devices", "daily_active_devices",
    "hourly_event_volume", "daily_purchase_revenue", "recording_frequency_mix", "channel_type_mix_by_day",
    "weekly_device_retention", "viewing_by_hour_of_day",
}


def _jobs():
    found = {}
    for name in JOB_MODULES:
        try:
            module = importlib.import_module(f"boxlog.plans.{name}")
        except ModuleNotFoundError:
            continue
        found.update({n: getattr(module, n) for n in dir(module) if not n.startswith("_")})
    return found


JOBS = _jobs()
NAMES = [n for n in duck.names() if n in JOBS]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_spark_matches_duckdb(spark, data_root, tables, name):
    tables_dir = os.path.join(data_root, tables)
    con = duckdb_connection(tables_dir)
    spark_rows = JOBS[name](spark, tables_dir).collect()
    duck_rows = con.execute(duck.statement(name)).fetchall()
    assert_same(spark_rows, duck_rows, name in ORDERED, name)
