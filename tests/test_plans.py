"""Plan shape: filters and pruning reach the scan, aggregations combine map-side, hot devices are split.

These checks read ``explain()`` output, so they pin the properties that keep
the jobs cheap at scale rather than exact operator trees.
"""

from __future__ import annotations

import contextlib
import io
import os
import re

import pytest

from boxlog.operators import sessions as ops
from boxlog.operators.enrich import judged_purchases
from boxlog.plans import analyses, enrich, sessions, tables
from boxlog.sources.box_log import read_box_log, read_table


@pytest.fixture(scope="module")
def tables_dir(data_root):
    return os.path.join(data_root, "sf0.001")


def _plan(df, mode="formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


# The second parse, of payloads with several end tags only.
END_TAG_CHECK = "from_xml(StructField(_corrupt_record"


def _operator(line: str) -> str:
    return re.match(r"[A-Za-z]*", line.strip(" +-:*")).group(0)


def test_code_filter_runs_before_the_parse_and_scan_is_pruned(spark, tables_dir):
    plan = _plan(analyses.top_devices_by_duration(spark, tables_dir), "extended")
    physical = plan[plan.index("== Physical Plan =="):]
    # Lower operators print later: the event-code filter must sit under from_xml.
    assert physical.index("from_xml") < physical.rindex("as int) = 100)")
    read = re.findall(r"ReadSchema: (struct<[^>]*>)", _plan(analyses.top_devices_by_duration(spark, tables_dir)))
    assert read and all("source_file" not in r for r in read)


def test_aggregations_are_partial_before_the_shuffle(spark, tables_dir):
    for job in (analyses.top_devices_by_duration, analyses.live_tv_events_by_device, tables.channel_type_mix_by_day):
        plan = _plan(job(spark, tables_dir), "extended")
        lines = plan[plan.index("== Physical Plan =="):].splitlines()
        shuffles = [i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line]
        assert shuffles
        # Every hash shuffle is fed by a map-side (partial) aggregate, never by raw rows.
        assert all("HashAggregate" in lines[i + 1] for i in shuffles)


@pytest.mark.parametrize("job", [sessions.viewing_sessions, sessions.channel_transitions, sessions.power_cycle_counts,
                                 sessions.button_transitions])
def test_event_windows_are_split_by_arrival_bucket(spark, tables_dir, job):
    plan = _plan(job(spark, tables_dir), "extended")
    lines = plan[plan.index("== Physical Plan =="):].splitlines()
    windows = [(i, re.search(r"Window \[.*?\], \[([^\]]*)\], \[", line)) for i, line in enumerate(lines)]
    windows = [(i, m.group(1)) for i, m in windows if m]
    assert any("bucket" in spec for _, spec in windows)
    passthrough = ("Sort", "Exchange", "Project", "Window", "Filter")
    for i, spec in windows:
        if "bucket" in spec:
            continue
        # A window per device alone reads summaries (one row per bucket or piece), never raw events.
        child = next(op for op in map(_operator, lines[i + 1:]) if op not in passthrough)
        assert child.endswith("Aggregate"), (spec, child)


@pytest.mark.parametrize("job", [enrich.bad_blocks_by_firmware, enrich.household_viewing_summary,
                                 enrich.channel_viewing_with_lineup, enrich.firmware_rollout,
                                 sessions.viewing_duration_anomalies, tables.weekly_device_retention])
def test_no_cartesian_products(spark, tables_dir, job):
    plan = _plan(job(spark, tables_dir), "extended")
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def _judged_purchases(spark, tables_dir):
    return judged_purchases(*[read_table(spark, tables_dir, t) for t in ("box_log", "device_registry", "vod_offers")])


@pytest.mark.parametrize("job", [enrich.bad_blocks_by_firmware, enrich.device_health_by_firmware, _judged_purchases,
                                 enrich.regional_outages, enrich.vod_peak_load])
def test_registry_copies_are_not_broadcast(spark, tables_dir, job):
    plan = _plan(job(spark, tables_dir), "extended")
    physical = plan[plan.index("== Physical Plan =="):].splitlines()
    joins = [line for line in physical if "Join" in line and "version_part" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)


CORE = ["top_devices_by_duration", "top_channels_by_duration", "live_tv_events_by_device", "live_tv_device_total",
        "power_state_events_by_device", "power_state_device_totals", "max_price_by_offer", "duration_extremes",
        "junk_records", "junk_record_total", "devices_by_button", "button_press_counts", "durations_by_program",
        "program_duration_counts", "once_events_by_device", "once_device_total"]


@pytest.mark.parametrize("name", CORE)
def test_core_plans_parse_once_in_the_jvm(spark, tables_dir, name):
    plan = _plan(getattr(analyses, name)(spark, tables_dir), "extended")
    physical = plan[plan.index("== Physical Plan =="):]
    assert "EvalPython" not in physical and "PythonUDF" not in physical
    assert physical.count("from_xml(") - physical.count(END_TAG_CHECK) == 1


@pytest.mark.parametrize("name", ["top_devices_by_duration", "top_channels_by_duration"])
def test_top_k_keeps_k_rows_per_task_not_a_global_sort(spark, tables_dir, name):
    plan = _plan(getattr(analyses, name)(spark, tables_dir), "extended")
    physical = plan[plan.index("== Physical Plan =="):]
    assert "TakeOrderedAndProject" in physical and "rangepartitioning" not in physical


@pytest.mark.parametrize("job, parses", [
    (ops.channel_transitions, 1), (ops.button_transitions, 1), (ops.power_cycle_counts, 1),
    (ops.viewing_duration_anomalies, 1), (ops.purchases_after_vod_tuning, 2),
])
def test_log_is_read_and_parsed_once(spark, tables_dir, tmp_path, job, parses):
    path = str(tmp_path / "log")
    read_box_log(spark, tables_dir).repartition(16).write.parquet(path)
    result = job(spark.read.parquet(path))
    result.collect()
    plan = _plan(result, "extended")
    final = plan[plan.index("== Physical Plan =="):].split("== Initial Plan ==")[0]
    assert "isFinalPlan=true" in final
    assert final.count("from_xml(") - final.count(END_TAG_CHECK) == parses
    assert final.count("FileScan") == parses
