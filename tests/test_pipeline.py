"""Decode-once pipeline, text reports, written tables and upserts."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from compare import assert_same
from conftest import make_log
from golden import GOLDEN_EXPECTED, GOLDEN_LINES
from pyspark.sql import functions as F

from boxlog.operators import analyses, reports
from boxlog.operators.decode import decoded_table
from boxlog.plans import enrich, pipeline, tables
from boxlog.sources.box_log import read_box_log, read_table


@pytest.mark.parametrize("name", sorted(GOLDEN_EXPECTED))
def test_analyses_on_decoded_table_equal_raw(spark, tmp_path, name):
    log = make_log(spark, GOLDEN_LINES)
    tables.write_decoded(decoded_table(log), str(tmp_path / "events"))
    events = tables.read_decoded(spark, str(tmp_path / "events"))
    ordered, expected = GOLDEN_EXPECTED[name]
    assert_same(getattr(analyses, name)(events).collect(), expected, ordered, name)


def test_row_and_summary_reports(spark):
    rows = spark.createDataFrame([("Play", ["A", "B"]), ("", [])], "button_name STRING, device_ids ARRAY<STRING>")
    assert [r.value for r in reports.row_report(rows).collect()] == ["(Play,[A, B])", "(,[])"]
    totals = spark.createDataFrame([("ON", 3), ("OFF", 0)], "power_state STRING, device_count BIGINT")
    assert [r.value for r in reports.summary_report(totals, "Devices").collect()] == ["Devices ON : 3", "Devices OFF : 0"]
    one = spark.createDataFrame([(7,)], "record_count BIGINT")
    assert [r.value for r in reports.summary_report(one, "Lines").collect()] == ["Lines : 7"]


def test_run_all_analyses_writes_every_result(spark, data_root, tmp_path):
    tables_dir = os.path.join(data_root, "sf0.001")
    summary = pipeline.run_all_analyses(spark, tables_dir, str(tmp_path / "out")).collect()
    assert {r.analysis for r in summary} == set(reports.ROW_ANALYSES) | set(reports.TOTALS)
    log = read_box_log(spark, tables_dir)
    for r in summary:
        expected = (reports.ROW_ANALYSES.get(r.analysis) or reports.TOTALS[r.analysis][0])(log)
        assert_same(spark.read.parquet(r.path).collect(), expected.collect(), False, r.analysis)


def test_registry_upsert_slices_in_any_order_and_twice(spark, data_root, tmp_path):
    feed = read_table(spark, os.path.join(data_root, "sf0.001"), "device_registry")
    days = [r.d for r in feed.select(F.to_date("updated_at").alias("d")).distinct().collect()]
    target = str(tmp_path / "current")
    for d in sorted(days, reverse=True) + sorted(days)[:2]:
        current = enrich.upsert_registry_current(spark, target, feed.where(F.to_date("updated_at") == F.lit(d)))
    once = str(tmp_path / "once")
    expected = enrich.upsert_registry_current(spark, once, feed).collect()
    assert_same(current.collect(), expected, False, "registry")
