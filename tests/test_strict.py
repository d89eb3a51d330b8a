"""Strict mode: a job asked to fail on bad input raises on the first line it cannot use."""

from __future__ import annotations

import pytest

from boxlog.operators.tables import RejectedLine, require_usable
from boxlog.plans import analyses
from conftest import make_log

TUNE = 's^0^100^t^<d><nv n="Duration" v="{d}"/><nv n="ChannelNumber" v="7"/></d>^A'
POWER = 's^0^101^t^<d><nv n="PowerState" v="ON"/></d>^A'


def test_clean_lines_pass(spark):
    log = make_log(spark, [TUNE.format(d=5), POWER])
    assert require_usable(log, [100, 101]) is log


@pytest.mark.parametrize("bad, codes, reason", [
    (TUNE.format(d="abc"), [100], "bad_number"),
    ('s^0^100^t^<d><nv n="Duration" v="5"></d>^A', [100], "bad_xml"),
    ('s^0^100^t^<d/>', [100], "missing_field"),
    ('s^0^1x0^t^<d/>^A', [101], "bad_event_code"),
])
def test_first_bad_line_raises(spark, bad, codes, reason):
    log = make_log(spark, [TUNE.format(d=5), bad, POWER])
    with pytest.raises(RejectedLine, match=reason):
        require_usable(log, codes)


def test_bad_line_of_another_code_is_ignored(spark):
    log = make_log(spark, [TUNE.format(d="abc"), POWER])
    assert require_usable(log, [101]) is log


def test_job_modes(spark, tmp_path):
    tables_dir = str(tmp_path)
    make_log(spark, [TUNE.format(d=5), TUNE.format(d="abc")]).write.parquet(f"{tables_dir}/box_log.parquet")
    assert [tuple(r) for r in analyses.top_devices_by_duration(spark, tables_dir).collect()] == [("A", 5)]
    with pytest.raises(RejectedLine):
        analyses.top_devices_by_duration(spark, tables_dir, on_error="fail")
    assert analyses.power_state_device_totals(spark, tables_dir, on_error="fail").count() == 2
    with pytest.raises(ValueError):
        analyses.top_devices_by_duration(spark, tables_dir, on_error="ignore")


@pytest.mark.parametrize("job, line", [
    (analyses.live_tv_events_by_device, TUNE.format(d="abc")),  # reads no number
    (analyses.junk_record_total, "s^0^0^t^n/a^A"),  # left out before it is parsed
    (analyses.max_price_by_offer, 's^0^102^t^<d><nv n="OfferId" v="o"/><nv n="Price" v="2.5"/></d>'),  # reads no device
])
def test_only_what_the_analysis_reads_is_checked(spark, tmp_path, job, line):
    make_log(spark, [line]).write.parquet(f"{tmp_path}/box_log.parquet")
    assert job(spark, str(tmp_path), on_error="fail").count() == job(spark, str(tmp_path)).count()


@pytest.mark.parametrize("job, line", [
    (analyses.top_channels_by_duration, TUNE.format(d="abc")),
    (analyses.junk_record_total, "s^0^0^t^<d><broken^A"),
    (analyses.max_price_by_offer, 's^0^102^t^<d><nv n="Price" v="free"/></d>'),
])
def test_bad_value_that_the_analysis_reads_raises(spark, tmp_path, job, line):
    make_log(spark, [line]).write.parquet(f"{tmp_path}/box_log.parquet")
    with pytest.raises(RejectedLine):
        job(spark, str(tmp_path), on_error="fail")
