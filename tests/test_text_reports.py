"""The text reports of a log whose results were worked out by hand."""

from __future__ import annotations

from conftest import make_log
from golden import GOLDEN_LINES

from boxlog.plans import pipeline


def test_reports_of_the_golden_log(spark, tmp_path):
    make_log(spark, GOLDEN_LINES).write.parquet(str(tmp_path / "tables" / "box_log.parquet"))
    found = {}
    for row in pipeline.analysis_text_reports(spark, str(tmp_path / "tables"), str(tmp_path / "out")).collect():
        found.setdefault(row.report, []).append(row.line)
    assert found["top_devices_by_duration"] == ["(B,900)", "(A,500)", "(C,300)", "(D,200)", "(E,100)"]
    assert found["top_channels_by_duration"] == ["(9,900)", "(7,500)", "(11,300)", "(0,200)", "(2,100)"]
    assert found["live_tv_events_by_device"] == ["(A,2)", "(C,1)"]
    assert found["power_state_events_by_device"] == ["(ON,A,2)", "(OFF,A,1)", "(OFF,B,1)"]
    assert [line.rsplit(" : ", 1)[1] for line in found["junk_record_total"]] == ["2"]
    assert [line.rsplit(" : ", 1)[1] for line in found["duration_extremes"]] == ["1800", "0"]
