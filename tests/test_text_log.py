"""Text files become a log table once each, and analyses agree with the same lines read from Parquet."""

from __future__ import annotations

import contextlib
import io
import os

import golden
from boxlog.operators import analyses
from boxlog.session import run_dir, settings
from boxlog.sources.text_log import import_text_logs
from conftest import make_log
from pyspark.sql import functions as F


def test_each_file_is_imported_once(spark, tmp_path):
    target = run_dir(spark, "text_log_test")
    (tmp_path / "a.log").write_bytes("x^1\n\nx^1\r\né\rlast".encode())
    first = {r.line_id: r for r in import_text_logs(spark, str(tmp_path), target).collect()}
    assert sorted(r.line for r in first.values()) == ["", "last", "x^1", "x^1", "é"] and len(first) == 5
    (tmp_path / "b.log").write_text("new\n")
    second = {r.line_id: r for r in import_text_logs(spark, str(tmp_path), target).collect()}
    assert len(second) == 6 and all(second[i] == r for i, r in first.items())
    (tmp_path / "old.log").write_text("from last year\n")
    os.utime(tmp_path / "old.log", (1_600_000_000, 1_600_000_000))
    for _ in range(2):
        assert import_text_logs(spark, str(tmp_path), target).count() == 7
    assert all(r.source_file.endswith((".log",)) and r.received_at for r in second.values())


def test_imported_rows_are_not_shuffled_by_batch(spark, tmp_path):
    (tmp_path / "a.log").write_text("x^1\nx^2\n")
    log = import_text_logs(spark, str(tmp_path), run_dir(spark, "text_log_test"))
    out = io.StringIO()
    # A table of any size: Spark doesn't choose a broadcast by itself.
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), contextlib.redirect_stdout(out):
        log.explain()
    joins = [line for line in out.getvalue().splitlines() if "Join" in line]
    assert len(joins) == 1 and "BroadcastHashJoin" in joins[0]


def test_a_batch_written_again_counts_once(spark, tmp_path):
    target = run_dir(spark, "text_log_test")
    (tmp_path / "a.log").write_text("x^1\nx^2\n")
    before = import_text_logs(spark, str(tmp_path), target)
    rows = before.collect()
    # Made up for the test: what a failed attempt at the first batch left behind.
    before.withColumns({"batch": F.lit(0).cast("bigint"), "written": F.lit(1).cast("bigint")}).write.mode("append").partitionBy(
        "batch", "written").parquet(f"{target}/log")
    assert sorted(import_text_logs(spark, str(tmp_path), target).collect()) == sorted(rows)


def test_analyses_agree_on_text_and_table(spark, tmp_path):
    (tmp_path / "log.txt").write_text("\n".join(golden.GOLDEN_LINES) + "\n")
    log = import_text_logs(spark, str(tmp_path), run_dir(spark, "text_log_test"))
    for analysis in (analyses.top_devices_by_duration, analyses.max_price_by_offer, analyses.duration_extremes):
        assert analysis(log).collect() == analysis(make_log(spark, golden.GOLDEN_LINES)).collect()
