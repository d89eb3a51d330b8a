"""Shared fixtures: one local Spark session for the whole test run."""

from __future__ import annotations

import datetime as dt
import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(__file__))


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="boxlog-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("boxlog-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table sets."""
    return os.environ["TEST_DATA_DIR"]


def make_log(spark, lines, start=dt.datetime(2026, 3, 2, 8, 0, 0), step_secs=60):
    """A box_log DataFrame from raw lines; line_id is the 1-based position."""
    rows = [(i + 1, start + dt.timedelta(seconds=step_secs * i), "edge00/20260302/stb_08_test.log", line)
            for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id BIGINT, received_at TIMESTAMP, source_file STRING, line STRING")
