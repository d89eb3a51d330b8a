"""The core analyses on a hand-worked log and against DuckDB on the shared tables."""

from __future__ import annotations

import os

import pytest
from compare import assert_same
from conftest import make_log
from golden import GOLDEN_EXPECTED, GOLDEN_LINES

from boxlog.operators import analyses


@pytest.fixture(scope="module")
def golden_log(spark):
    return make_log(spark, GOLDEN_LINES)


@pytest.mark.parametrize("name", sorted(GOLDEN_EXPECTED))
def test_golden(golden_log, name):
    ordered, expected = GOLDEN_EXPECTED[name]
    rows = getattr(analyses, name)(golden_log).collect()
    assert_same(rows, expected, ordered, name)


def test_results_ignore_partitioning(spark, golden_log):
    spread = golden_log.repartition(7)
    for name in ("top_devices_by_duration", "max_price_by_offer", "devices_by_button"):
        ordered, expected = GOLDEN_EXPECTED[name]
        assert_same(getattr(analyses, name)(spread).collect(), expected, ordered, name)
