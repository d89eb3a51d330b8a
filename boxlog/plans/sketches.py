"""Job entry points for approximate answers and samples: ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boxlog.operators import sketches as ops
from boxlog.sources.box_log import read_box_log


def approx_distinct_devices_by_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct devices per event code."""
    return ops.approx_distinct_devices_by_code(read_box_log(spark, tables_dir))


def approx_daily_active_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct active devices per day."""
    return ops.approx_daily_active_devices(read_box_log(spark, tables_dir))


def approx_duration_quantiles_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate duration quantiles per channel."""
    return ops.approx_duration_quantiles_by_channel(read_box_log(spark, tables_dir))


def approx_offer_price_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median price per offer."""
    return ops.approx_offer_price_median(read_box_log(spark, tables_dir))


def approx_heavy_hitter_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices producing at least one percent of all lines."""
    return ops.approx_heavy_hitter_devices(read_box_log(spark, tables_dir))


def sample_box_log_by_code(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Reproducible one-in-a-hundred sample of the log."""
    return ops.sample_box_log_by_code(read_box_log(spark, tables_dir), fraction, seed)
