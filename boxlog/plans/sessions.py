"""Job entry points for per-device sequences: ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boxlog.operators import audience
from boxlog.operators import sessions as ops
from boxlog.session import shared_dir
from boxlog.sources.box_log import read_box_log


def viewing_sessions(spark: SparkSession, tables_dir: str, gap_secs: int = 1800) -> DataFrame:
    """Viewing sessions per device."""
    return ops.viewing_sessions(read_box_log(spark, tables_dir), gap_secs)


def channel_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Channel switch counts."""
    return ops.channel_transitions(read_box_log(spark, tables_dir))


def next_channel_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most likely next channel after each channel."""
    return ops.next_channel_model(ops.channel_transitions(read_box_log(spark, tables_dir)))


def channel_switch_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stationary score of the channel-switch graph."""
    shared_dir(spark)
    return ops.channel_switch_rank(ops.channel_transitions(read_box_log(spark, tables_dir)))


def viewing_duration_anomalies(spark: SparkSession, tables_dir: str, factor: float = 5.0) -> DataFrame:
    """Tuning events far above their channel's median duration."""
    return ops.viewing_duration_anomalies(read_box_log(spark, tables_dir), factor)


def power_cycle_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """OFF-to-ON transitions per device."""
    return ops.power_cycle_counts(read_box_log(spark, tables_dir))


def button_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consecutive key-press pairs over all devices."""
    return ops.button_transitions(read_box_log(spark, tables_dir))


def purchases_after_vod_tuning(spark: SparkSession, tables_dir: str, window_secs: int = 3600) -> DataFrame:
    """Per offer, purchases that came within an hour after the device tuned a video-on-demand channel."""
    return ops.purchases_after_vod_tuning(read_box_log(spark, tables_dir), window_secs)


def channel_audience_by_quarter_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Viewers, viewing time and market share per channel and quarter of an hour."""
    return audience.channel_audience_by_quarter_hour(read_box_log(spark, tables_dir))
