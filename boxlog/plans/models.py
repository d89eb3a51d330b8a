"""Job entry points for forecasts, models and program communities: ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boxlog.operators import communities, recommend
from boxlog.operators import models as ops
from boxlog.session import shared_dir
from boxlog.sources.box_log import read_box_log, read_table


def daily_volume_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next week's daily tuning volume per channel."""
    shared_dir(spark)
    return ops.daily_volume_forecast(read_box_log(spark, tables_dir))


def device_viewing_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices grouped into viewing-behaviour clusters."""
    shared_dir(spark)
    return ops.device_viewing_clusters(read_box_log(spark, tables_dir))


def offer_purchase_propensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each device's likelihood of buying a video-on-demand offer."""
    shared_dir(spark)
    return ops.offer_purchase_propensity(read_box_log(spark, tables_dir), read_table(spark, tables_dir, "vod_offers"))


def device_fault_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each device reports bad blocks next week."""
    shared_dir(spark)
    return ops.device_fault_classifier(read_box_log(spark, tables_dir), read_table(spark, tables_dir, "device_registry"))


def program_co_recording_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Communities of programs recorded by the same devices."""
    shared_dir(spark)
    return communities.co_recording_communities(read_box_log(spark, tables_dir))


def program_recommendations(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Programs to suggest to each device."""
    shared_dir(spark)
    return recommend.program_recommendations(read_box_log(spark, tables_dir), read_table(spark, tables_dir, "program_guide"), k)


def program_recommendation_hit_rates(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """How often held-out recordings are among the suggestions, beside the most recorded programs."""
    shared_dir(spark)
    return recommend.recommendation_hit_rates(read_box_log(spark, tables_dir), read_table(spark, tables_dir, "program_guide"), k)
