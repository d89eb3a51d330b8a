"""Job entry points that combine the log with reference tables: ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxlog.operators import audience, outages, reach, recordings
from boxlog.operators import enrich as ops
from boxlog.session import job_dir, run_dir, shared_dir
from boxlog.sources.box_log import read_box_log, read_table

REGISTRY_COLUMNS = ("device_id", "household_id", "model", "firmware", "region_code", "activated_on", "updated_at", "status")


def upsert_registry_current(spark: SparkSession, target: str, changes: DataFrame) -> DataFrame:
    """Merge a slice of the registry change feed into the current-state table at ``target``.

    The table is a folder that holds every version which was the newest of its device when it came.  Slices may come in any
    order or twice: only versions newer than the table's are added, and the newest of a device counts.
    """
    columns = changes.select(*REGISTRY_COLUMNS).schema
    spark.createDataFrame([], columns).write.mode("ignore").parquet(target)
    current = ops.registry_current(spark.read.schema(columns).parquet(target))
    known = current.select("device_id", F.col("updated_at").alias("known_at"))
    newer = ops.registry_current(changes.select(*REGISTRY_COLUMNS)).join(known, "device_id", "left").where(
        F.col("known_at").isNull() | (F.col("updated_at") > F.col("known_at")))
    newer.select(*REGISTRY_COLUMNS).write.mode("append").parquet(target)
    return ops.registry_current(spark.read.schema(columns).parquet(target)).select(*REGISTRY_COLUMNS)


def device_registry_current(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Upsert the registry feed into the current-state table and return that table."""
    target = target or job_dir(spark, "device_registry_current", tables_dir)
    return upsert_registry_current(spark, target, read_table(spark, tables_dir, "device_registry"))


def bad_blocks_by_firmware(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bad-block lines per firmware running when the line arrived."""
    return ops.bad_blocks_by_firmware(read_box_log(spark, tables_dir), read_table(spark, tables_dir, "device_registry"))


def device_health_by_firmware(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily readings and bad-block share per firmware and region."""
    return ops.device_health_by_firmware(read_box_log(spark, tables_dir), read_table(spark, tables_dir, "device_registry"))


def unregistered_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices that log but are not in the registry."""
    return ops.unregistered_devices(read_box_log(spark, tables_dir), read_table(spark, tables_dir, "device_registry"))


def household_viewing_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tuning activity per household."""
    return ops.household_viewing_summary(
        read_box_log(spark, tables_dir), read_table(spark, tables_dir, "device_registry"))


def channel_viewing_with_lineup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Channel viewing summary with lineup labels."""
    return ops.channel_viewing_with_lineup(read_box_log(spark, tables_dir), read_table(spark, tables_dir, "channel_lineup"))


def offer_price_vs_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases paid at other than the list price, per catalogue offer."""
    return ops.offer_price_vs_list(read_box_log(spark, tables_dir), read_table(spark, tables_dir, "vod_offers"))


def program_recordings_with_guide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recordings per guide program."""
    return ops.program_recordings_with_guide(
        read_box_log(spark, tables_dir), read_table(spark, tables_dir, "program_guide"))


def top_programs_by_recordings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten most recorded programs with titles."""
    return ops.top_programs_by_recordings(read_box_log(spark, tables_dir), read_table(spark, tables_dir, "program_guide"))


def firmware_rollout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices per firmware and day, from the registry's version history."""
    return ops.firmware_rollout(read_table(spark, tables_dir, "device_registry"))


def purchase_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases that the offer catalogue can't explain, with the reason."""
    return ops.purchase_audit(read_box_log(spark, tables_dir), read_table(spark, tables_dir, "vod_offers"))


def airing_audience(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Viewers and viewing time of every broadcast."""
    return audience.airing_audience(read_box_log(spark, tables_dir), read_table(spark, tables_dir, "airings"))


def recordings_by_airing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recordings of every broadcast that was recorded."""
    return recordings.recordings_by_airing(read_box_log(spark, tables_dir), read_table(spark, tables_dir, "airings"))


def recordings_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each channel's schedule was recorded."""
    return recordings.recordings_by_channel(
        read_box_log(spark, tables_dir), read_table(spark, tables_dir, "airings"), read_table(spark, tables_dir, "channel_lineup"))


def audience_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Viewers of every broadcast who stay for the next one, switch or stop."""
    shared_dir(spark)
    return audience.audience_flow(read_box_log(spark, tables_dir), read_table(spark, tables_dir, "airings"))


def vod_peak_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most boxes that streamed video on demand at once, per region and day."""
    return audience.vod_peak_load(read_box_log(spark, tables_dir), read_table(spark, tables_dir, "device_registry"))


def regional_outages(spark: SparkSession, tables_dir: str, share: float = 0.5) -> DataFrame:
    """Hours in which less than ``share`` of a region's usual boxes reported."""
    return outages.regional_outages(read_box_log(spark, tables_dir), read_table(spark, tables_dir, "device_registry"), share)


def channel_reach_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Channels in the order that reaches most households soonest."""
    shared_dir(spark)
    return reach.channel_reach_plan(
        read_box_log(spark, tables_dir), read_table(spark, tables_dir, "device_registry"), read_table(spark, tables_dir, "channel_lineup"))


def enriched_events(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the wide event table and return it."""
    out = out_dir or run_dir(spark, "enriched_events")
    events = ops.enriched_events(read_box_log(spark, tables_dir), *[
        read_table(spark, tables_dir, t) for t in ("device_registry", "channel_lineup", "vod_offers", "program_guide")])
    events.write.parquet(out)
    return spark.read.schema(events.schema).parquet(out)


def household_bills(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Monthly bills; purchases that can't be billed are written to ``out_dir/unbilled``, each with its problem.

    All purchases are written to ``out_dir/purchases`` first, so that both results come from one pass over the log.
    """
    out = out_dir or run_dir(spark, "household_bills")
    judged = ops.judged_purchases(read_box_log(spark, tables_dir), *[read_table(spark, tables_dir, t) for t in ("device_registry", "vod_offers")])
    judged.write.parquet(f"{out}/purchases")
    judged = spark.read.schema(judged.schema).parquet(f"{out}/purchases")
    judged.where(F.col("problem").isNotNull()).write.parquet(f"{out}/unbilled")
    return ops.household_bills(judged)
