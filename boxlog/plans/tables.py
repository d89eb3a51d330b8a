"""Job entry points for derived tables, profiles and rollups: ``(spark, tables_dir) -> DataFrame``.

Jobs that maintain a table (the decoded events, the rejects, the de-duplicated
log) write it under the cluster's shared folder (see
:func:`boxlog.session.shared_dir`), or under ``out_dir`` when given, and return
the table read back, so later steps start from the written files rather than
re-running the decode.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from boxlog.functions.xml import ATTRIBUTES
from boxlog.operators import profiles, tables
from boxlog.operators.decode import DECODED_COLUMNS, decoded_table
from boxlog.operators.pseudonyms import pseudonymise
from boxlog.session import run_dir
from boxlog.sources.box_log import BOX_LOG_SCHEMA, read_box_log

DECODED_SCHEMA = (
    "line_id BIGINT, received_at TIMESTAMP, device_id STRING, payload STRING, "
    f"attrs {ATTRIBUTES.simpleString()}, bad_xml BOOLEAN, raw_line STRING, event_code INT"
)
REJECTS_SCHEMA = "line_id BIGINT, received_at TIMESTAMP, raw_line STRING, reason STRING"


def write_decoded(decoded: DataFrame, path: str) -> None:
    """Write a decoded event table partitioned by event code.

    Rows of a code are brought together first, so that a large log does not
    leave a small file per task and code; adaptive execution splits the
    frequent codes.
    """
    decoded.select(*DECODED_COLUMNS).hint("rebalance", "event_code").write.partitionBy("event_code").parquet(path)


def read_decoded(spark: SparkSession, path: str) -> DataFrame:
    """Read a decoded event table written by :func:`write_decoded`, columns in their usual order."""
    return spark.read.schema(DECODED_SCHEMA).parquet(path).select(*DECODED_COLUMNS)


def decode_box_log(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decode every log line, write the event table (partitioned by event code) and its rejects.

    The rejects are derived from the written event table, so payloads are
    parsed once.  Returns the decoded table read back from its files.
    """
    out = out_dir or run_dir(spark, "decode_box_log")
    write_decoded(decoded_table(read_box_log(spark, tables_dir)), f"{out}/events")
    events = read_decoded(spark, f"{out}/events")
    tables.rejects_from_decoded(events).write.parquet(f"{out}/rejects")
    return events


def box_log_rejects(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the rejected lines with their reasons and return the written table."""
    out = out_dir or run_dir(spark, "box_log_rejects")
    tables.box_log_rejects(read_box_log(spark, tables_dir)).write.parquet(f"{out}/rejects")
    return spark.read.schema(REJECTS_SCHEMA).parquet(f"{out}/rejects")


def dedupe_box_log(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the log with one row per ``line_id`` and return the written table."""
    out = out_dir or run_dir(spark, "dedupe_box_log")
    profiles.dedupe_box_log(read_box_log(spark, tables_dir)).write.parquet(f"{out}/log")
    return spark.read.schema(BOX_LOG_SCHEMA).parquet(f"{out}/log")


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_box_log(spark, tables_dir)


def tuning_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed channel-tuning events."""
    return tables.tuning_events(_log(spark, tables_dir))


def power_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed power events."""
    return tables.power_events(_log(spark, tables_dir))


def purchase_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed video-on-demand purchases."""
    return tables.purchase_events(_log(spark, tables_dir))


def button_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed remote-control key presses."""
    return tables.button_events(_log(spark, tables_dir))


def recording_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed recording events."""
    return tables.recording_events(_log(spark, tables_dir))


def diagnostic_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed diagnostic events."""
    return tables.diagnostic_events(_log(spark, tables_dir))


def box_log_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line split into positional text fields."""
    return tables.box_log_fields(_log(spark, tables_dir))


def attribute_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per payload attribute."""
    return tables.attribute_pairs(_log(spark, tables_dir))


def attribute_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attribute names per event code with their counts."""
    return tables.attribute_catalogue(_log(spark, tables_dir))


def event_code_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data-quality profile per event code."""
    return profiles.event_code_profile(_log(spark, tables_dir))


def redelivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sequence numbers delivered more than once."""
    return profiles.redelivery_report(_log(spark, tables_dir))


def late_arrival_lines(spark: SparkSession, tables_dir: str, max_delay: int = 3600) -> DataFrame:
    """Lines received more than ``max_delay`` seconds after their box clock."""
    return profiles.late_arrival_lines(_log(spark, tables_dir), max_delay)


def device_activity_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-device event counts and first and last arrival."""
    return profiles.device_activity_profile(_log(spark, tables_dir))


def power_state_counts_by_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ON and OFF power events per device."""
    return profiles.power_state_counts_by_device(_log(spark, tables_dir))


def latest_power_state_by_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most recently received power state per device."""
    return profiles.latest_power_state_by_device(_log(spark, tables_dir))


def live_tv_share_by_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of live-TV tuning events per device."""
    return profiles.live_tv_share_by_device(_log(spark, tables_dir))


def channel_viewing_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tuning events, devices and durations per channel."""
    return profiles.channel_viewing_summary(_log(spark, tables_dir))


def offer_price_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases, devices and price range per offer."""
    return profiles.offer_price_stats(_log(spark, tables_dir))


def daily_purchase_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases and revenue per day and currency."""
    return profiles.daily_purchase_revenue(_log(spark, tables_dir))


def recording_frequency_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recordings and devices per Frequency value."""
    return profiles.recording_frequency_mix(_log(spark, tables_dir))


def daily_active_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and distinct active devices per day."""
    return profiles.daily_active_devices(_log(spark, tables_dir))


def hourly_event_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per hour and event code."""
    return profiles.hourly_event_volume(_log(spark, tables_dir))


def channel_type_mix_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tuning events and devices per day and channel type."""
    return profiles.channel_type_mix_by_day(_log(spark, tables_dir))


def weekly_device_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active, new, returning, resumed and lapsed devices per week."""
    return profiles.weekly_device_retention(_log(spark, tables_dir))


def device_clock_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay between box clock and arrival per device."""
    return profiles.device_clock_skew(_log(spark, tables_dir))


def viewing_by_hour_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tuning lines, devices and duration per channel type and hour of the day."""
    return profiles.viewing_by_hour_of_day(_log(spark, tables_dir))


def collector_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours for which a collector delivered no file."""
    return profiles.collector_gaps(_log(spark, tables_dir))


def pseudonymised_log(spark: SparkSession, tables_dir: str, secret: bytes | None = None, out_dir: str | None = None) -> DataFrame:
    """Write a copy of the log with pseudonyms for device ids and return it.

    Pass the same ``secret`` to get the same pseudonyms again.  Without one, a random secret is used and forgotten, so nobody
    can link the copy to the log or to other copies.
    """
    out = out_dir or run_dir(spark, "pseudonymised_log")
    pseudonymise(read_box_log(spark, tables_dir), secret or secrets.token_bytes(32)).write.parquet(out)
    return spark.read.schema(BOX_LOG_SCHEMA).parquet(out)
