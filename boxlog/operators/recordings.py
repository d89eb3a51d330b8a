"""Recordings matched to the broadcasts that they captured.

The log names a recorded program, not its broadcast.  A recording captured the latest airing of the program that had started
when it arrived, however long before.  Every airing therefore stands for the time until the program's next one.  This time is
cut into days, so that recordings meet at most one day's airings of their program, and a popular program is
shared out over days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boxlog.functions.fields import utc_day
from boxlog.operators import analyses as an


def recordings(log: DataFrame) -> DataFrame:
    """Recordings with a usable duration, each delivered line once."""
    rows = an.recording_rows(log).where(F.col("duration_secs").isNotNull())
    return rows.select("line_id", "received_at", "device_id", "program_id", "duration_secs").dropDuplicates(["line_id"])


def airing_days(airings: DataFrame, last_day) -> DataFrame:
    """For each program and day up to ``last_day``: the airings that a recording may have captured.

    ``airing`` (with ``airing_id, channel_number, starts_at``) counts from ``since`` and before ``until``.  Of airings that
    start together, the one with the smallest channel number and then the smallest id counts; one without a channel comes last.
    """
    place = F.struct(F.col("channel_number").isNull().alias("no_channel"), "channel_number", "airing_id")
    starts = airings.where(F.col("program_id").isNotNull() & F.col("starts_at").isNotNull()).groupBy("program_id", "starts_at").agg(F.min(place).alias("place"))
    following = F.lead("starts_at").over(Window.partitionBy("program_id").orderBy("starts_at"))
    periods = starts.select(
        "program_id", F.struct("place.airing_id", "place.channel_number", "starts_at").alias("airing"),
        F.col("starts_at").alias("since"), following.alias("until"))
    first, last = utc_day("since"), F.least(utc_day("until"), last_day)  # no next airing: until the last day
    return periods.where(first <= last_day).withColumn("day", F.explode(F.sequence(first, last)))


def captured_airings(log: DataFrame, airings: DataFrame) -> DataFrame:
    """Recordings with the ``airing`` that they captured; those of programs that hadn't been on air are left out."""
    days = airing_days(airings, log.agg(F.max(utc_day("received_at"))).scalar())
    at = F.col("received_at")
    rows = recordings(log).withColumn("day", utc_day("received_at")).join(days, ["program_id", "day"])
    return rows.where((at >= F.col("since")) & (F.col("until").isNull() | (at < F.col("until")))).select(
        "line_id", "device_id", "program_id", "duration_secs", "airing")


def recordings_by_airing(log: DataFrame, airings: DataFrame) -> DataFrame:
    """Per broadcast that was recorded: its recordings, their devices and their summed duration."""
    rows = captured_airings(log, airings).select("airing.*", "program_id", "device_id", "duration_secs")
    return rows.groupBy("airing_id", "channel_number", "program_id", "starts_at").agg(
        F.count("*").alias("recordings"), F.count_distinct("device_id").alias("devices"),
        F.sum("duration_secs").cast("bigint").alias("total_duration_secs"))


def recordings_by_channel(log: DataFrame, airings: DataFrame, lineup: DataFrame) -> DataFrame:
    """Per channel of the schedule: how much of it was recorded, by how many devices and for how long.

    Channels that nobody recorded are listed with zeros, channels that the lineup lacks without a name.
    """
    # Recordings are added up per device and airing first, so that no channel's rows meet in one task.
    rows = captured_airings(log, airings).groupBy("airing.channel_number", "airing.airing_id", "device_id").agg(
        F.count("*").alias("recordings"), F.sum("duration_secs").alias("duration"))
    recorded = rows.groupBy("channel_number").agg(
        F.count_distinct("airing_id").alias("recorded_airings"), F.sum("recordings").alias("recordings"),
        F.count_distinct("device_id").alias("devices"), F.sum("duration").alias("total_duration_secs"))
    schedule = airings.groupBy("channel_number").agg(F.count("*").alias("airings"))
    # A null-safe join keeps the recordings of airings without a channel.
    joined = schedule.join(recorded.withColumnRenamed("channel_number", "recorded_channel"), F.col("channel_number").eqNullSafe(F.col("recorded_channel")), "left")
    joined = joined.na.fill(0, ["recorded_airings", "recordings", "devices", "total_duration_secs"])
    return joined.join(lineup.select("channel_number", "channel_name"), "channel_number", "left").select(
        "channel_number", "channel_name", "airings", "recorded_airings", "recordings", "devices", "total_duration_secs",
        (F.col("recorded_airings") / F.col("airings")).alias("recorded_share"))
