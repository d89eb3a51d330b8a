"""Results that are kept current by day while the log arrives late, out of order and more than once.

The few values that a result needs of each line are kept, by day of arrival.  When new lines come, the days that they touch are
worked out again from all their lines, each line counted once; other days aren't read.  The result therefore depends on
neither the order of the slices nor on where a run stopped, and no state is held between runs.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxlog.functions.fields import utc_day
from boxlog.operators import sessions, usage
from boxlog.sources import changes
from boxlog.sources.box_log import stream_box_log


@dataclass(frozen=True)
class Daily:
    """A result by day: what it keeps of each line, how it follows from lines, and the key of its rows."""

    pick: Callable[[DataFrame], DataFrame]
    lines: str
    summarise: Callable[[DataFrame], DataFrame]
    result: str
    keys: list[str]


def create(spark: SparkSession, work_dir: str, daily: Daily) -> None:
    """Make the empty tables unless they are there."""
    spark.createDataFrame([], f"{daily.lines}, day DATE").write.mode("ignore").partitionBy("day").parquet(f"{work_dir}/lines")
    changes.create(spark, f"{work_dir}/result", daily.result)


def add_slice(log: DataFrame, work_dir: str, daily: Daily, batch: int) -> None:
    """Add a slice of the log and bring the days that it touches up to date.

    ``batch`` must grow from slice to slice; a slice that failed is repeated with the same number.
    """
    spark, kept = log.sparkSession, f"{work_dir}/lines"
    lines = daily.pick(log).withColumn("day", utc_day("received_at"))
    # Lines of a day are brought together, so that a slice adds few files to each.
    lines.hint("rebalance", "day").write.mode("append").partitionBy("day").parquet(kept)
    days = [r.day for r in log.select(utc_day("received_at").alias("day")).distinct().collect()]  # no more than the calendar has
    touched = spark.read.schema(f"{daily.lines}, day DATE").parquet(kept).where(F.col("day").isin(days))
    changes.add(daily.summarise(touched.drop("day").dropDuplicates(["line_id"])), f"{work_dir}/result", batch)


def _run(spark: SparkSession, tables_dir: str, work_dir: str, daily: Daily, max_files_per_trigger: int | None) -> DataFrame:
    create(spark, work_dir, daily)
    query = (stream_box_log(spark, tables_dir, max_files_per_trigger).writeStream
             .foreachBatch(lambda log, batch: add_slice(log, work_dir, daily, batch))
             .option("checkpointLocation", f"{work_dir}/_checkpoints").trigger(availableNow=True).start())
    query.awaitTermination()
    return changes.newest(spark, f"{work_dir}/result", daily.result, daily.keys)


DEVICE_DAY_USAGE = Daily(usage.usage_lines, usage.USAGE_LINES, usage.usage_by_day, usage.USAGE, usage.USAGE_KEYS)


def run_device_day_usage(spark: SparkSession, tables_dir: str, work_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Bring the usage table per device and day up to date with all log files that have landed, and return it."""
    return _run(spark, tables_dir, work_dir, DEVICE_DAY_USAGE, max_files_per_trigger)


SESSION_LINES = "line_id BIGINT, received_at TIMESTAMP, device_id STRING, duration INT"
SESSION_HOURS = ("device_id STRING, hour BIGINT, "
                 "sessions ARRAY<STRUCT<session_start: TIMESTAMP, session_end: TIMESTAMP, events: BIGINT, total_duration: BIGINT>>")


def run_viewing_sessions(spark: SparkSession, tables_dir: str, work_dir: str, gap_secs: int = 1800,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Bring the viewing sessions up to date with all log files that have landed, and return them.

    Sessions are kept in parts of at most an hour and put together when they are read.  A late event changes the
    parts of its own hour, so it can extend a session that was there or join two.  ``gap_secs`` must stay the same for a ``work_dir``.
    """

    def by_hour(lines: DataFrame) -> DataFrame:
        parts = sessions.session_pieces(lines, gap_secs, bucket_secs=3600)
        hour = F.floor(F.unix_seconds("session_start") / 3600).alias("hour")
        # An hour has at most one part for every gap that fits into it.
        return parts.groupBy("device_id", hour).agg(
            F.collect_list(F.struct("session_start", "session_end", "events", "total_duration")).alias("sessions"))

    daily = Daily(sessions.session_events, SESSION_LINES, by_hour, SESSION_HOURS, ["device_id", "hour"])
    hours = _run(spark, tables_dir, work_dir, daily, max_files_per_trigger)
    return sessions.stitch_sessions(hours.select("device_id", F.inline("sessions")), gap_secs)
