"""Structured Streaming jobs over the box log as it lands.

The log is read with a declared schema as a stream of newly landed Parquet
files, decoded with the same column expressions as the batch jobs, and kept
current in two kinds of sink:

* **append sinks** (the decoded table, rejects, bad-block alerts, the
  de-duplicated log) use Spark's file sink, which records committed files in
  its own metadata log; together with the query checkpoint this makes every
  row land exactly once across stops and restarts;
* **aggregate sinks** (counts, maxima, distinct devices) run in update mode:
  each micro-batch adds the rows of the keys that changed
  (:mod:`boxlog.sources.changes`).  A batch replayed after a crash adds the
  same rows again, so readers never see a double count.

No stream uses a watermark: late rows must still count, so state is kept for
every key (per device, offer, window or line id).  It lives in the RocksDB
state store, on disk rather than in the executors' memory.

Each ``run_*`` function starts its query with ``trigger(availableNow=True)``,
processes everything that has landed, stops, and returns the sink's current
contents.  Running it again with the same ``work_dir`` resumes from the
checkpoint and processes only files that landed since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from boxlog.functions.fields import utc_floor
from boxlog.operators import analyses as an
from boxlog.operators import tables
from boxlog.operators.decode import DECODED_COLUMNS, decoded_table, split_log
from boxlog.session import CLUSTER_SETTINGS, settings
from boxlog.sources import changes
from boxlog.sources.box_log import BOX_LOG_SCHEMA, stream_box_log

DECODED_SCHEMA = (
    "line_id BIGINT, received_at TIMESTAMP, device_id STRING, payload STRING, "
    "attrs ARRAY<STRUCT<name: STRING, value: STRING>>, bad_xml BOOLEAN, raw_line STRING, event_code INT"
)


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def _run(spark: SparkSession, writer: DataStreamWriter, path: str | None = None) -> None:
    """Process all that has landed, with state kept in RocksDB."""
    with settings(spark, {STATE_STORE: CLUSTER_SETTINGS[STATE_STORE]}):
        query = writer.trigger(availableNow=True).start(path)  # takes the settings as they are now
    query.awaitTermination()


def _append(df: DataFrame, path: str, checkpoint: str, partition_by: list[str] | None = None) -> None:
    writer = df.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    _run(df.sparkSession, writer, path)


def _kept(df: DataFrame, work_dir: str, schema: str, keys: list[str]) -> DataFrame:
    """Run an aggregation by ``keys``, add the rows that changed to the result, and return its current rows."""
    spark, target = df.sparkSession, f"{work_dir}/result"
    changes.create(spark, target, schema)
    _run(spark, df.writeStream.outputMode("update").option("checkpointLocation", f"{work_dir}/_checkpoints/result")
         .foreachBatch(lambda batch, number: changes.add(batch, target, number)))
    return changes.newest(spark, target, schema, keys)


# ---------------------------------------------------------------------------
# Append streams.


def run_decode(spark: SparkSession, tables_dir: str, work_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Append decoded rows (partitioned by event code) and rejected rows with reasons; return the events."""
    log = stream_box_log(spark, tables_dir, max_files_per_trigger)
    decoded = decoded_table(log)
    _append(decoded.select(*DECODED_COLUMNS), f"{work_dir}/events", f"{work_dir}/_checkpoints/events", ["event_code"])
    _append(tables.rejects_from_decoded(decoded_table(stream_box_log(spark, tables_dir, max_files_per_trigger))),
            f"{work_dir}/rejects", f"{work_dir}/_checkpoints/rejects")
    return spark.read.schema(DECODED_SCHEMA).parquet(f"{work_dir}/events").select(*DECODED_COLUMNS)


def run_junk_alerts(spark: SparkSession, tables_dir: str, work_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Append one alert per bad-block diagnostic line as it arrives."""
    alerts = an.junk_rows(stream_box_log(spark, tables_dir, max_files_per_trigger)).select(
        "line_id", "received_at", "raw_line")
    _append(alerts, f"{work_dir}/alerts", f"{work_dir}/_checkpoints/alerts")
    return spark.read.schema("line_id BIGINT, received_at TIMESTAMP, raw_line STRING").parquet(f"{work_dir}/alerts")


def run_dedupe(spark: SparkSession, tables_dir: str, work_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Pass each collector line on once; the state remembers every ``line_id`` already passed on."""
    firsts = stream_box_log(spark, tables_dir, max_files_per_trigger).dropDuplicates(["line_id"])
    _append(firsts, f"{work_dir}/log", f"{work_dir}/_checkpoints/log")
    return spark.read.schema(BOX_LOG_SCHEMA).parquet(f"{work_dir}/log")


# ---------------------------------------------------------------------------
# Aggregate streams.


def run_live_tv_events_by_device(spark, tables_dir, work_dir, max_files_per_trigger=None) -> DataFrame:
    """Live-TV tuning events per device, kept current."""
    rows = an.live_tv_rows(stream_box_log(spark, tables_dir, max_files_per_trigger))
    counts = rows.groupBy("device_id").agg(F.count(F.lit(1)).alias("event_count"))
    return _kept(counts, work_dir, "device_id STRING, event_count BIGINT", ["device_id"])


def run_once_events_by_device(spark, tables_dir, work_dir, max_files_per_trigger=None) -> DataFrame:
    """One-off recordings per device, kept current."""
    rows = an.once_rows(stream_box_log(spark, tables_dir, max_files_per_trigger))
    counts = rows.groupBy("device_id").agg(F.count(F.lit(1)).alias("event_count"))
    return _kept(counts, work_dir, "device_id STRING, event_count BIGINT", ["device_id"])


def run_max_price_by_offer(spark, tables_dir, work_dir, max_files_per_trigger=None) -> DataFrame:
    """Highest price per offer, kept current."""
    rows = an.purchase_rows(stream_box_log(spark, tables_dir, max_files_per_trigger)).where(F.col("price").isNotNull())
    maxima = rows.groupBy("offer_id").agg(F.max("price").alias("max_price"))
    return _kept(maxima, work_dir, "offer_id STRING, max_price DOUBLE", ["offer_id"])


def run_top_devices_by_duration(spark, tables_dir, work_dir, k: int = 5, max_files_per_trigger=None) -> DataFrame:
    """Running top ``k`` devices by their longest single tuning event (ties by device id)."""
    rows = an.tuning_rows(stream_box_log(spark, tables_dir, max_files_per_trigger)).where(F.col("duration").isNotNull())
    maxima = rows.groupBy("device_id").agg(F.max("duration").alias("max_duration"))
    kept = _kept(maxima, work_dir, "device_id STRING, max_duration INT", ["device_id"])
    return kept.orderBy(F.col("max_duration").desc(), F.col("device_id").asc()).limit(k)


def run_power_state_device_totals(spark, tables_dir, work_dir, max_files_per_trigger=None) -> DataFrame:
    """Distinct devices that reported ON and OFF, kept current; both rows always present."""
    rows = an.on_off_rows(stream_box_log(spark, tables_dir, max_files_per_trigger))
    # Only a device's first report of a state changes the totals.
    pairs = _kept(rows.dropDuplicates(["power_state", "device_id"]).withColumn("seen", F.lit(True)), work_dir,
                  "power_state STRING, device_id STRING, seen BOOLEAN", ["power_state", "device_id"])
    return an.power_state_totals(pairs)


def run_event_counts_by_window(spark, tables_dir, work_dir, minutes: int = 10, max_files_per_trigger=None) -> DataFrame:
    """Lines per event code in ``minutes``-long arrival windows, kept current."""
    split = split_log(stream_box_log(spark, tables_dir, max_files_per_trigger))
    windows = split.groupBy(F.window("received_at", f"{minutes} minutes").alias("w"), "event_code").agg(
        F.count(F.lit(1)).alias("lines"))
    flat = windows.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "event_code", "lines")
    return _kept(flat, work_dir, "window_start TIMESTAMP, window_end TIMESTAMP, event_code INT, lines BIGINT",
                 ["window_start", "window_end", "event_code"])


def run_distinct_devices_by_hour(spark, tables_dir, work_dir, max_files_per_trigger=None) -> DataFrame:
    """Exact distinct active devices per arrival hour, kept current.

    The state and the stored rows hold one entry per (hour, device) seen; they are counted when read.
    """
    split = split_log(stream_box_log(spark, tables_dir, max_files_per_trigger))
    active = split.where(F.col("event_code").isNotNull() & (F.col("field_count") >= 6) & (F.col("device_id") != ""))
    pairs = active.select(utc_floor("received_at", 3600).alias("hour"), "device_id", F.lit(True).alias("seen")).dropDuplicates(["hour", "device_id"])
    kept = _kept(pairs, work_dir, "hour TIMESTAMP, device_id STRING, seen BOOLEAN", ["hour", "device_id"])
    return kept.groupBy("hour").agg(F.count(F.lit(1)).alias("devices"))
