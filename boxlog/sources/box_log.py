"""Readers for the raw box log and the reference tables, always with declared schemas.

Declaring the schema keeps the read free of inference jobs and pins the types
that every job relies on.  Reading Parquet gives column pruning and filter
pushdown for free; the raw log itself is one text column, so the useful
pruning is dropping ``source_file`` when a job does not need it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from boxlog.session import local_path

BOX_LOG_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("line", T.StringType()),
])

DEVICE_REGISTRY_SCHEMA = T.StructType([
    T.StructField("device_id", T.StringType()),
    T.StructField("household_id", T.LongType()),
    T.StructField("model", T.StringType()),
    T.StructField("firmware", T.StringType()),
    T.StructField("region_code", T.StringType()),
    T.StructField("activated_on", T.DateType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("status", T.StringType()),
])

CHANNEL_LINEUP_SCHEMA = T.StructType([
    T.StructField("channel_number", T.IntegerType()),
    T.StructField("call_sign", T.StringType()),
    T.StructField("channel_name", T.StringType()),
    T.StructField("service_type", T.StringType()),
    T.StructField("genre", T.StringType()),
    T.StructField("is_hd", T.BooleanType()),
    T.StructField("launched_on", T.DateType()),
])

VOD_OFFERS_SCHEMA = T.StructType([
    T.StructField("offer_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("list_price", T.DoubleType()),
    T.StructField("currency", T.StringType()),
    T.StructField("offer_type", T.StringType()),
    T.StructField("available_from", T.TimestampType()),
    T.StructField("available_to", T.TimestampType()),
])

PROGRAM_GUIDE_SCHEMA = T.StructType([
    T.StructField("program_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("genre", T.StringType()),
    T.StructField("runtime_secs", T.IntegerType()),
    T.StructField("season", T.IntegerType()),
    T.StructField("episode", T.IntegerType()),
    T.StructField("first_aired", T.DateType()),
])

AIRINGS_SCHEMA = T.StructType([
    T.StructField("airing_id", T.LongType()),
    T.StructField("channel_number", T.IntegerType()),
    T.StructField("program_id", T.StringType()),
    T.StructField("starts_at", T.TimestampType()),
    T.StructField("ends_at", T.TimestampType()),
])

#: Streams must not skip files that are older than others; by default Spark does so after a week.
ANY_AGE = "36500d"

SCHEMAS = {
    "box_log": BOX_LOG_SCHEMA,
    "device_registry": DEVICE_REGISTRY_SCHEMA,
    "channel_lineup": CHANNEL_LINEUP_SCHEMA,
    "vod_offers": VOD_OFFERS_SCHEMA,
    "program_guide": PROGRAM_GUIDE_SCHEMA,
    "airings": AIRINGS_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` (a Parquet file or folder) inside ``tables_dir``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the known tables with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_box_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw activity log: ``line_id, received_at, source_file, line``."""
    return read_table(spark, tables_dir, "box_log")


def stream_box_log(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw activity log read as a stream of newly landed Parquet files.

    The log is normally a folder that collectors keep adding files to.  When
    it is a single file, the stream watches ``tables_dir`` and picks that
    file by name.
    """
    reader = spark.readStream.schema(BOX_LOG_SCHEMA).option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(tables_dir, "box_log")
    local = local_path(path)
    if local is not None and os.path.isfile(local):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(tables_dir)
    return reader.parquet(path)
