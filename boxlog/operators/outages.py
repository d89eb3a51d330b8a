"""Service outages: hours in which far fewer boxes of a region reported than usual."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boxlog.operators.decode import split_log
from boxlog.operators.enrich import registered_at_arrival

HOUR, WEEK = 3600, 168


def regional_outages(log: DataFrame, registry: DataFrame, share: float = 0.5) -> DataFrame:
    """Runs of hours in which less than ``share`` of a region's usual number of boxes reported.

    What is usual is the median of the same hour in all other weeks.  Hours without any line count as 0 boxes, from the first to
    the last hour of the log.  After boxes are counted, rows are one per region and hour, and a group is one per week.
    """
    hour = F.floor(F.unix_seconds("received_at") / HOUR)
    lines = split_log(log).where(F.col("event_code").isNotNull() & (F.col("device_id") != "")).select("device_id", "received_at")
    placed = registered_at_arrival(lines, registry, ["region_code"]).where(F.col("region_code").isNotNull())
    active = placed.select("region_code", hour.alias("hour"), "device_id").distinct().groupBy("region_code", "hour").agg(
        F.count("*").alias("active"))

    first, last = log.agg(F.min(hour)).scalar(), log.agg(F.max(hour)).scalar()
    # Each region gets a zero for every hour; the sum with its boxes leaves one row an hour.
    regions = registry.where(F.col("region_code").isNotNull()).select("region_code").distinct()
    zeros = regions.select("region_code", F.explode(F.sequence(first, last)).alias("hour"), F.lit(0).cast("bigint").alias("active"))
    hours = zeros.unionByName(active).groupBy("region_code", "hour").agg(F.sum("active").alias("active"))

    same = Window.partitionBy("region_code", F.pmod("hour", F.lit(WEEK)))
    weeks = hours.withColumn("sorted", F.array_sort(F.collect_list("active").over(same))).withColumn(
        "place", F.row_number().over(same.orderBy("active", "hour")))
    others = F.size("sorted") - 1

    def other(k):  # the k-th smallest number of the other weeks
        return F.get("sorted", F.when(k < F.col("place"), k - 1).otherwise(k).cast("int"))

    middle = (other(F.floor((others + 1) / 2)) + other(F.floor(others / 2) + 1)) / 2
    down = weeks.withColumn("usual", F.when(others > 0, middle)).where(F.col("active") < share * F.col("usual"))
    run = F.col("hour") - F.row_number().over(Window.partitionBy("region_code").orderBy("hour"))
    return down.withColumn("run", run).groupBy("region_code", "run").agg(
        F.timestamp_seconds(F.min("hour") * HOUR).alias("outage_start"), F.timestamp_seconds((F.max("hour") + 1) * HOUR).alias("outage_end"),
        F.count("*").alias("hours"), F.min(F.col("active") / F.col("usual")).alias("worst_share")).drop("run")
