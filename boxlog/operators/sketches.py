"""Approximate answers in one bounded-memory pass: distinct counts, quantiles, heavy hitters, samples.

Every aggregate here keeps a fixed-size sketch per group that Spark merges
across tasks (partial aggregation), so memory does not grow with the rows of
a group and a hot key costs the same as any other.  The sketches can also be
stored per day and merged later (``hll_union_agg``) instead of re-reading the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boxlog.functions.fields import utc_day
from boxlog.operators import analyses as an
from boxlog.operators import profiles

# HyperLogLog precision: 2^16 registers, about 0.4% relative standard error; small
# counts stay in the sketch's exact coupon mode.
HLL_LG_K = 16
# Rank accuracy of percentile_approx: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# Frequent-items sketch size: the count error stays below about 3.5 N / 16384.
TOP_K_TRACKED = 10_000


def _active_devices(log: DataFrame) -> DataFrame:
    """Rows with an integer code, six fields and a non-empty device id."""
    return profiles._well_formed_records(log).where(F.col("device_id") != "")


def approx_distinct_devices_by_code(log: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct devices per event code (HyperLogLog sketch)."""
    return _active_devices(log).groupBy("event_code").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("device_id", lg_k)).alias("approx_devices"))


def approx_daily_active_devices(log: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct active devices per arrival day (HyperLogLog sketch)."""
    return _active_devices(log).groupBy(utc_day("received_at").alias("day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("device_id", lg_k)).alias("approx_active_devices")).orderBy("day")


def approx_duration_quantiles_by_channel(log: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact event count and approximate p50, p90, p99 of tuning duration per channel."""
    rows = an.tuning_rows(log, min_fields=5).where(F.col("duration").isNotNull() & F.col("channel_number").isNotNull())
    q = F.percentile_approx("duration", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("channel_number").agg(F.count(F.lit(1)).alias("events"), q.alias("q")).select(
        "channel_number", "events",
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def approx_offer_price_median(log: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact purchase count and approximate median price per offer."""
    rows = profiles.priced_purchases(log)
    return rows.groupBy("offer_id").agg(
        F.count(F.lit(1)).alias("purchases"), F.percentile_approx("price", 0.5, accuracy).alias("median_price"))


def approx_heavy_hitter_devices(log: DataFrame, share: float = 0.01, tracked: int = TOP_K_TRACKED) -> DataFrame:
    """Devices producing at least ``share`` of all qualifying lines, found with a frequent-items sketch.

    One aggregation returns the line total N and the sketch's most frequent
    devices with estimated counts.  The sketch's count error is far below
    ``share / 10`` of N, so keeping estimates of at least 95% of the cut
    includes every device at the cut and none below 90% of it.  At most
    ``1 / (0.95 share)`` devices can pass, and the sketch is asked for twice that.
    """
    cut = 0.95 * share
    k = int(2 / cut) + 1
    summary = _active_devices(log).agg(
        F.count(F.lit(1)).alias("n"),
        F.expr(f"approx_top_k(device_id, {k}, {max(int(tracked), k)})").alias("top"),
    )
    hitters = summary.select("n", F.explode("top").alias("t")).select(
        "n", F.col("t.item").alias("device_id"), F.col("t.count").cast("bigint").alias("approx_lines"))
    return hitters.where(F.col("approx_lines") >= F.lit(cut) * F.col("n")).select("device_id", "approx_lines")


def sample_box_log_by_code(log: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Keep each row with probability ``fraction``; the same seed keeps the same rows, however the log is split.

    A row is drawn by a hash of the seed, its ``line_id`` and which copy of
    the line it is.  The fraction is the same for every event code, so this
    is a stratified sample.  Only lines of which any copy could be drawn are
    shuffled to number their copies; the 17th copy shares the first one's draw.
    """
    bound = int(float(fraction) * 2**32)
    drawn = lambda copy: F.shiftrightunsigned(F.xxhash64(F.lit(int(seed)), "line_id", copy), 32) < bound
    possible = log.where(F.exists(F.sequence(F.lit(0), F.lit(15)), drawn))
    copy = F.row_number().over(Window.partitionBy("line_id").orderBy("received_at", "source_file", "line")) - 1
    return possible.withColumn("_copy", copy % 16).where(drawn(F.col("_copy"))).select(
        "line_id", "received_at", "source_file", "line")
