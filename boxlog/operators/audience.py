"""Audience of channels and broadcasts: who watched live television, and for how long.

A tuning event covers the ``duration`` seconds that end when it arrives.  Events of a device may overlap or be delivered
twice, so its intervals on a channel are merged first; every moment then counts once.  Intervals are cut at fixed
edges in time, which spreads a busy channel over many tasks.

Times are microseconds since the Unix epoch, so that sums are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boxlog.operators import analyses as an
from boxlog.operators.enrich import registered_at_arrival

VOD = "VodMediaChannel"
SECOND = 1_000_000


def live_viewing(log: DataFrame) -> DataFrame:
    """What each tuning event on live television covers: ``device_id, channel_number, start, end``."""
    rows = an.tuning_rows(log).where(
        (F.col("duration") > 0) & F.col("channel_number").isNotNull() & (F.col("device_id") != "") & (F.col("channel_type") == an.LIVE_TV))
    end = F.unix_micros("received_at")
    return rows.select("device_id", "channel_number", (end - F.col("duration").cast("bigint") * SECOND).alias("start"), end.alias("end"))


def merge_intervals(intervals: DataFrame, keys: list[str], bucket_secs: int = 3600) -> DataFrame:
    """The intervals (``start``, ``end``) of equal ``keys``, with those that overlap or touch merged into one.

    Intervals that end in the same ``bucket_secs`` are merged first.  What is left of them can't overlap, so their number is
    bounded by the time covered, and one key with very many intervals is still shared out over its buckets.
    """

    def merged(rows: DataFrame, by: list[str]) -> DataFrame:
        order = Window.partitionBy(*by).orderBy("start", "end")
        reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
        rows = rows.withColumn("apart", (reached.isNull() | (F.col("start") > reached)).cast("int"))
        rows = rows.withColumn("run", F.sum("apart").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        return rows.groupBy(*by, "run").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("run")

    bucket = F.floor(F.col("end") / (bucket_secs * SECOND)).alias("bucket")
    return merged(merged(intervals.select(*keys, "start", "end", bucket), [*keys, "bucket"]).drop("bucket"), keys)


def cut_intervals(intervals: DataFrame, width_secs: int) -> DataFrame:
    """Cut ``start`` to ``end`` at every multiple of ``width_secs``; ``slot`` numbers the stretches between these edges."""
    width = width_secs * SECOND
    last = F.floor((F.col("end") - 1) / width)
    cut = intervals.withColumn("slot", F.explode(F.sequence(F.floor(F.col("start") / width), last)))
    return cut.withColumn("start", F.greatest("start", F.col("slot") * width)).withColumn("end", F.least("end", (F.col("slot") + 1) * width))


def _seconds(micros: Column) -> Column:
    return micros / SECOND


def channel_audience_by_quarter_hour(log: DataFrame) -> DataFrame:
    """Per quarter of an hour and channel: its viewers, how long they watched, and its share of all viewing then.

    Quarters start with the full hour in UTC.  A device counts once per quarter, and a moment once per device and
    channel.  The shares of a quarter add up to 1.
    """
    quarter = 900
    pieces = cut_intervals(merge_intervals(live_viewing(log), ["device_id", "channel_number"]), quarter)
    seen = pieces.groupBy("slot", "channel_number").agg(
        F.count_distinct("device_id").alias("viewers"), F.sum(F.col("end") - F.col("start")).alias("micros"))
    whole = F.sum("micros").over(Window.partitionBy("slot"))
    return seen.select(
        F.timestamp_seconds(F.col("slot") * quarter).alias("quarter_start"), "channel_number", "viewers",
        _seconds(F.col("micros")).alias("viewing_secs"), (F.col("micros") / whole).alias("share"))


def _broadcasts(airings: DataFrame) -> DataFrame:
    """The airings with a known end, from ``start`` to ``end``."""
    return airings.where(F.col("ends_at") > F.col("starts_at")).select(
        "airing_id", "channel_number", "program_id", "starts_at",
        F.unix_micros("starts_at").alias("start"), F.unix_micros("ends_at").alias("end"))


def _scheduled_viewing(log: DataFrame, shown: DataFrame) -> DataFrame:
    """Merged viewing per device and channel; what lies outside the schedule is left out."""
    first, last = shown.agg(F.min("start")).scalar(), shown.agg(F.max("end")).scalar()
    return merge_intervals(live_viewing(log), ["device_id", "channel_number"]).withColumn(
        "start", F.greatest("start", first)).withColumn("end", F.least("end", last)).where("start < end")


def _watched(viewing: DataFrame, shown: DataFrame, slot_secs: int) -> DataFrame:
    """The stretches (``micros`` long) for which each device watched each broadcast.

    Viewing and schedule are both cut at every ``slot_secs`` and joined by channel and slot, so a busy channel is shared out by time.
    """
    slots = cut_intervals(shown.select("airing_id", "channel_number", "start", "end"), slot_secs).select(
        "airing_id", "channel_number", "slot", F.col("start").alias("from"), F.col("end").alias("to"))
    both = cut_intervals(viewing, slot_secs).join(slots, ["channel_number", "slot"])
    return both.withColumn("micros", F.least("end", "to") - F.greatest("start", "from")).where("micros > 0")


def airing_audience(log: DataFrame, airings: DataFrame, slot_secs: int = 3600) -> DataFrame:
    """Per broadcast with a known end: its viewers, how long they watched, and the average audience.

    Where broadcasts of a channel overlap, each gets the whole audience.
    """
    shown = _broadcasts(airings)
    both = _watched(_scheduled_viewing(log, shown), shown, slot_secs)
    seen = both.groupBy("airing_id").agg(F.count_distinct("device_id").alias("viewers"), F.sum("micros").alias("micros"))
    watched = F.coalesce("micros", F.lit(0))
    return shown.join(seen, "airing_id", "left").select(
        "airing_id", "channel_number", "program_id", "starts_at", F.coalesce("viewers", F.lit(0)).alias("viewers"),
        _seconds(watched).alias("viewing_secs"), (watched / (F.col("end") - F.col("start"))).alias("avg_audience"))


def audience_flow(log: DataFrame, airings: DataFrame, slot_secs: int = 3600) -> DataFrame:
    """Per broadcast: how many viewers stay for the next one on its channel, switch to another channel or stop watching.

    The next one is that which starts next, also where the two overlap.  Broadcasts without a known end have no viewers, so they
    and those before them are left out.  Viewing and the viewers of each broadcast are checkpointed, because both are used twice.
    """
    shown = _broadcasts(airings)
    order = Window.partitionBy("channel_number").orderBy("starts_at", "airing_id")
    follows = airings.where(F.col("channel_number").isNotNull()).select("airing_id", F.lead("airing_id").over(order).alias("next_airing_id"))
    later = shown.select(F.col("airing_id").alias("next_airing_id"), F.col("program_id").alias("next_program_id"), "start", "end")
    pairs = shown.drop("start", "end").join(follows, "airing_id").join(later, "next_airing_id")

    viewing = _scheduled_viewing(log, shown).checkpoint()
    viewers = _watched(viewing, shown, slot_secs).select("airing_id", "device_id").distinct().checkpoint()
    next_viewers = viewers.select(F.col("airing_id").alias("next_airing_id"), "device_id", F.lit(True).alias("stayed"))
    reached = viewers.join(pairs.select("airing_id", "next_airing_id", "channel_number", "start", "end"), "airing_id").join(
        next_viewers, ["next_airing_id", "device_id"], "left")

    # Those who left: did they watch another channel while the next broadcast ran?
    left = cut_intervals(reached.where(F.col("stayed").isNull()).drop("stayed", "next_airing_id"), slot_secs)
    elsewhere = cut_intervals(viewing, slot_secs).select(
        "device_id", "slot", F.col("channel_number").alias("other"), F.col("start").alias("from"), F.col("end").alias("to"))
    moved = left.join(elsewhere, ["device_id", "slot"]).where(
        (F.col("other") != F.col("channel_number")) & (F.col("from") < F.col("end")) & (F.col("start") < F.col("to")))
    switched = moved.select("airing_id", "device_id").distinct().groupBy("airing_id").agg(F.count("*").alias("switched"))

    counts = viewers.groupBy("airing_id").agg(F.count("*").alias("viewers"))
    stayed = reached.groupBy("airing_id").agg(F.count("stayed").alias("stayed"))
    after = counts.select(F.col("airing_id").alias("next_airing_id"), F.col("viewers").alias("next_viewers"))
    flow = pairs.join(counts, "airing_id", "left").join(stayed, "airing_id", "left").join(switched, "airing_id", "left").join(
        after, "next_airing_id", "left").fillna(0, ["viewers", "next_viewers", "stayed", "switched"])
    return flow.select(
        "airing_id", "channel_number", "program_id", "starts_at", "next_airing_id", "next_program_id", "viewers", "next_viewers",
        "stayed", "switched", (F.col("viewers") - F.col("stayed") - F.col("switched")).alias("stopped"),
        F.try_divide("stayed", "viewers").alias("stayed_share"))


def vod_peak_load(log: DataFrame, registry: DataFrame, slot_secs: int = 900) -> DataFrame:
    """Per region and UTC day: the most devices that streamed video on demand at once, when first, and how long all streamed.

    The region is the one registered when an event arrived (null: none).  Streams are cut at every ``slot_secs`` (a divisor of a day), and devices
    are counted from zero in each slot, so that a busy region is shared out by time.
    """
    rows = an.tuning_rows(log).where((F.col("duration") > 0) & (F.col("device_id") != "") & (F.col("channel_type") == VOD))
    rows = registered_at_arrival(rows.select("device_id", "received_at", "duration").distinct(), registry, ["region_code"])
    end = F.unix_micros("received_at")
    streams = rows.select("region_code", "device_id", (end - F.col("duration").cast("bigint") * SECOND).alias("start"), end.alias("end"))
    pieces = cut_intervals(merge_intervals(streams, ["region_code", "device_id"]), slot_secs)

    change = F.explode(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("devices"), (F.col("end") - F.col("start")).alias("micros")),
        F.struct(F.col("end").alias("at"), F.lit(-1).alias("devices"), F.lit(0).cast("bigint").alias("micros"))))
    changes = pieces.select("region_code", "slot", change.alias("c")).groupBy("region_code", "slot", F.col("c.at").alias("at")).agg(
        F.sum("c.devices").alias("devices"), F.sum("c.micros").alias("micros"))
    running = Window.partitionBy("region_code", "slot").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    # The largest number, and of equal ones the first moment.
    peak = F.max(F.struct(F.col("devices"), (-F.col("at")).alias("before")))
    day = F.date_from_unix_date(F.floor(F.col("slot") * slot_secs / 86400).cast("int")).alias("day")
    return changes.withColumn("devices", F.sum("devices").over(running)).groupBy("region_code", day).agg(
        peak.alias("peak"), F.sum("micros").alias("micros")).select(
        "region_code", "day", F.col("peak.devices").alias("peak_streams"),
        F.timestamp_micros(-F.col("peak.before")).alias("peak_start"), _seconds(F.col("micros")).alias("streaming_secs"))
