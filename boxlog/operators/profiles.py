"""Data-quality profiles, re-delivery handling and activity rollups of the box log.

All of these are single-pass aggregations.  Hot keys (one device can own a
large share of all lines) are collapsed by Spark's partial aggregation on the
map side, so the shuffle carries one row per key per task, never the raw rows
of a hot key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boxlog.functions.attributes import text_last
from boxlog.functions.fields import CLOCK_FIELD, field, parse_clock, utc_day, utc_floor
from boxlog.operators import analyses as an
from boxlog.operators.decode import decode_payload, select_events, split_log


def _count_if(cond):
    return F.count(F.when(cond, 1))


# ---------------------------------------------------------------------------
# Raw-log profiles.


def event_code_profile(log: DataFrame) -> DataFrame:
    """Per event code (null its own group): volume, devices, short lines, broken and unguarded payloads."""
    split = split_log(log)
    decoded = decode_payload(split, ["line_id", "event_code", "device_id", "field_count"])
    payload = F.col("payload")
    return (
        decoded.groupBy("event_code").agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("line_id").alias("distinct_line_ids"),
            F.count_distinct("device_id").alias("devices"),
            _count_if(F.col("field_count") < 6).alias("short_lines"),
            _count_if(F.col("bad_xml")).alias("bad_xml_lines"),
            _count_if(payload.isNotNull() & ~payload.contains("<d>")).alias("unguarded_lines"),
        )
        .orderBy(F.col("lines").desc(), F.col("event_code").asc_nulls_last())
    )


def dedupe_box_log(log: DataFrame) -> DataFrame:
    """One row per distinct ``line_id``; copies of a line are identical, so any copy serves."""
    return log.dropDuplicates(["line_id"]).select("line_id", "received_at", "source_file", "line")


def redelivery_report(log: DataFrame) -> DataFrame:
    """Collector sequence numbers delivered more than once, with their copy counts."""
    copies = log.groupBy("line_id").agg(F.count(F.lit(1)).alias("copies"), F.min("received_at").alias("received_at"))
    return copies.where(F.col("copies") >= 2).orderBy(F.col("copies").desc(), F.col("line_id").asc())


def late_arrival_lines(log: DataFrame, max_delay: int = 3600) -> DataFrame:
    """Distinct lines received more than ``max_delay`` seconds after their box clock.

    Lines without a usable clock ('0', '', dates before 2000) are skipped.
    Copies of a line are identical, so only the late lines' few columns are
    shuffled to remove them.
    """
    split = split_log(log)
    box_time = parse_clock(field("fields", CLOCK_FIELD))
    with_clock = split.select("line_id", "event_code", "device_id", box_time.alias("box_time"), "received_at")
    diff_micros = F.unix_micros("received_at") - F.unix_micros("box_time")
    return with_clock.where(F.col("box_time").isNotNull() & (diff_micros > F.lit(int(max_delay) * 1_000_000))).select(
        "line_id", "event_code", "device_id", "box_time", "received_at",
        F.floor(diff_micros / 1_000_000).cast("bigint").alias("lateness_secs"),
    ).dropDuplicates(["line_id"])


# Rank accuracy of the delay quantiles: the rank error is at most n / accuracy.
DELAY_QUANTILE_ACCURACY = 10_000


def device_clock_skew(log: DataFrame, accuracy: int = DELAY_QUANTILE_ACCURACY) -> DataFrame:
    """Per device: how far arrival lags the box clock, over its distinct lines with a usable clock.

    ``delay = received_at - box clock`` in whole seconds (negative when the box
    clock runs ahead).  Count, minimum and maximum are exact; the median and
    95th percentile come from a fixed-size quantile sketch merged across tasks,
    so a device that sends a large share of the log costs no more memory than
    any other.  A box whose typical delay is far from the others' has a wrong
    clock, not a slow network.
    """
    split = split_log(log).where(F.col("device_id").isNotNull() & (F.col("device_id") != ""))
    box_time = parse_clock(field("fields", CLOCK_FIELD))
    delay = F.floor((F.unix_micros("received_at") - F.unix_micros(box_time)) / 1_000_000).cast("bigint")
    clocked = split.select("line_id", "device_id", delay.alias("delay")).where(
        F.col("delay").isNotNull()).dropDuplicates(["line_id"])
    q = F.percentile_approx("delay", [0.5, 0.95], int(accuracy))
    return clocked.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("clocked_lines"),
        F.min("delay").alias("min_delay_secs"),
        q.alias("q"),
        F.max("delay").alias("max_delay_secs"),
    ).select("device_id", "clocked_lines", "min_delay_secs", F.col("q")[0].alias("approx_median_delay_secs"),
             F.col("q")[1].alias("approx_p95_delay_secs"), "max_delay_secs")


#: A landed file's name: collector, UTC day and hour.
SOURCE_FILE = r"^(edge[0-9]{2})/([0-9]{4})([0-9]{2})([0-9]{2})/stb_([01][0-9]|2[0-3])_[0-9a-f]{8}\.log\z"


def collector_gaps(log: DataFrame) -> DataFrame:
    """Runs of hours for which a collector delivered no file, from the first to the last hour of any collector.

    Only the hours that exist are looked at: a gap lies between two neighbouring hours of a collector that aren't one
    apart, or between them and the ends of the period.  File names of another form are ignored.
    """
    part = [F.regexp_extract("source_file", SOURCE_FILE, i) for i in range(1, 6)]
    start = F.try_make_timestamp(*[p.try_cast("int") for p in part[1:]], F.lit(0), F.lit(0).cast("decimal(8,6)"), F.lit("UTC"))
    files = log.where(F.col("source_file").rlike(SOURCE_FILE)).select(
        part[0].alias("collector"), F.floor(F.unix_seconds(start) / 3600).alias("hour")).where(F.col("hour").isNotNull()).distinct()
    first, last = files.agg(F.min("hour")).scalar(), files.agg(F.max("hour")).scalar()
    ends = files.select("collector").distinct().withColumn("hour", last + 1)
    before = F.coalesce(F.lag("hour").over(Window.partitionBy("collector").orderBy("hour")), first - 1)
    gaps = files.unionByName(ends).withColumn("missing", F.col("hour") - before - 1).where(F.col("missing") > 0)
    return gaps.select(
        "collector", F.timestamp_seconds((F.col("hour") - F.col("missing")) * 3600).alias("gap_start"),
        F.timestamp_seconds(F.col("hour") * 3600).alias("gap_end"), F.col("missing").alias("missing_hours"))


# ---------------------------------------------------------------------------
# Device rollups.


def _well_formed_records(log: DataFrame) -> DataFrame:
    """Rows with an integer event code and at least six fields; payloads are not parsed."""
    return split_log(log).where(F.col("event_code").isNotNull() & (F.col("field_count") >= 6))


def device_activity_profile(log: DataFrame) -> DataFrame:
    """Per device: lines, counts per kind of event, and first and last arrival."""
    code = F.col("event_code")
    known = [an.TUNING, an.POWER, *an.PURCHASE, an.BUTTON, *an.RECORDING, an.DIAGNOSTIC]
    return _well_formed_records(log).groupBy("device_id").agg(
        F.count(F.lit(1)).alias("lines"),
        _count_if(code == an.TUNING).alias("tuning"),
        _count_if(code == an.POWER).alias("power"),
        _count_if(code.isin(*an.PURCHASE)).alias("purchases"),
        _count_if(code == an.BUTTON).alias("buttons"),
        _count_if(code.isin(*an.RECORDING)).alias("recordings"),
        _count_if(code == an.DIAGNOSTIC).alias("diagnostics"),
        _count_if(~code.isin(*known)).alias("other_codes"),
        F.min("received_at").alias("first_seen"),
        F.max("received_at").alias("last_seen"),
    )


def power_state_counts_by_device(log: DataFrame) -> DataFrame:
    """Per device, its ON and OFF power events side by side."""
    on, off = an.POWER_STATES
    rows = an.on_off_rows(log)
    return rows.groupBy("device_id").agg(
        _count_if(F.col("power_state") == on).alias("on_count"),
        _count_if(F.col("power_state") == off).alias("off_count"),
    )


def latest_power_state_by_device(log: DataFrame) -> DataFrame:
    """The most recently received power state of each device (ties: larger ``line_id``).

    ``max`` over a struct ordered by (received_at, line_id) is a partial
    aggregate, so a hot device is reduced on the map side like any other.
    """
    rows = an.power_rows(log)
    latest = rows.groupBy("device_id").agg(F.max(F.struct("received_at", "line_id", "power_state")).alias("m"))
    return latest.select("device_id", "m.power_state", "m.received_at", "m.line_id")


def live_tv_share_by_device(log: DataFrame) -> DataFrame:
    """Per device, the share of its tuning events that were on live TV."""
    ev = select_events(log, [an.TUNING], min_fields=6, columns=("device_id",))
    live = text_last("attrs", "ChannelType") == an.LIVE_TV
    counts = ev.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("tuning_events"), _count_if(live).alias("live_events"))
    return counts.withColumn("live_share", F.col("live_events") / F.col("tuning_events"))


# ---------------------------------------------------------------------------
# Channel, offer and recording rollups.


def channel_viewing_summary(log: DataFrame) -> DataFrame:
    """Per channel number: tuning events, devices, longest and total viewing duration."""
    rows = an.tuning_rows(log, min_fields=5).where(F.col("duration").isNotNull() & F.col("channel_number").isNotNull())
    return (
        rows.groupBy("channel_number").agg(
            F.count(F.lit(1)).alias("events"),
            F.count_distinct("device_id").alias("devices"),
            F.max("duration").alias("max_duration"),
            F.sum("duration").cast("bigint").alias("total_duration"),
        )
        .orderBy(F.col("total_duration").desc(), F.col("channel_number").asc())
    )


def priced_purchases(log: DataFrame) -> DataFrame:
    """Purchase rows whose chosen price parses."""
    return an.purchase_rows(log).where(F.col("price").isNotNull())


def offer_price_stats(log: DataFrame) -> DataFrame:
    """Per offer: purchases, buying devices, lowest and highest price."""
    return (
        priced_purchases(log).groupBy("offer_id").agg(
            F.count(F.lit(1)).alias("purchases"),
            F.count_distinct("device_id").alias("devices"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
        .orderBy(F.col("purchases").desc(), F.col("offer_id").asc())
    )


def daily_purchase_revenue(log: DataFrame) -> DataFrame:
    """Purchases and revenue per arrival day and currency, each delivered line counted once."""
    once = priced_purchases(log).dropDuplicates(["line_id"])
    return (
        once.groupBy(utc_day("received_at").alias("day"), "currency").agg(
            F.count(F.lit(1)).alias("purchases"), F.sum("price").alias("revenue"))
        .orderBy("day", "currency")
    )


def recording_frequency_mix(log: DataFrame) -> DataFrame:
    """How guarded recordings split across Frequency values, variants kept apart."""
    rows = an.recording_rows(log, min_fields=6)
    return (
        rows.groupBy("frequency").agg(
            F.count(F.lit(1)).alias("recordings"), F.count_distinct("device_id").alias("devices"))
        .orderBy(F.col("recordings").desc(), F.col("frequency").asc())
    )


# ---------------------------------------------------------------------------
# Time rollups.


def daily_active_devices(log: DataFrame) -> DataFrame:
    """Per arrival day: log lines and distinct active devices."""
    split = split_log(log)
    active = F.col("event_code").isNotNull() & (F.col("field_count") >= 6) & (F.col("device_id") != "")
    return (
        split.groupBy(utc_day("received_at").alias("day")).agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct(F.when(active, F.col("device_id"))).alias("active_devices"),
        )
        .orderBy("day")
    )


def hourly_event_volume(log: DataFrame) -> DataFrame:
    """Log lines per arrival hour and event code (null its own group)."""
    split = split_log(log)
    return (
        split.groupBy(utc_floor("received_at", 3600).alias("hour"), "event_code")
        .agg(F.count(F.lit(1)).alias("lines"))
        .orderBy(F.col("hour").asc(), F.col("event_code").asc_nulls_last())
    )


def channel_type_mix_by_day(log: DataFrame) -> DataFrame:
    """Per arrival day and channel type (verbatim, ``''`` when missing): tuning events and devices.

    Events are distinct lines, so re-delivered copies count once.  The first
    aggregation collapses copies on (day, type, device, line), the second
    counts a device's lines, the third adds devices up; every step is a
    partial aggregation, so a busy device or type never lands whole in one task.
    """
    rows = an.tuning_rows(log).select(
        utc_day("received_at").alias("day"), "channel_type", "device_id", "line_id")
    lines = rows.distinct()
    per_device = lines.groupBy("day", "channel_type", "device_id").agg(F.count(F.lit(1)).alias("events"))
    return (
        per_device.groupBy("day", "channel_type")
        .agg(F.sum("events").cast("bigint").alias("events"), F.count(F.lit(1)).alias("devices"))
        .orderBy("day", "channel_type")
    )


def week_start(day) -> Column:
    """Monday of the week holding ``day`` (a date)."""
    return F.date_sub(day, F.pmod(F.dayofweek(day) + F.lit(5), F.lit(7)))


def weekly_device_retention(log: DataFrame) -> DataFrame:
    """Per arrival week (Monday, UTC): active devices and how they relate to the week before.

    A device is active in a week when it sends a well-formed record (integer
    code, six fields, non-empty device id) that week.  ``new`` devices were
    never active before; ``returning`` ones were active the week before;
    ``resumed`` ones were active earlier but not the week before; ``lapsed``
    counts the devices active the week before but not this one.  Every week
    from the first to the last active one has a row.

    One row per (device, week) is kept (a partial aggregation), and the
    window that looks at a device's previous and next active week holds one
    row per week, however busy the device is.
    """
    active = _well_formed_records(log).where(F.col("device_id") != "").select(
        "device_id", week_start(utc_day("received_at")).alias("week")).distinct()
    per_device = Window.partitionBy("device_id").orderBy("week")
    seq = active.select(
        "device_id", "week",
        F.lag("week").over(per_device).alias("prev_week"),
        F.lead("week").over(per_device).alias("next_week"),
    )
    last_week = active.agg(F.max("week")).scalar()
    first_week = active.agg(F.min("week")).scalar()
    one_week_on = F.date_add("week", 7)
    present = F.struct(
        "week",
        F.lit(1).alias("active"),
        F.col("prev_week").isNull().cast("int").alias("new"),
        (F.col("prev_week") == F.date_sub("week", 7)).cast("int").alias("returning"),
        (F.col("prev_week") < F.date_sub("week", 7)).cast("int").alias("resumed"),
        F.lit(0).alias("lapsed"),
    )
    gone = (F.col("next_week").isNull() | (F.col("next_week") > one_week_on)) & (one_week_on <= last_week)
    lapsed = F.struct(
        one_week_on.alias("week"), *[F.lit(0).alias(c) for c in ("active", "new", "returning", "resumed")],
        F.lit(1).alias("lapsed"))
    seen = seq.select(F.inline(F.array_compact(F.array(present, F.when(gone, lapsed)))))
    weeks = log.sparkSession.range(1).select(
        F.explode(F.sequence(first_week, last_week, F.expr("INTERVAL 7 DAYS"))).alias("week"))
    zero = weeks.select("week", *[F.lit(0).alias(c) for c in ("active", "new", "returning", "resumed", "lapsed")])
    marks = seen.unionByName(zero)
    return (
        marks.groupBy("week")
        .agg(*[F.sum(c).cast("bigint").alias(f"{c}_devices") for c in ("active", "new", "returning", "resumed", "lapsed")])
        .orderBy("week")
    )


def viewing_by_hour_of_day(log: DataFrame) -> DataFrame:
    """Per channel type (verbatim) and UTC hour of the day (0-23): tuning lines, devices and total duration.

    Lines are distinct line ids, so copies count once; durations that do not
    parse add nothing.  Copies are collapsed on (type, hour, device, line)
    first, then counted per device and added up, each step a partial
    aggregation, so no hour or type lands whole in one task.
    """
    rows = an.tuning_rows(log).select(
        "channel_type", F.pmod(F.floor(F.unix_seconds("received_at") / 3600), F.lit(24)).cast("int").alias("hour"),
        "device_id", "line_id", "duration")
    lines = rows.groupBy("channel_type", "hour", "device_id", "line_id").agg(F.max("duration").alias("duration"))
    per_device = lines.groupBy("channel_type", "hour", "device_id").agg(
        F.count(F.lit(1)).alias("events"), F.sum("duration").alias("duration"))
    return (
        per_device.groupBy("channel_type", "hour")
        .agg(F.sum("events").cast("bigint").alias("events"), F.count(F.lit(1)).alias("devices"),
             F.coalesce(F.sum("duration"), F.lit(0)).cast("bigint").alias("total_duration"))
        .orderBy("channel_type", "hour")
    )
