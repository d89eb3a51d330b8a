"""Joins of log rollups with the reference tables: registry, channel lineup, offers, program guide.

Every join aggregates the log side first (per device, channel, offer or
program), so what crosses the shuffle is one row per key, not the log, and a
hot device or channel cannot skew the join.  Adaptive execution measures the
sides and broadcasts one where it is small enough.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boxlog.functions.attributes import (
    decimal_last_nonempty,
    has_attribute,
    int_last,
    int_last_nonempty,
    last_nonempty_value,
    text_last,
    text_last_nonempty,
)
from boxlog.functions.fields import parse_decimal, utc_day
from boxlog.operators import analyses as an
from boxlog.operators import profiles
from boxlog.operators.decode import decode_payload, guard, select_events, split_log
from boxlog.operators.tables import reject_reason

# ---------------------------------------------------------------------------
# Device registry.


def registry_current(registry: DataFrame) -> DataFrame:
    """Latest version of each registered device (rows with equal device_id and updated_at are copies).

    ``max`` of a struct led by ``updated_at`` is a partial aggregate: each
    task keeps one candidate per device before the shuffle.
    """
    cols = [c for c in registry.columns if c != "device_id"]
    latest = registry.groupBy("device_id").agg(F.max(F.struct("updated_at", *[c for c in cols if c != "updated_at"])).alias("v"))
    return latest.select("device_id", *[F.col(f"v.{c}").alias(c) for c in cols])


def registry_intervals(registry: DataFrame) -> DataFrame:
    """Each registry version with the time range it was current: [valid_from, valid_to).

    Windows are per device and a device has a handful of versions, so no
    window partition is large.
    """
    versions = registry.dropDuplicates(["device_id", "updated_at"])
    w = Window.partitionBy("device_id").orderBy("updated_at")
    return versions.select("*", F.col("updated_at").alias("valid_from"), F.lead("updated_at").over(w).alias("valid_to"))


def firmware_rollout(registry: DataFrame) -> DataFrame:
    """Per firmware and UTC day: devices whose latest registry version by the end of that day runs it.

    Each version adds one device on the day it was written and removes it on
    the day the next version was written, so a running sum of these changes
    per firmware gives the daily count.  The work grows with the number of
    versions and of (firmware, day) rows, not with devices times days.  Days
    run from the first registry change to the last; rows with no device are
    left out.
    """
    versions = registry_intervals(registry)
    deltas = versions.select("firmware", utc_day("valid_from").alias("day"), F.lit(1).alias("change")).unionByName(
        versions.where(F.col("valid_to").isNotNull()).select(
            "firmware", utc_day("valid_to").alias("day"), F.lit(-1).alias("change")))
    per_day = deltas.groupBy("firmware", "day").agg(F.sum("change").alias("change"))
    last_day = versions.agg(F.max(utc_day("valid_from"))).scalar()
    spans = per_day.groupBy("firmware").agg(F.min("day").alias("first_day"))
    days = spans.select("firmware", F.explode(F.sequence("first_day", last_day)).alias("day"))
    running = Window.partitionBy("firmware").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    # A union rather than a join, so that versions without a firmware (null) keep their group.
    grid = days.select("firmware", "day", F.lit(0).alias("change")).unionByName(per_day)
    daily = grid.groupBy("firmware", "day").agg(F.sum("change").alias("change"))
    counted = daily.select("firmware", "day", F.sum("change").over(running).cast("bigint").alias("devices"))
    return counted.where(F.col("devices") > 0)


def registered_at_arrival(lines: DataFrame, registry: DataFrame, columns: list[str], spread: int = 16) -> DataFrame:
    """Add ``columns`` of the registry version that was current when each line arrived (null where there is none).

    Versions are current until the next one of their device, so each line matches at most one.  The lines of a device are
    dealt over ``spread`` keys and its few versions copied to each, so that a device with very many lines isn't one task.
    Both sides are shuffled: Spark judges by the size before copying whether to broadcast, and the copies of a large registry
    don't fit in the memory of one process.
    """
    versions = registry_intervals(registry).select(
        F.col("device_id").alias("registered_id"), "valid_from", "valid_to", *[F.col(c).alias(f"registered_{c}") for c in columns],
        F.explode(F.sequence(F.lit(0), F.lit(spread - 1))).alias("version_part"))
    current = (
        (F.col("device_id") == F.col("registered_id")) & (F.pmod(F.hash("received_at"), F.lit(spread)) == F.col("version_part"))
        & (F.col("valid_from") <= F.col("received_at")) & (F.col("valid_to").isNull() | (F.col("received_at") < F.col("valid_to"))))
    return lines.join(versions.hint("merge"), current, "left").select(*lines.columns, *[F.col(f"registered_{c}").alias(c) for c in columns])


def firmware_at_arrival(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Attach the firmware registered when each line arrived; identical copies are joined once and counted."""
    distinct_lines = lines.groupBy("line_id", "device_id", "received_at").agg(F.count(F.lit(1)).alias("copies"))
    return registered_at_arrival(distinct_lines, registry, ["firmware"])


def bad_blocks_by_firmware(log: DataFrame, registry: DataFrame) -> DataFrame:
    """Bad-block diagnostic lines per firmware the device ran when the line arrived (null: unknown)."""
    lines = an.junk_rows(log).select("line_id", "device_id", "received_at")
    tagged = firmware_at_arrival(lines, registry)
    return (
        tagged.groupBy("firmware").agg(
            F.sum("copies").cast("bigint").alias("junk_lines"),
            F.count_distinct("device_id").alias("devices"),
        )
        .orderBy(F.col("junk_lines").desc(), F.col("firmware").asc_nulls_last())
    )


#: Readings that boxes report in diagnostic lines, and the columns of their averages.
HEALTH_READINGS = {"Temperature": "avg_temperature", "SignalLevel": "avg_signal_level", "Snr": "avg_snr", "MemFree": "avg_mem_free"}


def device_health_by_firmware(log: DataFrame, registry: DataFrame) -> DataFrame:
    """Per UTC day, firmware and region: diagnostic lines, devices, those with bad blocks, and average readings.

    A faulty release shows as a firmware whose share rises in all regions; a
    faulty network as a region whose share rises for all firmware.  Firmware
    and region are those registered when a line arrived (null: unknown device).
    Copies of a line count once.  Averages are over lines; a reading that is
    no decimal number is left out of its average.  Lines are added up per
    device before the devices are counted.
    """
    ev = select_events(log, [an.DIAGNOSTIC], columns=("line_id", "received_at", "device_id")).where(F.col("device_id") != "")
    readings = [parse_decimal(last_nonempty_value("attrs", name)).alias(out) for name, out in HEALTH_READINGS.items()]
    bad = has_attribute("attrs", an.BAD_BLOCKS) & guard()
    lines = ev.select("line_id", "device_id", "received_at", *readings, bad.alias("bad"))
    tagged = registered_at_arrival(lines.dropDuplicates(["line_id"]), registry, ["firmware", "region_code"])
    group = ["day", "firmware", "region_code"]
    outs = HEALTH_READINGS.values()
    per_device = tagged.groupBy(utc_day("received_at").alias("day"), "firmware", "region_code", "device_id").agg(
        F.count("*").alias("lines"), F.max("bad").cast("int").alias("bad"),
        *[F.sum(c).alias(c) for c in outs], *[F.count(c).alias(f"n_{c}") for c in outs])
    return per_device.groupBy(*group).agg(
        F.sum("lines").alias("lines"), F.count("*").alias("devices"), F.sum("bad").alias("bad_block_devices"),
        F.avg("bad").alias("bad_block_share"), *[F.try_divide(F.sum(c), F.sum(f"n_{c}")).alias(c) for c in outs],
    ).orderBy(*group)


def unregistered_devices(log: DataFrame, registry: DataFrame) -> DataFrame:
    """Devices that log activity but match no registry row exactly."""
    records = profiles._well_formed_records(log).where(F.col("device_id") != "")
    per_device = records.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("lines"), F.min("received_at").alias("first_seen"))
    known = registry.select("device_id").distinct()
    missing = per_device.join(known, "device_id", "left_anti")
    return missing.orderBy(F.col("lines").desc(), F.col("device_id").asc())


def household_viewing_summary(log: DataFrame, registry: DataFrame) -> DataFrame:
    """Per household: its matched boxes' tuning devices, events, total and longest duration."""
    rows = an.tuning_rows(log).where(F.col("duration").isNotNull())
    per_device = rows.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum("duration").alias("total_duration"),
        F.max("duration").alias("max_duration"),
    )
    owners = registry_current(registry).select("device_id", "household_id")
    matched = per_device.join(owners, "device_id", "inner")
    return matched.groupBy("household_id").agg(
        F.count(F.lit(1)).alias("devices"),
        F.sum("events").cast("bigint").alias("events"),
        F.sum("total_duration").cast("bigint").alias("total_duration"),
        F.max("max_duration").alias("max_duration"),
    )


# ---------------------------------------------------------------------------
# Channel lineup, offer catalogue, program guide.


def channel_viewing_with_lineup(log: DataFrame, lineup: DataFrame) -> DataFrame:
    """Channel viewing summary labelled from the lineup; ``in_lineup`` flags unknown channels."""
    summary = profiles.channel_viewing_summary(log).drop("max_duration")
    labels = lineup.select("channel_number", "channel_name", "service_type", "genre", F.lit(True).alias("in_lineup"))
    joined = summary.join(labels, "channel_number", "left")
    return joined.select(
        "channel_number", F.coalesce("in_lineup", F.lit(False)).alias("in_lineup"),
        "channel_name", "service_type", "genre", "events", "devices", "total_duration",
    ).orderBy(F.col("total_duration").desc(), F.col("channel_number").asc())


def offer_price_vs_list(log: DataFrame, offers: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Per catalogue offer with purchases: how many were paid at other than the list price.

    Purchases are first counted per (offer, price), so the join sees one row
    per distinct price of an offer.
    """
    per_price = profiles.priced_purchases(log).groupBy("offer_id", "price").agg(F.count(F.lit(1)).alias("n"))
    catalogue = offers.select("offer_id", "title", "list_price", "currency")
    joined = per_price.join(catalogue, "offer_id", "inner")
    off_list = F.when(F.abs(F.col("price") - F.col("list_price")) > tolerance, F.col("n")).otherwise(F.lit(0))
    return (
        joined.groupBy("offer_id", "title", "list_price", "currency").agg(
            F.sum("n").cast("bigint").alias("purchases"),
            F.when(F.col("list_price").isNotNull(), F.sum(off_list).cast("bigint")).alias("off_list_purchases"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
        .orderBy(F.col("off_list_purchases").desc_nulls_last(), F.col("offer_id").asc())
    )


def purchase_audit(log: DataFrame, offers: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Purchases that the offer catalogue can't explain, each with the first reason that applies.

    ``unknown_offer``: the catalogue lacks the offer; ``not_available``: it was bought outside its time of sale;
    ``wrong_currency``: the purchase names another currency than the offer; ``above_list_price``: more was paid than the
    list price and ``tolerance``.  Each delivered line counts once.
    """
    bought = profiles.priced_purchases(log).select(
        "line_id", "received_at", "device_id", "offer_id", "price", "currency").dropDuplicates(["line_id"])
    catalogue = offers.select("offer_id", "list_price", F.col("currency").alias("offer_currency"), "available_from", "available_to",
                              F.lit(True).alias("listed"))
    at = F.col("received_at")
    reason = (
        F.when(F.col("listed").isNull(), "unknown_offer")
        .when((at < F.col("available_from")) | (at >= F.col("available_to")), "not_available")
        .when((F.col("currency") != "") & ~F.col("currency").eqNullSafe(F.col("offer_currency")), "wrong_currency")
        .when(F.col("price") > F.col("list_price") + tolerance, "above_list_price"))
    return bought.join(catalogue, "offer_id", "left").select(
        "line_id", "received_at", "device_id", "offer_id", "price", "currency", "list_price", reason.alias("reason")).where(F.col("reason").isNotNull())


def program_recordings(log: DataFrame) -> DataFrame:
    """Recordings per program as in :func:`~boxlog.operators.analyses.durations_by_program`."""
    rows = an.recording_rows(log).where(F.col("duration_secs").isNotNull())
    return rows.groupBy("program_id").agg(
        F.count(F.lit(1)).alias("recordings"),
        F.count_distinct("device_id").alias("devices"),
        F.sum("duration_secs").cast("bigint").alias("total_duration_secs"),
    )


def program_recordings_with_guide(log: DataFrame, guide: DataFrame) -> DataFrame:
    """Per guide program with recordings: title, genre, recordings, devices and seconds recorded."""
    titles = guide.select("program_id", "title", "genre")
    joined = program_recordings(log).join(titles, "program_id", "inner")
    return joined.select("program_id", "title", "genre", "recordings", "devices", "total_duration_secs")


def top_programs_by_recordings(log: DataFrame, guide: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most recorded programs (ties by id), ranked 1..k, with guide titles.

    The top-k runs before the join, so only ``k`` rows meet the guide.
    """
    rows = an.recording_rows(log).where(F.col("duration_secs").isNotNull() & (F.col("program_id") != ""))
    counts = rows.groupBy("program_id").agg(F.count(F.lit(1)).alias("recordings"))
    top = counts.orderBy(F.col("recordings").desc(), F.col("program_id").asc()).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("recordings").desc(), F.col("program_id").asc())).cast("int"))
    titled = ranked.join(guide.select("program_id", "title"), "program_id", "left")
    return titled.select("rank", "program_id", "title", "recordings").orderBy("rank")


# ---------------------------------------------------------------------------
# One wide table for reports.

ENRICHED = ("line_id", "received_at", "event_code", "device_id", "guarded", "household_id", "model", "firmware", "region_code",
            "duration", "channel_number", "channel_type", "channel_name", "power_state", "offer_id", "price", "offer_title",
            "button_name", "program_id", "frequency", "program_title", "has_bad_blocks")


def enriched_events(log: DataFrame, registry: DataFrame, lineup: DataFrame, offers: DataFrame, guide: DataFrame) -> DataFrame:
    """Every usable line once, with its values, its box as registered at that time, and the names of what it refers to.

    Values that an event code doesn't carry are null.  Copies of a line are dropped after decoding, when rows are narrow.  A line
    whose box, channel, offer or program is unknown stays, with nulls.
    """
    split = split_log(log).where(F.col("event_code").isNotNull() & F.col("device_id").isNotNull())
    events = decode_payload(split, ["line_id", "received_at", "event_code", "device_id"])
    code = F.col("event_code")
    tuning, purchase, recording = code == an.TUNING, code.isin(*an.PURCHASE), code.isin(*an.RECORDING)
    rows = events.where(reject_reason(code, F.col("device_id"), F.col("bad_xml"), F.col("attrs")).isNull()).select(
        "line_id", "received_at", "event_code", "device_id", guard().alias("guarded"),
        F.when(tuning, int_last("attrs", "Duration")).when(recording, int_last_nonempty("attrs", "DurationSecs")).alias("duration"),
        F.when(tuning, int_last("attrs", "ChannelNumber")).alias("channel_number"),
        F.when(tuning, text_last("attrs", "ChannelType")).alias("channel_type"),
        F.when(code == an.POWER, text_last("attrs", "PowerState")).alias("power_state"),
        F.when(purchase, text_last("attrs", "OfferId")).alias("offer_id"),
        F.when(purchase, decimal_last_nonempty("attrs", "Price")).alias("price"),
        F.when(code == an.BUTTON, text_last_nonempty("attrs", "ButtonName")).alias("button_name"),
        F.when(recording, text_last("attrs", "ProgramId")).alias("program_id"),
        F.when(recording, text_last_nonempty("attrs", "Frequency")).alias("frequency"),
        F.when(code == an.DIAGNOSTIC, has_attribute("attrs", an.BAD_BLOCKS)).alias("has_bad_blocks"))
    rows = registered_at_arrival(rows.dropDuplicates(["line_id"]), registry, ["household_id", "model", "firmware", "region_code"])
    for table, key, name, out in ((lineup, "channel_number", "channel_name", "channel_name"),
                                  (offers, "offer_id", "title", "offer_title"), (guide, "program_id", "title", "program_title")):
        rows = rows.join(table.groupBy(key).agg(F.min(name).alias(out)), key, "left")
    return rows.select(*ENRICHED)


# ---------------------------------------------------------------------------
# Bills.


def judged_purchases(log: DataFrame, registry: DataFrame, offers: DataFrame) -> DataFrame:
    """Each priced purchase once, with its household and currency, and the ``problem`` that keeps it from being billed, if any.

    A purchase without a currency of its own has that of the offer.  ``problem`` is the first that applies: ``no_household``
    (the box wasn't registered then), ``no_currency``, or ``unknown_currency`` (the catalogue has no offer in it).
    """
    bought = profiles.priced_purchases(log).dropDuplicates(["line_id"])
    owned = registered_at_arrival(bought, registry, ["household_id"])
    listed = offers.groupBy("offer_id").agg(F.min("currency").alias("offer_currency"))
    currencies = offers.where(F.col("currency").isNotNull()).select(F.col("currency").alias("known_currency")).distinct()
    priced = owned.join(listed, "offer_id", "left").withColumn(
        "currency", F.coalesce(F.nullif("currency", F.lit("")), "offer_currency"))
    problem = (
        F.when(F.col("household_id").isNull(), "no_household").when(F.coalesce("currency", F.lit("")) == "", "no_currency")
        .when(F.col("known_currency").isNull(), "unknown_currency"))
    return priced.join(currencies, F.col("currency") == F.col("known_currency"), "left").select(
        "line_id", "received_at", "device_id", "household_id", "offer_id", "price", "currency", problem.alias("problem"))


def household_bills(judged: DataFrame) -> DataFrame:
    """Per household, UTC month of arrival and currency: its purchases without a ``problem``, and their sum."""
    month = F.trunc(utc_day("received_at"), "month").alias("month")
    return judged.where(F.col("problem").isNull()).groupBy("household_id", month, "currency").agg(
        F.count("*").alias("purchases"), F.sum("price").alias("amount"))
