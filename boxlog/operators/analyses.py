"""The ten core analyses of the set-top-box log, as lazy DataFrame transforms.

Each function takes the raw log (``line_id, received_at, source_file, line``)
and returns a lazy DataFrame.  Every log row counts, re-deliveries included,
because the analyses describe the log as delivered.  Shared rules:

* event codes are compared as numbers;
* an attribute is read with the "last" or "last non-empty" rule of
  :mod:`boxlog.functions.attributes`, and a row whose chosen number does not
  parse is dropped (it belongs in the rejects table);
* rankings break ties by key, ascending, in binary order.

Plans: each analysis is one scan, a filter on the event code, one XML parse
per selected row, a partial aggregate, one hash exchange on the grouping key,
and either a top-k (``TakeOrderedAndProject``) or a range-partitioned sort of
the already-aggregated result.  Partial aggregation collapses hot keys (one
device may own a large share of the log) before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxlog.functions.attributes import (
    decimal_last_nonempty,
    has_attribute,
    int_last,
    int_last_nonempty,
    text_last,
    text_last_nonempty,
)
from boxlog.operators.decode import select_events

# Event codes of the log.
DIAGNOSTIC = 0
TUNING = 100
POWER = 101
PURCHASE = (102, 113)
BUTTON = 107
RECORDING = (115, 118)
RECORDING_118 = 118

# Literal values the analyses select on.
LIVE_TV = "LiveTVMediaChannel"
POWER_STATES = ("ON", "OFF")
ONE_OFF = "Once"
BAD_BLOCKS = "BadBlocks"


# ---------------------------------------------------------------------------
# Typed selections shared by the analyses and the typed event tables.


def tuning_rows(log: DataFrame, min_fields: int = 6) -> DataFrame:
    """Usable code-100 rows with ``duration``, ``channel_number`` and ``channel_type``.

    Numbers use the "last" rule (a child without ``v`` means 0) and are null
    when the chosen text does not parse.
    """
    ev = select_events(log, [TUNING], min_fields=min_fields)
    return ev.select(
        "line_id", "received_at", "device_id",
        int_last("attrs", "Duration").alias("duration"),
        int_last("attrs", "ChannelNumber").alias("channel_number"),
        text_last("attrs", "ChannelType").alias("channel_type"),
        "attrs",
    )


def power_rows(log: DataFrame, min_fields: int = 6) -> DataFrame:
    """Usable code-101 rows with ``power_state`` (last value, verbatim)."""
    ev = select_events(log, [POWER], min_fields=min_fields)
    return ev.select("line_id", "received_at", "device_id", text_last("attrs", "PowerState").alias("power_state"))


def purchase_rows(log: DataFrame, min_fields: int = 5) -> DataFrame:
    """Usable purchase rows (codes 102 and 113) with ``offer_id``, ``price`` and ``currency``."""
    ev = select_events(log, PURCHASE, min_fields=min_fields, columns=("line_id", "received_at", "device_id", "event_code"))
    return ev.select(
        "line_id", "received_at", "device_id", "event_code",
        text_last("attrs", "OfferId").alias("offer_id"),
        decimal_last_nonempty("attrs", "Price").alias("price"),
        text_last_nonempty("attrs", "Currency").alias("currency"),
    )


def button_rows(log: DataFrame, min_fields: int = 6) -> DataFrame:
    """Usable code-107 rows with ``button_name`` (last non-empty value)."""
    ev = select_events(log, [BUTTON], min_fields=min_fields)
    return ev.select("line_id", "received_at", "device_id", text_last_nonempty("attrs", "ButtonName").alias("button_name"))


def recording_rows(log: DataFrame, min_fields: int = 5, guarded: bool = True, codes=RECORDING) -> DataFrame:
    """Usable recording rows with ``program_id``, ``duration_secs``, ``frequency`` and ``guarded``."""
    ev = select_events(
        log, codes, min_fields=min_fields, guarded=guarded,
        columns=("line_id", "received_at", "device_id", "event_code"),
    )
    return ev.select(
        "line_id", "received_at", "device_id", "event_code", F.col("payload").contains("<d>").alias("guarded"),
        text_last("attrs", "ProgramId").alias("program_id"),
        int_last_nonempty("attrs", "DurationSecs").alias("duration_secs"),
        text_last_nonempty("attrs", "Frequency").alias("frequency"),
    )


def junk_rows(log: DataFrame) -> DataFrame:
    """Guarded, well-formed code-0 rows that have a ``BadBlocks`` child, whatever its value."""
    ev = select_events(log, [DIAGNOSTIC], min_fields=5, guarded=True,
                       columns=("line_id", "received_at", "device_id", "raw_line"))
    return ev.where(has_attribute("attrs", BAD_BLOCKS)).select("line_id", "received_at", "device_id", "raw_line")


# ---------------------------------------------------------------------------
# The analyses.


def top_by_max(rows: DataFrame, key: str, value: str, out: str, k: int) -> DataFrame:
    """Top ``k`` keys by their largest single ``value``; ties by key ascending."""
    per_key = rows.groupBy(key).agg(F.max(value).alias(out))
    return per_key.orderBy(F.col(out).desc(), F.col(key).asc()).limit(k)


def top_devices_by_duration(log: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` devices whose single longest tuning event is longest (max, not sum)."""
    rows = tuning_rows(log).where(F.col("duration").isNotNull())
    return top_by_max(rows, "device_id", "duration", "max_duration", k)


def top_channels_by_duration(log: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` channel numbers with the longest single tuning event; no channel means channel 0."""
    rows = tuning_rows(log, min_fields=5).where(F.col("duration").isNotNull() & F.col("channel_number").isNotNull())
    return top_by_max(rows, "channel_number", "duration", "max_duration", k)


def count_by_device(rows: DataFrame) -> DataFrame:
    """Events per device, most active first, ties by device id."""
    counts = rows.groupBy("device_id").agg(F.count(F.lit(1)).alias("event_count"))
    return counts.orderBy(F.col("event_count").desc(), F.col("device_id").asc())


def distinct_devices(rows: DataFrame) -> DataFrame:
    """One row: the exact number of distinct device ids (``''`` is a device); 0 for no rows."""
    return rows.agg(F.count_distinct("device_id").alias("device_count"))


def live_tv_rows(log: DataFrame) -> DataFrame:
    """Tuning rows whose channel type is exactly ``LiveTVMediaChannel``; numbers are not read."""
    ev = select_events(log, [TUNING], min_fields=6)
    return ev.where(text_last("attrs", "ChannelType") == LIVE_TV).select("device_id")


def live_tv_events_by_device(log: DataFrame) -> DataFrame:
    """Live-TV tuning events per device, most active first."""
    return count_by_device(live_tv_rows(log))


def live_tv_device_total(log: DataFrame) -> DataFrame:
    """Number of distinct devices with a live-TV tuning event."""
    return distinct_devices(live_tv_rows(log))


def on_off_rows(log: DataFrame) -> DataFrame:
    """Power rows whose state is exactly ``ON`` or ``OFF`` (case-sensitive, untrimmed)."""
    return power_rows(log).where(F.col("power_state").isin(*POWER_STATES)).select("power_state", "device_id")


def _state_order(state: str = "power_state"):
    return F.when(F.col(state) == POWER_STATES[0], 0).otherwise(1)


def power_state_events_by_device(log: DataFrame) -> DataFrame:
    """Events per (state, device) for ``ON`` and ``OFF``; ON rows first, then by count and device."""
    counts = on_off_rows(log).groupBy("power_state", "device_id").agg(F.count(F.lit(1)).alias("event_count"))
    return counts.orderBy(_state_order(), F.col("event_count").desc(), F.col("device_id").asc())


def power_state_device_totals(log: DataFrame) -> DataFrame:
    """Exactly two rows, ``ON`` then ``OFF``, each with its number of distinct devices.

    Both totals come from one pass; a device that reported both states counts in both.
    """
    return power_state_totals(on_off_rows(log))


def power_state_totals(rows: DataFrame) -> DataFrame:
    """Distinct devices per state of rows with ``power_state`` and ``device_id``."""
    totals = rows.agg(*[
        F.count_distinct(F.when(F.col("power_state") == s, F.col("device_id"))).alias(s) for s in POWER_STATES
    ])
    pairs = ", ".join(f"'{s}', `{s}`" for s in POWER_STATES)
    long = totals.select(F.expr(f"stack({len(POWER_STATES)}, {pairs}) AS (power_state, device_count)"))
    return long.orderBy(_state_order())


def max_price_by_offer(log: DataFrame) -> DataFrame:
    """Highest price paid per offer (``''`` for purchases without an offer), highest first."""
    rows = purchase_rows(log).where(F.col("price").isNotNull())
    per_offer = rows.groupBy("offer_id").agg(F.max("price").alias("max_price"))
    return per_offer.orderBy(F.col("max_price").desc(), F.col("offer_id").asc())


def duration_extremes(log: DataFrame) -> DataFrame:
    """Longest and shortest ``DurationSecs`` over code-118 events, in one pass; nulls when none."""
    rows = recording_rows(log, guarded=False, codes=[RECORDING_118]).where(F.col("duration_secs").isNotNull())
    return rows.agg(
        F.max("duration_secs").alias("max_duration_secs"),
        F.min("duration_secs").alias("min_duration_secs"),
    )


def junk_records(log: DataFrame) -> DataFrame:
    """Diagnostic lines that report bad blocks, verbatim, repeats kept."""
    return junk_rows(log).select("line_id", "raw_line")


def junk_record_total(log: DataFrame) -> DataFrame:
    """Number of diagnostic lines that report bad blocks, repeats counted."""
    return junk_rows(log).agg(F.count(F.lit(1)).alias("record_count"))


def button_press_counts(log: DataFrame) -> DataFrame:
    """Presses per (button, device): the bounded long form of :func:`devices_by_button`."""
    return button_rows(log).groupBy("button_name", "device_id").agg(F.count(F.lit(1)).alias("presses"))


def devices_by_button(log: DataFrame) -> DataFrame:
    """Every device that pressed each button, duplicates kept and sorted; buttons descending.

    Presses are first counted per (button, device), so the shuffle carries
    one row per pair however hot a button is; each list is then rebuilt from
    the sorted pairs by repeating each device ``presses`` times.
    """
    pairs = button_press_counts(log)
    lists = pairs.groupBy("button_name").agg(
        F.sort_array(F.collect_list(F.struct("device_id", "presses"))).alias("pairs")
    )
    expanded = F.flatten(F.transform("pairs", lambda p: F.array_repeat(p["device_id"], p["presses"].cast("int"))))
    return lists.select("button_name", expanded.alias("device_ids")).orderBy(F.col("button_name").desc())


def program_duration_counts(log: DataFrame) -> DataFrame:
    """How often each duration occurs per program: the bounded long form of :func:`durations_by_program`."""
    rows = recording_rows(log).where(F.col("duration_secs").isNotNull())
    return rows.groupBy("program_id", "duration_secs").agg(F.count(F.lit(1)).alias("occurrences"))


def durations_by_program(log: DataFrame) -> DataFrame:
    """All recording durations per program, duplicates kept, sorted ascending."""
    counts = program_duration_counts(log)
    lists = counts.groupBy("program_id").agg(
        F.sort_array(F.collect_list(F.struct("duration_secs", "occurrences"))).alias("pairs")
    )
    expanded = F.flatten(F.transform("pairs", lambda p: F.array_repeat(p["duration_secs"], p["occurrences"].cast("int"))))
    return lists.select("program_id", expanded.alias("durations_secs"))


def once_rows(log: DataFrame) -> DataFrame:
    """Guarded recordings whose frequency is exactly ``Once``."""
    rows = recording_rows(log, min_fields=6)
    return rows.where(F.col("frequency") == ONE_OFF).select("device_id")


def once_events_by_device(log: DataFrame) -> DataFrame:
    """One-off recordings per device, most active first."""
    return count_by_device(once_rows(log))


def once_device_total(log: DataFrame) -> DataFrame:
    """Number of distinct devices with a one-off recording."""
    return distinct_devices(once_rows(log))
