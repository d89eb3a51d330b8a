"""Derived tables of the box log: typed events, rejects, raw fields and attribute pairs.

These are the tables a data team keeps next to the raw log so that ad hoc
questions need no string parsing: one typed table per event family, a
quarantine of unusable lines with the reason, and a long name/value view of
every payload.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxlog.functions.attributes import (
    decimal_last_nonempty,
    has_attribute,
    int_last,
    int_last_nonempty,
    last_nonempty_value,
)
from boxlog.functions.fields import parse_int
from boxlog.operators import analyses as an
from boxlog.operators.decode import decode_payload, guard, select_events, split_log, with_codes

# ---------------------------------------------------------------------------
# Typed event tables: one row per usable row (well-formed XML, at least five
# fields), repeats kept.  Numbers that do not parse are null, not dropped.


def tuning_events(log: DataFrame) -> DataFrame:
    """Channel-tuning events (code 100) with duration, channel number and channel type."""
    return an.tuning_rows(log, min_fields=5).select(
        "line_id", "received_at", "device_id", "duration", "channel_number", "channel_type")


def power_events(log: DataFrame) -> DataFrame:
    """Power events (code 101) with the reported state, verbatim."""
    return an.power_rows(log, min_fields=5).select("line_id", "received_at", "device_id", "power_state")


def purchase_events(log: DataFrame) -> DataFrame:
    """Video-on-demand purchases (codes 102 and 113) with offer and price."""
    return an.purchase_rows(log, min_fields=5).select(
        "line_id", "received_at", "event_code", "device_id", "offer_id", "price")


def button_events(log: DataFrame) -> DataFrame:
    """Remote-control key presses (code 107)."""
    return an.button_rows(log, min_fields=5).select("line_id", "received_at", "device_id", "button_name")


def recording_events(log: DataFrame) -> DataFrame:
    """Recording events (codes 115 and 118); ``guarded`` tells whether the payload contains ``<d>``."""
    return an.recording_rows(log, min_fields=5, guarded=False).select(
        "line_id", "received_at", "event_code", "device_id", "program_id", "duration_secs", "frequency", "guarded")


def diagnostic_events(log: DataFrame) -> DataFrame:
    """Diagnostic events (code 0) with the bad-block flag and count."""
    ev = select_events(log, [an.DIAGNOSTIC], min_fields=5)
    return ev.select(
        "line_id", "received_at", "device_id",
        has_attribute("attrs", an.BAD_BLOCKS).alias("has_bad_blocks"),
        parse_int(last_nonempty_value("attrs", an.BAD_BLOCKS)).alias("bad_blocks"),
        F.col("payload").contains("<d>").alias("guarded"),
    )


# ---------------------------------------------------------------------------
# Rejects.


def bad_number_check(event_code, attrs):
    """True when the number an analysis would choose for this event does not parse.

    Code 100 checks the last ``Duration`` and ``ChannelNumber``; codes 115 and
    118 the last non-empty ``DurationSecs``; codes 102 and 113 the last
    non-empty ``Price``.  Other codes have no numbers to check.
    """
    return (
        F.when(event_code == an.TUNING,
               int_last(attrs, "Duration").isNull() | int_last(attrs, "ChannelNumber").isNull())
        .when(event_code.isin(*an.RECORDING), int_last_nonempty(attrs, "DurationSecs").isNull())
        .when(event_code.isin(*an.PURCHASE), decimal_last_nonempty(attrs, "Price").isNull())
        .otherwise(F.lit(False))
    )


def reject_reason(event_code, device_id, bad_xml, attrs):
    """The first reason that applies, or null for a usable row.

    ``device_id`` is null exactly when the record has fewer than six fields.
    """
    return (
        F.when(event_code.isNull(), F.lit("bad_event_code"))
        .when(device_id.isNull(), F.lit("missing_field"))
        .when(bad_xml, F.lit("bad_xml"))
        .when(bad_number_check(event_code, attrs), F.lit("bad_number"))
    )


def rejects_from_decoded(decoded: DataFrame) -> DataFrame:
    """Rejected rows of a decoded table (see :mod:`boxlog.operators.decode`), with their reason."""
    reason = reject_reason(F.col("event_code"), F.col("device_id"), F.col("bad_xml"), F.col("attrs"))
    return (decoded.select("line_id", "received_at", "raw_line", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def box_log_rejects(log: DataFrame) -> DataFrame:
    """Raw lines the analyses cannot use, each with the first reason that applies."""
    split = split_log(log)
    # Only rows with a code and six fields can fail on their payload, so only those are parsed.
    parse = split.where(F.col("event_code").isNotNull() & (F.col("field_count") >= 6))
    parsed = decode_payload(parse, ["line_id", "received_at", "raw_line", "event_code", "device_id"])
    early = split.where(F.col("event_code").isNull() | (F.col("field_count") < 6)).select(
        "line_id", "received_at", "raw_line",
        F.when(F.col("event_code").isNull(), F.lit("bad_event_code")).otherwise(F.lit("missing_field")).alias("reason"),
    )
    return early.unionByName(rejects_from_decoded(parsed))


class RejectedLine(ValueError):
    """A line that an analysis depends on cannot be used (strict mode)."""


#: How the analyses choose the number of an attribute.
NUMBERS = {
    "Duration": int_last,
    "ChannelNumber": int_last,
    "DurationSecs": int_last_nonempty,
    "Price": decimal_last_nonempty,
}


def require_usable(log: DataFrame, codes, numbers=None, min_fields: int = 6, guarded: bool = False) -> DataFrame:
    """Return ``log`` unchanged, or raise :class:`RejectedLine` for the first line an analysis cannot use.

    This is the strict alternative to skipping bad lines.  A line without an
    integer event code counts against every analysis.  A line of one of
    ``codes`` counts when it has fewer than ``min_fields`` fields, its payload
    is not well formed, or one of ``numbers`` (attribute names; by default
    those of :func:`box_log_rejects`) does not parse.  With ``guarded``,
    payloads without ``<d>`` are left out, as the analysis leaves them out.
    It costs one extra pass, which ends as soon as one offender is found;
    only the payloads of ``codes`` are parsed.
    """
    split = split_log(log)
    no_code = split.where(F.col("event_code").isNull()).select("raw_line", F.lit("bad_event_code").alias("reason"))
    mine = split.where(F.col("event_code").isin(*[int(c) for c in codes]))
    short = mine.where(F.col("field_count") < min_fields).select("raw_line", F.lit("missing_field").alias("reason"))
    read = mine.where(F.col("field_count") >= min_fields)
    parsed = decode_payload(read.where(guard()) if guarded else read, ["raw_line", "event_code"])
    if numbers is None:
        bad_number = bad_number_check(F.col("event_code"), F.col("attrs"))
    else:
        bad_number = F.lit(False)
        for name in numbers:
            bad_number = bad_number | NUMBERS[name](F.col("attrs"), name).isNull()
    reason = F.when(F.col("bad_xml"), F.lit("bad_xml")).when(bad_number, F.lit("bad_number"))
    bad = parsed.select("raw_line", reason.alias("reason")).where(F.col("reason").isNotNull())
    first = no_code.unionByName(short).unionByName(bad).limit(1).collect()
    if first:
        raise RejectedLine(f"{first[0].reason}: {first[0].raw_line}")
    return log


# ---------------------------------------------------------------------------
# Raw fields and attribute pairs.


def box_log_fields(log: DataFrame) -> DataFrame:
    """Every line split into fields 0 to 5 and the list of extra fields; nothing parsed."""
    split = split_log(log, keep=("line_id",))
    fields = F.col("fields")
    extras = F.slice(fields, 7, F.greatest(F.size(fields) - 6, F.lit(0)))
    return split.select(
        "line_id", F.col("field_count").cast("int").alias("field_count"),
        *[F.get(fields, i).alias(f"field_{i}") for i in range(6)],
        extras.alias("extras"),
    )


def attribute_pairs(log: DataFrame) -> DataFrame:
    """One row per payload child of every well-formed row with an integer event code."""
    split = with_codes(split_log(log), None).where(F.col("event_code").isNotNull() & F.col("payload").isNotNull())
    decoded = decode_payload(split, ["line_id", "event_code"]).where(~F.col("bad_xml"))
    return decoded.select("line_id", "event_code", F.posexplode("attrs").alias("pos", "attr")).select(
        "line_id", "event_code", (F.col("pos") + 1).cast("int").alias("position"),
        F.col("attr.name").alias("name"), F.col("attr.value").alias("value"),
    )


def attribute_catalogue(log: DataFrame) -> DataFrame:
    """Attribute names per event code: how often they occur, repeat, lack a value or are empty.

    Each child carries two facts about its own row, computed before the
    explode so no row id is needed: whether it is the first child of that
    name in the row (counts the row once) and how many children share its
    name (detects repeats).  One aggregation then yields every column.
    """
    split = split_log(log).where(F.col("event_code").isNotNull() & F.col("payload").isNotNull())
    decoded = decode_payload(split, ["event_code"]).where(~F.col("bad_xml"))

    def child_facts(a, i):
        same = F.filter("attrs", lambda b: b["name"].eqNullSafe(a["name"]))
        before = F.filter("attrs", lambda b, j: (j < i) & b["name"].eqNullSafe(a["name"]))
        return F.struct(
            a["name"].alias("name"), a["value"].alias("value"),
            (F.size(before) == 0).alias("first"), (F.size(same) >= 2).alias("repeated"),
        )

    children = decoded.select("event_code", F.explode(F.transform("attrs", child_facts)).alias("c")).select(
        "event_code", "c.*")
    first = F.col("first")
    return (
        children.groupBy("event_code", "name").agg(
            F.count(F.lit(1)).alias("occurrences"),
            F.count(F.when(first, 1)).alias("lines_with"),
            F.count(F.when(first & F.col("repeated"), 1)).alias("repeated_lines"),
            F.count(F.when(F.col("value").isNull(), 1)).alias("missing_value"),
            F.count(F.when(F.col("value") == "", 1)).alias("empty_value"),
            F.count_distinct("value").alias("distinct_values"),
        )
        .orderBy(F.col("event_code").asc(), F.col("name").asc_nulls_first())
    )
