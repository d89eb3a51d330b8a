"""Turn raw log rows into decoded events.

Decoding happens in two steps so that every job pays only for what it uses:

* :func:`split_log` splits the line and parses the event code: cheap string
  work, kept inside whole-stage code generation;
* :func:`decode_payload` parses the XML payload, once per row, and should
  only be applied after the event-code filter so unselected payloads are never
  parsed.

``decode_payload`` ends in a one-row ``inline`` generator.  Catalyst does not
push filters through a generator, so a later ``where`` on a decoded value
cannot copy ``from_xml`` into the filter and parse the payload a second time.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxlog.functions import xml
from boxlog.functions.fields import (
    CODE_FIELD,
    DEVICE_FIELD,
    PAYLOAD_FIELD,
    field,
    parse_int,
    split_fields,
)

# The reasons a row can be rejected, in the order they are checked.
REJECT_REASONS = ("bad_event_code", "missing_field", "bad_xml", "bad_number")

DECODED_COLUMNS = ("line_id", "received_at", "event_code", "device_id", "payload", "attrs", "bad_xml", "raw_line")


def split_log(log: DataFrame, keep: Iterable[str] = ("line_id", "received_at")) -> DataFrame:
    """Add the positional fields of each record.

    Output: the ``keep`` columns plus ``fields`` (all fields), ``field_count``,
    ``event_code`` (null unless field 2 is a 32-bit integer), ``payload``
    (field 4), ``device_id`` (field 5) and ``raw_line``.
    """
    fields = split_fields("line")
    return log.select(
        *keep,
        fields.alias("fields"),
        F.size(fields).alias("field_count"),
        parse_int(field(fields, CODE_FIELD)).alias("event_code"),
        field(fields, PAYLOAD_FIELD).alias("payload"),
        field(fields, DEVICE_FIELD).alias("device_id"),
        F.col("line").alias("raw_line"),
    )


def with_codes(split: DataFrame, codes: Iterable[int] | None) -> DataFrame:
    """Keep rows whose event code is one of ``codes`` (all rows when ``codes`` is None)."""
    if codes is None:
        return split
    codes = list(codes)
    cond = F.col("event_code") == codes[0] if len(codes) == 1 else F.col("event_code").isin(codes)
    return split.where(cond)


def decode_payload(split: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Add ``attrs`` and ``bad_xml`` to a split log, parsing each payload once.

    ``columns`` names the input columns carried past the parse (all but the
    raw ``fields`` array by default); carrying fewer keeps large lines out of
    the generator.
    """
    if columns is None:
        columns = [c for c in split.columns if c != "fields"]
    split = split.select(*dict.fromkeys([*columns, "payload"]))
    payload = F.col("payload")
    parsed = xml.parse_payload(payload)
    with_parse = split.withColumn("_parsed", parsed)
    bad = xml.is_bad_xml(payload, F.col("_parsed"))
    decoded = with_parse.withColumn("bad_xml", bad).withColumn(
        "attrs", xml.attributes(F.col("_parsed"), F.col("bad_xml"))
    ).drop("_parsed")
    return barrier(decoded)


def barrier(df: DataFrame) -> DataFrame:
    """Materialise every column through a one-row generator so filters above cannot be pushed below."""
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def decode(log: DataFrame, codes: Iterable[int] | None = None) -> DataFrame:
    """Split and decode a raw log, optionally keeping only some event codes first."""
    return decode_payload(with_codes(split_log(log), codes))


def decoded_table(log: DataFrame) -> DataFrame:
    """The decoded event table: one row per log row, repeats kept, nothing trimmed.

    Columns: line_id, received_at, event_code, device_id, payload, attrs,
    bad_xml, raw_line.
    """
    return decode(log).select(*DECODED_COLUMNS)


def is_decoded(df: DataFrame) -> bool:
    """True for a decoded event table (see :func:`decoded_table`) rather than the raw log."""
    return {"attrs", "bad_xml", "event_code", "payload", "device_id"} <= set(df.columns)


def select_events(
    log: DataFrame,
    codes: Iterable[int],
    min_fields: int = 6,
    guarded: bool = False,
    columns: Iterable[str] = ("line_id", "received_at", "device_id", "field_count"),
) -> DataFrame:
    """Decoded rows an analysis can use: right code, enough fields, well-formed XML.

    ``log`` is either the raw log or an already decoded event table.
    ``min_fields`` is 6 when the analysis reads the device id and 5 when it
    only needs the payload.  With ``guarded`` the payload must contain the
    literal text ``<d>``, which also excludes ``<d/>`` and roots with
    attributes.  On the raw log the cheap checks run before the XML is
    parsed, so payloads of dropped rows are never parsed; on a decoded table
    partitioned by event code only the wanted partitions are read.  Output:
    ``columns`` plus ``payload``, ``attrs`` and ``bad_xml``.
    """
    if is_decoded(log):
        present = F.col("device_id").isNotNull() if min_fields >= 6 else F.col("payload").isNotNull()
        cond = present & ~F.col("bad_xml")
        if guarded:
            cond = cond & guard()
        keep = [c for c in dict.fromkeys([*columns, "payload", "attrs", "bad_xml"]) if c in log.columns]
        return with_codes(log, codes).where(cond).select(*keep)
    split = with_codes(split_log(log), codes)
    cond = F.col("field_count") >= min_fields
    if guarded:
        cond = cond & guard()
    return decode_payload(split.where(cond), columns).where(~F.col("bad_xml"))


def guard(payload: Column | str = "payload") -> Column:
    """The payload contains the literal text ``<d>``."""
    payload = F.col(payload) if isinstance(payload, str) else payload
    return payload.contains("<d>")
