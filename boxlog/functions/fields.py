"""Column expressions for the caret-delimited record layout of the box log.

A record is one text line whose fields are separated by ``^`` with no quoting
or escaping.  Field positions are fixed: 2 is the event code, 3 the box clock,
4 the XML payload and 5 the device id.  Everything here is a built-in Spark
expression, so it runs inside whole-stage code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field layout of a log record (positions start at 0).
FIELD_SEPARATOR = r"\^"
CODE_FIELD = 2
CLOCK_FIELD = 3
PAYLOAD_FIELD = 4
DEVICE_FIELD = 5

# A base-10 integer with optional sign and surrounding white space.
_INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"
# A plain decimal number: digits with an optional fraction and exponent.
_DECIMAL_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
# The box clock format, 'YYYY-MM-DD HH:MM:SS'.
_CLOCK_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def split_fields(line: Column | str) -> Column:
    """Split a record on every ``^``; empty fields, trailing ones included, are kept."""
    return F.split(_col(line), FIELD_SEPARATOR, -1)


def field(fields: Column | str, index: int) -> Column:
    """Field ``index`` of a split record, null when the record is shorter."""
    return F.get(_col(fields), index)


def parse_int(text: Column | str) -> Column:
    """Parse a base-10 32-bit integer; null for anything else or on overflow.

    Surrounding white space, a sign and leading zeros are accepted, so
    ``' 007 '`` is 7 while ``'12.5'``, ``'abc'`` and ``''`` are null.
    """
    text = _col(text)
    return F.when(text.rlike(_INTEGER_TEXT), text.try_cast("int"))


def parse_decimal(text: Column | str) -> Column:
    """Parse a decimal number as DOUBLE; null for text such as 'free', '4,99' or '-'."""
    text = _col(text)
    return F.when(text.rlike(_DECIMAL_TEXT), text.try_cast("double"))


def parse_clock(text: Column | str, earliest_year: int = 2000) -> Column:
    """Parse the box clock 'YYYY-MM-DD HH:MM:SS' as a UTC instant.

    Null unless the text has exactly that form, names a real time, and falls on
    or after January 1 of ``earliest_year``; '0', '' and '1970-01-01 00:00:00'
    therefore mean "no clock".  The session time zone plays no part.
    """
    text = _col(text)

    def part(start: int, length: int) -> Column:
        return F.substring(text, start, length).cast("int")

    stamp = F.try_make_timestamp(
        part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2),
        part(18, 2).cast("decimal(8,6)"), F.lit("UTC"),
    )
    return F.when(text.rlike(_CLOCK_TEXT) & (part(1, 4) >= earliest_year), stamp)


def epoch_seconds(ts: Column | str) -> Column:
    """Seconds since the Unix epoch of a timestamp, independent of the session time zone."""
    return F.unix_seconds(_col(ts))


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def utc_floor(ts: Column | str, seconds: int) -> Column:
    """Instant rounded down to a multiple of ``seconds`` counted from the epoch (UTC midnight aligned)."""
    secs = F.unix_seconds(_col(ts))
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(seconds)))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
