"""Attribute lookups over the decoded ``attrs`` list.

Analyses read an attribute by walking the children in document order and
keeping the last qualifying one, so a later duplicate replaces an earlier one.
Two variants exist:

* **last**: the last child with that exact name, whatever its value; a child
  without ``v`` yields the default (``''`` for text, ``'0'`` for numbers);
* **last non-empty**: the last child with that name whose ``v`` is present and
  not empty; children without a usable value are skipped.

The default is applied before a number is parsed, so a null number always
means "the chosen text is not a number" and such rows can be rejected.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from boxlog.functions.fields import parse_decimal, parse_int


def last_value(attrs: Column | str, name: str) -> Column:
    """``v`` of the last child named exactly ``name``; null when absent or without ``v``."""
    attrs = _col(attrs)
    position = F.array_position(F.reverse(attrs["name"]), F.lit(name))
    return F.get(F.reverse(attrs["value"]), (position - 1).cast("int"))


def last_nonempty_value(attrs: Column | str, name: str) -> Column:
    """``v`` of the last child named exactly ``name`` whose ``v`` is present and non-empty."""
    matches = F.filter(_col(attrs), lambda a: (a["name"] == F.lit(name)) & (F.length(a["value"]) > 0))
    return F.try_element_at(matches, F.lit(-1))["value"]


def has_attribute(attrs: Column | str, name: str) -> Column:
    """True when some child is named exactly ``name``, whatever its value."""
    return F.array_contains(_col(attrs)["name"], F.lit(name))


def text_last(attrs: Column | str, name: str) -> Column:
    """String attribute, last child wins; ``''`` when absent or without ``v``."""
    return F.coalesce(last_value(attrs, name), F.lit(""))


def text_last_nonempty(attrs: Column | str, name: str) -> Column:
    """String attribute, last non-empty value wins; ``''`` when there is none."""
    return F.coalesce(last_nonempty_value(attrs, name), F.lit(""))


def int_last(attrs: Column | str, name: str) -> Column:
    """32-bit integer, last child wins; 0 when absent or without ``v``; null when unparsable."""
    return parse_int(F.coalesce(last_value(attrs, name), F.lit("0")))


def int_last_nonempty(attrs: Column | str, name: str) -> Column:
    """32-bit integer, last non-empty value wins; 0 when none; null when unparsable."""
    return parse_int(F.coalesce(last_nonempty_value(attrs, name), F.lit("0")))


def decimal_last_nonempty(attrs: Column | str, name: str) -> Column:
    """Decimal number, last non-empty value wins; 0.0 when none; null when unparsable."""
    return parse_decimal(F.coalesce(last_nonempty_value(attrs, name), F.lit("0")))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
