"""Decode the XML payload of a record into an ordered list of name/value attributes.

A payload looks like ``<d><nv n="NAME" v="VALUE"/>...</d>``.  Every direct child
of the root is one attribute, whatever its tag; ``n`` is the name and ``v`` the
value.  Names may repeat and order matters, so the result is
``ARRAY<STRUCT<name, value>>`` rather than a map.

Decoding uses Spark's own ``from_xml`` so that entity decoding, quoting and
malformed-input detection all run in the JVM:

1. every element is renamed to ``nv`` first, because ``from_xml`` silently
   drops children whose tag is not in its schema;
2. surrounding spaces are kept, so ``v=" ON "`` stays ``" ON "``;
3. the payload is parsed inside an enclosing element, which must then hold
   exactly one element, so two elements side by side are bad XML.  A pattern
   excludes text around the root, which ``from_xml`` tolerates;
4. the renaming hides end tags that close the wrong element.  Only a payload
   with more than one end tag can have them unnoticed, so only those are
   parsed a second time, as delivered.  Children usually close themselves.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

ATTRIBUTE = T.StructType([T.StructField("name", T.StringType()), T.StructField("value", T.StringType())])
ATTRIBUTES = T.ArrayType(ATTRIBUTE)

_ANY_TAG = r"<(/?)[^\s/>!?]+"
_PARSE_SCHEMA = "nv ARRAY<STRUCT<nv: ARRAY<STRUCT<_n: STRING, _v: STRING>>>>, _corrupt_record STRING"
_CHECK_SCHEMA = "_corrupt_record STRING"
_PARSE_OPTIONS = {"mode": "PERMISSIVE", "ignoreSurroundingSpaces": "false"}
# One root element: either self-closing, or opened and closed by the same tag, with
# only white space around it.
_SINGLE_ROOT = r"(?s)^\s*<([^\s/>!?]+)(\s[^>]*)?(/>|>.*</\1\s*>)\s*$"
_TWO_END_TAGS = r"(?s)</.*</"


def parse_payload(payload: Column | str) -> Column:
    """``STRUCT<nv, _corrupt_record>`` parsed from a payload column (null stays null); ``nv`` holds the roots."""
    payload = F.col(payload) if isinstance(payload, str) else payload
    normalised = F.regexp_replace(payload, _ANY_TAG, "<$1nv")
    return F.from_xml(F.concat(F.lit("<r>"), normalised, F.lit("</r>")), _PARSE_SCHEMA, _PARSE_OPTIONS)


def is_bad_xml(payload: Column, parsed: Column) -> Column:
    """True when a present payload is not one well-formed XML element."""
    wrong_end_tag = F.when(
        payload.rlike(_TWO_END_TAGS),
        F.from_xml(payload, _CHECK_SCHEMA, _PARSE_OPTIONS)["_corrupt_record"].isNotNull(),
    ).otherwise(F.lit(False))
    one_root = F.coalesce(F.size(parsed["nv"]) == 1, F.lit(False))
    return payload.isNotNull() & (
        parsed["_corrupt_record"].isNotNull() | ~one_root | ~payload.rlike(_SINGLE_ROOT) | wrong_end_tag)


def attributes(parsed: Column, bad: Column) -> Column:
    """Ordered ``(name, value)`` list of the root's children; ``[]`` for bad or empty payloads."""
    pairs = F.transform(F.get(parsed["nv"], 0)["nv"], lambda a: F.struct(a["_n"].alias("name"), a["_v"].alias("value")))
    return F.when(bad, F.array().cast(ATTRIBUTES)).otherwise(F.coalesce(pairs, F.array().cast(ATTRIBUTES)))
