"""Column building blocks, one case table each: field split and parsing, payload decode, attribute lookups."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from boxlog.functions import attributes as at
from boxlog.functions import fields, xml


def _one(spark, expr, schema, value):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("out")).first().out


@pytest.mark.parametrize("line, want", [
    ("a^b^c", ["a", "b", "c"]),
    ("a^^b^", ["a", "", "b", ""]),  # empty fields, trailing ones included, are kept
    ("", [""]),
])
def test_split_keeps_every_field(spark, line, want):
    assert _one(spark, fields.split_fields("line"), "line STRING", line) == want


def test_field_out_of_range_is_null(spark):
    got = spark.createDataFrame([("a^b",)], "line STRING").select(
        fields.field(fields.split_fields("line"), 1).alias("in_range"),
        fields.field(fields.split_fields("line"), 5).alias("out_of_range")).first()
    assert (got.in_range, got.out_of_range) == ("b", None)


@pytest.mark.parametrize("text, want", [
    ("7", 7), (" 007 ", 7), ("-12", -12), ("+3", 3), ("2147483647", 2147483647),
    ("2147483648", None), ("12.5", None), ("abc", None), ("", None), (None, None),
])
def test_parse_int(spark, text, want):
    assert _one(spark, fields.parse_int("t"), "t STRING", text) == want


@pytest.mark.parametrize("text, want", [
    ("4.99", 4.99), ("3", 3.0), (".5", 0.5), ("1e3", 1000.0), (" 2.5 ", 2.5),
    ("free", None), ("4,99", None), ("-", None), ("", None),
])
def test_parse_decimal(spark, text, want):
    assert _one(spark, fields.parse_decimal("t"), "t STRING", text) == want


def _decode(spark, payload):
    df = spark.createDataFrame([(payload,)], "payload STRING")
    parsed = df.select("payload", xml.parse_payload("payload").alias("p"))
    bad = xml.is_bad_xml(F.col("payload"), F.col("p"))
    row = parsed.select(bad.alias("bad"), xml.attributes(F.col("p"), bad).alias("attrs")).first()
    return row.bad, [(a.name, a.value) for a in row.attrs]


@pytest.mark.parametrize("payload, bad, attrs", [
    ('<d><nv n="A" v="1"/><nv n="B" v="2"/></d>', False, [("A", "1"), ("B", "2")]),
    ('<d><nv n="A" v="1"/><key n="A" v="2"/></d>', False, [("A", "1"), ("A", "2")]),  # any child tag, order kept
    ('<d><nv n="A"/><nv n="B" v=""/></d>', False, [("A", None), ("B", "")]),  # missing v is null, empty stays ''
    ('<d><nv n="S" v=" ON "/></d>', False, [("S", " ON ")]),  # nothing trimmed
    ('<d><nv n="T" v="a&amp;b"/></d>', False, [("T", "a&b")]),  # entities decoded
    ("<d/>", False, []),
    ('<d><nv n="A" v="1"></d>', True, []),
    ("<d><broken", True, []),
    ("n/a", True, []),
    ('<d><nv n="A" v="1"/></d>trailing', True, []),
    ('<d><nv n="A" v="1"/></e>', True, []),
    ("<d></d><d></d>", True, []),  # two elements
    ('<d/><nv n="A" v="1"/>', True, []),
    ('<d><nv n="BadBlocks" v="1"></key></d>', True, []),  # an end tag of another element
    ('<d><nv n="A" v="1"></nv><key n="B" v="2"></key></d>', False, [("A", "1"), ("B", "2")]),
    ("<d></d>", False, []),
    ("", True, []),
])
def test_payload_decode(spark, payload, bad, attrs):
    assert _decode(spark, payload) == (bad, attrs)


ATTRS = "attrs ARRAY<STRUCT<name: STRING, value: STRING>>"


def _lookup(spark, fn, pairs, name="N"):
    return _one(spark, fn("attrs", name), ATTRS, [{"name": n, "value": v} for n, v in pairs])


@pytest.mark.parametrize("fn, pairs, want", [
    (at.text_last, [("N", "a"), ("N", "b")], "b"),
    (at.text_last, [("N", "a"), ("N", "")], ""),  # an empty value still overwrites
    (at.text_last, [("N", "a"), ("N", None)], ""),  # so does a missing one
    (at.text_last, [("M", "a")], ""),
    (at.text_last_nonempty, [("N", "a"), ("N", ""), ("N", None)], "a"),
    (at.text_last_nonempty, [], ""),
    (at.int_last, [("N", "5"), ("N", "6")], 6),
    (at.int_last, [("N", "5"), ("N", None)], 0),  # a missing value overwrites with 0
    (at.int_last, [("N", "5"), ("N", "")], None),  # an empty value is a bad number
    (at.int_last, [], 0),
    (at.int_last_nonempty, [("N", "5"), ("N", "")], 5),
    (at.int_last_nonempty, [("N", "x")], None),
    (at.decimal_last_nonempty, [("N", "4.99"), ("N", "")], 4.99),
    (at.decimal_last_nonempty, [], 0.0),
    (at.has_attribute, [("M", "1"), ("N", None)], True),
    (at.has_attribute, [("n", "1")], False),  # names match exactly
])
def test_attribute_lookups(spark, fn, pairs, want):
    assert _lookup(spark, fn, pairs) == want
