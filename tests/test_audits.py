"""Missing collector files and purchases that the catalogue can't explain, on rows worked out by hand."""

from __future__ import annotations

import datetime as dt

from boxlog.operators.enrich import purchase_audit
from boxlog.operators.profiles import collector_gaps
from conftest import make_log


def test_gaps_reach_to_both_ends_and_join_over_midnight(spark):
    names = ["edge01/20260302/stb_21_0123abcd.log", "edge01/20260303/stb_02_0123abcd.log", "edge01/20260303/stb_02_ffffffff.log",
             "edge02/20260302/stb_23_0123abcd.log", "edge02/20260303/stb_00_0123abcd.log", "edge03/20260302/stb_20_00000000.log",
             # Not names of landed files: wrong day, hour, digits, ending and collector.
             "edge04/20260230/stb_01_0123abcd.log", "edge01/20260302/stb_24_0123abcd.log", "edge01/20260302/stb_22_0123ABCD.log",
             "edge01/20260302/stb_22_0123abcd.log\n", "edge1/20260302/stb_22_0123abcd.log", "", None]
    log = spark.createDataFrame([(n,) for n in names * 2], "source_file STRING")
    hour = lambda h: dt.datetime(2026, 3, 2) + dt.timedelta(hours=h)
    assert sorted(tuple(r) for r in collector_gaps(log).collect()) == [
        ("edge01", hour(20), hour(21), 1), ("edge01", hour(22), hour(26), 4),
        ("edge02", hour(20), hour(23), 3), ("edge02", hour(25), hour(27), 2), ("edge03", hour(21), hour(27), 6)]
    assert collector_gaps(log.where("source_file = ''")).collect() == []


def test_first_reason_of_each_purchase(spark):
    start = dt.datetime(2026, 3, 2)
    line = 's^0^102^t^<d><nv n="OfferId" v="{}"/><nv n="Price" v="{}"/><nv n="Currency" v="{}"/></d>{}'
    made = [("none", 1, "EUR", "^A"), ("old", 9, "USD", "^A"), ("a", 9, "USD", "^A"), ("a", 5.01, "EUR", "^B"), ("a", 5.004, "EUR", "^B"), ("a", 5, "", "^B"),
            ("free", 99, "EUR", ""), ("a", "free", "USD", "^A"), ("soon", 1, "EUR", "^"), ("any", 1, "EUR", "^A")]
    log = make_log(spark, [line.format(*m) for m in made], start, 0)
    log = log.unionByName(log)  # copies
    second = dt.timedelta(seconds=1)
    offers = spark.createDataFrame([
        ("a", 5.0, "EUR", start, None), ("old", 5.0, "EUR", start - second, start), ("free", None, "EUR", start, start + second),
        ("soon", 1.0, "EUR", start + second, None), ("any", 1.0, None, None, None)],
        "offer_id STRING, list_price DOUBLE, currency STRING, available_from TIMESTAMP, available_to TIMESTAMP")
    assert sorted((r.line_id, *r[2:]) for r in purchase_audit(log, offers).collect()) == [
        (1, "A", "none", 1.0, "EUR", None, "unknown_offer"), (2, "A", "old", 9.0, "USD", 5.0, "not_available"),
        (3, "A", "a", 9.0, "USD", 5.0, "wrong_currency"), (4, "B", "a", 5.01, "EUR", 5.0, "above_list_price"),
        (9, "", "soon", 1.0, "EUR", 1.0, "not_available"), (10, "A", "any", 1.0, "EUR", 1.0, "wrong_currency")]
