"""Pseudonyms against Python's own HMAC, on lines that are whole, broken or odd."""

from __future__ import annotations

import hashlib
import hmac

import pytest

from boxlog.operators.analyses import live_tv_events_by_device
from boxlog.operators.pseudonyms import pseudonymise
from conftest import make_log

SECRETS = [b"k", b"made up for this test", bytes(range(256))]


@pytest.mark.parametrize("secret", SECRETS)
def test_only_the_device_changes(spark, secret):
    name = lambda device: hmac.new(secret, device.encode(), hashlib.sha256).hexdigest()
    lines = [("a^b^0^t^<d/>^{}", "STB1"), ("a^b^0^t^<d/>^{}^fw=1^", "STB1"), ("Zurück^STB1^^^^{}^STB1", " stb1 "), ("ü^^^^^{}", "Gerät"),
             ("^^^^^{}^\n", "$1\\"), ("a^b^0^t^<d/>^{}", ""), ("{}", ""), ("a^b^0^t^<d/>{}", ""), ("a^b^0^t^^{}^^", ""), ("^^^^^{}", "😀 A")]
    log = make_log(spark, [line.format(device) for line, device in lines])
    got = pseudonymise(log, secret)
    assert got.schema == log.schema
    assert [r.line for r in got.orderBy("line_id").collect()] == [line.format(name(device) if device else "") for line, device in lines]


def test_counts_per_device_stay(spark):
    line = 's^0^100^t^<d><nv n="ChannelType" v="LiveTVMediaChannel"/></d>^{}'
    log = make_log(spark, [line.format(d) for d in "AABCCC"])
    count = lambda rows: sorted(r[1] for r in live_tv_events_by_device(rows).collect())
    assert count(pseudonymise(log, b"made up")) == count(log) == [1, 2, 3]


def test_the_secret_is_needed_and_stays_out_of_the_plan(spark, capsys):
    with pytest.raises(ValueError):
        pseudonymise(make_log(spark, [""]), b"")
    pseudonymise(make_log(spark, ["^^^^^A"]), b"\x36" * 64).explain("extended")  # its inner pad is all zeros
    assert "00000000" not in capsys.readouterr().out.replace(" ", "")
