"""Address validation, ordering and network membership; ISO time parsing."""

from __future__ import annotations

import datetime as dt
import ipaddress
import random
import re

import numpy as np

from pyspark.sql import functions as F

from flowsight.functions.addresses import IPV6_BODY, address_order, in_networks, ipv6_key, is_ip
from flowsight.functions.numbers import round_half_even
from flowsight.functions.timestamps import parse_iso_time


def test_ipv6_pattern_agrees_with_python_parser():
    rng = random.Random(7)
    pieces = ["", "0", "1", "ab", "ffff", "12345", "g", "1.2.3.4", "300.1.1.1", "01.2.3.4"]
    cases = ["::", "::1", "1::", "1:2:3:4:5:6:7::", "::ffff:10.70.0.1", "1::2::3", "2001:DB8::1", "1.2.3.4"]
    cases += [":".join(rng.choice(pieces) for _ in range(rng.randint(1, 9))) for _ in range(5000)]
    pattern = re.compile(IPV6_BODY)
    for text in cases:
        try:
            ipaddress.IPv6Address(text)
            valid = "%" not in text
        except ValueError:
            valid = False
        assert bool(pattern.fullmatch(text)) == valid, text


def test_ipv6_key_expands_to_128_bits(spark):
    texts = ["::", "::1", "1::", "2001:DB8::1", "::ffff:10.70.0.1", "1:2:3:4:5::1.2.3.4", "2001:db8:0:6ee5::a6ec", "1::2::3"]
    rows = spark.createDataFrame([(t,) for t in texts], "a string").select("a", ipv6_key("a").alias("k")).collect()
    for row in rows:
        try:
            expected = format(int(ipaddress.IPv6Address(row.a)), "032x")
        except ValueError:
            expected = None
        assert row.k == expected


def test_home_network_membership(spark):
    inside = ["103.0.0.0", "103.255.255.255", "10.70.0.0", "10.70.255.255", "159.84.1.1", "192.168.0.1"]
    outside = ["102.255.255.255", "104.0.0.0", "10.71.0.0", "159.85.0.1", "2001:db8::1", "::ffff:10.70.0.1"]
    invalid = ["10.70.0.256", "10.70.0", "010.70.0.1", "1::2::3", "", " 10.70.0.1", None]
    data = [(t, True) for t in inside] + [(t, False) for t in outside + invalid]
    df = spark.createDataFrame(data, "a string, want boolean")
    got = df.select("a", "want", in_networks("a").alias("got")).collect()
    assert all(r.got == r.want for r in got), [r for r in got if r.got != r.want]


def test_address_order_puts_ipv4_then_ipv6_then_text(spark):
    expected = ["9.9.9.9", "10.0.0.2", "10.0.0.10", "::1", "2001:db8::2", "2001:DB8::10", "2001:db8::10", "bad"]
    shuffled = expected[:]
    random.Random(3).shuffle(shuffled)
    df = spark.createDataFrame([(t,) for t in shuffled], "a string")
    assert [r.a for r in df.orderBy(address_order("a")).collect()] == expected


def test_is_ip_is_false_for_null_and_junk(spark):
    df = spark.createDataFrame([(None,), ("",), ("x",), ("10.0.0.1",)], "a string")
    assert [r.v for r in df.select(is_ip("a").alias("v")).collect()] == [False, False, False, True]


def test_iso_times_become_utc(spark):
    cases = {
        "2025-03-01T10:00:00": dt.datetime(2025, 3, 1, 10),
        "2025-03-01 10:00:00": dt.datetime(2025, 3, 1, 10),
        "2025-03-01T10:00:00+02:00": dt.datetime(2025, 3, 1, 8),
        "2025-03-01T10:00:00+0100": dt.datetime(2025, 3, 1, 9),
        "2025-03-01T10:00:00-05:00": dt.datetime(2025, 3, 1, 15),
        "2025-03-01T10:00:00Z": dt.datetime(2025, 3, 1, 10),
        "2025-03-01T10:00:00,250": dt.datetime(2025, 3, 1, 10, 0, 0, 250000),
        "2025-03-01T10:00:00.1234567": dt.datetime(2025, 3, 1, 10, 0, 0, 123456),
        "2025-03-01T00:30:00+01:00": dt.datetime(2025, 2, 28, 23, 30),
        "fw1: 2025-03-01T10:00:00": dt.datetime(2025, 3, 1, 10),
        "2025-02-30T10:00:00": None,
        "2024-02-29T10:00:00": dt.datetime(2024, 2, 29, 10),
        "2025-13-01T10:00:00": None,
        "not a time": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    for row in df.select("t", parse_iso_time("t").alias("ts")).collect():
        assert row.ts == cases[row.t], row.t


def test_round_half_even_scales_first(spark):
    values = [0.125, 1.015, 2.675, 11.835, 0.5, -0.125, 12.3456]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.r for r in df.orderBy(F.monotonically_increasing_id()).select(round_half_even("x", 2).alias("r")).collect()]
    # numpy rounds as pandas does: scale, round half to even, unscale.
    assert got == [float(np.round(v, 2)) for v in values]
    assert got[0] == 0.12
