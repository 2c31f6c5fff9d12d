"""Sorted address and port listings of real tables agree with plain-Python sorting."""

from __future__ import annotations

import ipaddress
import re

import pytest

from flowsight.operators import listings, profile
from flowsight.sources.store import read_flows
from tests.conftest import table_folder


def _key(text: str):
    if re.fullmatch(r"(25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(\.(25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)){3}", text):
        return (0, int(ipaddress.IPv4Address(text)), text)
    try:
        if "%" not in text:
            return (1, int(ipaddress.IPv6Address(text)), text)
    except ValueError:
        pass
    return (2, 0, text.encode("utf-8"))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_sorted_addresses_and_ports(spark, folder):
    flows = read_flows(spark, table_folder(folder))
    rows = flows.select("src_ip", "dst_ip", "src_port", "dst_port").collect()
    got = {}
    for r in listings.sorted_addresses(flows).collect():
        got.setdefault(r.field, []).append((r.position, r.address))
    for field in ("src_ip", "dst_ip"):
        want = sorted({getattr(r, field) for r in rows if getattr(r, field) is not None}, key=_key)
        assert [a for _, a in sorted(got[field])] == want
    ports = {}
    for r in listings.sorted_ports(flows).collect():
        ports.setdefault(r.field, []).append((r.position, r.port))
    for field in ("src_port", "dst_port"):
        want = sorted({getattr(r, field) for r in rows if getattr(r, field) is not None})
        assert [p for _, p in sorted(ports[field])] == want


def test_approximate_distinct_ports_within_five_percent(spark):
    flows = read_flows(spark, table_folder("sf0.01"))
    exact = {r.src_ip: r for r in profile.source_profile(flows).collect()}
    for r in profile.source_profile(flows, approx=True).collect():
        for c in ("distinct_dst_ports", "distinct_src_ports"):
            e = getattr(exact[r.src_ip], c)
            a = getattr(r, c)
            assert (a == e) if e <= 1 else abs(a - e) <= 0.05 * e
