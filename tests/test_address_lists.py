"""Blocklists and pseudonyms on flows made up for the tests."""

from __future__ import annotations

import ipaddress
import itertools
import random

from flowsight.operators import addresses
from flowsight.schema import FLOW_COLUMNS
from tests.test_incidents import flows


def attack(source, denies=10):
    return [(i, source, "d", i, 1, "DENY") for i in range(denies)]


def test_networks_stop_at_harmless_sources(spark, tmp_path):
    rows = [r for last in (1, 2, 3, 64, 255) for r in attack(f"203.0.113.{last}")]
    rows += attack("198.51.100.7") + attack("2001:db8::1", 12) + attack("10.70.1.1") + attack("999.1.1.1") + attack("192.0.2.9", 9)
    rows += [(0, "203.0.113.4", "d", 1, 1, "PERMIT"), (0, "203.0.113.254", "d", 1, 1, "PERMIT"), (0, None, "d", 1, 1, "DENY")]
    # As many flows let through as denied: harmless, though its neighbour is not.
    rows += attack("192.0.2.8") + attack("192.0.2.100") + [(i, "192.0.2.8", "d", 1, 1, "PERMIT") for i in range(10)]
    table = addresses.write_blocklist(flows(spark, rows), str(tmp_path))
    want = {
        "203.0.113.0/30": (3, 30), "203.0.113.64/26": (1, 10), "203.0.113.255/32": (1, 10),
        "198.51.100.0/24": (1, 10), "2001:db8::1/128": (1, 12), "192.0.2.64/26": (1, 10),
    }
    assert {r.network: (r.attackers, r.denies) for r in table.collect()} == want
    assert {r.value for r in spark.read.text(f"{tmp_path}/list").collect()} == set(want)


def shared_bits(a, b):
    a, b = ipaddress.ip_address(a), ipaddress.ip_address(b)
    return a.max_prefixlen - (int(a) ^ int(b)).bit_length()


def test_pseudonyms_keep_neighbours_together(spark, tmp_path):
    rng = random.Random(2)
    v4 = ["10.70.0.1", "10.70.0.2", "10.70.0.129", "0.0.0.0", "255.255.255.255"] + [f"10.{rng.randrange(256)}.{rng.randrange(256)}.7" for _ in range(10)]
    v6 = ["::1", "2001:db8::1", "2001:DB8:0::1", "2001:db8::ffff", "::ffff:10.70.0.1"]
    other = ["", "host", "010.1.1.1", "Host"]
    rows = [(i, a, b, 1, 1, "DENY") for i, (a, b) in enumerate(zip(v4 + v6 + other, reversed(v4 + v6 + other)))] + [(None, None, "::1", 1, 1, "DENY")] * 2
    key = {r.address: r.pseudonym for r in addresses.write_shared_log(flows(spark, rows), str(tmp_path), "made-up secret").collect()}
    assert set(key) == {*v4, *v6, *other}
    for kind in (v4, v6):
        assert all(shared_bits(a, b) == shared_bits(key[a], key[b]) for a, b in itertools.product(kind, kind))
    for text in other:
        assert key[text].startswith("name-") and len({key[t] for t in other}) == len(other)
    again = {r.address: r.pseudonym for r in addresses.pseudonyms(flows(spark, rows[:3]), "made-up secret").collect()}
    changed = {r.address: r.pseudonym for r in addresses.pseudonyms(flows(spark, rows), "another").collect()}
    assert again.items() <= key.items() and sum(changed[a] != key[a] for a in key) > len(key) // 2
    shared = spark.read.parquet(f"{tmp_path}/flows")
    assert set(shared.columns) == set(FLOW_COLUMNS) - {"log_id"}
    want = sorted((str(key.get(r[1])), key[r[2]]) for r in rows)
    assert sorted((str(r.src_ip), r.dst_ip) for r in shared.collect()) == want
