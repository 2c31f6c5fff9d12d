"""Spread of an intruder against a plain walk through all contacts in time order."""

from __future__ import annotations

import itertools
import random

import pytest

from flowsight.operators.intrusion import trace_spread
from flowsight.sources.store import read_flows, read_table
from tests.conftest import table_folder
from tests.test_incidents import flows


def walked(contacts, origins):
    """{(origin, host): (reached_at, via)} of contacts (ts, src, dst)."""
    found = {}
    moments = [(ts, list(rows)) for ts, rows in itertools.groupby(sorted(contacts), key=lambda c: c[0])]
    for origin in origins:
        reached = {}
        for ts, rows in moments:
            # Hosts reached at this very moment pass nothing on yet.
            new = {}
            for _, src, dst in rows:
                if (src == origin or src in reached) and dst != origin and dst not in reached:
                    new[dst] = min(new.get(dst, src), src)
            reached |= {host: (ts, via) for host, via in new.items()}
        found |= {(origin, host): value for host, value in reached.items()}
    return found


def compare(table, origins, path):
    rows = [(r.ts, r.src_ip, r.dst_ip) for r in table.where("action = 'PERMIT' AND ts IS NOT NULL AND src_ip IS NOT NULL AND dst_ip IS NOT NULL").distinct().collect()]
    want = walked(rows, {r.src_ip for r in origins.collect()})
    got = trace_spread(table, origins, str(path)).collect()
    assert len(got) == len(want) and {(r.origin, r.host): (r.reached_at, r.via) for r in got} == want
    return want


def test_spread_follows_contacts_in_time_order(spark, tmp_path):
    rng = random.Random(4)
    names = [f"h{i}" for i in range(25)] + [None]
    rows = [(rng.choice([None, *range(0, 600, 20)]), rng.choice(names), rng.choice(names), 1, 1, rng.choice(["PERMIT", "PERMIT", "DENY"])) for _ in range(220)]
    # A chain that is longer than any other, and contacts that come too early or at the same moment.
    rows += [(700 + i, f"c{i}", f"c{i + 1}", 1, 1, "PERMIT") for i in range(8)] + [(700, "c1", "early", 1, 1, "PERMIT"), (699, "c1", "early", 1, 1, "PERMIT")]
    origins = spark.createDataFrame([(n,) for n in ("h1", "h2", "h2", "c0", "nobody", " h1")], "src_ip string")
    want = compare(flows(spark, rows + rows[:50]), origins, tmp_path)
    assert ("c0", "c8") in want and ("c0", "early") not in want


def test_a_contact_is_followed_once_for_many_origins(spark, tmp_path):
    names = [f"o{i}" for i in range(64)]
    rows = [(i, name, "relay", 1, 1, "PERMIT") for i, name in enumerate(names)] + [(200 + i, "relay", f"h{i}", 1, 1, "PERMIT") for i in range(50)]
    want = compare(flows(spark, rows), spark.createDataFrame([(n,) for n in names], "src_ip string"), tmp_path)
    assert len(want) == 64 * 51
    last = max(tmp_path.glob("pass_*"), key=lambda p: int(p.name.split("_")[1]))
    assert spark.read.parquet(str(last)).count() < len(want) / 4


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_spread_over_the_flow_log(spark, tmp_path, folder):
    path = table_folder(folder)
    assert compare(read_flows(spark, path), read_table(spark, path, "watch_requests"), tmp_path)
