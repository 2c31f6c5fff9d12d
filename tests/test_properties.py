"""Random flow tables: the profile and the numbering agree with plain-Python computations."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from flowsight.operators import profile
from flowsight.schema import FLOW_SCHEMA

ADDRESSES = ["10.70.0.1", "10.70.0.10", " 10.70.0.1", "2001:db8::1", "9.9.9.9", None]
PROTOCOLS = ["TCP", "UDP", "tcp", "ICMP", None]
ACTIONS = ["PERMIT", "DENY", "DROP", "permit", None]
PORTS = st.one_of(st.none(), st.sampled_from([-1, 0, 22, 80, 1023, 1024, 10235, 49151, 49152, 65535]))

flow = st.tuples(
    st.integers(1, 5),
    st.one_of(st.none(), st.datetimes(dt.datetime(2025, 3, 1), dt.datetime(2025, 3, 3))),
    st.sampled_from(ADDRESSES),
    st.sampled_from(PROTOCOLS),
    PORTS,
    PORTS,
    st.sampled_from(ACTIONS),
)


def _python_profile(rows):
    out = {}
    for _, _, src, proto, sport, dport, action in rows:
        if src is None:
            continue
        p = out.setdefault(src, {"n": 0, "p": 0, "pt": 0, "pu": 0, "d": 0, "dp": set(), "sp": set(), "w": 0, "r": 0, "y": 0})
        p["n"] += 1
        p["p"] += action == "PERMIT"
        p["pt"] += action == "PERMIT" and proto == "TCP"
        p["pu"] += action == "PERMIT" and proto == "UDP"
        p["d"] += action == "DENY"
        if dport is not None:
            p["dp"].add(dport)
            p["w"] += dport <= 1023
            p["r"] += 1024 <= dport <= 49151
            p["y"] += dport >= 49152
        if sport is not None:
            p["sp"].add(sport)
    return {k: (v["n"], v["p"], v["pt"], v["pu"], v["d"], len(v["dp"]), len(v["sp"]), v["w"], v["r"], v["y"]) for k, v in out.items()}


def _flows(spark, rows):
    data = [
        (lid, ts, src, "10.0.0.1", proto, sport, dport, 1, action, "eth0", "wan0", ts.date() if ts else None)
        for lid, ts, src, proto, sport, dport, action in rows
    ]
    return spark.createDataFrame(data, FLOW_SCHEMA)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(flow, max_size=40))
def test_profile_matches_python(spark, rows):
    got = {r.src_ip: tuple(r)[1:] for r in profile.source_profile(_flows(spark, rows).repartition(3)).collect()}
    assert got == _python_profile(rows)
