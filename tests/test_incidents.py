"""Incidents and upkeep against plain Python on small flows made for the tests."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from flowsight.operators import incidents
from flowsight.schema import FLOW_COLUMNS, FLOW_SCHEMA
from flowsight.sources import upkeep

START = dt.datetime(2025, 3, 1, 23, 0)


def flows(spark, rows):
    """Flows of (minutes after START or None, src_ip, dst_ip, dst_port, rule_id, action)."""
    made = []
    for i, (minutes, src, dst, port, rule, action) in enumerate(rows):
        ts = None if minutes is None else START + dt.timedelta(minutes=minutes)
        made.append((i, ts, src, dst, "TCP", 1, port, rule, action, "eth0", "wan0", ts and ts.date()))
    return spark.createDataFrame(made, FLOW_SCHEMA).repartition(4)


def test_quiet_time_ends_an_episode(spark):
    moments = [0, 30, 60, 90 + 1 / 60_000_000, 200, 200, None]
    rows = [(m, "a", f"d{i}", 22, 1, "DENY") for i, m in enumerate(moments)] + [(75, "a", "x", 1, 1, "PERMIT"), (1, None, "x", 1, 1, "DENY")]
    got = sorted(tuple(r) for r in incidents.attack_episodes(flows(spark, rows)).collect())
    at = lambda minutes: START + dt.timedelta(minutes=minutes)
    assert got == [
        ("a", at(0), at(60), 3, 3, 1),
        ("a", at(90 + 1 / 60_000_000), at(90 + 1 / 60_000_000), 1, 1, 1),
        ("a", at(200), at(200), 2, 2, 1),
    ]


def test_a_busy_source_is_reduced_where_its_flows_are_read(spark):
    busy = spark.range(0, 200_000, 1, 8).select(
        F.col("id").alias("log_id"), F.lit("busy").alias("src_ip"), F.lit("DENY").alias("action"), F.lit("d").alias("dst_ip"),
        F.lit(1).alias("dst_port"), F.timestamp_seconds(F.col("id") * 3).cast("timestamp_ntz").alias("ts"),
    )
    episodes = incidents.attack_episodes(busy)
    assert [r.denies for r in episodes.collect()] == [200_000]
    # Every task counts its own part of the source before anything is shuffled.
    plan = episodes._jdf.queryExecution().executedPlan().toString()
    assert "partial_count(1)" in plan


def test_denied_then_permitted_matches_plain_python(spark):
    rng = random.Random(7)
    rows = [
        (rng.choice([None, rng.randrange(0, 240, 7)]), rng.choice("ab"), rng.choice(["d", "e", None]), rng.choice([1, None, 2]), rng.choice([None, 1, 2, 3]), rng.choice(["DENY", "PERMIT", "PERMIT", "DROP", None]))
        for _ in range(900)
    ]
    want = {}
    for key in {r[1:4] for r in rows if None not in r[:4]}:
        own = [r for r in rows if r[1:4] == key and r[0] is not None]
        denied = sorted(r[0] for r in own if r[5] == "DENY")
        later = sorted(r[0] for r in own if r[5] == "PERMIT" and denied and r[0] > denied[0])
        if later:
            rules = [r[4] for r in own if r[5] == "PERMIT" and r[0] == later[0] and r[4] is not None]
            at = lambda minutes: START + dt.timedelta(minutes=minutes)
            want[key] = (at(denied[0]), at(later[0]), sum(d < later[0] for d in denied), min(rules, default=None))
    got = {tuple(r)[:3]: tuple(r)[3:] for r in incidents.denied_then_permitted(flows(spark, rows)).collect()}
    assert got == want != {}


def test_rule_conflicts_count_connections_once(spark):
    rows = [(0, "a", "d", 1, rule, action) for rule in range(40) for action in ("PERMIT", "DENY")] + [(5, "b", "d", 1, 3, "PERMIT"), (6, "b", "d", 1, 4, "DENY"), (6, "b", "d", None, 4, "DENY")]
    got = {(r.permit_rule, r.deny_rule): r.connections for r in incidents.rule_conflicts(flows(spark, rows + rows)).collect()}
    assert got == {(p, d): 1 + ((p, d) == (3, 4)) for p in range(40) for d in range(40)}


def test_log_file_copies(spark):
    line = "2025-03-01T10:0{}:00\t10.0.0.1\t10.0.0.2\tTCP\t1\t2\t3\tDENY\teth0\teth1\r"
    files = {"b": [line.format(1), "junk"], "a": [line.format(1), "junk"], "longer": [line.format(1), "junk", ""], "swapped": ["junk", line.format(1)], "only": ["x"]}
    rows = [(name, n, text) for name, lines in files.items() for n, text in enumerate(lines, 1)]
    random.Random(1).shuffle(rows)
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, value string").repartition(5)
    got = {r.file_name: tuple(r)[1:] for r in upkeep.audit_log_files(lines).collect()}
    ten = dt.datetime(2025, 3, 1, 10, 1)
    assert got == {"a": (2, 1, ten, ten, None), "b": (2, 1, ten, ten, "a"), "longer": (3, 2, ten, ten, None), "swapped": (2, 1, ten, ten, None), "only": (1, 1, None, None, None)}


def test_cleaning_a_clean_store_removes_nothing(spark, tmp_path):
    rows = [(1, "a", None, 1, 1, "DENY"), (None, None, None, None, None, None), (1, "A", None, 1, 1, "DENY")]
    stored = flows(spark, rows)
    cleaned = upkeep.write_clean_store(spark, stored.union(stored).union(stored.where("src_ip = 'a'")), f"{tmp_path}/clean")
    assert sorted(r.copies for r in cleaned.collect()) == [2, 2, 3]
    again = upkeep.write_clean_store(spark, cleaned.select(*FLOW_COLUMNS), f"{tmp_path}/again")
    assert {r.copies for r in again.collect()} == {1} and again.drop("copies").exceptAll(stored).isEmpty() and again.count() == 3


def test_surges_must_pass_the_limit(spark):
    day = 24 * 60
    # Ten denials a day for a week: ten more are usual, eleven are a surge. A source without a past needs ten.
    rows = [(d * day, "steady", "d", 1, 1, "DENY") for d in range(8) for _ in range(10)]
    rows += [(9 * day, "steady", "d", 1, 1, "DENY")] * 15 + [(8 * day, "new", "d", 1, 1, "DENY")] * 10 + [(8 * day, "few", "d", 1, 1, "DENY")] * 9
    rows += [(6 * day, "early", "d", 1, 1, "DENY")] * 50
    got = {(r.src_ip, r.day): (r.denies, r.usual, r.spread) for r in incidents.denial_surges(flows(spark, rows)).collect()}
    date = lambda d: (START + dt.timedelta(days=d)).date()
    # The quiet eighth day widens the spread of the week before the ninth to 3.5: 15 is not enough.
    assert got == {("new", date(8)): (10, 0.0, 0.0)}
    again = rows + [(7 * day, "steady", "d", 1, 1, "DENY")]
    got = {(r.src_ip, r.day): (r.denies, r.usual, r.spread) for r in incidents.denial_surges(flows(spark, again)).collect()}
    assert got[("steady", date(7))] == (11, 10.0, 0.0)


def test_beacons_are_timed_across_hours(spark):
    steady = [(m, "a", "d", 443, 1, "PERMIT") for m in range(0, 20 * 45, 45)]
    # Gaps of 100 minutes, of 90 and 110 (just regular), and of 111 and 600.
    moments = [0]
    for gap in [100, 90, 110, 100, 111, 600, 100, 100, 100, 90]:
        moments.append(moments[-1] + gap)
    rows = steady + steady[:5] + [(m, "b", "d", 1, 1, "PERMIT") for m in moments] + [(m, "few", "d", 1, 1, "PERMIT") for m in range(9)]
    rows += [(1, "a", "d", 443, 1, "DENY"), (None, "a", "d", 443, 1, "PERMIT"), (2, "a", "d", None, 1, "PERMIT")]
    got = {r.src_ip: (r.contacts, r.first_seen, r.last_seen, r.usual_gap, r.regular_gaps) for r in incidents.find_beacons(flows(spark, rows)).collect()}
    at = lambda minutes: START + dt.timedelta(minutes=minutes)
    assert got == {"a": (20, START, at(19 * 45), 2700.0, 19), "b": (11, START, at(moments[-1]), 6000.0, 8)}


def test_peak_hours_match_plain_python(spark):
    rng = random.Random(11)
    rows = [(rng.choice([None, rng.randrange(0, 400, 5), rng.randrange(0, 400, 60)]), rng.choice(["a", "b", "c", "e", "f", None]), rng.choice("xyz"), rng.choice([1, 2, None]), 1, rng.choice(["DENY", "DENY", "PERMIT"])) for _ in range(250)]
    want = {}
    for target in "xyz":
        own = [r for r in rows if r[2] == target and r[0] is not None and r[1] is not None and r[5] == "DENY"]
        hour = lambda begin: [r for r in own if begin <= r[0] < begin + 60]
        peak = min({r[0] for r in own}, key=lambda begin: (-len({r[1] for r in hour(begin)}), begin))
        want[target] = (START + dt.timedelta(minutes=peak), len({r[1] for r in hour(peak)}), len(hour(peak)), len({r[3] for r in hour(peak)} - {None}))
    got = {r.dst_ip: tuple(r)[1:] for r in incidents.peak_attack_hours(flows(spark, rows)).collect()}
    assert got == want
