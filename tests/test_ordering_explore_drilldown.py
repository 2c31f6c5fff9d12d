"""Distributed numbering, pages, saved searches and per-request drill-downs."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from flowsight.operators import explore, filters
from tests.edge_rows import edge_flows, with_copies

D = dt.datetime

SEARCH_SCHEMA = (
    "search_id bigint, start_minute timestamp_ntz, end_minute timestamp_ntz, protocols array<string>, "
    "actions array<string>, src_ports array<int>, dst_ports array<int>, src_ips array<string>, "
    "dst_ips array<string>, row_cap int"
)
REQUEST_SCHEMA = "request_id bigint, src_ip string, first_day date, last_day date, requested_at timestamp_ntz"


def _searches(spark, rows):
    return spark.createDataFrame(rows, SEARCH_SCHEMA)


def test_search_with_nothing_selected_keeps_complete_rows(spark):
    searches = _searches(spark, [(1, None, None, None, None, None, None, None, None, None),
                                 (2, None, None, [], [], [], [], [], [], 3)])
    got = explore.explore_search(edge_flows(spark), searches).collect()
    first = sorted(r.log_id for r in got if r.search_id == 1)
    assert first == [1, 2, 3, 4, 5, 6, 7, 8, 9]
    capped = sorted((r.position, r.log_id) for r in got if r.search_id == 2)
    assert capped == [(1, 1), (2, 2), (3, 5)]


def test_search_window_includes_whole_end_minute(spark):
    searches = _searches(spark, [(1, D(2025, 3, 1, 0, 0), D(2025, 3, 1, 23, 59), None, None, None, None, None, None, None)])
    got = sorted(r.log_id for r in explore.explore_search(edge_flows(spark), searches).collect())
    assert got == [1, 2, 3, 5]


def test_search_judges_flows_by_time_not_by_day(spark):
    searches = _searches(spark, [(1, D(2025, 3, 1, 0, 0), D(2025, 3, 1, 23, 59), None, None, None, None, None, None, None)])
    for days in (-9, 9):
        moved = edge_flows(spark).withColumn("log_date", F.date_add("log_date", days))
        assert sorted(r.log_id for r in explore.explore_search(moved, searches).collect()) == [1, 2, 3, 5]


def test_search_lists_are_exact_and_counts_cover_all_searches(spark):
    searches = _searches(spark, [
        (1, None, None, ["tcp"], None, None, None, None, None, None),
        (2, None, None, ["TCP"], ["DENY"], None, None, None, None, None),
        (3, None, None, None, None, None, [65536], None, None, None),
    ])
    counts = {r.search_id: (r.matches, r.pages) for r in explore.search_match_counts(edge_flows(spark), searches).collect()}
    assert counts == {1: (0, 1), 2: (3, 1), 3: (0, 1)}


def test_facets_follow_earlier_filters_only(spark):
    searches = _searches(spark, [(1, None, None, ["UDP"], None, None, None, None, None, None)])
    facets = {(r.facet, r.value) for r in explore.cascading_facets(edge_flows(spark), searches).collect()}
    assert ("protocol", "TCP") in facets and ("protocol", "ICMP") in facets
    assert {v for f, v in facets if f == "action"} == {"PERMIT", "DROP"}
    assert {v for f, v in facets if f == "dst_port"} == {"53", "49152"}


def test_paging_matches_numbering(spark):
    flows = with_copies(edge_flows(spark), 4)
    searches = _searches(spark, [(1, None, None, None, None, None, None, None, None, None)])
    numbered = {(r.position, r.log_id) for r in explore.explore_search(flows, searches).collect()}
    page = {(r.position, r.log_id) for r in explore.page_search_results(flows, searches, 2, 10).collect()}
    assert page == {p for p in numbered if 11 <= p[0] <= 20}


@pytest.mark.parametrize("broadcast", [1_000_000, 0])
def test_filed_searches_find_what_a_full_comparison_finds(spark, monkeypatch, broadcast):
    monkeypatch.setattr(explore, "VALUES_PER_BROADCAST", broadcast)
    rng = random.Random(11)
    flows = edge_flows(spark).persist()
    values = {c: [r[0] for r in flows.select(c).distinct().collect()] for c in ("protocol", "action", "src_port", "dst_port", "src_ip", "dst_ip")}
    moments = [None, D(1960, 1, 1), D(2025, 2, 28, 23, 59), D(2025, 3, 1), D(2025, 3, 1, 10, 0), D(2025, 3, 2, 9, 0), D(2025, 3, 2, 9, 1), D(2090, 1, 1)]
    pick = lambda column: rng.choice([None, [], None, rng.choices(values[column], k=rng.randint(1, 3)), [values[column][0]] * 2])
    rows = [(n, rng.choice(moments), rng.choice(moments), *map(pick, values), None) for n in range(120)]
    searches = _searches(spark, rows)
    found = explore.search_matches(flows, searches).groupBy("search_id", "log_id").count()
    want = flows.crossJoin(searches).where(explore.match_condition()).groupBy("search_id", "log_id").count()
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, want.collect())) != []


def test_no_searches_find_nothing(spark):
    assert explore.explore_search(edge_flows(spark), _searches(spark, [])).count() == 0


def test_explorer_filters_by_interface(spark):
    flows = edge_flows(spark)
    name = flows.where("in_interface is not null").first().in_interface
    ids = lambda df: sorted(r.log_id for r in df.collect())
    assert ids(filters.explore_logs(flows, interface=name)) == ids(filters.explore_logs(filters.filter_interface(flows, name))) != []
