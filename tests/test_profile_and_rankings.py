"""Source profile, totals, filters and rankings on hand-built rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from flowsight.operators import filters, profile, ranking
from flowsight.schema import FLOW_SCHEMA, PROFILE_MEASURES
from tests.edge_rows import EDGE_PROFILE, edge_flows, with_copies


def test_edge_profile(spark):
    rows = {r.src_ip: tuple(r)[1:] for r in profile.source_profile(edge_flows(spark)).collect()}
    assert rows == {k: v[:10] for k, v in EDGE_PROFILE.items()}


def test_edge_profile_text_ports(spark):
    got = profile.source_profile(edge_flows(spark), port_order="text").collect()
    rows = {r.src_ip: (r.well_known_flows, r.registered_flows, r.dynamic_flows) for r in got}
    assert rows == {k: v[10:] for k, v in EDGE_PROFILE.items()}


def test_every_port_once(spark):
    ports = spark.range(0, 65536).select(
        F.lit(1).cast("bigint").alias("log_id"), F.lit(None).cast("timestamp_ntz").alias("ts"),
        F.lit("9.9.9.9").alias("src_ip"), F.lit("10.0.0.1").alias("dst_ip"), F.lit("TCP").alias("protocol"),
        F.lit(1).alias("src_port"), F.col("id").cast("int").alias("dst_port"), F.lit(1).alias("rule_id"),
        F.lit("DENY").alias("action"), F.lit("eth0").alias("in_interface"), F.lit("wan0").alias("out_interface"),
        F.lit(None).cast("date").alias("log_date"),
    )
    num = profile.source_profile(ports).first()
    assert (num.well_known_flows, num.registered_flows, num.dynamic_flows) == (1024, 48128, 16384)
    assert num.distinct_dst_ports == 65536
    txt = profile.source_profile(ports, port_order="text").first()
    assert (txt.well_known_flows, txt.registered_flows, txt.dynamic_flows) == (260, 43235, 22031)
    approx = profile.source_profile(ports, approx=True).first()
    assert abs(approx.distinct_dst_ports - 65536) <= 0.05 * 65536
    assert approx.distinct_src_ports == 1


def test_profile_laws_and_repeats(spark):
    flows = edge_flows(spark)
    once = {r.src_ip: r for r in profile.source_profile(flows).collect()}
    thrice = {r.src_ip: r for r in profile.source_profile(with_copies(flows, 3).repartition(5)).collect()}
    for ip, r in thrice.items():
        assert r.permits + r.denies <= r.flows
        assert r.permits_tcp + r.permits_udp <= r.permits
        assert r.well_known_flows + r.registered_flows + r.dynamic_flows <= r.flows
        assert r.flows == 3 * once[ip].flows and r.distinct_dst_ports == once[ip].distinct_dst_ports


def test_totals_and_empty_totals(spark):
    p = profile.source_profile(edge_flows(spark))
    assert tuple(profile.traffic_totals(p).first()) == (10, 5, 3)
    empty = profile.source_profile(spark.createDataFrame([], FLOW_SCHEMA))
    assert tuple(profile.traffic_totals(empty).first()) == (0, 0, 0)
    assert profile.max_permits(empty).first().max_permits is None


def test_top_denies_breaks_ties_by_address(spark):
    p = profile.source_profile(edge_flows(spark))
    got = [(r.rank, r.src_ip, r.denies) for r in ranking.top_sources_by_denies(p, 2).collect()]
    assert got == [(1, "10.70.0.10", 1), (2, "10.70.0.2", 1)]


def test_profile_filters(spark):
    p = profile.source_profile(edge_flows(spark))
    kept = filters.filter_profiles(p, permit_range=(1, 3), protocols=["TCP"], port_class="registered")
    assert sorted(r.src_ip for r in kept.collect()) == ["9.9.9.9"]
    both = filters.filter_profiles(p, protocols=["TCP", "UDP"])
    assert both.count() == p.count()
    literal = filters.filter_profile_ports(p, "well_known", by="distinct_count")
    assert literal.count() == p.count()


def test_top_values_counts_repeats_and_skips_nulls(spark):
    flows = with_copies(edge_flows(spark), 2)
    got = [(r.rank, r.dst_ip, r.flows) for r in ranking.top_values(flows, "dst_ip", 2).collect()]
    assert got == [(1, "159.84.146.1", 12), (2, "159.84.146.10", 4)]


def test_measures_are_all_bigint(spark):
    p = profile.source_profile(edge_flows(spark))
    assert all(dict(p.dtypes)[m] == "bigint" for m in PROFILE_MEASURES)
