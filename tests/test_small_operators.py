"""Explorer filters, capped scan, event times, one-source summary and option lists."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from flowsight.operators import filters, listings
from flowsight.sources.store import scan_logs, write_log_table
from tests.edge_rows import edge_flows


def test_explore_logs_with_nothing_selected(spark):
    got = sorted(r.log_id for r in filters.explore_logs(edge_flows(spark)).collect())
    assert got == [1, 2, 3, 4, 5, 6, 7, 8, 9]


def test_explore_logs_selections(spark):
    got = filters.explore_logs(
        edge_flows(spark), start="2025-03-01 00:00:00", end="2025-03-01 23:59:00", protocols=["TCP"], dst_ports=[443, 1024]
    )
    assert sorted(r.log_id for r in got.collect()) == [2, 5]
    assert filters.explore_logs(edge_flows(spark), actions="DROP").count() == 1
    assert filters.filter_port_class(edge_flows(spark), "dynamic").count() == 1
    assert filters.filter_admin_ports(edge_flows(spark)).count() == 1


def test_scan_logs_caps_in_time_order(spark):
    path = tempfile.mkdtemp(prefix="flowsight-scan-") + "/flows"
    write_log_table(edge_flows(spark), path)
    first = [r.log_id for r in scan_logs(spark, path, 3).collect()]
    assert first == [1, 2, 5]
    assert scan_logs(spark, path).count() == 11


def test_option_lists(spark):
    flows = edge_flows(spark)
    values = {(r.field, r.value) for r in listings.distinct_values(flows).collect()}
    assert ("protocol", "tcp") in values and ("protocol", "TCP") in values and ("action", "permit") in values
    ports = [r.port for r in listings.sorted_ports(flows).where(F.col("field") == "dst_port").orderBy("position").collect()]
    assert ports == sorted(ports) and ports[0] == 22
    addrs = [r.address for r in listings.sorted_addresses(flows).where(F.col("field") == "src_ip").orderBy("position").collect()]
    assert addrs == ["9.9.9.9", "10.70.0.2", "10.70.0.10", "2001:db8::1"]
    bounds = listings.time_bounds(flows).first()
    assert (bounds.first_day, bounds.last_day, bounds.days) == (dt.date(2025, 3, 1), dt.date(2025, 3, 3), 3)


def test_coerce_types_reads_text(spark):
    df = spark.createDataFrame([("2025-03-01T10:00:00+01:00", "80", "x"), ("bad", "80.5", "443")], "ts string, src_port string, dst_port string")
    rows = filters.coerce_types(df).collect()
    assert rows[0].ts == dt.datetime(2025, 3, 1, 9) and rows[0].src_port == 80 and rows[0].dst_port is None
    assert rows[1].ts is None and rows[1].src_port is None and rows[1].dst_port == 443
