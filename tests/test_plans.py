"""Physical plans: no Python UDF, filters and columns pushed to the scan, day
partitions pruned, top-k without a global sort, group limits before shuffles."""

from __future__ import annotations

import datetime as dt
import tempfile

from flowsight.operators import explore, filters, profile, ranking, reports
from flowsight.sources.store import read_log_table, write_log_table
from tests.edge_rows import edge_flows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _store(spark):
    path = tempfile.mkdtemp(prefix="flowsight-plan-") + "/flows"
    write_log_table(edge_flows(spark), path)
    return spark.read.parquet(path)


def test_profile_prunes_columns_and_pushes_null_filter(spark):
    plan = _plan(profile.source_profile(_store(spark)))
    assert "PushedFilters: [IsNotNull(src_ip)]" in plan
    assert "ReadSchema: struct<src_ip:string,protocol:string,src_port:int,dst_port:int,action:string>" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_time_window_prunes_day_partitions(spark):
    logs = _store(spark)
    plan = _plan(filters.filter_time_range(logs, "2025-03-02 09:00:00", "2025-03-02 10:00:00"))
    assert "PartitionFilters: [" in plan and "log_date" in plan.split("PartitionFilters: [")[1].split("]")[0]
    bounded = read_log_table(spark, logs.inputFiles()[0].rsplit("/log_date=", 1)[0], "2025-03-02", "2025-03-02")
    assert bounded.count() == 5


def test_top_k_is_per_partition(spark):
    p = profile.source_profile(_store(spark))
    plan = _plan(ranking.top_sources_by_denies(p))
    assert "TakeOrderedAndProject" in plan
    plan = _plan(reports.top_talkers(_store(spark)))
    assert "TakeOrderedAndProject" in plan


def test_distinct_ports_spread_by_port(spark):
    plan = _plan(profile.source_profile(_store(spark)))
    # The distinct counts shuffle on (source, port) first, then on the source alone.
    assert "Expand" in plan and plan.count("Exchange hashpartitioning") == 2


def test_bounded_searches_prune_days(spark):
    logs = _store(spark)
    searches = spark.createDataFrame(
        [(1, dt.datetime(2025, 3, 2, 9, 0), dt.datetime(2025, 3, 2, 10, 0), None, None, None, None, None, None, None)],
        "search_id bigint, start_minute timestamp_ntz, end_minute timestamp_ntz, protocols array<string>, "
        "actions array<string>, src_ports array<int>, dst_ports array<int>, src_ips array<string>, "
        "dst_ips array<string>, row_cap int",
    )
    matches = explore.stored_matches(spark, logs.inputFiles()[0].rsplit("/log_date=", 1)[0], searches)
    plan = _plan(matches)
    assert "log_date" in plan.split("PartitionFilters: [")[1].split("]")[0]
    assert sorted(r.log_id for r in matches.collect()) == [6, 7, 8, 9]


def test_estimated_ports_are_kept_in_sketches_that_grow(spark):
    # Registers of fixed size would take 26 KB for a source with a single port.
    plan = _plan(profile.source_profile(_store(spark), approx=True))
    assert "ObjectHashAggregate" in plan and "hll_sketch_agg" in plan
