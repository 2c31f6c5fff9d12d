"""CSV and JSON exports read back exactly; the day-partitioned store keeps every row."""

from __future__ import annotations

import datetime as dt
import gzip
import json
import tempfile

from pyspark.sql import functions as F
from flowsight.sources.migration import import_documents
from flowsight.sources.store import read_log_table, write_log_table
from tests.edge_rows import edge_flows, with_copies


def test_store_appends_without_dedup_and_prunes(spark):
    flows = with_copies(edge_flows(spark), 2)
    path = tempfile.mkdtemp(prefix="flowsight-store-") + "/flows"
    write_log_table(flows, path)
    write_log_table(flows, path)
    back = read_log_table(spark, path)
    assert back.count() == 4 * edge_flows(spark).count()
    day = read_log_table(spark, path, first_day="2025-03-02", last_day="2025-03-02")
    assert day.count() == 4 * 5
    plan = day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "log_date" in plan
    assert back.where(F.col("log_date").isNull()).count() == 4


def test_an_empty_log_is_stored_and_read(spark, tmp_path):
    from flowsight.schema import FLOW_SCHEMA
    from flowsight.sources import store

    store.write_log_table(spark.createDataFrame([], FLOW_SCHEMA), f"{tmp_path}/flows")
    assert store.read_log_table(spark, f"{tmp_path}/flows").count() == 0


def test_time_filters_keep_flows_without_a_day(spark):
    import datetime as dt

    from flowsight.operators.filters import filter_date_range, filter_time_range

    flows = spark.sql("SELECT TIMESTAMP_NTZ'2025-03-02 10:00:00' AS ts, CAST(NULL AS DATE) AS log_date")
    assert filter_time_range(flows, "2025-03-02 09:00:00", "2025-03-02 10:00:00").count() == 1
    assert filter_date_range(flows, dt.date(2025, 3, 2), dt.date(2025, 3, 2)).count() == 1
    assert filter_date_range(flows, dt.date(2025, 3, 3), dt.date(2025, 3, 3)).count() == 0


def test_imported_documents_are_made_once(spark, tmp_path):
    made = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def document(i: int) -> str:
        """A line that the store failed to parse, made up for this test; every fourth one is no log line at all."""
        made.add(1)
        line = f"2025-03-01T10:00:{i:02d}\t10.0.0.1\t10.0.0.2\tTCP\t{i}\t80\t1\tDENY\teth0\twan0"
        return json.dumps({"file_name": "f", "line_no": i, "message": line if i % 4 else "junk", "tags": ["parse_failure"]})

    documents = spark.range(40).select(document("id").alias("document"))
    loaded = import_documents(documents, f"{tmp_path}/store", f"{tmp_path}/quarantine")
    assert made.value == 40
    assert (loaded.count(), spark.read.parquet(f"{tmp_path}/quarantine").count()) == (30, 10)
