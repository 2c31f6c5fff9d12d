"""Ingest jobs: load rotated log files into the flow store and refresh the stored profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowsight.operators.profile import source_profile
from flowsight.schema import FLOW_COLUMNS
from flowsight.sources.versions import time_label, write_version
from flowsight.streaming.ingest import IngestPaths, ingest_log_files, read_store


def refresh_source_profile(
    spark: SparkSession, paths: IngestPaths, profile_table: str, history: DataFrame | None = None
) -> DataFrame:
    """Ingest the files not yet taken, then rebuild the stored profile over all flows.

    ``history`` holds flows stored before this ingest pipeline existed (for
    example an older flow table); the profile covers them and every ingested
    flow, nothing de-duplicated. The profile table is replaced as a whole by
    writing a new version of it (see ``flowsight.sources.versions``); readers
    take the newest. A rerun after a stop ingests only files no earlier run
    committed, so no file is appended twice.
    """
    ingest_log_files(spark, paths)
    flows = read_store(spark, paths.store)
    if history is not None:
        flows = history.select(*FLOW_COLUMNS).unionByName(flows)
    path = write_version(source_profile(flows), profile_table, time_label())
    return spark.read.parquet(path)
