"""The flow store: a Parquet table of flows partitioned by UTC day.

Flows are appended, never de-duplicated: identical lines are distinct events and
all of them are kept. Readers get partition pruning from ``log_date`` bounds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsight.operators.ordering import first_rows, time_step
from flowsight.schema import FLOW_COLUMNS, FLOW_SCHEMA


def table_path(folder: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside a folder of tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a folder of tables."""
    return spark.read.parquet(table_path(folder, name))


def read_flows(spark: SparkSession, folder: str, name: str = "flow_log") -> DataFrame:
    """The flow table of a folder, in the stored column order."""
    return read_table(spark, folder, name).select(*FLOW_COLUMNS)


def write_log_table(logs: DataFrame, path: str) -> None:
    """Append flows to a day-partitioned Parquet table, keeping every row."""
    logs.select(*FLOW_COLUMNS).write.mode("append").partitionBy("log_date").parquet(path)


def read_log_table(
    spark: SparkSession,
    path: str,
    first_day: dt.date | str | None = None,
    last_day: dt.date | str | None = None,
) -> DataFrame:
    """Read a day-partitioned flow table; day bounds prune whole partitions."""
    logs = spark.read.schema(FLOW_SCHEMA).parquet(path)
    if first_day is not None:
        logs = logs.where(F.col("log_date") >= F.lit(first_day).cast("date"))
    if last_day is not None:
        logs = logs.where(F.col("log_date") <= F.lit(last_day).cast("date"))
    return logs.select(*FLOW_COLUMNS)


def scan_logs(spark: SparkSession, path: str, limit: int | None = None) -> DataFrame:
    """Every stored flow, or the first ``limit`` by time (null times last) then ``log_id``.

    Only flows up to the minute that holds the last wanted one are sorted.
    """
    logs = read_log_table(spark, path)
    if limit is None:
        return logs
    return first_rows(logs, [F.col("ts").asc_nulls_last(), F.col("log_id").asc()], limit, time_step()).drop("position")
