"""Upkeep of what has been delivered and stored: repeated log files, and flows stored twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsight.schema import FLOW_COLUMNS
from flowsight.sources.lines import parse_lines

# Writers per day of the cleaned store: few files per day, yet a busy day is spread.
WRITERS_PER_DAY = 8


def audit_log_files(lines: DataFrame) -> DataFrame:
    """One row per log file: its lines, rejected lines, first and last time, and the file it repeats.

    A file's fingerprint adds up a digest of every numbered line, so it depends on all of the text
    but not on the order in which lines are read, and tasks add up their own parts first. ``copy_of`` is
    the first name among the files with equal fingerprints, null for that file itself.
    """
    digest = F.sha2(F.concat_ws(":", "line_no", "value"), 256)
    parts = [F.conv(F.substring(digest, 1 + 15 * n, 15), 16, 10).cast("decimal(20,0)") for n in range(4)]
    files = (
        parse_lines(lines.select("file_name", "line_no", "value"))
        .groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count("reason").alias("rejected"),
            F.min(F.when(F.col("reason").isNull(), F.col("ts"))).alias("first_ts"),
            F.max(F.when(F.col("reason").isNull(), F.col("ts"))).alias("last_ts"),
            F.concat_ws("-", F.count(F.lit(1)).cast("string"), *(F.sum(part).cast("string") for part in parts)).alias("content"),
        )
    )
    repeated = files.groupBy("content").agg(F.min("file_name").alias("original"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return files.join(repeated, "content", "left").select(
        "file_name", "lines", "rejected", "first_ts", "last_ts", F.when(F.col("file_name") != F.col("original"), F.col("original")).alias("copy_of")
    )


def distinct_flows(flows: DataFrame) -> DataFrame:
    """Every different flow once with ``copies``, how often it was stored. Nulls equal nulls; text is compared exactly."""
    return flows.groupBy(*FLOW_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def write_clean_store(spark: SparkSession, flows: DataFrame, path: str) -> DataFrame:
    """Write the different flows to a new store partitioned by ``log_date`` and read it back."""
    cleaned = distinct_flows(flows)
    spread = cleaned.repartition("log_date", F.pmod(F.xxhash64("log_id", "src_ip"), F.lit(WRITERS_PER_DAY)))
    spread.write.partitionBy("log_date").parquet(path)
    return spark.read.schema(cleaned.schema).parquet(path).select(cleaned.columns)
