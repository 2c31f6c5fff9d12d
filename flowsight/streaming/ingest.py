"""Ingest rotated firewall log files, as a stream or as an incremental batch.

Log files are rotated into a landing folder. Structured Streaming's file source
tracks which files it has read in a checkpoint, so each file is ingested once:
after a stop, a restart resumes where it left off and adds no line twice. The
same queries serve batch use with ``Trigger.AvailableNow`` (process every file
present, then stop) and continuous use with a processing-time trigger.

* ``start_ingest`` parses every line once and writes two tables: the flow store,
  partitioned by ``log_date``, and the quarantine of rejected lines with file name and
  line number. Each micro-batch is a version labelled by its batch id; readers take one
  completed version per batch, so a replayed batch is counted once.
* The live tables (source profile, denied flows per source, scan alerts) keep one current
  row per key. A micro-batch rewrites only the buckets of the keys it changes.

Nothing is overwritten or deleted (see ``flowsight.sources.versions`` and ``keyed``).

Late lines, however old, are stored like any other; nothing is de-duplicated by
content.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowsight.operators.profile import profile_aggregates
from flowsight.operators.ranking import top_rows
from flowsight.schema import DENY, FLOW_COLUMNS, FLOW_SCHEMA, PROFILE_COLUMNS, PROFILE_MEASURES
from flowsight.sources.keyed import merge_changes, read_keyed, replace_by_key
from flowsight.sources.lines import file_lines, number_lines, parse_lines
from flowsight.sources.versions import batch_label, read_one_per_label, write_version

# Files taken per micro-batch, bounding each batch however many files wait.
FILES_PER_TRIGGER = 1000
# Writers per day and micro-batch: few files per day, yet a busy day is spread.
WRITERS_PER_DAY = 8
# Files that a live table's keys are spread over: for all sources, and for the sources of one day.
SOURCE_BUCKETS, SOURCE_BUCKETS_PER_DAY = 64, 8


@dataclass(frozen=True)
class IngestPaths:
    """Where an ingest pipeline reads and writes.

    ``landing``: folder the log files are rotated into. ``store``: the flow store.
    ``quarantine``: rejected lines. ``checkpoints``: one sub-folder per query.
    No other query or batch job may write into the store: its versions are this pipeline's batches.
    """

    landing: str
    store: str
    quarantine: str
    checkpoints: str


def log_lines_stream(spark: SparkSession, landing: str, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Streaming lines of the files arriving in ``landing``."""
    return file_lines(spark.readStream.option("maxFilesPerTrigger", files_per_trigger), landing)


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def _write_batch(paths: IngestPaths) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        rejected = F.col("reason").isNotNull()
        parsed = parse_lines(batch).withColumn("value", F.when(rejected, F.col("value"))).persist()
        try:
            flows = parsed.where(~rejected).select(*FLOW_COLUMNS)
            flows = flows.repartition("log_date", F.pmod(F.col("log_id"), F.lit(WRITERS_PER_DAY)))
            write_version(flows, paths.store, batch_label(batch_id), partition_by="log_date")
            # Every line counts for the numbers, but only the rejected ones are numbered.
            lines = number_lines(parsed, only=rejected, keep=["reason"])
            write_version(lines, paths.quarantine, batch_label(batch_id))
        finally:
            parsed.unpersist()

    return write


def start_ingest(
    spark: SparkSession, paths: IngestPaths, available_now: bool = True, interval: str = "1 minute"
) -> StreamingQuery:
    """Parse arriving lines once; append the flows to the store and the lines that fail to the quarantine.

    Flows are shuffled by (day, one of ``WRITERS_PER_DAY`` hash buckets) before the
    write, so each micro-batch writes a few files per day instead of one per task
    and day.
    """
    writer = (
        log_lines_stream(spark, paths.landing)
        .writeStream.foreachBatch(_write_batch(paths))
        .option("checkpointLocation", f"{paths.checkpoints}/ingest")
    )
    return _trigger(writer, available_now, interval).start()


def ingest_log_files(spark: SparkSession, paths: IngestPaths) -> None:
    """Batch ingest: process every file now in the landing folder that no earlier run took, then stop."""
    start_ingest(spark, paths, True).awaitTermination()


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """The ingested flows of every micro-batch, each batch once."""
    return read_one_per_label(spark, store, FLOW_SCHEMA).select(*FLOW_COLUMNS)


QUARANTINE_SCHEMA = "file_name string, line_no bigint, value string, reason string"


def read_quarantine(spark: SparkSession, quarantine: str) -> DataFrame:
    """The quarantined lines of every micro-batch, each batch once."""
    return read_one_per_label(spark, quarantine, QUARANTINE_SCHEMA).select("file_name", "line_no", "value", "reason")


STATE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, backed up to the checkpoint)
    unless the session already names a state store provider.

    The live profile keeps a set of ports per source; RocksDB holds such state
    outside the JVM heap. A query keeps the provider it first started with.
    """
    if not spark.conf.get(STATE_PROVIDER_CONF, None):
        spark.conf.set(STATE_PROVIDER_CONF, ROCKSDB_PROVIDER)


def _parsed_flows_stream(spark: SparkSession, landing: str) -> DataFrame:
    return parse_lines(log_lines_stream(spark, landing)).where(F.col("reason").isNull())


def _denied_flows_stream(spark: SparkSession, landing: str) -> DataFrame:
    """Denied flows. Only lines that hold the word as a field can be denials, so no other line is parsed."""
    lines = log_lines_stream(spark, landing).where(F.col("value").contains(f"\t{DENY}\t"))
    return parse_lines(lines).where(F.col("reason").isNull() & (F.col("action") == DENY) & F.col("src_ip").isNotNull())


PROFILE_SCHEMA = ", ".join(["src_ip string", *(f"{measure} bigint" for measure in PROFILE_MEASURES)])
DENIES_SCHEMA = "src_ip string, denies bigint"
ALERTS_SCHEMA = "src_ip string, day date, denied_targets bigint, first_denied_at timestamp_ntz, last_denied_at timestamp_ntz"


def _start_live_table(changes: DataFrame, table: str, checkpoint: str, available_now: bool, interval: str) -> StreamingQuery:
    """Keep one row per source in ``table``, of which ``changes`` has those that a micro-batch changed."""
    bucket = F.pmod(F.xxhash64("src_ip"), F.lit(SOURCE_BUCKETS))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            merge_changes(batch, table, bucket, batch_label(batch_id), replace_by_key("src_ip"))
        finally:
            batch.unpersist()

    writer = changes.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def start_live_profile(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Keep the per-source profile up to date as files arrive; ``read_live_profile`` reads it.

    Distinct port counts keep the set of ports seen per source in the state store
    (at most 65,536 per source and field); plain counts are merged map-side.
    """
    use_rocksdb_state(spark)
    flows = _parsed_flows_stream(spark, landing).where(F.col("src_ip").isNotNull())
    profile = flows.groupBy("src_ip").agg(*profile_aggregates(distinct="set")).select(*PROFILE_COLUMNS)
    return _start_live_table(profile, table, checkpoint, available_now, interval)


def read_live_profile(spark: SparkSession, table: str) -> DataFrame:
    """The current profile of every source seen so far."""
    return read_keyed(spark, table, PROFILE_SCHEMA)


def start_live_denies(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Keep the number of denied flows per source up to date as files arrive."""
    denies = _denied_flows_stream(spark, landing).groupBy("src_ip").agg(F.count(F.lit(1)).alias("denies"))
    return _start_live_table(denies, table, checkpoint, available_now, interval)


def read_top_denied(spark: SparkSession, table: str, n: int = 5) -> DataFrame:
    """The ``n`` most denied sources so far."""
    return top_rows(read_keyed(spark, table, DENIES_SCHEMA), "denies", n)


def start_scan_alerts(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    min_targets: int = 5,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Report every source denied on ``min_targets`` or more targets (address and port) within one UTC day.

    ``table`` has two parts: the targets of every source and day, each once however often its lines
    arrive, and the alerts. A micro-batch adds its new targets, and counts again only the buckets
    they are in. Late lines count for their own day, and any order of files gives the same alerts.
    """
    key = ["src_ip", "day", "dst_ip", "dst_port"]
    span = [F.min("first_denied_at").alias("first_denied_at"), F.max("last_denied_at").alias("last_denied_at")]
    days = F.datediff("day", F.lit("1970-01-01").cast("date"))
    bucket = days * SOURCE_BUCKETS_PER_DAY + F.pmod(F.xxhash64("src_ip"), F.lit(SOURCE_BUCKETS_PER_DAY))
    denied = _denied_flows_stream(spark, landing).where(F.col("ts").isNotNull() & F.col("dst_port").isNotNull())
    denied = denied.select(
        "src_ip", F.col("log_date").alias("day"), "dst_ip", "dst_port", F.col("ts").alias("first_denied_at"), F.col("ts").alias("last_denied_at")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        label = batch_label(batch_id)
        changes = batch.groupBy(*key).agg(*span).persist()
        try:
            targets = merge_changes(
                changes, f"{table}/targets", bucket, label, lambda old, new: old.unionByName(new).groupBy(*key).agg(*span)
            )
            alerts = targets.groupBy("src_ip", "day").agg(F.count(F.lit(1)).alias("denied_targets"), *span)
            merge_changes(
                alerts.where(F.col("denied_targets") >= min_targets), f"{table}/alerts", bucket, label, replace_by_key("src_ip", "day")
            )
        finally:
            changes.unpersist()

    writer = denied.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def read_scan_alerts(spark: SparkSession, table: str) -> DataFrame:
    """The current alerts, one row per source and day."""
    return read_keyed(spark, f"{table}/alerts", ALERTS_SCHEMA)
