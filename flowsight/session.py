"""Session settings and the shared folder where jobs keep their outputs."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_ROOT_CONF = "spark.flowsight.outputDir"


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session zone to UTC: days of flows are UTC days."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def output_root(spark: SparkSession) -> str:
    """Shared folder for job outputs and intermediate tables.

    Uses ``spark.flowsight.outputDir`` when set, else the cluster's checkpoint folder
    (``spark.checkpoint.dir`` or the one set on the SparkContext). In local mode, where
    driver and executors share one disk, a new temporary folder serves when none is set;
    on a cluster a shared folder must be named.
    """
    for key in (OUTPUT_ROOT_CONF, "spark.checkpoint.dir"):
        value = spark.conf.get(key, None)
        if value:
            return value.rstrip("/")
    context = spark.sparkContext
    if not context.getCheckpointDir():
        if not re.match(r"local(\[|$)", context.master):
            raise ValueError(f"name a shared folder in spark.checkpoint.dir or {OUTPUT_ROOT_CONF}")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="flowsight-"))
    return context.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared output root."""
    return f"{output_root(spark)}/flowsight/{job}/{uuid.uuid4().hex}"


def spread(df: DataFrame, *columns: str) -> DataFrame:
    """Spread a DataFrame read as fewer partitions than the cluster has cores.

    CPU-heavy per-row work (parsing, matching many searches) on a small input
    that fits in one or two file splits would otherwise run on one or two cores.
    Inputs with enough partitions, as every large input has, are returned as
    they are, so no shuffle is added at scale.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target, *columns)
