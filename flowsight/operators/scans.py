"""Sources that scan: how many hosts and ports they touch, and what was refused to them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsight.schema import DENY, PERMIT


def source_destination_fanout(flows: DataFrame) -> DataFrame:
    """Distinct destination addresses and ports, and flows, per source and UTC day of the event time."""
    timed = flows.where("src_ip IS NOT NULL AND ts IS NOT NULL")
    return timed.groupBy("src_ip", F.to_date("ts").alias("day")).agg(
        F.count_distinct("dst_ip").alias("distinct_dst_ips"),
        F.count_distinct("dst_port").alias("distinct_dst_ports"),
        F.count(F.lit(1)).alias("flows"),
    )


def suspected_scanners(flows: DataFrame, min_targets: int = 10) -> DataFrame:
    """Sources with more than half of their flows denied, on at least ``min_targets`` distinct targets.

    A target is a destination address and port. Flows are first counted per source and target, so
    that a scanner's many targets spread over all tasks.
    """
    per_target = flows.where("src_ip IS NOT NULL").groupBy("src_ip", "dst_ip", "dst_port").agg(
        F.count(F.lit(1)).alias("flows"),
        F.count_if(F.col("action") == DENY).alias("denies"),
        F.count_if(F.col("action") == PERMIT).alias("permits"),
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
    )
    target = F.col("dst_ip").isNotNull() & F.col("dst_port").isNotNull()
    sources = per_target.groupBy("src_ip").agg(
        F.sum("flows").alias("flows"),
        F.sum("denies").alias("denies"),
        F.count_if(target & (F.col("denies") > 0)).alias("denied_targets"),
        F.count_if(target & (F.col("permits") > 0)).alias("permitted_targets"),
        F.count_distinct("dst_ip").alias("distinct_dst_ips"),
        F.count_distinct("dst_port").alias("distinct_dst_ports"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    return sources.where((2 * F.col("denies") > F.col("flows")) & (F.col("denied_targets") >= min_targets))
