"""Traffic reports over the flow rows: protocol mix and top addresses and ports.

Each report is a *top values* ranking (see ``ranking``) over a filtered view of
the flows, so it costs one scan with partial aggregation and a per-partition top-k.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsight.operators.filters import filter_admin_ports
from flowsight.operators.ranking import top_values
from flowsight.schema import ADMIN_PORTS, DENY, PERMIT


def protocol_distribution(logs: DataFrame) -> DataFrame:
    """Per non-null protocol (exact text): all flows, denied flows and permitted flows."""
    return (
        logs.where(F.col("protocol").isNotNull())
        .groupBy("protocol")
        .agg(
            F.count(F.lit(1)).alias("flows"),
            F.count_if(F.col("action") == DENY).alias("denied"),
            F.count_if(F.col("action") == PERMIT).alias("permitted"),
        )
    )


def top_destinations(logs: DataFrame, n: int = 5) -> DataFrame:
    """Commonest destination addresses."""
    return top_values(logs, "dst_ip", n)


def top_talkers(logs: DataFrame, n: int = 5) -> DataFrame:
    """Commonest source addresses, counted from flows."""
    return top_values(logs, "src_ip", n)


def top_permitted_ports(logs: DataFrame, n: int = 5) -> DataFrame:
    """Commonest destination ports among permitted flows."""
    return top_values(logs.where(F.col("action") == PERMIT), "dst_port", n)


def top_denied_ports(logs: DataFrame, n: int = 5) -> DataFrame:
    """Commonest destination ports among denied flows."""
    return top_values(logs.where(F.col("action") == DENY), "dst_port", n)


def top_admin_sources(logs: DataFrame, n: int = 5, ports: Iterable[int] = ADMIN_PORTS) -> DataFrame:
    """Sources with most permitted flows to administration ports."""
    return top_values(filter_admin_ports(logs, ports).where(F.col("action") == PERMIT), "src_ip", n)


def top_admin_targets(logs: DataFrame, n: int = 5, ports: Iterable[int] = ADMIN_PORTS) -> DataFrame:
    """Destinations with most flows of any action to administration ports."""
    return top_values(filter_admin_ports(logs, ports), "dst_ip", n)


def traffic_report(logs: DataFrame, n: int = 5, ports: Iterable[int] = ADMIN_PORTS) -> DataFrame:
    """The nine traffic reports as long rows (report, rank, item, flows).

    Each flow is unpivoted into one (report, item) row per report it counts in,
    rows are counted per (report, item) with map-side partial aggregation, and one
    window ranks each report: by count descending, then item ascending (ports
    numerically). Protocol reports keep every protocol with a non-zero count;
    the others keep the top ``n``, which Spark enforces per task before shuffling.
    """
    action = F.col("action")
    admin = F.col("dst_port").isin(list(ports))
    reports = [
        ("protocol_all", "protocol", None),
        ("protocol_denied", "protocol", action == DENY),
        ("protocol_permitted", "protocol", action == PERMIT),
        ("destinations", "dst_ip", None),
        ("talkers", "src_ip", None),
        ("permitted_ports", "dst_port", action == PERMIT),
        ("denied_ports", "dst_port", action == DENY),
        ("admin_sources", "src_ip", (action == PERMIT) & admin),
        ("admin_targets", "dst_ip", admin),
    ]
    entries = []
    for report, column, only in reports:
        keep = F.col(column).isNotNull() if only is None else (F.col(column).isNotNull() & F.coalesce(only, F.lit(False)))
        is_port = column.endswith("_port")
        entries.append(
            F.when(
                keep,
                F.struct(
                    F.lit(report).alias("report"),
                    F.col(column).cast("string").alias("item"),
                    (F.col(column) if is_port else F.lit(None)).cast("int").alias("port"),
                ),
            )
        )
    counted = (
        logs.select(F.explode(F.array(*entries)).alias("e"))
        .where(F.col("e").isNotNull())
        .groupBy("e.report", "e.item", "e.port")
        .agg(F.count(F.lit(1)).alias("flows"))
    )
    window = Window.partitionBy("report").orderBy(F.col("flows").desc(), F.col("port").asc(), F.col("item").asc())
    is_protocol = F.col("report").startswith("protocol_")
    # Protocol reports are short and kept whole; the others keep their top n, a
    # limit Spark applies in each task before the window's shuffle.
    protocols = counted.where(is_protocol).withColumn("rank", F.row_number().over(window))
    tops = counted.where(~is_protocol).withColumn("rank", F.row_number().over(window)).where(F.col("rank") <= n)
    return protocols.unionByName(tops).select("report", F.col("rank").cast("int"), "item", F.col("flows").cast("bigint"))


def rule_usage(logs: DataFrame) -> DataFrame:
    """Per non-null firewall rule: flows, permitted and denied flows, and distinct sources.

    Shows which rules carry the traffic and which rules block whom. The distinct
    source count aggregates on (rule, source) first, so a busy rule is spread over
    many reducers.
    """
    return (
        logs.where(F.col("rule_id").isNotNull())
        .groupBy("rule_id")
        .agg(
            F.count(F.lit(1)).alias("flows"),
            F.count_if(F.col("action") == PERMIT).alias("permits"),
            F.count_if(F.col("action") == DENY).alias("denies"),
            F.count_distinct("src_ip").alias("sources"),
        )
    )


def daily_top_denied(logs: DataFrame, n: int = 5) -> DataFrame:
    """Per UTC day, the ``n`` sources with most denied flows (ties by address).

    Counting per (day, source) first bounds each day by its number of sources,
    and the ``rank <= n`` filter is applied per task before the window's shuffle.
    """
    counts = (
        logs.where((F.col("action") == DENY) & F.col("src_ip").isNotNull() & F.col("ts").isNotNull())
        .groupBy(F.to_date("ts").alias("day"), "src_ip")
        .agg(F.count(F.lit(1)).alias("denies"))
    )
    window = Window.partitionBy("day").orderBy(F.col("denies").desc(), F.col("src_ip").asc())
    ranked = counts.withColumn("rank", F.row_number().over(window)).where(F.col("rank") <= n)
    return ranked.select("day", F.col("rank").cast("int"), "src_ip", "denies")


def interface_daily_traffic(logs: DataFrame) -> DataFrame:
    """Per inbound interface (exact text) and UTC day: flows, permitted and denied flows.

    Rows without an interface or a time are left out. One aggregation with
    map-side partial counts; the result has one row per interface and day.
    """
    return (
        logs.where(F.col("in_interface").isNotNull() & F.col("ts").isNotNull())
        .groupBy("in_interface", F.to_date("ts").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("flows"),
            F.count_if(F.col("action") == PERMIT).alias("permits"),
            F.count_if(F.col("action") == DENY).alias("denies"),
        )
    )


def hourly_denies(logs: DataFrame) -> DataFrame:
    """Denied flows per source and UTC hour (hours without denies are absent).

    The daily series at a finer grain, to see bursts. One aggregation keyed by
    (source, hour); partial counts keep a busy source to one row per task and hour.
    """
    return (
        logs.where((F.col("action") == DENY) & F.col("src_ip").isNotNull() & F.col("ts").isNotNull())
        .groupBy("src_ip", F.date_trunc("hour", F.col("ts")).cast("timestamp_ntz").alias("hour"))
        .agg(F.count(F.lit(1)).alias("denies"))
    )


def new_sources_per_day(logs: DataFrame) -> DataFrame:
    """Each source on the UTC day it was first seen, with that day's flows and denies.

    Counting per (source, day) first bounds each source by its number of days;
    the first day is picked with a ``row_number() = 1`` filter that Spark applies
    in each task before the window's shuffle.
    """
    per_day = (
        logs.where(F.col("src_ip").isNotNull() & F.col("ts").isNotNull())
        .groupBy("src_ip", F.to_date("ts").alias("day"))
        .agg(F.count(F.lit(1)).alias("flows"), F.count_if(F.col("action") == DENY).alias("denies"))
    )
    first = Window.partitionBy("src_ip").orderBy(F.col("day").asc())
    return (
        per_day.withColumn("_n", F.row_number().over(first))
        .where(F.col("_n") == 1)
        .select("day", "src_ip", "flows", "denies")
    )
