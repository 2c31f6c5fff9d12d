"""Per-source traffic profile: ten counts per source address over a flow log.

One grouping computes every measure. Plain counts are merged map-side before the
shuffle, so a source holding a large share of all rows costs one partial row per
input partition. Exact distinct port counts are planned by Spark as a two-level
aggregation on (source, port), which spreads a busy scanner's ports over many
reducers instead of building one huge set in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsight.schema import DENY, PERMIT, PORT_CLASSES, PROFILE_COLUMNS, TCP, UDP


def _port_class_tests(port_order: str) -> tuple[Column, Column, Column]:
    """Well-known, registered and dynamic tests on the destination port.

    ``numeric`` compares numbers. ``text`` compares the decimal text with the bound
    texts in code-point order, as a store that keeps ports as strings does: 22 is
    then registered, 80 dynamic, 10000 well-known and 10235 in no class.
    """
    wk_hi = PORT_CLASSES["well_known"][1]
    reg_lo, reg_hi = PORT_CLASSES["registered"]
    dyn_lo = PORT_CLASSES["dynamic"][0]
    if port_order == "numeric":
        port = F.col("dst_port")
        return port <= wk_hi, port.between(reg_lo, reg_hi), port >= dyn_lo
    if port_order == "text":
        port = F.col("dst_port").cast("string")
        return (
            port <= F.lit(str(wk_hi)),
            (port >= F.lit(str(reg_lo))) & (port <= F.lit(str(reg_hi))),
            port >= F.lit(str(dyn_lo)),
        )
    raise ValueError(f"port_order must be 'numeric' or 'text', not {port_order!r}")


def _distinct(column: str, distinct: str, rsd: float) -> Column:
    if distinct == "exact":
        return F.count_distinct(column)
    if distinct == "approx":
        # A sketch lists a short source's ports and takes its full size, 16 KB at 1 %, only for a scanner.
        return F.hll_sketch_estimate(F.hll_sketch_agg(column, max(4, math.ceil(2 * math.log2(1.04 / rsd)))))
    if distinct == "set":
        # Exact through a set of values; usable in streaming aggregations.
        return F.size(F.collect_set(column)).cast("bigint")
    raise ValueError(f"distinct must be 'exact', 'approx' or 'set', not {distinct!r}")


def profile_aggregates(port_order: str = "numeric", distinct: str = "exact", rsd: float = 0.01) -> list[Column]:
    """The ten measure expressions, for use in any ``groupBy(...).agg``.

    ``distinct`` chooses how distinct ports are counted: ``exact`` (count
    distinct), ``approx`` (HyperLogLog sketch with relative deviation ``rsd``) or
    ``set`` (size of the set of values, which streaming aggregations accept).
    """
    action = F.col("action")
    protocol = F.col("protocol")
    well_known, registered, dynamic = _port_class_tests(port_order)
    dst_ports = _distinct("dst_port", distinct, rsd)
    src_ports = _distinct("src_port", distinct, rsd)
    return [
        F.count(F.lit(1)).alias("flows"),
        F.count_if(action == PERMIT).alias("permits"),
        F.count_if((action == PERMIT) & (protocol == TCP)).alias("permits_tcp"),
        F.count_if((action == PERMIT) & (protocol == UDP)).alias("permits_udp"),
        F.count_if(action == DENY).alias("denies"),
        dst_ports.alias("distinct_dst_ports"),
        src_ports.alias("distinct_src_ports"),
        F.count_if(well_known).alias("well_known_flows"),
        F.count_if(registered).alias("registered_flows"),
        F.count_if(dynamic).alias("dynamic_flows"),
    ]


def source_profile(
    logs: DataFrame, port_order: str = "numeric", approx: bool = False, rsd: float = 0.01
) -> DataFrame:
    """One row per non-null source address with its ten traffic measures.

    Every row counts, repeats included; actions and protocols match exactly and
    case-sensitively; addresses are not normalised. ``port_order='text'`` compares
    port classes as strings; ``approx=True`` estimates the distinct port counts with
    HyperLogLog sketches (relative standard deviation ``rsd``).
    """
    return (
        logs.where(F.col("src_ip").isNotNull())
        .groupBy("src_ip")
        .agg(*profile_aggregates(port_order, "approx" if approx else "exact", rsd))
        .select(*PROFILE_COLUMNS)
    )


def source_action_counts(logs: DataFrame) -> DataFrame:
    """Flows, permits and denies per source."""
    return source_profile(logs).select("src_ip", "flows", "permits", "denies")


def source_protocol_permits(logs: DataFrame) -> DataFrame:
    """Permitted TCP and permitted UDP flows per source."""
    return source_profile(logs).select("src_ip", "permits_tcp", "permits_udp")


def source_distinct_ports(logs: DataFrame, approx: bool = False) -> DataFrame:
    """Distinct destination and source ports per source, over all actions."""
    return source_profile(logs, approx=approx).select("src_ip", "distinct_dst_ports", "distinct_src_ports")


def source_port_classes(logs: DataFrame, port_order: str = "numeric") -> DataFrame:
    """Flows per destination port class per source."""
    return source_profile(logs, port_order=port_order).select(
        "src_ip", "well_known_flows", "registered_flows", "dynamic_flows"
    )


def traffic_totals(profile: DataFrame) -> DataFrame:
    """Sums of flows, permits and denies over the profile rows; zeros when there are none."""
    return profile.agg(
        F.coalesce(F.sum("flows"), F.lit(0)).cast("bigint").alias("total_flows"),
        F.coalesce(F.sum("permits"), F.lit(0)).cast("bigint").alias("total_permits"),
        F.coalesce(F.sum("denies"), F.lit(0)).cast("bigint").alias("total_denies"),
    )


def max_permits(profile: DataFrame) -> DataFrame:
    """Largest permit count over the profile; null when it is empty."""
    return profile.agg(F.max("permits").cast("bigint").alias("max_permits"))
