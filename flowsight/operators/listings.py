"""Option lists and bounds shown beside the flows: distinct values, sorted ports and
addresses, and the first and last day of the log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsight.functions.addresses import address_order
from flowsight.operators.ordering import number_rows


def _stacked(df: DataFrame, columns: Sequence[str], value: str) -> DataFrame:
    """(field, value) rows for the non-null values of several columns, in one scan."""
    pairs = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias(value)) for c in columns])).alias("p")
    ).select("p.field", f"p.{value}")
    return pairs.where(F.col(value).isNotNull())


def distinct_values(df: DataFrame, columns: Sequence[str] = ("protocol", "action", "in_interface", "src_ip")) -> DataFrame:
    """Distinct non-null values of each column as (field, value); text kept exactly."""
    return _stacked(df, columns, "value").distinct()


def sorted_ports(df: DataFrame, columns: Sequence[str] = ("src_port", "dst_port")) -> DataFrame:
    """Distinct ports of each column in numeric order: (field, position, port)."""
    distinct = _stacked(df, columns, "port").distinct()
    numbered = number_rows(distinct, [F.col("port").asc()], partition_by=["field"])
    return numbered.select("field", F.col("position").cast("int"), "port")


def sorted_addresses(df: DataFrame, columns: Sequence[str] = ("src_ip", "dst_ip")) -> DataFrame:
    """Distinct addresses of each column in address order: (field, position, address).

    Valid IPv4 first by value, then valid IPv6 by 128-bit value, then other text
    by code point, so 10.0.0.2 precedes 10.0.0.10.
    """
    distinct = _stacked(df, columns, "address").distinct().withColumn("_key", address_order("address"))
    numbered = number_rows(distinct, [F.col("_key").asc()], partition_by=["field"])
    return numbered.select("field", F.col("position").cast("int"), "address")


def time_bounds(logs: DataFrame) -> DataFrame:
    """First and last UTC day with a timed flow and the days between, both ends counted."""
    bounds = logs.where(F.col("ts").isNotNull()).agg(
        F.min(F.to_date("ts")).alias("first_day"), F.max(F.to_date("ts")).alias("last_day")
    )
    return bounds.withColumn("days", (F.datediff("last_day", "first_day") + 1).cast("int"))
