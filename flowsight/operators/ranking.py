"""Top-k rankings.

*Top rows* ranks the rows of a table by a measure; *top values* counts rows per
value of a column and ranks the values. Both order by the measure descending and
break ties by the key ascending, then keep ``n``. Spark plans the ordered limit as
a per-partition top-k (``TakeOrderedAndProject``), never a global sort, and the
rank is numbered on the ``n`` surviving rows only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsight.functions.addresses import HOME_NETWORKS, in_networks


def _ranked(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    top = df.orderBy(*order).limit(n)
    # At most n rows remain, so one unpartitioned window is cheap.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def top_rows(
    df: DataFrame, measure: str, n: int, key: str = "src_ip", columns: Sequence[str] | None = None
) -> DataFrame:
    """The ``n`` rows with the largest ``measure``, ties by ``key``; rank first, then columns."""
    order = [F.col(measure).desc(), F.col(key).asc()]
    keep = list(columns) if columns is not None else [key, measure]
    return _ranked(df, order, n).select("rank", *keep)


def top_values(df: DataFrame, column: str, n: int, count_name: str = "flows") -> DataFrame:
    """The ``n`` commonest non-null values of ``column``: rank, value and row count."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias(count_name))
    order = [F.col(count_name).desc(), F.col(column).asc()]
    return _ranked(counts, order, n).select("rank", column, count_name)


def top_values_per_group(
    df: DataFrame, group: str, column: str, n: int, count_name: str = "flows"
) -> DataFrame:
    """Per ``group``, the ``n`` commonest non-null values of ``column``.

    Counting first bounds each group by its number of distinct values; the
    ``row_number() <= n`` filter lets Spark keep only the top ``n`` per group before
    the window's shuffle.
    """
    counts = (
        df.where(F.col(column).isNotNull())
        .groupBy(group, column)
        .agg(F.count(F.lit(1)).alias(count_name))
    )
    window = Window.partitionBy(group).orderBy(F.col(count_name).desc(), F.col(column).asc())
    return (
        counts.withColumn("rank", F.row_number().over(window))
        .where(F.col("rank") <= n)
        .select(group, "rank", column, count_name)
    )


def top_sources_by_flows(profile: DataFrame, n: int = 5) -> DataFrame:
    """Busiest sources by flows."""
    return top_rows(profile, "flows", n)


def top_sources_by_permits(profile: DataFrame, n: int = 5) -> DataFrame:
    """Sources with most permitted flows."""
    return top_rows(profile, "permits", n)


def top_sources_by_denies(profile: DataFrame, n: int = 5) -> DataFrame:
    """Most denied sources."""
    return top_rows(profile, "denies", n)


def top_sources_by_well_known(profile: DataFrame, n: int = 10) -> DataFrame:
    """Sources with most flows to well-known destination ports."""
    return top_rows(profile, "well_known_flows", n)


def top_network_sources(profile: DataFrame, cidrs: Sequence[str] = HOME_NETWORKS, n: int = 10) -> DataFrame:
    """Sources inside the given networks (the home networks by default) with most permits."""
    inside = profile.where(in_networks("src_ip", list(cidrs)))
    return top_rows(inside, "permits", n)


def top_well_known_permits(profile: DataFrame, n: int = 10) -> DataFrame:
    """The well-known ranking's counts without addresses: well-known flows and permits."""
    return top_rows(profile, "well_known_flows", n, columns=["well_known_flows", "permits"])
