"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsight.llm.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (columns a, b) that is not the smallest of its component.

    Each pass hangs the neighbours of every node under its smallest neighbour, first the larger
    ones, then the smaller ones, until only stars remain; long chains take a logarithmic number
    of passes. Smallest neighbours are aggregates, so a node may have any number of edges.
    """
    now = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "component_edges")
    seen = None
    while True:
        state = now.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state
        both = now.union(now.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        hung = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = hung.groupBy("a").agg(F.min("b").alias("m"))
        moved = hung.join(lowest, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        now = stored(moved.union(lowest).distinct(), "component_edges")
