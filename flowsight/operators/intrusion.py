"""How far an intruder could have come from a host, contact by contact."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsight.schema import PERMIT


def trace_spread(flows: DataFrame, origins: DataFrame, path: str) -> DataFrame:
    """(origin, host, reached_at, via): when each host could first be reached from each ``src_ip`` of ``origins``.

    Permitted flows are contacts. A host passes on what reached it by contacts at a later moment only. Every
    pass follows the contacts of hosts that the pass before reached, or reached earlier than known, and
    is written below ``path``, so the number of passes is that of hosts in the longest chain. After a host is
    reached only the next contact with each neighbour matters: within the same hour single contacts are
    looked at, for later hours the first of each hour, however busy the host is.

    Origins are followed in groups of 64, each a bit of a number: one contact carries all origins of a group
    that have reached its source by then, and is one row for them.
    """
    spark = flows.sparkSession

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    known = F.col("ts").isNotNull() & F.col("src_ip").isNotNull() & F.col("dst_ip").isNotNull()
    hour = lambda moment: F.date_trunc("hour", moment).cast("timestamp_ntz")
    permitted = flows.where((F.col("action") == PERMIT) & known & (F.col("src_ip") != F.col("dst_ip")))
    names = origins.select(F.col("src_ip").alias("origin")).where("origin is not null").distinct().withColumn("id", F.monotonically_increasing_id())
    names = written(names.selectExpr("origin", "shiftright(id, 6) as crew", "shiftleft(1L, cast(id & 63 as int)) as bit"), "origins")
    # Every origin is at home before the first contact, so nothing reaches it later.
    home = names.select("crew", F.col("origin").alias("host"), F.lit(None).cast(flows.schema["ts"].dataType).alias("ts"), F.lit(None).cast("string").alias("via"), F.col("bit").alias("bits"), F.lit(False).alias("fresh"))
    direct = permitted.join(names, F.col("src_ip") == F.col("origin")).groupBy("crew", "dst_ip", "origin", "bit").agg(F.min("ts").alias("ts"))
    reached = written(home.union(direct.select("crew", "dst_ip", "ts", "origin", "bit", F.lit(True))), "pass_0")

    # From here on only hosts that others contact can pass anything on.
    passing = permitted.join(permitted.select(F.col("dst_ip").alias("via")).distinct(), F.col("src_ip") == F.col("via"), "left_semi")
    contacts = written(passing.select(F.col("src_ip").alias("via"), F.col("dst_ip").alias("next"), "ts", hour("ts").alias("hour")).distinct(), "contacts")
    before = F.lag("hour").over(Window.partitionBy("via", "next").orderBy("hour")).alias("before")
    firsts = written(contacts.groupBy("via", "next", "hour").agg(F.min("ts").alias("ts")).select("*", before), "first_contacts")
    turn = 0
    while not (fresh := reached.where("fresh")).isEmpty():
        turn += 1
        fresh = fresh.select("crew", F.col("host").alias("via"), F.col("ts").alias("since"), hour("ts").alias("hour"), "bits")
        soon = fresh.join(contacts, ["via", "hour"]).where("ts > since").groupBy("crew", "next", "via", "since", "bits").agg(F.min("ts").alias("ts"))
        # A contact carries all that arrived in earlier hours, if anything did since the one before it.
        order = Window.partitionBy("crew", "via").orderBy("since_hour")
        arrived = fresh.groupBy("crew", "via", F.col("hour").alias("since_hour")).agg(F.bit_or("bits").alias("bits"))
        arrived = arrived.select("crew", "via", "since_hour", F.lead("since_hour").over(order).alias("until"), F.bit_or("bits").over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("bits"))
        carried = "hour > since_hour and (until is null or hour <= until) and (before is null or before <= since_hour)"
        later = arrived.join(firsts, "via").where(carried)
        both = reached.withColumn("fresh", F.lit(False))
        for step in (soon, later):
            both = both.union(step.select("crew", "next", "ts", "via", "bits", F.lit(True)))
        # Of each origin only the earliest arrival at a host stays, by the smallest source.
        arrivals = Window.partitionBy("crew", "host").orderBy("ts", "via", "fresh")
        there = F.coalesce(F.bit_or("bits").over(arrivals.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        reached = written(both.withColumn("bits", F.col("bits").bitwiseAND(F.bitwise_not(there))).where("bits != 0"), f"pass_{turn}")
    return reached.where("ts is not null").join(names, "crew").where("bits & bit != 0").select("origin", "host", F.col("ts").alias("reached_at"), "via")
