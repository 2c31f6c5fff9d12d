"""What happened when: episodes of denied traffic, and sources let through after a denial.

Rows are first reduced to one per source (or connection) and stretch of time, which each
task does for its own rows. What is put in order afterwards depends on how long the log runs, not on
how busy a source is, so a source with a large part of all flows is spread like any other.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsight.functions.addresses import HOME_NETWORKS, in_networks
from flowsight.functions.timestamps import minutes_since_1970
from flowsight.schema import ADMIN_PORTS, DENY, PERMIT

HOUR = 3_600_000_000  # microseconds


def _complete(*columns: str) -> Column:
    """True for rows without a null in any of the columns."""
    known = F.lit(True)
    for column in columns:
        known = known & F.col(column).isNotNull()
    return known


def _micros(ts: str) -> Column:
    return F.unix_micros(F.col(ts).cast("timestamp"))


def _moment(micros: str) -> Column:
    return F.timestamp_micros(micros).cast("timestamp_ntz")


def attack_episodes(flows: DataFrame, quiet_minutes: int = 30) -> DataFrame:
    """Each source's denied flows in episodes with more than ``quiet_minutes`` between them.

    Flows of one stretch of ``quiet_minutes`` are never further apart than that, so they belong together;
    only the first and last moment of each stretch decide which stretches join up.
    """
    denied = flows.where((F.col("action") == DENY) & F.col("ts").isNotNull() & F.col("src_ip").isNotNull())
    stretch = F.floor(minutes_since_1970(F.col("ts")) / quiet_minutes).alias("stretch")
    targets = denied.groupBy("src_ip", stretch, "dst_ip", "dst_port").agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), F.count(F.lit(1)).alias("denies")
    )
    stretches = targets.groupBy("src_ip", "stretch").agg(F.min("first").alias("opens"), F.max("last").alias("closes"))
    in_order = Window.partitionBy("src_ip").orderBy("stretch")
    before = F.lag("closes").over(in_order)
    starts = F.when(before.isNull() | (F.col("opens") > before + F.make_interval(mins=F.lit(quiet_minutes))), F.col("opens"))
    placed = stretches.withColumn("start", starts).select(
        "src_ip", "stretch", F.max("start").over(in_order).alias("started_at")
    )
    return (
        targets.join(placed, ["src_ip", "stretch"])
        .groupBy("src_ip", "started_at")
        .agg(
            F.max("last").alias("ended_at"),
            F.sum("denies").alias("denies"),
            F.count_distinct("dst_ip").alias("distinct_dst_ips"),
            F.count_distinct("dst_port").alias("distinct_dst_ports"),
        )
    )


def denied_then_permitted(flows: DataFrame) -> DataFrame:
    """Sources first denied on a service (address and port) and permitted there at a later moment.

    Each hour of a connection is summed up alone: its first denial, first permission, and first permission
    after its own first denial. Put in order, the hours give the answer: in the hour of
    the very first denial the last of these counts, in later hours any permission.
    """
    connection = ["src_ip", "dst_ip", "dst_port"]
    hour, all_hours = Window.partitionBy(*connection, "hour"), Window.partitionBy(*connection)
    denied, permitted = F.when(F.col("denied"), F.col("ts")), F.when(~F.col("denied"), F.col("ts"))
    later = F.when(F.col("ts") > F.col("denial"), permitted)
    events = (
        flows.where(_complete("ts", *connection) & F.col("action").isin(DENY, PERMIT))
        .select(*connection, "ts", "rule_id", (F.col("action") == DENY).alias("denied"), F.date_trunc("hour", "ts").cast("timestamp_ntz").alias("hour"))
        .withColumns({"denial": F.min(denied).over(hour), "permission": F.min(permitted).over(hour)})
        .withColumn("later_permission", F.min(later).over(hour))
    )
    hours = events.groupBy(*connection, "hour").agg(
        F.min("denial").alias("denial"),
        F.count_if("denied").alias("denials"),
        *[
            field
            for name in ("permission", "later_permission")
            for field in (
                F.min(name).alias(name),
                F.count_if(F.col("denied") & (F.col("ts") < F.col(name))).alias(f"denials_before_{name}"),
                F.min(F.when(permitted == F.col(name), F.col("rule_id"))).alias(f"rule_of_{name}"),
            )
        ],
    )
    hours = hours.withColumn("first_denied_at", F.min("denial").over(all_hours))
    first_hour = F.col("denial") == F.col("first_denied_at")

    def valid(before: str) -> Column:
        return F.when(first_hour, F.col(f"{before}later_permission")).when(F.col("hour") > F.col("first_denied_at"), F.col(f"{before}permission"))

    hours = hours.withColumn("found", valid("")).withColumn("permitted_at", F.min("found").over(all_hours))
    last_hour = F.col("found") == F.col("permitted_at")
    return (
        hours.where("permitted_at IS NOT NULL AND hour <= permitted_at")
        .groupBy(*connection, "first_denied_at", "permitted_at")
        .agg(
            F.sum(F.when(last_hour, valid("denials_before_")).otherwise(F.col("denials"))).alias("denies_before"),
            F.min(F.when(last_hour, valid("rule_of_"))).alias("permitted_by"),
        )
    )


def rule_conflicts(flows: DataFrame) -> DataFrame:
    """Pairs of a rule that permitted and one that denied the same kind of connection, with the number of such connections.

    Connections with the same sets of rules are counted together before the sets are paired, so the
    pairs made depend on how differently rules are used and not on the number of connections.
    """
    connection = ["src_ip", "dst_ip", "protocol", "dst_port"]
    rules = lambda action: F.sort_array(F.collect_set(F.when(F.col("action") == action, F.col("rule_id"))))
    sets = flows.where(_complete(*connection, "rule_id") & F.col("action").isin(DENY, PERMIT)).groupBy(*connection).agg(rules(PERMIT).alias("permits"), rules(DENY).alias("denies"))
    alike = sets.where((F.size("permits") > 0) & (F.size("denies") > 0)).groupBy("permits", "denies").agg(F.count(F.lit(1)).alias("n"))
    pairs = alike.select(F.explode("permits").alias("permit_rule"), "denies", "n").select("permit_rule", F.explode("denies").alias("deny_rule"), "n")
    return pairs.groupBy("permit_rule", "deny_rule").agg(F.sum("n").alias("connections"))


def exposed_services(flows: DataFrame, networks: Iterable[str] = HOME_NETWORKS) -> DataFrame:
    """Services (address, protocol, port) inside ``networks`` that sources from outside were let through to."""
    inside = lambda column: F.coalesce(in_networks(column, list(networks)), F.lit(False))
    reached = flows.where(
        (F.col("action") == PERMIT) & F.col("src_ip").isNotNull() & ~inside("src_ip") & inside("dst_ip") & F.col("protocol").isNotNull() & F.col("dst_port").isNotNull()
    )
    service = ["dst_ip", "protocol", "dst_port"]
    per_source = reached.groupBy(*service, "src_ip").agg(F.count(F.lit(1)).alias("flows"))
    return per_source.groupBy(*service).agg(
        F.sum("flows").alias("flows"), F.count(F.lit(1)).alias("outside_sources")
    ).withColumn("admin_port", F.col("dst_port").isin(*ADMIN_PORTS))


def denial_surges(flows: DataFrame, least: int = 10) -> DataFrame:
    """Days on which a source was denied ``least`` times or more, and beyond its mean of the seven days before
    by over three standard deviations. Days without denials count as 0; the log's first week is not judged.

    The comparison is made in whole numbers, so a day exactly on the limit is never reported.
    """
    first_day = flows.agg(F.min(F.to_date("ts")).alias("day")).first().day
    denied = flows.where((F.col("action") == DENY) & F.col("ts").isNotNull() & F.col("src_ip").isNotNull())
    days = denied.groupBy("src_ip", F.to_date("ts").alias("day")).agg(F.count(F.lit(1)).alias("denies"))
    week = Window.partitionBy("src_ip").orderBy(F.datediff("day", F.lit("1970-01-01").cast("date"))).rangeBetween(-7, -1)
    total = F.coalesce(F.sum("denies").over(week), F.lit(0))
    squares = F.coalesce(F.sum(F.col("denies") * F.col("denies")).over(week), F.lit(0))
    known = days.withColumns({"total": total, "scatter": 7 * squares - total * total})
    above = 7 * F.col("denies") - F.col("total")
    surges = known.where((F.col("denies") >= least) & (above > 0) & (above * above > 9 * F.col("scatter")))
    judged = surges.where(F.datediff("day", F.lit(first_day).cast("date")) >= 7)
    return judged.select("src_ip", "day", "denies", (F.col("total") / 7).alias("usual"), (F.sqrt("scatter") / 7).alias("spread"))


def find_beacons(flows: DataFrame, least: int = 10) -> DataFrame:
    """Connections (source, address, port) permitted at ``least`` moments or more, with how regularly they return.

    ``usual_gap`` is the median time between neighbouring moments; a gap within a tenth of it is regular. Moments are put
    in order hour by hour, and the median is first looked for by whole seconds and then inside
    one second, so that no step needs a busy connection in one piece.
    """
    connection = ["src_ip", "dst_ip", "dst_port"]
    permitted = flows.where((F.col("action") == PERMIT) & _complete("ts", *connection))
    moments = permitted.select(*connection, _micros("ts").alias("at")).distinct().withColumn("hour", F.floor(F.col("at") / HOUR))
    hours = moments.groupBy(*connection, "hour").agg(F.min("at").alias("opens"), F.max("at").alias("closes"), F.count(F.lit(1)).alias("n"))
    whole, in_order = Window.partitionBy(*connection), Window.partitionBy(*connection).orderBy("hour")
    hours = hours.select(
        *connection,
        "hour",
        F.lag("closes").over(in_order).alias("before"),
        F.sum("n").over(whole).alias("contacts"),
        F.min("opens").over(whole).alias("first"),
        F.max("closes").over(whole).alias("last"),
    ).where(F.col("contacts") >= least)
    facts = [*connection, "contacts", "first", "last"]
    previous = F.coalesce(F.lag("at").over(Window.partitionBy(*connection, "hour").orderBy("at")), "before")
    gaps = moments.join(hours, [*connection, "hour"]).select(*facts, (F.col("at") - previous).alias("gap")).where("gap IS NOT NULL")
    gaps = gaps.groupBy(*facts, "gap", F.floor(F.col("gap") / 1_000_000).alias("second")).agg(F.count(F.lit(1)).alias("n"))

    middle = F.floor(F.col("contacts") / 2)  # of an even number of gaps the shorter middle one
    seconds = gaps.groupBy(*connection, "contacts", "second").agg(F.sum("n").alias("n"))
    seconds = seconds.withColumn("reach", F.sum("n").over(Window.partitionBy(*connection).orderBy("second")))
    half = seconds.where((F.col("reach") >= middle) & (F.col("reach") - F.col("n") < middle)).select(*connection, "second", (F.col("reach") - F.col("n")).alias("shorter"))
    reach = F.col("shorter") + F.sum("n").over(Window.partitionBy(*connection, "second").orderBy("gap"))
    usual = gaps.join(half, [*connection, "second"]).withColumn("reach", reach).where(F.col("reach") >= middle).groupBy(*connection).agg(F.min("gap").alias("usual"))

    regular = F.when(10 * F.abs(F.col("gap") - F.col("usual")) <= F.col("usual"), F.col("n")).otherwise(0)
    return (
        gaps.join(usual, connection)
        .groupBy(*facts, "usual")
        .agg(F.sum(regular).alias("regular_gaps"))
        .select(*connection, "contacts", _moment("first").alias("first_seen"), _moment("last").alias("last_seen"), (F.col("usual") / 1_000_000).alias("usual_gap"), "regular_gaps")
    )


def peak_attack_hours(flows: DataFrame) -> DataFrame:
    """For each destination the 60 minutes, from one of its denials on, in which most different sources were denied.

    A denial puts its source into every hour that begins up to 60 minutes before it, but not before the source's
    previous denial there. So each denial opens and closes one stretch of such begins, and a running sum of
    openings and closings counts the sources of every hour without comparing denials with each other. The sum runs inside
    clock hours, on top of the totals of the hours before, which spreads a busy destination over many tasks.
    """
    denied = flows.where((F.col("action") == DENY) & _complete("ts", "src_ip", "dst_ip")).select("dst_ip", "src_ip", "dst_port", _micros("ts").alias("at"))
    clock_hour = lambda column: F.floor(F.col(column) / HOUR)
    # A previous denial less than an hour ago lies in the same clock hour or the one before.
    own = clock_hour("at")
    seen = denied.select("dst_ip", "src_ip", "at").distinct().select("*", F.explode(F.array(own, own + 1)).alias("hour"))
    previous = F.lag("at").over(Window.partitionBy("dst_ip", "src_ip", "hour").orderBy("at"))
    seen = seen.withColumn("opens", F.greatest(previous, F.col("at") - HOUR)).where(F.col("hour") == own)

    change = lambda at, n: F.struct(F.col(at).alias("at"), F.lit(n).alias("n"))
    changes = seen.select("dst_ip", F.explode(F.array(change("opens", 1), change("at", -1))).alias("c"))
    changes = changes.groupBy("dst_ip", "c.at").agg(F.sum("c.n").alias("n"), F.min("c.n").alias("least")).withColumn("hour", clock_hour("at"))
    before = lambda *keys: Window.partitionBy("dst_ip", *keys[:-1]).orderBy(keys[-1]).rowsBetween(Window.unboundedPreceding, -1)
    totals = changes.groupBy("dst_ip", "hour").agg(F.sum("n").alias("total"))
    totals = totals.select("dst_ip", "hour", F.coalesce(F.sum("total").over(before("hour")), F.lit(0)).alias("so_far"))
    running = F.coalesce(F.sum("n").over(before("hour", "at")), F.lit(0))
    begins = changes.withColumn("running", running).where("least < 0").join(totals, ["dst_ip", "hour"])
    best = F.max(F.struct((F.col("so_far") + F.col("running")).alias("sources"), (-F.col("at")).alias("earliest")))
    peaks = begins.groupBy("dst_ip").agg(best.alias("best")).select("dst_ip", "best.sources", (-F.col("best.earliest")).alias("peak"))

    near = peaks.select("*", F.explode(F.array(clock_hour("peak"), clock_hour("peak") + 1)).alias("hour"))
    inside = denied.withColumn("hour", own).join(near, ["dst_ip", "hour"]).where((F.col("at") >= F.col("peak")) & (F.col("at") < F.col("peak") + HOUR))
    return (
        inside.groupBy("dst_ip", "peak", "sources")
        .agg(F.count(F.lit(1)).alias("denies"), F.count_distinct("dst_port").alias("distinct_dst_ports"))
        .select("dst_ip", _moment("peak").alias("peak_at"), "sources", "denies", "distinct_dst_ports")
    )
