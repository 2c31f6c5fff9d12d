"""Lists of addresses to hand out: networks to block, and pseudonyms for sharing the log."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsight.functions.addresses import HOME_NETWORKS, in_networks, ipv4_key, ipv6_key, is_ipv4, is_ipv6
from flowsight.schema import DENY, FLOW_COLUMNS


def attacking_sources(flows: DataFrame, targets: int = 10) -> DataFrame:
    """(src_ip, denies, attacker) of every source.

    An attacker has most of its flows denied, on ``targets`` different pairs of address and port or more.
    """
    denied = F.col("action") == DENY
    pairs = flows.where("src_ip IS NOT NULL").groupBy("src_ip", "dst_ip", "dst_port").agg(F.count(F.lit(1)).alias("flows"), F.count_if(denied).alias("denies"))
    target = (F.col("denies") > 0) & F.col("dst_ip").isNotNull() & F.col("dst_port").isNotNull()
    sources = pairs.groupBy("src_ip").agg(F.sum("flows").alias("flows"), F.sum("denies").alias("denies"), F.count_if(target).alias("targets"))
    return sources.select("src_ip", "denies", ((2 * F.col("denies") > F.col("flows")) & (F.col("targets") >= targets)).alias("attacker"))


def blocklist(flows: DataFrame, home: Iterable[str] = HOME_NETWORKS) -> DataFrame:
    """(network, attackers, denies): the fewest networks that cover all attackers outside ``home`` and no other source.

    An IPv4 attacker gets the widest network, /24 at most, without a harmless source. Only the at most 256 sources of
    its own /24 decide that: the harmless one that shares most leading bits with it. IPv6 attackers stand alone.
    """
    sources = attacking_sources(flows)
    last = F.substring_index("src_ip", ".", -1).cast("int")
    v4 = sources.where(is_ipv4("src_ip")).select("*", F.substring_index("src_ip", ".", 3).alias("block"), last.alias("last"))
    harmless = F.collect_set(F.when(~F.col("attacker"), F.col("last"))).over(Window.partitionBy("block"))
    nearest = F.array_min(F.transform("harmless", lambda other: other.bitwiseXOR(F.col("last"))))
    # Bits of the last octet that may vary inside the network.
    free = F.coalesce(F.length(F.bin(nearest)) - 1, F.lit(8))
    lowest = F.col("last") - F.col("last") % F.pow(F.lit(2), "free").cast("int")
    v4 = v4.withColumn("harmless", harmless).where(F.col("attacker") & ~in_networks("src_ip", home)).withColumn("free", free)
    v4 = v4.select(F.concat("block", F.lit("."), lowest, F.lit("/"), 32 - F.col("free")).alias("network"), "denies")
    v6 = sources.where(F.col("attacker") & is_ipv6("src_ip") & ~in_networks("src_ip", home)).select(F.concat("src_ip", F.lit("/128")).alias("network"), "denies")
    return v4.union(v6).groupBy("network").agg(F.count(F.lit(1)).alias("attackers"), F.sum("denies").alias("denies"))


def write_blocklist(flows: DataFrame, path: str) -> DataFrame:
    """Write the blocklist as a table (``path``/table) and, one network a line, as text (``path``/list); return the table."""
    blocklist(flows).write.parquet(f"{path}/table")
    table = flows.sparkSession.read.parquet(f"{path}/table")
    table.select("network").sort("network").write.text(f"{path}/list")
    return table


def _pseudonym_bits(key: Column, family: str, secret: Column) -> Column:
    """The address's bits, each turned over or not as a keyed hash of all bits before it says.

    Addresses that agree in their first n bits have the same hashes up to there, so their pseudonyms
    agree in exactly as many.
    """
    bits = F.array_join(F.transform(F.split(key, "(?!$)"), lambda digit: F.lpad(F.conv(digit, 16, 2), 4, "0")), "")
    turned = lambda n: F.sha2(F.concat(secret, F.lit(family), F.substr(bits, F.lit(1), n - 1)), 256) < "8"
    bit = lambda n: F.when(turned(n), F.translate(F.substr(bits, n, F.lit(1)), "01", "10")).otherwise(F.substr(bits, n, F.lit(1)))
    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(bits)), bit), "")


def _groups(bits: Column, size: int, count: int, base: int, separator: str) -> Column:
    return F.concat_ws(separator, *(F.lower(F.conv(F.substring(bits, 1 + size * i, size), 2, base)) for i in range(count)))


def pseudonyms(flows: DataFrame, secret: str) -> DataFrame:
    """(address, pseudonym) of every address text in ``flows``.

    Neighbouring addresses get neighbouring pseudonyms of their own kind; text that is no address gets a name.
    Equal secrets give equal pseudonyms on any log.
    """
    every = flows.select(F.explode(F.array("src_ip", "dst_ip")).alias("address")).where("address IS NOT NULL").distinct()
    key = F.sha2(F.lit(secret), 256)
    v4 = every.where(is_ipv4("address")).withColumn("bits", _pseudonym_bits(ipv4_key("address"), "4", key))
    v6 = every.where(is_ipv6("address")).withColumn("bits", _pseudonym_bits(ipv6_key("address"), "6", key))
    others = every.where(~is_ipv4("address") & ~is_ipv6("address"))
    return (
        v4.select("address", _groups(F.col("bits"), 8, 4, 10, ".").alias("pseudonym"))
        .union(v6.select("address", _groups(F.col("bits"), 16, 8, 16, ":")))
        .union(others.select("address", F.concat(F.lit("name-"), F.sha2(F.concat(key, F.lit("name"), "address"), 256))))
    )


def write_shared_log(flows: DataFrame, path: str, secret: str) -> DataFrame:
    """Write ``flows`` with pseudonyms and without ``log_id`` as a day-partitioned store (``path``/flows).

    Returns the key table, which is kept apart in ``path``/key and must not be shared.
    """
    pseudonyms(flows, secret).write.parquet(f"{path}/key")
    key = flows.sparkSession.read.parquet(f"{path}/key")
    shared = flows
    for column in ("src_ip", "dst_ip"):
        names = key.select(F.col("address").alias(column), F.col("pseudonym").alias(f"new_{column}"))
        shared = shared.join(names, column, "left").drop(column).withColumnRenamed(f"new_{column}", column)
    shared.select(*(c for c in FLOW_COLUMNS if c != "log_id")).write.partitionBy("log_date").parquet(f"{path}/flows")
    return key
