"""Small hand-built flow tables with boundary ports, ties, case variants, IPv6 and nulls."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsight.schema import FLOW_SCHEMA

D = dt.datetime

EDGE = [
    (1, D(2025, 3, 1, 0, 0, 0), "10.70.0.2", "159.84.146.1", "TCP", 40000, 80, 1, "PERMIT"),
    (2, D(2025, 3, 1, 0, 0, 0), "10.70.0.2", "159.84.146.1", "TCP", 40000, 443, 1, "PERMIT"),
    (3, D(2025, 3, 1, 23, 59, 30), "10.70.0.2", "159.84.146.2", "UDP", 40001, 53, 2, "PERMIT"),
    (4, D(2025, 3, 3, 8, 0, 0), "10.70.0.2", "159.84.146.2", "TCP", 40002, 1023, 3, "DENY"),
    (5, D(2025, 3, 1, 9, 0, 0), "10.70.0.10", "159.84.146.10", "TCP", 50000, 1024, 3, "DENY"),
    (6, D(2025, 3, 2, 9, 0, 0), "10.70.0.10", "159.84.146.10", "ICMP", 50000, 10235, 4, "PERMIT"),
    (7, D(2025, 3, 2, 10, 0, 0), "9.9.9.9", "159.84.146.1", "TCP", 60000, 22, 5, "PERMIT"),
    (8, D(2025, 3, 2, 10, 0, 1), "9.9.9.9", "159.84.146.1", "TCP", 60001, 49151, 3, "DENY"),
    (9, D(2025, 3, 2, 10, 0, 2), "9.9.9.9", "159.84.146.1", "UDP", 60002, 49152, 3, "DROP"),
    (10, None, "2001:db8::1", "159.84.146.1", "tcp", None, None, 6, "permit"),
    (11, D(2025, 3, 2, 11, 0, 0), None, None, None, None, None, None, None),
]


def edge_flows(spark: SparkSession) -> DataFrame:
    """The edge rows as a flow table (interfaces eth0 and wan0 throughout)."""
    rows = [
        (i, ts, s, d, p, sp, dp, r, a, "eth0" if i != 11 else None, "wan0" if i != 11 else None, ts.date() if ts else None)
        for i, ts, s, d, p, sp, dp, r, a in EDGE
    ]
    return spark.createDataFrame(rows, FLOW_SCHEMA)


# Expected profile: src_ip, the ten measures, then the three classes compared as text.
EDGE_PROFILE = {
    "10.70.0.10": (2, 1, 0, 0, 1, 2, 1, 0, 2, 0, 0, 1, 0),
    "10.70.0.2": (4, 3, 2, 1, 1, 4, 3, 4, 0, 0, 1, 1, 2),
    "2001:db8::1": (1, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0),
    "9.9.9.9": (3, 1, 1, 0, 1, 3, 3, 1, 1, 1, 0, 2, 1),
}


def with_copies(df: DataFrame, times: int) -> DataFrame:
    """Each row repeated ``times`` times."""
    return df.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.lit(times)))).drop("_copy")
