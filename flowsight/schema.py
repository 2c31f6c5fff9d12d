"""Column names and schemas shared by the flow-log jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# The ten fields of a firewall log line, in line order.
LINE_FIELDS = (
    "ts",
    "src_ip",
    "dst_ip",
    "protocol",
    "src_port",
    "dst_port",
    "rule_id",
    "action",
    "in_interface",
    "out_interface",
)

# Stored flow: a hash id, the ten fields and the UTC day used for partitioning.
FLOW_COLUMNS = ("log_id",) + LINE_FIELDS + ("log_date",)

FLOW_SCHEMA = T.StructType(
    [
        T.StructField("log_id", T.LongType(), False),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("src_ip", T.StringType()),
        T.StructField("dst_ip", T.StringType()),
        T.StructField("protocol", T.StringType()),
        T.StructField("src_port", T.IntegerType()),
        T.StructField("dst_port", T.IntegerType()),
        T.StructField("rule_id", T.IntegerType()),
        T.StructField("action", T.StringType()),
        T.StructField("in_interface", T.StringType()),
        T.StructField("out_interface", T.StringType()),
        T.StructField("log_date", T.DateType()),
    ]
)

# The explorer's view of a flow: no interfaces.
EXPLORER_COLUMNS = ("ts", "src_ip", "dst_ip", "protocol", "src_port", "dst_port", "rule_id", "action")

# The drill-down's view of a flow: the explorer's columns plus the inbound interface.
DRILLDOWN_COLUMNS = EXPLORER_COLUMNS + ("in_interface",)

# The ten per-source measures of the traffic profile, in output order.
PROFILE_MEASURES = (
    "flows",
    "permits",
    "permits_tcp",
    "permits_udp",
    "denies",
    "distinct_dst_ports",
    "distinct_src_ports",
    "well_known_flows",
    "registered_flows",
    "dynamic_flows",
)
PROFILE_COLUMNS = ("src_ip",) + PROFILE_MEASURES

# A raw log line as read from a rotated file.
LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("value", T.StringType(), False),
    ]
)

# Action and protocol words the reports count; matching is exact and case-sensitive.
PERMIT = "PERMIT"
DENY = "DENY"
TCP = "TCP"
UDP = "UDP"

# Administration ports watched by the traffic report: FTP, SSH, Telnet, MySQL, RDP.
ADMIN_PORTS = (21, 22, 23, 3306, 3389)

# Destination port classes, inclusive bounds.
PORT_CLASSES = {
    "well_known": (0, 1023),
    "registered": (1024, 49151),
    "dynamic": (49152, 65535),
}
