"""Column expressions used by the flow-log operators."""

from flowsight.functions.addresses import (
    HOME_NETWORKS,
    address_order,
    in_networks,
    ipv4_key,
    ipv6_key,
    is_ip,
    is_ipv4,
    is_ipv6,
)
from flowsight.functions.numbers import round_half_even
from flowsight.functions.timestamps import is_iso_time, parse_iso_time

__all__ = [
    "HOME_NETWORKS",
    "address_order",
    "in_networks",
    "ipv4_key",
    "ipv6_key",
    "is_ip",
    "is_ipv4",
    "is_ipv6",
    "is_iso_time",
    "parse_iso_time",
    "round_half_even",
]
