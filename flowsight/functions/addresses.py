"""Address validation, ordering keys and network membership as Spark column expressions.

Spark has no IP type, so addresses stay strings and these helpers derive what the
analyses need from them, entirely with built-in functions (no Python UDF):

* ``ipv4_key`` / ``ipv6_key`` turn valid text into fixed-width lower-case hex
  (8 or 32 digits), so that string order equals numeric order;
* ``address_order`` gives a struct that sorts IPv4 first, then IPv6, then any
  other text, which is the order analysts expect in option lists;
* ``in_networks`` tests membership of CIDR blocks, each turned into a pair of
  keys once on the driver.
"""

from __future__ import annotations

import ipaddress
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# One decimal octet 0-255 written without leading zeros.
_OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
# IPv4 text (unanchored body, for use inside larger patterns).
IPV4_BODY = rf"{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}"
IPV4_PATTERN = rf"^{IPV4_BODY}\z"
# An IPv6 text whose last 32 bits are written as a dotted quad.
_IPV6_WITH_V4_TAIL = rf"^(.*:){_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}\z"


def _ipv6_body() -> str:
    """Regex of every valid IPv6 text: eight hex groups, one ``::`` standing for at
    least one zero group, and optionally a dotted quad as the last two groups.
    Unanchored, for use inside larger patterns."""
    h = "[0-9A-Fa-f]{1,4}"
    v4 = rf"{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}"

    def left(a: int) -> str:
        return "" if a == 0 else f"(?:{h}:){{{a - 1}}}{h}"

    forms = [f"(?:{h}:){{7}}{h}", f"(?:{h}:){{6}}{v4}"]
    for a in range(8):
        right = "" if a == 7 else f"(?:{h}(?::{h}){{0,{6 - a}}})?"
        forms.append(f"{left(a)}::{right}")
    for a in range(6):
        forms.append(f"{left(a)}::(?:{h}:){{0,{5 - a}}}{v4}")
    return "(?:" + "|".join(forms) + ")"


IPV6_BODY = _ipv6_body()
IPV6_PATTERN = rf"^{IPV6_BODY}\z"

# Home networks of the site; sources inside them are the site's own hosts.
HOME_NETWORKS = ("103.0.0.0/8", "10.70.0.0/16", "159.84.0.0/16", "192.168.0.0/16")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _octets_hex(text: Column, pattern: str, first_group: int) -> Column:
    """Concatenated two-digit hex of the four octets captured by ``pattern``."""
    parts = [
        F.lpad(F.lower(F.hex(F.regexp_extract(text, pattern, first_group + i).cast("int"))), 2, "0")
        for i in range(4)
    ]
    return F.concat(*parts)


def is_ipv4(c: Column | str) -> Column:
    """True for dotted-quad IPv4 text with octets 0-255 and no leading zeros; null for null."""
    return _col(c).rlike(IPV4_PATTERN)


def ipv4_key(c: Column | str) -> Column:
    """Eight lower-case hex digits of a valid IPv4 address, else null."""
    text = _col(c)
    return F.when(is_ipv4(text), _octets_hex(text, IPV4_PATTERN, 1))


def ipv6_key(c: Column | str) -> Column:
    """Thirty-two lower-case hex digits of a valid IPv6 address, else null.

    A dotted-quad tail (as in IPv4-mapped addresses) is rewritten as two hex
    groups, then the one ``::`` is expanded into the missing zero groups.
    """
    text = _col(c)
    low = F.lower(text)
    tail_hex = _octets_hex(low, _IPV6_WITH_V4_TAIL, 2)
    hexonly = F.when(
        low.rlike(_IPV6_WITH_V4_TAIL),
        F.concat(
            F.regexp_extract(low, _IPV6_WITH_V4_TAIL, 1),
            F.substring(tail_hex, 1, 4),
            F.lit(":"),
            F.substring(tail_hex, 5, 4),
        ),
    ).otherwise(low)
    # "a:b::c" -> "a:b:" + the missing zero groups + ":c".
    missing = F.lit(8) - F.size(F.regexp_extract_all(hexonly, F.lit("[0-9a-f]+"), 0))
    zeros = F.concat(F.lit(":"), F.repeat(F.lit("0:"), F.greatest(missing, F.lit(0))))
    padded = F.regexp_replace(F.regexp_replace(F.regexp_replace(hexonly, "::", zeros), "^:", ""), ":$", "")
    groups = F.split(padded, ":")
    return F.when(
        is_ipv6(text),
        F.concat_ws("", F.transform(groups, lambda g: F.lpad(g, 4, "0"))),
    )


def is_ipv6(c: Column | str) -> Column:
    """True for valid IPv6 text (hex case ignored, IPv4-mapped forms included)."""
    return _col(c).rlike(IPV6_PATTERN)


def is_ip(c: Column | str) -> Column:
    """True for a valid IPv4 or IPv6 address text; false for null."""
    text = _col(c)
    return F.coalesce(is_ipv4(text) | is_ipv6(text), F.lit(False))


def address_order(c: Column | str) -> Column:
    """Sort key: valid IPv4 by value, then valid IPv6 by value, then other text by code point.

    Equal values written differently (hex case, zero compression) fall back to the
    text itself, so the order is total and repeatable.
    """
    text = _col(c)
    v4 = ipv4_key(text)
    v6 = ipv6_key(text)
    family = F.when(v4.isNotNull(), 0).when(v6.isNotNull(), 1).otherwise(2)
    return F.struct(
        family.alias("family"),
        F.coalesce(v4, v6, F.lit("")).alias("value"),
        text.alias("text"),
    )


def _network_bounds(cidr: str) -> tuple[int, str, str]:
    net = ipaddress.ip_network(cidr, strict=False)
    width = 8 if net.version == 4 else 32
    lo = format(int(net.network_address), f"0{width}x")
    hi = format(int(net.broadcast_address), f"0{width}x")
    return net.version, lo, hi


def in_networks(c: Column | str, cidrs: Iterable[str] = HOME_NETWORKS) -> Column:
    """True when the address text lies in any of the CIDR blocks; invalid text is outside.

    IPv4 blocks match only IPv4 text (an IPv4-mapped IPv6 address is not inside an
    IPv4 block); IPv6 blocks match only IPv6 text. Never null.
    """
    text = _col(c)
    v4 = ipv4_key(text)
    v6 = ipv6_key(text)
    test = F.lit(False)
    for cidr in cidrs:
        version, lo, hi = _network_bounds(cidr)
        key = v4 if version == 4 else v6
        test = test | F.coalesce(key.between(lo, hi), F.lit(False))
    return test
