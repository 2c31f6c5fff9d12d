"""Row filters for flows and source profiles.

Every filter is a plain ``where`` so Catalyst pushes it to the Parquet scan. A
selection given as a list keeps rows whose value is in it; ``None`` or an empty
list restricts nothing (an empty ``isin`` would match nothing, so it is skipped).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsight.functions.addresses import HOME_NETWORKS, in_networks
from flowsight.functions.timestamps import parse_iso_time
from flowsight.schema import ADMIN_PORTS, DRILLDOWN_COLUMNS, EXPLORER_COLUMNS, PORT_CLASSES


def _values(selection: object) -> list | None:
    """A selection as a list of values, or None when it restricts nothing."""
    if selection is None:
        return None
    if isinstance(selection, (str, int)):
        return [selection]
    if isinstance(selection, Iterable):
        return list(selection) or None
    raise TypeError(f"a selection is a value or a list of values, not {type(selection).__name__}")


def project_logs(logs: DataFrame, with_interface: bool = False) -> DataFrame:
    """The explorer's eight columns, or nine with the inbound interface."""
    return logs.select(*(DRILLDOWN_COLUMNS if with_interface else EXPLORER_COLUMNS))


def coerce_types(df: DataFrame) -> DataFrame:
    """Turn text time, ports and rules into typed values; unreadable values become null.

    Time text is read as ISO-8601 in UTC (offsets honoured); numbers must be whole
    32-bit integers.
    """
    out = df
    if dict(df.dtypes).get("ts") == "string":
        # ISO text, zone-less meaning UTC, to a UTC wall-clock time.
        out = out.withColumn("ts", parse_iso_time(F.col("ts")))
    for number in ("src_port", "dst_port", "rule_id"):
        if dict(df.dtypes).get(number) == "string":
            out = out.withColumn(number, F.col(number).try_cast("int"))
    return out


def source_logs(logs: DataFrame, ip: str) -> DataFrame:
    """All flows of one source (exact text), nine columns, oldest first."""
    return (
        logs.where(F.col("src_ip") == ip)
        .orderBy(F.col("ts").asc_nulls_last(), F.col("log_id"))
        .select(*DRILLDOWN_COLUMNS)
    )


def value_in(column: str, selection: object) -> Column | None:
    """``column IN selection`` or None when the selection restricts nothing."""
    values = _values(selection)
    return None if values is None else F.col(column).isin(values)


def filter_protocols(logs: DataFrame, values: object) -> DataFrame:
    """Protocol in a set, or equal to one value."""
    cond = value_in("protocol", values)
    return logs if cond is None else logs.where(cond)


def filter_actions(logs: DataFrame, values: object) -> DataFrame:
    """Action in a set, or equal to one value."""
    cond = value_in("action", values)
    return logs if cond is None else logs.where(cond)


def filter_ports(logs: DataFrame, src: object = None, dst: object = None) -> DataFrame:
    """Source and destination port each in a set; rows with a null port are dropped."""
    out = logs.where(F.col("src_port").isNotNull() & F.col("dst_port").isNotNull())
    for column, selection in (("src_port", src), ("dst_port", dst)):
        cond = value_in(column, selection)
        if cond is not None:
            out = out.where(cond)
    return out


def filter_addresses(logs: DataFrame, src: object = None, dst: object = None) -> DataFrame:
    """Source and destination address each in a set; rows with a null address are dropped."""
    out = logs.where(F.col("src_ip").isNotNull() & F.col("dst_ip").isNotNull())
    for column, selection in (("src_ip", src), ("dst_ip", dst)):
        cond = value_in(column, selection)
        if cond is not None:
            out = out.where(cond)
    return out


def filter_interface(logs: DataFrame, name: str) -> DataFrame:
    """Flows that entered on one inbound interface; null never matches."""
    return logs.where(F.col("in_interface") == name)


def _ntz(value: object) -> Column:
    """A zone-less timestamp literal from text or a (naive) datetime."""
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(value).cast("timestamp_ntz")


def time_range_condition(start: object = None, end: object = None) -> Column:
    """Non-null time from ``start`` to the whole minute ``end``, both included.

    The bounds also restrict ``log_date``, which prunes day partitions; a bound on
    the time alone would not. A flow without ``log_date`` is judged by its time.
    """
    ts, no_day = F.col("ts"), F.col("log_date").isNull()
    cond = ts.isNotNull()
    if start is not None:
        lo = _ntz(start)
        cond = cond & (ts >= lo) & (no_day | (F.col("log_date") >= F.to_date(lo)))
    if end is not None:
        hi = _ntz(end) + F.expr("INTERVAL 1 MINUTE")
        cond = cond & (ts < hi) & (no_day | (F.col("log_date") <= F.to_date(_ntz(end))))
    return cond


def filter_time_range(logs: DataFrame, start: object = None, end: object = None) -> DataFrame:
    """Flows from the minute ``start`` to the end of the minute ``end``."""
    return logs.where(time_range_condition(start, end))


def filter_date_range(logs: DataFrame, first: dt.date | str, last: dt.date | str) -> DataFrame:
    """Flows whose UTC day lies between two dates, both included; a missing day is that of the time."""
    within = lambda day: day.between(F.lit(first).cast("date"), F.lit(last).cast("date"))
    return logs.where(within(F.col("log_date")) | (F.col("log_date").isNull() & within(F.to_date("ts"))))


def filter_port_class(logs: DataFrame, port_class: str) -> DataFrame:
    """Flows whose destination port is numerically in one class; null and negative never match."""
    lo, hi = PORT_CLASSES[port_class]
    return logs.where(F.col("dst_port").between(lo, hi))


def filter_admin_ports(logs: DataFrame, ports: Iterable[int] = ADMIN_PORTS) -> DataFrame:
    """Flows to administration ports."""
    return logs.where(F.col("dst_port").isin(list(ports)))


def filter_permit_range(profile: DataFrame, lo: int, hi: int) -> DataFrame:
    """Sources whose permit count lies in a closed range."""
    return profile.where(F.col("permits").between(lo, hi))


def filter_permitted_protocol(profile: DataFrame, protocols: Sequence[str] | None) -> DataFrame:
    """One protocol chosen: sources with a permitted flow on it. Both or neither: no filter."""
    chosen = set(protocols or ())
    if chosen == {"TCP"}:
        return profile.where(F.col("permits_tcp") > 0)
    if chosen == {"UDP"}:
        return profile.where(F.col("permits_udp") > 0)
    return profile


def filter_profile_ports(profile: DataFrame, port_class: str | None, by: str = "traffic") -> DataFrame:
    """Sources by destination port class.

    ``by='traffic'`` keeps sources with at least one flow in the class.
    ``by='distinct_count'`` keeps sources whose number of distinct destination ports
    lies within the class's numeric bounds, the literal reading of the original
    dashboard filter.
    """
    if port_class is None:
        return profile
    if by == "traffic":
        return profile.where(F.col(f"{port_class}_flows") > 0)
    if by == "distinct_count":
        lo, hi = PORT_CLASSES[port_class]
        return profile.where(F.col("distinct_dst_ports").between(lo, hi))
    raise ValueError(f"by must be 'traffic' or 'distinct_count', not {by!r}")


def filter_profiles(
    profile: DataFrame,
    permit_range: tuple[int, int] | None = None,
    protocols: Sequence[str] | None = None,
    port_class: str | None = None,
    by: str = "traffic",
) -> DataFrame:
    """The dashboard's profile filter: permit range, permitted protocol and port class, ANDed."""
    out = profile
    if permit_range is not None:
        out = filter_permit_range(out, *permit_range)
    out = filter_permitted_protocol(out, protocols)
    return filter_profile_ports(out, port_class, by)


def sources_in_networks(profile: DataFrame, cidrs: Iterable[str] = HOME_NETWORKS) -> DataFrame:
    """Profile rows whose source lies in any of the networks."""
    return profile.where(in_networks("src_ip", list(cidrs)))


def explore_logs(
    logs: DataFrame,
    start: object = None,
    end: object = None,
    protocols: object = None,
    actions: object = None,
    src_ports: object = None,
    dst_ports: object = None,
    src_ips: object = None,
    dst_ips: object = None,
    interface: str | None = None,
) -> DataFrame:
    """The explorer's query: time window, then protocol, action, port and address
    selections and the inbound interface, all ANDed, in the explorer's eight columns plus ``log_id``.

    Empty selections restrict nothing; rows with a null time, port or address
    never match.
    """
    out = filter_time_range(logs, start, end)
    out = filter_protocols(out, protocols)
    out = filter_actions(out, actions)
    out = filter_ports(out, src_ports, dst_ports)
    out = filter_addresses(out, src_ips, dst_ips)
    if interface is not None:
        out = filter_interface(out, interface)
    return out.select("log_id", *EXPLORER_COLUMNS)
