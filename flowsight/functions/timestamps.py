"""ISO-8601 event times read into UTC wall-clock timestamps.

Firewalls write times as ``2025-03-01T10:00:00`` with variations: a space instead
of ``T``, dot or comma fractions, and offsets ``Z``, ``+02:00``, ``+0100`` or
``-05``. Times without an offset are UTC. The result is a ``TIMESTAMP_NTZ`` holding
the UTC wall clock, so it does not depend on the session time zone. An impossible
calendar date such as 30 February gives null rather than failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Year, month, day, hour, minute, optional second with fraction, optional offset.
ISO_TIME = (
    r"([0-9]{4})-(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])[T ]"
    r"([01][0-9]|2[0-3]):([0-5][0-9])"
    r"(?::([0-5][0-9]|60)(?:[.,]([0-9]+))?)?"
    r"(Z|[+-](?:[01][0-9]|2[0-3])(?::?[0-5][0-9])?)?"
)
# The time ends a field; anything before it in the field is a tolerated prefix.
ISO_TIME_SUFFIX = rf"{ISO_TIME}\z"


def is_iso_time(c: Column | str) -> Column:
    """True when the text ends with an ISO-8601 date and time."""
    text = F.col(c) if isinstance(c, str) else c
    return text.rlike(ISO_TIME_SUFFIX)


def iso_stamp(c: Column | str) -> Column:
    """The ISO time ending the text, or the empty string when there is none."""
    text = F.col(c) if isinstance(c, str) else c
    return F.regexp_extract(text, ISO_TIME_SUFFIX, 0)


def parse_iso_time(c: Column | str) -> Column:
    """UTC ``TIMESTAMP_NTZ`` of the ISO time ending the text; null if absent or impossible.

    Fractions keep microseconds and drop finer digits; second 60 and dates such as
    30 February give null. The offset is subtracted so that the result is UTC.
    """
    return stamp_to_utc(iso_stamp(c))


def stamp_to_utc(c: Column | str) -> Column:
    """UTC ``TIMESTAMP_NTZ`` of a matched ISO time (see ``iso_stamp``); null for ''."""
    stamp = F.col(c) if isinstance(c, str) else c
    # Fixed positions: yyyy-MM-ddTHH:mm, then ":ss[.f]" and the offset.
    year = F.substring(stamp, 1, 4).cast("int")
    month = F.substring(stamp, 6, 2).cast("int")
    day = F.substring(stamp, 9, 2).cast("int")
    hour = F.substring(stamp, 12, 2).cast("int")
    minute = F.substring(stamp, 15, 2).cast("int")
    rest = F.substring(stamp, 17, 64)
    second = F.when(rest.startswith(":"), F.substring(rest, 2, 2)).otherwise(F.lit("00"))
    fraction = F.rpad(F.substring(F.regexp_extract(rest, r"^:[0-9]{2}[.,]([0-9]+)", 1), 1, 6), 6, "0")
    sec = F.concat(second, F.lit("."), fraction).cast("decimal(8,6)")
    offset = F.regexp_extract(rest, r"(Z|[+-][0-9:]+)$", 1)
    digits = F.regexp_replace(offset, ":", "")
    off_minutes = F.when(
        offset.rlike(r"^[+-]"),
        F.when(offset.startswith("-"), F.lit(-1)).otherwise(F.lit(1))
        * (
            F.substring(digits, 2, 2).cast("int") * 60
            + F.when(F.length(digits) == 5, F.substring(digits, 4, 2).cast("int")).otherwise(F.lit(0))
        ),
    ).otherwise(F.lit(0))
    days_in_month = F.dayofmonth(F.last_day(F.make_date(year, month, F.lit(1))))
    possible = (stamp != "") & (day <= days_in_month) & (second != "60")
    local = F.make_timestamp_ntz(year, month, day, hour, minute, sec)
    return F.when(possible, local - F.make_dt_interval(F.lit(0), F.lit(0), off_minutes, F.lit(0)))


def minutes_since_1970(ts: Column) -> Column:
    """Whole minutes from 1970 to ``ts``, a bigint; null for a null time."""
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("bigint")
    return days * 1440 + F.hour(ts) * 60 + F.minute(ts)
