"""Dates of instants, independent of the session time zone.

``to_date(ts)`` renders an instant in the session zone, so a cluster whose
session zone is not UTC would put events on the wrong day. These helpers
work on epoch microseconds instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _epoch_day(micros: Column) -> Column:
    """Floor division of epoch microseconds by one day."""
    return ((micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("int")


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(_epoch_day(F.unix_micros(_col(ts))))


def local_date(ts: Column | str, zone: str) -> Column:
    """Calendar date of a timestamp in ``zone``.

    ``from_utc_timestamp`` shifts the instant by the zone's offset at that
    instant (daylight saving included) without consulting the session zone;
    the UTC date of the shifted value is the local date.
    """
    if zone in ("UTC", "Etc/UTC", "Z", "+00:00"):
        return utc_date(ts)
    return utc_date(F.from_utc_timestamp(_col(ts), zone))


def utc_midnight(day: Column | str) -> Column:
    """Timestamp of the UTC midnight that starts ``day``; NULL for a NULL day."""
    return F.timestamp_micros(F.unix_date(_col(day)).cast("long") * F.lit(MICROS_PER_DAY))
