"""Time arithmetic on columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds as a double, microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def window_start(time: Column, seconds: int) -> Column:
    """Start of the ``seconds``-long window holding ``time``, aligned to the epoch."""
    width = int(seconds) * 1_000_000
    micros = F.unix_micros(time)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width)))


def window_end(time: Column, seconds: int) -> Column:
    """Exclusive end of the window holding ``time``."""
    return window_start(time, seconds) + F.make_dt_interval(secs=F.lit(int(seconds)))


def instant(value) -> Column:
    """A fixed instant as a timestamp column, independent of the session time zone.

    Accepts an aware ``datetime``, a naive one (read as UTC) or ISO-8601 text
    (no offset means UTC).
    """
    from datetime import datetime, timezone

    from ridepulse.functions.payload import utc_timestamp

    if isinstance(value, datetime):
        aware = value if value.tzinfo is not None else value.replace(tzinfo=timezone.utc)
        return F.lit(aware)
    return utc_timestamp(F.lit(str(value)))


def utc_day(time: Column) -> Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(time) / F.lit(86_400_000_000)).cast("int"))
