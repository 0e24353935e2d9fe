"""UTC dates and epoch-aligned windows, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    unix_seconds,
)

_MICROS_PER_MINUTE = 60_000_000
_SECONDS_PER_DAY = 86_400


def utc_day(timestamp: Column | str) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def window_start(timestamp: Column | str, minutes: int) -> Column:
    """Return the start of the tumbling window of length `minutes` that contains `timestamp`."""
    if minutes < 1:
        raise ValueError(f"a window lasts at least one minute, not {minutes}")
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(minutes * _MICROS_PER_MINUTE)))


def window_end(timestamp: Column | str, minutes: int) -> Column:
    """Return the exclusive end of the tumbling window that contains `timestamp`."""
    return timestamp_micros(
        unix_micros(window_start(timestamp, minutes)) + minutes * _MICROS_PER_MINUTE
    )
