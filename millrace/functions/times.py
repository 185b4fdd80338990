"""Arithmetic on UTC `timestamp_ntz` values. Results always round down, including before 1970."""

from __future__ import annotations

from datetime import datetime

from millrace.functions.columns import floor_div

MINUTE = 60
HOUR = 3600
DAY = 86400

MICROS_PER_SECOND = 1_000_000

# Unix seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59.
EARLIEST_SECOND = -62135596800
LATEST_SECOND = 253402300799


def literal(timestamp: datetime | None) -> str:
    """Format a datetime as a SQL literal, converting timezone-aware values to UTC."""
    if timestamp is None:
        return "cast(NULL AS timestamp_ntz)"
    if timestamp.tzinfo is not None:
        timestamp = timestamp.replace(tzinfo=None) - timestamp.utcoffset()
    return f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'"


def micros(timestamp: str) -> str:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return f"unix_micros(cast({timestamp} AS timestamp_ltz))"


def from_seconds(seconds: str) -> str:
    """Convert Unix seconds to a timestamp, or null if outside the years 1 to 9999."""
    in_range = f"{seconds} >= {EARLIEST_SECOND} AND {seconds} <= {LATEST_SECOND}"
    return f"cast(timestamp_seconds(if({in_range}, {seconds}, NULL)) AS timestamp_ntz)"


def shift(timestamp: str, seconds: int) -> str:
    """Add `seconds`, which may be negative, to a timestamp."""
    return f"({timestamp} + INTERVAL '{seconds}' SECOND)"


def slot(timestamp: str, window_seconds: int) -> str:
    """Return the index of the epoch-aligned tumbling window containing `timestamp`."""
    if window_seconds <= 0:
        raise ValueError(
            f"a window must be at least one second wide, not {window_seconds}"
        )
    return floor_div(micros(timestamp), window_seconds * MICROS_PER_SECOND)


def slot_start(window_index: str, window_seconds: int) -> str:
    """Return the start timestamp for a window index produced by `slot`."""
    return (
        f"cast(timestamp_seconds(({window_index}) * {window_seconds}) AS timestamp_ntz)"
    )


def floor(timestamp: str, window_seconds: int) -> str:
    """Round `timestamp` down to the start of its epoch-aligned tumbling window."""
    return slot_start(slot(timestamp, window_seconds), window_seconds)


def seconds_between(start: str, end: str) -> str:
    """Return the number of whole seconds from `start` to `end`."""
    return floor_div(f"{micros(end)} - {micros(start)}", MICROS_PER_SECOND)


def millis_between(start: str, end: str) -> str:
    """Return the number of whole milliseconds from `start` to `end`."""
    return floor_div(f"{micros(end)} - {micros(start)}", 1000)


def exact_seconds_between(start: str, end: str) -> str:
    """Return the seconds from `start` to `end`, including the fractional part."""
    return f"(({micros(end)} - {micros(start)}) / {MICROS_PER_SECOND})"


def day(timestamp: str) -> str:
    """Format a timestamp's date as yyyy-MM-dd."""
    return f"cast(cast({timestamp} AS date) AS string)"


def landing_partition_values(timestamp: str) -> dict[str, str]:
    """Return the `dt` and `hour` partition expressions for a processing timestamp."""
    return {"dt": day(timestamp), "hour": f"date_format({timestamp}, 'HH')"}
