"""Timestamp, bucketing and local time helpers, all independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone
from functools import cache
from zoneinfo import ZoneInfo

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array_contains,
    concat,
    date_from_unix_date,
    expr,
    from_utc_timestamp,
    lit,
    pmod,
    split,
    timestamp_micros,
    timestamp_seconds,
    to_utc_timestamp,
    unix_date,
    unix_micros,
    when,
)

from tallytide.functions.columns import ColumnOrName, column
from tallytide.functions.numbers import floor_div, floor_to

Instant = datetime | str
"""A timezone-aware datetime, or an ISO string with an offset such as '2025-01-01 10:00+03'."""

Zone = str | Column
"""An IANA time zone name, or a column of such names."""

DEFAULT_TIMEZONE = "Europe/Moscow"
DEFAULT_UTC_OFFSET = "+03"

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

UNITS = {"minute": MINUTE, "hour": HOUR, "day": DAY}

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

EPOCH_LIMIT = 10**10
"""Valid epoch seconds range from 0 to this limit. Larger values are milliseconds or bad data."""

_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
)
_OFFSET_PATTERN = r" ?[+-](0\d|1[0-5])(:?[0-5]\d)?"


def micros(span: timedelta) -> int:
    return span // MICROSECOND


def epoch_micros(moment: Instant) -> int:
    """Return microseconds since the epoch. Naive timestamps are rejected as ambiguous."""
    if isinstance(moment, str):
        moment = datetime.fromisoformat(moment)
    if moment.utcoffset() is None:
        raise ValueError(f"{moment} needs a time zone or an offset")
    return micros(moment - EPOCH)


def timestamp_literal(moment: Instant | Column) -> Column:
    """Build a timestamp literal that supports predicate pushdown. Columns are returned as is."""
    if isinstance(moment, Column):
        return moment
    return timestamp_micros(lit(epoch_micros(moment)))


def day_bounds(day: date, zone: str = DEFAULT_TIMEZONE) -> tuple[datetime, datetime]:
    """Return the start (inclusive) and end (exclusive) of a local calendar day, in UTC."""
    start, end = (datetime.combine(d, time(), ZoneInfo(zone)) for d in (day, day + DAY))
    return start.astimezone(timezone.utc), end.astimezone(timezone.utc)


def from_epoch(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a timestamp, preserving fractional seconds."""
    return timestamp_seconds(seconds)


def parse_timestamp(
    text: ColumnOrName, default_offset: str = DEFAULT_UTC_OFFSET
) -> Column:
    """Parse 'YYYY-MM-DD HH:MM:SS[.ffffff][offset]', returning null for any other format.

    The offset is +HH, +HHMM or +HH:MM with either sign, under 16 hours, and may follow a space.
    Spark's cast alone would also accept padded and truncated strings.
    """
    text = column(text)
    with_offset = when(
        text.rlike(rf"{_TIMESTAMP_PATTERN}{_OFFSET_PATTERN}\z"), text
    ).when(text.rlike(rf"{_TIMESTAMP_PATTERN}\z"), concat(text, lit(default_offset)))
    return with_offset.try_cast("timestamp")


def validate_timezone(name: ColumnOrName) -> Column:
    """Return the name if it is 'UTC' or an exact IANA Area/Location name, otherwise null."""
    zones = split(lit(" ".join(_get_jvm_timezones())), " ")
    return when(array_contains(zones, column(name)), column(name))


def add_duration(ts: ColumnOrName, span: timedelta) -> Column:
    """Add elapsed time to a timestamp. Adding an interval would depend on the session time zone."""
    return timestamp_micros(unix_micros(ts) + micros(span))


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return unix_micros(end) - unix_micros(start)


def bucket_start(ts: ColumnOrName, step: timedelta, origin: Instant = EPOCH) -> Column:
    """Return the start of the bucket containing `ts`, with buckets aligned to `origin`."""
    if step <= timedelta(0):
        raise ValueError("a bucket must have a positive length")
    offset = epoch_micros(origin) % micros(step)
    return timestamp_micros(floor_to(unix_micros(ts), micros(step), offset))


def bucket_end(start: ColumnOrName, step: timedelta) -> Column:
    """Return the exclusive end of a bucket."""
    return add_duration(start, step)


def utc_hour(ts: ColumnOrName = "ts") -> Column:
    """Truncate a timestamp to the UTC hour, aliased as hour_start."""
    return bucket_start(ts, HOUR).alias("hour_start")


def to_local(ts: ColumnOrName, zone: Zone = DEFAULT_TIMEZONE) -> Column:
    """Convert a timestamp to local time in `zone`, as a TIMESTAMP_NTZ."""
    return _micros_to_timestamp_ntz(_to_local_micros(ts, zone))


def truncate_time(ts: ColumnOrName, unit: str, zone: Zone = DEFAULT_TIMEZONE) -> Column:
    """Return local time in `zone`, truncated to the 'minute', 'hour' or 'day'.

    Both occurrences of the repeated hour at the end of daylight saving time map to the same value.
    """
    if unit not in UNITS:
        raise ValueError(f"unit must be one of {sorted(UNITS)}, not {unit!r}")
    return _micros_to_timestamp_ntz(
        floor_to(_to_local_micros(ts, zone), micros(UNITS[unit]))
    )


def local_day(ts: ColumnOrName = "ts", zone: Zone = DEFAULT_TIMEZONE) -> Column:
    """Return the calendar date in `zone`, aliased as local_day."""
    epoch_days = floor_div(_to_local_micros(ts, zone), micros(DAY))
    return date_from_unix_date(epoch_days.cast("int")).alias("local_day")


def hour_of_day(ts: ColumnOrName, zone: Zone = DEFAULT_TIMEZONE) -> Column:
    """Return the local hour (0 to 23) in `zone`, aliased as hour_of_day."""
    epoch_hours = floor_div(_to_local_micros(ts, zone), micros(HOUR))
    return pmod(epoch_hours, lit(24)).cast("int").alias("hour_of_day")


def day_start(day: ColumnOrName, zone: Zone = DEFAULT_TIMEZONE) -> Column:
    """Return the timestamp at which a calendar date starts in `zone`."""
    midnight = timestamp_micros(unix_date(day).cast("bigint") * micros(DAY))
    return to_utc_timestamp(midnight, zone)


@cache
def _get_jvm_timezones() -> list[str]:
    """List time zones from the JVM, since a name known only to Python would fail a job."""
    java = SparkSession.active()._jvm.java
    names = java.lang.String.join(" ", java.time.ZoneId.getAvailableZoneIds()).split()
    return [
        "UTC",
        *(name for name in names if "/" in name and not name.startswith("SystemV/")),
    ]


def _to_local_micros(ts: ColumnOrName, zone: Zone) -> Column:
    if isinstance(zone, str) and zone == "UTC":
        return unix_micros(ts)
    return unix_micros(from_utc_timestamp(ts, zone))


def _micros_to_timestamp_ntz(local_micros: Column) -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + (
        expr("INTERVAL '0.000001' SECOND") * local_micros
    )
