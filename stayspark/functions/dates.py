"""Conversions between timestamps and local business dates."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    from_utc_timestamp,
    month,
    timestamp_micros,
    timestamp_seconds,
    to_utc_timestamp,
    unix_date,
    unix_micros,
    unix_seconds,
    year,
)

from stayspark.model.vocabulary import DEFAULT_TIMEZONE

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND


def local_date(timestamp: Column | str, zone: str = DEFAULT_TIMEZONE) -> Column:
    """Return a timestamp's local date in ``zone``. A cast would use the session time zone."""
    wall_clock_seconds = unix_seconds(from_utc_timestamp(timestamp, zone))
    return date_from_unix_date(floor(wall_clock_seconds / SECONDS_PER_DAY).cast("int"))


def local_midnight(day: Column | str, zone: str = DEFAULT_TIMEZONE) -> Column:
    """Return the timestamp of the start of ``day`` in ``zone``."""
    wall_clock_seconds = unix_date(day).cast("bigint") * SECONDS_PER_DAY
    return to_utc_timestamp(timestamp_seconds(wall_clock_seconds), zone)


def add_hours(timestamp: Column | str, hours: int) -> Column:
    """Add elapsed hours to a timestamp. An interval would depend on the session time zone."""
    return timestamp_micros(unix_micros(timestamp) + hours * MICROS_PER_HOUR)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day of month."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)
