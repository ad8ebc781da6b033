"""Timestamp parsing and formatting helpers. All use UTC, regardless of the session time zone."""

import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    call_function,
    concat,
    conv,
    date_from_unix_date,
    expr,
    floor,
    inline,
    lit,
    pmod,
    replace,
    struct,
    substring,
    timestamp_add,
    timestamp_millis,
    timestamp_seconds,
    translate,
    try_make_timestamp,
    unix_seconds,
    when,
)

DAY_SECONDS = 24 * 60 * 60
GRAIN_SECONDS = {"minute": 60, "hour": 60 * 60}

_FEED_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z"
_TIME_UUID_PATTERN = (
    r"(?i)\A[0-9a-f]{8}-[0-9a-f]{4}-1[0-9a-f]{3}-[0-9a-f]{4}-[0-9a-f]{12}\z"
)
# Offset from the UUID epoch to the Unix epoch. UUIDv1 counts 100-nanosecond ticks from 1582-10-15.
_UUID_EPOCH_MILLIS = 12_219_292_800_000
_TICKS_PER_MILLI = 10_000


def integer_divide(number: Column, divisor: int) -> Column:
    """Divide using integer arithmetic, which stays exact beyond a double's 53-bit precision."""
    return call_function("div", number, lit(divisor))


def parse_feed_time(text: Column) -> Column:
    """The time in text exactly like ``2024-02-16T08:00:00Z``; null for anything else."""
    return when(text.rlike(_FEED_TIME_PATTERN), text.try_cast("timestamp"))


def parse_compact_time(number: Column) -> Column:
    """Parse a 14-digit ``yyyyMMddHHmmss`` number as a timestamp; return null if invalid."""
    year = integer_divide(number, 10**10)
    month_to_minute = [
        integer_divide(number, 10**digits) % 100 for digits in (8, 6, 4, 2)
    ]
    second = number % 100
    time = try_make_timestamp(year, *month_to_minute, second, lit("UTC"))
    return when(year.between(1000, 9999) & (second < 60), time)


def uuid_time(text: Column) -> Column:
    """Extract a UUIDv1's timestamp at millisecond precision; return null for other strings."""
    high = substring(text, 16, 3)
    middle = substring(text, 10, 4)
    low = substring(text, 1, 8)
    ticks = conv(concat(high, middle, low), 16, 10).try_cast("bigint")
    millis = integer_divide(ticks, _TICKS_PER_MILLI) - _UUID_EPOCH_MILLIS
    return when(text.rlike(_TIME_UUID_PATTERN), timestamp_millis(millis))


def bucket_start(time: Column | str, seconds: int) -> Column:
    """Round ``time`` down to the start of its epoch-aligned bucket of width ``seconds``."""
    epoch_seconds = unix_seconds(time)
    return timestamp_seconds(epoch_seconds - pmod(epoch_seconds, lit(seconds)))


def explode_time_buckets(time: Column | str) -> Column:
    """Explode ``time`` into one (``grain``, ``bucket_start``) row each for its minute and hour."""
    buckets = [
        struct(
            lit(grain).alias("grain"), bucket_start(time, seconds).alias("bucket_start")
        )
        for grain, seconds in GRAIN_SECONDS.items()
    ]
    return inline(array(*buckets))


def utc_date(time: Column | str) -> Column:
    """Return the UTC calendar date of ``time``."""
    return date_from_unix_date(floor(unix_seconds(time) / DAY_SECONDS).cast("int"))


def start_of_day(day: datetime.date) -> Column:
    """Return midnight UTC on ``day`` as a literal, so scans can use it for file skipping."""
    return expr(f"timestamp '{day.isoformat()}T00:00:00Z'")


def _format_utc(time: Column | str) -> Column:
    epoch = expr("timestamp_ntz '1970-01-01 00:00:00'")
    return timestamp_add("second", unix_seconds(time), epoch).cast("string")


def iso_time(time: Column | str) -> Column:
    """Format ``time`` as ISO 8601, e.g. ``2016-02-16T23:27:46``."""
    return replace(_format_utc(time), lit(" "), lit("T"))


def format_time_of_day(time: Column | str) -> Column:
    """Format the time of day, e.g. ``23:27:46``."""
    return substring(_format_utc(time), -8, 8)


def display_time(time: Column | str) -> Column:
    """Format ``time`` for the live charts, e.g. ``23:27:46 2016-02-16``."""
    return concat(format_time_of_day(time), lit(" "), utc_date(time).cast("string"))


def compact_time(time: Column | str) -> Column:
    """Encode ``time`` as a ``yyyyMMddHHmmss`` number; the inverse of :func:`parse_compact_time`."""
    return translate(_format_utc(time), "-: ", "").cast("bigint")
