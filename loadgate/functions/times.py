"""UTC calendar and duration arithmetic on microseconds since the epoch."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    dayofmonth,
    floor,
    format_string,
    lit,
    month,
    pmod,
    timestamp_millis,
    trunc,
    try_add,
    try_multiply,
    unix_micros,
    unix_seconds,
    when,
    year,
)

from loadgate.functions.numbers import floor_to

MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

# Inclusive bounds of the years 1 to 9999, in epoch milliseconds.
_MIN_EPOCH_MILLIS = -62_135_596_800_000
_MAX_EPOCH_MILLIS = 253_402_300_799_999


def time_block(ts: Column | str, width_micros: int) -> Column:
    """Return the start of the epoch-aligned time bucket containing `ts`, in epoch microseconds."""
    return floor_to(unix_micros(ts), width_micros)


def utc_day(ts: Column | str) -> Column:
    return date_from_unix_date((time_block(ts, DAY) / DAY).cast("int"))


def utc_month(ts: Column | str) -> Column:
    """Return the first day of the UTC month."""
    return trunc(utc_day(ts), "month")


def utc_stamp(ts: Column | str) -> Column:
    """Format a timestamp as yyyyMMddHHmmss in UTC."""
    second_of_day = pmod(unix_seconds(ts), lit(86_400))
    day = utc_day(ts)
    return format_string(
        "%04d%02d%02d%02d%02d%02d",
        year(day),
        month(day),
        dayofmonth(day),
        floor(second_of_day / 3600),
        floor(second_of_day / 60) % 60,
        second_of_day % 60,
    )


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, or null if outside the years 1 to 9999."""
    return when(
        millis.between(_MIN_EPOCH_MILLIS, _MAX_EPOCH_MILLIS), timestamp_millis(millis)
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed duration from `start` to `end` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / SECOND


def request_end() -> Column:
    """Return a sample's request end in epoch microseconds; null if `ts` or `elapsed_ms` is null."""
    return try_add(unix_micros("ts"), try_multiply("elapsed_ms", lit(MILLISECOND)))
