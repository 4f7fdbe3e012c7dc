"""Helpers for calendar months and epoch timestamps.

Timestamps are ``timestamp_ntz`` values interpreted as UTC. Several Spark built-ins (``date_trunc``,
``date_format``, ``timestampdiff``) convert them through the session time zone and shift values that
fall in a daylight-saving gap, so the conversions here use only interval arithmetic and casts.
"""

import re
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    expr,
    lit,
    pmod,
    rpad,
    split_part,
    substring_index,
    timestamp_add,
    trunc,
    try_multiply,
    unix_micros,
    when,
)

from ledgerlake.schemas import DATE, TIME

MICROS_PER_SECOND = 1_000_000

# Epoch microseconds of the first instant of year 1 and the last of year 9999.
MIN_EPOCH_MICROS = -62_135_596_800_000_000
MAX_EPOCH_MICROS = 253_402_300_799_999_999


def parse_date(value: str | date) -> date:
    """Parse a run date from a date or a ``YYYY-MM-DD`` string. Raise ``ValueError`` for any other input."""
    if isinstance(value, date):
        return date(value.year, value.month, value.day)
    if not isinstance(value, str) or not re.fullmatch(
        r"[0-9]{4}-[0-9]{2}-[0-9]{2}", value
    ):
        raise ValueError(f"expected a date as YYYY-MM-DD, got {value!r}")
    return date.fromisoformat(value)


def month_start(day: str | date, month_offset: int = 0) -> date:
    """Return the first day of the month containing ``day``, shifted by ``month_offset`` months."""
    day = parse_date(day)
    year, month = divmod(day.year * 12 + day.month - 1 + month_offset, 12)
    return date(year, month + 1, 1)


def trailing_month_range(as_of: str | date, months: int) -> tuple[date, date]:
    """Return the start dates of the first and last of the ``months`` months ending with the month of ``as_of``."""
    if months < 1:
        raise ValueError(f"the number of months must be at least 1, got {months}")
    return month_start(as_of, 1 - months), month_start(as_of)


def date_literal(day: str | date) -> Column:
    """Validate a date and return it as a literal column."""
    return lit(parse_date(day).isoformat()).cast(DATE)


def timestamp_literal(value: str | date | datetime) -> Column:
    """A checked ISO date or time, without a zone, as a constant."""
    parsed = datetime.fromisoformat(str(value))
    if parsed.tzinfo is not None:
        raise ValueError(f"expected a UTC time without a zone, got {value!r}")
    return lit(parsed.isoformat(" ")).cast(TIME)


def timedelta_to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def interval_literal(duration: timedelta) -> Column:
    """Convert a duration to an interval literal."""
    return expr(f"INTERVAL {timedelta_to_micros(duration)} MICROSECONDS")


def truncate_to_month(timestamp_column: str) -> Column:
    """Truncate a timestamp column to the first day of its month."""
    return trunc(col(timestamp_column).cast(DATE), "month")


def to_month_index(month_column: str) -> Column:
    """Return a sequential month index for window range frames and month differences."""
    return F.year(month_column) * 12 + F.month(month_column)


def to_epoch_micros(timestamp_column: str) -> Column:
    """Convert a timestamp column to epoch microseconds."""
    return micros_between(timestamp_literal("1970-01-01"), col(timestamp_column))


def from_epoch_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a timestamp, or null outside the years 1 to 9999."""
    timestamp = timestamp_add("MICROSECOND", micros, timestamp_literal("1970-01-01"))
    return when(micros.between(MIN_EPOCH_MICROS, MAX_EPOCH_MICROS), timestamp)


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, or null outside the years 1 to 9999."""
    return from_epoch_micros(try_multiply(millis, lit(1000)))


def period_start_micros(timestamp_column: str, period: timedelta) -> Column:
    """Floor a timestamp to the start of its period (such as the hour), in epoch microseconds."""
    micros = to_epoch_micros(timestamp_column)
    return micros - pmod(micros, lit(timedelta_to_micros(period)))


def micros_between(start: Column, end: Column) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return call_function(
        "div", end - start, interval_literal(timedelta(microseconds=1))
    )


def utc_date(timestamp_column: str) -> Column:
    """Return the UTC date of a timezone-aware timestamp column."""
    return from_epoch_micros(unix_micros(timestamp_column)).cast(DATE)


def format_seconds(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``, truncating fractional seconds."""
    return substring_index(timestamp.cast("string"), ".", 1)


def format_micros(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss.SSSSSS``."""
    fraction = split_part(timestamp.cast("string"), lit("."), lit(2))
    return concat(format_seconds(timestamp), lit("."), rpad(fraction, 6, "0"))
