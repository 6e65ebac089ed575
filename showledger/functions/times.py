"""Column functions for parsing feed timestamps and mapping them to the business calendar.

All timestamps are timezone-naive local times (UTC+8). Values that cannot be parsed, or that fall outside the years
1 to 9999 because they were sent in the wrong unit, become null instead of failing the load.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_sub,
    expr,
    next_day,
    substring,
    timestamp_micros,
    to_date,
    trunc,
    when,
)

from showledger.functions.values import literal
from showledger.run_dates import BUSINESS_DAY_HOUR

NAIVE_EPOCH = datetime(1970, 1, 1)
LOCAL_EPOCH = datetime(1970, 1, 1, 8)
SPREADSHEET_EPOCH = datetime(1899, 12, 30)
TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def _offset_timestamp(
    epoch: datetime, unit: timedelta, offset: str, valid: str = "true"
) -> Column:
    """Return `epoch + offset * unit`, or null if `valid` is not true or the result is out of range."""
    min_offset = (datetime.min - epoch) // unit
    max_offset = (datetime.max - epoch) // unit
    return expr(
        f"case when {valid} and {offset} >= {min_offset} and {offset} <= {max_offset} "
        f"then {literal(epoch)} + interval '{unit.total_seconds():f}' second * bigint({offset}) end"
    )


def from_epoch_millis(millis: str) -> Column:
    """Convert epoch milliseconds to local time. The feeds use 0 for events that have not occurred; it becomes null."""
    return _offset_timestamp(
        LOCAL_EPOCH, timedelta(milliseconds=1), millis, valid=f"{millis} != 0"
    )


def from_epoch_text(text: str) -> Column:
    """Parse a digit-only string of epoch milliseconds as a local timestamp."""
    return when(
        expr(rf"{text} rlike r'^\d+\z'"),
        from_epoch_millis(f"try_cast({text} as bigint)"),
    )


def from_clock_text(text: str) -> Column:
    """Parse a timestamp string in the exact format 'yyyy-MM-dd HH:mm:ss'."""
    return expr(
        f"case when {text} rlike r'{TIMESTAMP_PATTERN}' then try_cast({text} as timestamp_ntz) end"
    )


def from_serial(serial: str) -> Column:
    """Convert a spreadsheet serial number to a timestamp, rounded to the nearest second."""
    return _offset_timestamp(
        SPREADSHEET_EPOCH, timedelta(seconds=1), f"round({serial} * 86400)"
    )


def serial_to_date(serial: str) -> Column:
    """Convert a spreadsheet serial number to a date."""
    day_offset = f"case when abs({serial}) < 1e9 then floor({serial}) end"
    return _offset_timestamp(SPREADSHEET_EPOCH, timedelta(days=1), day_offset).cast(
        "date"
    )


def to_naive_micros(timestamp: str) -> Column:
    """Convert a local timestamp to microseconds since `NAIVE_EPOCH`, for code that would otherwise need a time zone."""
    return expr(
        f"({timestamp} - {literal(NAIVE_EPOCH)}) div interval '0.000001' second"
    )


def from_naive_micros(micros: str) -> Column:
    """Convert microseconds since `NAIVE_EPOCH` to a local timestamp. Inverse of `to_naive_micros`."""
    return _offset_timestamp(NAIVE_EPOCH, timedelta(microseconds=1), micros)


def event_time(timestamp: str) -> Column:
    """Reinterpret a local timestamp as a UTC instant, because watermarks do not support timezone-naive timestamps."""
    return timestamp_micros(to_naive_micros(timestamp))


def business_day(timestamp: str) -> Column:
    """Return the business day of a timestamp. Sales before 04:00 belong to the previous day."""
    return expr(f"cast({timestamp} - interval {BUSINESS_DAY_HOUR} hours as date)")


def month_text(date_col: str | Column) -> Column:
    """Format a date or timestamp as 'yyyy-MM'."""
    return substring(to_date(date_col).cast("string"), 1, 7)


def week_start_monday(date_col: str | Column) -> Column:
    """Return the Monday on or before a date or timestamp."""
    return trunc(to_date(date_col), "week")


def week_start_sunday(date_col: str | Column) -> Column:
    """Return the Sunday on or before a date or timestamp."""
    return date_sub(next_day(to_date(date_col), "Sun"), 7)


def seconds_between(start: str, end: str) -> Column:
    """Return the seconds from `start` to `end`, truncated toward zero and ignoring daylight saving time."""
    return expr(f"cast({end} - {start} as bigint)")


def minutes_between(start: str, end: str) -> Column:
    """Return the minutes from `start` to `end`, truncated toward zero."""
    return expr(f"cast({end} - {start} as bigint) div 60")
