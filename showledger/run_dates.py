"""Reporting date helpers. Jobs take a run time instead of reading the system clock, so runs are reproducible."""

from datetime import date, datetime, time, timedelta

# Default run time, in local time. Scheduled runs always pass an explicit value.
DEFAULT_RUN_TIME = datetime(2025, 4, 21, 12, 0)

# The first day on which the feeds were collected.
HISTORY_START = date(2024, 10, 1)

# Shows run past midnight, so a business day lasts from 04:00 to 04:00.
BUSINESS_DAY_HOUR = 4

# Polling window length for all sources.
POLL_EVERY_HOURS = 2
# Maximum lookback when polling orders.
DEEP_LOOK_BACK_HOURS = 22


def days_before(run_time: datetime, days: int) -> date:
    """Return the run date minus `days` calendar days."""
    return run_time.date() - timedelta(days=days)


def yesterday(run_time: datetime) -> date:
    """Return the last complete day before the run."""
    return days_before(run_time, 1)


def month_to_date(run_time: datetime) -> tuple[date, date]:
    """Return the inclusive month-to-date range ending yesterday. On the 1st, this is the whole previous month."""
    last_day = yesterday(run_time)
    return last_day.replace(day=1), last_day


def at_hour(day: date, hour: int) -> datetime:
    """Return the datetime at the start of `hour` on `day`."""
    return datetime.combine(day, time(hour))


def last_shift(run_time: datetime, hour: int) -> tuple[datetime, datetime]:
    """Return the 24-hour window ending at `hour` on the run date."""
    return at_hour(yesterday(run_time), hour), at_hour(run_time.date(), hour)


def month_before(day: date) -> date:
    """Return the same day of the previous month, clamped to that month's last day."""
    previous_month_end = day.replace(day=1) - timedelta(days=1)
    return previous_month_end.replace(day=min(day.day, previous_month_end.day))
