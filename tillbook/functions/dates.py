"""Date and time expressions that are independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime
from zoneinfo import available_timezones

from tillbook.period import Period

MICROS_PER_HOUR = 3600 * 10**6


def date_literal(value: date) -> str:
    """Format a date as a SQL literal."""
    return f"DATE'{value}'"


def timestamp_ntz_literal(value: datetime) -> str:
    """Format a naive datetime as a ``TIMESTAMP_NTZ`` literal."""
    return f"TIMESTAMP_NTZ'{value.isoformat(sep=' ')}'"


def timezone_literal(zone: str) -> str:
    """Format a time zone name as a SQL string literal."""
    return f"'{zone}'"


def to_local_time(timestamp: str, zone: str) -> str:
    """Convert ``timestamp`` to local time in the time zone given by the SQL expression ``zone``."""
    micros = f"unix_micros(from_utc_timestamp({timestamp}, {zone}))"
    return f"timestampadd(MICROSECOND, {micros}, TIMESTAMP_NTZ'1970-01-01 00:00:00')"


def truncate_to_date(unit: str, local_ts: str) -> str:
    """Truncate a local timestamp to the first day of its week (Monday), month, quarter or year."""
    return f"trunc(CAST({local_ts} AS DATE), '{unit}')"


def format_timestamp(local_ts: str) -> str:
    """Format a local timestamp as ``yyyy-MM-dd HH:mm:ss``."""
    return f"left(CAST({local_ts} AS STRING), 19)"


def is_valid_timezone(zone: str) -> str:
    """Check whether ``zone`` is an IANA time zone that Spark supports. Spark alone would also accept ``PST``."""
    unprefixed_zones = tuple(
        sorted(name for name in available_timezones() if "/" not in name)
    )
    trial_cast = f"try_cast(concat('2000-01-01 00:00:00 ', {zone}) AS TIMESTAMP)"
    return rf"(({zone} RLIKE r'^\w+/[\w/+-]+\z' OR {zone} IN {unprefixed_zones}) AND {trial_cast} IS NOT NULL)"


def micros_between(start: str, end: str) -> str:
    """Return the elapsed microseconds between two timestamps."""
    return f"(unix_micros({end}) - unix_micros({start}))"


def seconds_between(start: str, end: str) -> str:
    """Return the elapsed whole seconds between two timestamps."""
    return f"({micros_between(start, end)} DIV 1000000)"


def weeks_between(start: str, end: str) -> str:
    """Return the number of weeks between two Mondays."""
    return f"CAST(datediff({end}, {start}) DIV 7 AS INT)"


def period_week_starts(period: Period) -> str:
    """Return an array with the start date (Monday) of every week in the period."""
    span_days = (period.last_week - period.first_week).days
    return f"transform(sequence(0, {span_days}, 7), days -> date_add({date_literal(period.first_week)}, days))"
