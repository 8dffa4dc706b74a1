"""The reporting period and related date helpers."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta
from zoneinfo import ZoneInfo, ZoneInfoNotFoundError


def get_week_start(day: date) -> date:
    """Return the Monday on or before ``day``."""
    return day - timedelta(days=day.weekday())


def end_time(text: str) -> datetime:
    """Parse an ISO date or timestamp as a period end. A date without a time resolves to 23:59:59."""
    try:
        return datetime.combine(date.fromisoformat(text), time(23, 59, 59))
    except ValueError:
        return datetime.fromisoformat(text)


@dataclass(frozen=True)
class Period:
    """A time range from ``start`` to ``end``, both inclusive, in local time of the IANA time zone ``zone``."""

    start: datetime
    end: datetime
    zone: str = "Europe/Paris"

    def __post_init__(self) -> None:
        if self.start.tzinfo or self.end.tzinfo:
            raise ValueError("bounds are wall-clock times: give the zone separately")
        if self.end < self.start:
            raise ValueError(
                f"the period ends ({self.end}) before it starts ({self.start})"
            )
        try:
            ZoneInfo(self.zone)
        except ZoneInfoNotFoundError as error:
            raise ValueError(f"unknown time zone {self.zone!r}") from error

    def __str__(self) -> str:
        return f"{self.start} to {self.end} {self.zone}"

    @property
    def first_week(self) -> date:
        return get_week_start(self.start.date())

    @property
    def last_week(self) -> date:
        return get_week_start(self.end.date())

    @property
    def first_month(self) -> date:
        return self.start.date().replace(day=1)

    @property
    def last_month(self) -> date:
        return self.end.date().replace(day=1)

    @property
    def quarters(self) -> list[tuple[int, int]]:
        """The ``(year, quarter)`` pairs of all calendar quarters that overlap the period."""
        first, last = (
            bound.year * 4 + (bound.month - 1) // 3 for bound in (self.start, self.end)
        )
        return [(index // 4, index % 4 + 1) for index in range(first, last + 1)]


# Date range and time zone of the standard reports.
DEFAULT_PERIOD = Period(
    datetime(2025, 1, 1, 0, 0, 0), datetime(2026, 5, 17, 23, 59, 59), "Europe/Paris"
)
