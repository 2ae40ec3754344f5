"""Reporting periods derived from a run date, as plain dates to allow predicate pushdown."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``first`` to ``last``; empty if ``last`` is before ``first``."""

    first: date
    last: date

    @classmethod
    def parse(cls, first: str, last: str) -> Period:
        """Parse a period from two ``yyyy-MM-dd`` strings."""
        return cls(date.fromisoformat(first), date.fromisoformat(last))

    @classmethod
    def until(cls, last: date) -> Period:
        """Return the period from the earliest valid date, which is a Monday, to ``last``."""
        return cls(date(1900, 1, 1), last)

    @classmethod
    def last_week(cls, as_of: date) -> Period:
        """Return the latest Monday-to-Sunday week that ends strictly before ``as_of``."""
        sunday = as_of - timedelta(days=as_of.isoweekday())
        return cls(sunday - timedelta(days=6), sunday)

    @classmethod
    def last_month(cls, as_of: date) -> Period:
        """Return the calendar month before the one containing ``as_of``."""
        month_end = as_of - timedelta(days=as_of.day)
        return cls(month_end.replace(day=1), month_end)

    @classmethod
    def reporting_month(cls, as_of: date) -> Period:
        """Return the stock report's movement period, from the first of yesterday's month to last Sunday."""
        return cls(
            (as_of - timedelta(days=1)).replace(day=1), cls.last_week(as_of).last
        )

    def days(self) -> list[date]:
        return [
            self.first + timedelta(days=offset)
            for offset in range((self.last - self.first).days + 1)
        ]

    def months(self) -> list[str]:
        """Return the months that overlap the period, as ``yyyy-MM``."""
        return sorted({f"{day:%Y-%m}" for day in self.days()})


def date_key(day: date) -> int:
    """Convert a date to the ``yyyyMMdd`` integer key used by the POS system."""
    return day.year * 10_000 + day.month * 100 + day.day
