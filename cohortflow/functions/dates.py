"""Date ranges and wall-clock arithmetic, independent of the session time zone."""

from __future__ import annotations

import calendar
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, datediff, hour, lit, substring, when


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range from ``first`` to ``last``."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"The range {self.first}..{self.last} ends before it starts."
            )

    @classmethod
    def ending(cls, last: date, look_back_days: int) -> DateRange:
        return cls(last - timedelta(days=look_back_days), last)

    @classmethod
    def months_before(cls, day: date, months: int) -> DateRange:
        """Return the ``months`` calendar months ending the day before ``day``, clamping the start to month end."""
        year, month = divmod(day.year * 12 + day.month - 1 - months, 12)
        first = date(
            year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1])
        )
        return cls(first, day - timedelta(days=1))

    @property
    def days(self) -> list[date]:
        return [
            self.first + timedelta(days=offset)
            for offset in range((self.last - self.first).days + 1)
        ]

    def covers(self, column: str) -> Column:
        return col(column).between(self.first, self.last)


def days_until_fetch(column: str) -> Column:
    """Return the number of days from the date in ``column`` to the row's fetch date."""
    return datediff(col("fetched_at").cast("date"), column)


def format_time_of_day(timestamp: Column) -> Column:
    """Format a timestamp as ``HH:mm:ss``."""
    return substring(timestamp.cast("string"), 12, 8)


def combine_date_time(day: Column, time_of_day: Column) -> Column:
    """Combine a date and an ``HH:mm:ss`` string into a timestamp."""
    return concat(day.cast("string"), lit(" "), time_of_day).try_cast("timestamp_ntz")


def truncate_to_half_day(timestamp: Column) -> Column:
    """Round a timestamp down to midnight or noon."""
    return combine_date_time(
        timestamp.cast("date"),
        when(hour(timestamp) < 12, "00:00:00").otherwise("12:00:00"),
    )


def seconds_between(start: Column, end: Column) -> Column:
    return (end - start).cast("bigint")
