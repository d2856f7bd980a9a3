"""Calendar attributes derived from the research date, and date filters."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelwright.errors import RequestError, require_known
from panelwright.functions.predicates import all_of, any_of

Day = date | str

# Weeks start on Monday (weekday 1). Each period is identified by its start date.
CALENDAR_FIELDS = {
    "weekday": "weekday(research_date) + 1",
    "research_week": "trunc(research_date, 'week')",
    "research_month": "trunc(research_date, 'month')",
    "research_quarter": "trunc(research_date, 'quarter')",
    "research_year": "trunc(research_date, 'year')",
}
TIME_ATTRIBUTES = ("research_date", "day_type", *CALENDAR_FIELDS)

# W = working day, E = weekend, H = holiday, M = day of mourning.
DAY_TYPES = ("W", "E", "H", "M")
ALL_WEEKDAYS = (1, 2, 3, 4, 5, 6, 7)


def as_date(day: Day) -> date:
    try:
        return day if isinstance(day, date) else date.fromisoformat(day)
    except ValueError as error:
        raise RequestError(f"{day!r} is not a date in the form YYYY-MM-DD") from error


def calendar_field(name: str) -> Column:
    """Derive one of ``CALENDAR_FIELDS`` from the ``research_date`` column."""
    return F.expr(CALENDAR_FIELDS[name]).alias(name)


def months_with_look_back(months: Sequence[Day], look_back: int) -> list[date]:
    """Return the start dates of ``months`` and of the ``look_back`` months preceding each."""
    month_indices = {day.year * 12 + day.month - 1 for day in map(as_date, months)}
    all_indices = {
        index - offset for index in month_indices for offset in range(look_back + 1)
    }
    return [date(index // 12, index % 12 + 1, 1) for index in sorted(all_indices)]


@dataclass(frozen=True)
class DateFilter:
    """Filter on the dates included in a report. Ranges are inclusive; an empty field applies no filter."""

    ranges: Sequence[Sequence[Day]] = ()
    weekdays: Sequence[int] = ()
    day_types: Sequence[str] = ()

    def __post_init__(self) -> None:
        require_known("weekday", self.weekdays, ALL_WEEKDAYS)
        require_known("day type", self.day_types, DAY_TYPES)
        for date_range in self.ranges:
            if len(date_range) != 2 or as_date(date_range[0]) > as_date(date_range[1]):
                raise RequestError(f"{date_range!r} is not a first and a last date")

    def cover(self, column: str = "research_date", sql_type: str = "DATE") -> Column:
        """Build the range and weekday predicate for a date or timestamp. Day types need panel data and are ignored.

        ``sql_type`` is the column's SQL type. Literals use the same type to allow predicate pushdown to the file scan.
        """
        bounds = [
            [f"{sql_type} '{as_date(day)}'" for day in date_range]
            for date_range in self.ranges
        ]
        range_predicates = [
            f"{column} >= {start} AND {column} < {end} + INTERVAL 1 DAY"
            for start, end in bounds
        ]
        return all_of(
            any_of(*range_predicates) if range_predicates else None,
            (
                (F.weekday(column) + 1).isin(list(self.weekdays))
                if self.weekdays
                else None
            ),
        )
