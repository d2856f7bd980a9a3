"""Daily panel membership and the weights that project panelists to the population.

Membership and weights change daily. Daily metrics therefore use each day's weights and attributes,
while cumulative metrics use those of a single base date and exclude anyone not in the panel on that date.
"""

import copy
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from panelwright.errors import RequestError
from panelwright.functions.dates import (
    CALENDAR_FIELDS,
    ALL_WEEKDAYS,
    Day,
    DateFilter,
    as_date,
    calendar_field,
)
from panelwright.functions.numbers import zero_if_null, safe_divide, sum_where
from panelwright.functions.predicates import (
    NamedPredicates,
    Predicate,
    all_of,
    among,
    condition,
)
from panelwright.operators.bounds import (
    broadcast_if_small,
    collect_bounded,
    prevent_broadcast,
)
from panelwright.operators.filters import checked_where
from panelwright.operators.workload import WorkloadEstimator
from panelwright.sources.storage import staged

PERSON_DAY_KEYS = ["resp_id", "research_date"]
PERSON_ATTRIBUTES = ("sex", "age", "education", "income_group", "region", "city")
PROFILE_ATTRIBUTES = ("sex", "education", "income_group", "region")

MEN = "sex = 1"
WOMEN = "sex = 2"
ADULTS = "age >= 18"
SEX_AUDIENCES = {"ALL": None, "MEN": MEN, "WOMEN": WOMEN}

# The column that groups panel dates into periods at each time grain. Each period has its own base date.
GRAINS = {
    "day": "research_date",
    "week": "research_week",
    "month": "research_month",
    "whole": None,
}

MAX_DATES = 40_000
_TIME_TYPES = {"day_type": "string", "weekday": "int"}


def age_between(min_age: int, max_age: int) -> str:
    return f"age BETWEEN {min_age} AND {max_age}"


def median_date(dates: Column) -> Column:
    """Return the median of an array of distinct dates, taking the earlier one if the count is even."""
    return F.get(F.sort_array(dates), F.floor((F.size(dates) - 1) / 2).cast("int"))


@dataclass(frozen=True)
class Periods:
    """Period lookups: ``dates`` maps research dates to a ``period_id`` per grain; ``details`` has a row per period."""

    dates: DataFrame
    details: DataFrame
    base_dates: set[date]


class Panel:
    """The person-day rows for the selected ``days``. ``people`` filters the rows but not the calendar.

    An explicit ``base_date`` may fall outside the selected days, but must be a panel date.
    ``workload`` sizes the partitions used to aggregate activity by person.
    """

    def __init__(
        self,
        person_days: DataFrame,
        days: DateFilter = DateFilter(),
        people: Predicate = None,
        base_date: Day | None = None,
        workload: WorkloadEstimator | None = None,
    ) -> None:
        self._everyone = person_days
        self._days = days
        self._workload = workload
        self._is_selected = all_of(days.cover(), among("day_type", days.day_types))
        self._fixed_base_date = base_date and as_date(base_date)
        self._weighted = self._reporting = checked_where(person_days, people)
        self._resident: Predicate = None

    @property
    def rows(self) -> DataFrame:
        return self._weighted.where(self._is_selected)

    def changed(
        self,
        transform: Callable[[DataFrame], DataFrame],
        *,
        same_attendance: bool = False,
    ) -> "Panel":
        """Return a copy with transformed rows (e.g. households or a saved audience) and the same calendar and base date.

        With ``same_attendance``, a person's activity still counts on the days that ``transform`` filters out.
        """
        panel = copy.copy(self)
        panel._weighted = transform(self._weighted)
        panel._reporting = (
            self._reporting if same_attendance else transform(self._reporting)
        )
        return panel

    def living_in(self, city: str) -> "Panel":
        """Filter the panel to a city's residents. Their activity still counts on days when they lived elsewhere."""
        is_resident = F.col("city") == city
        residents = self.changed(lambda df: df.where(is_resident), same_attendance=True)
        residents._resident = is_resident
        return residents

    def reporting(self) -> "Panel":
        """Return the panel of all person-days whose activity counts, ignoring ``same_attendance`` transforms."""
        return self.changed(lambda _: self._reporting)

    def where(self, people: Predicate) -> "Panel":
        return self.changed(lambda df: checked_where(df, people))

    @cached_property
    def calendar(self) -> list[Row]:
        """The panel dates and their attributes, collected to the driver so that date literals enable file pruning."""
        selected = self._everyone.where(self._is_selected)
        dates = selected.groupBy("research_date", "day_type").agg(
            *map(calendar_field, CALENDAR_FIELDS)
        )
        rows = sorted(collect_bounded(dates, MAX_DATES, "panel dates"))
        return list({row.research_date: row for row in rows}.values())

    @property
    def dates(self) -> list[date]:
        return [row.research_date for row in self.calendar]

    @cached_property
    def base_date(self) -> date | None:
        if not self._fixed_base_date:
            return _median_research_date(self.calendar)
        if self._everyone.where(
            F.col("research_date") == self._fixed_base_date
        ).isEmpty():
            raise RequestError(
                f"the base day {self._fixed_base_date} is not a panel date"
            )
        return self._fixed_base_date

    def ever(self, attribute: str) -> DataFrame:
        """Return each person's distinct values of ``attribute`` across the selected days and the base date."""
        date_filter = self._is_selected | (
            F.col("research_date") == self._fixed_base_date
        )
        return self._weighted.where(date_filter).select("resp_id", attribute).distinct()

    def base(self) -> DataFrame:
        """Return the panelists on the base date, with their weights and attributes as of that date."""
        return self._weighted.where(F.col("research_date") == self.base_date).drop(
            "research_date", "day_type"
        )

    def attach(self, activity: DataFrame) -> DataFrame:
        """Join daily weights and attributes onto ``activity``, dropping rows with no matching person-day."""
        return activity.join(prevent_broadcast(self.rows), PERSON_DAY_KEYS)

    def present(self, activity: DataFrame) -> DataFrame:
        """Filter ``activity`` to people who were in the panel that day, without adding columns."""
        return activity.join(
            prevent_broadcast(self.reporting().rows), PERSON_DAY_KEYS, "left_semi"
        )

    def present_by_person(self, daily_activity: DataFrame) -> DataFrame:
        """Like :meth:`present`, but partition the result by person, ready for aggregation across days.

        Each person's panel days are packed into a bitmap, so the join needs neither the date as a join
        key nor the full panel. The activity must be aggregated by day, which bounds the rows per person.
        """
        start_date, end_date = (
            (self.dates[0], self.dates[-1]) if self.dates else (date.min, date.min)
        )
        offset = f"datediff(research_date, DATE '{start_date}')"
        bitmasks = [
            f"bit_or(if({offset} div 64 = {word_index}, shiftleft(1L, {offset}), 0))"
            for word_index in range((end_date - start_date).days // 64 + 1)
        ]
        attendance = (
            self.reporting()
            .rows.groupBy("resp_id")
            .agg(F.array(*map(F.expr, bitmasks)).alias("attendance"))
        )
        if self._workload:
            # Partition both sides; otherwise the join would inherit its partition count from the attendance side.
            daily_activity = self._workload.partitioned(daily_activity, "resp_id")
            attendance = self._workload.partitioned(attendance, "resp_id")
        return (
            daily_activity.join(prevent_broadcast(attendance), "resp_id")
            .where(
                f"{offset} >= 0 AND getbit(get(attendance, int({offset} div 64)), pmod({offset}, 64)) = 1"
            )
            .drop("attendance")
        )

    def with_day_share(self, activity: DataFrame, audience: Predicate) -> DataFrame:
        """Like :meth:`present`, but add ``day_share``: the person's share of that day's audience (0 if not in it)."""
        totals = (
            checked_where(self.rows, audience)
            .groupBy("research_date")
            .agg(F.sum("weight").alias("day_total"))
        )
        weighted = (
            self.reporting()
            .attach(activity)
            .join(broadcast_if_small(staged(totals)), "research_date", "left")
        )
        share = F.when(
            all_of(self._resident, audience), safe_divide("weight", "day_total")
        )
        return weighted.select(
            *activity.columns, zero_if_null(share).alias("day_share")
        )

    def with_base_weight(self, people: DataFrame, audience: Predicate) -> DataFrame:
        """Add ``base_weight``, which is 0 for anyone not in the audience on the base date."""
        weights = checked_where(self.base(), audience).selectExpr(
            "resp_id", "weight AS base_weight"
        )
        return people.join(prevent_broadcast(weights), "resp_id", "left").fillna(
            0.0, "base_weight"
        )

    def base_population(self, audience: Predicate) -> DataFrame:
        """Return a single row with ``cum_population``, the audience's total weight on the base date."""
        return checked_where(self.base(), audience).agg(
            F.sum("weight").alias("cum_population")
        )

    def daily_population(self, audiences: NamedPredicates) -> DataFrame:
        """Return one row per date, with a column for each audience's total weight."""
        return self.rows.groupBy("research_date").agg(
            *[
                sum_where(condition(audience), "weight").alias(name)
                for name, audience in audiences.items()
            ]
        )

    def periods(
        self,
        grains: Iterable[str],
        time_slices: Sequence[str] = (),
        share_base_date: bool = False,
    ) -> Periods:
        """Group the dates of each time slice into periods, using each period's median date as its base date.

        With ``share_base_date`` or an explicit base date, all ``whole`` periods use the panel's base date.
        """
        shared_base = (
            self.base_date if share_base_date or self._fixed_base_date else None
        )
        dates, details = [], []
        for labels, days in _group_days_by(
            self.calendar, lambda day: tuple(day[name] for name in time_slices)
        ).items():
            weekday_counts = [
                sum(day.weekday == weekday for day in days) for weekday in ALL_WEEKDAYS
            ]
            for grain in grains:
                grain_col = GRAINS[grain]
                periods = _group_days_by(
                    days,
                    lambda day: day[grain_col] if grain_col else days[0].research_date,
                )
                for start, period_days in periods.items():
                    base_date = (
                        not grain_col and shared_base
                    ) or _median_research_date(period_days)
                    dates += [(day.research_date, len(details)) for day in period_days]
                    details.append(
                        (
                            len(details),
                            grain,
                            start,
                            base_date,
                            len(periods),
                            *weekday_counts,
                            *labels,
                        )
                    )
        columns = [
            *(
                "period_id int",
                "grain string",
                "period_start date",
                "base_date date",
                "periods int",
            ),
            *[f"days_on_{weekday} int" for weekday in ALL_WEEKDAYS],
            *[f"{name} {_TIME_TYPES.get(name, 'date')}" for name in time_slices],
        ]
        return Periods(
            self._lookup(dates, ["research_date date", "period_id int"]),
            self._lookup(details, columns),
            {base_date for _, _, _, base_date, *_ in details},
        )

    def people_of(self, periods: Periods) -> DataFrame:
        """Return the panel rows for each period's base date, joined with the period's details."""
        all_dates = periods.base_dates == set(self.dates)
        df = (
            self.rows
            if all_dates
            else self._weighted.where(
                F.col("research_date").isin(sorted(periods.base_dates))
            )
        )
        return (
            df.withColumnRenamed("research_date", "base_date")
            .drop("day_type")
            .join(periods.details, "base_date")
        )

    def _lookup(self, rows: list[tuple], columns: list[str]) -> DataFrame:
        table = pa.table(
            {
                column.split()[0]: [row[i] for row in rows]
                for i, column in enumerate(columns)
            }
        )
        return broadcast_if_small(
            self.rows.sparkSession.createDataFrame(table, ", ".join(columns)), len(rows)
        )


def _median_research_date(days: Sequence[Row]) -> date | None:
    return days[(len(days) - 1) // 2].research_date if days else None


def _group_days_by(
    days: Sequence[Row], key: Callable[[Row], object]
) -> dict[object, list[Row]]:
    groups = defaultdict(list)
    for day in days:
        groups[key(day)].append(day)
    return groups
