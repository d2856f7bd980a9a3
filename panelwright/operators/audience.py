"""Weighted aggregations for TV and web reach, rating and frequency metrics.

Reach is a weighted distinct count of people, so activity is first aggregated to one row per person,
period and report cell before weights are summed. Denominators come from the panel, because they must
include people with no activity. Sums are named ``<grain>_<measure>``, such as ``week_reach`` (weekly
reach summed over all weeks), and each statistic is a SQL formula over these sums.
"""

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwright.errors import RequestError, require_known
from panelwright.functions.dates import (
    CALENDAR_FIELDS,
    ALL_WEEKDAYS,
    TIME_ATTRIBUTES,
    calendar_field,
)
from panelwright.functions.numbers import zero_if_null, reference_cell_value
from panelwright.functions.predicates import (
    NamedPredicates,
    Predicate,
    all_of,
    any_of,
    condition,
)
from panelwright.operators.bounds import broadcast_if_small
from panelwright.operators.filters import (
    checked_where,
    validate_predicate,
    explode_group_labels,
)
from panelwright.operators.joins import attach_totals, null_safe_join
from panelwright.operators.panel import (
    GRAINS,
    PERSON_ATTRIBUTES,
    PERSON_DAY_KEYS,
    Panel,
    Periods,
)
from panelwright.sources.storage import staged

MARKET = "market"

# SQL expressions for each panel row's contribution to the denominators.
POPULATION_MEASURES = {
    "population": "target_weight",
    "base_population": "weight",
    "panel": "int(target_weight > 0)",
}


def extract_identifiers(formulas: Iterable[str]) -> set[str]:
    """Extract the identifiers from SQL formulas, so that only the referenced sums are computed."""
    return {
        identifier
        for formula in formulas
        for identifier in re.findall(r"[a-z]\w*", formula)
    }


@dataclass(frozen=True)
class Statistics:
    """The requested statistics, each defined as a SQL formula over named sums."""

    formulas: Mapping[str, str]

    @classmethod
    def choose(cls, names: Sequence[str], available: Mapping[str, str]) -> "Statistics":
        if not names:
            raise RequestError("ask for at least one statistic")
        require_known("statistic", names, available)
        return cls({name: available[name] for name in names})

    @property
    def inputs(self) -> set[str]:
        return extract_identifiers(self.formulas.values())

    @property
    def use_totals(self) -> bool:
        return any(name.startswith("total_") for name in self.inputs)

    def columns(self) -> list[Column]:
        return [F.expr(formula).alias(name) for name, formula in self.formulas.items()]


@dataclass(frozen=True)
class Breakdown:
    """The grouping dimensions of a report. People, named groups and time split the population; media do not.

    ``base`` is the reference audience for affinities, and ``target`` is the audience being reported on.
    ``outcomes`` are grouping keys that are only available after aggregating by person and period.
    """

    media: Sequence[str] = ()
    people: Sequence[str] = ()
    time: Sequence[str] = ()
    groups: Mapping[str, NamedPredicates] = field(default_factory=dict)
    base: Predicate = None
    target: Predicate = None
    outcomes: Sequence[str] = ()

    @classmethod
    def of_slices(
        cls,
        slices: Sequence[str],
        media_attributes: Iterable[str],
        groups: Mapping[str, NamedPredicates] | None = None,
        base: Predicate = None,
        target: Predicate | NamedPredicates = None,
    ) -> "Breakdown":
        """Validate slices and classify them as media, people or time. Columns with no named groups are omitted.

        A mapping of named targets adds a ``target`` slice, in which each target is compared with the whole base.
        """
        require_known(
            "slice", slices, [*media_attributes, *PERSON_ATTRIBUTES, *TIME_ATTRIBUTES]
        )
        if len(set(slices)) < len(slices):
            raise RequestError(f"a slice is named twice in {', '.join(slices)}")
        people = [name for name in slices if name in (*PERSON_ATTRIBUTES, MARKET)]
        time = [name for name in slices if name in TIME_ATTRIBUTES]
        media = [name for name in slices if name not in (*people, *time)]
        active_groups = {
            column: predicates
            for column, predicates in (groups or {}).items()
            if predicates
        }
        if isinstance(target, Mapping):
            active_groups["target"] = dict.fromkeys(target)
            target = any_of(
                *[
                    all_of(F.col("target") == name, predicate)
                    for name, predicate in target.items()
                ]
            )
        return cls(media, people, time, active_groups, base, target)

    @property
    def segments(self) -> list[str]:
        return [*self.groups, *self.people]

    @property
    def keys(self) -> list[str]:
        return [*self.segments, *self.time, *self.media, *self.outcomes]

    @property
    def markets(self) -> list[str]:
        """The market column, if it is a slice. It splits the population, but is already present on activity rows."""
        return [name for name in self.people if name == MARKET]

    @property
    def attributes_read(self) -> set[str]:
        """A superset of the column names that :meth:`segment` reads."""
        predicates = [
            self.base,
            self.target,
            *(group for groups in self.groups.values() for group in groups.values()),
        ]
        return {
            "weight",
            *self.people,
            *extract_identifiers(str(predicate).lower() for predicate in predicates),
        } | ({"city"} if self.markets else set())

    def keys_apart_from(self, object_keys: Sequence[str]) -> list[str]:
        """Return the grouping keys shared by a cell and its total row."""
        return [key for key in self.keys if key not in (*object_keys, "is_total")]

    def segment(self, people: DataFrame) -> DataFrame:
        """Filter to the base audience, explode named groups and add ``target_weight`` (0 outside the target)."""
        df = checked_where(people, self.base)
        if self.markets:
            df = (
                df.where(f"{MARKET} = city")
                if MARKET in df.columns
                else df.withColumn(MARKET, F.col("city"))
            )
        for column, groups in self.groups.items():
            df = explode_group_labels(df, column, groups)
        validate_predicate(df, self.target)
        return df.withColumn(
            "target_weight",
            F.when(condition(self.target), F.col("weight")).otherwise(0.0),
        )


def aggregate_person_periods(
    activity: DataFrame,
    panel: Panel,
    periods: Periods,
    media_keys: Sequence[str],
    aggregations: Mapping[str, Column],
    keep_unmatched: bool = False,
) -> DataFrame:
    """Aggregate to one row per person, period and media cell, with weight and attributes as of the period's base day.

    People who were not in the panel on that day are dropped, or kept with null weight and attributes if
    ``keep_unmatched`` is set. The daily ``activity`` is shuffled only once for all grains.
    """
    return (
        panel.present_by_person(activity)
        .join(periods.dates, "research_date")
        .groupBy("resp_id", "period_id", *media_keys)
        .agg(*[aggregation.alias(name) for name, aggregation in aggregations.items()])
        .join(
            panel.people_of(periods),
            ["resp_id", "period_id"],
            "left" if keep_unmatched else "inner",
        )
    )


@dataclass(frozen=True)
class AudienceAggregator:
    """Computes the ``needed`` sums of a report in a single pass over the activity.

    ``activity`` has one row per person, date and media cell. ``amounts`` maps its columns to the
    aggregates that roll them up from days to periods. ``measures`` are SQL expressions for each
    person-period's contribution to a sum. They may reference ``per_person`` columns, such as window functions over
    the period. Daily measures may also reference ``day_target``, the total weight of the target on that day.
    """

    panel: Panel
    cut: Breakdown
    amounts: Mapping[str, Column]
    measures: Mapping[str, str]
    needed: set[str]
    population_measures: Mapping[str, str] = field(
        default_factory=lambda: POPULATION_MEASURES
    )
    one_base_date: bool = False
    per_person: Mapping[str, Column] = field(default_factory=dict)

    @property
    def partitioning(self) -> list[str]:
        """The keys of the first join with the panel. Partitioning activity by them avoids a shuffle."""
        grains = self._grains(self.measures)
        is_simple = not (self.cut.segments or self.cut.time or self.per_person)
        return (
            PERSON_DAY_KEYS
            if grains in ([], ["day"]) or (grains == ["day", "whole"] and is_simple)
            else ["resp_id"]
        )

    def of(self, activity: DataFrame, cells: DataFrame | None = None) -> DataFrame:
        """Return one row of sums per cell with activity, or per row of ``cells`` if provided."""
        grains = self._grains(self.measures) or ["day"]
        if self.partitioning != PERSON_DAY_KEYS:
            cell_keys = [*self.cut.media, *self.cut.markets]
            df = aggregate_person_periods(
                activity, self.panel, self._periods(grains), cell_keys, self.amounts
            )
            sums = self._add_up(df, grains)
        elif "whole" in grains:
            sums = self._days_and_whole(activity)
        else:
            sums = self._add_up(self._days(activity), grains)
        if cells is not None:
            sums = null_safe_join(cells, sums, self.cut.keys).fillna(
                0, list(self.needed & set(sums.columns))
            )
        return self.with_population(sums)

    def with_population(self, sums: DataFrame) -> DataFrame:
        """Add the required denominators: panel-level sums and calendar counts of periods and days."""
        calendar_counts = {
            name: name
            for name in ("periods", *[f"days_on_{weekday}" for weekday in ALL_WEEKDAYS])
        }
        grains = self._grains({**self.population_measures, **calendar_counts})
        if not grains:
            return sums
        keys = [*self.cut.segments, *self.cut.time]
        population = (
            self.cut.segment(self.panel.people_of(self._periods(grains)))
            .groupBy(*keys)
            .agg(
                *self._aggregates(grains, self.population_measures),
                *self._aggregates(grains, calendar_counts, "max(if({}, {}, NULL))"),
            )
        )
        return attach_totals(sums, population, keys)

    def _wanted(self, grain: str, measures: Mapping[str, str]) -> dict[str, str]:
        prefixed = {f"{grain}_{name}": measure for name, measure in measures.items()}
        return {
            name: measure
            for name, measure in prefixed.items()
            if {name, f"total_{name}"} & self.needed
        }

    def _grains(self, measures: Mapping[str, str]) -> list[str]:
        return [grain for grain in GRAINS if self._wanted(grain, measures)]

    def _periods(self, grains: Sequence[str]) -> Periods:
        return self.panel.periods(grains, self.cut.time, self.one_base_date)

    def _aggregates(
        self,
        grains: Sequence[str],
        measures: Mapping[str, str],
        template: str = "sum(if({}, {}, 0))",
    ) -> list[Column]:
        return [
            F.expr(template.format(f"grain = '{grain}'", measure)).alias(name)
            for grain in grains
            for name, measure in self._wanted(grain, measures).items()
        ]

    def _days(self, activity: DataFrame) -> DataFrame:
        """Add panel and period columns at day grain. Each day is its own base day, so no aggregation is needed."""
        time_cols = {
            name: calendar_field(name)
            for name in self.cut.time
            if name in CALENDAR_FIELDS
        }
        return self.panel.attach(activity).withColumns(
            {
                "grain": F.lit("day"),
                "period_id": F.col("research_date"),
                "base_date": F.col("research_date"),
                **time_cols,
            }
        )

    def _with_day_target(self, people: DataFrame, date_col: str) -> DataFrame:
        if "day_target" not in extract_identifiers(
            self._wanted("day", self.measures).values()
        ):
            return people
        keys = [date_col, *self.cut.segments]
        panel_df = self.cut.segment(self.panel.rows).withColumn(
            date_col, F.col("research_date")
        )
        totals = staged(
            panel_df.groupBy(*keys).agg(F.sum("target_weight").alias("day_target"))
        )
        return null_safe_join(people, broadcast_if_small(totals), keys)

    def _add_up(self, df: DataFrame, grains: Sequence[str]) -> DataFrame:
        for name, column in self.per_person.items():
            df = df.withColumn(name, column)
        people = self._with_day_target(self.cut.segment(df), "base_date")
        aggs = self._aggregates(grains, self.measures)
        return (
            people.groupBy(*self.cut.keys).agg(*aggs)
            if aggs
            else people.select(*self.cut.keys).distinct()
        )

    def _days_and_whole(self, activity: DataFrame) -> DataFrame:
        """Compute daily sums in the same aggregation as per-person totals to avoid reshuffling the person-days."""
        daily_measures = self._wanted("day", self.measures)
        whole_measures = self._wanted("whole", self.measures)
        base_people = self.cut.segment(self.panel.base())
        base_weight = F.when(condition(self.cut.base), F.col("weight")).otherwise(0.0)
        daily_df = replace(self.cut, base=None).segment(
            self.panel.attach(activity).withColumn("weight", base_weight)
        )
        person_totals = (
            self._with_day_target(daily_df, "research_date")
            .groupBy("resp_id", *self.cut.media)
            .agg(
                F.max("weight").alias("top_weight"),
                *[
                    aggregation.alias(name)
                    for name, aggregation in self.amounts.items()
                ],
                *[
                    F.expr(f"sum({measure}) AS {name}")
                    for name, measure in daily_measures.items()
                ],
            )
        )
        return (
            person_totals.join(base_people, "resp_id", "left")
            .where((F.col("top_weight") > 0) | F.col("weight").isNotNull())
            .groupBy(*self.cut.media)
            .agg(
                *[F.sum(name).alias(name) for name in daily_measures],
                *[
                    F.expr(f"coalesce(sum({measure}), 0) AS {name}")
                    for name, measure in whole_measures.items()
                ],
            )
        )


def with_total_cell(
    activity: DataFrame,
    object_keys: Sequence[str],
    cell_filter: Predicate,
    total_filter: Predicate,
) -> DataFrame:
    """Emit each row for its own cell if it matches ``cell_filter``, and for the total if it matches ``total_filter``.

    Total rows (all TV or the whole internet) are flagged with ``is_total``. They ignore ``cell_filter`` and have
    nulls in the ``object_keys`` columns.
    """
    exploded = explode_group_labels(
        activity, "is_total", {False: cell_filter, True: total_filter}
    )
    return exploded.withColumns(
        {name: F.when(~F.col("is_total"), F.col(name)) for name in object_keys}
    )


def filter_total_rows(report: DataFrame, include_totals: bool) -> DataFrame:
    """Keep or drop total rows. Kept totals retain the ``is_total`` flag, because object keys can also be null."""
    return report if include_totals else report.where("NOT is_total").drop("is_total")


def with_total_columns(
    sums: DataFrame, keys: Sequence[str], required_cols: Iterable[str]
) -> DataFrame:
    """Add each required ``total_<sum>`` column, taking its value from the total row with the same ``keys``."""
    return sums.withColumns(
        {
            name: zero_if_null(
                reference_cell_value(
                    F.col("is_total"), name.removeprefix("total_"), *keys
                )
            )
            for name in sorted(required_cols)
            if name.startswith("total_")
        }
    )
