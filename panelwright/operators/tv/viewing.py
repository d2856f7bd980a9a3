"""Metered TV viewing, filtered to a report's dates, locations and market."""

import copy
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwright.errors import RequestError
from panelwright.functions.clock import DAY_SECONDS
from panelwright.functions.dates import Day, DateFilter
from panelwright.functions.predicates import NamedPredicates, Predicate, all_of, among
from panelwright.operators.bounds import broadcast_if_small, prevent_broadcast
from panelwright.operators.filters import (
    checked_where,
    explode_label_bitmask,
    with_label_bitmask,
)
from panelwright.operators.joins import build_matrix_cells
from panelwright.operators.panel import PERSON_ATTRIBUTES, PERSON_DAY_KEYS, Panel
from panelwright.operators.tv.intervals import (
    Daypart,
    clip_to_dayparts,
    split_into_bands,
    length,
    keep_longest_per_start,
    merge_runs,
    daypart_pushdown_filter,
    deduplicate_skewed_intervals,
    without_overlaps,
)
from panelwright.operators.workload import WorkloadEstimator
from panelwright.sources.storage import staged
from panelwright.sources.tables import LazyDataFrame

# Minimum viewing time for a person to count as a viewer.
MIN_REACH_SECONDS = 60

CHANNEL_ATTRIBUTES = ("channel", "holding", "theme", "is_thematic", "channel_city")
CONTEXT_ATTRIBUTES = ("location_code", "platform", "playback")

# Named location, platform and playback filters. Playback is 0 for live, 1 for later that day, else the delay in days.
LOCATION_FILTERS = {
    "HOME": "location_code = 1",
    "COUNTRY_HOUSE": "location_code = 2",
    "OUT_OF_HOME": "location_code = 4",
    "ALL": None,
}
PLATFORM_FILTERS = {
    "TV": "platform = 1",
    "DESKTOP": "platform = 2",
    "MOBILE": "platform = 3",
    "ONLINE": "platform IN (2, 3)",
    "ALL": None,
}
PLAYBACK_FILTERS = {
    "LIVE": "playback = 0",
    "LATER_SAME_DAY": "playback = 1",
    "SAME_DAY": "playback IN (0, 1)",
    "DAYS_2_7": "playback BETWEEN 2 AND 7",
    "DAYS_2_28": "playback BETWEEN 2 AND 28",
    "CONSOLIDATED": None,
}

# Definitions of "total TV": all recognised channels, thematic channels only, or any use of the TV set.
TOTAL_TYPES = {
    "CHANNELS": "channel_id IS NOT NULL",
    "THEMATIC": "is_thematic",
    "TV_SET": None,
}


@dataclass(frozen=True)
class TvScope:
    """Filters that define the scope of a TV report. An empty field applies no filter.

    ``channels`` is a predicate on ``channel_id`` and the catalogue attributes; it selects the reported channels
    without affecting total TV. ``city`` restricts the report to that city's residents and available channels.
    The ``market`` slice does the same for every city with a local channel, or only for those in ``markets``.
    ``base_date`` overrides the middle date as the base day for cumulative statistics.
    """

    days: DateFilter = DateFilter()
    channels: Predicate = None
    locations: Sequence[int] = ()
    platforms: Sequence[int] = ()
    playbacks: Sequence[int] = ()
    city: str | None = None
    base_date: Day | None = None
    markets: Sequence[str] = ()


class Television:
    """TV sessions, panel and channel catalogue for a report scope.

    Set ``bucketed`` if the sessions are bucketed by person, so that grouping by person needs no shuffle.
    """

    def __init__(
        self,
        sessions: DataFrame,
        person_days: DataFrame,
        catalog: DataFrame,
        scope: TvScope = TvScope(),
        bucketed: bool = False,
    ) -> None:
        self.scope = scope
        self._sessions = sessions
        self._person_days = person_days
        self._catalog = catalog
        self._workload = WorkloadEstimator(
            LazyDataFrame(lambda: sessions.where(scope.days.cover())),
            LazyDataFrame(lambda: person_days.where(scope.days.cover())),
            bucketed=bucketed,
        )

    @cached_property
    def panel(self) -> Panel:
        panel = Panel(
            self._person_days,
            self.scope.days,
            base_date=self.scope.base_date,
            workload=self._workload,
        )
        return panel.living_in(self.scope.city) if self.scope.city else panel

    @cached_property
    def sessions(self) -> DataFrame:
        in_scope = all_of(
            self.on_selected_days(),
            among("location_code", self.scope.locations),
            among("platform", self.scope.platforms),
            among("playback", self.scope.playbacks),
        )
        return self.in_market(self._sessions.where(in_scope))

    def on_selected_days(self) -> Column:
        """Return a ``research_date`` filter. Day types are resolved through the panel, as other tables lack them."""
        return (
            F.col("research_date").isin(self.panel.dates)
            if self.scope.days.day_types
            else self.scope.days.cover()
        )

    def channels(self) -> DataFrame:
        """Return the catalogue's channels, keyed by ``channel_id``."""
        columns = [
            "holding",
            "themes",
            "is_thematic",
            "city AS channel_city",
            "buying_audience",
        ]
        channels = self._catalog.where("kind = 'channel'")
        return channels.selectExpr(
            "object_id AS channel_id", "object_name AS channel", *columns
        )

    def described(self, df: DataFrame) -> DataFrame:
        """Left join the channel attributes, which are null for channels missing from the catalogue."""
        return df.join(broadcast_if_small(self.channels()), "channel_id", "left")

    def selected(self, df: DataFrame) -> DataFrame:
        """Filter to the in-scope channels. Apply this after computing shares."""
        if self.scope.channels is None:
            return df
        return checked_where(self.described(df), self.scope.channels).select(
            *df.columns
        )

    def in_market(self, df: DataFrame) -> DataFrame:
        if not self.scope.city:
            return df
        available_channels = self.channels().where(
            is_available_in(F.lit(self.scope.city))
        )
        return df.join(
            broadcast_if_small(available_channels), "channel_id", "left_semi"
        )

    def markets(self) -> DataFrame:
        """Return one row per in-scope ``market``, which is a city with a local channel."""
        cities = (
            self.channels()
            .select(F.col("channel_city").alias("market"))
            .dropna()
            .distinct()
        )
        return cities.where(all_of(among("market", self.scope.markets)))

    @cached_property
    def market_channels(self) -> DataFrame:
        """One row per ``market`` and ``channel_id`` available in that market."""
        national = build_matrix_cells(
            self.markets(),
            self.channels().where("channel_city IS NULL").select("channel_id"),
        )
        local = (
            self.channels()
            .selectExpr("channel_city AS market", "channel_id")
            .join(self.markets(), "market")
        )
        return broadcast_if_small(staged(national.unionByName(local)))

    def residents(self) -> Panel:
        """Return the panel filtered to residents of the in-scope markets."""
        cities = broadcast_if_small(self.markets().toDF("city"))
        return self.panel.changed(
            lambda df: df.join(cities, "city", "left_semi"), same_attendance=True
        )

    def by_market(self) -> "Television":
        """Return a copy with each resident's sessions repeated per ``market`` they ever live in that has the channel.

        For panelists who move, the market is resolved later, from the day whose weight a statistic uses.
        """
        residents = self.residents()
        home_markets = prevent_broadcast(
            residents.ever("city").withColumnRenamed("city", "market")
        )
        sessions = (
            deduplicate_sessions(self.sessions)
            .join(home_markets, "resp_id")
            .join(self.market_channels, ["market", "channel_id"])
        )
        return self._with(sessions, residents)

    def among(self, panelists: DataFrame) -> "Television":
        """Return a copy restricted to the ``resp_id`` values in ``panelists``, such as a saved audience."""
        return self._with(
            self.sessions,
            self.panel.changed(lambda df: df.join(panelists, "resp_id", "left_semi")),
        )

    def of_sessions(self, sessions: DataFrame) -> "Television":
        return self._with(sessions, self.panel)

    def only_selected(self) -> "Television":
        """Filter sessions to the in-scope channels before the shuffle, for reports that do not need total TV."""
        return self.of_sessions(self.selected(self.sessions))

    def as_households(self) -> "Television":
        """Return a household-level copy, in which a household is viewing whenever any member is.

        Each household takes its members' maximum household weight that day and the oldest member's attributes.
        Deduplication costs a shuffle, so it is limited to skewed person-days and household ids shared by too
        many people.
        """

        def aggregate_households(person_days: DataFrame) -> DataFrame:
            household_days = person_days.groupBy("household_id", "research_date").agg(
                F.max("household_weight").alias("weight"),
                *[
                    F.max_by(name, F.struct("age", "resp_id")).alias(name)
                    for name in ("day_type", *PERSON_ATTRIBUTES)
                ],
            )
            return household_days.withColumnRenamed("household_id", "resp_id")

        member_days = self._person_days.where(self.scope.days.cover()).withColumn(
            "resp_id", F.col("household_id")
        )
        is_skewed = self._workload.crowded(member_days, *PERSON_DAY_KEYS)
        member_sessions = self.panel.attach(
            deduplicate_sessions(self.sessions, self._flooded)
        )
        sessions = deduplicate_sessions(
            member_sessions.withColumn("resp_id", F.col("household_id")), is_skewed
        )
        return self._with(sessions, self.panel.changed(aggregate_households))

    def spans(
        self,
        *,
        dayparts: Mapping[str, Daypart] | None = None,
        contexts: Mapping[str, NamedPredicates] | None = None,
        by: Sequence[str] = (),
        unrecognised: bool = False,
        as_runs: bool = False,
        band_seconds: int | None = None,
    ) -> DataFrame:
        """Return non-overlapping viewing intervals per person, day and channel.

        ``contexts`` defines named sets of sessions, such as locations, and ``by`` lists context attributes;
        overlaps are removed separately within each. ``unrecognised`` includes sessions with no channel.
        ``as_runs`` also merges adjacent intervals, and ``band_seconds`` splits intervals into fixed-width bands
        identified by ``band_start``. The result is partitioned by person and day, so the panel join and daily
        aggregations need no further shuffle.
        """
        contexts = contexts or {}
        if name_conflicts := set(contexts) & set(self.sessions.columns):
            raise RequestError(
                f"sets of sessions need a name of their own, not {', '.join(name_conflicts)}"
            )
        keys = [*PERSON_DAY_KEYS, "channel_id", *by, *contexts]
        session_filter = all_of(
            None if unrecognised else "channel_id IS NOT NULL",
            daypart_pushdown_filter(dayparts) if dayparts else None,
        )
        spans = self.sessions.where(session_filter)
        for column, predicates in contexts.items():
            spans = with_label_bitmask(spans, column, predicates)
        spans = deduplicate_skewed_intervals(spans, keys, self._flooded)
        spans = self._workload.partitioned(
            spans, *PERSON_DAY_KEYS, added_rows=partial(self._cuts, band_seconds)
        )
        for column, predicates in contexts.items():
            spans = explode_label_bitmask(spans, column, predicates)
        spans = (merge_runs if as_runs else without_overlaps)(
            spans.select(*keys, "start_s", "end_s"), keys
        )
        spans = clip_to_dayparts(spans, dayparts) if dayparts else spans
        return split_into_bands(spans, band_seconds) if band_seconds else spans

    def _cuts(self, band_seconds: int | None) -> float:
        """Estimate how many rows are added by splitting sessions at band boundaries, one per boundary crossed."""
        if not band_seconds:
            return 0
        sessions = self._sessions.where(self.scope.days.cover() & ~self._flooded).where(
            "end_s > start_s"
        )
        (total_seconds,) = sessions.selectExpr(
            f"sum(least(double(end_s) - start_s, {DAY_SECONDS}))"
        ).first()
        return (total_seconds or 0) / band_seconds

    @cached_property
    def _flooded(self) -> Column:
        """Predicate matching skewed person-days, where a faulty meter sent too many sessions for a single task."""
        return self._workload.crowded(
            self._sessions.where(self.scope.days.cover()), *PERSON_DAY_KEYS
        )

    def _with(self, sessions: DataFrame, panel: Panel) -> "Television":
        clone = copy.copy(self)
        clone.sessions, clone.panel = sessions, panel
        return clone


def deduplicate_sessions(
    sessions: DataFrame, is_skewed: Column | None = None
) -> DataFrame:
    """Deduplicate repeated meter records so sessions are safe to join by person and day, without losing viewing.

    If ``is_skewed`` is given, only the person-days that match it are deduplicated.
    """
    keys = [*PERSON_DAY_KEYS, "channel_id", *CONTEXT_ATTRIBUTES]
    return (
        keep_longest_per_start(sessions, keys)
        if is_skewed is None
        else deduplicate_skewed_intervals(sessions, keys, is_skewed)
    )


def aggregate_daily_seconds(spans: DataFrame, *keys: str) -> DataFrame:
    """Sum the ``seconds`` viewed per person, day and ``keys``."""
    return spans.groupBy(*PERSON_DAY_KEYS, *keys).agg(F.sum(length()).alias("seconds"))


def is_viewer() -> Column:
    return F.col("seconds") >= MIN_REACH_SECONDS


def is_available_in(city: Column) -> Column:
    """Return whether a catalogued channel is national or broadcasts in ``city``."""
    return F.col("channel").isNotNull() & (
        F.col("channel_city").isNull() | (F.col("channel_city") == city)
    )


def is_in_buying_audience() -> Column:
    """Return whether a person matches the channel's ``buying_audience``, treating null fields as unrestricted."""
    return F.expr(
        "buying_audience IS NOT NULL AND sex = coalesce(buying_audience.sex, sex) "
        "AND age BETWEEN coalesce(buying_audience.age_from, age) AND coalesce(buying_audience.age_to, age)"
    )


def join_buying_audiences(
    sex_and_age_cells: DataFrame, channels: DataFrame
) -> DataFrame:
    """Join aggregates by sex and age to each channel whose buying audience includes them."""
    buying_audiences = channels.select(
        "channel_id", "buying_audience", F.explode(F.lit([1, 2])).alias("sex")
    )
    return sex_and_age_cells.join(broadcast_if_small(buying_audiences), "sex").where(
        is_in_buying_audience()
    )
