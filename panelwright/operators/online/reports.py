"""Audience reports for sites, apps and online ads: reach, contacts, time spent, affinity and banded distributions."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from panelwright.functions.dates import ALL_WEEKDAYS
from panelwright.functions.numbers import marginal_sum
from panelwright.functions.predicates import condition
from panelwright.operators.audience import (
    AudienceAggregator,
    Breakdown,
    Statistics,
    with_total_columns,
    extract_identifiers,
    filter_total_rows,
    with_total_cell,
)
from panelwright.operators.filters import (
    checked_where,
    explode_label_bitmask,
    validate_predicate,
    with_label_bitmask,
)
from panelwright.operators.online.contacts import (
    OBJECT_ATTRIBUTES,
    WebDataset,
    aggregate_daily_visits,
    distinct_themes,
    roll_up_visits,
    visit_aggregates,
)
from panelwright.operators.online.request import (
    WEB_MEASURES,
    WEB_STATISTICS,
    WebRequest,
)
from panelwright.operators.online.sessions import (
    gap_slot,
    merge_sessions,
    session_span_aggregates,
)
from panelwright.operators.panel import GRAINS, PERSON_DAY_KEYS


def web_report(web: WebDataset, request: WebRequest) -> DataFrame:
    """Return the requested keys and statistics, computing only the aggregates their formulas reference."""
    return _WebReportBuilder(web, request).report()


def compute_reach_statistics(
    web: WebDataset, activity: DataFrame, by: Sequence[str], names: Sequence[str]
) -> DataFrame:
    """Compute the named statistics for a custom grouping. ``activity`` must have one row per person, day and ``by``."""
    statistics = Statistics.choose(names, WEB_STATISTICS)
    aggregator = AudienceAggregator(
        web.panel, Breakdown(by), visit_aggregates(), WEB_MEASURES, statistics.inputs
    )
    return aggregator.of(activity).select(*by, *statistics.columns())


class _WebReportBuilder:
    def __init__(self, web: WebDataset, request: WebRequest) -> None:
        self.web, self.request = web, request
        self.statistics = Statistics.choose(request.statistics, request.available())
        self.needed = self.statistics.inputs
        self.with_total = request.total_row or self.statistics.use_totals

        named_slices = {**request.contact_sets(), "object_group": request.object_groups}
        self.named = [column for column, groups in named_slices.items() if groups]
        breakdown = request.breakdown()
        self.cut = replace(breakdown, media=[*breakdown.media, *self.named, "is_total"])
        self.objects = [
            name
            for name in self.cut.media
            if name in (*OBJECT_ATTRIBUTES[request.side], "object_group")
        ]

        self.measures = {
            name: measure
            for name, measure in (WEB_MEASURES | self._scale_measures()).items()
            if any(
                {f"{grain}_{name}", f"total_{grain}_{name}"} & self.needed
                for grain in GRAINS
            )
        }
        self.uses = extract_identifiers(self.measures.values())
        bands = {f"sessions_{band.slug}": band for _, band in request.bands()}
        self.session_bands = {
            name: band for name, band in bands.items() if name in self.uses
        }

    def report(self) -> DataFrame:
        aggs = visit_aggregates() | {name: F.sum(name) for name in self.session_bands}
        flags = {
            name: flag
            for name, flag in self._exclusivity().items()
            if name in self.uses
        }
        aggregator = AudienceAggregator(
            self.web.panel, self.cut, aggs, self.measures, self.needed, per_person=flags
        )
        aggregated = aggregator.of(self._activity(aggregator.partitioning))

        non_object_keys = self.cut.keys_apart_from(self.objects)
        group_sum_cols = sorted(
            name for name in self.needed if name.startswith("group_")
        )
        cells = with_total_columns(
            aggregated, non_object_keys, self.needed
        ).withColumns(
            {
                name: marginal_sum(
                    name.removeprefix("group_"), *non_object_keys, "is_total"
                )
                for name in group_sum_cols
            }
        )
        keys = [*self.cut.groups, *self.named, *self.request.slices, "is_total"]
        return filter_total_rows(
            cells.select(*keys, *self.statistics.columns()), self.request.total_row
        )

    def _activity(self, partition_keys: Sequence[str]) -> DataFrame:
        """Return one row per person, day and report cell, pre-aggregating contacts before exploding them into cells."""
        cell_keys = self.cut.media
        contact_sets = self.request.contact_sets()
        array_cols = self._object_lists()
        needs_dedup = bool(self.session_bands or self.uses & {"contacts", "seconds"})
        predicate = (
            "resource_name IS NOT NULL" if "resource_name" in cell_keys else None
        )
        contacts = self.web.contacts(
            self.request.side,
            counted=needs_dedup,
            keep=predicate,
            others=self.with_total,
        )
        for group_filter in self.request.object_groups.values():
            validate_predicate(contacts, group_filter)

        group_keys = [
            name for name in cell_keys if name not in (*contact_sets, "is_total")
        ]
        if not (self.with_total or array_cols or contact_sets or self.session_bands):
            return self._of_seed(
                aggregate_daily_visits(contacts, group_keys)
            ).withColumn("is_total", F.lit(False))

        group_keys = [*group_keys, "selected", *contact_sets]
        for column, groups in contact_sets.items():
            contacts = with_label_bitmask(contacts, column, groups)
        slots = [gap_slot()] if self.session_bands else []
        visits = aggregate_daily_visits(
            contacts.withColumns(array_cols),
            [*group_keys, *slots],
            *session_span_aggregates(),
        )
        visits = self.web.partitioned(visits, *partition_keys)
        cells = with_total_cell(
            self._of_seed(visits), self.objects, "selected", F.lit(self.with_total)
        )
        for name in array_cols:
            cells = cells.withColumn(name, F.explode_outer(name)).where(
                f"is_total OR {name} IS NOT NULL"
            )
        for column, groups in contact_sets.items():
            cells = explode_label_bitmask(cells, column, groups)
        if self.session_bands:
            cells = merge_sessions(cells, [*PERSON_DAY_KEYS, *cell_keys])
        session_counts = [
            F.count_if(band.holds("seconds")).alias(name)
            for name, band in self.session_bands.items()
        ]
        return roll_up_visits(cells, cell_keys, *session_counts)

    def _object_lists(self) -> dict[str, Column]:
        """Return array columns for the slices in which an object can have multiple values."""
        array_cols = {"theme": distinct_themes()} if "theme" in self.cut.media else {}
        if self.request.object_groups:
            labels = [
                F.when(condition(predicate), name)
                for name, predicate in self.request.object_groups.items()
            ]
            array_cols["object_group"] = F.array_compact(F.array(*labels))
        return array_cols

    def _of_seed(self, visits: DataFrame) -> DataFrame:
        if self.request.seed is None:
            return visits
        seed_contacts = checked_where(
            self.web.contacts("media", others=True), self.request.seed
        )
        seed_days = seed_contacts.select(*PERSON_DAY_KEYS).distinct()
        seed_users = (
            self.web.panel.present_by_person(seed_days).select("resp_id").distinct()
        )
        return visits.join(seed_users, "resp_id", "left_semi")

    def _scale_measures(self) -> dict[str, str]:
        measures = {}
        for scale, band in self.request.bands():
            name = f"{scale}_{band.slug}"
            if scale == "session":
                in_band = f"sessions_{band.slug} > 0"
                measures[f"{name}_sessions"] = (
                    f"if(target_weight > 0, sessions_{band.slug}, 0)"
                )
            elif scale == "minutes":
                days_in_slice = " + ".join(
                    f"days_on_{weekday}" for weekday in ALL_WEEKDAYS
                )
                num_days = days_in_slice if self.cut.time else len(self.web.panel.dates)
                in_band = band.sql(
                    f"try_divide(seconds, 60 * ({num_days}))", high_included=False
                )
            else:
                in_band = band.sql(scale)
            measures[f"{name}_reach"] = f"if({in_band}, target_weight, 0)"
            measures[f"{name}_visitors"] = f"int({in_band} AND target_weight > 0)"
        return measures

    def _exclusivity(self) -> dict[str, Column]:
        """Return flags for whether a person used only this object in the report, and used it via only one use type."""

        def person_window(excluded: Sequence[str]) -> WindowSpec:
            return Window.partitionBy(
                "resp_id",
                "period_id",
                *[name for name in self.cut.media if name not in excluded],
            )

        return {
            "only_object": F.count("*").over(person_window(self.objects)) == 1,
            "only_use": F.col("usetype").isNotNull()
            & (F.count("usetype").over(person_window(["usetype"])) == 1),
        }
