"""Online advertising reports based on weighted panel contacts or unweighted ad-tag hits."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwright.errors import RequestError, require_known
from panelwright.functions.bands import parse_bands
from panelwright.functions.dates import CALENDAR_FIELDS, DateFilter, calendar_field
from panelwright.functions.numbers import marginal_sum, sum_where
from panelwright.functions.predicates import Predicate, all_of, among
from panelwright.operators.audience import Statistics, aggregate_person_periods
from panelwright.operators.filters import checked_where
from panelwright.operators.joins import attach_totals
from panelwright.operators.online.contacts import (
    CONTACT_ATTRIBUTES,
    OBJECT_ATTRIBUTES,
    WebDataset,
    build_object_lookup,
)
from panelwright.operators.panel import GRAINS

AREA_TYPES = ("campaign", "network")
HIT_ATTRIBUTES = (
    "tag_name",
    "partner",
    "area_type",
    "country",
    "province",
    "city",
    "device",
    "usetype",
)
COUNTER_SLICES = (
    "research_date",
    *CALENDAR_FIELDS,
    *OBJECT_ATTRIBUTES["ad"],
    *HIT_ATTRIBUTES,
)

MONITORING_STATISTICS = {
    "ots_000": "ots / 1000",
    "sov_per": "try_divide(100 * ots, all_ots)",
    "reach_000": "reach / 1000",
    "reach_per": "try_divide(100 * reach, population)",
    "frequency": "try_divide(ots, reach)",
    "days_on_air": "days_on_air",
    "grp": "try_divide(100 * ots, population)",
    "sample_n": "visitors",
}


@dataclass(frozen=True)
class MonitoringRequest:
    """Request for ad exposure metrics by ad hierarchy level. Share of voice is computed within the other ``slices``.

    ``grains`` adds the slices ``grain`` and ``period_start``, with each period weighted as of its own base day.
    Each frequency band in ``bands`` makes its own reach statistics available, such as ``reach_2_4_000``.
    """

    slices: Sequence[str] = ("usetype", "advertiser", "brand")
    statistics: Sequence[str] = (
        "ots_000",
        "sov_per",
        "reach_000",
        "reach_per",
        "frequency",
        "days_on_air",
    )
    grains: Sequence[str] = ()
    bands: Sequence[str] = ()
    audience: Predicate = None

    def __post_init__(self) -> None:
        require_known(
            "slice", self.slices, [*OBJECT_ATTRIBUTES["ad"], *CONTACT_ATTRIBUTES["ad"]]
        )
        require_known("grain", self.grains, GRAINS)
        Statistics.choose(self.statistics, self.available())

    def available(self) -> dict[str, str]:
        statistics = dict(MONITORING_STATISTICS)
        for band in parse_bands(self.bands):
            statistics[f"reach_{band.slug}_000"] = f"reach_{band.slug} / 1000"
            statistics[f"reach_{band.slug}_per"] = (
                f"try_divide(100 * reach_{band.slug}, population)"
            )
        return statistics


def monitoring_report(web: WebDataset, request: MonitoringRequest) -> DataFrame:
    """Build the ad monitoring report.

    Each person's dates are exploded to count a cell's days on air, but their weight is counted only once.
    """
    statistics = Statistics.choose(request.statistics, request.available())
    periods = web.panel.periods(dict.fromkeys(request.grains or ["whole"]))
    period_keys = ["grain", "period_start"]
    slices = list(request.slices)
    dates = (
        F.collect_list("research_date")
        if "days_on_air" in statistics.inputs
        else F.array(F.lit(0))
    )
    aggs = {"contacts": F.sum("contacts"), "dates": dates}
    person_periods = aggregate_person_periods(
        web.visits("ad", slices, counted=True), web.panel, periods, slices, aggs
    )

    measures = {"visitors": "1", "reach": "weight", "ots": "weight * contacts"}
    measures |= {
        f"reach_{band.slug}": f"if({band.sql('contacts')}, weight, 0)"
        for band in parse_bands(request.bands)
    }
    sums = (
        checked_where(person_periods, request.audience)
        .select(
            *period_keys,
            *slices,
            "weight",
            "contacts",
            F.posexplode("dates").alias("position", "on_air"),
        )
        .groupBy(*period_keys, *slices, "on_air")
        .agg(
            *[
                sum_where(F.col("position") == 0, F.expr(measure)).alias(name)
                for name, measure in measures.items()
            ]
        )
        .groupBy(*period_keys, *slices)
        .agg(
            *[F.sum(name).alias(name) for name in measures],
            F.count("*").alias("days_on_air"),
        )
        .withColumn(
            "all_ots",
            marginal_sum(
                "ots",
                *period_keys,
                *[name for name in slices if name in CONTACT_ATTRIBUTES["ad"]],
            ),
        )
    )
    if "population" in statistics.inputs:
        universe = checked_where(web.panel.people_of(periods), request.audience)
        sums = attach_totals(
            sums,
            universe.groupBy(*period_keys).agg(F.sum("weight").alias("population")),
            period_keys,
        )
    report = sums.withColumn(
        "period_start", F.when(F.col("grain") != "whole", F.col("period_start"))
    )
    return report.select(
        *(period_keys if request.grains else []), *slices, *statistics.columns()
    )


@dataclass(frozen=True)
class CounterRequest:
    """Request for unweighted ad-tag hits from panelists and non-panelists. A date range and area types are required.

    ``geography`` filters on country, province and city, and ``ads`` filters on the ad hierarchy.
    """

    days: DateFilter = DateFilter()
    area_types: Sequence[str] = ()
    slices: Sequence[str] = ()
    partners: Sequence[str] = ()
    tags: Sequence[str] = ()
    devices: Sequence[str] = ()
    geography: Predicate = None
    ads: Predicate = None

    statistics: ClassVar = ("hits",)

    def __post_init__(self) -> None:
        if not self.days.ranges or not self.area_types:
            raise RequestError(
                "a counter request needs a period and at least one area type"
            )
        if self.days.day_types:
            raise RequestError(
                "day types belong to the panel and cannot select tag firings"
            )
        require_known("area type", self.area_types, AREA_TYPES)
        require_known("slice", self.slices, COUNTER_SLICES)


def counter_report(
    contacts: DataFrame, catalog: DataFrame, request: CounterRequest
) -> DataFrame:
    hit_filter = all_of(
        "side = 'ad'",
        request.days.cover("ts", "TIMESTAMP_NTZ"),
        among("area_type", request.area_types),
        among("partner", request.partners),
        among("tag_name", request.tags),
        among("device", request.devices),
    )
    hits = (
        contacts.where(hit_filter)
        .select(
            "contact_id",
            "object_id",
            F.col("ts").cast("date").alias("research_date"),
            *HIT_ATTRIBUTES,
        )
        .join(build_object_lookup(catalog, "ad"), "object_id", "left")
        .withColumns({name: calendar_field(name) for name in CALENDAR_FIELDS})
    )
    filtered_hits = checked_where(checked_where(hits, request.geography), request.ads)
    return filtered_hits.groupBy(*request.slices).agg(
        F.count_distinct("contact_id").alias("hits")
    )
