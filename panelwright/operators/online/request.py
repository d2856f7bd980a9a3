"""Request model and supported statistics for site and online ad audience reports."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import functions as F

from panelwright.errors import RequestError, require_known
from panelwright.functions.bands import Band, parse_bands
from panelwright.functions.predicates import NamedPredicates, Predicate
from panelwright.operators.audience import Breakdown, Statistics
from panelwright.operators.online.contacts import CONTACT_ATTRIBUTES, OBJECT_ATTRIBUTES

# SQL expressions for one person's contribution to each sum, per day, week, month or whole period.
WEB_MEASURES = {
    "reach": "target_weight",
    "base_reach": "weight",
    "visitors": "int(target_weight > 0)",
    "ots": "target_weight * contacts",
    "minutes": "target_weight * seconds / 60",
    "days": "target_weight * days",
    "age": "target_weight * age",
    "exclusive_reach": "if(only_object, target_weight, 0)",
    "exclusive_ots": "if(only_object, target_weight * contacts, 0)",
    "exclusive_use_reach": "if(only_use, target_weight, 0)",
    "exclusive_use_ots": "if(only_use, target_weight * contacts, 0)",
}

# ``total_`` sums cover the total internet; ``group_`` sums cover all objects in the report.
WEB_STATISTICS = {
    "universe_000": "whole_population / 1000",
    "panel_n": "whole_panel",
    "sample_n": "whole_visitors",
    "reach_000": "whole_reach / 1000",
    "reach_per": "try_divide(100 * whole_reach, whole_population)",
    "internet_reach_per": "try_divide(100 * whole_reach, total_whole_reach)",
    "ots_000": "whole_ots / 1000",
    "frequency": "try_divide(whole_ots, whole_reach)",
    "grp": "try_divide(100 * whole_ots, whole_population)",
    "sov_per": "try_divide(100 * whole_ots, group_whole_ots)",
    "days_reached": "try_divide(whole_days, whole_reach)",
    "weekly_days_reached": "try_divide(week_days, week_reach)",
    "mean_age": "try_divide(whole_age, whole_reach)",
    "affinity": "try_divide(100 * whole_reach * whole_base_population, whole_base_reach * whole_population)",
    "affinity_adr": "try_divide(100 * day_reach * day_base_population, day_base_reach * day_population)",
    "affinity_internet": "try_divide(100 * whole_reach * total_whole_base_reach, whole_base_reach * total_whole_reach)",
    "affinity_adr_internet": "try_divide(100 * day_reach * total_day_base_reach, day_base_reach * total_day_reach)",
    "exclusive_reach_000": "whole_exclusive_reach / 1000",
    "exclusive_ots_000": "whole_exclusive_ots / 1000",
    "exclusive_use_reach_000": "whole_exclusive_use_reach / 1000",
    "exclusive_use_ots_000": "whole_exclusive_use_ots / 1000",
    # Average daily, weekly and monthly reach, OTS and frequency: adr, ado, adf, awr and so on.
    **{
        name: formula
        for grain in ("day", "week", "month")
        for name, formula in {
            f"a{grain[0]}r_000": f"{grain}_reach / {grain}_periods / 1000",
            f"a{grain[0]}r_per": f"try_divide(100 * {grain}_reach, {grain}_population)",
            f"a{grain[0]}o_000": f"{grain}_ots / {grain}_periods / 1000",
            f"a{grain[0]}f": f"try_divide({grain}_ots, {grain}_reach)",
        }.items()
    },
    # Time spent and share of attention, over the whole period and per day.
    **{
        name: formula
        for prefix, grain in (("", "whole"), ("daily_", "day"))
        for name, formula in {
            f"{prefix}minutes_per_person": f"try_divide({grain}_minutes, {grain}_population)",
            f"{prefix}minutes_per_user": f"try_divide({grain}_minutes, {grain}_reach)",
            f"{prefix}attention_per": f"try_divide(100 * {grain}_minutes, total_{grain}_minutes)",
            f"{prefix}group_attention_per": f"try_divide(100 * {grain}_minutes, group_{grain}_minutes)",
        }.items()
    },
}

# Visitors can be banded by contact count, active days, average daily minutes or session duration in seconds.
SCALES = ("contacts", "days", "minutes", "session")


@dataclass(frozen=True)
class WebRequest:
    """A request for a ``media`` or ``ad`` report, with one row per cell that has contacts.

    ``slices`` are the object, contact, person or date attributes to group by; slicing by resource excludes
    products that have no resource. ``audiences``, ``geographies``, ``use_sets``, ``hour_groups`` and
    ``object_groups`` add named slices that may overlap. Affinities compare ``target`` with the
    scope's panel. ``seed`` restricts the report to users of the matching products. ``scales`` enables
    per-band statistics, such as ``contacts_3_plus_reach_000`` for ``{"contacts": ["3+"]}``. ``total_row``
    adds total internet rows, flagged with ``is_total``.
    """

    statistics: Sequence[str]
    slices: Sequence[str] = ("resource_name",)
    side: str = "media"
    target: Predicate | NamedPredicates = None
    audiences: NamedPredicates = field(default_factory=dict)
    geographies: NamedPredicates = field(default_factory=dict)
    use_sets: NamedPredicates = field(default_factory=dict)
    hour_groups: Mapping[str, Sequence[int]] = field(default_factory=dict)
    object_groups: NamedPredicates = field(default_factory=dict)
    scales: Mapping[str, Sequence[str]] = field(default_factory=dict)
    seed: Predicate = None
    total_row: bool = False

    def __post_init__(self) -> None:
        require_known("side", [self.side], OBJECT_ATTRIBUTES)
        require_known("scale", self.scales, SCALES)
        require_known(
            "hour",
            [hour for hours in self.hour_groups.values() for hour in hours],
            range(24),
        )
        if (
            any(name.startswith("exclusive_use") for name in self.statistics)
            and "usetype" not in self.slices
        ):
            raise RequestError("exclusive use needs the slice usetype")
        Statistics.choose(self.statistics, self.available())
        self.breakdown()

    def breakdown(self) -> Breakdown:
        media_cols = [*OBJECT_ATTRIBUTES[self.side], *CONTACT_ATTRIBUTES[self.side]]
        groups = {"audience": self.audiences, "geography": self.geographies}
        return Breakdown.of_slices(self.slices, media_cols, groups, target=self.target)

    def contact_sets(self) -> dict[str, NamedPredicates]:
        """Return the named slices that group contacts by type of use or hour of day."""
        hour_filters = {
            name: F.col("day_hour").isin(list(hours))
            for name, hours in self.hour_groups.items()
        }
        return {
            column: sets
            for column, sets in (
                ("use_set", self.use_sets),
                ("hour_group", hour_filters),
            )
            if sets
        }

    def bands(self) -> list[tuple[str, Band]]:
        return [
            (scale, band)
            for scale, labels in self.scales.items()
            for band in parse_bands(labels)
        ]

    def available(self) -> dict[str, str]:
        statistics = dict(WEB_STATISTICS)
        for scale, band in self.bands():
            name = f"{scale}_{band.slug}"
            statistics[f"{name}_sample_n"] = f"whole_{name}_visitors"
            statistics[f"{name}_reach_000"] = f"whole_{name}_reach / 1000"
            statistics[f"{name}_reach_per"] = (
                f"try_divide(100 * whole_{name}_reach, whole_population)"
            )
            if scale == "session":
                statistics[f"{name}_adr_000"] = f"day_{name}_reach / day_periods / 1000"
                statistics[f"{name}_sessions"] = f"day_{name}_sessions"
        return statistics
