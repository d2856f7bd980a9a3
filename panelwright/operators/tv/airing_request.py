"""Report requests for programmes, breaks and spots, and the statistics they support."""

from collections import ChainMap
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from panelwright.errors import RequestError, require_known
from panelwright.functions.bands import Band, parse_bands
from panelwright.functions.predicates import NamedPredicates, Predicate
from panelwright.operators.audience import MARKET, Breakdown, Statistics
from panelwright.operators.tv.airing_log import (
    PARENT_KINDS,
    STANDARD_SPOT_SECONDS,
    AiringFilter,
    get_airing_attributes,
)
from panelwright.operators.tv.viewing import CONTEXT_ATTRIBUTES

# Per-airing statistics, computed from that day's panel. ``sales`` is the channel's buying audience.
AIRING_STATISTICS = {
    "rtg_000": "try_divide(viewed / 1000, slot_s)",
    "rtg_per": "try_divide(100 * viewed, slot_s * population)",
    "base_rtg_per": "try_divide(100 * base_viewed, slot_s * base_population)",
    "ttv_rtg_000": "try_divide(total_viewed / 1000, slot_s)",
    "ttv_rtg_per": "try_divide(100 * total_viewed, slot_s * population)",
    "share_per": "try_divide(100 * viewed, total_viewed)",
    "sales_rtg_000": "try_divide(sales_viewed / 1000, slot_s)",
    "sales_rtg_per": "try_divide(100 * sales_viewed, slot_s * sales_population)",
    "reach_000": "reached / 1000",
    "reach_per": "try_divide(100 * reached, population)",
    "sample_n": "viewers",
    "taud": "viewed / 60",
    "atv": "try_divide(viewed / 60, population)",
    "atv_reach": "try_divide(viewed / 60, reached)",
    "fidelity": "try_divide(100 * viewed, reached * slot_s)",
    "affinity": "try_divide(100 * viewed * base_population, base_viewed * population)",
    "sales_affinity": "try_divide(100 * viewed * sales_population, sales_viewed * population)",
    "sat_per": "try_divide(100 * viewed, base_viewed)",
    "universe_000": "population / 1000",
    "panel_n": "panelists",
    "duration": "duration_s",
}
SPOT_STATISTICS = {
    "stand_rtg_per": f"factor * {AIRING_STATISTICS['rtg_per']}",
    "stand_sales_rtg_per": f"factor * {AIRING_STATISTICS['sales_rtg_per']}",
    **{
        f"cost_{rate}_{currency}": f"cost_{rate}_{currency}"
        for rate in ("min", "grp")
        for currency in ("rub", "usd")
    },
    **{
        f"cost_{currency}": f"CASE pricing WHEN 'MIN' THEN cost_min_{currency} WHEN 'GRP' THEN cost_grp_{currency} END"
        for currency in ("rub", "usd")
    },
}
# Statistics computed from the base-day panel: over a whole group, or up to and including each airing.
CUMULATIVE_STATISTICS = {
    "cum_reach_000": "cum_reach / 1000",
    "cum_reach_per": "try_divide(100 * cum_reach, cum_population)",
    "frequency": "try_divide(cum_contacts, cum_reach)",
}
# These are rates over time, so their group averages are weighted by airing duration.
_RATE_STATISTICS = ("share_per", *[name for name in AIRING_STATISTICS if "rtg" in name])
_NON_ADDITIVE_STATISTICS = (
    "share_per",
    "fidelity",
    "affinity",
    "sales_affinity",
    "sat_per",
    "universe_000",
    "panel_n",
)


@dataclass(frozen=True)
class AiringRequest:
    """Request for a report on airings of one ``kind``, including those with no viewers.

    The report has one row per airing, with ``slices`` as extra columns, or one row per slice combination
    if ``grouped``. Grouped statistics take a ``_sum`` or ``_avg`` suffix. A statistic prefixed with ``break_``
    or ``program_`` is measured over the parent airing. ``audiences`` and ``contexts`` add named slices.
    The ``market`` slice repeats each airing for every city that carries its channel, counting residents only.

    Grouped cumulative statistics use the panel on the middle date of the ``period``, of the group's time
    ``slice`` or of its ``airings``, as set by ``base_day``. ``nbd_`` statistics are corrected for panel turnover.
    In ungrouped reports they accumulate in broadcast order, partitioned by the ``campaign`` slices.
    Each of ``bands`` adds its own reach statistics, such as ``reach_3_plus_000``. On a reach curve,
    ``nbd_fitted`` is fitted independently per step, while ``nbd_reach`` (open-ended bands only) is non-decreasing.
    """

    kind: str
    statistics: Sequence[str]
    slices: Sequence[str] = ()
    grouped: bool = False
    filters: AiringFilter = AiringFilter()
    base: Predicate = None
    target: Predicate | NamedPredicates = None
    audiences: NamedPredicates = field(default_factory=dict)
    contexts: Mapping[str, NamedPredicates] = field(default_factory=dict)
    bands: Sequence[str] = ()
    base_day: str = "period"
    campaign: Sequence[str] = ()
    standard_length: int = STANDARD_SPOT_SECONDS
    real_length: bool = False

    def __post_init__(self) -> None:
        require_known("kind of airing", [self.kind], PARENT_KINDS)
        require_known("base day", [self.base_day], ("period", "slice", "airings"))
        require_known("campaign slice", self.campaign, self.slices)
        if self.standard_length < 1:
            raise RequestError("standard_length must be at least 1")
        if set(self.slices) & set(CONTEXT_ATTRIBUTES):
            raise RequestError(
                "slice airings by place, platform or playback through named contexts"
            )
        self.breakdown()
        self.statistics_by_slot()

    def breakdown(self) -> Breakdown:
        media = [*get_airing_attributes(self.kind), MARKET]
        return Breakdown.of_slices(
            self.slices, media, {"audience": self.audiences}, self.base, self.target
        )

    def statistics_by_slot(self) -> dict[str, Statistics]:
        """Return the requested statistics, grouped by the slot they are measured over."""
        prefixes = {"slot": ""} | {
            f"{parent}_slot": f"{parent}_" for parent in PARENT_KINDS[self.kind]
        }
        supported = {
            slot: {prefix + name: formula for name, formula in self.available().items()}
            for slot, prefix in prefixes.items()
        }
        Statistics.choose(self.statistics, ChainMap(*reversed(supported.values())))
        requested = {
            slot: [name for name in self.statistics if name in formulas]
            for slot, formulas in supported.items()
        }
        return {
            slot: Statistics.choose(names, supported[slot])
            for slot, names in requested.items()
            if names
        }

    def available(self) -> dict[str, str]:
        """Return the formulas supported for the airing's own slot. Grouped reports use SQL aggregates."""
        per_airing = AIRING_STATISTICS | (
            SPOT_STATISTICS if self.kind == "spot" else {}
        )
        cumulative = dict(CUMULATIVE_STATISTICS)
        for band in parse_bands(self.bands):
            cumulative[f"reach_{band.slug}_000"] = f"cum_reach_{band.slug} / 1000"
            cumulative[f"reach_{band.slug}_per"] = (
                f"try_divide(100 * cum_reach_{band.slug}, cum_population)"
            )
        cumulative |= {"nbd_grp": "100 * cum_delivered", "nbd_shape": "cum_shape"}
        for suffix, band in {
            "": Band(1),
            **{f"_{band.slug}": band for band in parse_bands(self.bands)},
        }.items():
            if self.grouped or band.high is None:
                cumulative[f"nbd_reach{suffix}_000"] = (
                    f"cum_model_reach{suffix} * cum_population / 1000"
                )
                cumulative[f"nbd_reach{suffix}_per"] = f"100 * cum_model_reach{suffix}"
            if self.grouped:
                cumulative[f"frequency{suffix}"] = (
                    f"try_divide(cum_contacts{suffix}, cum_reach{suffix})"
                )
            else:
                cumulative[f"nbd_fitted{suffix}_per"] = f"100 * cum_fitted{suffix}"
        if not self.grouped:
            return per_airing | cumulative | {"step": "cum_step"}
        return (
            _build_group_statistics(per_airing)
            | cumulative
            | {"base_date": "cum_base_date", "sample_n": "cum_viewers"}
        )


def _build_group_statistics(formulas: Mapping[str, str]) -> dict[str, str]:
    sums = {
        f"{name}_sum": f"sum({formula})"
        for name, formula in formulas.items()
        if name not in _NON_ADDITIVE_STATISTICS
    }
    means = {f"{name}_avg": f"avg({formula})" for name, formula in formulas.items()}
    for name in _RATE_STATISTICS:
        rate = formulas[name]
        means[f"{name}_avg"] = (
            f"try_divide(sum({rate} * duration_s), sum(if({rate} IS NULL, NULL, duration_s)))"
        )
    means["affinity_avg"] = (
        "try_divide(100 * sum(try_divide(viewed, population)), sum(try_divide(base_viewed, base_population)))"
    )
    return {"quantity": "count(*)", **sums, **means}
