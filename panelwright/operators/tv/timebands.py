"""Time band reports for TV: ratings, shares, reach, time spent and affinity."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwright.errors import RequestError, require_known
from panelwright.functions.bands import parse_bands
from panelwright.functions.clock import seconds_to_hhmmss
from panelwright.functions.predicates import NamedPredicates, Predicate, all_of
from panelwright.operators.audience import (
    MARKET,
    POPULATION_MEASURES,
    AudienceAggregator,
    Breakdown,
    Statistics,
    with_total_columns,
    filter_total_rows,
    with_total_cell,
)
from panelwright.operators.panel import PERSON_DAY_KEYS
from panelwright.operators.tv.frequency import with_contact_model
from panelwright.operators.tv.intervals import WHOLE_DAY, Daypart, length
from panelwright.operators.tv.time_grid import WEEKDAY_POPULATION_MEASURES, TimeGrid
from panelwright.operators.tv.viewing import (
    CHANNEL_ATTRIBUTES,
    CONTEXT_ATTRIBUTES,
    MIN_REACH_SECONDS,
    TOTAL_TYPES,
    Television,
    is_viewer,
)

# ``airtime`` is the cell's duration in seconds across all its days; ``capacity`` is airtime times the audience weight.
TIMEBAND_STATISTICS = {
    "universe_000": "day_population / day_periods / 1000",
    "sample_avg": "day_panel / day_periods",
    "base_day_universe_000": "whole_population / 1000",
    "base_day_sample": "whole_panel",
    "sample_n": "whole_viewers",
    "rtg_000": "day_viewed / airtime / 1000",
    "rtg_per": "try_divide(100 * day_viewed, capacity)",
    "share_per": "try_divide(100 * day_viewed, total_day_viewed)",
    "taud": "day_viewed / 60",
    "atv": "try_divide(day_viewed / 60, day_population)",
    "atv_reach": "try_divide(day_viewed / 60, day_reach)",
    "reach_000": "whole_reach / 1000",
    "reach_per": "try_divide(100 * whole_reach, whole_population)",
    "nbd_reach_000": "model_reach * whole_population / 1000",
    "nbd_reach_per": "100 * model_reach",
    "nbd_raw_reach_per": "try_divide(100 * whole_contacted, whole_population)",
    "nbd_shape": "model_shape",
    "av_reach_000": "day_reach / day_periods / 1000",
    "av_reach_per": "try_divide(100 * day_reach, day_population)",
    "av_weekly_reach_000": "try_divide(week_reach / 1000, week_periods)",
    "av_weekly_reach_per": "try_divide(100 * week_reach, week_population)",
    "av_monthly_reach_000": "try_divide(month_reach / 1000, month_periods)",
    "av_monthly_reach_per": "try_divide(100 * month_reach, month_population)",
    "affinity": "try_divide(100 * day_viewed * base_capacity, day_base_viewed * capacity)",
    "sat_per": "try_divide(100 * day_viewed, day_base_viewed)",
    "affinity_reach": "try_divide(100 * whole_reach * whole_base_population, whole_base_reach * whole_population)",
    "sat_reach_per": "try_divide(100 * whole_reach, whole_base_reach)",
    "mean_age": "try_divide(day_age_viewed, day_viewed)",
    "ttv_rtg_000": "total_day_viewed / airtime / 1000",
    "ttv_rtg_per": "try_divide(100 * total_day_viewed, capacity)",
    "ttv_reach_000": "total_whole_reach / 1000",
    "ttv_reach_per": "try_divide(100 * total_whole_reach, whole_population)",
    "ttv_av_reach_000": "total_day_reach / day_periods / 1000",
    "ttv_av_reach_per": "try_divide(100 * total_day_reach, day_population)",
    "ttv_atv": "try_divide(total_day_viewed / 60, day_population)",
    "ttv_atv_reach": "try_divide(total_day_viewed / 60, total_day_reach)",
}

# The ``nbd_`` reach model counts each day with at least a minute of viewing as one contact.
_MODEL_INPUTS = Statistics(
    {
        "cum_reach": "whole_contacted",
        "cum_contacts": "whole_days",
        "cum_population": "whole_population",
        "delivered": "day_reach_part",
    }
)


@dataclass(frozen=True)
class ReachCondition:
    """Reach criterion: a person is reached if their viewing time falls in ``band``, such as ``5-9`` or ``10+``.

    ``unit`` is either whole ``minutes`` or whole ``percent`` of the cell's duration on the days they viewed.
    With ``consecutive``, only their longest uninterrupted viewing interval counts.
    """

    band: str = "1+"
    unit: str = "minutes"
    consecutive: bool = False

    def __post_init__(self) -> None:
        parse_bands([self.band])
        require_known("unit", [self.unit], ("minutes", "percent"))

    def met(self) -> Column:
        """Return the condition as a predicate on ``seconds`` or ``longest``, plus ``available`` for percentages."""
        duration_col = "longest" if self.consecutive else "seconds"
        value_expr = (
            f"{duration_col} div 60"
            if self.unit == "minutes"
            else f"100 * {duration_col} div available"
        )
        return parse_bands([self.band])[0].holds(value_expr)


@dataclass(frozen=True)
class TimebandRequest:
    """Parameters of a time band report, which has one row per cell with viewing.

    Statistics are computed for ``target``, or for each of several named targets, within ``base``.
    ``slices`` are the grouping dimensions: channel, session, person or date attributes, or ``market``.
    ``audiences``, ``dayparts`` and ``contexts`` (such as ``{"place": PLACES}``) add named slices that may
    overlap, and ``band_minutes`` adds a ``time_band`` slice. The ``time_band`` field only filters the hours.
    ``total_row`` adds total TV rows, flagged with ``is_total``. Each time slice has its own base day
    unless ``one_base_date`` is set. ``reach_condition`` defines who counts as reached; named
    ``reach_conditions`` add a ``reach_condition`` slice.
    """

    statistics: Sequence[str]
    slices: Sequence[str] = ("channel_id",)
    base: Predicate = None
    target: Predicate | NamedPredicates = None
    audiences: NamedPredicates = field(default_factory=dict)
    time_band: Daypart = WHOLE_DAY
    dayparts: Mapping[str, Daypart] = field(default_factory=dict)
    band_minutes: int | None = None
    contexts: Mapping[str, NamedPredicates] = field(default_factory=dict)
    reach_condition: ReachCondition | None = None
    reach_conditions: Mapping[str, ReachCondition] = field(default_factory=dict)
    total_type: str = "CHANNELS"
    total_row: bool = False
    households: bool = False
    one_base_date: bool = False

    def __post_init__(self) -> None:
        Statistics.choose(self.statistics, TIMEBAND_STATISTICS)
        self.breakdown()
        require_known("total type", [self.total_type], TOTAL_TYPES)
        if self.band_minutes is not None and self.band_minutes < 1:
            raise RequestError("band_minutes must be at least 1")
        if self.dayparts and tuple(self.time_band) != WHOLE_DAY:
            raise RequestError("give either a time band or named dayparts")
        if self.reach_condition and self.reach_conditions:
            raise RequestError("give either one reach condition or named ones")
        if self.conditions() and self.is_modelled():
            raise RequestError(
                "these nbd_ statistics count days; a viewing_time request corrects bands of minutes"
            )

    def conditions(self) -> Mapping[str, ReachCondition]:
        return (
            {"": self.reach_condition}
            if self.reach_condition
            else self.reach_conditions
        )

    def is_modelled(self) -> bool:
        return any(name.startswith("nbd_") for name in self.statistics)

    def grid(self) -> TimeGrid:
        return TimeGrid(
            self.dayparts or {"": self.time_band},
            self.band_minutes and 60 * self.band_minutes,
        )

    def breakdown(self) -> Breakdown:
        media_cols = ["channel_id", *CHANNEL_ATTRIBUTES, *CONTEXT_ATTRIBUTES, MARKET]
        return Breakdown.of_slices(
            self.slices,
            media_cols,
            {"audience": self.audiences},
            self.base,
            self.target,
        )


def build_timeband_report(
    tv: Television, request: TimebandRequest, output_cells: DataFrame | None = None
) -> DataFrame:
    """Return the requested keys and statistics, computed in a single pass over the viewing data.

    ``output_cells`` optionally lists the cells to return, with or without viewing, by their keys and ``is_total``.
    """
    statistics = Statistics.choose(request.statistics, TIMEBAND_STATISTICS)
    input_cols, grid, breakdown = statistics.inputs, request.grid(), request.breakdown()
    if request.is_modelled():
        input_cols |= _MODEL_INPUTS.inputs
    channel_slices = [
        name for name in breakdown.media if name not in CONTEXT_ATTRIBUTES
    ]
    label_cols = [*(["daypart"] if request.dayparts else []), *request.contexts]
    band_cols = ["band_start"] if request.band_minutes else []
    outcome_cols = ["reach_condition"] if request.reach_conditions else []
    breakdown = replace(
        breakdown,
        media=[*breakdown.media, *label_cols, *band_cols, "is_total"],
        outcomes=outcome_cols,
    )
    if request.households:
        tv = tv.as_households()
    if breakdown.markets:
        tv = tv.by_market()

    activity = (
        _explode_viewing_cells(
            tv, request, channel_slices, request.total_row or statistics.use_totals
        )
        .groupBy(*PERSON_DAY_KEYS, *breakdown.media, *breakdown.markets)
        .agg(F.sum(length()).alias("seconds"), F.max(length()).alias("longest"))
        .withColumn("days", is_viewer().cast("int"))
    )
    agg_exprs = {"seconds": F.sum("seconds"), "days": F.sum("days")}
    person_exprs = {}
    if conditions := request.conditions():
        activity = activity.withColumn("available", grid.seconds_that_day())
        agg_exprs |= {"longest": F.max("longest"), "available": F.sum("available")}
        cases = [
            F.when(F.col("reach_condition") == name, condition.met())
            for name, condition in conditions.items()
        ]
        person_exprs = {
            "reach_condition": F.explode(F.lit(list(conditions))),
            "reached": F.coalesce(*cases),
        }
    sums = AudienceAggregator(
        tv.panel,
        breakdown,
        agg_exprs,
        build_viewing_measures("reached") if person_exprs else build_viewing_measures(),
        input_cols | grid.sums_behind_lengths(input_cols),
        POPULATION_MEASURES | WEEKDAY_POPULATION_MEASURES,
        request.one_base_date,
        person_exprs,
    ).of(activity, output_cells)
    if request.is_modelled():
        sums = with_contact_model(
            sums.select("*", *_MODEL_INPUTS.columns())
        ).withColumnRenamed("shape", "model_shape")

    cells = with_total_columns(
        sums.withColumns(grid.lengths(input_cols)),
        breakdown.keys_apart_from(channel_slices),
        input_cols,
    )
    time_band_cols = [seconds_to_hhmmss(name).alias("time_band") for name in band_cols]
    keys = [
        *label_cols,
        *breakdown.groups,
        *outcome_cols,
        *time_band_cols,
        *request.slices,
        "is_total",
    ]
    return filter_total_rows(
        cells.select(*keys, *statistics.columns()), request.total_row
    )


def build_viewing_measures(
    reached_expr: str = f"seconds >= {MIN_REACH_SECONDS}",
) -> dict[str, str]:
    """Return SQL expressions for one person's contribution to each sum over a day, week, month or the whole period."""
    return {
        "viewed": "target_weight * seconds",
        "base_viewed": "weight * seconds",
        "age_viewed": "target_weight * seconds * age",
        "days": "target_weight * days",
        "contacted": "if(days > 0, target_weight, 0)",
        "reach": f"if({reached_expr}, target_weight, 0)",
        "reach_part": f"if({reached_expr} AND target_weight > 0, target_weight / day_target, 0)",
        "base_reach": f"if({reached_expr}, weight, 0)",
        "viewers": f"int({reached_expr} AND target_weight > 0)",
    }


def _explode_viewing_cells(
    tv: Television,
    request: TimebandRequest,
    channel_slices: list[str],
    with_total: bool,
) -> DataFrame:
    """Explode viewing spans into one row for each report cell they contribute to."""
    grid = request.grid()
    spans = (tv if with_total else tv.only_selected()).spans(
        dayparts=grid.dayparts,
        contexts=request.contexts,
        by=[name for name in request.slices if name in (*CONTEXT_ATTRIBUTES, MARKET)],
        unrecognised=with_total and request.total_type == "TV_SET",
        as_runs=any(
            condition.consecutive for condition in request.conditions().values()
        ),
        band_seconds=grid.band_seconds,
    )
    if (
        tv.scope.channels is not None
        or request.total_type == "THEMATIC"
        or set(channel_slices) - {"channel_id"}
    ):
        spans = tv.described(spans).withColumn("theme", F.array_distinct("themes"))
    is_selected = all_of("channel_id IS NOT NULL", tv.scope.channels)
    cells = with_total_cell(
        spans,
        channel_slices,
        is_selected,
        TOTAL_TYPES[request.total_type] if with_total else "false",
    )
    return (
        cells.withColumn("theme", F.explode_outer("theme"))
        if "theme" in channel_slices
        else cells
    )
