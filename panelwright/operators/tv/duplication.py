"""Audience duplication (overlap) between two sets of channels and time bands."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwright.functions.clock import DAY_SECONDS, seconds_to_hhmmss
from panelwright.functions.numbers import percent, safe_divide, to_thousands
from panelwright.functions.predicates import Predicate, condition
from panelwright.operators.audience import aggregate_person_periods
from panelwright.operators.filters import checked_where
from panelwright.operators.joins import (
    attach_totals,
    null_safe_join,
    build_matrix_cells,
)
from panelwright.operators.overlap import shared_sums
from panelwright.operators.panel import PERSON_DAY_KEYS
from panelwright.operators.reshape import union_by_name
from panelwright.operators.tv.frequency import with_contact_model
from panelwright.operators.tv.intervals import WHOLE_DAY, Daypart, split_into_bands
from panelwright.operators.tv.viewing import (
    Television,
    aggregate_daily_seconds,
    is_viewer,
)
from panelwright.sources.storage import checkpoint

_GRAINS = ["day", "whole"]
# Inputs to the contact model. Each is a weighted count of people or person-days.
_MOMENTS = ["cum_reach", "cum_contacts", "delivered"]
_CELL_KEYS = ["daypart", "channel_id", "band_start"]


@dataclass(frozen=True)
class OverlapAxis:
    """One axis of a duplication report. Its channels are combined unless ``by_channel`` is set."""

    time_band: Daypart = WHOLE_DAY
    channels: Predicate = None
    by_channel: bool = True
    band_minutes: int | None = None

    def labels(self, side: str) -> dict[str, Column]:
        time_band = (
            {f"time_band_{side}": seconds_to_hhmmss("band_start")}
            if self.band_minutes
            else {}
        )
        return {f"channel_{side}": F.col("channel_id"), **time_band}


@dataclass(frozen=True)
class TvOverlapRequest:
    """Request for a duplication report.

    If ``corrected`` is set, the report has only cumulative statistics, corrected for panel turnover.
    """

    a: OverlapAxis = OverlapAxis()
    b: OverlapAxis = OverlapAxis()
    base: Predicate = None
    corrected: bool = False

    @property
    def statistics(self) -> tuple[str, ...]:
        if self.corrected:
            return (
                "reach_a_per",
                "reach_b_per",
                "overlap_per",
                "cum_dupl_000",
                "cum_dupl_per",
            )
        return "cum_dupl_000", "cum_dupl_per", "av_dupl_000", "av_dupl_per"


def build_tv_overlap_report(tv: Television, request: TvOverlapRequest) -> DataFrame:
    """Return the shared audience of each pair of viewed A and B cells, in thousands and as a percentage of A's.

    ``cum_`` statistics measure overlap over the whole period, and ``av_`` statistics measure same-day overlap.
    """
    if request.corrected:
        return _compute_corrected_overlap(tv, request)
    labels_a = request.a.labels("a")
    labels_b = request.b.labels("b")
    viewer_weights = checkpoint(_compute_viewer_weights(tv, request)).withColumns(
        labels_a | labels_b
    )
    is_a = F.col("daypart") == "a"
    reach_a = (
        viewer_weights.where(is_a)
        .groupBy(*labels_a)
        .agg(*[F.sum(grain).alias(f"a_{grain}") for grain in _GRAINS])
    )
    cells = build_matrix_cells(
        reach_a, viewer_weights.where(~is_a).select(*labels_b).distinct()
    )
    shared = shared_sums(
        viewer_weights.where("day + whole > 0"),
        ["resp_id", "period_id"],
        F.when(is_a, F.struct(*labels_a)),
        F.when(~is_a, F.struct(*labels_b)),
        _GRAINS,
    )
    matrix = null_safe_join(cells, shared, [*labels_a, *labels_b]).fillna(0.0, _GRAINS)
    return matrix.select(
        *labels_a,
        *labels_b,
        to_thousands("whole").alias("cum_dupl_000"),
        percent("whole", "a_whole").alias("cum_dupl_per"),
        safe_divide(to_thousands("day"), len(tv.panel.dates)).alias("av_dupl_000"),
        percent("day", "a_day").alias("av_dupl_per"),
    )


def _compute_corrected_overlap(tv: Television, request: TvOverlapRequest) -> DataFrame:
    """Estimate overlap with a joint contact model, where a contact is a person-day with at least a minute in a cell.

    The model is fitted to A, to B and to their union. By inclusion-exclusion, the moments of the union are
    those of A plus B minus their intersection, so only pairs with a shared viewer need to be aggregated.
    The corrected overlap is derived from the three corrected reaches in the same way, then clamped to its valid range.
    """
    labels_a = request.a.labels("a")
    labels_b = request.b.labels("b")
    contacts = tv.panel.with_day_share(
        _aggregate_daily_cells(tv, request).where(is_viewer()), request.base
    )
    person_days = checkpoint(
        tv.panel.with_base_weight(contacts, request.base).where(
            "base_weight + day_share > 0"
        )
    )
    people = (
        person_days.where("base_weight > 0")
        .groupBy("resp_id", *_CELL_KEYS)
        .agg(F.max("base_weight").alias("cum_reach"))
    )
    person_days = person_days.withColumnsRenamed(
        {"base_weight": "cum_contacts", "day_share": "delivered"}
    )
    weights = (
        union_by_name([person_days, people])
        .fillna(0.0, _MOMENTS)
        .withColumns(labels_a | labels_b)
    )
    is_a = F.col("daypart") == "a"
    population = tv.panel.base_population(request.base)

    def with_corrected_reach(moments: DataFrame, output_col: str) -> DataFrame:
        return with_contact_model(moments).select(
            *moments.columns, (100 * F.col("model_reach")).alias(output_col)
        )

    def fit_axis(side: str, axis_df: DataFrame, labels: Iterable[str]) -> DataFrame:
        sums = (
            axis_df.groupBy(*labels)
            .agg(*[F.sum(name).alias(name) for name in _MOMENTS])
            .where("cum_contacts > 0")
        )
        fitted = with_corrected_reach(
            attach_totals(sums, population), f"reach_{side}_per"
        )
        return fitted.withColumnsRenamed({name: f"{name}_{side}" for name in _MOMENTS})

    cells = build_matrix_cells(
        fit_axis("a", weights.where(is_a), labels_a),
        fit_axis("b", weights.where(~is_a), labels_b).drop("cum_population"),
    )
    shared = shared_sums(
        weights,
        PERSON_DAY_KEYS,
        F.when(is_a, F.struct(*labels_a)),
        F.when(~is_a, F.struct(*labels_b)),
        _MOMENTS,
    )
    pairs = null_safe_join(cells, shared, [*labels_a, *labels_b]).withColumns(
        {
            name: F.expr(f"{name}_a + {name}_b - coalesce({name}, 0)")
            for name in _MOMENTS
        }
    )
    overlap_sql = "least(greatest(reach_a_per + reach_b_per - least(either_per, 100), 0), reach_a_per, reach_b_per)"
    return (
        with_corrected_reach(pairs, "either_per")
        .withColumn("overlap_per", F.expr(overlap_sql))
        .withColumn(
            "cum_dupl_000", to_thousands(F.expr("overlap_per / 100 * cum_population"))
        )
        .withColumn("cum_dupl_per", percent("overlap_per", "reach_a_per"))
        .select(*labels_a, *labels_b, *request.statistics)
    )


def _compute_viewer_weights(tv: Television, request: TvOverlapRequest) -> DataFrame:
    """Return one weight column per grain for each respondent, period and cell, zero below the viewing threshold."""
    periods = tv.panel.periods(_GRAINS)
    aggregates = {"seconds": F.sum("seconds")}
    person_periods = aggregate_person_periods(
        _aggregate_daily_cells(tv, request), tv.panel, periods, _CELL_KEYS, aggregates
    )
    weights = [
        F.when(is_viewer() & (F.col("grain") == grain), F.col("weight"))
        .otherwise(0.0)
        .alias(grain)
        for grain in _GRAINS
    ]
    return checked_where(person_periods, request.base).select(
        "resp_id", "period_id", *_CELL_KEYS, *weights
    )


def _aggregate_daily_cells(tv: Television, request: TvOverlapRequest) -> DataFrame:
    """Sum the viewed ``seconds`` per respondent, day and cell for both axes."""

    def select_by_axis(get_value: Callable[[OverlapAxis], object]) -> Column:
        return F.when(F.col("daypart") == "a", get_value(request.a)).otherwise(
            get_value(request.b)
        )

    spans = tv.only_selected().spans(
        dayparts={"a": request.a.time_band, "b": request.b.time_band}
    )
    if request.a.channels is not None or request.b.channels is not None:
        spans = checked_where(
            tv.described(spans), select_by_axis(lambda axis: condition(axis.channels))
        )
    band_spans = split_into_bands(
        spans,
        select_by_axis(
            lambda axis: 60 * axis.band_minutes if axis.band_minutes else DAY_SECONDS
        ),
    )
    channel = F.when(select_by_axis(lambda axis: axis.by_channel), F.col("channel_id"))
    return aggregate_daily_seconds(
        band_spans.withColumn("channel_id", channel), *_CELL_KEYS
    )
