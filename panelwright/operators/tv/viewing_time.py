"""Cumulative reach by minutes viewed, corrected for panel turnover.

Base-day panelists were not in the panel on every day, so their measured minutes understate actual viewing.
A negative binomial distribution is fitted to their minutes and scaled up to match daily-weighted viewing. The model
only provides an adjustment factor for each band, which is then applied to the band's measured share.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwright.functions.bands import find_missing_bands, parse_scale
from panelwright.functions.distributions import (
    band_probability,
    negative_binomial_shape,
)
from panelwright.functions.numbers import percent, safe_divide, sum_where
from panelwright.functions.predicates import Predicate
from panelwright.operators.joins import attach_totals
from panelwright.operators.tv.intervals import WHOLE_DAY, Daypart
from panelwright.operators.tv.viewing import Television, aggregate_daily_seconds


@dataclass(frozen=True)
class ViewingTimeRequest:
    """Parameters of a viewing time report.

    ``bands`` are non-overlapping ranges of whole minutes across all days, such as ``-4``, ``5``, ``6-9`` and ``10+``.
    """

    bands: Sequence[str] = ("0", "1-4", "5-9", "10+")
    time_band: Daypart = WHOLE_DAY
    base: Predicate = None

    statistics: ClassVar = ("raw_reach_per", "nbd_reach_per")

    def __post_init__(self) -> None:
        parse_scale(self.bands)


def build_viewing_time_report(tv: Television, request: ViewingTimeRequest) -> DataFrame:
    """Return the measured and corrected reach percentages per channel and ``band``.

    Only channels that a base-day panelist viewed for at least a minute are included. Ranges not covered by any
    band still count towards the 100% total. If the minutes are not overdispersed relative to a Poisson
    distribution, no model is fitted and the measured percentages are kept.
    """
    named_bands = parse_scale(request.bands)
    bands = [*named_bands.values(), *find_missing_bands(named_bands.values())]
    daily_viewing = aggregate_daily_seconds(
        tv.only_selected().spans(dayparts={"": request.time_band}), "channel_id"
    )
    person_totals = (
        tv.panel.with_day_share(daily_viewing, request.base)
        .groupBy("resp_id", "channel_id")
        .agg(
            F.sum("seconds").alias("seconds"),
            F.expr("sum(seconds * day_share) AS delivered"),
        )
        .withColumn("minutes", F.expr("seconds DIV 60"))
    )
    has_minute = F.col("minutes") > 0
    channel_totals = (
        tv.panel.with_base_weight(person_totals, request.base)
        .groupBy("channel_id")
        .agg(
            F.sum("delivered").alias("delivered"),
            *[
                F.sum(F.col("base_weight") * F.col(name)).alias(name)
                for name in ("seconds", "minutes")
            ],
            sum_where(has_minute, "base_weight").alias("viewers"),
            F.array(
                *[
                    sum_where(has_minute & band.holds("minutes"), "base_weight")
                    for band in bands
                ]
            ).alias("in_band"),
        )
    )
    mean, shape = F.col("mean"), F.col("shape")
    scaled_mean = mean * safe_divide(
        "delivered", safe_divide("seconds", "cum_population")
    )
    measured = [
        safe_divide(F.col("in_band")[i], "cum_population")
        + (F.col("missed") if band.low == 0 else 0)
        for i, band in enumerate(bands)
    ]
    factors = [
        safe_divide(
            band_probability(band, scaled_mean, shape),
            band_probability(band, mean, shape),
        )
        for band in bands
    ]
    adjusted = [
        share * F.coalesce(F.when(shape.isNotNull(), factor), F.lit(1))
        for share, factor in zip(measured, factors)
    ]
    channels = (
        attach_totals(
            channel_totals.where(has_minute), tv.panel.base_population(request.base)
        )
        .withColumn("mean", safe_divide("minutes", "cum_population"))
        .withColumn("missed", F.round(1 - safe_divide("viewers", "cum_population"), 12))
        .withColumn("shape", negative_binomial_shape(mean, F.col("missed")))
        .withColumns(
            {
                "measured": F.array(*measured),
                "grown": F.array(*adjusted),
                "band": F.lit(list(named_bands)),
            }
        )
        .withColumn("whole", F.aggregate("grown", F.lit(0.0), lambda acc, x: acc + x))
    )
    band_rows = channels.select(
        "channel_id", "whole", F.inline(F.arrays_zip("band", "measured", "grown"))
    )
    reach_cols = (100 * F.col("measured")).alias("raw_reach_per"), percent(
        "grown", "whole"
    ).alias("nbd_reach_per")
    return band_rows.dropna(subset="band").select("channel_id", "band", *reach_cols)
