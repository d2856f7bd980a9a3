"""Channel metrics by time of day, calendar period and viewing location."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.errors import RequestError
from panelwright.functions.clock import DAY_SECONDS, seconds_to_hhmmss, elapsed_units
from panelwright.functions.dates import calendar_field
from panelwright.functions.numbers import (
    marginal_sum,
    percent,
    safe_divide,
    sum_where,
    to_thousands,
)
from panelwright.functions.predicates import NamedPredicates, Predicate
from panelwright.operators.filters import checked_where
from panelwright.operators.panel import age_between
from panelwright.operators.reshape import unpivot_report
from panelwright.operators.tv.intervals import (
    PRIME_TIME,
    WHOLE_DAY,
    Daypart,
    TimeWindow,
)
from panelwright.operators.tv.sweep import aggregate_viewing_by_band
from panelwright.operators.tv.timebands import TimebandRequest, build_timeband_report
from panelwright.operators.tv.viewing import (
    LOCATION_FILTERS,
    TvScope,
    aggregate_daily_seconds,
    is_viewer,
)
from panelwright.plans.inputs import open_television
from panelwright.sources.reports import publishable, published

DAYPARTS = {
    "WHOLE_DAY": WHOLE_DAY,
    "PRIME": PRIME_TIME,
    "MIXED": (
        TimeWindow("19:00", "23:00", weekdays=(1, 2, 3, 4, 5)),
        TimeWindow("10:00", "23:00", weekdays=(6, 7)),
    ),
}
DAYPART_AUDIENCES = {"ALL": None, "A18_54": age_between(18, 54)}
HOURLY_AUDIENCES = {"ALL": None, "A25_49": age_between(25, 49)}


@published
def tv_daypart_share(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: TvScope = TvScope(),
    dayparts: Mapping[str, Daypart] = DAYPARTS,
    audiences: NamedPredicates = DAYPART_AUDIENCES,
) -> DataFrame:
    """Compare channel ratings and shares across dayparts, whose hours may differ by weekday."""
    request = TimebandRequest(
        ["rtg_per", "share_per"], audiences=audiences, dayparts=dayparts
    )
    return build_timeband_report(open_television(spark, data_dir, scope), request)


@published
def tv_hourly_curve(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: TvScope = TvScope(),
    audiences: NamedPredicates = HOURLY_AUDIENCES,
) -> DataFrame:
    """Compute hourly rating, share and daily reach (hours 5 to 28) per channel and for total TV (null channel)."""
    statistics = ["rtg_per", "share_per", "av_reach_per"]
    request = TimebandRequest(
        statistics, audiences=audiences, band_minutes=60, total_row=True
    )
    hourly_df = build_timeband_report(
        open_television(spark, data_dir, scope), request
    ).drop("is_total")
    return hourly_df.withColumn(
        "time_band", elapsed_units("time_band", 10000)
    ).withColumnRenamed("time_band", "tv_hour")


@publishable
def tv_minute_ratings(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: TvScope = TvScope(),
    audience: Predicate = None,
    minutes: int = 1,
) -> DataFrame:
    """Compute rating and share per channel and day in time bands of ``minutes`` (one minute by default)."""
    band_seconds = minutes * 60
    if minutes < 1 or DAY_SECONDS % band_seconds:
        raise RequestError("the day must divide evenly into bands of that many minutes")
    tv = open_television(spark, data_dir, scope)
    channel_day_keys = ["research_date", "channel_id"]
    viewing_df = checked_where(tv.panel.attach(tv.spans()), audience)
    ratings_df = (
        aggregate_viewing_by_band(viewing_df, "weight", channel_day_keys, band_seconds)
        .withColumn("watching", F.col("viewed") / band_seconds)
        .withColumn(
            "share_per",
            percent(
                "watching", marginal_sum("watching", "research_date", "band_start")
            ),
        )
        .join(tv.panel.daily_population({"population": audience}), "research_date")
        .select(
            *channel_day_keys,
            seconds_to_hhmmss("band_start").alias("time_band"),
            to_thousands("watching").alias("rtg_000"),
            percent("watching", "population").alias("rtg_per"),
            "share_per",
        )
    )
    return tv.selected(ratings_df)


@published
def tv_period_figures(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: TvScope = TvScope(),
    audience: Predicate = None,
) -> DataFrame:
    """Compute channel metrics by day, weekday, day type, week, month, quarter, year and whole period in one result.

    The underlying measures are additive across days, so viewing is aggregated daily once and rolled up to each grain.
    """
    tv = open_television(spark, data_dir, scope)
    panel = tv.panel.where(audience)
    day_keys = ["research_date", "day_type"]
    period_keys = ["grain", "period_label"]
    daily_viewing_df = (
        panel.attach(aggregate_daily_seconds(tv.spans(), "channel_id"))
        .groupBy(*day_keys, "channel_id")
        .agg(
            F.expr("sum(weight * seconds) AS viewed"),
            sum_where(is_viewer(), "weight").alias("reach"),
        )
    )
    daily_weights_df = panel.rows.groupBy(*day_keys).agg(
        F.sum("weight").alias("weight")
    )
    metrics_df = (
        _unpivot_grains(daily_viewing_df)
        .groupBy(*period_keys, "channel_id")
        .agg(F.sum("viewed").alias("viewed"), F.sum("reach").alias("reach"))
        .join(
            _unpivot_grains(daily_weights_df)
            .groupBy(*period_keys)
            .agg(F.sum("weight").alias("population")),
            period_keys,
        )
        .select(
            *period_keys,
            "channel_id",
            percent("viewed", F.col("population") * DAY_SECONDS).alias("rtg_per"),
            percent("viewed", marginal_sum("viewed", *period_keys)).alias("share_per"),
            percent("reach", "population").alias("av_reach_per"),
            safe_divide(F.col("viewed") / 60, "reach").alias("atv_reach"),
        )
    )
    return tv.selected(metrics_df)


@published
def tv_location_figures(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: TvScope = TvScope(),
    audience: Predicate = age_between(14, 44),
    places: NamedPredicates = LOCATION_FILTERS,
) -> DataFrame:
    """Compute monthly channel ratings and shares by viewing location. Overlapping viewing is deduplicated in ALL."""
    statistics = ["rtg_000", "share_per"]
    request = TimebandRequest(
        statistics,
        ["research_month", "channel_id"],
        base=audience,
        contexts={"place": places},
    )
    metrics_df = build_timeband_report(open_television(spark, data_dir, scope), request)
    return metrics_df.select("research_month", "place", "channel_id", *statistics)


def _unpivot_grains(daily_df: DataFrame) -> DataFrame:
    period_labels = {
        "day": F.col("research_date"),
        **{
            grain: calendar_field(f"research_{grain}")
            for grain in ("week", "month", "quarter", "year")
        },
        "weekday": calendar_field("weekday"),
        "day_type": F.col("day_type"),
        "whole": F.lit("ALL"),
    }
    labelled_df = daily_df.withColumns(
        {grain: label.cast("string") for grain, label in period_labels.items()}
    )
    return unpivot_report(labelled_df, list(period_labels), "grain", "period_label")
