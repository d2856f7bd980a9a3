"""Audience metrics for channels, channel groups and total TV over a reporting period."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.errors import require_known
from panelwright.functions.clock import DAY_SECONDS
from panelwright.functions.labels import to_map_column
from panelwright.functions.numbers import (
    marginal_sum,
    zero_if_null,
    percent,
    safe_divide,
    sum_where,
    to_thousands,
)
from panelwright.functions.predicates import NamedPredicates, Predicate, condition
from panelwright.operators.audience import (
    AudienceAggregator,
    Breakdown,
    aggregate_person_periods,
)
from panelwright.operators.bounds import broadcast_if_small
from panelwright.operators.filters import (
    checked_where,
    repeat_per_label,
    explode_group_labels,
)
from panelwright.operators.panel import (
    ADULTS,
    SEX_AUDIENCES,
    GRAINS,
    WOMEN,
    age_between,
)
from panelwright.operators.tv.intervals import WHOLE_DAY, Daypart, length
from panelwright.operators.tv.timebands import (
    TimebandRequest,
    build_timeband_report,
    build_viewing_measures,
)
from panelwright.operators.tv.viewing import (
    TOTAL_TYPES,
    TvScope,
    is_available_in,
    aggregate_daily_seconds,
    join_buying_audiences,
    is_viewer,
)
from panelwright.plans.inputs import open_television
from panelwright.sources.reports import published

BASIC_METRICS = (
    "rtg_000",
    "rtg_per",
    "share_per",
    "taud",
    "atv",
    "atv_reach",
    "av_reach_per",
)


@published
def tv_channel_figures(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: TvScope = TvScope(),
    audience: Predicate = ADULTS,
    time_band: Daypart = WHOLE_DAY,
    statistics: Sequence[str] = BASIC_METRICS,
) -> DataFrame:
    """Compute rating, share, daily reach and time spent per channel, for adults by default."""
    tv = open_television(spark, data_dir, scope)
    metrics_df = build_timeband_report(
        tv, TimebandRequest(statistics, base=audience, time_band=time_band)
    )
    return tv.described(metrics_df).select("channel_id", "channel", *statistics)


@published
def tv_channel_map(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: TvScope = TvScope(),
    audience: Predicate = None,
) -> DataFrame:
    """Compute each channel's share, plus its mean viewer age and percentage of women weighted by viewing time."""
    tv = open_television(spark, data_dir, scope)
    weighted_seconds = F.col("weight") * length()
    metrics_df = (
        checked_where(tv.panel.attach(tv.spans()), audience)
        .groupBy("channel_id")
        .agg(
            F.sum(weighted_seconds).alias("viewed"),
            safe_divide(
                F.sum(weighted_seconds * F.col("age")), F.sum(weighted_seconds)
            ).alias("mean_age"),
            percent(
                sum_where(F.expr(WOMEN), weighted_seconds), F.sum(weighted_seconds)
            ).alias("women_per"),
        )
        .withColumn("share_per", percent("viewed", marginal_sum("viewed")))
    )
    return tv.described(tv.selected(metrics_df)).select(
        "channel_id", "channel", "mean_age", "women_per", "share_per"
    )


@published
def tv_household_reach(
    spark: SparkSession, data_dir: str, *, scope: TvScope = TvScope()
) -> DataFrame:
    """Compute channel reach and rating at household level, so co-viewing is counted once."""
    statistics = [
        "reach_000",
        "reach_per",
        "base_day_universe_000",
        "base_day_sample",
        "rtg_per",
    ]
    metrics_df = build_timeband_report(
        open_television(spark, data_dir, scope),
        TimebandRequest(statistics, households=True),
    )
    return metrics_df.withColumnsRenamed(
        {"base_day_universe_000": "universe_000", "base_day_sample": "sample_n"}
    )


@published
def tv_total_figures(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: TvScope = TvScope(),
    audiences: NamedPredicates = SEX_AUDIENCES,
) -> DataFrame:
    """Compute total TV metrics per audience for all channels, thematic channels and any use of the TV set."""
    tv = open_television(spark, data_dir, scope)
    spans_df = explode_group_labels(
        tv.described(tv.spans(unrecognised=True)), "total_type", TOTAL_TYPES
    )
    aggregator = AudienceAggregator(
        tv.panel,
        Breakdown(media=["total_type"], groups={"audience": audiences}),
        amounts={"seconds": F.sum("seconds")},
        measures=build_viewing_measures(),
        needed={
            "day_viewed",
            "day_reach",
            "whole_reach",
            "day_population",
            "whole_population",
        },
    )
    all_cells_df = repeat_per_label(
        repeat_per_label(spark.range(1, numPartitions=1), "total_type", TOTAL_TYPES),
        "audience",
        audiences,
    )
    return aggregator.of(
        aggregate_daily_seconds(spans_df, "total_type"), cells=all_cells_df
    ).select(
        "total_type",
        "audience",
        safe_divide(
            to_thousands(zero_if_null("day_population")), len(tv.panel.dates)
        ).alias("universe_000"),
        percent("day_viewed", F.col("day_population") * DAY_SECONDS).alias("rtg_per"),
        safe_divide(F.col("day_viewed") / 60, "day_population").alias("atv"),
        percent("day_reach", "day_population").alias("av_reach_per"),
        percent("whole_reach", "whole_population").alias("reach_per"),
    )


@published
def tv_channel_group_reach(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: TvScope = TvScope(),
    audience: Predicate = age_between(14, 44),
    grains: Sequence[str] = tuple(GRAINS),
    bundles: NamedPredicates | None = None,
) -> DataFrame:
    """Compute average daily, weekly, monthly and overall deduplicated reach per channel, holding and theme.

    ``bundles`` adds custom channel groups, each defined by a predicate on the channel catalogue.
    """
    require_known("grain", grains, GRAINS)
    tv = open_television(spark, data_dir, scope)
    group_keys = ["group_type", "group_name"]
    channels_df = checked_where(tv.channels(), scope.channels)
    group_names = {
        "channel": F.array("channel"),
        "holding": F.array("holding"),
        "theme": F.array_distinct("themes"),
    }
    if bundles:
        group_names["bundle"] = F.array(
            *[F.when(condition(predicate), name) for name, predicate in bundles.items()]
        )
    members_df = (
        channels_df.select(
            "channel_id",
            F.explode(to_map_column(group_names)).alias("group_type", "names"),
        )
        .select("channel_id", "group_type", F.explode("names").alias("group_name"))
        .dropna()
    )
    viewing_df = aggregate_daily_seconds(
        tv.only_selected().spans().join(broadcast_if_small(members_df), "channel_id"),
        *group_keys,
    )
    periods = tv.panel.periods(grains)
    person_df = aggregate_person_periods(
        viewing_df, tv.panel, periods, group_keys, {"seconds": F.sum("seconds")}
    )
    viewers_df = checked_where(person_df, audience).where(is_viewer())
    reach_df = viewers_df.groupBy(*group_keys, "grain").agg(
        F.sum("weight").alias("reach")
    )
    population_df = (
        checked_where(tv.panel.people_of(periods), audience)
        .groupBy("grain", "periods")
        .agg(F.sum("weight").alias("population"))
    )
    return (
        repeat_per_label(members_df.select(*group_keys).distinct(), "grain", grains)
        .join(reach_df, [*group_keys, "grain"], "left")
        .join(population_df, "grain", "left")
        .select(
            *group_keys,
            "grain",
            zero_if_null(to_thousands(safe_divide("reach", "periods"))).alias(
                "reach_000"
            ),
            percent(zero_if_null("reach"), "population").alias("reach_per"),
        )
    )


@published
def tv_buying_audience_share(
    spark: SparkSession, data_dir: str, *, scope: TvScope = TvScope()
) -> DataFrame:
    """Compute each channel's rating and share in its buying audience, the demographic its ads are sold against.

    Buying audiences differ only by sex and age, so viewing is pre-aggregated once at that grain for all of them.
    """
    tv = open_television(spark, data_dir, scope)
    viewing_df = (
        tv.panel.attach(tv.spans())
        .groupBy("sex", "age", "channel_id")
        .agg(F.sum(F.col("weight") * length()).alias("viewed"))
        .groupBy("sex", "age")
        .agg(
            F.sum("viewed").alias("total_viewed"),
            F.map_from_entries(F.collect_list(F.struct("channel_id", "viewed"))).alias(
                "by_channel"
            ),
        )
    )
    population_df = tv.panel.rows.groupBy("sex", "age").agg(
        F.sum("weight").alias("population")
    )
    ad_channels_df = checked_where(tv.channels(), scope.channels).where(
        F.col("buying_audience").isNotNull()
    )
    totals_df = (
        join_buying_audiences(
            population_df.join(viewing_df, ["sex", "age"], "left"), ad_channels_df
        )
        .groupBy("channel_id")
        .agg(
            F.sum("population").alias("population"),
            F.sum("total_viewed").alias("total_viewed"),
            F.sum(F.try_element_at("by_channel", "channel_id")).alias("viewed"),
        )
    )
    return ad_channels_df.join(totals_df, "channel_id", "left").select(
        "channel_id",
        safe_divide(
            to_thousands(zero_if_null("population")), len(tv.panel.dates)
        ).alias("universe_000"),
        percent(zero_if_null("viewed"), F.col("population") * DAY_SECONDS).alias(
            "rtg_per"
        ),
        percent(zero_if_null("viewed"), "total_viewed").alias("share_per"),
    )


@published
def tv_city_figures(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: TvScope = TvScope(),
    audience: Predicate = None,
) -> DataFrame:
    """Compute channel metrics for every measured city, using only its residents and the channels available there."""
    tv = open_television(spark, data_dir, scope)
    resident_panel = tv.residents().where(audience)
    city_viewing_df = (
        resident_panel.attach(aggregate_daily_seconds(tv.spans(), "channel_id"))
        .groupBy("city", "channel_id")
        .agg(
            F.expr("sum(weight * seconds) AS viewed"),
            sum_where(is_viewer(), "weight").alias("reach"),
        )
    )
    metrics_df = (
        tv.described(city_viewing_df)
        .where(is_available_in(F.col("city")))
        .join(
            resident_panel.rows.groupBy("city").agg(
                F.sum("weight").alias("population")
            ),
            "city",
        )
        .select(
            "city",
            "channel_id",
            safe_divide(to_thousands("population"), len(tv.panel.dates)).alias(
                "universe_000"
            ),
            percent("viewed", F.col("population") * DAY_SECONDS).alias("rtg_per"),
            percent("viewed", marginal_sum("viewed", "city")).alias("share_per"),
            percent("reach", "population").alias("av_reach_per"),
        )
    )
    return tv.selected(metrics_df)
