"""Cumulative channel reach over the reporting period: by viewing time, by city, and corrected for panel turnover."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.errors import require_known
from panelwright.functions.dates import Day
from panelwright.functions.labels import to_map_column
from panelwright.functions.predicates import NamedPredicates, Predicate
from panelwright.operators.panel import ADULTS, age_between
from panelwright.operators.reshape import union_with_labels
from panelwright.operators.tv.intervals import WHOLE_DAY, Daypart
from panelwright.operators.tv.timebands import (
    ReachCondition,
    TimebandRequest,
    build_timeband_report,
)
from panelwright.operators.tv.viewing import TvScope
from panelwright.operators.tv.viewing_time import (
    ViewingTimeRequest,
    build_viewing_time_report,
)
from panelwright.plans.inputs import open_television
from panelwright.sources.reports import published

AGE_AUDIENCES = {
    "ALL": None,
    "A18_PLUS": ADULTS,
    "A18_64": age_between(18, 64),
    "A35_55": age_between(35, 55),
    "A14_59": age_between(14, 59),
}
MINUTE_BANDS = {"MIN_5_9": ReachCondition("5-9"), "MIN_10_PLUS": ReachCondition("10+")}
CITY_REACH_METRICS = (
    "reach_000",
    "reach_per",
    "av_weekly_reach_000",
    "av_weekly_reach_per",
)
VIEWING_TYPES = ("NONCONSECUTIVE", "CONSECUTIVE")


@published
def tv_reach_by_viewing_time(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: TvScope = TvScope(),
    time_band: Daypart = WHOLE_DAY,
    audiences: NamedPredicates = AGE_AUDIENCES,
    bands: Mapping[str, ReachCondition] = MINUTE_BANDS,
    viewing_types: Sequence[str] = VIEWING_TYPES,
) -> DataFrame:
    """Compute reach by viewing-time band for each channel and for total TV (null channel) in a single pass.

    Bands are in minutes or percent of the time band; ``0-9`` has no lower bound and ``10+`` no upper bound.
    Viewing time is summed over all days, except for ``CONSECUTIVE``, which uses the longest uninterrupted session.
    """
    require_known("viewing type", viewing_types, VIEWING_TYPES)
    condition_labels = {
        f"{kind}/{band}": [kind, band] for kind in viewing_types for band in bands
    }
    conditions = {
        name: replace(bands[band], consecutive=kind == "CONSECUTIVE")
        for name, (kind, band) in condition_labels.items()
    }
    metrics = ["sample_n", "reach_000", "reach_per"]
    request = TimebandRequest(
        metrics,
        audiences=audiences,
        time_band=time_band,
        reach_conditions=conditions,
        total_row=True,
    )
    reach_df = build_timeband_report(
        open_television(spark, data_dir, scope), request
    ).where("sample_n > 0")
    labels = to_map_column(condition_labels)[F.col("reach_condition")]
    return reach_df.select(
        "channel_id",
        "audience",
        labels[0].alias("viewing_type"),
        labels[1].alias("band"),
        *metrics,
    )


@published
def tv_timeband_nbd_reach(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: TvScope = TvScope(),
    time_band: Daypart = WHOLE_DAY,
    audience: Predicate = None,
    base_date: Day | None = None,
) -> DataFrame:
    """Compute each channel's cumulative reach with a negative binomial (NBD) correction for panel turnover.

    Each day with at least one minute of viewing counts as one contact.
    """
    tv = open_television(
        spark, data_dir, replace(scope, base_date=base_date or scope.base_date)
    )
    renames = {"nbd_raw_reach_per": "raw_reach_per", "nbd_shape": "shape_k"}
    request = TimebandRequest(
        [*renames, "nbd_reach_per", "nbd_reach_000"], base=audience, time_band=time_band
    )
    return (
        build_timeband_report(tv, request)
        .where("nbd_raw_reach_per > 0")
        .withColumnsRenamed(renames)
    )


@published
def tv_nbd_conditional_reach(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: TvScope = TvScope(),
    time_band: Daypart = WHOLE_DAY,
    audience: Predicate = None,
    bands: Sequence[str] = ViewingTimeRequest.bands,
) -> DataFrame:
    """Bucket the audience by total minutes viewed per channel, both raw and corrected for panel turnover.

    Bands must not overlap; ``-4`` has no lower bound and ``10+`` no upper bound.
    """
    return build_viewing_time_report(
        open_television(spark, data_dir, scope),
        ViewingTimeRequest(bands, time_band, audience),
    )


@published
def tv_city_timeband_reach(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: TvScope = TvScope(locations=(1,)),
    cities: Sequence[str] = (),
    time_band: Daypart = WHOLE_DAY,
    audience: Predicate = None,
    base_date: Day | None = None,
) -> DataFrame:
    """Compute cumulative and average weekly reach per measured city for each channel and total TV (null channel).

    The whole period and each week determine residency on their own base day. All of a resident's viewing counts,
    including days when they lived elsewhere. Available channels with no viewing are reported with zeros.
    """
    scope = replace(
        scope, markets=cities or scope.markets, base_date=base_date or scope.base_date
    )
    tv = open_television(spark, data_dir, scope)
    cell_keys = ["market", "channel_id", "is_total"]
    metrics_by_alias = {
        name.replace("weekly", "week"): name for name in CITY_REACH_METRICS
    }
    request = TimebandRequest(
        CITY_REACH_METRICS,
        cell_keys[:2],
        base=audience,
        time_band=time_band,
        total_row=True,
    )
    all_cells_df = union_with_labels(
        "is_total", {False: tv.selected(tv.market_channels), True: tv.markets()}
    )
    report_df = build_timeband_report(tv, request, all_cells_df.select(*cell_keys))
    if tv.panel.dates:
        report_df = report_df.fillna(0.0, "av_weekly_reach_000")
    return report_df.select(*cell_keys[:2], *metrics_by_alias.values()).toDF(
        "city", "channel_id", *metrics_by_alias
    )
