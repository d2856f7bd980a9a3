"""Online advertising reach, standalone and combined with site audiences."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from panelwright.functions.bands import band_columns, parse_bands
from panelwright.functions.predicates import NamedPredicates, Predicate
from panelwright.operators.online.advertising import (
    MonitoringRequest,
    monitoring_report,
)
from panelwright.operators.online.contacts import WebScope
from panelwright.operators.online.duplication import (
    MediaAndAdsRequest,
    WebOverlapRequest,
    media_and_ads_report,
    web_overlap_report,
)
from panelwright.operators.online.reports import web_report
from panelwright.operators.online.request import WebRequest
from panelwright.operators.panel import SEX_AUDIENCES
from panelwright.plans.inputs import open_web
from panelwright.sources.reports import published

SITES_AND_WEB_ADS = MediaAndAdsRequest(
    media="usetype IN (1, 2, 3)", ads="usetype IN (1, 2)"
)
VIDEO_AND_NETWORK_ADS = MediaAndAdsRequest(
    media="array_contains(themes, 'video')",
    ads="area_type = 'network' AND usetype IN (1, 2)",
    exclusive=True,
)


@published
def ad_campaign_report(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: WebScope = WebScope(),
    levels: Sequence[str] = ("agency", "brand", "campaign"),
    audiences: NamedPredicates = SEX_AUDIENCES,
    bands: Sequence[str] = ("2+", "3+", "4+", "5+"),
) -> DataFrame:
    """Build the post-campaign report: reach, contacts, frequency and reach per frequency band."""
    band_renames = {
        f"contacts_{band.slug}_reach_000": f"reach_{band.slug}_000"
        for band in parse_bands(bands)
    }
    statistics = [
        "reach_000",
        "reach_per",
        "ots_000",
        "frequency",
        "grp",
        *band_renames,
    ]
    request = WebRequest(
        statistics, levels, side="ad", audiences=audiences, scales={"contacts": bands}
    )
    report_df = web_report(open_web(spark, data_dir, scope), request)
    return report_df.select(*levels, "audience", *statistics).withColumnsRenamed(
        band_renames
    )


@published
def ad_network_duplication(
    spark: SparkSession, data_dir: str, *, scope: WebScope = WebScope()
) -> DataFrame:
    """Compute the audience overlap for each pair of ad networks within a campaign."""
    request = WebOverlapRequest(
        ["sample_n", "reach_000", "reach_per", "a_per", "b_per"],
        level="ad_network",
        side="ad",
        slices=["campaign"],
    )
    pairs_df = web_overlap_report(open_web(spark, data_dir, scope), request)
    unique_pairs_df = pairs_df.where("campaign IS NOT NULL AND a < b AND sample_n > 0")
    return unique_pairs_df.withColumnsRenamed({"a": "network_a", "b": "network_b"})


@published
def ad_media_combined_reach(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: WebScope = WebScope(),
    sides: MediaAndAdsRequest = SITES_AND_WEB_ADS,
) -> DataFrame:
    """Compute the combined reach of each resource and ad network pair, with a separate use type filter per side."""
    return media_and_ads_report(open_web(spark, data_dir, scope), sides)


@published
def ad_media_exclusive_reach(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: WebScope = WebScope(),
    sides: MediaAndAdsRequest = VIDEO_AND_NETWORK_ADS,
) -> DataFrame:
    """Compute exclusive reach: people reached by a site but no selected ad, or by a network but no selected site."""
    return media_and_ads_report(open_web(spark, data_dir, scope), sides)


@published
def ad_monitoring(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: WebScope = WebScope(),
    slices: Sequence[str] = ("usetype", "advertiser", "brand"),
) -> DataFrame:
    """Compute contacts, share of voice, reach, frequency and days on air per advertiser and brand."""
    return monitoring_report(
        open_web(spark, data_dir, scope), MonitoringRequest(slices)
    )


@published
def ad_monitoring_frequency(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: WebScope = WebScope(),
    audience: Predicate = None,
    grains: Sequence[str] = ("week", "month", "whole"),
    slices: Sequence[str] = ("advertiser", "brand"),
    statistics: Sequence[str] = ("ots_000", "sov_per", "reach_000", "frequency"),
    bands: Sequence[str] = ("2-4", "5-10"),
) -> DataFrame:
    """Compute each brand's share of voice, reach and reach per frequency band by week, month and whole period."""
    band_metrics = band_columns({"reach_000": "reach_{}_000"}, bands)
    request = MonitoringRequest(
        slices, [*statistics, *band_metrics], grains, bands, audience
    )
    return monitoring_report(open_web(spark, data_dir, scope), request)
