"""Demographic profiles and engagement metrics for web resource audiences."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.errors import require_known
from panelwright.functions.bands import band_columns, band_struct_array
from panelwright.functions.numbers import marginal_sum, percent, reference_cell_value
from panelwright.functions.predicates import NamedPredicates, Predicate
from panelwright.operators.online.contacts import USETYPE_FILTERS, WebScope
from panelwright.operators.online.reports import web_report
from panelwright.operators.online.request import WebRequest
from panelwright.operators.panel import (
    PERSON_ATTRIBUTES,
    PROFILE_ATTRIBUTES,
    WOMEN,
    age_between,
)
from panelwright.operators.reshape import unpivot_attributes
from panelwright.plans.inputs import open_web
from panelwright.sources.reports import publishable, published

CITIES = "city IS NOT NULL"
GEOGRAPHIES = {"COUNTRY": None, "CITIES": CITIES}
CUSTOM_AUDIENCES = {
    "ALL": None,
    "W25_44": f"{WOMEN} AND {age_between(25, 44)}",
    "AFFLUENT": "income_group = 'C' OR (income_group = 'B' AND education = 'higher')",
}
VISITOR_SCALES = {
    "days": ("1-5", "10-20"),
    "contacts": ("2-10", "20-50"),
    "minutes": ("0-30", "30-60"),
}
ENGAGEMENT_METRICS = (
    "minutes_per_person",
    "minutes_per_user",
    "attention_per",
    "group_attention_per",
    "days_reached",
    "mean_age",
    "daily_minutes_per_person",
    "daily_minutes_per_user",
)


@published
def web_demo_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: WebScope = WebScope(),
    attributes: Sequence[str] = PROFILE_ATTRIBUTES,
) -> DataFrame:
    """Compute each demographic group's share of a resource's audience and the resource's reach among its online users."""
    require_known("attribute", attributes, PERSON_ATTRIBUTES)
    request = WebRequest(
        ["sample_n", "reach_000"], ["resource_name", *attributes], total_row=True
    )
    group_keys = ["attribute", "attribute_value"]
    internet_reach = reference_cell_value(
        F.col("resource_name").isNull(), "reach_000", *group_keys
    )
    return (
        unpivot_attributes(
            web_report(open_web(spark, data_dir, scope), request), attributes
        )
        .groupBy("resource_name", *group_keys)
        .agg(F.sum("sample_n").alias("sample_n"), F.sum("reach_000").alias("reach_000"))
        .withColumn(
            "profile_per",
            percent(
                "reach_000", marginal_sum("reach_000", "resource_name", "attribute")
            ),
        )
        .withColumn("penetration_per", percent("reach_000", internet_reach))
        .dropna(subset="resource_name")
    )


@published
def web_affinity(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: WebScope = WebScope(geography=CITIES),
    target: Predicate = f"{WOMEN} AND {age_between(25, 54)}",
) -> DataFrame:
    """Compute each resource's affinity index for a target, relative to the scope's population and internet users."""
    statistics = [
        "affinity",
        "affinity_internet",
        "affinity_adr",
        "affinity_adr_internet",
    ]
    return web_report(
        open_web(spark, data_dir, scope), WebRequest(statistics, target=target)
    )


@published
def web_target_geo_audience(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: WebScope = WebScope(),
    audiences: NamedPredicates = CUSTOM_AUDIENCES,
    geographies: NamedPredicates = GEOGRAPHIES,
    use_sets: NamedPredicates = USETYPE_FILTERS,
) -> DataFrame:
    """Compute each resource's reach for every combination of named audience, geography and use type in one run."""
    request = WebRequest(
        ["reach_000", "universe_000", "reach_per"],
        audiences=audiences,
        geographies=geographies,
        use_sets=use_sets,
    )
    return web_report(open_web(spark, data_dir, scope), request)


@publishable
def web_engagement(
    spark: SparkSession, data_dir: str, *, scope: WebScope = WebScope()
) -> DataFrame:
    """Compute time spent, share of total time online, active days and mean visitor age per resource."""
    return web_report(open_web(spark, data_dir, scope), WebRequest(ENGAGEMENT_METRICS))


@published
def web_reach_by_scale(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: WebScope = WebScope(),
    scales: Mapping[str, Sequence[str]] = VISITOR_SCALES,
) -> DataFrame:
    """Bucket each resource's visitors by active days, contacts and average daily minutes.

    Day and contact bands include both bounds; minute bands exclude the upper bound.
    """
    column_templates = {
        scale: {name: f"{scale}_{{}}_{name}" for name in ("sample_n", "reach_000")}
        for scale in scales
    }
    statistics = [
        name
        for scale, bands in scales.items()
        for name in band_columns(column_templates[scale], bands)
    ]
    band_structs = F.concat(
        *[
            band_struct_array(column_templates[scale], bands, scale_name=scale)
            for scale, bands in scales.items()
        ]
    )
    report_df = web_report(
        open_web(spark, data_dir, scope), WebRequest(statistics, scales=scales)
    )
    return report_df.select("resource_name", F.inline(band_structs))


@published
def web_qualified_reach(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: WebScope = WebScope(),
    bands: Sequence[str] = ("1-29", "30-59", "60+"),
) -> DataFrame:
    """Compute each resource's cumulative and average daily reach by session duration band, in seconds."""
    column_templates = {
        name: f"session_{{}}_{name}" for name in ("sessions", "reach_000", "adr_000")
    }
    request = WebRequest(
        band_columns(column_templates, bands), scales={"session": bands}
    )
    report_df = web_report(open_web(spark, data_dir, scope), request)
    return report_df.select(
        "resource_name", F.inline(band_struct_array(column_templates, bands))
    ).where(F.col("sessions") > 0)
