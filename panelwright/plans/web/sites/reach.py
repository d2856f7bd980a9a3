"""Web resource reach: overall, by time period, and rolled up through the media hierarchy."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.errors import RequestError, require_known
from panelwright.functions.dates import TIME_ATTRIBUTES, DateFilter
from panelwright.functions.numbers import percent, safe_divide, to_thousands
from panelwright.functions.predicates import NamedPredicates
from panelwright.operators.audience import aggregate_person_periods
from panelwright.operators.bounds import broadcast_if_small
from panelwright.operators.online.contacts import (
    WebDataset,
    WebScope,
    build_object_lookup,
    distinct_themes,
    roll_up_visits,
    visit_aggregates,
)
from panelwright.operators.online.reach_sketch import (
    estimate_reach,
    build_reach_sketches,
)
from panelwright.operators.online.reports import compute_reach_statistics, web_report
from panelwright.operators.online.request import WebRequest
from panelwright.operators.panel import GRAINS, PERSON_DAY_KEYS
from panelwright.operators.reshape import explode_levels
from panelwright.plans.inputs import open_web
from panelwright.sources.delimited import TextFormat
from panelwright.sources.part_table import PartTable
from panelwright.sources.reports import format_conditions, publishable, published
from panelwright.sources.storage import StoragePath, checkpoint, resolve_job_folder

AUDIENCE_METRICS = (
    "reach_000",
    "reach_per",
    "sample_n",
    "ots_000",
    "frequency",
    "grp",
    "adr_000",
    "adr_per",
)
CALENDAR_GRAINS = ("day", "week", "month")
HOUR_GROUPS = {
    "NIGHT": tuple(range(1, 7)),
    "DAYTIME": tuple(range(6, 24)),
    "LUNCH": (13,),
    "ALL_DAY": tuple(range(24)),
}
SUMMARY_SCHEMA = "research_date date, resource_name string, ots double, sample array<struct<person: bigint, weight: double>>"


@published
def web_audience(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: WebScope = WebScope(),
    statistics: Sequence[str] = AUDIENCE_METRICS,
) -> DataFrame:
    """Compute audience metrics per resource and for total internet (null resource)."""
    return web_report(
        open_web(spark, data_dir, scope), WebRequest(statistics, total_row=True)
    ).drop("is_total")


@published
def web_hourly_reach(
    spark: SparkSession, data_dir: str, *, scope: WebScope = WebScope()
) -> DataFrame:
    """Compute reach by contact start hour, per resource and for total internet (null resource)."""
    request = WebRequest(
        ["reach_000", "adr_000", "adr_per"],
        ["day_hour", "resource_name"],
        total_row=True,
    )
    return web_report(open_web(spark, data_dir, scope), request).drop("is_total")


@published
def web_hour_group_reach(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: WebScope = WebScope(),
    hour_groups: Mapping[str, Sequence[int]] = HOUR_GROUPS,
    audiences: NamedPredicates | None = None,
    date_slice: str | None = None,
) -> DataFrame:
    """Compute reach by named hour group, per resource and for total internet (null resource). Groups may overlap."""
    date_columns = [date_slice] if date_slice else []
    require_known("date slice", date_columns, TIME_ATTRIBUTES)
    request = WebRequest(
        ["reach_000", "reach_per", "adr_000"],
        [*date_columns, "resource_name"],
        audiences=audiences or {},
        hour_groups=hour_groups,
        total_row=True,
    )
    return web_report(open_web(spark, data_dir, scope), request).drop("is_total")


@published
def web_audience_dynamics(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: WebScope = WebScope(),
    grains: Sequence[str] = CALENDAR_GRAINS,
) -> DataFrame:
    """Compute each resource's reach and contacts by day, week and month, weighting each period on its own base day."""
    period_keys = ["grain", "period_start"]
    return _compute_period_sums(
        open_web(spark, data_dir, scope), grains, period_keys
    ).select(
        *period_keys,
        "resource_name",
        to_thousands("reach").alias("reach_000"),
        percent("reach", "population").alias("reach_per"),
        to_thousands("ots").alias("ots_000"),
    )


@published
def web_average_audience(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: WebScope = WebScope(),
    grains: Sequence[str] = CALENDAR_GRAINS,
) -> DataFrame:
    """Compute each resource's average daily, weekly and monthly reach, contacts, frequency and active days."""
    return _compute_period_sums(
        open_web(spark, data_dir, scope), grains, ["grain", "periods"]
    ).select(
        "grain",
        "resource_name",
        to_thousands(safe_divide("reach", "periods")).alias("av_reach_000"),
        percent("reach", "population").alias("av_reach_per"),
        to_thousands(safe_divide("ots", "periods")).alias("av_ots_000"),
        safe_divide("ots", "reach").alias("av_frequency"),
        safe_divide("active_days", "reach").alias("av_days"),
    )


@published
def web_hierarchy_reach(
    spark: SparkSession, data_dir: str, *, scope: WebScope = WebScope()
) -> DataFrame:
    """Compute deduplicated reach at product, resource, holding and grand total level."""
    web = open_web(spark, data_dir, scope)
    hierarchy = ["holding", "resource_name", "object_id"]
    levels = {
        "product": hierarchy,
        "resource": hierarchy[:2],
        "holding": hierarchy[:1],
        "total": [],
    }
    node_keys = ["tree_level", *hierarchy]
    rollup_df = roll_up_visits(
        explode_levels(_get_product_visits(web), "tree_level", levels), node_keys
    )
    return compute_reach_statistics(web, rollup_df, node_keys, ["reach_000", "adr_000"])


@published
def web_theme_reach(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: WebScope = WebScope(),
    groups_file: str | None = None,
) -> DataFrame:
    """Compute deduplicated reach for each resource in a theme and for the theme as a whole (null resource).

    ``groups_file`` is a CSV file of group names and resource names that overrides the catalogue's themes.
    """
    web = open_web(spark, data_dir, scope)
    group_keys = ["theme", "resource_name"]
    visits_df = _get_product_visits(web).dropna(subset="resource_name")
    if groups_file:
        groups_df = TextFormat().read(
            spark, groups_file, "theme string, resource_name string"
        )
        theme_visits_df = visits_df.join(
            broadcast_if_small(groups_df.dropna().distinct()), "resource_name"
        )
    else:
        theme_visits_df = visits_df.withColumn("theme", F.explode(distinct_themes()))
    rollup_df = roll_up_visits(
        explode_levels(
            theme_visits_df, "level", {"member": group_keys, "group": group_keys[:1]}
        ),
        group_keys,
    )
    return compute_reach_statistics(
        web, rollup_df, group_keys, ["reach_000", "reach_per", "adr_000"]
    )


@publishable
def web_reach_estimate(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: WebScope = WebScope(),
    summary_store: str | None = None,
) -> DataFrame:
    """Persist a reach sketch per day and resource, and estimate monthly and overall reach from the sketches alone.

    The store records the base day and filters of its first run, so each person's weight stays consistent.
    Later runs with the same settings add or overwrite days; runs with different settings are rejected.
    Use :func:`estimate_reach_from_summaries` to query any other date range.
    """
    store_dir = resolve_job_folder(spark, summary_store, "reach-summaries")
    web = _open_web_with_stored_basis(store_dir / "basis.json", data_dir, scope)
    daily_keys = ["research_date", "resource_name"]
    visits_df = web.panel.present_by_person(_get_resource_visits(web)).join(
        web.panel.base(), "resp_id"
    )
    visitors_df = checkpoint(
        visits_df.select(*daily_keys, "resp_id", "weight", "contacts")
    )
    contacts_df = visitors_df.groupBy(*daily_keys).agg(
        F.expr("sum(weight * contacts) AS ots")
    )
    store = PartTable(store_dir, SUMMARY_SCHEMA, ["research_date"])
    store.replace(
        build_reach_sketches(visitors_df, daily_keys).join(contacts_df, daily_keys),
        dropping=F.col("research_date").isin(web.panel.dates),
    )
    period_labels = F.array(F.date_format("research_date", "yyyy-MM"), F.lit("ALL"))
    summaries_df = store.read().withColumn("period_label", F.explode(period_labels))
    return estimate_reach_from_summaries(
        summaries_df, ["resource_name", "period_label"]
    )


def estimate_reach_from_summaries(
    summaries_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Aggregate stored daily summaries by ``keys`` into exact contacts and estimated reach."""
    contacts_df = summaries_df.groupBy(*keys).agg(
        to_thousands(F.sum("ots")).alias("ots_000")
    )
    estimates_df = contacts_df.join(estimate_reach(summaries_df, keys), list(keys))
    return estimates_df.select(
        *keys, "ots_000", to_thousands("reach").alias("reach_000")
    )


def _open_web_with_stored_basis(
    basis_path: StoragePath, data_dir: str, scope: WebScope
) -> WebDataset:
    stored_basis = basis_path.read_text() if basis_path.exists() else None
    if stored_basis and not scope.base_date:
        scope = replace(scope, base_date=json.loads(stored_basis)["base_date"])
    web = open_web(basis_path.spark, data_dir, scope)
    current_basis = format_conditions(
        replace(scope, days=DateFilter(), base_date=web.panel.base_date), indent=None
    )
    if stored_basis and stored_basis != current_basis:
        raise RequestError(
            f"the stored summaries rest on {stored_basis} and cannot be continued on {current_basis}"
        )
    if web.panel.base_date and not stored_basis:
        basis_path.write_text(current_basis)
    return web


def _get_resource_visits(web: WebDataset) -> DataFrame:
    return web.visits(
        "media", ["resource_name"], counted=True, keep="resource_name IS NOT NULL"
    )


def _get_product_visits(web: WebDataset) -> DataFrame:
    """Return daily visits per product, partitioned by person and day so that later rollups avoid a shuffle."""
    visits_df = web.partitioned(web.visits("media", ["object_id"]), *PERSON_DAY_KEYS)
    return visits_df.join(build_object_lookup(web.catalog, "media"), "object_id")


def _compute_period_sums(
    web: WebDataset, grains: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    require_known("grain", grains, GRAINS)
    periods = web.panel.periods(grains)
    population_df = (
        web.panel.people_of(periods)
        .groupBy(*keys)
        .agg(F.sum("weight").alias("population"))
    )
    return (
        aggregate_person_periods(
            _get_resource_visits(web),
            web.panel,
            periods,
            ["resource_name"],
            visit_aggregates(),
        )
        .groupBy(*keys, "resource_name")
        .agg(
            F.sum("weight").alias("reach"),
            F.expr("sum(weight * contacts) AS ots"),
            F.expr("sum(weight * days) AS active_days"),
        )
        .join(population_df, list(keys))
    )
