"""Monthly search volume by category and brand, and each brand's share of its category."""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelwright.errors import DataError
from panelwright.functions.numbers import (
    marginal_sum,
    percent,
    round_half_up,
    to_thousands,
)
from panelwright.operators.search import (
    SearchScope,
    compute_brand_shares,
    validate_scope_names,
    find_unmatched_names,
    aggregate_monthly_volume,
)
from panelwright.plans.inputs import open_search
from panelwright.sources.reports import Report, publishable, published
from panelwright.sources.wide_sheet import WideSheet

log = logging.getLogger(__name__)


@published
def search_category_report(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: SearchScope = SearchScope(),
    merge_ecommerce: bool = True,
) -> Report:
    """Report each category's monthly volume and its split between search engines and e-commerce.

    If ``merge_ecommerce`` is false, marketplaces and other shops are reported separately.
    """
    searches_df = scope.of_brands(open_search(spark, data_dir).searches(scope))
    missing_categories = find_unmatched_names(searches_df, "category", scope.categories)
    if missing_categories and len(missing_categories) == len(scope.categories):
        raise DataError(
            f"no searches in any requested category: {', '.join(missing_categories)}"
        )
    if missing_categories:
        log.warning(
            "no searches in these categories: %s", ", ".join(missing_categories)
        )

    resource_group = F.col("resource_type")
    if merge_ecommerce:
        resource_group = F.when(
            resource_group == "search_engine", resource_group
        ).otherwise("ecommerce")
    return _build_resource_mix_report(
        searches_df.withColumn("resource_group", resource_group),
        ["category"],
        "resource_group",
    )


@published
def search_brand_report(
    spark: SparkSession, data_dir: str, *, scope: SearchScope = SearchScope()
) -> Report:
    """Report each brand's monthly volume in each of its categories, and its split across resource types."""
    searches_df = open_search(spark, data_dir).searches(scope)
    validate_scope_names(searches_df, scope)
    return _build_resource_mix_report(
        scope.of_brands(searches_df), ["category", "brand"], "resource_type"
    )


@published
def search_brand_share(
    spark: SparkSession, data_dir: str, *, scope: SearchScope = SearchScope()
) -> DataFrame:
    """Compute each brand's share of its category's monthly volume. Filtering by brand does not change the shares."""
    searches_df = open_search(spark, data_dir).searches(scope)
    validate_scope_names(searches_df, scope)
    return scope.of_brands(compute_brand_shares(searches_df)).drop("volume")


@publishable
def search_master_brand_trend(
    spark: SparkSession, data_dir: str, *, scope: SearchScope = SearchScope()
) -> DataFrame:
    """Track monthly volume by master brand ID, so that trends stay continuous when brand IDs or spellings change."""
    searches_df = scope.of_brands(
        open_search(spark, data_dir).searches(scope, look_back=1)
    )
    series_keys = ["category", "master_brand_id"]
    monthly_df = (
        aggregate_monthly_volume(
            searches_df.where(F.col("master_brand_id").isNotNull()),
            *series_keys,
            "brand_id",
            "brand",
        )
        .groupBy(*series_keys, "search_month")
        .agg(
            to_thousands(F.sum("volume")).alias("qcnt_000"),
            F.count("*").alias("versions"),
            F.sort_array(F.collect_set("brand")).alias("brands"),
        )
    )
    prev_row = F.lag(F.struct("search_month", "qcnt_000")).over(
        Window.partitionBy(*series_keys).orderBy("search_month")
    )
    prev_month_volume = F.when(
        prev_row.search_month == F.add_months("search_month", -1), prev_row.qcnt_000
    )
    trend_df = monthly_df.select(
        *series_keys,
        "search_month",
        "qcnt_000",
        prev_month_volume.alias("previous_qcnt_000"),
        "versions",
        "brands",
    )
    return scope.in_months(trend_df)


def _build_resource_mix_report(
    searches_df: DataFrame, keys: list[str], resource_col: str
) -> Report:
    """Build a report of volume per resource and the total for the last key, with volume and resource sheets."""
    row_keys = ["search_month", *keys]
    total_col = f"{keys[-1]}_qcnt_000"
    total_volume = marginal_sum("volume", *row_keys)
    mix_df = aggregate_monthly_volume(searches_df, *keys, resource_col).select(
        *row_keys,
        resource_col,
        to_thousands("volume").alias("qcnt_000"),
        to_thousands(total_volume).alias(total_col),
        round_half_up(percent("volume", total_volume), 1).alias("resource_per"),
    )
    return Report(
        mix_df,
        lambda result_df: {
            "volume": result_df.select(*row_keys, total_col)
            .distinct()
            .orderBy(*row_keys),
            "resources": WideSheet(
                result_df, row_keys, [resource_col], ["resource_per"], fill=0.0
            ),
        },
    )
