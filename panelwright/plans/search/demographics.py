"""Demographic profiles of brand searchers. Only months with a large enough rolling sample are reported."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.errors import require_known
from panelwright.functions.numbers import (
    marginal_sum,
    percent,
    round_half_up,
    sum_where,
    to_thousands,
)
from panelwright.operators.reshape import unpivot_attributes, collect_headings
from panelwright.operators.search import (
    DEMOGRAPHICS,
    LOOKBACK_MONTHS,
    MIN_ROLLING_SAMPLE,
    SearchLog,
    SearchScope,
    validate_scope_names,
    aggregate_monthly_volume,
    with_sample_size_check,
)
from panelwright.plans.inputs import open_search
from panelwright.sources.reports import Report, Sheet, publishable, published
from panelwright.sources.wide_sheet import WideSheet

SEXES = ("female", "male")
# Groups with more brands than this get a fixed label instead of a list of brand names.
MAX_NAMED_BRANDS = 5

_BRAND_MONTH_KEYS = ["search_month", "category", "brand"]


@publishable
def search_sample_gate(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: SearchScope = SearchScope(),
    min_sample: float = MIN_ROLLING_SAMPLE,
) -> DataFrame:
    """Report each brand's rolling sample size per month and whether it meets the minimum for demographic reports."""
    cells_df = _aggregate_demographic_cells(
        open_search(spark, data_dir), scope, (), min_sample
    )
    return scope.of_brands(cells_df).drop("volume")


@published
def search_demo_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    attribute: str = "sex",
    scope: SearchScope = SearchScope(),
    min_sample: float = MIN_ROLLING_SAMPLE,
) -> Report:
    """Pivot the searches of brands meeting ``min_sample`` by one attribute, with volume and percentage per value."""
    require_known("attribute", [attribute], DEMOGRAPHICS)
    search_log = open_search(spark, data_dir)
    search_log.require_history(scope)
    cells_df = scope.of_brands(
        _aggregate_demographic_cells(search_log, scope, [attribute], min_sample)
    )
    values = (
        SEXES
        if attribute == "sex"
        else collect_headings(search_log.socdem.dropna(subset=attribute), attribute)
    )

    volume_by_value = {
        value: sum_where(F.col(attribute) == value, "volume") for value in values
    }
    profile_df = (
        cells_df.where(F.col("passes") & F.col(attribute).isNotNull())
        .groupBy(*_BRAND_MONTH_KEYS)
        .agg(
            to_thousands(F.sum("volume")).alias("qcnt_000"),
            *[
                to_thousands(volume).alias(f"qcnt_000_{value}")
                for value, volume in volume_by_value.items()
            ],
            *[
                round_half_up(percent(volume, F.sum("volume")), 1).alias(f"per_{value}")
                for value, volume in volume_by_value.items()
            ],
        )
    )
    return Report(
        profile_df, when_empty="no brand has enough sample for a demographic profile"
    )


@published
def search_demo_share(
    spark: SparkSession,
    data_dir: str,
    *,
    attributes: Sequence[str] = DEMOGRAPHICS,
    scope: SearchScope = SearchScope(),
    min_sample: float = MIN_ROLLING_SAMPLE,
) -> Report:
    """Compute each brand's share of category searches within every demographic group.

    Brands below ``min_sample`` are omitted from the output but still count towards the category's volume.
    """
    require_known("attribute", attributes, DEMOGRAPHICS)
    search_log = open_search(spark, data_dir)
    search_log.require_history(scope)
    demographic_keys = ["attribute", "attribute_value"]
    share = percent(
        "volume", marginal_sum("volume", "search_month", "category", *demographic_keys)
    )
    shares_df = (
        unpivot_attributes(
            _aggregate_demographic_cells(search_log, scope, attributes, min_sample),
            attributes,
        )
        .groupBy(*_BRAND_MONTH_KEYS, *demographic_keys, "passes")
        .agg(F.sum("volume").alias("volume"))
        .withColumns(
            {"qcnt_000": to_thousands("volume"), "share_per": round_half_up(share, 2)}
        )
        .where(F.col("passes") & F.col("attribute_value").isNotNull())
        .drop("passes", "volume")
    )

    def build_sheets(result_df: DataFrame) -> dict[str, Sheet]:
        attribute_dfs = {
            name: result_df.where(F.col("attribute") == name) for name in attributes
        }
        return {
            name: WideSheet(
                attribute_dfs[name],
                _BRAND_MONTH_KEYS,
                ["attribute_value"],
                ["share_per"],
                fill=0.0,
            )
            for name in attribute_dfs
        }

    return Report(
        scope.of_brands(shares_df),
        build_sheets,
        when_empty="no brand has enough sample for demographic shares",
    )


@published
def search_brand_group_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    attribute: str = "age_group",
    scope: SearchScope = SearchScope(),
    label: str | None = None,
    min_sample: float = MIN_ROLLING_SAMPLE,
) -> Report:
    """Pool the brands in ``scope`` (by default all in a category) to increase the sample size, and profile the group.

    A group is labelled with the brands searched that month, so its rolling sample resets when
    they change. Pass a fixed ``label`` to keep the time series continuous.
    """
    require_known("attribute", [attribute], DEMOGRAPHICS)
    search_log = open_search(spark, data_dir)
    validate_scope_names(search_log.searches(scope), scope)
    month_keys = ["search_month", "category"]
    searches_df = scope.of_brands(search_log.searches(scope, LOOKBACK_MONTHS))
    brands = F.sort_array(F.collect_list("brand"))
    brand_names = F.when(F.size(brands) <= MAX_NAMED_BRANDS, F.array_join(brands, ", "))
    labels_df = (
        aggregate_monthly_volume(searches_df, "category", "brand", "subject_id")
        .transform(search_log.with_demographics)
        .select(*month_keys, "brand")
        .distinct()
        .groupBy(*month_keys)
        .agg(
            F.coalesce(
                F.lit(label), brand_names, F.lit(f"more than {MAX_NAMED_BRANDS} brands")
            ).alias("brand_group")
        )
    )
    labelled_df = search_log.demographic_cells(
        searches_df, ["category"], [attribute]
    ).join(labels_df, month_keys)
    checked_df = scope.in_months(
        with_sample_size_check(labelled_df, ["category", "brand_group"], min_sample)
    )
    percent_col = f"{attribute.removesuffix('_group')}_per"
    profile_df = checked_df.where(
        F.col("passes") & F.col(attribute).isNotNull()
    ).select(
        *month_keys,
        attribute,
        "brand_group",
        to_thousands("volume").alias("qcnt_000"),
        round_half_up(percent("volume", marginal_sum("volume", *month_keys)), 1).alias(
            percent_col
        ),
    )
    row_keys = [*month_keys, "brand_group"]
    return Report(
        profile_df,
        lambda result_df: {
            "profile": WideSheet(
                result_df, row_keys, [attribute], ["qcnt_000", percent_col], fill=0.0
            )
        },
        when_empty="no brand group has enough sample for a demographic profile",
    )


def _aggregate_demographic_cells(
    search_log: SearchLog,
    scope: SearchScope,
    attributes: Sequence[str],
    min_sample: float,
) -> DataFrame:
    """Aggregate panelists and volume by brand, month and demographic cell, and flag whether ``min_sample`` is met."""
    validate_scope_names(search_log.searches(scope), scope)
    cells_df = search_log.demographic_cells(
        search_log.searches(scope, LOOKBACK_MONTHS), ["category", "brand"], attributes
    )
    return scope.in_months(
        with_sample_size_check(cells_df, ["category", "brand"], min_sample)
    )
