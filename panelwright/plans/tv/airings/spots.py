"""Spot-level ad ratings and costs, with aggregates by advertiser, brand and channel."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.functions.numbers import zero_if_null, percent, sum_where
from panelwright.functions.predicates import (
    NamedPredicates,
    Predicate,
    all_of,
    among,
    condition,
)
from panelwright.operators.ordering import top_n
from panelwright.operators.panel import ADULTS, MEN, WOMEN, age_between
from panelwright.operators.tv.airing_log import (
    NETWORK_OR_ORBITAL,
    PRODUCT_ATTRIBUTES,
    REAL_SPOTS,
    STANDARD_SPOT_SECONDS,
    AiringFilter,
    distinct_product_values,
    standard_spot_factor,
)
from panelwright.operators.tv.airing_request import AiringRequest
from panelwright.operators.tv.airings import build_airing_report
from panelwright.operators.tv.exposure import Extent, overlaps
from panelwright.operators.tv.viewing import LOCATION_FILTERS, PLAYBACK_FILTERS, TvScope
from panelwright.plans.inputs import open_airings
from panelwright.sources.reports import publishable, published

REAL_SPOTS_FILTER = AiringFilter(spots=REAL_SPOTS)
SPOT_TARGETS = {
    "W25_54": f"{WOMEN} AND {age_between(25, 54)}",
    "A18_64": age_between(18, 64),
    "M25_45_BC": f"{MEN} AND {age_between(25, 45)} AND income_group IN ('B', 'C')",
}


@published
def tv_spot_report(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: TvScope = TvScope(),
    audience: Predicate = None,
    breaks: Predicate = NETWORK_OR_ORBITAL,
    advertisers: Sequence[str] = (),
    categories: Sequence[str] = (),
    as_lists: bool = True,
) -> DataFrame:
    """List spots with their products, duration, reach and cost, based on the pricing of each spot's break.

    Returns one row per spot with product arrays, or one row per spot and product if ``as_lists`` is false.
    """
    airing_log = open_airings(spark, data_dir, scope)
    product_filter = all_of(
        among("advertiser", advertisers), among("category", categories)
    )
    filters = AiringFilter(
        breaks=breaks, products=product_filter if advertisers or categories else None
    )
    metrics = ["reach_000", "reach_per", "cost_rub", "cost_usd"]
    dimensions = [*(() if as_lists else PRODUCT_ATTRIBUTES), "duration_s"]
    spots_df = build_airing_report(
        airing_log,
        AiringRequest("spot", metrics, dimensions, filters=filters, base=audience),
    )
    if not as_lists:
        return spots_df
    array_cols = [
        distinct_product_values(name).alias(f"{name}s")
        for name in ("advertiser", "brand", "model")
    ]
    return (
        airing_log.select("spot")
        .select("airing_id", *array_cols)
        .join(spots_df, "airing_id")
    )


@publishable
def tv_spot_products(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: TvScope = TvScope(),
    filters: AiringFilter = REAL_SPOTS_FILTER,
) -> DataFrame:
    """List each spot's products with the billable rating, which is the break's rating in the buying audience."""
    metrics = [
        "break_sales_rtg_per",
        "break_stand_sales_rtg_per",
        "break_sales_affinity",
    ]
    request = AiringRequest(
        "spot", metrics, ["channel_id", *PRODUCT_ATTRIBUTES], filters=filters
    )
    return build_airing_report(open_airings(spark, data_dir, scope), request)


@published
def tv_spot_target_ratings(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: TvScope = TvScope(),
    filters: AiringFilter = REAL_SPOTS_FILTER,
    targets: NamedPredicates = SPOT_TARGETS,
    standard_length: int = STANDARD_SPOT_SECONDS,
    real_length: bool = False,
) -> DataFrame:
    """Compute spot, break and programme ratings for each spot and target audience.

    Targets become columns and the three intervals become rows of a single join, so viewing is scanned only once.
    """
    airing_log = open_airings(spark, data_dir, scope)
    target_by_col = {f"target_{index}": name for index, name in enumerate(targets)}
    audience_filters = {"everyone": None} | {
        column: targets[name] for column, name in target_by_col.items()
    }
    metric_by_basis = {
        "slot": "rtg_per",
        "break_slot": "break_rtg_per",
        "program_slot": "program_rtg_per",
    }
    slots_df = (
        airing_log.select("spot", filters, metric_by_basis)
        .withColumn("factor", standard_spot_factor(standard_length, real_length))
        .unpivot(["airing_id", "factor"], list(metric_by_basis), "basis", "slot")
    )
    weight_cols = {
        column: F.when(condition(audience), F.col("weight"))
        for column, audience in audience_filters.items()
    }
    population_df = airing_log.tv.panel.daily_population(
        {f"{column}_size": audience for column, audience in audience_filters.items()}
    )
    viewing_df = airing_log.tv.panel.attach(
        Extent.of(slots_df).narrow(airing_log.tv).spans()
    ).withColumns(weight_cols)
    exposure_df = (
        overlaps(
            viewing_df,
            slots_df.select("slot.airing_id", "slot").distinct(),
            list(weight_cols),
        )
        .groupBy(F.col("airing_id").alias("slot_id"))
        .agg(
            *[
                F.sum(F.col(column) * F.col("seconds")).alias(column)
                for column in weight_cols
            ]
        )
    )
    joined_df = slots_df.join(
        exposure_df, F.expr("slot.airing_id = slot_id"), "left"
    ).join(population_df, F.expr("slot.research_date = research_date"), "left")

    def rating_expr(audience_col: str, basis: str = "slot") -> Column:
        rating = percent(
            zero_if_null(audience_col),
            F.expr(f"(slot.end_s - slot.start_s) * {audience_col}_size"),
        )
        return F.max(F.when(F.col("basis") == basis, rating))

    target_structs = [
        F.struct(
            F.lit(name).alias("audience"),
            *[
                rating_expr(column, basis).alias(metric)
                for basis, metric in metric_by_basis.items()
            ],
            (rating_expr(column) * F.max("factor")).alias("stand_rtg_per"),
            percent(rating_expr(column), rating_expr("everyone")).alias("affinity"),
        )
        for column, name in target_by_col.items()
    ]
    return (
        joined_df.groupBy("airing_id")
        .agg(F.array(*target_structs).alias("rows"))
        .select("airing_id", F.inline("rows"))
    )


@published
def tv_spot_playback_ratings(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: TvScope = TvScope(),
    audience: Predicate = age_between(14, 44),
    breaks: Predicate = NETWORK_OR_ORBITAL,
    playbacks: NamedPredicates = PLAYBACK_FILTERS,
) -> DataFrame:
    """Pivot each spot's break rating by playback type: live, same-day and delayed viewing."""
    airing_log = open_airings(spark, data_dir, scope)
    request = AiringRequest(
        "break",
        ["rtg_per"],
        filters=AiringFilter(breaks=breaks),
        base=audience,
        contexts={"delay": playbacks},
    )
    ratings_df = (
        build_airing_report(airing_log, request)
        .groupBy("airing_id")
        .pivot("delay", list(playbacks))
        .agg(F.first("rtg_per"))
        .toDF("break_airing_id", *[f"{name.lower()}_per" for name in playbacks])
    )
    spots_df = airing_log.select("spot").select("airing_id", "break_airing_id")
    return spots_df.join(ratings_df, "break_airing_id").drop("break_airing_id")


@published
def tv_top_advertisers(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: TvScope = TvScope(),
    filters: AiringFilter = REAL_SPOTS_FILTER,
    places: int = 100,
) -> DataFrame:
    """Rank advertisers by gross rating points. A shared spot is attributed in full to each of its advertisers."""
    metric_aliases = {
        "quantity": "quantity",
        "base_rtg_per_sum": "grp_all",
        "rtg_per_sum": "grp_adults",
    }
    request = AiringRequest(
        "spot",
        list(metric_aliases),
        ["advertiser"],
        grouped=True,
        filters=filters,
        target=ADULTS,
    )
    totals_df = build_airing_report(
        open_airings(spark, data_dir, scope), request
    ).withColumnsRenamed(metric_aliases)
    advertisers_df = totals_df.dropna(subset="advertiser").fillna(0.0)
    return top_n(
        advertisers_df, [F.round("grp_all", 9).desc(), "advertiser"], places
    ).select("place", *totals_df.columns)


@published
def tv_brand_monthly_advertising(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: TvScope = TvScope(),
    filters: AiringFilter = REAL_SPOTS_FILTER,
    audience: Predicate = None,
) -> DataFrame:
    """Aggregate spot count, ratings standardised to 20 seconds, and spend by brand and month."""
    group_keys = ["research_month", "category", "advertiser", "brand"]
    metrics = ["quantity", "stand_rtg_per_sum", "cost_rub_sum"]
    request = AiringRequest(
        "spot", metrics, group_keys, grouped=True, filters=filters, base=audience
    )
    rating_points = zero_if_null("stand_rtg_per_sum")
    return build_airing_report(open_airings(spark, data_dir, scope), request).select(
        *group_keys,
        "quantity",
        rating_points.alias("stand_rtg_sum"),
        (rating_points / F.col("quantity")).alias("stand_rtg_avg"),
        zero_if_null("cost_rub_sum").alias("cost_rub"),
    )


@published
def tv_ad_inventory(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: TvScope = TvScope(),
    breaks: Predicate = f"break_content = 'C' AND {NETWORK_OR_ORBITAL}",
) -> DataFrame:
    """Sum sellable rating points in the buying audience by channel and month, with an out-of-home subtotal."""
    airing_log = open_airings(spark, data_dir, scope)
    group_keys = ["channel_id", "research_month"]
    sales_grp_col = "break_stand_sales_rtg_per_sum"
    all_grp_col = "break_stand_rtg_per_sum"
    request = AiringRequest(
        "spot",
        ["break_quantity", sales_grp_col, all_grp_col],
        group_keys,
        grouped=True,
        filters=AiringFilter(breaks=breaks),
        contexts={
            "place": {name: LOCATION_FILTERS[name] for name in ("ALL", "OUT_OF_HOME")}
        },
    )
    is_all_locations = F.col("place") == "ALL"
    return (
        build_airing_report(airing_log, request)
        .join(
            airing_log.tv.channels().dropna(subset="buying_audience"),
            "channel_id",
            "left_semi",
        )
        .groupBy(*group_keys)
        .agg(
            F.max("break_quantity").alias("quantity"),
            sum_where(is_all_locations, zero_if_null(sales_grp_col)).alias("sales_grp"),
            sum_where(~is_all_locations, zero_if_null(sales_grp_col)).alias(
                "out_of_home_grp"
            ),
            sum_where(is_all_locations, zero_if_null(all_grp_col)).alias("all_grp"),
        )
        .withColumn("sales_affinity", percent("all_grp", "sales_grp"))
    )
