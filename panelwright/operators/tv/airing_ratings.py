"""Aggregates for per-airing metrics, using the panel weights of the broadcast date."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwright.functions.predicates import NamedPredicates
from panelwright.operators.audience import Breakdown, Statistics, extract_identifiers
from panelwright.operators.filters import repeat_per_label
from panelwright.operators.joins import null_safe_join
from panelwright.operators.tv.airing_study import AiringStudy
from panelwright.operators.tv.exposure import exposures, overlaps
from panelwright.operators.tv.sweep import with_total_viewing
from panelwright.operators.tv.viewing import join_buying_audiences

# Aggregates over the viewers of any part of an airing, and over that day's entire panel.
_EXPOSURE_SUMS = {
    "viewed": "sum(target_weight * seconds)",
    "base_viewed": "sum(weight * seconds)",
    "sales_viewed": "sum(sales_weight * seconds)",
    "reached": "sum(if(is_contact, target_weight, 0))",
    "viewers": "count_if(is_contact AND target_weight > 0)",
}
_PANEL_SUMS = {
    "population": "sum(target_weight)",
    "base_population": "sum(weight)",
    "panelists": "count_if(target_weight > 0)",
}


def needs_exposure(needed: set[str]) -> bool:
    return not needed.isdisjoint(_EXPOSURE_SUMS)


def compute_airing_sums(study: AiringStudy, needed: set[str]) -> DataFrame:
    """Compute the ``needed`` sums for every airing, context and audience, including airings with no viewers."""
    aggregates = {name: expr for name, expr in _EXPOSURE_SUMS.items() if name in needed}
    cells = _cross_join_groups(study.airings, study.request.contexts)
    if study.cut.markets:
        cells = cells.join(study.tv.market_channels, "channel_id")
    if "sales_viewed" in needed:
        cells = _with_sales_population(study, cells)
        if study.cut.segments or study.cut.base is not None:
            # A channel's buying audience is measured in full, regardless of the report's segments or base filter.
            cells = _with_exposure_sums(
                study,
                cells,
                Breakdown(),
                {"sales_viewed": aggregates.pop("sales_viewed")},
                study.contexts,
            )

    cells = _cross_join_groups(cells, study.cut.groups)
    if study.cut.people or needed & set(_PANEL_SUMS):
        cells = _with_population(study, cells)
    if "total_viewed" in needed:
        viewing = study.cut.segment(study.viewing())
        cells = with_total_viewing(
            cells, viewing, "target_weight", study.splits, len(study.extent.dates)
        )
    return (
        _with_exposure_sums(study, cells, study.cut, aggregates, study.splits)
        if aggregates
        else cells
    )


def _cross_join_groups(
    df: DataFrame, groups_by_column: Mapping[str, NamedPredicates]
) -> DataFrame:
    for column, groups in groups_by_column.items():
        df = repeat_per_label(df, column, groups)
    return df


def _with_exposure_sums(
    study: AiringStudy,
    cells: DataFrame,
    breakdown: Breakdown,
    aggregates: Mapping[str, str],
    split_cols: list[str],
) -> DataFrame:
    """Add exposure sums, computing each break once for all its spots and grouping by respondent only for reach."""
    if study.exposure is None:
        identifiers = extract_identifiers(aggregates.values())
        weight_cols = sorted(name for name in identifiers if name.endswith("weight"))
        join_fn = exposures if "is_contact" in identifiers else overlaps
        exposure_df = join_fn(
            breakdown.segment(study.viewing()), study.slots, [*split_cols, *weight_cols]
        )
    else:
        exposure_df = breakdown.segment(study.at_home(study.exposure))
    slot_sums_df = exposure_df.groupBy(
        F.col("airing_id").alias("slot_id"), *split_cols
    ).agg(*Statistics(aggregates).columns())
    joined_df = null_safe_join(
        cells.withColumn("slot_id", F.col("slot.airing_id")),
        slot_sums_df,
        ["slot_id", *split_cols],
    )
    return joined_df.fillna(0, list(aggregates))


def _with_population(study: AiringStudy, cells: DataFrame) -> DataFrame:
    """Add daily panel sums. When slicing by respondent attributes, each airing gets one row per value present that day."""
    population = (
        study.cut.segment(study.panel.rows)
        .groupBy(F.col("research_date").alias("slot_date"), *study.cut.segments)
        .agg(*Statistics(_PANEL_SUMS).columns())
    )
    keyed_df = cells.withColumn("slot_date", F.col("slot.research_date"))
    how = "left" if list(study.cut.people) == study.cut.markets else "inner"
    joined_df = keyed_df.join(
        population, ["slot_date", *study.cut.groups, *study.cut.markets], how
    )
    return joined_df.fillna(0, list(_PANEL_SUMS))


def _with_sales_population(study: AiringStudy, cells: DataFrame) -> DataFrame:
    market_cols = study.cut.markets
    panelists = study.panel.rows.withColumnRenamed("city", "market")
    weights_by_sex_age = panelists.groupBy(
        "research_date", "sex", "age", *market_cols
    ).agg(F.sum("weight").alias("weight"))
    population = (
        join_buying_audiences(weights_by_sex_age, study.tv.channels())
        .groupBy(
            F.struct("research_date", "channel_id").alias("channel_day"), *market_cols
        )
        .agg(F.sum("weight").alias("sales_population"))
    )
    keyed_df = cells.withColumn(
        "channel_day", F.struct("slot.research_date", "slot.channel_id")
    )
    return keyed_df.join(population, ["channel_day", *market_cols], "left").drop(
        "channel_day"
    )
