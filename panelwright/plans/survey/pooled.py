"""Reports that pool a category's waves to increase the sample size. Samples are summed; universes are averaged."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.operators.reshape import MIN_SAMPLE, mark_suppressed, mask_small_cells
from panelwright.operators.survey import (
    COLUMN_MEASURES,
    TOTAL_AUDIENCE,
    ITEM_LEVELS,
    TARGET,
    Item,
    Target,
    explode_items,
    summarize_bases,
    build_sex_age_target,
    tally,
    with_column_metrics,
)
from panelwright.plans.inputs import open_survey
from panelwright.plans.survey.profiles import WOMEN_25_50
from panelwright.sources.reports import Report, publishable, published

MEN_25_44 = build_sex_age_target("MALE", 25, 44)
ANY_BRAND = "ANY_BRAND"
BACKGROUND_AND_USAGE = (
    Item("SEX"),
    Item(
        "INCOME",
        nets={"option_name": {"MIDDLE_OR_HIGH": ("MIDDLE", "HIGH"), "HIGH": ("HIGH",)}},
    ),
    Item(
        "TOUCH_VENUE",
        ("category",),
        {"option_name": {"WEEKLY_PLUS": ("DAILY", "WEEKLY")}},
    ),
    Item("USE_FREQ"),
)


@published
def survey_pooled_usage(
    spark: SparkSession,
    data_dir: str,
    *,
    project_ids: Sequence[int] = (),
    target: Target = MEN_25_44,
    questions: Sequence[str] = ("USE_FREQ", "CHOICE_FACTOR", "AD_SEEN_WHERE"),
    min_sample: int = MIN_SAMPLE,
) -> Report:
    """Report a target audience's usage and attitudes across all waves of each category, with a total row."""
    survey = open_survey(spark, data_dir)
    waves = survey.waves(project_ids)
    item_cols = ["question", "option_name"]
    members_df = survey.pooled_members(waves, {TOTAL_AUDIENCE: {}, TARGET: target})
    cells_df = _pool_waves(survey.answers_to(questions, waves), members_df, item_cols)
    is_target = F.col("audience") == TARGET
    output_cols = ["category", *item_cols, *COLUMN_MEASURES]

    def build_sheets(result_df: DataFrame) -> dict[str, DataFrame]:
        usage_df = mark_suppressed(result_df.where(is_target), COLUMN_MEASURES).orderBy(
            "category", "is_total", *item_cols
        )
        return {
            "usage": usage_df.select(*output_cols),
            "base": summarize_bases(
                result_df.where("is_total"), "category", F.col("waves")
            ),
        }

    masked_df = mask_small_cells(
        cells_df, COLUMN_MEASURES, min_sample, exempt="is_total"
    )
    return Report(
        masked_df.withColumnRenamed("project_category", "category"),
        build_sheets,
        lambda result_df: result_df.where(is_target).select(*output_cols, "suppressed"),
    )


@publishable
def survey_pooled_brand_reach(
    spark: SparkSession,
    data_dir: str,
    *,
    project_ids: Sequence[int] = (),
    target: Target = WOMEN_25_50,
    questions: Sequence[str] = ("AWARE", "CONSIDER", "BOUGHT"),
) -> DataFrame:
    """Count target respondents who selected any option, per brand and for any brand, across all waves."""
    survey = open_survey(spark, data_dir)
    waves = survey.waves(project_ids)
    answers_df = (
        survey.answers_to(questions, waves)
        .where(F.col("brand").isNotNull())
        .withColumn("brand", F.explode(F.array("brand", F.lit(ANY_BRAND))))
    )
    members_df = survey.pooled_members(waves, {TARGET: target})
    cells_df = _pool_waves(answers_df, members_df, ["question", "brand"]).where(
        "NOT is_total"
    )
    return cells_df.selectExpr(
        "project_category AS category",
        "question",
        "brand",
        "sample_n",
        "universe",
        "col_per AS reach_per",
    )


@publishable
def survey_pooled_distribution(
    spark: SparkSession,
    data_dir: str,
    *,
    project_ids: Sequence[int] = (),
    target: Target | None = None,
    items: Sequence[Item] = BACKGROUND_AND_USAGE,
    profile_weights: bool = False,
) -> DataFrame:
    """Tabulate questions and nets across a category's waves, reading background answers from respondent profiles.

    Respondents are counted at their wave weight, so no percentage exceeds 100. With
    ``profile_weights``, each profile answer is instead counted once, at the profile's own weight.
    """
    survey = open_survey(spark, data_dir)
    waves = survey.waves(project_ids)
    answers_df = explode_items(
        survey.answers_with_background([item.question for item in items], waves), items
    )
    members_df = survey.pooled_members(waves, {TARGET: target or {}})
    if profile_weights:
        answers_df = answers_df.withColumn("project_id", F.col("source_id"))
        members_df = survey.with_profile_members(members_df, waves)
    item_cols = [
        "question",
        *[
            level
            for level in ITEM_LEVELS
            if any(level in item.split_by for item in items)
        ],
    ]
    return _pool_waves(answers_df, members_df, item_cols).select(
        "project_category", *item_cols, *COLUMN_MEASURES
    )


def _pool_waves(
    answers_df: DataFrame, members_df: DataFrame, item_cols: Sequence[str]
) -> DataFrame:
    cells_df = tally(
        answers_df, members_df, item_cols, per=["project_category", "waves"]
    )
    return with_column_metrics(cells_df, F.col("waves"))
