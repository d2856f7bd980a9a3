"""Respondent-level extracts and summaries of answer coverage."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.functions.numbers import zero_if_null
from panelwright.functions.predicates import Predicate, all_of, among
from panelwright.operators.bounds import broadcast_if_small
from panelwright.operators.filters import checked_where
from panelwright.operators.survey import RESPONDENT_KEYS, Target
from panelwright.plans.inputs import open_survey
from panelwright.plans.survey.trends import WOMEN
from panelwright.sources.reports import publishable

# A valid free-text score is an integer of up to 9 digits, so it fits an int. Surrounding spaces are allowed.
SCORE_PATTERN = r"\A *[+-]?[0-9]{1,9} *\z"


@publishable
def survey_response_matrix(
    spark: SparkSession,
    data_dir: str,
    *,
    project_ids: Sequence[int] = (),
    question: str = "RECOMMEND",
    option: str = "SCORE",
    target: Target = WOMEN,
    per_brand: bool = True,
) -> DataFrame:
    """Extract each weighted respondent's free-text score as input for significance models.

    Returns one row per respondent and brand in the project's category, or one row per respondent if
    ``per_brand`` is false. The response is 0 for respondents outside the target or without a valid score.
    """
    survey = open_survey(spark, data_dir)
    projects = survey.projects(ids=project_ids)
    keys = [*RESPONDENT_KEYS, "brand_id"] if per_brand else RESPONDENT_KEYS
    scores = (
        survey.answers_to([question], projects)
        .where(
            ~F.col("is_boost")
            & (F.col("option_name") == option)
            & F.col("answer").rlike(SCORE_PATTERN)
        )
        .groupBy(*keys)
        .agg(F.max(F.col("answer").try_cast("int")).alias("score"))
    )
    members = survey.members(projects, {"TARGET": target}).select(
        *RESPONDENT_KEYS, "audience"
    )
    categories = broadcast_if_small(projects.select("project_id", "category_id"))
    respondents = survey.weights.join(categories, "project_id").join(
        members, RESPONDENT_KEYS, "left"
    )
    if per_brand:
        respondents = respondents.join(survey.brand_categories(), "category_id")
    in_target = F.col("audience").isNotNull()
    return respondents.join(scores, keys, "left").select(
        *keys,
        "weight",
        in_target.alias("in_target"),
        zero_if_null(F.when(in_target, F.col("score"))).alias("response"),
    )


@publishable
def survey_observed_combinations(
    spark: SparkSession, data_dir: str, *, keep: Predicate = None
) -> DataFrame:
    """List the category, brand and question combinations found in the answers, to help select report items.

    A brand answer with a null category is filled with the brand's categories from the dictionary and flagged
    ``is_filled``. ``keep`` filters the result, e.g. ``brand RLIKE '^A' AND question = 'AWARE'``.
    """
    survey = open_survey(spark, data_dir)
    observed = survey.answers.select(
        "category_id", "brand_id", "property_id"
    ).distinct()
    brand_categories = survey.brand_categories().toDF("linked_brand", "linked_category")
    join_condition = F.col("category_id").isNull() & (
        F.col("brand_id") == F.col("linked_brand")
    )
    combinations = observed.join(brand_categories, join_condition, "left").select(
        F.coalesce("category_id", "linked_category").alias("category_id"),
        "brand_id",
        "property_id",
        F.col("linked_category").isNotNull().alias("is_filled"),
    )
    enriched = (
        combinations.join(survey.names("category"), "category_id", "left")
        .join(survey.names("brand"), "brand_id", "left")
        .join(survey.names("property"), "property_id", "left")
    )
    return checked_where(
        enriched.select(*combinations.columns, "category", "brand", "question"), keep
    )


@publishable
def survey_project_questions(
    spark: SparkSession, data_dir: str, *, project_ids: Sequence[int] = ()
) -> DataFrame:
    """List the questions answered in each project and profile, with flags for the main survey and boosts."""
    survey = open_survey(spark, data_dir)
    return (
        survey.answers.where(all_of(among("project_id", project_ids)))
        .groupBy("project_id", "property_id")
        .agg(
            F.bool_or(~F.col("is_boost")).alias("in_main"),
            F.bool_or("is_boost").alias("in_boost"),
        )
        .join(survey.names("property"), "property_id", "left")
        .select(
            "project_id",
            "property_id",
            "question",
            "question_text",
            "in_main",
            "in_boost",
        )
    )
