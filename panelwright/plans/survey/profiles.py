"""Single-profile and single-wave survey reports: base sizes, crosstabs and audience banner tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelwright.functions.numbers import affinity_index, percent, round_half_up
from panelwright.operators.bounds import broadcast_if_small
from panelwright.operators.filters import repeat_per_label
from panelwright.operators.reshape import MIN_SAMPLE, mark_suppressed, mask_small_cells
from panelwright.operators.survey import (
    COLUMN_MEASURES,
    TOTAL_AUDIENCE,
    RESPONDENT_KEYS,
    TARGET,
    TOTAL,
    Nets,
    Survey,
    Target,
    summarize_bases,
    build_sex_age_target,
    tally,
    with_banner_metrics,
    with_column_metrics,
    with_option_nets,
)
from panelwright.plans.inputs import open_survey
from panelwright.sources.reports import Report, Sheet, publishable, published
from panelwright.sources.storage import checkpoint
from panelwright.sources.wide_sheet import Headings, WideSheet

WOMEN_25_50 = build_sex_age_target("FEMALE", 25, 50)
SIZED_TARGETS = {
    "F25_50": WOMEN_25_50,
    "M25_44": build_sex_age_target("MALE", 25, 44),
    "URBAN_PARENTS": {
        "CHILDREN": "option_name = 'YES'",
        "TOWN_SIZE": "option_name IN ('LARGE', 'CAPITAL')",
        "INCOME": "option_name IN ('MIDDLE', 'HIGH')",
    },
}
SEX_AND_AGE_GROUPS = {
    f"{sex[0]}{min_age}_{max_age}": build_sex_age_target(sex, min_age, max_age)
    for sex in ("MALE", "FEMALE")
    for min_age, max_age in ((12, 24), (25, 44), (45, 64))
}
FUNNEL_TARGETS = {
    "F25_50": WOMEN_25_50,
    "F30_60": build_sex_age_target("FEMALE", 30, 60),
}
FUNNEL_STAGES = ("TOP_OF_MIND", "AWARE", "AD_RECALL", "CONSIDER", "BOUGHT")
DEMOGRAPHICS = (
    "SEX",
    "EDUCATION",
    "OCCUPATION",
    "INCOME",
    "FAMILY_SIZE",
    "CHILDREN",
    "TOWN_SIZE",
)
FREQUENCY_NETS = {
    "WEEKLY_PLUS": ("DAILY", "WEEKLY"),
    "MONTHLY_PLUS": ("DAILY", "WEEKLY", "MONTHLY"),
}

BANNER_MEASURES = (*COLUMN_MEASURES, "row_per", "affinity")


@publishable
def survey_target_base(
    spark: SparkSession,
    data_dir: str,
    *,
    project_ids: Sequence[int] = (),
    targets: Mapping[str, Target] = SIZED_TARGETS,
) -> DataFrame:
    """Compute target group base sizes per project and profile, to check they are large enough to report on."""
    survey = open_survey(spark, data_dir)
    projects = survey.projects(("project", "profile"), project_ids)
    audiences = {TOTAL_AUDIENCE: {}, **targets}
    base_sizes = (
        survey.members(projects, audiences)
        .groupBy("project_id", "audience")
        .agg(F.count("*").alias("sample_n"), F.sum("weight").alias("weight"))
    )
    grid = repeat_per_label(projects.select("project_id"), "audience", audiences)
    return summarize_bases(grid.join(base_sizes, ["project_id", "audience"], "left"))


@published
def survey_profile_crosstab(
    spark: SparkSession,
    data_dir: str,
    *,
    project_ids: Sequence[int] = (),
    questions: Sequence[str] = DEMOGRAPHICS,
    banner: str = "TV_FREQ",
    target: Target | None = None,
) -> Report:
    """Cross-tabulate several questions against a banner question, with marginal totals and affinity.

    Covers every yearly profile unless ``project_ids`` specifies profiles or projects. Marginal totals
    are sums of cells, so a respondent who selects two options is counted twice in them.
    """
    survey = open_survey(spark, data_dir)
    projects = survey.projects(
        ("project", "profile") if project_ids else ("profile",), project_ids
    )
    answers = survey.answers_to([*questions, banner], projects).where(
        ~F.col("is_boost")
    )
    members = checkpoint(survey.members(projects, {TARGET: target or {}}))

    row_option = F.when(
        F.col("question").isin(list(questions)), F.struct("question", "option_name")
    )
    selected_options = answers.groupBy(*RESPONDENT_KEYS).agg(
        F.collect_set(row_option).alias("row_options"),
        F.collect_set(F.when(F.col("question") == banner, F.col("option_name"))).alias(
            "banner_options"
        ),
    )
    keys = ["project_id", "question"]
    axes = ["option_name", "banner"]
    cells = (
        selected_options.join(members, RESPONDENT_KEYS)
        .select("project_id", "weight", "banner_options", F.inline("row_options"))
        .withColumn("banner", F.explode("banner_options"))
        .groupingSets(
            [keys, [*keys, "option_name"], [*keys, "banner"], [*keys, *axes]],
            *keys,
            *axes,
        )
        .agg(F.sum("weight").alias("weight"))
    )

    def marginal_total(*partition_cols: str) -> Column:
        """Return the marginal total, which is the partition's maximum weight because weights are positive."""
        return F.max("weight").over(Window.partitionBy(*keys, *partition_cols))

    column_total = marginal_total("banner")
    row_total = marginal_total("option_name")
    grand_total = marginal_total()
    crosstab = cells.fillna(TOTAL, axes).select(
        *keys,
        *axes,
        round_half_up("weight", 1).alias("universe"),
        round_half_up(percent("weight", column_total), 1).alias("col_per"),
        round_half_up(percent("weight", row_total), 1).alias("row_per"),
        round_half_up(
            affinity_index("weight", column_total, row_total, grand_total)
        ).alias("affinity"),
    )
    base = members.groupBy("project_id").agg(
        round_half_up(F.sum("weight"), 1).alias("universe"),
        F.count("*").alias("sample_n"),
    )
    return Report(
        _with_dictionary_order(crosstab, survey, banner),
        lambda df: {**_build_crosstab_sheets(df), "base": base},
        lambda df: df.select(*crosstab.columns),
    )


@published
def survey_target_report(
    spark: SparkSession,
    data_dir: str,
    *,
    project_ids: Sequence[int] = (),
    target: Target = WOMEN_25_50,
    questions: Sequence[str] = ("FOOD_ORDER",),
    category_questions: Sequence[str] = ("TOUCH_VENUE",),
) -> Report:
    """Summarize a target group's habits per yearly profile (default: leisure habits of women aged 25 to 50).

    ``category_questions`` are broken down by answer category; ``questions`` are not.
    """
    survey = open_survey(spark, data_dir)
    profiles = survey.projects(("profile",), project_ids)
    members = survey.members(profiles, {TOTAL_AUDIENCE: {}, TARGET: target})

    is_category_question = F.col("question").isin(list(category_questions))
    answers = (
        survey.answers_to([*questions, *category_questions], profiles)
        .where(~is_category_question | F.col("category").isNotNull())
        .withColumn("category", F.when(is_category_question, F.col("category")))
    )
    item_keys = ["question", "category", "option_name"]
    return Report(
        with_column_metrics(tally(answers, members, item_keys)),
        lambda df: {"base": summarize_bases(df.where("is_total"))},
        lambda df: df.where(F.col("audience") == TARGET).select(
            "project_id", *item_keys, *COLUMN_MEASURES
        ),
    )


@published
def survey_touchpoint_banner(
    spark: SparkSession,
    data_dir: str,
    *,
    project_ids: Sequence[int] = (),
    question_prefix: str = "TOUCH_",
    nets: Nets = FREQUENCY_NETS,
    targets: Mapping[str, Target] = SEX_AND_AGE_GROUPS,
) -> Report:
    """Compare touchpoint exposure frequency across sex and age groups, with options grouped into nets."""
    survey = open_survey(spark, data_dir)
    profiles = survey.projects(("profile",), project_ids)
    answers = survey.answers_to(F.col("question").startswith(question_prefix), profiles)
    item_keys = ["question", "brand", "category", "net"]
    return _build_banner_report(
        survey, profiles, with_option_nets(answers, nets), item_keys, targets
    )


@published
def survey_brand_funnel(
    spark: SparkSession,
    data_dir: str,
    *,
    project_ids: Sequence[int] = (),
    stages: Sequence[str] = FUNNEL_STAGES,
    targets: Mapping[str, Target] = FUNNEL_TARGETS,
    min_sample: int = MIN_SAMPLE,
) -> Report:
    """Report brand funnel stages per wave for the total audience and each target, suppressing small cells."""
    survey = open_survey(spark, data_dir)
    projects = survey.projects(ids=project_ids)
    answers = survey.answers_to(stages, projects).where(F.col("brand").isNotNull())
    return _build_banner_report(
        survey,
        projects,
        answers,
        ["question", "brand", "option_name"],
        targets,
        min_sample,
    )


def _build_banner_report(
    survey: Survey,
    projects: DataFrame,
    answers: DataFrame,
    item_keys: Sequence[str],
    targets: Mapping[str, Target],
    min_sample: int | None = None,
) -> Report:
    """Aggregate items for the total audience and all targets in one pass, with a sheet pivoted by audience."""
    audiences = {TOTAL_AUDIENCE: {}, **targets}
    cells = tally(answers, survey.members(projects, audiences), item_keys)
    banner_table = with_banner_metrics(cells, ["project_id", "is_total", *item_keys])

    def build_sheets(df: DataFrame) -> dict[str, Sheet]:
        marked = mark_suppressed(df, BANNER_MEASURES)
        keys = ["project_id", "is_total", *item_keys]
        return {
            "banner": WideSheet(
                marked,
                keys,
                ["audience"],
                BANNER_MEASURES,
                list(audiences),
                hidden=["is_total"],
            )
        }

    columns = [
        "project_id",
        *item_keys,
        "audience",
        *BANNER_MEASURES,
        *([] if min_sample is None else ["suppressed"]),
    ]
    return Report(
        mask_small_cells(
            banner_table, BANNER_MEASURES, min_sample or 0, exempt="is_total"
        ),
        build_sheets,
        lambda df: df.where("NOT is_total").select(*columns),
    )


def _with_dictionary_order(
    crosstab: DataFrame, survey: Survey, banner: str
) -> DataFrame:
    """Add the questionnaire sort order of each row option and banner option."""
    option_order = broadcast_if_small(
        survey.entries(
            "option",
            property_id="parent_id",
            option_name="sys_name",
            sort_order="sort_order",
        )
        .join(survey.names("property"), "property_id")
        .groupBy("question", "option_name")
        .agg(F.min("sort_order").alias("row_order"))
    )
    banner_order = option_order.where(F.col("question") == banner).selectExpr(
        "option_name AS banner", "row_order AS banner_order"
    )
    return crosstab.join(option_order, ["question", "option_name"], "left").join(
        banner_order, "banner", "left"
    )


def _build_crosstab_sheets(crosstab: DataFrame) -> dict[str, Sheet]:
    """Pivot banner options into columns, sorting both axes in questionnaire order with totals first."""
    column_order = [F.col("banner") != TOTAL, F.min("banner_order").asc_nulls_last()]
    sheet = WideSheet(
        crosstab.withColumn("is_option", F.col("option_name") != TOTAL),
        ["project_id", "question", "is_option", "row_order", "option_name"],
        ["banner"],
        BANNER_MEASURES[1:],
        headings=Headings.found_in(crosstab, ["banner"], column_order),
        hidden=["is_option", "row_order"],
    )
    return {"crosstab": sheet}
