"""Wave-over-wave trends and significance tests for brand measures."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelwright.functions.distributions import two_sided_confidence
from panelwright.functions.numbers import (
    zero_if_null,
    safe_divide,
    round_half_up,
    reference_cell_value,
)
from panelwright.operators.bounds import broadcast_if_small
from panelwright.operators.reshape import (
    MIN_SAMPLE,
    SUPPRESSED_MARK,
    mark_suppressed,
    mask_small_cells,
)
from panelwright.operators.survey import (
    COLUMN_MEASURES,
    TARGET,
    Survey,
    Target,
    tally,
    with_column_metrics,
)
from panelwright.plans.inputs import open_survey
from panelwright.sources.reports import Report, Sheet, published
from panelwright.sources.wide_sheet import WideSheet

WOMEN = {"SEX": "option_name = 'FEMALE'"}

# The normal approximation requires n >= MIN_TEST_SAMPLE, and both n*p and n*(1-p) > MIN_EXPECTED_COUNT.
MIN_TEST_SAMPLE = 50
MIN_EXPECTED_COUNT = 5

_ITEM_KEYS = ["question", "brand", "option_name"]


@published
def survey_brand_trend(
    spark: SparkSession,
    data_dir: str,
    *,
    project_ids: Sequence[int] = (),
    target: Target | None = None,
    questions: Sequence[str] = ("TOP_OF_MIND", "AWARE", "CONSIDER", "BOUGHT"),
    min_sample: int = MIN_SAMPLE,
) -> Report:
    """Track brand measures across waves. An item missing from a wave is kept as a suppressed row."""
    grid = _build_wave_grid(
        open_survey(spark, data_dir), project_ids, questions, target or {}
    )
    columns = [
        "project_id",
        *_ITEM_KEYS,
        "category",
        "wave_begin",
        *COLUMN_MEASURES,
        "suppressed",
    ]
    return Report(
        _finalize_trend(grid, min_sample),
        lambda df: _pivot_waves("trend", df, COLUMN_MEASURES),
        lambda df: df.where("NOT is_total").select(*columns),
    )


@published
def survey_trend_significance(
    spark: SparkSession,
    data_dir: str,
    *,
    project_ids: Sequence[int] = (),
    target: Target = WOMEN,
    questions: Sequence[str] = ("AWARE", "AD_RECALL"),
    min_sample: int = MIN_SAMPLE,
) -> Report:
    """Test each brand measure's change since the previous wave with a two-proportion z-test.

    ``significance`` is the two-sided confidence level of the change, in percent. ``status`` explains
    a skipped test: too few respondents in the current wave (``suppressed``), none in the previous
    wave (``new``), or a base too small for the test (``not_applicable``).
    """
    grid = _build_wave_grid(
        open_survey(spark, data_dir), project_ids, questions, target
    )
    test_results = compare_with_previous_wave(
        grid, ["category", *_ITEM_KEYS], min_sample
    )
    has_result = F.col("status").isNotNull() & ~F.col("is_total")

    def build_sheets(df: DataFrame) -> dict[str, DataFrame]:
        significance_label = (
            F.when(F.col("status") == "suppressed", SUPPRESSED_MARK)
            .when(F.col("status") == "not_applicable", "N/A")
            .otherwise(F.col("significance").cast("string"))
        )
        formatted = df.withColumn(
            "significance", F.when(has_result, significance_label)
        )
        return _pivot_waves("trend", formatted, [*COLUMN_MEASURES, "significance"])

    return Report(
        _finalize_trend(test_results, min_sample),
        build_sheets,
        lambda df: df.where(has_result).select(
            "project_id", *_ITEM_KEYS, "status", "significance"
        ),
    )


def compare_with_previous_wave(
    grid: DataFrame, series_keys: Sequence[str], min_sample: int
) -> DataFrame:
    """Add ``status`` and ``significance`` to a wave-by-item grid. Both are null for a series' first wave."""
    wave_window = Window.partitionBy(*series_keys).orderBy(
        F.asc_nulls_first("wave_begin"), "project_id"
    )
    counts = F.struct("sample_n", "weight", "base_n", "base_weight")
    curr, prev = F.col("now"), F.col("before")

    def is_testable(wave: Column) -> Column:
        min_weight = F.least(wave.weight, wave.base_weight - wave.weight)
        return (wave.base_n >= MIN_TEST_SAMPLE) & (
            wave.base_n * min_weight > MIN_EXPECTED_COUNT * wave.base_weight
        )

    status = (
        F.when(prev.isNull(), None)
        .when(curr.sample_n < min_sample, "suppressed")
        .when(prev.sample_n == 0, "new")
        .when(is_testable(curr) & is_testable(prev), "tested")
        .otherwise("not_applicable")
    )
    pooled_p = safe_divide(
        curr.weight + prev.weight, curr.base_weight + prev.base_weight
    )
    std_error = F.sqrt(
        pooled_p
        * (1 - pooled_p)
        * (safe_divide(1, curr.base_n) + safe_divide(1, prev.base_n))
    )
    z = safe_divide(
        safe_divide(curr.weight, curr.base_weight)
        - safe_divide(prev.weight, prev.base_weight),
        std_error,
    )
    confidence = round_half_up(100 * two_sided_confidence(F.col("z")), 1)
    return (
        grid.withColumns({"now": counts, "before": F.lag(counts).over(wave_window)})
        .withColumns({"status": status, "z": z})
        .withColumn(
            "significance",
            F.when(F.col("status") == "tested", confidence).when(
                F.col("status") == "new", 0.0
            ),
        )
        .drop("now", "before", "z")
    )


def _build_wave_grid(
    survey: Survey, project_ids: Sequence[int], questions: Sequence[str], target: Target
) -> DataFrame:
    """Build a zero-filled grid with a row per wave and item observed in its category, plus a total row per wave."""
    waves = survey.waves(project_ids)
    answers = survey.answers_to(questions, waves).where(F.col("brand").isNotNull())
    cells = tally(answers, survey.members(waves, {TARGET: target}), _ITEM_KEYS)

    wave_dim = broadcast_if_small(
        waves.selectExpr("project_id", "project_category AS category", "wave_begin")
    )
    by_wave = F.map_from_entries(
        F.collect_list(F.struct("project_id", F.struct("sample_n", "weight")))
    )
    series = (
        cells.join(wave_dim, "project_id")
        .groupBy("category", "is_total", *_ITEM_KEYS)
        .agg(by_wave.alias("by_wave"))
    )
    cell = F.try_element_at("by_wave", "project_id")
    base = reference_cell_value(F.col("is_total"), cell, "category", "project_id")
    counts = {
        "sample_n": cell.sample_n,
        "weight": cell.weight,
        "base_n": base.sample_n,
        "base_weight": base.weight,
    }
    grid = series.join(wave_dim, "category").withColumns(
        {name: zero_if_null(col) for name, col in counts.items()}
    )
    return grid.drop("by_wave")


def _finalize_trend(grid: DataFrame, min_sample: int) -> DataFrame:
    return mask_small_cells(
        with_column_metrics(grid),
        COLUMN_MEASURES,
        max(min_sample, 1),
        exempt="is_total",
    )


def _pivot_waves(
    sheet_name: str, trend: DataFrame, measures: Sequence[str]
) -> dict[str, Sheet]:
    """Pivot waves into columns labelled by start date, adding a numeric suffix to duplicates within a category."""
    wave_rank = F.dense_rank().over(
        Window.partitionBy("category", "wave_begin").orderBy("project_id")
    )
    date_label = F.coalesce(F.col("wave_begin").cast("string"), F.lit("undated"))
    wave_label = F.concat_ws(" #", date_label, F.nullif(wave_rank, F.lit(1)))
    df = mark_suppressed(trend, COLUMN_MEASURES).withColumn("wave", wave_label)
    return {
        sheet_name: WideSheet(
            df,
            ["category", "is_total", *_ITEM_KEYS],
            ["wave"],
            measures,
            hidden=["is_total"],
        )
    }
