"""Data quality check for the search input. Run it before relying on a month's reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelwright.functions.numbers import sum_where
from panelwright.operators.search import ROLLING_WINDOW_MONTHS, SUBJECT_MONTH_KEYS
from panelwright.plans.inputs import open_search
from panelwright.sources.reports import publishable
from panelwright.sources.storage import staged


@publishable
def search_input_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each month's rows that reports would drop, and list the brands and categories without data."""
    search_log = open_search(spark, data_dir)
    counts_df = staged(
        search_log.named(search_log.activity, "left")
        .groupBy(*SUBJECT_MONTH_KEYS, "brand", "category")
        .count()
        .transform(search_log.with_demographics, "left")
        .groupBy("search_month", "brand", "category", "profiled")
        .agg(F.sum("count").alias("count"))
    )
    is_usable = F.col("brand").isNotNull() & F.col("category").isNotNull()
    monthly_df = counts_df.groupBy("search_month").agg(
        F.sum("count").alias("row_count"),
        sum_where(F.col("brand").isNull(), "count").alias("no_brand"),
        sum_where(F.col("category").isNull(), "count").alias("no_category"),
        sum_where(F.col("profiled").isNull(), "count").alias("no_socdem"),
        sum_where(is_usable, "count").alias("usable"),
    )
    report_df = monthly_df.withColumn(
        "enough_history",
        F.row_number().over(Window.orderBy("search_month")) >= ROLLING_WINDOW_MONTHS,
    )
    coverage_checks = {
        "missing_brands": (search_log.brands(), "brand"),
        "missing_categories": (search_log.categories(), "category"),
    }
    for output_col, (dictionary_df, name_col) in coverage_checks.items():
        gaps_df = _find_missing_months(
            dictionary_df, name_col, counts_df.where(is_usable), counts_df
        )
        missing_df = gaps_df.groupBy("search_month").agg(
            F.sort_array(F.collect_list(name_col)).alias(output_col)
        )
        report_df = report_df.join(missing_df, "search_month", "left").withColumn(
            output_col, F.coalesce(output_col, F.array())
        )
    return report_df.select(*monthly_df.columns, *coverage_checks, "enough_history")


def _find_missing_months(
    dictionary_df: DataFrame,
    name_col: str,
    observed_df: DataFrame,
    months_df: DataFrame,
) -> DataFrame:
    """Return a row for each dictionary name and month in ``months_df`` that has no match in ``observed_df``.

    Only the list of months is sent to every task. The names stay distributed, so this scales to large dictionaries.
    """
    observed_months_df = observed_df.groupBy(name_col).agg(
        F.collect_set("search_month").alias("seen")
    )
    all_months = months_df.agg(F.collect_set("search_month")).scalar()
    names_df = (
        dictionary_df.select(name_col)
        .distinct()
        .join(observed_months_df, name_col, "left")
    )
    missing_df = names_df.withColumn(
        "absent", F.array_except(all_months, F.coalesce("seen", F.array()))
    )
    return missing_df.select(name_col, F.explode("absent").alias("search_month"))
