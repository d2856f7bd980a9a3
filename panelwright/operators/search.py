"""Search volume by brand and category. Unlike reach, volume is additive: searches are not deduplicated."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelwright.errors import DataError
from panelwright.functions.dates import Day, months_with_look_back
from panelwright.functions.numbers import (
    marginal_sum,
    zero_if_null,
    percent,
    round_half_up,
)
from panelwright.functions.predicates import all_of, among, holds
from panelwright.operators.bounds import (
    broadcast_if_small,
    collect_bounded,
    prevent_broadcast,
)

CATEGORY_IDS = ["category1_id", "category2_id", "category3_id"]
SUBJECT_MONTH_KEYS = ["subject_id", "search_month"]
DEMOGRAPHICS = ("sex", "age_group", "income", "region")

# Demographic metrics require this minimum monthly panelist count, averaged over the rolling window.
MIN_ROLLING_SAMPLE = 20
ROLLING_WINDOW_MONTHS = 3
LOOKBACK_MONTHS = ROLLING_WINDOW_MONTHS - 1


@dataclass(frozen=True)
class SearchScope:
    """Filters for a search report. An empty field applies no filter; names must match exactly."""

    months: Sequence[Day] = ()
    categories: Sequence[str] = ()
    brands: Sequence[str] = ()

    def in_months(self, df: DataFrame, look_back: int = 0) -> DataFrame:
        return df.where(
            all_of(among("search_month", months_with_look_back(self.months, look_back)))
        )

    def of_brands(self, df: DataFrame) -> DataFrame:
        return df.where(all_of(among("brand", self.brands)))


@dataclass(frozen=True)
class SearchLog:
    activity: DataFrame
    dictionary: DataFrame
    socdem: DataFrame | None = None

    def brands(self) -> DataFrame:
        brands_df = self.dictionary.where("kind = 'brand' AND brand IS NOT NULL")
        return brands_df.select("brand_id", "master_brand_id", "brand")

    def categories(self) -> DataFrame:
        categories_df = self.dictionary.where(
            "kind = 'category' AND dashboard_category IS NOT NULL"
        )
        return categories_df.select(
            *CATEGORY_IDS, F.col("dashboard_category").alias("category")
        )

    def named(self, activity: DataFrame, how: str = "inner") -> DataFrame:
        with_brand_df = activity.join(
            broadcast_if_small(self.brands()), "brand_id", how
        )
        return with_brand_df.join(
            broadcast_if_small(self.categories()), CATEGORY_IDS, how
        )

    def searches(self, scope: SearchScope, look_back: int = 0) -> DataFrame:
        """Return searches with a known brand and category. Brands are not filtered, as shares need the category total."""
        enriched_df = self.named(scope.in_months(self.activity, look_back))
        return enriched_df.where(all_of(among("category", scope.categories)))

    def with_demographics(self, panelists: DataFrame, how: str = "inner") -> DataFrame:
        """Join monthly demographics to rows already aggregated by panelist, flagging matches as ``profiled``."""
        return panelists.join(
            prevent_broadcast(self.socdem.withColumn("profiled", F.lit(True))),
            SUBJECT_MONTH_KEYS,
            how,
        )

    def demographic_cells(
        self, searches: DataFrame, keys: Sequence[str], attributes: Sequence[str]
    ) -> DataFrame:
        """Aggregate panelist count (``sample_n``) and ``volume`` by month, ``keys`` and that month's ``attributes``.

        Each panelist belongs to one demographic cell per month, so the cell counts sum to a key's sample size.
        """
        return (
            aggregate_monthly_volume(searches, *keys, "subject_id")
            .transform(self.with_demographics)
            .groupBy("search_month", *keys, *attributes)
            .agg(F.count("*").alias("sample_n"), F.sum("volume").alias("volume"))
        )

    def require_history(self, scope: SearchScope) -> None:
        """Raise ``DataError`` if there are too few months for any brand to pass the sample size check."""
        months_df = (
            scope.in_months(self.activity, LOOKBACK_MONTHS)
            .select("search_month")
            .distinct()
        )
        month_count = len(months_df.take(ROLLING_WINDOW_MONTHS))
        if month_count < ROLLING_WINDOW_MONTHS:
            raise DataError(
                f"demographic reports need {ROLLING_WINDOW_MONTHS} months of searches, found {month_count}"
            )


def aggregate_monthly_volume(searches: DataFrame, *keys: str) -> DataFrame:
    """Sum search weights by month and ``keys``."""
    return searches.groupBy("search_month", *keys).agg(
        F.sum(zero_if_null("weight")).alias("volume")
    )


def compute_brand_shares(searches: DataFrame) -> DataFrame:
    """Compute each brand's monthly ``volume`` and its percentage share of the category total."""
    share = percent("volume", marginal_sum("volume", "search_month", "category"))
    return aggregate_monthly_volume(searches, "category", "brand").withColumn(
        "share_per", round_half_up(share, 1)
    )


def find_unmatched_names(
    searches: DataFrame, column: str, names: Sequence[str]
) -> list[str]:
    """Return the requested ``names`` that do not appear in ``column``."""
    if not names:
        return []
    matched_df = searches.where(among(column, names)).select(column).distinct()
    matched_names = {
        row[column]
        for row in collect_bounded(matched_df, len(names), f"values of {column}")
    }
    return [name for name in names if name not in matched_names]


def validate_scope_names(searches: DataFrame, scope: SearchScope) -> None:
    """Raise ``DataError`` if a requested category or brand has no searches, which usually indicates a typo."""
    unmatched = [
        f"{column} {name!r}"
        for column, names in (("category", scope.categories), ("brand", scope.brands))
        for name in find_unmatched_names(searches, column, names)
    ]
    if unmatched:
        raise DataError(f"no searches for {', '.join(unmatched)}")


def with_sample_size_check(
    cells: DataFrame, series_keys: Sequence[str], min_sample: float = MIN_ROLLING_SAMPLE
) -> DataFrame:
    """Add each series' rolling ``mean_sample`` and a ``passes`` flag for whether it meets ``min_sample``.

    ``cells`` may split a month's ``sample_n`` across demographic groups. The window covers the latest
    months with searches; ``passes_calendar`` also requires those months to be consecutive.
    """
    ranked_df = cells.withColumn(
        "month_no",
        F.dense_rank().over(Window.partitionBy(*series_keys).orderBy("search_month")),
    )
    window = (
        Window.partitionBy(*series_keys)
        .orderBy("month_no")
        .rangeBetween(-LOOKBACK_MONTHS, 0)
    )
    mean_sample = F.when(
        F.col("month_no") >= ROLLING_WINDOW_MONTHS,
        F.sum("sample_n").over(window) / ROLLING_WINDOW_MONTHS,
    )
    is_consecutive = F.min("search_month").over(window) == F.add_months(
        "search_month", -LOOKBACK_MONTHS
    )
    passes = holds(mean_sample >= min_sample)
    return ranked_df.withColumns(
        {
            "mean_sample": mean_sample,
            "passes": passes,
            "passes_calendar": passes & is_consecutive,
        }
    ).drop("month_no")
