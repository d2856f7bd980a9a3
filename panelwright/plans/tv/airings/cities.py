"""Advertising and programme reports for all measured cities, each limited to its own residents and channels."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelwright.functions.predicates import NamedPredicates, Predicate
from panelwright.operators.panel import ADULTS
from panelwright.operators.reshape import union_with_labels
from panelwright.operators.tv.airing_log import FIVE_MINUTES_OR_MORE, AiringFilter
from panelwright.operators.tv.airing_request import AiringRequest
from panelwright.operators.tv.airings import build_airing_report
from panelwright.operators.tv.viewing import TvScope
from panelwright.plans.inputs import open_airings
from panelwright.plans.tv.airings.spots import REAL_SPOTS_FILTER
from panelwright.sources.reports import Report, Sheet, published
from panelwright.sources.wide_sheet import WideSheet

AT_HOME_SCOPE = TvScope(locations=(1,))
TOTAL_AUDIENCE_ONLY = {"ALL": None}
INCOME_GROUPS = {
    **{group: f"income_group = '{group}'" for group in "ABC"},
    "NA": "coalesce(income_group NOT IN ('A', 'B', 'C'), true)",
}
ADULT_AGES = {"A18_PLUS": ADULTS, "A25_PLUS": "age >= 25"}


@published
def tv_city_advertising(
    spark: SparkSession,
    data_dir: str,
    *,
    cities: Sequence[str] = (),
    scope: TvScope = AT_HOME_SCOPE,
    spots: AiringFilter = REAL_SPOTS_FILTER,
    spot_audiences: NamedPredicates = TOTAL_AUDIENCE_ONLY,
    breaks: AiringFilter = AiringFilter(),
    break_audiences: NamedPredicates = INCOME_GROUPS,
) -> Report:
    """Rank each city's advertisers by GRP and aggregate its breaks by channel, distribution and audience."""
    airing_log = open_airings(
        spark, data_dir, replace(scope, markets=cities or scope.markets)
    )
    sum_cols = ["quantity", "rtg_per_sum"]
    break_keys = ["channel_id", "distribution"]

    def aggregate(
        kind: str, statistics: list[str], keys: list[str], **options: object
    ) -> DataFrame:
        report = build_airing_report(
            airing_log,
            AiringRequest(kind, statistics, ["market", *keys], grouped=True, **options),
        )
        return report.withColumnsRenamed(
            {"market": "city", "rtg_per_sum": "grp"}
        ).fillna(0.0, ["grp"])

    rank_window = Window.partitionBy("city", "audience").orderBy(
        F.round("grp", 9).desc(), "advertiser"
    )
    advertisers = aggregate(
        "spot", sum_cols, ["advertiser"], filters=spots, audiences=spot_audiences
    )
    sections = {
        "advertiser": advertisers.dropna(subset="advertiser").withColumn(
            "place", F.row_number().over(rank_window)
        ),
        "break": aggregate(
            "break",
            [*sum_cols, "cum_reach_000"],
            break_keys,
            filters=breaks,
            audiences=break_audiences,
        ),
    }
    metrics = ["quantity", "grp", "cum_reach_000"]

    def build_sheets(df: DataFrame) -> dict[str, Sheet]:
        ranking = df.where("row_kind = 'advertiser'").orderBy(
            "city", "audience", "place"
        )
        break_totals = df.where("row_kind = 'break'")
        row_keys = ["city", *break_keys]
        return {
            "advertisers": ranking.select(
                "city", "audience", "place", "advertiser", "quantity", "grp"
            ),
            "breaks": WideSheet(
                break_totals,
                row_keys,
                ["audience"],
                metrics,
                headings=list(break_audiences),
            ),
        }

    columns = [
        "city",
        "row_kind",
        "advertiser",
        *break_keys,
        "audience",
        "place",
        *metrics,
    ]
    return Report(
        union_with_labels("row_kind", sections).select(*columns), build_sheets
    )


@published
def tv_city_program_reach(
    spark: SparkSession,
    data_dir: str,
    *,
    cities: Sequence[str] = (),
    scope: TvScope = AT_HOME_SCOPE,
    programs: Predicate = FIVE_MINUTES_OR_MORE,
    audiences: NamedPredicates = ADULT_AGES,
) -> Report:
    """Compute each programme's cumulative reach per city across all its airings, using the base-day panel."""
    airing_log = open_airings(
        spark, data_dir, replace(scope, markets=cities or scope.markets)
    )
    program_keys = ["channel_id", "title", "genre"]
    metrics = ["cum_reach_000", "cum_reach_per"]
    request = AiringRequest(
        "program",
        ["quantity", *metrics],
        ["market", *program_keys],
        grouped=True,
        filters=AiringFilter(programs),
        audiences=audiences,
    )
    row_keys = ["city", *program_keys, "quantity"]
    return Report(
        build_airing_report(airing_log, request).withColumnRenamed("market", "city"),
        lambda df: {
            "reach": WideSheet(
                df, row_keys, ["audience"], metrics, headings=list(audiences)
            )
        },
    )
