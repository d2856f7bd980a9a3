"""Programme ratings, top-N rankings, series averages and genre reports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.functions.numbers import (
    marginal_sum,
    zero_if_null,
    percent,
    round_half_up,
    weighted_mean,
)
from panelwright.functions.predicates import NamedPredicates, Predicate
from panelwright.operators.bounds import broadcast_if_small
from panelwright.operators.ordering import first_row_per_key, sort_report, top_n
from panelwright.operators.panel import ADULTS, MEN, WOMEN, age_between
from panelwright.operators.reshape import explode_levels, union_with_labels
from panelwright.operators.tv.airing_log import FIVE_MINUTES_OR_MORE, AiringFilter
from panelwright.operators.tv.airing_request import AiringRequest
from panelwright.operators.tv.airings import build_airing_report
from panelwright.operators.tv.exposure import Extent, overlaps
from panelwright.operators.tv.viewing import TvScope, is_available_in
from panelwright.plans.inputs import open_airings
from panelwright.sources.reports import Report, published
from panelwright.sources.storage import checkpoint

PROGRAM_METRICS = (
    "rtg_000",
    "rtg_per",
    "ttv_rtg_per",
    "share_per",
    "reach_000",
    "atv_reach",
    "fidelity",
)
ADULTS_BY_SEX = {
    "ADULTS": ADULTS,
    "MEN": f"{MEN} AND {ADULTS}",
    "WOMEN": f"{WOMEN} AND {ADULTS}",
}
NATIONAL = "NATIONAL"


@published
def tv_program_ratings(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: TvScope = TvScope(),
    audience: Predicate = None,
    programs: Predicate = FIVE_MINUTES_OR_MORE,
) -> DataFrame:
    """Compute rating, share, reach, time spent and fidelity for each programme airing.

    ``programs`` is a predicate on ``title``, ``genre``, ``duration_s`` or ``start_hhmmss``.
    """
    request = AiringRequest(
        "program",
        PROGRAM_METRICS,
        ["title"],
        filters=AiringFilter(programs),
        base=audience,
    )
    return build_airing_report(open_airings(spark, data_dir, scope), request)


@published
def tv_program_subtotals(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: TvScope = TvScope(),
    audience: Predicate = age_between(14, 44),
    programs: Predicate = None,
) -> DataFrame:
    """List programme airings with subtotals per programme and genre and a grand total, in one table."""
    keys = ["genre", "program_id", "airing_id"]
    request = AiringRequest(
        "program",
        ["rtg_per", "share_per", "duration"],
        keys[:2],
        filters=AiringFilter(programs),
        base=audience,
    )
    rollup_levels = {
        "airing": keys,
        "program": keys[:2],
        "genre": keys[:1],
        "total": [],
    }
    return (
        explode_levels(
            build_airing_report(open_airings(spark, data_dir, scope), request),
            "row_level",
            rollup_levels,
        )
        .groupBy("row_level", *keys)
        .agg(
            F.count("*").alias("quantity"),
            F.sum("rtg_per").alias("rtg_per_sum"),
            weighted_mean("share_per", "duration").alias("share_avg"),
        )
    )


@published
def tv_top_programs(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: TvScope = TvScope(),
    audience: Predicate = age_between(18, 54),
    programs: Predicate = f"{FIVE_MINUTES_OR_MORE} AND genre <> 'OTHER'",
    unique_places: int = 100,
    airing_places: int = 20,
) -> DataFrame:
    """Rank the top airings by rating, and the top programmes by their highest-rated airing."""
    request = AiringRequest(
        "program",
        ["rtg_per", "share_per"],
        ["channel_id", "program_id", "title"],
        filters=AiringFilter(programs),
        base=audience,
    )
    ratings = checkpoint(
        build_airing_report(open_airings(spark, data_dir, scope), request).where(
            F.col("rtg_per") > 0
        )
    )
    best_per_program = first_row_per_key(
        ratings, _order_by_rating_desc(), ["channel_id", "program_id"]
    )
    rankings = {
        "AIRINGS": top_n(ratings, _order_by_rating_desc(), airing_places),
        "UNIQUE": top_n(best_per_program, _order_by_rating_desc(), unique_places),
    }
    return union_with_labels("chart", rankings).select(
        "chart", "place", *ratings.columns
    )


@published
def tv_top_programs_per_channel(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: TvScope = TvScope(),
    audience: Predicate = None,
    programs: Predicate = FIVE_MINUTES_OR_MORE,
    places: int = 10,
) -> DataFrame:
    """Rank each channel's top programmes by rating, nationally and among the residents of each measured city."""
    airing_log = open_airings(spark, data_dir, scope)
    tv = airing_log.tv

    def explode_markets(respondents: DataFrame) -> DataFrame:
        joined = respondents.join(
            broadcast_if_small(tv.markets()), F.col("city") == F.col("market"), "left"
        )
        return joined.withColumn(
            "market", F.explode(F.array(F.lit(NATIONAL), "market"))
        ).dropna(subset="market")

    panel = tv.panel.where(audience).changed(explode_markets)
    population = panel.rows.groupBy("research_date", "market").agg(
        F.sum("weight").alias("population")
    )
    airings = airing_log.select("program", AiringFilter(programs), ["channel"])
    viewing = panel.attach(Extent.of(airings).narrow(tv).spans())
    ratings = (
        overlaps(viewing, airings, ["market", "weight"])
        .groupBy("market", "airing_id")
        .agg(F.expr("sum(weight * seconds) AS viewed"))
        .join(airings, "airing_id")
        .where((F.col("market") == NATIONAL) | is_available_in(F.col("market")))
        .join(population, ["research_date", "market"])
        .withColumn(
            "rtg_per", percent("viewed", F.col("duration_s") * F.col("population"))
        )
    )
    keys = ["market", "channel_id"]
    ranked = top_n(
        first_row_per_key(ratings, _order_by_rating_desc(), [*keys, "program_id"]),
        _order_by_rating_desc(),
        places,
        keys,
    )
    return ranked.select(*keys, "place", "airing_id", "program_id", "title", "rtg_per")


@published
def tv_series_averages(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: TvScope = TvScope(),
    audience: Predicate = ADULTS,
    programs: Predicate = f"genre = 'SERIES' AND {FIVE_MINUTES_OR_MORE} AND start_hhmmss BETWEEN 184500 AND 201500",
    min_airings: int = 4,
) -> Report:
    """Compute mean rating and share for programmes with at least ``min_airings`` (default: early-evening series)."""
    request = AiringRequest(
        "program",
        ["quantity", "duration_avg", "rtg_per_avg", "share_per_avg"],
        ["channel_id", "program_id"],
        grouped=True,
        filters=AiringFilter(programs),
        base=audience,
    )
    series = (
        build_airing_report(open_airings(spark, data_dir, scope), request)
        .where(F.col("program_id").isNotNull() & (F.col("quantity") >= min_airings))
        .withColumnRenamed("share_per_avg", "share_avg")
    )
    sort_order = {"rtg_per_avg": "desc", "channel_id": "asc", "program_id": "asc"}
    return Report(series, lambda df: {"ranking": sort_report(df, sort_order)})


@published
def tv_genre_reach(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: TvScope = TvScope(),
    audiences: NamedPredicates = ADULTS_BY_SEX,
) -> DataFrame:
    """Compute each genre's cumulative reach, using the median of its airing dates as the base day."""
    request = AiringRequest(
        "program",
        ["quantity", "duration_sum", "base_date", "cum_reach_000", "cum_reach_per"],
        ["genre"],
        grouped=True,
        filters=AiringFilter("genre IS NOT NULL"),
        audiences=audiences,
        base_day="airings",
    )
    return build_airing_report(
        open_airings(spark, data_dir, scope), request
    ).withColumnsRenamed(
        {
            "duration_sum": "duration_s",
            "cum_reach_000": "reach_000",
            "cum_reach_per": "reach_per",
        }
    )


@published
def tv_genre_supply_demand(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: TvScope = TvScope(),
    audience: Predicate = None,
) -> DataFrame:
    """Compare each genre's share of viewing with its share of airtime, per channel and overall (null channel)."""
    request = AiringRequest(
        "program",
        ["atv_sum", "duration_sum"],
        ["channel_id", "genre"],
        grouped=True,
        base=audience,
    )
    per_channel = build_airing_report(open_airings(spark, data_dir, scope), request)
    return (
        per_channel.groupingSets(
            [["channel_id", "genre"], ["genre"]], "channel_id", "genre"
        )
        .agg(
            F.sum(zero_if_null("atv_sum")).alias("demand"),
            F.sum("duration_sum").alias("supply"),
        )
        .select(
            "channel_id",
            "genre",
            round_half_up(
                percent("demand", marginal_sum("demand", "channel_id")), 2
            ).alias("demand_per"),
            round_half_up(
                percent("supply", marginal_sum("supply", "channel_id")), 2
            ).alias("supply_per"),
        )
    )


def _order_by_rating_desc() -> list[Column]:
    """Sort by rating descending, rounded to ignore floating-point summation error, with ties broken by airing ID."""
    return [F.round("rtg_per", 9).desc(), F.col("airing_id")]
