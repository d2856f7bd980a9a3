"""Select viewers by viewing time and manage saved audiences."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.operators.panel import ADULTS
from panelwright.operators.tv.airing_log import AiringFilter
from panelwright.operators.tv.intervals import length
from panelwright.operators.tv.timebands import ReachCondition
from panelwright.operators.tv.viewers import (
    ViewerRequest,
    select_viewers,
    tiers_by_duration,
)
from panelwright.operators.tv.viewing import Television, TvScope, is_viewer
from panelwright.plans.inputs import open_airings, open_television
from panelwright.registry import job
from panelwright.sources.audiences import SavedAudiences
from panelwright.sources.reports import publishable
from panelwright.sources.storage import StoragePath, checkpoint

# Accuracy for percentile_approx: the relative rank error is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 10_000

STEADY_NEWS_VIEWERS = ViewerRequest(
    "tiers_by_count",
    base=ADULTS,
    airing_kind="program",
    filters=AiringFilter(programs="genre = 'NEWS'"),
    condition=ReachCondition("10+", consecutive=True),
)


@publishable
def tv_viewer_selection(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: TvScope = TvScope(),
    request: ViewerRequest = STEADY_NEWS_VIEWERS,
    audience_store: str | None = None,
    save_as: str = "selection",
) -> DataFrame:
    """Select respondents by viewing behaviour.

    The default request selects adults who watched at least ten consecutive minutes of news, in three tiers.
    If ``audience_store`` is set, each tier is saved there as ``<save_as>/<tier>`` for later requests,
    overwriting everything previously saved under ``save_as``.
    """
    viewers_df = select_viewers(open_airings(spark, data_dir, scope), request)
    if audience_store:
        viewers_df = checkpoint(viewers_df)
        SavedAudiences(StoragePath(spark, audience_store)).save(
            save_as, viewers_df.withColumnRenamed("tier", "audience")
        )
    return viewers_df


@publishable
def tv_viewer_tiers_by_duration(
    spark: SparkSession, data_dir: str, *, scope: TvScope = TvScope(), tiers: int = 5
) -> DataFrame:
    """Bucket viewers into tiers with equal shares of total viewing time, ordered from light to heavy."""
    tiered_df = tiers_by_duration(
        _find_viewers(open_television(spark, data_dir, scope)), tiers
    )
    return tiered_df.select(
        "resp_id", F.col("seconds").alias("viewed_s"), "running_s", "tier"
    )


@publishable
def tv_viewer_tier_limits(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: TvScope = TvScope(),
    percentiles: Sequence[int] = (20, 40, 60, 80),
) -> DataFrame:
    """Compute approximate viewing-time percentiles per channel as tier thresholds, avoiding a full sort."""
    thresholds = F.percentile_approx(
        "seconds", [percentile / 100 for percentile in percentiles], RANK_ACCURACY
    )
    return (
        _find_viewers(open_television(spark, data_dir, scope), "channel_id")
        .groupBy("channel_id")
        .agg(
            F.lit(list(percentiles)).alias("percentile"),
            F.count("*").alias("viewers"),
            thresholds.alias("limit_s"),
        )
        .select(
            "channel_id", "viewers", F.inline(F.arrays_zip("percentile", "limit_s"))
        )
        .select("channel_id", "percentile", "viewers", "limit_s")
    )


@job
def saved_audiences(
    spark: SparkSession,
    store: str,
    *,
    delete: Sequence[str] = (),
    delete_families: Sequence[str] = (),
) -> DataFrame:
    """Delete the given audiences and families from ``store``, then list the remaining audiences with their sizes."""
    audiences = SavedAudiences(StoragePath(spark, store))
    audiences.delete(delete, delete_families)
    return audiences.listing()


def _find_viewers(tv: Television, *group_keys: str) -> DataFrame:
    viewing_df = tv.panel.present(tv.only_selected().spans())
    return (
        viewing_df.groupBy("resp_id", *group_keys)
        .agg(F.sum(length()).alias("seconds"))
        .where(is_viewer())
    )
