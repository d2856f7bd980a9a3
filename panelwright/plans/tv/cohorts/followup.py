"""Build and save cohorts from viewing in a seed period, then measure their viewing in the follow-up period."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.errors import RequestError
from panelwright.functions.labels import join_label_parts, label_part
from panelwright.functions.numbers import (
    marginal_sum,
    zero_if_null,
    percent,
    sum_where,
    reference_cell_value,
)
from panelwright.functions.predicates import Predicate
from panelwright.operators.filters import checked_where
from panelwright.operators.joins import null_safe_join, build_matrix_cells
from panelwright.operators.overlap import shared_sums
from panelwright.operators.panel import ADULTS, Panel, age_between
from panelwright.operators.reshape import union_by_name
from panelwright.operators.tv.intervals import PRIME_TIME, Daypart, TimeWindow
from panelwright.operators.tv.viewers import tiers_by_count
from panelwright.operators.tv.viewing import (
    Television,
    TvScope,
    aggregate_daily_seconds,
    is_viewer,
)
from panelwright.plans.inputs import open_television
from panelwright.sources.audiences import SavedAudiences
from panelwright.sources.reports import Report, published
from panelwright.sources.storage import checkpoint, resolve_job_folder

CANDIDATES = "CANDIDATES"


@published
def tv_viewer_cohort_followup(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: TvScope = TvScope(),
    candidates: Predicate = age_between(14, 44),
    time_band: Daypart = PRIME_TIME,
    seed_days: int = 7,
    audience_store: str | None = None,
    save_as: str = "cohorts",
) -> Report:
    """Save seed-period viewer and non-viewer cohorts, and report their average daily follow-up reach per channel.

    Candidates are selected on the first date, and the scope's channels are the seed channels. The
    ``save_as`` family contains ``CANDIDATES``, ``<channel id>/VIEWERS`` and their set difference,
    ``<channel id>/NON_VIEWERS``. These audiences are listed in a separate sheet and deleted afterwards
    unless an ``audience_store`` is provided.
    """
    tv = open_television(spark, data_dir, scope)
    is_followup = _is_after_first_days(tv.panel, seed_days)
    history_df = _aggregate_viewing_history(
        tv, tv.panel, time_band, is_followup, F.when(is_viewer(), F.col("weight"))
    )

    first_day_df = tv.panel.rows.where(F.col("research_date").isin(tv.panel.dates[:1]))
    candidates_df = checked_where(first_day_df, candidates).select(
        "resp_id", F.lit(CANDIDATES).alias("audience")
    )
    viewers_df = (
        tv.selected(history_df)
        .where(is_viewer())
        .join(candidates_df, "resp_id", "left_semi")
    )
    viewers_df = viewers_df.select(
        "resp_id",
        "channel_id",
        join_label_parts("channel_id", F.lit("VIEWERS")).alias("audience"),
    )
    non_viewer_definitions_df = viewers_df.select(
        join_label_parts("channel_id", F.lit("NON_VIEWERS")).alias("audience"),
        F.lit(CANDIDATES).alias("within"),
        viewers_df.audience.alias("without"),
    )
    store = SavedAudiences(resolve_job_folder(spark, audience_store, "audiences"))
    members_df = store.save(
        save_as,
        union_by_name([candidates_df, viewers_df]),
        non_viewer_definitions_df.distinct(),
    )

    # Rows with a null channel_id hold each respondent's total follow-up weight, used as the reach denominator.
    weights_df = (
        tv.panel.rows.where(is_followup)
        .groupBy("resp_id")
        .agg(F.sum("weight").alias("later"))
    )
    cohorts_df = _with_non_viewers(
        checkpoint(
            _aggregate_by_audience(members_df, union_by_name([history_df, weights_df]))
        ),
        members_df,
    )
    cohort_weight = reference_cell_value(
        F.col("channel_id").isNull(), "later", "seed_channel_id", "cohort"
    )
    report_df = cohorts_df.select(
        "seed_channel_id",
        "cohort",
        "channel_id",
        "members",
        percent("later", cohort_weight).alias("av_reach_per"),
    )
    return Report(
        report_df.dropna(subset="channel_id"),
        lambda stored_df: {"audiences": store.listing()},
        afterwards=lambda: None if audience_store else store.delete(families=[save_as]),
    )


@published
def tv_viewer_tier_shares(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: TvScope = TvScope(),
    audience: Predicate = ADULTS,
    time_band: Daypart = (TimeWindow("21:00", "23:00"),),
    seed_days: int = 4,
    tiers: int = 3,
    audience_store: str | None = None,
    save_as: str = "tiers",
) -> DataFrame:
    """Bucket each channel's seed-period viewers into equal-sized tiers and report their follow-up channel shares.

    Tiers are ordered from light to heavy viewers and saved as ``<save_as>/<channel id>/<tier>``.
    The scope's channels are the seed channels.
    """
    tv = open_television(spark, data_dir, scope)
    panel = tv.panel.where(audience)
    history_df = _aggregate_viewing_history(
        tv,
        panel,
        time_band,
        _is_after_first_days(panel, seed_days),
        F.col("weight") * F.col("seconds"),
    )

    viewers_df = (
        tv.selected(history_df)
        .where(is_viewer())
        .select("channel_id", "resp_id", "seconds")
    )
    tiered_df = tiers_by_count(viewers_df, tiers, per=["channel_id"])
    store = SavedAudiences(resolve_job_folder(spark, audience_store, "audiences"))
    members_df = store.save(
        save_as,
        tiered_df.withColumn("audience", join_label_parts("channel_id", "tier")),
    )
    return _aggregate_by_audience(members_df, history_df).select(
        label_part("audience", 0).cast("bigint").alias("seed_channel_id"),
        label_part("audience", 1).cast("int").alias("tier"),
        "channel_id",
        "members",
        percent("later", marginal_sum("later", "audience")).alias("share_per"),
    )


def _is_after_first_days(panel: Panel, seed_days: int) -> Column:
    if seed_days < 1:
        raise RequestError("seed_days must be at least 1")
    return ~F.col("research_date").isin(panel.dates[:seed_days])


def _aggregate_viewing_history(
    tv: Television,
    panel: Panel,
    time_band: Daypart,
    is_followup: Column,
    followup_value: Column,
) -> DataFrame:
    """Sum seed-period ``seconds`` and ``followup_value`` (as ``later``) per respondent and channel in one scan."""
    person_days_df = panel.attach(
        aggregate_daily_seconds(tv.spans(dayparts={"": time_band}), "channel_id")
    )
    return checkpoint(
        person_days_df.groupBy("resp_id", "channel_id").agg(
            sum_where(~is_followup, "seconds").alias("seconds"),
            sum_where(is_followup, followup_value).alias("later"),
        )
    )


def _aggregate_by_audience(members_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Return audience size (``members``), summed ``later`` and contributor count (``people``) per audience and channel."""
    sums_df = shared_sums(
        union_by_name(
            [
                history_df.where(F.col("later") > 0).withColumn("people", F.lit(1)),
                members_df,
            ]
        ),
        ["resp_id"],
        F.when(F.col("audience").isNull(), F.struct("channel_id")),
        F.when(F.col("audience").isNotNull(), F.struct("audience")),
        ["later", "people"],
    )
    return sums_df.join(_count_audience_members(members_df), "audience")


def _count_audience_members(members_df: DataFrame) -> DataFrame:
    return members_df.groupBy("audience").agg(F.count("*").alias("members"))


def _with_non_viewers(sums_df: DataFrame, members_df: DataFrame) -> DataFrame:
    """Return both cohorts for each seed channel, deriving non-viewer totals as candidate totals minus viewer totals."""
    metrics = ["members", "later", "people"]
    is_candidates = F.col("audience") == CANDIDATES
    candidate_totals_df = sums_df.where(is_candidates).select(
        "channel_id", *[F.col(name).alias(f"all_{name}") for name in metrics]
    )
    matrix_df = build_matrix_cells(
        _count_audience_members(members_df.where(~is_candidates)), candidate_totals_df
    )
    joined_df = null_safe_join(
        matrix_df, sums_df.drop("members"), ["audience", "channel_id"]
    )
    cols_by_cohort = {
        "VIEWERS": [zero_if_null(name).alias(name) for name in metrics],
        "NON_VIEWERS": [
            (F.col(f"all_{name}") - zero_if_null(name)).alias(name) for name in metrics
        ],
    }
    cohort_structs = F.array(
        *[
            F.struct(F.lit(cohort).alias("cohort"), *cols)
            for cohort, cols in cols_by_cohort.items()
        ]
    )
    seed_channel_id = label_part("audience", 0).cast("bigint").alias("seed_channel_id")
    return joined_df.select(
        seed_channel_id, "channel_id", F.inline(cohort_structs)
    ).where("people > 0")
