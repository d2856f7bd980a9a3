"""Set operations on saved audiences, and week-over-week viewer retention and churn."""

from collections.abc import Mapping
from itertools import groupby, pairwise
from statistics import median_low

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelwright.errors import RequestError
from panelwright.functions.dates import calendar_field
from panelwright.functions.labels import join_label_parts, label_part
from panelwright.functions.numbers import zero_if_null, to_thousands
from panelwright.operators.bitmaps import (
    SetExpression,
    evaluate_set_expression,
    explode_nonzero_words,
    weighted_cardinalities,
)
from panelwright.operators.bounds import broadcast_if_small
from panelwright.operators.filters import repeat_per_label
from panelwright.operators.panel import Panel
from panelwright.operators.reshape import union_by_name
from panelwright.operators.tv.intervals import length
from panelwright.operators.tv.viewing import TvScope, is_viewer
from panelwright.plans.inputs import open_television
from panelwright.sources.audiences import SavedAudiences
from panelwright.sources.reports import Report, published
from panelwright.sources.storage import StoragePath, resolve_job_folder
from panelwright.sources.wide_sheet import WideSheet

# Operands: a channel's previous (``before``) and current (``now``) audience, and all current viewers (``any_channel``).
_LOST_SEGMENT = {"difference": ["before", "now"]}
SEGMENTS = {
    "EITHER": {"union": ["before", "now"]},
    "KEPT": {"intersection": ["before", "now"]},
    "GAINED": {"difference": ["now", "before"]},
    "LOST": _LOST_SEGMENT,
    "SWITCHED": {"intersection": [_LOST_SEGMENT, "any_channel"]},
}
_CHANNEL_WEEK_KEYS = ["channel_id", "week_start"]


@published
def saved_audience_flow(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: TvScope = TvScope(),
    audience_store: str | None = None,
    family: str = "weekly",
    save: bool = True,
) -> Report:
    """Save each channel's weekly viewers and segment them into retained, gained, lost and switched.

    Audiences are named ``<family>/<channel>/<Monday>``. The report depends only on them and the panel, so with
    ``save=False`` it reuses a previous run's audiences and reads no viewing data. Member weights come from the
    week's median date. The scope's channels filter only the output rows; a viewer can switch to any channel.
    """
    if not (save or audience_store):
        raise RequestError("a report from earlier audiences needs their audience_store")
    tv = open_television(spark, data_dir, scope)
    store = SavedAudiences(resolve_job_folder(spark, audience_store, "audiences"))
    if save:
        audience_name = join_label_parts(
            "channel_id", calendar_field("research_week")
        ).alias("audience")
        weekly_viewing_df = (
            tv.panel.present(tv.spans())
            .groupBy("resp_id", audience_name)
            .agg(F.sum(length()).alias("seconds"))
        )
        store.save(family, weekly_viewing_df.where(is_viewer()))
    metrics = ["members", "universe_000"]
    return Report(
        tv.selected(_compute_weekly_flow(store, family, tv.panel)),
        lambda stored_df: {
            "flow": WideSheet(
                stored_df, _CHANNEL_WEEK_KEYS, ["segment"], metrics, list(SEGMENTS)
            )
        },
    )


@published
def saved_audience_combination(
    spark: SparkSession,
    data_dir: str,
    *,
    audience_store: str = "",
    combinations: Mapping[str, SetExpression] | None = None,
    save_as: str | None = None,
    scope: TvScope = TvScope(),
) -> DataFrame:
    """Compute base-day member counts and weighted sizes for set expressions over saved audiences.

    Each combination is an audience name or a nested union, intersection or difference, such as
    ``{"difference": ["a", {"union": ["b", "c"]}]}``. If ``save_as`` is set, each result is saved as
    ``<save_as>/<key>``, which later requests can reference as their ``saved_audience``.
    """
    if not (audience_store and combinations):
        raise RequestError("name an audience_store and at least one combination")
    store = SavedAudiences(StoragePath(spark, audience_store))
    bitmap_words_df = explode_nonzero_words(store.combine(combinations), "audience")
    if save_as:
        store.save_combinations(save_as, combinations)
    members_df = store.numbered(open_television(spark, data_dir, scope).panel.base())
    sizes_df = weighted_cardinalities(
        bitmap_words_df,
        members_df.select("member_no", "weight"),
        ["audience"],
        ["bits"],
    )
    audiences_df = repeat_per_label(spark.range(1), "audience", combinations).join(
        sizes_df, "audience", "left"
    )
    return audiences_df.select("audience", *_segment_metric_columns("bits"))


def _compute_weekly_flow(store: SavedAudiences, family: str, panel: Panel) -> DataFrame:
    days_by_week = groupby(panel.calendar, lambda day: day.research_week)
    median_dates = {
        week_start: median_low(day.research_date for day in days)
        for week_start, days in days_by_week
    }
    week_pairs = [
        (prev_week, curr_week, median_dates[curr_week])
        for prev_week, curr_week in pairwise(median_dates)
    ]
    weeks_df = panel.rows.sparkSession.createDataFrame(
        week_pairs, "saved_week date, week_start date, research_date date"
    )
    weeks_df = broadcast_if_small(weeks_df, len(week_pairs))

    key_cols = {
        "channel_id": label_part("audience", 0).cast("bigint"),
        "saved_week": F.to_date(label_part("audience", 1)),
    }
    audiences_df = store.family(family).withColumns(key_cols)
    bitmap_words_df = explode_nonzero_words(audiences_df, "channel_id", "saved_week")
    prev_week_df = bitmap_words_df.join(weeks_df, "saved_week").withColumnRenamed(
        "bits", "before"
    )
    segments_df = (
        union_by_name(
            [
                bitmap_words_df.withColumnsRenamed(
                    {"saved_week": "week_start", "bits": "now"}
                ),
                prev_week_df,
            ]
        )
        .groupBy(*_CHANNEL_WEEK_KEYS, "word_no")
        .agg(F.bit_or("before").alias("before"), F.bit_or("now").alias("now"))
        .withColumn(
            "any_channel",
            F.bit_or("now").over(Window.partitionBy("week_start", "word_no")),
        )
        .withColumns(
            {
                segment: evaluate_set_expression(expression, F.col)
                for segment, expression in SEGMENTS.items()
            }
        )
    )
    base_days_df = panel.rows.where(
        F.col("research_date").isin(list(median_dates.values()))
    ).join(weeks_df, "research_date")
    weights_df = store.numbered(base_days_df).select(
        "week_start", "member_no", "weight"
    )
    sizes_df = weighted_cardinalities(
        segments_df, weights_df, _CHANNEL_WEEK_KEYS, list(SEGMENTS)
    )

    week_starts = F.lit(list(median_dates)[1:]).cast("array<date>")
    channel_weeks_df = (
        audiences_df.select("channel_id")
        .distinct()
        .withColumn("week_start", F.explode(week_starts))
    )
    segment_structs = [
        F.struct(F.lit(segment).alias("segment"), *_segment_metric_columns(segment))
        for segment in SEGMENTS
    ]
    return channel_weeks_df.join(sizes_df, _CHANNEL_WEEK_KEYS, "left").select(
        *_CHANNEL_WEEK_KEYS, F.inline(F.array(*segment_structs))
    )


def _segment_metric_columns(prefix: str) -> list[Column]:
    return [
        zero_if_null(f"{prefix}_members").alias("members"),
        to_thousands(zero_if_null(f"{prefix}_weight")).alias("universe_000"),
    ]
