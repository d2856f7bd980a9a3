"""TV audience size, composition, viewing duration and overlap reports."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.errors import require_known
from panelwright.functions.clock import DAY_SECONDS
from panelwright.functions.dates import Day, DateFilter, calendar_field
from panelwright.functions.numbers import (
    affinity_index,
    marginal_sum,
    percent,
    sum_where,
    to_thousands,
)
from panelwright.functions.predicates import NamedPredicates, Predicate, condition
from panelwright.operators.audience import aggregate_person_periods
from panelwright.operators.filters import checked_where, explode_group_labels
from panelwright.operators.joins import null_safe_join
from panelwright.operators.panel import (
    SEX_AUDIENCES,
    MEN,
    PERSON_ATTRIBUTES,
    PERSON_DAY_KEYS,
    PROFILE_ATTRIBUTES,
    WOMEN,
    Panel,
    age_between,
)
from panelwright.operators.reshape import (
    MIN_SAMPLE,
    unpivot_attributes,
    mask_small_cells,
    unpivot_report,
)
from panelwright.operators.tv.duplication import (
    OverlapAxis,
    TvOverlapRequest,
    build_tv_overlap_report,
)
from panelwright.operators.tv.intervals import (
    PRIME_TIME,
    TimeWindow,
    length,
    keep_longest_per_start,
    merge_runs,
)
from panelwright.operators.tv.timebands import (
    ReachCondition,
    TimebandRequest,
    build_timeband_report,
)
from panelwright.operators.tv.viewing import (
    Television,
    TvScope,
    aggregate_daily_seconds,
    is_viewer,
)
from panelwright.plans.inputs import open_table, open_television
from panelwright.sources.reports import Report, Sheet, publishable, published
from panelwright.sources.wide_sheet import WideSheet

SIZED_AUDIENCES = {
    **SEX_AUDIENCES,
    "A12_24": age_between(12, 24),
    "A25_34": age_between(25, 34),
    "A35_44": age_between(35, 44),
    "A45_PLUS": "age >= 45",
    "M20_44": f"{MEN} AND {age_between(20, 44)}",
    "W20_44": f"{WOMEN} AND {age_between(20, 44)}",
}
VIEWING_BANDS = {
    "MIN_5_9": ReachCondition("5-9"),
    "MIN_10_PLUS": ReachCondition("10+"),
    "PCT_10_PLUS": ReachCondition("10+", unit="percent"),
}


@published
def panel_universe_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    days: DateFilter = DateFilter(),
    audiences: NamedPredicates = SIZED_AUDIENCES,
) -> DataFrame:
    """Compute each audience's average daily population and sample size by month, including non-viewers."""
    panel = Panel(open_table(spark, data_dir, "panel_day"), days)
    size_structs = [
        F.struct(
            F.lit(name).alias("audience"),
            sum_where(condition(audience), "weight").alias("weight"),
            F.count_if(condition(audience)).alias("people"),
        )
        for name, audience in audiences.items()
    ]
    return (
        panel.rows.groupBy("research_date")
        .agg(F.array(*size_structs).alias("sizes"))
        .select(calendar_field("research_month"), F.inline("sizes"))
        .groupBy("research_month", "audience")
        .agg(
            to_thousands(F.avg("weight")).alias("universe_000"),
            F.avg("people").alias("sample_avg"),
        )
    )


@published
def tv_audience_structure(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: TvScope = TvScope(),
    attributes: Sequence[str] = PROFILE_ATTRIBUTES,
) -> DataFrame:
    """Profile each channel's audience by the given attributes, based on viewing time and cumulative reach."""
    require_known("attribute", attributes, PERSON_ATTRIBUTES)
    tv = open_television(spark, data_dir, scope)
    attribute_keys = ["attribute", "attribute_value"]
    periods = tv.panel.periods(["day", "whole"])
    activity_df = aggregate_daily_seconds(tv.spans(), "channel_id")
    is_daily = F.col("grain") == "day"
    viewing_df = (
        aggregate_person_periods(
            activity_df,
            tv.panel,
            periods,
            ["channel_id"],
            {"seconds": F.sum("seconds")},
        )
        .groupBy("channel_id", *attributes)
        .agg(
            sum_where(is_daily, F.col("weight") * F.col("seconds")).alias("viewed"),
            sum_where(~is_daily & is_viewer(), "weight").alias("reach"),
        )
    )
    panel_weights_df = tv.panel.rows.groupBy(*attributes).agg(
        F.sum("weight").alias("population"),
        sum_where(F.col("research_date") == tv.panel.base_date, "weight").alias("base"),
    )
    population_df = (
        unpivot_attributes(panel_weights_df, attributes)
        .groupBy(*attribute_keys)
        .agg(F.sum("population").alias("population"), F.sum("base").alias("base"))
        .withColumns(
            {
                "all_population": marginal_sum("population", "attribute"),
                "all_base": marginal_sum("base", "attribute"),
            }
        )
    )
    attribute_viewing_df = (
        unpivot_attributes(viewing_df, attributes)
        .groupBy("channel_id", *attribute_keys)
        .agg(F.sum("viewed").alias("viewed"), F.sum("reach").alias("reach"))
    )
    total_viewed = marginal_sum("viewed", "channel_id", "attribute")
    total_reach = marginal_sum("reach", "channel_id", "attribute")
    profile_df = null_safe_join(
        attribute_viewing_df, population_df, attribute_keys
    ).select(
        "channel_id",
        *attribute_keys,
        percent("viewed", F.col("population") * DAY_SECONDS).alias("rtg_per"),
        percent("viewed", marginal_sum("viewed", *attribute_keys)).alias("share_per"),
        percent("viewed", total_viewed).alias("sat_per"),
        affinity_index("viewed", "population", total_viewed, "all_population").alias(
            "affinity"
        ),
        percent("reach", total_reach).alias("sat_reach_per"),
        affinity_index("reach", total_reach, "base", "all_base").alias(
            "affinity_reach"
        ),
    )
    return tv.selected(profile_df.where(F.col("rtg_per") > 0))


@published
def tv_region_month_reach(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: TvScope = TvScope(),
    audience: Predicate = None,
    min_sample: int = MIN_SAMPLE,
) -> DataFrame:
    """Compute cumulative reach by month, region and channel, using each month's base day and masking small samples."""
    request = TimebandRequest(
        ["sample_n", "reach_000", "reach_per"],
        ["research_month", "region", "channel_id"],
        base=audience,
    )
    reach_df = build_timeband_report(
        open_television(spark, data_dir, scope), request
    ).where(F.col("sample_n") > 0)
    return mask_small_cells(reach_df, ["reach_000", "reach_per"], min_sample)


@published
def tv_conditional_reach(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: TvScope = TvScope(),
    audience: Predicate = None,
    bands: Mapping[str, ReachCondition] = VIEWING_BANDS,
) -> DataFrame:
    """Compute daily channel reach per duration band, for both total viewing time and the longest consecutive run."""
    tv = open_television(spark, data_dir, scope)
    duration_aggs = {"NONCONSECUTIVE": F.sum(length()), "CONSECUTIVE": F.max(length())}
    person_days_df = (
        tv.only_selected()
        .spans(as_runs=True)
        .groupBy(*PERSON_DAY_KEYS, "channel_id")
        .agg(*[agg_expr.alias(name) for name, agg_expr in duration_aggs.items()])
    )
    audience_df = checked_where(tv.panel.attach(person_days_df), audience)
    viewing_df = unpivot_report(
        audience_df, list(duration_aggs), "viewing_type", "seconds"
    )
    durations_df = viewing_df.withColumns(
        {"longest": F.col("seconds"), "available": F.lit(DAY_SECONDS)}
    )
    group_keys = ["research_date", "channel_id", "viewing_type", "band"]
    return (
        explode_group_labels(
            durations_df, "band", {name: band.met() for name, band in bands.items()}
        )
        .groupBy(*group_keys)
        .agg(F.count("*").alias("sample_n"), F.sum("weight").alias("reach"))
        .join(tv.panel.daily_population({"population": audience}), "research_date")
        .select(
            *group_keys,
            "sample_n",
            to_thousands("reach").alias("reach_000"),
            percent("reach", "population").alias("reach_per"),
        )
    )


@published
def tv_duplication(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: TvScope = TvScope(),
    audience: Predicate = None,
    side_a: OverlapAxis = OverlapAxis((TimeWindow("14:00", "18:00"),)),
    side_b: OverlapAxis = OverlapAxis(PRIME_TIME),
) -> Report:
    """Compute audience overlap for each channel pair, by default between afternoon and prime-time viewing."""
    return _build_overlap_matrix(
        open_television(spark, data_dir, scope),
        TvOverlapRequest(side_a, side_b, audience),
    )


@published
def tv_nbd_duplication(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: TvScope = TvScope(),
    audience: Predicate = None,
    side_a: OverlapAxis = OverlapAxis((TimeWindow("14:00", "18:00"),)),
    side_b: OverlapAxis = OverlapAxis(PRIME_TIME),
    base_date: Day | None = None,
) -> Report:
    """Compute audience overlap corrected for panel turnover, consistent with each channel's NBD-corrected reach.

    The overlap is symmetric in ``side_a`` and ``side_b``, and equals the observed overlap on a stable panel.
    """
    tv = open_television(
        spark, data_dir, replace(scope, base_date=base_date or scope.base_date)
    )
    return _build_overlap_matrix(
        tv, TvOverlapRequest(side_a, side_b, audience, corrected=True)
    )


@publishable
def tv_viewing_runs(
    spark: SparkSession, data_dir: str, *, scope: TvScope = TvScope()
) -> DataFrame:
    """Merge raw meter sessions into uninterrupted runs of one channel, counting the distinct sessions in each."""
    tv = open_television(spark, data_dir, scope)
    group_keys = [*PERSON_DAY_KEYS, "channel_id"]
    sessions_df = tv.selected(tv.sessions).where(F.col("channel_id").isNotNull())
    deduplicated_df = keep_longest_per_start(
        sessions_df, group_keys, F.count_distinct("end_s").alias("sessions")
    )
    return merge_runs(deduplicated_df, group_keys, F.sum("sessions").alias("sessions"))


def _build_overlap_matrix(tv: Television, request: TvOverlapRequest) -> Report:
    def build_sheets(stored_df: DataFrame) -> dict[str, Sheet]:
        labelled_df = stored_df.withColumn(
            "b", F.concat_ws(" ", *request.b.labels("b"))
        )
        return {
            "matrix": WideSheet(
                labelled_df, list(request.a.labels("a")), ["b"], request.statistics
            )
        }

    return Report(build_tv_overlap_report(tv, request), build_sheets)
