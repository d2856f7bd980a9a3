"""Cumulative reach and frequency of breaks, campaigns and programmes."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.functions.bands import band_columns, band_struct_array
from panelwright.functions.dates import Day
from panelwright.functions.labels import to_map_column
from panelwright.functions.numbers import zero_if_null, percent, to_thousands
from panelwright.functions.predicates import NamedPredicates, Predicate, all_of
from panelwright.operators.filters import checked_where, repeat_per_label
from panelwright.operators.panel import ADULTS, WOMEN, age_between
from panelwright.operators.reshape import union_by_name, unpivot_report
from panelwright.operators.tv.airing_log import AiringFilter, AiringLog
from panelwright.operators.tv.airing_request import AiringRequest
from panelwright.operators.tv.airings import build_airing_report
from panelwright.operators.tv.exposure import Extent, contacts
from panelwright.operators.tv.viewing import PLATFORM_FILTERS, PLAYBACK_FILTERS, TvScope
from panelwright.plans.inputs import TV_TABLES, compute_input_version, open_airings
from panelwright.plans.tv.airings.spots import REAL_SPOTS_FILTER
from panelwright.sources.progress import run_steps
from panelwright.sources.reports import publishable, published
from panelwright.sources.storage import resolve_job_folder

CONTACT_BANDS = ("1+", "3+", "5+", "1-3", "4-7", "8-20")
CAMPAIGN_AUDIENCES = {
    "ALL": None,
    "A14_59": age_between(14, 59),
    "W25_59": f"{WOMEN} AND {age_between(25, 59)}",
}
BREAK_AUDIENCES = {"ALL": None, "ADULTS": ADULTS}
DELAY_FILTERS = {
    name: PLAYBACK_FILTERS[name] for name in ("SAME_DAY", "DAYS_2_7", "CONSOLIDATED")
}


@published
def tv_break_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: TvScope = TvScope(),
    breaks: Predicate = None,
    audiences: NamedPredicates = BREAK_AUDIENCES,
) -> DataFrame:
    """Aggregate breaks by channel and distribution type: count, rating points, contacts and cumulative reach."""
    request = AiringRequest(
        "break",
        ["quantity", "rtg_per_sum", "reach_000_sum", "reach_000_avg", "cum_reach_000"],
        ["channel_id", "distribution"],
        grouped=True,
        filters=AiringFilter(breaks=breaks),
        audiences=audiences,
    )
    totals = build_airing_report(open_airings(spark, data_dir, scope), request).fillna(
        0.0, ["rtg_per_sum"]
    )
    return totals.withColumnsRenamed(
        {"reach_000_sum": "ots_000", "reach_000_avg": "av_reach_000"}
    )


@published
def tv_break_reach_curve(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: TvScope = TvScope(),
    breaks: Predicate = "break_content = 'C' AND distribution = 'N'",
    audience: Predicate = age_between(10, 45),
) -> DataFrame:
    """Compute each break's rating and the cumulative reach after each break, across all channels."""
    statistics = ["step", "rtg_per", "cum_reach_000", "cum_reach_per"]
    request = AiringRequest(
        "break", statistics, filters=AiringFilter(breaks=breaks), base=audience
    )
    return build_airing_report(open_airings(spark, data_dir, scope), request)


@published
def tv_campaign_frequency(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: TvScope = TvScope(),
    filters: AiringFilter = REAL_SPOTS_FILTER,
    audiences: NamedPredicates = CAMPAIGN_AUDIENCES,
    bands: Sequence[str] = CONTACT_BANDS,
    base_date: Day | None = None,
) -> DataFrame:
    """Compute each advertiser's cumulative reach per frequency band, using the base-day panel."""
    airing_log = open_airings(
        spark, data_dir, replace(scope, base_date=base_date or scope.base_date)
    )
    templates = {
        "reach_000": "reach_{}_000",
        "reach_per": "reach_{}_per",
        "frequency": "frequency_{}",
    }
    campaigns = _build_campaign_report(
        airing_log,
        filters,
        band_columns(templates, bands),
        bands=bands,
        audiences=audiences,
    )
    return campaigns.select(
        "advertiser", "audience", F.inline(band_struct_array(templates, bands))
    )


@publishable
def tv_frequency_curve(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: TvScope = TvScope(),
    filters: AiringFilter = REAL_SPOTS_FILTER,
    audience: Predicate = None,
    bands: Sequence[str] = ("1+", "3+", "4-7"),
) -> DataFrame:
    """Compute each advertiser's cumulative reach per frequency band and average frequency after each spot."""
    statistics = [
        "step",
        *band_columns({"reach_000": "reach_{}_000"}, bands),
        "frequency",
    ]
    request = AiringRequest(
        "spot",
        statistics,
        ["advertiser"],
        filters=filters,
        base=audience,
        bands=bands,
        campaign=["advertiser"],
    )
    curves = build_airing_report(open_airings(spark, data_dir, scope), request)
    return curves.dropna(subset="advertiser").select(
        "advertiser", "airing_id", *statistics
    )


@publishable
def tv_nbd_reach(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: TvScope = TvScope(),
    filters: AiringFilter = REAL_SPOTS_FILTER,
    audience: Predicate = None,
) -> DataFrame:
    """Correct each advertiser's cumulative reach for panel turnover with a negative binomial model."""
    renames = {
        "cum_reach_per": "raw_reach_per",
        "nbd_grp": "grp",
        "nbd_shape": "shape_k",
    }
    campaigns = _build_campaign_report(
        open_airings(spark, data_dir, scope),
        filters,
        [*renames, "nbd_reach_per"],
        base=audience,
    )
    return campaigns.where(F.col("cum_reach_per") > 0).withColumnsRenamed(renames)


@published
def tv_nbd_reach_curve(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: TvScope = TvScope(),
    kind: str = "spot",
    filters: AiringFilter | None = None,
    audience: Predicate = None,
    bands: Sequence[str] = ("3+",),
    base_date: Day | None = None,
) -> DataFrame:
    """Compute the cumulative reach after each airing, corrected for panel turnover.

    The ``fitted_`` metrics come from a negative binomial fit at each step. ``reach_per`` is the closest
    non-decreasing curve that ends at the campaign's corrected reach. If ``kind`` is ``spot``, there is one
    curve per advertiser and ``filters`` defaults to ``REAL_SPOTS_FILTER``. If it is ``break`` or
    ``program``, there is a single curve over all airings that match the filters.
    """
    keys = ["advertiser"] if kind == "spot" else []
    metrics = [
        "fitted_per",
        *band_columns({"fitted": "fitted_{}_per"}, bands),
        "reach_per",
    ]
    renames = {f"nbd_{name}": name for name in metrics}
    filters = filters or (REAL_SPOTS_FILTER if keys else AiringFilter())
    request = AiringRequest(
        kind,
        ["step", *renames],
        keys,
        filters=filters,
        base=audience,
        bands=bands,
        campaign=keys,
    )
    airing_log = open_airings(
        spark, data_dir, replace(scope, base_date=base_date or scope.base_date)
    )
    curves = build_airing_report(airing_log, request).withColumnsRenamed(renames)
    return curves.dropna(subset=[*keys, "airing_id"]).select(
        *keys, "airing_id", "step", *metrics
    )


@publishable
def tv_nbd_frequency_model(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: TvScope = TvScope(),
    filters: AiringFilter = REAL_SPOTS_FILTER,
    audience: Predicate = None,
    bands: Sequence[str] = CONTACT_BANDS,
) -> DataFrame:
    """Fit each advertiser's contact distribution and return the corrected reach per frequency band."""
    templates = {"reach_per": "nbd_reach_{}_per"}
    statistics = ["cum_reach_per", "nbd_shape", *band_columns(templates, bands)]
    model_name = F.when(F.col("nbd_shape").isNotNull(), "nbd").otherwise("poisson")
    return (
        _build_campaign_report(
            open_airings(spark, data_dir, scope),
            filters,
            statistics,
            bands=bands,
            base=audience,
        )
        .where(F.col("cum_reach_per") > 0)
        .select(
            "advertiser",
            model_name.alias("model_name"),
            F.inline(band_struct_array(templates, bands)),
        )
        .select("advertiser", "band", "model_name", "reach_per")
    )


@published
def tv_platform_playback_reach(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: TvScope = TvScope(),
    programs: Predicate = "genre = 'SPORT'",
    audience: Predicate = None,
    platforms: NamedPredicates = PLATFORM_FILTERS,
    playbacks: NamedPredicates = DELAY_FILTERS,
    progress: str | None = None,
    scenarios_per_pass: int = 8,
) -> DataFrame:
    """Compute the cumulative reach of programmes (default: sports) per platform and playback delay.

    Each batch of scenarios is checkpointed to ``progress``. Rerun with the same folder to compute only the
    missing scenarios.
    """
    airing_log = open_airings(spark, data_dir, scope)
    airings = airing_log.select("program", AiringFilter(programs))
    base = checked_where(airing_log.tv.panel.base(), audience)
    scenarios = {
        f"{platform}/{playback}": [platform, playback]
        for platform in platforms
        for playback in playbacks
    }
    filters = {
        name: [platforms[platform], playbacks[playback]]
        for name, (platform, playback) in scenarios.items()
    }
    tv = Extent.of(airings).narrow(airing_log.tv)

    def compute_reach(batch: list[str]) -> DataFrame:
        spans = tv.panel.present(
            tv.spans(
                contexts={"step": {name: all_of(*filters[name]) for name in batch}}
            )
        )
        viewers = (
            contacts(spans, airings, by=["step"]).select("resp_id", "step").distinct()
        )
        reach = (
            viewers.join(base, "resp_id")
            .groupBy("step")
            .agg(F.sum("weight").alias("reach"))
        )
        population = repeat_per_label(
            base.agg(F.sum("weight").alias("population")), "step", batch
        )
        return population.join(reach, "step", "left")

    shared_params = {
        "data_dir": data_dir,
        "scope": scope,
        "programs": programs,
        "audience": audience,
    }
    shared_params["tables"] = progress and compute_input_version(
        spark, data_dir, TV_TABLES
    )
    steps = {name: {**shared_params, "sessions": filters[name]} for name in scenarios}
    results = union_by_name(
        run_steps(
            resolve_job_folder(spark, progress, "scenarios"),
            steps,
            compute_reach,
            scenarios_per_pass,
        )
    )
    labels = to_map_column(scenarios)[F.col("step")]
    scenario_reach = results.select(
        labels[0].alias("platform_set"),
        labels[1].alias("playback_set"),
        to_thousands(zero_if_null("reach")).alias("reach_000"),
        zero_if_null(percent("reach", "population")).alias("reach_per"),
    )
    return unpivot_report(
        scenario_reach, ["reach_000", "reach_per"], "statistic", "figure"
    )


def _build_campaign_report(
    airing_log: AiringLog,
    filters: AiringFilter,
    statistics: Sequence[str],
    **options: object,
) -> DataFrame:
    """Aggregate spots by advertiser, counting each spot once for every advertiser it lists."""
    request = AiringRequest(
        "spot", statistics, ["advertiser"], grouped=True, filters=filters, **options
    )
    return build_airing_report(airing_log, request).dropna(subset="advertiser")
