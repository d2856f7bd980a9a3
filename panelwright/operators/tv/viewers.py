"""Segment panelists by their viewing into viewers, non-viewers and light-to-heavy tiers."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwright.errors import RequestError, require_known
from panelwright.functions.predicates import Predicate
from panelwright.operators.ordering import with_running_totals
from panelwright.operators.tv.airing_log import AiringFilter, AiringLog
from panelwright.operators.tv.exposure import Extent, exposures
from panelwright.operators.tv.intervals import WHOLE_DAY, Daypart, length
from panelwright.operators.tv.timebands import ReachCondition

SELECTION_MODES = ("viewers", "non_viewers", "tiers_by_count", "tiers_by_duration")


@dataclass(frozen=True)
class ViewerRequest:
    """Parameters for selecting panelists in ``base`` by their viewing of the in-scope channels during ``time_band``.

    If ``airing_kind`` is set, only viewing of the airings that match ``filters`` counts. Viewers are the
    panelists who meet ``condition``. The tier modes split them into ``tiers`` groups, 1 being the lightest.
    """

    selection: str = "viewers"
    base: Predicate = None
    time_band: Daypart = WHOLE_DAY
    airing_kind: str | None = None
    filters: AiringFilter = AiringFilter()
    condition: ReachCondition = ReachCondition()
    tiers: int = 3

    def __post_init__(self) -> None:
        require_known("selection", [self.selection], SELECTION_MODES)
        if self.condition.unit != "minutes":
            raise RequestError("viewers are selected by minutes")


def select_viewers(airing_log: AiringLog, request: ViewerRequest) -> DataFrame:
    """Return one row per selected panelist, with their ``viewed_s`` and ``tier``."""
    airings = (
        airing_log.select(request.airing_kind, request.filters)
        if request.airing_kind
        else None
    )
    tv = (
        airing_log.tv.only_selected()
        if airings is None
        else Extent.of(airings).narrow(airing_log.tv)
    )
    panel = tv.panel.where(request.base)
    spans = tv.spans(
        dayparts={"": request.time_band}, as_runs=request.condition.consecutive
    )
    viewing = panel.present(spans)
    if airings is not None:
        viewing = exposures(viewing, airings)
    else:
        viewing = viewing.withColumns({"seconds": length(), "longest": length()})
    totals = viewing.groupBy("resp_id").agg(
        F.sum("seconds").alias("seconds"), F.max("longest").alias("longest")
    )

    if request.selection == "non_viewers":
        all_panelists = (
            panel.rows.select("resp_id")
            .distinct()
            .join(totals, "resp_id", "left")
            .fillna(0)
        )
        panelists = all_panelists.where(~request.condition.met())
    else:
        panelists = totals.where(request.condition.met())
    if request.selection == "tiers_by_count":
        panelists = tiers_by_count(panelists, request.tiers)
    elif request.selection == "tiers_by_duration":
        panelists = tiers_by_duration(panelists, request.tiers)
    else:
        panelists = panelists.withColumn("tier", F.lit(1))
    return panelists.select("resp_id", F.col("seconds").alias("viewed_s"), "tier")


def tiers_by_count(
    viewers: DataFrame, num_tiers: int, per: Sequence[str] = ()
) -> DataFrame:
    """Split viewers, ordered by ``seconds``, into equal-sized tiers. Any remainder goes to the lower tiers."""
    _validate_tier_count(num_tiers)
    ranked = with_running_totals(viewers, ["seconds", "resp_id"], {"rank": 1}, per=per)
    size = f"(rank_total div {num_tiers})"
    remainder = f"(rank_total % {num_tiers})"
    tier = f"if(rank <= {remainder} * ({size} + 1), (rank - 1) div ({size} + 1), (rank - 1 - {remainder}) div {size})"
    return ranked.withColumn("tier", F.expr(f"int({tier}) + 1")).drop(
        "rank", "rank_total"
    )


def tiers_by_duration(
    viewers: DataFrame, num_tiers: int, per: Sequence[str] = ()
) -> DataFrame:
    """Split viewers, ordered by ``seconds``, into tiers that each account for an equal share of total viewing."""
    _validate_tier_count(num_tiers)
    cumulative = with_running_totals(
        viewers, ["seconds", "resp_id"], {"running_s": "seconds"}, per=per
    )
    tier = F.expr(f"int(({num_tiers} * running_s - 1) div running_s_total) + 1")
    return cumulative.withColumn("tier", tier).drop("running_s_total")


def _validate_tier_count(num_tiers: int) -> None:
    if num_tiers < 1:
        raise RequestError("there must be at least one tier")
