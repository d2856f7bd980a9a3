"""Build TV reports from declarative requests."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from panelwright.errors import RequestError
from panelwright.operators.bitmaps import SetExpression
from panelwright.operators.finishing import PostProcessing
from panelwright.operators.panel import ADULTS, WOMEN, age_between
from panelwright.operators.tv.airing_log import AiringLog
from panelwright.operators.tv.airing_request import AiringRequest
from panelwright.operators.tv.airings import build_airing_report
from panelwright.operators.tv.duplication import (
    TvOverlapRequest,
    build_tv_overlap_report,
)
from panelwright.operators.tv.intervals import PRIME_TIME
from panelwright.operators.tv.timebands import TimebandRequest, build_timeband_report
from panelwright.operators.tv.viewing import TvScope
from panelwright.operators.tv.viewing_time import (
    ViewingTimeRequest,
    build_viewing_time_report,
)
from panelwright.plans.inputs import (
    TV_TABLES,
    compute_input_version,
    open_table,
    open_television,
)
from panelwright.plans.request_packs import KIND_METADATA, BaseRequest, run_request_pack
from panelwright.sources.audiences import SavedAudiences
from panelwright.sources.delimited import TextFormat
from panelwright.sources.reports import Report, published
from panelwright.sources.storage import StoragePath, resolve_job_folder


@dataclass(frozen=True, kw_only=True)
class TvRequest(BaseRequest):
    """Request for a single TV report.

    ``saved_audience`` filters the report to the members of a saved audience, or of a set expression over several.
    """

    timebands: TimebandRequest | None = field(default=None, metadata=KIND_METADATA)
    airings: AiringRequest | None = field(default=None, metadata=KIND_METADATA)
    duplication: TvOverlapRequest | None = field(default=None, metadata=KIND_METADATA)
    viewing_time: ViewingTimeRequest | None = field(
        default=None, metadata=KIND_METADATA
    )
    scope: TvScope = TvScope()
    saved_audience: SetExpression | None = None


PRIME_TIME_AMONG_WOMEN = {
    "prime_time_women": TvRequest(
        timebands=TimebandRequest(
            [
                "rtg_per",
                "share_per",
                "affinity",
                "sat_per",
                "av_weekly_reach_per",
                "reach_per",
                "sample_n",
            ],
            ["research_month", "channel_id"],
            base=ADULTS,
            target=f"{WOMEN} AND {age_between(25, 54)}",
            time_band=PRIME_TIME,
        ),
        finish=PostProcessing(
            min_sample=5, order={"research_month": "asc", "rtg_per": "desc"}
        ),
    )
}


@published
def tv_report_request(
    spark: SparkSession,
    data_dir: str,
    *,
    requests: Mapping[str, TvRequest] = PRIME_TIME_AMONG_WOMEN,
    audience_store: str | None = None,
    progress: str | None = None,
    text_format: TextFormat = TextFormat(),
) -> Report:
    """Run named requests for time band, airing, duplication or viewing-time reports, and export a sheet for each.

    Requests are validated on construction. Each result is checkpointed to ``progress`` on completion, so a
    rerun with the same directory computes only results that are missing or whose parameters or inputs have changed.
    """
    if not audience_store and any(
        request.saved_audience for request in requests.values()
    ):
        raise RequestError(
            "a request names a saved audience, so audience_store is needed"
        )

    def build_report(request: TvRequest) -> DataFrame:
        tv = open_television(spark, data_dir, request.scope)
        if request.saved_audience:
            tv = tv.among(
                SavedAudiences(StoragePath(spark, audience_store)).members(
                    request.saved_audience
                )
            )
        if request.timebands:
            return build_timeband_report(tv, request.timebands)
        if request.duplication:
            return build_tv_overlap_report(tv, request.duplication)
        if request.viewing_time:
            return build_viewing_time_report(tv, request.viewing_time)
        return build_airing_report(
            AiringLog(open_table(spark, data_dir, "tv_airing"), tv), request.airings
        )

    input_versions = {
        "data_dir": data_dir,
        "tables": progress and compute_input_version(spark, data_dir, TV_TABLES),
        "audiences": audience_store
        and SavedAudiences(StoragePath(spark, audience_store)).version,
    }
    return run_request_pack(
        requests,
        build_report,
        resolve_job_folder(spark, progress, "tv-requests"),
        input_versions,
        text_format,
    )
