"""Request-driven web, ad and counter reports."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from panelwright.errors import RequestError
from panelwright.operators.finishing import PostProcessing
from panelwright.operators.online.advertising import (
    CounterRequest,
    MonitoringRequest,
    counter_report,
    monitoring_report,
)
from panelwright.operators.online.contacts import WebScope
from panelwright.operators.online.duplication import (
    MediaAndAdsRequest,
    WebOverlapRequest,
    media_and_ads_report,
    web_overlap_report,
)
from panelwright.operators.online.reports import web_report
from panelwright.operators.online.request import WebRequest
from panelwright.plans.inputs import (
    WEB_TABLES,
    compute_input_version,
    open_table,
    open_web,
)
from panelwright.plans.request_packs import KIND_METADATA, BaseRequest, run_request_pack
from panelwright.sources.delimited import TextFormat
from panelwright.sources.reports import Report, published
from panelwright.sources.storage import resolve_job_folder


@dataclass(frozen=True, kw_only=True)
class OnlineRequest(BaseRequest):
    """Request for one online report. ``scope`` applies to panel reports; counter requests define their own filters."""

    audience: WebRequest | None = field(default=None, metadata=KIND_METADATA)
    duplication: WebOverlapRequest | None = field(default=None, metadata=KIND_METADATA)
    media_and_ads: MediaAndAdsRequest | None = field(
        default=None, metadata=KIND_METADATA
    )
    monitoring: MonitoringRequest | None = field(default=None, metadata=KIND_METADATA)
    counter: CounterRequest | None = field(default=None, metadata=KIND_METADATA)
    scope: WebScope | None = None

    def __post_init__(self) -> None:
        super().__post_init__()
        if self.counter and self.scope:
            raise RequestError(
                "a counter request takes its filters itself, not from a scope"
            )


RESOURCES_BY_USE_TYPE = {
    "resources_by_use_type": OnlineRequest(
        audience=WebRequest(
            [
                "reach_000",
                "awr_000",
                "frequency",
                "exclusive_use_reach_000",
                "contacts_5_plus_reach_000",
                "sample_n",
            ],
            ["resource_name", "usetype"],
            scales={"contacts": ["5+"]},
        ),
        finish=PostProcessing(order={"reach_000": "desc"}),
    )
}


@published
def web_report_request(
    spark: SparkSession,
    data_dir: str,
    *,
    requests: Mapping[str, OnlineRequest] = RESOURCES_BY_USE_TYPE,
    progress: str | None = None,
    text_format: TextFormat = TextFormat(),
) -> Report:
    """Run named requests for audience, duplication, monitoring or counter reports, and export a sheet for each.

    Requests are validated against the available attributes and statistics on construction. Results are
    persisted in ``progress``, so a rerun with the same folder recomputes only missing or stale results.
    """

    def build_report(request: OnlineRequest) -> DataFrame:
        if request.counter:
            tables = [
                open_table(spark, data_dir, name)
                for name in ("web_contact", "media_catalog")
            ]
            return counter_report(*tables, request.counter)
        web = open_web(spark, data_dir, request.scope or WebScope())
        if request.audience:
            return web_report(web, request.audience)
        if request.duplication:
            return web_overlap_report(web, request.duplication)
        if request.monitoring:
            return monitoring_report(web, request.monitoring)
        return media_and_ads_report(web, request.media_and_ads)

    inputs = {
        "data_dir": data_dir,
        "tables": progress and compute_input_version(spark, data_dir, WEB_TABLES),
    }
    return run_request_pack(
        requests,
        build_report,
        resolve_job_folder(spark, progress, "web-requests"),
        inputs,
        text_format,
    )
