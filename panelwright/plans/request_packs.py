"""Run a pack of named requests with checkpointing, so that an interrupted run can resume."""

from collections import ChainMap
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwright.errors import RequestError
from panelwright.operators.finishing import PostProcessing
from panelwright.operators.reshape import union_with_labels
from panelwright.sources.delimited import TextFormat
from panelwright.sources.progress import run_steps
from panelwright.sources.reports import Report
from panelwright.sources.storage import StoragePath

# Dataclass field metadata marking the request fields that each represent a report type.
KIND_METADATA = {"kind": True}


@dataclass(frozen=True, kw_only=True)
class BaseRequest:
    """A request for exactly one report type, with its post-processing options."""

    finish: PostProcessing = PostProcessing()

    def __post_init__(self) -> None:
        kinds = [
            field.name for field in fields(self) if field.metadata == KIND_METADATA
        ]
        if sum(getattr(self, kind) is not None for kind in kinds) != 1:
            raise RequestError(f"a request needs exactly one of: {', '.join(kinds)}")

    @property
    def statistics(self) -> Sequence[str]:
        reports = [
            getattr(self, field.name)
            for field in fields(self)
            if field.metadata == KIND_METADATA
        ]
        return next(report for report in reports if report is not None).statistics


def run_request_pack(
    requests: Mapping[str, BaseRequest],
    build_result: Callable[[BaseRequest], DataFrame],
    checkpoint_dir: StoragePath,
    inputs: Mapping[str, object],
    text_format: TextFormat,
) -> Report:
    """Union the results, labelled by request name, with a sheet per request. Completed requests are not rerun."""
    invalid_names = [
        name for name in requests if not name.replace("-", "_").isidentifier()
    ]
    if invalid_names or not requests:
        raise RequestError(
            f"requests need names of letters, digits, - and _, not {invalid_names}"
        )

    def run_request(step_names: list[str]) -> DataFrame:
        request = requests[step_names[0]]
        return request.finish.apply(
            build_result(request), request.statistics
        ).withColumn("step", F.lit(step_names[0]))

    steps = {name: {**inputs, "request": request} for name, request in requests.items()}
    results = {
        name: df.drop("step")
        for name, df in zip(requests, run_steps(checkpoint_dir, steps, run_request))
    }
    sheets = ChainMap(
        *[
            request.finish.sheets(name, results[name], request.statistics)
            for name, request in requests.items()
        ]
    )
    return Report(
        union_with_labels("request", results),
        lambda result_df: sheets,
        text_format=text_format,
    )
