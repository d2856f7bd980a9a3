"""Report folders: the typed result, the conditions it was asked under, and sheets for reading."""

import dataclasses
import functools
import inspect
import json
import logging
from collections.abc import Callable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from panelwright.errors import RequestError
from panelwright.registry import job
from panelwright.sources.delimited import TextFormat
from panelwright.sources.storage import (
    StoragePath,
    resolve_job_folder,
    run_concurrently,
)
from panelwright.sources.wide_sheet import WideSheet

log = logging.getLogger(__name__)

Sheet = DataFrame | WideSheet
Layout = Callable[[DataFrame], Mapping[str, Sheet]]


@dataclasses.dataclass(frozen=True)
class Report:
    """A ``table`` in long form, and a ``layout`` that turns it into named sheets.

    If the table also has rows or columns that only the sheets need, ``result`` picks what the job returns.
    ``when_empty`` is a warning for a table without rows, and ``afterwards`` runs once all is written.
    """

    table: DataFrame
    layout: Layout | None = None
    result: Callable[[DataFrame], DataFrame] = lambda table: table
    when_empty: str | None = None
    text_format: TextFormat = TextFormat()
    afterwards: Callable[[], None] = lambda: None


ReportBuilder = Callable[..., DataFrame | Report]


def format_conditions(conditions: object, indent: int | None = 2) -> str:
    """Options as JSON, in the form that the command line takes them in."""

    def plain(value: object) -> object:
        return vars(value) if dataclasses.is_dataclass(value) else str(value)

    return json.dumps(conditions, default=plain, ensure_ascii=False, indent=indent)


def build_conditions_table(
    spark: SparkSession, conditions: Mapping[str, object]
) -> DataFrame:
    values = [format_conditions(value, indent=None) for value in conditions.values()]
    return spark.createDataFrame(
        pa.table({"condition": list(conditions), "value": values})
    ).coalesce(1)


def write_conditions(folder: StoragePath, conditions: Mapping[str, object]) -> None:
    (folder / "conditions.json").write_text(format_conditions(conditions) + "\n")


def write_report(
    report: Report, folder: StoragePath, conditions: Mapping[str, object]
) -> DataFrame:
    """Write ``table/`` (Parquet), ``sheets/<name>/`` (CSV) and, last, ``conditions.json``.

    The sheets and the returned result are read from the stored table, so nothing is computed twice.
    """
    location = str(folder / "table")
    report.table.write.parquet(location)
    stored = folder.spark.read.schema(report.table.schema).parquet(location)
    if report.when_empty and stored.isEmpty():
        log.warning(report.when_empty)
    if report.layout:
        sheets = {
            folder / "sheets" / name: sheet
            for name, sheet in report.layout(stored).items()
        }
        run_concurrently(
            folder.spark,
            lambda path: _write_sheet(sheets[path], path, report.text_format),
            sheets,
        )
    write_conditions(folder, conditions)
    log.info("report written to %s", folder)
    report.afterwards()
    return report.result(stored)


def published(build: ReportBuilder) -> Callable[..., DataFrame]:
    """Turn a function that builds a report into a job that also writes it.

    The job takes one more keyword, ``output``: a folder that holds no report yet, by default a new
    one under ``spark.checkpoint.dir``. The arguments are recorded as the report's conditions.
    ``job.plan(...)`` gives the same result as a lazy DataFrame without writing a report.
    """
    return _make_report_job(build, always_write=True)


def publishable(build: ReportBuilder) -> Callable[..., DataFrame]:
    """Like :func:`published`, for results that mostly feed further work: only an ``output`` gets them written."""
    return _make_report_job(build, always_write=False)


def _write_sheet(sheet: Sheet, folder: StoragePath, text: TextFormat) -> None:
    if isinstance(sheet, WideSheet):
        sheet.write(folder, text)
    else:
        text.write(sheet, str(folder))


def _make_report_job(
    build: ReportBuilder, always_write: bool
) -> Callable[..., DataFrame]:
    signature = inspect.signature(build)

    def report_of(
        spark: SparkSession, data_dir: str, options: Mapping[str, object]
    ) -> Report:
        built = build(spark, data_dir, **options)
        return built if isinstance(built, Report) else Report(built)

    def plan(spark: SparkSession, data_dir: str, **options: object) -> DataFrame:
        report = report_of(spark, data_dir, options)
        return report.result(report.table)

    @functools.wraps(build)
    def run(
        spark: SparkSession,
        data_dir: str,
        *,
        output: str | None = None,
        **options: object,
    ) -> DataFrame:
        if output is None and not always_write:
            return plan(spark, data_dir, **options)
        folder = resolve_job_folder(spark, output, build.__name__)
        if (folder / "table").exists():
            raise RequestError(
                f"{folder} already holds a report, and reports are never overwritten"
            )
        conditions = {
            "job": build.__name__,
            "data_dir": data_dir,
            **(build.__kwdefaults__ or {}),
            **options,
        }
        return write_report(report_of(spark, data_dir, options), folder, conditions)

    output_option = inspect.Parameter(
        "output", inspect.Parameter.KEYWORD_ONLY, default=None, annotation=str | None
    )
    run.__signature__ = signature.replace(
        parameters=[*signature.parameters.values(), output_option],
        return_annotation=DataFrame,
    )
    run.plan = plan
    return job(run)
