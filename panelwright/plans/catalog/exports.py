"""Spreadsheet export jobs. Each returns the exported data as read back from its output files."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.errors import RequestError, require_known
from panelwright.functions.clock import (
    seconds_to_hhmmss,
    format_clock,
    to_local_timestamp,
)
from panelwright.functions.dates import calendar_field
from panelwright.functions.predicates import Predicate
from panelwright.operators.filters import checked_where
from panelwright.operators.tv.airing_log import (
    PRODUCT_ATTRIBUTES,
    REAL_SPOTS,
    AiringFilter,
)
from panelwright.operators.tv.viewing import TvScope
from panelwright.plans.inputs import open_airings
from panelwright.registry import job
from panelwright.sources.delimited import ROWS_PER_FILE, TextFormat
from panelwright.sources.reports import build_conditions_table, write_conditions
from panelwright.sources.storage import StoragePath, resolve_job_folder, staged
from panelwright.sources.tables import read_table
from panelwright.sources.wide_sheet import MAX_HEADINGS, WideSheet


@job
def ad_catalog_export(
    spark: SparkSession,
    data_dir: str,
    *,
    ads: Predicate = None,
    separator: str = ",",
    encoding: str = "UTF-16",
    rows_per_file: int = ROWS_PER_FILE,
    output: str | None = None,
) -> DataFrame:
    """Export the ad catalogue as delimited text, casting ids to strings to avoid precision loss."""
    catalog = checked_where(
        read_table(spark, data_dir, "media_catalog").where("kind = 'ad'"), ads
    )
    ads_df = catalog.selectExpr(
        "string(object_id) AS ad_id",
        "agency",
        "brand",
        "campaign",
        "object_name AS ad_name",
    )
    output_dir = resolve_job_folder(spark, output, "ad_catalog_export")
    text_format = TextFormat(separator, encoding, rows_per_file)
    text_format.write(ads_df, str(output_dir / "ads"))
    write_conditions(
        output_dir, {"data_dir": data_dir, "ads": ads, "format": text_format}
    )
    return text_format.read(spark, str(output_dir / "ads"), ads_df.schema)


@job
def tv_schedule_export(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: TvScope = TvScope(),
    text_format: TextFormat = TextFormat("\t"),
    output: str | None = None,
) -> DataFrame:
    """Export the airing log with day-first dates and broadcast-day times, plus a table of the export conditions."""
    airing_log = open_airings(spark, data_dir, scope)
    titles = airing_log.airings.selectExpr(
        "airing_id AS title_source", "title AS program_title"
    )
    title = F.expr(
        "CASE WHEN kind = 'program' THEN title WHEN program_airing_id IS NOT NULL THEN program_title END"
    )
    # Airings without a programme join on their own id, which avoids skew on a null join key.
    airings = airing_log.airings.withColumn(
        "title_source", F.coalesce("program_airing_id", "airing_id")
    )
    schedule = airing_log.tv.described(
        airings.join(titles, "title_source", "left")
    ).select(
        "airing_id",
        "channel",
        "kind",
        title.alias("title"),
        F.date_format("research_date", "dd.MM.yyyy").alias("date_text"),
        format_clock("start_s").alias("start_text"),
        format_clock("end_s").alias("end_text"),
        seconds_to_hhmmss("start_s").alias("start_hhmmss"),
        to_local_timestamp("research_date", "start_s").alias("start_ts"),
        calendar_field("weekday"),
    )
    output_dir = resolve_job_folder(spark, output, "tv_schedule_export")
    text_format.write(schedule, str(output_dir / "schedule"))
    conditions = {"data_dir": data_dir, **vars(scope), **vars(text_format)}
    text_format.write(
        build_conditions_table(spark, conditions), str(output_dir / "conditions")
    )
    return text_format.read(spark, str(output_dir / "schedule"), schedule.schema)


@job
def tv_placement_sheet(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: TvScope = TvScope(),
    filters: AiringFilter = AiringFilter(spots=REAL_SPOTS),
    lines: Sequence[str] = ("category", "advertiser", "brand", "model"),
    text_format: TextFormat = TextFormat("\t"),
    output: str | None = None,
) -> DataFrame:
    """Export each product's airtime in seconds as one sheet, with a column per date, hour and channel that has a spot.

    A spot's full duration counts once in each row that matches one of its products. Empty names are treated as null.
    """
    require_known("product attribute", lines, PRODUCT_ATTRIBUTES)
    spots = open_airings(spark, data_dir, scope).select(
        "spot", replace(filters, products=None)
    )
    products = checked_where(
        spots.select("*", F.inline(F.array_compact("products"))), filters.products
    )
    name_exprs = {name: F.nullif(name, F.lit("")) for name in lines}
    hour = F.format_string("%02dh", F.floor(F.col("start_s") / 3600))
    pivot_keys = ["research_date", "hour", "channel_id"]
    placements = (
        products.withColumns({**name_exprs, "hour": hour})
        .select(*lines, *pivot_keys, "airing_id", "duration_s")
        .distinct()
    )
    airtime = staged(
        placements.groupBy(*lines, *pivot_keys).agg(
            F.sum("duration_s").alias("duration_s")
        )
    )

    sheet = WideSheet(
        airtime, lines, pivot_keys, ["duration_s"], columns=len(lines) + MAX_HEADINGS
    )
    conditions = {"data_dir": data_dir, **vars(scope), **vars(filters)}
    cells = export_wide_sheet(
        sheet,
        resolve_job_folder(spark, output, "tv_placement_sheet"),
        text_format,
        conditions,
    )
    return cells.select(
        *lines, "heading", "place", F.col("value").cast("bigint").alias("duration_s")
    )


@job
def wide_sheet_export(
    spark: SparkSession,
    report: str,
    *,
    lines: Sequence[str] = (),
    headings: Sequence[str] = (),
    values: Sequence[str] = (),
    fill: str | float | None = None,
    columns: int | None = None,
    text_format: TextFormat = TextFormat(),
    output: str | None = None,
) -> DataFrame:
    """Pivot a long-format Parquet table, such as a report's ``table`` folder, and export it in wide format.

    The output has a row per value of ``lines``, and a column per value of ``headings`` for each of ``values``.
    It is written as a single sheet unless ``columns`` sets a maximum width, beyond which it is split across sheets.
    """
    max_columns = columns or len(lines) + MAX_HEADINGS * len(values)
    sheet = WideSheet(
        spark.read.parquet(report),
        lines,
        headings,
        values,
        fill=fill,
        columns=max_columns,
    )
    if (
        duplicate := sheet.report.groupBy(*lines, *headings)
        .agg(F.count("*").alias("_rows"))
        .where("_rows > 1")
        .first()
    ):
        raise RequestError(
            f"the report has several rows for the cell {duplicate[:-1]}; name more line or heading keys"
        )
    return export_wide_sheet(
        sheet,
        resolve_job_folder(spark, output, "wide_sheet_export"),
        text_format,
        {"report": report},
    )


def export_wide_sheet(
    sheet: WideSheet,
    output_dir: StoragePath,
    text_format: TextFormat,
    conditions: Mapping[str, object],
) -> DataFrame:
    """Write ``sheet/`` and the ``conditions/`` table, and return the non-empty cells read back from the files."""
    sheet.write(output_dir / "sheet", text_format)
    layout = {
        "lines": sheet.rows,
        "headings": sheet.heading_keys,
        "values": sheet.measures,
        "fill": sheet.fill,
    }
    text_format.write(
        build_conditions_table(
            output_dir.spark, {**conditions, **layout, **vars(text_format)}
        ),
        str(output_dir / "conditions"),
    )
    return sheet.read(output_dir / "sheet", text_format)
