"""Distribution of session duration and depth for each web resource."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.functions.bands import band_label
from panelwright.functions.dates import DateFilter
from panelwright.functions.numbers import (
    marginal_sum,
    zero_if_null,
    percent,
    to_thousands,
)
from panelwright.operators.bounds import prevent_broadcast
from panelwright.operators.online.contacts import MIN_AGE, WebScope
from panelwright.operators.panel import PERSON_DAY_KEYS, Panel
from panelwright.plans.inputs import open_table, open_web
from panelwright.sources.part_table import PartTable
from panelwright.sources.reports import published
from panelwright.sources.session_store import (
    MAX_DELAY_DAYS,
    sessionize_batch,
    get_sessions_table,
    filter_on_time_views,
)
from panelwright.sources.storage import resolve_job_folder

_CELL_KEYS = ["resource_name", "length_band", "depth_band"]


@published
def web_session_lengths(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    days: DateFilter = DateFilter(),
    length_bands: Sequence[str] = ("0", "1-29", "30-59", "60-299", "300-1799", "1800+"),
    depth_bands: Sequence[str] = ("1", "2-4", "5-10", "11+"),
    max_delay_days: int = MAX_DELAY_DAYS,
) -> DataFrame:
    """Aggregate each resource's sessions into bands by duration (seconds) and depth (number of contacts).

    ``target`` is the folder of the table written by ``web_sessions_stream``. The report reads only that table and
    the panel; if the table does not exist, it is first backfilled from the contacts. Sessions outside all bands are
    omitted from the output but included in their resource's percentage denominator. Sessions of respondents with
    no weight for that day count toward unweighted metrics only.
    """
    bands = {
        "length_band": band_label("duration_s", length_bands),
        "depth_band": band_label("contacts", depth_bands),
    }
    table = get_sessions_table(resolve_job_folder(spark, target, "web-sessions"))
    if not PartTable.exists_in(table.root):
        contacts, catalog = (
            open_table(spark, data_dir, name)
            for name in ("web_contact", "media_catalog")
        )
        views = filter_on_time_views(contacts, catalog, max_delay_days)
        table.replace(
            sessionize_batch(views, open_web(spark, data_dir, WebScope())),
            filled_at_once=True,
        )

    panel = Panel(open_table(spark, data_dir, "panel_day"), days, f"age >= {MIN_AGE}")
    sessions = table.read(
        F.col("research_date").isin(panel.dates) if days.day_types else days.cover()
    )
    cells = (
        sessions.withColumns(bands)
        .join(
            prevent_broadcast(panel.rows.select(*PERSON_DAY_KEYS, "weight")),
            PERSON_DAY_KEYS,
            "left",
        )
        .groupBy(*_CELL_KEYS)
        .agg(
            F.count("*").alias("sessions"),
            F.avg("duration_s").alias("mean_length_s"),
            F.count_distinct("resp_id").alias("sample_n"),
            to_thousands(zero_if_null(F.sum("weight"))).alias("sessions_000"),
        )
        .withColumn(
            "sessions_per",
            percent("sessions", marginal_sum("sessions", "resource_name")),
        )
        .dropna(subset=_CELL_KEYS)
    )
    return cells.select(
        *_CELL_KEYS,
        "sessions",
        "sessions_per",
        "mean_length_s",
        "sample_n",
        "sessions_000",
    )
