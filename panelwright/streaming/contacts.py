"""Streaming hit counts, reach and sessions from web contacts.

Rows are deduplicated across micro-batches. There is no watermark, because a late row must still count
towards its event date.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.errors import RequestError
from panelwright.functions.numbers import percent, to_thousands
from panelwright.operators.online.contacts import MIN_AGE
from panelwright.operators.panel import Panel
from panelwright.registry import job
from panelwright.sources.part_table import PartTable
from panelwright.sources.session_store import (
    MAX_DELAY_DAYS,
    get_resource_views,
    session_pieces,
    get_sessions_table,
    filter_on_time_views,
    whole_sessions,
)
from panelwright.sources.storage import resolve_job_folder
from panelwright.sources.tables import read_table
from panelwright.streaming.feed import REPLAY_BATCHES, StreamSource
from panelwright.streaming.folding import (
    Journal,
    make_merge_handler,
    make_recompute_handler,
)

SEEN_COLUMNS = "contact_id bigint"
HITS_SCHEMA = (
    "hit_date date, tag_name string, partner string, device string, hits bigint"
)
REACH_SCHEMA = "research_date date, resource_name string, sample_n bigint, reach_000 double, reach_per double"


@job
def counter_hits_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str | None = None,
    target: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Incrementally update daily ad-tag hit counts, handling duplicate and late rows."""
    folder = resolve_job_folder(spark, target, "counter-hits")
    table = PartTable(folder / "hits", HITS_SCHEMA, ["hit_date"])
    group_keys = table.schema.names[:-1]

    def extract_hits(contacts: DataFrame) -> DataFrame:
        date_columns = dict.fromkeys(
            ["research_date", "hit_date"], F.col("ts").cast("date")
        )
        return (
            contacts.where("side = 'ad'")
            .withColumns(date_columns)
            .select("contact_id", "research_date", *group_keys)
        )

    handler = make_merge_handler(
        table,
        Journal(folder / "seen", SEEN_COLUMNS),
        reduce=lambda hits: hits.groupBy(*group_keys).agg(F.count("*").alias("hits")),
        merge=lambda counts: counts.groupBy(*group_keys).agg(
            F.sum("hits").alias("hits")
        ),
    )
    stream = StreamSource(
        "web_contact",
        "received_at",
        ["contact_id", "ts", "side", "tag_name", "partner", "device"],
    )
    stream.run(
        folder, extract_hits, handler, data_dir=data_dir, source=source, batches=batches
    )
    return table.read()


@job
def web_daily_reach_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str | None = None,
    target: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Incrementally update each resource's daily weighted reach. Visitors are deduplicated across batches."""
    folder = resolve_job_folder(spark, target, "daily-reach")
    group_keys = ["research_date", "resource_name"]
    table = PartTable(folder / "reach", REACH_SCHEMA, group_keys)
    journal = Journal(folder / "journal", "resource_name string, resp_id bigint")

    def extract_visits(contacts: DataFrame) -> DataFrame:
        return get_resource_views(
            contacts, read_table(spark, data_dir, "media_catalog")
        ).select(*group_keys, "resp_id")

    def compute_reach(visitors: DataFrame, days: list[date]) -> DataFrame:
        person_days = read_table(spark, data_dir, "panel_day").where(
            F.col("research_date").isin(days)
        )
        panel = Panel(person_days, people=f"age >= {MIN_AGE}")
        return (
            panel.attach(visitors.distinct())
            .groupBy(*group_keys)
            .agg(F.count("*").alias("sample_n"), F.sum("weight").alias("reach"))
            .join(panel.daily_population({"population": None}), "research_date")
            .withColumns(
                {
                    "reach_000": to_thousands("reach"),
                    "reach_per": percent("reach", "population"),
                }
            )
        )

    handler = make_recompute_handler(
        table, journal, lambda batch_df: batch_df.distinct(), compute_reach
    )
    stream = StreamSource(
        "web_contact", "received_at", ["ts", "side", "resp_id", "object_id"]
    )
    stream.run(
        folder,
        extract_visits,
        handler,
        data_dir=data_dir,
        source=source,
        batches=batches,
    )
    return table.read()


@job
def web_sessions_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str | None = None,
    target: str | None = None,
    batches: int = REPLAY_BATCHES,
    max_delay_days: int = MAX_DELAY_DAYS,
) -> DataFrame:
    """Sessionize page views per person and resource. A late view can extend a session or merge two.

    Open sessions are persisted like closed ones, so none waits for a timeout or is lost when the stream stops.
    Views received more than ``max_delay_days`` after their event time are dropped.
    """
    folder = resolve_job_folder(spark, target, "web-sessions")
    table = get_sessions_table(folder)
    if table.facts.get("filled_at_once"):
        raise RequestError(
            f"a batch job filled {table.root}, so a stream cannot tell which views it has counted"
        )

    def extract_views(contacts: DataFrame) -> DataFrame:
        return filter_on_time_views(
            contacts, read_table(spark, data_dir, "media_catalog"), max_delay_days
        )

    stream = StreamSource(
        "web_contact",
        "received_at",
        ["contact_id", "ts", "side", "resp_id", "object_id", "duration_s"],
    )
    handler = make_merge_handler(
        table, Journal(folder / "seen", SEEN_COLUMNS), session_pieces, whole_sessions
    )
    stream.run(
        folder,
        extract_views,
        handler,
        data_dir=data_dir,
        source=source,
        batches=batches,
    )
    return table.read().drop("research_date", "bucket")
