"""Daily TV ratings, revised incrementally as delayed viewing data arrives."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.functions.clock import DAY_SECONDS
from panelwright.functions.numbers import sum_where, to_thousands
from panelwright.operators.filters import explode_group_labels
from panelwright.operators.panel import PERSON_DAY_KEYS, Panel
from panelwright.operators.tv.intervals import keep_longest_per_start, without_overlaps
from panelwright.operators.tv.viewing import aggregate_daily_seconds, is_viewer
from panelwright.registry import job
from panelwright.sources.part_table import PartTable
from panelwright.sources.storage import resolve_job_folder
from panelwright.sources.tables import read_table
from panelwright.streaming.feed import REPLAY_BATCHES, StreamSource
from panelwright.streaming.folding import Journal, make_recompute_handler

JOURNAL_COLUMNS = (
    "resp_id bigint, channel_id bigint, is_overnight boolean, start_s int, end_s int"
)
RATINGS_SCHEMA = "research_date date, channel_id bigint, rtg_000 double, overnight_rtg_000 double, reach_000 double"

_CHANNEL_DAY = ["research_date", "channel_id"]


@job
def tv_consolidated_ratings_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str | None = None,
    target: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Upsert consolidated daily channel ratings, alongside the overnight rating as of the next day.

    A late session may overlap an earlier one, so every day and channel that a batch affects is recomputed.
    """
    folder = resolve_job_folder(spark, target, "consolidated-ratings")
    journal = Journal(folder / "journal", JOURNAL_COLUMNS)
    ratings = PartTable(folder / "ratings", RATINGS_SCHEMA, _CHANNEL_DAY)

    def extract_sessions(viewing: DataFrame) -> DataFrame:
        is_overnight = F.datediff("received_on", "research_date") <= 1
        return viewing.dropna(subset="channel_id").withColumn(
            "is_overnight", is_overnight
        )

    def deduplicate_sessions(sessions: DataFrame) -> DataFrame:
        return keep_longest_per_start(
            sessions, [*PERSON_DAY_KEYS, "channel_id", "is_overnight"]
        )

    def compute_ratings(sessions: DataFrame, days: list[date]) -> DataFrame:
        person_days = read_table(spark, data_dir, "panel_day").where(
            F.col("research_date").isin(days)
        )
        return daily_ratings(sessions, person_days)

    handler = make_recompute_handler(
        ratings, journal, deduplicate_sessions, compute_ratings
    )
    stream = StreamSource(
        "tv_viewing",
        "received_on",
        [*PERSON_DAY_KEYS, "channel_id", "start_s", "end_s"],
    )
    stream.run(
        folder,
        extract_sessions,
        handler,
        data_dir=data_dir,
        source=source,
        batches=batches,
    )
    return ratings.read()


def daily_ratings(sessions: DataFrame, person_days: DataFrame) -> DataFrame:
    keys = [*PERSON_DAY_KEYS, "channel_id", "overnight_only"]
    labeled_df = explode_group_labels(
        sessions.repartition(*PERSON_DAY_KEYS),
        "overnight_only",
        {False: None, True: "is_overnight"},
    )
    overnight_only = F.col("overnight_only")
    weighted_seconds = F.col("weight") * F.col("seconds")
    return (
        Panel(person_days)
        .attach(aggregate_daily_seconds(without_overlaps(labeled_df, keys), *keys[2:]))
        .groupBy(*_CHANNEL_DAY)
        .agg(
            to_thousands(
                sum_where(~overnight_only, weighted_seconds) / DAY_SECONDS
            ).alias("rtg_000"),
            to_thousands(
                sum_where(overnight_only, weighted_seconds) / DAY_SECONDS
            ).alias("overnight_rtg_000"),
            to_thousands(sum_where(~overnight_only & is_viewer(), "weight")).alias(
                "reach_000"
            ),
        )
    )
