"""The stored web sessions table, updated incrementally by a stream or populated by a batch job."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelwright.operators.online.contacts import (
    WebDataset,
    build_object_lookup,
    contact_seconds,
    aggregate_daily_visits,
)
from panelwright.operators.online.sessions import (
    gap_slot,
    merge_sessions,
    session_span_aggregates,
)
from panelwright.operators.panel import PERSON_DAY_KEYS
from panelwright.sources.part_table import PartTable
from panelwright.sources.storage import StoragePath

# Respondents are hash-bucketed so that a late-arriving view rewrites only one bucket of that day's sessions.
PERSON_BUCKETS = 256
MAX_DELAY_DAYS = 10
SESSIONS_SCHEMA = (
    "research_date date, resp_id bigint, resource_name string, first_ts timestamp_ntz, last_ts timestamp_ntz, "
    "contacts bigint, duration_s bigint, bucket int"
)

_VISIT_KEYS = ["bucket", "resource_name"]


def get_sessions_table(folder: StoragePath) -> PartTable:
    return PartTable(
        folder / "sessions",
        SESSIONS_SCHEMA,
        ["research_date", "bucket"],
        "research_date",
    )


def get_resource_views(contacts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return panelists' contacts with catalog resources, adding ``resource_name`` and ``research_date``."""
    resource_lookup = build_object_lookup(catalog, "media").select(
        "object_id", "resource_name"
    )
    views = contacts.where("side = 'media' AND resp_id IS NOT NULL").join(
        resource_lookup.dropna(), "object_id"
    )
    return views.withColumn("research_date", F.col("ts").cast("date"))


def filter_on_time_views(
    contacts: DataFrame, catalog: DataFrame, max_delay_days: int
) -> DataFrame:
    """Return views received within ``max_delay_days``, with only the columns needed for sessionization."""
    on_time_contacts = contacts.where(
        F.col("received_at") <= F.timestamp_add("DAY", F.lit(max_delay_days), "ts")
    )
    views = get_resource_views(on_time_contacts, catalog).withColumn(
        "bucket", F.pmod(F.hash("resp_id"), F.lit(PERSON_BUCKETS))
    )
    return views.select(
        "contact_id",
        *PERSON_DAY_KEYS,
        *_VISIT_KEYS,
        "ts",
        contact_seconds().alias("seconds")
    )


def session_pieces(views: DataFrame) -> DataFrame:
    """Aggregate deduplicated views into half-hour partial sessions with the sessions table's columns."""
    return aggregate_daily_visits(
        views, [*_VISIT_KEYS, gap_slot()], *session_span_aggregates()
    ).withColumnRenamed("seconds", "duration_s")


def whole_sessions(pieces: DataFrame) -> DataFrame:
    """Merge partial sessions, including any previously stored sessions, and rebalance for writing."""
    sessions = merge_sessions(
        pieces.withColumnRenamed("duration_s", "seconds"),
        [*PERSON_DAY_KEYS, *_VISIT_KEYS],
    )
    return sessions.withColumnRenamed("seconds", "duration_s").hint(
        "rebalance", "research_date"
    )


def sessionize_batch(views: DataFrame, web: WebDataset) -> DataFrame:
    """Sessionize all views of ``web``, which may contain duplicates, and return sessions ready for writing.

    Each person-day is shuffled once, then deduplicated and sessionized in a single task. Skewed person-days
    are too large for that, so their views are first deduplicated and pre-aggregated across many tasks.
    """
    is_skewed = web.flooded_days()
    non_skewed_sessions = _to_single_view_sessions(
        web.partitioned(views.where(~is_skewed), *PERSON_DAY_KEYS)
    )
    return whole_sessions(non_skewed_sessions).unionByName(
        whole_sessions(session_pieces(views.where(is_skewed).distinct()))
    )


def _to_single_view_sessions(views: DataFrame) -> DataFrame:
    """Convert each distinct view to a partial session. Duplicates are adjacent in the sessionization sort order."""
    window = Window.partitionBy(*PERSON_DAY_KEYS, *_VISIT_KEYS).orderBy(
        "ts", "contact_id", "seconds"
    )
    deduplicated_views = views.withColumn(
        "is_first", F.row_number().over(window) == F.rank().over(window)
    ).where("is_first")
    session_exprs = [
        "ts AS first_ts",
        "ts AS last_ts",
        "1 AS contacts",
        "seconds AS duration_s",
    ]
    return deduplicated_views.selectExpr(*PERSON_DAY_KEYS, *_VISIT_KEYS, *session_exprs)
