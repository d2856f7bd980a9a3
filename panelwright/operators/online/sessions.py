"""Sessionization of web contacts per person, resource and day, with a 30-minute inactivity timeout."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SESSION_GAP_MINUTES = 30


def gap_slot() -> Column:
    """Return the index of the time-of-day slot containing ``ts``, where each slot is one session gap long.

    Contacts in the same slot always share a session, so they can be pre-aggregated before sessionization.
    This caps each person-day at 48 rows per resource, regardless of its contact count.
    """
    return F.expr(f"int((hour(ts) * 60 + minute(ts)) div {SESSION_GAP_MINUTES})").alias(
        "gap_slot"
    )


def session_span_aggregates() -> list[Column]:
    """Return aggregates for the first and last timestamps of a partial session."""
    return [F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")]


def merge_sessions(partial_sessions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each key's partial sessions that are at most one session gap apart, summing ``contacts`` and ``seconds``.

    Partial sessions may overlap, so existing sessions can be merged with late-arriving contacts.
    """
    window = Window.partitionBy(*keys).orderBy("first_ts")
    prev_end_ts = F.max("last_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = F.col("first_ts") <= prev_end_ts + F.expr(
        f"INTERVAL {SESSION_GAP_MINUTES} MINUTES"
    )
    return (
        partial_sessions.withColumn(
            "opening", F.when(is_same_session, None).otherwise(F.col("first_ts"))
        )
        .withColumn("first_ts", F.max("opening").over(window))
        .groupBy(*keys, "first_ts")
        .agg(
            F.max("last_ts").alias("last_ts"),
            F.sum("contacts").alias("contacts"),
            F.sum("seconds").alias("seconds"),
        )
    )
