"""Respondent exposure to airings, computed by an interval join between viewing and the airing log.

Each airing has a ``slot``: the date, channel and interval it is measured over. Both sides are exploded
into time buckets and joined on date, channel and bucket. This gives an equi-join, spreads a busy channel
across partitions by date and time, and compares each session only with nearby airings. A pair is kept
only in the bucket where its overlap starts, so no deduplication is needed afterwards.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwright.functions.predicates import all_of
from panelwright.operators.bounds import collect_bounded
from panelwright.operators.tv.intervals import overlapping_band_starts
from panelwright.operators.tv.viewing import MIN_REACH_SECONDS, Television

# Roughly one session length, which limits row duplication on both sides of the join.
BUCKET_SECONDS = 1800
# Allows for a century of dates plus more channels than any real market has.
MAX_DATES_AND_CHANNELS = 200_000


@dataclass(frozen=True)
class Extent:
    """The dates, channels and time range covered by a set of airing slots."""

    dates: list[date]
    channels: list[int]
    start_s: int | None
    end_s: int | None

    @classmethod
    def of(cls, airings: DataFrame) -> "Extent":
        """Compute the extent by collecting one row per date and per channel. Raises above ``MAX_DATES_AND_CHANNELS``."""
        dimensions = ("research_date", "channel_id")
        grouped = airings.select("slot.*").groupingSets(
            [[dimension] for dimension in dimensions], *dimensions
        )
        bounds = grouped.agg(F.min("start_s"), F.max("end_s"))
        rows = collect_bounded(
            bounds, MAX_DATES_AND_CHANNELS, "dates and channels in the airing log"
        )
        dates, channels, starts, ends = (
            [row[i] for row in rows if row[i] is not None] for i in range(4)
        )
        return cls(
            sorted(dates),
            sorted(channels),
            min(starts, default=None),
            max(ends, default=None),
        )

    def narrow(self, tv: Television, all_channels: bool = False) -> Television:
        """Filter sessions to the extent, using predicates that can be pushed down to the file scan."""
        in_extent = all_of(
            F.col("research_date").isin(self.dates),
            None if all_channels else F.col("channel_id").isin(self.channels),
            (F.col("end_s") > self.start_s) & (F.col("start_s") < self.end_s),
        )
        return tv.of_sessions(tv.sessions.where(in_extent))


def overlaps(
    viewing: DataFrame,
    airings: DataFrame,
    by: Sequence[str] = (),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return the ``seconds`` of overlap between each viewing span and each airing.

    ``by`` lists the columns to keep from ``viewing``, and ``carry`` those to keep from ``airings``.
    """
    spans = viewing.select(
        "resp_id",
        *by,
        F.col("research_date").alias("slot_date"),
        F.col("channel_id").alias("slot_channel"),
        F.col("start_s").alias("seen_from"),
        F.col("end_s").alias("seen_to"),
        F.explode(
            overlapping_band_starts(F.col("start_s"), F.col("end_s"), BUCKET_SECONDS)
        ).alias("bucket"),
    )
    start = F.col("slot.start_s")
    end = F.col("slot.end_s")
    slots = airings.where(end > start).select(
        *_prepend_airing_id(carry),
        F.col("slot.research_date").alias("slot_date"),
        F.col("slot.channel_id").alias("slot_channel"),
        start.alias("slot_from"),
        end.alias("slot_to"),
        F.explode(overlapping_band_starts(start, end, BUCKET_SECONDS)).alias("bucket"),
    )
    return (
        spans.join(slots, ["slot_date", "slot_channel", "bucket"])
        .withColumn(
            "seconds",
            F.expr("least(seen_to, slot_to) - greatest(seen_from, slot_from)"),
        )
        .where("seconds > 0 AND greatest(seen_from, slot_from) >= bucket")
    )


def exposures(
    viewing: DataFrame,
    airings: DataFrame,
    by: Sequence[str] = (),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return total ``seconds`` viewed, the ``longest`` overlap and an ``is_contact`` flag per respondent and airing.

    A contact requires at least one minute of viewing in total, or the whole airing if it is shorter.
    """
    return (
        overlaps(viewing, airings, by, carry)
        .groupBy("resp_id", "slot_date", *by, *_prepend_airing_id(carry))
        .agg(
            F.sum("seconds").alias("seconds"),
            F.max("seconds").alias("longest"),
            F.expr(
                f"sum(seconds) >= max(least(slot_to - slot_from, {MIN_REACH_SECONDS})) AS is_contact"
            ),
        )
    )


def contacts(
    viewing: DataFrame,
    airings: DataFrame,
    by: Sequence[str] = (),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return one row per respondent and airing whose exposure qualifies as a contact."""
    return (
        exposures(viewing, airings, by, carry)
        .where("is_contact")
        .select("resp_id", *by, *_prepend_airing_id(carry))
    )


def _prepend_airing_id(carry: Sequence[str]) -> list[str]:
    return list(dict.fromkeys(["airing_id", *carry]))
