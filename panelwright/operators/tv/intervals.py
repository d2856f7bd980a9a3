"""Operations on half-open intervals ``[start_s, end_s)`` within the broadcast day."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelwright.errors import RequestError, require_known
from panelwright.functions.clock import DAY_START, parse_clock, elapsed_units
from panelwright.functions.dates import ALL_WEEKDAYS, calendar_field


@dataclass(frozen=True)
class TimeWindow:
    """A time range of the broadcast day on selected weekdays. A daypart is a sequence of these."""

    start: str = "05:00"
    end: str = "29:00"
    weekdays: Sequence[int] = ALL_WEEKDAYS

    def __post_init__(self) -> None:
        require_known("weekday", self.weekdays, ALL_WEEKDAYS)
        if self.start_s >= self.end_s or not self.weekdays:
            raise RequestError(f"{self} covers no time")

    @property
    def start_s(self) -> int:
        return parse_clock(self.start)

    @property
    def end_s(self) -> int:
        return parse_clock(self.end)

    def applies(self) -> Column:
        """Return a condition that is true when ``research_date`` falls on one of ``weekdays``."""
        if set(self.weekdays) == set(ALL_WEEKDAYS):
            return F.lit(True)
        return calendar_field("weekday").isin(list(self.weekdays))


Daypart = Sequence[TimeWindow]
WHOLE_DAY = (TimeWindow(),)
PRIME_TIME = (TimeWindow("19:00", "23:00"),)


def keep_longest_per_start(
    intervals: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Drop empty intervals and keep the longest interval for each key and start time.

    The aggregation combines map-side and leaves at most one row per key and second of the day, however
    many duplicates a faulty meter sent. This bounds the partition size of the window functions below.
    """
    non_empty = intervals.where(F.col("end_s") > F.col("start_s"))
    return non_empty.groupBy(*keys, "start_s").agg(
        F.max("end_s").alias("end_s"), *aggregates
    )


def deduplicate_skewed_intervals(
    intervals: DataFrame, keys: Sequence[str], is_skewed: Column
) -> DataFrame:
    """Drop empty intervals and apply :func:`keep_longest_per_start` only to keys matching ``is_skewed``.

    The window functions below return the same rows either way. Other keys have almost no duplicates, so
    aggregating them would only hold a whole file split in task memory and add a shuffle.
    """
    non_empty = intervals.where(F.col("end_s") > F.col("start_s")).select(
        *keys, "start_s", "end_s"
    )
    return non_empty.where(~is_skewed).unionByName(
        keep_longest_per_start(non_empty.where(is_skewed), keys)
    )


def without_overlaps(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Trim each key's intervals so that no second is covered more than once."""
    trimmed = intervals.withColumn(
        "start_s", F.greatest("start_s", _previous_max_end(keys))
    )
    return trimmed.where(F.col("end_s") > F.col("start_s"))


def merge_runs(
    intervals: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Merge each key's adjacent or overlapping intervals into contiguous runs."""
    is_run_start = F.col("start_s") > F.coalesce(
        _previous_max_end(keys), F.col("start_s") - 1
    )
    running_window = Window.partitionBy(*keys).orderBy("start_s")
    return (
        intervals.withColumn("opening", F.when(is_run_start, F.col("start_s")))
        .withColumn("start_s", F.max("opening").over(running_window))
        .groupBy(*keys, "start_s")
        .agg(F.max("end_s").alias("end_s"), *aggregates)
    )


def daypart_pushdown_filter(dayparts: Mapping[str, Daypart]) -> Column:
    """Return a coarse filter, suitable for predicate pushdown, that keeps every interval overlapping the dayparts."""
    windows = [window for daypart in dayparts.values() for window in daypart]
    if not windows:
        raise RequestError("a daypart needs at least one stretch of hours")
    earliest = min(window.start_s for window in windows)
    latest = max(window.end_s for window in windows)
    return (F.col("end_s") > earliest) & (F.col("start_s") < latest)


def clip_to_dayparts(
    intervals: DataFrame, dayparts: Mapping[str, Daypart]
) -> DataFrame:
    """Clip intervals to each daypart and add its name as the ``daypart`` column."""
    for name, daypart in dayparts.items():
        for left, right in combinations(daypart, 2):
            if (
                set(left.weekdays) & set(right.weekdays)
                and left.start_s < right.end_s
                and right.start_s < left.end_s
            ):
                raise RequestError(f"the hours of daypart {name} overlap")
    parts = [
        F.struct(
            F.lit(name).alias("daypart"),
            F.greatest("start_s", F.lit(window.start_s)).alias("start_s"),
            F.when(window.applies(), F.least("end_s", F.lit(window.end_s))).alias(
                "end_s"
            ),
        )
        for name, daypart in dayparts.items()
        for window in daypart
    ]
    other_cols = [
        name for name in intervals.columns if name not in ("start_s", "end_s")
    ]
    clipped = intervals.withColumn(
        "part", F.explode(F.array(*parts)) if len(parts) > 1 else parts[0]
    )
    return clipped.select(*other_cols, "part.*").where(
        F.col("end_s") > F.col("start_s")
    )


def overlapping_band_starts(
    start: Column, end: Column, band_seconds: int | Column
) -> Column:
    """Return the start times of the fixed-width bands, aligned to 05:00, that a non-empty interval overlaps."""
    return F.sequence(
        DAY_START + elapsed_units(start - DAY_START, band_seconds) * band_seconds,
        end - 1,
        F.lit(band_seconds),
    )


def split_into_bands(intervals: DataFrame, band_seconds: int | Column) -> DataFrame:
    """Split intervals at fixed-width band boundaries and add ``band_start`` to each resulting row."""
    exploded = intervals.withColumn(
        "band_start",
        F.explode(
            overlapping_band_starts(F.col("start_s"), F.col("end_s"), band_seconds)
        ),
    )
    return exploded.withColumns(
        {
            "start_s": F.greatest("start_s", "band_start"),
            "end_s": F.least("end_s", F.col("band_start") + band_seconds),
        }
    )


def length() -> Column:
    return F.col("end_s") - F.col("start_s")


def _previous_max_end(keys: Sequence[str]) -> Column:
    longest_first = Window.partitionBy(*keys).orderBy("start_s", F.desc("end_s"))
    return F.max("end_s").over(longest_first.rowsBetween(Window.unboundedPreceding, -1))
