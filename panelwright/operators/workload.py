"""Partition sizing and skew detection for panel activity, based on row counts."""

import math
from collections.abc import Callable
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_TASK = 300_000

# Skew detection counts rows per hash slot. A slot is skewed if it exceeds the threshold fraction of ROWS_PER_TASK.
SLOTS_PER_TASK = 16
SKEW_THRESHOLD_FRACTION = 0.25


class WorkloadEstimator:
    """Estimate a report's workload from ``scans``, plain reads of its input tables that are counted once, lazily.

    Adaptive query execution sizes tasks by compressed input size. These rows compress to a few bytes, but are then
    replicated per report cell and buffered in several sorts and aggregations at once, so such a task would need
    gigabytes of memory. Set ``bucketed`` if the rows are bucketed by person, so that grouping them needs no shuffle.
    """

    def __init__(self, *scans: DataFrame, bucketed: bool = False) -> None:
        self._scans, self._bucketed = scans, bucketed

    def partitioned(
        self, df: DataFrame, *keys: str, added_rows: Callable[[], float] = lambda: 0
    ) -> DataFrame:
        """Repartition by ``keys``, targeting at most ``ROWS_PER_TASK`` rows per task. Bucketed input is left as is.

        ``added_rows`` estimates how many extra rows the tasks will generate, where that depends on the data.
        """
        if self._bucketed:
            return df
        num_tasks = _estimate_task_count(df, self._rows + added_rows())
        return df.repartition(num_tasks, *keys) if num_tasks else df.repartition(*keys)

    def crowded(self, scan: DataFrame, *keys: str) -> Column:
        """Return a predicate for the skewed keys of ``scan``, which should be pre-aggregated before :meth:`partitioned`.

        It also matches the few other keys in the same hash slots, and all bucketed rows, which aggregate without a
        shuffle. Rows are counted per slot rather than per key, and at most a few slots per task can be skewed.
        """
        if self._bucketed or not (num_tasks := _estimate_task_count(scan, self._rows)):
            return F.lit(self._bucketed)
        slot = F.pmod(F.xxhash64(*keys), F.lit(SLOTS_PER_TASK * num_tasks))
        skewed_slots = (
            scan.groupBy(slot.alias("slot"))
            .count()
            .where(F.col("count") > SKEW_THRESHOLD_FRACTION * ROWS_PER_TASK)
            .collect()
        )
        return (
            slot.isin([row.slot for row in skewed_slots])
            if skewed_slots
            else F.lit(False)
        )

    @cached_property
    def _rows(self) -> int:
        return reduce(DataFrame.union, [scan.select() for scan in self._scans]).count()


def _estimate_task_count(df: DataFrame, row_count: float) -> int | None:
    """Return the task count rounded up to a multiple of the default parallelism, or None if one task is enough."""
    min_tasks = row_count / ROWS_PER_TASK
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return math.ceil(min_tasks / parallelism) * parallelism if min_tasks > 1 else None
