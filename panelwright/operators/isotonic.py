"""Distributed isotonic regression using the pool adjacent violators algorithm (PAVA; Ayer et al., 1955).

Adjacent violators can be pooled in any order with the same result. Each task therefore pools one bounded chunk of a
curve of any length, and the pools are repartitioned into new chunks until no chunk boundary violates monotonicity.
"""

from collections.abc import Sequence
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelwright.operators.joins import attach_totals
from panelwright.operators.ordering import with_running_totals
from panelwright.sources.storage import staged

CHUNK_POOLS = 500_000


def fit_isotonic(
    curves: DataFrame, per: Sequence[str], step: str, value: str
) -> DataFrame:
    """Fit a non-decreasing least-squares curve that preserves the last value, and return each step's ``level``.

    ``step`` must number each curve's rows consecutively from 1, and ``value`` must not be null.
    ``curves`` is read twice.
    """
    chunk_size = CHUNK_POOLS
    pools = curves.selectExpr(
        *per, f"bigint({step}) AS first", "1L AS steps", f"double({value}) AS level"
    )
    pools = _pool_adjacent_violators(
        pools.withColumn("chunk", F.expr(f"(first - 1) DIV {chunk_size}")), per
    )
    for iteration in count(1):
        if not _has_boundary_violations(pools, per):
            break
        # Shift the boundaries by half a chunk on alternate iterations so that no boundary violation can persist.
        ranked = with_running_totals(
            pools, ["first"], {"rank": 1}, per=per, block="chunk"
        )
        rechunked = ranked.withColumn(
            "chunk",
            F.expr(f"(rank - 1 + {iteration % 2 * chunk_size // 2}) DIV {chunk_size}"),
        )
        pools = _pool_adjacent_violators(rechunked.select(*pools.columns), per)

    # With the endpoint fixed, the optimal fit is the unconstrained isotonic fit capped at the last value.
    last_values = curves.groupBy(*per).agg(F.max_by(value, step).alias("last_value"))
    return (
        attach_totals(pools, last_values, per)
        .withColumn(
            "start",
            F.expr(f"explode(sequence(first, first + steps - 1, {chunk_size}))"),
        )
        .withColumn(
            "each",
            F.expr(
                f"explode(sequence(start, least(start + {chunk_size}, first + steps) - 1))"
            ),
        )
        .select(
            *per,
            F.col("each").alias(step),
            F.least("level", "last_value").alias("level"),
        )
    )


def _pool_adjacent_violators(pools: DataFrame, per: Sequence[str]) -> DataFrame:
    def pool_chunk(chunk: pa.Table) -> pa.Table:
        chunk, stack = chunk.sort_by("first"), []
        for index, (steps, level) in enumerate(
            zip(chunk["steps"].to_pylist(), chunk["level"].to_pylist())
        ):
            while stack and stack[-1][2] > level:
                index, prev_steps, prev_level = stack.pop()
                steps += prev_steps
                level += (prev_level - level) * prev_steps / steps
            stack.append((index, steps, level))
        indices, steps, levels = map(pa.array, zip(*stack))
        first_rows = chunk.drop_columns(["steps", "level"]).take(indices)
        return first_rows.append_column("steps", steps).append_column("level", levels)

    return staged(
        pools.groupBy(*per, "chunk").applyInArrow(pool_chunk, pools.schema.toNullable())
    )


def _has_boundary_violations(pools: DataFrame, per: Sequence[str]) -> bool:
    chunk_bounds = pools.groupBy(*per, "chunk").agg(
        F.min("level").alias("low"), F.max("level").alias("high")
    )
    prev_high = F.lag("high").over(Window.partitionBy(*per).orderBy("chunk"))
    return (
        not chunk_bounds.withColumn("before", prev_high).where("before > low").isEmpty()
    )
