"""Sorting, top-N and running totals that avoid processing an entire group in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelwright.errors import require_known
from panelwright.functions.numbers import Value, as_column, zero_if_null
from panelwright.operators.joins import null_safe_join
from panelwright.sources.storage import checkpoint

_DIRECTIONS = {"asc": F.asc_nulls_last, "desc": F.desc_nulls_last}


def sort_keys(order: Mapping[str, str | Sequence[object]]) -> list[Column]:
    """Build sort keys from a mapping of column to ``asc``, ``desc`` or an ordered list of values. Nulls sort last."""
    keys = []
    for column, direction in order.items():
        if isinstance(direction, str):
            require_known("sort direction", [direction.lower()], _DIRECTIONS)
            keys.append(_DIRECTIONS[direction.lower()](column))
        else:
            position = F.array_position(F.lit(list(direction)), F.col(column))
            keys.append(F.nullifzero(position).asc_nulls_last())
    return keys


def sort_report(
    report: DataFrame, order: Mapping[str, str | Sequence[object]]
) -> DataFrame:
    require_known("sort column", order, report.columns)
    return report.orderBy(*sort_keys(order)) if order else report


def top_n(
    df: DataFrame, order: Sequence[Column | str], n: int, per: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``n`` rows, overall or per group, with a 1-based row number in ``place``.

    Each task applies the limit locally before the shuffle, so large groups do not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*per).orderBy(*order))
    if not per:
        return df.orderBy(*order).limit(n).withColumn("place", row_number)
    return df.withColumn("place", row_number).where(F.col("place") <= n)


def first_row_per_key(
    df: DataFrame, order: Sequence[Column | str], keys: Sequence[str]
) -> DataFrame:
    """Return the first row per key by ``order``, such as a programme's best airing or an extract's latest version."""
    return top_n(df, order, 1, keys).drop("place")


def with_running_totals(
    df: DataFrame,
    order: Sequence[str],
    sums: Mapping[str, Value],
    *,
    per: Sequence[str] = (),
    block: str | None = None,
) -> DataFrame:
    """Add a running total over ``order`` for each entry in ``sums``, plus its group total as ``<name>_total``.

    Each group is split into consecutive blocks, which are summed independently and then offset by the
    totals of the preceding blocks. Pass the leading order column as ``block`` if it already yields small
    enough blocks, as the date does for airings; otherwise range partitioning determines the boundaries.
    ``order`` must not have ties.
    """
    if block is None:
        df = checkpoint(
            df.repartitionByRange(*per, *order).withColumn(
                "_block", F.spark_partition_id()
            )
        )
    else:
        df = df.withColumn("_block", F.col(block))
    values = {name: as_column(value) for name, value in sums.items()}

    group_window = Window.partitionBy(*per)
    preceding_blocks = group_window.orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        df.groupBy(*per, "_block")
        .agg(*[F.sum(value).alias(name) for name, value in values.items()])
        .select(
            *per,
            "_block",
            *[
                zero_if_null(F.sum(name).over(preceding_blocks)).alias(
                    f"_before_{name}"
                )
                for name in values
            ],
            *[
                zero_if_null(F.sum(name).over(group_window)).alias(f"{name}_total")
                for name in values
            ],
        )
    )
    block_window = (
        Window.partitionBy(*per, "_block")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_sums = df.withColumns(
        {
            name: zero_if_null(F.sum(value).over(block_window))
            for name, value in values.items()
        }
    )
    return (
        null_safe_join(local_sums, offsets, [*per, "_block"])
        .withColumns({name: F.col(name) + F.col(f"_before_{name}") for name in values})
        .drop("_block", *[f"_before_{name}" for name in values])
    )
