"""Balanced sharding that clusters documents by metadata with a k-d tree, using only DataFrame functions.

Each node is split at the byte-weighted median of its widest dimension until the leaves reach the target
size. Readers that filter on any dimension can then skip most shards. All nodes at a level are split at
once, using running totals over range partitions of a narrow table, so no node has to fit in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DatetimeType, StringType

from panelwright.errors import RequestError
from panelwright.functions.numbers import sum_where
from panelwright.llm.frames import (
    Materializer,
    unique_column_name,
    stored,
    join_lookup,
    workspace,
)
from panelwright.operators.bounds import broadcast_if_small
from panelwright.operators.ordering import with_running_totals
from panelwright.operators.skew import look_up

# Units larger than this fraction of a shard are assigned first; smaller units fill the remaining capacity.
HEAVY_GROUP_SHARE = 0.02


def stored_size_bytes(text: Column) -> Column:
    """Return a text's UTF-8 byte length plus one for its terminator, or 1 for null."""
    return F.zeroifnull(F.octet_length(text)).cast("long") + 1


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[Column | str],
    *,
    target_bytes: int = 256 << 20,
    min_shards: int = 1,
    shards: int | None = None,
    size: Column | None = None,
    group: Column | None = None,
    tolerance: float = 0.15,
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` within that shard, numbered consecutively from 0 in ``doc_id`` order.

    The shard count is derived from ``target_bytes`` and ``min_shards`` unless ``shards`` is given. ``size`` is the
    row size in bytes, clamped to at least 1, and defaults to the :func:`stored_size_bytes` of ``text``.
    ``dimensions`` may be numeric, datetime or string. A dimension's width is its range within a node relative to
    its global range, with ties going to the first dimension. Strings are encoded by their dense rank.

    Rows with the same ``group`` are co-located, and smaller neighboring groups balance the split around the median.
    Groups are split only if a shard would otherwise exceed the mean size by more than ``tolerance``, and then only
    large groups that straddle a median.

    Nulls sort first; a null string gets a rank, and other nulls do not affect the width. Ties between coordinates
    are broken by a hash, and duplicate rows each get their own slot. With few rows, some shards may be empty.
    Empty input produces empty output.
    """
    if not dimensions or target_bytes < 1 or (shards is not None and shards < 1):
        raise RequestError(
            "sharding needs a dimension, and a positive target size or number of shards"
        )
    size = (
        stored_size_bytes(F.col("text"))
        if size is None
        else F.greatest(size.cast("long"), F.lit(1))
    )
    axes = [f"axis{i}" for i in range(len(dimensions))]
    row_id_col = unique_column_name(docs)
    docs = stored(docs.withColumn(row_id_col, F.monotonically_increasing_id()))

    with workspace(docs.sparkSession) as materialize:
        group_key = F.xxhash64(F.col("doc_id") if group is None else group)
        projected = docs.select(
            row_id_col, "doc_id", size, group_key, *dimensions
        ).toDF("row", "doc_id", "size", "group", *axes)
        rows = materialize(_encode_as_points(materialize(projected), axes, materialize))
        summary = rows.agg(
            F.zeroifnull(F.sum("size")), F.count("*"), *_dimension_widths(len(axes))
        )
        total_bytes, n_rows, *global_widths = summary.first()
        shards = shards or max(-(-total_bytes // target_bytes), min_shards, 1)

        first_row = F.min(F.struct("doc_id", "point"))
        aggs = (
            F.sum("size").alias("size"),
            first_row.doc_id.alias("doc_id"),
            first_row.point.alias("point"),
        )
        groups = materialize(
            rows.groupBy("group").agg(*aggs, F.count("*").alias("n_rows"))
        )
        mean_bytes = total_bytes / shards
        # First allow splitting only groups too big for any shard. If needed, retry with all that could unbalance one.
        oversized_groups, large_groups = (
            groups.where((F.col("n_rows") > 1) & (F.col("size") > ratio * mean_bytes))
            for ratio in (1 + tolerance, tolerance)
        )
        assigned = _assign_leaf_shards(
            rows,
            groups,
            oversized_groups,
            global_widths,
            shards,
            mean_bytes,
            materialize,
        )
        if large_groups.count() > oversized_groups.count():
            (max_bytes,) = (
                assigned.groupBy("shard")
                .agg(F.sum("size").alias("size"))
                .agg(F.max("size"))
                .first()
            )
            if max_bytes > (1 + tolerance) * mean_bytes:
                assigned = _assign_leaf_shards(
                    rows,
                    groups,
                    large_groups,
                    global_widths,
                    shards,
                    mean_bytes,
                    materialize,
                )
        numbered = with_running_totals(
            assigned, ["doc_id", "row"], {"place": 1}, per=["shard"]
        )
        slots = stored(
            numbered.select("row", "shard", (F.col("place") - 1).alias("slot"))
        )
    return join_lookup(
        docs, broadcast_if_small(slots, n_rows), {"row": F.col(row_id_col)}
    ).drop(row_id_col)


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write the result of :func:`assign_shards` to a new ``output_dir``: one Parquet file per shard, in slot order."""
    sharded.repartition("shard").sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(output_dir)


def _assign_leaf_shards(
    rows: DataFrame,
    groups: DataFrame,
    splittable: DataFrame,
    global_widths: Sequence[float],
    shards: int,
    mean_bytes: float,
    materialize: Materializer,
) -> DataFrame:
    """Assign rows to shards. A group is one unit; a ``splittable`` group has one unit per row, all at its point."""
    splittable = broadcast_if_small(materialize(splittable.select("group", "point")))
    rows = (
        rows.drop("point")
        .join(splittable, "group", "left")
        .withColumn("piece", F.expr("nvl2(point, row, -1)"))
    )
    unsplit_groups = (
        groups.drop("n_rows")
        .join(splittable, "group", "left_anti")
        .withColumn("piece", F.lit(-1))
    )
    units = unsplit_groups.unionByName(rows.where("piece >= 0").drop("row"))
    root_cols = {
        "shard": F.lit(0),
        "leaves": F.lit(shards),
        "is_light": F.col("size") <= HEAVY_GROUP_SHARE * mean_bytes,
    }
    units = materialize(units.withColumns(root_cols))
    for depth in range((shards - 1).bit_length()):
        units = materialize(_split_nodes(units, global_widths, 1 << depth, materialize))
    return materialize(
        rows.join(units.drop("doc_id", "size"), ["group", "piece"]).select(
            "row", "doc_id", "size", "shard"
        )
    )


def _encode_as_points(
    rows: DataFrame, axes: Sequence[str], materialize: Materializer
) -> DataFrame:
    """Replace the ``axes`` columns with a numeric ``point`` array that preserves each column's sort order."""
    if string_axes := [
        axis for axis in axes if isinstance(rows.schema[axis].dataType, StringType)
    ]:
        values = rows.unpivot([], string_axes, "axis", "value").distinct()
        ranks = materialize(
            with_running_totals(values, ["value"], {"rank": 1}, per=["axis"])
        )
        for axis in string_axes:
            axis_ranks = ranks.where(F.col("axis") == axis).select(
                F.col("value").alias(axis), "rank"
            )
            rows = (
                look_up(rows, axis_ranks, axis)
                .withColumn(axis, F.col("rank"))
                .drop("rank")
            )
    point = F.array(
        *[_to_coordinate(F.col(axis), rows.schema[axis].dataType) for axis in axes]
    )
    return rows.withColumn("point", point).drop(*axes)


def _to_coordinate(value: Column, data_type: DataType) -> Column:
    number = (
        value.cast("timestamp") if isinstance(data_type, DatetimeType) else value
    ).cast("double")
    return F.when(F.abs(number) < float("inf"), number)


def _dimension_widths(n_dimensions: int) -> list[Column]:
    coordinates = [F.col("point")[axis] for axis in range(n_dimensions)]
    return [
        F.zeroifnull(F.max(coordinate) - F.min(coordinate))
        for coordinate in coordinates
    ]


def _split_nodes(
    units: DataFrame,
    global_widths: Sequence[float],
    n_nodes: int,
    materialize: Materializer,
) -> DataFrame:
    """Split each node in two. A node is identified by its first ``shard`` and covers ``leaves`` shards."""
    relative_widths = F.array(
        *[
            width / (global_width or 1.0)
            for width, global_width in zip(
                _dimension_widths(len(global_widths)), global_widths
            )
        ]
    )
    split_axes = materialize(
        units.groupBy("shard").agg(
            F.array_position(relative_widths, F.array_max(relative_widths))
            .cast("int")
            .alias("axis")
        )
    )
    projected = units.join(broadcast_if_small(split_axes, n_nodes), "shard").selectExpr(
        "*", "element_at(point, axis) AS at"
    )
    sums = {"bytes": "size", "light_bytes": F.expr("if(is_light, size, 0)")}
    cumulative = materialize(
        with_running_totals(
            projected, ["at", "group", "doc_id", "piece"], sums, per=["shard"]
        )
    )

    # A heavy unit goes to the side of the median containing its midpoint. Light units fill the rest of the left child.
    left_leaves = F.shiftright("leaves", 1)
    half_size = F.col("size") / 2
    median = F.col("bytes_total") * (left_leaves / F.col("leaves"))
    is_heavy_left = ~F.col("is_light") & (F.col("bytes") - half_size < median)
    capacities = cumulative.groupBy("shard").agg(
        (F.max(median) - sum_where(is_heavy_left, "size")).alias("room")
    )
    is_left = is_heavy_left | (
        F.col("is_light") & (F.col("light_bytes") - half_size < F.col("room"))
    )
    child_cols = {
        "shard": F.when(is_left, F.col("shard")).otherwise(
            F.col("shard") + left_leaves
        ),
        "leaves": F.when(is_left, left_leaves).otherwise(F.col("leaves") - left_leaves),
    }
    return (
        cumulative.join(broadcast_if_small(capacities, n_nodes), "shard")
        .withColumns(child_cols)
        .select(*units.columns)
    )
