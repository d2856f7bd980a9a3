"""Sweep-line aggregation of viewing, for statistics that would otherwise explode each session into many rows.

Each session becomes two events: one adds its weight at the start and one subtracts it at the end. Events are
rounded up to the next relevant boundary and aggregated there, along with the viewing they contribute up to it.
Window functions therefore process about one row per minute, regardless of panel size. An exact viewer count is
tracked alongside the weights so that floating-point error cannot leave a non-zero audience when nobody is watching.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from panelwright.functions.clock import DAY_SECONDS, DAY_START, elapsed_units
from panelwright.functions.numbers import zero_if_null
from panelwright.operators.bounds import broadcast_if_small


def aggregate_viewing_by_band(
    viewing: DataFrame, weight_col: str, keys: Sequence[str], band_seconds: int
) -> DataFrame:
    """Sum the weighted seconds ``viewed`` per key and fixed-width band (``band_start``), omitting empty bands."""
    band_end = (
        DAY_START
        + (elapsed_units(F.col("second") - DAY_START, band_seconds) + 1) * band_seconds
    )
    window = Window.partitionBy(*keys).orderBy("moment")
    preceding_window, running_window = (
        window.rowsBetween(Window.unboundedPreceding, end) for end in (-1, 0)
    )
    has_viewing = (
        zero_if_null(F.sum("heads").over(preceding_window)) * band_seconds
        + F.col("head_seconds")
        > 0
    )
    steps = _aggregate_sweep_events(
        _build_sweep_events(viewing, weight_col, keys), keys, band_end
    ).select(
        *keys,
        (F.col("moment") - band_seconds).alias("own_band"),
        (F.lead("moment").over(window) - 2 * band_seconds).alias("last_quiet_band"),
        F.when(
            has_viewing,
            _running_audience_weight(preceding_window) * band_seconds + F.col("viewed"),
        ).alias("own_viewed"),
        _running_audience_weight(running_window).alias("level"),
    )
    last_band = F.when(F.col("level") > 0, F.col("last_quiet_band")).otherwise(
        F.col("own_band")
    )
    viewed = F.when(
        F.col("band_start") == F.col("own_band"), F.col("own_viewed")
    ).otherwise(F.col("level") * band_seconds)
    bands = steps.withColumn(
        "band_start", F.explode(F.sequence("own_band", last_band, F.lit(band_seconds)))
    )
    return bands.select(*keys, "band_start", viewed.alias("viewed")).dropna(
        subset="viewed"
    )


def with_total_viewing(
    airings: DataFrame,
    viewing: DataFrame,
    weight_col: str,
    by: Sequence[str],
    num_days: int,
) -> DataFrame:
    """Add ``total_viewed`` to distinct airings: the weighted seconds viewed across all channels during their ``slot``.

    ``by`` lists grouping columns present in both DataFrames, and ``num_days`` is the number of distinct slot dates.
    """
    keys = ["research_date", *by]
    slot_boundaries = airings.selectExpr(
        "struct(*) AS airing",
        "slot.research_date",
        *by,
        "stack(2, slot.start_s, -1, slot.end_s, 1) AS (moment, sign)",
    )
    # One bitmask per minute, with a bit set for each second at which a slot starts or ends.
    boundary_masks = slot_boundaries.groupBy(
        "research_date", F.expr("moment div 60 AS minute")
    ).agg(F.expr("bit_or(shiftleft(1L, moment % 60)) AS marks"))
    events = (
        _build_sweep_events(viewing, weight_col, keys)
        .withColumn("minute", F.expr("second div 60"))
        .join(
            broadcast_if_small(boundary_masks, num_days * (DAY_SECONDS // 60 + 1)),
            ["research_date", "minute"],
            "left",
        )
        .withColumn(
            "ahead",
            F.expr("shiftright(coalesce(marks, 0) | shiftleft(1L, 60), second % 60)"),
        )
    )
    next_boundary_or_minute = F.expr("second + bit_count((ahead & -ahead) - 1)")

    window = Window.partitionBy(*keys).orderBy("moment")
    elapsed = zero_if_null(F.col("moment") - F.lag("moment").over(window))
    return (
        _aggregate_sweep_events(events, keys, next_boundary_or_minute)
        .unionByName(slot_boundaries, allowMissingColumns=True)
        .withColumn(
            "viewed",
            _running_audience_weight(window.rowsBetween(Window.unboundedPreceding, -1))
            * elapsed
            + zero_if_null("viewed"),
        )
        .withColumn("viewed_so_far", F.sum("viewed").over(window))
        .dropna(subset="sign")
        .groupBy(*keys, "airing")
        .agg(F.expr("sum(sign * viewed_so_far) AS total_viewed"))
        .select("airing.*", "total_viewed")
    )


def _build_sweep_events(
    viewing: DataFrame, weight_col: str, keys: Sequence[str]
) -> DataFrame:
    events = viewing.where(F.col(weight_col) > 0).withColumn(
        "sign", F.explode(F.lit([1, -1]))
    )
    return events.selectExpr(
        *keys,
        "sign",
        "if(sign > 0, start_s, end_s) AS second",
        f"sign * {weight_col} AS change",
    )


def _aggregate_sweep_events(
    events: DataFrame, keys: Sequence[str], boundary: Column
) -> DataFrame:
    return (
        events.withColumn("moment", boundary)
        .groupBy(*keys, "moment")
        .agg(
            F.expr("sum(change) AS change"),
            F.expr("sum(change * (moment - second)) AS viewed"),
            F.expr("sum(sign) AS heads"),
            F.expr("sum(sign * (moment - second)) AS head_seconds"),
        )
    )


def _running_audience_weight(window: WindowSpec) -> Column:
    return F.when(
        F.sum("heads").over(window) > 0, F.sum("change").over(window)
    ).otherwise(0.0)
