"""Arithmetic helpers for reports. Division by zero returns null instead of raising an error."""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

Value = Column | str | int | float


def as_column(value: Value) -> Column:
    """Convert a value to a Column, treating strings as column names and numbers as literals."""
    return F.col(value) if isinstance(value, str) else F.lit(value)


def safe_divide(numerator: Value, denominator: Value) -> Column:
    return F.try_divide(as_column(numerator), as_column(denominator))


def percent(part: Value, total: Value) -> Column:
    return safe_divide(as_column(part) * 100.0, total)


def to_thousands(value: Value) -> Column:
    return as_column(value) / 1000.0


def affinity_index(
    part: Value, total: Value, base_part: Value, base_total: Value
) -> Column:
    """Return the target rate as an index of the base rate, where 100 means the rates are equal."""
    return percent(safe_divide(part, total), safe_divide(base_part, base_total))


def zero_if_null(value: Value) -> Column:
    return F.coalesce(as_column(value), F.lit(0))


def round_half_up(value: Value, digits: int = 0) -> Column:
    """Round half up for reporting. Pre-rounding removes floating-point summation error, so ties are stable."""
    return F.round(F.round(as_column(value), 9), digits)


def sum_where(condition: Column, value: Value) -> Column:
    """Aggregate function: sum ``value`` over the rows matching ``condition``, or 0 if none match."""
    return F.sum(F.when(condition, as_column(value)).otherwise(0))


def marginal_sum(value: Value, *keys: str) -> Column:
    """Sum ``value`` over a window partitioned by ``keys``. Intended for aggregated rows, not fact tables."""
    return F.sum(as_column(value)).over(Window.partitionBy(*keys))


def reference_cell_value(is_reference: Column, value: Value, *keys: str) -> Column:
    """Return ``value`` from the one row matching ``is_reference`` (e.g. a total) in each ``keys`` partition."""
    return F.max(F.when(is_reference, as_column(value))).over(Window.partitionBy(*keys))


def weighted_mean(value: Value, weight: Value) -> Column:
    """Aggregate function: compute the weighted mean, ignoring null values."""
    value = as_column(value)
    weight = as_column(weight)
    return safe_divide(F.sum(value * weight), F.sum(F.when(value.isNotNull(), weight)))
