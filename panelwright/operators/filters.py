"""User-supplied filters and named groups, validated against the available columns."""

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwright.errors import RequestError
from panelwright.functions.predicates import NamedPredicates, Predicate, condition

WORD_BITS = 63


def checked_where(df: DataFrame, predicate: Predicate) -> DataFrame:
    """Apply a filter, raising ``RequestError`` for a malformed predicate or unknown column before any data is read."""
    if predicate is None:
        return df
    try:
        return df.where(predicate)
    except AnalysisException as error:
        raise RequestError(
            f"cannot apply the filter {predicate}; available attributes: {', '.join(df.columns)}"
        ) from error


def validate_predicate(df: DataFrame, predicate: Predicate) -> None:
    """Validate a predicate as :func:`checked_where` does, without filtering the DataFrame."""
    checked_where(df, predicate)


def explode_group_labels(
    df: DataFrame, column: str, groups: NamedPredicates
) -> DataFrame:
    """Explode each row into one row per matching group, with the group name in ``column``.

    This lets overlapping audiences, locations or bands be computed in one aggregation instead of one job each.
    """
    labels = [
        F.when(condition(predicate), F.lit(name)) for name, predicate in groups.items()
    ]
    return _with_group_column(df, column, groups, F.explode(F.array(*labels))).where(
        F.col(column).isNotNull()
    )


def with_label_bitmask(
    df: DataFrame, column: str, groups: NamedPredicates
) -> DataFrame:
    """Encode group membership as an array of bitmasks, so that rows can be shuffled before they are exploded."""
    bits = [
        F.when(condition(group), 1 << i % WORD_BITS).otherwise(0)
        for i, group in enumerate(groups.values())
    ]
    words = [
        sum(bits[start : start + WORD_BITS], F.lit(0).cast("bigint"))
        for start in range(0, len(bits), WORD_BITS)
    ]
    return _with_group_column(df, column, groups, F.array(*words))


def explode_label_bitmask(
    df: DataFrame, column: str, names: Iterable[str]
) -> DataFrame:
    predicates = {
        name: f"getbit(`{column}`[{i // WORD_BITS}], {i % WORD_BITS}) = 1"
        for i, name in enumerate(names)
    }
    return explode_group_labels(df, column, predicates)


def repeat_per_label(df: DataFrame, column: str, labels: Iterable[object]) -> DataFrame:
    """Repeat each row once per label, so that the report includes empty cells."""
    return df.withColumn(column, F.explode(F.lit(list(labels))))


def _with_group_column(
    df: DataFrame, column: str, groups: NamedPredicates, value: Column
) -> DataFrame:
    if not groups:
        raise RequestError(f"name at least one group for {column}")
    try:
        return df.withColumn(column, value)
    except AnalysisException as error:
        raise RequestError(
            f"cannot form the {column} groups {dict(groups)}; available attributes: {', '.join(df.columns)}"
        ) from error
