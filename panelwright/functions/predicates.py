"""Helpers for user-supplied predicates: a Spark SQL condition, a Column, or None for no filter."""

import operator
from collections.abc import Collection, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

Predicate = str | Column | None
NamedPredicates = Mapping[str, Predicate]


def condition(predicate: Predicate) -> Column:
    if predicate is None:
        return F.lit(True)
    return F.expr(predicate) if isinstance(predicate, str) else predicate


def holds(predicate: Predicate) -> Column:
    """Evaluate the predicate as a boolean column, treating null as false."""
    return F.coalesce(condition(predicate), F.lit(False))


def all_of(*predicates: Predicate) -> Column:
    conditions = [
        condition(predicate) for predicate in predicates if predicate is not None
    ]
    return reduce(operator.and_, conditions) if conditions else F.lit(True)


def any_of(*predicates: Predicate) -> Column:
    return (
        reduce(operator.or_, map(condition, predicates)) if predicates else F.lit(False)
    )


def among(column: str, values: Collection[object] | None) -> Predicate:
    """Build ``column IN values``, or return None (no filter) if ``values`` is empty or None."""
    return F.col(column).isin(list(values)) if values else None


def is_in_ids(column: str, ids: Collection[int]) -> Column:
    """Build ``column IN ids``; empty ``ids`` match nothing. Uses a SQL string to avoid one JVM call per id."""
    return F.expr(
        f"{column} IN ({', '.join(f'{value:d}L' for value in sorted(ids))})"
        if ids
        else "false"
    )
