"""Null-safe joins between report cells."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwright.operators.bounds import broadcast_if_small
from panelwright.sources.storage import staged


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping only the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def attach_totals(
    cells: DataFrame, totals: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Join totals, such as the universe size, to every cell. ``totals`` must be unique on ``keys``."""
    if keys:
        return null_safe_join(cells, totals, keys)
    with_totals = cells.withColumn("_totals", totals.select(F.struct("*")).scalar())
    return with_totals.select(*cells.columns, "_totals.*")


def build_matrix_cells(rows: DataFrame, headings: DataFrame) -> DataFrame:
    """Cross join rows with column headings to build the cells of a matrix report.

    Both inputs are already aggregated to one row per object, so the result is only as large as the report.
    """
    return rows.crossJoin(broadcast_if_small(staged(headings)))
