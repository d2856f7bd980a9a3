"""Size-checked helpers for broadcasting lookup tables and collecting metadata to the driver."""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from panelwright.errors import DataError
from panelwright.sources.storage import has_small_files

BROADCAST_ROWS = 500_000


def is_small(lookup: DataFrame, row_count: int | None = None) -> bool:
    """Return whether a lookup is small enough to broadcast, based on ``row_count`` if given or else on file size.

    File size is only a valid bound for DataFrames with about one row per stored row, such as dictionaries
    and catalogs.
    """
    return has_small_files(lookup) if row_count is None else row_count <= BROADCAST_ROWS


def broadcast_if_small(lookup: DataFrame, row_count: int | None = None) -> DataFrame:
    """Add a broadcast hint to a small lookup. Larger lookups use a shuffle join, where AQE handles skewed keys."""
    return F.broadcast(lookup) if is_small(lookup, row_count) else lookup


def prevent_broadcast(facts: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a table that grows with the panel, as compression makes Spark underestimate it."""
    return facts.hint("merge")


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect metadata such as dates or column headings. Exceeding ``limit`` rows raises rather than truncates."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise DataError(f"found more than {limit} {description}")
    return rows
