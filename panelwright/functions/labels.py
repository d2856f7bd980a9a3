"""Helpers for looking up labels and for building and splitting composite labels."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = "/"


def to_map_column(entries: Mapping[str, object]) -> Column:
    """Build a map column from constant keys and literal or column values."""
    return F.create_map(*[F.lit(part) for entry in entries.items() for part in entry])


def join_label_parts(*parts: Column | str) -> Column:
    return F.concat_ws(SEPARATOR, *parts)


def label_part(label: str, position: int) -> Column:
    """Return the part of a composite label at the zero-based ``position``."""
    return F.split(label, SEPARATOR)[position]


def sql_name(column: str) -> str:
    return f"`{column.replace('`', '``')}`"


def sql_string_literal(text: str | None) -> str:
    """Render a string as a SQL literal, hex-encoded so that no character needs escaping."""
    return "string(NULL)" if text is None else f"string(X'{text.encode().hex()}')"
