"""Broadcast time conversions. A broadcast day runs from 05:00 to 29:00, measured in seconds since midnight."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelwright.errors import RequestError
from panelwright.functions.numbers import Value, as_column

DAY_START = 5 * 3600
DAY_END = 29 * 3600
DAY_SECONDS = DAY_END - DAY_START


def parse_clock(text: str) -> int:
    """Parse ``HH:MM`` or ``HH:MM:SS`` into seconds since midnight, e.g. ``25:30`` becomes 91800."""
    match = re.fullmatch(r"(\d{1,2}):([0-5]\d)(?::([0-5]\d))?", text)
    seconds = (
        int(match[1]) * 3600 + int(match[2]) * 60 + int(match[3] or 0) if match else -1
    )
    if not DAY_START <= seconds <= DAY_END:
        raise RequestError(f"{text!r} is not a time from 05:00 to 29:00")
    return seconds


def elapsed_units(seconds: Value, unit: int | Column) -> Column:
    """Return the number of complete ``unit``-second intervals in ``seconds``."""
    return F.floor(as_column(seconds) / unit).cast("int")


def seconds_to_hhmmss(seconds: Value) -> Column:
    """Convert seconds to an HHMMSS number, e.g. 91800 becomes 253000."""
    seconds = as_column(seconds)
    return (
        elapsed_units(seconds, 3600) * 10000
        + elapsed_units(seconds % 3600, 60) * 100
        + seconds % 60
    )


def hhmmss_to_seconds(hhmmss: Value) -> Column:
    """Convert an HHMMSS number to seconds. Inverse of :func:`seconds_to_hhmmss`."""
    hhmmss = as_column(hhmmss)
    return (
        elapsed_units(hhmmss, 10000) * 3600
        + elapsed_units(hhmmss % 10000, 100) * 60
        + hhmmss % 100
    )


def format_clock(seconds: Value) -> Column:
    """Format seconds as ``HH:MM:SS``. Hours may exceed 23."""
    seconds = as_column(seconds)
    fields = (
        elapsed_units(seconds, 3600),
        elapsed_units(seconds % 3600, 60),
        seconds % 60,
    )
    return F.concat_ws(
        ":",
        *[F.concat(F.when(field < 10, "0").otherwise(""), field) for field in fields],
    )


def to_local_timestamp(research_date: Value, seconds: Value) -> Column:
    """Convert a broadcast date and time to a local timestamp."""
    midnight = as_column(research_date).cast("timestamp_ntz")
    return F.timestamp_add("SECOND", as_column(seconds), midnight)


def broadcast_date(timestamp: Value) -> Column:
    """Return the broadcast date of a local timestamp. Times before 05:00 belong to the previous day."""
    return F.timestamp_add("SECOND", F.lit(-DAY_START), as_column(timestamp)).cast(
        "date"
    )


def broadcast_seconds(timestamp: Value) -> Column:
    """Convert a local timestamp to seconds since midnight of its broadcast date."""
    midnight = broadcast_date(timestamp).cast("timestamp_ntz")
    return F.timestamp_diff("SECOND", midnight, as_column(timestamp)).cast("int")
