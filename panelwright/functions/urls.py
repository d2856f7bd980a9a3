"""Lenient URL parsing. Panel meters log URLs that a strict URI parser would reject."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def url_host(url: Column) -> Column:
    """Extract the lowercase host without the port, or null if the URL has no scheme."""
    return F.when(
        url.contains("://"), F.lower(F.regexp_extract(url, r"://([^/?#:]*)", 1))
    )


def url_path(url: Column) -> Column:
    """Extract the path without the query or fragment, or an empty string if the URL has no path."""
    return F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1)
