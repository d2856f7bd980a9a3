"""Numeric bands (buckets), such as 3+ contacts or 5-9 minutes. Bands over the same measure may overlap."""

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelwright.errors import RequestError


@dataclass(frozen=True)
class Band:
    low: int
    high: int | None = None

    @property
    def label(self) -> str:
        return f"{self.low}+" if self.high is None else f"{self.low}-{self.high}"

    @property
    def slug(self) -> str:
        """The label in a form that is safe to use in column names."""
        return f"{self.low}_{'plus' if self.high is None else self.high}"

    def sql(self, value: str, *, high_included: bool = True) -> str:
        """Return a SQL predicate testing whether the expression ``value`` falls within the band."""
        upper_clause = (
            ""
            if self.high is None
            else f" AND {value} {'<=' if high_included else '<'} {self.high}"
        )
        return f"({value} >= {self.low}{upper_clause})"

    def holds(self, value: str) -> Column:
        return F.expr(self.sql(value))


def parse_bands(labels: Iterable[str]) -> list[Band]:
    """Parse labels such as ``3+`` and ``4-7`` into a deduplicated list of bands."""
    bands = []
    for label in labels:
        match = re.fullmatch(r"(\d+)(?:\+|-(\d+))", label)
        if not match or (match[2] and int(match[2]) < int(match[1])):
            raise RequestError(f"{label!r} is not a band such as '3+' or '4-7'")
        bands.append(Band(int(match[1]), int(match[2]) if match[2] else None))
    return list(dict.fromkeys(bands))


def parse_scale(labels: Iterable[str]) -> dict[str, Band]:
    """Parse non-overlapping bands, keyed by label. Also accepts single values and upper bounds such as ``-4``."""
    scale = {
        label: parse_bands([re.sub(r"^(\d+)$", r"\1-\1", re.sub("^-", "0-", label))])[0]
        for label in labels
    }
    sorted_bands = sorted(scale.values(), key=lambda band: band.low)
    if not scale or any(
        lower.high is None or lower.high >= upper.low
        for lower, upper in pairwise(sorted_bands)
    ):
        raise RequestError(
            f"a scale needs bands that do not overlap, not {list(scale)}"
        )
    return scale


def find_missing_bands(bands: Iterable[Band]) -> list[Band]:
    """Return the bands needed to fill the gaps in a scale so that it covers all non-negative values."""
    gaps, low = [], 0
    for band in sorted(bands, key=lambda band: band.low):
        if band.low > low:
            gaps.append(Band(low, band.low - 1))
        if band.high is None:
            return gaps
        low = band.high + 1
    return [*gaps, Band(low)]


def band_label(value: str, labels: Iterable[str]) -> Column:
    """Return the label of the band containing ``value``, or null if none matches."""
    return F.coalesce(
        *[
            F.when(band.holds(value), label)
            for label, band in parse_scale(labels).items()
        ]
    )


def band_columns(
    metric_templates: Mapping[str, str], labels: Iterable[str]
) -> list[str]:
    """Return the wide-format column name for each band and metric. ``{}`` in a template stands for the band slug."""
    return [
        template.format(band.slug)
        for band in parse_bands(labels)
        for template in metric_templates.values()
    ]


def band_struct_array(
    metric_templates: Mapping[str, str], labels: Iterable[str], **constants: str
) -> Column:
    """Pack the wide-format band columns into an array with one struct per band, for unpivoting with ``inline``."""
    structs = [
        F.struct(
            *[
                F.lit(value).alias(name)
                for name, value in {**constants, "band": band.label}.items()
            ],
            *[
                F.col(template.format(band.slug)).alias(name)
                for name, template in metric_templates.items()
            ],
        )
        for band in parse_bands(labels)
    ]
    return F.array(*structs)
