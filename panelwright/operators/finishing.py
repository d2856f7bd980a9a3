"""Report post-processing: small-cell suppression, filtering, deduplication, top-N selection and pivoting."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelwright.errors import RequestError, require_known
from panelwright.functions.predicates import Predicate
from panelwright.operators.filters import checked_where
from panelwright.operators.ordering import (
    first_row_per_key,
    sort_keys,
    sort_report,
    top_n,
)
from panelwright.operators.reshape import mark_suppressed, mask_small_cells
from panelwright.sources.wide_sheet import Headings, WideSheet


@dataclass(frozen=True)
class PostProcessing:
    """Post-processing options, listed in the order they are applied.

    ``min_sample`` masks the statistics of cells whose ``sample_n`` is below it, and ``keep`` filters
    rows. Rows are ranked by ``order``, deduplicated to the first row per ``unique`` key, and limited to
    the ``top`` rows, overall or per ``top_per`` key. The output sheet is pivoted on ``columns``.
    """

    min_sample: int | None = None
    keep: Predicate = None
    order: Mapping[str, str | Sequence[object]] = field(default_factory=dict)
    unique: Sequence[str] = ()
    top: int | None = None
    top_per: Sequence[str] = ()
    columns: str | None = None

    def __post_init__(self) -> None:
        if (self.unique or self.top is not None) and not self.order:
            raise RequestError("unique and top rows need an order")

    def apply(self, report: DataFrame, statistics: Sequence[str]) -> DataFrame:
        referenced_cols = [
            *self.order,
            *self.unique,
            *self.top_per,
            *([self.columns] if self.columns else []),
        ]
        require_known("column", referenced_cols, report.columns)
        cell_keys = [name for name in report.columns if name not in statistics]
        order_by = [*sort_keys(self.order), *cell_keys]
        if self.min_sample is not None:
            if "sample_n" not in statistics:
                raise RequestError("min_sample needs the statistic sample_n")
            report = mask_small_cells(
                report, _maskable_statistics(statistics), self.min_sample
            )
        report = checked_where(report, self.keep)
        if self.unique:
            report = first_row_per_key(report, order_by, self.unique)
        return (
            report
            if self.top is None
            else top_n(report, order_by, self.top, self.top_per)
        )

    def sheets(
        self, name: str, report: DataFrame, statistics: Sequence[str]
    ) -> dict[str, DataFrame | WideSheet]:
        """Build the output sheet. Pivoted rows are sorted by the position of their first cell in long format."""
        if not self.columns:
            return {name: self._marked(sort_report(report, self.order), statistics)}
        row_keys = [
            col
            for col in report.columns
            if col not in (*statistics, self.columns, "place", "suppressed")
        ]
        row_window = Window.partitionBy(*row_keys).orderBy(*sort_keys(self.order))
        sort_aliases = {
            f"_first_{col}": col for col in self.order if col != self.columns
        }
        sortable_df = report.withColumns(
            {
                alias: F.first(col).over(row_window)
                for alias, col in sort_aliases.items()
            }
        )
        heading_order = sort_keys({self.columns: self.order.get(self.columns, "asc")})
        sheet = WideSheet(
            self._marked(sortable_df, statistics),
            [*row_keys, *sort_aliases],
            [self.columns],
            statistics,
            headings=Headings.found_in(report, [self.columns], heading_order),
            order=sort_keys(
                {alias: self.order[col] for alias, col in sort_aliases.items()}
            ),
            hidden=list(sort_aliases),
        )
        return {name: sheet}

    def _marked(self, report: DataFrame, statistics: Sequence[str]) -> DataFrame:
        return (
            report
            if self.min_sample is None
            else mark_suppressed(report, _maskable_statistics(statistics)).drop(
                "suppressed"
            )
        )


def _maskable_statistics(statistics: Sequence[str]) -> list[str]:
    return [name for name in statistics if name != "sample_n"]
