"""Report post-processing: small-cell suppression, unions, subtotals and pivots."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwright.functions.predicates import Predicate, holds
from panelwright.operators.bounds import collect_bounded

MIN_SAMPLE = 5
SUPPRESSED_MARK = "~"
# Maximum number of columns in a worksheet.
MAX_SHEET_COLUMNS = 16_384


def mask_small_cells(
    cells: DataFrame,
    measures: Sequence[str],
    min_sample: int = MIN_SAMPLE,
    *,
    exempt: Predicate = "false",
) -> DataFrame:
    """Set ``measures`` to null where ``sample_n`` is missing or too small, and flag those cells as ``suppressed``."""
    is_suppressed = ~holds(F.col("sample_n") >= min_sample) & ~holds(exempt)
    flagged_df = cells.withColumn("suppressed", is_suppressed)
    return flagged_df.withColumns(
        {name: F.when(~F.col("suppressed"), F.col(name)) for name in measures}
    )


def mark_suppressed(cells: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Cast ``measures`` to strings for worksheet output, using ``SUPPRESSED_MARK`` for suppressed cells."""
    marker = F.when(F.col("suppressed"), SUPPRESSED_MARK)
    return cells.withColumns(
        {name: marker.otherwise(F.col(name).cast("string")) for name in measures}
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_labels(
    label_col: str, dfs_by_label: Mapping[str, DataFrame]
) -> DataFrame:
    return union_by_name(
        df.select(F.lit(label).alias(label_col), "*")
        for label, df in dfs_by_label.items()
    )


def unpivot_attributes(df: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Unpivot the attribute columns into ``attribute`` and ``attribute_value``, casting the values to strings."""
    string_df = df.withColumns(
        {name: F.col(name).cast("string") for name in attributes}
    )
    return unpivot_report(string_df, attributes, "attribute", "attribute_value")


def explode_levels(
    df: DataFrame, level_col: str, levels: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Explode each row into one row per hierarchy level, setting the keys outside that level to null.

    Grouping by ``level_col`` and the keys then aggregates all levels at once. Unlike ``rollup``, this
    allows the intermediate per-respondent aggregation that unduplicated reach requires.
    """
    keys = dict.fromkeys(key for level_keys in levels.values() for key in level_keys)
    exploded_df = df.withColumn(level_col, F.explode(F.lit(list(levels))))
    return exploded_df.withColumns(
        {
            key: F.when(
                F.col(level_col).isin([name for name in levels if key in levels[name]]),
                F.col(key),
            )
            for key in keys
        }
    )


def unpivot_report(
    report: DataFrame, measures: Sequence[str], variable_col: str, value_col: str
) -> DataFrame:
    """Unpivot ``measures`` from columns into rows."""
    id_cols = [column for column in report.columns if column not in measures]
    return report.unpivot(id_cols, list(measures), variable_col, value_col)


def collect_headings(report: DataFrame, pivot_col: str) -> list[object]:
    """Return the sorted distinct values of ``pivot_col``, nulls last. Raise if there are more than ``MAX_SHEET_COLUMNS``."""
    rows = collect_bounded(
        report.select(pivot_col).distinct(),
        MAX_SHEET_COLUMNS,
        f"values of {pivot_col} to make columns of",
    )
    return sorted(
        (value for (value,) in rows), key=lambda value: (value is None, value)
    )


def pivot_report(
    report: DataFrame,
    row_keys: Sequence[str],
    pivot_col: str,
    measures: Sequence[str],
    *,
    headings: Sequence[object] | None = None,
    fill: object = None,
    order: Sequence[Column] = (),
    hidden: Sequence[str] = (),
) -> DataFrame:
    """Pivot a long report into one ``<heading> <measure>`` column per pair, sorted by ``order`` and ``row_keys``.

    With a single measure, columns are named by the heading alone. Nulls are replaced with ``fill``. Row keys
    listed in ``hidden`` are used for sorting and then dropped. This is intended for further processing of a few
    columns; to write a matrix of arbitrary width, use ``WideSheet``.
    """
    if headings is None:
        headings = collect_headings(report, pivot_col)
    if not headings:
        return (
            report.select(*row_keys).distinct().orderBy(*order, *row_keys).drop(*hidden)
        )
    # Range-partition once so that both pivot aggregations and the final sort share a single shuffle.
    partitioned_df = report.repartitionByRange(*order, *row_keys)
    pivoted_df = (
        partitioned_df.groupBy(*row_keys)
        .pivot(pivot_col, list(headings))
        .agg(*[F.first(name) for name in measures])
    )
    output_cols = [
        f"{value} {name}" if len(measures) > 1 else str(value)
        for value in headings
        for name in measures
    ]
    renamed_df = pivoted_df.toDF(
        *row_keys, *[f"_{index}" for index in range(len(output_cols))]
    )
    if fill is not None:
        renamed_df = renamed_df.fillna(fill, renamed_df.columns[len(row_keys) :])
    sorted_df = renamed_df.sortWithinPartitions(*order, *row_keys)
    return sorted_df.drop(*hidden).toDF(
        *[name for name in row_keys if name not in hidden], *output_cols
    )
