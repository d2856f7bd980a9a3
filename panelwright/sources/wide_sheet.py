"""Export matrices of any width as delimited text, without creating a Spark column per heading.

A pivot materializes a column for every heading in every row, and its query plan grows with the number of
headings. Instead, headings are indexed in a lookup table, each line is a sparse list of populated cells with
their positions, and the writing task pads the gaps with the fill value. Only populated cells are shuffled.
"""

import csv
import io
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import NumericType, StructType

from panelwright.errors import DataError, RequestError, require_known
from panelwright.functions.labels import sql_name, sql_string_literal
from panelwright.operators.bounds import broadcast_if_small
from panelwright.operators.reshape import MAX_SHEET_COLUMNS, union_by_name
from panelwright.sources.delimited import TextFormat, join_array_columns
from panelwright.sources.storage import StoragePath, staged

MAX_HEADINGS = 2_000_000
FIELDS_PER_FILE = 16_000_000

_CELLS_PER_BATCH = 50_000


@dataclass(frozen=True)
class Headings:
    """A lookup ``table`` of ``count`` headings: ``_heading`` (a struct of the keys) and ``_place`` (1-based position)."""

    table: DataFrame
    count: int

    @classmethod
    def found_in(
        cls, report: DataFrame, keys: Sequence[str], order: Sequence[Column | str] = ()
    ) -> "Headings":
        """Index the distinct ``keys``, sorted by ``order`` and then by key, nulls last. ``order`` may use aggregates."""
        if not keys:
            raise RequestError("a wide sheet needs a heading key")
        sorted_keys = (
            report.groupBy(*keys)
            .agg(F.count("*"))
            .orderBy(*order, *map(F.asc_nulls_last, keys))
        )
        headings = (
            sorted_keys.limit(MAX_HEADINGS + 1)
            .coalesce(1)
            .select(F.struct(*keys).alias("_heading"))
        )
        table = staged(
            headings.withColumn("_place", F.monotonically_increasing_id() + 1)
        )
        if (count := table.count()) > MAX_HEADINGS:
            raise DataError(
                f"a sheet cannot have more than {MAX_HEADINGS} headings; export the report in long form"
            )
        return cls(table, count)

    @classmethod
    def listed(
        cls, report: DataFrame, key: str, values: Sequence[object]
    ) -> "Headings":
        """Index exactly the given values of one key, in order, whether or not they occur in the report."""
        values_array = F.lit(list(values)).cast(
            f"array<{report.schema[key].dataType.simpleString()}>"
        )
        table = report.sparkSession.tvf.posexplode(values_array).toDF("_before", key)
        return cls(
            table.select(
                F.struct(key).alias("_heading"), F.expr("_before + 1L AS _place")
            ),
            len(values),
        )


@dataclass(frozen=True)
class WideSheet:
    """A long-format ``report`` pivoted to one line per ``rows`` value and one column per ``<heading> <measure>`` pair.

    A heading is the values of ``heading_keys`` joined by spaces; with a single measure it is the whole column name.
    ``headings`` may list the values of a single key. Lines are sorted by ``order`` and ``rows``; ``hidden`` row
    columns are used for sorting but not written. Missing cells hold ``fill``. If several rows map to the same cell,
    only one is written.

    ``columns`` is the maximum page width and defaults to the worksheet column limit. Wider sheets continue in
    ``<name>.2`` and so on.
    """

    report: DataFrame
    rows: Sequence[str]
    heading_keys: Sequence[str]
    measures: Sequence[str]
    headings: Headings | Sequence[object] | None = None
    fill: str | float | None = None
    order: Sequence[Column] = ()
    hidden: Sequence[str] = ()
    columns: int | None = None

    def __post_init__(self) -> None:
        require_known(
            "column",
            [*self.rows, *self.heading_keys, *self.measures],
            self.report.columns,
        )
        if not self.measures:
            raise RequestError("a wide sheet needs a measure")

    def write(self, folder: StoragePath, text: TextFormat) -> None:
        """Write each page into a new folder, with the header in every file and every field on every line."""
        for page_path, positions in self._pages(folder).items():
            lines_per_file = max(
                FIELDS_PER_FILE // max(len(positions) * len(self.measures), 1), 1
            )
            text.write_lines(
                self._lines(positions, text),
                self._header(positions, text),
                page_path,
                lines_per_file,
            )

    def read(self, folder: StoragePath, text: TextFormat) -> DataFrame:
        """Read all pages with :func:`read_filled_cells`, numbering ``place`` continuously across pages."""
        return union_by_name(
            read_filled_cells(page_path, self._shown_rows, text, self.fill).withColumn(
                "place", F.col("place") + (positions.start - 1) * len(self.measures)
            )
            for page_path, positions in self._pages(folder).items()
        )

    @property
    def _shown_rows(self) -> list[str]:
        return [name for name in self.rows if name not in self.hidden]

    @cached_property
    def _headings(self) -> Headings:
        if self.headings is None:
            return Headings.found_in(self.report, self.heading_keys)
        if isinstance(self.headings, Headings):
            return self.headings
        return Headings.listed(self.report, *self.heading_keys, self.headings)

    def _pages(self, folder: StoragePath) -> dict[StoragePath, range]:
        page_size = max(
            ((self.columns or MAX_SHEET_COLUMNS) - len(self._shown_rows))
            // len(self.measures),
            1,
        )
        positions = range(1, self._headings.count + 1)
        pages = [
            positions[start : start + page_size]
            for start in range(0, max(len(positions), 1), page_size)
        ]
        overflow_paths = [
            StoragePath(folder.spark, f"{folder}.{page_no}")
            for page_no in range(2, len(pages) + 1)
        ]
        return dict(zip([folder, *overflow_paths], pages))

    def _header(self, positions: range, text: TextFormat) -> Column:
        heading_sql = " || ' ' || ".join(
            f"nvl(string(_heading.{sql_name(key)}), 'None')"
            for key in self.heading_keys
        )
        suffixes = (
            [f" {name}" for name in self.measures] if len(self.measures) > 1 else [""]
        )
        header_cells = _collect_page_cells(
            [f"{heading_sql} || {sql_string_literal(suffix)}" for suffix in suffixes],
            positions,
            text,
        )
        line = self._line(
            [sql_string_literal(name) for name in self._shown_rows], positions, text
        )
        return self._headings.table.coalesce(1).agg(header_cells).select(line).scalar()

    def _lines(self, positions: range, text: TextFormat) -> DataFrame:
        """Build a page's data lines. One range-partitioning shuffle serves both the aggregation and the final sort."""
        join_condition = F.expr(
            f"_heading = struct({', '.join(map(sql_name, self.heading_keys))})"
        )
        cells = self.report.join(
            broadcast_if_small(self._headings.table, self._headings.count),
            join_condition,
            "left",
        )
        sort_keys = [*self.order, *self.rows] or [F.lit(True)]
        values = [self._or_fill(sql_name(name), name) for name in self.measures]
        grouped_df = (
            cells.repartitionByRange(*sort_keys)
            .groupBy(*self.rows)
            .agg(_collect_page_cells(values, positions, text))
        )
        sorted_df = join_array_columns(
            grouped_df.sortWithinPartitions(*sort_keys), self._shown_rows
        )
        return sorted_df.select(
            self._line([sql_name(name) for name in self._shown_rows], positions, text)
        )

    def _or_fill(self, value: str, measure: str) -> str:
        data_type = self.report.schema[measure].dataType
        output_type = (
            data_type.simpleString()
            if isinstance(data_type, NumericType) and not isinstance(self.fill, str)
            else "string"
        )
        fill_sql = (
            sql_string_literal(self.fill)
            if self.fill is None or isinstance(self.fill, str)
            else repr(self.fill)
        )
        return f"coalesce(cast({value} AS {output_type}), cast({fill_sql} AS {output_type}))"

    def _line(self, keys: Sequence[str], positions: range, text: TextFormat) -> Column:
        """Render one line, padding the skipped positions before each populated cell and at the end of the page."""
        padding_sql = text.fields_sql(
            ["''", *(self._or_fill("NULL", name) for name in self.measures)]
        )
        cells_sql = f"""array_join(zip_with(
            array_prepend(_cells._place, {positions.start - 1}L),
            array_append(_cells, struct({positions.stop}L AS _place, '' AS fields)),
            (_before, _cell) -> if(
                _cell._place > _before, repeat({padding_sql}, int(_cell._place - _before - 1)) || _cell.fields, NULL
            )
        ), '')"""
        return F.expr(
            f"{text.fields_sql(keys)} || {cells_sql}"
            if keys
            else f"substr({cells_sql}, {len(text.separator) + 1})"
        )


def read_filled_cells(
    folder: StoragePath,
    keys: Sequence[str],
    text: TextFormat,
    fill: str | float | None = None,
) -> DataFrame:
    """Read a written sheet in long format: the line's ``keys``, ``heading``, ``place`` and ``value``.

    Keys and values are read as strings. Cells that are empty or equal to ``fill`` are dropped, and empty keys become
    null. Each task reads one file at a time.
    """
    if len(text.separator) != 1:
        raise RequestError(
            "only sheets with a separator of one character can be read back"
        )
    fields = [
        *(f"`{key}` string" for key in keys),
        "heading string",
        "place int",
        "value string",
    ]
    schema = StructType.fromDDL(", ".join(fields))
    cell_type = pa.struct(to_arrow_schema(schema))
    n_keys = len(keys)
    separator = text.separator
    encoding = text.encoding

    def parse_cells(content: pa.Buffer) -> Iterator[tuple]:
        lines = csv.reader(
            io.TextIOWrapper(pa.BufferReader(content), encoding, newline=""),
            delimiter=separator,
        )
        headings = next(lines, [])[n_keys:]
        for line in lines:
            key = [field or None for field in line[:n_keys]]
            yield from (
                (*key, headings[i], i + 1, value)
                for i, value in enumerate(line[n_keys:])
                if value
            )

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(2**31 - 1)
        cells = (
            cell
            for batch in batches
            for file in batch["content"]
            for cell in parse_cells(file.as_buffer())
        )
        while chunk := list(islice(cells, _CELLS_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, cell_type))

    cells = (
        folder.spark.read.format("binaryFile")
        .load(str(folder))
        .select("content")
        .mapInArrow(read_files, schema)
    )
    value = (
        F.col("value") if isinstance(fill, str) else F.col("value").try_cast("double")
    )
    return cells if fill is None else cells.where(~value.eqNullSafe(fill))


def _collect_page_cells(
    values: Sequence[str], positions: range, text: TextFormat
) -> Column:
    """Aggregate a page's cells into the sorted ``_cells`` array. An empty first field prefixes each with a separator."""
    fields_sql = text.fields_sql(["''", *values])
    cell_sql = f"if(_place BETWEEN {positions.start} AND {positions.stop - 1}, struct(_place, {fields_sql} AS fields), NULL)"
    return F.expr(f"sort_array(collect_list({cell_sql})) AS _cells")
