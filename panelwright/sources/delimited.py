"""Read and write spreadsheet-compatible delimited text that round-trips unchanged."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from panelwright.errors import RequestError
from panelwright.functions.labels import sql_string_literal
from panelwright.sources.storage import OwnFolder, StoragePath

# Stay below the worksheet limit of 1,048,576 rows.
ROWS_PER_FILE = 1_000_000


@dataclass(frozen=True)
class TextFormat:
    separator: str = ","
    encoding: str = "UTF-8"
    rows_per_file: int = ROWS_PER_FILE

    def __post_init__(self) -> None:
        if self.rows_per_file < 1:
            raise RequestError("rows_per_file must be at least 1")

    def write(self, df: DataFrame, folder: str) -> None:
        """Write CSV files with headers to a new folder. Each array column is joined into a single string field."""
        writer = join_array_columns(df, df.columns).write
        writer.options(
            **self._dialect(), maxRecordsPerFile=self.rows_per_file, emptyValue=""
        ).csv(folder)

    def fields_sql(self, expressions: Sequence[str]) -> str:
        """Return SQL that serializes ``expressions`` as a CSV line fragment, exactly as :meth:`write` would."""
        struct_fields = ", ".join(
            f"{expr} AS field{i}" for i, expr in enumerate(expressions)
        )
        options = ", ".join(
            f"'{name}', {sql_string_literal(str(value))}"
            for name, value in self._dialect().items()
        )
        return f"coalesce(to_csv(struct({struct_fields}), map({options}, 'emptyValue', '')), '')"

    def write_lines(
        self,
        lines: DataFrame,
        header: Column,
        folder: StoragePath,
        max_rows_per_file: int,
    ) -> None:
        """Like :meth:`write`, but for one column of preformatted lines. Empty input produces a header-only file."""
        rows_per_file = min(self.rows_per_file, max_rows_per_file)
        # The lower 33 bits of this ID are the row number within the partition.
        is_first_in_file = F.expr(
            f"monotonically_increasing_id() % {1 << 33} % {rows_per_file} = 0"
        )
        # Plain UTF-16 would emit a byte order mark (BOM) on every line, so add one per file manually.
        bom, encoding = (
            ("\ufeff", "UTF-16BE")
            if self.encoding.upper() == "UTF-16"
            else ("", self.encoding)
        )
        header_line = F.concat(F.lit(bom), header)

        def write_files(df: DataFrame, text: Column) -> int:
            staging_dir = OwnFolder.inside(folder, "_draft-")
            writer = df.select(F.encode(text, encoding).cast("string")).write
            writer.options(encoding=encoding, maxRecordsPerFile=rows_per_file).text(
                str(staging_dir), lineSep="\n"
            )
            files = [
                staging_dir / name
                for name in staging_dir.names()
                if name.startswith("part-") and (staging_dir / name).size()
            ]
            for file in files:
                file.move_to(folder / f"{file.name.removesuffix('.txt')}.csv")
            staging_dir.remove(staging_dir)
            return len(files)

        if folder.exists():
            raise RequestError(
                f"{folder} exists already, and sheets are never overwritten"
            )
        if not write_files(
            lines.toDF("line"),
            F.concat_ws("\n", F.when(is_first_in_file, header_line), "line"),
        ):
            write_files(folder.spark.range(1, numPartitions=1), header_line)

    def read(
        self, spark: SparkSession, folder: str, schema: StructType | str
    ) -> DataFrame:
        """Read files written in this format. Empty strings are read as null."""
        return spark.read.options(
            **self._dialect(), multiLine=True, mode="FAILFAST"
        ).csv(folder, schema)

    def _dialect(self) -> dict[str, str | bool]:
        return {
            "header": True,
            "sep": self.separator,
            "encoding": self.encoding,
            "escape": '"',
            "lineSep": "\n",
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }


def join_array_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert each array column among ``columns`` to a semicolon-separated string."""
    array_columns = [
        field.name
        for field in df.schema
        if field.name in columns and isinstance(field.dataType, ArrayType)
    ]
    return df.withColumns(
        {name: F.array_join(df[name], "; ") for name in array_columns}
    )
