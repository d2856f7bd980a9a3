"""Read input tables, each stored as a Parquet file or folder ``<name>.parquet`` in the data directory."""

from collections.abc import Callable, Iterable
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.errors import DataError, require_known
from panelwright.sources.schemas import TABLE_SCHEMAS
from panelwright.sources.storage import StoragePath


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema. The table may be partitioned by any of its columns."""
    require_known("table", [name], TABLE_SCHEMAS)
    try:
        return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            f"{data_dir}/{name}.parquet"
        )
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise DataError(f"{data_dir} has no table {name}.parquet") from error


class LazyDataFrame:
    """A proxy that loads its DataFrame on first access, so that a job requires only the tables it actually reads."""

    def __init__(self, open_table: Callable[[], DataFrame]) -> None:
        self._open_table = open_table

    @cached_property
    def _table(self) -> DataFrame:
        return self._open_table()

    def __getattr__(self, name: str) -> object:
        return getattr(self._table, name)


def compute_files_version(spark: SparkSession, locations: Iterable[str]) -> int | None:
    """Return a metadata fingerprint that changes when a file is added, removed or rewritten. No file is opened."""
    paths = [
        location for location in locations if StoragePath(spark, location).exists()
    ]
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    return files.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()[0]
