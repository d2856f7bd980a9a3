"""Shared operator helpers: collision-free column names, batched text UDFs, and intermediate tables."""

import threading
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from panelwright.llm.tokens import slices
from panelwright.sources.storage import (
    OwnFolder,
    StoragePath,
    resolve_job_folder,
    get_shared_folder,
)

Materializer = Callable[[DataFrame], DataFrame]
Batches = Iterator[pa.RecordBatch]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_conf_lock = threading.Lock()
_active_writes: Counter[SparkSession] = Counter()
_temp_materializer: ContextVar[Materializer | None] = ContextVar(
    "temporary_keep", default=None
)


def unique_column_name(frame: DataFrame, prefix: str = "_work") -> str:
    """Return a column name that does not already exist in ``frame``."""
    existing_names = {name.lower() for name in frame.columns}
    return next(
        name
        for suffix in count()
        if (name := f"{prefix}{suffix}") not in existing_names
    )


def with_struct_fields(frame: DataFrame, *structs: Column) -> DataFrame:
    """Add the structs' fields as columns. The explode stops downstream filters from re-evaluating them.

    :func:`batched_text_udf` structs added in the same call share a Python worker, and therefore its memory.
    """
    temp_col = unique_column_name(frame)
    frame = frame.withColumn(temp_col, F.explode(F.array(F.struct(*structs))))
    temp_schema = frame.schema[temp_col].dataType
    fields = {
        field: F.col(temp_col)[struct.name][field]
        for struct in temp_schema
        for field in struct.dataType.names
    }
    return frame.withColumns(fields).drop(temp_col)


def join_lookup(
    frame: DataFrame,
    lookup_df: DataFrame,
    join_keys: Mapping[str, Column],
    columns: Callable[[Column], Mapping[str, Column]] | None = None,
    how: str = "left",
) -> DataFrame:
    """Join ``frame`` to ``lookup_df`` on ``join_keys`` using null-safe equality.

    ``columns`` maps the matched row, as a struct, to the columns to add; the default is the lookup's non-key
    columns. Keys are computed before the join to avoid shuffling a text when only its hash is needed.
    """
    key_col = unique_column_name(frame, "_key")
    keyed_df = frame.withColumn(
        key_col, F.struct(*[value.alias(name) for name, value in join_keys.items()])
    )
    match_col = unique_column_name(frame, "_found")
    conditions = [
        F.col(key_col)[name].eqNullSafe(F.col(match_col)[name]) for name in join_keys
    ]
    joined_df = keyed_df.join(
        lookup_df.select(F.struct("*").alias(match_col)), conditions, how
    )
    value_cols = {
        name: F.col(match_col)[name]
        for name in lookup_df.columns
        if name not in join_keys
    }
    return joined_df.withColumns(
        dict(columns(F.col(match_col))) if columns else value_cols
    ).drop(key_col, match_col)


def batched_text_udf(
    func: Callable[..., Mapping[str, object]], schema_ddl: str
) -> Callable[..., Column]:
    """Build an Arrow UDF that calls ``func`` on about a megabyte of texts at a time, never splitting a text.

    ``func`` takes Arrow arrays, texts first, and returns a sequence of values for each field in ``schema_ddl``.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(schema))

    def compute_slice(columns: list[pa.Array]) -> pa.StructArray:
        values = func(*columns)
        arrays = [
            pa.array(values[field.name], field.type, from_pandas=True)
            for field in arrow_fields
        ]
        return pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    def compute_batch(*columns: pa.Array) -> pa.Array:
        result = pa.concat_arrays(
            [
                compute_slice([column[chunk] for column in columns])
                for chunk in slices(columns[0])
            ]
        )
        _release_memory()
        return result

    return F.arrow_udf(compute_batch, schema)


def map_batches(
    frame: DataFrame, work: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``work`` with ``mapInArrow``, releasing the worker's unused memory when the task ends."""

    def process_and_release(batches: Batches) -> Batches:
        yield from work(batches)
        _release_memory()

    return frame.mapInArrow(process_and_release, schema)


def _release_memory() -> None:
    """Release unused Arrow memory. Reused workers would otherwise retain their peak allocation and starve others."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def write_table(
    frame: DataFrame, location: StoragePath, compression: str = "snappy"
) -> DataFrame:
    """Write a new Parquet table and read it back. The write's shuffle files are never reused, so they are deleted."""
    with _shuffle_cleanup_enabled(frame.sparkSession):
        frame.write.parquet(str(location), compression=compression)
    return frame.sparkSession.read.schema(frame.schema).parquet(str(location))


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle cleanup if it is off. The setting is session-wide, so it is reset after the last active write."""
    with _conf_lock:
        is_overridden = (
            spark in _active_writes
            or spark.conf.get(_SHUFFLE_CLEANUP_CONF).lower() != "true"
        )
        if is_overridden:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
            _active_writes[spark] += 1
    try:
        yield
    finally:
        if is_overridden:
            with _conf_lock:
                _active_writes[spark] -= 1
                if not _active_writes[spark]:
                    del _active_writes[spark]
                    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "false")


def stored(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` in the shared checkpoint folder so that it survives executor loss."""
    if materialize := _temp_materializer.get():
        return materialize(frame)
    return write_table(frame, resolve_job_folder(frame.sparkSession, None, "corpus"))


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete tables created by :func:`stored` in this block on exit. Write out any results before the block ends."""
    with workspace(spark) as materialize:
        token = _temp_materializer.set(materialize)
        try:
            yield
        finally:
            _temp_materializer.reset(token)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a materializer like :func:`stored` whose tables are deleted on exit."""
    folder = OwnFolder.inside(get_shared_folder(spark) / "panelwright", "work-")
    table_ids = count()
    try:
        yield lambda frame: write_table(frame, folder / str(next(table_ids)))
    finally:
        folder.remove(folder)
