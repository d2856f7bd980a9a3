"""Read delivered zip and tar.gz archives as DataFrames.

Loading takes two passes so that superseded files are never stored. The first pass lists each archive's members
and their offsets, Spark filters that listing to the required members, and the second pass reads them by offset.
A large zip is split across tasks by byte range, like any splittable file.
"""

import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelwright.operators.bounds import broadcast_if_small
from panelwright.sources.part_table import PartTable
from panelwright.sources.ranged import can_seek, list_data_files
from panelwright.sources.storage import StoragePath
from panelwright.sources.unpack import (
    BLOCK_BYTES,
    ArchiveMember,
    describe,
    fetch_members,
    records,
)

DELIVERY_ORDER = ("delivered_at", "file_id", "position")
DELIVERY_METADATA_SCHEMA = "delivered_at timestamp_ntz, file_id bigint"
SPLIT_BYTES = 32 * 1024 * 1024

# A zip member's offset points to its compressed data. Tar members are not compressed individually, so their
# offset points to the member header in the decompressed stream.
_LOCATION_TYPE = "struct<offset: bigint, size_bytes: bigint, packed_bytes: bigint, method: int, crc32: bigint>"
_LISTING_SCHEMA = (
    "file_id bigint, file_name string, delivered_at timestamp_ntz, format string, members "
    f"array<struct<position: int, member: string, location: {_LOCATION_TYPE}, header: array<string>, records: bigint>>"
)


def order_by_latest_delivery() -> list[Column]:
    return [F.desc(name) for name in DELIVERY_ORDER]


def filter_newer_than_stored(members: DataFrame, table: PartTable) -> DataFrame:
    """Keep members whose part is missing from ``table`` or was loaded from an earlier delivery.

    The table's index must include the ``DELIVERY_METADATA_SCHEMA`` columns.
    """
    version = F.struct("delivered_at", "file_id")
    joined = members.join(
        table.parts().select(*table.key, version.alias("stored")), table.key, "left"
    )
    return joined.where(F.col("stored").isNull() | (version > F.col("stored")))


def read_delivery_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List archives under a folder recursively, like the ``delivery_file`` table but with ``uri`` and ``length``.

    On file systems that only Spark can open, rows have a ``payload`` instead, so each archive must fit in task memory.
    """
    uri_columns = [F.col("_metadata.file_path").alias("uri"), "length"]
    return list_data_files(spark, folder).select(
        F.xxhash64("path", "modificationTime").alias("file_id"),
        F.substring_index("path", "/", -1).alias("file_name"),
        F.col("modificationTime").cast("timestamp_ntz").alias("delivered_at"),
        *(
            uri_columns
            if can_seek(StoragePath(spark, folder).qualified())
            else [F.col("content").alias("payload")]
        ),
    )


def list_members(
    deliveries: DataFrame, archive_format: str | None = None, counted: str | None = None
) -> DataFrame:
    """Return one row per member of each readable archive whose format and file extension match ``archive_format``.

    If no format is given, all files are listed, and an unreadable or empty file yields a single row with a null
    ``member``. ``header`` and ``records`` are populated for members matching the ``counted`` regex.
    """
    if archive_format:
        deliveries = deliveries.where(
            F.lower("file_name").endswith(f".{archive_format}")
        )
    schema = to_arrow_schema(StructType.fromDDL(_LISTING_SCHEMA))
    pattern = re.compile(counted) if counted else None
    split_bytes = SPLIT_BYTES

    def list_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            files = batch.drop_columns("source").to_pylist()
            for file, source in zip(files, batch["source"]):
                split = (
                    range(file["split"], file["split"] + split_bytes)
                    if "split" in file
                    else None
                )
                file |= describe(source.as_py(), pattern, split)
            yield pa.RecordBatch.from_pylist(files, schema)

    if "uri" in deliveries.columns:
        splits = deliveries.withColumn(
            "split", F.explode(F.sequence(F.lit(0), "length", F.lit(split_bytes)))
        )
        repartitioned = splits.withColumnRenamed("uri", "source").repartition(
            _estimate_task_count(deliveries), "file_id", "split"
        )
        listing = _merge_split_listings(
            repartitioned.mapInArrow(list_batches, _LISTING_SCHEMA)
        )
    else:
        repartitioned = deliveries.withColumnRenamed("payload", "source").repartition(
            _estimate_task_count(deliveries), "file_id"
        )
        listing = repartitioned.mapInArrow(list_batches, _LISTING_SCHEMA)
    members = listing.select("*", F.inline_outer("members")).drop("members")
    return (
        members.where(F.col("format") == archive_format).dropna(subset="member")
        if archive_format
        else members
    )


def read_members(
    deliveries: DataFrame,
    members: DataFrame,
    labels: Sequence[str],
    columns: Mapping[str, str],
    count: int,
) -> DataFrame:
    """Read the records of ``members`` as string columns, prefixed with each member's ``labels`` columns.

    ``columns`` maps output column names to header names. ``count`` is the number of members.
    """
    labeled_members = members.withColumns(
        {label: F.col(label).cast("string") for label in labels}
    )
    fields = ", ".join(f"`{name}` string" for name in columns)
    return map_members(
        deliveries,
        labeled_members,
        labels,
        partial(records, columns=list(columns.values())),
        fields,
        count,
    )


def map_members(
    deliveries: DataFrame,
    members: DataFrame,
    labels: Sequence[str],
    read_member: Callable[[ArchiveMember], Iterator[pa.RecordBatch]],
    fields: str,
    count: int | None = None,
) -> DataFrame:
    """Open each of ``members`` at its ``location`` and parse it with ``read_member`` into the DDL schema ``fields``.

    Archives with no selected members are dropped before any shuffle. For zip files, only the byte range a task
    needs is shuffled or read. Each output row starts with its member's ``labels`` columns.
    """
    schema = StructType([*members.select(*labels).schema, *StructType.fromDDL(fields)])
    column_names = schema.names

    def iter_labeled_blocks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for source, first_byte, entries in zip(*batch.columns):
            for entry, member in zip(
                entries.values,
                fetch_members(source.as_py(), first_byte.as_py(), entries.as_py()),
            ):
                for block in read_member(member):
                    label_arrays = [
                        pa.repeat(value, len(block))
                        for value in entry["labels"].values()
                    ]
                    yield pa.record_batch([*label_arrays, *block.columns], column_names)

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for block in chain.from_iterable(map(iter_labeled_blocks, batches)):
            buffer.append(block)
            buffered_bytes += block.nbytes
            if buffered_bytes >= BLOCK_BYTES or len(buffer) >= 1000:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.concat_batches(buffer)

    zip_offset = F.when(F.col("location.method").isNotNull(), F.col("location.offset"))
    byte_ranges = members.groupBy(
        "file_id", F.floor(zip_offset / SPLIT_BYTES).alias("split")
    ).agg(
        F.zeroifnull(F.min(zip_offset)).alias("first_byte"),
        F.max(zip_offset + F.col("location.packed_bytes")).alias("end_byte"),
        F.sort_array(
            F.collect_list(
                F.struct("location", "member", F.struct(*labels).alias("labels"))
            )
        ).alias("wanted"),
    )
    payload_slice_sql = "coalesce(substring(payload, int(first_byte) + 1, int(end_byte - first_byte)), payload)"
    uri_columns = {"source": F.col("uri"), "first_byte": F.lit(0)}
    splits = deliveries.join(
        broadcast_if_small(byte_ranges, count), "file_id"
    ).withColumns(
        uri_columns
        if "uri" in deliveries.columns
        else {"source": F.expr(payload_slice_sql)}
    )
    repartitioned = splits.repartition(
        _estimate_task_count(deliveries), "file_id", "split"
    )
    return repartitioned.select("source", "first_byte", "wanted").mapInArrow(
        read_batches, schema
    )


def _merge_split_listings(splits: DataFrame) -> DataFrame:
    """Merge per-split listings into one row per file. A file is readable only if all its splits are."""
    all_readable = F.every(F.col("format").isNotNull())
    return splits.groupBy("file_id", "file_name", "delivered_at").agg(
        F.when(all_readable, F.max("format")).alias("format"),
        F.when(all_readable, F.flatten(F.collect_list("members"))).alias("members"),
    )


def _estimate_task_count(deliveries: DataFrame) -> int:
    """Return the larger of the default parallelism and the number of input partitions.

    Archives are small but slow to decompress, so the work should be spread across all cores.
    """
    return max(
        deliveries.sparkSession.sparkContext.defaultParallelism,
        deliveries.rdd.getNumPartitions(),
    )
