"""Index the members of delivered archives and fetch individual members using that index."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.errors import DataError, RequestError
from panelwright.functions.predicates import Predicate
from panelwright.operators.filters import checked_where
from panelwright.plans.inputs import open_deliveries
from panelwright.registry import job
from panelwright.sources.archives import list_members, map_members
from panelwright.sources.reports import publishable
from panelwright.sources.storage import StoragePath, resolve_job_folder
from panelwright.sources.unpack import checksum, chunks

log = logging.getLogger(__name__)

MEMBER_COLUMNS = ["file_id", "member_no", "member_name", "size_bytes"]
MAX_NAMES_PER_WARNING = 20


@job
def delivery_member_index(
    spark: SparkSession,
    data_dir: str,
    *,
    deliveries: str | None = None,
    target: str | None = None,
    members: Predicate = None,
) -> DataFrame:
    """Write an index of all archive members to a new ``target``, then use it to fetch and verify members.

    ``index/`` stores each member's location. An empty or unreadable file gets one row with a null member.
    ``verified/`` and the result contain the length and CRC-32 of the selected ``members`` (all by default),
    computed after decompressing any ``.gz`` members. A member that fails to decompress has ``intact`` set to
    false and does not affect verification of the others.
    """
    files_df = open_deliveries(spark, data_dir, deliveries)
    folder = resolve_job_folder(spark, target, "member-index")
    if (folder / "index").exists():
        raise RequestError(
            f"{folder} already holds an index, and an index is never overwritten"
        )
    derived_cols = {
        "member_no": F.col("position") + 1,
        "size_bytes": F.col("location.size_bytes"),
    }
    listing_df = (
        list_members(files_df)
        .withColumns(derived_cols)
        .withColumnRenamed("member", "member_name")
    )
    index_df = _read_back(
        listing_df.select(
            *MEMBER_COLUMNS, "file_name", "delivered_at", "format", "location"
        ),
        folder / "index",
    )
    _warn_with_examples(
        "delivered files cannot be unpacked",
        index_df.where("format IS NULL"),
        "file_name",
    )

    checksums_df = _fetch_members(
        files_df,
        index_df,
        members,
        checksum,
        "content_bytes bigint, content_crc32 bigint",
    )
    verification_exprs = [
        "content_bytes IS NOT NULL AS intact",
        "content_bytes",
        "content_crc32",
    ]
    verified_df = _read_back(
        checksums_df.selectExpr(*MEMBER_COLUMNS, *verification_exprs),
        folder / "verified",
    )
    _warn_with_examples(
        "members are damaged", verified_df.where("NOT intact"), "member_name"
    )
    return verified_df


@publishable
def delivery_member_fetch(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str = "",
    members: Predicate = None,
    deliveries: str | None = None,
) -> DataFrame:
    """Fetch the content of the selected ``members`` using the index in ``target``, in numbered chunks of up to 4 MiB.

    For zip archives, only the selected members' bytes are read. A corrupt member or a modified archive raises an error.
    """
    folder = StoragePath(spark, target) / "index"
    if not (target and folder.exists()):
        raise RequestError(
            "target must be a folder that delivery_member_index has written"
        )
    files_df = open_deliveries(spark, data_dir, deliveries)
    index_df = spark.read.parquet(str(folder))
    if (
        stale_entry := _filter_members(index_df, members)
        .join(files_df, "file_id", "left_anti")
        .first()
    ):
        raise DataError(
            f"the archive {stale_entry.file_name} has gone or changed since it was indexed"
        )
    return _fetch_members(
        files_df, index_df, members, chunks, "chunk_no int, content binary"
    )


def _filter_members(index_df: DataFrame, members: Predicate) -> DataFrame:
    return checked_where(index_df.dropna(subset="member_no"), members)


def _fetch_members(
    files_df: DataFrame,
    index_df: DataFrame,
    members: Predicate,
    reader: Callable,
    schema: str,
) -> DataFrame:
    return map_members(
        files_df,
        _filter_members(index_df, members).withColumn("member", F.col("member_name")),
        MEMBER_COLUMNS,
        reader,
        schema,
    )


def _read_back(df: DataFrame, folder: StoragePath) -> DataFrame:
    df.write.parquet(str(folder))
    return folder.spark.read.schema(df.schema).parquet(str(folder))


def _warn_with_examples(message: str, df: DataFrame, name_col: str) -> None:
    if examples := df.select(name_col, "file_id").take(MAX_NAMES_PER_WARNING):
        examples_text = ", ".join(
            f"{label} (file {file_id})" for label, file_id in examples
        )
        log.warning("%d %s, among them: %s", df.count(), message, examples_text)
