"""Content-addressed web archive that deduplicates payloads by SHA-256 digest.

An archive is a directory with two Parquet tables. ``headers`` stores each record's raw header and payload
digest, and ``payloads`` stores the bytes for each digest. Joining them reconstructs the original WARC
records byte for byte. Writes check for digest collisions by comparing the payloads, and
reads verify integrity by recomputing the digests.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.errors import DataError
from panelwright.llm.frames import workspace, write_table
from panelwright.llm.warc import (
    RECORD_END,
    REVISIT_PROFILE,
    header_field,
    build_html_record_header,
    record_id,
)
from panelwright.operators.skew import join_salted, look_up
from panelwright.sources.storage import resolve_job_folder

# Below this size, the extra header fields of a revisit record take more space than the payload itself.
MIN_REVISIT_BYTES = 100


@dataclass(frozen=True)
class WebArchive:
    spark: SparkSession
    folder: str

    @property
    def headers(self) -> DataFrame:
        """Record headers, with their source ``file`` and ``position``. ``has_body`` is false for payload references."""
        schema = (
            "file string, position long, header binary, digest string, has_body boolean"
        )
        return self.spark.read.schema(schema).parquet(f"{self.folder}/headers")

    @property
    def payloads(self) -> DataFrame:
        return self.spark.read.schema("digest string, payload binary").parquet(
            f"{self.folder}/payloads"
        )

    def records(self) -> DataFrame:
        """Reconstruct each ``record`` with its ``header``, ``body`` and full ``payload``, which revisits also get.

        The payload is null for a revisit whose original was never archived. The job fails if a payload
        is missing or does not match its digest.
        """
        is_intact = F.sha2("payload", 256).eqNullSafe(F.col("digest"))
        integrity_error = F.raise_error(
            F.concat(F.lit(f"{self.folder} has lost or altered the payload "), "digest")
        )
        return (
            join_salted(self.headers, self.payloads, "digest", "left")
            .withColumn(
                "payload",
                F.when(is_intact, F.col("payload")).otherwise(integrity_error),
            )
            .withColumn(
                "body",
                F.when(F.col("has_body"), F.col("payload")).otherwise(F.lit(b"")),
            )
            .withColumn(
                "record", F.concat("header", "body", F.lit(RECORD_END.encode()))
            )
            .drop("has_body")
        )


def archive_pages(
    pages: DataFrame,
    folder: str | None = None,
    *,
    fetched_at: Column | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> WebArchive:
    """Write a new archive with one record per row of ``page_id``, ``url`` and ``html``. Other columns are ignored.

    The payload is the UTF-8 encoded HTML, or empty if null. Among identical payloads of at least ``min_revisit_bytes``,
    the page with the smallest id (nulls last) becomes a response record, and the rest, including duplicates of that
    row, become revisit records. Ids are stored in the ``Page-ID`` and ``Refers-To-Page-ID`` extension fields. Fields
    for a null id or URL are omitted. ``fetched_at`` is the capture time and defaults to the Unix epoch if unknown.
    Empty input produces an empty archive.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    digest = F.sha2(payload, 256).alias("digest")
    fetch_time = F.lit(None) if fetched_at is None else fetched_at
    fetch_time_utc = F.convert_timezone(
        None, F.lit("UTC"), fetch_time.cast("timestamp_ntz")
    )
    warc_date = F.coalesce(
        F.date_format(fetch_time_utc, "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.lit("1970-01-01T00:00:00Z"),
    )
    metadata_df = pages.select(
        "page_id",
        "url",
        warc_date.alias("date"),
        digest,
        F.length(payload).alias("size"),
    )

    with workspace(pages.sparkSession) as materialize:
        captures_df = materialize(
            metadata_df.withColumn("position", F.monotonically_increasing_id())
        )
        captures_df = captures_df.withColumn(
            "id", record_id(*map(F.col, captures_df.columns))
        )
        sort_key = F.struct(
            F.isnull("page_id").alias("is_unnamed"),
            "page_id",
            "url",
            "date",
            "position",
            "id",
        )
        originals_df = materialize(
            captures_df.where(F.col("size") >= min_revisit_bytes)
            .groupBy("digest")
            .agg(F.min(sort_key).alias("original"), F.count("*").alias("n_records"))
            .where("n_records > 1")
        )
        refers_to = F.when(
            F.col("original.position") != F.col("position"), F.col("original")
        )
        has_body = refers_to.isNull()
        fields = {
            "WARC-Type": F.when(has_body, "response").otherwise("revisit"),
            "WARC-Record-ID": F.col("id"),
            "WARC-Date": F.col("date"),
            "WARC-Target-URI": F.col("url"),
            "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
            "WARC-Profile": F.when(~has_body, REVISIT_PROFILE),
            "WARC-Refers-To": refers_to.id,
            "WARC-Refers-To-Target-URI": refers_to.url,
            "WARC-Refers-To-Date": refers_to.date,
            "Page-ID": F.col("page_id"),
            "Refers-To-Page-ID": refers_to.page_id,
        }
        headers_df = look_up(captures_df, originals_df, "digest").select(
            F.lit(None).cast("string").alias("file"),
            "position",
            build_html_record_header(fields, F.col("size"), has_body).alias("header"),
            "digest",
            has_body.alias("has_body"),
        )
        return _write(
            headers_df, pages.select(digest, payload.alias("payload")), folder
        )


def archive_records(records: DataFrame, folder: str | None = None) -> WebArchive:
    """Write a new archive from the records returned by :func:`panelwright.llm.warc.read_warc_files`.

    Revisit records are matched to their payload by the declared ``WARC-Payload-Digest``, using any hash
    algorithm, provided that all records declaring that digest have the same payload.
    """
    digest = F.sha2("body", 256).alias("digest")
    is_reference = header_field(F.col("header"), "WARC-Type").eqNullSafe("revisit") & (
        F.length("body") == 0
    )
    has_body = (~is_reference).alias("has_body")
    declared_digest = header_field(F.col("header"), "WARC-Payload-Digest").alias(
        "declared"
    )
    with workspace(records.sparkSession) as materialize:
        headers_df = materialize(
            records.select(
                "file", "position", "header", digest, has_body, declared_digest
            )
        )
        with_body_df = headers_df.where("has_body")
        digest_lookup_df = materialize(
            with_body_df.groupBy("declared").agg(
                F.when(F.min("digest") == F.max("digest"), F.min("digest")).alias(
                    "digest"
                )
            )
        )
        references_df = look_up(
            headers_df.where("NOT has_body").drop("digest"),
            digest_lookup_df.dropna(),
            "declared",
        )
        payloads_df = records.select(digest, F.col("body").alias("payload"))
        return _write(
            with_body_df.unionByName(references_df).drop("declared"),
            payloads_df,
            folder,
        )


def _write(
    headers_df: DataFrame, payloads_df: DataFrame, folder: str | None
) -> WebArchive:
    """Write the payloads before the headers, so an interrupted write never exposes a record without its payload."""
    output_dir = resolve_job_folder(headers_df.sparkSession, folder, "archive")
    distinct_payloads_df = write_table(
        payloads_df.distinct(), output_dir / "payloads", "zstd"
    )
    if (
        collision := distinct_payloads_df.groupBy("digest")
        .count()
        .where("count > 1")
        .first()
    ):
        raise DataError(f"different payloads have the digest {collision.digest}")
    write_table(headers_df, output_dir / "headers", "zstd")
    return WebArchive(headers_df.sparkSession, str(output_dir))
