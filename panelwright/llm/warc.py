"""Utilities for building, reading and writing WARC (ISO 28500) records and files.

A record is stored as ``header`` and ``body`` columns. The header contains every byte before the payload: the WARC
fields and any HTTP header. A serialized record is the concatenation of its header, its body and ``RECORD_END``.
"""

import gzip
import io
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.sources.storage import StoragePath

RECORD_END = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BATCH_BYTES = 8 << 20

_CONTENT_LENGTH_PATTERN = re.compile(
    rb"^content-length:[ \t]*(\d+)", re.IGNORECASE | re.MULTILINE
)
_HTTP_CONTENT_TYPE_PATTERN = re.compile(
    rb"^content-type:[ \t]*application/http", re.IGNORECASE | re.MULTILINE
)
_BLANK_LINE_PATTERN = re.compile(rb"\r?\n\r?\n")


def build_html_record_header(
    fields: Mapping[str, Column], payload_bytes: Column, has_body: Column
) -> Column:
    """Build the record header for an HTML response, omitting null fields and escaping line breaks in values."""
    http_header = F.format_string(
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n",
        payload_bytes,
    )
    block = {
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length(http_header)
        + F.when(has_body, payload_bytes).otherwise(0),
    }
    lines = [
        F.concat(F.lit(f"{name}: "), _escape_line_breaks(value))
        for name, value in {**fields, **block}.items()
    ]
    return F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, F.lit(""), http_header).cast(
        "binary"
    )


def record_id(*parts: Column) -> Column:
    """Build a deterministic record ID as a name-based UUID of ``parts``."""
    digest = F.md5(F.to_json(F.array(*[part.cast("string") for part in parts])))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def header_field(header: Column, name: str) -> Column:
    """Extract a WARC field's value, or null. Names are case-insensitive, and the HTTP header is not searched."""
    warc_fields = F.substring_index(header.cast("string"), RECORD_END, 1)
    return F.nullif(
        F.regexp_extract(warc_fields, rf"(?i)\n\Q{name}\E:[ \t]*([^\r\n]*)", 1),
        F.lit(""),
    )


def write_warc_files(records: DataFrame, path: str) -> None:
    """Write the ``header`` and ``body`` of every row to a new directory, as one ``.warc.gz`` file per partition."""
    serialized = records.select(F.concat("header", "body").cast("string"))
    serialized.write.text(path, compression="gzip", lineSep=RECORD_END)
    output_dir = StoragePath(records.sparkSession, path)
    for name in output_dir.names():
        if name.endswith(".txt.gz"):
            (output_dir / name).move_to(
                output_dir / f"{name.removesuffix('.txt.gz')}.warc.gz"
            )


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into ``file``, ``position``, ``header`` and ``body`` columns.

    Each file must fit in a task's memory at its stored size, and is decompressed one record at a time.
    A truncated or non-WARC file fails the job with an error that names the file.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(
        _parse_warc_files, "file string, position long, header binary, body binary"
    )


def _escape_line_breaks(value: Column) -> Column:
    return F.replace(
        F.replace(value.cast("string"), F.lit("\r"), F.lit("%0D")),
        F.lit("\n"),
        F.lit("%0A"),
    )


def _parse_warc_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for path, content in (
        (path.as_py(), data.as_py())
        for batch in batches
        for path, data in zip(*batch.columns)
    ):
        stream = (
            gzip.open(io.BytesIO(content))
            if content.startswith(b"\x1f\x8b")
            else io.BytesIO(content)
        )
        try:
            for position, (header, body) in enumerate(_iter_records(stream)):
                rows.append(
                    {"file": path, "position": position, "header": header, "body": body}
                )
                buffered_bytes += len(header) + len(body)
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows)
                    rows, buffered_bytes = [], 0
        except (ValueError, EOFError, gzip.BadGzipFile) as error:
            raise ValueError(f"{path} is damaged: {error}") from error
    if rows:
        yield pa.RecordBatch.from_pylist(rows)


def _iter_records(stream: BinaryIO) -> Iterator[tuple[bytes, bytes]]:
    while version_line := stream.readline():
        lines = [version_line]
        while version_line.startswith(b"WARC/") and lines[-1].strip():
            lines.append(stream.readline())
        warc_fields = b"".join(lines)
        if not (length_match := _CONTENT_LENGTH_PATTERN.search(warc_fields)):
            raise ValueError("a record lacks its version or length")
        block = stream.read(int(length_match[1]))
        if stream.read(len(RECORD_END)) != RECORD_END.encode():
            raise ValueError("a record does not end where its length says")
        http_header_end = _HTTP_CONTENT_TYPE_PATTERN.search(
            warc_fields
        ) and _BLANK_LINE_PATTERN.search(block)
        body_start = http_header_end.end() if http_header_end else 0
        yield warc_fields + block[:body_start], block[body_start:]
