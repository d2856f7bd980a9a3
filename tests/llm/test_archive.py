"""Tests for the web archive. All pages and WARC records are synthetic."""

import gzip
import hashlib
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from panelwright.errors import DataError
from panelwright.llm.archive import WebArchive, archive_pages, archive_records
from panelwright.llm.warc import read_warc_files, write_warc_files
from tests.llm.corpus import make_dataframe, add_colliding_columns

COPIED, SMALL = "é" * 50, "x" * 99
PAGES = [
    *[
        (page_id, f"http://example.org/{page_id}", COPIED)
        for page_id in range(300, 2, -1)
    ],
    (3, "http://example.org/3", COPIED),
    (None, None, COPIED),
    (400, "http://example.org/a\r\nPage-ID: 1", SMALL),
    (401, "http://example.org/b", SMALL),
    (402, "http://example.org/c", None),
    (403, "", ""),
    (404, "http://example.org/d", "\r\n\r\nWARC/1.1\r\n\x00" * 200_000),
]


def make_external_warc_record(
    record_type: bytes, block: bytes, *fields: bytes
) -> bytes:
    header_lines = [
        b"WARC/1.0",
        b"warc-type:" + record_type,
        *fields,
        b"content-length: %d" % len(block),
    ]
    return b"\r\n".join([*header_lines, b"", block, b"", b""])


def parse_header_fields(record: bytes) -> dict[str, str]:
    return dict(
        line.split(": ", 1)
        for line in record.partition(b"\r\n\r\n")[0].decode().split("\r\n")[1:]
    )


@pytest.fixture(scope="module")
def archive(spark):
    return archive_pages(
        add_colliding_columns(
            make_dataframe(spark, "pages", PAGES), "payload", "position"
        )
    )


def test_payloads_are_deduplicated_and_restored_for_every_page(archive):
    assert archive.payloads.count() == 4
    records = archive.records().collect()
    expected = [(str(page_id), (html or "").encode()) for page_id, _, html in PAGES]
    assert sorted(
        (parse_header_fields(row.record).get("Page-ID", "None"), row.payload)
        for row in records
    ) == sorted(expected)
    assert all(row.digest == hashlib.sha256(row.payload).hexdigest() for row in records)


def test_records_are_well_formed_and_revisits_refer_to_lowest_page_id(archive):
    records = [
        (parse_header_fields(row.record), row.record)
        for row in archive.records().collect()
    ]
    fields_by_id = {fields["WARC-Record-ID"]: fields for fields, _ in records}
    assert len(fields_by_id) == len(PAGES) and all(
        re.fullmatch(r"<urn:uuid:[-0-9a-f]{36}>", record_id)
        for record_id in fields_by_id
    )
    for fields, record in records:
        assert (
            len(record.partition(b"\r\n\r\n")[2]) == int(fields["Content-Length"]) + 4
        )
    revisits = [fields for fields, _ in records if fields["WARC-Type"] == "revisit"]
    (original_id,) = {fields["WARC-Refers-To"] for fields in revisits}
    assert (
        len(revisits),
        fields_by_id[original_id]["WARC-Type"],
        fields_by_id[original_id]["Page-ID"],
    ) == (299, "response", "3")


def test_records_round_trip_through_warc_export(spark, archive, tmp_path):
    write_warc_files(archive.records(), str(tmp_path / "warc"))
    assert all(
        gzip.decompress(file.read_bytes())[:4] in (b"WARC", b"")
        for file in tmp_path.glob("warc/*.warc.gz")
    )
    reimported = archive_records(
        read_warc_files(spark, str(tmp_path / "warc" / "*.warc.gz"))
    )
    columns = ["record", "payload"]
    assert sorted(reimported.records().select(columns).collect()) == sorted(
        archive.records().select(columns).collect()
    )


def test_external_warc_file_round_trips_byte_for_byte(spark, tmp_path):
    image = bytes(range(256))
    http_headers = b"HTTP/1.0 200 OK\nX-Odd: \xff\n\n"
    response_fields = (
        b"Content-Type: application/http;msgtype=response",
        b"WARC-Payload-Digest: sha1:ABC",
    )
    original = b"".join(
        [
            make_external_warc_record(b"warcinfo", b"software: none\r\n\r\nmore"),
            make_external_warc_record(
                b"response", http_headers + image, *response_fields
            ),
            make_external_warc_record(b"revisit", http_headers, *response_fields),
            make_external_warc_record(
                b"revisit", b"", b"WARC-Payload-Digest: sha1:ELSEWHERE"
            ),
            make_external_warc_record(b"resource", image),
        ]
    )
    (tmp_path / "crawl.warc").write_bytes(original)
    web_archive = archive_records(read_warc_files(spark, str(tmp_path / "crawl.warc")))
    records_df = web_archive.records().orderBy("position")
    assert b"".join(row.record for row in records_df.collect()) == original
    assert [row.payload for row in records_df.collect()[1:]] == [
        image,
        image,
        None,
        image,
    ]
    write_warc_files(records_df.coalesce(1), str(tmp_path / "out"))
    assert [
        gzip.decompress(file.read_bytes())
        for file in (tmp_path / "out").glob("*.warc.gz")
    ] == [original]

    (tmp_path / "cut.warc").write_bytes(original[:-9])
    with pytest.raises(PySparkException, match="cut.warc is damaged"):
        read_warc_files(spark, str(tmp_path / "cut.warc")).collect()


def test_corrupted_payload_raises_on_read(spark, archive, tmp_path):
    archive.headers.write.parquet(str(tmp_path / "headers"))
    (tmp_path / "payloads").mkdir()
    digests = archive.payloads.toArrow()["digest"]
    corrupted_payloads = pa.table(
        {"digest": digests, "payload": [b"rot"] * len(digests)}
    )
    pq.write_table(corrupted_payloads, tmp_path / "payloads" / "0.parquet")
    with pytest.raises(PySparkException, match="lost or altered"):
        WebArchive(spark, str(tmp_path)).records().collect()


def test_digest_collision_raises_on_write(spark, monkeypatch):
    monkeypatch.setattr(
        F, "sha2", lambda payload, bits: F.length(payload).cast("string")
    )
    with pytest.raises(DataError, match="different payloads"):
        archive_pages(make_dataframe(spark, "pages", [(1, "u", "a"), (2, "u", "b")]))
