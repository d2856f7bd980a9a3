"""Tests for the archive member index and ranged reads. All corrupt archives here are synthetic."""

import gzip
import io
import random
import re
import tarfile
import tracemalloc
import zipfile
import zlib

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from panelwright.errors import DataError
from panelwright.plans.deliveries.members import (
    delivery_member_fetch,
    delivery_member_index,
)
from panelwright.plans.inputs import open_deliveries
from panelwright.sources import archives, ranged, unpack
from tests.archives import CORRUPT_ARCHIVE_ERRORS, make_delivery, tarball, zipped
from tests.compare import assert_same_rows
from tests.tables import write_tables


def extract_members(payload):
    try:
        if zipfile.is_zipfile(io.BytesIO(payload)):
            with zipfile.ZipFile(io.BytesIO(payload)) as archive:
                return [
                    (entry.filename, archive.read(entry))
                    for entry in archive.infolist()
                    if not entry.is_dir()
                ]
        with tarfile.open(fileobj=io.BytesIO(gzip.decompress(payload))) as archive:
            return [
                (entry.name, archive.extractfile(entry).read())
                for entry in archive
                if entry.isfile()
            ]
    except CORRUPT_ARCHIVE_ERRORS:
        return []


def verified(payload):
    for member_no, (name, raw) in enumerate(extract_members(payload or b""), 1):
        try:
            content = gzip.decompress(raw) if name.lower().endswith(".gz") else raw
            yield member_no, name, len(raw), True, len(content), zlib.crc32(content)
        except CORRUPT_ARCHIVE_ERRORS:
            yield member_no, name, len(raw), False, None, None


@pytest.fixture
def extracts():
    rng = random.Random(0)
    return {
        f"part{i}.csv": "n\n" + "".join(f"{rng.random()}\n" for _ in range(200))
        for i in range(40)
    }


def test_member_index_matches_full_extraction(spark, rough_dir, caplog):
    files = pq.read_table(f"{rough_dir}/delivery_file.parquet").to_pylist()
    expected = [
        (file["file_id"], *row) for file in files for row in verified(file["payload"])
    ]
    assert_same_rows(delivery_member_index(spark, rough_dir).collect(), expected)
    assert (
        "delivered files cannot be unpacked" in caplog.text
        and "members are damaged" in caplog.text
    )


@pytest.mark.parametrize("schemes", [ranged.ARROW_SCHEMES, {}])
def test_indexes_edge_case_archives_with_ranged_and_full_reads(
    spark, tmp_path, monkeypatch, extracts, schemes
):
    monkeypatch.setattr(archives, "SPLIT_BYTES", 5000)
    monkeypatch.setattr(ranged, "ARROW_SCHEMES", schemes)
    valid_zip = zipped({"folder/": "", "empty.gz": "", **extracts})
    gzipped = gzip.compress(b"abc" * 99)
    payloads = {
        "named wrongly.tar.gz": valid_zip,
        "broken%20in the middle.zip": valid_zip[:40_000]
        + bytes(9)
        + valid_zip[40_009:],
        "данные": tarball(
            {
                "long/" * 40 + "A.GZ": gzipped + gzipped,
                "cut.gz": gzipped[:-3],
                "none.gz": b"",
                "note": b"hi",
            }
        ),
        "error.zip": b"Service unavailable",
    }
    (tmp_path / "in").mkdir()
    for name, payload in payloads.items():
        (tmp_path / "in" / name).write_bytes(payload)
    index_df = delivery_member_index(
        spark, "unused", deliveries=str(tmp_path / "in"), target=str(tmp_path / "out")
    )
    assert_same_rows(
        index_df.drop("file_id").collect(),
        [row for archive in payloads.values() for row in verified(archive)],
    )
    unreadable = (
        spark.read.parquet(str(tmp_path / "out" / "index"))
        .where("member_no IS NULL")
        .collect()
    )
    assert sorted(row.file_name for row in unreadable) == [
        "broken%20in the middle.zip",
        "error.zip",
    ]


@pytest.mark.parametrize("from_folder", [True, False])
def test_zip_members_are_distributed_across_partitions(
    spark, tmp_path, monkeypatch, extracts, from_folder
):
    monkeypatch.setattr(archives, "SPLIT_BYTES", 5000)
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.zip").write_bytes(zipped(extracts))
    data_dir = write_tables(
        tmp_path, delivery_file=[make_delivery(1, "a.zip", zipped(extracts))]
    )
    files = open_deliveries(
        spark, data_dir, str(tmp_path / "in") if from_folder else None
    )
    rows = archives.read_members(
        files,
        archives.list_members(files, "zip"),
        ["member"],
        {"n": "n"},
        len(extracts),
    )
    rows = rows.withColumn("task", F.spark_partition_id()).collect()
    expected = [
        (name, line) for name, text in extracts.items() for line in text.split()[1:]
    ]
    assert sorted(row[:2] for row in rows) == sorted(expected)
    assert len({row.task for row in rows}) >= min(
        spark.sparkContext.defaultParallelism, 4
    )


def test_fetches_zip_member_without_reading_full_archive(spark, tmp_path, extracts):
    def write_deliveries(name, *files):
        return write_tables(tmp_path / name, delivery_file=list(files))

    payload = zipped(extracts)
    options = {"target": str(tmp_path / "out"), "members": "member_name = 'part20.csv'"}
    assert (
        delivery_member_index(
            spark,
            write_deliveries("whole", make_delivery(1, "a.zip", payload)),
            **options,
        ).count()
        == 1
    )
    middle_third = payload[len(payload) // 3 : 2 * len(payload) // 3]
    partial_dir = write_deliveries(
        "blanked", make_delivery(1, "a.zip", bytes(len(payload) // 3) + middle_third)
    )
    (chunk,) = delivery_member_fetch(spark, partial_dir, **options).collect()
    assert (chunk.member_no, chunk.chunk_no, chunk.content.decode()) == (
        21,
        0,
        extracts["part20.csv"],
    )
    with pytest.raises(DataError, match="a.zip has gone"):
        delivery_member_fetch(spark, write_deliveries("gone"), **options)


def test_streams_tar_member_with_bounded_memory(tmp_path):
    content = b"n\n" + (b"x" * 1023 + b"\n") * 160 * 1024
    (tmp_path / "big.tar.gz").write_bytes(tarball({"big.csv": content}))
    uri = (tmp_path / "big.tar.gz").as_uri()
    tracemalloc.start()
    try:
        (member_info,) = unpack.describe(uri, re.compile("big"))["members"]
        row_count = sum(
            len(batch)
            for member in unpack.fetch_members(uri, 0, [member_info])
            for batch in unpack.records(member, ["n"])
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (
        member_info["records"] == row_count == 160 * 1024
        and peak_bytes < len(content) / 6
    )


def test_storage_failure_is_not_treated_as_corrupt_archive(monkeypatch):
    class FailingStream(io.BytesIO):
        def readinto(self, buffer):
            if self.tell():
                raise OSError("connection reset")
            return super().readinto(buffer[:20])

    monkeypatch.setattr(
        unpack,
        "open_ranged",
        lambda uri: FailingStream(tarball({"a.csv.gz": "n\n1\n"})),
    )
    with pytest.raises(unpack.StorageReadError):
        unpack.describe("file:///a.tar.gz", None)


def test_member_index_is_empty_without_deliveries(spark, tmp_path):
    assert delivery_member_index(spark, write_tables(tmp_path)).collect() == []
