"""Helpers to build delivery archives, and a sequential reference extractor to check the loaders against."""

import csv
import gzip
import io
import re
import tarfile
import zipfile
import zlib
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq

from panelwright.sources.survey_store import FOLDER_TABLES

ANSWER_HEADER = (
    "project_id,resp_id,property_id,property_option_id,category_id,brand_id,answer\n"
)
CORRUPT_ARCHIVE_ERRORS = (
    OSError,
    EOFError,
    zlib.error,
    tarfile.TarError,
    zipfile.BadZipFile,
)


def tarball(members: dict[str, str | bytes]) -> bytes:
    """Build a tar.gz archive. String members are gzipped; bytes members are added unchanged."""
    buffer = io.BytesIO()
    with tarfile.open(fileobj=buffer, mode="w:gz") as archive:
        for name, content in members.items():
            content = (
                gzip.compress(content.encode()) if isinstance(content, str) else content
            )
            entry = tarfile.TarInfo(name)
            entry.size = len(content)
            archive.addfile(entry, io.BytesIO(content))
    return buffer.getvalue()


def zipped(members: dict[str, str]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in members.items():
            archive.writestr(name, text.encode("cp1251"))
    return buffer.getvalue()


def make_delivery(file_id: int, name: str, payload: bytes | None, day: int = 1) -> dict:
    return {
        "file_id": file_id,
        "file_name": name,
        "delivered_at": datetime(2025, 1, day),
        "payload": payload,
    }


def answers(project_id: int, *texts: str) -> dict[str, str]:
    rows = "".join(
        f"{project_id},{resp_id},1,2,,,{text}\n" for resp_id, text in enumerate(texts)
    )
    return {f"data/answer/project_id={project_id}.csv.gz": ANSWER_HEADER + rows}


def unpack_deliveries(data_dir: str) -> list[dict]:
    """Return deliveries in arrival order, each with ``members``: records by file name, or None if unreadable."""
    files = pq.read_table(Path(data_dir) / "delivery_file.parquet").to_pylist()
    files.sort(key=lambda file: (file["delivered_at"], file["file_id"]))
    return [file | {"members": _members(file["payload"] or b"")} for file in files]


def read_project_files(data_dir: str) -> list[tuple[int, str, int, list[dict]]]:
    """Return the file id, table, project id and records of every delivered project file, in arrival order."""
    return [
        (file["file_id"], FOLDER_TABLES[match[1]], int(match[2]), records)
        for file in unpack_deliveries(data_dir)
        for name, records in (file["members"] or {}).items()
        if (match := re.fullmatch(r"(.*)/project_id=(\d+)\.csv\.gz", name))
        and match[1] in FOLDER_TABLES
    ]


def _members(payload: bytes) -> dict[str, list[dict]] | None:
    try:
        if zipfile.is_zipfile(io.BytesIO(payload)):
            with zipfile.ZipFile(io.BytesIO(payload)) as archive:
                return {
                    name: _parse_records(archive.read(name).decode("cp1251"))
                    for name in archive.namelist()
                }
        with tarfile.open(fileobj=io.BytesIO(gzip.decompress(payload))) as archive:
            return {
                entry.name: _parse_gzipped_records(archive.extractfile(entry).read())
                for entry in archive
            }
    except CORRUPT_ARCHIVE_ERRORS:
        return None


def _parse_gzipped_records(content: bytes) -> list[dict]:
    try:
        return _parse_records(gzip.decompress(content).decode())
    except CORRUPT_ARCHIVE_ERRORS:
        return []


def _parse_records(text: str) -> list[dict]:
    rows = csv.DictReader(io.StringIO(text, newline=""))
    return [
        {name.lower(): value or None for name, value in row.items()} for row in rows
    ]
