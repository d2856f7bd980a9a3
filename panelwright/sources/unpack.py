"""Task-side archive extraction. Implemented in Python because Spark has no reader for zip or tar members.

A source is an archive's bytes or its URI. All reads are streamed: neither an archive read by URI nor any
member has to fit in memory, only one block and one record.
"""

import codecs
import csv
import gzip
import io
import lzma
import re
import stat
import struct
import sys
import tarfile
import zipfile
import zlib
from collections.abc import Container, Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import BinaryIO, NamedTuple

import pyarrow as pa
import pyarrow.csv
from pyspark import cloudpickle

from panelwright.sources.ranged import open_ranged

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Search extracts are zip files in a Windows code page; survey files are tarballs of gzipped UTF-8.
ENCODINGS = {"zip": "cp1251", "tar.gz": "utf-8"}
BLOCK_BYTES = 4 * 1024 * 1024
# Up to this size, starting Arrow's CSV reader and its threads costs more than parsing the text.
SMALL_TEXT_BYTES = 8 * 1024

_GZIP_MAGIC = b"\x1f\x8b"
_LOCAL_HEADER_BYTES = 30
# Each read allocates the full requested size, and larger reads get fresh pages from the OS every time.
_READ_BYTES = 64 * 1024
_CORRUPTION_ERRORS = (
    OSError,
    EOFError,
    zlib.error,
    lzma.LZMAError,
    tarfile.TarError,
    zipfile.BadZipFile,
    struct.error,
)


class CorruptArchiveError(Exception):
    """Raised when the archive itself cannot be extracted, as opposed to a gzip file inside it."""


class StorageReadError(Exception):
    """Raised when a storage read fails. This does not imply a corrupt archive, so the task fails and is retried."""


class ArchiveMember(NamedTuple):
    """An open archive member. ``content`` streams its bytes, also gunzipped if the name ends in ``.gz``."""

    name: str
    content: BinaryIO
    encoding: str


def describe(
    source: bytes | str | None,
    counted: re.Pattern | None,
    split: Container[int] | None = None,
) -> dict:
    """Return an archive's format and its members with their locations, or neither if it cannot be fully extracted.

    If ``split`` is given, only zip members that start in that byte range are extracted and listed. A tarball
    is not splittable, so the split that contains its first byte processes the whole archive.

    Members whose name matches ``counted`` also get their header and record count, which is 0 if they are corrupt.
    A member that extracts but is not valid CSV raises an error, because skipping it would silently drop rows.
    """
    members = []
    with _open_source(source or b"") as file:
        kind = "tar.gz" if file.read(2) == _GZIP_MAGIC else "zip"
        file.seek(0)
        try:
            for position, name, location, raw in (
                _iter_zip_entries if kind == "zip" else _iter_tar_entries
            )(file, split):
                stream = _wrap_stream_errors(raw, CorruptArchiveError)
                should_count = counted and counted.search(name)
                stats = (
                    _inspect_member(_open_member(name, stream, kind))
                    if should_count
                    else {"header": None, "records": 0}
                )
                _drain(stream)
                members.append(
                    {
                        "position": position,
                        "member": name,
                        "location": location,
                        **stats,
                    }
                )
        except CorruptArchiveError:
            return {"format": None, "members": []}
    return {"format": kind, "members": members}


def fetch_members(
    source: bytes | str, first_byte: int, entries: Iterable[dict]
) -> Iterator[ArchiveMember]:
    """Open the given members without listing the archive.

    Each entry has a ``member`` and a ``location``, and entries must be sorted by offset. A bytes source may be
    just the slice of a zip that starts at ``first_byte``. A tarball is read in a single forward pass.
    """
    with _open_source(source) as file, gzip.open(file) as decompressed:
        for entry in entries:
            location = entry["location"]
            if location["method"] is None:
                decompressed.seek(location["offset"])
                archive = tarfile.TarFile(fileobj=decompressed, errors="replace")
                kind, raw = "tar.gz", archive.extractfile(archive.next())
            else:
                info = zipfile.ZipInfo(entry["member"])
                info.compress_type, info.CRC = location["method"], location["crc32"]
                info.compress_size, info.file_size = (
                    location["packed_bytes"],
                    location["size_bytes"],
                )
                file.seek(location["offset"] - first_byte)
                kind, raw = "zip", zipfile.ZipExtFile(file, "r", info)
            yield _open_member(
                entry["member"], _wrap_stream_errors(raw, CorruptArchiveError), kind
            )


def records(member: ArchiveMember, columns: Sequence[str]) -> Iterator[pa.RecordBatch]:
    """Read ``columns`` of a CSV member as string batches. Headers are case-insensitive; missing columns are null."""
    return _iter_record_batches(
        member, _header(member), [column.lower() for column in columns]
    )


def chunks(member: ArchiveMember) -> Iterator[pa.RecordBatch]:
    """Yield the content in numbered chunks of at most one block. Empty content yields one empty chunk."""
    chunk_no = 0
    while (block := member.content.read(BLOCK_BYTES)) or not chunk_no:
        yield pa.record_batch(
            {"chunk_no": pa.array([chunk_no], pa.int32()), "content": [block]}
        )
        chunk_no += 1


def checksum(member: ArchiveMember) -> Iterator[pa.RecordBatch]:
    """Yield one row with the content's length and CRC-32, both null if it cannot be fully gunzipped."""
    length = crc = 0
    try:
        while block := member.content.read(BLOCK_BYTES):
            length, crc = length + len(block), zlib.crc32(block, crc)
    except _CORRUPTION_ERRORS:
        length = crc = None
    yield pa.record_batch(
        {"length": pa.array([length], pa.int64()), "crc": pa.array([crc], pa.int64())}
    )


class _ErrorTranslatingStream(io.RawIOBase):
    """Re-raises a stream's read errors as a distinct type, so outer layers do not mistake them for their own."""

    def __init__(self, stream: BinaryIO, error_type: type[Exception]) -> None:
        self._stream, self._failure = stream, error_type

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def tell(self) -> int:
        return self._stream.tell()

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        return self._stream.seek(offset, whence)

    def readinto(self, buffer: memoryview) -> int:
        try:
            return self._stream.readinto(buffer)
        except _CORRUPTION_ERRORS as error:
            raise self._failure(str(error)) from error


def _wrap_stream_errors(
    stream: BinaryIO,
    error_type: type[Exception],
    buffer_bytes: int = io.DEFAULT_BUFFER_SIZE,
) -> BinaryIO:
    return io.BufferedReader(_ErrorTranslatingStream(stream, error_type), buffer_bytes)


@contextmanager
def _open_source(source: bytes | str) -> Iterator[BinaryIO]:
    if isinstance(source, bytes):
        yield io.BytesIO(source)
    else:
        with open_ranged(source) as file:
            yield _wrap_stream_errors(file, StorageReadError, 1024 * 1024)


@contextmanager
def _translate_header_errors() -> Iterator[None]:
    """Re-raise archive header errors as :class:`CorruptArchiveError`.

    A corrupt header can also surface as an unknown version or method, a required password, or a bad name or offset.
    """
    try:
        yield
    except (*_CORRUPTION_ERRORS, RuntimeError, ValueError, OverflowError) as error:
        raise CorruptArchiveError(str(error)) from error


def _iter_zip_entries(
    file: BinaryIO, split: Container[int] | None
) -> Iterator[tuple[int, str, dict, BinaryIO]]:
    with _translate_header_errors(), zipfile.ZipFile(file) as archive:
        files = (entry for entry in archive.infolist() if not entry.is_dir())
        for position, entry in enumerate(
            entry for entry in files if not stat.S_ISLNK(entry.external_attr >> 16)
        ):
            if (
                split is None
                or min(max(entry.header_offset, 0), archive.start_dir) in split
            ):
                file.seek(entry.header_offset)
                # The local header ends with the lengths of the name and the extra field that follow it.
                header_bytes = _LOCAL_HEADER_BYTES + sum(
                    struct.unpack("<HH", file.read(_LOCAL_HEADER_BYTES)[-4:])
                )
                compression = {
                    "packed_bytes": entry.compress_size,
                    "method": entry.compress_type,
                    "crc32": entry.CRC,
                }
                location = {
                    "offset": entry.header_offset + header_bytes,
                    "size_bytes": entry.file_size,
                    **compression,
                }
                yield position, entry.filename, location, archive.open(entry)


def _iter_tar_entries(
    file: BinaryIO, split: Container[int] | None
) -> Iterator[tuple[int, str, dict, BinaryIO]]:
    if split is None or 0 in split:
        with _translate_header_errors(), gzip.open(file) as stream:
            archive = tarfile.TarFile(fileobj=stream, errors="replace")
            for position, entry in enumerate(filter(tarfile.TarInfo.isfile, archive)):
                location = {
                    "offset": entry.offset,
                    "size_bytes": entry.size,
                    "method": None,
                }
                yield position, entry.name, location, archive.extractfile(entry)
            _drain(stream)


def _open_member(name: str, stream: BinaryIO, kind: str) -> ArchiveMember:
    return ArchiveMember(
        name,
        gzip.open(stream) if name.lower().endswith(".gz") else stream,
        ENCODINGS[kind],
    )


def _drain(stream: BinaryIO) -> None:
    """Read the stream to EOF, since its checksum is only verified at the end."""
    while stream.read(_READ_BYTES):
        pass


def _inspect_member(member: ArchiveMember) -> dict:
    try:
        header = _header(member)
        return {"header": header, "records": _count_records(member, header)}
    except _CORRUPTION_ERRORS:
        return {"header": None, "records": 0}


@contextmanager
def _translate_parse_errors(member: ArchiveMember) -> Iterator[None]:
    """Report a parse error as corruption if the member's checksum fails, and as malformed CSV otherwise."""
    try:
        yield
    except (pa.ArrowInvalid, UnicodeError, csv.Error) as error:
        _drain(member.content)
        raise ValueError(f"{member.name} is not well-formed CSV: {error}") from error


def _header(member: ArchiveMember) -> list[str]:
    with _translate_parse_errors(member):
        return next(
            csv.reader(
                [
                    member.content.readline()
                    .decode(member.encoding)
                    .removeprefix("\ufeff")
                ]
            ),
            [],
        )


def _count_records(member: ArchiveMember, header: Sequence[str]) -> int:
    column_names = [name.lower() for name in header]
    count = 0
    with _translate_parse_errors(member):
        while column_names and (text := _read_utf8_block(member)):
            count += len(
                _try_parse_small_block(text, len(column_names))
                or _table(text, column_names, column_names[:1])
            )
    return count


def _iter_record_batches(
    member: ArchiveMember, header: Sequence[str], columns: list[str]
) -> Iterator[pa.RecordBatch]:
    column_names = [name.lower() for name in header]
    selected_columns = columns or column_names[:1]
    with _translate_parse_errors(member):
        while column_names and (text := _read_utf8_block(member)):
            if rows := _try_parse_small_block(text, len(column_names)):
                yield _to_record_batch(rows, column_names, selected_columns)
            else:
                yield from _table(text, column_names, selected_columns).to_batches()


def _try_parse_small_block(text: bytes, num_columns: int) -> list[list[str]] | None:
    """Parse a small, well-formed CSV block. Return None for anything else, for :func:`_table` to parse or reject."""
    if len(text) > SMALL_TEXT_BYTES or text.startswith(codecs.BOM_UTF8):
        return None
    try:
        rows = list(
            filter(
                None, csv.reader(io.StringIO(text.decode(), newline=""), strict=True)
            )
        )
    except csv.Error:
        return None
    return rows if set(map(len, rows)) == {num_columns} else None


def _to_record_batch(
    rows: list[list[str]], column_names: list[str], selected_columns: list[str]
) -> pa.RecordBatch:
    fields = list(zip(*rows))
    selected_fields = [
        fields[column_names.index(name)] if name in column_names else [""] * len(rows)
        for name in selected_columns
    ]
    values = pa.array(
        [value or None for field in selected_fields for value in field], pa.string()
    )
    return pa.RecordBatch.from_arrays(
        [
            values.slice(offset, len(rows))
            for offset in range(0, len(values), len(rows))
        ],
        selected_columns,
    )


def _table(
    text: bytes, column_names: list[str], selected_columns: list[str]
) -> pa.Table:
    read_options = pyarrow.csv.ReadOptions(
        column_names=column_names, block_size=len(text) + 1, use_threads=False
    )
    parse_options = pyarrow.csv.ParseOptions(newlines_in_values=True)
    convert_options = pyarrow.csv.ConvertOptions(
        column_types=dict.fromkeys(selected_columns, pa.string()),
        include_columns=selected_columns,
        include_missing_columns=True,
        strings_can_be_null=True,
        null_values=[""],
    )
    return pyarrow.csv.read_csv(
        pa.BufferReader(text), read_options, parse_options, convert_options
    )


def _read_utf8_block(member: ArchiveMember) -> bytes:
    return _read_complete_records(member.content).decode(member.encoding).encode()


def _read_complete_records(stream: BinaryIO) -> bytes:
    """Read the next block, extended to the first line ending outside quotes so that no record is split."""
    head = stream.read(_READ_BYTES)
    if len(head) < _READ_BYTES:
        return head
    parts = [head, stream.read(BLOCK_BYTES - _READ_BYTES)]
    quote_count = sum(part.count(b'"') for part in parts)
    while line := stream.readline():
        parts.append(line)
        quote_count += line.count(b'"')
        if quote_count % 2 == 0:
            break
    return b"".join(parts)
