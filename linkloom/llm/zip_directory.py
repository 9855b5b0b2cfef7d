"""Locate the members of a ZIP file using only byte-range reads (PKWARE APPNOTE 6.3)."""

import re
import struct
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs

STORED, DEFLATED = 0, 8

# Maps Hadoop URI schemes to their Arrow equivalents.
_SCHEME_ALIASES = {"s3a": "s3", "s3n": "s3"}

_MAX_COMMENT_LENGTH = 0xFFFF
_SEE_ZIP64, _ZIP64_FIELD = 0xFFFFFFFF, 1
_IS_ENCRYPTED, _IS_UTF8 = 1, 1 << 11


class CorruptArchiveError(ValueError):
    """Raised when a file or record does not conform to its format."""


class _RecordFormat(NamedTuple):
    """A ZIP record type. Its struct ``layout`` skips the signature and unused fields."""

    signature: bytes
    layout: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.layout)

    def fields(self, data: bytes) -> tuple[int, ...]:
        if len(data) < self.size or not data.startswith(self.signature):
            raise CorruptArchiveError(
                f"a ZIP record with the signature {self.signature!r} is missing"
            )
        return struct.unpack_from(self.layout, data)

    def fields_at(self, file: pa.NativeFile, offset: int) -> tuple[int, ...]:
        return self.fields(file.read_at(self.size, min(offset, file.size())))


_EOCD = _RecordFormat(b"PK\5\6", "<4x H 4x H I I H")
_ZIP64_EOCD_LOCATOR = _RecordFormat(b"PK\6\7", "<4x 4x Q 4x")
_ZIP64_EOCD = _RecordFormat(b"PK\6\6", "<4x 12x I 12x Q Q Q")
_CENTRAL_HEADER = _RecordFormat(b"PK\1\2", "<4x 4x H H 8x I I H H H 8x I")
_LOCAL_HEADER = _RecordFormat(b"PK\3\4", "<4x 22x H H")


class ZipMember(NamedTuple):
    """A central directory entry. ``length`` is the member's compressed size in bytes."""

    name: str
    method: int
    header_offset: int
    length: int


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop path to an Arrow filesystem and a path within it."""
    scheme, authority, path = re.match(
        r"(?s)(?:(\w+):(?://([^/]*))?(?=/))?(.*)", location
    ).groups()
    if scheme in (None, "file"):
        return fs.LocalFileSystem(), path
    filesystem, root = fs.FileSystem.from_uri(
        f"{_SCHEME_ALIASES.get(scheme, scheme)}://{authority or ''}/"
    )
    return filesystem, root.rstrip("/") + path


def open_random_access(location: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = resolve_filesystem(location)
    return filesystem.open_input_file(path)


def _find_eocd_offset(tail: bytes) -> int:
    """Find the end of central directory (EOCD) record, ignoring signatures in its comment."""
    for match in re.finditer(_EOCD.signature, tail):
        record = tail[match.start() :]
        if (
            len(record) >= _EOCD.size
            and _EOCD.fields(record)[-1] == len(record) - _EOCD.size
        ):
            return match.start()
    raise CorruptArchiveError("the file does not end with a ZIP directory")


def _locate_central_directory(file: pa.NativeFile) -> list[int]:
    """Return the central directory's entry count, size and offset."""
    tail_size = min(
        file.size(), _ZIP64_EOCD_LOCATOR.size + _EOCD.size + _MAX_COMMENT_LENGTH
    )
    tail = file.read_at(tail_size, file.size() - tail_size)
    eocd_offset = _find_eocd_offset(tail)
    disk_number, *directory_info, _ = _EOCD.fields(tail[eocd_offset:])
    if (locator := tail[:eocd_offset][-_ZIP64_EOCD_LOCATOR.size :]).startswith(
        _ZIP64_EOCD_LOCATOR.signature
    ):
        disk_number, *directory_info = _ZIP64_EOCD.fields_at(
            file, *_ZIP64_EOCD_LOCATOR.fields(locator)
        )
    if disk_number or sum(directory_info[1:]) > file.size():
        raise CorruptArchiveError("the ZIP directory lies outside the file")
    return directory_info


def _resolve_zip64_values(values: list[int], extra: bytes) -> list[int]:
    """Replace values that overflowed 32 bits with those from the ZIP64 extra field."""
    zip64_values = []
    while len(extra) >= 4:
        header_id, size = struct.unpack_from("<HH", extra)
        if header_id == _ZIP64_FIELD:
            zip64_values = [
                int.from_bytes(extra[i : i + 8], "little")
                for i in range(4, size - 3, 8)
            ]
        extra = extra[4 + size :]
    if len(zip64_values) < values.count(_SEE_ZIP64):
        raise CorruptArchiveError("a ZIP entry lacks its 64-bit sizes")
    return [zip64_values.pop(0) if value == _SEE_ZIP64 else value for value in values]


def iter_members(file: pa.NativeFile) -> Iterator[ZipMember]:
    """Yield the members of a ZIP or ZIP64 file. The directory is streamed, so any size works."""
    num_entries, size, offset = _locate_central_directory(file)
    directory = pa.BufferedInputStream(file.get_stream(offset, size), 1 << 20)
    for _ in range(num_entries):
        header = directory.read(_CENTRAL_HEADER.size)
        flags, method, compressed_size, file_size, *field_lengths, header_offset = (
            _CENTRAL_HEADER.fields(header)
        )
        name, extra, _ = map(directory.read, field_lengths)
        if flags & _IS_ENCRYPTED:
            raise CorruptArchiveError(f"the member {name!r} is encrypted")
        _, compressed_size, header_offset = _resolve_zip64_values(
            [file_size, compressed_size, header_offset], extra
        )
        encoding = "utf-8" if flags & _IS_UTF8 else "cp437"
        yield ZipMember(
            name.decode(encoding, "replace"), method, header_offset, compressed_size
        )


def data_offset(file: pa.NativeFile, member: ZipMember) -> int:
    """Return a member's data offset, past its local header, which has its own extra field."""
    return (
        member.header_offset
        + _LOCAL_HEADER.size
        + sum(_LOCAL_HEADER.fields_at(file, member.header_offset))
    )
