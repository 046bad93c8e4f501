"""List and read ZIP members through the central directory, using only byte-range reads.

Record layouts follow the ZIP specification (APPNOTE), including ZIP64.
"""

import struct
import zlib
from collections.abc import Iterable, Iterator
from pathlib import Path
from typing import NamedTuple
from urllib.parse import urlsplit

from pyarrow import fs

STORED, DEFLATED = 0, 8
GZIP_FORMAT = zlib.MAX_WBITS | 16

# Signature and struct layout of each record type. Unused fields are skipped.
_EOCD = b"PK\x05\x06", struct.Struct("<4xH4xHIIH")
_ZIP64_EOCD_LOCATOR = b"PK\x06\x07", struct.Struct("<8xQ4x")
_ZIP64_EOCD = b"PK\x06\x06", struct.Struct("<16xI12xQQQ")
_CENTRAL_HEADER = b"PK\x01\x02", struct.Struct("<8xHH8xIIHHH8xI")
_LOCAL_HEADER = b"PK\x03\x04", struct.Struct("<26xHH")

_MAX_COMMENT_BYTES = 0xFFFF
_ZIP64_SENTINEL = 0xFFFFFFFF
_ZIP64_EXTRA_ID = 1
_ENCRYPTED, _UTF8_NAME = 1, 1 << 11
_CHUNK_BYTES = 1 << 20


class ArchiveError(ValueError):
    """Raised when an archive is corrupt or its format is unsupported for range reads."""


class Member(NamedTuple):
    """A central directory entry."""

    name: str
    method: int
    size: int
    stored_size: int
    header_offset: int


def resolve_file_system(location: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a URI or local path."""
    if urlsplit(location).scheme:
        return fs.FileSystem.from_uri(location.replace("s3a://", "s3://", 1))
    return fs.LocalFileSystem(), str(Path(location).absolute())


class RangeReader:
    """Byte-range reader for one file. Set ``read_ahead`` to buffer nearby ranges in one request."""

    def __init__(self, location: str, read_ahead: int = 0):
        file_system, path = resolve_file_system(location)
        self.location = location
        self._file = file_system.open_input_file(path)
        self.size = self._file.size()
        self._read_ahead = read_ahead
        self._held_from = 0
        self._held = b""

    def __enter__(self) -> "RangeReader":
        return self

    def __exit__(self, *_: object) -> None:
        self._file.close()

    def read(self, offset: int, length: int) -> bytes:
        """Read exactly ``length`` bytes starting at ``offset``."""
        if offset < 0 or offset + length > self.size:
            raise ArchiveError(
                f"{self.location} has no bytes {offset} to {offset + length}."
            )
        if not 0 <= offset - self._held_from <= len(self._held) - length:
            fetch_size = min(max(length, self._read_ahead), self.size - offset)
            self._held_from, self._held = offset, self._file.read_at(fetch_size, offset)
        return self._held[offset - self._held_from : offset - self._held_from + length]


def read_directory(reader: RangeReader) -> list[Member]:
    """Return the members listed in the central directory."""
    count, size, offset = _find_directory(reader)
    directory = reader.read(offset, size)
    members = []
    pos = 0
    for _ in range(count):
        (
            flags,
            method,
            stored_size,
            file_size,
            name_size,
            extra_size,
            comment_size,
            header_offset,
        ) = _unpack(reader, _CENTRAL_HEADER, directory, pos)
        pos += _CENTRAL_HEADER[1].size
        name = directory[pos : pos + name_size].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise ArchiveError(f"{name} in {reader.location} is encrypted.")
        extra = directory[pos + name_size : pos + name_size + extra_size]
        members.append(
            Member(
                name,
                method,
                *_resolve_zip64_values(
                    reader, (file_size, stored_size, header_offset), extra
                ),
            )
        )
        pos += name_size + extra_size + comment_size
    return members


def data_offset(reader: RangeReader, member: Member) -> int:
    """Return the offset of a member's data. Its local and central headers may differ in size."""
    size = _LOCAL_HEADER[1].size
    header = reader.read(member.header_offset, size)
    return member.header_offset + size + sum(_unpack(reader, _LOCAL_HEADER, header))


def read_lines(reader: RangeReader, member: Member) -> Iterator[bytes]:
    """Stream the lines of a text member, which may be deflated, gzipped or both."""
    if member.method not in (STORED, DEFLATED):
        raise ArchiveError(
            f"{member.name} in {reader.location} has an unknown compression."
        )
    start = data_offset(reader, member)
    chunks = (
        reader.read(start + offset, min(_CHUNK_BYTES, member.stored_size - offset))
        for offset in range(0, member.stored_size, _CHUNK_BYTES)
    )
    if member.method == DEFLATED:
        chunks = _decompress_chunks(chunks, -zlib.MAX_WBITS)
    if member.name.endswith(".gz"):
        chunks = _decompress_chunks(chunks, GZIP_FORMAT)
    partial_line = b""
    for chunk in chunks:
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from lines
    yield partial_line


def _find_directory(reader: RangeReader) -> tuple[int, int, int]:
    """Return the entry count, size and offset of the central directory."""
    signature, layout = _EOCD
    locator_size = _ZIP64_EOCD_LOCATOR[1].size
    length = min(reader.size, locator_size + layout.size + _MAX_COMMENT_BYTES)
    tail = reader.read(reader.size - length, length)

    # The archive comment may also contain the signature. Only the real EOCD record has a
    # comment length that ends exactly at EOF.
    pos = tail.rfind(signature, 0, max(length - layout.size + len(signature), 0))
    while pos >= 0 and pos + layout.size + layout.unpack_from(tail, pos)[-1] != length:
        pos = tail.rfind(signature, 0, pos)
    if pos < 0:
        raise ArchiveError(f"{reader.location} is not a complete ZIP file.")

    disk, count, size, offset, _ = layout.unpack_from(tail, pos)
    if pos >= locator_size and tail.startswith(
        _ZIP64_EOCD_LOCATOR[0], pos - locator_size
    ):
        (zip64_offset,) = _unpack(reader, _ZIP64_EOCD_LOCATOR, tail, pos - locator_size)
        disk, count, size, offset = _unpack(
            reader, _ZIP64_EOCD, reader.read(zip64_offset, _ZIP64_EOCD[1].size)
        )
    if disk:
        raise ArchiveError(f"{reader.location} is one part of a split ZIP file.")
    return count, size, offset


def _resolve_zip64_values(
    reader: RangeReader, values: tuple[int, ...], extra: bytes
) -> tuple[int, ...]:
    """Resolve 32-bit sentinels from the ZIP64 extra field, which stores only those values."""
    sentinel_count = values.count(_ZIP64_SENTINEL)
    pos = 0
    if not sentinel_count:
        return values
    while pos + 4 <= len(extra):
        field_id, size = struct.unpack_from("<HH", extra, pos)
        if field_id == _ZIP64_EXTRA_ID and size >= 8 * sentinel_count:
            zip64_values = iter(
                struct.unpack_from(f"<{sentinel_count}Q", extra, pos + 4)
            )
            return tuple(
                next(zip64_values) if value == _ZIP64_SENTINEL else value
                for value in values
            )
        pos += 4 + size
    raise ArchiveError(f"A member of {reader.location} lacks its ZIP64 sizes.")


def _unpack(
    reader: RangeReader,
    record: tuple[bytes, struct.Struct],
    data: bytes,
    offset: int = 0,
) -> tuple[int, ...]:
    signature, layout = record
    if not data.startswith(signature, offset) or offset + layout.size > len(data):
        raise ArchiveError(f"The directory of {reader.location} is damaged.")
    return layout.unpack_from(data, offset)


def _decompress_chunks(chunks: Iterable[bytes], window_bits: int) -> Iterator[bytes]:
    """Decompress one or more concatenated streams in chunks of bounded size."""
    decompressor = zlib.decompressobj(window_bits)
    for chunk in chunks:
        while chunk:
            if decompressor.eof:
                decompressor = zlib.decompressobj(window_bits)
            yield decompressor.decompress(chunk, _CHUNK_BYTES)
            chunk = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
    yield decompressor.flush()
