"""Serialise and parse individual WARC 1.1 records."""

import base64
import hashlib
import zlib
from collections.abc import Mapping
from typing import NamedTuple

from yardbook.llm.zip_directory import GZIP_FORMAT, ArchiveError

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_LEVEL = 3


class Record(NamedTuple):
    """A WARC record's header fields, keyed by lowercase name, and its raw payload."""

    fields: dict[str, str]
    payload: bytes


def payload_digest(payload: bytes) -> str:
    """Return the SHA-1 digest in uppercase base32, the convention for web archives."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def pack_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a record as a standalone gzip member, omitting fields whose value is None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
    return zlib.compress(
        header + _BLANK_LINE + block + _BLANK_LINE, _GZIP_LEVEL, GZIP_FORMAT
    )


def parse_record(data: bytes) -> Record:
    """Parse one gzipped or uncompressed record. The payload of an HTTP message is its body."""
    if data.startswith(_GZIP_MAGIC):
        try:
            data = zlib.decompress(data, GZIP_FORMAT)
        except zlib.error as error:
            raise ArchiveError(f"A record cannot be decompressed: {error}") from error
    header, _, rest = data.partition(_BLANK_LINE)
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    version, *lines = unfolded.split("\r\n")
    pairs = (line.partition(":") for line in lines)
    fields = {name.lower(): value.strip(" \t") for name, _, value in pairs}
    length = fields.get("content-length", "")
    if (
        not version.startswith("WARC/")
        or not length.isdecimal()
        or int(length) > len(rest)
    ):
        raise ArchiveError("An index entry does not point at a whole WARC record.")
    block = rest[: int(length)]
    is_http = fields.get("content-type", "").startswith("application/http")
    return Record(fields, block.partition(_BLANK_LINE)[2] if is_http else block)
