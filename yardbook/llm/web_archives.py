"""Read and write web pages as ZIP-packaged WARC archives, following the WACZ layout.

A package contains WARC files, stored without ZIP compression, and CDXJ indexes of their records.
Packages are read in place: tasks locate members through the ZIP central directory, parse the
indexes into a table of byte ranges, and fetch those ranges. Only index entries are shuffled, never
payloads. File access goes through Arrow, so shared mounts, HDFS and object stores all work.
"""

import hashlib
import json
import posixpath
import re
import uuid
import zipfile
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import lru_cache, partial
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    floor,
    lit,
    octet_length,
    sha1,
    struct,
    substring_index,
    when,
)

from yardbook.llm import zip_directory
from yardbook.llm.tables import read_pages
from yardbook.llm.tasks import map_rows
from yardbook.llm.warc_records import Record, pack_record, parse_record, payload_digest
from yardbook.llm.zip_directory import ArchiveError, RangeReader
from yardbook.operators.joins import lookup_join
from yardbook.session import shuffle_partitions
from yardbook.sources import files
from yardbook.workspace import checkpoint, create_unique_folder

PACKAGE_BYTES = 256 << 20

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_BLOCK_BYTES = 2 << 20
_WARC_MEMBER = "archive/data.warc.gz"
_INDEX_MEMBER = "indexes/index.cdxj"
_WARC_PATTERN = re.compile(r"\.warc(\.gz)?$")
_INDEX_PATTERN = re.compile(r"\.cdxj?(\.gz)?$")
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_REVISIT_MIME = "warc/revisit"

_INDEX_ENTRY_SCHEMA = "archive string, offset bigint, length bigint, url string, digest string, revisit boolean"
_RECORD_SCHEMA = """
    page_id bigint, url string, record_type string, refers_to bigint,
    payload binary, payload_digest string
"""


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages to a new shared folder, read them back, and return the record metadata."""
    packages = write_packages(
        read_pages(spark, data_dir), create_unique_folder(spark, "web-archive")
    )
    return read_records(read_index(packages)).select(
        "page_id",
        octet_length("payload").cast("bigint").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        "refers_to",
        "url",
    )


def write_packages(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime = _EPOCH,
    package_bytes: int = PACKAGE_BYTES,
) -> DataFrame:
    """Write one record per (``page_id``, ``url``, ``html``) row and return the package manifest.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id is stored as a response and the rest as revisits of it. Null ids sort lowest, and rows tied
    for the largest id are all responses. Null html becomes an empty payload, a null URL is omitted,
    and spaces and control characters in URLs are percent-encoded. Other columns are ignored, and
    empty input writes no packages.

    Each task attempt writes to unique file names, and only successful attempts are listed in
    ``manifest.parquet``, so retries after executor loss cannot duplicate records. A folder can only
    be written once.
    """
    spark = pages.sparkSession
    files.make_folder(spark, folder)
    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    pages = pages.select(
        col("page_id").cast("bigint"),
        col("url").cast("string"),
        payload.alias("payload"),
        sha1(payload).alias("digest"),
    )
    response_ids = (
        pages.filter(octet_length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("response_id"), F.count("*").alias("copies"))
        .filter("copies > 1")
        .drop("copies")
    )
    packages = map_rows(
        lookup_join(pages, response_ids, ["digest"], "left").drop("digest"),
        "archive string, n_records bigint",
        partial(
            _write_partition,
            files.qualified_uri(spark, folder),
            captured_at,
            package_bytes,
        ),
    )
    manifest_path = f"{folder}/manifest.parquet"
    packages.write.parquet(manifest_path)
    return spark.read.schema(packages.schema).parquet(manifest_path)


def find_packages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each package's ``archive`` URI from the manifest, falling back to a folder listing."""
    if files.exists(spark, f"{folder}/manifest.parquet"):
        packages = spark.read.parquet(f"{folder}/manifest.parquet")
        name = substring_index("archive", "/", -1)
        return packages.select(
            concat(lit(f"{files.qualified_uri(spark, folder)}/"), name).alias("archive")
        )
    packages = spark.read.load(folder, "binaryFile", pathGlobFilter="*.{wacz,zip}")
    return packages.select(col("_metadata.file_path").alias("archive"))


def read_index(packages: DataFrame) -> DataFrame:
    """Return the byte range, ``url`` and ``digest`` of every indexed record in each ``archive``.

    For a ``revisit``, ``original`` holds the range of the first non-revisit record with the same
    digest in any package, or null if there is none. Rows can safely be filtered before
    ``read_records``. Raises if a package is corrupt, has compressed WARC members or lacks an index.
    """
    packages = packages.select("archive").dropna().distinct()
    packages = packages.repartition(
        shuffle_partitions(packages.sparkSession), "archive"
    )
    entries = checkpoint(map_rows(packages, _INDEX_ENTRY_SCHEMA, _read_index_entries))
    original_range = when(~col("revisit"), struct("archive", "offset", "length"))
    originals = (
        entries.filter(col("digest").isNotNull())
        .groupBy("digest")
        .agg(
            F.min(original_range).alias("original"),
            bool_or("revisit").alias("revisited"),
        )
        .filter("revisited")
        .drop("revisited")
    )
    resolved = lookup_join(entries, originals, ["digest"], "left")
    return resolved.withColumn("original", when(col("revisit"), col("original")))


def read_records(index: DataFrame) -> DataFrame:
    """Fetch the records for ``read_index`` rows, splitting large packages across tasks.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to`` (the original's ``page_id``),
    the full ``payload`` and its ``payload_digest``. The last two are null for a revisit whose
    original is missing. Ids are null for packages written by other tools.
    """
    block_id = floor(col("offset") / _BLOCK_BYTES)
    ranges = (
        index.select("archive", "offset", "length", "original")
        .repartition(shuffle_partitions(index.sparkSession), "archive", block_id)
        .sortWithinPartitions("archive", "offset")
    )
    return map_rows(ranges, _RECORD_SCHEMA, _fetch_records)


def _write_partition(
    folder: str, captured_at: datetime, package_bytes: int, pages: Iterator[dict]
) -> Iterator[tuple[str, int]]:
    for first_page in pages:
        uri = f"{folder}/pages-{uuid.uuid4().hex}.wacz"
        fs, path = zip_directory.resolve_file_system(uri)
        with fs.open_output_stream(path, None, _BLOCK_BYTES) as sink:
            with zipfile.ZipFile(sink, "w") as package:
                count = _fill_package(
                    package, chain([first_page], pages), captured_at, package_bytes
                )
        yield uri, count


def _fill_package(
    package: zipfile.ZipFile,
    pages: Iterator[dict],
    captured_at: datetime,
    package_bytes: int,
) -> int:
    """Write pages until the WARC data reaches ``package_bytes``, and return the record count."""
    index_lines, size, checksum = [], 0, hashlib.sha256()
    captured_utc = captured_at.astimezone(UTC)
    date = f"{captured_utc:%Y-%m-%dT%H:%M:%SZ}"
    timestamp = f"{captured_utc:%Y%m%d%H%M%S}"
    with package.open(_WARC_MEMBER, "w", force_zip64=True) as member:
        for page in pages:
            record, entry = _build_record(date, **page)
            entry |= {"filename": "data.warc.gz", "offset": size, "length": len(record)}
            index_lines.append(
                f"{_surt_key(entry['url'])} {timestamp} {json.dumps(entry)}\n"
            )
            member.write(record)
            checksum.update(record)
            size += len(record)
            if size >= package_bytes:
                break
    index = "".join(sorted(index_lines)).encode()
    package.writestr(_INDEX_MEMBER, index, zipfile.ZIP_DEFLATED)
    resources = [
        {
            "name": posixpath.basename(path),
            "path": path,
            "hash": f"sha256:{digest}",
            "bytes": n_bytes,
        }
        for path, digest, n_bytes in (
            (_WARC_MEMBER, checksum.hexdigest(), size),
            (_INDEX_MEMBER, hashlib.sha256(index).hexdigest(), len(index)),
        )
    ]
    package.writestr(
        "datapackage.json",
        json.dumps({"profile": "data-package", "resources": resources}),
    )
    return len(index_lines)


def _build_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    response_id: int | None,
) -> tuple[bytes, dict]:
    """Return the serialised WARC record and the index entry for a page."""
    digest = f"sha1:{payload_digest(payload)}"
    is_revisit = response_id not in (None, page_id)
    url = url and re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": digest,
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": _record_id(response_id, digest) if is_revisit else None,
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    http_header += b"Content-Length: %d\r\n\r\n" % len(payload)
    mime = _REVISIT_MIME if is_revisit else "text/html"
    entry = {"url": url, "mime": mime, "status": "200", "digest": digest}
    return (
        pack_record(fields, http_header if is_revisit else http_header + payload),
        entry,
    )


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}')}>"


def _surt_key(url: str | None) -> str:
    """Return the URL in SURT form (host reversed), the sort key of web archive indexes."""
    host, _, path = (url or "").lower().split("://", 1)[-1].partition("/")
    return (
        ",".join(reversed(host.removeprefix("www.").split(".")))
        + ")/"
        + path.partition("#")[0]
    )


def _read_index_entries(packages: Iterator[dict]) -> Iterator[tuple]:
    for archive in map(itemgetter("archive"), packages):
        with RangeReader(archive) as reader:
            members = zip_directory.read_directory(reader)
            warcs = [member for member in members if _WARC_PATTERN.search(member.name)]
            indexes = [
                member for member in members if _INDEX_PATTERN.search(member.name)
            ]
            if any(member.method != zip_directory.STORED for member in warcs):
                raise ArchiveError(
                    f"{archive} compresses a WARC member, so it has no ranges."
                )
            if warcs and not indexes:
                raise ArchiveError(f"{archive} has no index.")
            extents = {
                posixpath.basename(warc.name): (
                    zip_directory.data_offset(reader, warc),
                    warc.size,
                )
                for warc in warcs
            }
            for index in indexes:
                for line in zip_directory.read_lines(reader, index):
                    if line.strip() and not line.startswith(b"!"):
                        yield _parse_index_line(archive, extents, line)


def _parse_index_line(
    archive: str, extents: dict[str, tuple[int, int]], line: bytes
) -> tuple:
    """Parse a CDXJ line into a row whose offset is relative to the start of the package."""
    try:
        entry = json.loads(line.split(b" ", 2)[2])
        member_offset, member_size = extents[posixpath.basename(entry["filename"])]
        offset = int(entry["offset"])
        length = int(entry["length"])
    except (LookupError, ValueError) as error:
        raise ArchiveError(
            f"{archive} has an unusable index line: {line[:200]!r}"
        ) from error
    if not 0 <= offset <= member_size - length:
        raise ArchiveError(f"An index entry of {archive} lies outside its WARC member.")
    is_revisit = entry.get("mime") == _REVISIT_MIME
    return (
        archive,
        member_offset + offset,
        length,
        entry.get("url"),
        entry.get("digest"),
        is_revisit,
    )


def _fetch_records(ranges: Iterator[dict]) -> Iterator[tuple]:
    @lru_cache(maxsize=8)
    def fetch_original(archive: str, offset: int, length: int) -> Record:
        with RangeReader(archive) as reader:
            return parse_record(reader.read(offset, length))

    for archive, entries in groupby(ranges, itemgetter("archive")):
        with RangeReader(archive, read_ahead=_BLOCK_BYTES) as reader:
            for entry in entries:
                fields, payload = parse_record(
                    reader.read(entry["offset"], entry["length"])
                )
                record_type, original_fields = fields.get("warc-type"), {}
                if record_type == "revisit":
                    location = entry["original"]
                    original_fields, payload = (
                        fetch_original(**location) if location else ({}, None)
                    )
                digest = None if payload is None else payload_digest(payload)
                url = fields.get("warc-target-uri")
                yield _parse_page_id(fields), url, record_type, _parse_page_id(
                    original_fields
                ), payload, digest


def _parse_page_id(fields: dict[str, str]) -> int | None:
    return int(fields["page-id"]) if "page-id" in fields else None
