import base64
import gzip
import hashlib
import json
import zipfile

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, lit

from tests.llm.corpus import text
from tests.support import collect_sorted_rows
from yardbook.llm.web_archives import (
    archive_round_trip,
    find_packages,
    read_index,
    read_records,
    write_packages,
)
from yardbook.llm.zip_directory import (
    ArchiveError,
    RangeReader,
    data_offset,
    read_directory,
    read_lines,
)

PAGE_SCHEMA = "page_id bigint, url string, html string"


def get_payload_length_and_digest(html):
    payload = (html or "").encode()
    return len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()


def write_third_party_package(path, compression=zipfile.ZIP_STORED, indexed=True):
    """Write a third-party-style WACZ: plain WARC and a gzipped index with numbers as strings."""
    records = {
        "text/plain": b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n",
        "warc/revisit": b"WARC/1.0\r\nwarc-type:\r\n revisit\r\ncontent-length: 0\r\n\r\n\r\n\r\n",
    }
    index, offset = b"", 0
    for mime, record in records.items():
        location = {
            "filename": "a.warc",
            "offset": str(offset),
            "length": str(len(record)),
        }
        entry = json.dumps({"mime": mime, "digest": mime, **location})
        index += gzip.compress(f"org,example)/ 2020 {entry}\n".encode())
        offset += len(record)
    with zipfile.ZipFile(path, "w") as package:
        package.writestr("archive/a.warc", b"".join(records.values()), compression)
        if indexed:
            package.writestr("indexes/index.cdx.gz", index, zipfile.ZIP_DEFLATED)


@pytest.mark.parametrize("zip64", [False, True])
def test_central_directory_locates_every_member(tmp_path, monkeypatch, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    contents = {"empty": b"", "größe/stored": b"PK\x05\x06" * 50, "small": b"x"}
    lines = [text(seed, 200).encode() for seed in range(1500)]
    with zipfile.ZipFile(tmp_path / "a.zip", "w") as package:
        package.comment = b"a comment with PK\x05\x06 inside, and enough bytes after it"
        package.writestr("deflated", b"\n".join(lines), zipfile.ZIP_DEFLATED)
        for name, content in contents.items():
            package.writestr(name, content)
    assert (b"PK\x06\x06" in (tmp_path / "a.zip").read_bytes()[-200:]) == zip64

    with RangeReader(str(tmp_path / "a.zip")) as reader:
        deflated, *stored = read_directory(reader)
        assert {
            m.name: reader.read(data_offset(reader, m), m.size) for m in stored
        } == contents
        assert list(read_lines(reader, deflated)) == lines


@pytest.mark.parametrize("kept_bytes", [0, 10, -5])
def test_truncated_package_raises_archive_error(tmp_path, kept_bytes):
    write_third_party_package(tmp_path / "a.wacz")
    (tmp_path / "cut.wacz").write_bytes((tmp_path / "a.wacz").read_bytes()[:kept_bytes])
    with RangeReader(str(tmp_path / "cut.wacz")) as reader, pytest.raises(ArchiveError):
        read_directory(reader)


def test_duplicate_payloads_become_revisit_records_of_max_page_id(
    spark, tmp_path, either_size
):
    warc_like_html = "é😀\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"
    long_html = text(1, 400_000)
    pages = [
        (1, warc_like_html),
        (2, None),
        (3, ""),
        (4, long_html),
        (9, warc_like_html),
        (9, warc_like_html),
        (None, warc_like_html),
    ]
    url = "http://a.example/ b\r\nX: y"
    rows = [(page_id, url if html else None, html) for page_id, html in pages]
    pages_df = spark.createDataFrame(rows, PAGE_SCHEMA).withColumn("digest", lit(0))
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    actual = collect_sorted_rows(archive_round_trip(spark, str(tmp_path)))
    assert [row[:5] for row in actual] == [
        (1, *get_payload_length_and_digest(warc_like_html), "revisit", 9),
        (2, *get_payload_length_and_digest(""), "revisit", 3),
        (3, *get_payload_length_and_digest(""), "response", None),
        (4, *get_payload_length_and_digest(long_html), "response", None),
        (9, *get_payload_length_and_digest(warc_like_html), "response", None),
        (9, *get_payload_length_and_digest(warc_like_html), "response", None),
        (None, *get_payload_length_and_digest(warc_like_html), "revisit", 9),
    ]
    assert {row[5] for row in actual} == {None, "http://a.example/%20b%0D%0AX:%20y"}


def test_packages_roll_over_and_orphaned_files_are_ignored(spark, tmp_path):
    rows = [
        (page_id, f"https://example.org/{page_id}", text(page_id, 300))
        for page_id in range(30)
    ]
    output_dir = tmp_path / "with space"
    write_packages(
        spark.createDataFrame(rows, PAGE_SCHEMA).coalesce(1),
        str(output_dir),
        package_bytes=9000,
    )
    package_paths = list(output_dir.glob("*.wacz"))
    assert len(package_paths) > 2
    assert all(zipfile.ZipFile(path).testzip() is None for path in package_paths)
    (output_dir / "of-a-lost-task.wacz").write_bytes(package_paths[0].read_bytes())

    records_df = read_records(read_index(find_packages(spark, str(output_dir))))
    assert (
        collect_sorted_rows(records_df, "page_id", "url", col("payload").cast("string"))
        == rows
    )


def test_empty_input_produces_no_records(spark, tmp_path):
    packages = write_packages(spark.createDataFrame([], PAGE_SCHEMA), str(tmp_path))
    assert read_records(read_index(packages)).count() == 0


def test_reads_third_party_package(spark, tmp_path):
    write_third_party_package(tmp_path / "a.wacz")
    records_df = read_records(read_index(find_packages(spark, str(tmp_path))))
    expected = [(None, "resource", b"hello"), (None, "revisit", None)]
    assert (
        collect_sorted_rows(records_df, "page_id", "record_type", "payload") == expected
    )


@pytest.mark.parametrize(
    ("fault", "message"),
    [
        ({"compression": zipfile.ZIP_DEFLATED}, "has no ranges"),
        ({"indexed": False}, "no index"),
    ],
)
def test_deflated_warc_or_missing_index_raises(spark, tmp_path, fault, message):
    write_third_party_package(tmp_path / "a.wacz", **fault)
    with pytest.raises(PythonException, match=message):
        read_index(find_packages(spark, str(tmp_path)))
