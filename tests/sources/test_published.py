import csv
from pathlib import Path

import pytest

from tests.support import settings, collect_sorted_rows, list_visible_entries
from yardbook.sources import files
from yardbook.sources.published import (
    publish_table,
    read_published,
    read_published_csv,
    staging_folder,
)

# Synthetic names covering CSV edge cases such as quoting, whitespace, nulls and encoding.
NAMES = [
    'The "Old", Back\\',
    " padded ",
    "",
    None,
    "two\nlines",
    "a\r\nb",
    "#1",
    "NA",
    "Ölva 😀",
]
ROWS = [
    (number, name, number / 3 if number else None) for number, name in enumerate(NAMES)
]


@pytest.fixture
def table(spark):
    return spark.createDataFrame(ROWS[::-1], "number int, name string, value double")


def test_parquet_and_csv_round_trip(spark, table, tmp_path):
    publish_table(table, str(tmp_path), "names", sort_by=["number"])
    assert list_visible_entries(tmp_path) == ["names.csv", "names.parquet"]
    assert collect_sorted_rows(read_published(spark, str(tmp_path), "names")) == ROWS
    assert (
        collect_sorted_rows(read_published_csv(spark, str(tmp_path), "names")) == ROWS
    )
    with open(tmp_path / "names.csv", newline="", encoding="utf-8") as csv_file:
        assert [row["name"] for row in csv.DictReader(csv_file)] == [
            name or "" for name in NAMES
        ]


def test_empty_table_overwrites_output_with_header_only_csv(spark, table, tmp_path):
    publish_table(table, str(tmp_path), "names")
    publish_table(table.filter("number < 0"), str(tmp_path), "names")
    assert (tmp_path / "names.csv").read_text() == "number,name,value\n"
    assert read_published(spark, str(tmp_path), "names").count() == 0


def test_merges_part_files_in_order_and_discards_stale_staging_files(
    spark, tmp_path, as_if_huge, monkeypatch
):
    staging_dir = Path(staging_folder(str(tmp_path), "numbers"))
    staging_dir.mkdir()
    (staging_dir / "part-00099-old.csv").write_text("a made-up, half-written part")
    merged_parts, original_join = [], files.join
    monkeypatch.setattr(
        files,
        "join",
        lambda *args: merged_parts.extend(args[2]) or original_join(*args),
    )

    publish_table(
        spark.range(3000).repartition(5), str(tmp_path), "numbers", sort_by=["id"]
    )
    assert len(merged_parts) == 8
    assert list_visible_entries(tmp_path) == ["numbers.csv", "numbers.parquet"]
    assert (tmp_path / "numbers.csv").read_text().split() == [
        "id",
        *map(str, range(3000)),
    ]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        published_df = read_published_csv(spark, str(tmp_path), "numbers")
        assert published_df.rdd.getNumPartitions() > 1 and published_df.count() == 3000


def test_publish_fails_without_writing_when_csv_path_is_a_directory(
    spark, table, tmp_path
):
    (tmp_path / "names.csv").mkdir()
    with pytest.raises(IsADirectoryError, match="Move it away"):
        publish_table(table, str(tmp_path), "names")
    assert list_visible_entries(tmp_path) == ["names.csv"]
