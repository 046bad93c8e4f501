import pyarrow.parquet as pq
import pytest

from tests.support import collect_rows
from yardbook.streaming.upsert_table import UpsertTable

SCHEMA = "key string, value int"


@pytest.fixture
def table(spark, tmp_path):
    return UpsertTable(spark, str(tmp_path), SCHEMA, ["key"], snapshot_every=3)


def test_read_returns_latest_row_per_key_and_scans_from_last_snapshot(spark, table):
    expected = {}
    for batch_id, keys in enumerate([["a", None], ["b"], [], [None, "c"], ["b"]]):
        changes = dict.fromkeys(keys, batch_id)
        table.upsert(spark.createDataFrame(list(changes.items()), SCHEMA), batch_id)
        expected |= changes
        assert sorted(collect_rows(table.read()), key=str) == sorted(
            expected.items(), key=str
        )
    assert {file.split("/")[-3] for file in table.read().inputFiles()} == {
        "slot-3",
        "slot-4",
    }


def test_expired_batches_are_evicted_and_lookup_prunes_buckets(spark, table, tmp_path):
    for batch_id in range(8):
        batch_df = spark.range(batch_id, 30).selectExpr(
            "string(id) AS key", f"{batch_id} AS value"
        )
        table.upsert(batch_df, batch_id)
    assert len(list(tmp_path.glob("slot-*"))) == 6
    assert dict(collect_rows(table.read())) == {
        str(key): min(key, 7) for key in range(30)
    }

    part_files = list(tmp_path.glob("slot-*/*/*.parquet"))
    matching_buckets = {
        path.parent.name
        for path in part_files
        if "9" in pq.read_table(path)["key"].to_pylist()
    }
    for path in part_files:
        if path.parent.name not in matching_buckets:
            path.write_text("made unreadable for the test")
    assert len(matching_buckets) == 1
    assert collect_rows(table.before(8, only=spark.sql("SELECT '9' AS key"))) == [
        ("9", 7)
    ]


def test_read_ignores_uncommitted_batch(spark, table, tmp_path):
    assert collect_rows(table.read()) == []
    table.upsert(spark.createDataFrame([("a", 1)], SCHEMA), 0)
    (tmp_path / "slot-1").mkdir()
    (tmp_path / "slot-1" / "part-0.parquet").write_text("a made-up, half-written file")
    assert collect_rows(table.read()) == [("a", 1)]
