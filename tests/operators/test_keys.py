import pytest

from tests.support import collect_rows, collect_sorted_rows
from yardbook.operators import keys

KEY = ("event", "player")
UNIQUE_ROWS = [(1, 1, "alone"), (None, 1, "no key"), (None, 1, "no key")]
DUPLICATE_KEY_ROWS = [
    (2, 1, "same"),
    (2, 1, "same"),
    (3, 1, "x"),
    (3, 1, "y"),
    (3, 1, None),
]


@pytest.fixture
def rows(spark):
    return spark.createDataFrame(
        DUPLICATE_KEY_ROWS + UNIQUE_ROWS, "event int, player int, note string"
    )


def test_drops_all_duplicate_key_rows_and_keeps_null_keys(rows, either_size):
    deduplicated_df = keys.drop_duplicated_keys(rows, KEY)
    assert collect_sorted_rows(deduplicated_df) == UNIQUE_ROWS
    assert (
        collect_sorted_rows(keys.drop_duplicated_keys(deduplicated_df, KEY))
        == UNIQUE_ROWS
    )


def test_flags_only_duplicate_key_rows(rows):
    assert (
        collect_sorted_rows(
            keys.flag_duplicates(rows, KEY).filter("is_repeat"), *rows.columns
        )
        == DUPLICATE_KEY_ROWS
    )


def test_uniqueness_metrics_account_for_every_row(rows):
    assert keys.measure_uniqueness(rows, KEY).first().asDict() == {
        "total_keys": 3,
        "repeated_keys": 2,
        "repeated_rows": 5,
        "null_key_rows": 2,
        "rows_after_removal": 3,
    }


def test_distinguishes_exact_duplicates_from_conflicts(rows):
    assert collect_sorted_rows(keys.compare_duplicates(rows, KEY)) == [
        (2, 1, 2, 1, ""),
        (3, 1, 3, 3, "note"),
    ]


def test_latest_per_key_treats_null_version_as_oldest(rows):
    assert collect_rows(
        keys.latest_per_key(rows, KEY, ["note"]).filter("event = 3")
    ) == [(3, 1, "y")]
