import pytest

from tests.made_up import HEADER, export_line, make_result
from tests.support import (
    create_cleaned_df,
    assert_same_table,
    collect_rows,
    list_visible_entries,
)
from yardbook.plans.publishing import (
    COURSE_TABLE,
    TABLES,
    publish,
    publish_cleaned,
    read_outputs,
)
from yardbook.sources import files

OUTPUTS = sorted(
    f"{table}.{file_format}" for table in TABLES for file_format in ("csv", "parquet")
)

EXPECTED_REPORT = {
    "loaded": 6,
    "dropped_repeats": 2,
    "before_season_cut": 4,
    "cleaned": 3,
    "player_season_stats.parquet": 3,
    "player_season_stats.csv": 3,
    "course_difficulty.parquet": 2,
    "course_difficulty.csv": 2,
}


@pytest.fixture
def exports(tmp_path):
    """Write two synthetic CSV exports that both contain player 9 in tournament 1."""
    rows_by_file = {
        "first.csv": [
            make_result(1, 9),
            make_result(1, 1, 0.5, course="Heath"),
            make_result(2, 1, season=2016),
        ],
        "second.csv": [
            make_result(1, 9),
            make_result(3, 1, 1.5, season=2021),
            make_result(3, 2, season=2021),
        ],
    }
    export_dir = tmp_path / "exports"
    export_dir.mkdir()
    for filename, rows in rows_by_file.items():
        (export_dir / filename).write_text("\n".join([HEADER, *map(export_line, rows)]))
    return str(export_dir)


def test_publish_creates_output_dir_and_writes_matching_csv_and_parquet(
    spark, exports, tmp_path
):
    output_dir = str(tmp_path / "not" / "there")
    assert dict(collect_rows(publish(spark, exports, output_dir))) == EXPECTED_REPORT
    assert list_visible_entries(output_dir) == OUTPUTS
    outputs = read_outputs(spark, output_dir)
    for table in TABLES:
        assert_same_table(
            outputs[f"{table}.csv"].toArrow(), outputs[f"{table}.parquet"].toArrow()
        )


def test_retry_recovers_from_interrupted_publish(spark, exports, tmp_path, monkeypatch):
    output_dir = tmp_path / "published"
    original_move = files.move
    publish(spark, exports, str(output_dir), first_season=2021)
    (output_dir / "notes.txt").write_text("not ours")

    def fail_on_course_table(spark, source, target, **kwargs):
        if COURSE_TABLE in target:
            raise InterruptedError
        original_move(spark, source, target, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "move", fail_on_course_table)
        publish(spark, exports, str(output_dir))
    assert len(list_visible_entries(output_dir)) == 6

    assert (
        dict(collect_rows(publish(spark, exports, str(output_dir)))) == EXPECTED_REPORT
    )
    assert list_visible_entries(output_dir) == sorted([*OUTPUTS, "notes.txt"])


# Cases: synthetic course names, empty input, and a multiline course name.
@pytest.mark.parametrize(
    "courses", [["Heath", "Heath", "", None], [], ["Two\nLines", None]]
)
def test_opening_newly_published_table_triggers_no_spark_job(spark, tmp_path, courses):
    cleaned_df = create_cleaned_df(
        spark, [make_result(None, course=course) for course in courses]
    )
    written = publish_cleaned(cleaned_df, str(tmp_path), tables=[COURSE_TABLE])
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()
    jobs_before = scheduler.numTotalJobs()
    parquet_df, csv_df = read_outputs(
        spark, str(tmp_path), [COURSE_TABLE], written
    ).values()
    assert scheduler.numTotalJobs() == jobs_before
    assert {course for (course,) in collect_rows(csv_df, "course")} == set(courses)
    assert_same_table(csv_df.toArrow(), parquet_df.toArrow())
