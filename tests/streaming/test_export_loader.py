"""Tests for the streaming export loader. All exports are synthetic."""

import os

import pytest

from tests.made_up import HEADER, export_line, make_result
from tests.support import collect_sorted_rows
from yardbook.streaming.arrivals import run_available_now
from yardbook.streaming.export_loader import create_exports_writer, read_loaded_results


def test_files_load_exactly_once_across_restarts_regardless_of_age(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "tables")
    landing_dir.mkdir()
    mtime_by_file = {"week 1+2.csv": 2e9, "from the attic.csv": 1e9}
    for tournament_id, (name, mtime) in enumerate(mtime_by_file.items()):
        (landing_dir / name).write_text(
            f"{HEADER}\n{export_line(make_result(tournament_id))}\n"
        )
        os.utime(landing_dir / name, (mtime, mtime))
        run_available_now(create_exports_writer(spark, str(landing_dir), output_dir))
    run_available_now(create_exports_writer(spark, str(landing_dir), output_dir))

    loaded_df = read_loaded_results(spark, output_dir)
    assert len(loaded_df.columns) == 35
    assert collect_sorted_rows(loaded_df, "tournament_id", "file_name") == list(
        enumerate(mtime_by_file)
    )


def test_hidden_export_warns_and_loads_after_rename(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "tables")
    landing_dir.mkdir()
    (landing_dir / "_late.csv").write_text(f"{HEADER}\n{export_line(make_result(5))}\n")
    with pytest.warns(UserWarning, match="_late.csv"):
        run_available_now(create_exports_writer(spark, str(landing_dir), output_dir))

    (landing_dir / "_late.csv").rename(landing_dir / "late.csv")
    run_available_now(create_exports_writer(spark, str(landing_dir), output_dir))
    loaded_df = read_loaded_results(spark, output_dir)
    assert collect_sorted_rows(loaded_df, "tournament_id", "file_name") == [
        (5, "late.csv")
    ]
