import csv
from pathlib import Path

import pytest

from tests.made_up import HEADER, export_line, generate_tour_results
from yardbook.catalog import get_all_jobs
from yardbook.cli import build_parser, main
from yardbook.streaming.export_loader import read_loaded_results

RESULTS = generate_tour_results(players=6, events=4)


@pytest.fixture
def exports(spark, tmp_path):
    exports_dir = tmp_path / "exports"
    exports_dir.mkdir()
    (exports_dir / "results.csv").write_text(
        "\n".join([HEADER, *map(export_line, RESULTS)])
    )
    return str(exports_dir)


def read_csv(path):
    with open(path, newline="", encoding="utf-8") as file:
        return list(csv.DictReader(file))


def test_publish_accepts_reporting_rules_as_options(exports, tmp_path, capsys):
    main(
        [
            "publish",
            exports,
            str(tmp_path),
            "--first-season",
            "2022",
            "--min-tournaments",
            "1",
        ]
    )
    players = read_csv(tmp_path / "player_season_stats.csv")
    assert {row["season"] for row in players} == {"2022"}
    assert all(row["avg_sg_total_rank"] for row in players)
    assert "dropped_repeats" in capsys.readouterr().out


def test_job_runs_on_imported_exports_and_saves_filtered_rows(exports, tmp_path):
    data_dir = str(tmp_path / "data")
    main(["import", exports, data_dir])
    main(
        [
            "run",
            "player_trend",
            data_dir,
            "--where",
            "player_id = 1",
            "--save",
            str(tmp_path),
        ]
    )
    saved = [
        (row["player"], row["season"])
        for row in read_csv(tmp_path / "player_trend.csv")
    ]
    assert sorted(saved) == [("Player 1", str(season)) for season in range(2017, 2023)]


def test_reports_and_audits_require_only_published_tables(exports, tmp_path, capsys):
    published_dir = str(tmp_path / "published")
    main(["publish", exports, published_dir])
    main(["dashboard", published_dir, str(tmp_path), "--player-id", "1"])
    trend = [
        row for row in read_csv(tmp_path / "dashboard.csv") if row["page"] == "trend"
    ]
    assert len(trend) == 6 * 3 and {row["player_id"] for row in trend} == {"1"}

    main(["run", "total_leaderboard", published_dir, "--save", str(tmp_path)])
    assert read_csv(tmp_path / "total_leaderboard.csv")
    main(["audit", published_dir])
    assert "avg_ranks" not in capsys.readouterr().out
    main(["audit", published_dir, "--min-tournaments", "1"])
    assert "avg_ranks" in capsys.readouterr().out


def test_look_profiles_files_with_any_schema(spark, tmp_path, capsys):
    (tmp_path / "a.csv").write_text("hole,wind\n1,NA\n")
    (tmp_path / "b.csv").write_text("hole,wind\n2,3.5\n")
    main(["look", str(tmp_path)])
    assert "|a.csv|2|wind|2|2|2|decimal|1||3.5|" in capsys.readouterr().out.replace(
        " ", ""
    )
    main(["look", str(tmp_path), "--rows", "1"])
    assert "wind: double" in capsys.readouterr().out


def test_follow_processes_available_data_and_exits(spark, exports, tmp_path):
    main(["follow", "exports", exports, str(tmp_path / "loaded")])
    assert read_loaded_results(spark, str(tmp_path / "loaded")).count() == len(RESULTS)


def test_every_job_is_a_command_with_its_parameters_as_options():
    parse = build_parser().parse_args
    assert [parse(["run", name, "data"]).job for name in get_all_jobs()] == list(
        get_all_jobs()
    )
    args = parse(["run", "average_leaderboard", "data", "--places", "5"])
    assert (args.places, args.min_tournaments) == (5, 10)
    assert parse(["run", "player_trend", "data", "--player-id", "7"]).player_id == 7


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text("utf-8")
    assert [name for name in get_all_jobs() if f"`{name}`" not in readme] == []


@pytest.mark.parametrize(
    "command", ["follow alerts landing tables", "--conf key import a b"]
)
def test_rejects_incomplete_commands(command):
    with pytest.raises(SystemExit):
        main(command.split())
