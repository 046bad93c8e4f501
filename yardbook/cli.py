"""CLI to inspect exports, publish and audit tables, and run batch or streaming jobs."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from typing import get_args

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter

from yardbook.catalog import Job, get_all_jobs
from yardbook.plans.cleaning import clean_results
from yardbook.plans.dashboard import dashboard
from yardbook.plans.drafts import audit_published
from yardbook.plans.export_audits import first_look
from yardbook.plans.publishing import publish
from yardbook.rules import FIRST_SEASON, MIN_TOURNAMENTS
from yardbook.session import SMALL_DATA_SETTINGS, build_session
from yardbook.sources.exports import read_unknown_export
from yardbook.sources.published import publish_table
from yardbook.sources.tables import import_exports
from yardbook.streaming.arrivals import read_feed_stream, run_available_now
from yardbook.streaming.cleaned_feed import follow_cleaned
from yardbook.streaming.export_loader import create_exports_writer
from yardbook.streaming.live_totals import COURSE_TOTALS, SEASON_TOTALS
from yardbook.streaming.monitors import (
    create_alerts_writer,
    follow_coverage,
    select_monitored_results,
)

_MAX_DISPLAY_ROWS = 1000

_FEED_STREAMS = {
    "cleaned-results": follow_cleaned,
    "season-totals": SEASON_TOTALS.follow,
    "course-totals": COURSE_TOTALS.follow,
    "weekly-coverage": follow_coverage,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, reusing the active Spark session if there is one."""
    parser = build_parser()
    arguments = parser.parse_args(argv)
    if (
        arguments.command == "follow"
        and arguments.stream == "alerts"
        and not arguments.data_dir
    ):
        parser.error("the alerts stream needs --data-dir")
    settings = (SMALL_DATA_SETTINGS if arguments.small else {}) | dict(arguments.conf)
    spark = SparkSession.getActiveSession() or build_session(arguments.master, settings)
    arguments.action(spark, arguments)


def build_parser() -> argparse.ArgumentParser:
    """Build the parser for all commands. Each job's keyword parameters become its options."""
    parser = argparse.ArgumentParser(
        prog="yardbook", description="Golf analytics on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not set it"
    )
    parser.add_argument(
        "--small", action="store_true", help="tune for little data on one machine"
    )
    parser.add_argument(
        "--conf", action="append", default=[], type=_parse_setting, metavar="KEY=VALUE"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, action: Callable) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=_get_doc_summary(action), description=_get_doc_summary(action)
        )
        subparser.set_defaults(action=action)
        return subparser

    publish_parser = add_command("publish", _run_publish)
    publish_parser.add_argument("exports", help="a CSV export, or a folder of them")
    publish_parser.add_argument("output_folder")
    publish_parser.add_argument("--first-season", type=int, default=FIRST_SEASON)
    publish_parser.add_argument("--min-tournaments", type=int, default=MIN_TOURNAMENTS)

    import_parser = add_command("import", _run_import)
    import_parser.add_argument("exports", help="a CSV export, or a folder of them")
    import_parser.add_argument("data_dir")

    look_parser = add_command("look", _run_inspect)
    look_parser.add_argument("exports", help="a headed CSV file, or a folder of them")
    look_parser.add_argument(
        "--rows", type=int, help="instead, load one layout and print so many rows"
    )

    dashboard_parser = add_command("dashboard", _run_dashboard)
    dashboard_parser.add_argument("published_folder")
    dashboard_parser.add_argument(
        "output_folder", help="where the figures go, as Parquet and CSV"
    )
    dashboard_parser.add_argument(
        "--player-id", type=int, help="the player of the trend page"
    )

    audit_parser = add_command("audit", _run_audit)
    audit_parser.add_argument("published_folder")
    audit_parser.add_argument("--first-season", type=int, default=FIRST_SEASON)
    audit_parser.add_argument("--min-tournaments", type=int, default=MIN_TOURNAMENTS)

    job_subparsers = add_command("run", _run).add_subparsers(
        dest="job", required=True, metavar="JOB"
    )
    for name, job in get_all_jobs().items():
        summary = _get_doc_summary(job)
        _add_job_arguments(
            job_subparsers.add_parser(name, help=summary, description=summary), job
        )

    follow_parser = add_command("follow", _run_stream)
    follow_parser.add_argument("stream", choices=["exports", *_FEED_STREAMS, "alerts"])
    follow_parser.add_argument("landing", help="the folder in which files arrive")
    follow_parser.add_argument(
        "folder", help="where the stream keeps its tables and its progress"
    )
    follow_parser.add_argument(
        "--data-dir", help="for alerts: the folder of the stored results"
    )
    follow_parser.add_argument(
        "--every", metavar="INTERVAL", help="keep running, e.g. '5 minutes'"
    )
    return parser


def _run_publish(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Turn CSV exports into the player and course tables, each as Parquet and CSV."""
    rules = arguments.first_season, arguments.min_tournaments
    publish(spark, arguments.exports, arguments.output_folder, *rules).show(
        truncate=False
    )


def _run_import(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Initialise the jobs' data folder from CSV exports."""
    import_exports(spark, arguments.exports, arguments.data_dir)


def _run_inspect(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Show the columns, types, missing cells and first rows of CSV files of any layout."""
    if arguments.rows:
        export_df = read_unknown_export(spark, arguments.exports)
        export_df.printSchema()
        export_df.show(arguments.rows, truncate=False)
    else:
        profile_df = first_look(spark, arguments.exports).orderBy("layout", "column_no")
        profile_df.show(_MAX_DISPLAY_ROWS, truncate=False)


def _run_dashboard(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Write the metrics for the four dashboard pages, using only a published folder."""
    metrics_df = dashboard(spark, arguments.published_folder, arguments.player_id)
    publish_table(metrics_df, arguments.output_folder, "dashboard")


def _run_audit(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """List the rows of a published player table that break the rules for publication."""
    rules = arguments.first_season, arguments.min_tournaments
    violations_df = audit_published(spark, arguments.published_folder, *rules)
    violations_df.select("season", "player_id", "player", "broken_rules").show(
        _MAX_DISPLAY_ROWS, truncate=False
    )


def _run(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a report, audit or model on a data folder."""
    job = get_all_jobs()[arguments.job]
    options = {
        option.name: getattr(arguments, option.name) for option in _get_job_options(job)
    }
    result_df = job(spark, arguments.data_dir, **options)
    if arguments.where:
        result_df = result_df.filter(arguments.where)
    if arguments.save:
        publish_table(result_df, arguments.save, arguments.job)
    else:
        result_df.show(arguments.show, truncate=False)


def _run_stream(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Bring a stream's tables up to date with the files that have landed in a folder."""
    writer = _build_stream_writer(spark, arguments)
    if arguments.every:
        writer.trigger(processingTime=arguments.every).start().awaitTermination()
    else:
        run_available_now(writer)


def _build_stream_writer(
    spark: SparkSession, arguments: argparse.Namespace
) -> DataStreamWriter:
    if arguments.stream == "exports":
        return create_exports_writer(spark, arguments.landing, arguments.folder)
    feed_df = read_feed_stream(spark, arguments.landing)
    if arguments.stream == "alerts":
        monitored_df = select_monitored_results(
            clean_results(spark, arguments.data_dir)
        )
        return create_alerts_writer(feed_df, monitored_df, arguments.folder)
    return _FEED_STREAMS[arguments.stream](feed_df, arguments.folder)


def _add_job_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.add_argument("data_dir")
    parser.add_argument(
        "--where", metavar="CONDITION", help="a SQL filter on the result"
    )
    parser.add_argument(
        "--save", metavar="FOLDER", help="write the result as Parquet and CSV"
    )
    parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="or print this many"
    )
    for option in _get_job_options(job):
        parser.add_argument(
            f"--{option.name.replace('_', '-')}",
            type=next(iter(get_args(option.annotation)), option.annotation),
            default=option.default,
            help="default: %(default)r",
        )


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    _spark, _data_dir, *options = inspect.signature(job).parameters.values()
    return options


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value
