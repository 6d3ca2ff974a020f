"""Command-line interface. See ``python -m crosswake --help``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from crosswake.config import DEFAULT_CONFIG, SearchConfig
from crosswake.jobs import (
    archive,
    event_updates,
    merge,
    quarantine,
    register,
    sketches,
    track_updates,
)
from crosswake.jobs.case_files import write_case_files
from crosswake.jobs.collision_search import REPORT_FILE, search_files
from crosswake.plans.catalog import catalog
from crosswake.session import build_session
from crosswake.sources.folders import Folder
from crosswake.sources.position_files import (
    ALL_COLUMNS,
    read_numbered_lines,
    read_position_files,
    stream_files,
)
from crosswake.sources.store import TableStore
from crosswake.streaming import collisions, ingest, monitoring
from crosswake.streaming.feed import Feed
from crosswake.streaming.sinks import Writers, catch_up, running

_LOAD_JOBS = ("tracks", "events", "register", "sketches", "seed", "merge", "validate")
_LIVE_JOBS = (
    "files",
    "messages",
    "positions",
    "tracks",
    "collisions",
    "proximity",
    "silence",
    "traffic",
)

_log = logging.getLogger(__name__)


def _search(spark: SparkSession, args: argparse.Namespace) -> int:
    extra_columns = ALL_COLUMNS if args.keep_all else args.keep
    result = search_files(
        spark,
        args.paths,
        args.output,
        args.settings,
        extra_columns,
        args.lenient_headers,
    )
    if not result.had_input:
        _log.error("no reports are left to search")
        return 1
    print(Folder(spark, args.output).read_text(REPORT_FILE) or "No collision found.")
    return 0


def _run_cases(spark: SparkSession, args: argparse.Namespace) -> int:
    cases = write_case_files(spark, args.paths, args.output, args.settings)
    print(f"{cases.events.count()} case files written.")
    return 0


def _run_query(spark: SparkSession, args: argparse.Namespace) -> int:
    result = catalog()[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)
    return 0


def _run_archive(spark: SparkSession, args: argparse.Namespace) -> int:
    archive.archive_files(
        TableStore(spark, args.store), args.paths, args.lenient_headers
    )
    return 0


def _run_load(spark: SparkSession, args: argparse.Namespace) -> int:
    store = TableStore(spark, args.store)
    match args.job:
        case "tracks":
            track_updates.update_tracks(
                store, args.load_id, spark.read.parquet(*args.paths), args.settings
            )
        case "events":
            event_updates.update_events(
                store, args.load_id, spark.read.parquet(*args.paths), args.settings
            )
        case "register":
            register.update_register(
                store, args.load_id, spark.read.parquet(*args.paths)
            )
        case "sketches":
            sketches.append_sketches(
                store, args.load_id, spark.read.parquet(*args.paths)
            )
        case "seed":
            merge.seed_archive(store, spark.read.parquet(*args.paths))
        case "merge":
            source = read_position_files(
                spark, args.paths, lenient_headers=args.lenient_headers
            )
            merge.merge_reports(store, args.load_id, source.reports)
        case "validate":
            quarantine.validate_lines(
                store,
                args.load_id,
                read_numbered_lines(spark, args.paths),
                args.lenient_headers,
            )
    return 0


def _build_live_writers(spark: SparkSession, args: argparse.Namespace) -> Writers:
    if args.job == "files":
        return ingest.ingest_files(
            stream_files(spark, args.folder),
            args.output,
            args.settings,
            args.lenient_headers,
        )
    reports = Feed(spark, args.folder).stream()
    match args.job:
        case "messages":
            return ingest.drop_repeats(reports, args.output)
        case "positions":
            return ingest.track_latest_positions(reports, args.output)
        case "tracks":
            return collisions.clean_tracks(reports, args.output, args.settings)
        case "collisions":
            return collisions.detect_collisions(reports, args.output, args.settings)
        case "proximity":
            return monitoring.alert_proximity(reports, args.output, args.settings)
        case "silence":
            return monitoring.alert_silence(reports, args.output, args.settings)
        case "traffic":
            return monitoring.monitor_areas(
                reports, args.output, spark.read.parquet(args.areas), args.settings
            )
    raise ValueError(f"unknown live job {args.job}")


def _run_live(spark: SparkSession, args: argparse.Namespace) -> int:
    writers = _build_live_writers(spark, args)
    if args.catch_up:
        catch_up(writers)
    else:
        with running(writers):
            spark.streams.awaitAnyTermination()
    return 0


def _read_config(path: str) -> SearchConfig:
    try:
        return SearchConfig.from_mapping(
            json.loads(Path(path).read_text(encoding="utf-8"))
        )
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _build_parser() -> argparse.ArgumentParser:
    config_options = argparse.ArgumentParser(add_help=False)
    config_options.add_argument(
        "--settings",
        type=_read_config,
        default=DEFAULT_CONFIG,
        help="JSON file of search settings",
    )
    csv_options = argparse.ArgumentParser(add_help=False)
    csv_options.add_argument(
        "--lenient-headers",
        action="store_true",
        help="admit quoted and tab-padded column names",
    )
    parser = argparse.ArgumentParser(
        prog="crosswake", description="Vessel encounter analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    search_parser = subparsers.add_parser(
        "search",
        parents=[config_options, csv_options],
        help="find the likeliest collision in CSV files",
    )
    search_parser.add_argument(
        "paths", nargs="+", help="files, folders or glob patterns"
    )
    search_parser.add_argument(
        "--output",
        default="output",
        help="folder for the report, tracks, map and listings",
    )
    search_parser.add_argument(
        "--keep",
        action="append",
        default=[],
        metavar="COLUMN",
        help="further column for the tracks, such as ship_type",
    )
    search_parser.add_argument(
        "--keep-all",
        action="store_true",
        help="carry every column of the files into the tracks",
    )
    search_parser.set_defaults(run=_search)

    cases_parser = subparsers.add_parser(
        "cases",
        parents=[config_options],
        help="write a case file for every event in CSV files",
    )
    cases_parser.add_argument(
        "paths", nargs="+", help="files, folders or glob patterns"
    )
    cases_parser.add_argument(
        "--output", required=True, help="new folder for the reports, tracks and maps"
    )
    cases_parser.set_defaults(run=_run_cases)

    subparsers.add_parser("list", help="list the ready-made queries")
    query_parser = subparsers.add_parser("query", help="run a ready-made query")
    query_parser.add_argument("name", choices=sorted(catalog()), metavar="name")
    query_parser.add_argument(
        "--data", required=True, help="folder of the input tables"
    )
    query_parser.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it, some rows are shown",
    )
    query_parser.set_defaults(run=_run_query)

    archive_parser = subparsers.add_parser(
        "archive",
        parents=[csv_options],
        help="add each CSV file once to a table by day",
    )
    archive_parser.add_argument(
        "paths", nargs="+", help="files, folders or glob patterns"
    )
    archive_parser.add_argument(
        "--store", required=True, help="folder of the stored tables"
    )
    archive_parser.set_defaults(run=_run_archive)

    load_parser = subparsers.add_parser(
        "load",
        parents=[config_options, csv_options],
        help="apply one load to stored tables",
    )
    load_parser.add_argument("job", choices=_LOAD_JOBS)
    load_parser.add_argument(
        "paths", nargs="+", help="CSV files for merge and validate, otherwise Parquet"
    )
    load_parser.add_argument(
        "--store", required=True, help="folder of this job's stored tables"
    )
    load_parser.add_argument(
        "--load-id",
        required=True,
        help="name of the load; a finished one is not applied again",
    )
    load_parser.set_defaults(run=_run_load)

    live_parser = subparsers.add_parser(
        "live",
        parents=[config_options, csv_options],
        help="run a job on a folder as data arrives in it",
    )
    live_parser.add_argument("job", choices=_LIVE_JOBS)
    live_parser.add_argument(
        "folder", help="CSV files for the files job, otherwise Parquet position reports"
    )
    live_parser.add_argument(
        "--output", required=True, help="folder of this job's tables and checkpoints"
    )
    live_parser.add_argument(
        "--areas", help="Parquet table of circles, for the traffic job"
    )
    live_parser.add_argument(
        "--catch-up",
        action="store_true",
        help="stop when everything that has arrived is done",
    )
    live_parser.set_defaults(run=_run_live)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command in the given Spark session, or a new one, and return its exit code."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "live" and args.job == "traffic" and not args.areas:
        parser.error("the traffic job needs --areas")
    if args.command == "list":
        print(
            "\n".join(
                f"{name:<32}{inspect.getdoc(query)}"
                for name, query in catalog().items()
            )
        )
        return 0
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("crosswake").setLevel(logging.INFO)
    return args.run(spark or build_session(), args)
