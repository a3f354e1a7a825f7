"""Command-line interface: ``python -m orderloom --help``."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame

from orderloom.analytics import jobs as analytics_jobs
from orderloom.maintenance import jobs as maintenance_jobs
from orderloom.maintenance.housekeeping import compact, find_obsolete_files
from orderloom.maintenance.replay import replay_missing_parents
from orderloom.maintenance.withdrawal import withdraw_from_folder
from orderloom.matching import jobs as matching_jobs
from orderloom.models import jobs as model_jobs
from orderloom.plans import jobs as load_jobs
from orderloom.plans.file_runs import replicate_folder
from orderloom.plans.replication import LoadOptions, all_succeeded
from orderloom.quality import jobs as quality_jobs
from orderloom.schema import DISCOUNT_PLACES
from orderloom.session import build_session
from orderloom.sources.database import Database
from orderloom.sources.dataset import Dataset
from orderloom.sources.feed import validate_folder
from orderloom.sources.warehouse import Warehouse
from orderloom.streaming.arrivals import ExportStreamSource
from orderloom.streaming.replication import catch_up, build_replication_writer
from orderloom.streaming.trackers import OPEN_DELIVERIES, STORE_HOURS

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        load_jobs,
        quality_jobs,
        maintenance_jobs,
        matching_jobs,
        analytics_jobs,
        model_jobs,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}

# Database credentials are read from environment variables to keep them off the command line.
CREDENTIAL_ENV_VARS = {"user": "ORDERLOOM_DB_USER", "password": "ORDERLOOM_DB_PASSWORD"}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("orderloom").setLevel(logging.INFO)
    args = _build_parser().parse_args(argv)
    return args.command(args) or 0


def _replicate(args: argparse.Namespace) -> int:
    """Load a folder of exports into a warehouse; after a crash, resume the interrupted run."""
    options = LoadOptions(
        strict=args.strict, nulls_match=args.nulls_match, any_order=args.any_order
    )
    outcomes = replicate_folder(
        build_session(), args.exports, args.warehouse, options, args.only_new
    )
    for name, outcome in outcomes.items():
        print(f"{name:12} {outcome.status} {outcome.detail}".rstrip())
    return 0 if all_succeeded(outcomes) else 1


def _stream(args: argparse.Namespace) -> None:
    """Load exports as they arrive, in any order."""
    spark = build_session()
    warehouse = Warehouse.open(spark, args.warehouse)
    source = ExportStreamSource(spark, args.exports, args.max_files_per_batch)
    writers = [
        build_replication_writer(
            source, warehouse, options=LoadOptions(nulls_match=args.nulls_match)
        )
    ]
    if args.track:
        writers += [
            tracker.writer(source, warehouse)
            for tracker in (OPEN_DELIVERIES, STORE_HOURS)
        ]
    for writer in writers:
        if args.every:
            writer.trigger(processingTime=f"{args.every} seconds").start()
        else:
            catch_up(writer)
    if args.every:
        spark.streams.awaitAnyTermination()


def _screen(args: argparse.Namespace) -> int:
    """Validate a folder's exports by reading them; fail if any cannot be loaded."""
    invalid_files = validate_folder(build_session(), args.exports, args.output).filter(
        "status != 'ok'"
    )
    invalid_files.show(truncate=False)
    return 0 if invalid_files.isEmpty() else 1


def _create(args: argparse.Namespace) -> None:
    """Create an empty warehouse. Loading also creates one if needed, with the default discount precision."""
    Warehouse.create(
        build_session(), args.warehouse, discount_places=args.discount_places
    )


def _replay(args: argparse.Namespace) -> None:
    """Load the rows that were quarantined for a missing parent, adding placeholder parents."""
    outcome = replay_missing_parents(
        Warehouse(build_session(), args.warehouse), args.nulls_match
    )
    for label, counts in (
        ("rows replayed", outcome.rows_replayed),
        ("placeholders", outcome.placeholders),
    ):
        for name, count in counts.items():
            print(f"{name:12} {count} {label}")


def _withdraw(args: argparse.Namespace) -> None:
    """Roll back the named exports in a warehouse that was loaded from the given folder."""
    options = LoadOptions(nulls_match=args.nulls_match, any_order=args.any_order)
    withdraw_from_folder(
        Warehouse(build_session(), args.warehouse), args.names, args.exports, options
    )


def _adopt(args: argparse.Namespace) -> None:
    """Bootstrap a warehouse from an existing database, given as a JDBC URL or stored_<table>.parquet dumps."""
    if args.source.startswith("jdbc:"):
        _build_database(args.source, args.connections).copy_to(args.warehouse)
    else:
        Dataset(build_session(), args.source).fork(args.warehouse)


def _sync_database(args: argparse.Namespace) -> None:
    """Upsert changed warehouse rows into a relational database."""
    database = _build_database(args.jdbc_url, args.connections)
    warehouse = Warehouse(database.spark, args.warehouse)
    database.create_tables(discount_places=warehouse.snapshot().discount_places)
    for name, row_count in database.sync(warehouse).items():
        print(f"{name:12} {row_count} rows sent")


def _compact(args: argparse.Namespace) -> None:
    """Compact the small files that runs have appended to a warehouse's tables."""
    for name, file_count in compact(Warehouse(build_session(), args.warehouse)).items():
        print(f"{name:16} {file_count} files merged")


def _list_obsolete(args: argparse.Namespace) -> None:
    """Write the paths of files referenced only by old versions, one per line. No files are deleted."""
    files = find_obsolete_files(
        Warehouse(build_session(), args.warehouse), timedelta(days=args.keep_days)
    )
    files.select("path").write.text(args.output)


def _run(args: argparse.Namespace) -> None:
    """Run a named job on a dataset or warehouse, and show or write its result."""
    result = JOBS[args.job](
        build_session(),
        args.folder,
        **dict(option.split("=", 1) for option in args.set),
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _jobs(args: argparse.Namespace) -> None:
    """List the available jobs."""
    for name, function in JOBS.items():
        print(f"{name:28} {inspect.getdoc(function).splitlines()[0]}")


def _build_database(url: str, max_connections: int) -> Database:
    credentials = {
        name: os.environ[env_var]
        for name, env_var in CREDENTIAL_ENV_VARS.items()
        if env_var in os.environ
    }
    return Database(build_session(), url, credentials, max_connections)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "orderloom", description="Normalise flat order exports into related tables."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    replicate = add_command("replicate", _replicate, "exports", "warehouse")
    replicate.add_argument(
        "--only-new",
        action="store_true",
        help="skip files that an earlier run has loaded",
    )
    replicate.add_argument(
        "--strict",
        action="store_true",
        help="fail a table instead of quarantining its bad rows",
    )
    withdraw = add_command("withdraw", _withdraw, "exports", "warehouse")
    withdraw.add_argument("names", nargs="+")
    for command in (replicate, withdraw):
        command.add_argument(
            "--any-order",
            action="store_true",
            help="never let an older file undo a newer one",
        )

    stream = add_command("stream", _stream, "exports", "warehouse")
    stream.add_argument(
        "--every",
        type=int,
        metavar="SECONDS",
        help="keep running; by default, catch up and stop",
    )
    stream.add_argument("--max-files-per-batch", type=int)
    stream.add_argument(
        "--track",
        action="store_true",
        help="also keep open deliveries and hourly orders current",
    )
    for command in (
        replicate,
        stream,
        withdraw,
        add_command("replay", _replay, "warehouse"),
    ):
        command.add_argument(
            "--nulls-match",
            action="store_true",
            help="don't add unassigned deliveries repeatedly",
        )

    add_command("screen", _screen, "exports").add_argument(
        "--output", help="where to write the list of unfit files"
    )
    add_command("create", _create, "warehouse").add_argument(
        "--discount-places", type=int, default=DISCOUNT_PLACES
    )
    add_command("compact", _compact, "warehouse")
    add_command("list-obsolete", _list_obsolete, "warehouse", "output").add_argument(
        "--keep-days", type=float, default=7
    )
    adopt = add_command("adopt", _adopt, "source", "warehouse")
    sync = add_command("sync-database", _sync_database, "warehouse", "jdbc_url")
    for jdbc_command in (adopt, sync):
        jdbc_command.add_argument(
            "--connections", type=int, default=8, help="the most connections per table"
        )

    run = add_command("run", _run)
    run.add_argument("job", choices=JOBS, metavar="job")
    run.add_argument("folder")
    run.add_argument("--output", help="a new folder to write the result to as Parquet")
    run.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="such as target or cutoff",
    )
    add_command("jobs", _jobs)
    return parser
