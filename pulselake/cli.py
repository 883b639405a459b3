"""Command-line interface, run with ``python -m pulselake COMMAND`` or through ``spark-submit``."""

import argparse
import csv
import datetime as dt
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from pulselake.datasets import DATASETS
from pulselake.functions.sql import union_all
from pulselake.plans.compaction import DEFAULT_FILE_BYTES, compact
from pulselake.plans.erasure import erase
from pulselake.plans.lake import Lake
from pulselake.plans.loading import rejected_versions
from pulselake.plans.migration import migrate_zone
from pulselake.plans.publishing import curate_days, query_lake, register_curated
from pulselake.plans.workflow import run_exports, summarize_days, summarize_run
from pulselake.queries.index import all_jobs
from pulselake.session import build_session
from pulselake.sources.export_folder import read_export_folder
from pulselake.sources.tables import (
    ERASURE_REQUESTS,
    EXPORT_FILES,
    OBJECT_EVENTS,
    STREAM_RECORDS,
)
from pulselake.streaming.arrivals import (
    process_announced_exports,
    process_new_exports,
    watch_export_folder,
)
from pulselake.streaming.curation import live_workout_summary
from pulselake.streaming.heart_rate import latest_heart_rates
from pulselake.streaming.landing import ingest_volume, land_records, route_records
from pulselake.streaming.runner import DEFAULT_INTERVAL, DRAIN, await_all
from pulselake.streaming.windows import result_tables

_MAX_DISPLAY_ROWS = 50
_DATASETS_BY_NAME = {dataset.name: dataset for dataset in DATASETS}


def _lake(args: argparse.Namespace) -> Lake:
    return Lake(build_session(), args.root)


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=60)


def _write_output(df: DataFrame, output_dir: str | None) -> None:
    """Write all rows to a new Parquet directory, or to stdout as CSV if no directory is given."""
    if output_dir:
        df.write.parquet(output_dir)
    else:
        writer = csv.writer(sys.stdout, lineterminator="\n")
        writer.writerow(df.columns)
        writer.writerows(df.toLocalIterator())


def _run(args: argparse.Namespace) -> None:
    """Clean, curate and register the exports of one date, or of all dates."""
    lake = _lake(args)
    if args.tables:
        files_df = EXPORT_FILES.read(lake.spark, args.tables)
    else:
        files_df = read_export_folder(lake.spark, lake.raw, args.account, args.date)
    run_exports(lake, files_df, args.database, args.date, mode=args.mode)
    summary_df = (
        summarize_run(lake, args.database, args.date)
        if args.date
        else summarize_days(lake, args.database)
    )
    _show(summary_df.orderBy(summary_df.columns[:2]))


def _watch(args: argparse.Namespace) -> None:
    """Clean, curate and register exports as they arrive."""
    lake = _lake(args)
    if not args.tables:
        watch_export_folder(lake, args.database, args.account, args.interval)
    elif args.announced:
        events_df = OBJECT_EVENTS.stream(lake.spark, args.tables)
        read_uploads = partial(EXPORT_FILES.read, lake.spark, args.tables)
        process_announced_exports(
            lake, events_df, read_uploads, args.database, args.interval
        ).awaitTermination()
    else:
        files_df = EXPORT_FILES.stream(lake.spark, args.tables)
        await_all(
            [
                process_new_exports(
                    lake, dataset, files_df, args.database, args.interval
                )
                for dataset in DATASETS
            ]
        )


def _sql(args: argparse.Namespace) -> None:
    """Run a SQL query against the published healthdata and workouts tables."""
    _write_output(query_lake(_lake(args), args.database, args.statement), args.output)


def _erase(args: argparse.Namespace) -> None:
    """Remove the accounts in erasure_requests from the raw archive and the cleaned and curated zones."""
    lake = _lake(args)
    _write_output(
        erase(
            lake, ERASURE_REQUESTS.read(lake.spark, args.tables), args.database
        ).filter("touched"),
        args.output,
    )


def _land(args: argparse.Namespace) -> None:
    """Land the ingestion stream in the raw zone."""
    lake = _lake(args)
    start_query = route_records if args.route_errors else land_records
    start_query(
        lake, STREAM_RECORDS.stream(lake.spark, args.tables), args.interval
    ).awaitTermination()


def _list_rejected(args: argparse.Namespace) -> None:
    """List all rejected uploads with their rejection reasons, most recent first."""
    lake = _lake(args)
    rejected_df = union_all(rejected_versions(lake, dataset) for dataset in DATASETS)
    _write_output(rejected_df.orderBy("arrived_at", ascending=False), args.output)


def _backfill(args: argparse.Namespace) -> None:
    """Rebuild curated partitions for a date range from the cleaned zone, and refresh the catalog."""
    lake = _lake(args)
    lake.for_each_dataset(
        lambda dataset: curate_days(lake, dataset, args.first, args.last)
    )
    register_curated(lake, args.database)


def _compact(args: argparse.Namespace) -> None:
    """Compact small files in the cleaned zone."""
    lake = _lake(args)
    lake.for_each_dataset(
        lambda dataset: compact(lake.cleaned(dataset), args.target_bytes)
    )


def _compact_revisions(args: argparse.Namespace) -> None:
    """Compact old revisions of the live tables. Their streaming queries must be stopped first."""
    lake = _lake(args)
    for table in (
        *result_tables(lake),
        ingest_volume(lake),
        latest_heart_rates(lake),
        live_workout_summary(lake),
    ):
        table.fold()


def _migrate(args: argparse.Namespace) -> None:
    """Migrate a legacy cleaned zone with mixed column types to a new lake, overwriting matching date partitions."""
    migrate_zone(
        _lake(args), _DATASETS_BY_NAME[args.dataset], args.legacy, args.account
    )


def _run_job(args: argparse.Namespace) -> None:
    """Run a built-in job on a directory of input tables."""
    result_df = all_jobs()[args.name](build_session(), args.tables)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        _show(result_df)


def _list_jobs(_args: argparse.Namespace) -> None:
    """List the built-in jobs."""
    for name, job in all_jobs().items():
        print(f"{name}: {inspect.getdoc(job)}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="pulselake", description="A data lake for health and workout exports."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        return subparser

    lake_opts, catalog_opts, account_opts, upload_opts, trigger_opts, output_opts = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    lake_opts.add_argument("--root", required=True, help="the lake's folder")
    catalog_opts.add_argument(
        "--database", required=True, help="the catalog database of the curated tables"
    )
    account_opts.add_argument(
        "--account",
        type=int,
        help="the account of files that name none, in one person's lake",
    )
    upload_opts.add_argument(
        "--tables",
        help="read uploads from this folder's export_files table, not from ROOT/raw",
    )
    trigger_opts.add_argument(
        "--interval",
        type=int,
        default=DEFAULT_INTERVAL,
        help="seconds between micro-batches",
    )
    trigger_opts.add_argument(
        "--drain",
        dest="interval",
        action="store_const",
        const=DRAIN,
        help="stop when caught up",
    )
    output_opts.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of printing it",
    )

    run_parser = add_command(
        "run", _run, lake_opts, catalog_opts, upload_opts, account_opts
    )
    run_parser.add_argument(
        "--date",
        type=dt.date.fromisoformat,
        help="the run date, YYYY-MM-DD; by default all dates",
    )
    run_parser.add_argument(
        "--mode",
        choices=("replace", "append"),
        default="replace",
        help="append adds rows on every run",
    )

    watch_parser = add_command(
        "watch",
        _watch,
        lake_opts,
        catalog_opts,
        upload_opts,
        account_opts,
        trigger_opts,
    )
    watch_parser.add_argument(
        "--announced",
        action="store_true",
        help="with --tables, load what object_events announces",
    )

    add_command("sql", _sql, lake_opts, catalog_opts, output_opts).add_argument(
        "statement", help="the query"
    )

    erase_parser = add_command("erase", _erase, lake_opts, catalog_opts, output_opts)
    erase_parser.add_argument(
        "--tables",
        required=True,
        help="the folder that holds the erasure_requests table",
    )

    land_parser = add_command("land", _land, lake_opts, trigger_opts)
    land_parser.add_argument(
        "--tables", required=True, help="the folder that holds the stream_records table"
    )
    land_parser.add_argument(
        "--route-errors",
        action="store_true",
        help="put records that aren't messages under errors/",
    )

    add_command("rejected", _list_rejected, lake_opts, output_opts)
    add_command("fold", _compact_revisions, lake_opts)

    backfill_parser = add_command("backfill", _backfill, lake_opts, catalog_opts)
    backfill_parser.add_argument(
        "--first",
        type=dt.date.fromisoformat,
        help="the first day; by default the earliest",
    )
    backfill_parser.add_argument(
        "--last", type=dt.date.fromisoformat, help="the last day; by default the latest"
    )

    compact_parser = add_command("compact", _compact, lake_opts)
    compact_parser.add_argument(
        "--target-bytes",
        type=int,
        default=DEFAULT_FILE_BYTES,
        help="the file size to aim for",
    )

    migrate_parser = add_command("migrate", _migrate, lake_opts, account_opts)
    migrate_parser.add_argument("--dataset", required=True, choices=_DATASETS_BY_NAME)
    migrate_parser.add_argument(
        "--legacy", required=True, help="the folder that holds the zone's year= folders"
    )

    job_parser = add_command("job", _run_job)
    job_parser.add_argument(
        "name",
        choices=all_jobs(),
        metavar="NAME",
        help="one of the names that 'jobs' lists",
    )
    job_parser.add_argument(
        "--tables", required=True, help="the folder of input tables"
    )
    job_parser.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing its start",
    )

    add_command("jobs", _list_jobs)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("pulselake").setLevel(logging.INFO)
    args.handler(args)
