"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

from __future__ import annotations

import argparse
import json
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tallymill.plans import daily, export, feed, mart, staging, tables
from tallymill.plans.staging import Delivery
from tallymill.queries.catalog import QUERIES
from tallymill.schedule import days_between
from tallymill.schemas import (
    CORE_TABLES,
    FEED,
    MISSING_MARKERS,
    RATES,
    TRANSACTIONS,
    TableSpec,
)
from tallymill.session import build_session, create_local_df
from tallymill.sources.files import Location
from tallymill.sources.sql_names import register_tables
from tallymill.sources.store import Store
from tallymill.streaming.feed import start_deduplication, start_history_upsert
from tallymill.streaming.files import start_file_import
from tallymill.streaming.mart import start_feed_to_mart, start_mart_updates
from tallymill.streaming.monitors import start_feed_monitor, start_status_windows
from tallymill.streaming.runner import LandingSource
from tallymill.streaming.sessions import start_sessions
from tallymill.streaming.settlement import start_settlement_match, start_stuck_watch

Arguments = argparse.Namespace

TABLES = {spec.name: spec for spec in CORE_TABLES}

STREAMING_JOBS = {
    "file-import": start_file_import,
    "deduplication": start_deduplication,
    "history-upsert": start_history_upsert,
    "mart-updates": start_mart_updates,
    "feed-to-mart": start_feed_to_mart,
    "feed-monitor": start_feed_monitor,
    "status-windows": start_status_windows,
    "settlement-match": start_settlement_match,
    "stuck-watch": start_stuck_watch,
    "sessions": start_sessions,
}


def init(spark: SparkSession, args: Arguments) -> None:
    """Create the tables and their increment tables."""
    tables.init_tables(Store(spark, args.store), args.reset)


def import_files(spark: SparkSession, args: Arguments) -> None:
    """Import transactions and rates for the requested days into the history tables."""
    store = Store(spark, args.store)
    delivery = _open_delivery(spark, args)
    if not args.strict:
        _print_json_lines(
            map(
                asdict,
                staging.import_to_staging(store, delivery, _get_requested_days(args)),
            )
        )
        return
    validation_df, reports = staging.import_strictly(
        store, delivery, _get_requested_days(args)
    )
    _print_json_lines(map(asdict, reports))
    invalid_files = sorted(
        row.source_file for row in validation_df.filter("NOT file_passes").collect()
    )
    if invalid_files:
        raise SystemExit(f"unreadable dates or numbers in: {', '.join(invalid_files)}")


def refresh(spark: SparkSession, args: Arguments) -> None:
    """Refresh the mart from the history tables for the requested days."""
    merge_result = mart.refresh_mart(
        _open_existing_store(spark, args), _get_requested_days(args)
    )
    _print_json_lines(
        {"action": action, **stats._asdict()}
        for action, stats in merge_result.tallies.items()
    )


def load(spark: SparkSession, args: Arguments) -> None:
    """Load one day from source files into the mart; with --through, backfill a date range."""
    days = _get_requested_days(args)
    _print_json_lines(
        map(
            asdict,
            daily.backfill(
                Store(spark, args.store), _open_delivery(spark, args), days[0], days[-1]
            ),
        )
    )


def catch_up(spark: SparkSession, args: Arguments) -> None:
    """Load the days in a date range that have no completed load."""
    days = _get_requested_days(args)
    store = Store(spark, args.store)
    loaded = daily.catch_up(
        store, _open_delivery(spark, args), days[0], days[-1], args.days_per_step
    )
    _print_json_lines([{"finished": loaded}])


def status(spark: SparkSession, args: Arguments) -> None:
    """Show each day's row counts and the run that completed it."""
    days = _get_requested_days(args)
    status_df = daily.load_status(_open_existing_store(spark, args), days[0], days[-1])
    _print_json_lines(row.asDict() for row in sorted(status_df.collect()))


def correct(spark: SparkSession, args: Arguments) -> None:
    """Merge Parquet increments of late-arriving or corrected rows, and refresh the affected days."""
    transactions = _read_parquet_or_empty(spark, args.transactions, TRANSACTIONS)
    rates = _read_parquet_or_empty(spark, args.rates, RATES)
    refreshed = mart.apply_corrections(
        _open_existing_store(spark, args), transactions, rates, args.strict
    )
    _print_json_lines([{"refreshed": refreshed}])


def split_feed(spark: SparkSession, args: Arguments) -> None:
    """Split a raw Parquet feed into typed rows and quarantined records, and store both."""
    feed.split_feed(
        Store(spark, args.store), _read_parquet_or_empty(spark, args.feed, FEED)
    )


def replay(spark: SparkSession, args: Arguments) -> None:
    """Merge quarantined feed records that were rejected only for leading or trailing spaces."""
    outcomes = feed.replay_rejects(_open_existing_store(spark, args))
    _print_json_lines([dict(outcomes.groupBy("outcome").count().collect())])


def compact(spark: SparkSession, args: Arguments) -> None:
    """Compact a table's daily partitions into fewer sorted files, and list expired versions."""
    table = _open_existing_store(spark, args).table(TABLES[args.table])
    compacted = tables.compact(
        table, _get_requested_days(args) if args.day else None, args.target_mb << 20
    )
    _print_json_lines(
        [
            {
                "compacted": compacted,
                "expired": table.expire(timedelta(args.keep_days)).due,
            }
        ]
    )


def export_csv(spark: SparkSession, args: Arguments) -> None:
    """Export transaction and rate history for a date range as bulk-load CSV files with control totals."""
    date_range = (
        (args.day, args.through or args.day)
        if args.day
        else (date.min, args.through or date.max)
    )
    export.export_histories(
        _open_existing_store(spark, args), args.destination, *date_range
    )


def sql(spark: SparkSession, args: Arguments) -> None:
    """Register the store's tables in the session catalog, and optionally run a SQL statement."""
    table_names = register_tables(
        _open_existing_store(spark, args), args.staging, args.mart
    )
    if args.statement:
        _print_json_lines(
            row.asDict() for row in spark.sql(args.statement).toLocalIterator()
        )
    else:
        _print_json_lines([table_names])


def stream(spark: SparkSession, args: Arguments) -> None:
    """Start or resume a streaming job."""
    landing = LandingSource(
        args.landing, args.interval, files_per_batch=args.files_per_batch
    )
    STREAMING_JOBS[args.name](Store(spark, args.store), landing).awaitTermination()


def query(spark: SparkSession, args: Arguments) -> None:
    """Run a query on a dataset directory, and preview the result or write it as Parquet."""
    result_df = QUERIES[args.name].run(spark, args.dataset)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=False)


def _open_existing_store(spark: SparkSession, args: Arguments) -> Store:
    """Open the store, or exit if it doesn't exist so that a mistyped path isn't a silent no-op."""
    if not Location(spark, args.store).exists():
        raise SystemExit(f"there is no store at {args.store}")
    return Store(spark, args.store)


def _get_requested_days(args: Arguments) -> list[date]:
    return days_between(args.day, args.through or args.day)


def _open_delivery(spark: SparkSession, args: Arguments) -> Delivery:
    return Delivery.open(
        spark, args.transactions, args.rates, args.missing, args.multiline
    )


def _read_parquet_or_empty(
    spark: SparkSession, path: str | None, spec: TableSpec
) -> DataFrame:
    return (
        spark.read.schema(spec.ddl).parquet(path)
        if path
        else create_local_df(spark, [], spec.ddl)
    )


def _print_json_lines(records: Iterable[dict]) -> None:
    for record in records:
        print(json.dumps(record, default=str))


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallymill", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master URL; by default that of spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    store_args, date_args, optional_date_args, file_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    store_args.add_argument(
        "--store", required=True, help="root folder or URI of the store"
    )
    for parent in (date_args, optional_date_args):
        parent.add_argument(
            "--day",
            required=parent is date_args,
            type=date.fromisoformat,
            help="the day, or first day",
        )
        parent.add_argument(
            "--through", type=date.fromisoformat, help="the last day of a range"
        )
    for source_flag in ("--transactions", "--rates"):
        file_args.add_argument(
            source_flag, required=True, nargs="+", help="CSV files, folders or patterns"
        )
    file_args.add_argument(
        "--missing", nargs="+", default=MISSING_MARKERS, help="texts that mean no value"
    )
    file_args.add_argument(
        "--multiline", action="store_true", help="allow line breaks in quoted fields"
    )

    add_command("init", init, store_args).add_argument(
        "--reset", action="store_true", help="empty the tables"
    )
    add_command("import", import_files, store_args, date_args, file_args).add_argument(
        "--strict",
        action="store_true",
        help="refuse a source with any unreadable date or number",
    )
    add_command("refresh", refresh, store_args, date_args)
    add_command("load", load, store_args, date_args, file_args)
    add_command("catch-up", catch_up, store_args, date_args, file_args).add_argument(
        "--days-per-step", type=int, help="record progress after this many days"
    )
    add_command("status", status, store_args, date_args)

    command_parser = add_command("correct", correct, store_args)
    command_parser.add_argument(
        "--transactions", help="Parquet increment of transactions"
    )
    command_parser.add_argument("--rates", help="Parquet increment of rates")
    command_parser.add_argument(
        "--strict", action="store_true", help="fail on any repeated key"
    )

    add_command("split-feed", split_feed, store_args).add_argument(
        "--feed", required=True, help="Parquet path"
    )
    add_command("replay", replay, store_args)

    command_parser = add_command("compact", compact, store_args, optional_date_args)
    command_parser.add_argument("--table", choices=TABLES, default=TRANSACTIONS.name)
    command_parser.add_argument(
        "--target-mb",
        type=int,
        default=tables.TARGET_FILE_BYTES >> 20,
        help="size of a file",
    )
    command_parser.add_argument(
        "--keep-days", type=float, default=7, help="how long replaced copies are wanted"
    )

    add_command("export", export_csv, store_args, optional_date_args).add_argument(
        "--destination", required=True, help="folder or URI"
    )

    command_parser = add_command("sql", sql, store_args)
    command_parser.add_argument("statement", nargs="?")
    command_parser.add_argument(
        "--staging", default="staging", help="namespace of both histories"
    )
    command_parser.add_argument("--mart", default="dwh", help="namespace of the mart")

    command_parser = add_command("stream", stream, store_args)
    command_parser.add_argument("name", choices=STREAMING_JOBS)
    command_parser.add_argument(
        "--landing", required=True, help="folder where new files appear"
    )
    command_parser.add_argument(
        "--interval", help="such as '1 minute'; without it, stop when caught up"
    )
    command_parser.add_argument("--files-per-batch", type=int)

    command_parser = add_command("query", query)
    command_parser.add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help="one of: %(choices)s"
    )
    command_parser.add_argument(
        "--dataset", required=True, help="folder of Parquet exports"
    )
    command_parser.add_argument("--output", help="new folder for the result as Parquet")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    args.run(build_session(args.master), args)
